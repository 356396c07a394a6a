"""Licences of files: texts against known notices, headers and licence texts, and licence files inherited by directory.

Every line, paragraph, block comment and whole text is a sparse TF-IDF vector over the
words of the short notices, the standard file headers and the full licence texts, with
word frequencies from all texts; the best cosine with one of these names the file's
licence.  Only texts with a word that a match cannot do without are split up.  Files without a licence of their own inherit the one of the licence
file in the nearest directory above them, found by joins on paths.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from importlib.resources import files as resources
from math import log, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from weekcast.llm.graph import checkpointed
from weekcast.llm.words import text_batches, word_hashes

MIN_COSINE = 0.6

# usual notices by SPDX identifier
NOTICES = [
    ("AGPL-3.0", "This program is free software: licensed under the GNU Affero General Public License, version 3."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("BSD-2-Clause", "Released under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0 Universal."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("ISC", "Released under the ISC License."),
    ("LGPL-3.0", "This library is licensed under the GNU Lesser General Public License, version 3."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("MPL-2.0", "This source code form is subject to the terms of the Mozilla Public License, version 2.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
]
# what to put at the start of a source file, by SPDX identifier
GNU_HEADER = (
    "This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published by the "
    "Free Software Foundation, either version {version} of the License, or (at your option) any later version.",
    "This {work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of "
    "MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} for more details.",
    "You should have received a copy of the GNU {name} along with this {work}. If not, see <https://www.gnu.org/licenses/>.")
GNU_LICENCES = [
    ("AGPL-3.0", "program", "Affero General Public License", "3"), ("GPL-2.0", "program", "General Public License", "2"),
    ("GPL-3.0", "program", "General Public License", "3"), ("LGPL-2.1", "library", "Lesser General Public License", "2.1"),
    ("LGPL-3.0", "library", "Lesser General Public License", "3"),
]
HEADERS = [
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. '
                   "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. '
                   "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in "
                   'writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either '
                   "express or implied. See the License for the specific language governing permissions and limitations under the License."),
    ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International Public License"),
    ("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0 International Public License"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with "
                "this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    *((key, part.format(work=work, name=name, version=version)) for key, work, name, version in GNU_LICENCES for part in (GNU_HEADER[0], " ".join(GNU_HEADER))),
]
# every header and licence text has one of these
LEGAL_WORDS = {"license", "licensed", "copyright", "permission", "warranty", "warranties"}
WORD = re.compile(r"[^\W_]+")
COMMENT = re.compile(r"(?s)/\*.*?\*/|<!--.*?-->")
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|notice|unlicense)([._-].*)?$"


def word_counts(text: str) -> Counter:
    return Counter(WORD.findall(text.lower()))


@lru_cache(maxsize=1)
def templates() -> list[tuple[str, str]]:
    """Notices, headers and the full texts in the folder ``licences``, by SPDX identifier."""
    full = sorted((f for f in resources("weekcast.llm").joinpath("licences").iterdir() if f.name.endswith(".txt")), key=lambda f: f.name)
    return [*NOTICES, *HEADERS, *((f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in full)]


class Notices:
    """The templates as unit vectors, and the words without which no text is like one of them."""

    def __init__(self, idf: dict[str, float], least: float = MIN_COSINE):
        self.idf, self.least, self.needed = idf, least, set(LEGAL_WORDS)
        self.names = [name for name, _ in templates()]
        self.row = {w: i for i, w in enumerate(idf)}
        self.known = np.zeros((len(idf), len(self.names)))
        for k, (_, text) in enumerate(templates()):
            vector = self.vector(text)
            self.known[[self.row[w] for w in vector], k] = list(vector.values())
            if k >= len(NOTICES):
                continue
            rest = 1.0
            for word, value in sorted(vector.items(), key=lambda x: -x[1]):
                if sqrt(max(rest, 0)) < least:
                    break
                self.needed.add(word)
                rest -= value * value

    def vector(self, text: str) -> dict[str, float]:
        counts = word_counts(text)
        # words outside all notices have the weight of a rare word
        rare = max(self.idf.values(), default=1.0)
        weights = {w: n * self.idf.get(w, rare) for w, n in counts.items()}
        norm = sqrt(sum(v * v for v in weights.values())) or 1.0
        return {w: v / norm for w, v in weights.items()}

    def best(self, text: str) -> tuple[str | None, float]:
        """The licence and cosine of the closest template to any line, paragraph, block comment or the whole text."""
        # the second kind of paragraph ends at lines like "#" and " *"
        parts = {*text.split("\n"), *re.split(r"\n\s*\n", text), *re.split(r"\n[^\w\n]*\n", text), *COMMENT.findall(text)}
        parts = {p for p in parts if not self.needed.isdisjoint(WORD.findall(p.lower()))} | {text}
        found = (None, 0.0)
        for part in sorted(parts):
            vector = {w: v for w, v in self.vector(part).items() if w in self.row}
            scores = np.array(list(vector.values())) @ self.known[[self.row[w] for w in vector]] if vector else np.zeros(1)
            k = int(np.argmax(scores > scores.max() - 1e-12))
            if scores[k] > found[1] + 1e-12:
                found = self.names[k], float(scores[k])
        return found if found[1] >= self.least else (None, found[1])


def _hashes(words: list[str]) -> np.ndarray:
    data = " ".join(words).encode()
    return word_hashes(np.frombuffer(data, np.uint8), np.array([0, len(data)]), letters_only=True)[0]


def word_weights(files: DataFrame) -> dict[str, float]:
    """Inverse document frequency over all texts of each word that a template holds."""
    words = sorted({w for _, text in templates() for w in word_counts(text)})
    order = np.argsort(_hashes(words))
    known = _hashes(words)[order]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, n = np.zeros(len(words), np.int64), 0
        for rows, data, offsets in text_batches(batches, "text"):
            hashes, first = word_hashes(data, offsets, letters_only=True)
            at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            hit = known[at] == hashes
            text = np.repeat(np.arange(len(rows)), np.diff(first))[hit]
            seen += np.bincount(np.unique(text * len(words) + order[at[hit]]) % len(words), minlength=len(words))
            n += len(rows)
        yield pa.RecordBatch.from_arrays([pa.array([*range(len(words)), -1]), pa.array([*seen.tolist(), n])], ["word", "n"])

    counts = {r["word"]: r["n"] for r in files.select(F.col("text").cast("string")).mapInArrow(run, "word long, n long")
              .groupBy("word").agg(F.sum("n").alias("n")).collect()}
    total = counts.get(-1, 0)
    return {w: log((1 + total) / (1 + counts.get(i, 0))) + 1 for i, w in enumerate(words)}


def own_licences(files: DataFrame, least: float = MIN_COSINE) -> DataFrame:
    """Adds ``own`` and ``score``: the licence that a file's text states, and its cosine; drops the text."""
    notices = Notices(word_weights(files), least)
    needed = np.sort(_hashes(sorted(notices.needed)))
    kept = [c for c in files.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_batches(batches, "text"):
            hashes, first = word_hashes(data, offsets, letters_only=True)
            hit = needed[np.minimum(np.searchsorted(needed, hashes), len(needed) - 1)] == hashes
            counts = np.concatenate([[0], np.cumsum(hit)])
            own, score = [None] * len(rows), np.zeros(len(rows))
            for i in np.flatnonzero(np.diff(counts[first])).tolist():
                own[i], score[i] = notices.best(data[offsets[i]:offsets[i + 1]].tobytes().decode("utf-8", "replace"))
            yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in kept), pa.array(own, pa.string()), pa.array(score)], [*kept, "own", "score"])

    schema = files.select(*kept).schema.add("own", "string").add("score", "double")
    return files.select(*kept, F.col("text").cast("string")).mapInArrow(run, schema)


def file_licences(files: DataFrame, least: float = MIN_COSINE) -> DataFrame:
    """(doc_id, path, license, score, origin, source_path) of every file with ``doc_id``, ``path`` and ``text``.

    ``origin`` is 'own' for a licence in the file's text, 'inherited' for one of the
    nearest licence file above, then named by ``source_path``, or 'none'.  ``score`` is
    the cosine of the deciding text.  Of several licence files in a directory the one
    with the highest score counts, then the first by path.  Null and empty texts state
    nothing, files with a null path inherit nothing.  Repeated rows are scanned one by
    one, an empty table gives an empty result, and other columns are ignored.
    """
    rows = checkpointed(own_licences(files.select("doc_id", F.col("path").cast("string").alias("path"), "text"), least)
                        .withColumn("dir", F.regexp_replace("path", r"/?[^/]*$", "")))
    holders = (rows.where(F.col("own").isNotNull() & F.regexp_extract("path", r"[^/]*$", 0).rlike(LICENCE_FILE)).groupBy("dir")
               .agg(F.min_by(F.struct("own", "score", "path"), F.struct(-F.col("score"), "path")).alias("by")))
    parts = F.split("dir", "/")
    above = (rows.where("dir is not null").select("dir").distinct()
             .withColumn("depth", F.explode(F.sequence(F.lit(0), F.size(parts))))
             .withColumn("up", F.array_join(F.slice(parts, F.lit(1), F.col("depth")), "/")))
    nearest = (above.join(holders.withColumnRenamed("dir", "up"), "up").groupBy("dir")
               .agg(F.max_by("by", "depth").alias("by")))
    own, given = F.col("own").isNotNull(), F.col("by").isNotNull()
    return rows.join(nearest, "dir", "left").select(
        "doc_id", "path", F.coalesce("own", "by.own").alias("license"), F.when(own | ~given, F.col("score")).otherwise(F.col("by.score")).alias("score"),
        F.when(own, "own").when(given, "inherited").otherwise("none").alias("origin"), F.when(~own, F.col("by.path")).alias("source_path"))
