"""Collocations: phrases whose words occur together far more often than by chance.

Each word starts one window of the longest phrase length, padded at the end of
its piece of text.  Only these windows are counted.  Every shorter phrase is a
prefix of a window, so a ROLLUP over the window's columns sums the counts of all
shorter phrases from the counted windows.

Most windows occur once, and counting them all would shuffle several times the
texts.  So hashes are counted first, those of word pairs, then those of longer
phrases made of common pairs only.  A window ends where it becomes too rare for
any phrase, which changes no count that matters.  The filters of common hashes
have a fixed size: with very many of them they save less, and the counts stay the
same.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window, functions as F

from weekcast.llm.graph import checkpointed
from weekcast.llm.hash_filter import marked, packed_bits
from weekcast.llm.words import byte_hashes, mix, text_batches, word_bounds

SEPARATORS = b".,;:!?\n\x0b\x0c\r"
COUNT = "decimal(19,0)"
SLICES = 64

_U = np.uint64
_STEPS = np.array([pow(0xA0761D6478BD642F, k + 1, 1 << 64) for k in range(16)], dtype=_U)
_ENDS = np.zeros(256, dtype=bool)
_ENDS[list(SEPARATORS)] = True
_BETWEEN = _ENDS.copy()
_BETWEEN[list(b" \t")] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class Words:
    """The words of some texts, their hashes and which of them follow each other within a piece of text."""

    def __init__(self, languages: pa.Array, data: np.ndarray, offsets: np.ndarray):
        self.start, self.end = word_bounds(data, offsets, _BETWEEN)
        self.text = np.searchsorted(offsets, self.start, side="right") - 1
        piece = np.cumsum(_ENDS[data])[self.start]
        self.joined = (piece[1:] == piece[:-1]) & (self.text[1:] == self.text[:-1])
        codes = languages.dictionary_encode()
        names = [name.encode() for name in codes.dictionary.to_pylist()]
        sizes = np.cumsum([0, *(len(x) + 1 for x in names)])
        named = byte_hashes(np.frombuffer(b"\0".join([*names, b""]), np.uint8), sizes[:-1], sizes[1:], keep_case=True)
        self.language = named[codes.indices.to_numpy()][self.text]
        self.hash = byte_hashes(data, self.start, self.end)

    def phrases(self, size: int) -> np.ndarray:
        """Hash of the ``size`` words from each word on."""
        name = self.hash * _STEPS[0] + self.language
        for k in range(1, size):
            name += np.roll(self.hash, -k) * _STEPS[k]
        return mix(name)

    def possible(self, filters: list[np.ndarray]) -> list[np.ndarray]:
        """For 1, 2, ... words from each word on, whether they are one phrase whose parts are common.

        ``filters`` tells which phrases of 2, 3, ... words are; the last entry goes one word beyond them.
        """
        out = [np.ones(len(self.start), bool), np.append(self.joined, False)]
        for size, common in enumerate(filters, 2):
            out[-1] &= marked(common, self.phrases(size))
            out.append(out[-1] & np.append(out[-1][1:], False))
        return out

    def strings(self, data: np.ndarray) -> pa.Array:
        inside = ~_BETWEEN[data]
        bounds = np.append(0, np.cumsum(self.end - self.start))
        return pa.LargeStringArray.from_buffers(len(self.start), pa.py_buffer(bounds), pa.py_buffer(_LOWER[data[inside]]))


def word_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, Words]]:
    for rows, data, offsets in text_batches(batches, "text"):
        if len(data) and not _BETWEEN[data].all():
            yield rows, data, Words(rows.column("lang"), data, offsets)


def common_phrases(docs: DataFrame, size: int, filters: list[Broadcast], least: int) -> np.ndarray:
    """A bit for the hash of every phrase of ``size`` words that occurs at least ``least`` times."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, words in word_batches(batches):
            found, n = np.unique(words.phrases(size)[words.possible([f.value for f in filters])[-1]], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["phrase", "n"])

    often = docs.mapInArrow(run, "phrase long, n long").groupBy("phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    return packed_bits(often, "phrase")


def windows(docs: DataFrame, longest: int, least: int) -> DataFrame:
    """(lang, w1, w2, ..., n): the words from each word on, empty beyond the end of its piece or where they become too rare."""
    columns = [f"w{k + 1}" for k in range(longest)]
    filters: list[Broadcast] = []
    for size in range(2, longest + 1):
        filters.append(docs.sparkSession.sparkContext.broadcast(common_phrases(docs, size, filters, least)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, words in word_batches(batches):
            n = len(words.start)
            reach = np.sum(words.possible([f.value for f in filters])[:longest], axis=0)
            name = np.choose(reach - 1, [words.phrases(size) + _U(size) for size in range(1, longest + 1)])
            _, at, times = np.unique(name, return_index=True, return_counts=True)
            strings = words.strings(data)
            parts = [strings.take(pa.array(np.minimum(at + k, n - 1), mask=reach[at] <= k)).fill_null("").cast(pa.string()) for k in range(longest)]
            yield pa.RecordBatch.from_arrays([rows.column("lang").take(pa.array(words.text[at])), *parts, pa.array(times)], ["lang", *columns, "n"])

    return docs.mapInArrow(run, ", ".join(["lang string", *(f"{c} string" for c in columns), "n long"]))


def phrase_counts(docs: DataFrame, longest: int, least: int) -> DataFrame:
    """(lang, size, w1, ..., f): phrases that occur at least ``least`` times; size 0 is the number of words of a language."""
    columns = [f"w{k + 1}" for k in range(longest)]
    full = windows(docs, longest, least).groupBy("lang", *columns).agg(F.sum("n").alias("f"))
    sums = full.rollup("lang", *columns).agg(F.sum("f").alias("f"), F.grouping_id().alias("left_out"))
    # each column that a level leaves out sets one more bit from the right
    size = F.lit(longest) - F.bit_count("left_out")
    whole = (size == 0) | reduce(lambda c, k: F.when(size == k, F.col(f"w{k}") != "").otherwise(c), range(1, longest + 1), F.lit(False))
    return sums.where((size >= 0) & whole & ((size == 0) | (F.col("f") >= least))).select("lang", size.alias("size"), *columns, "f")


def cut_score(a: Column, left: Column, right: Column) -> Column:
    """floor(1000000 a a / (left right)) in whole numbers of up to 38 digits."""
    return F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * (a.cast(COUNT) * a.cast(COUNT)).cast("decimal(31,0)"), (left.cast(COUNT) * right.cast(COUNT)).cast("decimal(38,0)"))


def first_rows(df: DataFrame, key: str, order: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows of each key with their ``rank``; slices of a key are cut to ``n`` rows before they meet."""
    part = Window.partitionBy(key, F.pmod(F.xxhash64("phrase"), F.lit(SLICES))).orderBy(*order)
    best = df.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= n)
    return best.withColumn("rank", F.row_number().over(Window.partitionBy(key).orderBy(*order))).where(F.col("rank") <= n)


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, absorbed_percent: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n, score.

    A-Z count as a-z, words end at spaces and tabs, phrases also at ``.,;:!?`` and
    line breaks.  ``a`` is how often the phrase occurs, ``l`` and ``r`` how often
    the two parts do into which it is cut, ``n`` the number of words of the
    language.  The score is floor(1000000 a a / (l r)) at the cut where it is
    lowest (the first of several).  Phrases of fewer than ``least`` occurrences
    take no part, nor do those that a longer phrase contains with at least
    ``absorbed_percent`` of their occurrences.  Equal scores are ordered by ``a``,
    then by phrase.  A null text is empty, a null language is ``und``; repeated
    rows count each time, an empty table gives an empty result, and other columns
    are ignored.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string"))
    counts = checkpointed(phrase_counts(texts, longest, least))
    words = F.filter(F.array(*(f"w{k + 1}" for k in range(longest))), lambda w: w.isNotNull() & (w != ""))
    known = counts.where("size > 0").select("lang", F.array_join(words, " ").alias("phrase"), words.alias("words"), "size", "f")
    found = known.where("size > 1").withColumnRenamed("f", "a")

    def part(name: str) -> DataFrame:
        return known.select("lang", F.col("phrase").alias(f"{name}_part"), F.col("f").alias(name))

    cuts = found.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", F.array_join(F.slice("words", F.lit(1), F.col("k")), " ").alias("l_part"),
                       F.array_join(F.slice("words", F.col("k") + 1, F.size("words")), " ").alias("r_part"))
    scored = (cuts.join(part("l"), ["lang", "l_part"]).join(part("r"), ["lang", "r_part"])
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct(cut_score(F.col("a"), F.col("l"), F.col("r")).alias("score"), "k", "l", "r")).alias("cut")))
    inner = (found.where("size > 2").select("lang", "words", F.col("a").alias("f"), F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("m"))
             .select("lang", "words", "f", "m", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("m") + 1)).alias("at"))
             .groupBy("lang", F.array_join(F.slice("words", F.col("at"), F.col("m")), " ").alias("phrase")).agg(F.max("f").alias("longer")))
    kept = scored.join(inner, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (100 * F.col("longer") < absorbed_percent * F.col("a")))
    best = first_rows(kept.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"), "lang",
                      [F.desc("score"), F.desc("a"), F.asc("phrase")], top)
    sizes = counts.where("size = 0").select("lang", F.col("f").alias("n"))
    return best.join(sizes, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
