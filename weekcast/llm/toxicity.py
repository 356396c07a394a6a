"""Toxicity by a chain of linear classifiers.

The categories are predicted one after the other.  Each model sees which telling
words a text holds, some measures of its shape, and the probabilities of the
categories before it.  In training, these probabilities come from models that have
not seen the row (out of fold), so a later model trusts them only as far as they
hold on new texts.

The models are fitted on at most ``SAMPLE_ROWS`` labelled documents, chosen by a
hash of their ids.  Every document is scored on its whole text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from weekcast.llm.words import mix, text_batches, word_hashes

SAMPLE_ROWS = 12_000
BLOCK_ROWS = 1_000
TELLING_WORDS = 250
FOLDS = 3
THRESHOLD = 0.3

_KINDS = np.zeros((256, 3), np.float32)  # by byte: no letter or digit, capital letter, digit
for _b in range(128):
    _KINDS[_b] = not (chr(_b).isalnum() or chr(_b).isspace()), chr(_b).isupper(), chr(_b).isdigit()
SHAPES = 5


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(words, texts, shape): the distinct words of some texts with the text each is in, and a row of measures per text."""
    hashes, first = word_hashes(data, offsets, letters_only=True)
    texts = np.repeat(np.arange(len(first) - 1), np.diff(first))
    keep = np.unique(mix(hashes ^ (texts.astype(np.uint64) << np.uint64(40))), return_index=True)[1]
    words, texts = hashes[keep], texts[keep]
    size = np.maximum(np.diff(offsets), 1)
    shape = np.zeros((len(first) - 1, SHAPES))
    for k in range(3):
        total = np.concatenate([[0], np.cumsum(_KINDS[data, k], dtype=np.float64)])
        shape[:, k] = np.diff(total[offsets]) / size
    shape[:, 3] = np.bincount(texts, minlength=len(shape)) / np.maximum(np.diff(first), 1)
    shape[:, 4] = np.log1p(np.diff(first)) / 10
    return words, texts, shape


def fit_linear(blocks: Callable[[], Iterator[tuple[np.ndarray, np.ndarray]]], width: int, ridge: float = 0.1, steps: int = 12) -> np.ndarray:
    """Weights of a logistic regression, the intercept last, by Newton's method over blocks of (inputs, labels)."""
    penalty = np.full(width + 1, ridge)
    penalty[-1] = 1e-3
    w = np.zeros(width + 1)
    for _ in range(steps):
        curve, slope = np.diag(penalty), -penalty * w
        for x, y in blocks():
            x = np.column_stack([x, np.ones(len(x))])
            p = probability(x @ w)
            curve += (x * (p * (1 - p) + 1e-6)[:, None]).T @ x
            slope += x.T @ (y - p)
        change = np.linalg.solve(curve, slope)
        w += change * min(1.0, 4 / max(np.abs(change).max(), 1e-9))
        if np.abs(change).max() < 1e-4:
            break
    return w


def probability(score: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(score, -35, 35)))


def places(known: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word is in the sorted ``known``, and whether it is there."""
    if not len(known):
        return np.zeros(len(words), np.int64), np.zeros(len(words), bool)
    at = np.minimum(np.searchsorted(known, words), len(known) - 1)
    return at, known[at] == words


@dataclass
class Chain:
    """Fitted models in the order of prediction: per category its telling words (sorted) and weights."""

    categories: list[str]
    words: list[np.ndarray]
    weights: list[np.ndarray]

    def score(self, words: np.ndarray, texts: np.ndarray, shape: np.ndarray) -> np.ndarray:
        """Probabilities: one row per text, one column per category."""
        done = np.empty((len(shape), 0))
        for known, w in zip(self.words, self.weights):
            at, hit = places(known, words)
            score = np.bincount(texts[hit], w[at[hit]], len(shape)) + np.column_stack([shape, done]) @ w[len(known):-1] + w[-1]
            done = np.column_stack([done, probability(score)])
        return done


def fit_chain(words: np.ndarray, texts: np.ndarray, shape: np.ndarray, labels: np.ndarray, categories: list[str],
              telling: int = TELLING_WORDS, folds: int = FOLDS) -> Chain:
    """Fits one model after the other; ``labels`` has a 0/1 column per category."""
    fold, before = np.arange(len(shape)) % folds, np.empty((len(shape), 0))
    chain = Chain(list(categories), [], [])
    for k in range(len(categories)):
        y = labels[:, k].astype(float)

        def fitted(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            if y[rows].sum() in (0, rows.sum()):  # one kind of label teaches nothing
                return np.empty(0, np.uint64), np.array([0.0] * (SHAPES + k) + [-35.0])
            used = rows[texts]
            known = telling_words(words[used], y[texts[used]], y[rows], telling)
            held = holds(known)
            return known, fit_linear(lambda: ((x, y[own]) for own, x in inputs(held, rows)), len(known) + SHAPES + k)

        def holds(known: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
            """Which text holds which known word, by text."""
            at, hit = places(known, words)
            order = np.argsort(texts[hit], kind="stable")
            return texts[hit][order], at[hit][order], len(known)

        def inputs(held: tuple[np.ndarray, np.ndarray, int], rows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            """(row numbers, inputs) of the chosen rows, a block at a time."""
            text, column, width = held
            for start in range(0, len(shape), BLOCK_ROWS):
                block = shape[start:start + BLOCK_ROWS]
                x = np.zeros((len(block), width))
                lo, hi = np.searchsorted(text, [start, start + BLOCK_ROWS])
                x[text[lo:hi] - start, column[lo:hi]] = 1
                own = np.flatnonzero(rows[start:start + BLOCK_ROWS])
                yield own + start, np.column_stack([x, block, before[start:start + BLOCK_ROWS]])[own]

        known, w = fitted(np.ones(len(shape), bool))
        chain.words.append(known)
        chain.weights.append(w)
        unseen = np.zeros(len(shape))
        if k + 1 < len(categories):
            for f in range(folds):
                known, w = fitted(fold != f)
                for own, x in inputs(holds(known), fold == f):
                    unseen[own] = probability(x @ w[:-1] + w[-1])
        before = np.column_stack([before, unseen])
    return chain


def telling_words(words: np.ndarray, label: np.ndarray, labels: np.ndarray, most: int) -> np.ndarray:
    """The words, sorted, whose share of texts differs most between the two classes (chi-squared, at least 10.8)."""
    known, count = np.unique(words, return_counts=True)
    n, positive = len(labels), labels.sum()
    if not len(known) or positive in (0, n):
        return known[:0]
    found, times = np.unique(words[label > 0], return_counts=True)
    with_word = np.zeros(len(known))
    with_word[np.searchsorted(known, found)] = times
    expected = count * positive / n
    rest = np.maximum(1 - count / n, 1 / n)
    chi = (np.maximum(np.abs(with_word - expected) - 0.5, 0)) ** 2 / (expected * (1 - positive / n) * rest)
    best = np.argsort(-chi, kind="stable")[:most]
    return np.sort(known[best[chi[best] >= 10.8]])


def learn_chain(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Chain:
    """Fits the chain low quality, then toxic on at most ``sample_rows`` labelled documents."""
    usable = labels.where("doc_id is not null and quality is not null and toxic is not null").select(
        F.col("doc_id").cast("long"), (F.col("quality") == 0).cast("int").alias("low_quality"), (F.col("toxic") != 0).cast("int").alias("toxic"))
    chosen = usable.orderBy(F.xxhash64("doc_id"), "doc_id", "low_quality", "toxic").limit(sample_rows)
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(F.broadcast(chosen), "doc_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in text_batches(batches, "text"):
            words, texts, shape = features(data, offsets)
            order = np.argsort(texts, kind="stable")
            ends = np.concatenate([[0], np.cumsum(np.bincount(texts, minlength=len(part)))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("low_quality"), part.column("toxic"), pa.ListArray.from_arrays(pa.array(ends), pa.array(words[order].view(np.int64))),
                 pa.ListArray.from_arrays(pa.array(np.arange(len(part) + 1, dtype=np.int32) * SHAPES), pa.array(shape.ravel()))],
                ["doc_id", "low_quality", "toxic", "words", "shape"])

    sample = rows.mapInArrow(run, "doc_id long, low_quality int, toxic int, words array<long>, shape array<double>").toArrow()
    sample = sample.sort_by([("doc_id", "ascending")]).combine_chunks()
    lists = sample.column("words").combine_chunks()
    words = lists.flatten().to_numpy().view(np.uint64)
    texts = np.repeat(np.arange(len(sample), dtype=np.int32), np.diff(lists.offsets.to_numpy()))
    shape = sample.column("shape").combine_chunks().flatten().to_numpy().reshape(-1, SHAPES)
    answers = np.column_stack([sample.column(c).to_numpy() for c in ("low_quality", "toxic")])
    return fit_chain(words, texts, shape, answers, ["low_quality", "toxic"])


def score_documents(docs: DataFrame, chain: Chain, threshold: float = THRESHOLD) -> DataFrame:
    """(doc_id, p_low_quality, p_toxic, toxic) of every document.

    Null and empty texts hold nothing toxic: their p_toxic is 0.  Without labelled
    rows of both kinds the chain knows no telling words and finds nothing.  Repeated
    rows are scored one by one, an empty table gives an empty result, and other
    columns are ignored.
    """
    names = [f"p_{c}" for c in chain.categories]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in text_batches(batches, "text"):
            p = chain.score(*features(data, offsets))
            p[np.diff(offsets) == 0, -1] = 0
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *(pa.array(p[:, k]) for k in range(len(names))), pa.array(p[:, -1] >= threshold)],
                                             ["doc_id", *names, "toxic"])

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {', '.join(f'{n} double' for n in names)}, toxic boolean")


def without_toxic(docs: DataFrame, chain: Chain, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that the chain doesn't find toxic; columns unchanged."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in text_batches(batches, "text"):
            p = chain.score(*features(data, offsets))[:, -1]
            yield part.filter(pa.array((p < threshold) | (np.diff(offsets) == 0)))

    return docs.mapInArrow(run, docs.schema)
