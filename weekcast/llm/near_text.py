"""Groups of near-duplicate texts by MinHash signatures joined on their coordinates.

1. Every text becomes its set of distinct five-word shingles, a fingerprint of
   that set and a signature: ``coordinates`` MinHash values.  Texts with equal
   sets are one class from here on, so exact copies cost nothing more.
2. Each class is posted under its (coordinate, value) pairs.  Pairs that occur
   once cannot collide; a class left with fewer than ``needed`` pairs has no
   partner.  Of the others a prefix is enough, the rarest first: two classes
   with ``needed`` equal coordinates share a pair within these prefixes.
3. Within a posting list the equal coordinates of all members are counted in
   vector blocks.  Long lists are dealt into pairs of blocks.  A task returns
   a forest of the pairs that reach ``needed``, never all pairs.
4. The components of those forests are small pools of alike texts.  Their full
   shingle sets are compared within each pool, again in blocks, and pairs with a
   Jaccard similarity of at least ``similarity`` are the links of the result.

``needed`` is the largest count that a pair at exactly ``similarity`` misses with
a probability of at most ``miss``.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from weekcast.llm.columns import beside_others
from weekcast.llm.graph import checkpointed, connected_components, group_bounds, in_block_pairs, per_group, roots, small_side
from weekcast.llm.words import shingle_hashes, text_batches

COORDINATES = 48
SIMILARITY_PERCENT = 75
MISS = 2e-5
BLOCK_ROWS = 1024
BLOCK_SHINGLES = 2_000_000

_U = np.uint64


def needed_matches(coordinates: int, percent: int, miss: float) -> int:
    """Equal coordinates that all but ``miss`` of the pairs at this similarity have."""
    p, below = percent / 100, 0.0
    for k in range(coordinates + 1):
        below += comb(coordinates, k) * p ** k * (1 - p) ** (coordinates - k)
        if below > miss:
            return max(k, 1)
    return coordinates


def shingle_sets(docs: DataFrame, coordinates: int = COORDINATES) -> DataFrame:
    """(doc_id, n_shingles, set_hash, signature) of each text; the last two are null for texts without words.

    ``signature`` holds one long per coordinate: its number in the high half and
    the MinHash value in the low half.
    """
    rng = np.random.default_rng(20_011)
    flips = rng.integers(0, 1 << 63, coordinates, dtype=np.uint64)
    factors = rng.integers(0, 1 << 63, coordinates, dtype=np.uint64) * _U(2) + _U(1)
    schema = "doc_id long, n_shingles long, set_hash binary, signature array<long>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_batches(batches, "text"):
            shingles, bounds = shingle_hashes(data, offsets)
            sizes, prints = np.zeros(len(rows), np.int64), []
            for i in range(len(rows)):
                own = np.sort(shingles[bounds[i]:bounds[i + 1]])
                if len(own):
                    own = own[np.concatenate([[True], own[1:] != own[:-1]])]
                sizes[i] = len(own)
                prints.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest() if len(own) else None)
            full = sizes > 0
            values = np.empty((int(full.sum()), coordinates), np.int64)
            if len(values):
                at = bounds[:-1][full]
                for k in range(coordinates):
                    low = np.minimum.reduceat((shingles ^ flips[k]) * factors[k], at)
                    values[:, k] = (low >> _U(32)).astype(np.int64) | (k << 32)
            ends = np.concatenate([[0], np.cumsum(full * coordinates)]).astype(np.int32)
            signature = pa.ListArray.from_arrays(pa.array(ends), pa.array(values.ravel()), mask=pa.array(~full))
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(sizes), pa.array(prints, pa.binary()), signature],
                ["doc_id", "n_shingles", "set_hash", "signature"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, schema)


def _forest(ids: np.ndarray, a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    """Links from each row to the first row that it reaches."""
    root = roots(len(ids), a, b)
    moved = np.flatnonzero(root != np.arange(len(ids)))
    return pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(ids[root[moved]])], ["a", "b"])


def alike_pools(classes: DataFrame, needed: int) -> DataFrame:
    """(a, b): links that join all classes with at least ``needed`` equal coordinates, directly or through others."""
    posts = classes.select("rep", F.explode("signature").alias("pair"))
    common = posts.groupBy("pair").agg(F.count("*").alias("n")).where("n > 1")
    prefix = (posts.join(common, "pair").groupBy("rep")
              .agg(F.sort_array(F.collect_list(F.struct("n", "pair"))).alias("pairs"))
              .where(F.size("pairs") >= needed)
              .select("rep", F.explode(F.slice("pairs", F.lit(1), F.size("pairs") - (needed - 1))).alias("p"))
              .select("rep", "p.pair"))
    prefix = checkpointed(prefix)
    lists = prefix.groupBy("pair").agg(F.count("*").alias("n")).where("n > 1")
    posted = prefix.join(lists, "pair").join(classes.select("rep", "signature"), "rep")
    posted = in_block_pairs(posted, "rep", F.ceil(F.col("n") / BLOCK_ROWS)).drop("n", "side", "home")

    def run(table: pa.Table) -> Iterator[pa.RecordBatch]:
        ids = table.column("rep").to_numpy()
        values = table.column("signature").combine_chunks()
        values = values.flatten().to_numpy().reshape(len(ids), -1)
        bounds = group_bounds(table)
        size = np.diff(bounds)
        left, right = [], []
        # lists of the same length are compared together, up to a long list alone
        for n in np.unique(size[size > 1]):
            starts = bounds[:-1][size == n]
            i, j = np.triu_indices(n, 1)
            step = max(1, 20_000 // len(i))
            for at in range(0, len(starts), step):
                base = starts[at:at + step, None]
                for cut in range(0, len(i), 20_000):
                    a, b = (base + i[cut:cut + 20_000]).ravel(), (base + j[cut:cut + 20_000]).ravel()
                    same = np.count_nonzero(values[a] == values[b], axis=1) >= needed
                    left.append(a[same])
                    right.append(b[same])
        if left:
            # a row of another list with the same id is the same class
            own, index = np.unique(ids, return_inverse=True)
            yield _forest(own, index[np.concatenate(left)], index[np.concatenate(right)])

    return per_group(posted, ["pair", "lo", "hi"], run, "a long, b long").distinct()


def exact_links(pools: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """(a, b): links that join the members of each pool (rep, pool, n_shingles) whose full sets are alike."""
    sized = pools.groupBy("pool").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("s"))
    blocks = F.greatest(F.ceil(F.col("n") / BLOCK_ROWS), F.ceil(F.col("s") / BLOCK_SHINGLES))
    members = checkpointed(in_block_pairs(pools.join(sized, "pool"), "rep", blocks).select("rep", "pool", "lo", "hi"))
    texts = (docs.select(F.col("doc_id").cast("long").alias("rep"), F.col("text").cast("string"))
             .join(small_side(members.select("rep").distinct()), "rep", "left_semi"))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_batches(batches, "text"):
            shingles, bounds = shingle_hashes(data, offsets)
            own = [np.unique(shingles[bounds[i]:bounds[i + 1]]).tobytes() for i in range(len(rows))]
            yield pa.RecordBatch.from_arrays([rows.column("rep"), pa.array(own, pa.binary())], ["rep", "shingles"])

    full = members.join(texts.mapInArrow(sets, "rep long, shingles binary"), "rep")

    def run(table: pa.Table) -> Iterator[pa.RecordBatch]:
        ids = table.column("rep").to_numpy()
        own = [np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in table.column("shingles")]
        bounds = group_bounds(table)
        left, right = [], []
        for start, end in zip(bounds[:-1], bounds[1:]):
            if end - start > 1:
                a, b = _alike(own[start:end], percent)
                left.append(a + start)
                right.append(b + start)
        if left:
            yield _forest(ids, np.concatenate(left), np.concatenate(right))

    return per_group(full, ["pool", "lo", "hi"], run, "a long, b long").distinct()


def _alike(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Indices of the pairs of sorted sets whose Jaccard similarity is at least ``percent`` of 100."""
    size = np.array([len(s) for s in sets], dtype=np.int64)
    values, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), size)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    new = np.concatenate([[True], values[1:] != values[:-1]])
    column = np.cumsum(new) - 1
    times = np.bincount(column)
    shared = times[column] > 1
    owner, column = owner[shared], np.unique(column[shared], return_inverse=True)[1]
    common = np.zeros((len(sets), len(sets)), dtype=np.float64)
    width = max(64, 4_000_000 // len(sets))
    cuts = np.searchsorted(column, np.arange(0, (column[-1] if len(column) else -1) + width + 1, width))
    for k, (lo, hi) in enumerate(zip(cuts[:-1], cuts[1:])):
        if hi > lo:
            there = np.zeros((len(sets), min(width, column[hi - 1] - k * width + 1)), dtype=np.float32)
            there[owner[lo:hi], column[lo:hi] - k * width] = 1
            common += there @ there.T
    i, j = np.nonzero(np.triu(100 * common >= percent * (size[:, None] + size - common), 1))
    return i, j


def near_duplicates(docs: DataFrame, percent: int = SIMILARITY_PERCENT, coordinates: int = COORDINATES,
                    miss: float = MISS) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    ``component_id`` is the smallest doc_id reachable over links between texts
    whose shingle sets have a Jaccard similarity of at least ``percent`` / 100;
    ``kept`` marks that document itself.  Null and blank texts have no shingles
    and link with nothing, texts of one to four words are one shingle.  Repeated
    rows share their result; a row with a null doc_id stays alone, with a null
    component, and is kept.  An empty table gives an empty result; other
    columns are ignored.
    """
    sets = checkpointed(shingle_sets(docs.select("doc_id", "text"), coordinates))
    classes = (sets.where("doc_id is not null and set_hash is not null").groupBy("set_hash")
               .agg(F.min("doc_id").alias("rep"), F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature")))
    classes = checkpointed(classes)
    needed = needed_matches(coordinates, percent, miss)
    pools = connected_components(alike_pools(classes, needed))
    pools = pools.withColumnRenamed("node", "rep").withColumnRenamed("component", "pool").join(classes.select("rep", "n_shingles"), "rep")
    links = connected_components(exact_links(pools, docs, percent))
    joined = classes.select("set_hash", "rep").join(links.withColumnRenamed("node", "rep"), "rep", "left").select(
        "set_hash", F.coalesce("component", "rep").alias("root"))
    out = (sets.select("doc_id", "n_shingles", "set_hash").join(joined, "set_hash", "left")
           .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("root", "doc_id")).alias("component_id")))
    return checkpointed(out.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def without_near_duplicates(docs: DataFrame, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """The documents without all but one of each group of near-duplicates; columns unchanged.

    The one with the smallest doc_id stays.  Of rows that repeat that doc_id and its
    text one stays; different texts with one doc_id are different documents.  Rows
    with a null doc_id all stay.  Null and empty texts are no duplicates of one another.
    An empty table gives an empty result.
    """
    return beside_others(docs, ["doc_id", "text"], lambda d: _without_near_duplicates(d, percent))


def _without_near_duplicates(docs: DataFrame, percent: int) -> DataFrame:
    text = F.xxhash64(F.col("text").cast("string"))
    if docs.where("doc_id is not null").groupBy("doc_id").agg(F.min(text).alias("a"), F.max(text).alias("b")).where("a != b").isEmpty():
        return _first_of_each(docs, percent)
    # each text gets a number of its own, in the order of the ids
    numbers = checkpointed(docs.where("doc_id is not null").select(F.col("doc_id").alias("_id"), text.alias("_text")).distinct()
                           .sort("_id", "_text").withColumn("_number", F.monotonically_increasing_id()))
    numbered = docs.join(numbers, (F.col("doc_id") == F.col("_id")) & (text == F.col("_text")), "left").withColumns({"_id": F.col("doc_id"), "doc_id": F.col("_number")})
    return _first_of_each(numbered, percent).withColumn("doc_id", F.col("_id")).select(*docs.columns)


def _first_of_each(docs: DataFrame, percent: int) -> DataFrame:
    """``without_near_duplicates`` of documents whose doc_id stands for one text."""
    found = near_duplicates(docs, percent)
    gone = found.where("not kept").select("doc_id").distinct()
    twice = found.where("kept and doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    twice = checkpointed(twice)
    kept = docs.join(small_side(gone), "doc_id", "left_anti")
    if twice.isEmpty():
        return kept
    return kept.join(small_side(twice), "doc_id", "left_anti").unionByName(
        kept.join(small_side(twice), "doc_id", "left_semi").dropDuplicates(["doc_id"]))
