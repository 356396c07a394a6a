"""Near-duplicate vectors: binary codes of a random rotation decide which pairs need exact cosines.

Each unit vector is rotated and kept as the signs of its components, one bit
each, with a correction factor (the code's inner product with the vector it
stands for).  Dividing a code's inner product with another vector by the factor
estimates the true inner product without bias, with an error that shrinks with
the number of bits and is known from the factor.  Pairs whose estimate plus
``deviations`` standard errors stays under the threshold are settled; the
others get their exact cosine in double precision.

Vectors meet only others of their label.  A label's rows are dealt into blocks,
and a task compares two blocks: it returns link counts and a forest of links per
block pair, never the pairs.  The number of comparisons grows with the square of
a label's distinct vectors; exact copies are merged first and count as one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from weekcast.llm.graph import checkpointed, connected_components, group_bounds, in_block_pairs, per_group, roots
from weekcast.llm.vectors import as_binary, as_matrix, usable_vectors

BLOCK_ROWS = 2048
MIN_COSINE = 0.93
DEVIATIONS = 5.0


def rotation(dims: int, seed: int = 7) -> np.ndarray:
    """A random orthogonal matrix, the same in every task."""
    q, r = np.linalg.qr(np.random.default_rng([seed, dims]).standard_normal((dims, dims)))
    return q * np.sign(np.diag(r))


def unit_codes(vectors: DataFrame) -> DataFrame:
    """(vec_id, label, dims, unit, code, factor) of the vectors that can have a cosine."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, length, values = usable_vectors(batch.column("embedding"))
            ends = np.cumsum(length)
            for dims in np.unique(length):
                own = np.flatnonzero(length == dims)
                x = values[(ends[own] - dims)[:, None] + np.arange(dims)]
                largest = np.abs(x).max(axis=1)
                own, x = own[largest > 0], x[largest > 0] / largest[largest > 0, None]
                x /= np.linalg.norm(x, axis=1, keepdims=True)
                turned = x @ rotation(int(dims))
                at = pa.array(rows[own])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id").take(at), batch.column("label").take(at), pa.array(np.full(len(own), dims, np.int32)),
                     as_binary(x), as_binary(np.packbits(turned > 0, axis=1)), pa.array(np.abs(turned).sum(axis=1) / np.sqrt(dims))],
                    ["vec_id", "label", "dims", "unit", "code", "factor"])

    chosen = vectors.where("vec_id is not null and label is not null and embedding is not null").select(
        F.col("vec_id").cast("long"), F.col("label").cast("string"), F.col("embedding").cast("array<double>"))
    return chosen.mapInArrow(run, "vec_id long, label string, dims int, unit binary, code binary, factor double")


def alike_pairs(unit: np.ndarray, code: np.ndarray, factor: np.ndarray, wanted: np.ndarray, min_cosine: float,
                deviations: float = DEVIATIONS) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs i < j with a cosine of at least ``min_cosine``, where ``wanted(i, j)`` holds."""
    dims = unit.shape[1]
    signs = (np.unpackbits(code, axis=1, count=dims).astype(np.float32) * 2 - 1) / np.float32(np.sqrt(dims))
    turned = (unit @ rotation(dims)).astype(np.float32)
    spread = np.sqrt(np.maximum(1 - factor ** 2, 0)) / factor / np.sqrt(max(dims - 1, 1))
    least = ((min_cosine - deviations * spread) * factor - 1e-5).astype(np.float32)
    left, right = [], []
    for at in range(0, len(unit), 512):
        estimate = signs[at:at + 512] @ turned[at:].T
        i, j = np.nonzero(estimate >= least[at:at + 512, None])
        i, j = i + at, j + at
        keep = (i < j) & wanted(i, j)
        i, j = i[keep], j[keep]
        for cut in range(0, len(i), 50_000):
            a, b = i[cut:cut + 50_000], j[cut:cut + 50_000]
            linked = np.einsum("ij,ij->i", unit[a], unit[b]) >= min_cosine
            left.append(a[linked])
            right.append(b[linked])
    empty = np.empty(0, np.int64)
    return np.concatenate([empty, *left]), np.concatenate([empty, *right])


def near_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id, kept.

    ``n_links`` counts the other vectors of the same label with a cosine of at
    least ``min_cosine``, ``component_id`` is the smallest vec_id reachable over
    such links and ``kept`` marks that vector itself.  Vectors that are null,
    empty, zero or hold null or non-finite components, rows without a label or
    vec_id, and vectors of different lengths link with nothing.  Rows that
    repeat a vec_id count as vectors of their own that share a result.  An empty
    table gives an empty result; other columns are ignored.
    """
    codes = checkpointed(unit_codes(vectors.select("vec_id", "label", "embedding")))
    same = ["label", "dims", "unit"]
    classes = checkpointed(codes.groupBy(*same).agg(
        F.min("vec_id").alias("rep"), F.count("*").alias("copies"), F.first("code").alias("code"), F.first("factor").alias("factor")))
    sized = classes.groupBy("label", "dims").agg(F.count("*").alias("n"))
    dealt = in_block_pairs(classes.join(F.broadcast(sized) if sized.count() < 100_000 else sized, ["label", "dims"]),
                           "rep", F.ceil(F.col("n") / BLOCK_ROWS)).drop("n")

    def run(table: pa.Table) -> Iterator[pa.RecordBatch]:
        bounds = group_bounds(table)
        for start, end in zip(bounds[:-1], bounds[1:]):
            part = table.slice(start, end - start)
            ids, copies = part.column("rep").to_numpy(), part.column("copies").to_numpy()
            side, home = part.column("side").to_numpy(), part.column("home").to_numpy()
            a, b = alike_pairs(as_matrix(part.column("unit"), np.float64), as_matrix(part.column("code"), np.uint8),
                               part.column("factor").to_numpy(), lambda i, j: (side[i] != side[j]) | home[i], min_cosine)
            links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
            linked = np.flatnonzero(links)
            root = roots(len(ids), a, b)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[linked]), pa.array(ids[root[linked]]), pa.array(links[linked].astype(np.int64))], ["a", "b", "links"])

    found = checkpointed(per_group(dealt, ["label", "dims", "lo", "hi"], run, "a long, b long, links long"))
    counts = found.groupBy("a").agg(F.sum("links").alias("links")).withColumnRenamed("a", "rep")
    components = connected_components(found.select("a", "b")).withColumnRenamed("node", "rep")
    result = (classes.join(counts, "rep", "left").join(components, "rep", "left")
              .select(*same, F.coalesce("component", "rep").alias("root"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    members = codes.select("vec_id", *same).join(result, same).select("vec_id", "n_links", "root").dropDuplicates(["vec_id"])
    ids = vectors.select(F.col("vec_id").cast("long"))
    return (ids.join(members, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("root", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))
