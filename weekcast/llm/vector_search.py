"""Exact top-k search by inner product, with a table of distances to pivots that rules candidates out.

An inner product follows from lengths and a distance: 2 q.x = |q|^2 + |x|^2 - |q - x|^2,
so the least distance that two vectors can have gives the highest score.  Each pivot
bounds that distance by |d(q, p) - d(x, p)|; all pivots together allow a greater
bound, the greatest that follows from the table: their distances fix where a vector
lies in the space that the pivots span and how far it is from that space, but not in
which direction.  Candidates are scored in the order of their bounds until no bound can
reach the k-th score found; what is left cannot enter the result.

Queries and candidates are dealt into blocks, and a task holds one block of each.
Each task returns at most k rows per query.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from weekcast.llm.graph import checkpointed, group_bounds, per_group
from weekcast.llm.vectors import as_binary, as_matrix, usable_vectors

CANDIDATE_BLOCK = 16384
QUERY_BLOCK = 4096
QUERIES_AT_ONCE = 64
PIVOTS_PER_DIMENSION = 7 / 8
PIVOT_SAMPLE = 2000


def integer_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """(vec_id, dims, vector): each component x as floor(scale * x), for vectors with finite components only."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, length, values = usable_vectors(batch.column("embedding"))
            ends, values = np.cumsum(length), np.floor(scale * values).astype(np.int64)
            for dims in np.unique(length):
                own = np.flatnonzero(length == dims)
                x = values[(ends[own] - dims)[:, None] + np.arange(dims)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id").take(pa.array(rows[own])), pa.array(np.full(len(own), dims, np.int32)), as_binary(x)],
                    ["vec_id", "dims", "vector"])

    return (vectors.where("vec_id is not null and embedding is not null")
            .select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
            .mapInArrow(run, "vec_id long, dims int, vector binary"))


def choose_pivots(vectors: DataFrame, per_dimension: float = PIVOTS_PER_DIMENSION, sample: int = PIVOT_SAMPLE) -> dict[int, np.ndarray]:
    """Per vector length, pivots out of a hashed sample of ``sample`` rows, each as far as possible from the space of those before."""
    rows = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).select("dims", "vector").collect()
    chosen = {}
    for dims in {r.dims for r in rows}:
        x = np.array([np.frombuffer(r.vector, np.int64) for r in rows if r.dims == dims], dtype=np.float64)
        picked, rest, longest = [], x.copy(), (x ** 2).sum(1).max()
        while len(picked) < ceil(per_dimension * dims):
            far = (rest ** 2).sum(1)
            best = int(far.argmax())
            if far[best] <= 1e-6 * longest:
                break
            picked.append(best)
            axis = rest[best] / np.sqrt(far[best])
            rest -= np.outer(rest @ axis, axis)
        if picked:
            chosen[dims] = x[picked]
    return chosen


def pivots_of(pivots: dict[int, np.ndarray], dims: int) -> np.ndarray:
    """The pivots of a vector length; one unit vector for a length that the sample lacked."""
    return pivots.get(dims, np.eye(1, dims))


def with_pivot_distances(vectors: DataFrame, pivots: dict[int, np.ndarray]) -> DataFrame:
    """Adds the pivot table: the distance of each vector to every pivot of its length."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = batch.column("dims").to_numpy()
            for d in np.unique(dims):
                part = batch.filter(pa.array(dims == d))
                x, p = as_matrix(part.column("vector"), np.int64).astype(np.float64), pivots_of(pivots, int(d))
                square = (x ** 2).sum(1)[:, None] + (p ** 2).sum(1) - 2 * x @ p.T
                yield part.append_column("to_pivots", as_binary(np.sqrt(np.maximum(square, 0))))

    return vectors.mapInArrow(run, "vec_id long, dims int, vector binary, to_pivots binary")


def places(square: np.ndarray, far: np.ndarray, p: np.ndarray) -> np.ndarray:
    """Each vector's place in the space of the pivots and, last, its distance from that space.

    ``square`` holds the squared lengths, ``far`` the distances to the pivots ``p``.
    The inner product of two places is the highest that the vectors can have.
    """
    products = (square[:, None] + (p ** 2).sum(1) - far ** 2) / 2
    inside = np.linalg.solve(np.linalg.cholesky(p @ p.T), products.T).T
    # rounded up, so that no bound is too low
    outside = np.maximum(square - (inside ** 2).sum(1), 0) + 1e-9 * square
    return np.column_stack([inside, np.sqrt(outside)])


def best_of_block(q: np.ndarray, q_far: np.ndarray, q_ids: np.ndarray, x: np.ndarray, x_far: np.ndarray, x_ids: np.ndarray,
                  pivots: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Per query the vec_ids and scores of its k best candidates, and how many candidates were scored."""
    top = max(float(np.abs(q).max()), float(np.abs(x).max()), 1.0)
    kind = np.float64 if top * top * q.shape[1] < 2 ** 52 else np.int64  # exact either way
    exact_x, exact_q = x.astype(kind), q.astype(kind)
    q2, x2 = (q.astype(np.float64) ** 2).sum(1), (x.astype(np.float64) ** 2).sum(1)
    q_place, x_place = places(q2, q_far, pivots), places(x2, x_far, pivots).T
    for start in range(0, len(q), QUERIES_AT_ONCE):
        bounds = q_place[start:start + QUERIES_AT_ONCE] @ x_place
        for i, bound in enumerate(bounds, start):
            bound += 1e-9 * (q2[i] + x2 + 1)
            left = np.flatnonzero(x_ids != q_ids[i])
            ids, scores, step, scored = np.empty(0, np.int64), np.empty(0, kind), 4 * k, 0
            while len(left):
                now, left = left, left[:0]
                if len(now) > step:
                    cut = np.argpartition(-bound[now], step - 1)
                    now, left = now[cut[:step]], now[cut[step:]]
                scored += len(now)
                ids, scores = np.concatenate([ids, x_ids[now]]), np.concatenate([scores, exact_x[now] @ exact_q[i]])
                if len(ids) > k:
                    high = scores >= np.partition(scores, len(scores) - k)[len(scores) - k]
                    ids, scores = ids[high], scores[high]
                best = np.lexsort((ids, -scores))[:k]
                ids, scores = ids[best], scores[best]
                if len(ids) == k:
                    left = left[bound[left] >= scores[-1]]
                step *= 2
            yield ids, scores, scored


def top_k(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64) -> DataFrame:
    """(query_id, rank, vec_id, score): the k best partners of each query row among all other rows.

    A component x counts as floor(scale * x); the score is the integer inner
    product, ties go to the smaller vec_id, and rank starts at 1.  ``is_query``
    is a condition on vec_id.  A query with fewer than k partners gets all.
    Vectors that are null, empty or hold null or non-finite components and rows
    without a vec_id take no part, and vectors meet only others of their length.
    Rows that repeat a vec_id count once, by one of their vectors.  An empty
    table gives an empty result; other columns are ignored.
    """
    rows = checkpointed(integer_vectors(vectors.select("vec_id", "embedding"), scale).groupBy("vec_id")
                        .agg(F.min_by(F.struct("dims", "vector"), F.struct("dims", "vector")).alias("v")).select("vec_id", "v.*"))
    pivots = choose_pivots(rows)
    table = checkpointed(with_pivot_distances(rows, pivots))
    n_queries, n = table.where(is_query).count(), table.count()
    q_blocks, x_blocks = max(1, ceil(n_queries / QUERY_BLOCK)), max(1, ceil(n / CANDIDATE_BLOCK))
    part = F.xxhash64("vec_id")
    queries = (table.where(is_query).withColumn("q", F.pmod(part, F.lit(q_blocks)).cast("int"))
               .withColumn("x", F.explode(F.sequence(F.lit(0), F.lit(x_blocks - 1)))).withColumn("asks", F.lit(True)))
    others = (table.withColumn("x", F.pmod(part, F.lit(x_blocks)).cast("int"))
              .withColumn("q", F.explode(F.sequence(F.lit(0), F.lit(q_blocks - 1)))).withColumn("asks", F.lit(False)))

    def run(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        bounds = group_bounds(rows)
        for start, end in zip(bounds[:-1], bounds[1:]):
            part = rows.slice(start, end - start)
            asks, ids = part.column("asks").to_numpy(), part.column("vec_id").to_numpy()
            order = np.argsort(ids, kind="stable")
            q, x = order[asks[order]], order[~asks[order]]
            if not len(q) or not len(x):
                continue
            vector, far = as_matrix(part.column("vector"), np.int64), as_matrix(part.column("to_pivots"), np.float64)
            found = list(best_of_block(vector[q], far[q], ids[q], vector[x], far[x], ids[x], pivots_of(pivots, vector.shape[1]), k))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(ids[q], [len(f[0]) for f in found])), pa.array(np.concatenate([f[0] for f in found])),
                 pa.array(np.concatenate([f[1] for f in found]).astype(np.int64))], ["query_id", "vec_id", "score"])

    found = per_group(queries.unionByName(others), ["dims", "q", "x"], run, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
