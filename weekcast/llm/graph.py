"""Work on keys that may hold any share of all rows: blocks, groups in tasks, connected components."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from weekcast.session import shared_dir

BROADCAST_ROWS = 2_000_000


def checkpointed(df: DataFrame) -> DataFrame:
    """The rows computed once and kept in the cluster's shared checkpoint folder."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def small_side(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """A checkpointed frame of numbers, marked for broadcasting only if it has at most ``rows`` rows."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def in_block_pairs(df: DataFrame, id_col: str, n_blocks: Column) -> DataFrame:
    """Deals each row to the pairs of blocks that bring it together with every other row of its key.

    ``n_blocks`` is the number of blocks of the row's key.  The added columns
    ``lo`` and ``hi`` name the pair, ``side`` says which of the two the row's own
    block is; rows of a key with one block get (0, 0).  Every two rows of a key
    meet in at least one pair.  Two rows of different blocks meet once; two rows
    of one block meet exactly once where ``home`` is true.
    """
    n, b, other = F.col("_n"), F.col("_b"), F.col("_o")
    dealt = df.withColumn("_n", F.greatest(n_blocks.cast("int"), F.lit(1))).withColumn("_b", F.pmod(F.xxhash64(id_col), n).cast("int"))
    dealt = dealt.withColumn("_o", F.explode(F.filter(F.sequence(F.lit(0), n - 1), lambda j: (j != b) | (n == 1))))
    first = F.greatest(F.least(b, n - 2), F.lit(0))
    return (dealt.withColumn("lo", F.least(b, other)).withColumn("hi", F.greatest(b, other))
            .withColumn("side", (b != F.col("lo")).cast("int"))
            .withColumn("home", (F.col("lo") == first) & (F.col("hi") == F.least(first + 1, n - 1)))
            .drop("_n", "_b", "_o"))


def per_group(df: DataFrame, keys: list[str], fn: Callable[[pa.Table], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """``fn`` on runs of whole groups: a task gets its groups sorted by key, many small ones at once.

    ``fn`` receives a table with the column ``_group`` (long, equal exactly
    within a group, rows of a group together).  The callers bound a group's size
    by dealing its rows into blocks; a task holds one batch and one group.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if batch.num_rows == 0:
                continue
            change = np.flatnonzero(batch.column("_first").to_numpy(zero_copy_only=False))
            if not len(change):
                held.append(batch)
                continue
            if held or change[-1]:
                yield from fn(numbered(pa.Table.from_batches([*held, batch.slice(0, int(change[-1]))])))
            held = [batch.slice(int(change[-1]))]
        if held:
            yield from fn(numbered(pa.Table.from_batches(held)))

    def numbered(table: pa.Table) -> pa.Table:
        first = table.column("_first").to_numpy()
        return table.append_column("_group", pa.array(np.cumsum(first)))

    order = Window.partitionBy(*keys).orderBy(*keys)
    ordered = df.withColumn("_first", F.row_number().over(order) == 1)
    return ordered.mapInArrow(run, schema)


def group_bounds(table: pa.Table) -> np.ndarray:
    """Index of each group's first row, and the number of rows at the end."""
    group = table.column("_group").to_numpy()
    return np.concatenate([np.flatnonzero(np.diff(group, prepend=group[0] - 1)), [len(group)]])


def roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest index that each of n nodes reaches over the links a-b."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if np.array_equal(new, root):
            return root
        root = new


def connected_components(edges: DataFrame, max_rounds: int = 50) -> DataFrame:
    """(node, component): for every node of the links (a, b) the smallest node that it reaches.

    Alternates two steps until every node hangs on its component's smallest
    node: first each node hands its larger neighbours to its smallest one, then
    its smaller neighbours.  All of it is joins and pre-aggregated minima, so a
    node with very many links is no special case.
    """
    star = checkpointed(edges.where(F.col("a") != F.col("b"))
                        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    for _ in range(max_rounds):
        nodes = star.unionByName(star.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = nodes.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = nodes.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        low = larger.groupBy("a").agg(F.min("b").alias("m"))
        kept = low.select("a", F.col("m").alias("b"))
        handed = larger.join(low, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        star = checkpointed(kept.unionByName(handed).where("a != b").distinct())
        inner = star.select(F.col("b").alias("a")).distinct()
        if star.join(inner, "a", "left_semi").isEmpty() and star.groupBy("a").count().where("count > 1").isEmpty():
            break
    else:
        raise RuntimeError("components did not settle")
    return star.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        star.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
