"""The trie of conversations that share their first turns, with totals of every subtree.

A node is a distinct sequence of first turns.  It is named by the XOR of hashes
of (position, turn) over the sequence, 128 bits in all, so names come from running
aggregates over narrow rows and texts stay where they are.

Totals roll up by centroid decomposition of the forest of parent edges:

1. The turns at or below a node, over all its members, are its weight, known
   from one aggregate.  Subtrees of a bounded weight are pieces that fit a task.
2. Within a piece the deepest node that still holds over half of the weight, the
   centroid, is taken out.  What its component holds at and below it is summed
   and added to every node on the path from the centroid to the component's top.
   The parts that remain are treated likewise, each at most half as heavy.
3. The nodes above the pieces take over the pieces' totals and form a far smaller
   trie, to which the same steps apply until nothing is left.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from weekcast.llm.graph import checkpointed, per_group, small_side

HEAD_EVERY = 100
HEAD_TURNS = 6
PIECE_WEIGHT = 50_000
BLOCK_TURNS = 8192
CHUNK_IDS = 4096
NODE = "struct<a:bigint,b:bigint>"


def with_offsets(df: DataFrame, key: str, block: str, value: Column, total) -> DataFrame:
    """Adds ``before``: ``total`` of ``value`` over the earlier blocks of the row's key, null in a key's first block."""
    sums = df.groupBy(key, block).agg(total(value).alias("own"))
    earlier = Window.partitionBy(key).orderBy(F.asc_nulls_first(block)).rowsBetween(Window.unboundedPreceding, -1)
    later = sums.select(F.col(key).alias("_key"), F.col(block).alias("_block"), total(F.col("own")).over(earlier).alias("before")).where("before is not null")
    return df.join(small_side(checkpointed(later)), (F.col(key) == F.col("_key")) & F.col(block).eqNullSafe(F.col("_block")), "left").drop("_key", "_block")


def numbered_turns(conversations: DataFrame, block_turns: int) -> DataFrame:
    """(conv, i, h1, h2, chars) of every turn; i counts from 1 in each conversation."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turns = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv"), "turn", role.alias("role"), F.substring(text, 1, 32).alias("lead"),
        F.xxhash64(role, text).alias("h1"), F.xxhash64(F.lit("turn"), text, role).alias("h2"), F.char_length(text).cast("long").alias("chars"))
    turns = checkpointed(turns.withColumn("block", F.floor(F.col("turn") / block_turns)))
    order = Window.partitionBy("conv", "block").orderBy(F.asc_nulls_first("turn"), "role", "lead", "h1", "h2")
    return with_offsets(turns, "conv", "block", F.lit(1).cast("long"), F.sum).select(
        "conv", (F.row_number().over(order) + F.coalesce("before", F.lit(0))).alias("i"), "h1", "h2", "chars")


def rebuilt(turns: DataFrame) -> DataFrame:
    """(conv, depth, h1, h2, chars): each conversation behind the first turns of its hundred's first one; depth 0 for all."""
    taken = F.pmod(F.crc32(F.col("conv").cast("string").cast("binary")), F.lit(HEAD_TURNS))
    head = F.col("conv") - F.col("conv") % HEAD_EVERY
    first = checkpointed(turns.where((F.col("conv") % HEAD_EVERY == 0) & (F.col("i") < HEAD_TURNS))
                         .select(F.col("conv").alias("head"), F.col("i").alias("depth"), "h1", "h2", "chars"))
    lengths = first.groupBy("head").agg(F.max("depth").alias("there"))
    convs = turns.select("conv").distinct().withColumns({"head": head, "taken": taken})
    own = (turns.withColumns({"head": head, "taken": taken}).where("i > taken").join(small_side(lengths), "head", "left")
           .select("conv", (F.col("i") - F.col("taken") + F.least("taken", F.coalesce("there", F.lit(0)))).alias("depth"), "h1", "h2", "chars"))
    heads = convs.join(small_side(first), "head").where("depth <= taken").select("conv", "depth", "h1", "h2", "chars")
    tops = convs.select("conv", F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("h1"), F.lit(0).cast("long").alias("h2"), F.lit(0).cast("long").alias("chars"))
    return own.unionByName(heads).unionByName(tops)


def node_paths(steps: DataFrame, block_turns: int) -> DataFrame:
    """(conv, depth, node, parent, chars, last): the nodes that each conversation passes; ``last`` is its length."""
    turn = F.col("depth") > 0
    salted = steps.select("conv", "depth", "chars", F.floor(F.col("depth") / block_turns).alias("block"),
                          F.when(turn, F.xxhash64("depth", "h1", "h2")).otherwise(0).alias("a"), F.when(turn, F.xxhash64("h2", "depth", "h1")).otherwise(0).alias("b"))
    salted = checkpointed(salted)
    both = with_offsets(with_offsets(salted, "conv", "block", F.col("a"), F.bit_xor).withColumnRenamed("before", "before_a"),
                        "conv", "block", F.col("b"), F.bit_xor).withColumnRenamed("before", "before_b")
    upto = Window.partitionBy("conv", "block").orderBy("depth")

    def name(c: str) -> Column:
        return F.bit_xor(c).over(upto).bitwiseXOR(F.coalesce(f"before_{c}", F.lit(0)))

    named = both.select("conv", "depth", "chars", "a", "b", name("a").alias("x"), name("b").alias("y"))
    parent = F.when(turn, F.struct(F.col("x").bitwiseXOR(F.col("a")).alias("a"), F.col("y").bitwiseXOR(F.col("b")).alias("b")))
    lengths = salted.groupBy("conv").agg(F.max("depth").alias("last"))
    return checkpointed(named.select("conv", "depth", F.struct(F.col("x").alias("a"), F.col("y").alias("b")).alias("node"), parent.alias("parent"), "chars").join(lengths, "conv"))


def forest_sums(parent: np.ndarray, weight: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Sums of ``own`` (a row per node) over the subtree of every node, by centroid decomposition.

    Nodes come by depth; ``parent`` is an index or -1, ``weight`` a positive weight of each subtree.
    """
    sums, below, up = np.zeros_like(own), weight.copy(), parent.copy()
    alive = np.arange(len(parent))
    top = _tops(up, alive)
    while len(alive):
        half = alive[2 * below[alive] > below[top[alive]]]
        centre = np.full(len(parent), -1)
        centre[top[half]] = half  # the deepest one comes last
        centre = np.unique(centre[top[half]])
        taken = np.zeros(len(parent), dtype=bool)
        taken[centre] = True
        alive = alive[~taken[alive]]
        above = up[centre]
        cut = alive[(up[alive] >= 0) & taken[up[alive]]]
        up[cut] = -1
        top = _tops(up, alive)
        # totals of the components, then of those that hung on a centroid
        part = np.zeros_like(own)
        np.add.at(part, top[alive], own[alive])
        held = own.copy()
        np.add.at(held, parent[cut], part[cut])
        sums[centre] += held[centre]
        at, source = above, centre
        while len(at):
            on = at >= 0
            at, source = at[on], source[on]
            sums[at] += held[source]
            below[at] -= below[source]
            at = up[at]
    return sums


def _tops(up: np.ndarray, alive: np.ndarray) -> np.ndarray:
    """The topmost node that each living node reaches."""
    jump = np.arange(len(up))
    jump[alive] = np.where(up[alive] >= 0, up[alive], alive)
    while True:
        further = jump[jump]
        if np.array_equal(further, jump):
            return jump
        jump = further


def _piece_sums(table: pa.Table) -> Iterator[pa.RecordBatch]:
    """Subtree sums of whole pieces; the top of each piece has its parent elsewhere."""
    table = table.sort_by("depth").combine_chunks()
    n = len(table)

    def pair(column: str) -> np.ndarray:
        c = table.column(column).combine_chunks()
        return np.stack([c.field(k).fill_null(0).to_numpy(zero_copy_only=False) for k in (0, 1)])

    both = np.concatenate([pair("node"), pair("parent")], axis=1)
    order = np.lexsort(both)
    new = np.any(both[:, order[1:]] != both[:, order[:-1]], axis=0)
    name = np.empty(2 * n, np.int64)
    name[order] = np.concatenate([[0], np.cumsum(new)])
    index = np.full(2 * n, -1)
    index[name[:n]] = np.arange(n)
    parent = np.where(table.column("depth").to_numpy() > 0, index[name[n:]], -1)
    own = np.stack([table.column(c).to_numpy() for c in ("n_leaves", "saved")], axis=1)
    sums = forest_sums(parent, table.column("weight").to_numpy(), own)
    yield pa.RecordBatch.from_arrays(
        [table.column("node").combine_chunks(), table.column("parent").combine_chunks(), pa.array(parent < 0), pa.array(sums[:, 0]), pa.array(sums[:, 1])],
        ["node", "parent", "is_top", "n_leaves", "saved"])


def subtree_sums(paths: DataFrame, own: DataFrame, piece_weight: int = PIECE_WEIGHT) -> DataFrame:
    """(node, n_leaves, saved) summed over subtrees; ``own`` holds each node's own amounts."""
    done = []
    while True:
        weights = checkpointed(paths.groupBy("node").agg(F.sum(F.col("last") - F.col("depth") + 1).alias("weight")))
        rows = paths.join(small_side(weights), "node")
        light = F.col("weight") <= piece_weight
        down = Window.partitionBy("conv").orderBy("depth")
        rows = checkpointed(rows.withColumn("piece", F.first(F.when(light, F.col("node")), ignorenulls=True).over(down)))
        pieces = (rows.where(light).groupBy("node").agg(*(F.first(c).alias(c) for c in ("parent", "depth", "weight", "piece"))).join(own, "node"))
        sums = checkpointed(per_group(pieces, ["piece"], _piece_sums, f"node {NODE}, parent {NODE}, is_top boolean, n_leaves long, saved long"))
        done.append(sums.select("node", "n_leaves", "saved"))
        heavy = rows.where(~light)
        if heavy.isEmpty():
            break
        # one conversation for each lowest heavy node is enough to know the nodes above
        ends = heavy.groupBy("conv").agg(F.max("depth").alias("last"), F.max_by("node", "depth").alias("end"))
        ends = ends.groupBy("end", "last").agg(F.min("conv").alias("conv")).select("conv", "last")
        paths = checkpointed(heavy.select("conv", "depth", "node", "parent").join(ends, "conv"))
        hung = sums.where("is_top").select(F.col("parent").alias("node"), "n_leaves", "saved")
        own = own.join(paths.select("node").distinct(), "node", "left_semi").unionByName(hung)
        own = checkpointed(own.groupBy("node").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved").alias("saved")))
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return out


def id_digests(ends: DataFrame) -> DataFrame:
    """(node, ends_sha256): SHA-256 of the comma-joined ids of each node's (node, conv) rows in ascending order.

    Ids are joined in chunks of a bounded range first, then a task reads the
    chunks of a node one after the other, however many there are.
    """
    chunks = (ends.groupBy("node", F.floor(F.col("conv") / CHUNK_IDS).alias("chunk"))
              .agg(F.array_join(F.transform(F.sort_array(F.collect_list("conv")), lambda c: c.cast("string")), ",").alias("ids")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            found, hashes = [], []
            for a, b, ids in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "ids"))):
                if (a, b) == node:
                    digest.update(b"," + ids.encode())
                    continue
                if node is not None:
                    found.append(node)
                    hashes.append(digest.hexdigest())
                node, digest = (a, b), hashlib.sha256(ids.encode())
            yield _digests(found, hashes)
        if node is not None:
            yield _digests([node], [digest.hexdigest()])

    sorted_chunks = chunks.select("node.a", "node.b", "chunk", "ids").repartition("a", "b").sortWithinPartitions("a", "b", "chunk")
    return sorted_chunks.mapInArrow(run, "a long, b long, ends_sha256 string").select(F.struct("a", "b").alias("node"), "ends_sha256")


def _digests(nodes: list[tuple[int, int]], hashes: list[str]) -> pa.RecordBatch:
    a, b = ([n[k] for n in nodes] for k in (0, 1))
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(hashes, pa.string())], ["a", "b", "ends_sha256"])


def prefix_trie(conversations: DataFrame, piece_weight: int = PIECE_WEIGHT, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """One row per node: conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens, ends_sha256.

    Each conversation c starts with the first h turns of conversation c - c % 100,
    h being crc32(c) % 6, and goes on with its own turns after its first h.
    ``conv_id`` is the smallest member, ``parent_conv_id`` that of the parent (null
    at the root).  ``saved_tokens`` counts, over the subtree, the characters that
    need no second encoding when members share their turns.  ``ends_sha256``
    covers the members that end at the node.

    Turns are ordered by ``turn``, null first, then by role and text.  Null roles
    and texts are empty, repeated rows are turns of their own, rows without a
    conv_id are left out, an empty table gives an empty result, and other columns
    are ignored.
    """
    paths = node_paths(rebuilt(checkpointed(numbered_turns(conversations, block_turns))), block_turns)
    nodes = checkpointed(paths.groupBy("node").agg(
        F.min("conv").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent").alias("parent"),
        F.count("*").alias("n_convs"), F.first("chars").alias("chars")))
    children = nodes.where("depth > 0").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = checkpointed(nodes.join(children, "node", "left").fillna(0, ["n_children"]))
    own = nodes.select("node", (F.col("n_children") == 0).cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"))
    sums = subtree_sums(paths.select("conv", "depth", "node", "parent", "last"), own, piece_weight)
    parents = nodes.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    digests = id_digests(paths.where("depth = last").select("node", "conv"))
    return (nodes.join(sums, "node").join(digests, "node", "left").join(small_side(parents), "parent", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved").alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")))
