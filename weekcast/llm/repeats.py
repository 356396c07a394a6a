"""Passages that occur more than once, found with FM-indexes, and texts without them.

1. Each window of ``length`` words is named by its rarest-looking word group, the
   one with the smallest hash.  Neighbouring windows with the same group form a
   stretch of text.  Equal windows have equal groups, so a stretch can only
   repeat text of stretches with its own group.
2. A group that occurs once settles its stretch.  Equal stretches are one from
   here on and only counted.  Where different stretches share a group, their
   words are dealt to shards by group.
3. Each shard builds an FM-index: the Burrows-Wheeler transform of its stretches,
   held in a wavelet matrix of packed bits.  The stretches are streamed against
   it; backward search gives how far each match reaches, and matches of at least
   ``length`` words that occur twice are reported.
4. A group with very many different stretches would not fit a shard.  The single
   windows of those stretches are counted by hash instead.

Which groups are shared, and which stretches are wanted, is told to the tasks by
filters of fixed size, as tables of them would grow with the texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from weekcast.llm.graph import checkpointed, group_bounds, per_group, small_side
from weekcast.llm.hash_filter import marked, packed_bits
from weekcast.llm.words import mix, text_batches, word_hashes

LENGTH = 35
GROUP_WORDS = 8
SHARD_STRETCHES = 20_000
PLACE_BITS = 8

_U = np.uint64
_BASE = 0xC2B2AE3D27D4EB4F
_STEPS = np.array([pow(0x9E6C63D0876A9A47, k + 1, 1 << 64) for k in range(GROUP_WORDS)], dtype=_U)


def range_hashes(words: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each word sequence words[start:end]."""
    powers, back = np.full(len(words) + 1, _U(_BASE)), np.full(len(words) + 1, _U(pow(_BASE, -1, 1 << 64)))
    for p in (powers, back):
        p[0] = 1
        np.multiply.accumulate(p, out=p)
    total = np.zeros(len(words) + 1, _U)
    np.cumsum(words * powers[:-1], out=total[1:])
    return mix((total[end] - total[start]) * back[start] + (end - start).astype(_U))


def stretches(words: np.ndarray, first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, group) of the stretches of some texts; ``first`` is the index of each text's first word."""
    span = length - GROUP_WORDS + 1
    n = len(words) - length + 1
    if n <= 0:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    groups = np.zeros(len(words) - GROUP_WORDS + 1, _U)
    for k in range(GROUP_WORDS):
        groups += words[k:k + len(groups)] * _STEPS[k]
    groups = mix(groups)
    # index of the smallest group among the next 1, 2, 4, ... and finally among ``span``
    low, width = np.arange(len(groups)), 1
    while width < span:
        step = min(width, span - width)
        a, b = low[:len(low) - step], low[step:]
        low, width = np.where(groups[a] <= groups[b], a, b), width + step
    text = np.searchsorted(first, np.arange(n), side="right")
    inside = np.arange(n) + length <= first[np.minimum(text, len(first) - 1)]
    new = np.ones(n, bool)
    new[1:] = (low[1:n] != low[:n - 1]) | (text[1:] != text[:-1]) | ~inside[:-1]
    start = np.flatnonzero(new & inside)
    stop = np.flatnonzero(inside & np.append(new[1:] | ~inside[1:], True))
    return start, stop + length, groups[low[start]].view(np.int64)


def placed_stretches(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Words of some texts and the start, end, group, text and place of their stretches."""
    words, first = word_hashes(data, offsets, keep_case=True)
    start, end, group = stretches(words, first, length)
    text = np.searchsorted(first, start, side="right") - 1
    return words, start, end, group, text, (start - first[text]) << PLACE_BITS | (end - start)


def text_cuts(docs: DataFrame, length: int) -> DataFrame:
    """(doc_id, print, cuts) of every text with a window; a cut is a stretch's group, content hash and place."""
    schema = "doc_id long, print long, cuts array<struct<group:bigint,content:bigint,place:bigint>>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_batches(batches, "text"):
            words, start, end, group, text, place = placed_stretches(rows, data, offsets, length)
            content = range_hashes(words, start, end).view(np.int64)
            bounds = np.searchsorted(text, np.arange(rows.num_rows + 1))
            cuts = pa.StructArray.from_arrays([pa.array(group), pa.array(content), pa.array(place)], ["group", "content", "place"])
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), rows.column("print"), pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), cuts)],
                                             ["doc_id", "print", "cuts"])

    return docs.mapInArrow(run, schema).where(F.size("cuts") > 0)


def of_groups(cuts: DataFrame, groups: DataFrame) -> DataFrame:
    """The cuts of the given groups, and perhaps some others."""
    bits = cuts.sparkSession.sparkContext.broadcast(packed_bits(groups, "group"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(marked(bits.value, batch.column("group").to_numpy().view(_U))))

    return cuts.mapInArrow(run, cuts.schema)


class FmIndex:
    """Counts occurrences of patterns in a sequence of small whole numbers by backward search.

    The Burrows-Wheeler transform is a wavelet matrix: one bit vector per binary
    digit of a symbol, packed into 64-bit words with the ones before each word counted.
    """

    def __init__(self, text: np.ndarray, reach: int):
        n = len(text)
        order = suffix_order(text, reach)
        column = text[order - 1]
        self.digits = range(max(int(text.max()).bit_length(), 1) - 1, -1, -1)
        self.size, self.levels = n, []
        symbols, at = np.arange(int(text.max()) + 1), np.zeros(int(text.max()) + 1, np.int64)
        for d in self.digits:
            bits = (column >> d & 1).astype(bool)
            packed = np.zeros(n // 64 + 1, _U)
            packed.view(np.uint8)[:(n + 7) // 8] = np.packbits(bits, bitorder="little")
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(packed[:-1]), dtype=np.int64)])
            self.levels.append((packed, before, n - int(bits.sum())))
            at = self._step(at, symbols >> d & 1, self.levels[-1])
            column = np.concatenate([column[~bits], column[bits]])
        smaller = np.concatenate([[0], np.cumsum(np.bincount(text))[:-1]])
        self.shift = smaller - at

    @staticmethod
    def _step(at: np.ndarray, bit: np.ndarray, level: tuple[np.ndarray, np.ndarray, int]) -> np.ndarray:
        packed, before, zeros = level
        word = at >> 6
        ones = before[word] + np.bitwise_count(packed[word] & ((_U(1) << (at & 63).astype(_U)) - _U(1)))
        return np.where(bit == 1, zeros + ones, at - ones)

    def extend(self, at: np.ndarray, symbol: np.ndarray) -> np.ndarray:
        """Bounds of the suffixes that start with ``symbol`` and go on as those within the bounds ``at``."""
        for d, level in zip(self.digits, self.levels):
            at = self._step(at, symbol >> d & 1, level)
        return at + self.shift[symbol]


def suffix_order(text: np.ndarray, reach: int) -> np.ndarray:
    """Starts of all suffixes, sorted by their first ``reach`` symbols at least."""
    n = len(text)
    rank, width = text.astype(np.int64), 1
    while True:
        key = rank * (n + 1)
        key[:-width] += rank[width:] + 1
        order = np.argsort(key, kind="stable")
        new = np.concatenate([[0], key[order[1:]] != key[order[:-1]]])
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(new)
        width *= 2
        if width >= min(reach, n) or new.sum() == n - 1:
            return order


def unmatched(index: FmIndex, text: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Reads each text[start:end] from its end while it occurs twice; the position where that stops, or start - 1."""
    at, out = end.copy(), start - 1
    low, high = np.zeros(len(start), np.int64), np.full(len(start), index.size)
    live = np.arange(len(start))
    while len(live):
        at[live] -= 1
        symbol = text[at[live]]
        both = index.extend(np.concatenate([low[live], high[live]]), np.concatenate([symbol, symbol]))
        low[live], high[live] = both[:len(live)], both[len(live):]
        once = high[live] - low[live] < 2
        out[live[once]] = at[live[once]]
        live = live[~once & (at[live] > start[live])]
    return out


def repeated_parts(index: FmIndex, text: np.ndarray, start: np.ndarray, end: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(stretch, from, to): the longest parts of at least ``length`` symbols of each text[start:end] that occur twice."""
    own, begin, upto = [], [], []
    live, at = np.arange(len(start)), start.copy()
    while True:
        live = live[at[live] + length <= end[live]]
        if not len(live):
            break
        stop = unmatched(index, text, at[live], at[live] + length)
        # no window that holds the part read so far repeats, so the next one starts behind it
        hit = live[stop < at[live]]
        miss = stop >= at[live]
        at[live[miss]] = stop[miss] + 1
        # how far the match goes on: the whole rest is tried first, then halves
        sure, most = at[hit] + length, end[hit].copy()
        tried = most.copy()
        while len(open_ := np.flatnonzero(sure < most)):
            good = unmatched(index, text, at[hit[open_]], tried[open_]) < at[hit[open_]]
            sure[open_[good]] = tried[open_[good]]
            most[open_[~good]] = tried[open_[~good]] - 1
            tried = (sure + most + 1) // 2
        own.append(hit)
        begin.append(at[hit].copy())
        upto.append(sure)
        at[hit] = sure - length + 1
    return tuple(np.concatenate(x) if x else np.empty(0, np.int64) for x in (own, begin, upto))


def shard_parts(length: int):
    """Function for whole shards: the repeated parts of each stretch, as (group, content, start, end)."""
    def run(table: pa.Table) -> Iterator[pa.RecordBatch]:
        bounds = group_bounds(table)
        for lo, hi in zip(bounds[:-1], bounds[1:]):
            shard = table.slice(lo, hi - lo)
            group, content = (shard.column(c).to_numpy() for c in ("group", "content"))
            # a stretch comes once, however often the row of its document was repeated
            one = np.unique(np.stack([group, content]), axis=1, return_index=True)[1]
            words = [np.frombuffer(w.as_buffer(), dtype=np.uint64) for w in shard.column("words").take(pa.array(one))]
            group, content = group[one], content[one]
            # a zero ends each stretch
            size = np.array([len(w) for w in words])
            ends = np.cumsum(size + 1) - 1
            symbols = np.unique(np.concatenate(words), return_inverse=True)[1]
            text = np.zeros(ends[-1] + 1, np.int64)
            inner = np.ones(len(text), bool)
            inner[ends] = False
            text[inner] = symbols + 1
            index = FmIndex(text, int(size.max()) + 1)
            start = ends - size
            own, begin, upto = repeated_parts(index, text, start, ends, length)
            yield pa.RecordBatch.from_arrays([pa.array(group[own]), pa.array(content[own]), pa.array(begin - start[own]), pa.array(upto - start[own])],
                                             ["group", "content", "start", "end"])

    return run


def place_names(doc_id: np.ndarray, text: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Hash of each place in a text of a document."""
    return mix(sum(x.view(_U) * step for x, step in zip((doc_id, text, place), _STEPS)))


def stretch_words(docs: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """(group, content, words) of the stretches at the wanted places (doc_id, print, place), and perhaps of some others.

    The texts are cut again, which costs less than moving them to their wanted places.
    """
    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = place_names(*(batch.column(c).to_numpy() for c in ("doc_id", "print", "place")))
            yield pa.RecordBatch.from_arrays([pa.array(names.view(np.int64))], ["name"])

    places = wanted.select("doc_id", "print", "place").mapInArrow(named, "name long")
    bits = docs.sparkSession.sparkContext.broadcast(packed_bits(places, "name"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_batches(batches, "text"):
            words, start, end, group, text, place = placed_stretches(rows, data, offsets, length)
            doc_id, prints = (rows.column(c).to_numpy()[text] for c in ("doc_id", "print"))
            at = np.flatnonzero(marked(bits.value, place_names(doc_id, prints, place)))
            content = range_hashes(words, start[at], end[at]).view(np.int64)
            own = pa.array([words[a:b].tobytes() for a, b in zip(start[at], end[at])], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(group[at]), pa.array(content), own], ["group", "content", "words"])

    return docs.mapInArrow(run, "group long, content long, words binary")


def counted_windows(words: DataFrame, length: int) -> DataFrame:
    """(group, content, start, end) of the windows that occur twice, by counting the hashes of all of them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [np.frombuffer(w.as_buffer(), dtype=np.uint64) for w in batch.column("words")]
            if not own:
                continue
            sizes = np.array([len(w) - length + 1 for w in own])
            ends = np.cumsum([len(w) for w in own])
            row = np.repeat(np.arange(len(own)), sizes)
            at = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            start = at + np.repeat(np.concatenate([[0], ends[:-1]]), sizes)
            window = range_hashes(np.concatenate(own), start, start + length).view(np.int64)
            yield pa.RecordBatch.from_arrays([*(batch.column(c).take(pa.array(row)) for c in ("group", "content")), pa.array(at), pa.array(window)],
                                             ["group", "content", "start", "window"])

    windows = words.dropDuplicates(["group", "content"]).mapInArrow(run, "group long, content long, start long, window long")
    windows = checkpointed(windows)
    often = windows.groupBy("group", "window").agg(F.count("*").alias("times")).where("times > 1").select("group", "window")
    return windows.join(often, ["group", "window"]).select("group", "content", "start", (F.col("start") + length).alias("end"))


def repeated_ranges(docs: DataFrame, length: int = LENGTH, shard_stretches: int = SHARD_STRETCHES) -> DataFrame:
    """(doc_id, print, ranges): the word ranges of each text that windows with an equal one elsewhere cover."""
    cuts = checkpointed(text_cuts(docs, length))
    each = cuts.select("doc_id", "print", F.inline("cuts"))
    groups = each.groupBy("group").agg(F.count("*").alias("times"), F.min("content").alias("a"), F.max("content").alias("b")).where("times > 1")
    groups = checkpointed(groups.select("group", (F.col("a") != F.col("b")).alias("differ")))
    shared = checkpointed(of_groups(each, groups).join(groups, "group"))
    begin, size = F.shiftright("place", PLACE_BITS), F.col("place").bitwiseAND((1 << PLACE_BITS) - 1)
    whole = shared.where("not differ").select("doc_id", "print", begin.alias("start"), (begin + size).alias("end"))

    found = (shared.where("differ").groupBy("group", "content")
             .agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "print", "place")).alias("at")).select("group", "content", "n", "at.*"))
    found = checkpointed(found)
    crowded = checkpointed(found.groupBy("group").count().where(F.col("count") > shard_stretches).select("group"))
    words = checkpointed(stretch_words(docs, found, length))
    n_shards = max(1, -(-found.count() // shard_stretches))
    shards = words.join(small_side(crowded), "group", "left_anti").withColumn("shard", F.pmod(F.xxhash64("group"), F.lit(n_shards)))
    parts = per_group(shards, ["shard"], shard_parts(length), "group long, content long, start long, end long")
    parts = parts.unionByName(counted_windows(words.join(small_side(crowded), "group", "left_semi"), length))
    # a stretch that occurs more than once repeats as a whole
    parts = parts.unionByName(found.where("n > 1").select("group", "content", F.lit(0).cast("long").alias("start"), size.alias("end")))
    parts = parts.groupBy("group", "content").agg(F.collect_set(F.struct("start", "end")).alias("parts"))
    inner = (shared.where("differ").join(parts, ["group", "content"])
             .select("doc_id", "print", begin.alias("from"), F.inline("parts"))
             .select("doc_id", "print", (F.col("from") + F.col("start")).alias("start"), (F.col("from") + F.col("end")).alias("end")))
    return whole.unionByName(inner).groupBy("doc_id", "print").agg(F.collect_set(F.struct("start", "end")).alias("ranges"))


def without_repeats(docs: DataFrame, length: int = LENGTH, shard_stretches: int = SHARD_STRETCHES) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed, kept_sha256, kept.

    Words are runs of characters other than spaces, tabs and line breaks, taken as
    they are.  A word goes if one of the windows of ``length`` words that cover it
    starts anywhere else, too, also in the same document; ``kept`` holds the
    others, joined by one space, and ``kept_sha256`` its SHA-256.  Repeated rows
    repeat each other's text.  Null and empty texts have no words, an empty table
    gives an empty result, and other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    rows = rows.withColumn("print", F.xxhash64("text"))
    named = rows.withColumn("doc_id", F.coalesce("doc_id", F.lit(-1).cast("long")))
    ranges = checkpointed(repeated_ranges(named, length, shard_stretches))
    key = (F.coalesce(F.col("doc_id"), F.lit(-1).cast("long")) == F.col("_id")) & (F.col("print") == F.col("_print"))
    both = rows.join(ranges.select(F.col("doc_id").alias("_id"), F.col("print").alias("_print"), "ranges"), key, "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, gone, prints, kept = [], [], [], []
            for text, ranges in zip(batch.column("text"), batch.column("ranges")):
                words = text.as_py().encode().split()
                counts.append(len(words))
                if ranges.is_valid:
                    edge = np.zeros(len(words) + 1, np.int64)
                    flat = ranges.values
                    np.add.at(edge, flat.field("start").to_numpy(), 1)
                    np.add.at(edge, flat.field("end").to_numpy(), -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(edge[:-1]) == 0)]
                gone.append(counts[-1] - len(words))
                kept.append(b" ".join(words))
                prints.append(hashlib.sha256(kept[-1]).hexdigest())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(gone, pa.int64()), pa.array(prints, pa.string()),
                                              pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "kept_sha256", "kept"])

    return both.select("doc_id", "text", "ranges").mapInArrow(run, "doc_id long, n_words long, n_removed long, kept_sha256 string, kept string")
