"""Packing of token ids into matrices of fixed-length rows, with little padding and nothing cut off.

Texts longer than a row are split into full rows and a rest.  Rests and shorter
texts are packed by best-fit decreasing: the largest first, each into the row
with the least room that still takes it.  A segment tree over the free lengths
finds that row in a few steps.  A task packs its texts in groups of about
``GROUP_TOKENS`` tokens, so neither memory nor packing time grows with the input,
and no token is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from weekcast.llm.pieces import in_parts, loaded, read_model

ROW_TOKENS = 2048
MATRIX_ROWS = 64
GROUP_TOKENS = 2_000_000
END_OF_TEXT = 2
PADDING = 0


class FreeRows:
    """Open rows by the room they have left; finds the tightest one with enough room."""

    def __init__(self, room: int):
        self.leaf = 1 << (room + 1).bit_length()
        self.count = [0] * (2 * self.leaf)
        self.rows: dict[int, list[int]] = {}

    def add(self, room: int, row: int) -> None:
        self.rows.setdefault(room, []).append(row)
        node = self.leaf + room
        while node:
            self.count[node] += 1
            node >>= 1

    def take(self, size: int) -> tuple[int, int] | None:
        """(room, row) of the open row with the least room of at least ``size``, which is then no longer open."""
        node = self.leaf + size
        if not self.count[node]:
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaf:
                node = 2 * node + (not self.count[2 * node])
        room = node - self.leaf
        while node:
            self.count[node] -= 1
            node >>= 1
        return room, self.rows[room].pop()


def best_fit_rows(sizes: np.ndarray, room: int) -> list[list[int]]:
    """The indices that go into each row, for sizes between 1 and ``room``."""
    rows, free = [], FreeRows(room)
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        found = free.take(size)
        if found is None:
            found = room, len(rows)
            rows.append([])
        rows[found[1]].append(i)
        if found[0] > size:
            free.add(found[0] - size, found[1])
    return rows


def matrices(doc_ids: list, ids: list[np.ndarray], row_tokens: int, matrix_rows: int, id_type: type) -> Iterator[dict]:
    """Packs some texts' ids; each dict is one matrix."""
    pieces = [(k, at) for k, x in enumerate(ids) for at in range(0, len(x), row_tokens)]
    sizes = np.array([min(row_tokens, len(ids[k]) - at) for k, at in pieces], np.int64)
    rows = best_fit_rows(sizes, row_tokens)
    for first in range(0, len(rows), matrix_rows):
        own = rows[first:first + matrix_rows]
        matrix = np.full((len(own), row_tokens), PADDING, id_type)
        lengths, segments = [], []
        for r, row in enumerate(own):
            at = 0
            for i in row:
                k, start = pieces[i]
                matrix[r, at:at + sizes[i]] = ids[k][start:start + sizes[i]]
                at += int(sizes[i])
                lengths.append(int(sizes[i]))
                segments.append({"doc_id": doc_ids[k], "start": start, "padding": False})
            if at < row_tokens:
                lengths.append(row_tokens - at)
                segments.append({"doc_id": None, "start": 0, "padding": True})
        ends = np.concatenate([[0], np.cumsum(lengths)])
        positions = np.arange(ends[-1]) - np.repeat(ends[:-1], lengths)
        yield {"n_rows": len(own), "row_tokens": row_tokens, "ids": matrix.tobytes(), "segment_ends": ends.tolist(),
               "positions": positions.astype(id_type).tobytes(), "segments": segments}


def pack_texts(docs: DataFrame, model_path: str, row_tokens: int = ROW_TOKENS, matrix_rows: int = MATRIX_ROWS) -> DataFrame:
    """One row per matrix of packed token ids, each text closed by an end-of-text id.

    ``ids`` is the matrix of ``n_rows`` x ``row_tokens`` little-endian unsigned
    integers of two bytes (four if the vocabulary or a row is larger than 65,536).
    ``segment_ends`` are the cumulative lengths of its segments from 0 on, over the
    rows one after the other; ``positions`` has the shape of ``ids`` and restarts at 0
    with each segment.  ``segments`` names for each the doc_id and the token of the
    text that it starts with, or that it is padding.  ``task`` and ``matrix`` identify
    the row.

    Null and empty texts are an end-of-text id only, repeated rows are packed one by
    one, an empty table gives no matrices, and other columns are ignored.
    """
    if row_tokens < 1:
        raise ValueError("row_tokens must be positive")
    proto = read_model(model_path)
    id_type = np.dtype("<u2") if max(loaded(proto).size, row_tokens) <= 1 << 16 else np.dtype("<u4")
    id_kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, task, made = loaded(proto), TaskContext.get().partitionId(), 0
        doc_ids, ids, tokens = [], [], 0

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal made, doc_ids, ids, tokens
            for m in matrices(doc_ids, ids, row_tokens, matrix_rows, id_type):
                yield pa.RecordBatch.from_pylist([{"task": task, "matrix": made} | m], schema)
                made += 1
            doc_ids, ids, tokens = [], [], 0

        schema = None
        for batch in batches:
            if schema is None:
                segment = pa.struct([("doc_id", batch.schema.field("doc_id").type), ("start", pa.int64()), ("padding", pa.bool_())])
                schema = pa.schema([("task", pa.int32()), ("matrix", pa.int32()), ("n_rows", pa.int32()), ("row_tokens", pa.int32()), ("ids", pa.binary()),
                                    ("segment_ends", pa.list_(pa.int32())), ("positions", pa.binary()), ("segments", pa.list_(segment))])
            for own_ids, texts in in_parts([batch]):
                doc_ids += own_ids.to_pylist()
                ids += [np.append(x, END_OF_TEXT).astype(id_type) for x in model.encode_all([t or "" for t in texts])]
                tokens += sum(len(x) for x in ids[-len(texts):])
                if tokens >= GROUP_TOKENS:
                    yield from flush()
        if ids:
            yield from flush()

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        run, "task int, matrix int, n_rows int, row_tokens int, ids binary, segment_ends array<int>, positions binary, "
             f"segments array<struct<doc_id:{id_kind},start:bigint,padding:boolean>>")
