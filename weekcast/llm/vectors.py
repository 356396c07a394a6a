"""Vectors of a list column as matrices, and as binary columns between stages."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def usable_vectors(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(rows, lengths, values): the rows whose vector has components, all of them finite, and all their components in a row."""
    column = column.cast(pa.large_list(pa.float64()))
    length = np.nan_to_num(np.asarray(pc.list_value_length(column).to_numpy(zero_copy_only=False), dtype=np.float64)).astype(np.int64)
    values = column.flatten().to_numpy(zero_copy_only=False)
    owner = np.repeat(np.arange(len(column)), length)
    bad = np.zeros(len(column), dtype=bool)
    bad[owner[~np.isfinite(values)]] = True
    good = (length > 0) & ~bad
    return np.flatnonzero(good), length[good], values[good[owner]]


def as_binary(matrix: np.ndarray) -> pa.Array:
    """One binary value per row of a matrix."""
    rows, width = matrix.shape[0], matrix.shape[1] * matrix.itemsize
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(width), rows, [None, pa.py_buffer(np.ascontiguousarray(matrix))]).cast(pa.binary())


def as_matrix(column: pa.ChunkedArray | pa.Array, dtype: type) -> np.ndarray:
    """The matrix whose rows a binary column holds; all rows have the same width."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.empty((0, 0), dtype)
    width = len(column[0].as_buffer()) // np.dtype(dtype).itemsize
    offsets = np.frombuffer(column.buffers()[1], np.int32)
    start, end = offsets[column.offset], offsets[column.offset + len(column)]
    return np.frombuffer(column.buffers()[2], np.uint8)[start:end].view(dtype).reshape(len(column), width)
