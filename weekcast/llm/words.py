"""Hashes of words and word shingles, computed over whole Arrow batches at once.

A word is a run of bytes outside space, tab, line feed, vertical tab, form feed
and carriage return; A-Z count as a-z.  Everything works on the UTF-8 bytes of
many texts together, so the cost per word is a few vector operations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE = 5
SLICE_BYTES = 250_000

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_STEPS = np.array([pow(0xD6E8FEB86659FD93, k + 1, 1 << 64) for k in range(SHINGLE)], dtype=_U)

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_NO_LETTER = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_EXACT = np.arange(1, 257, dtype=_U)
_LOWER = _EXACT.copy()
_LOWER[65:91] += _U(32)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every input bit."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def text_slices(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets of each row) for slices of about ``SLICE_BYTES``.

    Nulls count as empty.  A longer text makes a slice of its own.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, side="right")) - 1)
        end = min(end, len(texts))
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def word_bounds(data: np.ndarray, offsets: np.ndarray, between: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word of some texts; ``between`` marks the byte values that separate words."""
    inside = ~between[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    before, after = np.append(False, inside[:-1]), np.append(inside[1:], False)
    return np.flatnonzero(inside & (~before | edge[:-1])), np.flatnonzero(inside & (~after | edge[1:])) + 1


def word_hashes(data: np.ndarray, offsets: np.ndarray, letters_only: bool = False, keep_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of some texts, and the index of each text's first word (one more entry at the end).

    With ``letters_only`` ASCII characters other than letters and digits separate words, too.
    With ``keep_case`` A-Z differ from a-z.
    """
    n = len(data)
    if n == 0:
        return np.empty(0, _U), np.zeros(len(offsets), np.int64)
    starts, ends = word_bounds(data, offsets, _NO_LETTER if letters_only else _IS_SPACE)
    return byte_hashes(data, starts, ends, keep_case), np.searchsorted(starts, offsets)


def byte_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, keep_case: bool = False) -> np.ndarray:
    """Hash of each data[start:end]; there is at least one byte."""
    n = len(data)
    powers = np.full(n, _U(_BASE))
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    total = np.zeros(n + 1, dtype=_U)
    np.cumsum((_EXACT if keep_case else _LOWER)[data] * powers, out=total[1:])
    back = np.full(n, _U(_INVERSE))
    back[0] = 1
    np.multiply.accumulate(back, out=back)
    return mix((total[ends] - total[starts]) * back[starts])


def shingle_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every five-word shingle of some texts, and the index of each text's first shingle.

    A text of one to four words has one shingle, its whole word sequence; repeats are kept.
    """
    words, first = word_hashes(data, offsets)
    count = np.diff(first)
    shingles = np.where(count >= SHINGLE, count - SHINGLE + 1, np.minimum(count, 1))
    bounds = np.zeros(len(first), dtype=np.int64)
    np.cumsum(shingles, out=bounds[1:])
    # position of each shingle's first word: its own index plus the words that earlier texts end with
    at = np.arange(bounds[-1]) + np.repeat(first[:-1] - bounds[:-1], shingles)
    length = np.repeat(np.minimum(count, SHINGLE), shingles)
    padded = np.concatenate([words, np.zeros(SHINGLE, _U)])
    out = length.astype(_U)
    for k in range(SHINGLE):
        part = padded[at + k] * _STEPS[k]
        out += part if k == 0 else np.where(length > k, part, _U(0))
    return mix(out), bounds


def text_batches(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """(rows, bytes, offsets) for every slice of the batches' text column."""
    for batch in batches:
        for row, end, data, offsets in text_slices(batch.column(column)):
            yield batch.slice(row, end - row), data, offsets
