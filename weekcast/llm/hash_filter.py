"""Filters of hashes: which of very many rows may matter, told by a table of bits of fixed size.

A hash that was put in is always found.  With very many of them others are found,
too, so a filter saves less then, and whoever needs to be sure checks what it lets through.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

FILTER_BITS = 27
BLOCK_BITS = 13


def packed_bits(hashes: DataFrame, column: str) -> np.ndarray:
    """A bit for every 64-bit hash of a column, packed into 2 ** FILTER_BITS bits."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = []
            for bits in batch.column("bits"):
                own = np.zeros(1 << BLOCK_BITS, bool)
                own[bits.values.to_numpy()] = True
                packed.append(np.packbits(own).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("block"), pa.array(packed, pa.binary())], ["block", "bits"])

    place = hashes.select(F.shiftrightunsigned(column, 64 - FILTER_BITS).alias("bit"))
    blocks = place.groupBy(F.shiftright("bit", BLOCK_BITS).alias("block")).agg(F.collect_set(F.col("bit").bitwiseAND((1 << BLOCK_BITS) - 1)).alias("bits"))
    packed = np.zeros((1 << FILTER_BITS - BLOCK_BITS, 1 << BLOCK_BITS - 3), np.uint8)
    for row in blocks.mapInArrow(pack, "block long, bits binary").toLocalIterator():
        packed[row["block"]] = np.frombuffer(row["bits"], np.uint8)
    return packed.ravel()


def marked(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the bit of each hash is set."""
    at = (hashes >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
    return (bits[at >> 3] >> (7 - (at & 7)) & 1).astype(bool)
