"""A blocked Bloom filter of bounded size, built on the executors and shared with them.

Every key sets one bit in each of the eight words of a single block, so a test
touches one cache line. A filter that is full only passes more keys that it
doesn't hold; callers remove those with an exact join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORDS = 8
KEYS_PER_BLOCK = 16
MAX_BLOCKS = 1 << 17  # 4 MB
# Odd multipliers that pick the bit in each word.
SALTS = np.array([0x47B6137B, 0x44974D91, 0x8824AD5B, 0xA2B7289D, 0x705495C7, 0x2DF1424B, 0x9EFC4947, 0x5C6BFB31], dtype=np.uint32)


def bits(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Each hash's block, and the bit it sets in each word."""
    hashes = hashes.astype(np.int64).view(np.uint64)
    block = ((hashes >> np.uint64(32)) % np.uint64(blocks)).astype(np.int64)
    low = (hashes & np.uint64(0xFFFFFFFF)).astype(np.uint32)
    return block, np.uint32(1) << (low[:, None] * SALTS >> np.uint32(27))


def build_filter(keys: DataFrame) -> np.ndarray:
    """A filter of the distinct values of the long column `hash`: words by block."""
    blocks = min(MAX_BLOCKS, max(1, -(-keys.count() // KEYS_PER_BLOCK)))
    names = [f"w{i}" for i in range(WORDS)]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block, words = bits(batch.column(0).to_numpy(zero_copy_only=False), blocks)
            yield pa.RecordBatch.from_arrays([pa.array(block), *(pa.array(words[:, i].astype(np.int64)) for i in range(WORDS))], names=["block", *names])

    placed = keys.select("hash").mapInArrow(place, "block long, " + ", ".join(f"{n} long" for n in names))
    # One row for each block at most, so the driver gets a bounded number of them.
    rows = placed.groupBy("block").agg(*(F.bit_or(n).alias(n) for n in names)).collect()
    out = np.zeros((blocks, WORDS), dtype=np.uint32)
    for row in rows:
        out[row[0]] = row[1:]
    return out


def may_hold(words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash may be in the filter."""
    if not len(hashes):
        return np.zeros(0, dtype=bool)
    block, wanted = bits(hashes, len(words))
    return ((words[block] & wanted) == wanted).all(axis=1)
