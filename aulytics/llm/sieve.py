"""A Bloom filter of hashes that tasks use to drop rows before a shuffle.

It lets through everything it holds and little else, so what follows must be right for other rows too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest filter (8 bytes a block, 4 hashes in each; beyond that the blocks fill up and let more through).
MAX_SIEVE_BLOCKS = 8_000_000


def _sieve_places(tokens: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    bits = np.zeros_like(tokens)
    for k in range(4):
        bits |= np.uint64(1) << ((tokens >> np.uint64(6 * k)) & np.uint64(63))
    return (tokens >> np.uint64(24)) % np.uint64(blocks), bits


def may_hold(sieve: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Whether a Bloom filter of 64-bit blocks may hold the hashes; never false for one that it holds."""
    block, bits = _sieve_places(tokens, len(sieve))
    return (sieve[block] & bits) == bits


def build_sieve(tokens: DataFrame) -> np.ndarray:
    """A Bloom filter of the stored column of hashes ``tokens``."""
    blocks = min(tokens.count() // 4 + 1, MAX_SIEVE_BLOCKS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block, bits = _sieve_places(batch.column(0).to_numpy().view(np.uint64), blocks)
            yield pa.RecordBatch.from_arrays([pa.array(block.view(np.int64)), pa.array(bits.view(np.int64))], ["block", "bits"])

    found = tokens.mapInArrow(run, "block long, bits long").groupBy("block").agg(F.bit_or("bits").alias("bits")).toArrow()
    out = np.zeros(blocks, np.uint64)
    out[found["block"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return out
