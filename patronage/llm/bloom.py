"""Blocked Bloom filters over integer keys, one per shard, small enough to broadcast.

A key sets four bits of one 64-bit block, so a test reads a single block. Spark
builds the blocks with a grouped ``bit_or``; the driver receives at most
``MOST_BLOCKS`` of them. Beyond that size a filter lets more keys pass by
mistake, but never stops one that was put in.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_BLOCKS = 1 << 22
BITS_PER_KEY = 16
_BITS = (0, 6, 12, 18)


@dataclass
class ShardedBloom:
    """The blocks of all shards in one array; shard ``i`` has ``sizes[i]`` blocks from ``firsts[i]``."""

    firsts: np.ndarray
    sizes: np.ndarray
    blocks: np.ndarray

    def may_hold(self, shards: np.ndarray | int, keys: np.ndarray) -> np.ndarray:
        """Whether each key may be in its shard; False is certain. Keys are below 2 ** 63."""
        place, rest = keys % self.sizes[shards], keys // self.sizes[shards]
        block = self.blocks[self.firsts[shards] + place]
        found = np.ones(len(keys), bool)
        for bit in _BITS:
            found &= (block >> (rest >> bit & 63) & 1).astype(bool)
        return found


def build(keys: DataFrame, shards: int) -> ShardedBloom:
    """Filters for ``keys`` (shard int from 0 to ``shards`` - 1, key bigint from 0), which should be saved: it is read twice."""
    counts = np.zeros(shards)
    for shard, count in keys.groupBy("shard").count().collect():
        counts[shard] = count
    wanted = counts * BITS_PER_KEY / 64
    sizes = np.maximum(1, wanted * min(1, (MOST_BLOCKS - shards) / max(1, wanted.sum()))).astype(np.int64)
    firsts = sizes.cumsum() - sizes
    size, first = (F.get(F.lit(values.tolist()), F.col("shard")) for values in (sizes, firsts))
    placed = keys.select((first + F.col("key") % size).alias("block"), "key", size.alias("size")) \
        .select("block", F.expr("key div size").alias("rest"))
    mask = F.lit(0).cast("bigint")
    for bit in _BITS:
        place = F.shiftright("rest", bit).bitwiseAND(F.lit(63)).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("bigint"), place))
    built = placed.groupBy("block").agg(F.bit_or(mask).alias("bits")).toArrow()
    blocks = np.zeros(sizes.sum(), np.int64)
    blocks[built["block"].to_numpy()] = built["bits"].to_numpy()
    return ShardedBloom(firsts, sizes, blocks)
