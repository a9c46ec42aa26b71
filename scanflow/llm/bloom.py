"""A blocked Bloom filter of 64-bit hashes with a fixed limit on its size.

One half of a hash picks a block of 256 bits, the other sets one bit in each of
the block's eight words. The filter never misses a member; what it lets through
by chance is for an exact join to remove.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORDS = 8  # 32-bit words in a block
# Odd multipliers that pick the bit of each word: powers of one odd constant.
SALTS = np.array([pow(0x9E3779B1, i + 1, 1 << 32) for i in range(WORDS)], dtype=np.uint32)


def _bits(hashes: np.ndarray, n_blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Block number and one mask per word for each hash."""
    h = hashes.astype(np.int64).view(np.uint64)
    block = ((h >> np.uint64(32)) * np.uint64(n_blocks)) >> np.uint64(32)
    low = (h & np.uint64(0xFFFFFFFF)).astype(np.uint32)
    return block.astype(np.int64), np.uint32(1) << ((low[:, None] * SALTS) >> np.uint32(27))


def build(hashes: DataFrame, max_bytes: int = 32 << 20) -> np.ndarray:
    """The filter of the one long column of ``hashes``: an array of (blocks, 8) words.

    It has about 16 bits for each hash and never more than ``max_bytes``; beyond
    that only more strangers pass.
    """
    n_blocks = int(min(max(1, hashes.count() // 16), max_bytes // (4 * WORDS)))

    def masks(batches):
        for pdf in batches:
            block, mask = _bits(pdf["h"].to_numpy(), n_blocks)
            yield pd.DataFrame({"block": block} | {f"w{i}": mask[:, i].astype(np.int64) for i in range(WORDS)})

    schema = "block long, " + ", ".join(f"w{i} long" for i in range(WORDS))
    merged = (hashes.toDF("h").mapInPandas(masks, schema)
              .groupBy("block").agg(*[F.bit_or(f"w{i}").alias(f"w{i}") for i in range(WORDS)]).toPandas())
    out = np.zeros((n_blocks, WORDS), dtype=np.uint32)
    out[merged["block"]] = merged.drop(columns="block").to_numpy().astype(np.uint32)
    return out


def may_hold(bloom: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes may be members."""
    block, mask = _bits(hashes, len(bloom))
    return ((bloom[block] & mask) == mask).all(axis=1)


def join_few(rows: DataFrame, few: DataFrame, key: str) -> DataFrame:
    """Inner join of wide ``rows`` with a table that names some of their keys.

    Rows whose key the filter rules out are dropped where they are read, so only
    the others are shuffled.
    """
    bloom = build(few.select(F.xxhash64(key)))

    @F.pandas_udf("boolean")
    def may_be_there(hashes: pd.Series) -> pd.Series:
        return pd.Series(may_hold(bloom, hashes.to_numpy()))

    return rows.where(may_be_there(F.xxhash64(key))).join(few, key)
