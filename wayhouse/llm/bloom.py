"""Bloom filters built from DataFrame functions, used to exclude most rows of a table from a shuffle.

A filter is a table of 64-bit blocks. Each key hashes to one block and sets one bit in each 16-bit lane.
Only non-empty blocks are stored. A filter is capped at ``MAX_BLOCKS`` blocks (64 MB) so that it can be
broadcast. Above roughly 30 million keys the false positive rate rises, but results remain exact.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bit_xor,
    broadcast,
    col,
    count,
    expr,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
    zeroifnull,
)

from wayhouse.operators.joins import salted_join
from wayhouse.session import materialize

BITS_PER_KEY = 4
KEYS_PER_BLOCK = 4
MAX_BLOCKS = 1 << 22


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter.

    ``blocks`` has the columns ``block`` and ``bits``. ``size`` is the number of blocks, including empty
    ones, and is a power of two.
    """

    blocks: DataFrame
    size: int

    def split(self, df: DataFrame, key: Column | str) -> tuple[DataFrame, DataFrame]:
        """Split ``df``, without shuffling it, into rows whose key may be in the filter and rows whose key is not."""
        block_col, bits_col, hash_col = (
            f"{name}_{uuid.uuid4().hex}" for name in ("block", "bits", "digest")
        )
        filter_df = broadcast(self.blocks.toDF(block_col, bits_col))
        probed = df.withColumn(hash_col, xxhash64(key)).join(
            filter_df, _block_index(hash_col, self.size) == col(block_col), "left"
        )
        is_candidate = zeroifnull(bits_col).bitwiseAND(_bits(hash_col)) == _bits(
            hash_col
        )
        return probed.filter(is_candidate).drop(
            block_col, bits_col, hash_col
        ), probed.filter(~is_candidate).drop(block_col, bits_col, hash_col)


def build_key_filter(keys: DataFrame, max_blocks: int = MAX_BLOCKS) -> BloomFilter:
    """Build a Bloom filter from ``keys``, a materialized single-column DataFrame."""
    size = _compute_filter_size(keys.count() // KEYS_PER_BLOCK, max_blocks)
    return _merge_bit_masks(_compute_bit_masks(keys, size), size)


def build_duplicate_filter(
    keys: DataFrame, n_rows: int, max_blocks: int = MAX_BLOCKS
) -> BloomFilter:
    """Build a Bloom filter of the duplicate values in a single-column DataFrame of about ``n_rows`` rows.

    All values go into a counting filter that scales with the table and stays distributed across the
    executors. Each block stores the OR and XOR of its keys' bit masks and its key count, all of which
    support partial aggregation. A bit present in the OR but not the XOR is taken to be set twice. If that
    does not account for all keys, some bit was set more often, and all set bits in the block are treated
    as duplicates. Only the duplicate bits are merged into the returned filter.
    """
    block_stats = _compute_bit_masks(
        keys, _compute_filter_size(n_rows, 1 << 48)
    ).groupBy("block")
    block_stats = block_stats.agg(
        bit_or("bits").alias("any"),
        bit_xor("bits").alias("odd"),
        count("*").alias("keys"),
    )
    even_bits = col("any").bitwiseXOR(col("odd"))
    counts_match = bit_count("any") + bit_count(even_bits) == BITS_PER_KEY * col("keys")
    duplicate_masks = block_stats.select(
        "block", when(counts_match, even_bits).otherwise(col("any")).alias("bits")
    )
    duplicate_masks = materialize(
        duplicate_masks.filter(bit_count("bits") >= BITS_PER_KEY), "repeated-bits"
    )
    return _merge_bit_masks(
        duplicate_masks,
        _compute_filter_size(min(duplicate_masks.count(), n_rows), max_blocks),
    )


def bloom_prefilter(df: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """Keep the rows whose ``column`` is in the materialized ``keys``, with a false positive rate of about 1%."""
    keys = keys.toDF("key").select(col("key").cast(df.schema[column].dataType))
    return build_key_filter(keys).split(df, column)[0]


def bloom_anti_join(df: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """Run an exact anti join against the materialized ``keys``, shuffling only the rows that may match.

    A key that appears many times in ``keys`` is assumed to be skewed, and its rows are salted across tasks.
    """
    keys = keys.toDF("key").select(
        col("key").cast(df.schema[column].dataType).alias(column)
    )
    candidates, unmatched = build_key_filter(keys).split(df, column)
    match_col = f"listed_{uuid.uuid4().hex}"
    candidates = salted_join(
        candidates,
        keys.distinct().withColumn(match_col, lit(True)),
        [column],
        key_rows=keys,
    )
    return unmatched.unionByName(
        candidates.filter(col(match_col).isNull()).drop(match_col)
    )


def _compute_filter_size(n_blocks: int, max_blocks: int) -> int:
    return 1 << min(max(n_blocks - 1, 0).bit_length(), max_blocks.bit_length() - 1)


def _block_index(hash_col: str, size: int) -> Column:
    return shiftrightunsigned(hash_col, 4 * BITS_PER_KEY).bitwiseAND(size - 1)


def _bits(hash_col: str) -> Column:
    positions = (
        f"{16 * lane} + int(shiftright({hash_col}, {4 * lane}) & 15)"
        for lane in range(BITS_PER_KEY)
    )
    return reduce(
        Column.bitwiseOR, (expr(f"shiftleft(1L, {position})") for position in positions)
    )


def _compute_bit_masks(keys: DataFrame, size: int) -> DataFrame:
    hashes = keys.toDF("key").select(xxhash64("key").alias("digest"))
    return hashes.select(
        _block_index("digest", size).alias("block"), _bits("digest").alias("bits")
    )


def _merge_bit_masks(masks: DataFrame, size: int) -> BloomFilter:
    blocks = masks.groupBy(col("block").bitwiseAND(size - 1).alias("block")).agg(
        bit_or("bits").alias("bits")
    )
    return BloomFilter(blocks, size)
