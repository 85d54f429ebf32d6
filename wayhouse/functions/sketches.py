"""Mergeable HyperLogLog sketches for approximate distinct counts in bounded memory."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    when,
    xxhash64,
)

# 2^14 registers: at most 16 KB per sketch, and a standard error of 0.8%.
SKETCH_LG_CONFIG_K = 14


def distinct_sketch(column: str) -> Column:
    """Aggregate the non-null values of a column of any type, including empty strings, into an HLL sketch."""
    return hll_sketch_agg(
        when(col(column).isNotNull(), xxhash64(column)), SKETCH_LG_CONFIG_K
    )


def estimate_distinct_count(sketch_column: str) -> Column:
    """Union a group's HLL sketches and estimate the distinct count."""
    return hll_sketch_estimate(hll_union_agg(sketch_column))
