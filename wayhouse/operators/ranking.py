"""Exact row numbers and quantiles without sorting a whole table or group in a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    expr,
    greatest,
    lit,
    spark_partition_id,
    struct,
    when,
)

from wayhouse.functions.nulls import all_not_null
from wayhouse.session import materialize


def with_row_numbers(
    df: DataFrame,
    order_by: Sequence[Column | str],
    group_by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Add ``position``, the 1-based row number within the group, and ``group_rows``, the group size.

    A row with a ``weight`` counts as that many rows and gets the row number of the last one.
    ``order_by`` must be unique within a group, and the ``group_by`` columns must not be null.

    Rows are range-partitioned evenly, regardless of group sizes. Each range numbers its own rows,
    and only one total per range and group is exchanged to compute the offsets.
    """
    range_partitioned = df.repartitionByRange(*group_by, *order_by).select(
        "*",
        spark_partition_id().alias("_range"),
        (col(weight) if weight else lit(1)).alias("_weight"),
        struct(lit(0), *group_by).alias("_group"),
    )
    range_partitioned = materialize(range_partitioned, "ranges")
    group_window = Window.partitionBy("_group")
    offsets = (
        range_partitioned.groupBy("_group", "_range")
        .agg(F.sum("_weight").alias("_rows"))
        .select(
            "_group",
            "_range",
            (F.sum("_rows").over(group_window.orderBy("_range")) - col("_rows")).alias(
                "_offset"
            ),
            F.sum("_rows").over(group_window).alias("group_rows"),
        )
    )
    running_window = Window.partitionBy("_group", "_range").orderBy(*order_by)
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    position = col("_offset") + F.sum("_weight").over(running_window)
    return range_partitioned.join(offsets, ["_group", "_range"]).select(
        *df.columns, position.alias("position"), "group_rows"
    )


def exact_quantiles(
    df: DataFrame,
    value_column: str,
    group_by: Sequence[str],
    fractions: Mapping[str, tuple[int, int]],
) -> DataFrame:
    """Return ``group_rows`` and one quantile column per named fraction, such as ``{"median": (1, 2)}``, for each group.

    For n values in ascending order, the a/b quantile is the value at position ceil(n * a / b). Equal
    values are aggregated first, so a frequent value takes only one row.
    """
    value_counts = (
        df.filter(all_not_null(value_column))
        .groupBy(*group_by, value_column)
        .agg(count("*").alias("_count"))
    )
    ranked = with_row_numbers(value_counts, [value_column], group_by, weight="_count")
    quantiles = [
        F.min(
            when(
                col("position") * denominator >= col("group_rows") * numerator,
                col(value_column),
            )
        ).alias(name)
        for name, (numerator, denominator) in fractions.items()
    ]
    return ranked.groupBy(*group_by).agg(
        F.max("group_rows").alias("group_rows"), *quantiles
    )


def ntile_from_row_number(num_tiles: int) -> Column:
    """Compute ``ntile`` from the ``with_row_numbers`` columns. Tile sizes differ by at most one, larger tiles first."""
    base_size = expr(f"group_rows div {num_tiles}")
    num_large_tiles = col("group_rows") % num_tiles
    row_index = col("position") - 1
    in_large_tile = row_index < num_large_tiles * (base_size + 1)
    tile_index = when(
        in_large_tile, call_function("div", row_index, base_size + 1)
    ).otherwise(
        call_function("div", row_index - num_large_tiles, greatest(base_size, lit(1)))
    )
    return (tile_index + 1).cast("int")
