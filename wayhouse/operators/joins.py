"""Joins that tolerate skewed keys."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    inline,
    isnull,
    last,
    lead,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    zeroifnull,
)
from pyspark.sql.types import AtomicType, StringType, StructField

from wayhouse.functions.nulls import all_not_null

# Any key outside the 1,000 most frequent accounts for less than 0.1% of the rows.
MAX_HOT_KEYS = 1000
ROWS_PER_SALT_BUCKET = 10_000
SALT_BUCKETS_PER_PARTITION = 4
MAX_BROADCAST_VERSIONS = 64

_BYTES_PER_VALUE = 8


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in bytes, which is negative if broadcasting is disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgt]?)b?", setting).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t"].index(unit)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the measured, uncompressed size of ``df`` is within the session's broadcast threshold."""

    def get_variable_width_bytes(field: StructField) -> Column:
        if isinstance(field.dataType, AtomicType) and not isinstance(
            field.dataType, StringType
        ):
            return lit(0)
        return coalesce(octet_length(col(field.name).cast("string")), lit(0))

    threshold = get_broadcast_threshold(df.sparkSession)
    if threshold < 0:
        return False
    row_bytes = sum(
        map(get_variable_width_bytes, df.schema),
        lit(_BYTES_PER_VALUE * (len(df.columns) + 1)).cast("bigint"),
    )
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= threshold


def null_safe_join_condition(
    left_alias: str, right_alias: str, key: Sequence[str]
) -> Column:
    """Build a null-safe equality condition on the ``key`` columns of two aliased DataFrames."""
    return reduce(
        and_,
        (
            col(f"{left_alias}.{name}").eqNullSafe(col(f"{right_alias}.{name}"))
            for name in key
        ),
    )


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def frequent_values(df: DataFrame, columns: Sequence[str]) -> dict[str, DataFrame]:
    """Return each column's most frequent values, with their approximate counts in ``_rows``.

    All columns are sketched in one pass, and only the sketches are shuffled. The results are small and materialized.
    """
    if not columns:
        return {}
    sketches = [
        f"approx_top_k({name}, {MAX_HOT_KEYS}, {10 * MAX_HOT_KEYS}) AS {name}"
        for name in columns
    ]
    top_values = df.sparkSession.createDataFrame(df.selectExpr(*sketches).toArrow())
    return {
        name: top_values.select(inline(name)).toDF(name, "_rows") for name in columns
    }


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "left",
    key_rows: DataFrame | None = None,
    rows_per_slice: int = ROWS_PER_SALT_BUCKET,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Run an inner or left join, salting the left side's hot keys (including null) to spread them across tasks.

    Left rows with a hot key are split into salt buckets, and the matching right rows are replicated to each.
    The salt is a hash of the row's content and its input partition ID, so exact duplicates are spread too,
    and a retried task assigns the same salts regardless of row order. Key frequencies come from ``key_counts``,
    or from ``key_rows`` if that is cheaper to scan than ``left``. They affect load balancing but never the result.
    """
    max_salt_buckets = SALT_BUCKETS_PER_PARTITION * int(
        left.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    hot_key_columns = [f"_hot_{name}" for name in on]
    if key_counts is None:
        key_counts = (
            (left if key_rows is None else key_rows)
            .groupBy(*on)
            .agg(count("*").alias("_rows"))
        )
    hot_keys = (
        key_counts.filter(col("_rows") > rows_per_slice)
        .orderBy(desc("_rows"), *on)
        .limit(MAX_HOT_KEYS)
        .select(
            *on,
            least(ceil(col("_rows") / rows_per_slice), lit(max_salt_buckets)).cast(
                "int"
            ),
        )
        .toDF(*hot_key_columns, "_slices")
    )
    is_hot = reduce(
        and_,
        (
            col(name).eqNullSafe(col(hot_name))
            for name, hot_name in zip(on, hot_key_columns)
        ),
    )
    salt = zeroifnull(pmod(F.hash(spark_partition_id(), *left.columns), "_slices"))
    all_salts = explode(sequence(lit(0), zeroifnull(col("_slices") - 1)))
    salted_left = left.join(broadcast(hot_keys), is_hot, "left").select(
        *left.columns, salt.alias("_slice")
    )
    replicated_right = right.join(broadcast(hot_keys), is_hot, "left").select(
        *right.columns, all_salts.alias("_slice")
    )
    return salted_left.join(replicated_right, [*on, "_slice"], how).drop("_slice")


class Lookup:
    """A lookup table with one row per key, used to enrich other DataFrames with its columns.

    Its size is measured once, so it should be materialized rather than expensive to compute. Small
    tables use a broadcast join and larger ones a salted join. ``bounded`` skips the size check for a
    table that is small by construction.
    """

    def __init__(self, table: DataFrame, *key: str, bounded: bool = False) -> None:
        self._table = table
        self._key = key
        self.is_small = bounded or fits_broadcast(table)

    def named(self, *on: str, rename: Mapping[str, str] | None = None) -> DataFrame:
        """Return the table with its key columns renamed to ``on`` and ``rename`` applied, as ``attach`` joins it."""
        return self._table.withColumnsRenamed(
            {**dict(zip(self._key, on)), **(rename or {})}
        )

    def attach(
        self,
        df: DataFrame,
        *on: str,
        rename: Mapping[str, str] | None = None,
        how: str = "left",
        key_rows: DataFrame | None = None,
        key_counts: DataFrame | None = None,
    ) -> DataFrame:
        """Join the lookup to ``df`` on the ``on`` columns, which default to the lookup key. Null keys never match.

        ``rename`` supports role-playing dimensions, such as origin and destination.
        """
        on = on or self._key
        lookup_df = self.named(*on, rename=rename)
        if self.is_small:
            return df.join(broadcast(lookup_df), list(on), how)
        return salted_join(df, lookup_df, on, how, key_rows, key_counts=key_counts)


def as_of_join(
    df: DataFrame, versions: DataFrame, key: str, date_column: str, valid_from: str
) -> DataFrame:
    """Left join each row to the version of its key that was effective on the row's date.

    ``versions`` has one row per key and ``valid_from`` date. The effective version is resolved once per
    key and date, over a timeline of at most two entries per day, and then joined back on both with a
    salted join. This spreads a hot key across many tasks and avoids comparing it with all of its versions.
    """
    attributes = [name for name in versions.columns if name != key]
    changes = versions.select(
        key, col(valid_from).alias(date_column), struct(*attributes).alias("_version")
    )
    key_dates = df.select(key, date_column).dropna().distinct()
    running_window = (
        Window.partitionBy(key)
        .orderBy(date_column, col("_version").isNull())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    effective_versions = (
        union_all([changes.filter(all_not_null(key)), key_dates])
        .withColumn(
            "_in_force", last("_version", ignorenulls=True).over(running_window)
        )
        .filter(col("_version").isNull() & col("_in_force").isNotNull())
        .select(key, date_column, "_in_force.*")
    )
    return salted_join(df, effective_versions, [key, date_column])


class AsOfLookup:
    """Materialized ``versions`` for ``as_of_join``, broadcast to avoid a shuffle if small with few versions per key."""

    def __init__(self, versions: DataFrame, key: str, valid_from: str) -> None:
        self._versions = versions
        self._key = key
        self._valid_from = valid_from
        long_histories = (
            versions.groupBy(key).count().filter(col("count") > MAX_BROADCAST_VERSIONS)
        )
        self.is_small = fits_broadcast(versions) and long_histories.isEmpty()

    def attach(self, df: DataFrame, on: str, date_column: str) -> DataFrame:
        """Left join each row to the version of its ``on`` key that was effective on the row's date."""
        if not self.is_small:
            return as_of_join(
                df,
                self._versions.withColumnRenamed(self._key, on),
                on,
                date_column,
                self._valid_from,
            )
        valid_to = lead(self._valid_from).over(
            Window.partitionBy("_of").orderBy(self._valid_from)
        )
        periods = self._versions.withColumnRenamed(self._key, "_of").withColumn(
            "_until", valid_to
        )
        is_effective = (col(self._valid_from) <= col(date_column)) & (
            isnull("_until") | (col(date_column) < col("_until"))
        )
        return df.join(
            broadcast(periods), (col(on) == col("_of")) & is_effective, "left"
        ).drop("_of", "_until")
