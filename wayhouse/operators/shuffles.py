"""Helpers to shuffle wide rows only once, in an order that compresses well."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    lit,
    pmod,
    shiftleft,
    spark_partition_id,
    xxhash64,
)

from wayhouse.operators.joins import union_all
from wayhouse.operators.parcels import pack_rows, unpack_rows

MAX_ROWS_PER_SORT = 1_000_000
MIN_ROWS_PER_PACK = 100

# The ID of the task (shuffle partition) that a row is assigned to. Never null.
TASK_COLUMN = "_task"

_IS_ROW_COLUMN = "_is_row"


def repartition_for_sort(
    rows: DataFrame, column: str, rows_per_sort: int = MAX_ROWS_PER_SORT
) -> DataFrame:
    """Divide each Parquet split among several tasks by hash of ``column`` if any split exceeds ``rows_per_sort`` rows."""
    if not any(path.endswith(".parquet") for path in rows.inputFiles()):
        return rows
    max_split_rows = (
        rows.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0] or 1
    )
    num_buckets = ceil(max_split_rows / rows_per_sort)
    return union_all(
        [
            rows.filter(pmod(F.hash(column), num_buckets) == bucket)
            for bucket in range(num_buckets)
        ]
    )


def shuffle_with_lookups(
    rows: DataFrame,
    num_tasks: int,
    lookups: Mapping[str, DataFrame],
    alike: Sequence[str],
) -> DataFrame:
    """Repartition the rows by ``TASK_COLUMN`` and left join each lookup in the same shuffle.

    ``lookups`` maps a join key to a table of any size with one row per key. A regular join would shuffle the
    rows again; instead, each task receives the lookup rows it references, at the cost of an extra scan of ``rows``.
    ``alike`` lists clustering columns, whose values many rows share, from coarsest to finest. They affect the
    shuffle size but never the result.
    """
    lookup_dfs = [
        _replicate_lookup_rows(rows, join_key, lookup)
        for join_key, lookup in lookups.items()
    ]
    shuffle = (
        _shuffle_packed if _should_pack_rows(rows, num_tasks) else _shuffle_unpacked
    )
    shuffled = shuffle(rows, lookup_dfs, num_tasks, alike)
    lookup_columns = {
        name: F.min(name).over(Window.partitionBy(join_key, TASK_COLUMN))
        for join_key, lookup in lookups.items()
        for name in lookup.drop(join_key).columns
    }
    return (
        shuffled.withColumns(lookup_columns)
        .filter(_IS_ROW_COLUMN)
        .select(*rows.columns, *lookup_columns)
    )


def _replicate_lookup_rows(
    rows: DataFrame, join_key: str, lookup: DataFrame
) -> DataFrame:
    """Replicate each lookup row exactly once for every task that references its key."""
    tasks_by_key = rows.groupBy(join_key).agg(
        collect_set(TASK_COLUMN).alias(TASK_COLUMN)
    )
    return tasks_by_key.join(lookup.hint("merge"), join_key).withColumn(
        TASK_COLUMN, explode(TASK_COLUMN)
    )


def _should_pack_rows(rows: DataFrame, num_tasks: int) -> bool:
    """Return whether packing is worth its overhead. It is not for a single wave of tasks, or with few rows per blob."""
    return (
        rows.sparkSession.sparkContext.defaultParallelism
        < num_tasks
        <= MAX_ROWS_PER_SORT / MIN_ROWS_PER_PACK
    )


def _shuffle_unpacked(
    rows: DataFrame,
    lookup_dfs: Sequence[DataFrame],
    num_tasks: int,
    alike: Sequence[str],
) -> DataFrame:
    clustered = _cluster_rows(rows, alike) if alike else rows
    return union_all(
        [clustered.withColumn(_IS_ROW_COLUMN, lit(True)), *lookup_dfs]
    ).repartitionById(num_tasks, TASK_COLUMN)


def _shuffle_packed(
    rows: DataFrame,
    lookup_dfs: Sequence[DataFrame],
    num_tasks: int,
    alike: Sequence[str],
) -> DataFrame:
    clustering_bits = 62 - num_tasks.bit_length()
    sort_key = shiftleft(
        col(TASK_COLUMN).cast("bigint"), clustering_bits
    ) + _clustering_key(alike, clustering_bits)
    dfs = [rows.sortWithinPartitions(sort_key).withColumn(_IS_ROW_COLUMN, lit(True))]
    dfs += [df.sortWithinPartitions(TASK_COLUMN) for df in lookup_dfs]
    packed = union_all([pack_rows(df, TASK_COLUMN) for df in dfs])
    return unpack_rows(
        packed.repartitionById(num_tasks, TASK_COLUMN),
        TASK_COLUMN,
        union_all(dfs).schema,
    )


def _cluster_rows(rows: DataFrame, alike: Sequence[str]) -> DataFrame:
    """Cluster rows by the ``alike`` columns and make those columns adjacent, to improve compression."""
    fixed_width_columns = [
        name for name, dtype in rows.dtypes if name not in alike and dtype != "string"
    ]
    return rows.sortWithinPartitions(_clustering_key(alike, 62)).select(
        *dict.fromkeys([*fixed_width_columns, *alike, *rows.columns])
    )


def _clustering_key(alike: Sequence[str], num_bits: int) -> Column:
    """Pack a hash of each column into one integer of ``num_bits`` bits, which sorts much faster than the columns."""
    bits_per_column = num_bits // max(1, len(alike))
    bit_fields = (
        shiftleft(pmod(xxhash64(name), 2**bits_per_column), bits_per_column * i)
        for i, name in enumerate(reversed(alike))
    )
    return sum(bit_fields, lit(0))
