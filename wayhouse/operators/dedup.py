"""Deduplication of append-only tables to one row per key."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from itertools import accumulate
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    floor,
    get,
    lit,
    pmod,
    row_number,
    shiftright,
    sort_array,
    when,
    xxhash64,
    zeroifnull,
)

from wayhouse.operators.shuffles import TASK_COLUMN, shuffle_with_lookups
from wayhouse.session import create_report_df
from wayhouse.sources.schemas import LOADED_ON
from wayhouse.sources.tables import WRITE_PARTITION_COLUMN, PartitionedTable

ROWS_PER_TASK = 500_000
MAX_DUPLICATE_CANDIDATES = 10_000

_SAMPLE_FRACTION = 0.01
_FINGERPRINTS_PER_LIST = 10_000


def latest_per_key(
    rows: DataFrame, key: Sequence[str], columns: Sequence[str] | None = None
) -> DataFrame:
    """Return the latest row for each key, treating null as a regular key value.

    Ties within a load are broken by the other columns in table order, ascending with nulls last,
    so the result never depends on row order. If ``columns`` is given, only those are returned.
    Tie-breakers after the last requested column cannot change the result and are not read.

    Spark also applies the ``row_number() = 1`` limit before the shuffle, so even a key with
    billions of duplicates shuffles only one row per input task.
    """
    columns = list(columns or rows.columns)
    tie_breakers = [
        name for name in rows.columns if name not in key and name != LOADED_ON
    ]
    while tie_breakers and tie_breakers[-1] not in columns:
        tie_breakers.pop()
    latest_first = Window.partitionBy(*key).orderBy(
        desc(LOADED_ON), *map(asc_nulls_last, tie_breakers)
    )
    return (
        rows.withColumn("_rank", row_number().over(latest_first))
        .filter("_rank = 1")
        .select(*columns)
    )


def latest_for_table(
    table: PartitionedTable,
    rows: DataFrame,
    key: Sequence[str],
    lookups: Mapping[str, DataFrame] | None = None,
    alike: Sequence[str] = (),
) -> DataFrame:
    """Apply ``latest_per_key`` in the same shuffle that repartitions the rows for writing to ``table``.

    The key must determine the table partition. The shuffle also joins ``lookups``; see
    ``shuffle_with_lookups`` for details on ``lookups`` and ``alike``.
    """
    assigned, num_tasks = _assign_tasks(table.in_place(rows), key)
    return latest_per_key(
        shuffle_with_lookups(assigned, num_tasks, lookups or {}, alike),
        [WRITE_PARTITION_COLUMN, TASK_COLUMN, *key],
    ).drop(TASK_COLUMN)


def pre_aggregate_hot_keys(
    rows: DataFrame, key: Sequence[str], aggregate: Callable[[DataFrame], DataFrame]
) -> tuple[DataFrame, int]:
    """Pre-aggregate hot keys so the rows can be shuffled by key without skew. Return the rows and a task count.

    Aggregating all keys before a shuffle makes each task sort or hash its whole input, so ``aggregate``
    only receives the keys that would fill half a task. Hot keys and the row count are estimated from a
    sample, which affects load balancing but never the result.
    """
    fingerprint = xxhash64(*key)
    key_counts = _sample_key_counts(rows, fingerprint)
    sample_size, max_key_count = key_counts.agg(*_total_and_max_aggs()).first()
    num_tasks, hot_key_threshold = _tasks_and_allowance(rows, sample_size)
    if max_key_count > hot_key_threshold:
        is_hot = fingerprint.isin(_collect_hot_keys(hot_key_threshold, key_counts))
        rows = rows.filter(~is_hot).unionByName(aggregate(rows.filter(is_hot)))
    return rows, num_tasks


def is_duplicate_candidate(rows: DataFrame, key: Sequence[str]) -> Column:
    """Return a predicate matching every row with a duplicate key, to use as a pre-filter for an exact count.

    Equal keys have equal fingerprints, which are shuffled in short lists at four bytes per row.
    The predicate matches all rows if the input is small or duplicates are common.
    """
    sample_size, max_key_count = (
        _sample_key_counts(rows, xxhash64(*key)).agg(*_total_and_max_aggs()).first()
    )
    if (
        sample_size / _SAMPLE_FRACTION <= ROWS_PER_TASK
        or max_key_count / _SAMPLE_FRACTION > _FINGERPRINTS_PER_LIST
    ):
        return lit(True)
    fingerprint = pmod(
        xxhash64(*key),
        ceil(sample_size / _SAMPLE_FRACTION / _FINGERPRINTS_PER_LIST) << 32,
    )
    buckets = rows.groupBy(shiftright(fingerprint, 32).alias("high")).agg(
        sort_array(collect_list((fingerprint % 2**32 - 2**31).cast("int"))).alias(
            "lows"
        )
    )
    duplicate_lows = F.filter("lows", lambda low, i: low == get("lows", i + 1))
    candidates = buckets.select("high", explode(array_distinct(duplicate_lows))).take(
        MAX_DUPLICATE_CANDIDATES + 1
    )
    if len(candidates) > MAX_DUPLICATE_CANDIDATES:
        return lit(True)
    return fingerprint.isin([(high << 32) + low + 2**31 for high, low in candidates])


def _assign_tasks(rows: DataFrame, key: Sequence[str]) -> tuple[DataFrame, int]:
    """Add ``TASK_COLUMN`` and return the rows with the task count.

    Each task gets an equal-sized contiguous range of the ordered table partitions. Within a partition,
    rows with the same value in the first key column go to the same task, unless that would cause skew.
    """
    group_hash = xxhash64(key[0])
    key_counts = _sample_key_counts(rows, group_hash, WRITE_PARTITION_COLUMN)
    partition_stats = sorted(
        key_counts.groupBy(WRITE_PARTITION_COLUMN).agg(*_total_and_max_aggs()).collect()
    )
    *offsets, sample_size = accumulate(
        (stats.total for stats in partition_stats), initial=0
    )
    num_tasks, hot_key_threshold = _tasks_and_allowance(rows, sample_size)
    if any(stats.most > hot_key_threshold for stats in partition_stats):
        rows, _ = pre_aggregate_hot_keys(rows, key, partial(latest_per_key, key=key))
        group_hash = when(
            group_hash.isin(_collect_hot_keys(hot_key_threshold, key_counts)),
            xxhash64(*key),
        ).otherwise(group_hash)
    partition_ranges = create_report_df(
        rows.sparkSession,
        [
            (stats[WRITE_PARTITION_COLUMN], offset, stats.total)
            for stats, offset in zip(partition_stats, offsets)
        ],
        f"{WRITE_PARTITION_COLUMN} int, _start bigint, _size bigint",
    )
    relative_position = (col("_start") + pmod(group_hash, "_size")) / max(
        1, sample_size
    )
    task_id = coalesce(
        floor(relative_position * num_tasks), pmod(WRITE_PARTITION_COLUMN, num_tasks)
    ).cast("int")
    return (
        rows.join(broadcast(partition_ranges), WRITE_PARTITION_COLUMN, "left").select(
            *rows.columns, task_id.alias(TASK_COLUMN)
        ),
        num_tasks,
    )


def _sample_key_counts(
    rows: DataFrame, fingerprint: Column, *group_columns: str
) -> DataFrame:
    sample = rows.select(*group_columns, fingerprint.alias("key")).sample(
        _SAMPLE_FRACTION, seed=0
    )
    return sample.groupBy(*group_columns, "key").count()


def _total_and_max_aggs() -> list[Column]:
    return [
        zeroifnull(F.sum("count")).alias("total"),
        zeroifnull(F.max("count")).alias("most"),
    ]


def _tasks_and_allowance(rows: DataFrame, sample_size: int) -> tuple[int, float]:
    """Return the task count and the hot-key threshold: the number of sampled rows equivalent to half a task."""
    num_tasks = max(
        rows.sparkSession.sparkContext.defaultParallelism,
        ceil(sample_size / _SAMPLE_FRACTION / ROWS_PER_TASK),
    )
    return num_tasks, max(1, sample_size / num_tasks / 2)


def _collect_hot_keys(threshold: float, key_counts: DataFrame) -> list[int]:
    return [row.key for row in key_counts.filter(col("count") > threshold).collect()]
