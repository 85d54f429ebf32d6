"""Incremental table updates: upserts by key and a lookback window for late-arriving data."""

from __future__ import annotations

from collections.abc import Callable, Container, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    desc,
    first,
    isnull,
    lit,
    rank,
    struct,
    when,
)

from wayhouse.operators.dedup import is_duplicate_candidate
from wayhouse.operators.joins import null_safe_join_condition, union_all
from wayhouse.session import working_copy
from wayhouse.sources.tables import WRITE_PARTITION_COLUMN, PartitionedTable, Table

LOOKBACK_DAYS = 3
LOOKBACK_FLOOR = date(1900, 1, 1)

_CHANGE_NO_COLUMN = "change_no"


class DuplicateKeyError(ValueError):
    """Raised when a batch contains duplicate merge keys, which would make the merge ambiguous."""


def lookback_start(
    target: DataFrame, date_column: str, days: int = LOOKBACK_DAYS
) -> date:
    """Return the first date an incremental run processes: ``days`` before the latest date in ``target``."""
    latest_date = target.agg(F.max(date_column)).first()[0]
    if latest_date is None:
        return LOOKBACK_FLOOR
    return latest_date - min(timedelta(days=days), latest_date - date.min)


def stored_lookback_start(
    table: PartitionedTable, date_column: str, days: int = LOOKBACK_DAYS
) -> date:
    """Return ``lookback_start`` for a table partitioned by ``date_column``, reading only its last partition."""
    return lookback_start(table.read(table.partitions()[-1:]), date_column, days)


def upsert(target: DataFrame, batch: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return ``target`` with matching rows updated from ``batch`` and the remaining batch rows inserted.

    Keys are compared null-safely and nothing is deleted. Columns found only in the batch are added,
    with null in unmatched target rows. Columns missing from the batch keep their existing values.
    """
    target, batch = target.alias("stored"), batch.alias("batch")
    join_condition = null_safe_join_condition("stored", "batch", key)
    unmatched = target.join(batch, join_condition, "left_anti")
    target_only_columns = [name for name in target.columns if name not in batch.columns]
    if target_only_columns:
        batch = batch.join(target, join_condition, "left").select(
            "batch.*", *target_only_columns
        )
    return union_all([unmatched, batch])


def merge_into(table: PartitionedTable, batch: DataFrame, key: Sequence[str]) -> None:
    """Upsert a batch into a table, rewriting only the affected partitions.

    The key must determine the partition. A batch with duplicate keys is rejected before the table
    changes. The merge is idempotent.
    """
    if table.exists() and not table.parts():
        _initial_load(table, batch, key)
        return
    with working_copy(batch, "merge-batch") as df:
        key_counts = df.groupBy(*key).agg(
            F.count("*").alias("_copies"),
            F.min(table.partitioning.value()).alias("_part"),
        )
        max_count_by_partition = dict(
            key_counts.groupBy("_part").agg(F.max("_copies")).collect()
        )
        if any(count > 1 for count in max_count_by_partition.values()):
            _assert_unique_keys(df, key, table)
        if table.exists():
            # Rows in new partitions have nothing to match, so they skip the shuffle if already repartitioned for writing.
            overlapping_partitions = sorted(
                max_count_by_partition.keys() & table.partitions()
            )
            in_existing_partition = table.partitioning.value().isin(
                overlapping_partitions
            )
            merged = _upsert_partitions(
                table,
                overlapping_partitions,
                df.filter(in_existing_partition).drop(WRITE_PARTITION_COLUMN),
                key,
            )
            df = union_all([merged, table.arranged(df.filter(~in_existing_partition))])
        table.replace_partitions(df)


def _initial_load(
    table: PartitionedTable, batch: DataFrame, key: Sequence[str]
) -> None:
    """Merge a batch into an empty table. There are no rows to match, so the batch needs no working copy."""
    df = union_all([table.in_place(table.read()), table.arranged(batch)])
    table.replace_partitions(
        df,
        lambda written: _assert_unique_keys(
            written.filter(is_duplicate_candidate(written, key)), key, table
        ),
    )


def _upsert_partitions(
    table: PartitionedTable,
    partitions: Container[int],
    batch: DataFrame,
    key: Sequence[str],
) -> DataFrame:
    """Upsert a batch into the given partitions, matching rows in the same shuffle that repartitions them for writing."""
    target = table.read(partitions)
    is_batch_row = col("_sent").isNotNull()
    combined = union_all([target, batch.withColumn("_sent", lit(True))])
    key_window = Window.partitionBy(WRITE_PARTITION_COLUMN, *key)
    annotated = table.arranged_by(combined, key).withColumns(
        {
            "_new": first(
                when(is_batch_row, struct(*batch.columns)), ignorenulls=True
            ).over(key_window),
            "_is_stored": bool_or(~is_batch_row).over(key_window),
        }
    )
    updates = {
        name: when(isnull("_new"), col(name)).otherwise(col("_new")[name])
        for name in batch.columns
    }
    return (
        annotated.filter(~(is_batch_row & col("_is_stored")))
        .withColumns(updates)
        .drop("_sent", "_new", "_is_stored")
    )


class MergeOnReadTable:
    """A table that appends each batch to a log and resolves the current rows at read time.

    The cost of a merge depends on the batch size, not on where its keys are stored. ``resolve`` reduces
    any rows to the current ones and must be insensitive to row order and duplicates, as "latest row per
    key" is. Once the log has more than ``compact_beyond`` batches, the next merge compacts it first.
    """

    def __init__(
        self, log: Table, resolve: Callable[[DataFrame], DataFrame], compact_beyond: int
    ) -> None:
        self.log = log
        self._settle = resolve
        self._compact_beyond = compact_beyond

    def read(self) -> DataFrame:
        return (
            self._settle(self.log.read())
            if len(self.log.deliveries()) > 1
            else self.log.read()
        )

    def merge(self, resolved_batch: DataFrame) -> None:
        """Append a batch that ``resolve`` would leave unchanged. The merge is idempotent."""
        self.log.compact(self._settle, beyond=self._compact_beyond)
        self.log.append(resolved_batch, f"change-{self.log.version()}")


class UpsertTable:
    """A ``MergeOnReadTable`` in which a batch's rows replace all earlier rows with the same key."""

    def __init__(self, log: Table, key: Sequence[str], compact_beyond: int) -> None:
        self.log = log
        self._key = key
        self._changes = MergeOnReadTable(log, self._latest, compact_beyond)

    def read(self) -> DataFrame:
        return self._changes.read().drop(_CHANGE_NO_COLUMN)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        self.log.replace(df.withColumn(_CHANGE_NO_COLUMN, lit(0)))

    def merge(self, batch: DataFrame) -> None:
        """Upsert a materialized batch. A batch with duplicate keys is rejected before anything is written."""
        _assert_unique_keys(batch, self._key, self.log)
        self.replace_groups(batch)

    def replace_groups(self, batch: DataFrame) -> None:
        """Replace all rows for the batch's keys. Unlike ``merge``, this allows multiple rows per key."""
        self._changes.merge(
            batch.withColumn(_CHANGE_NO_COLUMN, lit(self.log.version()))
        )

    def _latest(self, df: DataFrame) -> DataFrame:
        latest_first = Window.partitionBy(*self._key).orderBy(desc(_CHANGE_NO_COLUMN))
        return (
            df.withColumn("_rank", rank().over(latest_first))
            .filter("_rank = 1")
            .drop("_rank")
        )


def refresh_table(
    table: PartitionedTable,
    read_source: Callable[[date | None], DataFrame],
    build: Callable[[DataFrame], DataFrame],
    key: Sequence[str],
    date_column: str,
    full_refresh: bool = False,
    lookback_days: int = LOOKBACK_DAYS,
) -> None:
    """Refresh a table by applying ``build`` to source rows, whose dates are ISO strings.

    ``read_source`` must return at least the rows on or after the given date, or all rows for ``None``. The
    table is built in full if it is missing or ``full_refresh`` is set. Otherwise only rows within the
    lookback window are built and merged; older and undated rows are skipped.
    """
    if full_refresh or not table.exists():
        table.replace(build(read_source(None)))
    else:
        start_date = stored_lookback_start(table, date_column, lookback_days)
        merge_into(
            table,
            build(
                read_source(start_date).filter(
                    col(date_column) >= start_date.isoformat()
                )
            ),
            key,
        )


def join_old_and_new(
    old: DataFrame, new: DataFrame, key: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Full outer join on ``key``, returning ``columns`` as ``old`` and ``new`` structs, null where a side lacks the key."""
    old = old.select(*key, struct(*columns).alias("old")).alias("before")
    new = new.select(*key, struct(*columns).alias("new")).alias("after")
    coalesced_keys = [
        coalesce(f"before.{name}", f"after.{name}").alias(name) for name in key
    ]
    return old.join(
        new, null_safe_join_condition("before", "after", key), "full"
    ).select(*coalesced_keys, "old", "new")


def _assert_unique_keys(batch: DataFrame, key: Sequence[str], table: Table) -> None:
    if (
        duplicate := batch.groupBy(*key)
        .agg(F.count("*").alias("_copies"))
        .filter("_copies > 1")
        .select(*key)
        .first()
    ):
        raise DuplicateKeyError(
            f"the batch for {table.path} repeats a merge key, for example {duplicate.asDict()}"
        )
