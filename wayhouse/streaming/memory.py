"""State that streaming jobs persist between micro-batches.

Corrections can arrive months late, so no watermark could safely evict state. State is therefore kept in
warehouse tables rather than executor state stores. The tables are append-only, with one delivery per
batch: a batch writes only its own data, and a replayed batch overwrites its previous attempt.
Once the compaction threshold is exceeded, the next batch first compacts and deduplicates the earlier ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, unix_date, xxhash64

from wayhouse.functions.temporal import month_start
from wayhouse.operators.joins import fits_broadcast, salted_join
from wayhouse.sources.warehouse import Warehouse

STATE_SCHEMA = "stream_state"
BATCH_ID_COLUMN = "batch_id"


def get_delivery_name(batch_id: int) -> str:
    """Return the delivery name under which a micro-batch appends to a table."""
    return f"batch-{batch_id}"


class StateStore:
    """Stores a job's previously seen rows and the per-batch deltas to its running totals."""

    def __init__(self, warehouse: Warehouse, job_name: str) -> None:
        self._rows = warehouse.table(STATE_SCHEMA, f"{job_name}_rows")
        self._changes = warehouse.table(STATE_SCHEMA, f"{job_name}_changes")
        self._compact_beyond = warehouse.compact_beyond

    def with_earlier_rows(
        self,
        batch_df: DataFrame,
        batch_id: int,
        key: Sequence[str],
        day: str | None = None,
        days_apart: int = 0,
    ) -> DataFrame:
        """Save a batch to state and return it with the earlier rows for its keys, each tagged with its ``batch_id``.

        The result may include extra earlier rows. If a ``day`` column is given, only rows within ``days_apart``
        days of a date in the batch are guaranteed, which lets the scan skip files from other periods.
        """

        def deduplicate(df: DataFrame) -> DataFrame:
            df = distinct_with_first_batch(df, batch_df.columns)
            return df.orderBy(day, *batch_df.columns) if day else df

        self._rows.compact(
            deduplicate,
            sparing=get_delivery_name(batch_id),
            beyond=self._compact_beyond,
        )
        tagged_df = batch_df.withColumn(BATCH_ID_COLUMN, lit(batch_id).cast("bigint"))
        self._rows.append(
            tagged_df.sortWithinPartitions(day) if day else tagged_df,
            get_delivery_name(batch_id),
        )
        current_df = self._rows.read_delivery(get_delivery_name(batch_id))
        if batch_id == 0:
            return current_df
        prior_df = self._rows.read().filter(col(BATCH_ID_COLUMN) < batch_id)
        if day:
            prior_df = prior_df.filter(_date_range_filter(current_df, day, days_apart))
        keys_df = current_df.select(xxhash64(*key).alias("_key"))
        prior_df = prior_df.withColumn("_key", xxhash64(*key))
        if fits_broadcast(keys_df):
            prior_df = prior_df.join(broadcast(keys_df), "_key", "left_semi")
        else:
            prior_df = salted_join(prior_df, keys_df.distinct(), ["_key"], "inner")
        return current_df.unionByName(prior_df.drop("_key"))

    def totals_after(
        self, deltas_df: DataFrame, batch_id: int, group_cols: Sequence[str]
    ) -> DataFrame:
        """Save a batch's per-group deltas and return the running totals across all batches."""

        def sum_deltas(df: DataFrame) -> DataFrame:
            metric_fields = deltas_df.drop(*group_cols).schema
            return df.groupBy(*group_cols).agg(
                *(F.sum(f.name).cast(f.dataType).alias(f.name) for f in metric_fields)
            )

        self._changes.compact(
            sum_deltas, sparing=get_delivery_name(batch_id), beyond=self._compact_beyond
        )
        self._changes.append(deltas_df, get_delivery_name(batch_id))
        return sum_deltas(self._changes.read())


def distinct_with_first_batch(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate state rows on ``columns``, keeping the earliest ``batch_id`` for each."""
    return df.groupBy(*columns).agg(F.min(BATCH_ID_COLUMN).alias(BATCH_ID_COLUMN))


def _date_range_filter(df: DataFrame, day: str, days_apart: int) -> Column:
    """Build a predicate with one date range per month in ``df``, padded by ``days_apart`` on each side."""
    epoch_day = unix_date(day)
    bounds = (
        df.groupBy(month_start(day))
        .agg(F.min(epoch_day) - days_apart, F.max(epoch_day) + days_apart)
        .collect()
    )
    predicates = [
        f"{day} >= date_from_unix_date({lo}) AND {day} <= date_from_unix_date({hi})"
        for _, lo, hi in bounds
    ]
    return expr(" OR ".join(predicates) or "false")
