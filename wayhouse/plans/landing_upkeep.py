"""Landing table maintenance: compaction with deduplication, and rollback of bad loads."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, md5, struct, to_json, unhex, when

from wayhouse.defaults import REPORTING_DATE, RUN_TIME, YEAR_CLOSE
from wayhouse.functions.keys import pack_key, unpack_key
from wayhouse.models.bookings import BOOKING_KINDS
from wayhouse.models.dimensions import DIMENSIONS
from wayhouse.models.facts import FACTS
from wayhouse.operators.dedup import latest_for_table, latest_per_key
from wayhouse.operators.joins import union_all
from wayhouse.operators.merge import join_old_and_new
from wayhouse.plans.load import land
from wayhouse.plans.marts import (
    publish_staging,
    read_marts,
    rebuild_marts,
    screen_landed,
)
from wayhouse.plans.runs import run_id
from wayhouse.session import in_parallel, materialize
from wayhouse.sources.inputs import SourceLike, open_source
from wayhouse.sources.schemas import LOADED_ON, SOURCE_SCHEMAS, SOURCE_TABLES
from wayhouse.sources.tables import PartitionedTable
from wayhouse.sources.warehouse import Warehouse

_AUDIT_COLUMNS = ("created_at", "updated_at", "dwh_loaded_at")
_ROW_KEYS = {name: dimension.natural_key for name, dimension in DIMENSIONS.items()} | {
    f.name: f.key for f in FACTS
}


def compact_landing(
    warehouse: Warehouse, tables: Sequence[str] = SOURCE_TABLES
) -> None:
    """Compact each table's batches into one, deduplicating rows that differ only in load date.

    Each row keeps its latest load date, which alone determines version precedence, so no dimension or fact
    changes. Batch names are lost, so compact between runs and not while a retry is pending.
    """

    def compact_table(name: str) -> None:
        table = warehouse.landing(name)
        dedup_columns = [
            column for column in SOURCE_SCHEMAS[name].names if column != LOADED_ON
        ]
        deduplicate = (
            partial(latest_for_table, table)
            if isinstance(table, PartitionedTable)
            else latest_per_key
        )
        table.compact(partial(deduplicate, key=dedup_columns))
        warehouse.publish(table)

    in_parallel(
        warehouse.spark,
        compact_table,
        [name for name in tables if warehouse.landing(name).exists()],
    )


def roll_back_loads(
    warehouse: Warehouse, load_days: Sequence[date], run_time: datetime
) -> DataFrame:
    """Delete the rows loaded on ``load_days`` and rebuild the marts to restore the versions they superseded.

    Returns each mart row that was ``removed``, ``restored`` or ``changed``, with its price before and after.
    Rolling back a master record can change keys in any month of a fact, so all months are rebuilt. The
    rollback is idempotent and safe to retry after an interruption.
    """
    spark = warehouse.spark
    before = read_marts(warehouse)
    in_parallel(
        spark,
        lambda name: warehouse.landing(name).delete(col(LOADED_ON).isin(*load_days)),
        SOURCE_TABLES,
    )
    publish_staging(warehouse)
    in_parallel(spark, partial(screen_landed, warehouse), BOOKING_KINDS)
    rebuild_marts(warehouse, warehouse.landed, run_time)
    after = read_marts(warehouse)
    return materialize(
        union_all([_diff_table(name, before[name], after[name]) for name in _ROW_KEYS]),
        "withdrawn",
    )


def withdraw_bad_loads(
    spark: SparkSession,
    source: SourceLike,
    *,
    warehouse: Warehouse | None = None,
    load_days: Sequence[date] = (YEAR_CLOSE, REPORTING_DATE),
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Build a warehouse from the source and run ``roll_back_loads`` on it, for example to preview a rollback."""
    warehouse = warehouse or Warehouse(spark)
    land(warehouse, open_source(spark, source), run_id(run_time))
    rebuild_marts(warehouse, warehouse.landed, run_time)
    return roll_back_loads(warehouse, load_days, run_time)


def _diff_table(name: str, before: DataFrame, after: DataFrame) -> DataFrame:
    key, compare_columns = _ROW_KEYS[name], after.drop(*_AUDIT_COLUMNS).columns
    row_key = col(key).cast("string")
    if name not in DIMENSIONS:
        before, after = (
            _hash_fact_rows(df, key, compare_columns) for df in (before, after)
        )
        row_key, compare_columns = unpack_key(key), ["digest", "price"]
    action = (
        when(col("new").isNull(), "removed")
        .when(col("old").isNull(), "restored")
        .otherwise("changed")
    )
    prices = [
        col(f"{side}.price") if "price" in compare_columns else lit(None)
        for side in ("old", "new")
    ]
    return (
        join_old_and_new(before, after, [key], compare_columns)
        .filter("NOT old <=> new")
        .select(lit(name), row_key, action, *prices)
        .toDF("table_name", "row_key", "action", "price_before", "price_after")
    )


def _hash_fact_rows(fact_df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Return each fact row's packed key, price and MD5 hash of ``columns``, to avoid shuffling full rows."""
    digest = unhex(md5(to_json(struct(*columns))))
    return fact_df.select(pack_key(key).alias(key), "price", digest.alias("digest"))
