"""Build the star schema: staging views, then dimensions, then facts by full or incremental refresh."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wayhouse.defaults import RUN_TIME
from wayhouse.models.bookings import BookingKind
from wayhouse.models.calendar import GENERATED_DIMENSIONS
from wayhouse.models.dimensions import DIMENSIONS
from wayhouse.models.facts import FACTS, FLIGHT_FACT, HOTEL_FACT, Fact
from wayhouse.models.staging import create_staging_view, staging_source, view_name
from wayhouse.operators.merge import LOOKBACK_DAYS, refresh_table
from wayhouse.quality.profiles import profile_columns
from wayhouse.session import in_parallel, run_concurrently
from wayhouse.sources.inputs import Source, SourceLike, open_source, table_path
from wayhouse.sources.schemas import SOURCE_TABLES
from wayhouse.sources.tables import UNDATED_PARTITION, PartitionedTable
from wayhouse.sources.warehouse import Warehouse

ALL_DIMENSIONS = (*DIMENSIONS, *GENERATED_DIMENSIONS)
ALL_MARTS = (*ALL_DIMENSIONS, *(fact.name for fact in FACTS))


def build_dimensions(
    warehouse: Warehouse,
    staging: Source,
    run_time: datetime,
    names: Iterable[str] = ALL_DIMENSIONS,
) -> None:
    """Overwrite the master data dimensions. The date and time dimensions are static and written only once."""

    def build_dimension(name: str) -> None:
        table = warehouse.mart(name)
        if name in DIMENSIONS:
            table.replace(
                DIMENSIONS[name].build(staging(DIMENSIONS[name].table), run_time)
            )
        elif not table.exists():
            table.replace(GENERATED_DIMENSIONS[name](warehouse.spark))
        warehouse.publish(table)

    in_parallel(warehouse.spark, build_dimension, names)


def read_dimensions(
    warehouse: Warehouse, names: Sequence[str] = ALL_DIMENSIONS
) -> dict[str, DataFrame]:
    """Return the stored dimensions, keyed by name."""
    return {name: warehouse.mart(name).read() for name in names}


def fact_table(warehouse: Warehouse, fact: Fact) -> PartitionedTable:
    """Return a fact's table. Its key includes the travel date, so a merge never moves a row between partitions."""
    return warehouse.dated_mart(fact.name, fact.bookings.travel_date)


def read_marts(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return all stored dimensions and facts, keyed by name."""
    return read_dimensions(warehouse) | {
        fact.name: fact_table(warehouse, fact).read() for fact in FACTS
    }


def publish_staging(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Register the landing tables in the session catalog, then create and return their views, keyed by name."""

    def publish_view(table: str) -> tuple[str, DataFrame]:
        warehouse.publish(warehouse.landing(table))
        return view_name(table), create_staging_view(warehouse, table)

    return dict(in_parallel(warehouse.spark, publish_view, SOURCE_TABLES))


def publish_all(warehouse: Warehouse) -> None:
    """Register an existing warehouse's tables and views in the session catalog so they can be queried in SQL."""
    publish_staging(warehouse)
    marts = [
        *map(warehouse.mart, ALL_DIMENSIONS),
        *(fact_table(warehouse, fact) for fact in FACTS),
    ]
    in_parallel(warehouse.spark, warehouse.publish, marts)


def quarantine_malformed_bookings(
    warehouse: Warehouse,
    kind: BookingKind,
    df: DataFrame,
    batch_id: str | None = None,
    strict: bool = False,
) -> None:
    """Quarantine rows with a malformed date or time; with ``strict``, raise an error instead.

    With a ``batch_id``, the rows are appended to the quarantine table. Without one, ``df`` is treated as
    the full dataset and the quarantine table is overwritten.
    """
    if strict:
        kind.require_well_formed(df)
    elif batch_id:
        warehouse.quarantine(kind.table).append(kind.malformed(df), batch_id)
    else:
        warehouse.quarantine(kind.table).replace(kind.malformed(df))


def screen_landed(
    warehouse: Warehouse, kind: BookingKind, strict: bool = False
) -> None:
    """Run ``quarantine_malformed_bookings`` on all landed batches, regardless of which job loaded them.

    Only the small undated partition is read. With ``strict``, any malformed row that is not already
    quarantined raises an error.
    """
    df = warehouse.landed(kind.table, [UNDATED_PARTITION])
    quarantine = warehouse.quarantine(kind.table)
    if strict and quarantine.exists():
        df = df.exceptAll(quarantine.read().select(*df.columns))
    quarantine_malformed_bookings(warehouse, kind, df, strict=strict)


def refresh_fact(
    warehouse: Warehouse,
    fact: Fact,
    staging: Source | None,
    run_time: datetime,
    full_refresh: bool = False,
    lookback_days: int = LOOKBACK_DAYS,
) -> None:
    """Upsert the bookings in the lookback window into a fact, looking up their keys in the stored dimensions.

    The fact is built from all bookings if it does not exist or ``full_refresh`` is set. Without ``staging``,
    bookings are read from the landing table, pruned to the monthly partitions in the lookback window.
    """

    def read_bookings(start_date: date | None) -> DataFrame:
        if staging:
            return staging(fact.bookings.table)
        return warehouse.landed(
            fact.bookings.table,
            start_date and range(start_date.year * 100 + start_date.month, 10**6),
        )

    table = fact_table(warehouse, fact)
    dimensions = read_dimensions(warehouse, fact.dimensions)
    refresh_table(
        table,
        read_bookings,
        build=lambda df: fact.build(df, dimensions, run_time, table),
        key=[fact.key],
        date_column=fact.bookings.travel_date,
        full_refresh=full_refresh,
        lookback_days=lookback_days,
    )
    warehouse.publish(table)


def rebuild_marts(
    warehouse: Warehouse,
    source: Source,
    run_time: datetime,
    names: Sequence[str] = ALL_MARTS,
) -> None:
    """Fully rebuild the named dimensions and then the named facts.

    Each existing table stays readable until its replacement is complete. If a rebuild fails, the error is
    raised and the existing table is kept; a retry starts the rebuild from scratch.
    """
    staging = staging_source(source)
    build_dimensions(
        warehouse, staging, run_time, [name for name in names if name in ALL_DIMENSIONS]
    )
    rebuild = partial(
        refresh_fact, warehouse, staging=staging, run_time=run_time, full_refresh=True
    )
    in_parallel(
        warehouse.spark, rebuild, [fact for fact in FACTS if fact.name in names]
    )


def build_staging_views(
    spark: SparkSession, folder: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the seven staging views over a directory of landing tables and profile each view's columns."""
    warehouse = warehouse or Warehouse(spark)

    def publish_view(table: str) -> DataFrame:
        warehouse.adopt_landing(table, table_path(folder, table))
        return create_staging_view(warehouse, table)

    views = dict(
        zip(
            map(view_name, SOURCE_TABLES),
            in_parallel(spark, publish_view, SOURCE_TABLES),
        )
    )
    return profile_columns(views).select(
        col("table_name").alias("view_name"),
        "column_name",
        lit(warehouse.staging_schema).alias("schema_name"),
        "ordinal",
        "row_count",
        "null_count",
    )


def dim_customers(
    spark: SparkSession,
    source: SourceLike,
    *,
    warehouse: Warehouse | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Rebuild the customer dimension. The surrogate key changes with name or country, but not with gender."""
    return _rebuild_dimension(
        "dim_customers", warehouse or Warehouse(spark), source, run_time
    )


def dim_airlines(
    spark: SparkSession,
    source: SourceLike,
    *,
    warehouse: Warehouse | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Rebuild the airline dimension, keyed by id, ICAO code and name."""
    return _rebuild_dimension(
        "dim_airlines", warehouse or Warehouse(spark), source, run_time
    )


def dim_aircrafts(
    spark: SparkSession,
    source: SourceLike,
    *,
    warehouse: Warehouse | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Rebuild the aircraft type dimension, keyed by id and name."""
    return _rebuild_dimension(
        "dim_aircrafts", warehouse or Warehouse(spark), source, run_time
    )


def dim_airports(
    spark: SparkSession,
    source: SourceLike,
    *,
    warehouse: Warehouse | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Rebuild the airport dimension, keyed by id, name, city and coordinates."""
    return _rebuild_dimension(
        "dim_airports", warehouse or Warehouse(spark), source, run_time
    )


def dim_hotels(
    spark: SparkSession,
    source: SourceLike,
    *,
    warehouse: Warehouse | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Rebuild the hotel dimension, keyed by id, name, city and country, with its source and load time."""
    return _rebuild_dimension(
        "dim_hotels", warehouse or Warehouse(spark), source, run_time
    )


def fct_flight_bookings(
    spark: SparkSession,
    source: SourceLike,
    *,
    warehouse: Warehouse | None = None,
    run_time: datetime = RUN_TIME,
    strict: bool = False,
) -> DataFrame:
    """Rebuild the flight fact and its dimensions. Malformed bookings are quarantined, or fail a ``strict`` run."""
    return _rebuild_fact(
        FLIGHT_FACT, warehouse or Warehouse(spark), source, run_time, strict
    )


def fct_hotel_bookings(
    spark: SparkSession,
    source: SourceLike,
    *,
    warehouse: Warehouse | None = None,
    run_time: datetime = RUN_TIME,
    strict: bool = False,
) -> DataFrame:
    """Rebuild the hotel fact and its dimensions. Malformed bookings are quarantined, or fail a ``strict`` run."""
    return _rebuild_fact(
        HOTEL_FACT, warehouse or Warehouse(spark), source, run_time, strict
    )


def _rebuild_dimension(
    name: str, warehouse: Warehouse, source: SourceLike, run_time: datetime
) -> DataFrame:
    build_dimensions(
        warehouse,
        staging_source(open_source(warehouse.spark, source)),
        run_time,
        [name],
    )
    return warehouse.mart(name).read()


def _rebuild_fact(
    fact: Fact,
    warehouse: Warehouse,
    source: SourceLike,
    run_time: datetime,
    strict: bool,
) -> DataFrame:
    staging = staging_source(open_source(warehouse.spark, source))
    run_concurrently(
        warehouse.spark,
        lambda: quarantine_malformed_bookings(
            warehouse, fact.bookings, staging(fact.bookings.table), strict=strict
        ),
        lambda: build_dimensions(warehouse, staging, run_time, fact.dimensions),
    )
    refresh_fact(warehouse, fact, staging, run_time, full_refresh=True)
    return fact_table(warehouse, fact).read()
