"""Validate and deduplicate landing rows into current flights, stays and master records.

Landing tables retain every load, so a booking can appear many times: as duplicates, as corrections,
or with an unparseable date. All facts and reports build on the rules in this module.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, when

from wayhouse.functions.nulls import all_not_null
from wayhouse.functions.temporal import (
    is_malformed_date,
    is_malformed_time,
    normalize_time,
)
from wayhouse.operators.dedup import latest_for_table, latest_per_key
from wayhouse.operators.joins import union_all
from wayhouse.operators.shuffles import repartition_for_sort
from wayhouse.session import in_parallel, materialize
from wayhouse.sources.inputs import SourceLike, open_source, read_table
from wayhouse.sources.schemas import LOADED_ON, id_column
from wayhouse.sources.tables import PartitionedTable


class MalformedBookingsError(ValueError):
    """Raised when a booking's date or time cannot be cast and the run is configured to fail on malformed rows."""


@dataclass(frozen=True)
class BookingKind:
    """The business key of a booking table, and which of its string columns hold dates and times.

    ``alike`` lists the columns whose values many bookings share, coarsest first.
    """

    product: str
    table: str
    key: tuple[str, ...]
    dates: tuple[str, ...]
    times: tuple[str, ...] = ()
    alike: tuple[str, ...] = ()

    @property
    def travel_date(self) -> str:
        return self.dates[0]

    def cast_failures(self) -> dict[str, Column]:
        """Map each date and time column to a predicate that is true when its cast fails. Nulls are valid."""
        return {
            **{name: is_malformed_date(name) for name in self.dates},
            **{name: is_malformed_time(name) for name in self.times},
        }

    def is_malformed(self) -> Column:
        return reduce(or_, self.cast_failures().values())

    def malformed(self, df: DataFrame) -> DataFrame:
        """Return the rows that ``typed`` drops, listing the invalid columns in ``malformed_columns``."""
        failed_columns = [
            when(failed, name) for name, failed in self.cast_failures().items()
        ]
        return df.filter(self.is_malformed()).withColumn(
            "malformed_columns", concat_ws(",", *failed_columns)
        )

    def require_well_formed(self, df: DataFrame) -> None:
        """Raise ``MalformedBookingsError`` if ``typed`` would drop any row."""
        example = (
            df.filter(self.is_malformed())
            .select("trip_id", *self.dates, *self.times)
            .first()
        )
        if example:
            raise MalformedBookingsError(
                f"{self.table} has malformed dates or times, for example {example.asDict()}"
            )

    def typed(self, df: DataFrame) -> DataFrame:
        """Drop malformed rows, cast dates and normalize times to ``HH:mm:ss``. Duplicates are kept."""
        casts = {name: col(name).try_cast("date") for name in self.dates}
        return df.filter(~self.is_malformed()).withColumns(
            casts | {name: normalize_time(name) for name in self.times}
        )

    def current(self, df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
        """Return the latest well-formed row for each booking."""
        return latest_per_key(self.typed(df), self.key, columns)

    def current_for(
        self,
        table: PartitionedTable,
        df: DataFrame,
        lookups: Mapping[str, DataFrame] | None = None,
    ) -> DataFrame:
        """Like ``current``, but partitioned so that writing to ``table`` needs no extra shuffle; see ``latest_for_table``."""
        return latest_for_table(
            table,
            self.typed(repartition_for_sort(df, "trip_id")),
            self.key,
            lookups,
            self.alike,
        )


ROUTE_COLUMNS = ("airport_src", "airport_dst")

FLIGHTS = BookingKind(
    product="flight",
    table="flight_bookings",
    key=("trip_id", "departure_date", "departure_time"),
    dates=("departure_date",),
    times=("departure_time",),
    alike=(
        "travel_class",
        "aircraft_id",
        "airline_id",
        *ROUTE_COLUMNS,
        "flight_number",
        "flight_duration",
        "departure_time",
    ),
)
HOTEL_STAYS = BookingKind(
    product="hotel",
    table="hotel_bookings",
    key=("trip_id", "check_in_date"),
    dates=("check_in_date", "check_out_date"),
    alike=("breakfast_included", "check_in_date", "check_out_date", LOADED_ON),
)
BOOKING_KINDS = (FLIGHTS, HOTEL_STAYS)


class SettledSource:
    """A source that materializes its current flights and stays once, for reuse across reports."""

    def __init__(self, spark: SparkSession, source: SourceLike) -> None:
        self._source = open_source(spark, source)
        materialized = in_parallel(
            spark,
            lambda kind: materialize(kind.current(self(kind.table)), kind.table),
            BOOKING_KINDS,
        )
        self.current = dict(zip(BOOKING_KINDS, materialized))

    def __call__(self, table: str) -> DataFrame:
        return self._source(table)


def read_current_bookings(
    spark: SparkSession, source: SourceLike, kind: BookingKind, *columns: str
) -> DataFrame:
    """Read the given columns of the current bookings of one kind."""
    if isinstance(source, SettledSource):
        return source.current[kind].select(*columns)
    return kind.current(read_table(spark, source, kind.table), columns)


def read_flights(spark: SparkSession, source: SourceLike, *columns: str) -> DataFrame:
    """Read the current flights, one row per trip, departure date and departure time."""
    return read_current_bookings(spark, source, FLIGHTS, *columns)


def read_stays(spark: SparkSession, source: SourceLike, *columns: str) -> DataFrame:
    """Read the current stays, one row per trip and check-in date."""
    return read_current_bookings(spark, source, HOTEL_STAYS, *columns)


def read_bookings(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Union current flights and stays as ``product``, ``trip_id``, ``customer_id``, ``travel_date`` and ``price``."""
    return union_all(
        [
            read_current_bookings(
                spark, source, kind, "trip_id", "customer_id", kind.travel_date, "price"
            )
            .withColumnRenamed(kind.travel_date, "travel_date")
            .withColumn("product", lit(kind.product))
            for kind in BOOKING_KINDS
        ]
    )


def read_master(
    spark: SparkSession, source: SourceLike, table: str, *columns: str
) -> DataFrame:
    """Read the latest record for each non-null id in a master table, selecting the id and the given columns."""
    key = id_column(table)
    df = read_table(spark, source, table).filter(all_not_null(key))
    return latest_per_key(df, [key], [key, *columns] if columns else None)
