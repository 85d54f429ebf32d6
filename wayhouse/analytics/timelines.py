"""Booking time series by date and by minute of day, zero-filled for periods with no bookings."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    lit,
    substring,
    zeroifnull,
)

from wayhouse.functions.money import total
from wayhouse.models.bookings import FLIGHTS, HOTEL_STAYS, read_bookings, read_flights
from wayhouse.models.calendar import CALENDAR_END, CALENDAR_START, calendar, clock
from wayhouse.sources.inputs import SourceLike


def calendar_daily_bookings(
    spark: SparkSession,
    source: SourceLike,
    *,
    first: date = CALENDAR_START,
    last: date = CALENDAR_END,
) -> DataFrame:
    """Return a gap-free daily series of flights, check-ins and revenue, with calendar attributes."""
    daily_totals = (
        read_bookings(spark, source)
        .filter(col("travel_date").between(first, last))
        .groupBy(col("travel_date").alias("date_actual"))
        .agg(
            count_if(col("product") == FLIGHTS.product).alias("flights"),
            count_if(col("product") == HOTEL_STAYS.product).alias("check_ins"),
            total().alias("revenue"),
        )
    )
    return _join_totals_to_timeline(
        calendar(spark, first, last), daily_totals, "date_actual"
    )


def clock_departure_profile(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return departures and revenue for every minute of the day, for shift and slot planning.

    Times with non-zero seconds have no ``time_id`` in the fact table; here they are truncated to the minute.
    """
    minute_totals = (
        read_flights(spark, source, "departure_time", "price")
        .groupBy(
            concat(substring("departure_time", 1, 6), lit("00")).alias("time_actual")
        )
        .agg(count("*").alias("departures"), total().alias("revenue"))
    )
    return _join_totals_to_timeline(clock(spark), minute_totals, "time_actual")


def _join_totals_to_timeline(
    timeline: DataFrame, totals: DataFrame, key: str
) -> DataFrame:
    metric_cols = [
        zeroifnull(name).alias(name) for name in totals.columns if name != key
    ]
    return timeline.join(totals, key, "left").select(*timeline.columns, *metric_cols)
