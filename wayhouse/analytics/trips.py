"""Trip-level analytics: itineraries, flight and hotel bundles, and hotel attach rates."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    greatest,
    lit,
    min_by,
    sort_array,
    struct,
    substring_index,
    unix_date,
    when,
)

from wayhouse.functions.money import WIDE_AMOUNT_TYPE, safe_divide, total, sum_or_zero
from wayhouse.functions.nulls import all_not_null
from wayhouse.functions.temporal import (
    SECONDS_PER_DAY,
    epoch_seconds,
    month_start,
    nights_booked,
    second_of_day,
)
from wayhouse.models.bookings import FLIGHTS, ROUTE_COLUMNS, read_flights, read_stays
from wayhouse.sources.inputs import SourceLike

_MAX_DATE_ORDINAL = date.max.toordinal()

# Matches an itinerary in which a leg's origin differs from the previous leg's destination.
_GAP_PATTERN = r">([^,]+),(?!\1>)"


def leg_sort_key() -> Column:
    """Return a numeric sort key that orders flights by departure date and time, nulls last."""
    day = coalesce(unix_date("departure_date"), lit(_MAX_DATE_ORDINAL)).cast("bigint")
    return day * (SECONDS_PER_DAY + 1) + coalesce(
        second_of_day("departure_time"), lit(SECONDS_PER_DAY)
    )


def trip_bundles(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return trips that have both a flight and a hotel stay, with flight, hotel and package revenue."""
    flights = (
        read_flights(spark, source, "trip_id", "departure_date", "price")
        .groupBy("trip_id")
        .agg(
            count("*").alias("flights"),
            F.min("departure_date").alias("first_departure"),
            sum_or_zero().alias("flight_revenue"),
        )
    )
    return (
        flights.join(_aggregate_stays_by_trip(spark, source), "trip_id")
        .select(
            "trip_id",
            "flights",
            "stays",
            "first_departure",
            "nights",
            "flight_revenue",
            "hotel_revenue",
        )
        .withColumn(
            "package_revenue",
            (col("flight_revenue") + col("hotel_revenue")).cast(WIDE_AMOUNT_TYPE),
        )
    )


def hotel_attach_rate(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute the share of flight trips that include a hotel, by the first flight's destination and travel class."""
    segment_columns = ["airport_dst", "travel_class"]
    first_flights = (
        read_flights(spark, source, *FLIGHTS.key, *segment_columns)
        .filter(all_not_null("trip_id"))
        .groupBy("trip_id")
        .agg(min_by(struct(*segment_columns), leg_sort_key()).alias("first"))
        .select("trip_id", "first.*")
    )
    return (
        first_flights.join(_aggregate_stays_by_trip(spark, source), "trip_id", "left")
        .groupBy(*segment_columns)
        .agg(
            count("*").alias("trips"),
            count("stays").alias("bundled_trips"),
            safe_divide(count("stays"), count("*")).alias("attach_rate"),
            sum_or_zero("hotel_revenue").alias("hotel_revenue"),
        )
    )


def trip_itineraries(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Build each trip's ordered itinerary (e.g. ``12>40,40>12``) and classify it as one-way, round trip or broken.

    A trip is broken if a leg's origin differs from the previous leg's destination. Legs are pre-aggregated
    by trip and month, so the final aggregation collects one row per month regardless of the number of legs.
    """
    flights = read_flights(spark, source, *FLIGHTS.key, *ROUTE_COLUMNS, "price").filter(
        all_not_null(*FLIGHTS.key, *ROUTE_COLUMNS)
    )
    legs = flights.select(
        "trip_id",
        month_start("departure_date").alias("month"),
        lit(1).alias("legs"),
        concat_ws(">", *ROUTE_COLUMNS).alias("itinerary"),
        col("departure_date").alias("first_departure"),
        col("departure_date").alias("last_departure"),
        "departure_time",
        col("price").alias("revenue"),
    )
    monthly_segments = _merge_journey_segments(
        legs,
        ["trip_id", "month"],
        order=epoch_seconds("first_departure", "departure_time"),
    )
    trips = _merge_journey_segments(monthly_segments, ["trip_id"], order=col("month"))
    is_round_trip = (col("legs") > 1) & (
        substring_index("itinerary", ">", 1) == substring_index("itinerary", ">", -1)
    )
    trip_type = (
        when(col("itinerary").rlike(_GAP_PATTERN), "broken")
        .when(is_round_trip, "round_trip")
        .otherwise("one_way")
    )
    return trips.select(
        "trip_id",
        "legs",
        "itinerary",
        "first_departure",
        "last_departure",
        trip_type.alias("trip_type"),
        "revenue",
    )


def _merge_journey_segments(
    segments: DataFrame, group_columns: list[str], order: Column
) -> DataFrame:
    """Merge each group's journey segments, sorted by ``order``, into one segment that can be merged again."""
    sorted_segments = sort_array(collect_list(struct(order, "itinerary")))
    return segments.groupBy(*group_columns).agg(
        F.sum("legs").cast("int").alias("legs"),
        array_join(sorted_segments["itinerary"], ",").alias("itinerary"),
        F.min("first_departure").alias("first_departure"),
        F.max("last_departure").alias("last_departure"),
        total("revenue").alias("revenue"),
    )


def _aggregate_stays_by_trip(spark: SparkSession, source: SourceLike) -> DataFrame:
    stays = read_stays(
        spark, source, "trip_id", "check_in_date", "check_out_date", "price"
    )
    return stays.groupBy("trip_id").agg(
        count("*").alias("stays"),
        F.sum(greatest(nights_booked(), lit(0))).alias("nights"),
        sum_or_zero().alias("hotel_revenue"),
    )
