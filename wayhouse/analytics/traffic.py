"""Airport and aircraft utilization: day/night mix, monthly traffic, connections and load factor."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    floor,
    lag,
    posexplode,
    sequence,
    struct,
    when,
)

from wayhouse.analytics.routes import join_route_airports
from wayhouse.functions.money import safe_divide, total
from wayhouse.functions.nulls import all_not_null
from wayhouse.functions.temporal import (
    SECONDS_PER_DAY,
    day_or_night,
    epoch_seconds,
    extract_hour,
    is_weekend,
    month_start,
    parse_date,
)
from wayhouse.models.bookings import FLIGHTS, ROUTE_COLUMNS, read_flights, read_master
from wayhouse.operators.joins import Lookup
from wayhouse.session import materialize
from wayhouse.sources.inputs import SourceLike, read_table

TIGHT_LAYOVER_MINUTES = 45
MAX_LAYOVER_MINUTES = 1440
MAX_FLIGHT_MINUTES = 9999

_PERIOD_SECONDS = 64 * SECONDS_PER_DAY


def day_night_mix(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute bookings, revenue and booking share per origin airport by day/night and weekday/weekend."""
    flights = read_flights(
        spark, source, "airport_src", "departure_date", "departure_time", "price"
    )
    return (
        flights.groupBy(
            "airport_src",
            is_weekend("departure_date").alias("weekend_indr"),
            day_or_night(extract_hour("departure_time")).alias("day_night"),
        )
        .agg(count("*").alias("bookings"), total().alias("revenue"))
        .withColumn(
            "booking_share",
            safe_divide(
                "bookings", F.sum("bookings").over(Window.partitionBy("airport_src"))
            ),
        )
    )


def airport_monthly_traffic(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count departures, arrivals, destinations and international departures per airport and departure month."""
    routes = (
        read_flights(spark, source, *ROUTE_COLUMNS, "departure_date")
        .filter(all_not_null("departure_date"))
        .groupBy(*ROUTE_COLUMNS, month_start("departure_date").alias("traffic_month"))
        .agg(count("*").alias("flights"))
    )
    endpoints = join_route_airports(
        routes, read_master(spark, source, "airports", "country")
    ).select("*", posexplode(array(*ROUTE_COLUMNS)).alias("end", "airport_id"))
    is_origin = col("end") == 0
    is_international = col("src_country") != col("dst_country")
    flights = col("flights")
    return (
        endpoints.filter(all_not_null("airport_id"))
        .groupBy("airport_id", "traffic_month")
        .agg(
            F.sum(when(is_origin, flights).otherwise(0)).alias("departures"),
            F.sum(when(~is_origin, flights).otherwise(0)).alias("arrivals"),
            count_if(is_origin & col("airport_dst").isNotNull()).alias("destinations"),
            F.sum(when(is_origin & is_international, flights).otherwise(0)).alias(
                "international_departures"
            ),
        )
    )


def airline_seat_load(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute the load factor (booked passengers divided by seats) per airline and month.

    Reads the raw table because the fact table keeps one passenger per trip and would omit companions.
    Each departure uses the seat count of its largest listed aircraft, and is skipped if none is known.
    """
    departure_keys = ["airline_id", "flight_number", "departure_date"]
    raw_flights = (
        read_table(spark, source, FLIGHTS.table)
        .withColumn("departure_date", parse_date("departure_date"))
        .select(*departure_keys, "trip_id", "customer_id", "aircraft_id")
        .filter(all_not_null(*departure_keys, "trip_id"))
    )
    seats_lookup = Lookup(
        materialize(read_master(spark, source, "aircrafts", "seats"), "seats"),
        "aircraft_id",
    )
    passengers = (
        seats_lookup.attach(raw_flights)
        .groupBy(*departure_keys, "trip_id", "customer_id")
        .agg(F.max("seats").alias("seats"))
    )
    departures = passengers.groupBy(*departure_keys).agg(
        count("*").alias("passengers"), F.max("seats").alias("seats")
    )
    return (
        departures.filter("seats > 0")
        .groupBy("airline_id", month_start("departure_date").alias("departure_month"))
        .agg(
            count("*").alias("departures"),
            F.sum("passengers").alias("passengers"),
            F.sum("seats").alias("seats"),
        )
        .withColumn("load_factor", safe_divide("passengers", "seats"))
    )


def airport_connections(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute total, tight and impossible connection counts and the average layover per airport.

    A connection is a leg that departs within 24 hours from the airport where the trip's previous leg
    arrived, excluding direct return flights. The window is partitioned by trip and time period so that no
    task has to sort an entire trip. Legs near the end of a period are replicated into the next one as
    candidate inbound legs.
    """
    legs = read_flights(
        spark, source, *FLIGHTS.key, *ROUTE_COLUMNS, "flight_duration"
    ).filter(all_not_null(*FLIGHTS.key, *ROUTE_COLUMNS))
    duration_minutes = when(
        col("flight_duration").rlike(r"\A[0-9]{1,4}\z"),
        col("flight_duration").try_cast("int"),
    )
    departure_ts = col("leaves")
    departure_period = floor(departure_ts / _PERIOD_SECONDS)
    last_period = floor(
        (departure_ts + 60 * (MAX_FLIGHT_MINUTES + MAX_LAYOVER_MINUTES))
        / _PERIOD_SECONDS
    )
    inbound = lag(struct(*ROUTE_COLUMNS, "lands")).over(
        Window.partitionBy("trip_id", "period").orderBy("leaves")
    )
    layover_minutes = (departure_ts - col("inbound.lands")) / 60
    return (
        legs.withColumn("leaves", epoch_seconds("departure_date", "departure_time"))
        .select(
            "trip_id",
            *ROUTE_COLUMNS,
            "leaves",
            (departure_ts + 60 * duration_minutes).alias("lands"),
        )
        .withColumn("period", explode(sequence(departure_period, last_period)))
        .withColumn("inbound", inbound)
        .filter(col("period") == departure_period)
        .filter(
            "airport_src = inbound.airport_dst AND airport_dst <> inbound.airport_src"
        )
        .filter(layover_minutes <= MAX_LAYOVER_MINUTES)
        .groupBy(col("airport_src").alias("airport_id"))
        .agg(
            count("*").alias("connections"),
            count_if(layover_minutes < 0).alias("impossible"),
            count_if(
                (layover_minutes >= 0) & (layover_minutes < TIGHT_LAYOVER_MINUTES)
            ).alias("tight"),
            avg(layover_minutes).alias("avg_layover_minutes"),
        )
    )
