"""Approximate metrics that use fixed-size sketches where exact computation would be expensive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    date_add,
    explode,
    get,
    grouping_id,
    lit,
    percentile_approx,
    sequence,
    when,
)

from wayhouse.functions.nulls import all_not_null
from wayhouse.functions.sketches import estimate_distinct_count, distinct_sketch
from wayhouse.functions.temporal import parse_date
from wayhouse.models.bookings import BOOKING_KINDS, FLIGHTS, ROUTE_COLUMNS, read_flights
from wayhouse.operators.joins import union_all
from wayhouse.sources.inputs import SourceLike, read_table

FARE_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# A quantile's rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 2000


def approx_route_travellers(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Estimate distinct travellers, including companions, per route, per origin and overall, with about 1% error.

    Sketches are built once per route and merged for the higher rollup levels.
    """
    raw_flights = (
        read_table(spark, source, FLIGHTS.table)
        .select(*ROUTE_COLUMNS, "customer_id")
        .dropna()
    )
    routes = raw_flights.groupBy(*ROUTE_COLUMNS).agg(
        count("*").alias("rows"), distinct_sketch("customer_id").alias("sketch")
    )
    rolled_up = routes.rollup(*ROUTE_COLUMNS).agg(
        get(lit(["route", "origin", "total"]), bit_count(grouping_id())).alias(
            "group_level"
        ),
        F.sum("rows").alias("row_count"),
        estimate_distinct_count("sketch").alias("travellers"),
    )
    return rolled_up.select("group_level", *ROUTE_COLUMNS, "row_count", "travellers")


def approx_fare_quantiles(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Estimate the p50, p90 and p99 fare per airline and class. Each is an observed price, not interpolated."""
    flights = read_flights(spark, source, "airline_id", "travel_class", "price").filter(
        all_not_null("price")
    )
    quantiles = percentile_approx(
        "price", list(FARE_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return flights.groupBy("airline_id", "travel_class").agg(
        count("*").alias("bookings"),
        *(quantiles[index].alias(name) for index, name in enumerate(FARE_QUANTILES)),
    )


def approx_active_customers_30d(
    spark: SparkSession, source: SourceLike, *, days: int = 30
) -> DataFrame:
    """Estimate distinct customers who flew or checked in during the ``days`` days ending on each travel date.

    Sketches are built once per date, then exploded to every rolling window containing that date and merged.
    """
    raw_bookings = union_all(
        [
            read_table(spark, source, kind.table).select(
                "customer_id", parse_date(kind.travel_date).alias("day")
            )
            for kind in BOOKING_KINDS
        ]
    )
    return (
        raw_bookings.dropna()
        .groupBy("day")
        .agg(count("*").alias("rows"), distinct_sketch("customer_id").alias("sketch"))
        .withColumn("travel_date", explode(sequence("day", date_add("day", days - 1))))
        .groupBy("travel_date")
        .agg(
            F.sum(when(col("day") == col("travel_date"), col("rows"))).alias(
                "row_count"
            ),
            estimate_distinct_count("sketch").alias("active_customers"),
        )
        .filter(all_not_null("row_count"))
    )
