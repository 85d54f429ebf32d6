"""Route analytics: revenue, distance and yield, airline market share and fare outliers.

A route is a directed pair of airports. Flights are aggregated per route before joining to airports,
so a high-volume route contributes only one row to each of those joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, rank, when

from wayhouse.functions.geo import great_circle_km, is_valid_coordinate
from wayhouse.functions.money import mean_price, safe_divide, total
from wayhouse.functions.nulls import all_not_null
from wayhouse.models.bookings import FLIGHTS, ROUTE_COLUMNS, read_flights, read_master
from wayhouse.operators.joins import Lookup
from wayhouse.operators.ranking import exact_quantiles
from wayhouse.session import materialize
from wayhouse.sources.inputs import SourceLike

MIN_FLIGHTS_FOR_RANGE = 8
OUTLIER_IQR_MULTIPLIER = 3


def join_route_airports(
    routes: DataFrame, airports: DataFrame, how: str = "left"
) -> DataFrame:
    """Join airport attributes to routes, prefixed ``src_`` for the origin and ``dst_`` for the destination."""
    for role in ("src", "dst"):
        renamed_cols = [
            f"airport_{role}" if name == "airport_id" else f"{role}_{name}"
            for name in airports.columns
        ]
        routes = routes.join(airports.toDF(*renamed_cols), f"airport_{role}", how)
    return routes


def route_revenue(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Aggregate bookings, travellers and revenue per route, with city names. Null and unmatched airports are kept."""
    flights = read_flights(spark, source, *ROUTE_COLUMNS, "customer_id", "price")
    routes = flights.groupBy(*ROUTE_COLUMNS).agg(
        count("*").alias("bookings"),
        count_distinct("customer_id").alias("travellers"),
        total().alias("revenue"),
        mean_price().alias("avg_price"),
    )
    enriched = join_route_airports(
        routes, read_master(spark, source, "airports", "city")
    )
    return enriched.select(
        *ROUTE_COLUMNS,
        "src_city",
        "dst_city",
        "bookings",
        "travellers",
        "revenue",
        "avg_price",
    )


def route_distance_yield(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute great-circle distance, passenger-km and revenue per passenger-km by route, for priced flights."""
    flights = read_flights(spark, source, *ROUTE_COLUMNS, "price").filter(
        all_not_null("price")
    )
    routes = flights.groupBy(*ROUTE_COLUMNS).agg(
        count("*").alias("bookings"), total().alias("revenue")
    )
    airports = read_master(spark, source, "airports", "latitude", "longitude")
    distance = great_circle_km(
        "src_latitude", "src_longitude", "dst_latitude", "dst_longitude"
    )
    return (
        join_route_airports(
            routes,
            airports.filter(is_valid_coordinate("latitude", "longitude")),
            "inner",
        )
        .select(*ROUTE_COLUMNS, distance.alias("distance_km"), "bookings", "revenue")
        .withColumn("passenger_km", col("bookings") * col("distance_km"))
        .withColumn("yield_per_km", safe_divide("revenue", "passenger_km"))
    )


def route_airline_share(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute each airline's share and rank per route, and route concentration (HHI, the sum of squared shares)."""
    flights = read_flights(spark, source, *ROUTE_COLUMNS, "airline_id").dropna()
    route_window = Window.partitionBy(*ROUTE_COLUMNS)
    return (
        flights.groupBy(*ROUTE_COLUMNS, "airline_id")
        .agg(count("*").alias("bookings"))
        .withColumn(
            "share", safe_divide("bookings", F.sum("bookings").over(route_window))
        )
        .withColumn("share_rank", rank().over(route_window.orderBy(desc("bookings"))))
        .withColumn(
            "route_concentration", F.sum(col("share") * col("share")).over(route_window)
        )
    )


def fare_outliers(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Find flights priced more than three interquartile ranges below Q1 or above Q3 for their route and class.

    Quartiles are exact. Groups with fewer than eight flights are too small to define a range and are skipped.
    """
    group_keys = [*ROUTE_COLUMNS, "travel_class"]
    flights = read_flights(spark, source, *FLIGHTS.key, *group_keys, "price").filter(
        all_not_null(*group_keys, "price")
    )
    flights = materialize(flights, "priced-flights")
    quartiles = exact_quantiles(
        flights, "price", group_keys, {"q1": (1, 4), "q3": (3, 4)}
    )
    price = col("price")
    price_type = flights.schema["price"].dataType
    margin = OUTLIER_IQR_MULTIPLIER * (col("q3") - col("q1"))
    # A bound that overflows the price type becomes null, which is safe because no price can lie beyond it.
    bounds = {
        "low": (col("q1") - margin).try_cast(price_type),
        "high": (col("q3") + margin).try_cast(price_type),
    }
    fare_ranges = (
        quartiles.filter(col("group_rows") >= MIN_FLIGHTS_FOR_RANGE)
        .drop("group_rows")
        .withColumns(bounds)
    )
    side = when(price < col("low"), "low").when(price > col("high"), "high")
    flights_with_bounds = Lookup(
        materialize(fare_ranges, "quartiles"), *group_keys
    ).attach(flights, how="inner")
    return flights_with_bounds.select(
        *flights.columns, "q1", "q3", side.alias("side")
    ).filter(all_not_null("side"))
