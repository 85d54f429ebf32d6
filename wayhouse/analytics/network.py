"""Graph analytics on bookings: airports connected by routes, and customers connected by shared trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from wayhouse.functions.money import AMOUNT_TYPE
from wayhouse.functions.nulls import all_not_null
from wayhouse.models.bookings import ROUTE_COLUMNS, read_flights
from wayhouse.operators.components import connected_components
from wayhouse.operators.joins import Lookup, union_all
from wayhouse.operators.pagerank import page_rank
from wayhouse.operators.paths import all_pairs_shortest_paths
from wayhouse.session import materialize
from wayhouse.sources.inputs import SourceLike, read_table
from wayhouse.sources.schemas import BOOKING_TABLES


def airport_hub_rank(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute each airport's PageRank in the route graph, weighted by flight count. Scores sum to 1."""
    flights = read_flights(spark, source, *ROUTE_COLUMNS).filter(
        "airport_src <> airport_dst"
    )
    routes = materialize(
        flights.groupBy(*ROUTE_COLUMNS).agg(count("*").alias("flights")), "routes"
    )
    departures = routes.groupBy(col("airport_src").alias("airport_id")).agg(
        F.sum("flights").alias("departures")
    )
    scores = page_rank(routes).toDF("airport_id", "hub_score")
    return scores.join(departures, "airport_id", "left").fillna({"departures": 0})


def cheapest_airport_paths(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Find the cheapest path between each pair of connected airports, along with the direct fare if any.

    A route's edge weight is the minimum positive price paid on it. Dates and times are ignored.
    """
    flights = read_flights(spark, source, *ROUTE_COLUMNS, "price").filter(
        "price > 0 AND airport_src <> airport_dst"
    )
    routes = materialize(
        flights.groupBy(*ROUTE_COLUMNS).agg(F.min("price").alias("direct_fare")),
        "routes",
    )
    paths = all_pairs_shortest_paths(
        routes.select(*ROUTE_COLUMNS, col("direct_fare").cast(AMOUNT_TYPE))
    )
    return paths.toDF(*ROUTE_COLUMNS, "fare", "legs").join(
        routes, list(ROUTE_COLUMNS), "left"
    )


def travel_companion_groups(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return the id and size of each customer's group of direct and indirect travel companions.

    Groups are connected components, identified by their minimum customer id. Reads the raw tables because
    the fact tables keep only one customer per booking. Each trip member is linked only to the trip's
    minimum customer id, so a trip with n customers produces n - 1 edges.
    """
    raw_bookings = union_all(
        [
            read_table(spark, source, table).select("trip_id", "customer_id")
            for table in BOOKING_TABLES
        ]
    )
    members = materialize(
        raw_bookings.filter(all_not_null("customer_id")).distinct(), "trip-members"
    )
    shared_trips = (
        members.groupBy("trip_id")
        .agg(F.min("customer_id").alias("leader"), F.max("customer_id").alias("last"))
        .filter("trip_id IS NOT NULL AND leader < last")
    )
    leader_lookup = Lookup(
        materialize(shared_trips.drop("last"), "shared-trips"), "trip_id"
    )
    edges = (
        leader_lookup.attach(members, how="inner")
        .filter("customer_id <> leader")
        .select("customer_id", "leader")
    )
    components = connected_components(edges.distinct()).withColumnRenamed(
        "node", "customer_id"
    )
    return (
        members.select("customer_id")
        .distinct()
        .join(components, "customer_id", "left")
        .select(
            "customer_id",
            coalesce("component", "customer_id").alias("group_id"),
            coalesce("component_size", lit(1)).alias("group_size"),
        )
    )
