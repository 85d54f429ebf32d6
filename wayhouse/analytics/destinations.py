"""Reports built on the persisted star schema rather than the raw source tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, greatest, lit

from wayhouse.functions.keys import pack_key
from wayhouse.functions.money import mean_price, sum_or_zero
from wayhouse.models.dimensions import AIRPORTS, HOTELS, Dimension
from wayhouse.models.facts import FLIGHT_FACT, HOTEL_FACT
from wayhouse.operators.joins import Lookup, salted_join, union_all


def destination_report(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Aggregate inbound flights, origins, fares, hotel stays, room nights and visitors per city and month.

    ``package_stays`` counts stays whose trip includes a flight to any destination. Bookings with an unmatched
    airport, hotel or date key are reported under a null city or month, so totals reconcile with the fact tables.
    """

    def build_city_lookup(dimension: Dimension) -> Lookup:
        return Lookup(
            marts[dimension.name].select(dimension.surrogate_key, "city"),
            dimension.surrogate_key,
        )

    flights = build_city_lookup(AIRPORTS).attach(
        marts[FLIGHT_FACT.name].selectExpr(
            "sk_airport_dst_id",
            "date_id",
            "sk_customer_id",
            "sk_airport_src_id",
            "price AS fare",
            "true AS is_flight",
        ),
        "sk_airport_dst_id",
    )
    stays = marts[HOTEL_FACT.name].selectExpr(
        "sk_hotel_id",
        "check_in_date_id AS date_id",
        "sk_customer_id",
        "nk_trip_id",
        "duration_nights",
        "price",
    )
    flight_trips = (
        marts[FLIGHT_FACT.name]
        .select("nk_trip_id")
        .distinct()
        .withColumn("has_flight", lit(True))
    )
    stays = salted_join(
        build_city_lookup(HOTELS).attach(stays),
        flight_trips,
        ["nk_trip_id"],
        key_rows=stays,
    )
    month_lookup = Lookup(
        marts["dim_date"].select("date_id", "year_actual", "month_actual"),
        "date_id",
        bounded=True,
    )
    return (
        month_lookup.attach(union_all([flights, stays]))
        .groupBy("city", "year_actual", "month_actual")
        .agg(
            count("is_flight").alias("flights"),
            count_distinct(pack_key("sk_airport_src_id")).alias("origins"),
            sum_or_zero("fare").alias("flight_revenue"),
            mean_price("fare").alias("avg_fare"),
            (count("*") - count("is_flight")).alias("stays"),
            F.sum(greatest("duration_nights", lit(0))).alias("room_nights"),
            sum_or_zero().alias("hotel_revenue"),
            count("has_flight").alias("package_stays"),
            count_distinct(pack_key("sk_customer_id")).alias("visitors"),
        )
    )
