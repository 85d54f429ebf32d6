"""Hotel analytics: occupancy, room rates, length of stay, overlapping stays and destination affinity.

A stay covers the nights from check-in (inclusive) to check-out (exclusive).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_max,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_sub,
    datediff,
    explode,
    expr,
    floor,
    greatest,
    lead,
    least,
    lit,
    percentile,
    sequence,
    struct,
    when,
)

from wayhouse.functions.money import safe_divide
from wayhouse.functions.nulls import all_not_null
from wayhouse.functions.temporal import month_start, nights_booked
from wayhouse.models.bookings import HOTEL_STAYS, read_master, read_stays
from wayhouse.operators.baskets import frequent_pairs
from wayhouse.operators.joins import Lookup, salted_join
from wayhouse.session import materialize
from wayhouse.sources.inputs import SourceLike, read_table


def hotel_occupancy_daily(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count occupied rooms, arrivals and rooms with breakfast per hotel and night.

    Each stay becomes two events regardless of its length: +1 at check-in and -1 at check-out. The running
    total per hotel is constant between events, so only the totals are exploded into nights, not the stays.
    """
    stays = _read_overnight_stays(
        spark, source, "hotel_id", "breakfast_included"
    ).filter(all_not_null("hotel_id"))
    delta = col("change")
    daily_deltas = (
        stays.selectExpr(
            "*", "stack(2, check_in_date, 1, check_out_date, -1) AS (day, change)"
        )
        .groupBy("hotel_id", "day")
        .agg(
            F.sum(delta).alias("rooms"),
            count_if(delta > 0).alias("arrivals"),
            F.sum(when(col("breakfast_included"), delta).otherwise(0)).alias(
                "breakfast_rooms"
            ),
        )
    )
    hotel_window = Window.partitionBy("hotel_id").orderBy("day")
    return (
        daily_deltas.withColumns(
            {
                name: F.sum(name).over(hotel_window)
                for name in ("rooms", "breakfast_rooms")
            }
        )
        .withColumn("last_night", date_sub(lead("day").over(hotel_window), 1))
        .filter("rooms > 0")
        .withColumn("night", explode(sequence("day", "last_night")))
        .withColumn(
            "arrivals", when(col("night") == col("day"), col("arrivals")).otherwise(0)
        )
        .select("hotel_id", "night", "rooms", "arrivals", "breakfast_rooms")
    )


def city_room_rate_monthly(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute room nights, revenue and average daily rate per city and month, prorating prices by night."""
    stays = _read_overnight_stays(spark, source, "hotel_id", "price").filter(
        all_not_null("price")
    )
    months = sequence(
        month_start("check_in_date"),
        date_sub("check_out_date", 1),
        expr("INTERVAL 1 MONTH"),
    )
    nights_in_month = datediff(
        least("check_out_date", add_months("stay_month", 1)),
        greatest("check_in_date", "stay_month"),
    )
    return (
        stays.withColumn("stay_month", explode(months))
        .groupBy("hotel_id", "stay_month")
        .agg(
            F.sum(nights_in_month).alias("room_nights"),
            F.sum(safe_divide(col("price") * nights_in_month, nights_booked())).alias(
                "revenue"
            ),
        )
        .join(
            read_master(spark, source, "hotel", "city", "country"), "hotel_id", "left"
        )
        .groupBy("country", "city", "stay_month")
        .agg(
            F.sum("room_nights").alias("room_nights"), F.sum("revenue").alias("revenue")
        )
        .withColumn("avg_daily_rate", safe_divide("revenue", "room_nights"))
    )


def stay_length_by_score(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute mean and median nights and price per night by floored hotel score and breakfast inclusion.

    The median is exact. It is computed from a frequency table of stay lengths, which have low cardinality.
    """
    length_counts = (
        _read_overnight_stays(spark, source, "hotel_id", "price", "breakfast_included")
        .groupBy("hotel_id", "breakfast_included", nights_booked().alias("nights"))
        .agg(
            count("*").alias("stays"),
            count("price").alias("priced_stays"),
            F.sum("price").alias("price"),
        )
    )
    score_band = when(col("hotel_score").between(1, 5), floor("hotel_score")).cast(
        "int"
    )
    return (
        length_counts.join(
            read_master(spark, source, "hotel", "hotel_score"), "hotel_id", "left"
        )
        .groupBy(score_band.alias("score_band"), "breakfast_included")
        .agg(
            F.sum("stays").alias("stays"),
            safe_divide(F.sum(col("nights") * col("stays")), F.sum("stays")).alias(
                "avg_nights"
            ),
            percentile("nights", 0.5, col("stays")).alias("median_nights"),
            safe_divide(
                F.sum("price"), F.sum(col("nights") * col("priced_stays"))
            ).alias("price_per_night"),
        )
    )


def overlapping_stays(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Find stays that overlap an earlier stay of the same customer, with the number of overlapping nights.

    Individual stays are never sorted. They are aggregated per customer and check-in date to the minimum trip
    id for each check-out date, so summary size is bounded by the number of dates. Only these summaries are
    sorted, and they are joined back to the stays with a salted join.
    """
    stays = _read_overnight_stays(spark, source, "trip_id", "customer_id", "hotel_id")
    stays = materialize(stays.filter(all_not_null("customer_id")), "stays")
    day_keys = ["customer_id", "check_in_date"]
    preceding_frame = (Window.unboundedPreceding, -1)
    prior_days_window = (
        Window.partitionBy("customer_id")
        .orderBy("check_in_date")
        .rowsBetween(*preceding_frame)
    )
    daily_summaries = (
        stays.groupBy(*day_keys, col("check_out_date").alias("until"))
        .agg(F.min("trip_id").alias("first_trip"), count("*").alias("stays"))
        .groupBy(*day_keys)
        .agg(
            collect_list(struct("until", "first_trip")).alias("ends"),
            F.sum("stays").alias("stays"),
        )
        .withColumn("carried", F.max(array_max("ends.until")).over(prior_days_window))
        .filter("carried > check_in_date OR stays > 1")
    )
    # Stays with the same check-in date are ordered by trip id, nulls last.
    prior_stays = F.filter(
        "ends",
        lambda x: coalesce(x.first_trip < col("trip_id"), x.first_trip.isNotNull()),
    )
    return (
        salted_join(stays, daily_summaries, day_keys, "inner")
        .withColumn("busy_until", greatest("carried", array_max(prior_stays["until"])))
        .filter("check_in_date < busy_until")
        .select(
            "trip_id",
            "check_in_date",
            "customer_id",
            "hotel_id",
            "check_out_date",
            "busy_until",
        )
        .withColumn(
            "overlap_nights",
            datediff(least("check_out_date", "busy_until"), "check_in_date"),
        )
    )


def destination_affinity(
    spark: SparkSession, source: SourceLike, *, min_customers: int = 3
) -> DataFrame:
    """Compute association rules, in both directions, between cities visited by the same customers, for cross-selling.

    ``confidence`` is the share of ``city_a`` visitors who also visit ``city_b``. ``lift`` is that
    confidence divided by the share of all visitors who visit ``city_b``.
    """
    stays = read_stays(spark, source, "customer_id", "hotel_id").dropna()
    city_lookup = Lookup(
        materialize(
            read_master(spark, source, "hotel", "city").dropna(), "hotel-cities"
        ),
        "hotel_id",
    )
    stays_with_city = city_lookup.attach(
        stays, how="inner", key_rows=read_table(spark, source, HOTEL_STAYS.table)
    )
    visits = materialize(
        stays_with_city.select("customer_id", "city").distinct(), "visits"
    )
    total_visitors = visits.select("customer_id").distinct().count()
    city_visitors = visits.groupBy("city").count()
    directed_pairs = frequent_pairs(visits, min_customers).selectExpr(
        "stack(2, item_a, item_b, item_b, item_a) AS (city_a, city_b)",
        "baskets AS customers",
    )
    return (
        directed_pairs.join(city_visitors.toDF("city_a", "visitors_a"), "city_a")
        .join(city_visitors.toDF("city_b", "visitors_b"), "city_b")
        .withColumn("confidence", safe_divide("customers", "visitors_a"))
        .withColumn(
            "lift",
            safe_divide("confidence", safe_divide("visitors_b", lit(total_visitors))),
        )
        .select("city_a", "city_b", "customers", "confidence", "lift")
    )


def _read_overnight_stays(
    spark: SparkSession, source: SourceLike, *columns: str
) -> DataFrame:
    return read_stays(spark, source, *HOTEL_STAYS.dates, *columns).filter(
        "check_out_date > check_in_date"
    )
