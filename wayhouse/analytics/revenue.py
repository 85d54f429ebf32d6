"""Revenue over time: by travel class, by calendar level and by airline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_distinct,
    desc,
    get,
    grouping_id,
    lit,
    month,
    quarter,
    row_number,
    unix_date,
    year,
)

from wayhouse.functions.money import mean_price, safe_divide, total, sum_or_zero
from wayhouse.functions.nulls import all_not_null
from wayhouse.functions.temporal import month_start
from wayhouse.models.bookings import (
    ROUTE_COLUMNS,
    read_bookings,
    read_flights,
    read_master,
)
from wayhouse.sources.inputs import SourceLike

# 52 weeks, so year-over-year comparisons fall on the same weekday.
DAYS_TO_PRIOR_YEAR = 364


def class_yield_monthly(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute monthly revenue, average fare and revenue share per travel class. Class names are not normalized."""
    flights = read_flights(spark, source, "departure_date", "travel_class", "price")
    return (
        flights.groupBy(
            month_start("departure_date").alias("departure_month"), "travel_class"
        )
        .agg(
            count("*").alias("bookings"),
            total().alias("revenue"),
            mean_price().alias("avg_price"),
        )
        .withColumn(
            "revenue_share",
            safe_divide(
                "revenue", F.sum("revenue").over(Window.partitionBy("departure_month"))
            ),
        )
    )


def revenue_calendar_rollup(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Roll up flight and hotel bookings, customers and revenue by month, quarter, year, product and grand total."""
    monthly_totals = (
        read_bookings(spark, source)
        .filter(all_not_null("travel_date"))
        .groupBy("product", month_start("travel_date").alias("month"), "customer_id")
        .agg(count("*").alias("bookings"), F.sum("price").alias("price"))
        .withColumns(
            {
                "year_actual": year("month"),
                "quarter_actual": quarter("month"),
                "month_actual": month("month"),
            }
        )
    )
    rollup_cols = ["product", "year_actual", "quarter_actual", "month_actual"]
    level_name = get(
        lit(["month", "quarter", "year", "product", "total"]), bit_count(grouping_id())
    )
    totals = monthly_totals.rollup(*rollup_cols).agg(
        level_name.alias("group_level"),
        F.sum("bookings").alias("bookings"),
        count_distinct("customer_id").alias("customers"),
        total().alias("revenue"),
    )
    return totals.select(
        "group_level", *rollup_cols, "bookings", "customers", "revenue"
    )


def airline_revenue_trend(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute daily revenue per airline, with rolling 7-day, year-to-date and prior-year (same weekday) values."""
    flights = read_flights(spark, source, "airline_id", "departure_date", "price")
    daily_totals = (
        flights.filter(all_not_null("airline_id", "departure_date"))
        .groupBy("airline_id", "departure_date")
        .agg(count("*").alias("bookings"), sum_or_zero().alias("revenue"))
    )
    date_window = Window.partitionBy("airline_id").orderBy(unix_date("departure_date"))
    ytd_window = Window.partitionBy("airline_id", year("departure_date")).orderBy(
        "departure_date"
    )
    return daily_totals.withColumns(
        {
            "revenue_7d": F.sum("revenue").over(date_window.rangeBetween(-6, 0)),
            "revenue_ytd": F.sum("revenue").over(ytd_window),
            "revenue_prior_year": F.max("revenue").over(
                date_window.rangeBetween(-DAYS_TO_PRIOR_YEAR, -DAYS_TO_PRIOR_YEAR)
            ),
        }
    )


def airline_top_routes(
    spark: SparkSession, source: SourceLike, *, routes: int = 5
) -> DataFrame:
    """Return the top routes by revenue per airline and year; ties go to the lower airport ids."""
    flights = read_flights(
        spark, source, "airline_id", *ROUTE_COLUMNS, "departure_date", "price"
    ).dropna()
    rank_window = Window.partitionBy("airline_id", "year_actual").orderBy(
        desc("revenue"), *ROUTE_COLUMNS
    )
    return (
        flights.groupBy(
            "airline_id", year("departure_date").alias("year_actual"), *ROUTE_COLUMNS
        )
        .agg(count("*").alias("bookings"), total().alias("revenue"))
        .withColumn("route_rank", row_number().over(rank_window))
        .filter(col("route_rank") <= routes)
        .join(
            read_master(spark, source, "airlines", "airline_name"), "airline_id", "left"
        )
        .select(
            "airline_id",
            "year_actual",
            "route_rank",
            "airline_name",
            *ROUTE_COLUMNS,
            "bookings",
            "revenue",
        )
    )
