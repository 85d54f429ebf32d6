"""Customer analytics: spend segments, RFM scores, cohort retention, demographics and travel profiles."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    datediff,
    desc,
    explode,
    greatest,
    least,
    lit,
    min_by,
    months_between,
    struct,
    when,
)

from wayhouse.defaults import REPORTING_DATE
from wayhouse.functions.money import (
    AMOUNT_TYPE,
    WIDE_AMOUNT_TYPE,
    zero_if_null,
    safe_divide,
    total,
    sum_or_zero,
)
from wayhouse.functions.nulls import all_not_null
from wayhouse.functions.temporal import age_in_years, month_start, parse_date
from wayhouse.models.bookings import (
    FLIGHTS,
    HOTEL_STAYS,
    BookingKind,
    read_bookings,
    read_current_bookings,
    read_flights,
    read_master,
)
from wayhouse.operators.ranking import (
    ntile_from_row_number,
    exact_quantiles,
    with_row_numbers,
)
from wayhouse.session import materialize
from wayhouse.sources.inputs import SourceLike, read_table

MAX_SCORE = 5
AGE_BAND_YEARS = 10
MAX_AGE = 110


def customer_spend_segments(
    spark: SparkSession, source: SourceLike, *, segments: int = 4
) -> DataFrame:
    """Split customers into equal-sized segments by total spend, 1 being the highest; ties go to the lower id."""

    def sum_product_spend(kind: BookingKind) -> Column:
        return sum_or_zero(when(col("product") == kind.product, col("price"))).alias(
            f"{kind.product}_spend"
        )

    spend = (
        read_bookings(spark, source)
        .filter(all_not_null("customer_id"))
        .groupBy("customer_id")
        .agg(sum_product_spend(FLIGHTS), sum_product_spend(HOTEL_STAYS))
        .withColumn(
            "total_spend",
            (col("flight_spend") + col("hotel_spend")).cast(WIDE_AMOUNT_TYPE),
        )
    )
    ranked = with_row_numbers(spend, [desc("total_spend"), "customer_id"])
    return ranked.select(
        *spend.columns, ntile_from_row_number(segments).alias("segment")
    )


def customer_rfm_scores(
    spark: SparkSession, source: SourceLike, *, reporting_day: date = REPORTING_DATE
) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value (RFM).

    A score increases by one for every full 20% of customers with a strictly worse value. This is
    equivalent to exceeding a quintile cutoff, so twelve exact cutoffs replace three global rankings.
    """
    customers = (
        read_bookings(spark, source)
        .filter(col("customer_id").isNotNull() & (col("travel_date") <= reporting_day))
        .groupBy("customer_id")
        .agg(
            datediff(lit(reporting_day), F.max("travel_date")).alias("recency_days"),
            count_distinct("trip_id").alias("trips"),
            sum_or_zero().alias("spend"),
        )
    )
    customers = materialize(customers, "rfm")
    metrics = {
        "recency_score": -col("recency_days"),
        "frequency_score": col("trips"),
        "monetary_score": col("spend"),
    }
    values = customers.select(
        *(metric.cast(AMOUNT_TYPE).alias(score) for score, metric in metrics.items())
    )
    fractions = {f"cut_{n}": (n, MAX_SCORE) for n in range(1, MAX_SCORE)}
    quintiles = exact_quantiles(
        values.unpivot([], list(metrics), "score", "merit"),
        "merit",
        ["score"],
        fractions,
    )
    cutoffs = {
        row.score: [row[name] for name in fractions] for row in quintiles.collect()
    }
    return customers.withColumns(
        {
            score: sum(
                ((metric > cutoff).cast("int") for cutoff in cutoffs.get(score, ())),
                lit(1),
            )
            for score, metric in metrics.items()
        }
    )


def customer_cohort_retention(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by the month of first travel."""
    # collect_set deduplicates months, so a customer's set is bounded regardless of their booking count.
    active_months = (
        read_bookings(spark, source)
        .filter(all_not_null("customer_id", "travel_date"))
        .groupBy("customer_id")
        .agg(collect_set(month_start("travel_date")).alias("months"))
        .withColumn("cohort_month", array_min("months"))
        .select("cohort_month", explode("months").alias("month"))
    )
    return (
        active_months.groupBy(
            "cohort_month",
            months_between("month", "cohort_month").cast("int").alias("months_since"),
        )
        .agg(count("*").alias("active_customers"))
        .withColumn(
            "cohort_size",
            F.max("active_customers").over(Window.partitionBy("cohort_month")),
        )
        .withColumn("retention", safe_divide("active_customers", "cohort_size"))
    )


def passenger_demographics(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Aggregate flights and revenue by customer country, gender and ten-year age band at departure.

    Flights are pre-aggregated per customer and day to limit join skew: a high-volume customer such as
    an agency contributes only one row per day.
    """
    daily_totals = (
        read_flights(spark, source, "customer_id", "departure_date", "price")
        .groupBy("customer_id", "departure_date")
        .agg(count("*").alias("bookings"), F.sum("price").alias("price"))
    )
    customers = read_master(
        spark, source, "customers", "customer_gender", "customer_country", "birthdate"
    )
    age = col("age")
    age_band = when(age.between(0, MAX_AGE), age - age % AGE_BAND_YEARS)
    return (
        daily_totals.join(
            customers.withColumn("birthdate", parse_date("birthdate")),
            "customer_id",
            "left",
        )
        .withColumn("age", age_in_years("birthdate", "departure_date"))
        .groupBy("customer_country", "customer_gender", age_band.alias("age_band"))
        .agg(F.sum("bookings").alias("bookings"), total().alias("revenue"))
    )


def customer_travel_profile(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return booking counts, spend, first and last travel dates and favourites per customer, even without bookings."""
    customer_ids = (
        read_table(spark, source, "customers").select("customer_id").dropna().distinct()
    )
    flights = summarize_customer_bookings(spark, source, FLIGHTS, "airline_id").alias(
        "flight"
    )
    stays = summarize_customer_bookings(spark, source, HOTEL_STAYS, "hotel_id").alias(
        "stay"
    )
    return (
        customer_ids.join(flights, "customer_id", "left")
        .join(stays, "customer_id", "left")
        .select(
            "customer_id",
            coalesce("flight.bookings", lit(0)).alias("flights"),
            coalesce("stay.bookings", lit(0)).alias("stays"),
            (zero_if_null("flight.spend") + zero_if_null("stay.spend"))
            .cast(AMOUNT_TYPE)
            .alias("spend"),
            least("flight.first_travel", "stay.first_travel").alias("first_travel"),
            greatest("flight.last_travel", "stay.last_travel").alias("last_travel"),
            col("flight.favourite").alias("favourite_airline_id"),
            col("stay.favourite").alias("favourite_hotel_id"),
        )
    )


def summarize_customer_bookings(
    spark: SparkSession, source: SourceLike, kind: BookingKind, vendor_col: str
) -> DataFrame:
    """Return ``bookings``, ``spend``, ``first_travel``, ``last_travel`` and ``favourite`` per customer.

    ``favourite`` is the most frequent non-null value of ``vendor_col``; ties go to the smallest value.
    """
    bookings = read_current_bookings(
        spark, source, kind, "customer_id", vendor_col, kind.travel_date, "price"
    )
    sort_key = when(col(vendor_col).isNotNull(), struct(-col("bookings"), vendor_col))
    return (
        bookings.filter(all_not_null("customer_id"))
        .groupBy("customer_id", vendor_col)
        .agg(
            count("*").alias("bookings"),
            F.sum("price").alias("spend"),
            F.min(kind.travel_date).alias("first_travel"),
            F.max(kind.travel_date).alias("last_travel"),
        )
        .groupBy("customer_id")
        .agg(
            F.sum("bookings").alias("bookings"),
            total("spend").alias("spend"),
            F.min("first_travel").alias("first_travel"),
            F.max("last_travel").alias("last_travel"),
            min_by(vendor_col, sort_key).alias("favourite"),
        )
    )
