"""Deterministic sampling of the source tables for development, preserving each booking's related records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit, md5

from wayhouse.operators.joins import Lookup, union_all
from wayhouse.session import in_parallel, materialize, new_scratch_dir
from wayhouse.sources.inputs import Source, SourceLike, open_source, table_path
from wayhouse.sources.schemas import SOURCE_TABLES


def is_in_sample(zeros: int) -> Column:
    """Return whether the MD5 of the customer id starts with ``zeros`` zeros; each zero keeps 1 in 16 customers.

    Membership depends only on the id, so it is stable as the sources grow.
    """
    return md5(col("customer_id").cast("string")).startswith("0" * zeros)


def sampled(source: Source, zeros: int = 1) -> Source:
    """Filter a source to the sampled customers, their bookings and booked hotels. Other master tables are unfiltered."""

    def read_sampled_table(table: str) -> DataFrame:
        df = source(table)
        if table == "hotel":
            hotel_ids = materialize(
                read_sampled_table("hotel_bookings").select("hotel_id").distinct(),
                "booked-hotels",
            )
            return Lookup(hotel_ids, "hotel_id").attach(df, how="inner")
        return df.filter(is_in_sample(zeros)) if "customer_id" in df.columns else df

    return read_sampled_table


def sample_warehouse_by_customer(
    spark: SparkSession, source: SourceLike, *, into: str | None = None, zeros: int = 1
) -> DataFrame:
    """Write the sample to a new directory that any job can use as its source, and return counts per customer."""
    output_dir = into or new_scratch_dir(spark, "sample")
    sample = sampled(open_source(spark, source), zeros)
    in_parallel(
        spark,
        lambda table: sample(table).write.parquet(table_path(output_dir, table)),
        SOURCE_TABLES,
    )

    saved_sample = open_source(spark, output_dir)
    hotel_lookup = Lookup(
        saved_sample("hotel")
        .selectExpr("hotel_id", "hotel_id AS known_hotel")
        .distinct(),
        "hotel_id",
    )
    dfs = [
        saved_sample("customers").select("customer_id", lit(1).alias("record")),
        saved_sample("flight_bookings").select("customer_id", lit(1).alias("flight")),
        hotel_lookup.attach(saved_sample("hotel_bookings")).select(
            "customer_id", lit(1).alias("stay"), "known_hotel"
        ),
    ]
    return (
        union_all(dfs)
        .groupBy("customer_id")
        .agg(
            count("record").alias("customer_rows"),
            count("flight").alias("flight_rows"),
            count("stay").alias("hotel_booking_rows"),
            count_distinct("known_hotel").alias("known_hotels"),
        )
    )
