"""Diagnostic reports of the source rows and values that cause data test failures."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, lit, when

from wayhouse.functions.nulls import all_not_null
from wayhouse.models.bookings import BOOKING_KINDS
from wayhouse.models.facts import FACTS
from wayhouse.operators.joins import union_all
from wayhouse.quality.suite import REQUIRED_COLUMNS
from wayhouse.sources.inputs import SourceLike, open_source, read_table
from wayhouse.sources.schemas import LOADED_ON, MASTER_TABLES, id_column

# Documented accepted values for travel_class and customer_gender.
TRAVEL_CLASSES = ("Economy", "Business", "First")
GENDERS = ("M", "F", "Other")


def failing_required_values(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return booking rows with null required columns, listing those columns. Includes rows corrected later."""
    report_dfs = []
    for booking_kind in BOOKING_KINDS:
        required_columns = REQUIRED_COLUMNS[booking_kind.table]
        invalid_df = read_table(spark, source, booking_kind.table).filter(
            " OR ".join(f"{name} IS NULL" for name in required_columns)
        )
        report_dfs.append(
            invalid_df.select(
                lit(booking_kind.table).alias("source_table"),
                "trip_id",
                "customer_id",
                col(booking_kind.travel_date).alias("travel_date"),
                LOADED_ON,
                concat_ws(
                    ",", *(when(col(name).isNull(), name) for name in required_columns)
                ).alias("missing_columns"),
            )
        )
    return union_all(report_dfs)


def failing_unique_ids(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return duplicated master table ids. ``versions`` is 1 for exact duplicates and higher for conflicting records."""
    report_dfs = []
    for table in MASTER_TABLES:
        df = read_table(spark, source, table).filter(all_not_null(id_column(table)))
        versions_df = df.groupBy(*df.drop(LOADED_ON).columns).agg(
            count("*").alias("rows"),
            F.min(LOADED_ON).alias("first"),
            F.max(LOADED_ON).alias("last"),
        )
        id_value = col(id_column(table)).cast("string").alias("id_value")
        report_dfs.append(
            versions_df.select(
                lit(table).alias("source_table"), id_value, "rows", "first", "last"
            )
        )
    return (
        union_all(report_dfs)
        .groupBy("source_table", "id_value")
        .agg(
            F.sum("rows").alias("row_count"),
            count("*").alias("versions"),
            F.min("first").alias("first_loaded_on"),
            F.max("last").alias("last_loaded_on"),
        )
        .filter("row_count > 1")
    )


def failing_references(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return booking foreign keys that have no match in any load of the master table."""
    read_source = open_source(spark, source)
    report_dfs = []
    for fact in FACTS:
        for column, dimension, _ in fact.roles:
            foreign_keys_df = (
                read_source(fact.bookings.table)
                .filter(all_not_null(column))
                .groupBy(col(column).alias("missing_id"))
                .agg(
                    count("*").alias("row_count"),
                    F.min(LOADED_ON).alias("first_loaded_on"),
                )
            )
            master_ids_df = (
                read_source(dimension.table)
                .select(col(id_column(dimension.table)).alias("missing_id"))
                .distinct()
            )
            # Use a left join: Spark would push an anti join below the aggregation and shuffle all rows of an id to one task.
            joined_df = foreign_keys_df.join(
                master_ids_df.withColumn("found", lit(True)), "missing_id", "left"
            )
            report_dfs.append(
                joined_df.filter(~all_not_null("found")).select(
                    lit(fact.bookings.table).alias("source_table"),
                    lit(column).alias("column_name"),
                    col("missing_id").cast("string"),
                    "row_count",
                    "first_loaded_on",
                )
            )
    return union_all(report_dfs)


def failing_accepted_values(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return invalid travel classes and genders. Matching is case-sensitive and does not trim whitespace."""
    rules = [
        ("flight_bookings", "travel_class", TRAVEL_CLASSES),
        ("customers", "customer_gender", GENDERS),
    ]
    invalid_dfs = [
        _select_invalid_values(
            read_table(spark, source, table),
            table,
            {column: ~col(column).isin(*accepted_values)},
        )
        for table, column, accepted_values in rules
    ]
    return _count_invalid_values(invalid_dfs, F.max(LOADED_ON).alias("last_loaded_on"))


def failing_date_time_casts(
    spark: SparkSession, source: SourceLike, *, strict: bool = False
) -> DataFrame:
    """Return malformed date and time strings that would exclude a booking from the fact tables.

    With ``strict``, raise ``MalformedBookingsError`` if any are found, for use as a pre-build check.
    """
    read_source = open_source(spark, source)
    if strict:
        for kind in BOOKING_KINDS:
            kind.require_well_formed(read_source(kind.table))
    invalid_dfs = [
        _select_invalid_values(
            read_source(kind.table), kind.table, kind.cast_failures()
        )
        for kind in BOOKING_KINDS
    ]
    return _count_invalid_values(invalid_dfs, F.min(LOADED_ON).alias("first_loaded_on"))


def _select_invalid_values(
    df: DataFrame, table: str, failure_conditions: Mapping[str, Column]
) -> DataFrame:
    values_df = df.select(
        LOADED_ON,
        *(
            when(is_invalid, col(name)).alias(name)
            for name, is_invalid in failure_conditions.items()
        ),
    )
    invalid_df = values_df.unpivot(
        LOADED_ON, list(failure_conditions), "column_name", "bad_value"
    ).filter(all_not_null("bad_value"))
    return invalid_df.withColumn("source_table", lit(table))


def _count_invalid_values(
    invalid_dfs: list[DataFrame], load_date_agg: Column
) -> DataFrame:
    grouped_by_value = union_all(invalid_dfs).groupBy(
        "source_table", "column_name", "bad_value"
    )
    return grouped_by_value.agg(count("*").alias("row_count"), load_date_agg)
