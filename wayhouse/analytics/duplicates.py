"""Fuzzy matching of likely duplicate customers with different ids, which deduplication by id cannot detect."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, greatest, least, lit, nullif

from wayhouse.functions.names import normalize_name
from wayhouse.functions.temporal import parse_date
from wayhouse.models.bookings import read_master
from wayhouse.operators.joins import salted_join
from wayhouse.operators.similarity import find_one_edit_pairs
from wayhouse.session import materialize
from wayhouse.sources.inputs import SourceLike

# Sentinel value the source system uses for an unknown birthdate.
PLACEHOLDER_BIRTHDATE = date(1900, 1, 1)

# Each id in a salt bucket joins to every id with the matching name, so keep buckets small to limit fan-out.
IDS_PER_BUCKET = 500


def with_normalized_identity(customers: DataFrame) -> DataFrame:
    """Add normalized ``first``, ``family`` and ``born`` columns, with null for missing or placeholder values."""
    return customers.withColumns(
        {
            "first": normalize_name("customer_first_name"),
            "family": normalize_name("customer_family_name"),
            "born": nullif(parse_date("birthdate"), lit(PLACEHOLDER_BIRTHDATE)),
        }
    )


def duplicate_customer_pairs(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Find customer id pairs with the same birthdate and family name, and first names within edit distance 1.

    Distinct names are matched first and then joined back to ids, which avoids generating candidate
    pairs for customers that do not match.
    """
    blocking_keys = ["born", "family"]
    customers = with_normalized_identity(read_master(spark, source, "customers"))
    customers = materialize(
        customers.select(*blocking_keys, "first", "customer_id"), "people"
    ).dropna()
    exact_matches = (
        customers.groupBy(*blocking_keys, "first")
        .agg(count("*").alias("ids"))
        .filter("ids > 1")
    )
    name_pairs = find_one_edit_pairs(customers, blocking_keys, "first").withColumn(
        "name_distance", lit(1)
    )
    name_pairs = name_pairs.union(
        exact_matches.select(*blocking_keys, "first", "first", lit(0))
    )

    left = customers.toDF(*blocking_keys, "text_a", "one")
    right = customers.toDF(*blocking_keys, "text_b", "other")
    left_matches = materialize(
        salted_join(left, name_pairs, [*blocking_keys, "text_a"], "inner"),
        "matched-names",
    )
    pairs = salted_join(
        left_matches,
        right,
        [*blocking_keys, "text_b"],
        "inner",
        rows_per_slice=IDS_PER_BUCKET,
    )
    return pairs.filter("name_distance = 1 OR one < other").select(
        least("one", "other").alias("customer_a"),
        greatest("one", "other").alias("customer_b"),
        "name_distance",
    )
