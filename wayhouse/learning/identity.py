"""Customer identity resolution: link ids that belong to the same person and build golden records.

Candidate pairs match exactly on two of first name, family name and birthdate, and are within edit
distance 1 on the third. Records missing the third field are blocked on home airport or favourite hotel
instead. A record linkage model learns the weight of agreement on each field, including gender, country
and travel attributes, and likely matches are clustered into connected components.
"""

from __future__ import annotations

from itertools import combinations
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    exists,
    explode,
    isnull,
    lag,
    levenshtein,
    lit,
    lower,
    max_by,
    nullif,
    pmod,
    struct,
    trim,
    when,
    xxhash64,
    zeroifnull,
)

from wayhouse.analytics.customers import summarize_customer_bookings
from wayhouse.analytics.duplicates import with_normalized_identity
from wayhouse.functions.money import zero_if_null, total
from wayhouse.functions.nulls import all_not_null
from wayhouse.learning.linkage import (
    DIFFERENT,
    EQUAL,
    SIMILAR,
    ComparisonPattern,
    estimate_match_probabilities,
)
from wayhouse.models.bookings import FLIGHTS, HOTEL_STAYS, read_master
from wayhouse.models.dimensions import CUSTOMERS
from wayhouse.operators.components import connected_components
from wayhouse.operators.joins import Lookup, union_all
from wayhouse.operators.similarity import find_one_edit_pairs
from wayhouse.session import in_parallel, materialize, create_report_df
from wayhouse.sources.inputs import SourceLike
from wayhouse.sources.schemas import LOADED_ON

IDENTITY_COLUMNS = ("first", "family", "born")
TRAVEL_COLUMNS = ("home_airport", "favourite_hotel")
CONTEXT_COLUMNS = ("gender", "country", *TRAVEL_COLUMNS)
MIN_MATCH_PROBABILITY = 0.9

_IDS_PER_SAMPLE_BUCKET = 100


def customer_identity_map(
    spark: SparkSession,
    source: SourceLike,
    *,
    min_probability: float = MIN_MATCH_PROBABILITY,
) -> DataFrame:
    """Map each customer id to its ``golden_customer_id``, the smallest id belonging to the same person."""
    return _resolve_identities(spark, source, min_probability).select(
        "customer_id", "golden_customer_id"
    )


def customer_golden_records(
    spark: SparkSession,
    source: SourceLike,
    *,
    min_probability: float = MIN_MATCH_PROBABILITY,
) -> DataFrame:
    """Build one golden record per person, with the latest non-null attributes and booking totals across their ids."""

    def latest_non_null(value: Column) -> Column:
        return max_by(value, when(value.isNotNull(), struct(LOADED_ON, "customer_id")))

    return (
        _resolve_identities(spark, source, min_probability)
        .groupBy("golden_customer_id")
        .agg(
            F.count("*").alias("merged_ids"),
            *(
                latest_non_null(nullif(trim(name), lit(""))).alias(name)
                for name in CUSTOMERS.attributes
            ),
            latest_non_null(col("born")).cast("date").alias("birthdate"),
            F.sum("flights").alias("flights"),
            F.sum("stays").alias("stays"),
            total("spend").alias("spend"),
        )
    )


def _resolve_identities(
    spark: SparkSession, source: SourceLike, min_probability: float
) -> DataFrame:
    profiles = materialize(_build_customer_profiles(spark, source), "people")
    record_count = profiles.count()
    attributes = profiles.select(
        "customer_id", struct(*IDENTITY_COLUMNS, *CONTEXT_COLUMNS).alias("traits")
    )
    pairs = materialize(
        _generate_candidate_pairs(profiles).union(
            _generate_travel_block_pairs(profiles)
        ),
        "candidate-pairs",
    )
    candidates = materialize(_compare_pairs(pairs, attributes), "candidates")
    random_patterns = _sample_random_patterns(attributes, record_count)
    probabilities = estimate_match_probabilities(
        *in_parallel(spark, _count_patterns, [candidates, random_patterns]),
        record_count,
    )
    match_patterns = [
        (list(pattern), probability)
        for pattern, probability in probabilities.items()
        if probability >= min_probability
    ]
    matches = candidates.join(
        broadcast(
            create_report_df(spark, match_patterns, "pattern array<int>, chance double")
        ),
        "pattern",
    )
    # Link an incomplete record only to its best match; otherwise it could merge two people with the same name.
    is_incomplete = exists(F.slice("pattern", 1, len(IDENTITY_COLUMNS)), isnull)
    best_matches = (
        matches.filter(is_incomplete)
        .groupBy("other")
        .agg(max_by("one", struct("chance", "one")).alias("one"))
    )
    components = connected_components(
        matches.filter(~is_incomplete).select("one", "other").unionByName(best_matches)
    )
    return profiles.join(
        components.withColumnRenamed("node", "customer_id"), "customer_id", "left"
    ).withColumn("golden_customer_id", coalesce("component", "customer_id"))


def _build_customer_profiles(spark: SparkSession, source: SourceLike) -> DataFrame:
    return (
        with_normalized_identity(read_master(spark, source, CUSTOMERS.table))
        .join(
            summarize_customer_bookings(spark, source, FLIGHTS, "airport_src").alias(
                "flight"
            ),
            "customer_id",
            "left",
        )
        .join(
            summarize_customer_bookings(spark, source, HOTEL_STAYS, "hotel_id").alias(
                "stay"
            ),
            "customer_id",
            "left",
        )
        .select(
            "customer_id",
            *CUSTOMERS.attributes,
            LOADED_ON,
            *(col(name).cast("string") for name in IDENTITY_COLUMNS),
            lower(trim("customer_gender")).alias("gender"),
            lower(trim("customer_country")).alias("country"),
            col("flight.favourite").alias("home_airport"),
            col("stay.favourite").alias("favourite_hotel"),
            zeroifnull("flight.bookings").alias("flights"),
            zeroifnull("stay.bookings").alias("stays"),
            (zero_if_null("flight.spend") + zero_if_null("stay.spend")).alias("spend"),
        )
    )


def _generate_candidate_pairs(profiles: DataFrame) -> DataFrame:
    """Pair exact duplicates with their smallest id only, and use that id to represent them in fuzzy matching."""
    complete_records = profiles.select(*IDENTITY_COLUMNS, "customer_id").dropna()
    distinct_identities = complete_records.groupBy(*IDENTITY_COLUMNS).agg(
        F.min("customer_id").alias("one"), F.count("*").alias("ids")
    )
    distinct_identities = materialize(distinct_identities, "spellings")
    exact_matches = Lookup(
        distinct_identities.filter("ids > 1"), *IDENTITY_COLUMNS
    ).attach(complete_records, how="inner")

    # Emit three rows per identity: each field is fuzzy-matched in turn, with the other two as the blocking key.
    blocking_key = ["field", "fixed_1", "fixed_2"]
    field_dfs = [
        distinct_identities.select(
            lit(field), *sorted(set(IDENTITY_COLUMNS) - {field}), field, "one"
        )
        for field in IDENTITY_COLUMNS
    ]
    field_values = union_all([df.toDF(*blocking_key, "text", "id") for df in field_dfs])
    fuzzy_matches = (
        find_one_edit_pairs(field_values, blocking_key, "text")
        .join(
            field_values.toDF(*blocking_key, "text_a", "one"), [*blocking_key, "text_a"]
        )
        .join(
            field_values.toDF(*blocking_key, "text_b", "other"),
            [*blocking_key, "text_b"],
        )
    )
    return fuzzy_matches.select("one", "other").union(
        exact_matches.select("one", "customer_id").filter("one <> customer_id")
    )


def _generate_travel_block_pairs(profiles: DataFrame) -> DataFrame:
    """Pair each record missing a name or birthdate (as ``other``) with the representative of each of its blocks.

    Blocking keys add travel attributes to two identity fields to split up common names. Complete records are preferred as representatives.
    """
    blocking_rules = [
        (*identity_fields, *travel_fields)
        for identity_fields in combinations(IDENTITY_COLUMNS, 2)
        for travel_fields in (TRAVEL_COLUMNS, TRAVEL_COLUMNS[:1], TRAVEL_COLUMNS[1:])
    ]
    blocking_keys = array(
        *(
            when(all_not_null(*fields), xxhash64(lit(rule_index), *fields))
            for rule_index, fields in enumerate(blocking_rules)
        )
    )
    block_members = profiles.select(
        col("customer_id").alias("other"),
        (~all_not_null(*IDENTITY_COLUMNS)).alias("incomplete"),
        explode(blocking_keys).alias("block"),
    ).filter(all_not_null("block"))
    representative_id = when(
        F.max("incomplete") & (F.count("*") > 1),
        F.min(struct("incomplete", "other"))["other"],
    )
    representatives = materialize(
        block_members.groupBy("block").agg(representative_id.alias("one")).dropna(),
        "travel-blocks",
    )
    pairs = Lookup(representatives, "block").attach(
        block_members.filter("incomplete"), how="inner"
    )
    return pairs.select("one", "other").filter("one <> other").distinct()


def _compare_pairs(pairs: DataFrame, attributes: DataFrame) -> DataFrame:
    lookup = Lookup(attributes, "customer_id")
    enriched_pairs = lookup.attach(
        lookup.attach(pairs, "one", rename={"traits": "a"}),
        "other",
        rename={"traits": "b"},
    )
    return enriched_pairs.select("one", "other", _pattern("a", "b"))


def _sample_random_patterns(attributes: DataFrame, record_count: int) -> DataFrame:
    """Sample comparison patterns for about one pair per customer, pairing hash-ordered neighbours in small hash buckets."""
    bucket = pmod(
        F.hash("customer_id"), lit(max(1, ceil(record_count / _IDS_PER_SAMPLE_BUCKET)))
    )
    neighbour = lag("traits").over(
        Window.partitionBy(bucket).orderBy(xxhash64("customer_id"))
    )
    return (
        attributes.withColumn("neighbour", neighbour)
        .filter(all_not_null("neighbour"))
        .select(_pattern("traits", "neighbour"))
    )


def _pattern(left_column: str, right_column: str) -> Column:
    """Return the comparison pattern of two attribute structs: an array with one agreement level per field."""

    def agreement_level(field: str) -> Column:
        left = col(left_column)[field]
        right = col(right_column)[field]
        is_similar = (
            levenshtein(left, right) == 1 if field in IDENTITY_COLUMNS else lit(False)
        )
        return (
            when(left == right, EQUAL)
            .when(is_similar, SIMILAR)
            .when(left != right, DIFFERENT)
        )

    return array(*map(agreement_level, IDENTITY_COLUMNS + CONTEXT_COLUMNS)).alias(
        "pattern"
    )


def _count_patterns(pairs: DataFrame) -> dict[ComparisonPattern, int]:
    return {
        tuple(pattern): count
        for pattern, count in pairs.groupBy("pattern").count().collect()
    }
