"""Tests for exact deduplication and its Bloom filters."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import array_repeat, col, explode, when

from tests.compare import assert_matches_sql
from tests.llm.corpus import create_documents_df
from tests.rows import listed
from wayhouse.crosscheck import statement
from wayhouse.llm.bloom import MAX_BLOCKS, build_duplicate_filter, bloom_anti_join
from wayhouse.llm.exact_dedup import find_exact_duplicates, drop_exact_duplicates
from wayhouse.llm.queries import exact_copies

LONG_TEXT = "word " * 200_000
ROWS = [
    *enumerate(
        [
            "a b",
            "a\t\r\n b",
            " a b",
            "A b",
            None,
            "",
            LONG_TEXT + "x",
            LONG_TEXT + "y",
            "a\xa0b",
        ],
        start=1,
    ),
    *[(10, "twice")] * 2,
    (None, "a  b"),
    (None, "nameless"),
]


def test_duplicate_groups_match_reference_sql(spark, medium_tables):
    assert_matches_sql(
        exact_copies(spark, medium_tables), statement("exact_copies"), medium_tables
    )


@pytest.mark.parametrize("max_blocks", [MAX_BLOCKS, 1])
def test_handles_edge_cases_with_default_and_saturated_bloom_filter(
    spark, without_broadcast, max_blocks
):
    docs_df = create_documents_df(spark, ROWS)
    assert listed(
        find_exact_duplicates(docs_df, max_blocks=max_blocks).drop("text_sha256")
    ) == [
        (1, 1, 3, True),
        (2, 1, 3, False),
        (3, 3, 1, True),
        (4, 4, 1, True),
        (5, 5, 2, True),
        (6, 5, 2, False),
        *((n, n, 1, True) for n in (7, 8, 9)),
        *[(10, 10, 2, True)] * 2,
        (None, 1, 3, False),
        (None, None, 1, True),
    ]
    deduplicated_df = drop_exact_duplicates(docs_df, max_blocks=max_blocks)
    assert deduplicated_df.dtypes == docs_df.dtypes and listed(
        deduplicated_df, "doc_id"
    ) == [1, 3, 4, 5, 7, 8, 9, 10, None]


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(create_documents_df(spark, [])).isEmpty()


def test_bloom_filter_flags_all_duplicates_with_few_false_positives(spark):
    num_copies = when(col("id") < 600, col("id") % 6 + 2).otherwise(1).cast("int")
    keys_df = spark.range(20_000).select(
        explode(array_repeat("id", num_copies)).alias("key")
    )
    candidates_df, unique_df = build_duplicate_filter(keys_df, keys_df.count()).split(
        keys_df, "key"
    )
    candidate_keys = set(listed(candidates_df))
    assert candidate_keys >= set(range(600)) and len(candidate_keys) < 1200
    assert unique_df.count() == 20_000 - len(candidate_keys)
    assert "Python" not in unique_df._jdf.queryExecution().executedPlan().toString()


def test_bloom_anti_join_is_exact_across_integer_types(spark):
    df = spark.range(3000).selectExpr("int(nullif(id, 7)) AS doc_id")
    unmatched_df = bloom_anti_join(df, "doc_id", spark.range(0, 3000, 3))
    assert listed(unmatched_df) == [*(n for n in range(3000) if n % 3 and n != 7), None]
