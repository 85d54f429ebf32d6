"""Test the generic operators against brute-force references, with thresholds low enough to trigger skew handling."""

from __future__ import annotations

from collections import Counter
from itertools import combinations, pairwise, product
from math import ceil
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    desc,
    lit,
    ntile,
    repeat,
    row_number,
    spark_partition_id,
)

from tests.brute_force import (
    reference_shortest_paths,
    is_one_edit_apart,
    reference_connected_components,
    reference_page_rank,
)
from tests.rows import make_customer, listed, march_date, make_source
from wayhouse.operators.baskets import frequent_pairs
from wayhouse.operators.components import connected_components
from wayhouse.operators.dedup import latest_per_key
from wayhouse.operators.joins import (
    as_of_join,
    fits_broadcast,
    frequent_values,
    salted_join,
)
from wayhouse.operators.pagerank import page_rank
from wayhouse.operators.paths import all_pairs_shortest_paths
from wayhouse.operators.ranking import (
    ntile_from_row_number,
    exact_quantiles,
    with_row_numbers,
)
from wayhouse.operators.similarity import find_one_edit_pairs
from wayhouse.session import create_report_df


def max_partition_size(df) -> int:
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_latest_per_key_breaks_ties_in_ascending_order_with_nulls_last(spark):
    records = [
        make_customer(1, "Old"),
        *(
            make_customer(1, first_name, loaded_on=march_date(2))
            for first_name in (None, "ada", "Zoe", "Zoe")
        ),
        make_customer(None, "B"),
        make_customer(None, "A"),
    ]
    for rows in (records, records[::-1]):
        latest_df = latest_per_key(
            make_source(spark, customers=rows)("customers"), ["customer_id"]
        )
        assert listed(latest_df, "customer_id", "customer_first_name") == [
            (1, "Zoe"),
            (None, "A"),
        ]


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_spreads_hot_keys_and_matches_unsalted_join(spark, how):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    left = session.range(9000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 5 WHEN 1 THEN id END AS key"
    )
    right = session.range(6000).selectExpr("id AS key", "-id AS value")
    salted_df = salted_join(left, right, ["key"], how, rows_per_slice=100)
    unsalted_df = left.join(right, "key", how)
    assert listed(salted_df, "id", "key", "value") == listed(
        unsalted_df, "id", "key", "value"
    )
    assert max_partition_size(salted_df) < 2000 < 3000 < max_partition_size(unsalted_df)


def test_fits_broadcast_uses_measured_bytes_not_row_count(spark):
    assert fits_broadcast(spark.range(100_000))
    assert not fits_broadcast(
        spark.range(20).select(repeat(lit("x"), 1_000_000).alias("text"))
    )


def test_as_of_join_never_matches_future_versions(spark):
    versions_df = create_report_df(
        spark,
        [(1, 2, "a"), (1, 5, None), (None, 1, "x")],
        "key int, since int, name string",
    )
    events_df = create_report_df(
        spark,
        [(1, 1), (1, 2), (1, 4), (1, 4), (1, 9), (1, None), (None, 3)],
        "key int, day int",
    )
    assert listed(
        as_of_join(events_df, versions_df, "key", "day", "since"),
        "day",
        "since",
        "name",
    ) == [
        (1, None, None),
        (2, 2, "a"),
        (3, None, None),
        (4, 2, "a"),
        (4, 2, "a"),
        (9, 5, None),
        (None, None, None),
    ]


@pytest.mark.parametrize("size", [3, 1002])
def test_row_numbers_and_ntiles_match_global_window(spark, size):
    df = spark.range(size).selectExpr("id", "id * 37 % 11 AS spend")
    order_by = [desc("spend"), "id"]
    global_window = Window.orderBy(*order_by)
    expected_df = df.select(
        "id",
        row_number().over(global_window).alias("position"),
        ntile(4).over(global_window).alias("tile"),
    )
    assert listed(
        with_row_numbers(df, order_by).select(
            "id", "position", ntile_from_row_number(4).alias("tile")
        )
    ) == listed(expected_df)


def test_quantiles_are_exact_when_group_spans_many_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = Random(1)
    groups = {
        "large": [rng.randrange(500) for _ in range(2001)],
        "equal": [4] * 700,
        "single": [9],
    }
    df = create_report_df(
        session,
        [(name, x) for name, xs in groups.items() for x in (*xs, None)],
        "name string, x int",
    )
    quantiles_df = exact_quantiles(df, "x", ["name"], {"q1": (1, 4), "q3": (3, 4)})
    assert listed(quantiles_df) == sorted(
        (
            name,
            len(xs),
            *(sorted(xs)[ceil(len(xs) * quartile / 4) - 1] for quartile in (1, 3)),
        )
        for name, xs in groups.items()
    )


def test_one_edit_pairs_match_brute_force(spark):
    rng = Random(2)
    texts = [
        (rng.randrange(2), "".join(rng.choices("ab\U0001f6eb", k=rng.randrange(5))))
        for _ in range(150)
    ]
    pairs_df = find_one_edit_pairs(
        create_report_df(spark, [*texts, (0, None)], "block int, text string"),
        ["block"],
        "text",
    )
    assert listed(pairs_df) == [
        (*a, b[1])
        for a, b in combinations(sorted(set(texts)), 2)
        if a[0] == b[0] and is_one_edit_apart(a[1], b[1])
    ]


@pytest.mark.parametrize("min_baskets", [1, 3])
def test_frequent_pair_counts_are_exact_with_large_baskets(spark, min_baskets):
    rng = Random(3)
    baskets = [
        rng.sample(range(40), size)
        for size in (40, 38, 30, 25, *rng.choices(range(1, 5), k=60))
    ]
    basket_items_df = create_report_df(
        spark,
        [(n, item) for n, items in enumerate(baskets) for item in items],
        "a int, b int",
    )
    counts = Counter(
        pair for items in baskets for pair in combinations(sorted(items), 2)
    )
    expected = sorted(
        (*pair, count) for pair, count in counts.items() if count >= min_baskets
    )
    assert (
        listed(frequent_pairs(basket_items_df, min_baskets, items_per_tile=8))
        == expected
    )


def test_connected_components_with_long_chain_and_hub_split_across_tasks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "60")
    ids = Random(4).sample(range(-(2**62), 2**62, 2**40), 900)
    edges = [
        *pairwise(ids[:400]),
        *((ids[400], spoke) for spoke in ids[400:800]),
        *zip(ids[800::2], ids[801::2]),
    ]
    components_df = connected_components(
        create_report_df(session, edges * 2, "a bigint, b bigint"), batches_at_a_time=1
    )
    assert listed(components_df) == reference_connected_components(edges)


def test_page_rank_with_dangling_nodes_closed_cycle_and_salted_hubs(
    spark, without_broadcast
):
    rng = Random(5)
    edges = [
        (a, b, rng.randint(1, 9))
        for a, b in rng.sample(list(product(range(9), range(12))), 24)
    ]
    edges += [(0, 20, 1), (20, 21, 1), (21, 22, 1), (22, 20, 1)]
    scores_df = page_rank(
        create_report_df(spark, edges, "a int, b int, weight int"), edges_per_slice=2
    )
    assert dict(scores_df.collect()) == pytest.approx(
        reference_page_rank(edges), abs=1e-12
    )


def test_shortest_paths_prefer_fewer_hops_at_equal_cost(spark, without_broadcast):
    edges = [
        (1, 2, 1),
        (2, 3, 1),
        (1, 3, 2),
        (3, 4, 1),
        (1, 4, 9),
        (4, 1, 1),
        (7, 8, 5),
    ]
    assert listed(
        all_pairs_shortest_paths(
            create_report_df(spark, edges, "a int, b int, cost bigint")
        )
    ) == reference_shortest_paths(edges)


def test_frequent_values_finds_hot_keys_in_multiple_columns_including_null(spark):
    df = spark.range(60_000).selectExpr(
        "if(id % 3 = 0, 7, id) AS number", "if(id % 2 = 0, NULL, string(id)) AS text"
    )
    counts_by_column = frequent_values(df, df.columns)
    assert {
        name: listed(counts_df.filter("_rows > 10000"), name)
        for name, counts_df in counts_by_column.items()
    } == {
        "number": [7],
        "text": [None],
    }


def test_salted_join_is_deterministic_when_lost_shuffle_output_is_recomputed(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    left = session.range(9000).repartition("id").selectExpr("id", "id % 3 AS key")
    joined_rdd = (
        salted_join(left, session.range(3).toDF("key"), ["key"], rows_per_slice=100)
        .select("id")
        .rdd
    )
    rows = session.sparkContext.runJob(joined_rdd, list, [0, 1, 2, 3])
    spark_env = session._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnHost(
        spark_env.blockManager().blockManagerId().host()
    )
    rows += session.sparkContext.runJob(joined_rdd, list, [4, 5, 6, 7])
    assert sorted(row.id for row in rows) == list(range(9000))
