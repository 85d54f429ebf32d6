"""Tests that shuffle optimizations reduce shuffle size without changing results."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.rows import make_flight, listed, make_source
from tests.test_plans import sum_plan_metric
from wayhouse.models.bookings import FLIGHTS
from wayhouse.operators.dedup import latest_for_table, is_duplicate_candidate
from wayhouse.operators.shuffles import TASK_COLUMN, shuffle_with_lookups
from wayhouse.quality.checks import Relationship, Unique, run_tests
from wayhouse.sources.tables import WRITE_PARTITION_COLUMN


def test_colocating_similar_flights_reduces_shuffle_bytes(spark, warehouse):
    def make_route_flight(trip_id: int, route: int) -> dict:
        id_fields = {
            "airline_id": route * 7 % 120,
            "airport_src": route * 11 % 400,
            "airport_dst": route * 13 % 397,
        }
        string_fields = {
            "flight_number": f"WH{route}",
            "flight_duration": str(route),
            "aircraft_id": f"A{route % 61}",
        }
        return make_flight(
            trip_id,
            departure_time=f"{route % 24}:{route % 59:02}",
            **id_fields,
            **string_fields,
        )

    flights = [make_route_flight(i % 39_000, i % 499) for i in range(40_000)]
    df = make_source(spark, flight_bookings=flights)(FLIGHTS.table).coalesce(1)
    current_df = FLIGHTS.current_for(
        warehouse.dated_mart("flights", FLIGHTS.travel_date), df
    )
    baseline_df = FLIGHTS.typed(df).repartition(
        spark.sparkContext.defaultParallelism, "trip_id"
    )
    assert listed(current_df.drop(WRITE_PARTITION_COLUMN)) == listed(
        FLIGHTS.current(df)
    )
    assert sum_plan_metric(
        current_df, "Exchange", "shuffleBytesWritten"
    ) < 0.7 * sum_plan_metric(baseline_df, "Exchange", "shuffleBytesWritten")


def test_shuffle_with_lookups_halves_shuffle_bytes_for_many_tasks(spark):
    num_tasks = spark.sparkContext.defaultParallelism + 1
    df = spark.range(0, 5000 * num_tasks, numPartitions=1).selectExpr(
        "id AS trip",
        "pmod(hash(id), 100000) AS customer",
        "concat('WH', pmod(hash(id, 1), 500)) AS flight",
        "concat(pmod(hash(id, 2), 40), 'C') AS seat",
        f"int(id % {num_tasks}) AS {TASK_COLUMN}",
    )
    shuffled_df = shuffle_with_lookups(df, num_tasks, {}, ["flight"])
    baseline_df = df.repartitionById(num_tasks, TASK_COLUMN)
    assert listed(shuffled_df) == listed(df)
    assert sum_plan_metric(
        shuffled_df, "Exchange", "shuffleBytesWritten"
    ) < 0.5 * sum_plan_metric(baseline_df, "Exchange", "shuffleBytesWritten")


def test_skewed_trip_is_spread_across_all_partitions(spark, warehouse):
    df = spark.range(200_000).selectExpr(
        "if(id % 4 = 0, id, NULL) AS trip",
        "id AS leg",
        "DATE '2024-03-01' AS day",
        "DATE '2024-03-02' AS loaded_on",
    )
    latest_df = latest_for_table(
        warehouse.dated_mart("legs", "day"), df, ["trip", "leg", "day"]
    )
    partition_sizes = listed(latest_df.groupBy(spark_partition_id()).count(), "count")
    assert (
        sum(partition_sizes) == 200_000
        and max(partition_sizes) < 1.5 * 200_000 / spark.sparkContext.defaultParallelism
    )


def test_unique_check_on_large_column_shuffles_only_duplicate_candidates(
    spark, monkeypatch
):
    monkeypatch.setattr("wayhouse.operators.dedup.ROWS_PER_TASK", 1000)
    models = {
        "keys": spark.range(60_000).selectExpr(
            "if(id < 50000, md5(string(id % 49990)), NULL) AS key"
        )
    }
    report_df = run_tests([Unique("keys", "key")], models)
    assert listed(report_df, "failures") == [10]
    assert sum_plan_metric(report_df, "Exchange", "shuffleRecordsWritten") < 100


@pytest.mark.parametrize(
    "key, suspects",
    [("id", 0), ("id % 25000", 50_000), ("greatest(id, 30000)", 50_000)],
)
def test_duplicate_candidates_are_no_rows_when_unique_and_all_rows_when_heavily_duplicated(
    spark, monkeypatch, key, suspects
):
    monkeypatch.setattr("wayhouse.operators.dedup.ROWS_PER_TASK", 1000)
    df = spark.range(50_000).selectExpr(f"{key} AS key")
    assert df.filter(is_duplicate_candidate(df, ["key"])).count() == suspects


def test_relationship_checks_shuffle_shared_parent_keys_once(spark):
    models = {
        "parent": spark.range(10_000),
        "low": spark.range(-2, 5),
        "high": spark.range(9998, 10_003),
    }
    report_df = run_tests(
        [Relationship(model, "id", "parent", "id") for model in ("low", "high")], models
    )
    assert listed(report_df, "model", "failures") == [("high", 3), ("low", 2)]
    assert sum_plan_metric(report_df, "Exchange", "shuffleRecordsWritten") < 11_000
