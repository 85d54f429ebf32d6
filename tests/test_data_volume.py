"""Tests for shuffle and write volume: jobs should shuffle as rarely as possible, and before rows are widened."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.rows import (
    make_customer,
    daily_run_time,
    make_flight,
    listed,
    make_master_tables,
    make_source,
    make_stay,
    write_parquet_tables,
)
from tests.test_plans import (
    iter_executed_plan_nodes,
    sum_plan_metric,
    get_executed_plan,
)
from wayhouse.models.facts import FACTS, FLIGHT_FACT
from wayhouse.operators.dedup import pre_aggregate_hot_keys
from wayhouse.operators.joins import AsOfLookup, as_of_join
from wayhouse.operators.merge import merge_into
from wayhouse.plans.marts import fact_table, read_dimensions, rebuild_marts
from wayhouse.plans.reports import mart_destination_report
from wayhouse.quality.audits import load_volume_monitor
from wayhouse.quality.checks import Unique, run_tests
from wayhouse.session import create_report_df
from wayhouse.sources.inputs import open_source
from wayhouse.sources.tables import Table
from wayhouse.sources.warehouse import Warehouse
from wayhouse.streaming.quality import BookingQuality


@pytest.fixture
def written(monkeypatch: pytest.MonkeyPatch) -> dict[str, DataFrame]:
    """Capture the last DataFrame written to each table, keyed by table name.

    Cleanup of intermediate files is disabled so that the DataFrames can be re-executed.
    """
    dfs_by_table, original_store = {}, Table._store

    def store_spy(table: Table, df: DataFrame, folder: str) -> None:
        dfs_by_table[table.path.rpartition("/")[2]] = df
        original_store(table, df, folder)

    monkeypatch.setattr(Table, "_store", store_spy)
    monkeypatch.setattr(
        "wayhouse.sources.files.Files.discard", lambda files, path: None
    )
    return dfs_by_table


def count_shuffles_with_column(df: DataFrame, column: str) -> int:
    """Count the shuffles in the executed plan of ``df`` whose schema includes ``column``."""
    exchanges = (
        node for node in iter_executed_plan_nodes(df) if node.nodeName() == "Exchange"
    )
    return sum(column in list(node.schema().fieldNames()) for node in exchanges)


def test_as_of_lookup_on_small_history_matches_as_of_join_without_shuffle(spark):
    versions_df = create_report_df(
        spark,
        [(1, 2, "a"), (1, 5, None), (None, 1, "x")],
        "key int, since int, name string",
    )
    events_df = create_report_df(
        spark,
        [(1, 1), (1, 2), (1, 4), (1, 4), (1, 5), (1, None), (None, 3)],
        "key int, day int",
    )
    result_df = AsOfLookup(versions_df, "key", "since").attach(events_df, "key", "day")
    assert listed(result_df) == listed(
        as_of_join(events_df, versions_df, "key", "day", "since")
    )
    assert count_shuffles_with_column(result_df, "day") == 0


def test_rebuild_shuffles_bookings_once_before_adding_surrogate_keys(
    spark, warehouse, written
):
    source = make_source(
        spark,
        **make_master_tables(),
        flight_bookings=[make_flight(1), make_flight(1), make_flight(2, "2024-04-01")],
    )
    rebuild_marts(
        warehouse,
        source,
        daily_run_time(1),
        [*FLIGHT_FACT.dimensions, FLIGHT_FACT.name],
    )
    columns = ("seat_number", FLIGHT_FACT.key, "sk_airline_id")
    assert [
        count_shuffles_with_column(written[FLIGHT_FACT.name], column)
        for column in columns
    ] == [1, 0, 0]
    assert listed(fact_table(warehouse, FLIGHT_FACT).read(), "nk_trip_id") == [1, 2]


def test_large_dimensions_add_no_extra_shuffle_of_bookings(
    spark, warehouse, written, without_broadcast
):
    unmatched_flights = [
        make_flight(2, customer_id=None, airport_src=9),
        make_flight(None, None, customer_id=9, aircraft_id=None),
    ]
    source = make_source(
        spark,
        **make_master_tables(),
        flight_bookings=[
            make_flight(1),
            make_flight(1),
            make_flight(1, "2024-04-01"),
            *unmatched_flights,
        ],
    )
    rebuild_marts(
        warehouse,
        source,
        daily_run_time(1),
        [*FLIGHT_FACT.dimensions, FLIGHT_FACT.name],
    )
    dimensions = read_dimensions(warehouse, FLIGHT_FACT.dimensions)
    expected_df = FLIGHT_FACT.build(
        source("flight_bookings"), dimensions, daily_run_time(1)
    )
    assert listed(fact_table(warehouse, FLIGHT_FACT).read()) == listed(expected_df)
    assert count_shuffles_with_column(written[FLIGHT_FACT.name], "seat_number") == 1


@pytest.mark.parametrize("fact", FACTS, ids=lambda fact: fact.name)
def test_fact_with_many_tasks_shuffles_only_packed_rows(
    spark, warehouse, written, without_broadcast, rough_tables, monkeypatch, fact
):
    num_tasks = spark.sparkContext.defaultParallelism + 1
    monkeypatch.setattr(
        "wayhouse.operators.dedup._tasks_and_allowance",
        lambda df, sampled: (num_tasks, sampled),
    )
    source = open_source(spark, rough_tables)
    rebuild_marts(warehouse, source, daily_run_time(1), [*fact.dimensions, fact.name])
    expected_df = fact.build(
        source(fact.bookings.table),
        read_dimensions(warehouse, fact.dimensions),
        daily_run_time(1),
    )
    assert listed(fact_table(warehouse, fact).read()) == listed(expected_df)
    assert [
        count_shuffles_with_column(written[fact.name], column)
        for column in ("_parcel", "price")
    ] == [1, 0]


def test_early_key_lookup_does_not_change_deduplication_result(
    spark, warehouse, without_broadcast
):
    flights = [
        make_flight(seat_number="1A", customer_id=2, airport_dst=3),
        make_flight(seat_number="1B"),
    ]
    source = make_source(spark, **make_master_tables(), flight_bookings=flights)
    rebuild_marts(
        warehouse,
        source,
        daily_run_time(1),
        [*FLIGHT_FACT.dimensions, FLIGHT_FACT.name],
    )
    assert listed(fact_table(warehouse, FLIGHT_FACT).read(), "seat_number") == ["1A"]


def test_only_hot_keys_are_pre_aggregated(spark):
    skewed_df = spark.range(200_000).selectExpr(
        "CASE id % 4 WHEN 0 THEN -1 WHEN 1 THEN NULL ELSE id DIV 4 END AS key"
    )
    key_counts_df = (
        pre_aggregate_hot_keys(skewed_df, ["key"], lambda hot_df: hot_df.distinct())[0]
        .groupBy("key")
        .count()
    )
    assert (
        listed(key_counts_df.filter("count <> 2")) == [(-1, 1), (None, 1)]
        and key_counts_df.count() == 50_002
    )


def test_unique_check_shuffles_packed_keys_without_collisions(spark):
    def measure_shuffle_bytes(key_expr: str) -> int:
        models = {"keys": spark.range(50_000).selectExpr(f"{key_expr} AS key")}
        return sum_plan_metric(
            run_tests([Unique("keys", "key")], models),
            "Exchange",
            "shuffleBytesWritten",
        )

    assert measure_shuffle_bytes("md5(string(id))") < 0.8 * measure_shuffle_bytes(
        "upper(md5(string(id)))"
    )
    keys = [
        "6a" * 16,
        "6a" * 16,
        "6A" * 16,
        "j" * 16,
        "j" * 16 + "k",
        "x" * 32,
        "y" * 32,
        "",
    ]
    models = {"keys": create_report_df(spark, [(key,) for key in keys], "key string")}
    assert listed(run_tests([Unique("keys", "key")], models), "failures") == [1]


def test_visitors_and_origins_are_counted_by_packed_keys(spark, warehouse):
    source = make_source(
        spark,
        **make_master_tables(),
        flight_bookings=[make_flight(1), make_flight(2)],
        hotel_bookings=[make_stay()],
    )
    report_df = mart_destination_report(spark, source, warehouse=warehouse)
    assert listed(report_df, "flights", "origins", "visitors") == [(2, 1, 1)]
    shuffle_schemas = [
        node.schema().catalogString()
        for node in iter_executed_plan_nodes(report_df)
        if node.nodeName() == "Exchange"
    ]
    assert max(schema.count(":binary") for schema in shuffle_schemas) == 2


def test_merge_does_not_shuffle_prepartitioned_rows_for_new_month(
    spark, warehouse, written
):
    table = warehouse.dated_mart("sales", "day")
    sales_df = spark.range(1000).selectExpr(
        "id", "if(id < 2, DATE '2024-03-01', DATE '2024-04-01') AS day", "1 AS run"
    )
    table.replace(sales_df.filter("id < 2"))
    merge_into(
        table,
        table.arranged(sales_df.filter("id > 0").withColumn("run", lit(2))),
        ["id"],
    )
    assert listed(table.read(), "id", "run") == [
        (0, 1),
        *((n, 2) for n in range(1, 1000)),
    ]
    assert sum_plan_metric(written["sales"], "Exchange", "shuffleRecordsWritten") == 3


def test_orphan_check_against_large_customer_table_does_not_shuffle_bookings(
    spark, written, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "100")
    flights = [
        make_flight(1),
        make_flight(2, customer_id=None),
        make_flight(3, customer_id=-1),
    ]
    source = make_source(
        session,
        customers=[make_customer(n) for n in range(500)],
        flight_bookings=flights,
    )
    job = BookingQuality(Warehouse(session, str(tmp_path)), source)
    quarantine = job.warehouse.quarantine("failing")
    job.warehouse.quarantine = lambda name: quarantine
    job.apply(source("flight_bookings"), 0)
    assert listed(quarantine.read(), "trip_id", "reasons") == [(3, "orphan")]
    assert "SortMergeJoin" not in get_executed_plan(written["failing"])


def test_duplicate_count_scales_shuffle_partitions_with_table_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("wayhouse.operators.dedup.ROWS_PER_TASK", 500)
    flights = [make_flight(n % 19_000) for n in range(20_000)]
    report_df = load_volume_monitor(
        spark, write_parquet_tables(tmp_path, flight_bookings=flights)
    )
    assert listed(report_df, "row_count", "copied_rows") == [(20_000, 1000)]
    exchanges = [
        node
        for node in iter_executed_plan_nodes(report_df)
        if node.nodeName() == "Exchange"
    ]
    assert max(node.numPartitions() for node in exchanges) >= 30
