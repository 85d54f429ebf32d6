"""Tests for the query plan properties that determine whether a job scales to large tables."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import replace

import pytest

from tests.rows import (
    daily_run_time,
    make_flight,
    make_master_tables,
    make_stay,
    write_parquet_tables,
)
from wayhouse.analytics.revenue import class_yield_monthly
from wayhouse.models.bookings import ROUTE_COLUMNS
from wayhouse.models.facts import flight_fact
from wayhouse.plans.marts import build_dimensions, read_dimensions
from wayhouse.plans.reports import REPORTS
from wayhouse.sources.inputs import open_source
from wayhouse.sources.warehouse import Warehouse


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def iter_executed_plan_nodes(df) -> Iterator:
    """Run the query and yield the nodes of its final physical plan, with their metrics populated."""
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        yield (node := stack.pop())
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        else:
            stack += [node.children().apply(i) for i in range(node.children().size())]


def sum_plan_metric(df, node_prefix: str, metric_name: str) -> int:
    nodes = [
        node
        for node in iter_executed_plan_nodes(df)
        if node.nodeName().startswith(node_prefix)
    ]
    assert nodes, f"the plan has no {node_prefix}"
    return sum(node.metrics().apply(metric_name).value() for node in nodes)


def test_report_scan_prunes_unused_columns(spark, small_tables):
    scans = [
        node
        for node in iter_executed_plan_nodes(class_yield_monthly(spark, small_tables))
        if "Scan" in node.nodeName()
    ]
    (columns,) = [set(scan.requiredSchema().fieldNames()) for scan in scans]
    assert "price" in columns and not columns & {
        "customer_id",
        "airline_id",
        "aircraft_id",
        *ROUTE_COLUMNS,
    }


@pytest.mark.parametrize("threshold, shuffled_joins", [("10MB", 0), ("-1", 5)])
def test_fact_broadcasts_only_dimensions_within_threshold(
    spark, small_tables, threshold, shuffled_joins
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    warehouse = Warehouse(session)
    source = open_source(session, small_tables)
    build_dimensions(warehouse, source, daily_run_time(1))
    plan = get_executed_plan(
        flight_fact(
            source("flight_bookings"), read_dimensions(warehouse), daily_run_time(1)
        )
    )
    assert (
        len(re.findall(r"SortMergeJoin.*_slice", plan))
        == plan.count("SortMergeJoin")
        == shuffled_joins
    )
    assert not re.search("Cartesian|NestedLoop|Python", plan)


@pytest.mark.parametrize(
    "name",
    [
        "route_revenue",
        "failing_references",
        "dedup_lost_bookings",
        "load_volume_monitor",
        "fact_key_coverage",
    ],
)
def test_duplicate_rows_are_combined_before_shuffle(
    spark, without_broadcast, tmp_path, name
):
    flights = [make_flight(), *[make_flight(customer_id=99)] * 20_000]
    stays = [make_stay(hotel_id=99)] * 20_000
    tables = write_parquet_tables(
        tmp_path, **make_master_tables(), flight_bookings=flights, hotel_bookings=stays
    )
    assert (
        sum_plan_metric(
            REPORTS[name](spark, tables), "Exchange", "shuffleRecordsWritten"
        )
        < 100
    )
