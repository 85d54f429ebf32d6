"""Jobs that run the data tests outside the daily pipeline, for one layer or for all layers.

Each job runs all of its tests, records the run as failed if any of them fails, and returns the report.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wayhouse.defaults import RUN_TIME
from wayhouse.models.facts import FACTS
from wayhouse.models.staging import staging_source, view_name
from wayhouse.plans.marts import build_dimensions, read_dimensions, read_marts
from wayhouse.plans.replay import CLOSING_RUNS, Run, replay
from wayhouse.plans.runs import RunRecord, run_id
from wayhouse.quality.checks import DataTest, Models
from wayhouse.quality.suite import (
    ALL_TESTS,
    DIMENSION_TESTS,
    FACT_TESTS,
    STAGING_TESTS,
    Findings,
    run_suite,
)
from wayhouse.sources.inputs import Source, SourceLike, open_source
from wayhouse.sources.schemas import SOURCE_TABLES
from wayhouse.sources.warehouse import Warehouse


def check_warehouse(warehouse: Warehouse, run_time: datetime) -> Findings:
    """Run all 71 tests against an existing warehouse without rebuilding anything."""
    return _test_layer(
        warehouse,
        "all",
        ALL_TESTS,
        _staging_views(warehouse.landed) | read_marts(warehouse),
        run_time,
    )


def data_tests_staging(
    spark: SparkSession,
    source: SourceLike,
    *,
    warehouse: Warehouse | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Run the 16 staging view tests, which check for non-null required booking columns and unique master ids."""
    views = _staging_views(open_source(spark, source))
    return _test_layer(
        warehouse or Warehouse(spark), "staging", STAGING_TESTS, views, run_time
    ).report


def data_tests_dimensions(
    spark: SparkSession,
    source: SourceLike,
    *,
    warehouse: Warehouse | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Rebuild the dimensions and run their 29 tests, including those for the date and time dimensions."""
    warehouse = warehouse or Warehouse(spark)
    build_dimensions(warehouse, staging_source(open_source(spark, source)), run_time)
    return _test_layer(
        warehouse, "dimensions", DIMENSION_TESTS, read_dimensions(warehouse), run_time
    ).report


def data_tests_facts(
    spark: SparkSession,
    source: SourceLike,
    *,
    warehouse: Warehouse | None = None,
    runs: Sequence[Run] = CLOSING_RUNS,
) -> DataFrame:
    """Replay the incremental runs and run the 26 fact tests, which detect missing and stale keys."""
    warehouse = warehouse or Warehouse(spark)
    replay(warehouse, open_source(spark, source), FACTS, runs)
    return _test_layer(
        warehouse, "facts", FACT_TESTS, read_marts(warehouse), runs[-1].time
    ).report


def _staging_views(source: Source) -> dict[str, DataFrame]:
    return {view_name(table): staging_source(source)(table) for table in SOURCE_TABLES}


def _test_layer(
    warehouse: Warehouse,
    layer: str,
    tests: Sequence[DataTest],
    models: Models,
    run_time: datetime,
) -> Findings:
    run = RunRecord(warehouse, f"{run_id(run_time)}-{layer}")
    test_results = run_suite(warehouse, tests, models, run.id)
    run.end(test_results.failed_tests)
    return test_results
