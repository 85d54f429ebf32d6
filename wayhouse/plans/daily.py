"""The daily pipeline: extract, load, staging views, dimensions, facts and data tests, in that order."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from wayhouse.defaults import RUN_TIME
from wayhouse.models.bookings import BOOKING_KINDS
from wayhouse.models.facts import FACTS
from wayhouse.models.staging import view_name
from wayhouse.operators.joins import union_all
from wayhouse.operators.merge import LOOKBACK_DAYS
from wayhouse.plans.extract import extract_to_csv
from wayhouse.plans.load import CsvExport, land, load_export
from wayhouse.plans.marts import (
    build_dimensions,
    publish_staging,
    read_marts,
    refresh_fact,
    screen_landed,
)
from wayhouse.plans.runs import RunRecord, run_id
from wayhouse.quality.checks import Models
from wayhouse.quality.suite import ALL_TESTS, Findings, run_suite
from wayhouse.session import in_parallel, new_scratch_dir
from wayhouse.sources.csv_files import extract_source
from wayhouse.sources.inputs import Source, SourceLike, open_source
from wayhouse.sources.warehouse import Warehouse


@dataclass(frozen=True)
class DailyRunResult:
    """A run's data test results and a ``summary`` of row, test and failure counts per model."""

    findings: Findings
    summary: DataFrame


def run_daily_pipeline(
    source: Source | CsvExport | None,
    warehouse: Warehouse,
    run_time: datetime,
    *,
    extract_dir: str | None = None,
    truncate: bool = False,
    full_refresh: bool = False,
    lookback_days: int = LOOKBACK_DAYS,
    strict: bool = False,
) -> DailyRunResult:
    """Load ``source`` into the landing tables, refresh the star schema and run the data tests.

    A failed step raises ``RunStoppedError`` and no later step starts. Retrying with the same ``run_time``
    resumes from that step and gives the same result as an uninterrupted run. Failing data tests mark the
    run as failed, but do not raise or remove any data.

    Args:
        source: the day's rows, or a directory of CSV exports; ``None`` builds from data loaded by other jobs.
        extract_dir: output directory for CSV extracts. If unset, or for exports, rows are loaded directly.
        truncate: treat the source as a full snapshot and drop earlier batches once it is loaded.
        full_refresh: rebuild the facts instead of merging into them.
        lookback_days: number of days before a fact's latest travel date at which an incremental run starts.
        strict: fail before building the marts on a malformed booking date or time instead of quarantining the row.
    """
    spark = warehouse.spark
    run = RunRecord(warehouse, run_id(run_time))

    if isinstance(source, CsvExport):
        run.once("load", partial(load_export, warehouse, source, replace=truncate))
    elif source:
        if extract_dir:
            run.once("extract", partial(extract_to_csv, spark, source, extract_dir))
            source = extract_source(spark, extract_dir)
        run.once("load", partial(land, warehouse, source, run.id, replace=truncate))
    run.once(
        "screen",
        partial(
            in_parallel,
            spark,
            partial(screen_landed, warehouse, strict=strict),
            BOOKING_KINDS,
        ),
    )
    views = run.always("staging", partial(publish_staging, warehouse))

    def get_staging_view(table: str) -> DataFrame:
        return views[view_name(table)]

    run.once(
        "dimensions", partial(build_dimensions, warehouse, get_staging_view, run_time)
    )
    for fact in FACTS:
        run.once(
            fact.name,
            partial(
                refresh_fact,
                warehouse,
                fact,
                None,
                run_time,
                full_refresh,
                lookback_days,
            ),
        )
    marts = read_marts(warehouse)
    test_results = run.always(
        "tests", partial(run_suite, warehouse, ALL_TESTS, views | marts, run.id)
    )
    run.end(test_results.failed_tests)
    layers = [(warehouse.staging_schema, views), (warehouse.marts_schema, marts)]
    return DailyRunResult(test_results, _summarize(layers, test_results.report))


def daily_warehouse_run(
    spark: SparkSession,
    source: SourceLike,
    *,
    warehouse: Warehouse | None = None,
    extract_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Run the daily pipeline on a directory of source tables and return row, test and failure counts per model."""
    extract_dir = extract_dir or new_scratch_dir(spark, "extract")
    return run_daily_pipeline(
        open_source(spark, source),
        warehouse or Warehouse(spark),
        run_time,
        extract_dir=extract_dir,
    ).summary


def _summarize(layers: list[tuple[str, Models]], report: DataFrame) -> DataFrame:
    row_counts = union_all(
        [
            df.agg(
                lit(model).alias("model"),
                lit(schema).alias("schema_name"),
                count("*").alias("row_count"),
            )
            for schema, models in layers
            for model, df in models.items()
        ]
    )
    test_counts = report.groupBy("model").agg(
        count("*").cast("int").alias("tests"), F.sum("failures").alias("failures")
    )
    return row_counts.join(test_counts, "model")
