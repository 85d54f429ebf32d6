"""Build, test and report on a flight and hotel booking warehouse.

The exit status is 0 on success, 1 if a step stopped with an error, 2 for wrong arguments, and 3 if
everything was built but data tests failed. Only status 1 is worth a retry.
"""

from __future__ import annotations

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from wayhouse.models.facts import FACTS
from wayhouse.operators.merge import LOOKBACK_DAYS
from wayhouse.plans.daily import run_daily_pipeline
from wayhouse.plans.data_tests import check_warehouse
from wayhouse.plans.export import export_marts
from wayhouse.plans.landing_upkeep import compact_landing, roll_back_loads
from wayhouse.plans.load import CsvExport
from wayhouse.plans.marts import ALL_MARTS, publish_all
from wayhouse.plans.reports import ALL_REPORTS, default_settings, publish_reports
from wayhouse.plans.sample import sample_warehouse_by_customer
from wayhouse.plans.upkeep import backfill_fact, rekey_facts
from wayhouse.quality.suite import Findings
from wayhouse.session import build_session, remove_scratch_dirs, in_parallel
from wayhouse.sources.database import Database
from wayhouse.sources.inputs import open_delivery_source, filter_by_load_date
from wayhouse.sources.tables import Table, by_day, by_month
from wayhouse.sources.warehouse import Warehouse
from wayhouse.streaming.job import StreamingJob
from wayhouse.streaming.journeys import TravelSpells, TripBundles
from wayhouse.streaming.landing import CsvFiles, HotelBookingFiles
from wayhouse.streaming.marts import LiveCustomers, LiveFlights
from wayhouse.streaming.quality import BookingQuality
from wayhouse.streaming.totals import AirportDemandWindows, DailyAirlineRevenue

EXIT_TESTS_FAILED = 3

_PARTITIONINGS = {"month": by_month, "day": by_day}
_REPORT_SETTINGS = {
    setting: value
    for name in ALL_REPORTS
    for setting, value in default_settings(name).items()
}
_STREAMING_JOBS: dict[str, Callable[[Warehouse], StreamingJob]] = {
    CsvFiles.name: CsvFiles,
    HotelBookingFiles.name: HotelBookingFiles,
    LiveFlights.name: lambda warehouse: LiveFlights(warehouse, warehouse.landed),
    LiveCustomers.name: LiveCustomers,
    DailyAirlineRevenue.name: DailyAirlineRevenue,
    AirportDemandWindows.name: AirportDemandWindows,
    TripBundles.name: TripBundles,
    TravelSpells.name: TravelSpells,
    BookingQuality.name: lambda warehouse: BookingQuality(warehouse, warehouse.landed),
}

Command = Callable[[Warehouse, Namespace], int | None]


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command in a session of its own, and return the exit status."""
    options = parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wayhouse").setLevel(logging.INFO)
    spark = build_session()
    try:
        return run_command(spark, options)
    finally:
        remove_scratch_dirs(spark)


def run_command(spark: SparkSession, options: Namespace) -> int:
    """Run a parsed command in a given session."""
    warehouse = Warehouse(
        spark, options.warehouse, date_partitioning=_PARTITIONINGS[options.partition_by]
    )
    return options.command(warehouse, options) or 0


def parse_args(arguments: Sequence[str] | None = None) -> Namespace:
    """The command and its options."""
    parser = ArgumentParser(prog="wayhouse", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def declare(command: Command) -> ArgumentParser:
        options = commands.add_parser(
            command.__name__.strip("_"),
            help=command.__doc__,
            description=command.__doc__,
        )
        options.set_defaults(command=command)
        options.add_argument(
            "--warehouse",
            required=True,
            metavar="FOLDER",
            help="the root folder of the warehouse",
        )
        options.add_argument(
            "--partition-by",
            choices=_PARTITIONINGS,
            default="month",
            help="layout of the facts",
        )
        options.add_argument(
            "--run-time",
            type=_instant,
            default=datetime.now(timezone.utc).replace(microsecond=0),
            help="ISO time, UTC unless it has an offset; a retry has to repeat it (default: now)",
        )
        return options

    daily = declare(_daily)
    origin = daily.add_mutually_exclusive_group()
    origin.add_argument(
        "--source",
        metavar="FOLDER",
        help="a folder with <table>.parquet for each source table",
    )
    origin.add_argument(
        "--exports",
        metavar="FOLDER",
        help="a folder with public.<table>.csv for each source table",
    )
    origin.add_argument(
        "--database",
        metavar="PREFIX",
        help="a database named by the variables PREFIX_URL and so on",
    )
    daily.add_argument(
        "--loaded-after",
        type=date.fromisoformat,
        metavar="DAY",
        help="skip earlier loaded_on",
    )
    daily.add_argument(
        "--extract-dir", metavar="FOLDER", help="go through CSV files in this folder"
    )
    daily.add_argument(
        "--truncate",
        action="store_true",
        help="drop earlier deliveries once this one has landed",
    )
    daily.add_argument(
        "--full-refresh",
        action="store_true",
        help="rebuild the facts instead of merging",
    )
    daily.add_argument(
        "--lookback-days",
        type=int,
        default=LOOKBACK_DAYS,
        help="how late a booking may be",
    )
    daily.add_argument(
        "--strict", action="store_true", help="stop at a malformed date or time"
    )

    declare(_test)
    declare(_backfill).add_argument(
        "--loaded-after", type=date.fromisoformat, metavar="DAY", required=True
    )
    declare(_rekey)
    declare(_compact)
    declare(_withdraw).add_argument(
        "days",
        nargs="+",
        type=date.fromisoformat,
        metavar="DAY",
        help="days of bad loads",
    )

    report = declare(_report)
    report.add_argument(
        "names",
        nargs="*",
        metavar="NAME",
        help=f"any of {', '.join(ALL_REPORTS)} (default: all)",
    )
    report.add_argument(
        "--source",
        metavar="FOLDER",
        help="read this folder instead of the landing tables",
    )
    report.add_argument(
        "--set",
        type=_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help=", ".join(_REPORT_SETTINGS),
    )

    stream = declare(_stream)
    stream.add_argument("name", choices=_STREAMING_JOBS)
    stream.add_argument(
        "--inbox", required=True, metavar="FOLDER", help="where the files arrive"
    )
    stream.add_argument(
        "--every",
        metavar="INTERVAL",
        help='keep running, with a batch every "1 hour" or so',
    )
    stream.add_argument("--max-files", type=int, help="the most files in one batch")

    export = declare(_export)
    export.add_argument(
        "names", nargs="*", metavar="NAME", help="dimensions and facts (default: all)"
    )
    export.add_argument(
        "--database", required=True, metavar="PREFIX", help="as for the daily run"
    )

    sample = declare(_sample)
    sample.add_argument(
        "--into",
        required=True,
        metavar="FOLDER",
        help="a folder that does not exist yet",
    )
    sample.add_argument(
        "--zeros", type=int, default=1, help="keep one customer in 16 to this power"
    )

    sql = declare(_sql)
    sql.add_argument("statement")
    sql.add_argument("--rows", type=int, default=100, help="how many rows to print")
    return parser.parse_args(arguments)


def _daily(warehouse: Warehouse, options: Namespace) -> int:
    """Land a day's rows, if a source is given, then bring the star schema up to date and test it."""
    source, day = None, options.run_time.date()
    if options.database:
        database = Database.from_environment(options.database)
        source = filter_by_load_date(
            database.source(warehouse.spark, day), after=options.loaded_after
        )
    elif options.source:
        source = filter_by_load_date(
            open_delivery_source(warehouse.spark, options.source, day),
            after=options.loaded_after,
        )
    elif options.exports:
        source = CsvExport(options.exports, day)
    outcome = run_daily_pipeline(
        source,
        warehouse,
        options.run_time,
        extract_dir=options.extract_dir,
        truncate=options.truncate,
        full_refresh=options.full_refresh,
        lookback_days=options.lookback_days,
        strict=options.strict,
    )
    outcome.summary.orderBy("schema_name", "model").show(truncate=False)
    return _get_exit_code(outcome.findings)


def _test(warehouse: Warehouse, options: Namespace) -> int:
    """Run the data tests on the warehouse as it stands."""
    return _get_exit_code(check_warehouse(warehouse, options.run_time))


def _backfill(warehouse: Warehouse, options: Namespace) -> None:
    """Rebuild the facts' partitions that later loads touch, to take in rows too late for the lookback."""
    for fact in FACTS:
        print(
            f"{fact.name}: rebuilt {backfill_fact(warehouse, fact, options.loaded_after, options.run_time)}"
        )


def _rekey(warehouse: Warehouse, options: Namespace) -> None:
    """Point outdated and missing keys in the facts at the current dimensions."""
    _show_counts(rekey_facts(warehouse), "fact_table", "key_column", "reason")


def _compact(warehouse: Warehouse, options: Namespace) -> None:
    """Merge the deliveries of each landing table and shed the rows that were merely sent again."""
    compact_landing(warehouse)


def _withdraw(warehouse: Warehouse, options: Namespace) -> None:
    """Take the loads of some days back out, and restore what they had replaced in the marts."""
    _show_counts(
        roll_back_loads(warehouse, options.days, options.run_time),
        "table_name",
        "action",
    )


def _report(warehouse: Warehouse, options: Namespace) -> None:
    """Store reports, audits and predictions under reports/ in the warehouse."""
    publish_reports(warehouse, options.names, options.source, **dict(options.set))


def _stream(warehouse: Warehouse, options: Namespace) -> None:
    """Take in the files that have arrived since a streaming job last ran."""
    _STREAMING_JOBS[options.name](warehouse).start(
        options.inbox, options.every, options.max_files
    ).awaitTermination()


def _export(warehouse: Warehouse, options: Namespace) -> None:
    """Copy dimensions and facts to a relational database."""
    export_marts(
        warehouse,
        Database.from_environment(options.database),
        options.names or ALL_MARTS,
    )


def _sample(warehouse: Warehouse, options: Namespace) -> None:
    """Cut a small, repeatable copy of the landing tables for development."""
    sample = sample_warehouse_by_customer(
        warehouse.spark, warehouse.landed, into=options.into, zeros=options.zeros
    )
    print(f"copied {sample.count()} customers")


def _sql(warehouse: Warehouse, options: Namespace) -> None:
    """Print the result of a Spark SQL statement over the schemas public, staging, marts and reports."""
    publish_all(warehouse)
    in_parallel(
        warehouse.spark,
        warehouse.publish,
        filter(Table.exists, map(warehouse.report, ALL_REPORTS)),
    )
    warehouse.spark.sql(options.statement).show(options.rows, truncate=False)


def _show_counts(rows: DataFrame, *columns: str) -> None:
    rows.groupBy(*columns).count().orderBy(*columns).show(100, truncate=False)


def _get_exit_code(findings: Findings) -> int:
    if findings.passed:
        return 0
    findings.report.filter("NOT passed").orderBy("model", "column_name").show(
        findings.failed_tests, truncate=False
    )
    return EXIT_TESTS_FAILED


def _setting(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    return name, (
        date.fromisoformat(value)
        if isinstance(_REPORT_SETTINGS.get(name), date)
        else json.loads(value)
    )


def _instant(text: str) -> datetime:
    moment = datetime.fromisoformat(text)
    return moment if moment.tzinfo else moment.replace(tzinfo=timezone.utc)
