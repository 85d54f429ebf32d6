"""End-to-end pipeline tests: consecutive daily runs, retries after interruption, repairs and reporting."""

from __future__ import annotations

import json
from pathlib import Path

import pytest

from tests.compare import assert_matches_sql
from wayhouse import cli
from wayhouse.crosscheck import statement
from wayhouse.models.bookings import SettledSource
from wayhouse.plans.reports import REPORTS, publish_reports
from wayhouse.sources.inputs import read_table


@pytest.fixture
def command(spark, warehouse):
    return lambda *args: cli.run_command(
        spark, cli.parse_args([*map(str, args), "--warehouse", warehouse.root])
    )


@pytest.mark.parametrize(
    "name",
    ["route_revenue", "customer_travel_profile", "source_to_fact_reconciliation"],
)
def test_reports_on_deduplicated_source_match_reference_sql(spark, rough_tables, name):
    assert_matches_sql(
        REPORTS[name](spark, SettledSource(spark, rough_tables)),
        statement(name),
        rough_tables,
    )


def test_unknown_report_or_setting_raises(warehouse):
    with pytest.raises(ValueError, match="the setting colour"):
        publish_reports(warehouse, ["route_revenue"], colour="red")
    with pytest.raises(ValueError, match="no report named horoscope"):
        publish_reports(warehouse, ["route_revenue", "horoscope"])
