"""Unit tests for column expressions, using synthetic values."""

from __future__ import annotations

from datetime import date, datetime, timezone
from hashlib import md5

import pytest
from pyspark.sql.functions import col, lit

from wayhouse.functions.geo import great_circle_km
from wayhouse.functions.keys import (
    NULL_KEY_PLACEHOLDER,
    format_coordinate,
    surrogate_key,
)
from wayhouse.functions.names import normalize_name
from wayhouse.functions.temporal import (
    audit_columns,
    age_in_years,
    day_or_night,
    parse_duration_minutes,
    is_malformed_date,
    is_malformed_time,
    normalize_time,
    parse_date,
)
from wayhouse.session import create_report_df


def evaluate_expression(spark, expression, schema: str, values) -> list:
    rows = [value if isinstance(value, tuple) else (value,) for value in values]
    return [
        row[0]
        for row in create_report_df(spark, rows, schema).select(expression).collect()
    ]


def assert_expression_results(spark, expression, schema: str, cases: dict) -> None:
    assert (
        dict(zip(cases, evaluate_expression(spark, expression, schema, cases))) == cases
    )


def test_surrogate_key_distinguishes_null_from_empty_string(spark):
    hash_inputs = {
        (7, "Zo\u00eb"): "7-Zo\u00eb",
        (7, ""): "7-",
        (7, None): f"7-{NULL_KEY_PLACEHOLDER}",
    }
    expected_keys = {
        parts: md5(text.encode()).hexdigest() for parts, text in hash_inputs.items()
    }
    assert_expression_results(
        spark, surrogate_key("id", "name"), "id bigint, name string", expected_keys
    )


def test_format_coordinate_omits_exponent_and_trailing_zeros(spark):
    cases = {
        12.5: "12.5",
        -7.0: "-7",
        100.0: "100",
        -1e-7: "0",
        5e-7: "0.000001",
        1e7: "10000000",
        None: None,
    }
    assert_expression_results(spark, format_coordinate("x"), "x double", cases)


def test_parse_date_accepts_only_valid_iso_dates(spark):
    malformed = [
        "2023-02-29",
        "2024-2-09",
        " 2024-02-09",
        "2024-02-09\n",
        "2024-02-09T10",
        "0000-01-01",
        "2024",
        "",
    ]
    assert_expression_results(
        spark,
        parse_date("x"),
        "x string",
        {"2024-02-29": date(2024, 2, 29)} | dict.fromkeys(malformed),
    )
    assert_expression_results(
        spark,
        is_malformed_date("x"),
        "x string",
        {None: False} | dict.fromkeys(malformed, True),
    )


def test_times_are_validated_and_normalized(spark):
    normalized = {
        "8:30": "08:30:00",
        "08:30": "08:30:00",
        "0:00:05": "00:00:05",
        "23:59:59": "23:59:59",
        None: None,
    }
    malformed = dict.fromkeys(
        ["24:00", "8:5", "8:60", "8:30:", "8:30 ", "830", ""], True
    )
    assert_expression_results(spark, normalize_time("x"), "x string", normalized)
    assert_expression_results(
        spark,
        is_malformed_time("x"),
        "x string",
        dict.fromkeys(normalized, False) | malformed,
    )


def test_day_or_night_switches_at_6am_and_6pm(spark):
    assert_expression_results(
        spark,
        day_or_night(col("x")),
        "x int",
        {5: "Night", 6: "Day", 17: "Day", 18: "Night", None: None},
    )


def test_parse_duration_minutes_supports_both_formats(spark):
    assert_expression_results(
        spark,
        parse_duration_minutes("x"),
        "x string",
        {"135": 135, "2h 15m": 135, "soon": None, None: None},
    )


def test_leap_day_birthday_falls_on_march_1_in_non_leap_years(spark):
    ages = {date(2023, 2, 28): 22, date(2023, 3, 1): 23, date(2024, 2, 29): 24}
    assert_expression_results(
        spark, age_in_years(lit(date(2000, 2, 29)), "x"), "x date", ages
    )


def test_audit_timestamps_are_independent_of_session_time_zone(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/Lima")
    row = (
        session.range(1)
        .select(*audit_columns(datetime(2025, 2, 1, 20, tzinfo=timezone.utc)))
        .first()
    )
    assert row.created_at == row.updated_at == datetime(2025, 2, 2, 3)
    with pytest.raises(ValueError, match="no time zone"):
        audit_columns(datetime(2025, 2, 1, 20))


def test_great_circle_km_handles_antimeridian_crossing(spark):
    points = [
        (0.0, 179.5, 0.0, -179.5),
        (90.0, 0.0, -90.0, 0.0),
        (12.3, 45.6, 12.3, 45.6),
    ]
    distances_km = evaluate_expression(
        spark,
        great_circle_km(*"abcd"),
        "a double, b double, c double, d double",
        points,
    )
    assert distances_km == [pytest.approx(111.19493), pytest.approx(20015.087), 0]


def test_normalize_name_ignores_case_padding_and_unicode_form(spark):
    cases = {
        " JOSE\u0301 ": "jos\u00e9",
        "Jos\u00e9": "jos\u00e9",
        "Ann": "ann",
        "  ": None,
        None: None,
    }
    assert_expression_results(spark, normalize_name("x"), "x string", cases)
