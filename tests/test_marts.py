"""Tests for the star schema, using small inputs with hand-computed results."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from tests.rows import (
    make_airline,
    to_arrow_table,
    make_customer,
    daily_run_time,
    make_flight,
    listed,
    march_date,
    make_master_tables,
    make_source,
    make_stay,
    write_parquet_tables,
)
from wayhouse.models.bookings import MalformedBookingsError
from wayhouse.models.facts import FLIGHT_FACT, HOTEL_FACT
from wayhouse.models.staging import staging_source
from wayhouse.plans.marts import (
    build_dimensions,
    build_staging_views,
    fact_table,
    fct_hotel_bookings,
    refresh_fact,
)
from wayhouse.quality.checks import (
    AcceptedValues,
    NotNull,
    Relationship,
    Unique,
    run_tests,
)
from wayhouse.quality.failures import failing_date_time_casts
from wayhouse.quality.suite import ALL_TESTS
from wayhouse.session import create_report_df
from wayhouse.sources.inputs import table_path
from wayhouse.sources.warehouse import Warehouse


def build(warehouse, fact, day: int, full_refresh: bool = False, **tables):
    staging = staging_source(
        make_source(warehouse.spark, **make_master_tables() | tables)
    )
    build_dimensions(warehouse, staging, daily_run_time(day), fact.dimensions)
    refresh_fact(warehouse, fact, staging, daily_run_time(day), full_refresh)
    return warehouse.spark.table(f"marts.{fact.name}")


def test_staging_views_ignore_new_columns_and_fail_on_missing_columns(spark, tmp_path):
    source_dir = write_parquet_tables(tmp_path / "source")
    airlines = to_arrow_table("airlines", [make_airline()])
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), staging_schema=" front ")
    pq.write_table(
        airlines.append_column("motto", pa.array(["Onward"])),
        table_path(source_dir, "airlines"),
    )
    build_staging_views(spark, source_dir, warehouse=warehouse)
    assert spark.catalog.getTable("front.stg_airlines").tableType == "VIEW"
    assert spark.table("front.stg_airlines").columns == airlines.column_names

    pq.write_table(airlines.drop_columns("alias"), table_path(source_dir, "airlines"))
    with pytest.raises(AnalysisException, match="alias"):
        build_staging_views(spark, source_dir, warehouse=warehouse)


def test_flights_without_dimension_match_are_kept_with_null_keys(warehouse):
    flights = [
        make_flight(1, departure_time="8:30", flight_number="WH200"),
        make_flight(1),
        make_flight(2, customer_id=99, departure_time="08:30:15"),
        make_flight(3, "2019-12-31", customer_id=None, airport_dst=1),
        make_flight(4, "2024-13-01"),
    ]
    fact_df = build(
        warehouse,
        FLIGHT_FACT,
        1,
        flight_bookings=flights,
        customers=[make_customer(1), make_customer(None)],
    )
    actual_df = fact_df.selectExpr(
        "nk_trip_id",
        "flight_number",
        "date_id",
        "time_id",
        "sk_customer_id IS NOT NULL AS keyed",
        "sk_airport_src_id = sk_airport_dst_id AS circular",
    )
    assert listed(actual_df) == [
        (1, "WH100", 20240301, 830, True, False),
        (2, "WH100", 20240301, None, False, False),
        (3, "WH100", None, 830, False, True),
    ]


def test_incremental_load_looks_back_three_days_and_full_refresh_loads_all_rows(
    warehouse,
):
    initial_stays = [
        make_stay(1, "2024-03-10", "2024-03-12"),
        make_stay(2, "2024-03-09", "2024-03-10"),
        make_stay(3),
        make_stay(4, None),
    ]
    new_stays = [
        make_stay(1, "2024-03-10", "2024-03-12", price=250, loaded_on=march_date(11)),
        make_stay(2, "2024-03-09", "2024-03-14", loaded_on=march_date(11)),
        *(
            make_stay(trip_id, check_in, "2024-03-08")
            for trip_id, check_in in ((5, "2024-03-07"), (6, "2024-03-06"), (7, None))
        ),
    ]
    columns = ["nk_trip_id", "duration_nights", "price", "day(created_at) - 1 AS run"]
    build(warehouse, HOTEL_FACT, 10, hotel_bookings=initial_stays)
    assert listed(
        build(
            warehouse, HOTEL_FACT, 11, hotel_bookings=initial_stays + new_stays
        ).selectExpr(*columns)
    ) == [
        (1, 2, 250, 11),
        (2, 1, 200, 10),
        (2, 5, 200, 11),
        (3, 2, 200, 10),
        (4, None, 200, 10),
        (5, 1, 200, 11),
    ]
    rebuilt_df = build(
        warehouse,
        HOTEL_FACT,
        12,
        full_refresh=True,
        hotel_bookings=initial_stays + new_stays,
    )
    assert listed(rebuilt_df, "nk_trip_id") == [1, 2, 3, 4, 5, 6, 7]


def test_malformed_bookings_are_quarantined_or_raise_in_strict_mode(spark, warehouse):
    source = make_source(
        spark,
        **make_master_tables(),
        hotel_bookings=[make_stay(1), make_stay(2, "TBD", "2023-02-30")],
    )
    with pytest.raises(MalformedBookingsError, match="TBD"):
        failing_date_time_casts(spark, source, strict=True)
    with pytest.raises(MalformedBookingsError, match="TBD"):
        fct_hotel_bookings(spark, source, warehouse=warehouse, strict=True)
    assert not fact_table(warehouse, HOTEL_FACT).exists()

    assert listed(
        fct_hotel_bookings(spark, source, warehouse=warehouse), "nk_trip_id"
    ) == [1]
    quarantined_df = warehouse.quarantine("hotel_bookings").read()
    assert listed(quarantined_df, "trip_id", "malformed_columns") == [
        (2, "check_in_date,check_out_date")
    ]


def test_suite_contains_all_declared_data_tests():
    assert Counter(test.name for test in set(ALL_TESTS)) == {
        "not_null": 43,
        "unique": 16,
        "relationships": 11,
        "accepted_values": 1,
    }


def test_failure_count_matches_failing_rows_for_each_data_test_type(spark):
    models = {
        "shifts": create_report_df(
            spark,
            [(part,) for part in ("Day", "Dusk", "Dusk", "", None, None)],
            "part string",
        ),
        "parts": create_report_df(
            spark, [("Day",), ("Day",), ("Night",), (None,)], "name string"
        ),
    }
    expected = {
        NotNull("shifts", "part"): [None, None],
        Unique("shifts", "part"): ["Dusk"],
        AcceptedValues("shifts", "part", ("Day", "Night")): ["", "Dusk"],
        Relationship("shifts", "part", "parts", "name"): ["", "Dusk", "Dusk"],
        AcceptedValues("parts", "name", ("Day", "Night")): [],
    }
    assert {
        test: listed(test.failing(models), test.column) for test in expected
    } == expected
    assert listed(run_tests(list(expected), models)) == sorted(
        (test.model, test.column, test.name, len(failures), not failures)
        for test, failures in expected.items()
    )


def test_catalog_has_descriptions_for_fact_table_and_key_columns(spark, warehouse):
    build(warehouse, HOTEL_FACT, 1)
    table_name = f"marts.{HOTEL_FACT.name}"
    assert spark.catalog.getTable(table_name).description.startswith("One row per trip")
    assert all(
        column.description
        for column in spark.catalog.listColumns(table_name)
        if column.name.endswith("_id")
    )
