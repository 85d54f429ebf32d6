"""The 71 data tests that a built warehouse must pass, and a runner that records their results."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from wayhouse.models.dimensions import DIMENSIONS
from wayhouse.models.staging import view_name
from wayhouse.quality.checks import (
    AcceptedValues,
    DataTest,
    Models,
    NotNull,
    Relationship,
    Unique,
    run_tests,
)
from wayhouse.sources.schemas import MASTER_TABLES, id_column
from wayhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Columns that must be non-null for a booking to be accounted for.
REQUIRED_COLUMNS = {
    "flight_bookings": ("trip_id", "price"),
    "hotel_bookings": ("trip_id", "customer_id", "hotel_id", "price"),
}


def _key(model: str, column: str) -> list[DataTest]:
    return [NotNull(model, column), Unique(model, column)]


def _foreign_key_tests(
    model: str, column: str, parent: str, parent_column: str
) -> list[DataTest]:
    return [NotNull(model, column), Relationship(model, column, parent, parent_column)]


STAGING_TESTS = (
    *(
        NotNull(view_name(table), column)
        for table, columns in REQUIRED_COLUMNS.items()
        for column in columns
    ),
    *(
        test
        for table in MASTER_TABLES
        for test in _key(view_name(table), id_column(table))
    ),
)

DIMENSION_TESTS = (
    *(
        test
        for name, dimension in DIMENSIONS.items()
        for test in _key(name, dimension.surrogate_key)
    ),
    *(NotNull(name, dimension.natural_key) for name, dimension in DIMENSIONS.items()),
    NotNull("dim_customers", "customer_first_name"),
    NotNull("dim_customers", "customer_family_name"),
    NotNull("dim_airlines", "airline_name"),
    NotNull("dim_airports", "latitude"),
    NotNull("dim_airports", "longitude"),
    *_key("dim_date", "date_id"),
    *_key("dim_date", "date_actual"),
    *_key("dim_time", "time_id"),
    *_key("dim_time", "time_actual"),
    AcceptedValues("dim_time", "day_night", ("Day", "Night")),
)

# The aircraft, time and check-out date foreign keys are nullable, but must match their dimension when set.
FACT_TESTS = (
    *_key("fct_flight_bookings", "sk_flight_booking_id"),
    *_foreign_key_tests(
        "fct_flight_bookings", "sk_customer_id", "dim_customers", "sk_customer_id"
    ),
    *_foreign_key_tests(
        "fct_flight_bookings", "sk_airline_id", "dim_airlines", "sk_airline_id"
    ),
    *_foreign_key_tests(
        "fct_flight_bookings", "sk_airport_src_id", "dim_airports", "sk_airport_id"
    ),
    *_foreign_key_tests(
        "fct_flight_bookings", "sk_airport_dst_id", "dim_airports", "sk_airport_id"
    ),
    *_foreign_key_tests("fct_flight_bookings", "date_id", "dim_date", "date_id"),
    Relationship(
        "fct_flight_bookings", "sk_aircraft_id", "dim_aircrafts", "sk_aircraft_id"
    ),
    Relationship("fct_flight_bookings", "time_id", "dim_time", "time_id"),
    NotNull("fct_flight_bookings", "price"),
    *_key("fct_hotel_bookings", "sk_hotel_booking_id"),
    *_foreign_key_tests(
        "fct_hotel_bookings", "sk_customer_id", "dim_customers", "sk_customer_id"
    ),
    *_foreign_key_tests(
        "fct_hotel_bookings", "sk_hotel_id", "dim_hotels", "sk_hotel_id"
    ),
    *_foreign_key_tests(
        "fct_hotel_bookings", "check_in_date_id", "dim_date", "date_id"
    ),
    Relationship("fct_hotel_bookings", "check_out_date_id", "dim_date", "date_id"),
    NotNull("fct_hotel_bookings", "duration_nights"),
    NotNull("fct_hotel_bookings", "price"),
)

ALL_TESTS = (*STAGING_TESTS, *DIMENSION_TESTS, *FACT_TESTS)


@dataclass(frozen=True)
class Findings:
    """The report and failed test count for a test run."""

    report: DataFrame
    failed_tests: int

    @property
    def passed(self) -> bool:
        return self.failed_tests == 0


def run_suite(
    warehouse: Warehouse, tests: Sequence[DataTest], models: Models, run_id: str
) -> Findings:
    """Run all ``tests``, even if some fail, and append the results to ``audit/data_tests``. No data is removed."""
    audit_table = warehouse.audit("data_tests")
    audit_table.append(
        run_tests(tests, models).withColumn("run_id", lit(run_id)), run_id
    )
    report_df = audit_table.read_delivery(run_id).drop("run_id")
    failed_tests = report_df.filter(~col("passed")).collect()
    for test in failed_tests:
        log.info(
            "%s on %s.%s failed %d times",
            test.test_name,
            test.model,
            test.column_name,
            test.failures,
        )
    return Findings(report_df, len(failed_tests))
