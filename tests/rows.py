"""Factories for synthetic source rows. Columns that a test does not override get valid defaults."""

from __future__ import annotations

import csv
from datetime import date, datetime, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from wayhouse.sources.inputs import Source
from wayhouse.sources.schemas import (
    LANDING_LINES,
    LANDING_LINES_SCHEMA,
    SOURCE_TABLES,
    get_schema,
)


def march_date(day: int) -> date:
    return date(2024, 3, day)


def daily_run_time(day: int) -> datetime:
    """Return the timestamp of the daily run on the given day of March 2024."""
    return datetime(2024, 3, day, 20, tzinfo=timezone.utc)


def make_flight(
    trip_id: int | None = 1, departure_date: str | None = "2024-03-01", **values: object
) -> dict:
    defaults = (
        trip_id,
        "WH100",
        "12C",
        "08:30:00",
        departure_date,
        "90",
        "Economy",
        100,
        1,
        1,
        "007",
        1,
        2,
    )
    return _make_row("flight_bookings", defaults, values)


def make_stay(
    trip_id: int | None = 1,
    check_in_date: str | None = "2024-03-01",
    check_out_date: str | None = "2024-03-03",
    **values: object,
) -> dict:
    return _make_row(
        "hotel_bookings",
        (trip_id, 1, 1, check_in_date, check_out_date, 200, True),
        values,
    )


def make_customer(
    customer_id: int | None = 1,
    first_name: str = "Ada",
    family_name: str = "Stone",
    **values: object,
) -> dict:
    return _make_row(
        "customers",
        (customer_id, first_name, family_name, "F", "Norland", "1990-05-17"),
        values,
    )


def make_hotel(hotel_id: int | None = 1, **values: object) -> dict:
    return _make_row(
        "hotel",
        (hotel_id, "Harbour Inn", "1 Quay Road", "Portville", "Norland", 4.5),
        values,
    )


def make_airport(airport_id: int | None = 1, **values: object) -> dict:
    return _make_row(
        "airports",
        (airport_id, f"Field {airport_id}", "Portville", 12.5, -7.0, "Norland"),
        values,
    )


def make_airline(airline_id: int | None = 1, **values: object) -> dict:
    return _make_row(
        "airlines", (airline_id, "Way Air", "Norland", "WH", "WHA", None), values
    )


def make_aircraft(aircraft_id: str | None = "007", **values: object) -> dict:
    return _make_row("aircrafts", (aircraft_id, "Swift 7", "S07", "SW07", 120), values)


def make_master_tables() -> dict[str, list[dict]]:
    """Return the master data referenced by the default flight and hotel bookings."""
    return {
        "aircrafts": [make_aircraft()],
        "airlines": [make_airline()],
        "airports": [make_airport(1), make_airport(2)],
        "customers": [make_customer()],
        "hotel": [make_hotel()],
    }


def make_csv_lines(
    file_id: int, table: str, *lines: str, first_line: int = 1
) -> list[dict]:
    numbered_lines = enumerate(lines, first_line)
    return [
        dict(zip(LANDING_LINES_SCHEMA.names, (file_id, n, table, march_date(1), text)))
        for n, text in numbered_lines
    ]


def to_arrow_table(table: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(get_schema(table)))


def make_source(spark: SparkSession, **tables: list[dict]) -> Source:
    """Build an in-memory source from the given rows. All other tables are empty."""
    return lambda table: spark.createDataFrame(
        to_arrow_table(table, tables.get(table, []))
    )


def write_parquet_tables(output_dir: Path, **tables: list[dict]) -> str:
    """Like ``make_source``, but write the tables as Parquet files and return the directory path."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for table in (*SOURCE_TABLES, LANDING_LINES):
        pq.write_table(
            to_arrow_table(table, tables.get(table, [])),
            output_dir / f"{table}.parquet",
        )
    return str(output_dir)


def write_csv_export(output_dir: Path, **tables: list[dict]) -> str:
    """Like ``make_source``, but write plain CSV files without the load date column and return the directory path."""
    output_dir.mkdir(parents=True)
    for table in SOURCE_TABLES:
        with open(
            output_dir / f"public.{table}.csv", "w", newline="", encoding="utf-8"
        ) as file:
            writer = csv.DictWriter(
                file, get_schema(table).names[:-1], extrasaction="ignore"
            )
            writer.writeheader()
            writer.writerows(tables.get(table, []))
    return str(output_dir)


def listed(rows: DataFrame, *columns: str) -> list:
    """Collect the rows as sorted tuples with nulls last, or as scalars if there is only one column."""
    tuples = [tuple(row) for row in rows.select(*columns or rows.columns).collect()]
    tuples.sort(key=lambda row: [(value is None, value) for value in row])
    return [row[0] if len(row) == 1 else row for row in tuples]


def _make_row(table: str, defaults: tuple, values: dict) -> dict:
    row = dict(zip(get_schema(table).names, (*defaults, march_date(1)), strict=True))
    assert values.keys() <= row.keys(), f"{table} lacks {values.keys() - row.keys()}"
    row |= values
    if row.get("price") is not None:
        row["price"] = Decimal(row["price"])
    return row
