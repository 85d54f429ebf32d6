"""Generate a deliberately corrupted copy of the source tables for tests. All injected values are synthetic.

The copy contains nulls, edge-case values, hot keys that each cover a third of a table, and one heavily duplicated row.
"""

from __future__ import annotations

from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from tests.rows import write_parquet_tables
from wayhouse.sources.inputs import table_path
from wayhouse.sources.schemas import LANDING_LINES, LOADED_ON, SOURCE_TABLES

_EDGE_CASE_DATES = [
    "2024-02-29",
    "2023-02-29",
    "2024-12-30",
    "2019-12-31",
    "2024-1-05",
    " 2024-01-05",
    "2024-01-05\n",
    "",
    "TBD",
]
_EDGE_CASE_TEXTS = [
    "",
    " ",
    "NA",
    "\\N",
    'say "hi", then\nleave\\',
    "#1\r\n",
    "Jos\u00e9",
    "Jose\u0301",
    " JOSE ",
    "\U0001f6eb",
]
_EDGE_CASE_VALUES = {
    "departure_date": [*_EDGE_CASE_DATES, "1899-12-31", "1582-10-10"],
    "check_in_date": _EDGE_CASE_DATES,
    "check_out_date": _EDGE_CASE_DATES,
    "birthdate": [*_EDGE_CASE_DATES, "1900-01-01", "0000-00-00", "1996-02-29"],
    "departure_time": [
        "8:30",
        "08:30:00",
        "0:00",
        "23:59:59",
        "5:59:59",
        "24:00",
        "8:5",
        "08:30 ",
        "",
    ],
    "flight_duration": ["2h 15m", "0", "9999", "10000", "-5", ""],
    "price": [Decimal(text) for text in ("0", "-40.50", "0.01", "99999999.99")],
    "latitude": [90.0, -90.0, 91.0, 0.0, 1e-7, 100.0, float("nan"), float("inf")],
    "longitude": [180.0, -180.0, 179.999999, 181.0, -1e-7],
    "hotel_score": [0.5, 1.0, 5.0, 5.5, float("nan")],
    "seats": [0, -1, 2**31 - 1],
    "aircraft_id": ["7", "007", ""],
    "customer_id": [0, -1, 2**63 - 1, -(2**63)],
    "trip_id": [0, -1, 2**63 - 1, -(2**63)],
}
_EDGE_CASE_CSV_CELLS = [
    '""',
    '"5"',
    "+3",
    "1e3",
    "NaN",
    ".5",
    "1.005",
    " 1",
    "true",
    'a"b',
    '"a"b',
    "9" * 20,
]
_HOT_KEYS = {
    "flight_bookings": [("customer_id",), ("trip_id",), ("airport_src", "airport_dst")],
    "hotel_bookings": [("customer_id",), ("hotel_id",)],
    "customers": [("customer_family_name", "birthdate")],
    "hotel": [("city",)],
}


def write_corrupted_tables(source_dir: str, output_dir: Path, seed: int = 7) -> str:
    """Write a corrupted copy of the tables in ``source_dir`` to ``output_dir``."""
    rng = Random(seed)
    tables = {
        table: _corrupt_rows(table, _read(source_dir, table), rng)
        for table in SOURCE_TABLES
    }
    lines = [line for line in _read(source_dir, LANDING_LINES) if rng.random() > 0.1]
    for line in rng.sample(lines, len(lines) // 10):
        line["line_text"] = line["line_text"][: rng.randrange(60)]
    for line in rng.sample(
        [line for line in lines if line["line_no"] > 1], len(lines) // 4
    ):
        cells = line["line_text"].split(",")
        cells[rng.randrange(len(cells))] = rng.choice(_EDGE_CASE_CSV_CELLS)
        line["line_text"] = ",".join(cells)
    return write_parquet_tables(output_dir, **tables, landing_lines=lines)


def _corrupt_rows(table: str, rows: list[dict], rng: Random) -> list[dict]:
    hot_row = dict(rows[len(rows) // 2])
    duplicates = [
        row | {LOADED_ON: rng.choice([row, rng.choice(rows)])[LOADED_ON]}
        for row in rows[::3]
    ]
    rows = rows + duplicates
    for row in rows:
        for key_columns in _HOT_KEYS.get(table, ()):
            if rng.random() < 1 / 3:
                row.update({column: hot_row[column] for column in key_columns})
        for column in list(row)[:-1]:
            edge_cases = _EDGE_CASE_VALUES.get(
                column, _EDGE_CASE_TEXTS if isinstance(row[column], str) else [None]
            )
            if rng.random() < 0.08:
                row[column] = rng.choice([None, rng.choice(edge_cases)])
    rows += [hot_row] * (len(rows) // 2)
    rng.shuffle(rows)
    return rows


def _read(source_dir: str, table: str) -> list[dict]:
    return pq.read_table(table_path(source_dir, table)).to_pylist()
