"""Tests for CSV ingestion and export. All malformed lines and edge-case strings are synthetic."""

from __future__ import annotations

import csv
import gzip

import pytest
from tests.rows import make_hotel, listed
from wayhouse.sources.schemas import LANDING_LINES
from wayhouse.sources.warehouse import Warehouse
from wayhouse.streaming.landing import CsvFiles

HEADER = "aircraft_id,aircraft_name,seats"


def test_inbox_files_are_ingested_once_with_original_line_numbers(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    warehouse = Warehouse(session, str(tmp_path / "warehouse"))
    inbox = tmp_path / "inbox"
    (inbox / "tuesday").mkdir(parents=True)
    (inbox / "notes.txt").write_text("not a table")
    (inbox / "public.aircrafts.csv").write_text(
        "\r\n".join([HEADER, *(f"A{n},NA,{n}" for n in range(2, 2001))])
    )
    CsvFiles(warehouse, null_texts=["NA"]).catch_up(str(inbox))
    (inbox / "tuesday" / "aircrafts_0305.csv.gz").write_bytes(
        gzip.compress(b"seats,aircraft_name\n2,NA\nmany,x\n")
    )
    (inbox / "hotel_bookings.csv").write_text("trip_id\n1")
    (inbox / "hotel_chains.csv").write_text("hotel_id\n1")
    job = CsvFiles(warehouse)
    job.catch_up(str(inbox))

    ingested_rows = listed(
        warehouse.landing("aircrafts").read(), "line_no", "seats", "aircraft_name"
    )
    assert ingested_rows == [(2, 2, "NA"), *((n, n, None) for n in range(2, 2001))]
    files_df = job.output.read()
    assert listed(
        files_df.selectExpr(
            "substring_index(path, '/', -1) AS name", "loaded_rows", "rejected_rows"
        )
    ) == [
        ("aircrafts_0305.csv.gz", 1, 1),
        ("hotel_bookings.csv", 1, 0),
        ("hotel_chains.csv", 0, 2),
        ("public.aircrafts.csv", 1999, 0),
    ]
    quarantined_df = (
        warehouse.quarantine(LANDING_LINES)
        .read()
        .filter("endswith(path, 'hotel_chains.csv')")
    )
    assert listed(quarantined_df, "line_text", "reason") == [
        ("1", "unknown_table"),
        ("hotel_id", "unknown_table"),
    ]
    assert warehouse.landed("hotel").isEmpty()
