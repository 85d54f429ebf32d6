"""Tests for streaming jobs with late, out-of-order and duplicate records."""

from __future__ import annotations

from datetime import date
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.rows import (
    to_arrow_table,
    make_csv_lines,
    make_customer,
    make_flight,
    listed,
    march_date,
    make_master_tables,
    make_source,
    make_stay,
)
from wayhouse.sources.schemas import LANDING_LINES
from wayhouse.sources.tables import Table
from wayhouse.streaming.job import StreamingJob
from wayhouse.streaming.journeys import TravelSpells, TripBundles
from wayhouse.streaming.landing import HotelBookingFiles
from wayhouse.streaming.marts import LiveCustomers, LiveFlights
from wayhouse.streaming.memory import STATE_SCHEMA
from wayhouse.streaming.quality import BookingQuality
from wayhouse.streaming.totals import AirportDemandWindows, DailyAirlineRevenue


@pytest.fixture
def feed(tmp_path):
    """Return a function that runs a job on one micro-batch at a time, restarting it for each.

    The last batch fails twice before it succeeds: between its first two table commits, and after its last commit.
    """

    def run_batches(job: StreamingJob, *batches: dict[str, list[dict]]):
        input_dir = tmp_path / "inbox"
        original_apply = job.apply
        original_save = Table._save
        save_counter = count()

        def apply_then_fail(batch, batch_id):
            original_apply(batch, batch_id)
            raise ConnectionError

        def fail_after_first_save(table, *manifest):
            if next(save_counter):
                raise ConnectionError
            original_save(table, *manifest)

        for batch_number, batch in enumerate(batches, start=1):
            for table in {table for batch in batches for table in batch}:
                (input_dir / table).mkdir(parents=True, exist_ok=True)
                pq.write_table(
                    to_arrow_table(table, batch.get(table, [])),
                    input_dir / table / f"{batch_number}.parquet",
                )
            for save_fn in (
                (fail_after_first_save, original_save)
                if batch_number == len(batches)
                else ()
            ):
                with pytest.MonkeyPatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="Connection"
                ):
                    patch.setattr(job, "apply", apply_then_fail)
                    patch.setattr(Table, "_save", save_fn)
                    job.catch_up(str(input_dir))
            job.catch_up(str(input_dir))
        return job.output.read()

    return run_batches


def make_flight_tables(*rows: dict) -> dict[str, list[dict]]:
    return {"flight_bookings": list(rows)}


def test_flight_upsert_applies_corrections_and_ignores_stale_records(
    spark, warehouse, feed
):
    job = LiveFlights(warehouse, make_source(spark, **make_master_tables()))
    output_df = feed(
        job,
        make_flight_tables(
            make_flight(1),
            make_flight(2, price=70, loaded_on=march_date(5)),
            make_flight(None, None, airline_id=9),
        ),
        make_flight_tables(
            make_flight(1, flight_number="WH999", loaded_on=march_date(30)),
            make_flight(2, price=1),
            make_flight(3, "TBD"),
        ),
    )
    assert listed(output_df, "trip_id", "flight_number", "price", "airline_name") == [
        (1, "WH999", 100, "Way Air"),
        (2, "WH100", 70, "Way Air"),
        (None, "WH100", 100, None),
    ]
    assert listed(warehouse.quarantine(job.name).read(), "trip_id") == [3]


def test_older_customer_record_updates_only_first_loaded_on(warehouse, feed):
    output_df = feed(
        LiveCustomers(warehouse),
        {
            "customers": [
                make_customer(1, "New", loaded_on=march_date(9)),
                make_customer(2, "B"),
            ]
        },
        {
            "customers": [
                make_customer(1, "Old"),
                make_customer(2, "A"),
                make_customer(None),
            ]
        },
    )
    assert listed(
        output_df,
        "nk_customer_id",
        "customer_first_name",
        "first_loaded_on",
        "last_loaded_on",
    ) == [
        (1, "New", march_date(1), march_date(9)),
        (2, "A", march_date(1), march_date(1)),
    ]


def test_correction_retracts_previous_airline_and_price(warehouse, feed):
    output_df = feed(
        DailyAirlineRevenue(warehouse),
        make_flight_tables(make_flight(1), make_flight(2, "2024-04-01", price=None)),
        make_flight_tables(
            make_flight(1, airline_id=None, price=80, loaded_on=march_date(9)),
            make_flight(1),
            make_flight(3, None),
        ),
    )
    assert listed(output_df) == [
        (march_date(1), None, 1, 80),
        (date(2024, 4, 1), 1, 1, 0),
    ]


def test_state_compaction_preserves_totals(warehouse, feed):
    warehouse.compact_beyond = 1
    correction = make_flight(1, price=80, loaded_on=march_date(9))
    batches = (
        make_flight_tables(make_flight(1)),
        make_flight_tables(make_flight(1), make_flight(2)),
        make_flight_tables(correction),
    )
    output_df = feed(DailyAirlineRevenue(warehouse), *batches)
    assert listed(output_df) == [(march_date(1), 1, 2, 180)]
    state_table = warehouse.table(STATE_SCHEMA, f"{DailyAirlineRevenue.name}_rows")
    assert len(state_table.deliveries()) == 2 and state_table.read().count() == 3


def test_windows_span_months_and_far_future_date_does_not_mark_other_rows_late(
    warehouse, feed
):
    job = AirportDemandWindows(warehouse)
    output_df = feed(
        job,
        make_flight_tables(
            make_flight(1, "2024-02-29"), make_flight(9, "2031-01-01", airport_src=2)
        ),
        make_flight_tables(
            make_flight(1, "2024-02-29"),
            make_flight(2, loaded_on=march_date(4)),
            make_flight(3, loaded_on=march_date(5)),
        ),
    )
    windows = listed(
        output_df.filter("airport_src = 1"), "window_start", "window_end", "bookings"
    )
    assert (
        windows[0][:2] == (date(2024, 2, 23), march_date(1))
        and output_df.count() == 8 + 7
    )
    assert [bookings for *_, bookings in windows] == [1, 2, 2, 2, 2, 2, 2, 1]
    assert listed(warehouse.quarantine(job.name).read()) == [
        tuple(make_flight(3, loaded_on=march_date(5)).values())
    ]


def test_bundle_is_emitted_once_regardless_of_arrival_order(warehouse, feed):
    output_df = feed(
        TripBundles(warehouse),
        {
            "flight_bookings": [make_flight(1, "2024-02-29"), make_flight(3)],
            "hotel_bookings": [make_stay(2), make_stay(3)],
        },
        {
            "flight_bookings": [
                make_flight(2),
                make_flight(3),
                make_flight(3, "2024-03-02"),
            ],
            "hotel_bookings": [make_stay(1), make_stay(None)],
        },
    )
    assert listed(output_df, "trip_id", "departure_date") == [
        (1, date(2024, 2, 29)),
        (2, march_date(1)),
        (3, march_date(1)),
    ]


def test_late_arriving_flight_merges_two_sessions(warehouse, feed):
    output_df = feed(
        TravelSpells(warehouse),
        make_flight_tables(
            make_flight(1),
            make_flight(2, "2024-03-29"),
            make_flight(3, customer_id=2),
            make_flight(3, "2024-03-16", customer_id=2),
        ),
        make_flight_tables(make_flight(None, "2024-03-15"), make_flight(1)),
    )
    assert listed(output_df) == [
        (1, march_date(1), march_date(29), 3, 2),
        (2, march_date(1), march_date(1), 1, 1),
        (2, march_date(16), march_date(16), 1, 1),
    ]


def test_failure_counts_accumulate_across_batches(spark, warehouse, feed):
    job = BookingQuality(warehouse, make_source(spark, **make_master_tables()))
    output_df = feed(
        job,
        make_flight_tables(make_flight(1), make_flight(None, "TBD")),
        make_flight_tables(
            make_flight(1), make_flight(2, customer_id=99, travel_class="economy")
        ),
    )
    assert listed(output_df) == [(march_date(1), 4, 1, 1, 1, 1, 2)]
    assert listed(warehouse.quarantine(job.name).read(), "reasons") == [
        "missing,malformed",
        "orphan,bad_class",
    ]


def test_each_hotel_booking_file_is_ingested_exactly_once(warehouse, feed):
    lines = ["price,trip_id,breakfast_included", "12.50,1,True", "12.50,2,yes"]
    files = [
        {LANDING_LINES: make_csv_lines(file_id, "hotel_bookings", *lines)}
        for file_id in (1, 2)
    ]
    output_df = feed(HotelBookingFiles(warehouse), *files)
    assert listed(output_df, "file_id", "trip_id", "breakfast_included") == [
        (1, 1, True),
        (2, 1, True),
    ]
    assert listed(warehouse.quarantine(LANDING_LINES).read(), "file_id", "line_no") == [
        (1, 3),
        (2, 3),
    ]
