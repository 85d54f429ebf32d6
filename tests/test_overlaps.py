"""Tests for overlapping stays when the data is skewed to one customer and check-in date."""

from __future__ import annotations

from tests.compare import assert_matches_sql
from tests.rows import march_date, make_stay, write_parquet_tables
from wayhouse.analytics.hotels import overlapping_stays
from wayhouse.crosscheck import statement
from wayhouse.operators.joins import ROWS_PER_SALT_BUCKET


def test_trip_order_is_preserved_when_day_spans_multiple_salt_buckets(
    spark, without_broadcast, tmp_path
):
    skewed_stays = [
        make_stay(
            trip_id, "2024-03-02", str(march_date(3 + trip_id // 2000 + trip_id % 3))
        )
        for trip_id in range(3 * ROWS_PER_SALT_BUCKET)
    ]
    null_id_stays = [
        make_stay(None, "2024-03-02", "2024-03-30"),
        make_stay(None, "2024-03-05", "2024-03-09", customer_id=2),
    ]
    other_stays = [
        make_stay(1, "2024-03-29", "2024-03-31"),
        make_stay(2, "2024-03-05", "2024-03-06", customer_id=2),
    ]
    tables = write_parquet_tables(
        tmp_path, hotel_bookings=skewed_stays + null_id_stays + other_stays
    )
    assert_matches_sql(
        overlapping_stays(spark, tables), statement("overlapping_stays"), tables
    )
