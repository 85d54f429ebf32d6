"""Round-trip tests for packing rows into batches and unpacking them."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from tests.rows import listed
from wayhouse.operators.parcels import pack_rows, unpack_rows
from wayhouse.session import create_report_df


def test_round_trip_preserves_edge_case_values_and_duplicate_batches(spark):
    # The unusual strings are synthetic test data.
    values = [
        (0, -(2**63), "", Decimal("-9999999999999999.99"), date.min, True, b""),
        (0, 2**63 - 1, " \x00ヘオ😀 ", Decimal("0.01"), date.max, False, b"\xff\x00"),
        (1, None, None, None, None, None, None),
        (2, 0, "x" * 2_000_000, Decimal("0.00"), date(1582, 10, 10), None, None),
    ]
    schema = "task int, id bigint, text string, price decimal(18,2), day date, paid boolean, key binary"
    base_df = create_report_df(spark, values, schema)
    df = base_df.unionAll(base_df)
    assert listed(unpack_rows(pack_rows(df, "task"), "task", df.schema)) == listed(df)


def test_empty_input_produces_no_batches(spark):
    assert pack_rows(
        spark.range(10).filter("hash(id) = 1").selectExpr("int(id) AS task", "id"),
        "task",
    ).isEmpty()


def test_large_partition_is_split_into_batches_and_missing_columns_are_null(
    spark, monkeypatch
):
    monkeypatch.setattr("wayhouse.operators.parcels.BYTES_PER_PARCEL", 1)
    df = spark.range(0, 25_000, numPartitions=1).selectExpr(
        "0 AS task", "id", "string(NULL) AS note"
    )
    packed_df = pack_rows(df.drop("note"), "task")
    assert packed_df.count() == 3
    assert listed(unpack_rows(packed_df, "task", df.schema)) == listed(df)
