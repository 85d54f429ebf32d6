"""Tests for table storage and merges, including recovery from interrupted writes."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col, monotonically_increasing_id, raise_error, when

from tests.rows import listed, march_date
from wayhouse.operators.merge import (
    LOOKBACK_FLOOR,
    UpsertTable,
    DuplicateKeyError,
    merge_into,
    stored_lookback_start,
)
from wayhouse.session import create_report_df
from wayhouse.sources.csv_files import write_extract
from wayhouse.sources.files import Files
from wayhouse.sources.tables import PartitionedTable, Table, by_day, by_month
from wayhouse.sources.warehouse import Warehouse, resolve_schema

APRIL_START = date(2024, 4, 1)


@pytest.fixture
def table(warehouse) -> PartitionedTable:
    return warehouse.dated_mart("sales", "day")


@pytest.fixture
def sales(spark):
    return lambda *rows, value_ddl="amount int": create_report_df(
        spark, rows, f"id int, day date, {value_ddl}"
    )


def get_input_files(table: Table) -> set[str]:
    return set(table.read().inputFiles())


def test_append_is_idempotent_per_batch(warehouse, sales):
    table = warehouse.landing("sales")
    assert not table.exists()
    table.append(sales((1, APRIL_START, 5)), "monday")
    monday_files = get_input_files(table)
    for _ in range(2):
        table.append(sales((1, APRIL_START, 5)), "tuesday")
    assert listed(table.read()) == [
        (1, APRIL_START, 5)
    ] * 2 and monday_files < get_input_files(table)
    with pytest.raises(ValueError, match="delivery's name"):
        table.append(sales((1, APRIL_START, 5)), "../elsewhere")


def test_truncate_preserves_schema(warehouse, sales):
    table = warehouse.landing("sales")
    table.append(sales((1, APRIL_START, 5)), "monday")
    table.truncate()
    assert table.read().isEmpty() and table.read().dtypes == sales().dtypes


def test_merge_upserts_without_rewriting_other_partitions(table, sales):
    table.replace(
        sales(
            (1, march_date(1), 5),
            (2, APRIL_START, 5),
            (3, APRIL_START, 5),
            (None, None, 5),
        )
    )
    march_files = {path for path in get_input_files(table) if "202403" in path}
    for _ in range(2):
        merge_into(
            table,
            sales((2, APRIL_START, None), (4, APRIL_START, 6), (None, None, 7)),
            ["id", "day"],
        )
        assert listed(table.read(), "id", "amount") == [
            (1, 5),
            (2, None),
            (3, 5),
            (4, 6),
            (None, 7),
        ]
    assert march_files and march_files < get_input_files(table)


def test_merge_rejects_duplicate_keys_before_writing(table, sales):
    table.replace(sales((1, APRIL_START, 5)))
    files_before = get_input_files(table)
    with pytest.raises(DuplicateKeyError):
        merge_into(
            table,
            sales((2, APRIL_START, 1), (None, APRIL_START, 1), (None, APRIL_START, 2)),
            ["id", "day"],
        )
    assert get_input_files(table) == files_before


def test_merge_adds_new_columns_and_keeps_columns_missing_from_source(table, sales):
    table.replace(sales((1, march_date(1), 5), (2, APRIL_START, 6)))
    merge_into(
        table,
        sales(
            (2, APRIL_START, "web"), (3, APRIL_START, "app"), value_ddl="channel string"
        ),
        ["id", "day"],
    )
    assert listed(table.read(), "id", "amount", "channel") == [
        (1, 5, None),
        (2, 6, "web"),
        (3, None, "app"),
    ]
    with pytest.raises(TypeError, match="amount is stored as int"):
        merge_into(
            table,
            sales((2, APRIL_START, 0.5), value_ddl="amount double"),
            ["id", "day"],
        )


@pytest.mark.parametrize(
    "change", ["rebuild", "full refresh", "merge", "append again", "compact"]
)
def test_failed_write_leaves_existing_rows_intact(
    spark, warehouse, table, sales, monkeypatch, change
):
    def fail_during_write(df, output_dir: str) -> None:
        failing_col = when(monotonically_increasing_id() < 0, col("amount")).otherwise(
            raise_error("disk full")
        )
        Table._store(table, df.withColumn("amount", failing_col), output_dir)

    table, new_df = warehouse.mart("sales") if change == "rebuild" else table, sales(
        (1, march_date(1), 6), (2, APRIL_START, 7)
    )
    apply_change = {
        "merge": lambda: merge_into(table, new_df, ["id", "day"]),
        "append again": lambda: table.append(new_df, "monday"),
        "compact": lambda: table.compact(lambda df: new_df),
    }.get(change, lambda: table.replace(new_df))
    table.replace(sales((1, march_date(1), 5), (2, APRIL_START, 5)), "monday")
    warehouse.publish(table)
    with monkeypatch.context() as patch, pytest.raises(Exception, match="disk full"):
        patch.setattr(table, "_store", fail_during_write)
        apply_change()
    assert (
        listed(table.read(), "amount")
        == listed(spark.table("marts.sales"), "amount")
        == [5, 5]
    )

    apply_change()
    warehouse.publish(table)
    assert (
        listed(table.read(), "amount")
        == listed(spark.table("marts.sales"), "amount")
        == [6, 7]
    )


def test_truncated_manifest_falls_back_to_previous_version(table, sales):
    table.replace(sales((1, APRIL_START, 5)))
    merge_into(table, sales((1, APRIL_START, 6)), ["id", "day"])
    Files(table.spark, table.path).write_text(
        f"{table.path}/_manifest-even.json", '{"version": 2, "sche'
    )
    assert listed(table.read(), "amount") == [5]


def test_merge_writes_partition_once_and_reuses_unreferenced_directories(table, sales):
    table.replace(sales((1, APRIL_START, 0)))
    for amount in (1, 2, 3):
        merge_into(table, sales((1, APRIL_START, amount)), ["id", "day"])
        assert len(list(Path(table.path.removeprefix("file:")).rglob("*.parquet"))) == 2
    assert listed(table.read(), "amount") == [3]


def test_delete_rewrites_only_batches_with_matching_rows(warehouse, sales):
    table = warehouse.landing("sales")
    table.append(sales((1, APRIL_START, 5)), "monday")
    monday_files = get_input_files(table)
    table.append(sales((2, APRIL_START, 9), (3, APRIL_START, None)), "tuesday")
    table.delete(col("amount") == 9)
    assert listed(table.read(), "id") == [1, 3] and monday_files < get_input_files(
        table
    )


def test_upsert_table_writes_only_new_batch_until_compaction(warehouse, sales):
    table = UpsertTable(warehouse.mart("sales"), ["id"], compact_beyond=2)
    table.replace(
        sales((1, APRIL_START, 0), (2, APRIL_START, 0), (None, APRIL_START, 0))
    )
    log_row_counts = []
    for amount in (1, 2, 3):
        table.merge(sales((None, APRIL_START, amount)))
        assert listed(table.read(), "id", "amount") == [(1, 0), (2, 0), (None, amount)]
        log_row_counts.append(table.log.read().count())
    assert log_row_counts == [4, 5, 4]
    with pytest.raises(DuplicateKeyError):
        table.merge(sales((1, APRIL_START, 1), (1, APRIL_START, 2)))


def test_read_rejects_mismatched_partitioning(spark, table, sales):
    table.replace(sales((1, APRIL_START, 5)))
    with pytest.raises(ValueError, match="partitioned by month_key"):
        PartitionedTable(spark, table.path, by_day("day")).read()


def test_lookback_start_defaults_to_floor_when_table_has_no_dates(table, sales):
    for df in (sales(), sales((1, None, 5))):
        table.replace(df)
        assert stored_lookback_start(table, "day") == LOOKBACK_FLOOR
    table.replace(sales((1, None, 5), (2, march_date(9), 5), (3, APRIL_START, 5)))
    assert stored_lookback_start(table, "day") == march_date(29)


def test_schema_names_are_trimmed_and_default_to_public():
    assert [resolve_schema(name) for name in (" marts ", "", None)] == [
        "marts",
        "public",
        "public",
    ]


def test_publish_never_drops_managed_table(spark, tmp_path, sales):
    warehouse = Warehouse(spark, str(tmp_path), marts_schema="default")
    sales((1, APRIL_START, 5)).write.saveAsTable("default.precious")
    warehouse.mart("precious").replace(sales())
    with pytest.raises(ValueError, match="not an external table"):
        warehouse.publish(warehouse.mart("precious"))
    assert spark.table("default.precious").count() == 1


def test_directory_with_unrelated_files_is_never_overwritten(spark, tmp_path, sales):
    notes_path = tmp_path / "hotel" / "notes.txt"
    notes_path.parent.mkdir()
    notes_path.write_text("keep me")
    with pytest.raises(FileExistsError):
        Table(spark, str(notes_path.parent)).replace(sales())
    with pytest.raises(FileExistsError):
        write_extract(sales(), str(tmp_path), "hotel")
    assert notes_path.exists()


def test_large_partition_is_written_to_many_files_and_small_partition_to_one(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k")
    table = PartitionedTable(session, str(tmp_path), by_month("day"))
    table.replace(
        session.range(0, 200_000, 1, 8).selectExpr(
            "id", "if(id % 999 = 0, '2024-03', '2024-04') AS day"
        )
    )
    assert [len(table.read([month]).inputFiles()) for month in table.partitions()] == [
        1,
        8,
    ]
