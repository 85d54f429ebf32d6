"""Tests for merging into an existing but empty table."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrameWriter

from tests.rows import listed, march_date
from wayhouse.operators.merge import DuplicateKeyError, merge_into
from wayhouse.session import create_report_df
from wayhouse.sources.tables import PartitionedTable


@pytest.fixture
def table(spark, warehouse) -> PartitionedTable:
    empty_table = warehouse.dated_mart("sales", "day")
    empty_table.replace(create_report_df(spark, [], "id bigint, day date, amount int"))
    return empty_table


def test_merge_writes_batch_once_and_preserves_existing_columns(
    spark, table, monkeypatch
):
    def parquet_spy(writer: DataFrameWriter, path: str, **options: object) -> None:
        written_paths.append(path)
        original_parquet(writer, path, **options)

    written_paths = []
    original_parquet = DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    batch_df = create_report_df(
        spark,
        [("web", 1, march_date(1)), ("app", None, None)],
        "channel string, id int, day date",
    )
    merge_into(table, batch_df, ["id", "day"])
    assert listed(table.read()) == [
        (1, march_date(1), None, "web"),
        (None, None, None, "app"),
    ]
    assert len(written_paths) == 1


@pytest.mark.parametrize("size", [3, 20_000])
def test_duplicate_key_raises_and_leaves_table_empty(spark, table, monkeypatch, size):
    monkeypatch.setattr("wayhouse.operators.dedup.ROWS_PER_TASK", 1000)
    batch_df = spark.range(size).selectExpr(
        "if(id < 2, NULL, id) AS id", "DATE '2024-03-01' AS day"
    )
    with pytest.raises(DuplicateKeyError):
        merge_into(table, batch_df, ["id", "day"])
    assert table.read().isEmpty() and table.version() == 1

    merge_into(table, batch_df.distinct(), ["id", "day"])
    assert table.read().count() == size - 1
