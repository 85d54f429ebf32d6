"""Parquet tables with staged writes and atomic commits.

A table is a directory of numbered data directories, plus a manifest that records its schema and active
directories. Each write stages its rows once, in an unused data directory, and then commits the manifest.
Readers see the previous version until the commit, so an interrupted write has no effect. Unreferenced
directories stay readable until later writes overwrite them. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Container, Iterable, Sequence
from contextlib import suppress
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, input_file_name, lit, regexp_extract
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from wayhouse.sources.files import Files

# Commits alternate between two files, so a partially written manifest leaves the previous version intact.
_MANIFEST_FILES = ("_manifest-even.json", "_manifest-odd.json")

FULL_LOAD = "whole"
UNDATED_PARTITION = 0

# Holds the target partition of rows that are already distributed for writing. The column is not persisted.
WRITE_PARTITION_COLUMN = "_arranged_for"


class TablePart(NamedTuple):
    """A manifest entry that maps a delivery (a named batch of rows), or one of its partitions, to a data directory."""

    delivery: str
    folder: str
    partition: int | None


@dataclass(frozen=True)
class Partitioning:
    """A partition column name and the expression that computes its integer value for each row."""

    name: str
    value: Callable[[], Column]


def by_month(column: str) -> Partitioning:
    """Partition by ``yyyyMM`` of a date or date string column. Nulls go to ``UNDATED_PARTITION``."""
    return _date_partitioning("month_key", "year({0}) * 100 + month({0})", column)


def by_day(column: str) -> Partitioning:
    """Partition by ``yyyyMMdd`` of a date or date string column. Nulls go to ``UNDATED_PARTITION``."""
    return _date_partitioning(
        "day_key", "year({0}) * 10000 + month({0}) * 100 + day({0})", column
    )


class Table:
    """A table that supports full overwrites and idempotent appends of named batches (deliveries)."""

    partitioning: Partitioning | None = None

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._files = Files(spark, path)
        self.path = self._files.absolute(path)

    def version(self) -> int:
        """Return the number of commits so far."""
        return self._manifest()["version"]

    def exists(self) -> bool:
        return self.version() > 0

    def schema(self) -> StructType:
        return self._schema_in(self._manifest())

    def parts(self) -> list[TablePart]:
        return self._manifest()["parts"]

    def deliveries(self) -> set[str]:
        return {part.delivery for part in self.parts()}

    def location(self, part: TablePart) -> str:
        partition_suffix = (
            f"/{self.partitioning.name}={part.partition}" if self.partitioning else ""
        )
        return f"{self.path}/{part.folder}{partition_suffix}"

    def read(self) -> DataFrame:
        return self._read(lambda part: True)

    def read_delivery(self, delivery: str) -> DataFrame:
        """Read the rows appended under the given delivery name."""
        return self._read(lambda part: part.delivery == delivery)

    def replace(self, df: DataFrame, delivery: str = FULL_LOAD) -> None:
        """Overwrite the table's data and schema with those of ``df``."""
        self._save(df.schema, self._written_aside(df, delivery))

    def append(self, df: DataFrame, delivery: str) -> None:
        """Append a delivery and any new columns, creating the table if needed. Other deliveries are unchanged.

        Appending under an existing delivery name overwrites that delivery, so retries
        are idempotent.
        """
        schema = self._widened_by(df)
        staged_parts = self._written_aside(df, delivery)
        self._save(
            schema,
            [part for part in self.parts() if part.delivery != delivery] + staged_parts,
        )

    def truncate(self) -> None:
        """Remove all rows and keep the schema."""
        self._save(self.schema(), [])

    def delete(self, condition: Column) -> None:
        """Delete rows matching ``condition``, rewriting only the affected deliveries or their affected partitions."""
        folder_col = regexp_extract(input_file_name(), r".*/(data-\d+)/", 1)
        partition_col = self.partitioning.value() if self.partitioning else lit(None)
        matches = set(
            map(
                tuple,
                self.read()
                .where(condition)
                .select(folder_col, partition_col)
                .distinct()
                .collect(),
            )
        )
        affected_parts = [
            part for part in self.parts() if (part.folder, part.partition) in matches
        ]
        for delivery in {part.delivery for part in affected_parts}:
            stale_parts = {part for part in affected_parts if part.delivery == delivery}
            remaining_df = self._read(stale_parts.__contains__).where(
                ~condition.eqNullSafe(True)
            )
            staged_parts = self._written_aside(remaining_df, delivery)
            self._save(
                self.schema(),
                [part for part in self.parts() if part not in stale_parts]
                + staged_parts,
            )

    def compact(
        self,
        merge_fn: Callable[[DataFrame], DataFrame],
        sparing: str | None = None,
        beyond: int = 0,
    ) -> None:
        """Compact all deliveries except ``sparing`` into one using ``merge_fn``, if their count exceeds ``beyond``."""
        if len(self.deliveries() - {sparing}) > beyond:
            staged_parts = self._written_aside(
                merge_fn(self._read(lambda part: part.delivery != sparing)), FULL_LOAD
            )
            self._save(
                self.schema(),
                staged_parts
                + [part for part in self.parts() if part.delivery == sparing],
            )

    def _store(self, df: DataFrame, folder: str) -> None:
        # Unlike Snappy, Zstandard halves the size of hexadecimal keys, which make up most of a fact table.
        writer = df.write.options(partitionOverwriteMode="static", compression="zstd")
        writer.parquet(
            folder,
            mode="overwrite",
            partitionBy=self.partitioning and self.partitioning.name,
        )

    def _written_aside(self, df: DataFrame, delivery: str) -> list[TablePart]:
        if not delivery.replace("-", "").replace("_", "").isalnum():
            raise ValueError(
                f"a delivery's name may hold letters, digits, - and _ only, not {delivery!r}"
            )
        active_folders = {part.folder for part in self.parts()}
        if not active_folders:
            self._files.require_replaceable(self.path)
        folder = next(
            name for index in count() if (name := f"data-{index}") not in active_folders
        )
        return [
            TablePart(delivery, folder, partition)
            for partition in self._write(df, f"{self.path}/{folder}")
        ]

    def _write(self, df: DataFrame, folder: str) -> Iterable[int | None]:
        """Write ``df`` to a data directory and return the partitions written."""
        self._store(df, folder)
        return [None]

    def _read(self, part_filter: Callable[[TablePart], bool]) -> DataFrame:
        manifest = self._manifest()
        return self._rows_of(
            filter(part_filter, manifest["parts"]), self._schema_in(manifest)
        )

    def _rows_of(self, parts: Iterable[TablePart], schema: StructType) -> DataFrame:
        paths = [self.location(part) for part in parts]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_empty_df(self.spark, schema)
        )

    def _widened_by(self, df: DataFrame) -> StructType:
        return _merge_schemas(
            self.schema() if self.exists() else StructType(), df.schema
        )

    def _schema_in(self, manifest: dict) -> StructType:
        if not manifest["version"]:
            raise FileNotFoundError(f"there is no table at {self.path}")
        return StructType.fromJson(manifest["schema"])

    def _manifest(self) -> dict:
        partition_column = self.partitioning and self.partitioning.name
        manifests = [{"version": 0, "partitioned_by": partition_column, "parts": []}]
        for path in filter(
            self._files.exists, (f"{self.path}/{name}" for name in _MANIFEST_FILES)
        ):
            with suppress(json.JSONDecodeError):
                manifests.append(json.loads(self._files.read_text(path)))
        latest = max(manifests, key=lambda manifest: manifest["version"])
        if latest["partitioned_by"] != partition_column:
            raise ValueError(
                f"{self.path} is partitioned by {latest['partitioned_by']}, not by {partition_column}"
            )
        return latest | {"parts": [TablePart(*part) for part in latest["parts"]]}

    def _save(self, schema: StructType, parts: list[TablePart]) -> None:
        manifest = {
            "version": self.version() + 1,
            "schema": _merge_schemas(StructType(), schema).jsonValue(),
            "partitioned_by": self.partitioning and self.partitioning.name,
            "parts": parts,
        }
        self._files.write_text(
            f"{self.path}/{_MANIFEST_FILES[manifest['version'] % 2]}",
            json.dumps(manifest),
        )


class PartitionedTable(Table):
    """A table that supports partition-level reads and overwrites."""

    def __init__(
        self, spark: SparkSession, path: str, partitioning: Partitioning
    ) -> None:
        super().__init__(spark, path)
        self.partitioning = partitioning

    def read(self, partitions: Container[int] | None = None) -> DataFrame:
        """Read the whole table or only the given partitions. Files in pruned partitions are never listed."""
        return self._read(
            lambda part: partitions is None or part.partition in partitions
        )

    def partitions(self) -> list[int]:
        """Return the non-empty partitions in ascending order."""
        return sorted({part.partition for part in self.parts()})

    def replace_partitions(
        self, df: DataFrame, validate: Callable[[DataFrame], None] | None = None
    ) -> None:
        """Overwrite the partitions present in ``df``, which may be derived from this table.

        New columns are added to the schema and read as null in other partitions, which are not rewritten.
        ``validate`` is called on the staged rows before the commit. If it raises, the table is unchanged.
        """
        schema = self._widened_by(df)
        staged_parts = self._written_aside(df, FULL_LOAD)
        if validate:
            validate(self._rows_of(staged_parts, schema))
        staged_partitions = {part.partition for part in staged_parts}
        self._save(
            schema,
            [part for part in self.parts() if part.partition not in staged_partitions]
            + staged_parts,
        )

    def in_place(self, df: DataFrame) -> DataFrame:
        """Mark ``df`` to be written without a shuffle. Each task writes one file per table partition."""
        return df.withColumn(WRITE_PARTITION_COLUMN, self.partitioning.value())

    def arranged(self, df: DataFrame) -> DataFrame:
        """Distribute ``df`` for writing, unless already done. Columns added afterwards are never shuffled."""
        # Rebalancing coalesces each small partition into one file and splits large ones across tasks.
        return (
            df
            if WRITE_PARTITION_COLUMN in df.columns
            else self.in_place(df).hint("rebalance", WRITE_PARTITION_COLUMN)
        )

    def arranged_by(
        self, df: DataFrame, key: Sequence[str], num_tasks: int | None = None
    ) -> DataFrame:
        """Range-partition for writing, so a window over ``WRITE_PARTITION_COLUMN`` and ``key`` reuses the shuffle."""
        return self.in_place(df).repartitionByRange(
            *([num_tasks] if num_tasks else []), WRITE_PARTITION_COLUMN, *key
        )

    def _write(self, df: DataFrame, folder: str) -> Iterable[int]:
        name = self.partitioning.name
        self._store(
            self.arranged(df)
            .withColumn(name, col(WRITE_PARTITION_COLUMN))
            .drop(WRITE_PARTITION_COLUMN),
            folder,
        )
        return [
            int(entry.removeprefix(f"{name}="))
            for entry in self._files.names_in(folder)
            if "=" in entry
        ]


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    return spark.createDataFrame(to_arrow_schema(schema).empty_table(), schema)


def _date_partitioning(name: str, sql_template: str, column: str) -> Partitioning:
    return Partitioning(
        name,
        lambda: expr(
            f"coalesce({sql_template.format(f'try_cast({column} AS date)')}, {UNDATED_PARTITION})"
        ),
    )


def _merge_schemas(existing: StructType, incoming: StructType) -> StructType:
    """Append new columns to the existing schema. Raise ``TypeError`` if a column's type changes."""
    types = {field.name: field.dataType for field in existing}
    for field in incoming:
        expected_type = types.setdefault(field.name, field.dataType)
        if expected_type.simpleString() != field.dataType.simpleString():
            raise TypeError(
                f"{field.name} is stored as {expected_type.simpleString()}, not {field.dataType.simpleString()}"
            )
    return StructType(
        [
            StructField(name, data_type)
            for name, data_type in types.items()
            if name != WRITE_PARTITION_COLUMN
        ]
    )
