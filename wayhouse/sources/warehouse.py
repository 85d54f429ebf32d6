"""Warehouse tables stored under a root directory, organized by schema and registered in the Spark catalog."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable, Container, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import when
from pyspark.sql.types import StructType

from wayhouse.models.bookings import BOOKING_KINDS, BookingKind
from wayhouse.session import new_scratch_dir
from wayhouse.sources.files import Files
from wayhouse.sources.glossary import TABLE_DESCRIPTIONS, with_column_comments
from wayhouse.sources.inputs import conform_to_schema
from wayhouse.sources.tables import (
    UNDATED_PARTITION,
    TablePart,
    PartitionedTable,
    Partitioning,
    Table,
    by_month,
)

DEFAULT_SCHEMA = "public"
COMPACTION_THRESHOLD = 32

_SCHEMA_CREATION_LOCK = threading.Lock()


def resolve_schema(custom_schema: str | None) -> str:
    """Return the trimmed schema name without adding a prefix, or ``public`` if it is unset or blank."""
    return (custom_schema or "").strip() or DEFAULT_SCHEMA


class Warehouse:
    """Provides access to the tables under ``root`` and registers them in the catalog for SQL queries.

    If ``root`` is omitted, an empty warehouse is created in the session's shared scratch directory.
    ``date_partitioning`` sets the granularity at which fact tables are rewritten: ``by_month``, or
    ``by_day`` if rewriting a month on every merge is too expensive. Tables that append their changes
    are compacted once they have more than ``compact_beyond`` deliveries.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        landing_schema: str | None = None,
        staging_schema: str | None = "staging",
        marts_schema: str | None = "marts",
        date_partitioning: Callable[[str], Partitioning] = by_month,
        compact_beyond: int = COMPACTION_THRESHOLD,
    ) -> None:
        location = root or new_scratch_dir(spark, "warehouse")
        self.spark = spark
        self.root = Files(spark, location).absolute(location)
        self.landing_schema = resolve_schema(landing_schema)
        self.staging_schema = resolve_schema(staging_schema)
        self.marts_schema = resolve_schema(marts_schema)
        self.date_partitioning = date_partitioning
        self.compact_beyond = compact_beyond

    def table(self, schema: str, name: str) -> Table:
        return Table(self.spark, f"{self.root}/{schema}/{name}")

    def partitioned_table(
        self, schema: str, name: str, partitioning: Partitioning
    ) -> PartitionedTable:
        return PartitionedTable(
            self.spark, f"{self.root}/{schema}/{name}", partitioning
        )

    def landing(self, name: str) -> Table:
        """Return the landing table that holds a source's raw rows.

        Bookings are partitioned by travel month, so a lookback scans only recent files. Rows with
        no travel date, or with any malformed date or time, go to ``UNDATED_PARTITION``.
        """
        for kind in BOOKING_KINDS:
            if name == kind.table:
                return self.partitioned_table(
                    self.landing_schema, name, _travel_month_partitioning(kind)
                )
        return self.table(self.landing_schema, name)

    def landed(self, name: str, months: Container[int] | None = None) -> DataFrame:
        """Read a landing table with its declared schema. Usable as any job's source; ``months`` filters bookings."""
        table = self.landing(name)
        return conform_to_schema(
            table.read() if months is None else table.read(months), name
        )

    def mart(self, name: str) -> Table:
        """Return an unpartitioned mart table, such as a dimension."""
        return self.table(self.marts_schema, name)

    def dated_mart(self, name: str, date_column: str) -> PartitionedTable:
        """Return a fact table partitioned by travel date."""
        return self.partitioned_table(
            self.marts_schema, name, self.date_partitioning(date_column)
        )

    def report(self, name: str) -> Table:
        """Return the output table of a report or trained model."""
        return self.table("reports", name)

    def quarantine(self, name: str) -> Table:
        """Return a table of rejected rows and their rejection reasons."""
        return self.table("quarantine", name)

    def audit(self, name: str) -> Table:
        """Return a table of pipeline run metadata."""
        return self.table("audit", name)

    def publish(self, table: Table) -> None:
        """Register a table's current files and columns in the catalog as ``schema.name``."""
        schema, name = table.path.split("/")[-2:]
        parts, partition_keys = table.parts(), {}
        if len({part.partition for part in parts}) < len(parts) or not (
            parts or table.partitioning
        ):
            partition_keys["delivery"] = "string"
        if table.partitioning:
            partition_keys[table.partitioning.name] = "int"

        def format_partition_spec(part: TablePart) -> str:
            values = (
                f"{key} = {_quote_literal(part.delivery) if key == 'delivery' else part.partition}"
                for key in partition_keys
            )
            return f"PARTITION ({', '.join(values)}) LOCATION {_quote_literal(table.location(part))}"

        if partition_keys:
            partition_clause = (
                f"PARTITIONED BY ({', '.join(map(' '.join, partition_keys.items()))})"
            )
            self._register(
                schema,
                name,
                table.path,
                table.schema(),
                partition_clause,
                " ".join(map(format_partition_spec, parts)),
            )
        else:
            self._register(schema, name, table.location(parts[0]), table.schema())

    def adopt_landing(self, name: str, path: str) -> None:
        """Register external Parquet files as a landing table without copying them."""
        location = Files(self.spark, path).absolute(path)
        self._register(
            self.landing_schema,
            name,
            location,
            self.spark.read.parquet(location).schema,
        )

    def create_view(
        self, name: str, landing_table: str, columns: Sequence[str]
    ) -> DataFrame:
        """Create or replace a staging view over the given columns of a published landing table."""
        view = self._qualified(self.staging_schema, name)
        source = self._qualified(self.landing_schema, landing_table)
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {view} AS SELECT {', '.join(map(_quote_identifier, columns))} FROM {source}"
        )
        return self.spark.table(view)

    def _register(
        self,
        schema: str,
        name: str,
        location: str,
        columns: StructType,
        partition_clause: str = "",
        partition_specs: str = "",
    ) -> None:
        """Create an external table. An existing table is swapped out only after the new one has all its partitions."""
        qualified_name = self._qualified(schema, name)
        table_exists = self.spark.catalog.tableExists(qualified_name)
        # Dropping an external table only removes its catalog entry. Dropping a managed table would delete data.
        if (
            table_exists
            and self.spark.catalog.getTable(qualified_name).tableType != "EXTERNAL"
        ):
            raise ValueError(
                f"{qualified_name} exists and is not an external table; choose another schema"
            )
        new_table = (
            f"{_quote_identifier(schema)}.{_quote_identifier(f'{name}_{uuid.uuid4().hex}')}"
            if table_exists
            else qualified_name
        )
        self.spark.sql(
            f"CREATE TABLE {new_table} ({with_column_comments(columns).toDDL()}) USING parquet {partition_clause} "
            f"LOCATION {_quote_literal(location)} COMMENT {_quote_literal(TABLE_DESCRIPTIONS.get(name, ''))}"
        )
        if partition_specs:
            self.spark.sql(f"ALTER TABLE {new_table} ADD {partition_specs}")
        if table_exists:
            self.spark.sql(f"DROP TABLE {qualified_name}")
            self.spark.sql(f"ALTER TABLE {new_table} RENAME TO {qualified_name}")

    def _qualified(self, schema: str, name: str) -> str:
        """Return the qualified name of a table or view, creating its schema if it does not exist."""
        with _SCHEMA_CREATION_LOCK:
            self.spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {_quote_identifier(schema)} LOCATION {_quote_literal(f'{self.root}/{schema}')}"
            )
        return f"{_quote_identifier(schema)}.{_quote_identifier(name)}"


def _travel_month_partitioning(kind: BookingKind) -> Partitioning:
    monthly = by_month(kind.travel_date)
    return Partitioning(
        monthly.name,
        lambda: when(kind.is_malformed(), UNDATED_PARTITION).otherwise(monthly.value()),
    )


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def _quote_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
