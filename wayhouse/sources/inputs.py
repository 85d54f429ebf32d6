"""A common interface for jobs to read source tables by name, regardless of where they are stored."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wayhouse.sources.schemas import LOADED_ON, OPTIONAL_COLUMNS, get_schema

# A callable that reads a source table by name, e.g. from a database, CSV extracts or the landing tables.
Source = Callable[[str], DataFrame]

# A source, or a directory containing each table as ``<table>.parquet`` (a file or a directory of files).
SourceLike = Source | str


def table_path(source_dir: str, table: str) -> str:
    """Return the Parquet path of a source table under ``source_dir``."""
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Select and cast the table's declared columns. Missing columns raise an error instead of being null-filled."""
    return df.selectExpr(
        *(
            f"CAST({field.name} AS {field.dataType.simpleString()})"
            for field in get_schema(table)
        )
    )


def conform_delivery(df: DataFrame, table: str, load_date: date) -> DataFrame:
    """Apply ``conform_to_schema`` to a table from an operational system that does not track load dates.

    A missing ``loaded_on`` column defaults to ``load_date``, and missing optional columns default to null.
    """
    existing_columns = {name.lower() for name in df.columns}
    defaults = {LOADED_ON: lit(load_date)} | {
        name: lit(None) for name in OPTIONAL_COLUMNS.get(table, ())
    }
    return conform_to_schema(
        df.withColumns(
            {name: defaults[name] for name in defaults.keys() - existing_columns}
        ),
        table,
    )


def read_table(spark: SparkSession, source: SourceLike, table: str) -> DataFrame:
    """Read all rows of a source table."""
    if callable(source):
        return source(table)
    return conform_to_schema(spark.read.parquet(table_path(str(source), table)), table)


def open_source(spark: SparkSession, source: SourceLike) -> Source:
    """Return a memoized source for jobs that read tables repeatedly. Each table's files are listed on first access."""
    return cache(partial(read_table, spark, source))


def open_delivery_source(
    spark: SparkSession, source_dir: str, load_date: date
) -> Source:
    """Return a source for one run's Parquet directory. Tables without ``loaded_on`` default it to ``load_date``."""
    return lambda table: conform_delivery(
        spark.read.parquet(table_path(source_dir, table)), table, load_date
    )


def filter_by_load_date(
    source: Source, after: date | None = None, through: date | None = None
) -> Source:
    """Filter ``source`` to rows where ``after < loaded_on <= through``. A bound of ``None`` is not applied."""

    def read(table: str) -> DataFrame:
        df = source(table)
        if after is not None:
            df = df.filter(col(LOADED_ON) > after)
        if through is not None:
            df = df.filter(col(LOADED_ON) <= through)
        return df

    return read
