"""CSV extracts of the source tables: one directory of UTF-8 files with headers per table.

All values round-trip unchanged, except that CSV cannot distinguish empty strings from nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wayhouse.sources.files import Files
from wayhouse.sources.inputs import Source
from wayhouse.sources.schemas import SOURCE_SCHEMAS

# Multiline CSV files are not splittable and are each read by a single task, so cap their size.
ROWS_PER_FILE = 1_000_000

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_extract(df: DataFrame, extract_dir: str, table: str) -> None:
    """Write a table as CSV, overwriting its previous extract."""
    path = _extract_path(extract_dir, table)
    Files(df.sparkSession, path).require_replaceable(path)
    df.write.options(
        **_CSV_OPTIONS, emptyValue="", maxRecordsPerFile=ROWS_PER_FILE
    ).csv(path, mode="overwrite")


def extract_source(spark: SparkSession, extract_dir: str) -> Source:
    """Return a source backed by the CSV extracts. Reads fail if a header or value does not match the schema."""

    def read(table: str) -> DataFrame:
        reader = spark.read.options(
            **_CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
        )
        return reader.schema(SOURCE_SCHEMAS[table]).csv(
            _extract_path(extract_dir, table)
        )

    return read


def _extract_path(extract_dir: str, table: str) -> str:
    return f"{extract_dir.rstrip('/')}/{table}"
