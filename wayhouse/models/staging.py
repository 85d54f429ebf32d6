"""Staging views that select a fixed list of columns from each landing table.

They isolate the models from columns added upstream later, and are not materialized.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from wayhouse.sources.inputs import Source
from wayhouse.sources.schemas import OPTIONAL_COLUMNS, SOURCE_SCHEMAS
from wayhouse.sources.warehouse import Warehouse


def view_name(table: str) -> str:
    """Return the staging view name for a source table."""
    return "stg_hotels" if table == "hotel" else f"stg_{table}"


def view_columns(table: str) -> list[str]:
    """Return the columns of a source table's staging view, in schema order."""
    return [
        name
        for name in SOURCE_SCHEMAS[table].names
        if name not in OPTIONAL_COLUMNS.get(table, ())
    ]


def staging_source(source: Source) -> Source:
    """Wrap a source to select only the staging view columns, for jobs that bypass the catalog."""
    return lambda table: source(table).select(*view_columns(table))


def create_staging_view(warehouse: Warehouse, table: str) -> DataFrame:
    """Create the staging view over a published landing table. Fails if a required column is missing."""
    return warehouse.create_view(view_name(table), table, view_columns(table))
