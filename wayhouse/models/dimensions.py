"""The five master data dimensions. Each keeps only the latest record per id (SCD Type 1).

A surrogate key is a hash of the id and selected attributes, so it changes when they do. Facts
that are not rebuilt afterwards keep the stale key; the relationship tests count these orphaned rows.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from wayhouse.functions.keys import format_coordinate, surrogate_key
from wayhouse.functions.temporal import audit_columns, to_utc
from wayhouse.operators.dedup import latest_per_key
from wayhouse.sources.schemas import id_column

_COORDINATE_COLUMNS = ("latitude", "longitude")


@dataclass(frozen=True)
class Dimension:
    """A dimension built from the source ``table``. Its surrogate key hashes the id, then the ``hashed`` columns."""

    name: str
    table: str
    attributes: tuple[str, ...]
    hashed: tuple[str, ...]
    renamed: Mapping[str, str] = field(default_factory=dict)
    record_source: str | None = None

    @property
    def natural_key(self) -> str:
        return f"nk_{id_column(self.table)}"

    @property
    def surrogate_key(self) -> str:
        return f"sk_{id_column(self.table)}"

    def key_value(self) -> Column:
        """Return the surrogate key expression for a source row."""
        hash_inputs = [
            format_coordinate(name) if name in _COORDINATE_COLUMNS else name
            for name in self.hashed
        ]
        return surrogate_key(id_column(self.table), *hash_inputs)

    def build(self, source_df: DataFrame, run_time: datetime) -> DataFrame:
        """Build the dimension with one row per source id. Records with a null id collapse into a single row."""
        source_id = id_column(self.table)
        columns = [
            self.key_value().alias(self.surrogate_key),
            col(source_id).alias(self.natural_key),
            *(
                col(name).alias(self.renamed.get(name, name))
                for name in self.attributes
            ),
            *audit_columns(run_time),
        ]
        if self.record_source:
            columns.append(lit(self.record_source).alias("record_source"))
            columns.append(lit(to_utc(run_time)).alias("dwh_loaded_at"))
        return latest_per_key(
            source_df, [source_id], [source_id, *self.attributes]
        ).select(*columns)


CUSTOMERS = Dimension(
    name="dim_customers",
    table="customers",
    attributes=(
        "customer_first_name",
        "customer_family_name",
        "customer_gender",
        "customer_country",
    ),
    hashed=("customer_first_name", "customer_family_name", "customer_country"),
)
AIRLINES = Dimension(
    name="dim_airlines",
    table="airlines",
    attributes=("airline_name", "country", "airline_icao"),
    hashed=("airline_icao", "airline_name"),
    renamed={"airline_icao": "icao_code"},
)
AIRCRAFTS = Dimension(
    name="dim_aircrafts",
    table="aircrafts",
    attributes=("aircraft_name", "aircraft_icao"),
    hashed=("aircraft_name",),
    renamed={"aircraft_icao": "icao_code"},
)
AIRPORTS = Dimension(
    name="dim_airports",
    table="airports",
    attributes=("airport_name", "city", "latitude", "longitude"),
    hashed=("airport_name", "city", "latitude", "longitude"),
)
HOTELS = Dimension(
    name="dim_hotels",
    table="hotel",
    attributes=("hotel_name", "hotel_address", "city", "country", "hotel_score"),
    hashed=("hotel_name", "city", "country"),
    record_source="source_system",
)

DIMENSIONS = {
    dimension.name: dimension
    for dimension in (CUSTOMERS, AIRLINES, AIRCRAFTS, AIRPORTS, HOTELS)
}
