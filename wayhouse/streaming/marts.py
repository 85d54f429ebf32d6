"""Streaming jobs that incrementally maintain a flight fact table and a customer dimension.

Both tables are merge-on-read and store every column needed to pick the latest row per key. Micro-batches
are only appended, and readers deduplicate them by the same rule as a full build. Late rows therefore
cost no more than others, and results do not depend on arrival order or batch boundaries.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from wayhouse.functions.nulls import all_not_null
from wayhouse.models.bookings import FLIGHTS
from wayhouse.models.dimensions import CUSTOMERS
from wayhouse.models.facts import flight_booking_key
from wayhouse.operators.dedup import latest_per_key
from wayhouse.operators.joins import Lookup
from wayhouse.operators.merge import MergeOnReadTable
from wayhouse.session import materialize, run_concurrently
from wayhouse.sources.inputs import Source
from wayhouse.sources.schemas import LOADED_ON
from wayhouse.sources.warehouse import Warehouse
from wayhouse.streaming.job import StreamingJob
from wayhouse.streaming.memory import get_delivery_name


class LiveFlights(StreamingJob):
    """Maintains one row per flight, with its surrogate key and the airline name from the static ``master_source``.

    Unlike the daily fact table, it has no lookback window, and a corrected flight number replaces the old row.
    """

    name = "live_flights"

    def __init__(self, warehouse: Warehouse, master_source: Source) -> None:
        super().__init__(warehouse)
        airline_names_df = latest_per_key(
            master_source("airlines"), ["airline_id"], ["airline_id", "airline_name"]
        )
        self._airlines = Lookup(
            materialize(airline_names_df, "airline-names"), "airline_id"
        )

    @property
    def output(self) -> MergeOnReadTable:
        deduplicate = partial(latest_per_key, key=FLIGHTS.key)
        return MergeOnReadTable(
            self.warehouse.mart(self.name), deduplicate, self.warehouse.compact_beyond
        )

    def prepare(self, source: Source) -> DataFrame:
        return source(FLIGHTS.table)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        flights_df = self._airlines.attach(FLIGHTS.current(batch_df), key_rows=batch_df)
        run_concurrently(
            self.warehouse.spark,
            lambda: self.warehouse.quarantine(self.name).append(
                FLIGHTS.malformed(batch_df), get_delivery_name(batch_id)
            ),
            lambda: self.output.merge(
                flights_df.select(
                    *batch_df.columns, flight_booking_key(), "airline_name"
                )
            ),
        )


class LiveCustomers(StreamingJob):
    """Maintains the latest record for each customer, with its surrogate key and first and last load dates."""

    name = "live_customers"

    @property
    def output(self) -> MergeOnReadTable:
        return MergeOnReadTable(
            self.warehouse.mart(self.name), self._current, self.warehouse.compact_beyond
        )

    def prepare(self, source: Source) -> DataFrame:
        return (
            source(CUSTOMERS.table)
            .filter(all_not_null("customer_id"))
            .select(
                col("customer_id").alias(CUSTOMERS.natural_key),
                CUSTOMERS.key_value().alias(CUSTOMERS.surrogate_key),
                *CUSTOMERS.attributes,
                col(LOADED_ON).alias("first_loaded_on"),
                col(LOADED_ON).alias("last_loaded_on"),
            )
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.output.merge(self._current(batch_df))

    @staticmethod
    def _current(df: DataFrame) -> DataFrame:
        key = CUSTOMERS.natural_key
        records_df = df.selectExpr(
            key,
            *CUSTOMERS.attributes,
            CUSTOMERS.surrogate_key,
            f"last_loaded_on AS {LOADED_ON}",
        )
        latest_df = latest_per_key(records_df, [key]).withColumnRenamed(
            LOADED_ON, "last_loaded_on"
        )
        first_loaded_df = df.groupBy(key).agg(
            F.min("first_loaded_on").alias("first_loaded_on")
        )
        return latest_df.join(first_loaded_df, key).select(*df.columns)
