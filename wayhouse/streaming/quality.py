"""Data quality checks that run on flight bookings as they arrive, ahead of the daily run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, count, count_if, lit, when

from wayhouse.models.bookings import FLIGHTS
from wayhouse.operators.joins import Lookup, union_all
from wayhouse.quality.failures import TRAVEL_CLASSES
from wayhouse.session import materialize, run_concurrently, working_copy
from wayhouse.sources.inputs import Source
from wayhouse.sources.schemas import LOADED_ON
from wayhouse.sources.tables import Table
from wayhouse.sources.warehouse import Warehouse
from wayhouse.streaming.job import StreamingJob
from wayhouse.streaming.memory import get_delivery_name


class BookingQuality(StreamingJob):
    """Counts, per load date, flight rows that are incomplete, malformed, orphaned or have an invalid travel class.

    A row can fail several checks and is quarantined with all of its ``reasons``. Customer IDs are
    validated against a snapshot of ``master_source`` taken when the job is created.
    """

    name = "booking_quality"

    def __init__(self, warehouse: Warehouse, master_source: Source) -> None:
        super().__init__(warehouse)
        customer_ids_df = materialize(
            master_source("customers").select("customer_id").distinct(), "customer-ids"
        )
        self._customers = customer_ids_df.withColumn("is_known", lit(True))

    @property
    def output(self) -> Table:
        return self.warehouse.audit(self.name)

    def prepare(self, source: Source) -> DataFrame:
        return source(FLIGHTS.table)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Shuffle only IDs to find unknown customers, then join the bookings to that usually small set.
        ids_df = union_all([batch_df.select("customer_id").dropna(), self._customers])
        unknown_ids_df = (
            ids_df.groupBy("customer_id")
            .agg((count("is_known") == 0).alias("is_orphan"))
            .filter("is_orphan")
        )
        with working_copy(unknown_ids_df, "unknown-customers") as orphan_ids_df:
            self._record(batch_df, batch_id, Lookup(orphan_ids_df, "customer_id"))

    def _record(
        self, batch_df: DataFrame, batch_id: int, orphan_lookup: Lookup
    ) -> None:
        failure_conditions = {
            "missing": col("trip_id").isNull() | col("price").isNull(),
            "malformed": FLIGHTS.is_malformed(),
            "orphan": col("is_orphan"),
            "bad_class": ~col("travel_class").isin(*TRAVEL_CLASSES),
        }
        reasons = concat_ws(
            ",",
            *(when(condition, name) for name, condition in failure_conditions.items()),
        )
        checked_df = orphan_lookup.attach(batch_df).select(
            *batch_df.columns, reasons.alias("reasons")
        )
        counts_df = checked_df.groupBy(LOADED_ON).agg(
            count("*").alias("row_count"),
            *(
                count_if(col("reasons").contains(name)).alias(f"{name}_rows")
                for name in failure_conditions
            ),
            count_if(col("reasons") == "").alias("clean_rows"),
        )
        quarantine = self.warehouse.quarantine(self.name)
        run_concurrently(
            self.warehouse.spark,
            lambda: quarantine.append(
                checked_df.filter("reasons <> ''"), get_delivery_name(batch_id)
            ),
            lambda: self.output.replace(
                self.memory.totals_after(counts_df, batch_id, [LOADED_ON])
            ),
        )
