"""Exactly-once streaming ingestion of CSV files into the landing tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader

from wayhouse.plans.load import load_lines
from wayhouse.sources.inputs import Source
from wayhouse.sources.records import LINE_END, NO_TABLE, numbered_records, with_origin
from wayhouse.sources.schemas import LANDING_LINES, SOURCE_TABLES
from wayhouse.sources.tables import Table
from wayhouse.sources.warehouse import Warehouse
from wayhouse.streaming.job import StreamingJob
from wayhouse.streaming.memory import get_delivery_name


class CsvFiles(StreamingJob):
    """Ingests CSV files for all seven source tables from anywhere under the input directory.

    The output is a per-file audit of the records read. Records from files whose name matches no table are quarantined.
    Each file must appear atomically, at a path that has not been used before.
    """

    name = "csv_files"

    def __init__(self, warehouse: Warehouse, null_texts: Sequence[str] = ()) -> None:
        super().__init__(warehouse)
        self._null_texts = null_texts

    @property
    def output(self) -> Table:
        return self.warehouse.audit("loaded_files")

    def read(self, reader: DataStreamReader, input_dir: str, table: str) -> DataFrame:
        return reader.text(
            input_dir,
            lineSep=LINE_END,
            recursiveFileLookup=True,
            pathGlobFilter="*.{csv,csv.*}",
        )

    def prepare(self, source: Source) -> DataFrame:
        return with_origin(source(LANDING_LINES))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        delivery = f"{self.name}-{get_delivery_name(batch_id)}"
        with numbered_records(batch_df) as records_df:
            load_lines(
                self.warehouse,
                records_df,
                delivery,
                [*SOURCE_TABLES, NO_TABLE],
                self._null_texts,
            )


class HotelBookingFiles(StreamingJob):
    """Ingests hotel booking files that arrive as rows of numbered lines, and quarantines invalid lines.

    All lines of a CSV file must arrive in the same micro-batch, because its header is needed to parse them.
    """

    name = "hotel_booking_files"
    table = "hotel_bookings"

    @property
    def output(self) -> Table:
        return self.warehouse.landing(self.table)

    def prepare(self, source: Source) -> DataFrame:
        return source(LANDING_LINES).filter(col("source_table") == self.table)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        load_lines(
            self.warehouse,
            batch_df,
            f"{self.name}-{get_delivery_name(batch_id)}",
            [self.table],
        )
