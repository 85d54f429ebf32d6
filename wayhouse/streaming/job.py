"""Base class for streaming jobs with a file source, checkpointing and idempotent micro-batches."""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from wayhouse.operators.merge import UpsertTable, MergeOnReadTable
from wayhouse.sources.inputs import Source
from wayhouse.sources.schemas import get_schema
from wayhouse.sources.tables import Table
from wayhouse.sources.warehouse import Warehouse
from wayhouse.streaming.memory import StateStore


class StreamingJob(ABC):
    """A job that streams incoming files, by default Parquet under ``<input_dir>/<table>``, into a table.

    After a restart, Spark replays the unfinished micro-batch with the same rows and batch ID.
    ``apply`` must be idempotent, regardless of how far the previous attempt got.
    """

    name: ClassVar[str]

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse
        self.memory = StateStore(warehouse, self.name)

    @property
    def output(self) -> Table | MergeOnReadTable | UpsertTable:
        """The job's output table, which is created by the first micro-batch."""
        return self.warehouse.mart(self.name)

    @abstractmethod
    def prepare(self, source: Source) -> DataFrame:
        """Build the job's input stream using only stateless, row-level transformations."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the job's tables with one micro-batch of prepared rows."""

    def read(self, reader: DataStreamReader, input_dir: str, table: str) -> DataFrame:
        """Read a table's incoming files as a stream, using its declared schema."""
        return reader.schema(get_schema(table)).parquet(
            f"{input_dir}/{table}", recursiveFileLookup=True
        )

    def start(
        self,
        input_dir: str,
        trigger_interval: str | None = None,
        max_files: int | None = None,
    ) -> StreamingQuery:
        """Resume from the checkpoint. Without a ``trigger_interval``, such as ``"1 hour"``, stop once caught up.

        ``max_files`` limits the number of files per micro-batch, so a backlog can be processed in chunks.
        """

        def read_stream(table: str) -> DataFrame:
            options = {"maxFilesPerTrigger": max_files} if max_files else {}
            return self.read(
                self.warehouse.spark.readStream.options(**options),
                input_dir.rstrip("/"),
                table,
            )

        writer = self.prepare(read_stream).writeStream.foreachBatch(self.apply)
        writer = (
            writer.trigger(processingTime=trigger_interval)
            if trigger_interval
            else writer.trigger(availableNow=True)
        )
        return writer.start(
            checkpointLocation=f"{self.warehouse.root}/checkpoints/{self.name}"
        )

    def catch_up(self, input_dir: str, max_files: int | None = None) -> None:
        """Process all files that have arrived since the last run, then stop."""
        self.start(input_dir, max_files=max_files).awaitTermination()
