"""Spark session setup and shared helpers for scratch storage, materialization and concurrent jobs."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wayhouse.sources.files import Files

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 8

SESSION_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}

_SHARED_DIR_LOCK = threading.Lock()
_PROCESS_DIR_NAME = f"wayhouse-{uuid.uuid4().hex}"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("wayhouse").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local_session(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    master = spark.conf.get("spark.master")
    return master == "local" or master.startswith("local[")


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    A local session without the setting gets a temporary folder. A cluster has to name its own.
    """
    if checkpoint_dir := spark.conf.get(CHECKPOINT_DIR_KEY, None):
        return checkpoint_dir.rstrip("/")
    with _SHARED_DIR_LOCK:
        if not spark.sparkContext.getCheckpointDir():
            if not is_local_session(spark):
                raise RuntimeError(
                    f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
                )
            spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="wayhouse-"))
        return spark.sparkContext.getCheckpointDir()


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark)}/{_PROCESS_DIR_NAME}/{prefix}-{uuid.uuid4().hex}"


def remove_scratch_dirs(spark: SparkSession) -> None:
    """Delete this process's scratch directories. Results that have not been saved elsewhere are lost."""
    process_dir = f"{get_shared_dir(spark)}/{_PROCESS_DIR_NAME}"
    Files(spark, process_dir).discard(process_dir)


def materialize(
    df: DataFrame, prefix: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` to the shared directory and read it back, truncating its lineage.

    The copy survives executor loss. It is stored as Parquet, so downstream steps get column
    and partition pruning and the optimizer has accurate size statistics.
    """
    return _materialize_to(new_scratch_dir(df.sparkSession, prefix), df, partition_by)


@contextmanager
def working_copy(
    df: DataFrame, prefix: str, partition_by: Sequence[str] = ()
) -> Iterator[DataFrame]:
    """Materialize ``df`` for a ``with`` block and delete it on exit, so long-running jobs do not leak files."""
    scratch_dir = new_scratch_dir(df.sparkSession, prefix)
    try:
        yield _materialize_to(scratch_dir, df, partition_by)
    finally:
        Files(df.sparkSession, scratch_dir).discard(scratch_dir)


class IterationCheckpointer:
    """Materializes each iteration's result and deletes the previous checkpoint once the new one is written."""

    def __init__(self, prefix: str) -> None:
        self._purpose = prefix
        self._own_folder: str | None = None

    def store(self, df: DataFrame) -> DataFrame:
        previous_dir, self._own_folder = self._own_folder, new_scratch_dir(
            df.sparkSession, self._purpose
        )
        checkpointed_df = _materialize_to(self._own_folder, df, ())
        if previous_dir:
            Files(df.sparkSession, previous_dir).discard(previous_dir)
        return checkpointed_df


def create_report_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame from driver-side results, such as per-table metrics."""
    struct = StructType.fromDDL(schema)
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(struct.names)
    }
    return spark.createDataFrame(pa.table(columns), struct)


def in_parallel(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``func`` on each item as concurrent, independent Spark jobs and return the results in input order.

    After a failure, pending jobs are skipped and the error is raised once running jobs have finished.
    """
    failed = threading.Event()

    def run_unless_failed(item: Item) -> Result | None:
        if failed.is_set():
            return None
        try:
            return func(item)
        except BaseException:
            failed.set()
            raise

    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_unless_failed), item)
            for item in items
        ]
    return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run zero-argument callables concurrently using ``in_parallel``."""
    return in_parallel(spark, lambda job: job(), jobs)


def _materialize_to(path: str, df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    df.write.parquet(path, partitionBy=list(partition_by))
    materialized_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return materialized_df.select(*df.columns) if partition_by else materialized_df
