"""Helpers for running NumPy code over size-bounded Arrow chunks and aggregating per-task results."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.types import StructType

CHUNK_SIZE = 2 << 20
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 7 << 20
VALUES_PER_SHARD = 4096
SHARDS_SCHEMA = "shard int, values binary"

BatchIterator = Iterator[pa.RecordBatch]


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, so all operators read text the same way."""
    return make_valid_utf8(coalesce(text, lit("")))


def iter_chunk_slices(values: pa.Array, size: int = CHUNK_SIZE) -> Iterator[slice]:
    """Yield row slices totalling at most ``size`` bytes or list items. An oversized row gets its own slice."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    offsets = lengths_to_offsets(lengths.fill_null(0).to_numpy())
    start = 0
    while start < len(values):
        stop = max(
            start + 1, int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], size: int = CHUNK_SIZE
) -> BatchIterator:
    """Split ``batches`` into chunks with at most ``size`` bytes in the ``text`` column."""
    for batch in batches:
        for row_slice in iter_chunk_slices(batch["text"], size):
            yield batch[row_slice]


def apply_in_chunks(
    func: Callable[[pa.Array], pa.Array],
    column: Column,
    return_type: str,
    size: int = CHUNK_SIZE,
) -> Column:
    """Apply ``func`` to ``column`` as a scalar Arrow UDF, one chunk at a time."""

    @arrow_udf(return_type)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in iter_chunk_slices(batch, size):
                yield func(batch[row_slice])
        release_memory()

    _limit_arrow_batch_bytes(SparkSession.active())
    # Mark the UDF nondeterministic so the optimizer does not inline it into every expression that uses its result.
    return apply.asNondeterministic()(column)


def map_batches(
    df: DataFrame,
    func: Callable[[BatchIterator], BatchIterator],
    schema: StructType | str,
) -> DataFrame:
    """Run ``mapInArrow`` for memory-intensive text tasks, limiting batch size and releasing memory afterwards."""

    def run(batches: BatchIterator) -> BatchIterator:
        yield from func(batches)
        release_memory()

    _limit_arrow_batch_bytes(df.sparkSession)
    return df.mapInArrow(run, schema)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Several times faster than ``np.unique`` on integers."""
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_first[1:])
    return values[is_first]


def make_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow list array with one list per pair of consecutive offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_python_list(values: pa.Array) -> list:
    """Convert a string or binary array to a Python list. Several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def split_into_shards(vector: np.ndarray) -> pa.RecordBatch:
    """Split a task's vector into ``SHARDS_SCHEMA`` rows for ``sum_shards``."""
    shards = [
        vector[start : start + VALUES_PER_SHARD].tobytes()
        for start in range(0, len(vector), VALUES_PER_SHARD)
    ]
    return pa.record_batch(
        {"shard": np.arange(len(shards), dtype=np.int32), "values": shards}
    )


def sum_shards(shards: DataFrame, length: int, dtype: type) -> np.ndarray:
    """Sum the vectors of all tasks. Shards are aggregated on the executors, so the driver collects only one vector."""

    def sum_partition(batches: BatchIterator) -> BatchIterator:
        sums = {}
        for batch in batches:
            for shard, values in zip(
                batch["shard"].to_pylist(), to_python_list(batch["values"])
            ):
                sums[shard] = sums.get(shard, 0) + np.frombuffer(values, dtype).astype(
                    np.float64
                )
        if sums:
            values = [shard_sum.astype(dtype).tobytes() for shard_sum in sums.values()]
            yield pa.record_batch(
                {"shard": pa.array(list(sums), pa.int32()), "values": values}
            )

    total = np.zeros(length, dtype)
    for shard, values in (
        shards.repartition("shard").mapInArrow(sum_partition, SHARDS_SCHEMA).collect()
    ):
        total[shard * VALUES_PER_SHARD : (shard + 1) * VALUES_PER_SHARD] = (
            np.frombuffer(values, dtype)
        )
    return total


def release_memory() -> None:
    """Return unused Arrow memory to the OS. An idle worker would otherwise retain its peak allocation."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _limit_arrow_batch_bytes(spark: SparkSession) -> None:
    """Lower Spark's 64 MB default batch size unless the session overrides it. A task holds several off-heap copies."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)
