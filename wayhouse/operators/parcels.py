"""Packing of rows with the same target partition into Parquet blobs to reduce shuffle size.

Spark shuffles data in a row-oriented format. Columnar encoding compresses it to about half that size.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import arrow_udf, inline_outer
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DateType, NumericType, StructField, StructType

BYTES_PER_PARCEL = 4 * 2**20

_PACKED_COLUMN = "_parcel"


def pack_rows(df: DataFrame, partition_column: str) -> DataFrame:
    """Pack each run of rows with the same ``partition_column``, a non-null integer, into one Parquet blob.

    Long runs are split, so a task buffers one blob at a time, of at most ``BYTES_PER_PARCEL`` plus one batch.
    """
    payload_schema = df.drop(partition_column).schema
    numeric_columns = [
        field.name
        for field in payload_schema
        if isinstance(field.dataType, (NumericType, DateType))
    ]
    write_options = {
        "compression": "zstd",
        "use_byte_stream_split": numeric_columns,
        "use_dictionary": [
            name for name in payload_schema.names if name not in numeric_columns
        ],
        "store_decimal_as_integer": True,
        "store_schema": False,
        "write_statistics": False,
    }

    def serialize(partition_id: int, chunks: list[pa.RecordBatch]) -> pa.RecordBatch:
        sink = pa.BufferOutputStream()
        pq.write_table(
            pa.Table.from_batches(chunks).drop_columns(partition_column),
            sink,
            **write_options,
        )
        return pa.record_batch(
            {
                partition_column: pa.array([partition_id], pa.int32()),
                _PACKED_COLUMN: [sink.getvalue().to_pybytes()],
            }
        )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id, chunks, buffered_bytes = None, [], 0
        for batch in filter(len, batches):
            partition_ids = batch[partition_column].to_numpy()
            for start, end in pairwise(
                [0, *np.flatnonzero(np.diff(partition_ids)) + 1, len(batch)]
            ):
                if chunks and (
                    partition_ids[start] != partition_id
                    or buffered_bytes >= BYTES_PER_PARCEL
                ):
                    yield serialize(partition_id, chunks)
                    chunks, buffered_bytes = [], 0
                chunks.append(batch[start:end])
                partition_id = partition_ids[start]
                buffered_bytes = buffered_bytes + chunks[-1].nbytes
        if chunks:
            yield serialize(partition_id, chunks)

    return df.mapInArrow(pack, f"{partition_column} int, {_PACKED_COLUMN} binary")


def unpack_rows(
    packed: DataFrame, partition_column: str, schema: StructType
) -> DataFrame:
    """Unpack the output of ``pack_rows``, filling any ``schema`` columns missing from a blob with null.

    Blobs are decoded in a window function so that Spark keeps track of the partitioning by ``partition_column``.
    That is lost after ``mapInArrow`` or a scalar function, and an aggregate's result is copied value by value.
    """
    payload_schema = StructType(
        [
            StructField(field.name, field.dataType)
            for field in schema
            if field.name != partition_column
        ]
    )
    arrow_fields = list(to_arrow_schema(payload_schema))

    @arrow_udf(ArrayType(payload_schema))
    def deserialize(blobs: pa.Array) -> pa.Scalar:
        table = pq.ParquetFile(blobs[0].as_buffer()).read(use_threads=False)
        arrays_by_name = {
            name: table[name].combine_chunks() for name in table.column_names
        }
        columns = [
            arrays_by_name.get(field.name, pa.nulls(len(table))).cast(field.type)
            for field in arrow_fields
        ]
        return pa.ListArray.from_arrays(
            [0, len(table)], pa.StructArray.from_arrays(columns, fields=arrow_fields)
        )[0]

    decoded = packed.select(
        partition_column,
        deserialize(_PACKED_COLUMN)
        .over(Window.partitionBy(partition_column, _PACKED_COLUMN))
        .alias("rows"),
    )
    return decoded.select(partition_column, inline_outer("rows"))
