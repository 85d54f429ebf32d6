"""Write web pages to WARC archives and read archives of any size in parallel.

A task that starts in the middle of a file cannot distinguish a real record from one embedded in a
payload. Tasks therefore only emit candidate records, each with the offset of its successor.
The real records are those on the successor chain from the start of the file, which pointer
jumping finds in a number of steps logarithmic in the file size. Payloads are never shuffled.

Folders are local paths or URIs that ``pyarrow.fs`` can open on every executor: HDFS, S3, GCS or Azure.
"""

from __future__ import annotations

import string
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from functools import partial
from itertools import chain
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    length,
    lit,
    regexp_extract,
    sequence,
    sha2,
)
from pyspark.sql.pandas.types import from_arrow_schema

from wayhouse.llm.batches import (
    CHUNK_SIZE,
    BatchIterator,
    iter_chunk_slices,
    map_batches,
)
from wayhouse.llm.warc_records import (
    HEADER_TERMINATOR,
    WarcReader,
    WarcRecord,
    parse_header_fields,
    payload_digest,
    serialize_record,
    parse_content_length,
)
from wayhouse.operators.joins import Lookup
from wayhouse.session import materialize
from wayhouse.sources.files import Files

SPLIT_BYTES = 8 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORDS_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "url": pa.string(),
        "date": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)

_PAGE_URN_PREFIX = "urn:x-page:"


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    compress: bool = True,
) -> int:
    """Write one record per ``page_id``, ``url``, ``html`` row to a new folder and return the record count.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is written
    as a response and the others as revisits of it. A null html becomes an empty payload, a null url becomes
    ``about:blank``, and a page with a null id is always a response. Duplicate rows are all written,
    other columns are ignored, and an empty input produces only the ``_SUCCESS`` marker. Each file is
    renamed to its final name only when complete, so task retries do not create duplicates.
    """
    files = Files(pages.sparkSession, folder)
    if files.names_in(folder):
        raise FileExistsError(f"{folder} is not empty")
    df = pages.select(
        "page_id", "url", coalesce("html", lit("")).cast("binary").alias("payload")
    )
    df = df.withColumn("content", sha2("payload", 256))
    by_content = df.where(length("payload") >= min_revisit_bytes).groupBy("content")
    originals = by_content.agg(
        F.max("page_id").alias("original"), count("*").alias("pages")
    ).where("pages > 1")
    df = (
        Lookup(materialize(originals.drop("pages"), "originals"), "content")
        .attach(df)
        .drop("content")
    )

    date = captured_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    task_counts = map_batches(
        df,
        partial(_write_file, files.absolute(folder), date, compress),
        "records bigint",
    )
    num_records = task_counts.agg(F.sum("records")).first()[0] or 0
    files.write_text(f"{folder}/_SUCCESS")
    return num_records


def read_warc(
    spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES, strict: bool = True
) -> DataFrame:
    """Read an archive or a folder of archives, plain or gzipped per record, into ``RECORDS_SCHEMA`` rows.

    ``payload`` is the block without its HTTP header. ``payload_bytes`` and ``payload_digest`` are
    computed from it, except for revisits, where they are the values declared for the omitted payload.
    A corrupt or truncated file raises an error; with ``strict=False`` the records before the corruption are returned.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(path)
        .where("length > 0")
    )
    split_starts = explode(sequence(lit(0), col("length") - 1, lit(split_bytes)))
    splits = materialize(
        files.select("path", split_starts.alias("offset")), "warc-splits"
    )
    num_splits, max_offset = splits.agg(count("*"), F.max("offset")).first()

    def repartition_splits(df: DataFrame) -> DataFrame:
        return df.repartition(
            max(num_splits // 8, spark.sparkContext.defaultParallelism),
            "path",
            "offset",
        )

    candidate_schema = "path string, offset bigint, successor bigint, exit bigint"
    candidates = map_batches(
        repartition_splits(splits),
        partial(_find_candidate_offsets, split_bytes),
        candidate_schema,
    )
    first_offsets = _find_first_record_offsets(
        materialize(candidates, "warc-candidates"),
        splits,
        (max_offset or 0) // split_bytes,
    )
    return map_batches(
        repartition_splits(first_offsets),
        partial(_read_records, split_bytes, strict),
        from_arrow_schema(RECORDS_SCHEMA),
    )


def parse_page_id(record_id: Column | str) -> Column:
    """Extract the page id from a record id generated by ``write_warc``. Return null for any other id."""
    return regexp_extract(record_id, f"^<{_PAGE_URN_PREFIX}(-?[0-9]+)>$", 1).try_cast(
        "bigint"
    )


def _find_first_record_offsets(
    candidates: DataFrame, splits: DataFrame, max_hops: int
) -> DataFrame:
    """Return the ``path`` and ``offset`` of the first real record in each split that has one.

    A hop links a candidate to the first offset on its successor chain that lies beyond its split. Each
    iteration follows the hops from the offsets reached so far, then doubles every hop (pointer jumping).
    """
    reached = splits.where("offset = 0")
    targets = reached.union(candidates.select("path", "exit")).distinct()
    hops = candidates.join(targets, ["path", "offset"], "left_semi").select(
        "path", "offset", "exit"
    )
    for _ in range(max_hops.bit_length()):
        hops = materialize(hops, "warc-hops")
        newly_reached = hops.join(reached, ["path", "offset"], "left_semi").select(
            "path", "exit"
        )
        reached = materialize(reached.union(newly_reached), "warc-entries")
        next_hops = hops.toDF("path", "exit", "later_exit")
        hops = hops.join(next_hops, ["path", "exit"]).select(
            "path", "offset", col("later_exit").alias("exit")
        )
    return reached


def _find_candidate_offsets(split_bytes: int, splits: BatchIterator) -> BatchIterator:
    for split in chain.from_iterable(batch.to_pylist() for batch in splits):
        with _open_archive(split["path"]) as reader:
            magic_offsets = reader.magic_offsets(
                split["offset"], split["offset"] + split_bytes
            )
            links = [
                (pos, record.successor)
                for pos in magic_offsets
                if (record := reader.record_at(pos, with_block=False))
            ]
        if links:
            offsets, successors = np.array(links).T
            next_idx = np.minimum(
                np.searchsorted(offsets, successors), len(offsets) - 1
            )
            tail_idx = np.where(
                offsets[next_idx] == successors, next_idx, np.arange(len(offsets))
            )
            while (tail_idx != tail_idx[tail_idx]).any():
                tail_idx = tail_idx[tail_idx]
            paths = pa.repeat(split["path"], len(offsets))
            yield pa.record_batch(
                {
                    "path": paths,
                    "offset": offsets,
                    "successor": successors,
                    "exit": successors[tail_idx],
                }
            )


def _read_records(
    split_bytes: int, strict: bool, first_offsets: BatchIterator
) -> BatchIterator:
    rows, buffered_bytes = [], 0
    for split in chain.from_iterable(batch.to_pylist() for batch in first_offsets):
        path, offset = split["path"], split["offset"]
        with _open_archive(path) as reader:
            split_end = min(reader.size, (offset // split_bytes + 1) * split_bytes)
            while offset < split_end and (record := reader.record_at(offset)):
                rows.append({"path": path, "offset": offset, **_record_to_row(record)})
                offset, buffered_bytes = record.successor, buffered_bytes + len(
                    record.block
                )
                if buffered_bytes >= CHUNK_SIZE:
                    yield pa.RecordBatch.from_pylist(rows, RECORDS_SCHEMA)
                    rows, buffered_bytes = [], 0
        if strict and offset < split_end:
            raise ValueError(f"{path} has no whole record at offset {offset}")
    yield pa.RecordBatch.from_pylist(rows, RECORDS_SCHEMA)


def _record_to_row(record: WarcRecord) -> dict:
    fields = record.fields
    http_header = b""
    payload = record.block
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = payload.partition(HEADER_TERMINATOR)
    if fields.get("warc-type") == "revisit":
        size = parse_content_length(parse_header_fields(http_header))
        digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    else:
        size = len(payload)
        digest = payload_digest(payload)
    return {
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "refers_to": fields.get("warc-refers-to"),
        "url": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
    }


def _write_file(
    folder: str, date: str, compress: bool, batches: BatchIterator
) -> BatchIterator:
    pages = (
        page
        for batch in batches
        for chunk_slice in iter_chunk_slices(batch["payload"])
        for page in batch[chunk_slice].to_pylist()
    )
    if (first_page := next(pages, None)) is None:
        return
    task_context, (filesystem, directory) = TaskContext.get(), _resolve_filesystem(
        folder
    )
    filename = f"part-{task_context.partitionId():05d}.warc{'.gz' if compress else ''}"
    temp_path = f"{directory}/.{filename}.{task_context.taskAttemptId()}"
    num_records = 0
    filesystem.create_dir(directory)
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=CHUNK_SIZE
    ) as file:
        for page in chain([first_page], pages):
            record = _build_page_record(date, **page)
            file.write(zlib.compress(record, level=1, wbits=31) if compress else record)
            num_records += 1
    filesystem.move(temp_path, f"{directory}/{filename}")
    yield pa.record_batch({"records": [num_records]})


def _build_page_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: int | None,
) -> bytes:
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<{_PAGE_URN_PREFIX}{'unknown' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}"
    if page_id is not None and original not in (None, page_id):
        fields |= {"WARC-Type": "revisit", "WARC-Profile": REVISIT_PROFILE}
        fields["WARC-Refers-To"] = f"<{_PAGE_URN_PREFIX}{original}>"
        payload = b""
    return serialize_record(fields, http_header.encode() + HEADER_TERMINATOR + payload)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified Hadoop path, which is a URI without percent-encoding, to a filesystem and path."""
    return fs.FileSystem.from_uri(quote(path, safe="/:@"))


@contextmanager
def _open_archive(path: str) -> Iterator[WarcReader]:
    filesystem, file_path = _resolve_filesystem(path)
    with filesystem.open_input_file(file_path) as file:
        yield WarcReader(file)
