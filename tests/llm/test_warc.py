"""Tests for reading and writing WARC files. All pages, nested records and corrupt inputs are synthetic."""

from __future__ import annotations

import gzip
from base64 import b32encode
from hashlib import sha1
from itertools import accumulate

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException

from tests.rows import daily_run_time, listed
from wayhouse.llm.queries import warc_round_trip
from wayhouse.llm.warc import parse_page_id, read_warc, write_warc
from wayhouse.llm.warc_records import serialize_record
from wayhouse.session import create_report_df
from wayhouse.sources.inputs import table_path

PAGES_SCHEMA = "page_id bigint, url string, html string, payload string"


def digest(html: str | None) -> tuple[int, str]:
    payload = (html or "").encode()
    return len(payload), b32encode(sha1(payload).digest()).decode()


def make_resource_record(record_id: str, block: bytes) -> bytes:
    return serialize_record(
        {"WARC-Type": "resource", "WARC-Record-ID": record_id}, block
    )


def test_round_trip_preserves_pages(spark, small_tables):
    pages = pq.read_table(table_path(small_tables, "pages")).to_pylist()
    expected = sorted((page["page_id"], *digest(page["html"])) for page in pages)
    assert (
        listed(
            warc_round_trip(spark, small_tables),
            "page_id",
            "payload_bytes",
            "payload_digest",
        )
        == expected
    )


@pytest.mark.parametrize(
    "compress, least_bytes, revisits",
    [(True, 0, {1: 3, 2: 3, 4: 5}), (False, 1, {1: 3, 2: 3})],
)
def test_duplicate_payloads_become_revisits_of_max_page_id(
    spark, tmp_path, without_broadcast, compress, least_bytes, revisits
):
    htmls = ["<p>é</p>"] * 3 + [
        None,
        "",
        "\r\n\r\n" + make_resource_record("inner", b"x").decode(),
        "long " * 1_000_000,
    ]
    pages = [*enumerate(htmls, start=1), *[(8, "twice")] * 2, (None, htmls[0])]
    urls = {1: None, 2: "http://example.org/a b\r\nContent-Length: 0"}
    pages_df = create_report_df(
        spark,
        [(n, urls.get(n, "http://example.org/"), html, "extra") for n, html in pages],
        PAGES_SCHEMA,
    )
    output_dir = str(tmp_path / "crawl 100%")
    assert write_warc(
        pages_df, output_dir, daily_run_time(1), least_bytes, compress
    ) == len(pages)

    records_df = read_warc(spark, output_dir).withColumns(
        {name: parse_page_id(name) for name in ("record_id", "refers_to")}
    )
    assert listed(records_df, "record_id", "payload_bytes", "payload_digest") == [
        (n, *digest(html)) for n, html in pages
    ]
    assert listed(records_df, "record_id", "record_type", "refers_to", "payload") == [
        (
            (n, "revisit", revisits[n], b"")
            if n in revisits
            else (n, "response", None, (html or "").encode())
        )
        for n, html in pages
    ]
    with pytest.raises(FileExistsError):
        write_warc(pages_df, output_dir, daily_run_time(1))


def test_nested_records_are_ignored_regardless_of_split_boundaries(spark, tmp_path):
    expected = []
    for name, encode in (
        ("plain.warc", bytes),
        ("stored.warc.gz", lambda record: gzip.compress(record, 0)),
    ):
        nested = b"".join(
            encode(make_resource_record(f"inner-{n}", b"WARC/1.1\r\n" * n))
            for n in range(12)
        )
        # In the uncompressed file, dropping the last four bytes makes the nested records
        # end exactly where the next top-level record starts.
        blocks = [
            b"first",
            nested,
            b"\x1f\x8b\x08" * 50,
            nested[:-4],
            *(b"x" * n for n in range(20)),
        ]
        records = [
            encode(make_resource_record(f"{name}-{n:02}", block))
            for n, block in enumerate(blocks)
        ]
        (tmp_path / name).write_bytes(b"".join(records))
        offsets = accumulate(map(len, records), initial=0)
        expected += [
            (f"{name}-{n:02}", offset, block)
            for n, (block, offset) in enumerate(zip(blocks, offsets))
        ]
    assert (
        listed(
            read_warc(spark, str(tmp_path), split_bytes=900),
            "record_id",
            "offset",
            "payload",
        )
        == expected
    )


def test_truncated_file_raises_if_strict_else_returns_complete_records(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(
        make_resource_record("whole", b"a")
        + make_resource_record("cut", make_resource_record("inner", b"b") * 2)[:-30]
    )
    with pytest.raises(PythonException, match="no whole record at offset"):
        read_warc(spark, str(tmp_path)).collect()
    assert listed(read_warc(spark, str(tmp_path), strict=False), "record_id") == [
        "whole"
    ]


def test_empty_input_writes_no_records(spark, tmp_path):
    assert (
        write_warc(
            create_report_df(spark, [], PAGES_SCHEMA), str(tmp_path), daily_run_time(1)
        )
        == 0
    )
    assert read_warc(spark, str(tmp_path)).isEmpty()
