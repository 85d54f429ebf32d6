"""Tests for the limits on per-task batch size and on rows collected to the driver."""

from __future__ import annotations

import pyarrow as pa

from tests.rows import listed
from wayhouse.llm.batches import (
    BATCH_BYTES,
    apply_in_chunks,
    iter_chunk_slices,
    map_batches,
)
from wayhouse.llm.words import most_common_words
from wayhouse.session import create_report_df


def test_chunks_cover_all_rows_and_isolate_oversized_row():
    texts = pa.array(["aa", "bb", "c" * 9, "", None, "d"])
    assert list(iter_chunk_slices(texts, 4)) == [slice(0, 2), slice(2, 3), slice(3, 6)]


def test_long_text_batches_respect_byte_limit(spark):
    texts_df = spark.range(0, 200, 1, 1).selectExpr("lpad(id, 100000, 'x') AS text")
    mapped_df = map_batches(
        texts_df,
        lambda batches: (pa.record_batch({"n": [len(b)]}) for b in batches),
        "n bigint",
    )
    batch_size_col = apply_in_chunks(
        lambda batch: pa.repeat(len(batch), len(batch)),
        texts_df["text"],
        "bigint",
        size=1 << 30,
    )
    for df in (mapped_df, texts_df.select(batch_size_col.alias("n"))):
        assert max(listed(df)) <= BATCH_BYTES // 100_000 + 1


def test_most_common_words_never_exceeds_limit(spark):
    counts_df = create_report_df(
        spark,
        [("b", 9), ("a", 9), ("c", 5), ("d", 1), ("e", 1)],
        "word string, count bigint",
    )
    assert [
        most_common_words(counts_df, limit)["word"].to_pylist() for limit in (1, 4)
    ] == [[], ["a", "b", "c"]]
