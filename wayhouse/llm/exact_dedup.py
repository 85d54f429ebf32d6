"""Exact deduplication with two-pass Bloom filtering, using only DataFrame functions.

The first pass builds a filter of the text hashes that may be duplicates. In the second pass, rows that
miss the filter are known to be unique and skip the shuffle; only the duplicate candidates are shuffled.

Texts are compared after collapsing each run of spaces, tabs and line breaks to a single space.
Null text equals empty text, null ids sort last, and empty input produces empty output.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    lit,
    regexp_replace,
    row_number,
    sha2,
)

from wayhouse.llm.bloom import MAX_BLOCKS, build_duplicate_filter
from wayhouse.operators.joins import Lookup
from wayhouse.session import materialize

# Matches any whitespace run except a single space, which is the common case and needs no replacement.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))"


def text_hash(text: Column | str) -> Column:
    """Return the SHA-256 hex digest of the whitespace-normalized text."""
    return sha2(
        regexp_replace(coalesce(text, lit("")), _IRREGULAR_WHITESPACE_PATTERN, " "), 256
    )


def find_exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each input row.

    ``keep_id`` is the lowest id with the same text. Other columns are not read. Rows with the same id
    and text each count towards ``group_size`` and produce identical output rows.
    """
    hashes = docs.select(
        col(id_column).alias("doc_id"), text_hash(text_column).alias("text_sha256")
    )
    hashes = materialize(hashes, "text-hashes")
    duplicate_filter = build_duplicate_filter(
        hashes.select("text_sha256"), hashes.count(), max_blocks
    )
    candidates, unique = duplicate_filter.split(hashes, "text_sha256")

    groups = candidates.groupBy("text_sha256").agg(
        F.min("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    grouped = Lookup(materialize(groups, "copy-groups"), "text_sha256").attach(
        candidates
    )
    singletons = unique.withColumns(
        {"keep_id": col("doc_id"), "group_size": lit(1).cast("bigint")}
    )
    is_kept = col("doc_id").eqNullSafe(col("keep_id")).alias("kept")
    return singletons.unionByName(grouped).select(
        "doc_id", "keep_id", "group_size", is_kept, "text_sha256"
    )


def drop_exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """Deduplicate by text, keeping the row with the lowest id and leaving all columns unchanged.

    Ties on both text and id are broken arbitrarily. Spark also selects the first row per text before
    the shuffle, so even a text with a billion duplicates shuffles only one row per task.
    """
    hash_col, rank_col = (f"{name}_{uuid.uuid4().hex}" for name in ("hash", "rank"))
    hashed = docs.withColumn(hash_col, text_hash(text_column))
    candidates, unique = build_duplicate_filter(
        hashed.select(hash_col), docs.count(), max_blocks
    ).split(hashed, hash_col)
    window = Window.partitionBy(hash_col).orderBy(asc_nulls_last(id_column))
    deduplicated = (
        candidates.withColumn(rank_col, row_number().over(window))
        .filter(col(rank_col) == 1)
        .drop(rank_col)
    )
    return unique.unionByName(deduplicated).drop(hash_col)
