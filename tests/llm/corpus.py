"""Test data for the corpus operators. All texts are synthetic, including the malformed and edge-case ones."""

from __future__ import annotations

from collections.abc import Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wayhouse.session import create_report_df

SYLLABLES = ("ka", "lo", "mi", "ren", "tu", "sha", "vo", "né", "di", "por", "ul", "ett")

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "a",
    "It's 2024,  isn't it?!  \n\n",
    "\x00 nul \x1c\x1f \x85 \xa0   　 ﻿",
    "İstanbul ǅ Straße ſ K 東京タワー \U0001f6eb\U0001f6eb é ٣٤",
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "block",
    "bits",
    "digest",
    "key",
    "row",
    "word",
    "count",
    "size",
    "node",
    "label",
    "group",
    "score",
    "kept",
)


def generate_words(rng: Random, num_words: int) -> list[str]:
    """Generate random synthetic words. Short words repeat frequently."""
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def apply_random_edits(rng: Random, words: Sequence[str], num_edits: int) -> list[str]:
    """Return a copy of ``words`` with insertions, substitutions and deletions at random positions."""
    words = list(words)
    for _ in range(num_edits):
        position, (num_removed, num_added) = rng.randrange(len(words)), rng.choice(
            [(0, 1), (1, 1), (1, 0)]
        )
        words[position : position + num_removed] = [
            f"x{rng.randrange(10**9)}"
        ] * num_added
    return words


def create_documents_df(
    spark: SparkSession, rows: Sequence[str | None | tuple], num_partitions: int = 2
) -> DataFrame:
    """Create a DataFrame of ``doc_id``, ``text`` and ``CONFLICTING_COLUMNS``. Non-tuple rows use their index as the ID."""
    rows_with_ids = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    docs_df = create_report_df(
        spark, rows_with_ids, "doc_id bigint, text string"
    ).repartition(num_partitions)
    return docs_df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))
