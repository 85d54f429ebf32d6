"""Tests for benchmark decontamination against a brute-force reference. All items and documents are synthetic."""

from __future__ import annotations

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import connect_duckdb
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    apply_random_edits,
    generate_words,
)
from tests.rows import listed
from wayhouse.llm.decontamination import (
    MAX_EDIT_PERCENT,
    TARGET_RECALL,
    BenchmarkIndex,
    find_contamination,
    min_edit_distance,
)
from wayhouse.llm.queries import benchmark_leaks
from wayhouse.session import create_report_df

ITEMS_SCHEMA = "item_id bigint, text string"


def reference_min_edit_distance(item: list, text: list) -> int:
    """Return the minimum edit distance from ``item`` to any substring of ``text``, computing the full DP table."""
    row = np.zeros(len(text) + 1, int)
    offsets = np.arange(len(text) + 1)
    for item_token in item:
        row = np.append(
            row[0] + 1,
            np.minimum(
                row[1:] + 1,
                row[:-1] + [item_token != text_token for text_token in text],
            ),
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return row.min()


def test_finds_all_verbatim_items_with_few_extra_matches(spark, medium_tables):
    sql = "SELECT doc_id, item_id FROM documents JOIN benchmark ON contains(documents.text, benchmark.text)"
    verbatim = set(connect_duckdb(medium_tables).sql(sql).fetchall())
    leaks = benchmark_leaks(spark, medium_tables).collect()
    actual = {(row.doc_id, item_id) for row in leaks for item_id in row.item_ids}
    assert verbatim and verbatim <= actual and len(actual) <= len(verbatim) + 2
    assert all(row.contaminated == bool(row.item_ids) for row in leaks)


def test_edited_items_meet_target_recall_without_false_positives():
    rng = Random(1)
    items = [generate_words(rng, size) for size in (8, 15, 24, 40, 70)]
    docs = []
    for item_id, item in list(enumerate(items)) * 100:
        num_edits = len(item) * MAX_EDIT_PERCENT // 100 + rng.choice(
            [0, 0, 0, -1, 1, 3]
        )
        prefix, suffix = (generate_words(rng, rng.randrange(30)) for _ in range(2))
        docs.append(
            (item_id, prefix + apply_random_edits(rng, item, num_edits) + suffix)
        )
    index = BenchmarkIndex(
        pa.array(range(5)),
        pa.array(map(" ".join, items)),
        MAX_EDIT_PERCENT,
        TARGET_RECALL,
    )
    matches = index.search(pa.array(" ".join(words) for _, words in docs)).to_pylist()

    actual = {
        (i, match["item_id"], match["edits"])
        for i, doc_matches in enumerate(matches)
        for match in doc_matches
    }
    distances = [
        (i, item_id, reference_min_edit_distance(items[item_id], words))
        for i, (item_id, words) in enumerate(docs)
    ]
    expected = {
        entry
        for entry in distances
        if 100 * entry[2] <= MAX_EDIT_PERCENT * len(items[entry[1]])
    }
    assert (
        actual <= expected
        and len(actual) >= 0.98 * len(expected)
        and len(expected) < len(docs)
    )


@pytest.mark.parametrize("block_bytes", [10_000, 100])
def test_handles_edge_cases_with_single_or_multiple_blocks(spark, block_bytes):
    question = "Which river runs through the old town of Portville?"
    items = [
        (1, question),
        (1, question),
        (2, "Zorblat"),
        (3, None),
        (4, "?!"),
        (None, "quix quax"),
    ]
    texts = [
        "kalo " * 300_000 + f'"{question.upper()}"',
        "which river runs through the town of Portville; zorblat",
        "Which river runs through",
        "the old town of Portville?",
        "QUIX, quax",
        *EDGE_CASE_TEXTS,
    ]
    docs_df = create_documents_df(spark, [*texts, (4, texts[4]), (None, question)], 1)
    matches_df = find_contamination(
        docs_df, create_report_df(spark, items, ITEMS_SCHEMA), block_bytes=block_bytes
    )
    assert listed(matches_df) == [
        (0, 1, 0),
        (1, 1, 1),
        (1, 2, 0),
        (4, None, 0),
        (4, None, 0),
        (None, 1, 0),
    ]


def test_empty_benchmark_returns_no_matches(spark):
    assert find_contamination(
        create_documents_df(spark, ["some text", None], 1),
        create_report_df(spark, [], ITEMS_SCHEMA),
    ).isEmpty()


@settings(deadline=None, max_examples=200, database=None)
@given(
    st.lists(st.integers(0, 2), min_size=1, max_size=70),
    st.lists(st.integers(0, 2), max_size=90),
)
def test_bit_parallel_edit_distance_matches_reference(item, text):
    assert min_edit_distance(item, text) == reference_min_edit_distance(item, text)
