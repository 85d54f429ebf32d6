"""Tests for near-duplicate clusters and links against a brute-force all-pairs comparison."""

from __future__ import annotations

from itertools import combinations
from random import Random

import pytest

from tests.brute_force import reference_connected_components
from tests.compare import assert_matches_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    apply_random_edits,
    generate_words,
)
from tests.rows import listed
from wayhouse.crosscheck import statement
from wayhouse.llm import jaccard_join
from wayhouse.llm.jaccard_join import cluster_near_duplicates, find_near_duplicate_links
from wayhouse.llm.queries import jaccard_classes
from wayhouse.session import materialize


def reference_shingle_sets(texts: list[str | None], width: int) -> list[set[tuple]]:
    shingle_sets = []
    for words in ((text or "").encode().lower().split() for text in texts):
        shingle_sets.append(
            {
                tuple(words[start : start + width])
                for start in range(max(len(words) - width + 1, bool(words)))
            }
        )
    return shingle_sets


def brute_force_links(
    shingle_sets: list[set[tuple]], percent: int
) -> list[tuple[int, int]]:
    pairs = combinations(enumerate(shingle_sets), 2)
    return [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 100 * len(a & b) >= percent * (len(a) + len(b) - len(a & b))
    ]


def brute_force_clusters(
    texts: list[str | None], width: int, percent: int
) -> list[tuple[int, int, int]]:
    shingle_sets = reference_shingle_sets(texts, width)
    component_ids = {
        node: min_node
        for node, min_node, _ in reference_connected_components(
            brute_force_links(shingle_sets, percent)
        )
    }
    return [
        (n, len(shingles), component_ids.get(n, n))
        for n, shingles in enumerate(shingle_sets)
    ]


def generate_overlapping_texts(width: int) -> list[str | None]:
    rng = Random(width)
    passage = generate_words(rng, 60)
    edit_chain = [generate_words(rng, 100)]
    for _ in range(40):
        edit_chain.append(
            apply_random_edits(rng, edit_chain[-1], rng.choice([1, 1, 2, 3]))
        )
    texts = edit_chain + [
        passage + generate_words(rng, rng.randrange(25)) for _ in range(60)
    ]
    for original in (generate_words(rng, size) for size in (12, 40, 90, 300)):
        texts += [
            apply_random_edits(
                rng, original, rng.randrange(len(original) // (3 * width) + 2)
            )
            for _ in range(25)
        ]
    # Short words never appear in the prefix, so these texts form a few groups with many distinct shingle sets each.
    texts += [
        passage[:20] + rng.sample("abcdefghijklmnopqrstuvwxyz0123456789", 16)
        for _ in range(40)
    ]
    long_doc = generate_words(rng, 50_000)
    texts = [
        *map(" ".join, [*texts, long_doc, long_doc[50:]]),
        "Two  Words",
        "two\nwords",
        "É",
        "é",
        *EDGE_CASE_TEXTS * 2,
    ]
    rng.shuffle(texts)
    return texts


def test_clusters_match_reference_sql(spark, medium_tables):
    assert_matches_sql(
        jaccard_classes(spark, medium_tables),
        statement("jaccard_classes"),
        medium_tables,
    )


@pytest.mark.parametrize("width, percent", [(5, 80), (1, 60)])
def test_clusters_match_brute_force_on_overlapping_and_edge_case_texts(
    spark, without_broadcast, width, percent
):
    texts = generate_overlapping_texts(width)
    expected = brute_force_clusters(texts, width, percent)
    docs_df = create_documents_df(spark, [*texts, (0, texts[0]), (None, "two words")])
    null_id_row = (None, 1 if width > 1 else 2, None)
    assert listed(cluster_near_duplicates(docs_df, width, percent)) == [
        expected[0],
        *expected,
        null_id_row,
    ]


@pytest.mark.parametrize("width, percent", [(5, 80), (1, 60)])
def test_links_between_distinct_shingle_sets_are_emitted_once(spark, width, percent):
    texts = generate_overlapping_texts(width)
    shingle_sets = reference_shingle_sets(texts, width)
    members = [
        (n, len(shingles), shingle_sets.index(shingles) if shingles else n)
        for n, shingles in enumerate(shingle_sets)
    ]
    pairs = [
        (i, j)
        for i, j in brute_force_links(shingle_sets, percent)
        if (members[i][2], members[j][2]) == (i, j)
    ]

    links_df, members_df = find_near_duplicate_links(
        create_documents_df(spark, [*texts, (0, texts[0]), (None, "word")]),
        width,
        percent,
    )
    assert pairs and listed(links_df) == [
        (
            i,
            j,
            len(shingle_sets[i] & shingle_sets[j])
            / len(shingle_sets[i] | shingle_sets[j]),
        )
        for i, j in pairs
    ]
    assert listed(members_df) == [members[0], *members, (None, 1, None)]


def test_empty_input_returns_no_links_or_members(spark):
    assert list(
        map(listed, find_near_duplicate_links(create_documents_df(spark, [])))
    ) == [[], []]


def test_large_cluster_needs_few_candidate_pairs_even_if_first_pivot_is_dissimilar(
    spark, monkeypatch
):
    def materialize_spy(df, purpose):
        materialized_df = materialize(df, purpose)
        if purpose == "candidate-pairs":
            pair_counts.append(materialized_df.count())
        return materialized_df

    # The first text shares the cluster's rarer words and has no unique words, but is below the similarity threshold.
    pair_counts, core, frequent, other = [], *(
        [f"{stem}{n}" for n in range(20)] for stem in ("core", "frequent", "other")
    )
    texts = [
        core + other,
        *(core + frequent + [f"own{n}"] for n in range(1500)),
        *[frequent] * 5,
        *[other] * 1600,
    ]
    monkeypatch.setattr(jaccard_join, "materialize", materialize_spy)
    clusters_df = cluster_near_duplicates(
        create_documents_df(spark, list(map(" ".join, texts)), 1), width=1
    )
    assert listed(clusters_df.groupBy("component_id").count()) == [
        (0, 1),
        (1, 1500),
        (1501, 5),
        (1506, 1600),
    ]
    assert len(pair_counts) > 1 and sum(pair_counts) < 3 * 1500
