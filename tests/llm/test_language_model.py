"""Tests for language model scoring: exact counts, normalized probabilities and improvement on held-out texts."""

from __future__ import annotations

from math import log10

import numpy as np
import pytest

from tests.compare import assert_matches_sql
from tests.llm.corpus import create_documents_df
from tests.rows import listed
from wayhouse.crosscheck import statement
from wayhouse.llm.language_model import train_language_model
from wayhouse.llm.log_bilinear import CONTEXT_SIZE, LogBilinear
from wayhouse.llm.queries import language_model_scores


def test_unigram_scores_match_sql_and_model_beats_baseline_on_held_out_documents(
    spark, medium_tables
):
    scores_df = language_model_scores(spark, medium_tables)
    assert_matches_sql(
        scores_df.drop("score"), statement("unigram_scores"), medium_tables
    )
    held_out = scores_df.where("held_out").toPandas()
    assert (held_out.score < 0).all() and (
        held_out.score > held_out.base_score
    ).mean() > 0.9
    assert (held_out.score - held_out.base_score).sum() > 0.1 * held_out.n_tokens.sum()


def test_scores_edge_case_rows_and_words_outside_task_vocabulary(
    spark, without_broadcast
):
    model = train_language_model(
        create_documents_df(spark, ["A a\tb", "a É b c", None]),
        words_in_tasks=1,
        steps=1,
    )
    rows = [
        (1, "a\nB c é"),
        (2, None),
        (3, " "),
        *[(4, "b")] * 2,
        (5, "c " * 200_000),
        (None, "É"),
    ]
    counts_per_doc = [[3, 2, 1, 0], [], [], [2], [2], [1] * 200_000, [1]]
    scored_rows = listed(model.score(create_documents_df(spark, rows)))
    for (doc_id, _), word_counts, (*exact_fields, base_score, score) in zip(
        rows, counts_per_doc, scored_rows, strict=True
    ):
        assert exact_fields == [
            doc_id,
            len(word_counts) + 1,
            np.count_nonzero(word_counts) + 1,
        ]
        assert base_score == pytest.approx(
            sum(log10((n + 0.5) / 13) for n in [*word_counts, 3])
        )
        assert -np.inf < score < 0


def test_empty_training_set_treats_all_tokens_as_unknown(spark):
    model = train_language_model(create_documents_df(spark, []), steps=1)
    assert listed(model.score(create_documents_df(spark, ["a b"]))) == [
        (0, 3, 0, 0.0, 0.0)
    ]
    assert model.score(create_documents_df(spark, [])).isEmpty()


def test_log_bilinear_learns_word_order_and_probabilities_sum_to_one():
    vocab_size, rng = 300, np.random.default_rng(1)
    frequencies = np.full(vocab_size, 1 / vocab_size)
    contexts = rng.integers(0, vocab_size, (CONTEXT_SIZE, 300_000))
    targets = (contexts[1] * 7 + 1) % vocab_size
    network = LogBilinear(frequencies)
    assert network.log_lift(contexts[:, :100], targets[:100]) == pytest.approx(
        0, abs=1e-5
    )

    network.learn(contexts[:, 1000:], targets[1000:], rng)
    assert network.log_lift(contexts[:, :1000], targets[:1000]).mean() > np.log(20)
    for context in contexts.T[:5]:
        log_lift = network.log_lift(
            np.repeat(context[:, None], vocab_size, axis=1), np.arange(vocab_size)
        )
        assert frequencies @ np.exp(log_lift) == pytest.approx(1, abs=1e-4)
