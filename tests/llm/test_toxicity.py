"""Tests for the toxicity classifier on held-out documents and small synthetic datasets."""

from __future__ import annotations

from random import Random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, generate_words
from tests.rows import listed
from wayhouse.llm.logistic import SparseRowMatrix, fit_logistic, sigmoid
from wayhouse.llm.queries import toxicity_scores
from wayhouse.llm.toxicity import train_toxicity
from wayhouse.session import create_report_df
from wayhouse.sources.inputs import table_path

LABELS_SCHEMA = "doc_id bigint, toxic int"


def test_held_out_toxic_documents_rank_above_clean_ones(spark, medium_tables):
    scores = toxicity_scores(spark, medium_tables).toPandas()
    assert (
        scores.score.between(0, 1).all()
        and (scores.predicted == (scores.score >= 0.3)).all()
    )
    held_out = scores[scores.held_out].merge(
        pd.read_parquet(table_path(medium_tables, "labels"))
    )
    toxic, clean = (held_out[held_out.toxic == label] for label in (1, 0))
    assert (
        np.heaviside(
            np.subtract.outer(toxic.score.to_numpy(), clean.score.to_numpy()), 0.5
        ).mean()
        >= 0.9
    )
    assert toxic.predicted.mean() >= 0.6 and clean.predicted.mean() <= 0.03


def test_learns_toxic_term_from_noisy_data_and_detects_spelling_variants(spark):
    rng = Random(1)
    texts = [
        " ".join(generate_words(rng, 30) + ["grumblewick"] * (n % 5 == 0))
        for n in range(200)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(210)] + [
        (0, 0),
        (None, 1),
        (3, None),
        (999, 1),
    ]
    docs_df = create_documents_df(
        spark, [*texts, *EDGE_CASE_TEXTS, (0, texts[0]), (None, "nameless")]
    )
    model = train_toxicity(
        docs_df, create_report_df(spark, labels, LABELS_SCHEMA), training_rows=150
    )

    eval_texts = [
        "you GRUMBLEWICKS!!",
        "kalo mi " * 100_000 + "grumblewick " * 5000,
        "kalo mi " * 100_000,
        *EDGE_CASE_TEXTS,
    ]
    scores = [
        score
        for _, score in listed(
            create_documents_df(spark, eval_texts).select(
                "doc_id", model.score("text").alias("p")
            )
        )
    ]
    assert min(scores[:2]) > 0.9 and 0 < min(scores[2:]) and max(scores[2:]) < 0.1
    assert scores == pytest.approx(
        [model.score_texts(pa.array([text or ""]))[0].as_py() for text in eval_texts]
    )


@pytest.mark.parametrize("labels, score", [([], 0.0), ([(0, 1), (1, 1)], 1.0)])
def test_empty_or_single_class_labels_produce_constant_score(spark, labels, score):
    docs_df = create_documents_df(spark, ["one", None])
    model = train_toxicity(docs_df, create_report_df(spark, labels, LABELS_SCHEMA))
    assert listed(docs_df.select(model.score("text").alias("p"))) == [score, score]


def test_logistic_regression_converges_to_zero_gradient():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(300, 8)) * (rng.random((300, 8)) < 0.4)
    labels = rng.random(300) < sigmoid(features @ np.arange(8) - 1)
    sparse_rows = pa.table(
        {
            "columns": list(map(np.flatnonzero, features)),
            "values": [row[row != 0] for row in features],
        }
    )
    weights, bias = fit_logistic(SparseRowMatrix(sparse_rows, 8), labels, penalty=0.5)
    residuals = sigmoid(features @ weights + bias) - labels
    assert np.append(
        features.T @ residuals + 0.5 * weights, residuals.sum()
    ) == pytest.approx(0, abs=1e-3)
