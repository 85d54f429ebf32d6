"""A toxicity classifier: logistic regression on character n-grams scaled by naive Bayes log-count ratios.

An n-gram's ratio measures how much more likely it is to occur in toxic texts than in clean ones. Scaling
features by this ratio lets the model learn discriminative n-grams from few examples (Wang and Manning,
"Baselines and Bigrams", 2012). Unlike words, character n-grams generalise to inflected and obfuscated spellings.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from wayhouse.llm.batches import (
    SHARDS_SCHEMA,
    BatchIterator,
    lengths_to_offsets,
    apply_in_chunks,
    make_list_array,
    map_batches,
    to_python_list,
    release_memory,
    split_into_shards,
    sorted_unique,
    sum_shards,
    iter_text_chunks,
    sanitize_text,
)
from wayhouse.llm.logistic import SparseRowMatrix, fit_logistic, sigmoid
from wayhouse.session import working_copy

NGRAM_ORDERS = range(3, 9)
HASH_BITS = 20
NUM_BUCKETS = 1 << HASH_BITS
MAX_TRAINING_ROWS = 30_000
MAX_FEATURES = 4096
MIN_G_STATISTIC = 8.0
PRIOR_DOC_COUNT = 16
RIDGE_PENALTY = 0.1

# Normalise counts by this power of the text length, so an incidental match has little weight in a long text.
_LENGTH_POWER, _SHORT_TEXT = 0.75, 100
# Small enough for a chunk's hashes to fit in the CPU cache.
_CHUNK_SIZE = 1 << 17


@dataclass(frozen=True)
class ToxicityModel:
    """A trained classifier. ``weights`` holds each hash bucket's coefficient times its log-count ratio."""

    weights: np.ndarray
    bias: float

    def score(self, text: Column | str) -> Column:
        """Return the probability (0 to 1) that the whole text is toxic. Null or empty text scores ``sigmoid(bias)``.

        Computed per row without a shuffle, so IDs, duplicate rows and other columns do not affect the result.
        """
        return apply_in_chunks(
            self.score_texts, sanitize_text(text), "double", _CHUNK_SIZE
        )

    def score_texts(self, texts: pa.Array) -> pa.Array:
        """Compute ``score`` for a chunk of texts."""
        ngrams = _HashedNgrams(texts)
        position_weights = sum(self.weights.take(buckets) for buckets in ngrams)
        weight_sums = np.add.reduceat(
            position_weights, ngrams.bounds[:-1], dtype=np.float64
        )
        return pa.array(sigmoid(self.bias + weight_sums * ngrams.scales))


def train_toxicity(
    docs_df: DataFrame,
    labels_df: DataFrame,
    training_rows: int = MAX_TRAINING_ROWS,
    features: int = MAX_FEATURES,
) -> ToxicityModel:
    """Train a classifier on the rows of ``docs_df`` (doc_id, text) labelled 0 or 1 in ``labels_df`` (doc_id, toxic).

    Uses at most ``training_rows`` labelled documents, sampled by ID hash, and at most ``features``
    n-grams, ranked by G statistic. Together these bound the size of the matrix collected to the driver.
    Null IDs and labels are dropped, and a document is toxic if any of its labels is 1. Texts are
    deduplicated, since otherwise every n-gram of a repeated text would appear discriminative. If either
    class is missing, the model predicts the fraction of toxic examples for every text.
    """
    if not 0 < features <= 1 << 15:
        raise ValueError("features must be from 1 to 32,768")
    valid_labels_df = (
        labels_df.select("doc_id", col("toxic").cast("int"))
        .dropna()
        .filter(col("toxic").isin(0, 1))
    )
    valid_labels_df = valid_labels_df.groupBy("doc_id").agg(
        F.max("toxic").alias("toxic")
    )
    valid_labels_df = valid_labels_df.join(
        docs_df.select("doc_id"), "doc_id", "left_semi"
    )
    sample_df = broadcast(
        valid_labels_df.orderBy(xxhash64("doc_id"), "doc_id").limit(training_rows)
    )
    train_df = docs_df.select("doc_id", sanitize_text("text").alias("text")).join(
        sample_df, "doc_id"
    )
    train_df = train_df.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    train_df = train_df.groupBy("toxic", "text").agg(F.min("doc_id").alias("doc_id"))

    with working_copy(train_df, "labelled-texts") as train_df:
        ratios = _select_log_count_ratios(train_df, features)
        model = _fit_model(train_df, ratios)
    release_memory()
    return model


class _HashedNgrams:
    """Yields, for each n-gram order, the hash bucket of the n-gram starting at each character.

    N-grams that would run past the end of their text get the sentinel bucket ``NUM_BUCKETS``.
    """

    def __init__(self, texts: pa.Array) -> None:
        padded_texts = [f" {text.lower()} " for text in to_python_list(texts)]
        code_points = np.frombuffer(
            "".join([*padded_texts, " " * max(NGRAM_ORDERS)]).encode("utf-32-le"),
            np.uint32,
        )
        self._characters = np.maximum(code_points, ord(" "))
        self.bounds = lengths_to_offsets([len(text) for text in padded_texts])
        self.scales = (1 + np.diff(self.bounds) / _SHORT_TEXT) ** -_LENGTH_POWER

    def __iter__(self) -> Iterator[np.ndarray]:
        hashes = np.ones(self.bounds[-1], np.uint32)
        for order in range(1, max(NGRAM_ORDERS) + 1):
            hashes ^= self._characters[order - 1 : order - 1 + len(hashes)]
            hashes *= np.uint32(0x9E3779B1)
            if order in NGRAM_ORDERS:
                buckets = (hashes >> np.uint32(32 - HASH_BITS)).astype(np.intp)
                buckets[
                    np.maximum(
                        self.bounds[1:, None] - np.arange(1, order),
                        self.bounds[:-1, None],
                    )
                ] = NUM_BUCKETS
                yield buckets

    def occurrences(self, bucket_mask: np.ndarray) -> np.ndarray:
        """Return ``row * NUM_BUCKETS + bucket`` for every n-gram whose bucket is selected by ``bucket_mask``."""
        row_offsets = np.repeat(
            np.arange(len(self.scales)) * NUM_BUCKETS, np.diff(self.bounds)
        )
        return np.concatenate(
            [(row_offsets + buckets)[bucket_mask.take(buckets)] for buckets in self]
        )


def _count_document_frequencies(batches: BatchIterator) -> BatchIterator:
    """Yield shards of the per-bucket document frequencies, for clean texts followed by toxic texts."""
    doc_freqs = np.zeros(2 * NUM_BUCKETS, np.int32)
    bucket_mask = np.arange(NUM_BUCKETS + 1) < NUM_BUCKETS
    for chunk in iter_text_chunks(batches, _CHUNK_SIZE):
        row_indices, buckets = np.divmod(
            sorted_unique(_HashedNgrams(chunk["text"]).occurrences(bucket_mask)),
            NUM_BUCKETS,
        )
        np.add.at(
            doc_freqs,
            chunk["toxic"].to_numpy()[row_indices] * NUM_BUCKETS + buckets,
            np.int32(1),
        )
    if doc_freqs.any():
        yield split_into_shards(doc_freqs)


def _select_log_count_ratios(train_df: DataFrame, max_features: int) -> np.ndarray:
    """Return the log-count ratios of the buckets with the highest G statistic, and 0 for all others.

    Smoothing is proportional to class size. Adding the same pseudocount to both classes would bias
    every rare n-gram towards the minority class.
    """
    doc_freqs = sum_shards(
        map_batches(train_df, _count_document_frequencies, SHARDS_SCHEMA),
        2 * NUM_BUCKETS,
        np.int32,
    ).reshape(2, NUM_BUCKETS)
    class_totals = doc_freqs.sum(axis=1, keepdims=True)
    ratios = np.zeros(NUM_BUCKETS + 1, np.float32)

    def compute_g_statistic(observed: np.ndarray) -> np.ndarray:
        expected = (
            np.maximum(observed.sum(axis=0), 1) * class_totals / class_totals.sum()
        )
        return 2 * (observed * np.log(np.maximum(observed, 1) / expected)).sum(axis=0)

    if class_totals.all():
        g_statistics = np.concatenate(
            [compute_g_statistic(observed) for observed in np.hsplit(doc_freqs, 16)]
        )
        selected_buckets = np.flatnonzero(g_statistics >= MIN_G_STATISTIC)
        selected_buckets = selected_buckets[
            np.argsort(-g_statistics[selected_buckets], kind="stable")[:max_features]
        ]
        clean_probs, toxic_probs = (
            doc_freqs[:, selected_buckets] / class_totals
            + PRIOR_DOC_COUNT / class_totals.sum()
        )
        ratios[selected_buckets] = np.log(toxic_probs / clean_probs)
    return ratios


def _fit_model(train_df: DataFrame, ratios: np.ndarray) -> ToxicityModel:
    schema = f"{train_df.drop('text').schema.toDDL()}, columns array<smallint>, values array<float>"
    feature_table = (
        map_batches(train_df, partial(_extract_features, ratios), schema)
        .toArrow()
        .sort_by("doc_id")
    )
    labels = feature_table["toxic"].to_numpy()
    selected_buckets = np.flatnonzero(ratios)
    weights = np.zeros_like(ratios)
    if len(set(labels)) < 2:
        return ToxicityModel(weights, np.inf if labels.any() else -np.inf)
    coefficients, bias = fit_logistic(
        SparseRowMatrix(feature_table, len(selected_buckets)), labels, RIDGE_PENALTY
    )
    weights[selected_buckets] = coefficients * ratios[selected_buckets]
    return ToxicityModel(weights, bias)


def _extract_features(ratios: np.ndarray, batches: BatchIterator) -> BatchIterator:
    bucket_mask = ratios != 0
    selected_buckets = np.flatnonzero(ratios)
    for chunk in iter_text_chunks(batches, _CHUNK_SIZE):
        ngrams = _HashedNgrams(chunk["text"])
        keys, counts = np.unique(ngrams.occurrences(bucket_mask), return_counts=True)
        row_indices, buckets = np.divmod(keys, NUM_BUCKETS)
        offsets = np.searchsorted(row_indices, np.arange(len(chunk) + 1))
        values = (counts * ratios[buckets] * ngrams.scales[row_indices]).astype(
            np.float32
        )
        column_indices = np.searchsorted(selected_buckets, buckets).astype(np.int16)
        chunk = chunk.drop_columns("text").append_column(
            "columns", make_list_array(offsets, column_indices)
        )
        yield chunk.append_column("values", make_list_array(offsets, values))
