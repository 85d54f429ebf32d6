"""Score texts with a log-bilinear language model trained on the corpus itself.

Tokens are ASCII-lowercased words plus one end-of-text token per text. The network has one symbol for
each of the most frequent words, one for end-of-text, and one for all other words, whose probability is
split in proportion to their smoothed counts. This gives every text a properly normalized probability.
The full word counts remain a distributed table; only the most frequent words are sent to tasks.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    xxhash64,
    zeroifnull,
)

from wayhouse.llm.batches import (
    CHUNK_SIZE,
    SHARDS_SCHEMA,
    BatchIterator,
    make_list_array,
    map_batches,
    split_into_shards,
    sum_shards,
    iter_text_chunks,
    sanitize_text,
)
from wayhouse.llm.log_bilinear import CLASS_SIZE, CONTEXT_SIZE, LogBilinear
from wayhouse.llm.words import (
    TokenizedTexts,
    most_common_words,
    split_words,
    word_counts,
)
from wayhouse.operators.joins import Lookup
from wayhouse.session import materialize

SMOOTHING = 0.5
BROADCAST_VOCAB_SIZE = 1 << 18
NUM_SYMBOLS = 128 * CLASS_SIZE
AVERAGING_STEPS = 3

END, OTHER, _FIRST_WORD = 0, 1, 2


@dataclass(frozen=True)
class Vocabulary:
    """The most frequent training words with their counts, and totals over all training tokens."""

    words: pa.Array
    counts: np.ndarray
    n_texts: int
    n_tokens: int
    n_distinct: int

    def smoothed_total(self) -> float:
        """Return the sum of the smoothed counts of all known tokens plus one unknown token."""
        return self.n_tokens + SMOOTHING * (self.n_distinct + 1)

    def frequencies(self) -> np.ndarray:
        """Return the smoothed unigram probability of each network symbol."""
        smoothed_counts = (
            np.concatenate(
                [[self.n_texts, 0], self.counts[: NUM_SYMBOLS - _FIRST_WORD]]
            )
            + SMOOTHING
        )
        smoothed_counts[OTHER] += self.smoothed_total() - smoothed_counts.sum()
        return smoothed_counts / self.smoothed_total()

    def ranked(self, texts: pa.Array) -> tuple[TokenizedTexts, np.ndarray]:
        """Return the tokenized texts and each distinct word's frequency rank, or -1 if it is not in ``words``."""
        tokenized = split_words(pc.ascii_lower(texts))
        ranks = np.full(len(tokenized.distinct) + 1, -1)
        ranks[pc.index_in(self.words, tokenized.distinct).fill_null(-1).to_numpy()] = (
            np.arange(len(self.words))
        )
        return tokenized, ranks[:-1]


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: materialized ``counts`` of all words, the top-word vocabulary and the network parameters."""

    counts: DataFrame
    vocabulary: Vocabulary
    parameters: np.ndarray

    def score(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Score each row's full text, returning ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

        Both scores are log10 probabilities: ``base_score`` from smoothed unigram counts, ``score`` from the
        network. ``n_known`` counts the tokens seen in training. A null or empty text has only the end-of-text
        token. Rows with null or duplicate ids are scored independently, and other columns are not read.
        """
        texts = docs.select(
            col(id_column).alias("doc_id"), sanitize_text(text_column).alias("text")
        )
        score_schema = "n_tokens bigint, n_known bigint, log_counts double, lift double, rare_words array<string>"
        score_texts = partial(_score_texts, self.vocabulary, self.parameters)
        scored = map_batches(
            texts, score_texts, f"{texts.drop('text').schema.toDDL()}, {score_schema}"
        )
        scored = materialize(
            scored.withColumn("row", monotonically_increasing_id()), "text-scores"
        )

        rare_counts = Lookup(self.counts, "word").attach(
            scored.select("row", explode("rare_words").alias("word"))
        )
        log_counts = F.sum(log10(zeroifnull("count") + SMOOTHING))
        rare_counts = rare_counts.groupBy("row").agg(
            count("count").alias("n_rare_known"), log_counts.alias("rare_log_counts")
        )
        log_total = float(np.log10(self.vocabulary.smoothed_total()))
        base_score = (
            col("log_counts")
            + zeroifnull("rare_log_counts")
            - col("n_tokens") * log_total
        )
        return scored.join(rare_counts, "row", "left").select(
            "doc_id",
            "n_tokens",
            (col("n_known") + zeroifnull("n_rare_known")).alias("n_known"),
            base_score.alias("base_score"),
            (base_score + col("lift")).alias("score"),
        )


def train_language_model(
    docs: DataFrame,
    text_column: str = "text",
    words_in_tasks: int = BROADCAST_VOCAB_SIZE,
    steps: int = AVERAGING_STEPS,
) -> LanguageModel:
    """Count all words in the corpus and train the network for one epoch.

    The texts are split by hash into ``steps`` subsets. For each subset, every task trains a local model on
    its partition, and the parameters are averaged, weighted by token count. Null texts are treated as empty
    and duplicates are counted every time. If the corpus is empty, every token is unknown.
    """
    texts = docs.select(sanitize_text(text_column).alias("text"))
    counts = word_counts(texts)
    n_words, n_distinct = counts.agg(zeroifnull(F.sum("count")), count("*")).first()
    n_texts = texts.count()
    top_words = most_common_words(counts, words_in_tasks)
    vocabulary = Vocabulary(
        top_words["word"].combine_chunks(),
        top_words["count"].to_numpy(),
        n_texts,
        n_words + n_texts,
        n_distinct + (n_texts > 0),
    )

    parameters = LogBilinear(vocabulary.frequencies()).parameters
    for step in range(steps):
        step_texts = texts.filter(pmod(xxhash64("text"), lit(steps)) == step)
        local_models = map_batches(
            step_texts,
            partial(_train_local_model, vocabulary, parameters),
            SHARDS_SCHEMA,
        )
        weighted_sum = sum_shards(local_models, len(parameters) + 1, np.float32)
        if weighted_sum[-1]:
            parameters = (weighted_sum[:-1] / weighted_sum[-1]).astype(np.float32)
    return LanguageModel(counts, vocabulary, parameters)


def _tokens(
    tokenized: TokenizedTexts, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each token's context and target symbol, and the text offsets. Contexts are left-padded with ``END``."""
    symbols = np.where(
        (ranks >= 0) & (ranks < NUM_SYMBOLS - _FIRST_WORD), ranks + _FIRST_WORD, OTHER
    ).astype(np.int32)
    targets = np.insert(symbols[tokenized.codes], tokenized.bounds[1:], END)
    offsets = tokenized.bounds + np.arange(len(tokenized.bounds))
    positions = np.arange(len(targets)) - np.repeat(offsets[:-1], np.diff(offsets))
    contexts = [
        np.where(positions >= lag, np.roll(targets, lag), END)
        for lag in range(1, CONTEXT_SIZE + 1)
    ]
    return np.stack(contexts), targets, offsets


def _train_local_model(
    vocabulary: Vocabulary, parameters: np.ndarray, batches: BatchIterator
) -> BatchIterator:
    """Train on one partition and yield the parameters scaled by its token count, with that count appended."""
    network = LogBilinear(vocabulary.frequencies(), parameters)
    n_tokens = 0
    for chunk in iter_text_chunks(batches, 2 * CHUNK_SIZE):
        contexts, targets, _ = _tokens(*vocabulary.ranked(chunk["text"]))
        # Derive the seed from the data so that task retries are deterministic.
        network.learn(contexts, targets, np.random.default_rng(targets.sum()))
        n_tokens += len(targets)
    if n_tokens:
        yield split_into_shards(
            np.append(network.parameters, np.float32(1)) * np.float32(n_tokens)
        )


def _score_texts(
    vocabulary: Vocabulary, parameters: np.ndarray, batches: BatchIterator
) -> BatchIterator:
    """Yield partial scores per text, excluding the counts of its ``rare_words``, which tasks do not have."""
    network = LogBilinear(vocabulary.frequencies(), parameters)
    counts = np.append(vocabulary.counts, 0)
    for chunk in iter_text_chunks(batches, 2 * CHUNK_SIZE):
        tokenized, ranks = vocabulary.ranked(chunk["text"])
        contexts, targets, offsets = _tokens(tokenized, ranks)
        log_counts = tokenized.totals(
            np.where(ranks >= 0, np.log10(counts[ranks] + SMOOTHING), 0)
        )
        rare_indices = np.flatnonzero((ranks < 0)[tokenized.codes])
        rare_offsets = np.searchsorted(rare_indices, tokenized.bounds)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_tokens": np.diff(offsets),
                "n_known": np.diff(tokenized.bounds)
                - np.diff(rare_offsets)
                + (vocabulary.n_texts > 0),
                "log_counts": log_counts + np.log10(vocabulary.n_texts + SMOOTHING),
                "lift": np.add.reduceat(
                    network.log_lift(contexts, targets), offsets[:-1]
                )
                / np.log(10),
                "rare_words": make_list_array(
                    rare_offsets, tokenized.distinct.take(tokenized.codes[rare_indices])
                ),
            }
        )
