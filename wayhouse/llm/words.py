"""Whitespace tokenization and word counts. Words are delimited by spaces, tabs and line breaks."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, floor, log2, octet_length

from wayhouse.llm.batches import (
    CHUNK_SIZE,
    BatchIterator,
    map_batches,
    to_python_list,
    iter_text_chunks,
    sanitize_text,
)
from wayhouse.session import materialize


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words of a batch of texts. Text ``i`` is ``distinct[codes[bounds[i]:bounds[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, in text order."""
        vocabulary = to_python_list(self.distinct.cast(pa.binary()))
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )[self.codes]

    def rows(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, which has one entry per distinct word, over the words of each text."""
        return np.bincount(self.rows(), values[self.codes], len(self.bounds) - 1)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split non-null texts on runs of ASCII whitespace (U+0009 to U+000D and U+0020)."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    non_empty = pc.binary_length(tokens).to_numpy() > 0
    offsets = token_lists.offsets.to_numpy().astype(np.int64)
    encoded = tokens.filter(non_empty).dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        offsets - np.searchsorted(np.flatnonzero(~non_empty), offsets),
    )


def word_counts(docs: DataFrame, text: Column | str = "text") -> DataFrame:
    """Return materialized ``word`` and ``count`` rows, ASCII-lowercased. Tasks pre-aggregate before the shuffle."""

    def count_words(batches: BatchIterator) -> BatchIterator:
        for chunk in iter_text_chunks(batches, 4 * CHUNK_SIZE):
            words = split_words(pc.ascii_lower(chunk["text"]))
            yield pa.record_batch(
                {"word": words.distinct, "count": np.bincount(words.codes)}
            )

    partial_counts = map_batches(
        docs.select(sanitize_text(text).alias("text")),
        count_words,
        "word string, count bigint",
    )
    return materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count")), "word-counts"
    )


def top_by_count(counts: DataFrame, max_rows: int) -> pa.Table:
    """Return up to ``max_rows`` rows with the highest ``count`` from a materialized DataFrame.

    The cutoff comes from a log-scale histogram of the counts, with at most a thousand buckets. This avoids
    merging every partition's top rows in a single task, and ties are either all kept or all dropped.
    """
    log_bucket = floor(16 * log2("count"))
    histogram = sorted(
        counts.groupBy(log_bucket).agg(count("*")).collect(), reverse=True
    )
    cumulative_rows = accumulate(num_rows for _, num_rows in histogram)
    cutoff = next(
        (
            bucket
            for (bucket, _), total in zip(histogram, cumulative_rows)
            if total > max_rows
        ),
        -1,
    )
    return counts.filter(log_bucket > cutoff).toArrow()


def most_common_words(
    counts: DataFrame, max_words: int, max_word_bytes: int = 64
) -> pa.Table:
    """Apply ``top_by_count`` to ``word_counts`` output, most frequent first. The two limits bound the result size."""
    words = top_by_count(
        counts.filter(octet_length("word") <= max_word_bytes), max_words
    )
    return words.sort_by([("count", "descending"), ("word", "ascending")])
