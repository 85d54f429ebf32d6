"""Detect documents that contain a benchmark item, either verbatim or lightly edited.

A document matches an item if it contains a span whose word-level edit distance is at most 20% of the
item's length, ignoring case, ASCII punctuation and whitespace. Every window of the item's length is a
candidate. A lossless prefilter skips windows that share too few bigrams with the items to match. The
rest are hashed with repeated CGK walks, and each collision with an item is verified by exact edit
distance. As a result there are no false positives, verbatim copies are always found, and a match at
the maximum edit distance is found with probability ``recall``.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, sha2, xxhash64

from wayhouse.llm.batches import (
    CHUNK_SIZE,
    BatchIterator,
    map_batches,
    to_python_list,
    sorted_unique,
    concat_ranges,
    iter_text_chunks,
    sanitize_text,
)
from wayhouse.llm.bloom import bloom_anti_join
from wayhouse.llm.cgk import CgkHasher, calibrate_hasher
from wayhouse.llm.words import split_words
from wayhouse.operators.joins import union_all
from wayhouse.session import materialize

MAX_EDIT_PERCENT = 20
TARGET_RECALL = 0.99
BLOCK_BYTES = 8 << 20

_WALK_BATCH_SIZE = 1 << 16
_PUNCTUATION_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    max_edit_percent: int = MAX_EDIT_PERCENT,
    recall: float = TARGET_RECALL,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return a materialized table of ``doc_id``, ``item_id`` and minimum ``edits`` for each document-item match.

    The full text of each document is searched. ``benchmark`` (item_id, text) is hash-partitioned into blocks
    of about ``block_bytes``. One block at a time is sent to all tasks, so documents are never shuffled.
    Texts and items that are null or have no words never match. Null ids are treated like any other id.
    Duplicate document rows are each reported, duplicate items count once, and other columns are not read.
    There is no minimum item length, so filter out items that are short enough to match by chance.
    """
    if not 0 <= max_edit_percent < 50 or not 0 < recall < 1:
        raise ValueError(
            "max_edit_percent must be from 0 to 49, and recall between 0 and 1"
        )
    texts = docs.select(
        col(id_column).alias("doc_id"), sanitize_text(text_column).alias("text")
    )
    items = benchmark.select("item_id", sanitize_text("text").alias("text"))
    n_blocks = (
        1 + (items.agg(F.sum(octet_length("text") + 16)).first()[0] or 0) // block_bytes
    )
    schema = f"{texts.drop('text').schema.toDDL()}, {items.drop('text').schema.toDDL()}, edits int"

    def search_block(block: int) -> DataFrame:
        block_items = items.filter(
            pmod(xxhash64("item_id"), lit(n_blocks)) == block
        ).toArrow()
        index = BenchmarkIndex(
            block_items["item_id"].combine_chunks(),
            block_items["text"].combine_chunks(),
            max_edit_percent,
            recall,
        )
        return materialize(
            map_batches(texts, partial(_search_batches, index), schema), "leaks"
        )

    return union_all([search_block(block) for block in range(n_blocks)])


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, text_column: str = "text"
) -> DataFrame:
    """Drop the rows that match a benchmark item, leaving all columns unchanged. Document ids are not used."""
    hash_col = f"digest_{uuid.uuid4().hex}"
    hashed = docs.withColumn(hash_col, sha2(text_column, 256))
    matches = find_contamination(
        hashed, benchmark, id_column=hash_col, text_column=text_column
    )
    return bloom_anti_join(hashed, hash_col, matches.select("doc_id")).drop(hash_col)


class BenchmarkIndex:
    """A search index over one block of benchmark items, bucketed by word count."""

    def __init__(
        self, ids: pa.Array, texts: pa.Array, max_edit_percent: int, recall: float
    ) -> None:
        self._returns = pa.list_(pa.struct({"item_id": ids.type, "edits": pa.int32()}))
        self._ids = ids.to_pylist()
        words, offsets = _hash_words(texts)
        sizes = np.diff(offsets)
        self._classes = []
        # Map each bigram hash to a bit mask of the length buckets that contain it.
        self._pair_bits = min((64 * len(words) + 1).bit_length(), 22)
        self._holders = np.zeros(1 << self._pair_bits, np.uint64)
        for size in sorted_unique(sizes[sizes > 0]).tolist():
            item_indices = np.flatnonzero(sizes == size)
            edits = size * max_edit_percent // 100
            hasher = calibrate_hasher(size, edits, recall)
            bucket = _LengthBucket(
                item_indices,
                words[offsets[item_indices, None] + np.arange(size)],
                edits,
                hasher,
            )
            self._holders[self._pairs(bucket.words)] |= bucket.bit
            self._classes.append(bucket)

    def search(self, texts: pa.Array) -> pa.Array:
        """Return a list of (item_id, edits) matches for each text in a chunk."""
        words, offsets = _hash_words(texts)
        bucket_masks = self._holders[self._pairs(words)]
        bigram_positions = np.flatnonzero(bucket_masks)
        bucket_masks = bucket_masks[bigram_positions]
        matches: dict[int, dict] = defaultdict(dict)
        for bucket in self._classes:
            starts = bucket.plausible_starts(
                bigram_positions[bucket_masks & bucket.bit != 0], len(words)
            )
            for row, item_idx, edits in bucket.matches(words, offsets, starts):
                row_matches = matches[row]
                row_matches[self._ids[item_idx]] = min(
                    edits, row_matches.get(self._ids[item_idx], edits)
                )
        return pa.array(
            [list(matches[row].items()) for row in range(len(texts))], self._returns
        )

    def _pairs(self, words: np.ndarray) -> np.ndarray:
        return (
            (words[..., :-1] * np.uint64(3) + words[..., 1:])
            >> np.uint64(64 - self._pair_bits)
        ).view(np.int64)


class _LengthBucket:
    """Benchmark items with the same word count, and their LSH tables."""

    def __init__(
        self, item_indices: np.ndarray, words: np.ndarray, edits: int, hasher: CgkHasher
    ) -> None:
        self.words = words
        self.bit = np.uint64(1 << hasher.size % 64)
        self._items = item_indices
        self._size = hasher.size
        self._edits = edits
        self._walks = hasher
        keys = hasher.keys(words.astype(np.uint32)).ravel()
        order = np.argsort(keys)
        self._keys = keys[order]
        self._members = order % len(item_indices)

    def plausible_starts(
        self, bigram_positions: np.ndarray, n_words: int
    ) -> np.ndarray:
        """Return the start positions of windows with enough indexed bigrams. Each edit removes at most two."""
        min_bigrams = self._size - 1 - 2 * self._edits
        if min_bigrams <= 0:
            return np.arange(n_words)
        min_starts = np.maximum(
            bigram_positions[min_bigrams - 1 :] - (self._size - 2), 0
        )
        max_starts = bigram_positions[: len(min_starts)]
        min_starts[1:] = np.maximum(min_starts[1:], max_starts[:-1] + 1)
        return concat_ranges(min_starts, np.maximum(max_starts - min_starts + 1, 0))

    def matches(
        self, words: np.ndarray, offsets: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, item index, edit distance) for each verified match around the windows at ``starts``."""
        spans_by_pair: dict[tuple[int, int], list[list[int]]] = defaultdict(list)
        for start, row, member in self._collisions(words, offsets, starts):
            # A colliding window may only partly overlap the match, so compare the surrounding words too.
            low, high = max(start - self._size, offsets[row]), min(
                start + 2 * self._size, offsets[row + 1]
            )
            if (previous_spans := spans_by_pair[row, member]) and low <= previous_spans[
                -1
            ][1]:
                previous_spans[-1][1] = high
            else:
                previous_spans.append([low, high])
        for (row, member), spans in spans_by_pair.items():
            item_words = self.words[member].tolist()
            if (
                edits := min(
                    min_edit_distance(item_words, words[low:high].tolist())
                    for low, high in spans
                )
            ) <= self._edits:
                yield row, self._items[member], edits

    def _collisions(
        self, words: np.ndarray, offsets: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        batch_size = 1 + _WALK_BATCH_SIZE // max(
            len(self._walks.coins), self._size // 8
        )
        for batch_offset in range(0, len(starts), batch_size):
            window_starts = starts[batch_offset : batch_offset + batch_size]
            rows = np.searchsorted(offsets, window_starts, "right") - 1
            positions = window_starts[:, None] + np.arange(self._size)
            windows = np.where(
                positions < offsets[rows + 1, None],
                words.take(positions, mode="clip"),
                0,
            )
            keys = self._walks.keys(windows.astype(np.uint32)).ravel()
            low = np.searchsorted(self._keys, keys)
            hits = np.flatnonzero(self._keys.take(low, mode="clip") == keys)
            n_members = np.searchsorted(self._keys, keys[hits], "right") - low[hits]
            members = self._members[concat_ranges(low[hits], n_members)]
            pairs = (
                np.repeat(hits % len(window_starts), n_members) * len(self._items)
                + members
            )
            window_idx, member_idx = np.divmod(sorted_unique(pairs), len(self._items))
            yield from zip(
                window_starts[window_idx].tolist(),
                rows[window_idx].tolist(),
                member_idx.tolist(),
            )


def min_edit_distance(pattern: Sequence[int], text: Sequence[int]) -> int:
    """Return the minimum edit distance from ``pattern`` to any span of ``text``, using Myers' bit-vector algorithm."""
    symbol_masks: dict[int, int] = defaultdict(int)
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << position
    last_bit = len(pattern) - 1
    full_mask = vert_pos = (1 << len(pattern)) - 1
    vert_neg = 0
    distance = len(pattern)
    min_distance = len(pattern)
    for symbol in text:
        match_mask = symbol_masks.get(symbol, 0) | vert_neg
        diag_zero = (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += (horiz_pos >> last_bit & 1) - (horiz_neg >> last_bit & 1)
        min_distance = min(min_distance, distance)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
    return min_distance


def _search_batches(index: BenchmarkIndex, batches: BatchIterator) -> BatchIterator:
    for chunk in iter_text_chunks(batches, 2 * CHUNK_SIZE):
        matches = index.search(chunk["text"])
        columns = [
            chunk["doc_id"].take(matches.value_parent_indices()),
            *matches.flatten().flatten(),
        ]
        yield pa.record_batch(columns, ["doc_id", "item_id", "edits"])


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    normalized = [
        text.lower().encode().translate(_PUNCTUATION_TO_SPACE)
        for text in to_python_list(texts)
    ]
    words = split_words(pa.array(normalized, pa.binary()).view(pa.string()))
    return words.hashes(), words.bounds
