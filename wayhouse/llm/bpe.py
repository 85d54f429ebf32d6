"""Byte-level BPE encoding and decoding as column functions.

A regex pre-tokenizes each text into pieces. The distinct pieces in a chunk are bucketed by length into
padded matrices. At each step, every row merges its leftmost lowest-rank pair, looked up in a hash table
of pairs. The matrix then shrinks by one column and finished rows are dropped.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Mapping
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql.functions import col

from wayhouse.llm.batches import (
    lengths_to_offsets,
    apply_in_chunks,
    make_list_array,
    to_python_list,
    sanitize_text,
)

# Pre-tokenization pattern used by the 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

MATRIX_WIDTHS = (6, 8, 10, 12, 16, 24, 32, 64, 128, 256, 512, 1024)

_NO_MERGE = np.iinfo(np.int32).max
_EMPTY_SLOT = -1


class MergeTable:
    """An open-addressing hash table that maps a pair of adjacent tokens to their merged token."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        merges = [
            (ranks[token[:split_pos]], ranks[token[split_pos:]], rank)
            for token, rank in ranks.items()
            for split_pos in range(1, len(token))
            if token[:split_pos] in ranks and token[split_pos:] in ranks
        ]
        left, right, merged = np.array(merges, np.int32).reshape(-1, 3).T
        self._bits = (4 * len(merges) + 1).bit_length()
        self._keys = np.full(1 << self._bits, _EMPTY_SLOT, np.int64)
        self._merged = np.full(1 << self._bits, _NO_MERGE, np.int32)
        keys, slots = self._hashed(left, right)
        while len(keys):
            is_empty = self._keys[slots] == _EMPTY_SLOT
            self._keys[slots[is_empty]] = keys[is_empty]
            inserted = self._keys[slots] == keys
            self._merged[slots[inserted]] = merged[inserted]
            keys = keys[~inserted]
            merged = merged[~inserted]
            slots = (slots[~inserted] + 1) % len(self._keys)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged token id of each pair, which is also its rank, or ``_NO_MERGE`` if there is none."""
        keys, slots = self._hashed(left.ravel(), right.ravel())
        slot_keys = self._keys[slots]
        probing = np.flatnonzero((slot_keys != keys) & (slot_keys != _EMPTY_SLOT))
        while len(probing):
            slots[probing] = (slots[probing] + 1) % len(self._keys)
            slot_keys = self._keys[slots[probing]]
            probing = probing[(slot_keys != keys[probing]) & (slot_keys != _EMPTY_SLOT)]
        return self._merged[slots].reshape(left.shape)

    def _hashed(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = left.astype(np.int64) << 32 | right
        hashes = keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return keys, (hashes >> np.uint64(64 - self._bits)).view(np.int64)


class BytePairCodec:
    """A BPE encoder and decoder for a ranked vocabulary that covers all 256 bytes. Special tokens are not supported.

    Both operations are row-wise and need no shuffle, so row ids, duplicate rows and other columns have no effect.
    """

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        if missing := [byte for byte in range(256) if bytes([byte]) not in ranks]:
            raise ValueError(f"the vocabulary has no token for the byte {missing[0]}")
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._ranks = dict(ranks)
        self._padding = max(tokens_by_rank) + 1
        self._tokens = pa.array(
            [tokens_by_rank.get(rank) for rank in range(self._padding)], pa.binary()
        )
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._pairs = MergeTable(ranks)
        self._pattern = regex.compile(pattern)

    def encode(self, text: Column | str) -> Column:
        """Encode text as token ids without truncation. Null or empty text produces an empty array."""
        return apply_in_chunks(self.encode_texts, sanitize_text(text), "array<int>")

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes. Returns null if the array is null or contains a null or unknown id."""
        return apply_in_chunks(
            self.decode_ids,
            (col(ids) if isinstance(ids, str) else ids).cast("array<int>"),
            "binary",
        )

    def round_trip(self, text: Column | str) -> Column:
        """Return a struct of the encoded ``ids`` and their ``decoded`` bytes, using one Python worker per task."""

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = self.encode_texts(texts)
            return pa.StructArray.from_arrays(
                [ids, self.decode_ids(ids)], ["ids", "decoded"]
            )

        return apply_in_chunks(
            encode_and_decode, sanitize_text(text), "ids array<int>, decoded binary"
        )

    def encode_texts(self, texts: pa.Array) -> pa.Array:
        """Encode one Arrow chunk of texts. See ``encode``."""
        pieces_per_text = [
            self._pattern.findall(text, concurrent=False)
            for text in to_python_list(texts)
        ]
        pieces = (
            pa.array(list(chain.from_iterable(pieces_per_text)), pa.string())
            .cast(pa.binary())
            .dictionary_encode()
        )
        ids = self._encode_pieces(pieces.dictionary).take(pieces.indices)
        return make_list_array(
            ids.offsets.to_numpy()[
                lengths_to_offsets(
                    [len(text_pieces) for text_pieces in pieces_per_text]
                )
            ],
            ids.values,
        )

    def decode_ids(self, ids: pa.Array) -> pa.Array:
        """Decode one Arrow chunk of token id lists. See ``decode``."""
        flat_ids = ids.flatten()
        valid_ids = pc.if_else(
            pc.and_(pc.greater_equal(flat_ids, 0), pc.less(flat_ids, self._padding)),
            flat_ids,
            None,
        )
        tokens = make_list_array(
            lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy()),
            self._tokens.take(valid_ids),
        )
        return pc.if_else(ids.is_valid(), pc.binary_join(tokens, b""), None)

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        lengths = pc.binary_length(pieces).to_numpy()
        offsets = lengths_to_offsets(lengths)
        byte_ids = self._byte_ids[
            np.frombuffer(b"".join(to_python_list(pieces)), np.uint8)
        ]
        # A piece never has more tokens than bytes, so its tokens can be written at its byte offset.
        ids = np.full(len(byte_ids), self._padding, np.int32)

        vocab_ids = pc.index_in(pieces, self._tokens).fill_null(-1).to_numpy()
        ids[offsets[:-1][vocab_ids >= 0]] = vocab_ids[vocab_ids >= 0]
        buckets = np.where(vocab_ids >= 0, -1, np.searchsorted(MATRIX_WIDTHS, lengths))
        for bucket_idx, width in enumerate(MATRIX_WIDTHS):
            piece_indices = np.flatnonzero(buckets == bucket_idx)
            positions = offsets[piece_indices, None] + np.arange(width)
            matrix = np.where(
                positions < offsets[piece_indices + 1, None],
                byte_ids.take(positions, mode="clip"),
                self._padding,
            )
            for rows, merged in self._merge_rows(matrix):
                is_token = merged != self._padding
                ids[positions[rows, : merged.shape[1]][is_token]] = merged[is_token]
        for piece_idx in np.flatnonzero(buckets == len(MATRIX_WIDTHS)):
            merged = self._merge_long_piece(pieces[piece_idx].as_py())
            ids[offsets[piece_idx] : offsets[piece_idx] + len(merged)] = merged

        is_token = ids != self._padding
        return make_list_array(lengths_to_offsets(is_token)[offsets], ids[is_token])

    def _merge_rows(self, ids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Apply one merge per row at each step, yielding the indices and padded tokens of rows as they finish."""
        rows = np.arange(len(ids))
        # Pad both ends so every token has two neighbours. ranks[:, i] is the rank of merging columns i and i + 1.
        ids = np.pad(ids, ((0, 0), (1, 1)), constant_values=self._padding)
        ranks = self._pairs.ranks(ids[:, :-1], ids[:, 1:])
        while len(rows):
            merge_pos = ranks.argmin(axis=1)
            merged = ranks[np.arange(len(rows)), merge_pos]
            active = merged != _NO_MERGE
            if not active.all():
                yield rows[~active], ids[~active, 1:-1]
                rows = rows[active]
                ids = ids[active]
                ranks = ranks[active]
                merge_pos = merge_pos[active]
                merged = merged[active]
            prefix_mask = np.arange(ranks.shape[1]) <= merge_pos[:, None]
            ids = np.where(prefix_mask, ids[:, :-1], ids[:, 1:])
            ranks = np.where(prefix_mask[:, :-1], ranks[:, :-1], ranks[:, 1:])
            row_idx = np.arange(len(rows))
            ids[row_idx, merge_pos] = merged
            ranks[row_idx, merge_pos - 1] = self._pairs.ranks(
                ids[row_idx, merge_pos - 1], merged
            )
            ranks[row_idx, merge_pos] = self._pairs.ranks(
                merged, ids[row_idx, merge_pos + 1]
            )

    def _merge_long_piece(self, piece: bytes) -> list[int]:
        """Apply the same merges using a heap, avoiding the matrix method's quadratic cost on long pieces."""
        size = len(piece)
        token_end = list(range(1, size + 1))
        prev_start = list(range(-1, size))
        heap = []

        def push_pair(start: int) -> None:
            if start >= 0 and (middle := token_end[start]) < size:
                if (
                    rank := self._ranks.get(piece[start : token_end[middle]])
                ) is not None:
                    heapq.heappush(heap, (rank, start, middle, token_end[middle]))

        for start in range(size):
            push_pair(start)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if token_end[start] == middle and token_end[middle] == end:
                token_end[start], token_end[middle], prev_start[end] = end, 0, start
                push_pair(prev_start[start])
                push_pair(start)
        return [
            self._ranks[piece[start:end]] for start, end in enumerate(token_end) if end
        ]
