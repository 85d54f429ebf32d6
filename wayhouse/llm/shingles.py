"""Word shingle sets and the per-document profiles used by the prefix-filtered similarity join.

Each shingle is encoded as a 63-bit key. The top bits encode its length, so that longer (and therefore
rarer) shingles sort first, and the remaining 57 bits are a hash of its words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from wayhouse.llm.batches import (
    CHUNK_SIZE,
    BatchIterator,
    lengths_to_offsets,
    make_list_array,
    sorted_unique,
    concat_ranges,
    iter_text_chunks,
)
from wayhouse.llm.words import split_words

SIGNATURE_COLUMNS = [f"signature_{i}" for i in range(16)]
PROFILE_SCHEMA = "size bigint, own bigint, set_key binary, group bigint, prefix array<bigint>, signature array<bigint>"
LINK_SCHEMA = "label bigint, other_label bigint, similarity double"

_HASH_BITS = 57
_SHINGLE_BATCH_SIZE = 1 << 22
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle keys of each text.

    A text with fewer than ``width`` words produces one shingle, and a text with no words produces none.
    """
    words = split_words(pc.ascii_lower(texts))
    n_words = np.diff(words.bounds)
    # Zero-pad each text so that short texts still form one full-width shingle.
    offsets = lengths_to_offsets(n_words + width - 1)
    word_hashes, word_lengths = np.zeros((2, offsets[-1] + width - 1), np.uint64)
    word_indices = concat_ranges(offsets[:-1], n_words)
    word_hashes[word_indices], word_lengths[word_indices] = (
        words.hashes(),
        pc.binary_length(words.distinct).to_numpy()[words.codes],
    )

    keys, shingle_lengths = np.zeros((2, offsets[-1]), np.uint64)
    for position in range(width):
        keys = (
            keys ^ keys >> np.uint64(32) ^ word_hashes[position : position + len(keys)]
        ) * _HASH_MULTIPLIER
        shingle_lengths += word_lengths[position : position + len(keys)]
    inverted_lengths = np.uint64(63) - np.minimum(shingle_lengths, np.uint64(63))
    keys = (
        inverted_lengths << np.uint64(_HASH_BITS) | keys >> np.uint64(64 - _HASH_BITS)
    ).view(np.int64)
    n_shingles = np.maximum(n_words - width + 1, n_words > 0)
    return [
        sorted_unique(keys[start : start + n])
        for start, n in zip(offsets.tolist(), n_shingles.tolist())
    ]


def repeated_shingles(width: int, batches: BatchIterator) -> BatchIterator:
    """Yield ``shingle`` and ``count`` for shingles found in multiple texts.

    Counts are local to each buffer of a few million shingles.
    """

    def count_duplicates(key_arrays: list[np.ndarray]) -> pa.RecordBatch:
        keys = np.concatenate(key_arrays)
        keys.sort()
        shingles, duplicate_counts = np.unique(
            keys[1:][keys[1:] == keys[:-1]], return_counts=True
        )
        return pa.record_batch({"shingle": shingles, "count": duplicate_counts + 1})

    buffer = []
    for chunk in iter_text_chunks(batches):
        buffer.append(np.concatenate(build_shingle_sets(chunk["text"], width)))
        if sum(map(len, buffer)) >= _SHINGLE_BATCH_SIZE:
            yield count_duplicates(buffer)
            buffer = []
    if buffer:
        yield count_duplicates(buffer)


def profiles(
    width: int,
    percent: int,
    common_keys: np.ndarray,
    counts: np.ndarray,
    batches: BatchIterator,
) -> BatchIterator:
    """Yield ``doc_id`` and the ``PROFILE_SCHEMA`` columns for each text.

    Shingles are ordered by count (0 if absent from the sorted ``common_keys``) and then by key. Two
    sets that meet the similarity threshold must share a prefix shingle under this ordering. ``own``
    counts the shingles absent from ``common_keys``. Each shingle flips one signature bit, so the Hamming
    distance between two signatures is a lower bound on the size of the sets' symmetric difference.
    """
    may_be_common = np.zeros(1 << (16 * len(common_keys)).bit_length(), bool)
    may_be_common[common_keys % len(may_be_common)] = True
    for chunk in iter_text_chunks(batches):
        shingle_sets = build_shingle_sets(chunk["text"], width)
        keys, sizes = np.concatenate(shingle_sets), np.array(
            [len(shingles) for shingles in shingle_sets]
        )
        candidate_indices = np.flatnonzero(
            may_be_common[keys & (len(may_be_common) - 1)]
        )
        lookup_indices = np.minimum(
            np.searchsorted(common_keys, keys[candidate_indices]), len(common_keys) - 1
        )
        key_counts = np.zeros(len(keys), np.int64)
        key_counts[candidate_indices] = counts[lookup_indices] * (
            common_keys[lookup_indices] == keys[candidate_indices]
        )

        offsets, prefix_lengths = lengths_to_offsets(sizes), np.minimum(
            sizes * (100 - percent) // 100 + 1, sizes
        )
        prefixes = [
            shingles[np.argsort(shingle_counts, kind="stable")[:length]]
            for shingles, shingle_counts, length in zip(
                shingle_sets,
                np.split(key_counts, offsets[1:-1]),
                prefix_lengths.tolist(),
            )
        ]
        group_keys = [
            xxhash.xxh3_64_intdigest(prefix, seed=size)
            for prefix, size in zip(prefixes, sizes.tolist())
        ]
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "size": sizes,
                "own": np.diff(lengths_to_offsets(key_counts == 0)[offsets]),
                "set_key": [
                    xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                ],
                "group": np.array(group_keys, np.uint64).view(np.int64),
                "prefix": make_list_array(
                    lengths_to_offsets(prefix_lengths), np.concatenate(prefixes)
                ),
                "signature": _compute_signatures(keys, sizes),
            }
        )


def similar_pairs(width: int, percent: int, batches: BatchIterator) -> BatchIterator:
    """Yield a ``LINK_SCHEMA`` row for each ``text`` and ``other_text`` pair that meets the Jaccard threshold."""
    for chunk in iter_text_chunks(batches, 2 * CHUNK_SIZE):
        texts = pa.concat_arrays(
            [chunk["text"], chunk["other_text"]]
        ).dictionary_encode()
        shingle_sets = build_shingle_sets(texts.dictionary, width)
        pairs = texts.indices.to_numpy().reshape(2, -1).T.tolist()
        intersection, union = np.array(
            [
                _intersection_and_union_sizes(shingle_sets[left], shingle_sets[right])
                for left, right in pairs
            ]
        ).T
        scored_pairs = chunk.select(["label", "other_label"]).append_column(
            "similarity", pa.array(intersection / union)
        )
        yield scored_pairs.filter(100 * intersection >= percent * union)


def _intersection_and_union_sizes(
    left: np.ndarray, right: np.ndarray
) -> tuple[int, int]:
    """Return the intersection and union sizes of two sorted sets."""
    intersection = np.count_nonzero(
        left.take(np.searchsorted(left, right), mode="clip") == right
    )
    return intersection, len(left) + len(right) - intersection


def _compute_signatures(keys: np.ndarray, sizes: np.ndarray) -> pa.Array:
    n_bits = 64 * len(SIGNATURE_COLUMNS)
    bit_indices = np.repeat(np.arange(len(sizes)) * n_bits, sizes) + (
        keys & (n_bits - 1)
    )
    flip_counts = np.bincount(bit_indices, minlength=len(sizes) * n_bits)
    packed_bits = np.packbits(flip_counts & 1).view(np.int64)
    return make_list_array(
        np.arange(len(sizes) + 1) * len(SIGNATURE_COLUMNS), packed_bits
    )
