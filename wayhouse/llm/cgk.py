"""Locality-sensitive hashing for edit distance.

The CGK embedding (Chakraborty, Goldenberg and Koucky, 2016) is a random walk over a sequence. Each step
emits the current symbol, then advances if a random bit derived from the step and that symbol is set.
Walks over sequences with a small edit distance tend to realign, so their outputs have a small Hamming
distance. Hashes of a few sampled output positions are therefore likely to collide.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

SAMPLED_POSITIONS = 3
STEPS_PER_SYMBOL = 1.5

_CALIBRATION_TRIALS = 512
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class CgkHasher:
    """Independent CGK hash functions for windows of a fixed size.

    For each repetition and step, ``coins`` holds the random multiplier that decides whether the walk
    advances, and ``sampled`` indicates whether the step contributes to the hash.
    """

    size: int
    coins: np.ndarray
    sampled: np.ndarray

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """Return one hash key per repetition and row of ``windows``. Rows hold 32-bit symbols and are zero-padded."""
        repetitions, steps = self.coins.shape
        symbols = np.pad(windows, ((0, 0), (0, steps - self.size))).ravel()
        positions = np.tile(np.arange(len(windows)) * steps, (repetitions, 1))
        keys = np.repeat(self.coins[:, :1], len(windows), axis=1)
        for multipliers, sampled in zip(self.coins.T, self.sampled.T):
            current_symbols = symbols.take(positions)
            keys[sampled] = (
                keys[sampled] ^ current_symbols[sampled]
            ) * _HASH_MULTIPLIER
            positions += (current_symbols * multipliers[:, None]) >> np.uint32(31)
        return keys


def calibrate_hasher(size: int, edits: int, recall: float, seed: int = 0) -> CgkHasher:
    """Build a hasher with enough repetitions to reach ``recall`` on sequences with ``edits`` edits.

    Recall is the fraction of edited sequences that collide with their original. It is measured on random
    sequences with random edits, because the embedding's worst-case bound would require far more repetitions.
    """
    rng = np.random.default_rng([seed, size])
    originals = rng.integers(1, 1 << 32, (_CALIBRATION_TRIALS, size), np.uint32)
    edited = _apply_random_edits(originals, edits, rng)
    hashers = []
    while not hashers or len(originals) > (1 - recall) * _CALIBRATION_TRIALS:
        hashers.append(hasher := _create_random_hasher(size, 4 if edits else 1, rng))
        missed = (hasher.keys(originals) != hasher.keys(edited)).all(axis=0)
        originals = originals[missed]
        edited = edited[missed]
    multipliers, sampled = zip(*((hasher.coins, hasher.sampled) for hasher in hashers))
    return CgkHasher(size, np.vstack(multipliers), np.vstack(sampled))


def _create_random_hasher(
    size: int, repetitions: int, rng: np.random.Generator
) -> CgkHasher:
    shape = (repetitions, int(STEPS_PER_SYMBOL * size))
    sampled = rng.random(shape).argsort(axis=1) < SAMPLED_POSITIONS
    return CgkHasher(
        size, rng.integers(0, 1 << 32, shape, np.uint32) | np.uint32(1), sampled
    )


def _apply_random_edits(
    originals: np.ndarray, edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Apply random insertions, substitutions and deletions, then return the leading window of each sequence."""
    trials, size = originals.shape
    sequences = np.hstack(
        [originals, rng.integers(1, 1 << 32, (trials, edits + 1), np.uint32)]
    )
    rows = np.arange(trials)[:, None]
    columns = np.arange(sequences.shape[1])
    for _ in range(edits):
        edit_pos = rng.integers(0, size, (trials, 1))
        shift = rng.integers(-1, 2, (trials, 1))
        sequences = sequences[
            rows, np.minimum(columns + shift * (columns >= edit_pos), columns[-1])
        ]
        sequences = np.where(
            (columns == edit_pos) & (shift < 1),
            rng.integers(1, 1 << 32, (trials, 1), np.uint32),
            sequences,
        )
    return sequences[:, :size]
