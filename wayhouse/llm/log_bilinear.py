"""A NumPy log-bilinear language model over integer token IDs.

The context embeddings are weighted by position and summed into a predicted vector. A token's score
is the dot product of that vector with its output embedding (Mnih and Teh, "A fast and simple algorithm
for training neural probabilistic language models", 2012). Tokens are grouped into classes by frequency,
and the model predicts the class and then the token within it, so exact normalisation takes two small
matrix products per token. Training avoids normalisation by using noise-contrastive estimation (NCE)
at both levels, with unigram noise. Scores are relative to the unigram distribution, so an untrained
model reproduces it.
"""

from __future__ import annotations

import numpy as np

from wayhouse.llm.batches import lengths_to_offsets, concat_ranges

CONTEXT_SIZE = 3
EMBEDDING_DIM = 16
CLASS_SIZE = 128
NOISE_SAMPLES = 8
LEARNING_RATE = 0.15

# Tokens of the same class are processed in blocks that share noise samples and output embeddings.
_BLOCK, _BLOCKS_PER_STEP = 32, 128
_INITIAL_SPREAD, _INITIAL_SQUARES = 0.1, 1.0


class LogBilinear:
    """Log-bilinear model with unigram probabilities ``frequencies``. All learned weights are in ``parameters``."""

    def __init__(
        self, frequencies: np.ndarray, parameters: np.ndarray | None = None
    ) -> None:
        probs_by_class = np.pad(
            frequencies, (0, -len(frequencies) % CLASS_SIZE)
        ).reshape(-1, CLASS_SIZE)
        self._class_shares = probs_by_class.sum(axis=1)
        self._member_shares = probs_by_class / self._class_shares[:, None]
        self._cumulative = np.cumsum(probs_by_class)

        self._table_ends = np.cumsum(
            [
                probs_by_class.size,
                CONTEXT_SIZE,
                len(probs_by_class),
                probs_by_class.size,
            ]
        )
        self.parameters = np.zeros(self._table_ends[-1] * EMBEDDING_DIM, np.float32)
        self._inputs, self._positions, self._classes, self._outputs = self._tables(
            self.parameters
        )
        self._squares = np.full_like(self.parameters, _INITIAL_SQUARES)
        if parameters is None:
            self._inputs[:] = np.random.default_rng(0).normal(
                0, _INITIAL_SPREAD, self._inputs.shape
            )
            self._positions[:] = 1
        else:
            self.parameters[:] = parameters

    def learn(
        self, contexts: np.ndarray, targets: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Run one AdaGrad epoch over the tokens using the NCE objective."""
        blocks = rng.permutation(self._blocks(targets, rng.permutation(len(targets))))
        for start in range(0, len(blocks), _BLOCKS_PER_STEP):
            indices = blocks[start : start + _BLOCKS_PER_STEP]
            gradient = self.gradient(
                contexts.take(indices, axis=1), targets[indices], indices >= 0, rng
            )
            self._squares += gradient * gradient
            gradient *= np.float32(LEARNING_RATE)
            self.parameters += gradient / np.sqrt(self._squares)

    def gradient(
        self,
        contexts: np.ndarray,
        targets: np.ndarray,
        mask: np.ndarray,
        rng: np.random.Generator,
    ) -> np.ndarray:
        """Compute the gradient of the NCE objective for blocks of tokens. ``mask`` is false for padding."""
        gradient = np.zeros_like(self.parameters)
        input_grad, position_grad, class_grad, output_grad = self._tables(gradient)
        context_vectors = self._inputs.take(contexts, axis=0)
        predicted = self._predicted(context_vectors)

        block_classes = targets[:, :1] // CLASS_SIZE
        class_draws, member_draws = rng.random((2, len(targets), NOISE_SAMPLES))
        class_ends = self._cumulative[(block_classes + 1) * CLASS_SIZE - 1]
        class_noise = self._symbol_at(class_draws * self._cumulative[-1]) // CLASS_SIZE
        member_noise = self._symbol_at(
            class_ends - member_draws * self._class_shares[block_classes]
        )
        predicted_grad = _accumulate_nce_gradient(
            predicted,
            mask,
            self._classes,
            targets // CLASS_SIZE,
            class_noise,
            class_grad,
        )
        predicted_grad += _accumulate_nce_gradient(
            predicted, mask, self._outputs, targets, member_noise, output_grad
        )

        predicted_grad[..., 0] = 0
        for position in range(CONTEXT_SIZE):
            position_grad[position] = np.einsum(
                "btd,btd->d", predicted_grad, context_vectors[position]
            )
            _scatter_add_rows(
                input_grad,
                contexts[position],
                predicted_grad * self._positions[position],
            )
        return gradient

    def log_lift(self, contexts: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return ``ln(P(token | context) / P(token))`` for each token, using exact normalisation."""
        member_vectors = (
            self._outputs.reshape(-1, CLASS_SIZE, EMBEDDING_DIM)
            .transpose(0, 2, 1)
            .copy()
        )
        class_probs = self._class_shares.astype(np.float32)
        member_probs = self._member_shares.astype(np.float32)
        log_lifts = np.zeros(len(targets) + 1)
        blocks = self._blocks(targets, np.arange(len(targets)))
        for start in range(0, len(blocks), _BLOCKS_PER_STEP // 4):
            indices = blocks[start : start + _BLOCKS_PER_STEP // 4]
            predicted = self._predicted(
                self._inputs.take(contexts.take(indices, axis=1), axis=0)
            )
            block_classes = targets[indices[:, 0]] // CLASS_SIZE
            target_vectors = (
                self._outputs.take(targets[indices], axis=0)
                + self._classes[block_classes, None]
            )
            class_normalisers = (
                np.exp(predicted.reshape(-1, EMBEDDING_DIM) @ self._classes.T)
                @ class_probs
            )
            member_normalisers = (
                np.exp(predicted @ member_vectors[block_classes])
                @ member_probs[block_classes, :, None]
            )
            normalisers = (
                class_normalisers.reshape(indices.shape) * member_normalisers[..., 0]
            )
            log_lifts[indices] = np.einsum(
                "btd,btd->bt", predicted, target_vectors
            ) - np.log(normalisers)
        return log_lifts[:-1]

    def _tables(self, vector: np.ndarray) -> list[np.ndarray]:
        """Split a flat vector into views: input embeddings, position weights, class and output embeddings."""
        return np.split(vector.reshape(-1, EMBEDDING_DIM), self._table_ends[:-1])

    def _predicted(self, context_vectors: np.ndarray) -> np.ndarray:
        predicted = np.einsum("cbtd,cd->btd", context_vectors, self._positions)
        # Fix the first component at 1 so the first component of each output embedding acts as its bias.
        predicted[..., 0] = 1
        return predicted

    def _symbol_at(self, quantiles: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._cumulative, quantiles)

    def _blocks(self, targets: np.ndarray, order: np.ndarray) -> np.ndarray:
        """Group token indices into fixed-size blocks of a single class, padded with -1."""
        class_ids = (targets[order] // CLASS_SIZE).astype(np.uint16)
        class_counts = np.bincount(class_ids, minlength=len(self._class_shares))
        offsets = lengths_to_offsets(class_counts + -class_counts % _BLOCK)
        blocks = np.full(offsets[-1], -1)
        blocks[concat_ranges(offsets[:-1], class_counts)] = order[
            np.argsort(class_ids, kind="stable")
        ]
        return blocks.reshape(-1, _BLOCK)


def _accumulate_nce_gradient(
    predicted: np.ndarray,
    mask: np.ndarray,
    embeddings: np.ndarray,
    target_ids: np.ndarray,
    noise_ids: np.ndarray,
    gradient: np.ndarray,
) -> np.ndarray:
    """Add one level's NCE gradient for ``embeddings`` to ``gradient`` and return the gradient for ``predicted``."""

    def compute_posterior(scores: np.ndarray) -> np.ndarray:
        return 0.5 + 0.5 * np.tanh(0.5 * (scores - float(np.log(NOISE_SAMPLES))))

    target_vectors = embeddings.take(target_ids, axis=0)
    noise_vectors = embeddings.take(noise_ids, axis=0)
    target_errors = (
        (1 - compute_posterior(np.einsum("btd,btd->bt", predicted, target_vectors)))
        * mask
    )[..., None]
    noise_errors = (
        compute_posterior(predicted @ noise_vectors.transpose(0, 2, 1))
        * mask[..., None]
    )
    _scatter_add_rows(gradient, target_ids, target_errors * predicted)
    _scatter_add_rows(
        gradient, noise_ids, -(noise_errors.transpose(0, 2, 1) @ predicted)
    )
    return target_errors * target_vectors - noise_errors @ noise_vectors


def _scatter_add_rows(
    table: np.ndarray, row_indices: np.ndarray, values: np.ndarray
) -> None:
    """Apply ``table[row_indices] += values`` in place, accumulating over duplicate indices.

    ``np.add.at`` is only fast in one dimension, so the arrays are flattened and viewed as pairs of floats.
    """
    pairs_per_row = EMBEDDING_DIM // 2
    flat_indices = (
        row_indices.reshape(-1, 1) * np.intp(pairs_per_row) + np.arange(pairs_per_row)
    ).ravel()
    np.add.at(
        table.reshape(-1).view(np.complex64),
        flat_indices,
        values.reshape(-1).view(np.complex64),
    )
