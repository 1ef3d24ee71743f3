"""A log-bilinear language model, trained by noise-contrastive estimation (Mnih and Teh, 2012).

The prediction vector is the position-weighted sum of the context embeddings. A candidate's score is
its log frequency plus the dot product of its embedding with that prediction. The softmax is factored
into a class and a symbol within the class, so exact normalisation takes two small matrix products.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np

CONTEXT_SIZE = 3
EMBEDDING_DIM = 16
NUM_CLASSES = 64
# Noise samples are the targets of the other examples in a random group, so they follow the unigram distribution.
NUM_NOISE_SAMPLES = 7
_CANDIDATES_PER_EXAMPLE = NUM_NOISE_SAMPLES + 1
_MINIBATCH_SIZE = 4096
_SORTED_AT_ONCE, _SCORED_AT_ONCE = 1 << 16, 1024


@dataclass(frozen=True)
class LogBilinear:
    """A model over symbols numbered by descending frequency, with unigram probabilities in ``shares``.

    ``weights`` stacks the position weights, a context embedding for each symbol and for the
    start-of-text marker, and a target embedding for each symbol and each class.
    """

    shares: np.ndarray
    weights: np.ndarray

    @classmethod
    def untrained(cls, unigram_probs: np.ndarray, seed: int) -> LogBilinear:
        """Create a model with zero target embeddings, so that it predicts the unigram distribution."""
        model = cls(unigram_probs, np.empty(0))
        weights = np.zeros(
            (model._first_class + len(model._class_borders) - 1, EMBEDDING_DIM),
            np.float32,
        )
        weights[: model._first_target] = np.random.default_rng(seed).normal(
            0, 0.1, (model._first_target, EMBEDDING_DIM)
        )
        weights[:CONTEXT_SIZE] = 1
        return cls(unigram_probs, weights)

    def contexts(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each symbol's context embedding rows, given concatenated texts and its position in its text."""
        start_symbol = len(self.shares)
        preceding_symbols = [
            np.where(positions >= lag, np.roll(symbols, lag), start_symbol)
            for lag in range(1, CONTEXT_SIZE + 1)
        ]
        return CONTEXT_SIZE + np.stack(preceding_symbols)

    def target_rows(self, symbols: np.ndarray) -> np.ndarray:
        """Return the row indices of the target embeddings for each symbol and for its class."""
        return np.stack(
            [
                self._first_target + symbols,
                self._first_class + self._classes[symbols].astype(np.int64),
            ]
        )

    def log_probabilities(
        self, contexts: np.ndarray, symbols: np.ndarray
    ) -> np.ndarray:
        """Return each symbol's natural log probability given its context, normalised over the whole vocabulary."""
        batches = [
            slice(start, start + _SORTED_AT_ONCE)
            for start in range(0, len(symbols), _SORTED_AT_ONCE)
        ]
        return np.concatenate(
            [
                self._class_by_class(contexts[:, batch], symbols[batch])
                for batch in batches
            ]
        )

    def _class_by_class(self, contexts: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        predictions = sum(
            self.weights.take(rows, axis=0) * self.weights[position]
            for position, rows in enumerate(contexts)
        )
        classes = self._classes[symbols]
        boundaries = self._class_borders
        class_priors = np.add.reduceat(self.shares, boundaries[:-1])
        log_probs = _log_softmax(
            predictions, self.weights[self._first_class :], class_priors, classes
        )
        indices_by_class = np.split(
            np.argsort(classes, kind="stable"), np.cumsum(np.bincount(classes))
        )
        for start, end, indices in zip(boundaries, boundaries[1:], indices_by_class):
            if end - start > 1:
                embeddings = self.weights[
                    self._first_target + start : self._first_target + end
                ]
                class_predictions = predictions.take(indices, axis=0)
                log_probs[indices] += _log_softmax(
                    class_predictions,
                    embeddings,
                    self.shares[start:end],
                    symbols[indices] - start,
                )
        return log_probs

    @cached_property
    def _class_borders(self) -> np.ndarray:
        """Class boundaries. Size grows with rank, so frequent symbols get small classes. Symbol 0 has its own class."""
        boundaries = (
            np.ceil(
                (len(self.shares) - 1) * np.linspace(0, 1, NUM_CLASSES) ** 2
            ).astype(np.int64)
            + 1
        )
        return np.unique([0, *boundaries])

    @cached_property
    def _classes(self) -> np.ndarray:
        return np.repeat(
            np.arange(len(self._class_borders) - 1, dtype=np.uint8),
            np.diff(self._class_borders),
        )

    @property
    def _first_target(self) -> int:
        return CONTEXT_SIZE + len(self.shares) + 1

    @property
    def _first_class(self) -> int:
        return self._first_target + len(self.shares)


class Trainer:
    """Trains a copy of a model with AdaGrad to distinguish each true symbol, and its class, from noise samples."""

    def __init__(self, model: LogBilinear, learning_rate: float, seed: int) -> None:
        self.model = replace(model, weights=model.weights.copy())
        self._rate = np.float32(learning_rate)
        self._random = np.random.default_rng(seed)
        self._squares = np.ones(len(model.weights), np.float32)

    def learn(self, contexts: np.ndarray, symbols: np.ndarray) -> None:
        """Train for one epoch over the shuffled examples. A few are repeated to pad the last group."""
        order = np.resize(
            self._random.permutation(len(symbols)),
            -(-len(symbols) // _CANDIDATES_PER_EXAMPLE) * _CANDIDATES_PER_EXAMPLE,
        )
        rows = np.vstack([contexts, self.model.target_rows(symbols)])
        for start in range(0, len(order), _MINIBATCH_SIZE):
            gradient = self.gradient(
                rows.take(order[start : start + _MINIBATCH_SIZE], axis=1)
            )
            self._squares += np.einsum("rd,rd->r", gradient, gradient) / EMBEDDING_DIM
            gradient *= (self._rate / np.sqrt(self._squares))[:, None]
            np.add(self.model.weights, gradient, out=self.model.weights)

    def gradient(self, rows: np.ndarray) -> np.ndarray:
        """Compute the NCE log-likelihood gradient. Each column holds one example's context rows, then target rows."""
        weights = self.model.weights
        embeddings = weights.take(rows, axis=0)
        position_weights = weights[:CONTEXT_SIZE, None]
        predictions = (
            (embeddings[:CONTEXT_SIZE] * position_weights)
            .sum(axis=0)
            .reshape(-1, _CANDIDATES_PER_EXAMPLE, EMBEDDING_DIM)
        )
        targets = embeddings[CONTEXT_SIZE:].reshape(
            2, -1, _CANDIDATES_PER_EXAMPLE, EMBEDDING_DIM
        )
        # A candidate's log frequency cancels with its log probability under the noise distribution.
        log_odds = predictions @ targets.swapaxes(2, 3) - np.float32(
            np.log(NUM_NOISE_SAMPLES)
        )
        errors = (
            np.eye(_CANDIDATES_PER_EXAMPLE, dtype=np.float32)
            - (1 + np.tanh(log_odds / 2)) / 2
        )

        grad_predictions = (errors @ targets).sum(axis=0).reshape(-1, EMBEDDING_DIM)
        grad_targets = (errors.swapaxes(2, 3) @ predictions).reshape(
            2, -1, EMBEDDING_DIM
        )
        # Set the dtype explicitly: ``add.at`` is many times slower with the dtype copy that unpickled weights carry.
        gradient = np.zeros(weights.shape, np.float32)
        grad_embeddings = np.concatenate(
            [grad_predictions * position_weights, grad_targets], dtype=np.float32
        )
        gradient[:CONTEXT_SIZE] = np.einsum(
            "ped,ed->pd", embeddings[:CONTEXT_SIZE], grad_predictions
        )
        flat_indices = rows[..., None] * EMBEDDING_DIM + np.arange(EMBEDDING_DIM)
        np.add.at(gradient.ravel(), flat_indices.ravel(), grad_embeddings.ravel())
        return gradient


def _log_softmax(
    predictions: np.ndarray,
    embeddings: np.ndarray,
    priors: np.ndarray,
    labels: np.ndarray,
) -> np.ndarray:
    """Return the normalised log probability of each prediction's label."""
    log_probs = np.log(priors)[labels]
    priors_f32 = priors.astype(np.float32)
    for start in range(0, len(labels), _SCORED_AT_ONCE):
        batch = slice(start, start + _SCORED_AT_ONCE)
        scores = embeddings @ predictions[batch].T
        scores -= scores.max(axis=0)
        log_probs[batch] += scores[labels[batch], np.arange(scores.shape[1])]
        log_probs[batch] -= np.log(priors_f32 @ np.exp(scores, out=scores))
    return log_probs
