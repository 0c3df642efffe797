"""NumPy implementation of a log-bilinear sequence model (Mnih and Hinton).

The predicted embedding is the sum of the context embeddings, each multiplied by a position matrix.
Its dot product with a symbol's output embedding scores how likely that symbol is to come next,
relative to its prior.

Training uses noise-contrastive estimation (NCE; Mnih and Teh), which needs no normalization.
Scoring normalizes exactly with a two-level softmax: over classes, then within the target's class.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from cinetally.llm.arrays import lengths_to_offsets

_NOISE_SAMPLES = 24
_LEARNING_RATE = 0.15

# Mini-batch size and sequence length. Sequences are sampled from across a slice of texts.
_RUNS_PER_STEP, _RUN_LENGTH = 64, 32
_SCORING_BLOCK = 32_768


@dataclass
class LogBilinear:
    """Log-bilinear model parameters and optimizer state.

    `prior` is the unigram distribution over symbols, which also serves as the noise distribution.

    The rows of `weights` are the input embeddings for symbols and start-of-text padding, the output
    embeddings for symbols and classes, and the position matrices. The last component of a
    prediction is fixed at 1, so the last component of an output embedding acts as a bias. `squares`
    is AdaGrad's per-row sum of squared gradients. Symbol `s` belongs to class `s % classes`.
    """

    prior: np.ndarray
    classes: int
    context: int
    weights: np.ndarray
    squares: np.ndarray

    @classmethod
    def untrained(
        cls, prior: np.ndarray, n_classes: int, context_size: int, dim: int, seed: int
    ) -> "LogBilinear":
        """Initialize a model that predicts the prior for every context."""
        inputs = np.random.default_rng(seed).normal(0, 0.1, (len(prior) + 1, dim))
        outputs = np.zeros((len(prior) + n_classes, dim))
        matrices = [np.eye(dim) / 2] * context_size
        weights = np.vstack([inputs, outputs, *matrices], dtype=np.float32)
        return cls(
            prior, n_classes, context_size, weights, np.ones(len(weights), np.float32)
        )

    def learn(
        self, symbols: np.ndarray, bounds: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Train for one epoch on the texts delimited by `bounds`, updating the weights in place."""
        stream = self._padded(symbols, bounds)
        stream = np.append(stream, np.full(_RUN_LENGTH, self._padding))
        sequences = sliding_window_view(stream, self.context + _RUN_LENGTH)[
            ::_RUN_LENGTH
        ]
        order = rng.permutation(len(sequences))
        for start in range(0, len(sequences), _RUNS_PER_STEP):
            self._step(sequences[order[start : start + _RUNS_PER_STEP]].T, rng)

    def log_probabilities(self, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return each symbol's natural log-probability given the preceding symbols in its text."""
        stream = self._padded(symbols, bounds)
        log_probs = []
        for start in range(0, len(stream) - self.context, _SCORING_BLOCK):
            sequence = stream[start : start + self.context + _SCORING_BLOCK]
            targets = sequence[self.context :]
            target_mask = targets != self._padding
            predictions = self._predict(self.weights.take(sequence, axis=0))
            log_probs.append(
                self._normalised(predictions[target_mask], targets[target_mask])
            )
        return np.concatenate(log_probs)

    def _normalised(self, predictions: np.ndarray, targets: np.ndarray) -> np.ndarray:
        (symbol_row, symbol_prior), (class_row, class_prior) = self._levels
        members, class_ids = np.divmod(targets, self.classes)
        class_vectors = self.weights[class_row : class_row + self.classes]
        log_probs = _log_softmax(class_vectors, class_prior, predictions, class_ids)
        order = np.argsort(class_ids.astype(np.uint16), kind="stable")
        offsets = lengths_to_offsets(np.bincount(class_ids))
        for class_id in np.flatnonzero(np.diff(offsets)):
            idx = order[offsets[class_id] : offsets[class_id + 1]]
            vectors = self.weights[symbol_row + class_id : class_row : self.classes]
            prior = symbol_prior[class_id :: self.classes]
            log_probs[idx] += _log_softmax(
                vectors, prior, predictions.take(idx, axis=0), members[idx]
            )
        return log_probs

    def _step(self, sequences: np.ndarray, rng: np.random.Generator) -> None:
        """Run one NCE update. Sequences (one per column) share noise samples at each position."""
        weights, dim = self.weights, self.weights.shape[1]
        inputs = weights.take(sequences, axis=0)
        predictions = self._predict(inputs)
        targets = sequences[self.context :].ravel()
        target_mask = (targets != self._padding)[:, None]
        predictions *= target_mask

        grad = np.zeros_like(weights)
        pred_grad = np.zeros_like(predictions)
        preds_by_position = predictions.reshape(_RUN_LENGTH, -1, dim)
        for (first_row, prior), cdf in zip(self._levels, self._cumulative_priors):
            rows = first_row + targets % len(prior)
            draws = rng.random((_RUN_LENGTH, _NOISE_SAMPLES))
            noise_rows = first_row + np.searchsorted(cdf, draws)
            vectors = weights.take(rows, axis=0)
            noise_vectors = weights.take(noise_rows, axis=0)
            data_error = (
                1
                - _nce_data_probability(np.einsum("ij,ij->i", predictions, vectors))[
                    :, None
                ]
            )
            noise_error = _nce_data_probability(preds_by_position @ noise_vectors.mT)
            pred_grad += data_error * vectors - (noise_error @ noise_vectors).reshape(
                pred_grad.shape
            )
            _add_rows(grad, rows, data_error * predictions)
            _add_rows(grad, noise_rows.ravel(), -(noise_error.mT @ preds_by_position))
        pred_grad *= target_mask
        pred_grad[:, -1] = 0

        input_grad = np.zeros_like(inputs)
        for position, matrix in enumerate(self._matrices(weights)):
            window = slice(position, position + _RUN_LENGTH)
            self._matrices(grad)[position] = (
                inputs[window].reshape(-1, dim).T @ pred_grad
            )
            input_grad[window] += (pred_grad @ matrix.T).reshape(_RUN_LENGTH, -1, dim)
        _add_rows(grad, sequences.ravel(), input_grad)

        self.squares += np.einsum("ij,ij->i", grad, grad) / dim
        grad *= (_LEARNING_RATE / np.sqrt(self.squares))[:, None]
        weights += grad

    def _predict(self, inputs: np.ndarray) -> np.ndarray:
        """Return a predicted embedding for each position along axis 0 that has a full context."""
        length = len(inputs) - self.context
        dim = inputs.shape[-1]
        predictions = sum(
            inputs[position : position + length].reshape(-1, dim) @ matrix
            for position, matrix in enumerate(self._matrices(self.weights))
        )
        predictions[:, -1] = 1
        return predictions

    def _matrices(self, table: np.ndarray) -> np.ndarray:
        dim = table.shape[1]
        return table[-self.context * dim :].reshape(-1, dim, dim)

    def _padded(self, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return np.insert(symbols, np.repeat(bounds[:-1], self.context), self._padding)

    @property
    def _padding(self) -> int:
        return len(self.prior)

    @cached_property
    def _levels(self) -> list[tuple[int, np.ndarray]]:
        """The (output embedding row offset, prior) pairs for the symbol and class levels."""
        vocab_size = len(self.prior)
        class_prior = self.prior.reshape(-1, self.classes).sum(axis=0)
        return [(vocab_size + 1, self.prior), (2 * vocab_size + 1, class_prior)]

    @cached_property
    def _cumulative_priors(self) -> list[np.ndarray]:
        return [np.cumsum(prior[:-1]) for _, prior in self._levels]


def _nce_data_probability(scores: np.ndarray) -> np.ndarray:
    """Return the probability that a symbol is data rather than noise. The prior cancels out."""
    return 0.5 + 0.5 * np.tanh((scores - np.log(np.float32(_NOISE_SAMPLES))) / 2)


def _add_rows(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    flat_idx = rows[:, None] * table.shape[1] + np.arange(table.shape[1])
    # An unpickled array has its own dtype copy, so without the views NumPy takes a 20x slower path.
    np.add.at(
        table.reshape(-1).view(np.float32),
        flat_idx.ravel(),
        values.ravel().view(np.float32),
    )


def _log_softmax(
    vectors: np.ndarray, prior: np.ndarray, predictions: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Return the log-probability of each prediction's target row, normalized over all `vectors`."""
    logits = vectors @ predictions.T
    with np.errstate(divide="ignore"):
        logits += np.log(prior).astype(np.float32)[:, None]
    logits -= logits.max(axis=0)
    target_logits = logits[targets, np.arange(len(targets))].astype(float)
    return target_logits - np.log(np.exp(logits, out=logits).sum(axis=0))
