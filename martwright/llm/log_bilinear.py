"""An in-memory log-bilinear language model (Mnih and Hinton, 2007), local to a single task.

The predicted vector is the sum of the context words' embeddings, each multiplied by its position
matrix. A word's score is the dot product of the prediction and its output embedding, plus its log
frequency. Training uses noise-contrastive estimation (NCE; Mnih and Teh, 2012), which avoids
summing over the vocabulary. Scoring is normalised exactly with a hierarchical softmax: words are
the leaves of a class tree built by frequency rank, and a word's probability is the product of the
softmax over siblings at each level.
"""

import copy
import math
from itertools import count, pairwise

import numpy as np

# Number of children (words or lower-level classes) per class.
BRANCHING_FACTOR = 32
BATCH_TOKENS = 2048
# Number of tokens that share noise samples, so noise scores can be computed as matrix products.
NOISE_GROUP_SIZE = 64
NOISE_WORDS = 8
# Position matrices affect every prediction, so they use a lower learning rate than embeddings.
POSITION_RATE = 0.1
REPEAT_DAMPING = 0.08
# Initial AdaGrad accumulator value, so one occurrence cannot dominate a rare word's embeddings.
PRIOR_SQUARES = 50.0

Gradient = tuple[np.ndarray, np.ndarray, float]


class LogBilinear:
    """A model over word ids in descending frequency order, initialised to the unigram model.

    All parameters are rows of ``weights``, so models can be averaged row by row. The layout is:
    input embeddings for each word and the start-of-text token ``start``, output embeddings for each
    word and class, then the position matrices. The last component of a prediction is fixed at 1,
    so the last component of an output embedding acts as a bias.
    """

    def __init__(
        self, frequencies: np.ndarray, context: int, dimensions: int, seed: int
    ):
        if dimensions % 2:
            raise ValueError("The number of dimensions must be even")
        self.frequencies = frequencies / frequencies.sum()
        self.context = context
        self.start = len(frequencies)

        # (first row, words per node, log frequencies) for each tree level, from the leaves up.
        self._levels: list[tuple[int, int, np.ndarray]] = []
        row, span = self.start + 1, 1
        while span < len(frequencies) or not self._levels:
            priors = np.add.reduceat(
                self.frequencies, np.arange(0, len(frequencies), span)
            )
            self._levels.append((row, span, np.log(priors)))
            row = row + len(priors)
            span = span * BRANCHING_FACTOR
        self._positions = slice(row, row + context * dimensions)

        self.weights = np.zeros((self._positions.stop, dimensions), np.float32)
        rng = np.random.default_rng(seed)
        self.weights[: self.start + 1] = rng.normal(
            0, 0.1, (self.start + 1, dimensions)
        )
        self.weights[self._positions] = (
            np.tile(np.eye(dimensions), (context, 1)) / context
        )

    def contexts(self, ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each token's preceding ids, nearest first. ``lengths`` delimits the texts."""
        offsets = np.arange(len(ids)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        lags = range(1, self.context + 1)
        return np.stack(
            [np.where(offsets < lag, self.start, np.roll(ids, lag)) for lag in lags], 1
        )

    def log_probabilities(self, ids: np.ndarray, contexts: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each token, normalised over all ids."""
        # Sort by id so that tokens with the same parent node are contiguous.
        order = np.argsort(ids.astype(np.min_scalar_type(self.start)), kind="stable")
        ids, (_, predicted) = ids[order], self._predict(contexts.take(order, 0))
        log_probs = np.zeros(len(ids))
        for first_row, span, log_priors in self._levels:
            outputs = self.weights[first_row : first_row + len(log_priors)].copy()
            outputs[:, -1] += log_priors
            parents, child_indices = np.divmod(ids // span, BRANCHING_FACTOR)
            bounds = {
                *(np.flatnonzero(np.diff(parents)) + 1),
                *range(0, len(ids), BATCH_TOKENS),
            }
            for start, end in pairwise([*sorted(bounds), len(ids)]):
                siblings = outputs[parents[start] * BRANCHING_FACTOR :][
                    :BRANCHING_FACTOR
                ]
                logits = siblings @ predicted[start:end].T
                log_probs[start:end] += _log_softmax(logits, child_indices[start:end])
        result = np.empty_like(log_probs)
        result[order] = log_probs
        return result

    def gradients(
        self, ids: np.ndarray, contexts: np.ndarray, noise: np.ndarray, step: int
    ) -> list[Gradient]:
        """Return NCE gradients as (``weights`` rows, gradient, learning rate multiplier) tuples.

        ``noise`` holds one row of ids, sampled by frequency, per `NOISE_GROUP_SIZE` tokens. The
        objective is a sum over the tree levels, and ``step`` selects one level round-robin.
        """
        first_row, span, _ = self._levels[step % len(self._levels)]
        pos_rows = first_row + ids // span
        neg_rows = first_row + noise // span
        pos_emb = self.weights.take(pos_rows, 0)
        neg_emb = self.weights.take(neg_rows, 0)
        features, predicted = self._predict(contexts)
        dim = predicted.shape[1]
        grouped = predicted.reshape(len(noise), -1, dim)

        # The log frequency cancels between model and noise, leaving only the noise-to-data ratio.
        offset = np.float32(math.log(noise.shape[1]))
        pos_error = (
            _sigmoid(offset - _row_sums(predicted * pos_emb))
            .repeat(dim)
            .reshape(-1, dim)
        )
        neg_error = _sigmoid(grouped @ neg_emb.transpose(0, 2, 1) - offset)
        pred_grad = pos_error * pos_emb - (neg_error @ neg_emb).reshape(-1, dim)
        pred_grad[:, -1] = 0
        return [
            (pos_rows, pos_error * predicted, 1.0),
            (
                neg_rows.ravel(),
                -(neg_error.transpose(0, 2, 1) @ grouped).reshape(-1, dim),
                1.0,
            ),
            (
                contexts.ravel(),
                (pred_grad @ self.weights[self._positions].T).reshape(-1, dim),
                1.0,
            ),
            (np.r_[self._positions], features.T @ pred_grad, POSITION_RATE),
        ]

    def _predict(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = self.weights.take(contexts, 0).reshape(len(contexts), -1)
        predicted = features @ self.weights[self._positions]
        predicted[:, -1] = 1
        return features, predicted


class AdaGradTrainer:
    """Trains a copy of a model with row-wise AdaGrad (one step size per row of weights).

    ``squares`` accumulates each row's squared gradients, a measure of how much it was trained.
    """

    def __init__(
        self, model: LogBilinear, grad_sq: np.ndarray, lr: float, seed: list[int]
    ):
        self.model = copy.deepcopy(model)
        self.squares = grad_sq.astype(np.float32)
        self._cells = np.arange(model.weights.size // 2).reshape(len(model.weights), -1)
        self._rate = lr
        self._turns = count()
        self._random = np.random.default_rng(seed)

    def learn(self, ids: np.ndarray, contexts: np.ndarray) -> None:
        """Train on all tokens in random order, repeating a few to pad the last noise group."""
        n_groups = math.ceil(len(ids) / NOISE_GROUP_SIZE)
        order = np.resize(
            self._random.permutation(len(ids)), n_groups * NOISE_GROUP_SIZE
        )
        noise_counts = self._random.multinomial(
            n_groups * NOISE_WORDS, self.model.frequencies
        )
        noise = self._random.permutation(
            np.repeat(np.arange(len(noise_counts)), noise_counts)
        )
        noise = noise.reshape(n_groups, NOISE_WORDS)
        for start in range(0, len(order), BATCH_TOKENS):
            idx = order[start : start + BATCH_TOKENS]
            neg_ids = noise[
                start // NOISE_GROUP_SIZE : (start + BATCH_TOKENS) // NOISE_GROUP_SIZE
            ]
            self._step(
                self.model.gradients(
                    ids[idx], contexts[idx], neg_ids, next(self._turns)
                )
            )

    def _step(self, gradients: list[Gradient]) -> None:
        # View the weights as complex numbers to update two of them per index.
        pairs = self.model.weights.view(np.complex64).ravel()
        dim = self.model.weights.shape[1]
        for rows, gradient, lr_scale in gradients:
            np.add.at(self.squares, rows, _row_sums(gradient * gradient))
            # Damp rows that repeat within a batch, as their summed updates would overshoot.
            damping = np.bincount(rows)[rows].astype(np.float32) * REPEAT_DAMPING
            step_sizes = lr_scale * self._rate / (np.sqrt(self.squares[rows]) + damping)
            updates = gradient.ravel() * step_sizes.repeat(dim)
            np.add.at(
                pairs, self._cells.take(rows, 0).ravel(), updates.view(np.complex64)
            )


def _row_sums(matrix: np.ndarray) -> np.ndarray:
    return matrix @ np.ones(matrix.shape[1], matrix.dtype)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.maximum(logits, -30)))


def _log_softmax(logits: np.ndarray, targets: np.ndarray | int) -> np.ndarray:
    """Return the log probability of the target row in each column. Overwrites ``logits``."""
    logits -= logits.max(axis=0)
    target_logits = logits[targets, np.arange(logits.shape[1])]
    return target_logits - np.log(np.exp(logits, out=logits).sum(axis=0))
