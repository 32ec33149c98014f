"""A small causal self-attention language model in NumPy, with manual backpropagation.

One attention head, with a learned position bias and a residual connection, encodes the context as a hidden state.
A softmax over the whole vocabulary would cost a thousand times more than that. Instead, the squared state gives the
mixture weights of a few latent classes, each with its own distribution over all tokens. This mixture is exactly
normalised and costs one short dot product per token. The class distributions are learned by online
expectation-maximisation and all other parameters by RMSProp.

Each text is split into overlapping windows. The first tokens of a window are only context; its last ``stride``
tokens are each predicted from the preceding ones, so that every token is scored exactly once.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np

from polyloom.llm.ragged import Ragged, concat_ranges

_WINDOWS_PER_STEP = 1024
# Additive smoothing for class weights and per-class token counts, so every text has a non-zero probability.
_WEIGHT_FLOOR = np.float32(1e-4)
_COUNT_FLOOR = np.float32(1e-3)
# During training, class counts decay so that they reflect roughly this many of the most recent tokens.
_COUNT_DECAY_TOKENS = 50_000
_STEPS_PER_DECAY = 4


class _ForwardCache(NamedTuple):
    """Activations cached by the forward pass for the backward pass.

    Axes are feature ``d``, target ``t`` or window position ``w``, and batch ``b`` (one entry per window). The
    batch axis comes last because NumPy is fast only along a long innermost axis.
    """

    inputs: np.ndarray
    current: np.ndarray
    queries: np.ndarray
    attention: np.ndarray
    mixed: np.ndarray
    state: np.ndarray
    weights: np.ndarray
    emissions: np.ndarray
    numerator: np.ndarray
    denominator: np.ndarray


def _lookup_embeddings(table: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Gather each token's row from ``table``, with the feature axis first."""
    return np.ascontiguousarray(table.take(tokens, axis=0).transpose(2, 0, 1))


def _flatten_features(features: np.ndarray) -> np.ndarray:
    return features.reshape(len(features), -1)


def _project(matrix: np.ndarray, features: np.ndarray) -> np.ndarray:
    return (matrix @ _flatten_features(features)).reshape(features.shape)


def _scatter_add_rows(
    table: np.ndarray, indices: np.ndarray, updates: np.ndarray
) -> None:
    """Apply ``table[indices] += updates`` for unique indices, several times faster by copying each row as one item."""
    row_dtype = np.dtype((np.void, table.strides[0]))
    table.view(row_dtype).put(
        indices, np.add(table.take(indices, axis=0), updates, order="C").view(row_dtype)
    )


class _CausalMask:
    """Batched attention products in which a target attends only to earlier positions. Masked pairs are skipped."""

    def __init__(self, stride: int, window: int):
        allowed = np.tri(stride, window, window - stride, dtype=bool)
        self._visible = list(enumerate(allowed.sum(axis=1).tolist()))
        self._first_viewer = list(enumerate(allowed.argmax(axis=0).tolist()))

    def dot_products(
        self, target_vectors: np.ndarray, position_vectors: np.ndarray
    ) -> np.ndarray:
        """Return the dot product of each target and position pair, or 0 where masked."""
        products = np.zeros(
            (len(self._visible), *position_vectors.shape[1:]), position_vectors.dtype
        )
        for target, stop in self._visible:
            np.einsum(
                "db,dwb->wb",
                target_vectors[:, target],
                position_vectors[:, :stop],
                out=products[target, :stop],
            )
        return products

    def softmax(self, scores: np.ndarray, bias: np.ndarray) -> np.ndarray:
        """Add the bias and apply a softmax over each target's unmasked positions, in place."""
        for target, stop in self._visible:
            row = scores[target, :stop]
            row += bias[target, :stop, None]
            np.exp(row - row.max(axis=0), out=row)
            row *= 1 / row.sum(axis=0)
        return scores

    def sums_per_target(
        self, weights: np.ndarray, position_vectors: np.ndarray
    ) -> np.ndarray:
        """Return the weighted sum of the positions that each target attends to."""
        sums = np.empty(
            (len(position_vectors), len(weights), weights.shape[2]), weights.dtype
        )
        for target, stop in self._visible:
            np.einsum(
                "wb,dwb->db",
                weights[target, :stop],
                position_vectors[:, :stop],
                out=sums[:, target],
            )
        return sums

    def sums_per_position(
        self, weights: np.ndarray, target_vectors: np.ndarray
    ) -> np.ndarray:
        """Return the weighted sum of the targets that attend to each position."""
        sums = np.empty((len(target_vectors), *weights.shape[1:]), weights.dtype)
        for position, start in self._first_viewer:
            np.einsum(
                "tb,dtb->db",
                weights[start:, position],
                target_vectors[:, start:],
                out=sums[:, position],
            )
        return sums


def _unique_with_inverse(
    tokens: np.ndarray, vocabulary_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique tokens and each input token's index into them, without sorting."""
    is_present = np.zeros(vocabulary_size, bool)
    token_to_index = np.empty(vocabulary_size, np.intp)
    is_present[tokens] = True
    unique_tokens = np.flatnonzero(is_present)
    token_to_index[unique_tokens] = np.arange(len(unique_tokens))
    return unique_tokens, token_to_index.take(tokens)


def _sum_by_token(
    tokens: np.ndarray, features: np.ndarray, num_unique: int
) -> np.ndarray:
    tokens = tokens.ravel()
    return np.array(
        [np.bincount(tokens, row, num_unique) for row in _flatten_features(features)],
        np.float32,
    ).T


@dataclass(frozen=True)
class AttentionModel:
    """Model parameters. The last token id is the end-of-sequence (EOS) token, which also left-pads each text."""

    embeddings: np.ndarray
    query_key: np.ndarray
    value: np.ndarray
    position_bias: np.ndarray
    class_counts: np.ndarray

    @classmethod
    def untrained(
        cls,
        vocabulary_size: int,
        embedding_dim: int,
        window: int,
        stride: int,
        seed: int,
    ) -> "AttentionModel":
        """Initialise a model that predicts a uniform distribution over the vocabulary."""
        if not 0 < stride <= window:
            raise ValueError(
                "The stride must be positive and no longer than the window"
            )
        rng = np.random.default_rng(seed)
        lag = np.arange(window - stride, window)[:, None] - np.arange(window)
        parameters = (
            rng.normal(0.3, 0.1, (vocabulary_size, embedding_dim)),
            rng.normal(0, 0.1, (embedding_dim, embedding_dim)),
            rng.normal(0, 0.1, (embedding_dim, embedding_dim)),
            -0.5 * np.abs(lag - 1),
            np.zeros((vocabulary_size, embedding_dim)),
        )
        return cls(*(param.astype(np.float32) for param in parameters))

    @property
    def end_token(self) -> int:
        """The EOS token id, which must end every text."""
        return len(self.embeddings) - 1

    def parameters(self) -> list[np.ndarray]:
        """Return all parameter arrays, with the class counts last."""
        return [
            self.embeddings,
            self.query_key,
            self.value,
            self.position_bias,
            self.class_counts,
        ]

    def to_vector(self) -> np.ndarray:
        """Flatten all parameters into one array."""
        return np.concatenate([param.ravel() for param in self.parameters()])

    def from_vector(self, vector: np.ndarray) -> "AttentionModel":
        """Return a model of the same shape with its parameters taken from a flat array."""
        parts = np.split(
            vector.astype(np.float32),
            np.cumsum([param.size for param in self.parameters()]),
        )
        return AttentionModel(
            *(
                part.reshape(param.shape)
                for part, param in zip(parts, self.parameters())
            )
        )

    def windows(
        self, texts: Ragged, mingle: bool = False
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of (tokens, target mask, text indices), with one column per window.

        Each column holds ``window + 1`` tokens, and the mask is false for padding. ``mingle`` shuffles the windows.
        """
        stride, window = self.position_bias.shape
        window_counts = -(-texts.lengths // stride)
        text_indices = np.repeat(np.arange(len(texts)), window_counts)
        first_target = (
            concat_ranges(np.zeros_like(window_counts), window_counts) * stride
        )
        remaining_targets = texts.lengths[text_indices] - first_target
        # Pad each text with ``window`` EOS tokens on both sides.
        text_offsets = texts.bounds + window * np.arange(1, len(texts) + 2)
        padded = np.full(text_offsets[-1] + 1, self.end_token, texts.values.dtype)
        padded[concat_ranges(text_offsets[:-1], texts.lengths)] = texts.values
        views = np.lib.stride_tricks.sliding_window_view(padded, window + 1)
        window_starts = (
            text_offsets[text_indices] + first_target - (window + 1 - stride)
        )
        order = (
            np.random.default_rng(0).permutation(len(text_indices))
            if mingle
            else np.arange(len(text_indices))
        )
        for batch_start in range(0, len(order), _WINDOWS_PER_STEP):
            batch_indices = order[batch_start : batch_start + _WINDOWS_PER_STEP]
            tokens = views[window_starts[batch_indices]].T.astype(np.intp, order="C")
            yield tokens, np.arange(stride)[:, None] < remaining_targets[
                batch_indices
            ], text_indices[batch_indices]

    def class_totals(self) -> np.ndarray:
        """Return the normalising constant of each class's token distribution."""
        return self.class_counts.sum(axis=0, dtype=np.float64) + float(
            _COUNT_FLOOR
        ) * len(self.class_counts)

    def forward(self, tokens: np.ndarray, class_totals: np.ndarray) -> _ForwardCache:
        """Run masked attention over a batch of windows. A target's probability is ``numerator / denominator``."""
        stride, window = self.position_bias.shape
        mask = _CausalMask(stride, window)
        inputs = _lookup_embeddings(self.embeddings, tokens[:-1])
        current = inputs[:, -stride:]
        queries = _project(self.query_key.T, current)
        attention = mask.softmax(mask.dot_products(queries, inputs), self.position_bias)
        context = mask.sums_per_target(attention, inputs)
        state = _project(self.value.T, context) + current
        weights = state * state + _WEIGHT_FLOOR
        emissions = (
            _lookup_embeddings(self.class_counts, tokens[-stride:]) + _COUNT_FLOOR
        )
        emissions *= (1 / class_totals).astype(emissions.dtype)[:, None, None]
        sums = np.einsum("dtb,dtb->tb", weights, emissions), weights.sum(axis=0)
        return _ForwardCache(
            inputs,
            current,
            queries,
            attention,
            context,
            state,
            weights,
            emissions,
            *sums,
        )

    def backward(
        self, cache: _ForwardCache, target_mask: np.ndarray
    ) -> list[np.ndarray]:
        """Compute the gradients of the non-padding targets' log-likelihood, and each target's class posteriors.

        Returns the gradient with respect to the embedding at each window position, then the gradients of the
        three dense parameters, then the posteriors.
        """
        mask = _CausalMask(*self.position_bias.shape)
        scaled_emissions = cache.emissions * (target_mask / cache.numerator)
        posteriors = scaled_emissions * cache.weights
        grad_state = (
            (scaled_emissions - target_mask / cache.denominator) * cache.state * 2
        )
        grad_context = _project(self.value, grad_state)
        grad_scores = mask.dot_products(grad_context, cache.inputs)
        grad_scores -= np.einsum("dtb,dtb->tb", grad_context, cache.mixed)[:, None]
        grad_scores *= cache.attention
        grad_queries = mask.sums_per_target(grad_scores, cache.inputs)
        grad_inputs = mask.sums_per_position(cache.attention, grad_context)
        grad_inputs += mask.sums_per_position(grad_scores, cache.queries)
        grad_inputs[:, -len(target_mask) :] += (
            _project(self.query_key, grad_queries) + grad_state
        )
        grad_query_key = np.einsum("dtb,etb->de", cache.current, grad_queries)
        grad_value = np.einsum("dtb,etb->de", cache.mixed, grad_state)
        return [
            grad_inputs,
            grad_query_key,
            grad_value,
            grad_scores.sum(axis=2),
            posteriors,
        ]

    def log10_probabilities(self, texts: Ragged) -> np.ndarray:
        """Return the base-10 log-probability of each text, independently of the other texts."""
        text_log_probs = np.zeros(len(texts))
        class_totals = self.class_totals()
        for tokens, target_mask, text_indices in self.windows(texts):
            cache = self.forward(tokens, class_totals)
            token_log_probs = (
                np.log10(cache.numerator / cache.denominator) * target_mask
            )
            np.add.at(
                text_log_probs,
                text_indices,
                token_log_probs.sum(axis=0, dtype=np.float64),
            )
        return text_log_probs


class Trainer:
    """Train a copy of a model on one stream of texts. Updates are sparse: only the batch's token rows change."""

    def __init__(self, start: AttentionModel, learning_rate: float):
        self._model = start.from_vector(start.to_vector())
        self._learning_rate = learning_rate
        self._class_totals = self._model.class_totals()
        self._new_counts = np.zeros_like(start.class_counts)
        self._embedding_squares = np.zeros(len(start.embeddings), np.float32)
        self._dense_squares = [0.0, 0.0, 0.0]
        self._steps = 0

    def learn(self, texts: Ragged) -> None:
        """Train for one pass over the texts, using each token as a target once."""
        for tokens, target_mask, _ in self._model.windows(texts, mingle=True):
            if self._steps % _STEPS_PER_DECAY == 0:
                self._fade_counts()
            self._step(tokens, target_mask)
            self._steps += 1

    def result(self) -> AttentionModel:
        """Return the trained model, with undecayed class counts from this stream only."""
        return replace(self._model, class_counts=self._new_counts)

    def _fade_counts(self) -> None:
        counts = self._model.class_counts
        floor = float(_COUNT_FLOOR) * len(counts)
        decay_factor = _COUNT_DECAY_TOKENS / max(
            np.sum(self._class_totals - floor), _COUNT_DECAY_TOKENS
        )
        counts *= np.float32(decay_factor)
        self._class_totals = (self._class_totals - floor) * decay_factor + floor

    def _step(self, tokens: np.ndarray, target_mask: np.ndarray) -> None:
        model = self._model
        grad_inputs, *dense_grads, posteriors = model.backward(
            model.forward(tokens, self._class_totals), target_mask
        )

        unique_tokens, inverse_indices = _unique_with_inverse(
            tokens, len(model.embeddings)
        )

        grad = _sum_by_token(inverse_indices[:-1], grad_inputs, len(unique_tokens))
        sq_avg = 0.95 * self._embedding_squares[unique_tokens] + (grad * grad).mean(
            axis=1
        )
        self._embedding_squares[unique_tokens] = sq_avg
        _scatter_add_rows(
            model.embeddings,
            unique_tokens,
            grad * (self._learning_rate / np.sqrt(sq_avg + 1e-6))[:, None],
        )

        for i, (param, grad) in enumerate(zip(model.parameters()[1:4], dense_grads)):
            self._dense_squares[i] = 0.95 * self._dense_squares[i] + grad * grad
            param += (
                self._learning_rate / 2 * grad / np.sqrt(self._dense_squares[i] + 1e-6)
            )

        counts = _sum_by_token(
            inverse_indices[-len(target_mask) :], posteriors, len(unique_tokens)
        )
        _scatter_add_rows(model.class_counts, unique_tokens, counts)
        _scatter_add_rows(self._new_counts, unique_tokens, counts)
        self._class_totals += counts.sum(axis=0)
