"""Neural network for language-model scoring: one causal self-attention head and a feed-forward layer.

With a single head, the query and key projections are fused into one matrix, and the value and output projections
into the feed-forward layer, whose input is each token's embedding concatenated with its context vector. Position is
encoded as a learned relative position bias. A two-level hierarchical softmax predicts a class and then a member of
it, so that `branches` squared outputs need only twice `branches` exponentials (Goodman, "Classes for Fast Maximum
Entropy Training").
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np

from lastro.llm.arrays import lengths_to_offsets, concat_ranges

# Logits are clipped to this magnitude so that their exponentials stay finite in float32.
_MAX_SCORE = np.float32(30)
# Maximum size of the scorer's input-pair lookup table, and the number of attention weights that fit in the CPU cache.
_MAX_PAIRS, _CACHED_WEIGHTS = 2**22, 2**16


@dataclass(frozen=True)
class NetworkConfig:
    """Network dimensions. Only the last `stride` tokens of a window are scored; earlier tokens provide context."""

    window: int = 24
    stride: int = 18
    inputs: int = 1024
    width: int = 8
    hidden: int = 16
    branches: int = 20

    def layout(self) -> dict[str, tuple[int, ...]]:
        """Return the shape of each parameter, ordered as in the flat weight vector."""
        return {
            "embedding": (self.inputs, self.width),
            "query_key": (self.width, self.width),
            "distance_bias": (self.window,),
            "feed_forward": (self.hidden, 2 * self.width),
            "classes": (self.branches, self.hidden),
            "members": (self.branches, self.branches, self.hidden),
        }

    def split(self, flat: np.ndarray) -> dict[str, np.ndarray]:
        """Split a flat vector into named parameter views."""
        params = {}
        for name, shape in self.layout().items():
            params[name], flat = (
                flat[: math.prod(shape)].reshape(shape),
                flat[math.prod(shape) :],
            )
        return params

    def initial_weights(self, seed: int) -> np.ndarray:
        """Return random weights that attend mostly to recent tokens and give a uniform output distribution."""
        size = sum(map(math.prod, self.layout().values()))
        weights = (
            np.random.default_rng(seed)
            .normal(0, self.width**-0.5, size)
            .astype(np.float32)
        )
        params = self.split(weights)
        params["distance_bias"][:] = -0.5 * np.abs(np.arange(self.window) - 1)
        params["classes"][:] = params["members"][:] = 0
        return weights


class TokenWindows:
    """Sliding windows over whole token sequences, such that each token is scored by exactly one window.

    Each sequence is left-padded with `filler` tokens so that no window crosses a sequence boundary.
    """

    def __init__(
        self,
        tokens: np.ndarray,
        lengths: np.ndarray,
        config: NetworkConfig,
        filler: int,
    ):
        self._lead = config.window - config.stride + 1
        self.per_sequence = -(-lengths // config.stride)
        offsets = lengths_to_offsets(self._lead + self.per_sequence * config.stride)
        padded = np.full(offsets[-1] + config.window + 1, filler, tokens.dtype)
        run_lengths = np.stack(
            [np.full_like(lengths, self._lead), lengths, -lengths % config.stride],
            axis=1,
        )
        padded[: offsets[-1]][
            np.tile([False, True, False], len(lengths)).repeat(run_lengths.ravel())
        ] = tokens
        window_offsets = (
            concat_ranges(np.zeros_like(lengths), self.per_sequence) * config.stride
        )
        self._starts = np.repeat(offsets[:-1], self.per_sequence) + window_offsets
        self._left = np.repeat(lengths, self.per_sequence) - window_offsets
        self._views = np.lib.stride_tricks.sliding_window_view(
            padded, config.window + 1
        )

    def __len__(self) -> int:
        return len(self._starts)

    def __getitem__(
        self, index: slice | np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the selected windows' input tokens, target tokens, and a mask of the non-padding targets."""
        tokens = self._views[self._starts[index]]
        targets = tokens[:, self._lead :]
        return (
            tokens[:, :-1],
            targets,
            np.arange(targets.shape[1]) < self._left[index, None],
        )


@contextmanager
def _limit_numpy_buffer_size() -> Iterator[None]:
    """Temporarily shrink NumPy's ufunc buffer so that broadcasting does not copy rows of a few thousand values."""
    previous_size = np.setbufsize(1024)
    try:
        yield
    finally:
        np.setbufsize(previous_size)


class _Activations(NamedTuple):
    """Forward-pass activations. From `features` on, positions are sorted by `order`, with one span per class."""

    keys: np.ndarray
    tokens: np.ndarray
    queries: np.ndarray
    attention: np.ndarray
    context: np.ndarray
    order: np.ndarray
    spans: list[slice]
    features: np.ndarray
    hidden: np.ndarray
    odds: np.ndarray
    target_cells: np.ndarray


class AttentionNetwork:
    """A trainable attention network. Batches are `inputs` (windows x window) and `targets` (windows x stride)."""

    def __init__(self, config: NetworkConfig, weights: np.ndarray):
        self.shape, self.weights = config, weights.copy()
        self._named = config.split(self.weights)
        distance = (
            np.arange(config.window - config.stride, config.window)
            - np.arange(config.window)[:, None]
        )
        self._visible = distance >= 0
        self._distance = np.maximum(distance, 0)
        classes, members = np.divmod(np.arange(config.branches**2), config.branches)
        self._score_rows = np.stack([classes, config.branches + members])

    def restricted_to(self, outputs: np.ndarray) -> AttentionNetwork:
        """Give outputs not in `outputs`, and classes left empty, a negligible probability that training preserves."""
        allowed = np.isin(np.arange(self.shape.branches**2), outputs).reshape(
            self.shape.branches, -1
        )
        mask_weights = -_MAX_SCORE * (np.arange(self.shape.hidden) == 0)
        self._named["members"][~allowed] = self._named["classes"][
            ~allowed.any(axis=1)
        ] = mask_weights
        return self

    def log_probabilities(self, inputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each target."""
        run = self._forward(inputs, targets)
        log_probs = np.empty(targets.size, self.weights.dtype)
        log_probs[run.order] = np.log(
            run.odds.take(run.target_cells) / run.odds.sum(axis=1)
        ).sum(axis=0)
        return log_probs.reshape(targets.shape)

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray, mask: np.ndarray
    ) -> np.ndarray:
        """Compute the gradient of the mean negative log-likelihood of the targets selected by `mask`."""
        run = self._forward(inputs, targets)
        flat_grad = np.zeros_like(self.weights)
        grads = self.shape.split(flat_grad)
        self._attention_backward(
            run, inputs, self._output_backward(run, mask, grads), grads
        )
        return flat_grad

    def fit(
        self,
        batches: Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]],
        lr_schedule: Iterable[float],
    ) -> None:
        """Take one Adam step per (inputs, targets, mask) batch, using the learning rates in `lr_schedule`."""
        first_moment = np.zeros_like(self.weights)
        second_moment = np.zeros_like(self.weights)
        with _limit_numpy_buffer_size():
            for step, (batch, lr) in enumerate(zip(batches, lr_schedule), 1):
                gradient = self.gradient(*batch)
                # Keep the moments of unused embeddings from decaying into subnormal floats, which are slow.
                gradient += 1e-15
                _update_moving_average(second_moment, gradient * gradient, 0.01)
                _update_moving_average(first_moment, gradient, 0.1)
                denominator = np.sqrt(second_moment, out=gradient)
                denominator += 1e-8
                update = (
                    float(lr * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)) * first_moment
                )
                self.weights -= np.divide(update, denominator, out=update)

    def _forward(self, inputs: np.ndarray, targets: np.ndarray) -> _Activations:
        """Run the forward pass. Softmax axes precede the token axis so that NumPy can reduce whole rows at once."""
        params = self._named
        width = self.shape.width
        branches = self.shape.branches
        keys = params["embedding"].take(inputs, axis=0)
        query_ids = inputs[:, -self.shape.stride :].ravel()
        queries = (
            (params["embedding"] @ params["query_key"])
            .take(query_ids, axis=0)
            .reshape(len(inputs), -1, width)
        )

        attention = _bounded_exp(keys @ queries.swapaxes(1, 2))
        attention *= np.exp(params["distance_bias"])[self._distance] * self._visible
        attention *= 1 / (np.ones((1, self.shape.window), attention.dtype) @ attention)
        tokens, context = stacked = np.empty((2, len(query_ids), width), keys.dtype)
        np.matmul(attention.swapaxes(1, 2), keys, out=context.reshape(queries.shape))
        params["embedding"].take(query_ids, axis=0, out=tokens, mode="wrap")

        order, spans = self._by_class(targets)
        features = _gather_pairs(stacked.reshape(-1, width), order, len(order) + order)
        hidden = self._hidden(features)
        target_idx = (self._score_rows * len(order)).take(targets.take(order), axis=1)
        target_idx += np.arange(len(order))

        logits = np.empty((2, branches, len(order)), hidden.dtype)
        np.matmul(params["classes"], hidden, out=logits[0])
        for member_weights, span in zip(params["members"], spans):
            np.matmul(member_weights, hidden[:, span], out=logits[1, :, span])
        odds = _bounded_exp(logits)
        return _Activations(
            keys,
            tokens,
            queries,
            attention,
            context,
            order,
            spans,
            features,
            hidden,
            odds,
            target_idx,
        )

    def _by_class(self, targets: np.ndarray) -> tuple[np.ndarray, list[slice]]:
        """Return the indices that sort the targets by class, and each class's slice of the sorted order."""
        classes = targets.ravel() // self.shape.branches
        order = np.argsort(
            classes.astype(np.min_scalar_type(self.shape.branches)), kind="stable"
        )
        return order, [
            slice(*bounds)
            for bounds in pairwise(accumulate(np.bincount(classes).tolist(), initial=0))
        ]

    def _hidden(self, features: np.ndarray) -> np.ndarray:
        hidden = self._named["feed_forward"] @ features.T
        np.maximum(
            hidden, np.zeros(len(features), hidden.dtype), out=hidden
        )  # A zero row is faster than a scalar.
        hidden[0] = (
            1  # Constant bias unit: its outgoing weights act as the output biases.
        )
        return hidden

    def _output_backward(
        self, run: _Activations, mask: np.ndarray, grads: dict[str, np.ndarray]
    ) -> np.ndarray:
        """Write the softmax and feed-forward gradients to `grads`, and return the token and context gradients."""
        params = self._named
        hidden = run.hidden
        d_logits = run.odds
        loss_weights = mask.take(run.order) * hidden.dtype.type(
            1 / np.count_nonzero(mask)
        )
        d_logits *= loss_weights / d_logits.sum(axis=1, keepdims=True)
        for target_idx in run.target_cells:
            np.subtract.at(d_logits.ravel(), target_idx, loss_weights)

        grads["classes"][:], d_hidden = d_logits[0] @ hidden.T, np.empty_like(hidden)
        for member_weights, d_member_weights, span in zip(
            params["members"], grads["members"], run.spans
        ):
            np.matmul(d_logits[1, :, span], hidden[:, span].T, out=d_member_weights)
            np.matmul(member_weights.T, d_logits[1, :, span], out=d_hidden[:, span])
        d_hidden += params["classes"].T @ d_logits[0]
        d_hidden *= hidden > 0
        d_hidden[0] = 0
        grads["feed_forward"][:] = d_hidden @ run.features

        token_idx = np.empty_like(run.order)
        token_idx[run.order] = np.arange(0, 2 * len(token_idx), 2)
        return (
            (d_hidden.T @ params["feed_forward"])
            .reshape(-1, self.shape.width)
            .take([token_idx, token_idx + 1], axis=0)
        )

    def _attention_backward(
        self,
        run: _Activations,
        inputs: np.ndarray,
        d_features: np.ndarray,
        grads: dict[str, np.ndarray],
    ) -> None:
        """Write the attention and embedding gradients to `grads`."""
        params, (keys, tokens, queries, attention, context, *_) = self._named, run
        d_token, d_context = d_features
        expected_grad = np.einsum("ij,ij->i", d_context, context).reshape(
            len(inputs), 1, -1
        )
        d_context = d_context.reshape(queries.shape)
        d_scores = keys @ d_context.swapaxes(1, 2)
        d_scores -= expected_grad
        d_scores *= attention
        grads["distance_bias"][:] = np.bincount(
            self._distance.ravel(), d_scores.sum(axis=0).ravel()
        )

        d_queries = (d_scores.swapaxes(1, 2) @ keys).reshape(tokens.shape)
        grads["query_key"][:] = tokens.T @ d_queries
        d_keys = attention @ d_context
        d_keys += d_scores @ queries
        d_token += d_queries @ params["query_key"].T
        d_keys[:, -self.shape.stride :] += d_token.reshape(queries.shape)
        _scatter_add_rows(grads["embedding"], inputs, d_keys)


class InferenceScorer(AttentionNetwork):
    """A network with frozen weights that computes the same probabilities faster. Works best on large batches.

    Apart from the position bias, an unnormalized attention weight depends only on the two input ids, so it is
    precomputed per pair and looked up only where the causal mask allows. No activations are saved for a backward pass.
    """

    def log_probabilities(self, inputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
        params, config = self._named, self.shape
        if config.inputs**2 > _MAX_PAIRS:
            return super().log_probabilities(inputs, targets)
        chunk_size = max(1, _CACHED_WEIGHTS // self._visible.size)
        contexts = (
            self._contexts(inputs[start : start + chunk_size])
            for start in range(0, len(inputs), chunk_size)
        )
        vectors = np.concatenate([params["embedding"], *contexts])

        order, spans = self._by_class(targets)
        member_rows = self._score_rows[1].take(targets.take(order))
        feature_idx = np.stack(
            [inputs[:, -config.stride :].take(order), config.inputs + order], axis=1
        )
        target_odds, normalizers = np.empty((2, 2, len(order)), vectors.dtype)
        for class_id, span in enumerate(spans):
            hidden = self._hidden(
                vectors.take(feature_idx[span], axis=0).reshape(-1, 2 * config.width)
            )
            odds = _bounded_exp(
                np.concatenate([params["classes"], params["members"][class_id]])
                @ hidden
            )
            size = hidden.shape[1]
            target_odds[0, span] = odds[class_id]
            target_odds[1, span] = odds.take(member_rows[span] * size + np.arange(size))
            normalizers[:, span] = odds.reshape(2, config.branches, size).sum(axis=1)

        log_probs = np.empty(len(order), vectors.dtype)
        log_probs[order] = np.log(target_odds / normalizers).sum(axis=0)
        return log_probs.reshape(targets.shape)

    def _contexts(self, inputs: np.ndarray) -> np.ndarray:
        """Compute each scored position's context vector. Windows are the last axis so NumPy works on long rows."""
        params = self._named
        config = self.shape
        input_ids = inputs.T.astype(np.int32, order="C")
        key_idx, query_idx = self._visible.nonzero()
        pair_idx = (input_ids[-config.stride :] * config.inputs).take(query_idx, axis=0)
        pair_idx += input_ids.take(key_idx, axis=0)
        odds = self._pair_odds.take(pair_idx, mode="wrap")
        odds *= np.exp(params["distance_bias"])[self._distance[self._visible], None]

        attention = np.zeros((*self._visible.shape, len(inputs)), odds.dtype)
        attention[key_idx, query_idx] = odds
        attention *= 1 / attention.sum(axis=0)
        window_attention = attention.transpose(2, 0, 1).copy()
        return (
            window_attention.swapaxes(1, 2) @ params["embedding"].take(inputs, axis=0)
        ).reshape(-1, config.width)

    @cached_property
    def _pair_odds(self) -> np.ndarray:
        embedding = self._named["embedding"]
        return _bounded_exp(embedding @ self._named["query_key"] @ embedding.T)


def _gather_pairs(
    vectors: np.ndarray, left_idx: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Return each indexed pair of `vectors` as one row. A single gather is faster than concatenating short rows."""
    pairs = np.empty((len(left_idx), 2), np.intp)
    pairs[:, 0], pairs[:, 1] = left_idx, right_idx
    return vectors.take(pairs, axis=0).reshape(-1, 2 * vectors.shape[1])


def _scatter_add_rows(out: np.ndarray, indices: np.ndarray, rows: np.ndarray) -> None:
    """Add `rows` to `out` at `indices`, in place. For even widths, a complex view adds two columns at a time."""
    if out.shape[1] % 2 == 0:
        out = out.view(f"c{2 * out.itemsize}")
        rows = rows.view(f"c{2 * rows.itemsize}")
    flat_idx = np.arange(out.size).reshape(out.shape).take(indices, axis=0)
    np.add.at(out.ravel(), flat_idx.ravel(), rows.ravel())


def _update_moving_average(
    average: np.ndarray, value: np.ndarray, alpha: float
) -> None:
    """Update an exponential moving average in place with smoothing factor `alpha`. Overwrites `value`."""
    value -= average
    value *= alpha
    average += value


def _bounded_exp(scores: np.ndarray) -> np.ndarray:
    return np.exp(scores.clip(-_MAX_SCORE, _MAX_SCORE, out=scores), out=scores)
