"""A small causal self-attention language model over subword tokens, with manual backpropagation in NumPy.

The model has one block: token and position embeddings, followed by a masked attention head and a ReLU
feed-forward layer, each with a residual connection. With a single head, the query and key projections can be
fused into one matrix, as can the value and output projections.

A full-vocabulary softmax would cost a hundred times as much as the rest of the model, so a class-factored softmax
is used (Goodman, "Classes for Fast Maximum Entropy Training", 2001): the network predicts the next token's class,
and corpus counts give the token's probability within that class. Token probabilities still sum to one.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tillstar.llm.arrays import lengths_to_offsets, segment_ids, ranges, segment_sums

# Logits are clipped to this magnitude, so softmax is stable without subtracting the maximum.
_LOGIT_LIMIT = 40.0


@dataclass(frozen=True)
class Architecture:
    """Model hyperparameters. Consecutive scoring windows share ``overlap`` of their ``window`` tokens as context.

    The ``own_embeddings`` most frequent tokens get dedicated embeddings; the rest share their class's embedding.
    """

    width: int = 16
    hidden: int = 16
    window: int = 32
    overlap: int = 8
    classes: int = 32
    own_embeddings: int = 2048
    batch_windows: int = 128
    learning_rate: float = 0.02


class TokenWindows(NamedTuple):
    """Token windows: each one's ``start`` offset, whether it ``opens`` its text, and that text's ``stop`` offset."""

    start: np.ndarray
    opens: np.ndarray
    stop: np.ndarray

    @classmethod
    def covering(cls, offsets: np.ndarray, size: int, overlap: int) -> TokenWindows:
        """Build sliding windows over each text, with ``overlap`` tokens shared between consecutive windows."""
        stride, lengths = size - overlap, np.diff(offsets)
        window_counts = np.where(
            lengths > 0, np.maximum(lengths - size + stride - 1, 0) // stride + 1, 0
        )
        text_idx = segment_ids(window_counts)
        window_idx = ranges(0, window_counts)
        return cls(
            offsets[text_idx] + stride * window_idx,
            window_idx == 0,
            offsets[text_idx + 1],
        )


class AttentionModel:
    """Language model initialized to add-one smoothed unigram ``counts``. Word-final tokens get separate classes."""

    def __init__(
        self,
        counts: np.ndarray,
        ends_word: np.ndarray,
        architecture: Architecture = Architecture(),
    ):
        self.shape = architecture
        self.steps = 0
        smoothed_counts = counts + 1.0
        frequency_order = np.argsort(-smoothed_counts, kind="stable")
        self._class_of = _assign_frequency_classes(
            smoothed_counts, frequency_order, ends_word, architecture.classes
        )
        class_counts = np.bincount(
            self._class_of, smoothed_counts, architecture.classes
        )
        self._log_within_class = np.log(smoothed_counts / class_counts[self._class_of])

        # Embedding row 0 is the start-of-text token, followed by one row per class and one per frequent token.
        self._row_of = 1 + self._class_of
        frequent_ids = frequency_order[: architecture.own_embeddings]
        self._row_of[frequent_ids] = (
            1 + architecture.classes + np.arange(len(frequent_ids))
        )
        layer_shapes = {
            "embedding": (
                1 + architecture.classes + len(frequent_ids),
                architecture.width,
            ),
            "position": (architecture.window, architecture.width),
            "query": (architecture.width, architecture.width),
            "value": (architecture.width, architecture.width),
            "expand": (architecture.width, architecture.hidden),
            "shrink": (architecture.hidden, architecture.width),
            "output": (architecture.width, architecture.classes),
        }
        offsets = lengths_to_offsets(
            [rows * columns for rows, columns in layer_shapes.values()]
        ).tolist()
        self._layout = list(
            zip(layer_shapes, layer_shapes.values(), map(slice, offsets, offsets[1:]))
        )
        self.weights = (
            np.random.default_rng(0).normal(0, 0.1, offsets[-1]).astype(np.float32)
        )
        self._layers(self.weights)["output"][:] = 0
        self._prior = (class_counts / class_counts.sum()).astype(np.float32)
        self._causal = np.tri(architecture.window, dtype=np.float32)
        self._embedding_cells = np.arange(offsets[1]).reshape(layer_shapes["embedding"])

    def log_probabilities(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each token, given the preceding tokens in its window.

        Each token is scored once: where windows overlap, the later window uses the shared tokens only as context.
        """
        windows = TokenWindows.covering(offsets, self.shape.window, self.shape.overlap)
        log_probs = self._log_within_class[ids]
        for selected, prefix_len in (
            (windows.opens, 0),
            (~windows.opens, self.shape.overlap),
        ):
            for input_ids, targets, mask, positions in self._batches(
                ids, windows, np.flatnonzero(selected), prefix_len
            ):
                exp_logits = self._forward(input_ids, prefix_len)[-1]
                probs = (
                    exp_logits.take(self._cells(targets))
                    * self._prior[targets]
                    / (exp_logits @ self._prior)
                )
                log_probs[positions[mask]] += np.log(probs[mask])
        return log_probs

    def log10_scores(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the total log10 probability of each text."""
        return segment_sums(self.log_probabilities(ids, offsets), offsets) / np.log(10)

    def train(self, batches: Iterable[tuple[np.ndarray, np.ndarray]]) -> int:
        """Train with Adam for one epoch over ``(ids, offsets)`` batches and return the number of tokens processed."""
        moment1 = np.zeros_like(self.weights)
        moment2 = np.zeros_like(self.weights)
        rng = np.random.default_rng(self.steps)
        first_step = self.steps
        num_tokens = 0
        for ids, offsets in batches:
            num_tokens += len(ids)
            windows = TokenWindows.covering(offsets, self.shape.window, 0)
            for input_ids, targets, mask, _ in self._batches(
                ids, windows, rng.permutation(len(windows.start))
            ):
                gradient = self.gradient(input_ids, targets, mask)
                self.steps += 1
                moment1 *= 0.9
                moment1 += gradient
                moment2 *= 0.99
                moment2 += gradient * gradient
                step = self.steps - first_step
                lr = self.shape.learning_rate * (1 + self.steps / 100) ** -0.5
                self.weights -= (
                    lr
                    * (1 - 0.99**step) ** 0.5
                    / (1 - 0.9**step)
                    * moment1
                    / (np.sqrt(moment2) + 1e-6)
                )
        return num_tokens

    def gradient(
        self, input_ids: np.ndarray, targets: np.ndarray, mask: np.ndarray
    ) -> np.ndarray:
        """Return the mean cross-entropy gradient over target classes in ``mask``. ``input_ids`` are embedding rows."""
        params = self._layers(self.weights)
        gradient = np.zeros_like(self.weights)
        grads = self._layers(gradient)
        (
            inputs,
            keys,
            queries,
            attention,
            context,
            attn_output,
            hidden,
            state,
            exp_logits,
        ) = self._forward(input_ids)

        # Apply the class priors to the small arrays instead of the large per-token array.
        loss_weights = mask / self.weights.dtype.type(np.count_nonzero(mask))
        exp_logits *= (loss_weights / (exp_logits @ self._prior))[:, None]
        exp_logits.reshape(-1)[self._cells(targets)] -= (
            loss_weights / self._prior[targets]
        )
        grads["output"][:] = _sum_outer_products(state, exp_logits) * self._prior
        d_state = exp_logits @ (params["output"] * self._prior).T.copy()

        grads["shrink"][:] = _sum_outer_products(hidden, d_state)
        d_hidden = d_state @ params["shrink"].T.copy()
        d_hidden *= hidden > 0
        grads["expand"][:] = _sum_outer_products(attn_output, d_hidden)
        d_state += d_hidden @ params["expand"].T.copy()

        grads["value"][:] = _sum_outer_products(context, d_state)
        d_context = d_state @ params["value"].T.copy()
        expected_grad = ((d_context * context) @ np.ones_like(context[0])).reshape(
            *input_ids.shape, 1
        )
        d_context = d_context.reshape(inputs.shape)
        d_attn_scores = d_context @ keys
        d_attn_scores -= expected_grad
        d_attn_scores *= attention
        d_queries = (d_attn_scores @ inputs).reshape(state.shape)
        grads["query"][:] = _sum_outer_products(inputs.reshape(state.shape), d_queries)

        d_state += d_queries @ params["query"].T.copy()
        d_inputs = d_state.reshape(inputs.shape)
        d_inputs += attention.mT @ d_context
        d_inputs += d_attn_scores.mT @ queries
        grads["position"][:] = d_inputs.sum(axis=0)
        np.add.at(
            gradient,
            self._embedding_cells.take(input_ids, axis=0).ravel(),
            d_inputs.ravel(),
        )
        return gradient

    def _forward(
        self, input_ids: np.ndarray, prefix_len: int = 0
    ) -> tuple[np.ndarray, ...]:
        """Run the forward pass on a batch of windows and return the activations from position ``prefix_len`` on.

        The last array holds each class's unnormalized probability relative to its prior.
        """
        params = self._layers(self.weights)
        width = self.shape.width
        inputs = params["embedding"].take(input_ids, axis=0)
        inputs += params["position"]
        query_inputs = inputs[:, prefix_len:].reshape(-1, width)
        queries = (query_inputs @ params["query"]).reshape(len(input_ids), -1, width)
        keys = inputs.mT.copy()
        attention = _clipped_exp(queries @ keys)
        attention *= self._causal[prefix_len:]
        attention *= 1 / (
            attention.reshape(len(query_inputs), -1) @ self._causal[-1]
        ).reshape(len(input_ids), -1, 1)
        context = (attention @ inputs).reshape(-1, width)
        attn_output = context @ params["value"]
        attn_output += query_inputs
        hidden = attn_output @ params["expand"]
        hidden.clip(0, np.inf, out=hidden)
        state = hidden @ params["shrink"]
        state += attn_output
        exp_logits = _clipped_exp(state @ params["output"])
        return (
            inputs,
            keys,
            queries,
            attention,
            context,
            attn_output,
            hidden,
            state,
            exp_logits,
        )

    def _batches(
        self,
        ids: np.ndarray,
        windows: TokenWindows,
        order: np.ndarray,
        prefix_len: int = 0,
    ) -> Iterator[tuple]:
        """Yield, for each batch of windows, the embedding row of the token preceding each position.

        Also yields, from position ``prefix_len`` on, the target classes, a non-padding mask and indices into ``ids``.
        """
        for batch_start in range(0, len(order), self.shape.batch_windows):
            window_idx = order[
                batch_start : batch_start + self.shape.batch_windows, None
            ]
            positions = windows.start[window_idx] + np.arange(self.shape.window)
            input_ids = self._row_of.take(ids.take(positions - 1, mode="clip"))
            input_ids[:, :1] *= ~windows.opens[window_idx]
            positions = positions[:, prefix_len:]
            targets = self._class_of.take(ids.take(positions, mode="clip"))
            yield input_ids, targets.ravel(), (
                positions < windows.stop[window_idx]
            ).ravel(), positions.ravel()

    def _cells(self, targets: np.ndarray) -> np.ndarray:
        return np.arange(len(targets)) * self.shape.classes + targets

    def _layers(self, vector: np.ndarray) -> dict[str, np.ndarray]:
        return {
            name: vector[layer_slice].reshape(shape)
            for name, shape, layer_slice in self._layout
        }


def _sum_outer_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute ``left.T @ right`` for tall, narrow arrays, in chunks that fit in the CPU cache."""
    chunks = math.gcd(len(left), 16)
    return (
        left.reshape(chunks, -1, left.shape[1]).mT
        @ right.reshape(chunks, -1, right.shape[1])
    ).sum(axis=0)


def _clipped_exp(logits: np.ndarray) -> np.ndarray:
    return np.exp(logits.clip(-_LOGIT_LIMIT, _LOGIT_LIMIT, out=logits), out=logits)


def _assign_frequency_classes(
    counts: np.ndarray,
    frequency_order: np.ndarray,
    ends_word: np.ndarray,
    num_classes: int,
) -> np.ndarray:
    """Bin tokens by frequency into classes of roughly equal total count, keeping word-final tokens separate."""
    class_ids = np.zeros(len(counts), np.intp)
    half = num_classes // 2
    for is_word_end in (0, 1):
        ids = frequency_order[ends_word[frequency_order] == is_word_end]
        prefix_sums = np.cumsum(counts[ids]) - counts[ids]
        class_ids[ids] = is_word_end * half + (
            half * prefix_sums / max(counts[ids].sum(), 1)
        ).astype(np.intp)
    return class_ids
