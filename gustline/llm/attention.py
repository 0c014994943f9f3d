"""A single-layer causal self-attention language model over subword tokens, with manual backpropagation.

Given the embedded window X and its last ``stride`` rows Z, for which the next tokens are predicted:

    A = softmax(Z Wq X' + mask)        causal mask with an ALiBi distance penalty (Press et al., 2022)
    H = Z + A X Wv
    P(group of the next token) = softmax(H Wo + b)
    P(its class | its group g) = softmax(H Wo[g] + b[g])

With a single head, the key projection is absorbed into Wq. The output layer is a hierarchical softmax (Morin and
Bengio, 2005), so 2k outputs distinguish k^2 classes. Within a class, a token's probability is its relative frequency.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from gustline.llm.arrays import lengths_to_offsets, owners, concat_ranges

#: Approximate number of predictions per batch of windows, small enough for activations to fit in the CPU cache.
PREDICTIONS_PER_BATCH = 4_096
_DECAY_PER_POSITION = 0.5
_MAX_EXPONENT = 30
_PSEUDO_COUNT = 0.01


@dataclass(frozen=True)
class Architecture:
    """Model dimensions. Windows of ``context`` tokens advance by ``stride``, and the rarest tokens share one embedding.

    The vocabulary is split into ``branches`` groups of ``branches`` classes each.
    """

    context: int = 16
    stride: int = 12
    width: int = 12
    branches: int = 16
    embeddings: int = 4_096

    def __post_init__(self) -> None:
        if min(vars(self).values()) < 1 or self.stride > self.context:
            raise ValueError(
                "sizes must be positive, and the stride at most the context"
            )

    @property
    def shapes(self) -> list[tuple[int, ...]]:
        proj_shape = (self.width, self.width)
        output_shape = (1 + self.branches, self.width + 1, self.branches)
        return [(self.embeddings, self.width), proj_shape, proj_shape, output_shape]

    def tensors(self, vector: np.ndarray) -> list[np.ndarray]:
        """Split a flat parameter vector into views: embeddings, Wq, Wv, and Wo stacked on b for the root and each group."""
        parts = np.split(
            vector, np.cumsum([np.prod(shape) for shape in self.shapes[:-1]])
        )
        return [part.reshape(shape) for part, shape in zip(parts, self.shapes)]

    def mask(self) -> np.ndarray:
        """Return the multiplicative causal attention mask with distance decay, of shape (stride, context)."""
        distance = np.arange(self.context - self.stride, self.context)[
            :, None
        ] - np.arange(self.context)
        return (
            (distance >= 0) * np.exp(-_DECAY_PER_POSITION * np.abs(distance))
        ).astype(np.float32)


class Windows(NamedTuple):
    """Per-window arrays: source text index, input tokens, ``stride`` target tokens and a mask of non-padding targets."""

    text_of: np.ndarray
    inputs: np.ndarray
    targets: np.ndarray
    real: np.ndarray

    def pick(self, indices: slice | np.ndarray) -> Windows:
        return Windows(*(array[indices] for array in self))


class _OutputLayerState(NamedTuple):
    """Output activations sorted by group. ``runs`` has one slice per group; ``places`` maps predictions to sorted rows.

    ``hidden`` has a trailing column of ones for the bias. ``odds`` has two rows of exponentiated logits per prediction,
    over the groups and over the target group's classes. ``chosen`` holds the flat indices of the targets in ``odds``.
    """

    places: np.ndarray
    runs: list[slice]
    hidden: np.ndarray
    odds: np.ndarray
    chosen: np.ndarray


def _clipped_exp(values: np.ndarray) -> np.ndarray:
    return np.exp(
        np.clip(values, -_MAX_EXPONENT, _MAX_EXPONENT, out=values), out=values
    )


def _weights_by_group(w_output: np.ndarray) -> np.ndarray:
    """Concatenate the root node's weights with each group's weights."""
    return np.concatenate(np.broadcast_arrays(w_output[:1], w_output[1:]), axis=2)


def _read_out(
    hidden: np.ndarray, classes: np.ndarray, group_weights: np.ndarray
) -> _OutputLayerState:
    branches = len(group_weights)
    order = np.argsort(classes, kind="stable")
    inverse_order = np.empty(len(classes), np.intp)
    inverse_order[order] = np.arange(len(order))
    groups, class_in_group = np.divmod(classes.take(order), branches)
    group_slices = [
        slice(*bounds)
        for bounds in pairwise(
            np.searchsorted(groups, np.arange(branches + 1)).tolist()
        )
    ]
    hidden = np.column_stack(
        [hidden.take(order, axis=0), np.ones(len(order), hidden.dtype)]
    )
    logits = np.empty((len(order), 2 * branches), hidden.dtype)
    for weights, rows in zip(group_weights, group_slices):
        np.matmul(hidden[rows], weights, out=logits[rows])
    target_indices = (
        np.arange(0, logits.size, branches)
        + np.column_stack([groups, class_in_group]).ravel()
    )
    return _OutputLayerState(
        inverse_order,
        group_slices,
        hidden,
        _clipped_exp(logits).reshape(-1, branches),
        target_indices,
    )


def _row_sums(values: np.ndarray) -> np.ndarray:
    """Sum over the last axis, keeping the dimension. For short rows, a matrix product is much faster than ``sum``."""
    *leading_dims, length = values.shape
    return (values.reshape(-1, length) @ np.ones(length, values.dtype)).reshape(
        *leading_dims, 1
    )


@dataclass(frozen=True)
class AttentionModel:
    """Model weights, plus each token's embedding index, class and within-class log probability.

    The last token id is not in the tokenizer's vocabulary: it marks the start and end of every text (BOS/EOS).
    """

    architecture: Architecture
    embedding_of: np.ndarray
    class_of: np.ndarray
    log_share: np.ndarray
    weights: np.ndarray

    @classmethod
    def untrained(
        cls,
        architecture: Architecture,
        counts: np.ndarray,
        is_word_start: np.ndarray,
        rng: np.random.Generator,
    ) -> AttentionModel:
        """Initialize a model that predicts the smoothed unigram distribution of ``counts`` regardless of context.

        Classes have roughly equal total counts and separate word-initial tokens from continuation tokens.
        """
        smoothed = counts + _PSEUDO_COUNT
        branches = architecture.branches
        order = np.lexsort((-counts, is_word_start))
        class_of = np.empty(len(counts), np.min_scalar_type(branches**2 - 1))
        rank = np.empty(len(counts), np.intp)
        class_of[order] = (
            (np.cumsum(smoothed[order]) - smoothed[order] / 2)
            / smoothed.sum()
            * branches**2
        )
        rank[np.argsort(-counts, kind="stable")] = np.arange(len(counts))
        class_counts = np.bincount(class_of, smoothed, branches**2)
        counts_by_group = class_counts.reshape(branches, branches)
        weights = np.zeros(
            sum(np.prod(shape) for shape in architecture.shapes), np.float32
        )
        *random_init_tensors, w_output = architecture.tensors(weights)
        for tensor in random_init_tensors:
            tensor[:] = rng.normal(0, architecture.width**-0.5, tensor.shape)
        priors = (
            np.vstack([counts_by_group.sum(axis=1), counts_by_group]) / smoothed.sum()
        )
        w_output[:, -1] = np.log(np.maximum(priors, np.exp(-_MAX_EXPONENT)))
        embedding_of = np.minimum(rank, architecture.embeddings - 1)
        return cls(
            architecture,
            embedding_of,
            class_of,
            np.log(smoothed / class_counts[class_of]),
            weights,
        )

    def windows(self, token_ids: np.ndarray, offsets: np.ndarray) -> Windows:
        """Build overlapping windows in which every token, and each text's EOS token, is a target exactly once."""
        context = self.architecture.context
        stride = self.architecture.stride
        lengths = np.diff(offsets)
        left_pad = context - stride + 1
        window_counts = lengths // stride + 1
        padded_offsets = lengths_to_offsets(left_pad + window_counts * stride)
        padded = np.full(padded_offsets[-1], len(self.class_of) - 1, np.int32)
        padded[concat_ranges(padded_offsets[:-1] + left_pad, lengths)] = token_ids
        text_of = owners(window_counts)
        starts = concat_ranges(0, window_counts) * stride
        spans = sliding_window_view(padded, context + 1)[
            padded_offsets[text_of] + starts
        ]
        return Windows(
            text_of,
            spans[:, :-1],
            spans[:, left_pad:],
            np.arange(stride) <= (lengths[text_of] - starts)[:, None],
        )

    def _passes(self, windows: Windows) -> Iterator[tuple]:
        """Run the forward pass in batches, yielding each batch and its activations in layer order."""
        stride = self.architecture.stride
        width = self.architecture.width
        mask = self.architecture.mask()
        embeddings, w_query, w_value, w_output = self.architecture.tensors(self.weights)
        batch_size = max(1, PREDICTIONS_PER_BATCH // stride)
        group_weights = _weights_by_group(w_output)
        for start in range(0, len(windows.inputs), batch_size):
            batch = windows.pick(slice(start, start + batch_size))
            embedding_ids = self.embedding_of.take(batch.inputs)
            x = embeddings.take(embedding_ids, axis=0)
            z = x[:, -stride:].reshape(-1, width)
            queries = (z @ w_query).reshape(-1, stride, width)
            attention = _clipped_exp(queries @ x.transpose(0, 2, 1))
            attention *= mask
            attention /= _row_sums(attention)
            attn_output = (attention @ x).reshape(-1, width)
            hidden = attn_output @ w_value
            hidden += z
            out = _read_out(
                hidden, self.class_of.take(batch.targets).ravel(), group_weights
            )
            yield batch, embedding_ids, x, z, queries, attention, attn_output, out

    def log_probabilities(self, windows: Windows) -> np.ndarray:
        """Return the natural log probability of each target token, with 0 for padding."""
        parts = []
        for *_, out in self._passes(windows):
            log_probs = np.log(out.odds.take(out.chosen) / _row_sums(out.odds).ravel())
            parts.append((log_probs[::2] + log_probs[1::2]).take(out.places))
        class_log_probs = np.concatenate(parts).reshape(windows.real.shape)
        return (class_log_probs + self.log_share.take(windows.targets)) * windows.real

    def loss_gradient(self, windows: Windows) -> np.ndarray:
        """Compute the gradient of the total negative log-likelihood with respect to ``weights``."""
        stride = self.architecture.stride
        width = self.architecture.width
        _, w_query, w_value, w_output = self.architecture.tensors(self.weights)
        gradient = np.zeros(len(self.weights))
        g_embeddings, g_query, g_value, g_output = self.architecture.tensors(gradient)
        group_weights_t = np.ascontiguousarray(_weights_by_group(w_output)[:, :-1].mT)
        g_by_group = _weights_by_group(g_output)
        g_embeddings_t = np.zeros(g_embeddings.T.shape, self.weights.dtype)
        for (
            batch,
            embedding_ids,
            x,
            z,
            queries,
            attention,
            attn_output,
            out,
        ) in self._passes(windows):
            d_logits = np.divide(out.odds, _row_sums(out.odds), out=out.odds).reshape(
                len(z), -1
            )
            d_logits.ravel()[out.chosen] -= 1
            d_logits[out.places[~batch.real.ravel()]] = 0
            g_by_group += [out.hidden[rows].T @ d_logits[rows] for rows in out.runs]
            d_hidden = np.concatenate(
                [
                    d_logits[rows] @ weights
                    for weights, rows in zip(group_weights_t, out.runs)
                ]
            )
            d_hidden = d_hidden.take(out.places, axis=0)
            g_value += attn_output.T @ d_hidden
            d_attn_output = (d_hidden @ w_value.T).reshape(-1, stride, width)
            d_scores = d_attn_output @ x.transpose(0, 2, 1)
            d_scores -= _row_sums(d_scores * attention)
            d_scores *= attention
            d_queries = (d_scores @ x).reshape(-1, width)
            g_query += z.T @ d_queries
            d_hidden += d_queries @ w_query.T
            d_x = attention.transpose(0, 2, 1) @ d_attn_output
            d_x += d_scores.transpose(0, 2, 1) @ queries
            d_x[:, -stride:] += d_hidden.reshape(-1, stride, width)
            for totals, updates in zip(g_embeddings_t, d_x.reshape(-1, width).T):
                np.add.at(totals, embedding_ids.ravel(), updates)
        g_embeddings += g_embeddings_t.T
        g_roots, g_output[1:] = np.split(g_by_group, 2, axis=2)
        g_output[0] = g_roots.sum(axis=0)
        return gradient
