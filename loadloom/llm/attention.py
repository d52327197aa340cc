"""A small causal self-attention network over subword ids, implemented in NumPy.

Each position attends to itself and earlier positions, and predicts the next subword with a class-factored
softmax: the network predicts a probability for each subword class, and :class:`SubwordClasses` distributes
it among the class's members. This gives an exact distribution over the full vocabulary at the
cost of a softmax over the classes, which makes it cheap enough to train on a whole corpus.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from types import SimpleNamespace

import numpy as np

from loadloom.llm.subword_classes import SubwordClasses

# Clip logits to this magnitude so that softmax is numerically stable without subtracting the maximum.
LOGIT_LIMIT = 30.0


@dataclass(frozen=True)
class Architecture:
    """Network dimensions.

    A window has ``context`` subwords; during scoring, the first ``overlap`` serve only as context.
    By default, each subword seen in training has its own embedding and unseen subwords share one. If ``embedded``
    is set, only that many of the most frequent subwords get their own embedding.
    """

    context: int = 32
    overlap: int = 8
    width: int = 16
    classes: int = 32
    embedded: int | None = None
    windows_per_batch: int = 64

    def __post_init__(self):
        if not 0 <= self.overlap < self.context:
            raise ValueError("The overlap must be shorter than the context")

    def shapes(self) -> dict[str, tuple[int, ...]]:
        """Return the shape of each weight array, ordered as in the flat weight vector."""
        projection_shape = (self.width, self.width)
        return {
            "embedding": (self.embedded + 1, self.width),
            "position": (self.context, self.width),
            "query": projection_shape,
            "key": projection_shape,
            "value": projection_shape,
            "output": (self.width, self.classes),
            "bias": (self.classes,),
        }

    def named(self, flat: np.ndarray) -> SimpleNamespace:
        """Split a flat weight or gradient vector into named array views."""
        shapes = self.shapes()
        parts = np.split(
            flat, np.cumsum([math.prod(shape) for shape in shapes.values()])
        )
        return SimpleNamespace(
            **{
                name: part.reshape(shape)
                for (name, shape), part in zip(shapes.items(), parts)
            }
        )


@dataclass(frozen=True)
class WindowBatch:
    """A batch of windows. ``targets`` omits context-only positions, and ``counted`` is the loss mask."""

    inputs: np.ndarray
    targets: np.ndarray
    counted: np.ndarray
    texts: np.ndarray


def iter_window_batches(
    ids: np.ndarray,
    offsets: np.ndarray,
    arch: Architecture,
    rng: np.random.Generator | None = None,
) -> Iterator[WindowBatch]:
    """Yield window batches in which each subword is an unmasked target exactly once, shuffled if ``rng`` is given.

    Each text must end with the end-of-text token, which is also the first input of the next text.
    Positions that extend into the next text are masked, so texts do not affect each other.
    """
    if not len(ids):
        return
    stride = arch.context - arch.overlap
    window_counts = np.maximum(1, -((arch.overlap - np.diff(offsets)) // stride))
    text_idx = np.repeat(np.arange(len(window_counts)), window_counts)
    window_idx = (
        np.arange(len(text_idx)) - (np.cumsum(window_counts) - window_counts)[text_idx]
    )
    starts = offsets[text_idx] + window_idx * stride
    lengths = np.minimum(offsets[text_idx + 1] - starts, arch.context)
    padded_ids = np.concatenate([ids[-1:], ids, np.zeros(arch.context, ids.dtype)])
    windows = np.lib.stride_tricks.sliding_window_view(padded_ids, arch.context + 1)
    length_masks = np.tri(arch.context + 1, arch.context, -1, dtype=bool)
    overlaps = np.where(window_idx, arch.overlap, 0)
    for overlap in sorted({0, arch.overlap}):
        order = np.flatnonzero(overlaps == overlap)
        order = order if rng is None else rng.permutation(order)
        for batch_start in range(0, len(order), arch.windows_per_batch):
            batch_idx = order[batch_start : batch_start + arch.windows_per_batch]
            subwords = windows[starts[batch_idx]]
            inputs = subwords[:, :-1].astype(np.intp)
            targets = subwords[:, overlap + 1 :].astype(np.intp)
            yield WindowBatch(
                inputs,
                targets,
                length_masks[lengths[batch_idx], overlap:],
                text_idx[batch_idx],
            )


def _clipped_exp(logits: np.ndarray) -> np.ndarray:
    return np.exp(np.clip(logits, -LOGIT_LIMIT, LOGIT_LIMIT, out=logits), out=logits)


def _flatten_windows(values: np.ndarray) -> np.ndarray:
    """Flatten a batch of windows into a matrix with one row per position."""
    return values.reshape(-1, values.shape[-1])


def _row_sums(values: np.ndarray) -> np.ndarray:
    """Sum over the last axis with a matrix product, which is several times faster than ``sum`` for a short axis."""
    return (_flatten_windows(values) @ np.ones(values.shape[-1], values.dtype)).reshape(
        *values.shape[:-1], 1
    )


@dataclass(frozen=True)
class AttentionModel:
    """A network's architecture, flat ``weights`` vector and ``subwords`` vocabulary."""

    sizes: Architecture
    weights: np.ndarray
    subwords: SubwordClasses

    @classmethod
    def untrained(
        cls, subword_counts: np.ndarray, arch: Architecture, seed: int
    ) -> "AttentionModel":
        """Initialise a model that approximates the unigram distribution regardless of context."""
        if arch.embedded is None:
            arch = replace(arch, embedded=int(np.count_nonzero(subword_counts)))
        subwords = SubwordClasses.by_frequency(
            subword_counts, arch.classes, arch.embedded
        )
        n_params = sum(math.prod(shape) for shape in arch.shapes().values())
        weights = (
            np.random.default_rng(seed).normal(0, 0.1, n_params).astype(np.float32)
        )
        class_priors = np.bincount(subwords.class_of, subwords.frequency, arch.classes)
        arch.named(weights).bias[:] = np.log(
            np.maximum(class_priors, math.exp(-LOGIT_LIMIT))
        )
        return cls(arch, weights, subwords)

    def log10_probabilities(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute the log10 probability of each text delimited by ``offsets``, using overlapping windows."""
        network = Network(self)
        totals = np.zeros(len(offsets) - 1)
        for batch in iter_window_batches(ids, offsets, self.sizes):
            previous_ids = batch.inputs[:, -batch.targets.shape[1] :]
            log_probs = np.log(network.forward(batch)) + self.subwords.log_shares(
                previous_ids, batch.targets
            )
            np.add.at(totals, batch.texts, _row_sums(log_probs * batch.counted).ravel())
        return totals / math.log(10)

    def trained_on(
        self, ids: np.ndarray, offsets: np.ndarray, learning_rate: float, seed: int
    ) -> "AttentionModel":
        """Return a copy of the model trained for one Adagrad epoch on non-overlapping windows.

        The projections use a lower learning rate to keep attention from collapsing onto one position too early.
        """
        model = replace(self, weights=self.weights.copy())
        rates = np.full_like(self.weights, learning_rate)
        for name in ("query", "key", "value"):
            getattr(self.sizes.named(rates), name)[:] /= self.sizes.width
        network = Network(model)
        sum_sq = np.ones_like(model.weights)
        embedding = network.weights.embedding
        embedding_sum_sq = self.sizes.named(sum_sq).embedding
        dense_slice = slice(embedding.size, None)
        for batch in iter_window_batches(
            ids, offsets, replace(self.sizes, overlap=0), np.random.default_rng(seed)
        ):
            network.forward(batch)
            gradient = network.backward(batch)[dense_slice]
            sum_sq[dense_slice] += np.square(gradient)
            model.weights[dense_slice] -= rates[dense_slice] * (
                gradient / np.sqrt(sum_sq[dense_slice])
            )
            # Only this batch's embeddings have a gradient, so a sparse update avoids scaling with vocabulary size.
            rows = network.used_rows
            gradient = network.gradient.embedding.take(rows, axis=0)
            embedding_sum_sq[rows] = row_sum_sq = embedding_sum_sq.take(
                rows, axis=0
            ) + np.square(gradient)
            embedding[rows] = embedding.take(rows, axis=0) - learning_rate * (
                gradient / np.sqrt(row_sum_sq)
            )
        return model


class Network:
    """Forward and backward passes over window batches. ``backward`` uses activations cached by the last ``forward``."""

    def __init__(self, model: AttentionModel):
        self.model = model
        self.weights = model.sizes.named(model.weights)
        self.flat_gradient = np.zeros_like(model.weights)
        self.gradient = model.sizes.named(self.flat_gradient)
        self.cells = np.arange(self.weights.embedding.size).reshape(
            self.weights.embedding.shape
        )
        self.causal_mask = np.tri(model.sizes.context, dtype=model.weights.dtype)
        self.used_rows = np.zeros(0, np.intp)

    def forward(self, batch: WindowBatch) -> np.ndarray:
        """Return the predicted probability of each target's class.

        The key projection is fused into the queries, and the value projection is applied after the weighted sum.
        This is equivalent to projecting every input, but avoids projecting context-only positions.
        """
        weights = self.weights
        n_targets = batch.targets.shape[1]
        self.rows = self.model.subwords.row_of.take(batch.inputs)
        self.inputs = weights.embedding.take(self.rows, axis=0)
        self.inputs += weights.position
        query_inputs = _flatten_windows(self.inputs[:, -n_targets:])
        self.queries = (query_inputs @ (weights.query @ weights.key.T)).reshape(
            *batch.targets.shape, -1
        )

        self.transposed = self.inputs.mT.copy()
        self.attention = _clipped_exp(self.queries @ self.transposed)
        self.attention *= self.causal_mask[-n_targets:]
        self.attention_scale = 1 / _row_sums(self.attention)
        self.attended = self.attention @ self.inputs
        self.attended *= self.attention_scale

        self.hidden = _flatten_windows(self.attended) @ weights.value
        self.hidden += query_inputs
        logits = self.hidden.reshape(self.queries.shape) @ weights.output
        logits += np.tile(weights.bias, (n_targets, 1))
        self.odds = _clipped_exp(logits)
        self.odds_total = _row_sums(self.odds).ravel()
        row_starts = np.arange(0, logits.size, len(weights.bias))
        self.wanted = (
            row_starts + self.model.subwords.class_of.take(batch.targets).ravel()
        )
        return (self.odds.take(self.wanted) / self.odds_total).reshape(
            batch.targets.shape
        )

    def backward(self, batch: WindowBatch) -> np.ndarray:
        """Return the flat gradient of the unmasked targets' negative log-likelihood. Windows must not overlap."""
        weights, gradient = self.weights, self.gradient
        d_logits = self.odds
        d_logits.ravel()[self.wanted] -= self.odds_total
        d_logits *= (batch.counted / self.odds_total.reshape(batch.counted.shape))[
            ..., None
        ]
        gradient.bias[:] = d_logits.sum(axis=0).sum(axis=0)
        gradient.output[:] = self.hidden.T @ _flatten_windows(d_logits)
        d_inputs = d_logits @ weights.output.T.copy()

        gradient.value[:] = _flatten_windows(self.attended).T @ _flatten_windows(
            d_inputs
        )
        d_attended = (_flatten_windows(d_inputs) @ weights.value.T.copy()).reshape(
            d_inputs.shape
        )
        d_attended *= self.attention_scale
        d_scores = d_attended @ self.transposed
        d_scores -= _row_sums(d_attended * self.attended)
        d_scores *= self.attention

        d_queries = _flatten_windows(d_scores @ self.inputs)
        d_query_key = _flatten_windows(self.inputs).T @ d_queries
        gradient.query[:], gradient.key[:] = (
            d_query_key @ weights.key,
            d_query_key.T @ weights.query,
        )
        d_inputs += self.attention.mT @ d_attended
        d_inputs += d_scores.mT @ self.queries
        d_inputs += (d_queries @ (weights.key @ weights.query.T)).reshape(
            d_inputs.shape
        )

        gradient.position[:] = d_inputs.sum(axis=0)
        gradient.embedding[self.used_rows] = 0
        is_used = np.zeros(len(gradient.embedding), bool)
        is_used[self.rows] = True
        self.used_rows = np.flatnonzero(is_used)
        np.add.at(
            gradient.embedding.ravel(),
            self.cells.take(self.rows, axis=0).ravel(),
            d_inputs.ravel(),
        )
        return self.flat_gradient
