"""A small causal self-attention language model in NumPy, cheap enough to train on a whole corpus.

Token embeddings pass through a single masked attention head with a learned bias for each pair of window positions.
A two-level hierarchical softmax then predicts the next token: first its group, then its slot within the group. Every
token seen in training has its own slot. Out-of-vocabulary (OOV) tokens share one extra slot and split its probability,
so all probabilities sum to one. Frequent tokens are in small groups, so most predictions evaluate only a few slots.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import pairwise

import numpy as np

from tillcast.llm.words import segment_sums

# Logits are base 2 because exp2 is the cheapest exponential, and are clipped to this limit so the result fits float32.
LOGIT_LIMIT = 60.0
NATS_PER_BIT = math.log(2)

TOKENS_PER_BATCH = 3584
ADAM_DECAYS, ADAM_EPSILON = (0.9, 0.99), 1e-2

NamedArrays = dict[str, np.ndarray]


@dataclass(frozen=True)
class Architecture:
    """Model dimensions. Unless ``group_sizes`` is set, there are ``groups`` groups of ``groups`` slots each.

    During scoring, each window reuses the last ``overlap`` tokens of the previous window as context.
    """

    width: int = 16
    window: int = 16
    overlap: int = 4
    groups: int = 32
    group_sizes: tuple[int, ...] = ()

    def __post_init__(self) -> None:
        if not 0 <= self.overlap < self.window or self.width < 2 or self.groups < 4:
            raise ValueError(
                "The overlap must be shorter than the window, the width above 1, and the groups above 3"
            )

    def with_room_for(self, counts: np.ndarray) -> Architecture:
        """Return a copy with one slot per observed token id, in descending frequency order, plus one OOV slot.

        A prediction evaluates every group and the slots of one group. The expected cost is lowest when the groups
        evenly split the sum of the square roots of the relative frequencies, and their number equals that sum.
        ``groups`` is a lower bound on the target number of groups.
        """
        smoothed = np.append(np.sort(counts[counts > 0])[::-1], 0) + 1
        sqrt_freqs = np.sqrt(smoothed / smoothed.sum())
        group_ids = (
            (sqrt_freqs.cumsum() - sqrt_freqs)
            / sqrt_freqs.sum()
            * max(self.groups, round(sqrt_freqs.sum()))
        )
        return replace(
            self,
            group_sizes=tuple(np.unique_counts(group_ids.astype(int)).counts.tolist()),
        )

    @cached_property
    def bounds(self) -> np.ndarray:
        """The start offset of each group, followed by the end offset of the last group."""
        return np.cumsum([0, *(self.group_sizes or [self.groups] * self.groups)])

    @cached_property
    def group_of(self) -> np.ndarray:
        """The group index of each slot, in the smallest integer dtype because it sorts fastest."""
        sizes = np.diff(self.bounds)
        return np.repeat(
            np.arange(len(sizes), dtype=np.min_scalar_type(len(sizes))), sizes
        )

    @property
    def slots(self) -> int:
        """The total number of slots across all groups."""
        return len(self.group_of)

    @property
    def shapes(self) -> dict[str, tuple[int, ...]]:
        """The shape of each parameter array."""
        projection_shape = (self.width, self.width)
        return {
            "token": (self.slots, self.width),
            "place": (self.window, self.window),
            "query": projection_shape,
            "value": projection_shape,
            "group": (len(self.bounds) - 1, self.width),
            "slot": (self.slots, self.width),
        }

    def views(self, flat: np.ndarray) -> NamedArrays:
        """Split a flat parameter or gradient vector into named array views."""
        ends = np.cumsum([math.prod(shape) for shape in self.shapes.values()])
        return {
            name: part.reshape(shape)
            for (name, shape), part in zip(self.shapes.items(), np.split(flat, ends))
        }


@dataclass(frozen=True)
class AttentionModel:
    """Model parameters, plus each token id's slot and the natural log of its probability within that slot."""

    architecture: Architecture
    slot_of: np.ndarray
    log_share: np.ndarray
    parameters: np.ndarray

    @property
    def end_id(self) -> int:
        """The end-of-sequence (EOS) id. It is the last id, and also serves as context for a text's first token."""
        return len(self.slot_of) - 1

    @classmethod
    def untrained(
        cls, counts: np.ndarray, architecture: Architecture, seed: int
    ) -> AttentionModel:
        """Initialize a model that predicts add-one smoothed unigram probabilities, regardless of context.

        Only an architecture from :meth:`Architecture.with_room_for` guarantees a distinct slot for every observed id.
        """
        smoothed = counts + 1.0
        rank = np.argsort(np.argsort(-counts, kind="stable"))
        token_slots = np.minimum(
            rank, min(np.count_nonzero(counts), architecture.slots - 1)
        )
        slot_counts = np.bincount(token_slots, smoothed, architecture.slots)

        num_params = sum(map(math.prod, architecture.shapes.values()))
        parameters = (
            np.random.default_rng(seed).normal(0, 0.1, num_params).astype(np.float32)
        )
        named_params = architecture.views(parameters)
        # Initialize the position bias so attention peaks at the previous token and halves with each step away from it.
        positions = np.arange(architecture.window)
        named_params["place"][:] = -np.abs(positions[:, None] - 1 - positions)
        slot_mass = np.maximum(slot_counts, 1e-6)
        group_mass = segment_sums(slot_mass, architecture.bounds)
        named_params["group"][:], named_params["slot"][:] = 0, 0
        named_params["group"][:, -1] = np.log2(group_mass / group_mass.sum())
        named_params["slot"][:, -1] = np.log2(
            slot_mass / group_mass[architecture.group_of]
        )
        return cls(
            architecture,
            token_slots.astype(np.int32),
            np.log(smoothed / slot_counts[token_slots]),
            parameters,
        )

    def trained_on(self, ids: np.ndarray, learning_rate: float) -> AttentionModel:
        """Return the model after one epoch of Adam over concatenated texts. Every token is a target exactly once."""
        window = self.architecture.window
        padded_slots = self._slots(ids, padding=-len(ids) % window)
        inputs = padded_slots[:-1].reshape(-1, window)
        targets = padded_slots[1:].reshape(-1, window)
        target_mask = (np.arange(targets.size) < len(ids)).reshape(-1, window)

        parameters = self.parameters.copy()
        gradient, *moments = np.zeros((3, len(parameters)), np.float32)
        named_params, named_gradient = map(
            self.architecture.views, (parameters, gradient)
        )
        shuffled = np.random.default_rng(len(ids)).permutation(len(inputs))
        for step, batch in enumerate(
            np.array_split(shuffled, math.ceil(inputs.size / TOKENS_PER_BATCH)), 1
        ):
            weights = ModelWeights(self.architecture, named_params)
            ForwardPass(
                weights, inputs[batch], targets[batch], target_mask[batch]
            ).backward(named_gradient)
            adam_step(parameters, gradient, moments, step, learning_rate)
        return replace(self, parameters=parameters)

    def log10_probabilities(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each text, given as token ids terminated by the EOS id.

        Texts are scored with a sliding window. The first window scores all its tokens and later windows only those
        after the overlap, so every token is scored once and attends only to earlier tokens of the same text.
        """
        window = self.architecture.window
        overlap = self.architecture.overlap
        windows_per_text = np.maximum(
            1, -((overlap - np.diff(offsets)) // (window - overlap))
        )
        window_offsets = np.append(0, windows_per_text.cumsum())
        window_index = np.arange(window_offsets[-1]) - np.repeat(
            window_offsets[:-1], windows_per_text
        )
        starts = np.repeat(offsets[:-1], windows_per_text) + window_index * (
            window - overlap
        )
        prefix_masks = np.tri(window + 1, window, -1, bool)
        target_mask = prefix_masks.take(
            np.repeat(offsets[1:], windows_per_text) - starts, axis=0, mode="clip"
        )
        target_mask[window_index > 0, :overlap] = False

        spans = np.lib.stride_tricks.sliding_window_view(
            self._slots(ids, padding=window), window + 1
        )
        weights = ModelWeights(
            self.architecture, self.architecture.views(self.parameters)
        )
        log_probs = np.empty(len(starts))
        for batch in np.array_split(
            np.arange(len(starts)), math.ceil(len(starts) * window / TOKENS_PER_BATCH)
        ):
            tokens = spans[starts[batch]]
            log_probs[batch] = ForwardPass(
                weights, tokens[:, :-1], tokens[:, 1:], target_mask[batch]
            ).log_probabilities()
        return (
            segment_sums(log_probs, window_offsets)
            + segment_sums(self.log_share.take(ids), offsets)
        ) / math.log(10)

    def _slots(self, ids: np.ndarray, padding: int) -> np.ndarray:
        """Map token ids to slots, with one EOS slot prepended and ``padding`` EOS slots appended."""
        return np.pad(
            self.slot_of.take(ids),
            (1, padding),
            constant_values=self.slot_of[self.end_id],
        )


def adam_step(
    parameters: np.ndarray,
    gradient: np.ndarray,
    moments: list[np.ndarray],
    step: int,
    learning_rate: float,
) -> None:
    """Apply one Adam update in place. ``moments`` holds the decayed sums of the gradients and squared gradients.

    Parameters far outnumber the tokens in a batch, so ``gradient`` is reused as a buffer for all intermediate results.
    """
    (beta1, beta2), (first_moment, second_moment) = ADAM_DECAYS, moments
    first_moment *= beta1
    first_moment += gradient
    second_moment *= beta2
    second_moment += np.square(gradient, out=gradient)
    np.sqrt(second_moment, out=gradient)
    gradient += ADAM_EPSILON / math.sqrt(1 - beta2)
    np.divide(first_moment, gradient, out=gradient)
    gradient *= (
        learning_rate
        * math.sqrt((1 - beta2**step) / (1 - beta2))
        * (1 - beta1)
        / (1 - beta1**step)
    )
    parameters -= gradient


class ModelWeights:
    """The ``named`` parameters, the causal ``mask`` including position biases, and both softmax levels' weights."""

    def __init__(self, architecture: Architecture, named_params: NamedArrays) -> None:
        self.named = named_params
        self.group_of = architecture.group_of
        self.mask = np.tril(np.exp2(named_params["place"]))
        self.groups = _SoftmaxWeights(
            named_params["group"], np.array([0, len(named_params["group"])])
        )
        self.slots = _SoftmaxWeights(named_params["slot"], architecture.bounds)


class ForwardPass:
    """Activations for a batch of windows of input slots. Only targets selected by ``target_mask`` are predicted."""

    def __init__(
        self,
        weights: ModelWeights,
        inputs: np.ndarray,
        targets: np.ndarray,
        target_mask: np.ndarray,
    ) -> None:
        positions = np.flatnonzero(target_mask)
        self._places = positions.take(
            np.argsort(weights.group_of.take(targets.take(positions)), kind="stable")
        )
        self._attention = _AttentionLayer(weights.named, weights.mask, inputs)
        self._choice = _HierarchicalSoftmax(
            weights,
            self._attention.output.take(self._places, axis=0),
            targets.take(self._places),
        )

    def log_probabilities(self) -> np.ndarray:
        """Return the natural log probability of each window's selected targets."""
        num_windows, window = self._attention.inputs.shape
        return np.bincount(
            self._places // window, self._choice.log_probabilities(), num_windows
        )

    def backward(self, gradient: NamedArrays) -> None:
        """Write the gradient of the total negative log-likelihood to ``gradient``. This overwrites the activations."""
        d_output = np.zeros_like(self._attention.output)
        d_output[self._places] = self._choice.backward(gradient)
        self._attention.backward(d_output, gradient)


class _AttentionLayer:
    """Embedding lookup and masked attention. With one head, the key projection is folded into the query projection."""

    def __init__(
        self, weights: NamedArrays, mask: np.ndarray, inputs: np.ndarray
    ) -> None:
        self.weights, self.inputs = weights, inputs
        self.embedded = weights["token"].take(inputs, axis=0)
        self.keys = _contiguous_transpose(self.embedded)
        self.queries = _matmul_windows(self.embedded, weights["query"])
        self.shares = _exp2_in_place(self.queries @ self.keys)
        self.shares *= mask
        self.shares /= _broadcast_row_sums(self.shares)
        self.context = self.shares @ self.embedded
        self.output = _flatten_windows(self.context) @ weights["value"]
        self.output += _flatten_windows(self.embedded)

    def backward(self, d_output: np.ndarray, gradient: NamedArrays) -> None:
        np.matmul(_flatten_windows(self.context).T, d_output, out=gradient["value"])
        d_embedded = d_output.reshape(self.embedded.shape)
        d_context = _matmul_windows(
            d_embedded, _contiguous_transpose(self.weights["value"])
        )
        d_scores = d_context @ self.keys
        d_scores -= _broadcast_row_sums(d_scores * self.shares)
        d_scores *= self.shares
        d_scores *= NATS_PER_BIT
        d_scores.sum(axis=0, out=gradient["place"])
        d_queries = d_scores @ self.embedded
        np.matmul(
            _flatten_windows(self.embedded).T,
            _flatten_windows(d_queries),
            out=gradient["query"],
        )

        d_embedded += self.shares.mT @ d_context
        d_embedded += d_scores.mT @ self.queries
        d_embedded += _matmul_windows(
            d_queries, _contiguous_transpose(self.weights["query"])
        )
        d_token = gradient["token"]
        flat_indices = (
            np.arange(d_token.size).reshape(d_token.shape).take(self.inputs, axis=0)
        )
        d_token[:] = np.bincount(
            flat_indices.ravel(), d_embedded.ravel(), d_token.size
        ).reshape(d_token.shape)


class _HierarchicalSoftmax:
    """Two-level softmax. Targets must be sorted by group."""

    def __init__(
        self, weights: ModelWeights, states: np.ndarray, targets: np.ndarray
    ) -> None:
        self.hidden = np.tanh(states, out=states)
        # The last hidden unit is fixed at 1, so its weights act as biases.
        self.hidden[:, -1] = 1
        target_groups = weights.group_of.take(targets)
        group_counts = np.bincount(target_groups, minlength=len(weights.slots.sizes))
        self.group = _SegmentedSoftmax(
            weights.groups, self.hidden, np.array([len(target_groups)]), target_groups
        )
        self.slot = _SegmentedSoftmax(weights.slots, self.hidden, group_counts, targets)

    def log_probabilities(self) -> np.ndarray:
        return np.log(self.group.probabilities()) + np.log(self.slot.probabilities())

    def backward(self, gradient: NamedArrays) -> np.ndarray:
        """Write this layer's parameter gradients and return the gradient with respect to the input states."""
        d_hidden = self.group.backward(gradient["group"])
        d_hidden += self.slot.backward(gradient["slot"])
        d_hidden *= 1 - self.hidden * self.hidden
        return d_hidden


class _SoftmaxWeights:
    """Softmax weights with one row per class, split at ``bounds`` into independently normalized segments."""

    def __init__(self, rows: np.ndarray, bounds: np.ndarray) -> None:
        self.rows = rows
        self.ends = bounds[1:]
        self.sizes = bounds[1:] - bounds[:-1]
        self.sets = [slice(*endpoints) for endpoints in pairwise(bounds.tolist())]
        self.columns = [_contiguous_transpose(rows[segment]) for segment in self.sets]
        self.ones = np.ones(len(rows), rows.dtype)


class _SegmentedSoftmax:
    """Per-segment softmax: the first ``segment_counts[0]`` hidden states use the first segment of classes, and so on.

    The exponentiated logits of all segments share one flat buffer, ``odds``, viewed as ``blocks`` of different shapes.
    """

    def __init__(
        self,
        weights: _SoftmaxWeights,
        hidden: np.ndarray,
        segment_counts: np.ndarray,
        targets: np.ndarray,
    ) -> None:
        self.options, self.hidden = weights, hidden
        row_ends = weights.sizes.repeat(segment_counts).cumsum()
        self.right = row_ends - weights.ends.repeat(segment_counts) + targets
        self.odds = np.empty(row_ends[-1], hidden.dtype)
        self.totals = np.empty(len(hidden), hidden.dtype)
        self.blocks, row, offset = [], 0, 0
        for segment, columns, count in zip(
            weights.sets, weights.columns, segment_counts.tolist()
        ):
            num_classes = columns.shape[1]
            row_slice = slice(row, row + count)
            block = self.odds[offset : offset + count * num_classes].reshape(
                count, num_classes
            )
            self.blocks.append(
                (segment, row_slice, np.matmul(hidden[row_slice], columns, block))
            )
            row, offset = row + count, offset + block.size
        _exp2_in_place(self.odds)
        for segment, row_slice, block in self.blocks:
            block.dot(weights.ones[segment], self.totals[row_slice])

    def probabilities(self) -> np.ndarray:
        return self.odds.take(self.right) / self.totals

    def backward(self, gradient: np.ndarray) -> np.ndarray:
        """Write the weight gradient and return the hidden state gradient.

        Normalization is applied on the hidden side, which is narrower than the logits.
        """
        self.odds[self.right] -= self.totals
        scale = (
            (NATS_PER_BIT / self.totals)
            .repeat(self.hidden.shape[1])
            .reshape(self.hidden.shape)
        )
        scaled_hidden = self.hidden * scale
        d_hidden = np.empty_like(self.hidden)
        for segment, row_slice, block in self.blocks:
            block.T.dot(scaled_hidden[row_slice], gradient[segment])
            block.dot(self.options.rows[segment], d_hidden[row_slice])
        d_hidden *= scale
        return d_hidden


def _exp2_in_place(logits: np.ndarray) -> np.ndarray:
    if logits.max() > LOGIT_LIMIT or logits.min() < -LOGIT_LIMIT:
        logits.clip(-LOGIT_LIMIT, LOGIT_LIMIT, out=logits)
    return np.exp2(logits, out=logits)


def _flatten_windows(windows: np.ndarray) -> np.ndarray:
    return windows.reshape(-1, windows.shape[-1])


def _matmul_windows(windows: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Multiply every window by the same square matrix in a single matmul."""
    return (_flatten_windows(windows) @ matrix).reshape(windows.shape)


def _contiguous_transpose(matrices: np.ndarray) -> np.ndarray:
    """Return a transposed copy, not a view: BLAS has no fast path for small matmuls with a transposed right operand."""
    return np.ascontiguousarray(matrices.mT)


def _broadcast_row_sums(matrices: np.ndarray) -> np.ndarray:
    """Return each row's sum, broadcast along the row. One matmul is much faster than reducing such a short axis."""
    return _matmul_windows(matrices, np.ones(matrices.shape[1:], matrices.dtype))
