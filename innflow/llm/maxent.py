"""Numerical routines for a hashed maximum-entropy model with a class-factored softmax.

Each output is a (class, member) pair: P(output | history) = P(class | history) * P(member |
class, history). Additional levels group the classes recursively. Each factor's logits are its log
prior plus one weight row per feature. Features are hashed to rows, so the model size is independent
of the corpus and each token accesses only a few short rows.

An output may represent many words. These are predicted by a hierarchical softmax: a binary tree
with one leaf per word, whose internal nodes are two-way softmaxes over the same features.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from innflow.llm.words import enumerate_groups, counts_to_offsets

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MINIBATCH = 2048

# Gradients are accumulated in blocks of this many rows so that they stay in the CPU cache.
_BLOCK_ROWS = 1024
_HASHES_AT_ONCE = 1 << 13
_CACHE_LINE_BYTES = 128

# Rows used at most this many times in a minibatch (nearly all of them) need no zero padding.
_SINGLE_TURNS = 4

# Initial usage count for each row, which damps its first updates.
_WARM_START = 400

# Trees with at most this many leaves cache all their paths, at about 100 bytes per leaf.
_KEPT_LEAVES = 300_000
_LEAVES_AT_ONCE = 1 << 14

# An internal node on a path: its id (negated if the path branches left) and its prior log odds.
_FORK = np.dtype([("way", np.int32), ("prior", np.float32)])

# Feature hashes, indexed by context and then by token.
type Features = np.ndarray | Sequence[np.ndarray]


@dataclass(frozen=True)
class ModelShape:
    """Dimensions of ``levels`` softmaxes of even ``width``, each with ``2 ** hash_bits`` rows.

    ``contexts`` lists each feature's lookback distances: (1, 2) is a trigram and (2,) a skip-gram.
    """

    width: int = 32
    levels: int = 2
    hash_bits: int = 15
    contexts: tuple[tuple[int, ...], ...] = ((1,), (1, 2), (2,), (3,))

    @property
    def outputs(self) -> int:
        return self.width**self.levels

    def zeros(self) -> np.ndarray:
        return np.zeros((self.levels, 1 << self.hash_bits, self.width), np.float32)

    def features(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Hash each token's contexts without crossing the text boundaries given by ``lengths``."""
        symbols = symbols.astype(np.uint64) + 1
        starts = counts_to_offsets(lengths)
        hashes = np.empty((len(self.contexts), len(symbols)), np.uint64)
        for context_idx, distances in enumerate(self.contexts):
            hashes[context_idx] = (context_idx + 1) << 32
            for distance in distances:
                text_idx, position = enumerate_groups(np.minimum(lengths, distance))
                lagged = np.roll(symbols, distance)
                lagged[starts[text_idx] + position] = 0
                hashes[context_idx] += lagged
                hashes[context_idx] *= _MULTIPLIER
        return hashes


class _SoftmaxLevel:
    """One level of the factored softmax, with a softmax over the members of each parent class."""

    def __init__(
        self, shape: ModelShape, level: int, masses: np.ndarray, weights: np.ndarray
    ):
        self._shape, self._weights = shape, weights
        outputs_per_member = shape.width ** (shape.levels - level - 1)
        member_ids = np.arange(shape.outputs) // outputs_per_member
        self._classes, self._members = np.divmod(member_ids, shape.width)
        member_masses = masses.reshape(-1, shape.width, outputs_per_member).sum(axis=2)
        priors = (member_masses / member_masses.sum(axis=1, keepdims=True)).astype(
            np.float32
        )
        self._log_priors = np.log(priors)
        self._step_scales = 1 / np.sqrt(priors + 1e-3)
        self._seen = np.full(len(weights), _WARM_START, np.float64)

    def rows(self, features: Features, outputs: np.ndarray) -> np.ndarray:
        """Return the weight row index per feature and token, in the smallest dtype that fits."""
        rows = np.empty(
            (len(features), len(outputs)), np.min_scalar_type(len(self._weights) - 1)
        )
        for batch in _minibatch_slices(len(outputs), _HASHES_AT_ONCE):
            classes = self._classes.take(outputs[batch]).view(np.uint64)
            for feature, feature_rows in zip(features, rows[:, batch], strict=True):
                hashes = feature[batch] + classes
                hashes *= _MULTIPLIER
                hashes >>= 64 - self._shape.hash_bits
                feature_rows[:] = hashes
        return rows

    def _predict(self, rows: np.ndarray, outputs: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each token's class, exponentiated logits, their sum and its flat target index."""
        classes = self._classes.take(outputs)
        logits = self._log_priors.take(classes, axis=0)
        for feature_rows in rows:
            logits += self._weights.take(feature_rows, axis=0)
        exp_logits = np.exp(logits.clip(-60, 20, out=logits), out=logits)
        target_idx = np.arange(
            0, exp_logits.size, self._shape.width
        ) + self._members.take(outputs)
        return classes, exp_logits, np.einsum("ij->i", exp_logits), target_idx

    def probabilities(self, rows: np.ndarray, outputs: np.ndarray) -> np.ndarray:
        _, exp_logits, sums, target_idx = self._predict(rows, outputs)
        return exp_logits.take(target_idx) / sums

    def step(self, rows: np.ndarray, outputs: np.ndarray, rate: float) -> None:
        """Take one gradient step, with a step size that decays with each row's usage count."""
        classes, gradient, sums, target_idx = self._predict(rows, outputs)
        gradient /= sums[:, None]
        gradient.ravel()[target_idx] -= 1
        gradient *= self._step_scales.take(classes, axis=0)
        unique_rows, counts, rounds = _group_tokens_by_row(rows)
        self._seen[unique_rows] = total_counts = self._seen.take(unique_rows) + counts
        # The second term prevents overshooting when one row dominates a minibatch.
        steps = -1 / (np.sqrt(total_counts) / rate + counts * len(rows))
        _apply_row_gradients(
            self._weights,
            unique_rows,
            counts,
            steps.astype(np.float32),
            rounds,
            gradient,
        )

    def descend(
        self, features: Features, outputs: np.ndarray, order: np.ndarray, rate: float
    ) -> None:
        """Take one gradient step per minibatch, visiting the tokens in the given ``order``."""
        rows = self.rows(features, outputs)
        shuffled = outputs.take(order)
        for feature_rows in rows:
            feature_rows[:] = feature_rows.take(order)
        for batch in _minibatch_slices(len(outputs)):
            self.step(rows[:, batch].copy(), shuffled[batch], rate)


def _stable_argsort(values: np.ndarray) -> np.ndarray:
    """Argsort non-negative integers 16 bits at a time, so that NumPy uses radix sort."""
    max_value = int(values.max())
    order = values.astype(np.uint16 if max_value >> 8 else np.uint8).argsort(
        kind="stable"
    )
    return (
        order.take(_stable_argsort(values.take(order) >> 16))
        if max_value >> 16
        else order
    )


def _group_tokens_by_row(
    rows: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return a minibatch's distinct rows (most used first), their usage counts and their tokens.

    Tokens are arranged in rounds: round n holds the n-th token of every row that has one. Later
    rounds involve few rows, so several share one array, padded with -1 where a row has no token.
    """
    order = _stable_argsort(rows.ravel())
    sorted_rows = rows.take(order)
    tokens = order - order // rows.shape[1] * rows.shape[1]
    bounds = np.flatnonzero(
        np.concatenate([[True], sorted_rows[1:] != sorted_rows[:-1], [True]])
    )
    counts = bounds[1:] - bounds[:-1]
    by_count_desc = _stable_argsort(counts.max() - counts)
    starts = bounds.take(by_count_desc)
    counts = counts.take(by_count_desc)
    rounds, round_idx, n_active = [], 0, len(counts)
    while n_active := np.count_nonzero(counts[:n_active] > round_idx):
        if round_idx < _SINGLE_TURNS:
            round_tokens = tokens[round_idx:].take(starts[None, :n_active])
        else:
            round_range = np.arange(round_idx, 2 * round_idx)[:, None]
            round_tokens = tokens.take(starts[:n_active] + round_range, mode="clip")
            round_tokens[round_range >= counts[:n_active]] = -1
        rounds.append(round_tokens)
        round_idx += len(round_tokens)
    return sorted_rows.take(starts).astype(np.int64), counts, rounds


def _apply_row_gradients(
    weights: np.ndarray,
    rows: np.ndarray,
    counts: np.ndarray,
    steps: np.ndarray,
    rounds: list[np.ndarray],
    gradient: np.ndarray,
) -> None:
    """Add each token's gradient to its rows in order, scaled by the row's step size.

    Each block of rows is read once, updated for all rounds and written once. This is much faster
    than scattering updates to individual weights.
    """
    gradient = np.vstack([gradient, np.zeros_like(gradient[0])])
    row_view = weights.view(f"V{weights[0].nbytes}").ravel()
    for block_slice in _minibatch_slices(len(rows), _BLOCK_ROWS):
        block = weights.take(rows[block_slice], axis=0)
        scales = steps[block_slice].repeat(weights.shape[1]).reshape(block.shape)
        rounds_left = int(counts[block_slice.start])
        for round_tokens in rounds:
            _add_scaled_gradients(
                block, gradient.take(round_tokens[:, block_slice], axis=0), scales
            )
            if (rounds_left := rounds_left - len(round_tokens)) <= 0:
                break
        row_view.put(rows[block_slice], block.view(row_view.dtype))


def _add_scaled_gradients(
    block: np.ndarray, gradients: np.ndarray, scales: np.ndarray
) -> None:
    """Add one or more rounds of scaled ``gradients`` to the leading block rows that they cover."""
    active_rows = block[: gradients.shape[1]]
    first_round = gradients[0]
    gradients *= scales[None, : len(active_rows)]
    if len(gradients) == 1:
        active_rows += first_round
    else:
        first_round += active_rows
        gradients.sum(axis=0, out=active_rows)


class FactoredSoftmax:
    """Class-factored softmax with output priors ``masses``. Zero ``weights`` predict the prior."""

    def __init__(self, shape: ModelShape, masses: np.ndarray, weights: np.ndarray):
        self.weights = weights
        self._factors = [
            _SoftmaxLevel(shape, level, masses, w) for level, w in enumerate(weights)
        ]

    def log10_probabilities(
        self, features: Features, outputs: np.ndarray
    ) -> np.ndarray:
        probabilities = np.ones(len(outputs))
        for factor in self._factors:
            rows = factor.rows(features, outputs)
            for batch in _minibatch_slices(len(outputs)):
                probabilities[batch] *= factor.probabilities(
                    rows[:, batch], outputs[batch]
                )
        return np.log10(probabilities)

    def descend(self, features: Features, outputs: np.ndarray, rate: float) -> None:
        """Update the weights in one shuffled pass over the tokens."""
        order = np.random.default_rng(len(outputs)).permutation(len(outputs))
        for factor in self._factors:
            factor.descend(features, outputs, order, rate)


class WordTrees:
    """One binary tree per output, built from runs of ``run_lengths`` words of equal mass.

    Runs are sorted by ``outputs``, and leaves are numbered in that order. Internal nodes are
    computed from the runs on demand, so trees of any size use little memory.
    """

    def __init__(
        self, outputs: np.ndarray, masses: np.ndarray, run_lengths: np.ndarray
    ):
        self.firsts = counts_to_offsets(
            np.bincount(outputs, run_lengths).astype(np.int64)
        )
        self._run_starts = counts_to_offsets(run_lengths).astype(np.float64)
        self._mass_before = np.append(0, np.cumsum(masses * run_lengths))

    def outputs(self, leaves: np.ndarray) -> np.ndarray:
        return self.firsts.searchsorted(leaves, "right") - 1

    def paths(self, leaves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each leaf's depth and the internal nodes on its path, concatenated by leaf."""
        outputs = self.outputs(leaves)
        offsets = self.firsts[outputs] - 1
        low = np.ones_like(offsets)
        high = self.firsts[outputs + 1] - offsets
        active, levels = np.arange(len(leaves)), []
        while not levels or len(active):
            is_internal = high - low > 1
            active = active[is_internal]
            low = low[is_internal]
            high = high[is_internal]
            # Split at the geometric mean of the ranks to keep the paths of frequent words short.
            split = np.maximum((np.sqrt(low) * np.sqrt(high)).astype(np.int64), low + 1)
            bounds = offsets[active] + np.stack([low, split, high])
            left, right = np.diff(
                np.interp(bounds, self._run_starts, self._mass_before), axis=0
            )
            goes_right = leaves[active] >= bounds[1]
            nodes = np.empty(len(active), _FORK)
            nodes["way"], nodes["prior"] = np.where(goes_right, split, -split), np.log(
                right / left
            )
            levels.append((active, nodes))
            low = np.where(goes_right, split, low)
            high = np.where(goes_right, high, split)
        leaf_idx, nodes = map(np.concatenate, zip(*levels, strict=True))
        order = np.argsort(leaf_idx, kind="stable")
        return np.bincount(leaf_idx, minlength=len(leaves)), nodes.take(order)

    def shared_paths(self, leaves: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return indices into a set of distinct leaves, and the set's ``outputs`` and ``paths``."""
        if self.firsts[-1] <= _KEPT_LEAVES:
            return leaves, *self._all_paths
        distinct, codes = np.unique(leaves, return_inverse=True)
        return codes, *self._outputs_and_paths(distinct)

    @cached_property
    def _all_paths(self) -> tuple[np.ndarray, ...]:
        return self._outputs_and_paths(np.arange(self.firsts[-1]))

    def _outputs_and_paths(self, leaves: np.ndarray) -> tuple[np.ndarray, ...]:
        chunks = np.array_split(leaves, len(leaves) // _LEAVES_AT_ONCE + 1)
        return self.outputs(leaves), *map(
            np.concatenate, zip(*map(self.paths, chunks), strict=True)
        )


class TreeSoftmax:
    """Hierarchical softmax over each output's words. Zero ``weights`` predict the prior."""

    def __init__(self, trees: WordTrees, weights: np.ndarray):
        self._trees = trees
        self._weights = weights.ravel()
        self._bits = weights.size.bit_length() - 1

    @cached_property
    def _state(self) -> np.ndarray:
        """Weights (real part) and usage counts (imaginary part), so one lookup fetches both."""
        return self._weights + np.complex64(_WARM_START * 1j)

    def _visits(
        self, features: np.ndarray, leaves: np.ndarray, order: np.ndarray
    ) -> Iterator:
        """Yield each minibatch's tokens with non-empty paths, and the nodes on those paths.

        Each node is given by its token index, weight indices, prior log odds and branch sign.
        """
        codes, outputs, depths, paths = self._trees.shared_paths(leaves)
        nonempty_idx = np.flatnonzero((depths > 0).take(codes).take(order))
        bounds = nonempty_idx.searchsorted(
            np.arange(0, len(order) + _MINIBATCH, _MINIBATCH)
        )
        order = order.take(nonempty_idx)
        codes = codes.take(order)
        ends = depths.cumsum().take(codes)
        depths = depths.take(codes)
        hashes = features.take(order, axis=1)
        hashes += outputs.take(codes).view(np.uint64)
        hashes *= _MULTIPLIER
        hashes >>= 64 - self._bits
        for batch in map(slice, bounds[:-1], bounds[1:]):
            batch_depths = depths[batch]
            tokens = np.arange(len(batch_depths)).repeat(batch_depths)
            nodes = paths.take(
                (ends[batch] - batch_depths.cumsum()).take(tokens)
                + np.arange(len(tokens))
            )
            signed_ids = nodes["way"].astype(np.int64)
            weight_idx = hashes[:, batch].view(np.int64).take(tokens, axis=1)
            weight_idx += abs(signed_ids)
            weight_idx &= (1 << self._bits) - 1
            yield order[batch], tokens, weight_idx, nodes["prior"], np.sign(
                signed_ids
            ).astype(np.float32)

    def log10_lifts(self, features: np.ndarray, leaves: np.ndarray) -> np.ndarray:
        """Return log10 of P(word | output, history) / P(word | output) for each token."""
        lifts = np.zeros(len(leaves))
        order = np.arange(len(leaves))
        for batch, tokens, weight_idx, prior, signs in self._visits(
            features, leaves, order
        ):
            logits = (prior + self._weights.take(weight_idx).sum(axis=0)).clip(-60, 60)
            gains = np.log10(1 + np.exp(-signs * prior)) - np.log10(
                1 + np.exp(-signs * logits)
            )
            lifts[batch] = np.bincount(tokens, gains, len(batch))
        return lifts

    def descend(self, features: np.ndarray, leaves: np.ndarray, rate: float) -> None:
        """Update the weights in one shuffled pass, with step sizes as in ``_SoftmaxLevel``."""
        order = np.random.default_rng(len(leaves)).permutation(len(leaves))
        state = self._state
        for _, _, weight_idx, prior, signs in self._visits(features, leaves, order):
            previous = state.take(weight_idx)
            np.add.at(state.imag, weight_idx.ravel(), np.float32(1))
            counts = state.take(weight_idx).imag.copy()
            logits = (prior + previous.sum(axis=0).real).clip(-60, 60)
            errors = signs / (1 + np.exp(signs * logits))
            steps = errors / (
                np.sqrt(counts) / np.float32(rate)
                + (counts - previous.imag) * len(weight_idx)
            )
            np.add.at(state.real, weight_idx.ravel(), steps.ravel())
        self._weights[:] = state.real


def aligned_copy(weights: np.ndarray) -> np.ndarray:
    """Return a cache-line-aligned copy, so each weight row spans as few cache lines as possible."""
    buffer = np.empty(weights.nbytes + _CACHE_LINE_BYTES, np.uint8)
    copy = np.ndarray(
        weights.shape, np.float32, buffer, -buffer.ctypes.data % _CACHE_LINE_BYTES
    )
    copy[:] = weights
    return copy


def _minibatch_slices(items: int, size: int = _MINIBATCH) -> list[slice]:
    return [slice(start, start + size) for start in range(0, items, size)]
