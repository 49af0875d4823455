"""The cube method of balanced sampling (Deville and Tillé, 2004), with two balancing variables.

The inclusion probabilities form a point in the unit hypercube, and a sample is one of its vertices.
"""

import numpy as np

# The flight phase stops at this many undecided units, few enough to enumerate every rounding.
MAX_LANDING_UNITS = 12

# Landing-phase cost of a word-count error of one average document, relative to a document-count
# error of one.
_WORD_BALANCE_WEIGHT = 20


def _undecided_indices(probs: np.ndarray) -> np.ndarray:
    return np.flatnonzero((probs > 0) & (probs < 1))


def run_flight_phase(
    probs: np.ndarray,
    word_counts: np.ndarray,
    doc_counts: np.ndarray,
    rng: np.random.Generator,
) -> np.ndarray:
    """Move all but at most ``MAX_LANDING_UNITS`` inclusion probabilities to 0 or 1.

    Both totals and each unit's expected value are preserved. For any three units, the cross product
    of their balancing variables is a direction that changes neither total. A zero-mean random step
    along it to the boundary of the cube decides at least one of the three. Disjoint triples are
    updated in one vectorized step.
    """
    probs = probs.copy()
    while len(undecided := _undecided_indices(probs)) > MAX_LANDING_UNITS:
        num_triples = min(len(undecided) // 3, len(undecided) - MAX_LANDING_UNITS)
        triples = rng.permutation(undecided)[: 3 * num_triples].reshape(-1, 3)
        direction = np.cross(word_counts[triples], doc_counts[triples])
        is_collinear = ~direction.any(axis=1)
        direction[is_collinear] = np.cross(doc_counts[triples[is_collinear]], [0, 0, 1])
        current = probs[triples]
        with np.errstate(divide="ignore"):
            forward = (
                np.where(direction > 0, 1 - current, current) / abs(direction)
            ).min(axis=1)
            backward = (
                np.where(direction > 0, current, 1 - current) / abs(direction)
            ).min(axis=1)
        step = np.where(
            rng.random(num_triples) * (forward + backward) < backward,
            forward,
            -backward,
        )
        updated = current + step[:, None] * direction
        probs[triples] = np.where(
            abs(updated - updated.round()) < 1e-11, updated.round(), updated
        )
    return probs


def run_landing_phase(
    probs: np.ndarray,
    word_counts: np.ndarray,
    doc_counts: np.ndarray,
    rng: np.random.Generator,
) -> np.ndarray:
    """Round the probabilities left by the flight phase, minimizing the error in the totals."""
    probs, undecided = probs.copy(), rng.permutation(_undecided_indices(probs))
    if len(undecided):
        word_counts = word_counts[undecided]
        doc_counts = doc_counts[undecided]
        vertices = (
            np.arange(1 << len(undecided))[:, None] >> np.arange(len(undecided)) & 1
        )
        deltas = vertices - probs[undecided]
        word_error = deltas @ word_counts * doc_counts.sum() / max(word_counts.sum(), 1)
        best_idx = np.hypot(
            _WORD_BALANCE_WEIGHT * word_error, deltas @ doc_counts
        ).argmin()
        probs[undecided] = vertices[best_idx]
    return probs
