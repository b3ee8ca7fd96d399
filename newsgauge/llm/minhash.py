"""MinHash signatures, Bayesian candidate pruning and exact Jaccard similarity within one task."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from newsgauge.llm.arrays import ragged_indices, mix64, run_offsets

N_HASHES = 240
# Upper bound on the probability that a pair exactly at the threshold shares no LSH band.
BAND_MISS_PROBABILITY = 1e-5
# Number of hash comparisons between posterior checks.
STEP = 24
# Number of shingles per chunk when computing exact intersection sizes.
CHUNK_SIZE = 2048

_MULTIPLIERS = mix64(np.arange(1, N_HASHES + 1, dtype=np.uint64)).astype(np.uint32) | 1


@dataclass(frozen=True)
class MinHash:
    """MinHash signatures for finding sets with a Jaccard similarity of at least ``threshold``.

    A pair is pruned when its posterior probability of reaching the threshold is below ``tolerance``
    (Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast Similarity Search",
    2012). For pairs exactly at the threshold, the false negative rate is about ten times that.
    """

    threshold: float
    tolerance: float

    @cached_property
    def band_size(self) -> int:
        """The largest band size whose miss probability is within ``BAND_MISS_PROBABILITY``."""
        sizes = range(1, STEP + 1)
        miss_probs = {
            size: (1 - self.threshold**size) ** (N_HASHES // size) for size in sizes
        }
        return max(
            (size for size in sizes if miss_probs[size] <= BAND_MISS_PROBABILITY),
            default=1,
        )

    @cached_property
    def value_type(self) -> np.dtype:
        """The smallest dtype that gives a band 48 bits. Values are truncated to their low bytes."""
        return np.dtype(
            f"<u{1 if self.band_size >= 6 else 2 if self.band_size >= 3 else 4}"
        )

    def sketch(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute a signature of ``N_HASHES`` values for each set.

        The hashes must be well mixed, and every set must be non-empty.
        """
        # Force values to be odd, because zero would be the minimum under every multiplier.
        elements = hashes.astype(np.uint32) | 1
        permuted = np.empty_like(elements)
        minima = [
            np.minimum.reduceat(
                np.multiply(elements, multiplier, out=permuted), offsets[:-1]
            )
            for multiplier in _MULTIPLIERS
        ]
        return np.column_stack(minima).astype(self.value_type)

    def posterior(self, n_matches: np.ndarray, n_compared: int) -> np.ndarray:
        """Return the probability that similarity reaches the threshold, given a uniform prior."""
        similarity = (np.arange(2000) + 0.5) / 2000
        match_prob = similarity + (1 - similarity) / 256**self.value_type.itemsize
        likelihood = np.exp(
            np.outer(n_matches, np.log(match_prob))
            + np.outer(n_compared - n_matches, np.log1p(-match_prob))
        )
        meets_threshold = similarity >= min(self.threshold, similarity[-1])
        return likelihood[:, meets_threshold].sum(axis=1) / likelihood.sum(axis=1)

    @cached_property
    def fewest_equal(self) -> list[int]:
        """The minimum number of matching values a pair needs after each step to avoid pruning."""
        return [
            int(np.argmax(self.posterior(np.arange(n + 1), n) >= self.tolerance))
            for n in range(STEP, N_HASHES + 1, STEP)
        ]

    def survivors(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return the indices of the candidate pairs that need an exact similarity check.

        A pair whose estimated similarity reaches the threshold is accepted early.
        """
        pending = np.arange(len(left))
        n_matches = np.zeros(len(left), np.uint8)
        accepted = []
        for step, min_matches in enumerate(self.fewest_equal):
            values = np.ascontiguousarray(
                signatures[:, step * STEP : (step + 1) * STEP]
            )
            matches = values.take(left[pending], axis=0) == values.take(
                right[pending], axis=0
            )
            n_matches += np.einsum("ij->i", matches.view(np.uint8))
            meets_threshold = n_matches >= math.ceil(self.threshold * STEP * (step + 1))
            accepted.append(pending[meets_threshold])
            still_pending = (n_matches >= min_matches) & ~meets_threshold
            pending = pending[still_pending]
            n_matches = n_matches[still_pending]
        return np.concatenate([*accepted, pending])


def _build_inverted_index(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each distinct element's sorted posting list of set ids, as values and offsets."""
    order = np.argsort(hashes, kind="stable")
    hashes = hashes[order]
    set_ids = ragged_indices(np.diff(offsets))[0][order]
    distinct = run_offsets(hashes, set_ids)[:-1]
    return set_ids[distinct], run_offsets(hashes[distinct])


def similarity_to_consensus(
    hashes: np.ndarray, offsets: np.ndarray, votes: np.ndarray
) -> np.ndarray:
    """Compute each set's exact Jaccard similarity to the consensus set.

    The consensus contains the elements found in a majority of the sets, weighted by ``votes``.
    """
    set_ids, indptr = _build_inverted_index(hashes, offsets)
    element_idx, _ = ragged_indices(np.diff(indptr))
    in_consensus = 2 * np.bincount(element_idx, votes[set_ids]) > votes.sum()
    intersections = np.bincount(set_ids, in_consensus[element_idx])
    return intersections / (np.bincount(set_ids) + in_consensus.sum() - intersections)


def jaccard_matrix(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute exact pairwise Jaccard similarities for a few sets, ignoring duplicate elements.

    Elements are sorted by the first set that contains them, so each chunk involves only similar
    sets and their intersection sizes take one small matrix product. The diagonal is left at 0.
    """
    n_sets = len(offsets) - 1
    set_ids, indptr = _build_inverted_index(hashes, offsets)
    sizes = np.bincount(set_ids, minlength=n_sets)
    shared = np.flatnonzero(np.diff(indptr) > 1)
    shared = shared[np.argsort(set_ids[indptr[shared]], kind="stable")]
    intersections = np.zeros((n_sets, n_sets))
    for start in range(0, len(shared), CHUNK_SIZE):
        elements = shared[start : start + CHUNK_SIZE]
        column, pos = ragged_indices(indptr[elements + 1] - indptr[elements])
        chunk_sets, row = np.unique(
            set_ids[indptr[elements][column] + pos], return_inverse=True
        )
        incidence = np.zeros((len(chunk_sets), len(elements)), np.float32)
        incidence[row, column] = 1
        intersections[np.ix_(chunk_sets, chunk_sets)] += incidence @ incidence.T
    np.fill_diagonal(intersections, 0)
    return intersections / (sizes[:, None] + sizes - intersections)
