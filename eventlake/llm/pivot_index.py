"""A pivot-permutation index for cosine similarity.

A vector's *signature* is its nearest pivots, ordered by distance. Similar vectors rank the pivots
in a similar order (Chavez, Figueroa and Navarro, "Effective proximity retrieval by ordering
permutations", 2008). Each vector is added to the posting lists of its top-ranked pivots, and two
vectors in the same list are a candidate pair if their full signatures share enough pivots
(Tellez, Chavez and Navarro, "Succinct nearest neighbor search", 2013).

The number of pivots is bounded, so posting lists grow with the data. A list can therefore use a
composite key of two or three pivots, which gives more postings per vector but far shorter lists.
"""

import itertools
from dataclasses import dataclass

import numpy as np

_SIGNATURE_PIVOTS = 16
_PROBES = 2000
_VECTORS_PER_MATMUL = 512

# Supported numbers of pivots in a posting list key.
LIST_PIVOTS = (1, 2, 3)

# Assumed cost of one posting, measured in signature comparisons. Includes its shuffle cost and its
# share of the per-list overhead.
_POSTING_COST = 5000


@dataclass(frozen=True)
class PivotIndex:
    """An index over unit-length ``pivots``. Candidate pairs must share ``min_shared`` of them.

    A vector gets one posting for each combination of ``list_pivots`` of its ``posted`` nearest pivots.
    """

    pivots: np.ndarray
    posted: int
    min_shared: int
    list_pivots: int = 1

    def signatures(self, vectors: np.ndarray) -> np.ndarray:
        """Compute the signatures of unit vectors, one row per vector."""
        length = min(_SIGNATURE_PIVOTS, len(self.pivots))
        pivots = self.pivots.T.astype(np.float32)
        rows = []
        for start in range(0, len(vectors), _VECTORS_PER_MATMUL):
            distances = (
                -vectors[start : start + _VECTORS_PER_MATMUL].astype(np.float32)
                @ pivots
            )
            nearest = np.argpartition(distances, length - 1, axis=1)[:, :length]
            sort_indices = np.argsort(
                np.take_along_axis(distances, nearest, 1), axis=1, kind="stable"
            )
            rows.append(np.take_along_axis(nearest, sort_indices, 1).astype(np.int32))
        return np.vstack(rows)

    def lists(self, signatures: np.ndarray) -> np.ndarray:
        """Return the posting list keys for each signature.

        A key encodes its pivot IDs as digits in base ``len(self.pivots)``, highest ID first.
        """
        combinations = np.array(
            list(itertools.combinations(range(self.posted), self.list_pivots))
        )
        digits = np.sort(signatures[:, : self.posted])[:, combinations]
        return digits @ len(self.pivots) ** np.arange(self.list_pivots, dtype=np.int64)

    def highest_pivot(self, list_key: int) -> int:
        """Return the highest pivot ID in a posting list key."""
        return list_key // len(self.pivots) ** (self.list_pivots - 1)


def fit_index(
    sample: np.ndarray,
    max_pivots: int,
    threshold: float,
    recall: float,
    n_vectors: float,
    list_pivots: int | None = None,
) -> PivotIndex:
    """Select up to ``max_pivots`` of the sampled unit vectors and tune the index to ``recall``.

    Tuning uses worst-case matches: each probe is paired with a synthetic neighbour at exactly the
    similarity threshold, along a direction in which the sample varies. Unless given, ``list_pivots``
    is chosen to minimise the cost of searching ``n_vectors`` vectors. Falls back to single-pivot
    keys when composite keys cannot reach the target recall.
    """
    index = PivotIndex(
        _select_diverse_pivots(sample, max_pivots, 2 * threshold**2 - 1), 0, 0
    )
    rng = np.random.default_rng(0)
    probes, left, right = sample[rng.integers(len(sample), size=(3, _PROBES))]
    directions = left - right + 1e-3 * rng.normal(size=probes.shape)
    directions -= (directions * probes).sum(axis=1, keepdims=True) * probes
    directions /= np.linalg.norm(directions, axis=1, keepdims=True).clip(1e-300)
    neighbours = threshold * probes + np.sqrt(1 - threshold**2) * directions

    matches = (
        index.signatures(probes)[:, :, None] == index.signatures(neighbours)[:, None, :]
    )
    depths = range(1, matches.shape[1] + 1)
    max_miss_rate = (1 - recall) / 2
    overlaps = [matches[:, :depth, :depth].sum(axis=(1, 2)) for depth in depths]
    min_shared = int(np.quantile(overlaps[-1], max_miss_rate, method="lower"))
    candidates = []
    for key_size in [list_pivots] if list_pivots else LIST_PIVOTS:
        valid_depths = [
            depth
            for depth in depths
            if (overlaps[depth - 1] < key_size).mean() <= max_miss_rate
        ]
        if valid_depths:
            candidates.append(
                PivotIndex(index.pivots, valid_depths[0], min_shared, key_size)
            )

    # Deduplicate by nearest pivot so that a large cluster of duplicates counts only once.
    signatures = index.signatures(sample[::-1])
    deduplicated = signatures[np.unique(signatures[:, 0], return_index=True)[1]]
    fallback = PivotIndex(index.pivots, depths[-1], min_shared)
    return min(
        candidates,
        key=lambda c: _search_cost(c.lists(deduplicated), n_vectors),
        default=fallback,
    )


def count_shared_pivots(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the pivots shared by each pair of ``left`` and ``right`` rows, ignoring -1 in ``left``.

    Builds one inverted list per pivot from ``right``, then sums the lists for each left row's pivots.
    """
    right_pivots = np.unique(right)
    pivot_to_row = np.zeros(max(left.max(), right_pivots[-1]) + 2, np.intp)
    pivot_to_row[right_pivots] = np.arange(1, len(right_pivots) + 1)
    inverted_lists = np.zeros((len(right_pivots) + 1, len(right)), np.uint8)
    inverted_lists[pivot_to_row[right], np.arange(len(right))[:, None]] = 1
    counts = np.zeros((len(left), len(right)), np.uint8)
    for column in pivot_to_row[left].T:
        counts += inverted_lists[column]
    return counts


def unit_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise finite, non-zero rows in double precision, avoiding overflow and underflow."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _search_cost(list_keys: np.ndarray, n_vectors: float) -> float:
    """Estimate the per-vector cost of postings and random collisions, in signature comparisons.

    ``list_keys`` should come from unrelated vectors.
    """
    sizes = np.unique(list_keys, return_counts=True)[1]
    collisions_per_pair = sizes @ (sizes - 1) / len(list_keys) ** 2
    return list_keys.shape[1] * _POSTING_COST + n_vectors * collisions_per_pair / 2


def _select_diverse_pivots(
    sample: np.ndarray, max_pivots: int, max_cosine: float
) -> np.ndarray:
    """Greedily select vectors whose similarity to every earlier pivot is below ``max_cosine``.

    Multiple pivots in one cluster of near-duplicates would be ranked by noise, splitting the cluster.
    """
    selected = sample[:0]
    for start in range(0, len(sample), _VECTORS_PER_MATMUL):
        batch = sample[start : start + _VECTORS_PER_MATMUL]
        batch = batch[(batch @ selected.T < max_cosine).all(axis=1)]
        too_close = np.triu(batch @ batch.T >= max_cosine, 1)
        keep_mask = np.ones(len(batch), bool)
        for row in np.flatnonzero(too_close.any(axis=1)):
            if keep_mask[row]:
                keep_mask &= ~too_close[row]
        selected = np.vstack([selected, batch[keep_mask]])[:max_pivots]
        if len(selected) == max_pivots:
            break
    return selected
