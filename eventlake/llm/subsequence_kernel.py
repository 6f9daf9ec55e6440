"""Gap-weighted subsequence kernel for word similarity.

Two words are similar if they share many three-character subsequences, contiguous or not. Each
occurrence is weighted by a factor of ``decay`` per skipped character (Lodhi, Saunders,
Shawe-Taylor, Cristianini and Watkins, "Text classification using string kernels", 2002). Inserting
a character therefore downweights a word's subsequences without removing any. Start and end markers
count as characters.
"""

import itertools
from collections.abc import Iterator, Sequence

import numpy as np

_WORDS_PER_MATMUL = 128
_WORDS_PER_BATCH = 2048


class SubsequenceKernel:
    """Normalised kernel between words and fixed ``landmarks``, raised to the power ``degree``.

    The result is still a valid kernel, and pushes the similarity of unrelated words towards zero.
    """

    def __init__(self, landmarks: Sequence[str], decay: float, degree: int) -> None:
        self.landmarks = tuple(landmarks)
        self.decay = decay
        self.degree = degree
        encoded = [_code_points([word])[0] for word in landmarks]
        self._alphabet = np.unique(np.concatenate(encoded))
        symbols = [self._symbols(code_points) for code_points in encoded]
        occurrences = [self._occurrences(len(code_points)) for code_points in encoded]
        first, second, third = np.hstack(
            [ids[pos] for ids, (pos, _) in zip(symbols, occurrences)]
        )

        # Index subsequences by pair, then by triple. ID 0 means no landmark has the subsequence.
        num_symbols = len(self._alphabet) + 1
        self._pairs = _build_index_table(first, second, (num_symbols, num_symbols))
        pairs = self._pairs[first, second]
        self._triples = _build_index_table(pairs, third, (pairs.max() + 1, num_symbols))
        triples = self._triples[pairs, third]

        self._features = np.zeros((triples.max() + 1, len(encoded)), np.float32)
        landmark_ids = np.repeat(
            np.arange(len(encoded)), [len(weights) for _, weights in occurrences]
        )
        np.add.at(
            self._features,
            (triples, landmark_ids),
            np.hstack([weights for _, weights in occurrences]),
        )
        self._features /= np.linalg.norm(self._features, axis=0)

    def matrix(self, words: Sequence[str]) -> np.ndarray:
        """Return the kernel matrix, with one row per word and one column per landmark."""
        result = np.empty((len(words), len(self.landmarks)), np.float32)
        for rows, values in self._blocks(words):
            result[rows] = values
        return result

    def times(self, words: Sequence[str], coefficients: np.ndarray) -> np.ndarray:
        """Compute ``matrix(words) @ coefficients`` without materializing the full matrix."""
        result = np.empty(len(words))
        for rows, values in self._blocks(words):
            result[rows] = values @ coefficients.astype(np.float32)
        return result

    def _blocks(self, words: Sequence[str]) -> Iterator[tuple[list[int], np.ndarray]]:
        # Equal-length words stack into a matrix, and sorting groups words with shared subsequences.
        sorted_rows = sorted(
            range(len(words)), key=lambda row: (len(words[row]), words[row])
        )
        for length, group in itertools.groupby(
            sorted_rows, lambda row: len(words[row])
        ):
            (first, second, third), weights = self._occurrences(length + 2)
            for rows in map(list, itertools.batched(group, _WORDS_PER_BATCH)):
                code_points = _code_points([words[row] for row in rows])
                symbols, products = self._symbols(code_points), []
                for start in range(0, len(rows), _WORDS_PER_MATMUL):
                    chunk = symbols[start : start + _WORDS_PER_MATMUL].T
                    pairs = self._pairs[chunk[:, None], chunk] * self._triples.shape[1]
                    triples = self._triples.take(pairs[first, second] + chunk[third])
                    products.append(self._dot_landmarks(triples, weights))
                cosines = (
                    np.vstack(products)
                    / np.sqrt(self._with_itself(code_points))[:, None]
                )
                values = cosines.copy()
                for _ in range(self.degree - 1):
                    values *= cosines
                yield rows, values

    def _dot_landmarks(self, triples: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Compute dot products with the landmarks for words given as columns of subsequence IDs."""
        num_words = triples.shape[1]
        active_ids = np.flatnonzero(np.bincount(triples.ravel()))
        offsets = np.empty(len(self._features), np.intp)
        offsets[active_ids] = np.arange(len(active_ids)) * num_words
        indices = offsets.take(triples) + np.arange(num_words)
        features = np.bincount(
            indices.ravel(), np.repeat(weights, num_words), len(active_ids) * num_words
        )
        return (
            features.astype(np.float32).reshape(-1, num_words).T
            @ self._features[active_ids]
        )

    def _with_itself(self, code_points: np.ndarray) -> np.ndarray:
        """Compute each word's unnormalised self-kernel by dynamic programming on position pairs."""
        columns = np.ascontiguousarray(code_points.T)
        matches = (columns[:, None] == columns).astype(np.float32)
        dp = matches.copy()
        for prefix_length in (1, 2):
            for view in (dp, dp.swapaxes(0, 1)):
                for position in range(1, len(view)):
                    view[position] += self.decay * view[position - 1]
            dp = dp[:-1, :-1] * matches[prefix_length:, prefix_length:]
        return dp.sum(axis=(0, 1))

    def _occurrences(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return all increasing position triples as a three-row array, and their gap weights."""
        precedes = np.arange(length)[:, None] < np.arange(length)
        positions = np.array(np.nonzero(precedes[:, :, None] & precedes))
        return positions, self.decay ** (positions[2] - positions[0] - 2.0)

    def _symbols(self, code_points: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(self._alphabet[:-1], code_points)
        return np.where(self._alphabet[indices] == code_points, indices + 1, 0)


def _code_points(words: Sequence[str]) -> np.ndarray:
    """Encode equal-length words as rows of code points, with start and end markers.

    The markers are whitespace characters, which never occur inside a word.
    """
    delimited = "\t" + "\n\t".join(words) + "\n"
    return np.frombuffer(delimited.encode("utf-32-le"), np.uint32).reshape(
        len(words), -1
    )


def _build_index_table(
    rows: np.ndarray, columns: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    """Build a lookup table with sequential IDs from 1 in the given cells and 0 elsewhere."""
    mask = np.zeros(shape, bool)
    mask[rows, columns] = True
    return np.where(mask, mask.cumsum(dtype=np.int32).reshape(shape), 0)
