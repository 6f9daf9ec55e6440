"""Language identification with a string kernel.

The blended-spectrum presence kernel of two texts is the number of distinct character n-grams they
share, up to a maximum length, divided by the geometric mean of their distinct n-gram counts
(Ionescu, Popescu and Cahill, "Can characters reveal your native language?", 2014). A one-vs-rest
kernel ridge regression is fitted for each language using Nystrom landmarks.
"""

import itertools
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from eventlake.llm.learning import nystrom_map, sorted_distinct
from eventlake.llm.rows import with_text_columns
from eventlake.llm.sampling import sample_training_texts

UNDETERMINED = "und"

_LETTER = r"\p{L}"
_ASCII_NON_LETTERS_TO_SPACES = bytes(
    b if b > 127 or chr(b).isalpha() else 32 for b in range(256)
)
_CHARACTERS_PER_BATCH = 2**18
_TEXTS_PER_MATMUL = 32
_LANDMARKS_PER_MATMUL = 128


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language identification model.

    Let P be the presence matrix of the input texts over the landmarks' ``ngrams``, L the presence
    matrix of the landmarks, and A the regression coefficients. The kernel matrix is P L^T and the
    decision values are P L^T A. ``weights`` holds the precomputed product L^T A.
    """

    languages: tuple[str, ...]
    longest_ngram: int
    ngrams: np.ndarray
    weights: np.ndarray

    def decision_values(self, texts: Sequence[bytes]) -> np.ndarray:
        """Estimate the probability of each language for each text."""
        spectra = (ngram_spectrum(text, self.longest_ngram) for text in texts)
        return _presence_matmul(spectra, self.ngrams, self.weights)

    def predict(self, texts: Sequence[bytes]) -> tuple[list[str], np.ndarray]:
        """Return the predicted language and score for each text."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        scores = self.decision_values(texts)
        has_letters = [
            bool(regex.search(_LETTER, text.decode(errors="replace"))) for text in texts
        ]
        predictions = (self.languages[index] for index in scores.argmax(axis=1))
        languages = [
            name if is_valid else UNDETERMINED
            for name, is_valid in zip(predictions, has_letters)
        ]
        return languages, np.where(
            has_letters, scores.max(axis=1).clip(0, 1), 0
        ).astype(np.float64)


def fit_language_model(
    examples: DataFrame,
    *,
    text: str = "text",
    label: str = "lang",
    longest_ngram: int = 4,
    landmarks: int = 256,
    ridge: float = 0.01,
    max_examples: int = 4000,
    max_example_bytes: int = 32 * 2**20,
) -> LanguageModel:
    """Fit a model on a sample capped at ``max_examples`` distinct texts and ``max_example_bytes``.

    Every language gets an equal quota of the sample and of the landmarks, with at least one
    landmark. Rows with no label or no letters are ignored; if no rows remain, the model has no
    languages.
    """
    valid_examples = examples.filter(col(text).rlike(_LETTER))
    texts, labels = sample_training_texts(
        valid_examples, text, label, max_examples, max_example_bytes
    )
    languages = tuple(sorted(set(labels)))
    if not languages:
        return LanguageModel(
            (), longest_ngram, np.empty(0, np.uint32), np.empty((0, 0))
        )

    spectra = [ngram_spectrum(example, longest_ngram) for example in texts]
    landmark_spectra = [
        spectra[i]
        for i in _interleave_by_label(labels)[: max(landmarks, len(languages))]
    ]
    feature_map = nystrom_map(presence_kernel(landmark_spectra, landmark_spectra))
    features = presence_kernel(spectra, landmark_spectra) @ feature_map
    one_hot_labels = np.array(
        [[actual == name for name in languages] for actual in labels], np.float64
    )
    regularised_gram = features.T @ features + ridge * np.eye(features.shape[1])
    coefficients = feature_map @ np.linalg.solve(
        regularised_gram, features.T @ one_hot_labels
    )

    ngrams = sorted_distinct(np.concatenate(landmark_spectra))
    weights = np.zeros((len(ngrams), len(languages)), np.float32)
    for spectrum, row in zip(landmark_spectra, coefficients):
        weights[np.searchsorted(ngrams, spectrum)] += row / np.sqrt(len(spectrum))
    return LanguageModel(languages, longest_ngram, ngrams, weights)


def identify_language(
    documents: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` (0 to 1) to every row, based on the full text.

    Null texts and texts with no letters get ``und`` with score 0, as do all texts if the model has
    no languages. Ties go to the language that sorts first. Duplicate rows are preserved, and
    existing columns with the output names are replaced.
    """
    return with_text_columns(
        documents, text, model.predict, "lang_pred string, score double"
    )


def ngram_spectrum(text: bytes, longest_ngram: int) -> np.ndarray:
    """Return the sorted 32-bit hashes of a text's distinct character n-grams.

    The text is lower-cased and padded with spaces, and ASCII non-letters are replaced with spaces.
    """
    cleaned = f" {text.translate(_ASCII_NON_LETTERS_TO_SPACES).decode(errors='replace').lower()} "
    code_points = np.frombuffer(cleaned.encode("utf-32-le"), np.uint32)
    hash_arrays = [np.empty(0, np.uint32)]
    for start in range(0, len(code_points), _CHARACTERS_PER_BATCH):
        chunk = code_points[start : start + _CHARACTERS_PER_BATCH + longest_ngram - 1]
        hashes = np.ones(len(chunk) + 1, np.uint32)
        for offset in range(longest_ngram):
            hashes = (hashes[:-1] + chunk[offset:]) * np.uint32(0x9E3779B1)
            hashes ^= hashes >> 15
            hash_arrays.append(hashes)
        hash_arrays = [sorted_distinct(np.concatenate(hash_arrays))]
    return hash_arrays[0]


def presence_kernel(
    spectra: Sequence[np.ndarray], landmarks: Sequence[np.ndarray]
) -> np.ndarray:
    """Compute the normalised kernel matrix between ``spectra`` and ``landmarks``."""
    columns = []
    for batch in itertools.batched(landmarks, _LANDMARKS_PER_MATMUL):
        ngrams = sorted_distinct(np.concatenate(batch))
        columns.append(
            _presence_matmul(spectra, ngrams, _presence_matrix(batch, ngrams).T)
        )
    return np.hstack(columns)


def _presence_matmul(
    spectra: Iterable[np.ndarray], ngrams: np.ndarray, matrix: np.ndarray
) -> np.ndarray:
    batches = itertools.batched(spectra, _TEXTS_PER_MATMUL)
    return np.vstack([_presence_matrix(batch, ngrams) @ matrix for batch in batches])


def _presence_matrix(spectra: Sequence[np.ndarray], ngrams: np.ndarray) -> np.ndarray:
    """Build an indicator matrix over ``ngrams``, dividing each row by its full spectrum's L2 norm."""
    matrix = np.zeros((len(spectra), len(ngrams)), np.float32)
    for row, spectrum in zip(matrix, spectra):
        indices = np.searchsorted(ngrams[:-1], spectrum)
        row[indices[ngrams[indices] == spectrum]] = len(spectrum) ** -0.5
    return matrix


def _interleave_by_label(labels: Sequence[str]) -> np.ndarray:
    """Return the example indices in round-robin order across labels."""
    label_counts, ranks = Counter(), []
    for label in labels:
        label_counts[label] += 1
        ranks.append(label_counts[label])
    return np.argsort(ranks, kind="stable")
