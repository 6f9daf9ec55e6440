"""Toxicity classification using a sentence-level SVM with a subsequence string kernel.

The kernel between two sentences is the sum of ``SubsequenceKernel`` over all pairs of their
distinct words. The SVM is trained on a Nystroem approximation with single-word sentences as
landmarks. A text's score is its maximum sentence score, regardless of its length.

Training examples may be single sentences or longer texts. Every sentence in a clean example is
labelled clean. In a toxic example, the sentences containing the words that best explain the label
are labelled toxic.
"""

import itertools
import re
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from eventlake.llm.learning import nystrom_map, sigmoid, sorted_distinct
from eventlake.llm.rows import sections, unique_column_name, with_text_columns
from eventlake.llm.sampling import sample_training_texts
from eventlake.llm.subsequence_kernel import SubsequenceKernel

MAX_EXAMPLES = 3000

# Word separators become spaces. Punctuation used to obfuscate a word is removed.
_SEPARATORS_TO_SPACES = bytes.maketrans(b',;:/\\()[]{}<>="', b" " * 15)
_OBFUSCATION_CHARS = b"!#$%&'*+-.?@^_`|~"
_SENTENCE_END = re.compile(rb"[.!?] (?=\S[^\s.!?])")
_SPELLED_OUT = re.compile(r" \w \w(?: \w)+(?!\S)")

# Longer words are split into overlapping pieces, and longer sentences into multiple sentences.
_MAX_WORD_LENGTH = 20
_MAX_SENTENCE_LENGTH = 40

_SENTENCES_PER_CLASS = 6000
_WORD_CACHE_SIZE = 500_000


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted SVM. A sentence's margin is ``bias`` plus the sum of its words' contributions."""

    kernel: SubsequenceKernel | None
    coefficients: np.ndarray
    bias: float
    slope: float = 1.0
    offset: float = 0.0

    def word_shares(self, words: Sequence[str]) -> np.ndarray:
        """Return each word's contribution to a sentence's margin."""
        return (
            self.kernel.times(words, self.coefficients)
            if self.kernel
            else np.zeros(len(words))
        )

    def scores(self, texts: Sequence[bytes], cache: dict[str, float]) -> np.ndarray:
        """Return each text's toxicity probability, reusing word contributions from ``cache``."""
        max_scores = np.full(len(texts), np.nan)
        # Score the first section of every text as one batch, then the second, and so on.
        for batch in itertools.zip_longest(*map(sections, texts), fillvalue=b""):
            max_scores = np.fmax(max_scores, self._worst_sentences(batch, cache))
        return np.nan_to_num(
            sigmoid(self.slope * (max_scores + self.bias) + self.offset)
        )

    def _worst_sentences(
        self, texts: Sequence[bytes], cache: dict[str, float]
    ) -> list[float]:
        if len(cache) > _WORD_CACHE_SIZE:
            cache.clear()
        parsed = [sentences(text) for text in texts]
        uncached_words = list(
            set().union(*itertools.chain.from_iterable(parsed)).difference(cache)
        )
        cache.update(zip(uncached_words, self.word_shares(uncached_words).tolist()))
        lookup = cache.__getitem__
        return [
            max((sum(map(lookup, words)) for words in doc), default=np.nan)
            for doc in parsed
        ]


def fit_toxicity_model(
    examples: DataFrame,
    *,
    text: str = "text",
    label: str = "label",
    landmarks: int = 256,
    decay: float = 0.8,
    degree: int = 3,
    cost: float = 10.0,
    max_examples: int = MAX_EXAMPLES,
    max_example_bytes: int = 12 * 2**20,
) -> ToxicityModel:
    """Fit a model on a sample limited to ``max_examples`` distinct texts and ``max_example_bytes``.

    Label 1 is toxic and 0 is clean; other rows are ignored. Both classes have the same sampling
    quota, and scores are calibrated to the sample's class distribution. If either class has no
    words, the model predicts the smoothed fraction of toxic examples, which is below 0.5 when
    there are no examples.
    """
    labelled_df = examples.filter(col(label).cast("int").isin(0, 1))
    texts, labels = sample_training_texts(
        labelled_df, text, label, max_examples, max_example_bytes
    )
    return train(texts, np.array(labels, bool), landmarks, decay, degree, cost)


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, text: str = "text", score: str = "score"
) -> DataFrame:
    """Add or replace the ``score`` column with a toxicity score from 0 to 1 over all sentences.

    Texts with no words, including null and empty texts, score 0. Duplicate rows are preserved.
    """
    cache: dict[str, float] = {}
    return with_text_columns(
        documents, text, lambda texts: [model.scores(texts, cache)], f"`{score}` double"
    )


def drop_toxic(
    documents: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.5,
    text: str = "text",
) -> DataFrame:
    """Return the rows that score below ``threshold``, with all columns unchanged."""
    score_col = unique_column_name(documents, "_score")
    return (
        score_toxicity(documents, model, text, score_col)
        .filter(col(score_col) < threshold)
        .drop(score_col)
    )


def sentences(text: bytes) -> list[list[str]]:
    """Return the distinct lowercase words of each non-empty sentence.

    Letters separated by spaces or dots are rejoined into words.
    """
    lines = _SENTENCE_END.sub(b"\n", text).replace(b"\n", b"\n ")
    normalised = (
        lines.translate(_SEPARATORS_TO_SPACES, _OBFUSCATION_CHARS)
        .decode(errors="replace")
        .lower()
    )
    rejoined = _SPELLED_OUT.sub(
        lambda match: " " + match[0].replace(" ", ""), " " + normalised
    )
    result = []
    for words in filter(None, map(str.split, rejoined.split("\n"))):
        if max(map(len, words)) > _MAX_WORD_LENGTH:
            words = [piece for word in words for piece in _pieces(word)]
        for start in range(0, len(words), _MAX_SENTENCE_LENGTH):
            result.append(
                list(dict.fromkeys(words[start : start + _MAX_SENTENCE_LENGTH]))
            )
    return result


def train(
    texts: Sequence[bytes],
    is_toxic: np.ndarray,
    landmarks: int,
    decay: float,
    degree: int,
    cost: float,
) -> ToxicityModel:
    """Fit the SVM in two passes: first with likely toxic words as landmarks, then adding the hard
    negatives (clean words and sentences) mined with the first model.
    """
    sample = _TrainingSample(texts, is_toxic)
    if sample.in_toxic_text.all() or not sample.in_toxic_text.any():
        return ToxicityModel(
            None, np.empty(0), np.log((is_toxic.sum() + 0.5) / ((~is_toxic).sum() + 1))
        )

    rng = np.random.default_rng(0)
    attributions = sample.blame()
    positives = sample.toxic_sentences(attributions)[:_SENTENCES_PER_CLASS]
    toxic_word_ids = [
        max(ids, key=attributions.__getitem__)
        for ids in map(sample.word_ids, positives)
    ]
    toxic_landmarks = _top_k_indices(
        np.bincount(toxic_word_ids), max(1, landmarks * 5 // 8)
    )
    toxic_sentences = [sample.words_of(sentence_id) for sentence_id in positives]
    obfuscated = [
        [_insert_random_char(sample.words[word_id], rng)] for word_id in toxic_word_ids
    ]
    clean_ids = np.flatnonzero(~sample.in_toxic_text)
    negatives = rng.permutation(clean_ids)[:_SENTENCES_PER_CLASS]

    def fit(landmark_ids: np.ndarray, negative_ids: np.ndarray) -> ToxicityModel:
        kernel = SubsequenceKernel(
            [sample.words[word_id] for word_id in landmark_ids], decay, degree
        )
        groups = [
            toxic_sentences,
            obfuscated,
            [sample.words_of(index) for index in negative_ids],
        ]
        signs, costs = np.repeat(
            [[1, 1, -1], [cost, cost / 2, cost]], list(map(len, groups)), 1
        )
        projection = nystrom_map(kernel.matrix(kernel.landmarks)).astype(np.float32)
        features = _sentence_kernel(sum(groups, []), kernel) @ projection
        weights = _solve_svm(features, signs, costs)
        return ToxicityModel(kernel, projection @ weights[:-1], weights[-1])

    contributions = fit(toxic_landmarks, negatives).word_shares(sample.words)
    hard_negatives = clean_ids[
        _top_k_indices(
            sample.per_sentence(contributions)[clean_ids], _SENTENCES_PER_CLASS
        )
    ]
    false_positive_scores = (
        contributions.clip(0) ** 3 * sample.clean_texts_with_word**0.5
    )
    false_positive_scores[toxic_landmarks] = 0
    clean_landmarks = _top_k_indices(
        false_positive_scores, landmarks - len(toxic_landmarks)
    )
    model = fit(
        np.concatenate([toxic_landmarks, clean_landmarks]),
        np.union1d(negatives, hard_negatives),
    )

    margins = (
        sample.worst(sample.per_sentence(model.word_shares(sample.words))) + model.bias
    )
    slope, offset = _calibrate(margins, is_toxic)
    return replace(model, slope=slope, offset=offset)


class _TrainingSample:
    """Training texts encoded as indexed sentences of word IDs."""

    def __init__(self, texts: Sequence[bytes], is_toxic: np.ndarray) -> None:
        vocab: dict[str, int] = {}
        word_ids, sentence_lengths, text_ids = [], [], []
        for text_id, text in enumerate(texts):
            for words in sentences(text):
                word_ids.extend(vocab.setdefault(word, len(vocab)) for word in words)
                sentence_lengths.append(len(words))
                text_ids.append(text_id)
        self.words = list(vocab)
        self._toxic = is_toxic
        self._ids = np.array(word_ids, np.int64)
        self._owners = np.array(text_ids, np.int64)
        self._bounds = np.cumsum([0, *sentence_lengths])
        self.in_toxic_text = is_toxic[self._owners]
        self._pairs = _distinct_pairs(
            np.repeat(self._owners, sentence_lengths), self._ids
        )
        clean_word_ids = self._pairs[1][~is_toxic[self._pairs[0]]]
        self.clean_texts_with_word = np.bincount(clean_word_ids, minlength=len(vocab))

    def word_ids(self, sentence_id: int) -> np.ndarray:
        return self._ids[self._bounds[sentence_id] : self._bounds[sentence_id + 1]]

    def words_of(self, sentence_id: int) -> list[str]:
        return [self.words[word_id] for word_id in self.word_ids(sentence_id)]

    def per_sentence(
        self, word_values: np.ndarray, reducer: np.ufunc = np.add
    ) -> np.ndarray:
        return reducer.reduceat(word_values[self._ids], self._bounds[:-1])

    def worst(self, sentence_values: np.ndarray) -> np.ndarray:
        """Return the maximum sentence value per text, or 0 for a text with no sentences."""
        max_values = np.full(len(self._toxic), -np.inf)
        np.maximum.at(max_values, self._owners, sentence_values)
        return np.nan_to_num(max_values, neginf=0)

    def toxic_sentences(self, attributions: np.ndarray) -> np.ndarray:
        """Select sentences in toxic texts whose top word attribution is near the text's maximum."""
        maxima = self.per_sentence(attributions, np.maximum)
        return np.flatnonzero(
            self.in_toxic_text & (maxima >= 0.7 * self.worst(maxima)[self._owners])
        )

    def blame(self) -> np.ndarray:
        """Estimate the probability that each word makes a text toxic, directly or via its stem.

        Fits a noisy-OR model by expectation-maximisation, so a word gets no attribution for texts
        that another word explains. Each word or stem feature is smoothed with a few clean
        pseudo-counts, so it must occur repeatedly to reach a high probability.
        """
        stem_ids = np.unique([word[:5] for word in self.words], return_inverse=True)[1]
        stem_ids += len(self.words)
        text_ids, word_ids = self._pairs
        text_ids, feature_ids = np.hstack(
            [self._pairs, _distinct_pairs(text_ids, stem_ids[word_ids])]
        )
        trials = np.bincount(feature_ids) + 3
        text_ids, feature_ids = (
            text_ids[self._toxic[text_ids]],
            feature_ids[self._toxic[text_ids]],
        )
        probs = np.full(len(trials), 1e-4)
        for _ in range(30):
            text_probs = -np.expm1(
                np.bincount(text_ids, np.log1p(-probs)[feature_ids]) - 0.01
            )
            probs *= (
                np.bincount(feature_ids, 1 / text_probs[text_ids], len(trials)) / trials
            )
        return probs[: len(self.words)] + probs[stem_ids] / (
            1 + self.clean_texts_with_word
        )


def _solve_svm(
    features: np.ndarray, signs: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Return the weights, with the bias last, that minimise the L2-regularised squared hinge loss.

    Uses Newton's method with a backtracking line search (Chapelle, "Training a support vector
    machine in the primal", 2007).
    """
    signed_features = np.pad(features, ((0, 0), (0, 1)), constant_values=1)
    signed_features *= signs[:, None]

    def compute_slack(weights: np.ndarray) -> np.ndarray:
        return (1 - signed_features @ weights.astype(np.float32)).clip(0)

    def objective(weights: np.ndarray) -> float:
        return weights @ weights + costs @ compute_slack(weights) ** 2

    weights = np.zeros(signed_features.shape[1])
    for _ in range(50):
        slacks = compute_slack(weights)
        is_support = slacks > 0
        sqrt_costs = np.sqrt(costs[is_support]).astype(np.float32)
        weighted_rows = signed_features[is_support] * sqrt_costs[:, None]
        gradient = weights - weighted_rows.T @ (sqrt_costs * slacks[is_support])
        step = np.linalg.solve(
            np.eye(len(weights)) + weighted_rows.T @ weighted_rows, -gradient
        )
        prev_loss = objective(weights)
        while objective(weights + step) > prev_loss:
            step /= 2
        weights += step
        if prev_loss - objective(weights) < 1e-4 * prev_loss:
            break
    return weights


def _calibrate(margins: np.ndarray, is_toxic: np.ndarray) -> np.ndarray:
    """Fit the Platt scaling slope and offset, shrunk towards the SVM boundary for small samples."""
    inputs = np.column_stack([margins.clip(-2, 2), np.ones(len(margins))])
    prior = np.array([3, 0])
    hessian_bound = inputs.T @ inputs / 4 + np.eye(2)
    params = prior.astype(np.float64)
    for _ in range(500):
        gradient = inputs.T @ (sigmoid(inputs @ params) - is_toxic) + params - prior
        params -= np.linalg.solve(hessian_bound, gradient)
    return params


def _sentence_kernel(
    batch: Sequence[Sequence[str]], kernel: SubsequenceKernel
) -> np.ndarray:
    rows = []
    for chunk in itertools.batched(batch, 4096):
        vocab = {word: index for index, word in enumerate(sorted(set().union(*chunk)))}
        values = kernel.matrix(list(vocab))
        rows.extend(
            values[[vocab[word] for word in words]].sum(axis=0) for words in chunk
        )
    return np.array(rows)


def _insert_random_char(word: str, rng: np.random.Generator) -> str:
    """Insert an underscore at a random position to create an obfuscated training example."""
    position = rng.integers(1, max(2, len(word)))
    return f"{word[:position]}_{word[position:]}"


def _pieces(word: str) -> list[str]:
    if len(word) <= _MAX_WORD_LENGTH:
        return [word]
    return [word[start : start + 12] for start in range(0, len(word) - 8, 4)]


def _top_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of up to ``k`` largest positive values."""
    top_indices = np.argsort(-values, kind="stable")[:k]
    return top_indices[values[top_indices] > 0]


def _distinct_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.array(np.divmod(sorted_distinct(left * 2**32 + right), 2**32))
