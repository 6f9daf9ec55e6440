"""Test the language, toxicity and quality classifiers for accuracy and against brute force."""

import itertools
import math
from collections import Counter

import numpy as np
import pytest

from eventlake.llm import language, quality, toxicity
from eventlake.llm.sampling import labelled_documents, sample_training_texts
from eventlake.llm.subsequence_kernel import SubsequenceKernel
from tests.llm.corpus import INSULTS, EDGE_CASE_TEXTS, SYLLABLES, generate_text, texts
from tests.support import make_df, records


def collect_by_doc_id(df, column):
    return {row["doc_id"]: row[column] for row in records(df)}


def cosine_similarity(left: Counter, right: Counter) -> float:
    dot = sum(value * right[key] for key, value in left.items())
    return dot / math.hypot(*left.values()) / math.hypot(*right.values())


def test_training_sample_is_bounded_balanced_and_deterministic(spark):
    rows = [(f"text {n}", "common") for n in range(3000)] + [("copy", "common")] * 2000
    rows += [(f"other {n}", "rare") for n in range(5)] + [
        ("x" * 5000, "rare"),
        ("none", None),
    ]
    examples = make_df(spark, "text string, label string", rows)
    sample, labels = sample_training_texts(examples, "text", "label", 100, 4000)
    assert Counter(labels) == {"common": 50, "rare": 5} and len(set(sample)) == 55
    assert (
        sample_training_texts(examples.repartition(3), "text", "label", 100, 4000)[0]
        == sample
    )
    assert (
        sum(map(len, sample_training_texts(examples, "text", "label", 100, 200)[0]))
        <= 200
    )


def test_only_sampled_labels_are_joined_with_texts(spark):
    labels = make_df(
        spark, "doc_id bigint, toxic int", [(n, n % 2) for n in range(200)] * 2
    )
    documents = texts(spark, [(n, str(n)) for n in range(200)])
    actual = records(labelled_documents(documents, labels, "toxic", 20))
    assert len(actual) == 20 and all(
        int(row["text"]) % 2 == row["label"] for row in actual
    )


def test_presence_kernel_counts_shared_ngrams():
    def extract_ngrams(text):
        padded = f" {''.join(c if c.isalpha() else ' ' for c in text.lower())} "
        ngrams = {
            padded[start : start + n]
            for n in (1, 2, 3, 4)
            for start in range(len(padded) - n + 1)
        }
        return Counter(ngrams)

    sample_texts = [
        generate_text(seed, 30, lang) for seed, lang in enumerate([*SYLLABLES] * 2)
    ] + ["a", ""]
    spectra = [language.ngram_spectrum(text.encode(), 4) for text in sample_texts]
    expected = [
        [
            cosine_similarity(extract_ngrams(left), extract_ngrams(right))
            for right in sample_texts[:5]
        ]
        for left in sample_texts
    ]
    assert np.allclose(
        language.presence_kernel(spectra, spectra[:5]), expected, atol=1e-5
    )


def test_language_is_identified_from_full_text(spark):
    examples = [
        (generate_text(n, 40, lang), lang) for lang in SYLLABLES for n in range(3)
    ]
    examples += [(generate_text(n, 40, "aa"), "aa") for n in range(3, 43)]
    examples += [(None, "aa"), ("123", "ee"), (generate_text(0, 9), None)]
    model = language.fit_language_model(
        make_df(spark, "text string, lang string", examples)
    )
    cases = [(generate_text(99, 15, lang), lang) for lang in SYLLABLES]
    cases += [
        (generate_text(1, 30, "aa") + " " + generate_text(2, 100_000, "bb"), "bb")
    ]
    cases += [(text, "und") for text in (None, "", " \n", "12 + 3 😀")]
    rows = [(n, text) for n, (text, _) in enumerate(cases)]
    predictions = records(language.identify_language(texts(spark, rows * 2), model))
    assert [row["lang_pred"] for row in predictions] == [lang for _, lang in cases] * 2
    assert all(
        0 <= row["score"] <= 1 and row["_result"] == "own" for row in predictions
    )


def test_subsequence_kernel_matches_brute_force():
    def extract_features(word):
        padded, features = f"^{word}$", Counter()
        for i, j, k in itertools.combinations(range(len(padded)), 3):
            features[padded[i] + padded[j] + padded[k]] += 0.7 ** (k - i - 2)
        return features

    landmarks = ["banana", "a", "grün", "nab"]
    words = ["bandana", "a", "aaaa", "xyz", "grüner"]
    expected = [
        [
            cosine_similarity(extract_features(word), extract_features(landmark)) ** 2
            for landmark in landmarks
        ]
        for word in words
    ]
    assert np.allclose(
        SubsequenceKernel(landmarks, 0.7, 2).matrix(words), expected, atol=1e-5
    )


@pytest.fixture(scope="module", params=[4, 60], ids=["sentences", "documents"])
def toxicity_model(spark, request):
    num_words = request.param
    examples = [(generate_text(n, 2 * num_words), 0) for n in range(200)] + [
        (None, 1),
        ("", 0),
        ("a", None),
    ]
    for n in range(300, 360):
        examples.append(
            (
                f"{generate_text(n, num_words)} {INSULTS[n % 3]} {generate_text(-n, num_words)}",
                1,
            )
        )
    return toxicity.fit_toxicity_model(
        make_df(spark, "text string, label int", examples)
    )


def test_insults_are_detected_when_obfuscated_or_in_long_text(spark, toxicity_model):
    obfuscated_insults = [
        "Blorthig!",
        "b.l.o.r.t.h.i.g",
        "s n u r f w i c k",
        "gruxxbald",
        "snurf7wick",
    ]
    toxic = [
        f"{generate_text(n, 20)} {word} {generate_text(n + 1, 5)}"
        for n, word in enumerate(obfuscated_insults, 900)
    ]
    toxic += [f"{generate_text(7, 100_000)} gruxbald", "blorthig"]
    clean = [generate_text(n, 300) for n in range(1000, 1020)] + [
        generate_text(7, 100_000),
        "z" * 9999,
        *EDGE_CASE_TEXTS,
    ]
    documents = texts(spark, list(enumerate(toxic + clean)))
    scores = collect_by_doc_id(
        toxicity.score_toxicity(documents, toxicity_model), "score"
    )
    assert [doc_id for doc_id, score in scores.items() if score >= 0.5] == list(
        range(len(toxic))
    )
    assert all(0 <= score <= 1 for score in scores.values())
    filtered = toxicity.drop_toxic(documents, toxicity_model)
    assert records(filtered) == records(documents)[len(toxic) :]


def test_quality_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    shapes = [(6, 4), (5, 3), (5, 3), (4, 1), (5, 1)]
    model = quality.QualityModel(*(rng.normal(size=shape) for shape in shapes))
    bags = [rng.normal(size=(size, 5)) for size in (1, 4, 2)]
    labels = np.array([1.0, 0.0, 1.0])

    def compute_loss():
        return -np.log(
            np.abs(1 - labels - quality._ForwardPass(model, bags).scores)
        ).mean()

    for weights, gradients in zip(
        model, quality.compute_gradients(model, bags, labels)
    ):
        for index in np.ndindex(weights.shape):
            baseline_loss = compute_loss()
            weights[index] += 1e-6
            assert (compute_loss() - baseline_loss) / 1e-6 == pytest.approx(
                gradients[index], abs=1e-4
            )
            weights[index] -= 1e-6


def test_attention_focuses_on_low_quality_passage(spark):
    def generate_text_with_spam(seed, num_words):
        return f"{generate_text(seed, num_words)} {'CLICK $$$ HERE | ' * 40}"

    examples = [(generate_text(n, 500), 1) for n in range(60)]
    examples += [(generate_text_with_spam(n, 400), 0) for n in range(60, 120)]
    model = quality.fit_quality_model(
        make_df(spark, "text string, label int", examples), steps=200
    )
    rows = list(
        enumerate(
            [
                generate_text_with_spam(500, 3000),
                generate_text(501, 100_000),
                *EDGE_CASE_TEXTS,
            ]
        )
    )
    spam_row, clean_row, *edge_case_rows = records(
        quality.score_quality(texts(spark, rows), model)
    )
    assert spam_row["score"] < 0.3 and clean_row["score"] > 0.7
    assert sum(spam_row["attention"][-2:]) > 0.5 and sum(
        spam_row["attention"]
    ) == pytest.approx(1, abs=1e-4)
    assert all(
        0 <= row["score"] <= 1 and row["attention"] == [1] for row in edge_case_rows
    )


@pytest.mark.parametrize(
    "examples", [[], [("ka lo", 0)], [("ka lo", 1)], [("ka", 0), ("ka", 1)]]
)
def test_models_return_valid_scores_with_minimal_training_data(spark, examples):
    train_df = make_df(spark, "text string, label int", examples)
    sample_texts = [b"ka lo", b"", b"other"]
    language_model = language.fit_language_model(
        train_df.withColumn("lang", train_df.label.cast("string"))
    )
    for scores in (
        language_model.predict(sample_texts)[1],
        toxicity.fit_toxicity_model(train_df).scores(sample_texts, {}),
        quality.fit_quality_model(train_df, steps=20).predict(sample_texts)[0],
    ):
        assert len(scores) == 3 and ((0 <= scores) & (scores <= 1)).all()
