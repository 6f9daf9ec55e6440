"""Test benchmark overlap detection against a brute-force n-gram search."""

import re
from collections import Counter, defaultdict

import pytest

from eventlake.llm import decontamination
from tests.llm.corpus import EDGE_CASE_TEXTS, SCHEMAS, generate_text, texts
from tests.support import make_df, records, collect_tuples


def words_of(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased))


def reference_overlap(document_texts, benchmark_items):
    """Yield each text's word count, contaminated word count and matching benchmark item ids."""
    ngram_index = defaultdict(set)
    for item_id, text in benchmark_items:
        words = words_of(text)
        for start in range(max(len(words) - 9, 1) if words else 0):
            ngram_index[words[start : start + 10]] |= {str(item_id)} - {"None"}
    ngram_lengths = set(map(len, ngram_index))
    for words in map(words_of, document_texts):
        hit_positions, matched_ids = set(), set()
        for start, length in (
            (start, n) for n in ngram_lengths for start in range(len(words) - n + 1)
        ):
            if words[start : start + length] in ngram_index:
                hit_positions.update(range(start, start + length))
                matched_ids |= ngram_index[words[start : start + length]]
        yield len(words), len(hit_positions), sorted(matched_ids)


@pytest.mark.parametrize("max_broadcast_windows", [1000, 25])
def test_contamination_report_matches_brute_force(spark, max_broadcast_windows):
    first_text = generate_text(1, 30)
    second_text = generate_text(2, 25, "bb")
    benchmark_items = [
        (9, first_text),
        (10, first_text[:90] + " " + second_text),
        (2, "Él_Dorado"),
        (2, "zz " * 12),
    ]
    benchmark_items += [(3, None), (4, "?!"), (None, "no name"), (9, first_text)]
    sample_texts = [
        f"{generate_text(5, 50_000)} {first_text.upper()}",
        second_text.replace(" ", " -- ")[20:],
        "zz " * 9,
    ]
    sample_texts += [
        "zz " * 500,
        "ÉL dorado! él dorado",
        "with No Name",
        " ".join(words_of(first_text)[:9]),
    ]
    rows = [
        *enumerate(sample_texts + EDGE_CASE_TEXTS),
        (None, first_text),
        (1, first_text),
        (1, first_text),
    ]
    documents = texts(spark, rows)
    benchmark = make_df(spark, SCHEMAS["benchmark"], benchmark_items)

    contamination = decontamination.find_contamination(
        documents, benchmark, max_broadcast_windows=max_broadcast_windows
    )
    report = records(decontamination.contamination_report(documents, contamination))
    expected = list(reference_overlap([text for _, text in rows], benchmark_items))
    assert Counter(
        (r["doc_id"], r["n_words"], r["n_hit"], *r["items"]) for r in report
    ) == Counter(
        (doc_id, n_words, n_hit, *item_ids)
        for (doc_id, _), (n_words, n_hit, item_ids) in zip(rows, expected)
    )
    clean = decontamination.drop_contaminated(documents, contamination)
    assert clean.columns == documents.columns
    assert Counter(collect_tuples(clean.select("doc_id", "text"))) == Counter(
        row for row, (_, n_hit, _) in zip(rows, expected) if not n_hit
    )


def test_removing_contaminated_spans_preserves_remaining_text(spark):
    rows = [
        (1, "« Keep THIS, the Answer is... 42! And\nthis."),
        (2, "the answer is 42"),
        (3, None),
    ]
    documents = texts(spark, rows + [(4, " The answer ")])
    benchmark = make_df(spark, SCHEMAS["benchmark"], [(1, "The answer is 42.")])
    contamination = decontamination.find_contamination(documents, benchmark, window=3)
    cleaned = decontamination.cut_contaminated_spans(documents, contamination).select(
        "doc_id", "text"
    )
    assert dict(collect_tuples(cleaned)) == {
        1: "« Keep THIS, And\nthis.",
        2: "",
        3: None,
        4: " The answer ",
    }
