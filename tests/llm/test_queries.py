"""Tests for the corpus queries and pipeline on sample datasets, synthetic cases and empty input."""

import hashlib
import zlib
from collections import Counter

import duckdb
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from eventlake import session
from eventlake.llm import queries
from eventlake.llm.__main__ import main
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    INSULTS,
    EDGE_CASE_TEXTS,
    generate_text,
    write_corpus,
)
from tests.llm.test_kneser_ney import ReferenceModel, assert_same_scores
from tests.llm.test_mixing import reference_targets
from tests.llm.test_near_duplicates import reference_clusters, reference_simhash
from tests.llm.test_repeats import (
    segments_outside_spans,
    repeated_spans,
    repeated_word_counts,
)
from tests.support import read_input_records, get_query_plan, records, collect_tuples

PREDICTION_COLUMNS = "doc_id:bigint held_out:boolean score:double predicted:int"
EXPECTED_COLUMNS = {
    queries.document_languages: "doc_id:bigint held_out:boolean lang_pred:string score:double",
    queries.toxicity_scores: PREDICTION_COLUMNS,
    queries.quality_scores: PREDICTION_COLUMNS,
    queries.repeated_passages: (
        "doc_id:bigint n_bytes:bigint n_removed:bigint n_spans:bigint kept_sha256:string"
        " n_repeated_words:bigint"
    ),
    queries.source_mix: (
        "doc_id:bigint size:bigint source_size:bigint target:double taken:bigint source:string"
    ),
    queries.benchmark_overlap: (
        "doc_id:bigint n_words:bigint n_hit:bigint n_items:bigint items_sha256:string"
        " contaminated:boolean"
    ),
    queries.simhash_duplicates: "doc_id:bigint fingerprint:string component_id:bigint",
    queries.language_model_scores: (
        "doc_id:bigint held_out:boolean n_tokens:bigint n_known:bigint train_tokens:bigint"
        " base_score:double score:double perplexity:double"
    ),
    queries.embedding_duplicates: "vec_id:bigint n_links:bigint component_id:bigint kept:boolean",
    queries.token_counts: "doc_id:bigint n_bytes:bigint n_tokens:bigint over_limit:boolean",
    corpus_pipeline.run: (
        "shard:bigint slot:bigint source:string epoch:bigint n_words:bigint doc_ids:array<bigint>"
        " text:string"
    ),
}


@pytest.fixture(scope="module")
def documents(small_data):
    return sorted(
        read_input_records(small_data, "documents"), key=lambda row: row["doc_id"]
    )


def assign_fold(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5


def sha256(data):
    return hashlib.sha256(data).hexdigest()


@pytest.mark.parametrize("query", EXPECTED_COLUMNS, ids=lambda query: query.__name__)
def test_empty_input_returns_no_rows_with_expected_schema(spark, tmp_path, query):
    result = query(spark, write_corpus(tmp_path))
    assert [f"{name}:{dtype}" for name, dtype in result.dtypes] == EXPECTED_COLUMNS[
        query
    ].split()
    assert result.collect() == []


@pytest.mark.parametrize(
    ("query", "table", "label", "prediction", "least_recall"),
    [
        (queries.document_languages, "documents", "lang", "lang_pred", 0.95),
        (queries.toxicity_scores, "labels", "toxic", "predicted", 0.88),
        (queries.quality_scores, "labels", "quality", "predicted", 0.95),
    ],
)
def test_per_class_recall_meets_minimum_on_held_out_rows(
    spark, small_data, query, table, label, prediction, least_recall
):
    data_dir = small_data.replace("sf0.001", "sf0.1")
    true_labels = {
        row["doc_id"]: row[label] for row in read_input_records(data_dir, table)
    }
    result = records(query(spark, data_dir))
    assert all(row["held_out"] == (assign_fold(row["doc_id"]) == 0) for row in result)
    eval_rows = [
        row for row in result if row["held_out"] and row["doc_id"] in true_labels
    ]
    confusion_matrix = Counter(
        (true_labels[row["doc_id"]], row[prediction]) for row in eval_rows
    )
    for value, count in Counter(
        true_labels[row["doc_id"]] for row in eval_rows
    ).items():
        assert confusion_matrix[value, value] >= least_recall * count, confusion_matrix


def test_repeated_passages_match_reference(spark, small_data, documents):
    expected = []
    texts = [row["text"] for row in documents]
    reference = zip(
        documents, repeated_spans(texts, 400), repeated_word_counts(texts, 51)
    )
    for row, spans, n_words in reference:
        size = len(row["text"].encode())
        kept_bytes = b"".join(segments_outside_spans(row["text"], spans))
        expected.append(
            (
                row["doc_id"],
                size,
                size - len(kept_bytes),
                len(spans),
                sha256(kept_bytes),
                n_words,
            )
        )
    assert (
        sorted(collect_tuples(queries.repeated_passages(spark, small_data))) == expected
    )


def test_repeat_of_over_50_short_words_is_reported_but_not_removed(spark, tmp_path):
    rows, expected = [], []
    for n, (prefix, n_words) in enumerate([("v", 50), ("v", 50), ("w", 51), ("w", 51)]):
        passage = " ".join(f"{prefix}{i}" for i in range(n_words))
        text = f"{generate_text(n, 80)} [{n}] {passage} ({n})"
        rows.append((n, text, None, None, len(text)))
        expected.append(
            (n, len(text), 0, 0, sha256(text.encode()), n_words if n_words > 50 else 0)
        )
    data_dir = write_corpus(tmp_path, documents=rows)
    assert (
        sorted(collect_tuples(queries.repeated_passages(spark, data_dir))) == expected
    )


def test_simhash_duplicates_match_reference(spark, small_data, documents):
    ids = [row["doc_id"] for row in documents]
    fingerprints = [reference_simhash(row["text"]) for row in documents]
    expected = zip(
        ids,
        (f"{fingerprint:016x}" for fingerprint in fingerprints),
        reference_clusters(ids, fingerprints),
    )
    assert sorted(
        collect_tuples(queries.simhash_duplicates(spark, small_data))
    ) == list(expected)


def test_language_model_scores_match_reference(spark, small_data, documents):
    model = ReferenceModel(
        [row["text"] for row in documents if assign_fold(row["doc_id"]) != 1], 3
    )
    actual = records(queries.language_model_scores(spark, small_data))
    actual.sort(key=lambda row: row["doc_id"])
    assert_same_scores(actual, model.scores(row["text"] for row in documents))
    assert {row["train_tokens"] for row in actual} == {model.occurrences.total()}


def test_overlap_and_mixing_match_reference_without_python_udfs(
    spark, small_data, documents, monkeypatch
):
    plans, write_table = [], session._write_table

    def capture_plan_and_write(df, path):
        plans.append(get_query_plan(df))
        return write_table(df, path)

    monkeypatch.setattr(session, "_write_table", capture_plan_and_write)
    overlap = queries.benchmark_overlap(spark, small_data)
    mix = queries.source_mix(spark, small_data)
    for plan in [*plans, get_query_plan(overlap), get_query_plan(mix)]:
        assert not any(
            operator in plan
            for operator in ("Python", "Arrow", "Cartesian", "NestedLoop")
        )

    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{small_data}/{name}.parquet'"
            )
        expected = connection.sql(queries.BENCHMARK_OVERLAP_SQL).fetchall()
    assert any(row[-1] for row in expected)
    assert sorted(collect_tuples(overlap)) == sorted(expected)

    sizes, sampled_words = Counter(), Counter()
    for row in documents:
        sizes[row["source"]] += len(row["text"].encode().split())
    for row in records(mix):
        sampled_words[row["source"]] += row["taken"]
    assert dict(sampled_words) == pytest.approx(reference_targets(sizes), abs=0.5)


def test_cli_writes_query_result(spark, tmp_path):
    data_dir = write_corpus(tmp_path, documents=[(1, "é " * 600, None, None, None)])
    main(["token_counts", "--data", data_dir, "--output", f"{data_dir}/counts"])
    assert collect_tuples(spark.read.parquet(f"{data_dir}/counts")) == [
        (1, 1800, 601, True)
    ]


def test_each_stage_removes_expected_documents_and_passages(spark, tmp_path):
    passage = generate_text(900, 120)
    benchmark_text = generate_text(901, 20)
    clean = {n: generate_text(n, 150) for n in range(100)}
    toxic = {
        n: f"{generate_text(n, 40)} {INSULTS[n % 3]} {generate_text(n + 500, 40)}"
        for n in range(100, 140)
    }
    duplicates = {200: clean[0], 201: clean[1].upper().replace(" ", "  ")}
    byte_repeats = {
        n: f"{generate_text(n, 80)} [{n}]{passage}({n}" for n in (300, 301, 312)
    }
    short_passage = " ".join(f"w{n}" for n in range(51))
    word_repeats = {
        n: f"{generate_text(n, 80)} [{n}] {short_passage} ({n})" for n in (320, 321)
    }
    contaminated = {400: f"{generate_text(400, 80)} {benchmark_text}"}
    edge_cases = dict(enumerate(EDGE_CASE_TEXTS, 500))
    texts = (
        clean
        | toxic
        | duplicates
        | byte_repeats
        | word_repeats
        | contaminated
        | edge_cases
    )
    sources = {n: "ab"[n % 2] if n % 9 else None for n in texts}
    rows = [(n, text, None, sources[n], len(text or "")) for n, text in texts.items()]
    labels = [(n, None, int(n in toxic)) for n in clean | toxic]
    rows += rows[2:4]
    data_dir = write_corpus(
        tmp_path, documents=rows, labels=labels, benchmark=[(1, benchmark_text)]
    )

    docs = queries.read_documents(spark, data_dir).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("own"))
    )
    expected_dtypes = docs.dtypes
    remaining_ids = set(texts)
    removed_by_stage = [toxic, {*duplicates, 501, 502}, (), contaminated]
    for (_, stage), removed in zip(corpus_pipeline.PIPELINE_STAGES, removed_by_stage):
        docs, remaining_ids = session.materialize_as_parquet(
            stage(spark, docs, data_dir)
        ), remaining_ids - set(removed)
        assert docs.dtypes == expected_dtypes
        assert {row.doc_id for row in docs.select("doc_id").collect()} == remaining_ids

    remaining_rows = records(docs)
    assert len(remaining_rows) == len(remaining_ids)
    for row in remaining_rows:
        original = texts[row["doc_id"]]
        assert row["n_chars"] == len(row["text"] or "")
        if row["doc_id"] in byte_repeats:
            assert passage[:50] not in row["text"] and row["text"].startswith(
                original[:300]
            )
        elif row["doc_id"] in word_repeats:
            assert row["text"] == original.replace(short_passage, "")
        else:
            assert row["text"] == original
    blocks = records(corpus_pipeline.PIPELINE_STAGES[-1][1](spark, docs, data_dir))
    total_words = sum(
        len((row["text"] or "").encode().split()) for row in remaining_rows
    )
    assert sum(block["n_words"] for block in blocks) == pytest.approx(
        total_words, abs=2
    )
    assert {n for block in blocks for n in block["doc_ids"]} <= remaining_ids
