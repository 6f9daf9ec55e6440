"""Tests for SimHash and embedding near-duplicate detection against all-pairs comparison."""

import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import lit

from eventlake.llm import simhash
from eventlake.llm.embedding_dedup import cluster_embeddings
from eventlake.llm.pivot_index import fit_index, unit_vectors
from eventlake.llm.simhash import (
    drop_near_duplicates,
    cluster_fingerprints,
    cluster_near_duplicates,
)
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    reference_component_ids,
    generate_text,
    texts,
)
from tests.support import make_df, records, collect_tuples

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, 1)) if words]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_clusters(ids, fingerprints, max_distance=3):
    pairs = itertools.combinations(range(len(ids)), 2)
    unsigned = [signed % 2**64 for signed in fingerprints]
    edges = [
        (a, b)
        for a, b in pairs
        if (unsigned[a] ^ unsigned[b]).bit_count() <= max_distance
    ]
    return reference_component_ids(ids, edges)


def make_duplicate_and_edge_case_rows():
    corpus = [
        generate_text(n % 4, 600) + " more" * (n // 4) for n in range(24)
    ] + EDGE_CASE_TEXTS
    corpus += [
        generate_text(9, 40_000),
        generate_text(1, 600).upper(),
        "one two three four",
    ]
    null_or_duplicate_id_rows = [
        (None, corpus[0]),
        (None, generate_text(20, 50)),
        (2, corpus[2]),
        (5, generate_text(21, 9)),
    ]
    return [*enumerate(corpus), *null_or_duplicate_id_rows]


def test_fingerprints_and_clusters_match_reference(spark):
    rows = make_duplicate_and_edge_case_rows()
    ids = [row[0] for row in rows]
    fingerprints = [reference_simhash(row[1]) for row in rows]
    clusters = records(cluster_near_duplicates(texts(spark, rows)))
    actual = [
        (row["doc_id"], row["fingerprint"] % 2**64, row["component_id"])
        for row in clusters
    ]
    assert Counter(actual) == Counter(
        zip(ids, fingerprints, reference_clusters(ids, fingerprints))
    )


def test_chunking_does_not_change_fingerprint(monkeypatch):
    monkeypatch.setattr("eventlake.llm.rows._SECTION_BYTES", 1)
    for text in [
        *filter(None, EDGE_CASE_TEXTS),
        *(generate_text(n, n, "cc") + " " * (n % 2) for n in range(9)),
    ]:
        assert simhash.fingerprint(text.encode(), 3) == reference_simhash(text)


def test_deduplication_keeps_one_row_per_cluster(spark):
    rows = sorted(
        make_duplicate_and_edge_case_rows(),
        key=lambda row: (row[0] is None, row[0] or 0),
    )
    component_ids = reference_clusters(
        range(len(rows)), [reference_simhash(text) for _, text in rows]
    )
    documents = texts(spark, rows)
    deduplicated = drop_near_duplicates(documents)
    assert deduplicated.columns == documents.columns
    assert Counter(collect_tuples(deduplicated.select("doc_id", "text"))) == Counter(
        rows[n] for n in set(component_ids)
    )


@pytest.mark.parametrize(
    ("max_distance", "max_bucket"), [(3, 512), (3, 40), (1, 20), (0, 512)]
)
def test_dense_clusters_and_chains_match_reference_components(
    spark, max_distance, max_bucket
):
    rng = random.Random(max_distance)
    fingerprints, noisy_bits = [rng.getrandbits(64) for _ in range(50)], rng.sample(
        range(64), 18
    )
    fingerprints += [
        fingerprints[0] ^ sum(1 << bit for bit in noisy_bits if rng.random() < 0.25)
        for _ in range(700)
    ]
    for _ in range(200):
        flipped_bits = rng.sample(range(64), rng.randint(1, 4))
        fingerprints.append(fingerprints[-1] ^ sum(1 << bit for bit in flipped_bits))
    fingerprints = [unsigned - 2**63 for unsigned in fingerprints]
    df = make_df(
        spark, "doc_id bigint, fingerprint bigint", list(enumerate(fingerprints))
    )
    clusters = cluster_fingerprints(df, max_distance, max_bucket)
    actual = clusters.select("fingerprint", "component_id")
    expected = reference_clusters(range(len(fingerprints)), fingerprints, max_distance)
    assert dict(collect_tuples(actual)) == dict(zip(fingerprints, expected))


def reference_similar_pairs(vectors, labels, threshold=0.93):
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (normalized @ normalized.T >= threshold) & np.equal.outer(
        labels, labels
    )
    np.fill_diagonal(adjacency, False)
    return adjacency


def make_vectors_with_similarity(rng, vectors, cosine):
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.normal(size=normalized.shape)
    orthogonal -= (orthogonal * normalized).sum(axis=1, keepdims=True) * normalized
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return cosine * normalized + math.sqrt(1 - cosine**2) * orthogonal


def classes_of(spark, vectors, labels, **options):
    rows = list(zip(range(len(vectors)), vectors.tolist(), labels.tolist()))
    return np.array(
        sorted(
            collect_tuples(
                cluster_embeddings(make_df(spark, VECTOR_SCHEMA, rows), **options)
            )
        )
    )


@pytest.mark.parametrize("shift", [0, 1.2], ids=["all directions", "narrow cone"])
def test_high_recall_and_no_false_positives_near_threshold(spark, shift):
    rng = np.random.default_rng(1)
    originals = rng.normal(size=(3000, 64)) + shift
    neighbours = [
        make_vectors_with_similarity(rng, originals[:1000], 0.9301),
        make_vectors_with_similarity(rng, originals[1000:1500], 0.9299),
    ]
    vectors = np.vstack([originals, *neighbours])
    labels = np.zeros(len(vectors), int)
    actual = classes_of(spark, vectors, labels)[:, 1]
    expected = reference_similar_pairs(vectors, labels).sum(1)
    assert (actual <= expected).all()
    assert actual.sum() >= 0.97 * expected.sum()


@pytest.mark.parametrize("list_pivots", [2, 3])
def test_multi_pivot_lists_count_each_pair_once(spark, list_pivots):
    rng = np.random.default_rng(4)
    originals = rng.normal(size=(250, 64))
    neighbours = [
        make_vectors_with_similarity(rng, originals[:200], 0.9301),
        make_vectors_with_similarity(rng, originals[200:], 0.9299),
    ]
    vectors = np.vstack([originals, *neighbours])
    labels = np.zeros(len(vectors), int)
    actual = classes_of(spark, vectors, labels, max_pivots=24, list_pivots=list_pivots)[
        :, 1
    ]
    expected = reference_similar_pairs(vectors, labels).sum(1)
    assert (actual <= expected).all()
    assert actual.sum() >= 0.97 * expected.sum()


def test_index_for_larger_corpus_reduces_candidate_pairs_and_keeps_recall():
    rng = np.random.default_rng(3)
    sample, queries = (
        unit_vectors(rng.normal(size=(n_rows, 64))) for n_rows in (12_288, 3000)
    )
    sample[::3] = make_vectors_with_similarity(
        rng, np.repeat(sample[:1], 4096, axis=0), 0.99
    )
    neighbours = make_vectors_with_similarity(rng, queries, 0.9301)
    pivot_counts = []
    candidate_counts = []
    for n_vectors in (1e5, 1e8, 1e11):
        index = fit_index(sample, 4096, 0.93, 0.99, n_vectors)
        query_lists, neighbour_lists = (
            index.lists(index.signatures(vectors)) for vectors in (queries, neighbours)
        )
        assert (
            np.mean(
                [not set(a).isdisjoint(b) for a, b in zip(query_lists, neighbour_lists)]
            )
            >= 0.98
        )
        list_sizes = np.unique(query_lists, return_counts=True)[1]
        pivot_counts.append(index.list_pivots)
        candidate_counts.append(list_sizes @ (list_sizes - 1))
    assert pivot_counts == [1, 2, 3]
    assert candidate_counts[0] > 10 * candidate_counts[1] > 10 * candidate_counts[2]


@pytest.mark.parametrize(
    ("block_size", "list_pivots"), [(4096, None), (50, None), (50, 2)]
)
def test_large_near_duplicate_clusters_have_exact_link_counts(
    spark, block_size, list_pivots
):
    rng = np.random.default_rng(2)
    originals = rng.normal(size=(300, 32))
    duplicates = np.repeat(originals[:1], 400, axis=0)
    near_duplicates = [
        make_vectors_with_similarity(rng, duplicates, 0.995),
        make_vectors_with_similarity(rng, duplicates[:150], 0.98),
    ]
    vectors = np.vstack(
        [originals, duplicates[:60], 3 * duplicates[:5], *near_duplicates]
    )
    labels = (np.arange(len(vectors)) % 7 == 0).astype(int)
    adjacency = reference_similar_pairs(vectors, labels)
    actual = classes_of(
        spark, vectors, labels, block_size=block_size, list_pivots=list_pivots
    )
    assert actual[:, 1].tolist() == adjacency.sum(axis=1).tolist()
    edges = np.argwhere(adjacency).tolist()
    assert actual[:, 2].tolist() == reference_component_ids(range(len(vectors)), edges)


def test_invalid_and_incompatible_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    isolated_rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    isolated_rows += [
        (20, [1.0, 1.0], None),
        (21, [1.0, 1.0], None),
        (22, [1.0, 1.0, 0.0], 1),
    ]
    isolated_rows += [(23, [-1.0, -1.0], 1), (24, [2.0], 1)]
    linked_rows = [
        (31, [1e300, 1e300], 1),
        (30, [1e-320, 1e-320], 1),
        *[(32, [1.0, 1.1], 1)] * 2,
    ]
    linked_rows += [(None, [1.0, 0.9], 1)]
    extra_columns = dict.fromkeys(set(CONFLICTING_COLUMNS) - {"label"}, lit(0))
    df = make_df(spark, VECTOR_SCHEMA, isolated_rows + linked_rows).withColumns(
        extra_columns
    )
    expected = [(n, 0, n) for n, _, _ in isolated_rows] + [
        (n, 4, 30) for n, _, _ in linked_rows
    ]
    assert Counter(collect_tuples(cluster_embeddings(df))) == Counter(expected)
