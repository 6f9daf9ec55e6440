"""Tests for source mixing: targets match iterative reallocation and blocks match the plan."""

import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, create_map, lit

from eventlake.llm.mixing import permute_index, plan_mix, cyclic_weights
from tests.llm.corpus import CONFLICTING_COLUMNS
from tests.support import make_df, records, collect_tuples

SCHEMA = "doc_id bigint, text string, source string"


def reference_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    uncapped_weights = {name: (5, 2, 1)[i % 3] for i, name in enumerate(names)}
    targets = {}
    while True:
        remaining, total_weight = sum(sizes.values()) - sum(targets.values()), sum(
            uncapped_weights.values()
        )
        shares = {
            name: remaining * weight / total_weight
            for name, weight in uncapped_weights.items()
        }
        capped = [name for name, share in shares.items() if share > 3 * sizes[name]]
        if not capped:
            return targets | shares
        for name in capped:
            targets[name] = 3 * sizes[name]
            del uncapped_weights[name]


def make_skewed_source_rows():
    source_specs = [
        ("B", 3, 4),
        ("a", 300, 20),
        ("b", 40, 9),
        ("c", 1, 0),
        ("é", 1, 2500),
        (None, 30, 12),
    ]
    rows = []
    for source, n_docs, n_words in source_specs:
        for n in range(len(rows), len(rows) + n_docs):
            size = n_words + n % 3 if n_words else 0
            rows.append((n, "\t ".join(f"{n}:{k}" for k in range(size)), source))
    return rows + [
        (900, None, "a"),
        (901, "", "d"),
        (None, "x y", "b"),
        rows[0],
        rows[0],
        rows[5],
    ]


@pytest.mark.parametrize("size", [1, 2, 97, 1000])
def test_permute_index_produces_key_dependent_permutation(spark, size):
    permutations = [permute_index(col("id"), lit(size), lit(key)) for key in (1, 2)]
    positions = spark.range(size).select(*permutations)
    first, second = zip(*positions.collect())
    assert sorted(first) == sorted(second) == list(range(size))
    assert size < 97 or sum(a == b for a, b in zip(first, second)) < 10


def test_mix_meets_targets_and_is_deterministic(spark):
    rows = make_skewed_source_rows()
    documents = make_df(spark, SCHEMA, rows).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit(0))
    )
    options = {
        "weights": cyclic_weights((5, 2, 1)),
        "block_words": 16,
        "shard_blocks": 40,
    }
    mix = plan_mix(documents, **options)
    usage = records(mix.usage())
    blocks = records(mix.blocks(documents))

    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len((text or "").split())
    targets = reference_targets(sizes)
    sampled_words = Counter()
    assert Counter(row["doc_id"] for row in usage) == Counter(row[0] for row in rows)
    for row in usage:
        assert row["source_size"] == sizes[row["source"]]
        assert row["target"] == pytest.approx(targets[row["source"]])
        epochs = row["target"] / max(row["source_size"], 1)
        assert (
            int(epochs) * row["size"]
            <= row["taken"]
            <= min(3, int(epochs) + 1) * row["size"]
        )
        sampled_words[row["source"]] += row["taken"]
    assert all(
        abs(sampled_words[name] - target) <= 0.5 for name, target in targets.items()
    )

    assert sorted(row["shard"] * 40 + row["slot"] for row in blocks) == list(
        range(len(blocks))
    )
    assert all(len(row["text"].split()) == row["n_words"] <= 16 for row in blocks)
    assert sum(row["n_words"] < 16 for row in blocks) <= 3 * len(sizes)
    words = (word for row in blocks for word in row["text"].split())
    actual_words_by_doc = Counter(word.split(":")[0] for word in words if ":" in word)
    planned_words_by_doc = Counter()
    for row in usage:
        planned_words_by_doc[str(row["doc_id"])] += row["taken"] * (
            row["doc_id"] is not None
        )
    assert actual_words_by_doc == planned_words_by_doc

    source_counts_by_shard = defaultdict(Counter)
    for row in blocks:
        source_counts_by_shard[row["shard"]][row["source"]] += 1
    source_a_counts = [
        shard["a"] for shard in source_counts_by_shard.values() if shard.total() == 40
    ]
    assert 1 < statistics.stdev(source_a_counts) < 6

    repartitioned_mix = plan_mix(documents.repartition(5), **options)
    assert Counter(collect_tuples(repartitioned_mix.usage())) == Counter(
        tuple(row.values()) for row in usage
    )


def test_mix_supports_weight_expression_and_fractional_budget(spark):
    documents = make_df(
        spark, SCHEMA, [(n, "w " * 10, "abc"[n % 3]) for n in range(30)]
    )
    weights = create_map(lit("a"), lit(3), lit("b"), lit(1))
    usage = plan_mix(
        documents, lambda source: weights[source], budget=0.4, block_words=7
    ).usage()
    assert dict(collect_tuples(usage.groupBy("source").sum("taken"))) == {
        "a": 90,
        "b": 30,
        "c": 0,
    }
