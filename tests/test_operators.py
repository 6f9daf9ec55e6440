"""Test distributed operators against Python references, forcing work across many partitions."""

import itertools
import math
import random
from collections import Counter, defaultdict
from collections.abc import Iterator
from datetime import timedelta

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    lit,
    shiftright,
    spark_partition_id,
    when,
    year,
)

from eventlake.analytics.volume import (
    map_application_days,
    with_inter_event_times,
    with_inter_event_times_bucketed,
)
from eventlake.operators import copies, joins
from eventlake.operators.ancestry import _extend_walks, find_roots
from eventlake.operators.batching import BatchPolicy, assign_batches
from eventlake.operators.components import _relabel_edges, connected_components
from eventlake.operators.groups import map_groups
from eventlake.operators.ordered import (
    RunningAggregate,
    exact_percentiles,
    with_position,
    with_preceding_aggregates,
)
from eventlake.operators.queue_batches import queue_batches
from eventlake.queries.ingestion import batch_by_size_or_age
from eventlake.queries.usage import identity_components
from eventlake.schemas import MESSAGE_SCHEMA
from eventlake.session import overridden
from eventlake.sources.inputs import read_input
from tests.support import (
    assert_same_rows,
    make_df,
    read_input_records,
    get_query_plan,
    collect_tuples,
    utc,
)


@pytest.fixture(autouse=True)
def many_tasks(spark):
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def max_partition_row_count(df):
    return max(Counter(collect_tuples(df.select(spark_partition_id()))).values())


@pytest.mark.parametrize("ties", [False, True])
@pytest.mark.parametrize("descending", [False, True])
def test_running_aggregates_carry_across_slices(spark, descending, ties):
    rng = random.Random(2)
    sample = rng.choices if ties else rng.sample
    groups = {key: sample(range(-100, 100), k=60) for key in ("a", "", None)}
    df = make_df(
        spark, "key string, n bigint", [(k, n) for k, ns in groups.items() for n in ns]
    )
    n = col("n")
    aggregates = {
        "sum": RunningAggregate(F.sum, n, "total"),
        "odd": RunningAggregate(F.max, when(n % 2 != 0, n)),
    }
    order = n if ties else ["n"]
    result = with_preceding_aggregates(
        df, ["key"], order, floor(n / 9), aggregates, descending=descending
    )

    expected = []
    for key, values in groups.items():
        for value in values:
            preceding = [v for v in values if (v > value if descending else v < value)]
            max_odd = max((v for v in preceding if v % 2), default=None)
            expected.append(
                (
                    key,
                    value,
                    sum(preceding) if preceding else None,
                    max_odd,
                    sum(values),
                )
            )
    assert_same_rows(result, expected)


def test_running_aggregates_share_one_scan_of_distinct_rows(spark, small_data):
    events = read_input(spark, small_data, "app_events")
    timestamps = events.select("application", "timestamp").distinct()
    aggregates = {"previous": RunningAggregate(F.max, col("timestamp"))}
    result = with_preceding_aggregates(
        timestamps, ["application"], ["timestamp"], year("timestamp"), aggregates
    )
    result.collect()
    assert (
        get_query_plan(result).partition("== Initial Plan ==")[0].count("FileScan") == 1
    )


def test_positions_are_contiguous_and_duplicates_span_partitions(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["a", None]), rng.randrange(500)) for _ in range(1000)] + [
        ("a", 7)
    ] * 3000
    df = make_df(spark, "key string, n bigint", rows).repartition(16)
    expected = [
        (key, n, position)
        for key in ("a", None)
        for position, n in enumerate(sorted(n for k, n in rows if k == key))
    ]
    result = with_position(df, ["key"], ["n"])
    assert_same_rows(result, expected)
    assert max_partition_row_count(result) < len(rows) / 4


@pytest.mark.parametrize("fixed_slices", [False, True])
def test_exact_percentiles(spark, fixed_slices):
    rng = random.Random(4)
    groups = {
        size: [rng.randrange(-99, 99) for _ in range(size)]
        for size in (1, 2, 20, 100, 701)
    }
    df = make_df(
        spark, "size int, n bigint", [(k, n) for k, ns in groups.items() for n in ns]
    )
    percentiles = {"p1": 1, "p50": 50, "p95": 95, "p100": 100}
    slice_by = shiftright("n", 3) if fixed_slices else None
    histogram = df.groupBy("size", "n").count()
    expected = [
        (
            size,
            *(
                sorted(values)[math.ceil(size * p / 100) - 1]
                for p in percentiles.values()
            ),
        )
        for size, values in groups.items()
    ]
    result = exact_percentiles(histogram, ["size"], "n", percentiles, slice_by=slice_by)
    assert_same_rows(result, expected)


def test_batches_close_at_size_limit_and_window_end(spark):
    last_instant = utc("2024-01-01T00:04:59.999999")
    next_start = utc("2024-01-01T00:05:00")
    rows = [(n, last_instant, "") for n in range(1001)] + [
        (n, next_start, "") for n in range(1000)
    ]
    sizes = (
        assign_batches(make_df(spark, MESSAGE_SCHEMA, rows))
        .groupBy("window_start", "batch_seq")
        .count()
    )
    start = utc("2024-01-01T00:00:00")
    assert_same_rows(sizes, [(start, 0, 1000), (start, 1, 1), (next_start, 0, 1000)])


def reference_batches(deliveries, policy):
    batches = []
    max_age = timedelta(seconds=policy.window_seconds)
    for delivery in sorted(deliveries):
        has_capacity = batches and len(batches[-1]) < policy.max_messages
        if not (has_capacity and delivery[0] - batches[-1][0][0] < max_age):
            batches.append([])
        batches[-1].append(delivery)
    return [(n, b[0][1], b[0][0], b[-1][0], len(b)) for n, b in enumerate(batches)]


@pytest.mark.parametrize(
    ("size", "per_block", "fan_in"), [(5, 1, 6), (7, 3, 1000), (1, 90, 2)]
)
def test_queue_batches_span_block_boundaries(spark, size, per_block, fan_in):
    rng = random.Random(size)
    seconds = itertools.accumulate(rng.choices([0, 0, 0, 1, 1, 2, 5, 10], k=353))
    rows = [
        (rng.randrange(9), utc("1969-12-31T23:55") + timedelta(0, s), "")
        for s in seconds
    ]
    policy = BatchPolicy(size, 10)
    result = queue_batches(
        make_df(spark, MESSAGE_SCHEMA, rows),
        policy,
        batches_per_block=per_block,
        blocks_per_task=fan_in,
    )
    assert_same_rows(
        result, reference_batches([(row[1], row[0]) for row in rows], policy)
    )


def test_queue_batches_match_reference_on_input_tables(spark, any_data):
    messages = read_input_records(any_data, "queue_messages")
    deliveries = [
        (message["received_at"], message["message_id"]) for message in messages
    ]
    expected = reference_batches(deliveries, BatchPolicy(1000, 300))
    assert_same_rows(batch_by_size_or_age(spark, any_data), expected)


def reference_components(edges):
    component_by_node = {}
    for edge in edges:
        merged = frozenset().union(
            *(component_by_node.get(node, {node}) for node in edge)
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


@pytest.mark.parametrize("edges_per_task", [20, 10_000])
def test_connected_components_on_chain_star_and_random_graphs(spark, edges_per_task):
    rng = random.Random(5)
    edges = [(f"c{n}", f"c{n + 1}") for n in range(300)] + [
        ("hub", f"h{n}") for n in range(300)
    ]
    edges += [(f"r{rng.randrange(300)}", f"r{rng.randrange(300)}") for _ in range(170)]
    edges += [("alone", "alone")]
    nodes_by_label = defaultdict(list)
    edges_df = make_df(spark, "source string, target string", edges)
    labels = connected_components(edges_df, edges_per_task)
    for node, label in collect_tuples(labels):
        nodes_by_label[label].append(node)
    assert sorted(map(sorted, nodes_by_label.values())) == sorted(
        map(sorted, reference_components(edges))
    )


def test_identity_components_match_reference_on_input_tables(spark, any_data):
    data_maps = [
        event["data"] or {} for event in read_input_records(any_data, "app_events")
    ]
    edges = {
        tuple((k, m[k]) for k in ("device", "user") if m.get(k)) for m in data_maps
    }
    expected = []
    for component in reference_components(edges):
        devices = [name for kind, name in component if kind == "device"]
        expected += [
            (d, min(devices), len(devices), len(component) - len(devices))
            for d in devices
        ]
    assert_same_rows(identity_components(spark, any_data), expected)


def test_find_roots_handles_deep_orphaned_and_cyclic_chains(spark):
    def make_chain(scope, length, top_parent):
        return [(scope, str(n), str(n - 1) if n else top_parent) for n in range(length)]

    nodes = (
        make_chain("deep", 70, None)
        + make_chain(None, 33, "69")
        + make_chain("loop", 40, "6")
    )
    nodes += make_chain("self", 1, "0")
    expected = [("deep", str(n), "rooted", "0", n) for n in range(70)]
    expected += [(None, str(n), "orphaned", "0", n) for n in range(33)]
    expected += [
        (*node[:2], "cyclic", None, None)
        for node in nodes
        if node[0] in ("loop", "self")
    ]
    df = make_df(spark, "scope string, node string, parent string", nodes)
    assert_same_rows(find_roots(df, ["scope"]), expected)


def test_inter_event_times_match_across_arrow_batches_and_buckets(spark, awkward_data):
    events = read_input(spark, awkward_data, "app_events")
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        assert_same_rows(
            with_inter_event_times(events),
            collect_tuples(with_inter_event_times_bucketed(events)),
        )


def test_map_groups_streams_large_group_in_order(spark):
    def check_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row_count = 0
        for batch in batches:
            assert len(batch) <= 100_000 and batch["id"][0].as_py() == row_count
            row_count += len(batch)
        yield pa.record_batch({"rows": [row_count]})

    df = spark.range(2_000_000, -1, -1).select("id", (col("id") < 0).alias("key"))
    result = map_groups(
        df, ["key"], check_batches, "rows bigint", order=["id"], use_arrow=True
    )
    assert collect_tuples(result) == [(2_000_001,)]


def test_pandas_function_receives_complete_groups(spark, awkward_data):
    events = read_input(spark, awkward_data, "app_events")
    args = (
        events,
        lambda pdf: pdf.head(1).assign(rows=len(pdf))[["rows"]],
        "rows bigint",
    )
    group_sizes = Counter(
        (event["application"], event["timestamp"] and event["timestamp"].date())
        for event in read_input_records(awkward_data, "app_events")
    )
    assert_same_rows(
        map_application_days(*args), [(size,) for size in group_sizes.values()]
    )


@pytest.mark.parametrize(
    ("limit", "join"), [(10**6, "BroadcastHashJoin"), (10, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_within_size_limit(spark, monkeypatch, limit, join):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    joined = spark.range(100).join(joins.broadcast_if_small(spark.range(10)), "id")
    assert join in get_query_plan(joined)
    assert joined.count() == 10


def test_salted_join_distributes_duplicate_rows_of_hot_key(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 100)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 50)
    join_key = when(col("id") % 2 == 0, col("id"))
    df = spark.range(4000, numPartitions=40).select(join_key.alias("key"))
    lookup = df.groupBy("key").count().where("key IS DISTINCT FROM 0")
    joined = joins.join_lookup(df, lookup, ["key"], "count", "left")
    expected = [
        (0, None),
        *((key, 1) for key in range(2, 4000, 2)),
        *[(None, 2000)] * 2000,
    ]
    assert_same_rows(joined, expected)
    assert max_partition_row_count(joined) < 1000


def test_repeated_rows_are_distributed_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(copies, "COPIES_PER_CHUNK", 10)
    counts = [("none", 0), ("chunk", 10), ("more", 11), (None, 3999)]
    repeated = copies.repeat_rows(make_df(spark, "name string, n bigint", counts), "n")
    assert_same_rows(
        repeated, [(name,) for name, count in counts for _ in range(count)]
    )
    assert max_partition_row_count(repeated) < 1000


def test_hot_parent_and_giant_component_use_aqe_skew_join(spark):
    ids = spark.range(100_000, numPartitions=16)
    skewed_key = when(col("id") % 2 == 0, 0).otherwise(col("id"))
    walks = ids.select(
        col("id").alias("node"),
        lit(None).cast("string").alias("status"),
        col("id").alias("root"),
        lit(0).alias("depth"),
        skewed_key.alias("parent"),
    )
    star_edges = ids.select("id", skewed_key).toDF("node", "centre")
    labels = ids.select("id", col("id") + 1).toDF("node", "component")
    # Scale Spark's skew thresholds down to suit this small dataset.
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.shuffle.partitions": "16",
    }
    with overridden(spark, skew_conf):
        for joined in (
            _extend_walks(walks, walks, []),
            _relabel_edges(star_edges, labels),
        ):
            joined.collect()
            assert "SortMergeJoin(skew=true)" in get_query_plan(joined)
