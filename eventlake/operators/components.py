"""Compute connected components by randomised contraction.

Each iteration assigns every node a random priority and merges it into the highest-priority node it
is known to be connected to, shrinking the graph by a constant factor in expectation (Bögeholz,
Brand and Todor, "In-database connected component analysis", 2020). This implementation considers a
node's entire local component within its edge partition, not just its neighbours, so few iterations
are needed. The final iteration runs once the remaining edges fit in a single task.
"""

import itertools
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, min_by, struct, xxhash64

from eventlake.session import Scratch, materialize_as_parquet


def connected_components(edges: DataFrame, edges_per_task: int = 500_000) -> DataFrame:
    """Label each ``node`` in the ``source`` and ``target`` columns with its ``component``.

    Node IDs may be numeric, string or binary, and each label is the ID of a node in the component.
    Each task holds about ``edges_per_task`` edges in memory.
    """
    with Scratch(edges.sparkSession) as scratch:
        edges = scratch.write(edges.select("source", "target"))
        levels = []
        for seed in itertools.count():
            if edges.count() <= edges_per_task:
                break
            # Rebalancing co-locates each node's edges but splits those of high-degree nodes.
            partitioned_edges = edges.hint("rebalance", "source")
            star_edges = scratch.write(
                _contract_local_components(partitioned_edges, seed, edges_per_task)
            )
            representative = min_by(
                "centre", struct(xxhash64(lit(seed), "centre"), "centre")
            )
            levels.append(
                scratch.write(
                    star_edges.groupBy("node").agg(representative.alias("component"))
                )
            )
            edges = scratch.write(_relabel_edges(star_edges, levels[-1]))

        labels = _contract_local_components(
            edges.coalesce(1), seed, edges_per_task
        ).toDF("node", "component")
        for representatives in reversed(levels):
            next_level_labels = labels.toDF("component", "merged_into")
            labels = representatives.join(
                next_level_labels, "component", "left"
            ).select("node", coalesce("merged_into", "component").alias("component"))
        return materialize_as_parquet(labels)


def min_component_labels(
    sources: np.ndarray, targets: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Label each node in ``range(num_nodes)`` with the smallest node ID in its component."""
    labels = np.arange(num_nodes)
    while not np.array_equal(left := labels[sources], right := labels[targets]):
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(labels, compressed_labels := labels[labels]):
            labels = compressed_labels
    return labels


def _contract_local_components(
    edges: DataFrame, seed: int, edges_per_task: int
) -> DataFrame:
    """Replace each partition-local component with a star centred on its highest-priority node."""

    def contract_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, num_edges = [], 0
        for batch in batches:
            buffer.append(batch)
            num_edges += batch.num_rows
            if num_edges >= edges_per_task:
                yield _build_star_edges(buffer)
                buffer, num_edges = [], 0
        if num_edges:
            yield _build_star_edges(buffer)

    node_type = edges.schema["source"].dataType.simpleString()
    priorities = {
        f"{endpoint}_priority": xxhash64(lit(seed), endpoint)
        for endpoint in ("source", "target")
    }
    return edges.withColumns(priorities).mapInArrow(
        contract_partition, f"node {node_type}, centre {node_type}"
    )


def _relabel_edges(star_edges: DataFrame, representatives: DataFrame) -> DataFrame:
    """Replace each node with its representative, dropping self-loops and duplicate edges."""
    source_relabelled = star_edges.join(
        representatives.toDF("node", "source"), "node"
    ).select("source", "centre")
    relabelled = source_relabelled.distinct().join(
        representatives.toDF("centre", "target"), "centre"
    )
    return relabelled.filter("source != target").select("source", "target").distinct()


def _build_star_edges(batches: Sequence[pa.RecordBatch]) -> pa.RecordBatch:
    def concat_endpoint_columns(suffix: str) -> pa.Array:
        columns = [
            batch[endpoint + suffix]
            for endpoint in ("source", "target")
            for batch in batches
        ]
        return pa.concat_arrays(columns)

    endpoints = concat_endpoint_columns("").dictionary_encode()
    codes = endpoints.indices.to_numpy()
    priorities = np.empty(len(endpoints.dictionary), dtype=np.int64)
    priorities[codes] = concat_endpoint_columns("_priority").to_numpy()
    priority_order = np.argsort(priorities)
    nodes = endpoints.dictionary.take(priority_order)
    sources, targets = np.split(np.argsort(priority_order)[codes], 2)
    centres = nodes.take(min_component_labels(sources, targets, len(nodes)))
    return pa.record_batch([nodes, centres], ["node", "centre"])
