"""Find near-duplicate embeddings: get candidates from ``pivot_index``, verify by cosine similarity.

Skew from large groups of duplicates is handled in three ways, none of which loses a match:

- Identical vectors are deduplicated into one weighted node.
- Vectors within half the threshold angle of the same pivot form its *core*. By the triangle
  inequality they all match each other, so those matches are counted without pairwise comparison.
- Long inverted lists are split into blocks, and each pair of blocks is a *tile* handled by one
  task. A tile returns a match count and one edge per node instead of all matching pairs.
"""

import math
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from eventlake.llm.clusters import smallest_reachable
from eventlake.llm.hash_arrays import group_indices_by_value
from eventlake.llm.pivot_index import (
    LIST_PIVOTS,
    PivotIndex,
    fit_index,
    count_shared_pivots,
    unit_vectors,
)
from eventlake.llm.rows import content_key
from eventlake.llm.sampling import stratified_sample
from eventlake.operators.components import min_component_labels
from eventlake.session import Scratch, shuffle_partitions, materialize_as_parquet

_LIST_KEYS = ["scope", "list"]
_MIN_SAMPLE_SIZE = 1000
_MIN_BLOCK_SIZE = 256
_VECTORS_PER_BATCH = 1024

# Prevents floating-point error from assigning a vector to a core when it lies just outside.
_CORE_MARGIN = 1e-9


def cluster_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.93,
    *,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    label: str | None = "label",
    recall: float = 0.99,
    max_pivots: int = 4096,
    list_pivots: int | None = None,
    block_size: int = 4096,
) -> DataFrame:
    """Cluster near duplicates, returning ``vec_id``, ``n_links`` and ``component_id`` per row.

    Two rows match if they have the same ``label`` (pass ``None`` to ignore labels), the same
    dimension and a cosine similarity of at least ``threshold``. ``n_links`` is a row's match count,
    and ``component_id`` is the minimum id in its connected component. There are no false positives.
    The index is tuned to the target ``recall`` for pairs exactly at the threshold; recall is higher
    for more similar pairs. It is fitted on at most ``max(3 * max_pivots, 1000)`` distinct vectors,
    but every vector is indexed. ``list_pivots`` is the number of pivots in an inverted list's key.
    By default it grows with the number of vectors per label to keep the lists short; recall is
    tuned for whichever value is used.

    A row has no matches if its label is null, or its vector is null, empty, all zeros or contains a
    null or non-finite value. Duplicate rows are preserved and match each other. Null ids are
    skipped when choosing ``component_id``. Other columns are ignored. ``block_size`` does not
    affect the result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    if list_pivots not in (None, *LIST_PIVOTS):
        raise ValueError(f"list_pivots must be one of {LIST_PIVOTS}")
    keyed_rows = _with_vector_keys(embeddings, vec_id, vector, label)
    with Scratch(embeddings.sparkSession) as scratch:
        nodes = scratch.write(
            keyed_rows.dropna(subset="key")
            .groupBy("key", "scope", "vector")
            .agg(count("*").alias("weight"), F.min("vec_id").alias("first_id"))
        )
        scope_counts = nodes.groupBy("scope").count()
        n_nodes, n_pairs = scope_counts.agg(
            F.sum("count"), F.sum(F.pow("count", 2))
        ).first()
        # About sqrt(n) pivots balances signature and search cost; a typical list fits in one block.
        sqrt_n, avg_scope_size = (
            (math.isqrt(n_nodes), n_pairs / n_nodes) if n_nodes else (0, 0)
        )
        n_pivots = min(max_pivots, 4 * sqrt_n + 1)
        indexes = _fit_indexes(
            nodes, n_pivots, threshold, recall, avg_scope_size, list_pivots
        )
        indexed = scratch.write(_with_signatures(nodes, indexes, threshold))
        tiles = _assign_tiles(
            indexed, min(block_size, max(_MIN_BLOCK_SIZE, 2 * sqrt_n)), scratch
        )
        links = scratch.write(
            _search(tiles, indexes, threshold).union(
                _link_within_cores(indexed, scratch)
            )
        )

        edges = (
            links.filter("key != centre")
            .select("key", "centre")
            .toDF("source", "target")
        )
        duplicates = nodes.select("key", (col("weight") - 1).alias("links"), "first_id")
        by_node = duplicates.unionByName(
            links.drop("centre"), allowMissingColumns=True
        ).groupBy("key")
        totals = by_node.agg(
            F.sum("links").alias("links"), F.min("first_id").alias("first_id")
        )
        clusters = materialize_as_parquet(
            smallest_reachable(scratch.write(totals), edges, scratch)
        )
    return keyed_rows.join(clusters, "key", "left").select(
        "vec_id",
        coalesce("links", lit(0)).alias("n_links"),
        coalesce("component_id", "vec_id").alias("component_id"),
    )


def _with_vector_keys(
    embeddings: DataFrame, vec_id: str, vector: str, label: str | None
) -> DataFrame:
    """Add a deduplication ``key`` (null for invalid rows) and a comparison group, ``scope``."""
    values = col(vector)
    group = col(label) if label else lit(0)
    is_finite = forall(
        values, lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    is_valid = group.isNotNull() & is_finite & exists(values, lambda value: value != 0)
    return embeddings.select(
        col(vec_id).alias("vec_id"),
        when(is_valid, content_key(group, values)).alias("key"),
        content_key(group, size(values)).alias("scope"),
        values.alias("vector"),
    )


def _fit_indexes(
    nodes: DataFrame,
    n_pivots: int,
    threshold: float,
    recall: float,
    avg_scope_size: float,
    list_pivots: int | None,
) -> dict[int, PivotIndex]:
    """Fit one pivot index per vector dimension."""
    by_dim = nodes.select(size("vector").alias("label"), "vector")
    sample = stratified_sample(by_dim, max(3 * n_pivots, _MIN_SAMPLE_SIZE)).toArrow()
    sample, indexes = sample.sort_by("draw"), {}
    for dim, row_ids in group_indices_by_value(sample["label"].to_numpy()):
        vectors = _to_unit_matrix(sample["vector"].take(row_ids))
        indexes[dim] = fit_index(
            vectors, n_pivots, threshold, recall, avg_scope_size, list_pivots
        )
    return indexes


def _with_signatures(
    nodes: DataFrame, indexes: Mapping[int, PivotIndex], threshold: float
) -> DataFrame:
    """Add each node's ``signature``, inverted ``lists`` and ``core`` (-1 if it has none)."""
    core_threshold = math.sqrt((1 + threshold) / 2) + _CORE_MARGIN

    def add_signatures(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dim, row_ids in group_indices_by_value(
                batch["vector"].value_lengths().to_numpy()
            ):
                rows, index = batch.take(row_ids), indexes[dim]
                vectors = _to_unit_matrix(rows["vector"])
                signatures = index.signatures(vectors)
                nearest_pivot = signatures[:, 0]
                in_core = (vectors * index.pivots[nearest_pivot]).sum(
                    axis=1
                ) >= core_threshold
                new_columns = {
                    "signature": _to_list_array(signatures),
                    "lists": _to_list_array(index.lists(signatures)),
                    "core": np.where(in_core, nearest_pivot, -1),
                }
                yield pa.record_batch(
                    dict(zip(rows.column_names, rows.columns)) | new_columns
                )

    rows = nodes.select("key", "scope", "vector", "weight")
    schema = (
        f"{rows.schema.toDDL()}, signature array<int>, lists array<bigint>, core int"
    )
    return rows.mapInArrow(add_signatures, schema)


def _assign_tiles(indexed: DataFrame, block_size: int, scratch: Scratch) -> DataFrame:
    """Replicate each posting to every (``low``, ``high``) tile that includes its ``block``.

    If a list's largest core exceeds ``block_size``, it is isolated in dedicated blocks that are
    never compared with each other.
    """
    postings = indexed.withColumn("list", explode("lists"))
    is_large_core = (col("core") >= 0) & (col("count") > block_size)
    largest_core = F.max(when(is_large_core, struct("count", "core")))
    core_size = coalesce(largest_core["count"], lit(0))
    list_stats = (
        postings.groupBy(*_LIST_KEYS, "core")
        .count()
        .groupBy(*_LIST_KEYS)
        .agg(
            F.sum("count").alias("size"),
            largest_core["core"].alias("apart"),
            ceil((F.sum("count") - core_size) / block_size).alias("plain_blocks"),
            ceil(core_size / block_size).alias("core_blocks"),
        )
        .filter("size > 1 AND plain_blocks > 0")
    )
    is_isolated = col("core").eqNullSafe(col("apart"))
    plain_blocks = col("plain_blocks")

    def hash_bucket(count_col: str) -> Column:
        return pmod(xxhash64("key"), col(count_col))

    block = when(is_isolated, plain_blocks + hash_bucket("core_blocks")).otherwise(
        hash_bucket("plain_blocks")
    )
    n_paired_blocks = plain_blocks + when(is_isolated, 0).otherwise(col("core_blocks"))
    return (
        postings.join(scratch.write(list_stats), _LIST_KEYS)
        .withColumn("block", block)
        .withColumn("partner", explode(sequence(lit(0), n_paired_blocks - 1)))
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .select(
            *_LIST_KEYS,
            "low",
            "high",
            "block",
            "key",
            "weight",
            "core",
            "signature",
            "vector",
        )
    )


def _search(
    tiles: DataFrame, indexes: Mapping[int, PivotIndex], threshold: float
) -> DataFrame:
    """Search each tile for matches, returning one row per tile and matched node.

    Each row has the node's ``key``, its match count in the tile (``links``) and the representative
    of its connected component within the tile (``centre``).
    """

    def search_tile(tile: pa.Table) -> pa.Table:
        vectors = _to_unit_matrix(tile["vector"])
        weights = tile["weight"].to_numpy()
        nodes = np.arange(len(tile))
        match_counts = np.zeros(len(tile), np.int64)
        roots = nodes
        for left, right in _verified_pairs(
            tile, vectors, indexes[vectors.shape[1]], threshold
        ):
            np.add.at(match_counts, left, weights[right])
            np.add.at(match_counts, right, weights[left])
            roots = min_component_labels(
                np.append(left, nodes), np.append(right, roots), len(tile)
            )
        matched = np.flatnonzero(match_counts)
        keys = tile["key"]
        columns = [keys.take(matched), match_counts[matched], keys.take(roots[matched])]
        return pa.table(columns, ["key", "links", "centre"])

    tile_key = [*_LIST_KEYS, "low", "high"]
    partitioned = tiles.repartition(shuffle_partitions(tiles.sparkSession), *tile_key)
    return partitioned.groupBy(*tile_key).applyInArrow(
        search_tile, "key binary, links bigint, centre binary"
    )


def _verified_pairs(
    tile: pa.Table, vectors: np.ndarray, index: PivotIndex, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of the tile's matching pairs.

    To avoid double counting, a pair is emitted only by the lowest list containing both vectors.
    """
    signatures = _rows(tile["signature"])
    cores = tile["core"].to_numpy()
    list_id, low, high = (tile[column][0].as_py() for column in ("list", "low", "high"))
    pivots = signatures[:, : index.posted]
    lower_pivots = np.where(pivots < index.highest_pivot(list_id), pivots, -1)

    def split_into_batches(block: int) -> list[np.ndarray]:
        rows = np.flatnonzero(tile["block"].to_numpy() == block)
        return [
            rows[i : i + _VECTORS_PER_BATCH]
            for i in range(0, len(rows), _VECTORS_PER_BATCH)
        ]

    for left in split_into_batches(low):
        for right in split_into_batches(high):
            if low == high and left[0] > right[0]:
                continue
            is_candidate = (
                count_shared_pivots(signatures[left], signatures[right])
                >= index.min_shared
            )
            is_candidate &= (
                count_shared_pivots(lower_pivots[left], pivots[right])
                == index.list_pivots - 1
            )
            is_candidate &= (cores[left, None] != cores[right]) | (cores[right] < 0)
            if low == high:
                is_candidate &= left[:, None] < right
            rows, columns = np.nonzero(is_candidate)
            if len(rows) > is_candidate.size / 16:
                similarities = (vectors[left] @ vectors[right].T)[rows, columns]
            else:
                similarities = np.einsum(
                    "ij,ij->i", vectors[left[rows]], vectors[right[columns]]
                )
            if (is_match := similarities >= threshold).any():
                yield left[rows[is_match]], right[columns[is_match]]


def _link_within_cores(indexed: DataFrame, scratch: Scratch) -> DataFrame:
    """Count the matches within each core, returning the same schema as ``_search``."""
    members = indexed.filter("core >= 0").select("scope", "core", "key", "weight")
    core_stats = members.groupBy("scope", "core").agg(
        F.sum("weight").alias("total"), F.min("key").alias("centre")
    )
    joined = members.join(scratch.write(core_stats), ["scope", "core"])
    return joined.select("key", (col("total") - col("weight")).alias("links"), "centre")


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def _rows(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.asarray(pc.list_flatten(list_array)).reshape(len(list_array), -1)


def _to_unit_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return unit_vectors(_rows(list_array))
