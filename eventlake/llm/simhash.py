"""Near-duplicate detection using SimHash fingerprints and pigeonhole blocking.

If two fingerprints differ in at most d bits and are split into d + k blocks, at least k blocks
match exactly. Fingerprints are therefore bucketed on every combination of k blocks, and Hamming
distance is only checked within a bucket (Manku, Jain and Das Sarma, "Detecting near-duplicates for
web crawling", 2007). Oversized buckets are split the same way on their remaining bits, so no match
is missed and each task compares a bounded number of fingerprints at a time.
"""

import itertools
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    map_from_arrays,
    row_number,
    struct,
    xxhash64,
)

from eventlake.llm.clusters import smallest_reachable
from eventlake.llm.rows import (
    content_key,
    sections,
    unique_column_name,
    rebatch_by_key,
    with_text_columns,
)
from eventlake.operators.components import min_component_labels
from eventlake.session import Scratch, materialize_as_parquet

_SEED = 42
_SHINGLES_PER_BATCH = 2**15


def with_fingerprint(
    documents: DataFrame, shingle_words: int = 3, text: str = "text"
) -> DataFrame:
    """Add each full text's ``fingerprint`` as a signed 64-bit integer; see ``fingerprint``."""

    def compute_fingerprints(texts: list[bytes]) -> list[list[int]]:
        return [[_to_int64(fingerprint(content, shingle_words)) for content in texts]]

    return with_text_columns(
        documents, text, compute_fingerprints, "fingerprint bigint"
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a text's SimHash: the bits set in more than half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. Every occurrence of a
    shingle counts. A text shorter than a shingle is one shingle; a text with no words returns 0.
    """
    shingles = map(
        b" ".join, itertools.chain.from_iterable(_shingles(text, shingle_words))
    )
    hashes = map(xxhash.xxh64_digest, shingles, itertools.repeat(_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    for batch in itertools.batched(hashes, _SHINGLES_PER_BATCH):
        bits = np.unpackbits(np.frombuffer(b"".join(batch), np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        num_shingles += len(batch)
    return int.from_bytes(np.packbits(2 * bit_counts > num_shingles).tobytes())


def cluster_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each document's ``doc_id``, row ``key``, ``fingerprint`` and near-duplicate cluster.

    Fingerprints are connected if they differ in at most ``max_distance`` bits. ``component_id`` is
    the minimum ID in the connected component, or null if all its IDs are null; ``component``
    identifies the cluster by one of its fingerprints. Null and empty texts have fingerprint 0 and
    are clustered like any other. Duplicate rows are preserved, and other columns are ignored.
    """
    keyed_df = documents.select(
        col(doc_id).alias("doc_id"),
        content_key(doc_id, text).alias("key"),
        col(text).alias("text"),
    )
    fingerprints_df = materialize_as_parquet(
        with_fingerprint(keyed_df, shingle_words).drop("text")
    )
    return fingerprints_df.join(
        cluster_fingerprints(fingerprints_df, max_distance), "fingerprint"
    ).select("doc_id", "key", "fingerprint", "component", "component_id")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all its columns, per cluster from ``cluster_near_duplicates``.

    The row with the minimum ID is kept, with nulls ordered last. Exact duplicates are also removed.
    """
    texts_df = documents.select(col(doc_id).alias("doc_id"), col(text).alias("text"))
    clusters_df = cluster_near_duplicates(texts_df, shingle_words, max_distance)
    key_col = unique_column_name(documents, "_key")
    rank_col = unique_column_name(documents, "_place")
    canonical_key = F.min(struct(col("doc_id").isNull(), "doc_id", "key"))["key"].alias(
        key_col
    )
    canonical_df = materialize_as_parquet(
        clusters_df.groupBy("component").agg(canonical_key).select(key_col)
    )
    # Each task deduplicates locally before the shuffle, and the join reuses that shuffle.
    return (
        documents.withColumn(key_col, content_key(doc_id, text))
        .withColumn(
            rank_col, row_number().over(Window.partitionBy(key_col).orderBy(doc_id))
        )
        .filter(col(rank_col) == 1)
        .join(canonical_df, key_col)
        .drop(key_col, rank_col)
    )


def cluster_fingerprints(
    df: DataFrame, max_distance: int, max_bucket: int = 512
) -> DataFrame:
    """Return the ``component`` and ``component_id`` of each distinct ``fingerprint``.

    ``df`` must have ``doc_id`` and ``fingerprint`` columns. ``max_bucket`` limits how many
    fingerprints are compared pairwise at once. It does not affect the result.
    """
    if not 0 <= max_distance <= 8:
        raise ValueError("max_distance must be from 0 to 8")
    with Scratch(df.sparkSession) as scratch:
        by_fingerprint = df.groupBy(col("fingerprint").alias("key"))
        nodes_df = scratch.write(by_fingerprint.agg(F.min("doc_id").alias("first_id")))
        masks = _initial_masks(nodes_df.count(), max_distance)
        entries_df = nodes_df.select(
            "key", explode(_mask_literals(masks)).alias("mask")
        )
        members_df = _bounded_buckets(
            entries_df, max_distance, max(max_bucket, 2**max_distance), scratch
        )
        clusters_df = smallest_reachable(
            nodes_df, _spanning_edges(members_df, max_distance), scratch
        )
        return materialize_as_parquet(
            clusters_df.withColumnRenamed("key", "fingerprint").drop("first_id")
        )


def _shingles(text: bytes, length: int) -> Iterator[Iterable[Sequence[bytes]]]:
    """For each section of the text, yield the shingles that end in it."""
    words, has_full_shingle = [], False
    for section in sections(text):
        words = words[max(0, len(words) - length + 1) :] + section.lower().split()
        has_full_shingle |= len(words) >= length
        yield zip(*(words[offset:] for offset in range(length)))
    if words and not has_full_shingle:
        yield [words]


def _initial_masks(num_fingerprints: int, max_distance: int) -> list[int]:
    """Return the fewest block masks for which unrelated fingerprints rarely share a bucket."""
    for matching_blocks in range(1, 5):
        masks = _block_masks(0, max_distance, matching_blocks)
        if 2 ** min(mask.bit_count() for mask in masks) >= 4 * num_fingerprints:
            break
    return masks


def _block_masks(base_mask: int, max_distance: int, matching_blocks: int) -> list[int]:
    """Split the unset bits of ``base_mask`` into blocks and OR it with each block combination."""
    free_bits = [1 << bit for bit in range(64) if not base_mask >> bit & 1]
    num_blocks = max_distance + matching_blocks
    blocks = [sum(free_bits[offset::num_blocks]) for offset in range(num_blocks)]
    return [
        base_mask | sum(subset)
        for subset in itertools.combinations(blocks, matching_blocks)
    ]


def _bounded_buckets(
    entries_df: DataFrame, max_distance: int, max_bucket: int, scratch: Scratch
) -> DataFrame:
    """Assign each ``key`` to size-limited buckets so that every near-duplicate pair shares one."""
    bucket = xxhash64("mask", col("key").bitwiseAND(col("mask")))
    bounded_dfs = []
    while True:
        entries_df = entries_df.withColumn("bucket", bucket)
        sizes_df = scratch.write(
            entries_df.groupBy("mask", "bucket").count().filter("count > 1")
        )
        members_df = entries_df.join(sizes_df, ["mask", "bucket"])
        is_oversized = col("count") > max_bucket
        # Safe to collect: the number of masks depends on distance and split depth, not data size.
        masks_to_split = [
            row.mask
            for row in sizes_df.filter(is_oversized).select("mask").distinct().collect()
        ]
        if not masks_to_split:
            return reduce(
                DataFrame.union, bounded_dfs, members_df.select("bucket", "key")
            )
        members_df = scratch.write(members_df)
        bounded_dfs.append(members_df.filter(~is_oversized).select("bucket", "key"))
        mask_arrays = [
            _mask_literals(_block_masks(mask % 2**64, max_distance, 1))
            for mask in masks_to_split
        ]
        child_masks = map_from_arrays(
            _mask_literals(masks_to_split), array(*mask_arrays)
        )[col("mask")]
        entries_df = members_df.filter(is_oversized).select(
            "key", explode(child_masks).alias("mask")
        )
        entries_df = scratch.write(entries_df.distinct())


def _spanning_edges(members_df: DataFrame, max_distance: int) -> DataFrame:
    """Check Hamming distances within each bucket and return just enough edges to connect matches."""

    def build_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in rebatch_by_key(batches, "bucket", 8192):
            buckets = table["bucket"].to_numpy()
            hashes = table["key"].to_numpy()
            unique_hashes, nodes = np.unique(hashes, return_inverse=True)
            left, edges = np.arange(len(buckets)), []
            for offset in itertools.count(1):
                left = left[left + offset < len(buckets)]
                left = left[buckets[left] == buckets[left + offset]]
                distance = np.bitwise_count(
                    (hashes[left] ^ hashes[left + offset]).view(np.uint64)
                )
                edges.append(
                    nodes[left[distance <= max_distance] + np.array([[0], [offset]])]
                )
                if not len(left):
                    break
            roots = unique_hashes[
                min_component_labels(*np.hstack(edges), len(unique_hashes))
            ]
            is_child = roots != unique_hashes
            yield pa.record_batch(
                [unique_hashes[is_child], roots[is_child]], ["source", "target"]
            )

    partitioned_df = members_df.repartition("bucket").sortWithinPartitions("bucket")
    return partitioned_df.mapInArrow(build_edges, "source bigint, target bigint")


def _mask_literals(masks: Sequence[int]) -> Column:
    return array(*(lit(_to_int64(mask)).cast("long") for mask in masks))


def _to_int64(bits: int) -> int:
    return (bits + 2**63) % 2**64 - 2**63
