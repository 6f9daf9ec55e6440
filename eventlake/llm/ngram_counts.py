"""Count n-grams with Spark shuffles, packing thousands of n-grams into each row.

A corpus has nearly as many distinct n-grams as words, so one Spark row per n-gram would shuffle
several times the corpus size. Instead, each task pre-aggregates its n-grams as columns of word IDs
and counts, and sends one compressed block to each shard. Frequent words have small IDs, which
reduces an n-gram to under two bytes per word. Sharding on the hash of the whole n-gram avoids skew
from frequent words or contexts.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from eventlake.llm.hash_arrays import (
    group_indices_by_value,
    downcast_unsigned,
    row_hashes,
)

_BLOCK_SCHEMA = "shard int, size int, widths binary, planes array<binary>"
_BLOCK_ARROW_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "size": pa.int32(),
        "widths": pa.binary(),
        "planes": pa.list_(pa.binary()),
    }
)
_NGRAMS_IN_MEMORY = 1_000_000


class NgramCounts(NamedTuple):
    """A columnar batch of n-grams: one word ID column per position, plus additive statistics."""

    words: list[np.ndarray]
    sums: list[np.ndarray]

    @property
    def size(self) -> int:
        """The number of n-grams."""
        return len(self.words[0])


# Converts a task's input batches to n-gram counts.
Producer = Callable[[Iterable[pa.RecordBatch]], Iterable[NgramCounts]]


def shuffle_counts(
    df: DataFrame, producer: Producer, order: int, shards: int, fan_out: int = 256
) -> DataFrame:
    """Apply ``producer`` to ``df`` and shuffle the packed counts into one partition per shard.

    Each task splits its counts at most ``fan_out`` ways to avoid tiny blocks. If there are more
    shards than that, the shuffle runs in several stages, with partial aggregation at each one.
    """

    def make_mapper(source: Producer, stride: int) -> Callable:
        def to_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for parts in _batch_counts(source(batches)):
                hashes, counts = _aggregate_counts(parts)
                yield _pack_blocks(
                    counts, downcast_unsigned(hashes % shards // stride * stride)
                )

        return to_blocks

    stride = 1
    while stride * fan_out < shards:
        stride *= fan_out
    blocks = df.mapInArrow(make_mapper(producer, stride), _BLOCK_SCHEMA)
    while stride > 1:
        stride //= fan_out
        combiner = make_mapper(lambda batches: _unpack_blocks(batches, order), stride)
        blocks = blocks.hint("rebalance", "shard").mapInArrow(combiner, _BLOCK_SCHEMA)
    return blocks.repartitionById(shards, col("shard"))


def reduce_shard(
    batches: Iterable[pa.RecordBatch], order: int, shards: int
) -> Iterator[tuple[int, np.ndarray, NgramCounts]]:
    """Reduce a ``shuffle_counts`` partition to (shard, sorted hashes, counts), unless it is empty."""
    accumulated = []
    for parts in _batch_counts(_unpack_blocks(batches, order), 2 * _NGRAMS_IN_MEMORY):
        hashes, counts = _aggregate_counts(accumulated + parts)
        accumulated = [counts]
    if accumulated:
        yield int(hashes[0] % shards), hashes, counts


def _batch_counts(
    parts: Iterable[NgramCounts], size: int = _NGRAMS_IN_MEMORY
) -> Iterator[list[NgramCounts]]:
    buffer, count = [], 0
    for part in parts:
        buffer.append(part)
        count += part.size
        if count >= size:
            yield buffer
            buffer, count = [], 0
    if count:
        yield buffer


def _aggregate_counts(parts: list[NgramCounts]) -> tuple[np.ndarray, NgramCounts]:
    """Sum the counts for each distinct n-gram and return the hashes and counts, sorted by hash."""
    words = [np.concatenate(column) for column in zip(*(part.words for part in parts))]
    hashes = row_hashes(words)
    sort_indices = np.argsort(hashes)
    hashes = hashes[sort_indices]
    group_ends = np.flatnonzero(np.append(hashes[1:] != hashes[:-1], True))
    sums = [
        downcast_unsigned(
            np.diff(
                np.concatenate(column)[sort_indices].cumsum(dtype=np.int64)[group_ends],
                prepend=0,
            )
        )
        for column in zip(*(part.sums for part in parts))
    ]
    unique_indices = sort_indices[group_ends]
    return hashes[group_ends], NgramCounts(
        [column[unique_indices] for column in words], sums
    )


def _pack_blocks(counts: NgramCounts, target_shards: np.ndarray) -> pa.RecordBatch:
    """Pack the counts into one block per target shard, sorted and delta-encoded on the first word.

    Each column is split into byte planes, which are compressed separately.
    """
    codec = pa.Codec("zstd", 1)
    columns = counts.words + counts.sums
    widths = bytes(column.itemsize for column in columns)
    blocks = []
    for shard, indices in group_indices_by_value(target_shards):
        indices = indices[np.argsort(columns[0][indices])]
        block = [column[indices] for column in columns]
        block[0][1:] = np.diff(block[0])
        byte_views = (
            column.view(np.uint8).reshape(len(indices), -1).T for column in block
        )
        planes = [
            codec.compress(plane.tobytes(), asbytes=True)
            for view in byte_views
            for plane in view
        ]
        blocks.append(
            {"shard": shard, "size": len(indices), "widths": widths, "planes": planes}
        )
    return pa.RecordBatch.from_pylist(blocks, _BLOCK_ARROW_SCHEMA)


def _unpack_blocks(
    batches: Iterable[pa.RecordBatch], order: int
) -> Iterator[NgramCounts]:
    codec = pa.Codec("zstd")
    for batch in batches:
        for block in batch.to_pylist():
            planes, columns = iter(block["planes"]), []
            for width in block["widths"]:
                buffer = np.empty((block["size"], width), np.uint8)
                for byte in range(width):
                    buffer[:, byte] = np.frombuffer(
                        codec.decompress(next(planes), len(buffer)), "u1"
                    )
                columns.append(buffer.view(f"u{width}")[:, 0])
            columns[0] = columns[0].cumsum(dtype=columns[0].dtype)
            yield NgramCounts(columns[:order], columns[order:])
