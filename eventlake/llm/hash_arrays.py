"""A read-only lookup table from hashes to rows of counts, stored as memory-mapped sorted arrays.

Hashes are partitioned modulo the shard count, with one file per shard. A hash's leading bits index
a directory of buckets with about a dozen entries each, so those bits need not be stored and a
lookup touches only a few cache lines. Most entries share the same few counts, so rows are
dictionary-encoded: each entry stores a short code into the shard's distinct rows.

Workers on the same machine share the mapped pages, which are loaded on demand.
"""

import os
import posixpath
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from eventlake.sources.folders import Folder


class _Shard(NamedTuple):
    directory: np.ndarray
    keys: np.ndarray
    codes: np.ndarray
    rows: np.ndarray


class HashArrays:
    """A sharded lookup table in ``folder`` with ``width`` counts per hash.

    Empty shards have no file. With 32-bit keys, about one lookup in 300 million collides with
    another hash's entry. With 64-bit keys, only equal hashes match.
    """

    def __init__(self, folder: Folder, shards: int, width: int, key_bits: int) -> None:
        self.folder = folder
        self.shards = shards
        self._width = width
        self._key_bits = key_bits
        self._is_mounted = folder.filesystem.type_name == "local"
        self._mapped: dict[int, _Shard | None] = {}
        folder.create()

    def write_shard(
        self, shard_id: int, hashes: np.ndarray, columns: Sequence[np.ndarray]
    ) -> None:
        """Write a shard's hashes, which must be sorted ascending, and counts. Safe to retry."""
        bucket_bits = max(1, (len(hashes) // 16).bit_length())
        buckets, keys = self._split(hashes, bucket_bits)
        directory = np.searchsorted(buckets, np.arange(2**bucket_bits + 1))
        codes = pa.array(row_hashes(columns)).dictionary_encode().indices.to_numpy()
        unique_idx = np.empty(codes.max(initial=-1) + 1, np.intp)
        unique_idx[codes] = np.arange(len(codes))
        # Append an all-zero sentinel row, which is returned for missing hashes.
        rows = np.append(
            np.column_stack([col[unique_idx] for col in columns]), [0] * self._width
        )
        arrays = _Shard(
            downcast_unsigned(directory),
            np.append(keys, keys.dtype.type(0)),
            downcast_unsigned(np.append(codes, len(unique_idx))),
            downcast_unsigned(rows),
        )
        list_arrays = [
            pa.LargeListArray.from_arrays([0, len(array)], array) for array in arrays
        ]
        batch = pa.record_batch(list_arrays, list(_Shard._fields))
        sink = pa.BufferOutputStream()
        with pa.ipc.new_file(sink, batch.schema) as writer:
            writer.write(batch)
        self.folder.write(f"{shard_id}.arrow", sink.getvalue().to_pybytes())

    def distribute(self, spark: SparkSession) -> None:
        """Distribute the finished files to all workers, unless they are on a mounted filesystem."""
        if not self._is_mounted:
            spark.sparkContext.addFile(self.folder.uri, recursive=True)

    def lookup(self, hashes: np.ndarray) -> np.ndarray:
        """Return counts with shape ``(width, len(hashes))``, using zeros for missing hashes."""
        counts = np.empty((len(hashes), self._width))
        for shard_id, indices in group_indices_by_value(
            downcast_unsigned(hashes % self.shards)
        ):
            if shard_id not in self._mapped:
                self._mapped[shard_id] = self._map(shard_id)
            counts[indices] = self._search(self._mapped[shard_id], hashes[indices])
        return counts.T

    def open_shard(self, shard_id: int) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that looks up one row of counts per hash in the given shard.

        This does not require calling ``distribute`` first.
        """
        return partial(self._search, self._load(shard_id))

    def histogram(self, spark: SparkSession) -> DataFrame:
        """Count the ``entries`` in each shard by the ``value`` of their first count column."""

        def count_entries(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for _, _, codes, rows in filter(
                    None, map(self._load, batch["id"].to_pylist())
                ):
                    values = rows[:: self._width].astype(np.int64)
                    yield pa.record_batch(
                        [values, np.bincount(codes)], ["value", "entries"]
                    )[:-1]

        return spark.range(self.shards).mapInArrow(
            count_entries, "value bigint, entries bigint"
        )

    def _search(self, shard: _Shard | None, hashes: np.ndarray) -> np.ndarray:
        """Look up the hashes with a vectorized binary search within their buckets."""
        if shard is None:
            return np.zeros((len(hashes), self._width))
        directory, keys, codes, rows = shard
        buckets, search_keys = self._split(
            hashes, (len(directory) - 1).bit_length() - 1
        )
        position = directory[buckets].astype(np.intp)
        end = directory[buckets + 1]
        for power in reversed(range(int((end - position).max()).bit_length())):
            probe = np.minimum(position + (2**power - 1), end)
            position += ((keys[probe] < search_keys) & (probe < end)) * 2**power
        position[(keys[position] != search_keys) | (position == end)] = -1
        return (
            rows.reshape(-1, self._width)
            .take(codes[position], axis=0)
            .astype(np.float64)
        )

    def _load(self, shard_id: int) -> _Shard | None:
        name = f"{shard_id}.arrow"
        if self._is_mounted:
            return self._map(shard_id)
        return (
            _parse_shard(pa.py_buffer(self.folder.read(name)))
            if self.folder.holds(name)
            else None
        )

    def _split(
        self, hashes: np.ndarray, bucket_bits: int
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = hashes << bucket_bits >> (64 - self._key_bits)
        return (hashes >> (64 - bucket_bits)).astype(np.intp), keys.astype(
            f"uint{self._key_bits}"
        )

    def _map(self, shard_id: int) -> _Shard | None:
        path = self.folder.path
        local_dir = (
            path if self._is_mounted else SparkFiles.get(posixpath.basename(path))
        )
        try:
            with pa.memory_map(f"{local_dir}/{shard_id}.arrow") as file:
                return _parse_shard(file.read_buffer())
        except FileNotFoundError:
            if os.path.isdir(local_dir):
                return None
            raise


def row_hashes(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Compute a 64-bit hash for each row of the given integer columns."""
    hashes = np.full(len(columns[0]), 0x9E3779B97F4A7C15, np.uint64)
    for column in columns:
        # Mixing steps from the SplitMix64 generator.
        hashes += column.astype(np.uint64, copy=False)
        hashes *= np.uint64(0xBF58476D1CE4E5B9)
        hashes ^= hashes >> 27
        hashes *= np.uint64(0x94D049BB133111EB)
        hashes ^= hashes >> 31
    return hashes


def downcast_unsigned(values: np.ndarray) -> np.ndarray:
    """Downcast non-negative integers to the smallest dtype that fits them."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0))), copy=False)


def group_indices_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct value with the indices where it occurs."""
    if len(values):
        order = np.argsort(values, kind="stable")
        for indices in np.split(order, np.flatnonzero(np.diff(values[order])) + 1):
            yield int(values[indices[0]]), indices


def _parse_shard(buffer: pa.Buffer) -> _Shard:
    columns = pa.ipc.open_file(buffer).get_batch(0).columns
    return _Shard(*(column.values.to_numpy() for column in columns))
