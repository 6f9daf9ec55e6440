"""Text processing with lookups into hash arrays too large to memory-map on every worker.

Lookup requests are routed to the arrays instead. Each chunk of texts sends its distinct hashes to
the shards that store them, each shard is opened by a single task, and the responses are cogrouped
with the original chunk.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from eventlake.llm.hash_arrays import HashArrays, group_indices_by_value
from eventlake.llm.learning import sorted_distinct
from eventlake.llm.rows import chunk_texts
from eventlake.session import Scratch, materialize_as_parquet

_CHUNK_BYTES = 4 * 2**20
_CHUNK_SCHEMA = "chunk binary, keys array<binary>, texts array<binary>"
_REQUEST_SCHEMA = "chunk binary, table bigint, shard bigint, hashes binary"


class LookupResult(NamedTuple):
    """The table entries requested by one chunk: hashes in ascending order, with their counts."""

    hashes: np.ndarray
    counts: np.ndarray

    def lookup(self, hashes: np.ndarray) -> np.ndarray:
        """Look up counts like ``HashArrays.lookup``. Only valid for hashes that were requested."""
        return self.counts[np.searchsorted(self.hashes, hashes)].T


def compute_with_lookups(
    texts: DataFrame,
    tables: Sequence[HashArrays],
    get_hashes: Callable[[list[bytes]], Sequence[np.ndarray]],
    compute: Callable[[list[bytes], Sequence[LookupResult]], Sequence[np.ndarray]],
    columns: dict[str, str],
) -> DataFrame:
    """Apply ``compute`` to rows of ``key`` and binary ``text``; return ``key`` and ``columns``.

    ``get_hashes`` must return the hashes that ``compute`` will look up, at least one per table.
    """

    def build_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = iter(batch["key"].to_pylist())
            for chunk in chunk_texts(batch["text"], _CHUNK_BYTES):
                row = [uuid.uuid4().bytes, [next(keys) for _ in chunk], chunk]
                yield pa.record_batch(
                    [[value] for value in row], ["chunk", "keys", "texts"]
                )

    def build_requests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk_id, chunk in zip(batch["chunk"].to_pylist(), batch["texts"]):
                for table, hashes in enumerate(
                    map(sorted_distinct, get_hashes(chunk.as_py()))
                ):
                    by_shard = group_indices_by_value(hashes % tables[table].shards)
                    rows = [
                        (chunk_id, table, shard, hashes[idx].tobytes())
                        for shard, idx in by_shard
                    ]
                    yield pa.record_batch(
                        list(zip(*rows)), ["chunk", "table", "shard", "hashes"]
                    )

    def query_shard(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        table, shard = (part.as_py() for part in key)
        lookup = tables[table].open_shard(shard)
        for batch in batches:
            requests = (
                np.frombuffer(hashes.as_buffer(), np.uint64)
                for hashes in batch["hashes"]
            )
            yield batch.append_column(
                "counts", [lookup(hashes).tobytes() for hashes in requests]
            )

    def compute_chunk(chunk: pa.Table, chunk_responses: pa.Table) -> pa.Table:
        lookups = [
            _merged(chunk_responses.filter(pc.field("table") == n))
            for n in range(len(tables))
        ]
        results = compute(chunk["texts"][0].as_py(), lookups)
        return pa.table([chunk["keys"][0].values, *results], ["key", *columns])

    with Scratch(texts.sparkSession) as scratch:
        chunks = scratch.write(texts.mapInArrow(build_chunks, _CHUNK_SCHEMA))
        by_shard = chunks.mapInArrow(build_requests, _REQUEST_SCHEMA).groupBy(
            "table", "shard"
        )
        responses = scratch.write(
            by_shard.applyInArrow(query_shard, f"{_REQUEST_SCHEMA}, counts binary")
        )
        cogrouped = chunks.groupBy("chunk").cogroup(responses.groupBy("chunk"))
        schema = ", ".join(["key binary", *map(" ".join, columns.items())])
        return materialize_as_parquet(cogrouped.applyInArrow(compute_chunk, schema))


def _merged(responses: pa.Table) -> LookupResult:
    hashes = np.frombuffer(b"".join(responses["hashes"].to_pylist()), np.uint64)
    counts = np.frombuffer(b"".join(responses["counts"].to_pylist())).reshape(
        len(hashes), -1
    )
    order = np.argsort(hashes)
    return LookupResult(hashes[order], counts[order])
