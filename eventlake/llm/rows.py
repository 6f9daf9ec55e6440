"""Helpers for computing text features and joining them back to their source rows."""

import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_prepend,
    arrow_udf,
    coalesce,
    col,
    concat,
    get,
    lit,
    lpad,
    sort_array,
    struct,
    transform,
    unhex,
    xxhash64,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHUNK_BYTES = 2**20
_CHUNK_ROWS = 2048
_SECTION_BYTES = 2**18
_END_OF_WORD = re.compile(rb"[!-~](?=\s)")


def text_bytes(text: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(col(text).cast("binary"), lit(b""))


def chunk_texts(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[list[bytes]]:
    """Yield consecutive chunks of whole texts, flushing at ``chunk_bytes`` or the row limit."""
    chunk, size = [], 0
    for text in texts:
        chunk.append(text.as_py())
        size += len(chunk[-1])
        if size >= chunk_bytes or len(chunk) == _CHUNK_ROWS:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def sections(text: bytes) -> Iterator[bytes]:
    """Split a long text at word boundaries to avoid holding all its words in memory at once."""
    start = 0
    while boundary := _END_OF_WORD.search(text, start + _SECTION_BYTES):
        yield text[start : boundary.end()]
        start = boundary.end()
    yield text[start:]


def with_text_columns(
    rows: DataFrame,
    text: str,
    compute: Callable[[list[bytes]], Sequence[Sequence]],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to each chunk of texts.

    Only the text is sent to Python, and only the new columns are sent back. Existing columns with
    the same names are replaced.
    """
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(result_type))

    def compute_chunk(chunk: list[bytes]) -> pa.StructArray:
        columns = [
            pa.array(values, field.type)
            for values, field in zip(compute(chunk), fields)
        ]
        return pa.StructArray.from_arrays(columns, fields=fields)

    @arrow_udf(result_type)
    def compute_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [compute_chunk(chunk) for chunk in chunk_texts(texts, chunk_bytes)]
        )

    # Prevent the optimizer from evaluating the UDF a second time for a filter on its result.
    compute_udf = compute_batch.asNondeterministic()
    result_col = unique_column_name(rows, "_result")
    computed_df = rows.withColumn(result_col, compute_udf(text_bytes(text)))
    output_columns = {name: col(result_col)[name] for name in result_type.names}
    return computed_df.withColumns(output_columns).drop(result_col)


def content_key(*columns: str | Column) -> Column:
    """Return a 128-bit hash of the columns, usable as a row key even with duplicate or null IDs."""
    halves = [lpad(F.hex(xxhash64(lit(seed), *columns)), 16, "0") for seed in (1, 2)]
    return unhex(concat(*halves))


def enrich_by_key(
    rows: DataFrame,
    key: Column,
    lookup_df: DataFrame,
    derive: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join ``lookup_df`` on ``key`` and add the columns ``derive`` builds from each match.

    ``lookup_df`` must have at most one row per ``key``. ``derive`` receives that row as a struct,
    or null if there is no match. Column names in ``rows`` never collide with those in
    ``lookup_df``. A shuffle hash join avoids sorting the much larger ``rows`` side.
    """
    struct_col = unique_column_name(rows, "_fact")
    key_col = unique_column_name(rows, "_key")
    packed_df = lookup_df.select(
        col("key").alias(key_col), struct("*").alias(struct_col)
    )
    joined_df = rows.join(packed_df.hint("shuffle_hash"), key == col(key_col), "left")
    return joined_df.withColumns(dict(derive(col(struct_col)))).drop(
        struct_col, key_col
    )


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with an existing column."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if the body iterates over an array."""
    return transform(array(value), lambda bound: body(bound))[0]


def merge_spans(spans: Column) -> Column:
    """Merge adjacent or overlapping ``start``/``stop`` structs. Spans must not be nested."""

    def merge(sorted_spans: Column) -> Column:
        def has_gap_before(index: Column) -> Column:
            has_gap = (
                get(sorted_spans, index - 1)["stop"] < get(sorted_spans, index)["start"]
            )
            return coalesce(has_gap, lit(True))

        firsts = F.filter(sorted_spans, lambda _, index: has_gap_before(index))
        lasts = F.filter(sorted_spans, lambda _, index: has_gap_before(index + 1))
        return zip_with(
            firsts, lasts, lambda first, last: span(first["start"], last["stop"])
        )

    return let(sort_array(spans), merge)


def map_span_gaps(
    spans: Column, end: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``func(start, stop)`` to each gap the merged spans leave between 0 and ``end``."""
    starts = array_prepend(spans["stop"], lit(0).cast("long"))
    return zip_with(starts, array_append(spans["start"], end.cast("long")), func)


def span(start: Column, stop: Column) -> Column:
    """Build a struct for the zero-based, half-open interval ``[start, stop)``."""
    return struct(start.cast("long").alias("start"), stop.cast("long").alias("stop"))


def spans_or_empty(spans: Column) -> Column:
    """Replace a null array of spans with an empty array."""
    return coalesce(spans, array().cast("array<struct<start bigint, stop bigint>>"))


def total_span_length(spans: Column) -> Column:
    """Return the total length of the merged spans."""
    zero = lit(0).cast("long")
    return aggregate(spans, zero, lambda acc, x: acc + x["stop"] - x["start"])


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, rows: int
) -> Iterator[pa.Table]:
    """Regroup batches sorted by a numeric key into tables of ``rows`` rows.

    Tables are extended as needed so that a key is never split across them.
    """
    buffer = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        buffer = table if buffer is None else pa.concat_tables([buffer, table])
        keys = buffer[key].to_numpy()
        while len(keys) > rows and keys[rows - 1] != keys[-1]:
            split_index = int(np.searchsorted(keys, keys[rows - 1], "right"))
            yield buffer[:split_index]
            buffer = buffer[split_index:]
            keys = keys[split_index:]
    if buffer:
        yield buffer
