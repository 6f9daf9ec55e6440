"""Recover valid events from batches corrupted by a malformed message body."""

import json
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    pandas_udf,
    posexplode,
    sort_array,
    struct,
)

from eventlake.functions.strict_json import evaluate_once, is_json
from eventlake.plans.staging_audit import CORRUPT_STATES, with_payload_state
from eventlake.session import materialize
from eventlake.sources.file_table import FileTable
from eventlake.sources.staging import count_events, write_objects

FRAGMENT_SCHEMA = "object_key string, piece_no int, text string"
SALVAGED_PREFIX = "salvaged-"

_PIECES_SCHEMA = "array<struct<text string, intact boolean>>"
_EVENT_FIELDS = {"application", "timestamp", "type", "data"}
_JSON_WHITESPACE = " \t\r\n"
_OBJECT_START = re.compile(rf"[{_JSON_WHITESPACE}]*(?=\{{)")
_BODY_END = re.compile(rf"[{_JSON_WHITESPACE}]*(?=,|\Z)")
_COMMA_BEFORE_OBJECT = re.compile(rf",(?=[{_JSON_WHITESPACE}]*\{{)")


def open_fragments(spark: SparkSession, path: str) -> FileTable:
    """Open the quarantine table for unrecoverable fragments of corrupt batches."""
    return FileTable(spark, path, FRAGMENT_SCHEMA)


def split_corrupt_payloads(objects: DataFrame) -> DataFrame:
    """Split each corrupt payload into pieces: ``piece_no``, verbatim ``text`` and ``recovered``.

    Joining a file's pieces with commas reproduces the text between its brackets. A build can still
    read the pieces up to an unmatched closing bracket; all others are marked ``lost``. Valid files
    are filtered out in the JVM, so only the few corrupt ones reach Python.
    """

    @pandas_udf(_PIECES_SCHEMA)
    def split_payloads(payloads: pd.Series) -> pd.Series:
        return payloads.map(lambda payload: list(_pieces(payload)))

    corrupt = with_payload_state(objects).where(col("state").isin(*CORRUPT_STATES))
    readable_count = evaluate_once(coalesce(count_events(col("payload")), lit(0)))
    pieces = (
        corrupt.withColumn("readable", readable_count)
        .select("object_key", "readable", posexplode(split_payloads("payload")))
        .select("object_key", "readable", col("pos").alias("piece_no"), "col.*")
    )
    # Revalidate: Python finds the boundaries, but its JSON parser is more lenient than the build's.
    recovered = col("intact") & is_json(col("text"))
    return pieces.select(
        "object_key",
        "piece_no",
        "text",
        recovered.alias("recovered"),
        (col("piece_no") >= col("readable")).alias("lost"),
    )


def salvage_objects(
    objects: DataFrame, staging: str, fragments: FileTable, load_id: str
) -> DataFrame:
    """Stage each corrupt file's lost events as a valid batch and quarantine the fragments.

    The new file has the original name prefixed with ``salvaged-``. A build that reads both files
    loads each event exactly once. Returns the output of ``split_corrupt_payloads``.
    """
    pieces = materialize(split_corrupt_payloads(objects))
    # Each collected list is bounded by the size of one staged file.
    bodies = sort_array(collect_list(struct("piece_no", "text")))["text"]
    repacked = (
        pieces.where("recovered AND lost")
        .groupBy(concat(lit(SALVAGED_PREFIX), "object_key").alias("object_key"))
        .agg(concat(lit("["), array_join(bodies, ","), lit("]")).alias("payload"))
    )
    write_objects(repacked, staging)
    fragments.append(pieces.where("NOT recovered"), load_id)
    return pieces


def _pieces(payload: str) -> Iterator[dict]:
    bodies = payload.strip(_JSON_WHITESPACE)
    if bodies.startswith("["):
        bodies = bodies[1:].removesuffix("]")
    decoder = json.JSONDecoder()
    start = 0
    while start <= len(bodies):
        members, end = _decode_object_at(decoder, bodies, start)
        if members is None:
            end = _comma_before_next_event(decoder, bodies, start)
        yield {"text": bodies[start:end], "intact": members is not None}
        start = end + 1


def _decode_object_at(
    decoder: json.JSONDecoder, bodies: str, start: int
) -> tuple[dict | None, int]:
    """Decode a JSON object spanning from ``start`` to a comma or the end of the text.

    Returns the object and its end offset, or ``(None, start)`` if there is no such object.
    """
    if start_match := _OBJECT_START.match(bodies, start):
        try:
            members, end = decoder.raw_decode(bodies, start_match.end())
        except (ValueError, RecursionError):
            return None, start
        if end_match := _BODY_END.match(bodies, end):
            return members, end_match.end()
    return None, start


def _comma_before_next_event(decoder: json.JSONDecoder, bodies: str, start: int) -> int:
    """Return the end offset of a malformed body.

    An object after a comma may be nested inside the malformed body, so it counts as the next body
    only if it has at least two event fields.
    """
    for comma in _COMMA_BEFORE_OBJECT.finditer(bodies, start):
        members, _ = _decode_object_at(decoder, bodies, comma.end())
        if members and len(_EVENT_FIELDS.intersection(map(str.lower, members))) >= 2:
            return comma.start()
    return len(bodies)
