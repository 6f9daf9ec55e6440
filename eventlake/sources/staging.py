"""The staging folder: one UTF-8 file per batch, containing ``[body,body,...]``.

A large backlog is hundreds of millions of files, more than Spark's file sources can list in one
process. File listings are therefore DataFrames, and tasks open the listed files. A listing comes
from ``folders.list_files`` or from the folder's manifest, to which each load appends its files.
"""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import suppress

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_position,
    array_size,
    coalesce,
    col,
    concat_ws,
    current_timestamp,
    expr,
    forall,
    from_json,
    inline,
    isnotnull,
    lit,
    map_entries,
    map_from_entries,
    map_keys,
    md5,
    octet_length,
    regexp_replace,
    reverse,
    size,
    substring,
    substring_index,
    transform,
    try_parse_json,
    url_encode,
    when,
)

from eventlake.functions import json_tokens
from eventlake.functions.strict_json import (
    STRICT_OPTIONS,
    evaluate_once,
    integer_value,
    is_blank,
    may_exceed_limits,
    parse_with_fallback_tokenizer,
    string_value,
    with_strictly_parsed_json,
)
from eventlake.functions.text import percent_decode
from eventlake.functions.times import from_epoch_seconds, parse_iso
from eventlake.session import Scratch, materialize_as_parquet
from eventlake.sources.changes import Change, ConflictError
from eventlake.sources.file_table import FileTable
from eventlake.sources.folders import (
    Folder,
    repartition_by_file_size,
    list_files,
    write_files,
)
from eventlake.sources.inputs import stream_files

# ``messages`` is null unless the writer knows the file's event count.
MANIFEST = "name string, size_bytes bigint, modified_at timestamp, messages bigint"

# A worker uses several times this much memory while building an Arrow batch from file contents.
_CONTENT_BYTES_AT_ONCE = 2**20


def object_relative_path(key: Column) -> Column:
    """Return an object's path relative to the staging folder.

    Objects are sharded across 256 subfolders so that they can be listed in parallel. Characters in
    the key that would allow path traversal, act as a glob or hide the file are escaped.
    """
    name = url_encode(key)
    for pattern, escape in (
        (r"\+", "%20"),
        (r"\*", "%2A"),
        (r"^\.", "%2E"),
        ("^_", "%5F"),
    ):
        name = regexp_replace(name, pattern, escape)
    return concat_ws("/", substring(md5(key), 1, 2), name)


def write_objects(objects: DataFrame, staging: str) -> None:
    """Write each row's ``payload`` to a file named after its ``object_key``.

    An existing file is skipped if its content matches, and raises an error otherwise.
    """
    name = object_relative_path(col("object_key"))
    files = objects.select(
        name.alias("name"), col("payload").cast("binary").alias("content")
    )
    write_files(files, Folder.at(objects.sparkSession, staging))


def add_objects(change: Change, objects: DataFrame, staging: str) -> DataFrame:
    """Stage the objects as part of ``change``, and return the rows added to the manifest.

    The ``message_count`` column is optional. Each object is computed once, and no file listing
    is needed.
    """
    spark = objects.sparkSession
    work_path = change.work_folder(staging)
    folder = Folder.at(spark, work_path)

    def write_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch["name"], batch["content"]):
                folder.write(name.as_py(), content.as_py())
            yield batch.drop_columns("content")

    message_count = (
        col("message_count") if "message_count" in objects.columns else lit(None)
    )
    files = objects.select(
        object_relative_path(col("object_key")).alias("name"),
        octet_length("payload").cast("bigint").alias("size_bytes"),
        message_count.cast("bigint").alias("messages"),
        col("payload").cast("binary").alias("content"),
    )
    written = files.mapInArrow(
        write_batches, "name string, size_bytes bigint, messages bigint"
    )
    manifest = open_manifest(spark, staging)
    entries = manifest.clustered(written.withColumn("modified_at", current_timestamp()))
    new_entries = manifest.add(change, entries).read()
    change.publish_named(new_entries, work_path, staging)
    return new_entries


def stage_objects(objects: DataFrame, staging: str, load_id: str) -> None:
    """Run ``add_objects`` in its own change and commit it. Idempotent per ``load_id``."""
    change = Change(objects.sparkSession, staging, load_id)
    if not change.applied:
        add_objects(change, objects, staging)
        change.commit()


def open_manifest(spark: SparkSession, staging: str) -> FileTable:
    """Open the manifest table, which records the files staged by each load."""
    return FileTable(spark, f"{staging.rstrip('/')}/_loads/manifest", MANIFEST)


def discover_objects(spark: SparkSession, staging: str) -> None:
    """List the staging folder and add untracked non-empty files to its manifest.

    A concurrent load invalidates the listing, in which case discovery is left to the next call.
    """
    change = Change(spark, staging, exclusive=True)
    manifest = open_manifest(spark, staging)
    files = list_files(spark, Folder.at(spark, staging)).filter("size_bytes > 0")
    with Scratch(spark) as scratch:
        untracked_files = scratch.write(
            files.join(manifest.read(), "name", "left_anti")
        )
        if untracked_files.isEmpty():
            return
        manifest.add(change, manifest.clustered(untracked_files))
    with suppress(ConflictError):
        change.commit()


def stream_manifest(spark: SparkSession, staging: str) -> DataFrame:
    """Stream the manifest, so that the checkpoint tracks loads rather than staged files."""
    folder = Folder.at(spark, open_manifest(spark, staging).path)
    folder.create()
    return stream_files(spark, folder.uri, MANIFEST).filter("size_bytes > 0")


def list_objects(spark: SparkSession, staging: str) -> DataFrame:
    """List the ``object_key`` and ``size_bytes`` of every staged file, including empty ones."""
    files = list_files(spark, Folder.at(spark, staging))
    return files.select(_object_key("name"), "size_bytes")


def snapshot_staged_files(spark: SparkSession, staging: str) -> DataFrame:
    """Materialize a listing of the non-empty files currently in the staging folder."""
    folder = Folder.at(spark, staging)
    if not folder.holds(""):
        raise FileNotFoundError(folder.uri)
    return materialize_as_parquet(list_files(spark, folder).filter("size_bytes > 0"))


def read_objects(
    spark: SparkSession,
    staging: str,
    files: DataFrame | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Read the objects listed in ``files``, which defaults to ``snapshot_staged_files``.

    Returns ``object_key``, ``modified_at``, ``payload`` and ``name``, followed by the pass-through
    columns in ``carry``. To join the objects with a table, use ``read_objects_with_metadata``.
    """
    folder = Folder.at(spark, staging)

    def read_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents, buffered_bytes = [], 0
            for end, name in enumerate(batch["name"].to_pylist(), 1):
                contents.append(folder.read(name))
                buffered_bytes += len(contents[-1])
                if buffered_bytes >= _CONTENT_BYTES_AT_ONCE or end == len(batch):
                    yield batch[end - len(contents) : end].append_column(
                        "content", contents
                    )
                    contents, buffered_bytes = [], 0

    files = repartition_by_file_size(
        snapshot_staged_files(spark, staging) if files is None else files
    )
    listing = files.select("name", "modified_at", *carry)
    output_schema = listing.withColumn("content", lit(None).cast("binary")).schema
    return listing.mapInArrow(read_batches, output_schema).select(
        _object_key("name"),
        "modified_at",
        expr("string(content) AS payload"),
        "name",
        *carry,
    )


def read_objects_with_metadata(
    metadata: DataFrame, staging: str, files: DataFrame | None = None
) -> DataFrame:
    """Read staged objects joined with ``metadata`` on ``object_key``.

    Spark estimates the payloads to be as small as the file listing, and would broadcast them all
    in a join. Joining the listing before any file is opened keeps payloads local to their tasks.
    """
    spark = metadata.sparkSession
    carry = metadata.drop("object_key").columns
    files = snapshot_staged_files(spark, staging) if files is None else files
    listing = files.select(_object_key("name"), "name", "size_bytes", "modified_at")
    return read_objects(
        spark, staging, listing.join(metadata.hint("merge"), "object_key"), carry
    )


def parse_events(
    objects: DataFrame,
    *,
    keep_data: bool = True,
    carry: Sequence[str] = ("object_key",),
) -> DataFrame:
    """Parse payloads into one row per event: the ``carry`` columns, then the event's fields.

    A payload's first JSON value must be an object or an array of objects. A blank payload yields no
    events, and any other invalid payload yields one all-null event, so corrupt files stay visible.
    Field names are case-sensitive, an unparsable field is null without affecting the others, and a
    non-string in a string field becomes its JSON text. Timestamps are ISO-8601 or epoch seconds.
    """
    data_field = ", data map<string,string>" if keep_data else ""
    # Keep the timestamp as a variant until its JSON type has been checked.
    fields = f"application string, timestamp variant, type string{data_field}"
    schema = f"array<struct<_seal string, {fields}>>"
    payload = col("payload")
    first_pass = col("_first_try")
    # Nearly every payload needs only one parse. On failure, a second parse is needed to
    # distinguish an invalid field from malformed JSON.
    native_events = when(forall(first_pass, isnotnull), first_pass).when(
        _count_events_native(payload).isNotNull(),
        from_json(payload, schema, STRICT_OPTIONS),
    )
    fallback_payload = when(
        col("_events").isNull() & may_exceed_limits(payload), payload
    )
    fallback_events = parse_with_fallback_tokenizer(
        fallback_payload,
        _extract_events,
        schema.replace("variant", "string"),
        alone=False,
    )
    events = coalesce(
        "_events",
        transform(
            fallback_events,
            lambda event: event.withField("timestamp", try_parse_json(event.timestamp)),
        ),
        when(~is_blank(payload), array(lit(None)).cast(schema)),
    )
    exploded = (
        with_strictly_parsed_json(objects, payload, "_first_try", schema)
        .withColumn("_events", evaluate_once(native_events))
        .select(*carry, inline(events))
        .drop("_seal")
    )
    raw_timestamp = col("timestamp")
    parsed = (
        exploded.withColumn("_text", evaluate_once(string_value(raw_timestamp)))
        .withColumn("timestamp", parse_event_time(raw_timestamp, col("_text")))
        .drop("_text")
    )
    return (
        parsed.withColumn("data", _deduplicate_map_keys(col("data")))
        if keep_data
        else parsed
    )


def parse_event_time(sent: Column, text: Column) -> Column:
    """Parse the variant ``sent`` as a timestamp. ``text`` is its ``string_value``."""
    iso_timestamp = parse_iso(text, allow_bare_date=True)
    return coalesce(iso_timestamp, from_epoch_seconds(integer_value(sent)))


def count_events(payload: Column) -> Column:
    """Count the events in the payload's first JSON value.

    Returns null unless that value is an object or an array of objects.
    """
    fallback_payload = when(
        may_exceed_limits(payload) & _count_events_native(payload).isNull(), payload
    )
    events = parse_with_fallback_tokenizer(
        fallback_payload, _extract_events, "array<struct<type string>>", alone=False
    )
    return coalesce(array_size(events), _count_events_native(payload))


def _count_events_native(payload: Column) -> Column:
    elements = from_json(payload, "array<struct<>>", STRICT_OPTIONS)
    return aggregate(
        elements, lit(0), lambda acc, event: when(event.isNotNull(), acc + 1)
    )


def _extract_events(value: json_tokens.JsonTokens) -> list[dict] | None:
    """Extract events from an object or an array of objects, leaving timestamps as JSON text."""
    is_array = json_tokens.value_kind(value) == "array"
    objects = list(json_tokens.elements(value)) if is_array else [value]
    if any(json_tokens.value_kind(item) != "object" for item in objects):
        return None
    events = []
    for members in map(json_tokens.members, objects):
        application, timestamp, event_type, data = (
            members.get(name, ["null"])
            for name in ("application", "timestamp", "type", "data")
        )
        event = {
            "application": json_tokens.value_text(application),
            "type": json_tokens.value_text(event_type),
        }
        if len(timestamp) == 1:
            event["timestamp"] = timestamp[0]
        if json_tokens.value_kind(data) == "object":
            entries = json_tokens.members(data).items()
            event["data"] = [
                (key, json_tokens.value_text(entry)) for key, entry in entries
            ]
        events.append(event)
    return events


def _deduplicate_map_keys(data: Column) -> Column:
    """Keep the last entry for each map key.

    ``from_json`` preserves duplicate keys, which other map functions reject.
    """
    keys = map_keys(data)
    last_entries = F.filter(
        map_entries(data),
        lambda entry, index: index + array_position(reverse(keys), entry.key)
        == size(keys),
    )
    has_duplicates = size(array_distinct(keys)) < size(keys)
    return when(has_duplicates, map_from_entries(last_entries)).otherwise(data)


def _object_key(path: str) -> Column:
    return percent_decode(substring_index(path, "/", -1)).alias("object_key")
