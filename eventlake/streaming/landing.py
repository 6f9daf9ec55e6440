"""Land the message stream as staged batches, and archive the raw messages."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    concat_ws,
    count,
    date_format,
    floor,
    inline,
    lit,
    octet_length,
    pmod,
    row_number,
    spark_partition_id,
    struct,
    substring,
    transform,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from eventlake.operators.batching import (
    DEFAULT_POLICY,
    DELIVERY_ORDER,
    BatchPolicy,
    batch_key,
    pack_batches,
    with_window,
)
from eventlake.operators.joins import broadcast_if_small
from eventlake.plans.validation import classify_messages
from eventlake.schemas import MESSAGE_SCHEMA
from eventlake.session import cached
from eventlake.sources.changes import Change
from eventlake.sources.file_table import FileTable
from eventlake.sources.staging import (
    add_objects,
    open_manifest,
    read_objects_with_metadata,
)
from eventlake.streaming.runner import validate_row_counts, run_stream

RECEIPT = "message_id bigint, received_at timestamp, batch_key string, body_start int, body_bytes int"

# A high-volume window is salted into lanes of about this many batches, each built by its own task.
BATCHES_PER_LANE = 50

# The archive's partition columns, mapped to their zero-padded arrival date formats.
_ARCHIVE_LEVELS = {"year": "yyyy", "month": "MM", "day": "dd"}


def open_receipts(spark: SparkSession, path: str) -> FileTable:
    """Open the table that records each staged message's batch and the byte range of its body."""
    return FileTable(spark, path, RECEIPT)


def read_staged_messages(receipts: FileTable, staging: str) -> DataFrame:
    """Return each receipt's message and ``batch_key``, extracting the body from the staged file."""

    def extract_messages(payload: Column) -> Column:
        def with_body(receipt: Column) -> Column:
            body = substring(payload, receipt["body_start"] + 1, receipt["body_bytes"])
            return receipt.withField("body", body.cast("string"))

        return transform("receipts", with_body)

    receipt_list = collect_list(
        struct(*DELIVERY_ORDER, "body_start", "body_bytes")
    ).alias("receipts")
    receipts_by_batch = (
        receipts.read().groupBy(col("batch_key").alias("object_key")).agg(receipt_list)
    )
    # Binding the payload to a lambda argument copies it once instead of once per message.
    messages = transform(array(col("payload").cast("binary")), extract_messages)[0]
    return (
        read_objects_with_metadata(
            receipts_by_batch, staging, open_manifest(receipts.spark, staging).read()
        )
        .select(col("object_key").alias("batch_key"), inline(messages))
        .select("message_id", "received_at", "body", "batch_key")
    )


def land_messages(
    messages: DataFrame,
    staging: str,
    quarantine: FileTable,
    checkpoint: str,
    *,
    receipts: FileTable | None = None,
    policy: BatchPolicy = DEFAULT_POLICY,
    every: str | None = None,
) -> StreamingQuery:
    """Stage messages whose body is a JSON object, and quarantine the rest.

    A micro-batch's staged files, manifest entries, quarantined rows and receipts are published in
    a single commit, and only if the staged and quarantined counts sum to the input count.
    """

    def land_batch(batch_df: DataFrame, load_id: str) -> None:
        change = Change(batch_df.sparkSession, staging, load_id)
        if change.applied or not (message_count := batch_df.count()):
            return
        with cached(
            _classify_and_batch(batch_df, policy, f"batch-{load_id}")
        ) as classified:
            quarantined = quarantine.add(
                change, quarantine.clustered(classified.filter("NOT accepted"))
            )
            accepted = classified.filter("accepted")
            batches = pack_batches(accepted, ["window_start", "lane", "batch_key"])
            objects = batches.withColumnRenamed("batch_key", "object_key")
            files = add_objects(change, objects, staging)
            staged_count = files.agg(F.sum("messages")).first()[0] or 0
            validate_row_counts(
                message_count, staged_count + quarantined.read().count()
            )
            if receipts is not None:
                receipts.add(change, _with_body_offsets(accepted))
        change.commit()

    return run_stream(messages, checkpoint, land_batch, every)


def _classify_and_batch(
    messages: DataFrame, policy: BatchPolicy, prefix: str
) -> DataFrame:
    """Classify the messages and assign each a ``batch_key``, shuffling the bodies only once.

    Streaming batches need not be in delivery order across a window, so this avoids the sort in
    ``assign_batches``. The lane hash includes the input partition id to spread out duplicates.
    """
    windowed = with_window(messages, policy)
    num_lanes = ceil(count("*") / (BATCHES_PER_LANE * policy.max_messages))
    lane_counts = broadcast_if_small(
        windowed.groupBy("window_start").agg(num_lanes.alias("lanes"))
    )
    repartitioned = (
        windowed.withColumn("lane", xxhash64("message_id", spark_partition_id()))
        .join(lane_counts, "window_start")
        .withColumn("lane", pmod("lane", "lanes"))
        .repartition("window_start", "lane")
    )
    lane_window = Window.partitionBy("window_start", "lane", "accepted").orderBy(
        *DELIVERY_ORDER
    )
    return (
        classify_messages(repartitioned)
        .withColumn(
            "batch_seq",
            floor((row_number().over(lane_window) - 1) / policy.max_messages),
        )
        .withColumn("batch_key", batch_key(concat_ws("-", lit(prefix), "lane")))
    )


def _with_body_offsets(accepted: DataFrame) -> DataFrame:
    """Add each body's byte offset and length in the payload that ``pack_batches`` builds.

    Bodies are concatenated in order, each preceded by a one-byte delimiter.
    """
    batch_window = Window.partitionBy("window_start", "lane", "batch_key")
    cumulative_window = batch_window.orderBy(*DELIVERY_ORDER, "body").rowsBetween(
        Window.unboundedPreceding, 0
    )
    body_bytes = octet_length("body")
    body_start = F.sum(body_bytes + 1).over(cumulative_window) - body_bytes
    return accepted.withColumns({"body_start": body_start, "body_bytes": body_bytes})


def open_message_archive(spark: SparkSession, path: str) -> FileTable:
    """Open the raw message archive, partitioned by UTC year, month and day of arrival."""
    partition_schema = ", ".join(f"{column} string" for column in _ARCHIVE_LEVELS)
    return FileTable(
        spark, path, f"{MESSAGE_SCHEMA}, {partition_schema}", tuple(_ARCHIVE_LEVELS)
    )


def archive_messages(
    messages: DataFrame,
    archive: FileTable,
    checkpoint: str,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Append every delivery, unvalidated and unchanged, to the partition of its arrival date."""
    partition_columns = {
        column: date_format("received_at", pattern)
        for column, pattern in _ARCHIVE_LEVELS.items()
    }
    return run_stream(
        messages.withColumns(partition_columns), checkpoint, archive.append, every
    )


def read_archive(
    archive: FileTable, first_day: date = date.min, last_day: date = date.max
) -> DataFrame:
    """Return messages that arrived in the inclusive date range, with ``day_prefix``, for replay."""
    first_prefix, last_prefix = (
        day.isoformat().replace("-", "/") for day in (first_day, last_day)
    )
    return (
        archive.read()
        .select(_day_prefix(), "message_id", "received_at", "body")
        .filter(col("day_prefix").between(first_prefix, last_prefix))
    )


def _day_prefix() -> Column:
    return concat_ws("/", *_ARCHIVE_LEVELS).alias("day_prefix")
