"""Deduplicate the at-least-once message stream into a table with one row per message.

The table itself is the deduplication state. Streaming state would have to retain every body
indefinitely, because a redelivery can arrive at any time.

Each message has one narrow row, which is upserted. Its body is stored in a separate append-only
table. Both tables are partitioned by ID range, and IDs increase over time, so a micro-batch lists
and reads only the latest few partitions.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lit, min_by, pmod
from pyspark.sql.streaming import StreamingQuery

from eventlake.session import cached
from eventlake.sources.changes import Change
from eventlake.sources.file_table import FileTable
from eventlake.sources.purge import purge_replaced
from eventlake.streaming.runner import run_stream

DELIVERY_SCHEMA = (
    "message_id bigint, first_received timestamp, last_received timestamp, deliveries bigint,"
    " id_range int"
)
BODY_SCHEMA = "message_id bigint, first_received timestamp, body string, id_range int"

# ID ranges wrap around to bound the partition count, even for random IDs.
IDS_PER_RANGE = 2**22
NUM_ID_RANGES = 2**14


@dataclass(frozen=True)
class DeliveryTables:
    """The tables that store deduplicated messages.

    ``messages`` has one row per message. ``bodies`` has each delivery that was the earliest known
    for its message when it was processed.
    """

    messages: FileTable
    bodies: FileTable

    def read(self) -> DataFrame:
        """Read each message's first and last arrival times, delivery count and earliest body."""
        messages, bodies = (
            table.read().drop("id_range") for table in (self.messages, self.bodies)
        )
        return messages.join(bodies, ["message_id", "first_received"])


def open_first_deliveries(spark: SparkSession, path: str) -> DeliveryTables:
    """Open the message and body tables under ``path``."""
    return DeliveryTables(
        FileTable(spark, f"{path}/messages", DELIVERY_SCHEMA, ["id_range"]),
        FileTable(spark, f"{path}/bodies", BODY_SCHEMA, ["id_range"]),
    )


def maintain_first_deliveries(
    messages: DataFrame,
    tables: DeliveryTables,
    checkpoint: str,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain each message's earliest body, first and last arrival times and delivery count."""
    table, bodies = tables.messages, tables.bodies

    def upsert_batch(batch: DataFrame, load_id: str) -> None:
        change = Change(table.spark, table.path, load_id, exclusive=True)
        if change.applied:
            return
        with cached(_aggregate_deliveries(batch)) as updates, cached(
            table.files_in(updates)
        ) as affected_files:
            existing = table.read_files(affected_files)
            existing_times = existing.select(
                "message_id", col("first_received").alias("stored_at")
            )
            joined = updates.join(existing_times, "message_id", "left")
            new_earliest = joined.filter(
                "stored_at IS NULL OR first_received < stored_at"
            )
            bodies.add(change, bodies.clustered(new_earliest))
            table.add(
                change,
                table.clustered(
                    _merge_delivery_stats(existing.unionByName(updates.drop("body")))
                ),
            )
            table.retire(change, affected_files)
        change.commit()
        purge_replaced(table.spark, change)

    return run_stream(messages, checkpoint, upsert_batch, every)


def _aggregate_deliveries(batch: DataFrame) -> DataFrame:
    id_range = pmod(floor(col("message_id") / IDS_PER_RANGE), lit(NUM_ID_RANGES)).cast(
        "int"
    )
    return batch.groupBy("message_id", id_range.alias("id_range")).agg(
        min_by("body", "received_at").alias("body"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
        count("*").alias("deliveries"),
    )


def _merge_delivery_stats(df: DataFrame) -> DataFrame:
    return df.groupBy("message_id", "id_range").agg(
        F.min("first_received").alias("first_received"),
        F.max("last_received").alias("last_received"),
        F.sum("deliveries").alias("deliveries"),
    )
