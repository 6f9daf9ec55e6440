"""Run the end-to-end pipeline, from queued messages to a queryable SQL table."""

from pyspark.sql import SparkSession

from eventlake.operators.batching import DEFAULT_POLICY, BatchPolicy
from eventlake.plans.serving import Domain, ServedTable
from eventlake.plans.validation import open_checked_messages
from eventlake.schemas import MESSAGE_SCHEMA
from eventlake.session import configure
from eventlake.sources.inputs import stream_files
from eventlake.sources.lake import DEFAULT_TABLE, open_lake
from eventlake.streaming.landing import land_messages
from eventlake.streaming.staging import build_incrementally


def load_and_serve(
    spark: SparkSession,
    queue: str,
    root: str,
    domain: Domain,
    database: str,
    table: str = DEFAULT_TABLE,
    policy: BatchPolicy = DEFAULT_POLICY,
) -> ServedTable:
    """Land the message files under ``queue``, load them into the lake and register the table.

    Writes the staging, quarantine, consumed, lake and checkpoint folders under ``root``. Each call
    resumes where the previous one finished or was interrupted, so it is safe to schedule.

    Every load is validated before it is published: all messages must be staged or quarantined, and
    all staged messages must be in the lake. No step rescans previously loaded data.
    """
    configure(spark)
    staging = f"{root}/staging"
    consumed = f"{root}/consumed"
    checkpoint = f"{root}/checkpoint"
    quarantine = open_checked_messages(spark, f"{root}/quarantine")
    lake = open_lake(spark, f"{root}/lake", table)
    messages = stream_files(spark, queue, MESSAGE_SCHEMA)
    land_messages(messages, staging, quarantine, f"{checkpoint}/landing", policy=policy)
    build_incrementally(
        staging, lake, f"{checkpoint}/building", archive=consumed, discover=False
    )
    served = ServedTable(spark, database, table)
    served.register(lake, domain)
    return served
