"""Run streaming queries that write each micro-batch exactly once."""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from eventlake.sources.folders import Folder

BatchHandler = Callable[[DataFrame, str], object]


class UnbalancedLoadError(RuntimeError):
    """A load's written row count differs from its message count. Nothing was committed."""


def validate_row_counts(message_count: int, written_count: int) -> None:
    """Fail a load before it commits if it has missing or extra rows."""
    if message_count != written_count:
        raise UnbalancedLoadError(
            f"the load has {message_count} messages, but {written_count} were written"
        )


def run_stream(
    stream_df: DataFrame,
    checkpoint: str,
    handler: BatchHandler,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Call ``handler`` with each micro-batch and its load id.

    Spark replays a micro-batch if the query stopped before checkpointing it. The load id is stable
    across replays and unique to the stream, so writes keyed by it are idempotent.

    With a ``trigger_interval``, such as ``"5 minutes"``, return the running query. Otherwise,
    process all available data and return the terminated query, which suits a scheduled job.
    """
    checkpoint_dir = Folder.at(stream_df.sparkSession, checkpoint)

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = json.loads(checkpoint_dir.read("metadata"))["id"].replace("-", "")
        handler(batch_df, f"{query_id[:12]}-{batch_id}")

    writer = stream_df.writeStream.foreachBatch(handle_batch).option(
        "checkpointLocation", checkpoint_dir.uri
    )
    if trigger_interval is not None:
        return writer.trigger(processingTime=trigger_interval).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query
