"""Parallel computation of queue-style batches, whose window starts at their first message.

Each batch's start depends on all preceding batches. However, a batch holds at most
``max_messages``, so when the ordered messages are split into blocks, a block's first batch has only
that many possible start offsets. Each block computes a transition table that maps every such offset
to its batch count and the next block's start offset. Composing these small tables yields each
block's actual offset, after which the blocks build their batches independently.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from eventlake.functions.times import MICROS_PER_SECOND
from eventlake.operators.batching import DEFAULT_POLICY, DELIVERY_ORDER, BatchPolicy
from eventlake.operators.ordered import with_position
from eventlake.session import materialize

_TRANSITION_SCHEMA = "block bigint, exits array<bigint>, batches array<bigint>"
_BLOCK_ENTRY_SCHEMA = "block bigint, offset bigint, batches_before bigint"
_BATCH_SCHEMA = "batch_no bigint, first_message_id bigint, opened bigint, last bigint, message_count bigint"


def queue_batches(
    messages: DataFrame,
    policy: BatchPolicy = DEFAULT_POLICY,
    *,
    batches_per_block: int = 50,
    blocks_per_task: int = 1000,
) -> DataFrame:
    """Return one row per batch, numbered from 0, with its first message, time span and size."""
    block_size = batches_per_block * policy.max_messages
    indexed = with_position(messages.select(*DELIVERY_ORDER), [], DELIVERY_ORDER)
    block_id = floor(col("position") / block_size)
    # A block's last batch can extend into the next block, so include that block's first messages.
    in_overlap = (col("position") % block_size < policy.max_messages) & (block_id > 0)
    block_ids = when(in_overlap, array(block_id, block_id - 1)).otherwise(
        array(block_id)
    )
    blocks = indexed.select(
        explode(block_ids).alias("block"),
        "position",
        "message_id",
        unix_micros("received_at").alias("time"),
    ).groupBy("block")

    def build_transitions(rows: pd.DataFrame) -> pd.DataFrame:
        ends = _batch_ends(np.sort(rows["time"].to_numpy()), block_size, policy)
        exits, batches = _compute_transitions(ends, policy.max_messages)
        return pd.DataFrame(
            {"block": rows["block"].iat[0], "exits": [exits], "batches": [batches]}
        )

    def list_batches(rows: pd.DataFrame, entry: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("position")
        times = rows["time"].to_numpy()
        ends = _batch_ends(times, block_size, policy)
        starts = _find_batch_starts(ends, entry["offset"].iat[0])
        return pd.DataFrame(
            {
                "batch_no": entry["batches_before"].iat[0] + np.arange(len(starts)),
                "first_message_id": rows["message_id"].to_numpy()[starts],
                "opened": times[starts],
                "last": times[ends[starts] - 1],
                "message_count": ends[starts] - starts,
            }
        )

    block_count = math.ceil(messages.count() / block_size)
    entries = _compute_block_entries(
        blocks.applyInPandas(build_transitions, _TRANSITION_SCHEMA),
        block_count,
        blocks_per_task,
    )
    batches = blocks.cogroup(entries.groupBy("block")).applyInPandas(
        list_batches, _BATCH_SCHEMA
    )
    return batches.select(
        "batch_no",
        "first_message_id",
        timestamp_micros("opened").alias("opened_at"),
        timestamp_micros("last").alias("last_received"),
        "message_count",
    )


def _compute_block_entries(
    transitions: DataFrame, block_count: int, fan_in: int
) -> DataFrame:
    """Return each block's start offset and the number of preceding batches.

    This is a parallel prefix scan. Runs of ``fan_in`` blocks are merged recursively into a single
    block, which starts at offset 0. The entries are then propagated back down, so no task processes
    more than one run.
    """
    if block_count <= 1:
        zero = lit(0).cast("bigint")
        return transitions.sparkSession.range(block_count, numPartitions=1).select(
            col("id").alias("block"), zero.alias("offset"), zero.alias("batches_before")
        )
    runs = (
        materialize(transitions)
        .withColumn("run", floor(col("block") / fan_in))
        .groupBy("run")
    )
    run_count = math.ceil(block_count / fan_in)
    run_entries = _compute_block_entries(
        runs.applyInPandas(_compose_transitions, _TRANSITION_SCHEMA), run_count, fan_in
    )
    return runs.cogroup(run_entries.groupBy("block")).applyInPandas(
        _propagate_entries, _BLOCK_ENTRY_SCHEMA
    )


def _compose_transitions(run: pd.DataFrame) -> pd.DataFrame:
    exits = np.arange(len(run["exits"].iat[0]))
    batches = np.zeros_like(exits)
    for block in run.sort_values("block").itertuples():
        exits, batches = block.exits[exits], batches + block.batches[exits]
    return pd.DataFrame(
        {"block": run["run"].iat[0], "exits": [exits], "batches": [batches]}
    )


def _propagate_entries(run: pd.DataFrame, entry: pd.DataFrame) -> pd.DataFrame:
    offset = entry["offset"].iat[0]
    batches_before = entry["batches_before"].iat[0]
    entries = []
    for block in run.sort_values("block").itertuples():
        entries.append((block.block, offset, batches_before))
        offset, batches_before = (
            block.exits[offset],
            batches_before + block.batches[offset],
        )
    return pd.DataFrame(entries, columns=["block", "offset", "batches_before"])


def _batch_ends(times: np.ndarray, block_size: int, policy: BatchPolicy) -> np.ndarray:
    """Return the exclusive end index of a batch starting at each message, excluding the overlap."""
    block_times = times[:block_size]
    window_ends = np.searchsorted(
        times, block_times + policy.window_seconds * MICROS_PER_SECOND
    )
    return np.minimum(window_ends, np.arange(len(block_times)) + policy.max_messages)


def _compute_transitions(
    ends: np.ndarray, offset_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the next block's offset and this block's batch count for each start offset."""
    size = len(ends)
    next_start = np.concatenate([ends, np.arange(size, size + offset_count)])
    batches = (np.arange(size + offset_count) < size).astype(np.int64)
    while (next_start[:offset_count] < size).any():
        next_start, batches = next_start[next_start], batches + batches[next_start]
    return next_start[:offset_count] - size, batches[:offset_count]


def _find_batch_starts(ends: np.ndarray, start: int) -> np.ndarray:
    starts = []
    while start < len(ends):
        starts.append(start)
        start = ends[start]
    return np.array(starts, dtype=np.int64)
