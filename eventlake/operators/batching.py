"""Batch messages within tumbling windows and serialize each batch as a JSON array."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    first,
    floor,
    format_string,
    get,
    greatest,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    unix_seconds,
    when,
    xxhash64,
)

from eventlake.functions.times import MINUTE, period_start
from eventlake.operators.joins import broadcast_if_small
from eventlake.operators.ordered import with_position

DELIVERY_ORDER = ("received_at", "message_id")

# Large windows are split into lanes (shards) of about this many messages, each packed by one task.
MESSAGES_PER_LANE = 50_000


@dataclass(frozen=True)
class BatchPolicy:
    """A batch closes at ``max_messages`` or after ``window_seconds``, whichever comes first."""

    max_messages: int = 1000
    window_seconds: int = 5 * MINUTE

    def __post_init__(self) -> None:
        if self.max_messages < 1 or self.window_seconds < 1:
            raise ValueError(f"batch limits must be positive: {self}")


DEFAULT_POLICY = BatchPolicy()


def with_window(messages: DataFrame, policy: BatchPolicy) -> DataFrame:
    """Add ``window_start``, the start of the tumbling window in which a message arrived."""
    return messages.withColumn(
        "window_start", period_start("received_at", policy.window_seconds)
    )


def assign_batches(
    messages: DataFrame, policy: BatchPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Add ``window_start`` and ``batch_seq``, filling each window's batches in delivery order.

    Batch assignment is deterministic and supports windows of any size.
    """
    numbered = with_position(
        with_window(messages, policy), ["window_start"], DELIVERY_ORDER
    )
    batch_seq = floor(col("position") / policy.max_messages)
    return numbered.withColumn("batch_seq", batch_seq).drop("position")


def plan_batch_assignments(
    messages: DataFrame, policy: BatchPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Run ``assign_batches`` with bodies replaced by their hashes, and add each batch's ``lane``."""
    assignments = assign_batches(messages.select(*DELIVERY_ORDER, _body_hash()), policy)
    batches_per_lane = -(-MESSAGES_PER_LANE // policy.max_messages)
    return assignments.withColumn("lane", floor(col("batch_seq") / batches_per_lane))


def attach_bodies(
    assignments: DataFrame, messages: DataFrame, policy: BatchPolicy
) -> DataFrame:
    """Add ``body`` to each batch assignment, using one shuffle that also partitions by lane.

    Each body's lane is found by binary search over the lane bounds. Duplicates of a delivery can
    span several lanes, each of which needs only one copy of the body. Each duplicate is therefore
    sent to the first lane, the last lane and a random lane in that range. An intermediate lane
    holds tens of thousands of duplicates, so the chance of missing it is negligible.
    """
    sort_key = struct(*DELIVERY_ORDER)
    lane_range = struct(
        "lane", F.min(sort_key).alias("first"), F.max(sort_key).alias("last")
    )
    lane_bounds = (
        assignments.groupBy("window_start", "lane")
        .agg(lane_range.alias("span"))
        .groupBy("window_start")
        .agg(sort_array(collect_list("span")).alias("spans"))
        .filter(size("spans") > 1)
    )
    lower_bound = _partition_point(col("spans"), lambda span: span["last"] < sort_key)
    upper_bound = _partition_point(col("spans"), lambda span: span["first"] <= sort_key)
    bound_cols = {"low": lower_bound, "high": greatest(upper_bound - 1, lit(0))}
    random_lane = col("low") + pmod("draw", col("high") - col("low") + 1)
    bodies = (
        with_window(messages, policy)
        .withColumn("draw", xxhash64(monotonically_increasing_id()))
        .join(broadcast_if_small(lane_bounds), "window_start", "left")
        .withColumns(bound_cols)
        .withColumn("lane", explode(array_distinct(array("low", random_lane, "high"))))
        .select("window_start", "lane", *DELIVERY_ORDER, _body_hash(), "body")
    )
    duplicates_window = Window.partitionBy(
        "window_start", "lane", *DELIVERY_ORDER, "body_hash"
    )
    return (
        assignments.unionByName(bodies, allowMissingColumns=True)
        .repartition("window_start", "lane")
        .withColumn("body", first("body", ignorenulls=True).over(duplicates_window))
        .filter("batch_seq IS NOT NULL")
    )


def batch_key(prefix: Column) -> Column:
    """Build a batch file name from the prefix, window start (epoch seconds) and sequence number."""
    return format_string(
        "%s-%d-%05d.json", prefix, unix_seconds("window_start"), "batch_seq"
    )


def pack_batches(batched_messages: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per batch with its ``message_count`` and ``payload``.

    The payload is the raw bodies in delivery order, comma-separated and wrapped in brackets. Null
    bodies become empty strings and keep their comma. The batch policy bounds the collected list.
    """
    deliveries = sort_array(collect_list(struct(*DELIVERY_ORDER, "body")))
    bodies = array_join(deliveries["body"], ",", null_replacement="")
    return batched_messages.groupBy(*keys).agg(
        F.count("*").alias("message_count"),
        concat(lit("["), bodies, lit("]")).alias("payload"),
    )


def _body_hash() -> Column:
    return xxhash64("body").alias("body_hash")


def _partition_point(values: Column, predicate: Callable[[Column], Column]) -> Column:
    """Count the leading elements that satisfy ``predicate`` using binary search.

    Matching elements must precede all non-matching ones. Returns 0 for a null array.
    """

    def advance(count: Column, exponent: Column) -> Column:
        candidate = count + F.pow(lit(2), exponent).cast("int")
        return when(predicate(get(values, candidate - 1)), candidate).otherwise(count)

    exponents = sequence(ceil(log2(array_size(values))), lit(0))
    return coalesce(aggregate(exponents, lit(0), advance), lit(0))
