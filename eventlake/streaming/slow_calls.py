"""Match slow calls with the errors that follow them in the same session.

A stream-stream join would need a watermark to bound its state, and would then drop late events.
Instead, slow calls and errors are stored in daily partitions, and each micro-batch is joined with
the partitions it could match.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    make_dt_interval,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from eventlake.functions.events import get_attribute, duration_ms, identifier, is_error
from eventlake.functions.times import (
    DAY,
    MICROS_PER_SECOND,
    micros_between,
    time_bucket,
)
from eventlake.operators.copies import repeat_rows
from eventlake.operators.joins import broadcast_if_small
from eventlake.session import cached, shuffle_partitions
from eventlake.sources.changes import Change
from eventlake.sources.file_table import FileTable
from eventlake.streaming.runner import run_stream

SLOW_CALL_ERROR_SCHEMA = (
    "application string, session string, slow_time timestamp, duration_ms bigint,"
    " error_time timestamp, error_code string"
)
# A row is a slow call if it has a duration, otherwise an error. `count` includes its duplicates.
_SIGNAL_SCHEMA = (
    "application string, session string, timestamp timestamp, duration_ms bigint, code string,"
    " count bigint, day_number bigint"
)
_PERIOD_JOIN_KEYS = ["application", "session", "period"]

# A session's time bucket with more calls than this is salted across several tasks to limit skew.
CALLS_PER_SALT = 100


def open_slow_call_errors(spark: SparkSession, path: str) -> FileTable:
    """Open the table that has one row per pair of slow call and subsequent error."""
    return FileTable(spark, path, SLOW_CALL_ERROR_SCHEMA)


def match_slow_calls(
    events: DataFrame,
    pairs: FileTable,
    checkpoint: str,
    *,
    slow_from_ms: int = 1000,
    within_seconds: int = 60,
    every: str | None = None,
) -> StreamingQuery:
    """Write each call-error pair once, in the micro-batch of whichever event arrives last."""
    signal_table = FileTable(
        pairs.spark, f"{checkpoint}/signals", _SIGNAL_SCHEMA, ["day_number"]
    )
    max_delay = make_dt_interval(secs=lit(within_seconds))
    event_time = col("timestamp")
    candidate_days = sequence(
        time_bucket(event_time - max_delay, DAY),
        time_bucket(event_time + max_delay, DAY),
    )

    def match_batch(batch_df: DataFrame, load_id: str) -> None:
        change = Change(pairs.spark, pairs.path, load_id)
        if change.applied:
            return
        with cached(batch_df.groupBy(*batch_df.columns).count()) as new_signals:
            partitions = new_signals.select(explode(candidate_days).alias("day_number"))
            existing_signals = signal_table.read_files(
                signal_table.files_in(partitions)
            )
            combined = existing_signals.unionByName(
                new_signals.withColumn("is_new", lit(True)), allowMissingColumns=True
            )
            new_pairs = repeat_rows(
                find_new_call_error_pairs(combined, within_seconds), "count"
            )
            pairs.add(change, pairs.clustered(new_pairs))
            signal_table.add(change, signal_table.clustered(new_signals))
        change.commit()

    signals = (
        events.filter(is_error() | (duration_ms() >= slow_from_ms))
        .select(
            "application",
            identifier("session"),
            event_time,
            duration_ms(),
            get_attribute("code"),
        )
        .dropna(subset=["application", "session", "timestamp"])
        .withColumn("day_number", time_bucket(event_time, DAY))
    )
    return run_stream(signals, checkpoint, match_batch, every)


def find_new_call_error_pairs(signals: DataFrame, within_seconds: int) -> DataFrame:
    """Return the pairs in which the call or the error has ``is_new`` set, each with its ``count``.

    The join key includes a time bucket, so a call is compared only with errors in the same or the
    next bucket. For skewed keys, calls are salted and errors are replicated to every salt value.
    """
    period = time_bucket("timestamp", within_seconds)
    calls = signals.filter("duration_ms IS NOT NULL").select(
        "application",
        "session",
        explode(array(period, period + 1)).alias("period"),
        col("timestamp").alias("slow_time"),
        "duration_ms",
        col("count").alias("calls"),
        col("is_new").alias("new_call"),
    )
    errors = signals.filter("duration_ms IS NULL").select(
        "application",
        "session",
        period.alias("period"),
        col("timestamp").alias("error_time"),
        col("code").alias("error_code"),
        col("count").alias("errors"),
        col("is_new").alias("new_error"),
    )
    salt_counts = calls.groupBy(*_PERIOD_JOIN_KEYS).agg(
        ceil(count("*") / CALLS_PER_SALT).alias("salts")
    )
    skewed_keys = broadcast_if_small(salt_counts.filter("salts > 1"))
    num_salts = coalesce("salts", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        # Pin the partition count: AQE would coalesce by input size, but the output is far larger.
        salted = (
            df.join(skewed_keys, _PERIOD_JOIN_KEYS, "left")
            .withColumn("salt", salt)
            .drop("salts")
        )
        return salted.repartition(
            shuffle_partitions(df.sparkSession), *_PERIOD_JOIN_KEYS, "salt"
        )

    delay_micros = micros_between("slow_time", "error_time")
    return (
        add_salt(calls, pmod(xxhash64("slow_time", "duration_ms"), num_salts))
        .join(
            add_salt(errors, explode(sequence(lit(0), num_salts - 1))),
            [*_PERIOD_JOIN_KEYS, "salt"],
        )
        .filter(delay_micros.between(0, within_seconds * MICROS_PER_SECOND))
        .filter("new_call OR new_error")
        .withColumn("count", col("calls") * col("errors"))
        .drop("period", "salt", "calls", "errors", "new_call", "new_error")
    )
