"""Ingestion analytics for queue messages: cost, arrival delays and payload schema profiling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    create_map,
    date_format,
    explode,
    flatten,
    floor,
    inline,
    is_variant_null,
    lit,
    map_entries,
    parse_json,
    regexp_count,
    regexp_replace,
    schema_of_variant,
    sequence,
    size,
    struct,
    to_date,
    transform,
    try_divide,
    try_variant_get,
    when,
)

from eventlake.functions.json_tokens import paths_and_kinds
from eventlake.functions.strict_json import (
    evaluate_once,
    last_member,
    may_exceed_limits,
    parse_with_fallback_tokenizer,
    string_value,
    with_json_members,
    with_json_object,
)
from eventlake.functions.text import byte_length
from eventlake.functions.times import (
    DECLARED_FORMAT,
    MICROS_PER_SECOND,
    MINUTE,
    micros_between,
    parse_declared,
    parse_iso,
    period_start,
)
from eventlake.operators.batching import DEFAULT_POLICY, BatchPolicy, assign_batches
from eventlake.operators.joins import with_group_total
from eventlake.operators.ordered import exact_percentiles
from eventlake.plans.validation import classify_messages
from eventlake.schemas import LAKE_EVENT_FIELDS
from eventlake.session import cached
from eventlake.sources.staging import parse_event_time

# The current policy, two that favour freshness, and one that favours large files.
CANDIDATE_POLICIES = (
    DEFAULT_POLICY,
    BatchPolicy(1000, 1),
    BatchPolicy(10, 1),
    BatchPolicy(1000, 3600),
)

_DELAY_PERCENTILES = {"p50_delay_us": 50, "p99_delay_us": 99, "max_delay_us": 100}

_STRING_CONTENT = r'(?:[^"\\]++|\\.)*+'
# Captures a full member name, the quotes of any other string, and the first digit of a number.
_NAME_OR_SCALAR = (
    rf'("{_STRING_CONTENT}"\s*+:)|("){_STRING_CONTENT}(")|-?(\d)[\d.eE+-]*+'
)

_PATHS_SCHEMA = "array<struct<path string, kind string>>"


def with_json_string_fields(messages: DataFrame, **paths: str) -> DataFrame:
    """Add a column with the string at each dotted path, or null if the body is not an object."""
    members, string_cols = set(), []
    for name, path in paths.items():
        member, _, subpath = path.partition(".")
        value = col("_object")[member]
        if subpath:
            value = try_variant_get(value, f"$.{subpath}", "variant")
        members.add(member)
        string_cols.append(string_value(value).alias(name))
    return with_json_object(messages, "body", "_object", sorted(members)).select(
        *messages.columns, inline(array(struct(*string_cols)))
    )


def round_trip_timestamps(messages: DataFrame) -> DataFrame:
    """Parse each client timestamp string with the declared format, then format it back."""
    return (
        with_json_string_fields(messages, timestamp_text="timestamp")
        .filter("timestamp_text IS NOT NULL")
        .select("message_id", "timestamp_text")
        .withColumn("parsed", parse_declared(col("timestamp_text")))
        .withColumn("formatted", date_format("parsed", DECLARED_FORMAT))
    )


def bytes_by_application(messages: DataFrame) -> DataFrame:
    """Return each application's daily deliveries, messages, bytes and share of the day's bytes."""
    usage = (
        with_json_string_fields(messages, application="application")
        .groupBy("application", to_date("received_at").alias("arrival_day"))
        .agg(
            count("*").alias("deliveries"),
            count_distinct("message_id").alias("messages"),
            F.sum(byte_length("body")).alias("body_bytes"),
        )
    )
    return (
        with_group_total(usage, ["arrival_day"], "body_bytes")
        .withColumn("day_share", try_divide("body_bytes", "total"))
        .drop("total")
    )


def arrival_delays(messages: DataFrame) -> DataFrame:
    """Summarize the delay from event time to first delivery for each application."""
    parsed = with_json_string_fields(
        messages, application="application", sent="timestamp"
    )
    delivery = struct(
        "received_at", "application", parse_iso(col("sent")).alias("sent_at")
    )
    first_deliveries = (
        parsed.select("message_id", evaluate_once(delivery).alias("delivery"))
        .groupBy("message_id")
        .agg(F.min("delivery").alias("first"))
        .select("first.*")
        .filter("sent_at IS NOT NULL")
    )
    delay = col("delay")
    histogram = first_deliveries.groupBy(
        "application", micros_between("sent_at", "received_at").alias("delay")
    ).agg(
        count("*").alias("count"),
        count_if(to_date("sent_at") < to_date("received_at")).alias("earlier_day"),
    )
    report = exact_percentiles(
        histogram,
        ["application"],
        "delay",
        _DELAY_PERCENTILES,
        F.sum("count").alias("messages"),
        F.sum(when(delay < 0, col("count")).otherwise(0)).alias("early"),
        F.sum("earlier_day").alias("earlier_day"),
    )
    return report.select(
        "application", "messages", "early", "earlier_day", *_DELAY_PERCENTILES
    )


def redeliveries(messages: DataFrame) -> DataFrame:
    """Summarize the delay from first to last delivery for each day's redelivered messages.

    This is how long a consumer must retain message ids to deduplicate redeliveries.
    """
    histogram = (
        messages.groupBy("message_id")
        .agg(F.min("received_at").alias("first"), F.max("received_at").alias("last"))
        .filter("last > first")
        .groupBy(
            to_date("first").alias("arrival_day"),
            micros_between("first", "last").alias("delay"),
        )
        .count()
    )
    return exact_percentiles(
        histogram,
        ["arrival_day"],
        "delay",
        _DELAY_PERCENTILES,
        F.sum("count").alias("redelivered"),
    ).select("arrival_day", "redelivered", *_DELAY_PERCENTILES)


def detect_fast_clocks(
    messages: DataFrame, tolerance_seconds: int = MINUTE
) -> DataFrame:
    """Find devices with an event time ahead of its arrival time by more than the tolerance.

    Only forward clock skew is detectable, since a slow clock looks like late-arriving data.
    ``later_day`` counts the deliveries that fall into a future date partition.
    """
    parsed = with_json_string_fields(
        messages, application="application", device="data.device", sent="timestamp"
    ).withColumn("sent_at", evaluate_once(parse_iso(col("sent"))))
    clock_skew_us = micros_between("received_at", "sent_at")
    return (
        parsed.filter("device != '' AND sent_at IS NOT NULL")
        .groupBy("application", "device")
        .agg(
            count("*").alias("deliveries"),
            count_if(clock_skew_us > tolerance_seconds * MICROS_PER_SECOND).alias(
                "ahead"
            ),
            count_if(to_date("sent_at") > to_date("received_at")).alias("later_day"),
            F.max(clock_skew_us).alias("max_lead_us"),
        )
        .filter("ahead > 0")
    )


def null_field_causes(messages: DataFrame) -> DataFrame:
    """Count accepted bodies that produce a null field in the lake, by arrival day, field and cause.

    The causes are ``absent`` (missing key), ``null`` (explicit null), ``wrong_case`` (key case
    mismatch) and ``unreadable`` (unparseable timestamp). The last two lose data the client sent.
    """
    members = col("_members")
    causes = []
    for field in LAKE_EVENT_FIELDS:
        value = col(field)
        cause = (
            when(
                value.isNull() & last_member(members, field, any_case=True).isNull(),
                "absent",
            )
            .when(value.isNull(), "wrong_case")
            .when(is_variant_null(value), "null")
        )
        if field == "timestamp":
            cause = cause.when(
                parse_event_time(value, string_value(value)).isNull(), "unreadable"
            )
        causes += [lit(field), cause]
    values = struct(
        *(last_member(members, field).alias(field) for field in LAKE_EVENT_FIELDS)
    )
    return (
        with_json_members(messages, "body", "_members")
        .filter(members.isNotNull())
        .select("received_at", members, inline(array(values)))
        .select("received_at", explode(create_map(*causes)).alias("field", "cause"))
        .filter("cause IS NOT NULL")
        .groupBy(to_date("received_at").alias("arrival_day"), "field", "cause")
        .agg(count("*").alias("deliveries"))
    )


def estimate_policy_costs(
    messages: DataFrame, policies: Sequence[BatchPolicy] = CANDIDATE_POLICIES
) -> DataFrame:
    """Estimate the daily number of staged files and bytes under each batching policy.

    Costs are derived from per-second counts, without building the batches.
    """
    policy_structs = [
        struct(
            lit(policy.max_messages).alias("max_messages"),
            lit(policy.window_seconds).alias("window_seconds"),
        )
        for policy in dict.fromkeys(policies)
    ]
    policy_keys = ("max_messages", "window_seconds")
    window_totals = (
        messages.groupBy(period_start("received_at", 1).alias("second"))
        .agg(
            count("*").alias("messages"), F.sum(byte_length("body")).alias("body_bytes")
        )
        .select("*", inline(array(*policy_structs)))
        .groupBy(
            *policy_keys, period_start("second", col("window_seconds")).alias("start")
        )
        .agg(
            F.sum("messages").alias("messages"), F.sum("body_bytes").alias("body_bytes")
        )
    )
    fractional_files = col("messages") / col("max_messages")
    # A file of n messages has n - 1 commas and two brackets.
    delimiter_bytes = col("messages") + ceil(fractional_files)
    return window_totals.groupBy(
        *policy_keys, to_date("start").alias("arrival_day")
    ).agg(
        F.sum("messages").alias("messages"),
        F.sum(ceil(fractional_files)).alias("files"),
        F.sum(floor(fractional_files)).alias("full_files"),
        F.sum(col("body_bytes") + delimiter_bytes).alias("total_bytes"),
    )


def unchecked_batching_losses(
    messages: DataFrame, policy: BatchPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Count the valid messages per day that would be lost if batched with an invalid message."""
    with cached(classify_messages(messages).drop("body", "verdict")) as classified:
        batched_messages = assign_batches(classified, policy)
    batches = batched_messages.groupBy("window_start", "batch_seq").agg(
        count_if("accepted").alias("good"), count_if(~col("accepted")).alias("bad")
    )
    has_invalid = col("bad") > 0
    lost_valid_count = F.sum(when(has_invalid, col("good")).otherwise(0))
    return batches.groupBy(to_date("window_start").alias("arrival_day")).agg(
        F.sum(col("good") + col("bad")).alias("messages"),
        F.sum("bad").alias("bad_messages"),
        count("*").alias("batches"),
        count_if(has_invalid).alias("spoiled_batches"),
        lost_valid_count.alias("good_lost"),
        try_divide(lost_valid_count, F.sum("good")).alias("loss_share"),
    )


def profile_json_paths(messages: DataFrame) -> DataFrame:
    """Profile every path and value type, at any depth, in bodies that are JSON objects.

    Values are masked first, which usually leaves far fewer distinct structures to traverse.
    """
    json_text = col("outline")
    fallback_input = when(may_exceed_limits(json_text), json_text)
    fallback_paths = parse_with_fallback_tokenizer(
        fallback_input, lambda value: list(paths_and_kinds(value)), _PATHS_SCHEMA
    )
    paths = coalesce(fallback_paths, _paths_by_level(json_text))
    masked_body = regexp_replace("body", _NAME_OR_SCALAR, "$1$2$3$4").alias("outline")
    return (
        classify_messages(messages)
        .filter("accepted")
        .groupBy(masked_body)
        .agg(
            count("*").alias("deliveries"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
        .select(inline(paths), "deliveries", "first_seen", "last_seen")
        .groupBy("path", "kind")
        .agg(
            F.sum("deliveries").alias("deliveries"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def _paths_by_level(json_text: Column) -> Column:
    """Collect distinct paths and types breadth-first. The opening bracket count bounds depth."""

    def make_node(path: Column, value: Column) -> Column:
        members = value.try_cast("map<string,variant>")
        elements = value.try_cast("array<variant>")
        json_type = (
            when(value.isNull() | is_variant_null(value), "null")
            .when(members.isNotNull(), "object")
            .when(elements.isNotNull(), "array")
            .when(schema_of_variant(value) == "STRING", "string")
            .when(schema_of_variant(value) == "BOOLEAN", "boolean")
            .otherwise("number")
        )
        return struct(path.alias("path"), json_type.alias("kind"), value.alias("value"))

    def get_children(parent: Column) -> Column:
        object_children = transform(
            map_entries(parent.value.try_cast("map<string,variant>")),
            lambda member: make_node(
                concat(parent.path, lit("."), member.key), member.value
            ),
        )
        array_children = transform(
            parent.value.try_cast("array<variant>"),
            lambda element: make_node(concat(parent.path, lit("[]")), element),
        )
        return coalesce(object_children, array_children)

    def expand_level(acc: Column, _: Column) -> Column:
        containers = F.filter(acc.level, lambda node: node.kind.isin("object", "array"))
        visited = transform(acc.level, lambda node: node.dropFields("value"))
        next_acc = struct(
            flatten(transform(containers, get_children)).alias("level"),
            concat(acc.seen, visited).alias("seen"),
        )
        return when(size(acc.level) > 0, next_acc).otherwise(acc)

    root = array(make_node(lit("$"), parse_json(json_text)))
    initial_acc = struct(root.alias("level"), array().cast(_PATHS_SCHEMA).alias("seen"))
    levels = sequence(lit(0), regexp_count(json_text, lit(r"[\[{]")))
    non_root_paths = F.filter(
        aggregate(levels, initial_acc, expand_level)["seen"],
        lambda node: node.path != "$",
    )
    return array_distinct(non_root_paths)
