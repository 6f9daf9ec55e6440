"""DuckDB SQL fragments shared across queries."""

import string

PARTITION_COLUMNS = "application, timestamp_year, timestamp_month, timestamp_day"

CALENDAR_COLUMNS = """year(timestamp)::INTEGER AS timestamp_year,
    month(timestamp)::INTEGER AS timestamp_month, day(timestamp)::INTEGER AS timestamp_day"""

NORMALIZED_TYPE = """CASE WHEN lower(type) IN ('error', '0') THEN 'Error'
    WHEN lower(type) IN ('trace', '1') THEN 'Trace'
    WHEN lower(type) IN ('performance', '2') THEN 'Performance' END"""

IS_ERROR = "coalesce(lower(type) IN ('error', '0'), false)"

FINGERPRINT = rf"""trim(regexp_replace(regexp_replace(
    translate(data['message'], '{string.ascii_uppercase}', '{string.ascii_lowercase}'),
    '[0-9]+', '#', 'g'), '[ \t\r\n]+', ' ', 'g'), ' ')"""

STORED_ROWS = (
    "(SELECT * REPLACE (nullif(application, '') AS application) FROM lake_rows)"
)

NEW_ROWS = f"""(SELECT * REPLACE (nullif(application, '') AS application), {CALENDAR_COLUMNS}
    FROM app_events)"""

IS_SERVED = """application IN (FROM served_apps) AND application <> ''
    AND timestamp_year BETWEEN 2024 AND 2099
    AND timestamp_month BETWEEN 1 AND 12 AND timestamp_day BETWEEN 1 AND 31"""


def number(expr: str) -> str:
    """Build SQL that casts a string of one to nine digits to BIGINT, and anything else to null."""
    return (
        f"CASE WHEN regexp_full_match({expr}, '[0-9]{{1,9}}') THEN ({expr})::BIGINT END"
    )


TIMINGS = f"""(SELECT * FROM (
    SELECT *, {number("data['duration_ms']")} AS duration_ms FROM app_events
    WHERE lower(type) IN ('performance', '2')) WHERE duration_ms IS NOT NULL)"""


def strict_json(expr: str) -> str:
    """Build SQL that parses ``expr`` as strict JSON, or yields null if it is invalid.

    DuckDB's parser would otherwise accept NaN and trailing commas.
    """
    strings_masked = rf"""regexp_replace({expr}, '"(?:[^"\\]|\\.)*"', '0', 'g')"""
    nonstandard_pattern = r"'(?i)nan|inf|,\s*[\]}]'"
    return f"""CASE WHEN json_valid({expr}) AND NOT regexp_matches({strings_masked}, {nonstandard_pattern})
        THEN {expr}::JSON END"""


def json_field(expr: str, name: str, key_func: str = "") -> str:
    """Build SQL that extracts the last field matching ``name`` from a JSON object.

    ``key_func`` is an optional SQL function, such as ``lower``, applied to keys before matching.
    """
    return f"""list_filter(list_zip(json_keys({expr}), json_extract({expr}, '$.*')),
        lambda m: {key_func}(m[1]) = '{name}')[-1][2]"""


def json_string(expr: str) -> str:
    """Build SQL that extracts the text of a JSON string, or yields null for other JSON types."""
    return f"CASE WHEN json_type({expr}) = 'VARCHAR' THEN ({expr}) ->> '$' END"


def iso_timestamp(expr: str) -> str:
    """Build SQL that parses an ISO-8601 timestamp, or yields null if it is invalid."""
    pattern = (
        r"'\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)?'"
    )
    return f"CASE WHEN regexp_full_match({expr}, {pattern}) THEN try_cast({expr} AS TIMESTAMPTZ) END"


def events_of(relation: str) -> str:
    """Build a subquery that adds event columns to ``relation`` from its JSON column ``value``."""
    return f"""(SELECT * EXCLUDE (sent, sent_text), CASE
            WHEN json_type(sent) NOT IN ('BIGINT', 'UBIGINT') THEN {iso_timestamp("sent_text")}
            WHEN sent::HUGEINT BETWEEN -62135596800 AND 253402300799 THEN to_timestamp(sent::BIGINT)
            END AS timestamp
        FROM (SELECT *, {json_field("value", "application")} ->> '$' AS application,
                {json_field("value", "type")} ->> '$' AS type, {json_field("value", "data")} AS data,
                {json_field("value", "timestamp")} AS sent, {json_string("sent")} AS sent_text
            FROM {relation}))"""


# One row per delivery. ``parsed`` is the body as JSON; ``value`` is the same, but only for objects.
PARSED_MESSAGES = f"""(SELECT *, CASE WHEN json_type(parsed) = 'OBJECT' THEN parsed END AS value
    FROM (SELECT *, {strict_json("body")} AS parsed FROM queue_messages))"""

BATCHED_MESSAGES = f"""(SELECT *, (row_number() OVER (
        PARTITION BY window_start ORDER BY received_at, message_id) - 1) // 1000 AS batch_seq
    FROM (SELECT *, time_bucket(INTERVAL 5 MINUTE, received_at) AS window_start
        FROM {PARSED_MESSAGES}))"""
