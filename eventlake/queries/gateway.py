"""Storage, retention and reporting queries for the gateway access log."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, to_date

from eventlake.analytics import gateway
from eventlake.functions.times import parse_access_time
from eventlake.models.clients import rank_clients
from eventlake.operators.joins import outer_join_counts
from eventlake.queries import sql_parts as sql
from eventlake.session import new_workspace
from eventlake.sources.access_log import AccessLog, parse_log_fields
from eventlake.sources.inputs import read_input

EXPIRY_AS_OF = datetime(2025, 1, 13, 12, tzinfo=timezone.utc)
EARLIER_EXPIRY = datetime(2025, 1, 10, 12, tzinfo=timezone.utc)
RETENTION = timedelta(days=30)
GRACE_PERIOD = timedelta(hours=48)

_REQUEST_TIME_EXPR = r"""CASE
    WHEN regexp_full_match(request_time, '\d\d/[A-Z][a-z]{2}/\d{4}(:\d\d){3} [+-]\d{4}')
    THEN try_strptime(request_time, '%d/%b/%Y:%H:%M:%S %z') END"""
_REQUESTS = f"(SELECT *, {_REQUEST_TIME_EXPR} AS time FROM (SELECT DISTINCT * FROM gateway_requests))"


def _read_gateway_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_input(spark, sf_dir, "gateway_requests")


def _create_access_log(spark: SparkSession, sf_dir: str) -> AccessLog:
    access_log = AccessLog(spark, new_workspace(spark))
    access_log.append(_read_gateway_requests(spark, sf_dir), "gateway_requests")
    return access_log


def store_access_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the access log as JSON records and read it back as a typed DataFrame.

    Stored records keep the gateway's raw strings, and rows with unparseable fields are not dropped.
    """
    return parse_log_fields(_create_access_log(spark, sf_dir).read())


STORE_ACCESS_LOG_SQL = f"""
SELECT * REPLACE ({_REQUEST_TIME_EXPR} AS request_time, ({sql.number("status")})::INTEGER AS status,
    {sql.number("response_length")} AS response_length,
    ({sql.number("integration_status")})::INTEGER AS integration_status)
FROM (SELECT request_id, nullif(COLUMNS(* EXCLUDE (request_id)), '-') FROM gateway_requests)
"""


def expire_access_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply 30-day retention to the access log and count the kept and expired records per day.

    Records without a parseable timestamp also expire, since their age cannot be verified.
    """
    return _create_access_log(spark, sf_dir).expire(EXPIRY_AS_OF, RETENTION)


EXPIRE_ACCESS_LOG_SQL = f"""
SELECT time::DATE AS log_day,
    count(*) FILTER (time >= TIMESTAMPTZ '{EXPIRY_AS_OF - RETENTION}') AS kept,
    count(*) - kept AS expired
FROM (SELECT {_REQUEST_TIME_EXPR} AS time FROM gateway_requests) GROUP BY log_day
"""


def purge_retired_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run expiry twice with a 48-hour grace period; count daily total, visible and stored records.

    Records expired by the first run are purged. Those expired by the second remain recoverable.
    """
    access_log = _create_access_log(spark, sf_dir)
    for as_of in (EARLIER_EXPIRY, EXPIRY_AS_OF):
        access_log.expire(as_of, RETENTION, GRACE_PERIOD)

    def flag_distinct_requests(requests: DataFrame, count_col: str) -> DataFrame:
        log_day = to_date(parse_access_time(col("request_time"))).alias("log_day")
        return requests.distinct().select(log_day, lit(1).alias(count_col))

    return outer_join_counts(
        ["log_day"],
        flag_distinct_requests(_read_gateway_requests(spark, sf_dir), "records"),
        flag_distinct_requests(access_log.read(), "visible"),
        flag_distinct_requests(
            access_log.read().union(access_log.read_replaced()), "stored"
        ),
    )


PURGE_RETIRED_DATA_SQL = f"""
SELECT time::DATE AS log_day, count(*) AS records,
    count(*) FILTER (time >= TIMESTAMPTZ '{EXPIRY_AS_OF - RETENTION}') AS visible,
    count(*) FILTER (time >= TIMESTAMPTZ '{EARLIER_EXPIRY - RETENTION}') AS stored
FROM {_REQUESTS} GROUP BY log_day
"""


def gateway_hourly_status(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate gateway requests, failures, distinct clients and response bytes by hour.

    This is an overview of endpoint health. Unparseable timestamps are grouped under a null hour.
    """
    return gateway.hourly_status(_read_gateway_requests(spark, sf_dir))


GATEWAY_HOURLY_STATUS_SQL = f"""
SELECT date_trunc('hour', time) AS hour_start, count(*) AS requests,
    count(*) FILTER (status SIMILAR TO '2[0-9][0-9]') AS succeeded,
    count(*) FILTER (status SIMILAR TO '4[0-9][0-9]') AS client_errors,
    count(*) FILTER (status SIMILAR TO '5[0-9][0-9]') AS server_errors,
    count(DISTINCT nullif(ip, '-')) AS clients,
    coalesce(sum({sql.number("response_length")}), 0)::BIGINT AS response_bytes
FROM {_REQUESTS} GROUP BY ALL
"""


def gateway_failure_causes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count failed requests by cause, including silent failures reported to the client as success.

    If the queue rejects a message but the gateway returns 200, the client does not retry, and the
    data loss is only visible in the access log.
    """
    return gateway.failure_causes(_read_gateway_requests(spark, sf_dir))


GATEWAY_FAILURE_CAUSES_SQL = f"""
SELECT status, integration_status, error_type, integration_error, count(*) AS requests,
    count(DISTINCT ip) AS clients, count(*) / sum(count(*)) OVER () AS share,
    status IS NOT DISTINCT FROM '200' AS silent
FROM (SELECT nullif(COLUMNS(* EXCLUDE (time)), '-') FROM {_REQUESTS})
WHERE status SIMILAR TO '[45][0-9][0-9]' OR integration_status SIMILAR TO '[45][0-9][0-9]'
GROUP BY status, integration_status, error_type, integration_error
"""


def gateway_client_peaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each client's peak requests per minute, to size rate limits and detect floods.

    Uses a sliding window ending at each request, because tumbling windows could split a burst.
    """
    return gateway.peak_load_by_client(_read_gateway_requests(spark, sf_dir))


GATEWAY_CLIENT_PEAKS_SQL = f"""
SELECT ip, count(*) AS requests, max(load) AS peak_requests,
    first(time ORDER BY load DESC, time) AS peak_time
FROM (SELECT ip, time, count(*) OVER (
        PARTITION BY ip ORDER BY epoch(time) RANGE BETWEEN 59 PRECEDING AND CURRENT ROW) AS load
    FROM {_REQUESTS} WHERE time IS NOT NULL AND ip <> '-')
GROUP BY ip
"""


def gateway_rate_limit_effects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Simulate limits of 5, 20 and 100 requests per minute; count throttled requests and clients.

    Every request to the public endpoint costs money. A good limit rejects many from few clients.
    """
    return gateway.simulate_rate_limits(_read_gateway_requests(spark, sf_dir))


GATEWAY_RATE_LIMIT_EFFECTS_SQL = f"""
SELECT max_requests, time::DATE AS log_day, count(*) AS requests,
    count(*) FILTER (place > max_requests) AS rejected, count(DISTINCT ip) AS clients,
    count(DISTINCT ip) FILTER (place > max_requests) AS limited_clients
FROM (SELECT ip, time, row_number() OVER (PARTITION BY ip, date_trunc('minute', time)) AS place,
        unnest([5, 20, 100]) AS max_requests
    FROM {_REQUESTS} WHERE time IS NOT NULL AND ip <> '-')
GROUP BY ALL
"""


def gateway_outages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect gateway outages and count the failed requests in each.

    An outage spans consecutive five-minute windows in which at least half the requests got a 5xx.
    """
    return gateway.detect_outages(_read_gateway_requests(spark, sf_dir))


GATEWAY_OUTAGES_SQL = f"""
WITH down AS (
    SELECT time_bucket(INTERVAL 5 MINUTE, time) AS start, count(*) AS requests,
        count(*) FILTER (status SIMILAR TO '5[0-9][0-9]') AS failed
    FROM {_REQUESTS} WHERE time IS NOT NULL GROUP BY ALL HAVING 2 * failed >= requests)
SELECT min(start) AS outage_start, max(start) + INTERVAL 5 MINUTE AS outage_end,
    sum(requests)::BIGINT AS requests, sum(failed)::BIGINT AS failed
FROM (SELECT *, epoch(start) - 300 * row_number() OVER (ORDER BY start) AS run FROM down)
GROUP BY run
"""


def gateway_queue_reconcile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile hourly counts of enqueued requests against messages delivered by the queue.

    A temporary rise in the running difference indicates a backlog; a lasting one means data loss.
    """
    messages = read_input(spark, sf_dir, "queue_messages")
    return gateway.reconcile_with_queue(_read_gateway_requests(spark, sf_dir), messages)


GATEWAY_QUEUE_RECONCILE_SQL = f"""
WITH hours AS (
    SELECT date_trunc('hour', time) AS hour_start, count(*) FILTER (is_request) AS accepted,
        count(*) FILTER (NOT is_request) AS delivered
    FROM (SELECT time, true AS is_request FROM {_REQUESTS}
        WHERE time IS NOT NULL AND status = '200' AND integration_status = '200'
        UNION ALL SELECT min(received_at), false FROM queue_messages GROUP BY message_id)
    GROUP BY ALL)
SELECT *, accepted - delivered AS difference,
    (sum(accepted - delivered) OVER (ORDER BY hour_start))::BIGINT AS running_difference
FROM hours
"""


def score_unusual_clients(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank all client IPs by how closely their traffic resembles scanning or request flooding.

    The endpoint is public, so this helps prioritize which addresses to investigate.
    """
    return rank_clients(_read_gateway_requests(spark, sf_dir))
