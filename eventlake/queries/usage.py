"""Reports on users, devices and sessions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from eventlake.analytics import usage
from eventlake.plans.sampling import open_sampled_events, sample_whole_sessions
from eventlake.session import new_workspace
from eventlake.sources.inputs import read_input

PURCHASE_ROUTES = ("/catalog", "/cart", "/checkout", "/receipt")


def active_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return exact daily active, weekly active and new user counts per application.

    Only signed-in users are counted. The weekly window covers the current day and the previous six.
    """
    return usage.user_activity(read_input(spark, sf_dir, "app_events"))


ACTIVE_USERS_SQL = """
WITH days AS (
    SELECT *, min(day) OVER (PARTITION BY application, name) AS first_day
    FROM (SELECT DISTINCT application, data['user'] AS name, timestamp::DATE AS day FROM app_events)
    WHERE name <> '' AND day IS NOT NULL)
SELECT grid.application, event_day, count(*) FILTER (day = event_day) AS daily_users,
    count(DISTINCT name) AS weekly_users, count(*) FILTER (first_day = event_day) AS new_users
FROM (SELECT DISTINCT application, day AS event_day FROM days) AS grid JOIN days
    ON days.application IS NOT DISTINCT FROM grid.application AND event_day - day BETWEEN 0 AND 6
GROUP BY ALL
"""


def user_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count how many users in each weekly cohort return in each subsequent week.

    Cohorts reveal churn that active user counts hide when new users replace those who leave.
    """
    return usage.weekly_retention(read_input(spark, sf_dir, "app_events"))


USER_RETENTION_SQL = """
WITH weeks AS (
    SELECT *, min(week) OVER (PARTITION BY application, name) AS cohort_week
    FROM (SELECT application, data['user'] AS name, date_trunc('week', timestamp)::DATE AS week
        FROM app_events)
    WHERE name <> '' AND week IS NOT NULL),
cohorts AS (
    SELECT DISTINCT application, cohort_week, max(week) OVER (PARTITION BY application) AS last_week
    FROM weeks)
SELECT *, users / first(users) OVER (
    PARTITION BY application, cohort_week ORDER BY weeks_later) AS share
FROM (SELECT application, cohort_week, ((week - cohort_week) // 7)::INTEGER AS weeks_later,
        count(DISTINCT name) AS users
    FROM (SELECT application, cohort_week, week, name FROM weeks
        UNION ALL SELECT application, cohort_week, cohort_week + 7 * later::INTEGER AS week, NULL
        FROM cohorts, range(13) AS horizon(later) WHERE week <= last_week)
    GROUP BY ALL)
"""


def session_funnel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the sessions that reach each funnel step: catalog, cart, checkout and receipt.

    The largest drop in conversion rate shows where users abandon the funnel.
    """
    return usage.funnel(read_input(spark, sf_dir, "app_events"), PURCHASE_ROUTES)


SESSION_FUNNEL_SQL = f"""
WITH RECURSIVE visits AS (
    SELECT application, data['session'] AS session, timestamp, data['route'] AS route
    FROM app_events WHERE timestamp IS NOT NULL AND session <> ''),
walks AS (
    SELECT application, session, 1 AS step, route, timestamp AS entered, timestamp AS reached
    FROM visits WHERE route = '{PURCHASE_ROUTES[0]}'
    UNION
    SELECT walks.application, walks.session, step + 1, visits.route, entered, timestamp
    FROM walks JOIN visits
        ON visits.application IS NOT DISTINCT FROM walks.application
        AND visits.session = walks.session
    WHERE visits.route = {list(PURCHASE_ROUTES)}[step + 1] AND timestamp > reached)
SELECT application, step, route, count(session) AS sessions,
    count(session) / max(count(session)) OVER (PARTITION BY application) AS share,
    avg(micros) / 1000000 AS mean_seconds
FROM (SELECT application, session, step, route,
        epoch_us(min(reached)) - epoch_us(min(entered)) AS micros
    FROM walks GROUP BY ALL
    UNION ALL SELECT application, NULL, place::INTEGER, {list(PURCHASE_ROUTES)}[place], NULL
    FROM walks, generate_series(1, {len(PURCHASE_ROUTES)}) AS places(place))
GROUP BY application, step, route
"""


def route_transitions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count route-to-route transitions within sessions, including session exits.

    Consecutive events on the same route count as one visit, so shares reflect actual navigation.
    """
    return usage.moves_between_routes(read_input(spark, sf_dir, "app_events"))


ROUTE_TRANSITIONS_SQL = """
WITH views AS (
    SELECT application, data['session'] AS session, timestamp, data['route'] AS route
    FROM app_events WHERE timestamp IS NOT NULL AND session <> '' AND route <> ''),
visits AS (
    FROM views QUALIFY route IS DISTINCT FROM
        lag(route) OVER (PARTITION BY application, session ORDER BY timestamp, route))
SELECT application, from_route, to_route, count(*) AS moves,
    count(*) / sum(count(*)) OVER (PARTITION BY application, from_route) AS share
FROM (SELECT application, route AS from_route,
        lead(route) OVER (PARTITION BY application, session ORDER BY timestamp, route) AS to_route
    FROM visits)
GROUP BY application, from_route, to_route
"""


def identity_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each device's connected component in the device-user sign-in graph.

    Counting components instead of devices counts a person or household once across applications.
    """
    return usage.device_groups(read_input(spark, sf_dir, "app_events"))


def approx_distinct_devices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store a device sketch per application and day; return daily and monthly distinct estimates.

    Daily distinct counts are not additive, but their sketches can be merged.
    """
    sketches = usage.open_device_sketches(spark, new_workspace(spark))
    usage.update_device_sketches(read_input(spark, sf_dir, "app_events"), sketches)
    return usage.estimate_devices(sketches.read())


def sample_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store and summarize all sessions with an error and a weighted 10% sample of the rest.

    Sampling whole sessions allows path analysis, and weighted counts remain unbiased.
    """
    sample_table = open_sampled_events(spark, new_workspace(spark))
    sampled_events = sample_whole_sessions(read_input(spark, sf_dir, "app_events"))
    sample_table.append(sampled_events, "app_events", cluster=False)
    sessions = sample_table.read().groupBy("application", "session", "weight")
    return sessions.agg(count("*").alias("events"))
