"""Validate sketches and samples against exact results computed in plain Python."""

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from eventlake.analytics.usage import (
    estimate_devices,
    open_device_sketches,
    update_device_sketches,
)
from eventlake.plans.sampling import sample_whole_sessions
from eventlake.queries.events import approx_frequent_values
from eventlake.queries.latency import approx_latency_quantiles
from eventlake.queries.usage import approx_distinct_devices, sample_sessions
from eventlake.schemas import EVENT_SCHEMA
from eventlake.session import overridden
from eventlake.sources.inputs import read_input
from tests.support import (
    assert_same_rows,
    make_df,
    read_input_records,
    collect_tuples,
    reference_event_type,
    utc,
    write_tables,
)

NEW_YEAR = utc("2025-01-01T00:00:00")


@pytest.fixture(scope="module")
def crowded_data(spark, tmp_path_factory):
    """Write events with enough distinct values per group to force every sketch to approximate."""
    rng = random.Random(8)
    events = []
    for _ in range(60_000):
        rare_device = f"d{rng.randrange(10**5)}"
        (device,) = rng.choices(
            ["often", "borderline", "seldom", rare_device], [11, 7, 4, 978]
        )
        data = {
            "device": device,
            "duration_ms": str(int(rng.paretovariate(1) * 1000) % 10**9),
        }
        data["session"] = f"s{rng.randrange(9000)}"
        events.append(
            ("a", NEW_YEAR + timedelta(rng.randrange(2)), "Performance", data)
        )
    return write_tables(tmp_path_factory.mktemp("crowded"), {"app_events": events})


@pytest.fixture(params=["medium_data", "awkward_data", "crowded_data"])
def folder(spark, request):
    """Yield each dataset directory, using small input partitions to force sketch merges."""
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "100k"}):
        yield request.getfixturevalue(request.param)


def read_input_events(data_dir):
    for event in read_input_records(data_dir, "app_events"):
        day = event["timestamp"] and event["timestamp"].date()
        yield event["application"], day, reference_event_type(event["type"]), event[
            "data"
        ] or {}


def test_distinct_device_estimates_are_within_five_percent(spark, folder):
    devices_by_period = defaultdict(set)
    for application, day, _, data in read_input_events(folder):
        if day and data.get("device"):
            devices_by_period[application, "day", day].add(data["device"])
            devices_by_period[application, "month", day.replace(day=1)].add(
                data["device"]
            )
    estimates = {
        row[:3]: row[3]
        for row in collect_tuples(approx_distinct_devices(spark, folder))
    }
    assert estimates.keys() == devices_by_period.keys()
    for key, devices in devices_by_period.items():
        assert abs(estimates[key] - len(devices)) <= max(2, 0.05 * len(devices))


def test_incremental_sketch_updates_do_not_double_count_devices(spark, tmp_path):
    sketches = open_device_sketches(spark, str(tmp_path))
    for devices in ("ab", "bc", "bc"):
        events_df = make_df(
            spark,
            EVENT_SCHEMA,
            [(None, NEW_YEAR, None, {"device": device}) for device in devices],
        )
        update_device_sketches(events_df, sketches)
    assert sketches.read().count() == 1
    assert collect_tuples(estimate_devices(sketches.read()).select("devices")) == [
        (3,),
        (3,),
    ]


def test_latency_quantiles_are_within_rank_error(spark, folder):
    durations = defaultdict(list)
    for application, day, event_type, data in read_input_events(folder):
        text = data.get("duration_ms") or ""
        if (
            event_type == "Performance"
            and text.isascii()
            and text.isdigit()
            and len(text) <= 9
        ):
            durations[application, day].append(int(text))
    result = {
        row[:2]: row[2:]
        for row in collect_tuples(approx_latency_quantiles(spark, folder))
    }
    assert result.keys() == durations.keys()
    for key, (count, *quantiles) in result.items():
        values = sorted(durations[key])
        assert count == len(values)
        for probability, estimate in zip((0.5, 0.95, 0.99), quantiles):
            low, high = (
                values[math.ceil((probability + e) * count) - 1]
                for e in (-0.002, 0.002)
            )
            assert low <= estimate <= high


def test_frequent_values_include_all_heavy_hitters_and_exclude_rare_values(
    spark, folder
):
    counts = Counter(
        entry
        for *_, data in read_input_events(folder)
        for entry in data.items()
        if entry[1] is not None
    )
    totals = Counter(key for key, _ in counts.elements())
    reported = {
        row[:2]: row[2:]
        for row in collect_tuples(approx_frequent_values(spark, folder))
    }
    assert {
        e for e, count in counts.items() if count >= 0.01 * totals[e[0]]
    } <= reported.keys()
    for entry, (key_total, estimate) in reported.items():
        assert key_total == totals[entry[0]]
        assert counts[entry] >= 0.005 * key_total >= abs(estimate - counts[entry])


def test_sample_keeps_all_error_sessions_and_ten_percent_of_others_intact(
    spark, folder
):
    event_counts, required_sessions = Counter(), set()
    for application, _, event_type, data in read_input_events(folder):
        session_key = (application, data.get("session") or None)
        event_counts[session_key] += 1
        if event_type == "Error" or session_key[1] is None:
            required_sessions.add(session_key)
    sampled = {
        row[:2]: row[2:] for row in collect_tuples(sample_sessions(spark, folder))
    }
    assert required_sessions <= sampled.keys()
    assert sampled == {
        key: (1 if key in required_sessions else 10, event_counts[key])
        for key in sampled
    }
    other_count = len(event_counts) - len(required_sessions)
    assert abs(
        len(sampled) - len(required_sessions) - other_count / 10
    ) <= 1 + 1.5 * math.sqrt(other_count)


def test_sample_is_independent_of_event_order(spark, small_data):
    events_df = read_input(spark, small_data, "app_events")
    first_df, second_df = (
        sample_whole_sessions(df).drop("data")
        for df in (events_df, events_df.repartition(5))
    )
    assert_same_rows(first_df, collect_tuples(second_df))
