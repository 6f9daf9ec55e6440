"""Test reports on small synthetic datasets whose results can be verified by hand."""

from datetime import date, timedelta

import pytest

from eventlake.analytics import errors, releases, traces, usage, volume
from eventlake.operators import joins
from eventlake.schemas import EVENT_SCHEMA
from tests.support import assert_same_rows, make_df, utc

SUNDAY = utc("2025-01-05T23:59:00")


def make_event(event_type="Trace", seconds=0, **data):
    return None, SUNDAY + timedelta(seconds=seconds), event_type, data


@pytest.mark.parametrize("broadcast_bytes", [0, 10**6])
def test_funnel_counts_only_in_order_steps(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 3)
    sessions = {
        "whole": [(0, "b"), (1, "a"), (2, "a"), (3, "x"), (5, "b"), (9, "a")] * 2,
        "stops": [(0, "a"), (2, "b")],
        "tied": [(0, "a"), (0, "b")],
        "backwards": [(0, "b"), (1, "a")],
        "never enters": [(0, "b")],
        "": [(0, "a"), (1, "b")],
    }
    rows = [
        make_event(seconds=offset, session=name, route=route)
        for name, visits in sessions.items()
        for offset, route in visits
    ]
    assert_same_rows(
        usage.funnel(make_df(spark, EVENT_SCHEMA, rows), ["a", "b", "a"]),
        [
            (None, 1, "a", 4, 1.0, 0.0),
            (None, 2, "b", 2, 0.5, 3.0),
            (None, 3, "a", 1, 0.25, 8.0),
        ],
    )


def test_retention_tracks_users_across_week_boundary(spark):
    rows = [make_event(user="stays"), make_event(user="leaves"), make_event(user="")]
    rows += [make_event(seconds=60, user=name) for name in ("stays", "stays", "new")]
    first_week = date(2024, 12, 30)
    second_week = date(2025, 1, 6)
    assert_same_rows(
        usage.weekly_retention(make_df(spark, EVENT_SCHEMA, rows)),
        [
            (None, first_week, 0, 2, 1.0),
            (None, first_week, 1, 1, 0.5),
            (None, second_week, 0, 1, 1.0),
        ],
    )


def test_call_graph_deduplicates_spans_and_skips_orphans(spark):
    rows = [
        make_event(span="r1", op="render"),
        make_event(span="r2", op="render"),
        make_event(span="a", parent="r1", op="read", duration_ms="10"),
        make_event("Error", span="a"),
        make_event(span="b", parent="r1", op="read", duration_ms="12ms"),
        make_event(span="c", parent="r2", op="read", duration_ms="30"),
        make_event(span="d", parent="lost", op="read"),
    ]
    graph = traces.call_graph(make_df(spark, EVENT_SCHEMA, rows))
    assert_same_rows(graph, [(None, "render", "read", 3, 1, 2, 20.0)])


def test_suspects_flags_routes_by_error_rate_not_traffic(spark):
    rows = [make_event("Error", route="/busy", release="1.0.0")] * 10
    rows += [make_event(route="/busy", release="1.0.0")] * 80
    rows += [make_event("Error", route="/failing", release="1.0.0")] * 10
    result = errors.suspects(make_df(spark, EVENT_SCHEMA, rows))
    assert_same_rows(result, [(None, "route", "/failing", 10, 10, 2.0, 20 / 3)])


def test_error_is_new_only_in_its_lowest_release_version(spark):
    rows = [
        make_event("Error", release=version, message=f"Old {version}")
        for version in ("1.9.0", "1.10.0")
    ]
    rows += [
        make_event("Error", release=version, message="New 7")
        for version in ("1.10.0", "1.11.0", "1")
    ]
    rows += [make_event(release="1.9.0", message="new 8")] * 7
    result = releases.new_errors(make_df(spark, EVENT_SCHEMA, rows))
    assert_same_rows(result, [(None, "1.10.0", "new #", 1, 2, 8, 4.0)])


def test_manifest_preserves_application_with_invalid_directory_name(spark):
    name = "a/" * 200
    events = make_df(
        spark, EVENT_SCHEMA, [(app, SUNDAY, None, None) for app in (name, "", None)]
    )
    path = f"t/application={name}/timestamp_year=2025/timestamp_month=1/timestamp_day=5"
    expected = [(name, 2025, 1, 5, path, 1), (None, 2025, 1, 5, None, 2)]
    assert_same_rows(volume.build_load_manifest(events, "t"), expected)
