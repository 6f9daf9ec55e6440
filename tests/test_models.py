"""Test the models on held-out data and injected patterns. All IP addresses and text are synthetic."""

import json
import random
import re
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest

from eventlake.models.clients import rank_clients
from eventlake.models.event_types import suggest_types
from eventlake.models.forecast import forecast_next_week
from eventlake.models.templates import WILDCARD, assign_templates
from eventlake.models.traffic_shapes import cluster_days
from eventlake.queries import models
from eventlake.queries.gateway import score_unusual_clients
from eventlake.schemas import ACCESS_LOG_FIELDS, EVENT_SCHEMA, GATEWAY_REQUEST_SCHEMA
from tests.awkward import SERVED_APPLICATIONS
from tests.support import (
    assert_same_rows,
    make_df,
    read_input_records,
    records,
    collect_tuples,
    reference_event_type,
    utc,
)

MONDAY = utc("2025-01-06T00:00:00")


@pytest.mark.parametrize("data", ["small_data", "medium_data"])
def test_forecast_outperforms_seasonal_naive_baseline(spark, request, data):
    data_dir = request.getfixturevalue(data)
    counts = Counter(
        (event["application"], event["timestamp"] and event["timestamp"].date())
        for event in read_input_records(data_dir, "app_events")
    )
    rows = collect_tuples(models.forecast_daily_volume(spark, data_dir))
    expected = [
        (name, day, counts[name, day], counts[name, day - timedelta(7)])
        for name in (
            app["application"] for app in read_input_records(data_dir, "served_apps")
        )
        for day in (MONDAY.date() + timedelta(n) for n in range(7))
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    actual, last_week, forecast = np.array([row[2:] for row in rows]).T
    assert forecast.min() >= 0
    assert ((forecast - actual) ** 2).sum() < ((last_week - actual) ** 2).sum()


def test_forecast_is_finite_for_unusual_names_and_days_without_events(
    spark, awkward_data
):
    rows = records(models.forecast_daily_volume(spark, awkward_data))
    assert Counter(row["application"] for row in rows) == dict.fromkeys(
        SERVED_APPLICATIONS, 7
    )
    assert all(0 <= row["forecast"] < 1000 for row in rows)
    assert {row["forecast"] for row in rows if row["application"] == "idle"} == {0}


def test_forecast_fits_seasonality_and_trend_and_ignores_outliers_and_future_data(
    spark,
):
    volume_fns = {
        "growing": lambda day: (10 + 2 * (day // 7)) * (3 if day % 7 < 5 else 1),
        "flooded": lambda day: 3000 if day == 17 else 10,
        "new": lambda day: 50 * (day >= 28),
    }
    events = [
        (name, MONDAY + timedelta(day - 28), None, None)
        for name, volume_fn in volume_fns.items()
        for day in range(35)
        for _ in range(volume_fn(day))
    ]
    applications_df = make_df(
        spark, "application string", [(name,) for name in volume_fns]
    )
    for row in records(
        forecast_next_week(
            make_df(spark, EVENT_SCHEMA, events), applications_df, MONDAY.date()
        )
    ):
        expected_by_app = {
            "growing": (row["actual"], 1e-6),
            "flooded": (10, 3),
            "new": (0, 0),
        }
        expected, tolerance = expected_by_app[row["application"]]
        assert abs(row["forecast"] - expected) <= tolerance


def test_type_inference_halves_majority_class_error_rate(spark, medium_data):
    training_counts, inference_rows = Counter(), []
    for event in read_input_records(medium_data, "app_events"):
        timestamp, label = event["timestamp"], reference_event_type(event["type"])
        if label and timestamp and timestamp < models.TYPE_TRAINING_CUTOFF:
            training_counts[label] += 1
        else:
            inference_rows.append(
                (event["application"], timestamp, event["type"], label)
            )
    rows = collect_tuples(models.infer_event_types(spark, medium_data))
    assert_same_rows([row[:4] for row in rows], inference_rows)
    ((majority_class, _),) = training_counts.most_common(1)
    labelled = [row[3:] for row in rows if row[3]]
    error_count = sum(label != predicted for label, predicted in labelled)
    assert error_count <= sum(label != majority_class for label, _ in labelled) / 2


def test_types_are_suggested_with_few_classes_or_no_training_rows(spark):
    before_cutoff = MONDAY - timedelta(1)
    unlabelled = [
        ("a", None, "?", {"span": None}),
        ("b", None, None, None),
        ("c", None, "", {}),
    ]
    training_rows = [
        ("a", before_cutoff, "1", {"span": "x"}),
        *[("a", before_cutoff, "2", {"bytes": "1"})] * 2,
    ]
    for rows, expected in [
        (training_rows, ["Trace", "Performance", "Performance"]),
        (training_rows[:1], ["Trace"] * 3),
        ([], ["Error"] * 3),
    ]:
        result_df = suggest_types(
            make_df(spark, EVENT_SCHEMA, rows + unlabelled), MONDAY
        )
        assert [
            row[-1] for row in collect_tuples(result_df.orderBy("application"))
        ] == expected


def test_traffic_profiles_are_assigned_to_nearest_centroid(spark, any_data):
    hourly_counts = defaultdict(lambda: np.zeros(24))
    for event in read_input_records(any_data, "app_events"):
        if timestamp := event["timestamp"]:
            hourly_counts[event["application"], timestamp.date()][timestamp.hour] += 1
    rows = collect_tuples(models.traffic_shape_clusters(spark, any_data))
    assert_same_rows(
        [row[:3] for row in rows],
        [(*key, int(counts.sum())) for key, counts in hourly_counts.items()],
    )
    profiles = np.array([hourly_counts[row[:2]] / row[2] for row in rows])
    clusters = np.array([row[3] for row in rows])
    assert set(clusters) == {0, 1, 2, 3}
    centroids = np.array(
        [profiles[clusters == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(rows)), clusters]
    assert np.allclose([row[4] for row in rows], assigned_distances, atol=1e-9)
    assert (assigned_distances <= distances.min(axis=1) + 0.001).all()


@pytest.mark.parametrize("shapes", [1, 3, 4])
def test_few_distinct_profiles_get_one_cluster_each(spark, shapes):
    hours = [0] * 300 + list(range(shapes))
    events = [
        ("a", MONDAY + timedelta(n, hours=h), None, None) for n, h in enumerate(hours)
    ]
    result_df = (
        cluster_days(make_df(spark, EVENT_SCHEMA, events))
        .select("cluster", "distance")
        .distinct()
    )
    assert_same_rows(result_df, [(cluster, 0.0) for cluster in range(shapes)])


def test_scanners_and_floods_rank_above_normal_and_high_volume_clients(spark):
    rng = random.Random(9)
    log_rows = []

    def add_requests(ip, count, window_seconds, method, statuses):
        for _ in range(count):
            timestamp = MONDAY + timedelta(seconds=rng.randrange(window_seconds))
            record = dict.fromkeys(ACCESS_LOG_FIELDS, "-") | {
                "request_id": str(len(log_rows)),
                "ip": ip,
                "request_time": timestamp.strftime("%d/%b/%Y:%H:%M:%S %z"),
                "http_method": method,
                "status": rng.choice(statuses),
            }
            log_rows.append(tuple(record.values()))

    normal_statuses = ["200"] * 98 + ["429", "403"]
    for host in range(200):
        add_requests(f"10.0.0.{host}", rng.randint(1, 40), 600, "POST", normal_statuses)
    add_requests("203.0.113.1", 3000, 30_000, "POST", normal_statuses)
    add_requests("198.51.100.1", 30, 86_400, "GET", ["403"])
    add_requests("192.0.2.1", 600, 60, "POST", ["200", "429"])

    ranked = records(
        rank_clients(make_df(spark, GATEWAY_REQUEST_SCHEMA, log_rows)).orderBy("rank")
    )
    flagged = {
        row["ip"]: row["looks_like"] for row in ranked if row["looks_like"] != "normal"
    }
    assert flagged == {"198.51.100.1": "scanner", "192.0.2.1": "flood"}
    assert {row["ip"] for row in ranked[:2]} == set(flagged)


def test_every_client_is_ranked_by_score(spark, any_data):
    requests = {
        tuple(r.values()) for r in read_input_records(any_data, "gateway_requests")
    }
    expected = Counter(
        request[1] for request in requests if request[1] not in (None, "-")
    )
    ranked = records(score_unusual_clients(spark, any_data).orderBy("rank"))
    assert {row["ip"]: row["requests"] for row in ranked} == expected
    assert [row["rank"] for row in ranked] == list(range(1, len(expected) + 1))
    assert [row["score"] for row in ranked] == sorted(
        (r["score"] for r in ranked), reverse=True
    )


def test_templates_use_wildcards_only_for_variable_tokens(spark):
    nouns = ["cart", "café", "user", "order", "photo"]
    messages = [
        f"cannot move {a} to {b}:  code x{len(a)}"
        for a in nouns
        for b in nouns
        if a != b
    ]
    messages += ["disk is full", "disk is gone", *nouns, None]
    stack = "\n".join(
        f"at {noun}.run (app.js:{n})" for n, noun in enumerate(nouns * 400)
    )
    events = [
        ("a", None, "Error", {"message": m, "stack": f"{stack}\nat main"})
        for m in messages
    ]
    rows = records(
        assign_templates(
            make_df(spark, EVENT_SCHEMA, [*events, ("a", None, "Trace", None)])
        )
    )
    assert Counter(row["template"] for row in rows) == {
        "cannot move <*> to <*>: code <*>": 20,
        **dict.fromkeys(["disk is full", "disk is gone", *nouns, ""], 1),
    }
    assert {row["stack_template"] for row in rows} == {
        "at <*>.run (app.js:<*>)\nat main"
    }


def test_templates_and_slot_values_reconstruct_error_messages(spark, any_data):
    rows = records(models.mine_error_templates(spark, any_data))
    errors = [
        e
        for e in read_input_records(any_data, "app_events")
        if reference_event_type(e["type"]) == "Error"
    ]
    message_counts = Counter((error["data"] or {}).get("message") for error in errors)
    assert Counter(row["message"] for row in rows) == message_counts
    for row in rows:
        parts, values = row["template"].split(WILDCARD), [
            *json.loads(row["slot_values"]),
            "",
        ]
        reconstructed = "".join(
            part + value for part, value in zip(parts, values, strict=True)
        )
        assert reconstructed == re.sub(r"\s+", " ", row["message"] or "").strip()
    assert len({row["template_id"] for row in rows}) <= 15
