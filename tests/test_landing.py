"""Tests for message landing, replay, consumption and salvage. Malformed bodies are synthetic."""

import itertools
import json
import random
import re
from collections import Counter, defaultdict
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from eventlake.operators import batching
from eventlake.operators.batching import BatchPolicy
from eventlake.plans.replay import open_batch_audit, replay_messages
from eventlake.plans.salvage import (
    open_fragments,
    salvage_objects,
    split_corrupt_payloads,
)
from eventlake.plans.validation import open_checked_messages
from eventlake.queries.landing import land_messages_replay, land_messages_stream
from eventlake.queries.staging import staging_salvage
from eventlake.schemas import MESSAGE_SCHEMA
from eventlake.sources.inputs import read_input, stream_files, stream_input
from eventlake.sources.staging import parse_events, read_objects
from eventlake.streaming import landing, staging
from tests.support import (
    assert_same_rows,
    list_data_files,
    write_stream_input,
    make_df,
    read_input_records,
    get_query_plan,
    records,
    collect_tuples,
    utc,
    reference_verdict,
    write_tables,
)

NOON = utc("2025-01-01T12:00:00")


def read_file_contents(directory: Path) -> dict[str, str]:
    return {
        Path(name).name: (directory / name).read_bytes().decode()
        for name in list_data_files(directory)
    }


def test_all_messages_land_within_batch_limits(spark, any_data):
    landed_rows = collect_tuples(land_messages_stream(spark, any_data))
    input_rows = [
        tuple(message.values())
        for message in read_input_records(any_data, "queue_messages")
    ]
    assert_same_rows([row[:3] for row in landed_rows], input_rows)
    batches = defaultdict(list)
    for _, received_at, body, outcome, key in landed_rows:
        is_object = reference_verdict(body) == "object"
        assert (outcome, key is not None) == (
            "staged" if is_object else "quarantined",
            is_object,
        )
        batches[key].append(received_at)
    del batches[None]
    assert all(len(timestamps) <= 1000 for timestamps in batches.values())
    assert all(
        max(timestamps) - min(timestamps) < timedelta(minutes=5)
        for timestamps in batches.values()
    )


@pytest.mark.parametrize("query", [land_messages_stream, land_messages_replay])
def test_staged_payloads_are_read_without_broadcast_or_shuffle(spark, tmp_path, query):
    input_rows = [
        (n, NOON + timedelta(minutes=5 * n), f'{{"n":{n}}}') for n in range(20)
    ]
    result_df = query(spark, write_tables(tmp_path, {"queue_messages": input_rows}))
    downstream_plan, _ = get_query_plan(result_df).split("MapInArrow")
    assert "Exchange" not in downstream_plan
    assert len(collect_tuples(result_df)) == len(input_rows)


def test_landing_accepts_json_lines_input(spark, tmp_path):
    (tmp_path / "queue").mkdir()
    message = {"message_id": 1, "received_at": NOON.isoformat(), "body": '{"a":1}'}
    (tmp_path / "queue" / "1.json").write_text(json.dumps(message))
    messages_df = stream_files(spark, f"{tmp_path}/queue", MESSAGE_SCHEMA, "json")
    quarantine = open_checked_messages(spark, f"{tmp_path}/quarantine")
    landing.land_messages(
        messages_df, f"{tmp_path}/staging", quarantine, f"{tmp_path}/checkpoint"
    )
    assert list(read_file_contents(tmp_path / "staging").values()) == ['[{"a":1}]']


def test_landing_writes_nothing_for_empty_input(spark, tmp_path, empty_data):
    quarantine = open_checked_messages(spark, f"{tmp_path}/quarantine")
    messages_df = stream_input(spark, empty_data, "queue_messages")
    landing.land_messages(
        messages_df, f"{tmp_path}/staging", quarantine, f"{tmp_path}/checkpoint"
    )
    assert [path.name for path in tmp_path.iterdir()] == ["checkpoint"]


def test_streaming_archive_ingests_new_files_and_supports_date_filter(spark, tmp_path):
    archive = landing.open_message_archive(spark, f"{tmp_path}/archive")
    write_stream_input(tmp_path / "queue", MESSAGE_SCHEMA, [(1, NOON, "")])
    messages_df = stream_files(spark, f"{tmp_path}/queue", MESSAGE_SCHEMA)
    query = landing.archive_messages(
        messages_df, archive, f"{tmp_path}/checkpoint", every="1 second"
    )
    try:
        query.processAllAvailable()
        write_stream_input(
            tmp_path / "queue", MESSAGE_SCHEMA, [(2, NOON - timedelta(400), None)]
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert landing.read_archive(archive).count() == 2
    assert collect_tuples(landing.read_archive(archive, date(2024, 1, 1))) == [
        ("2025/01/01", 1, NOON, "")
    ]


def test_replay_is_idempotent_and_rejects_conflicting_content(spark, tmp_path):
    audit = open_batch_audit(spark, f"{tmp_path}/audit")
    messages_df = make_df(
        spark, MESSAGE_SCHEMA, [(3, NOON, "c"), (1, NOON, None), (2, NOON, "b")]
    )
    for _ in range(2):
        replay_messages(messages_df, f"{tmp_path}/staging", audit, BatchPolicy(2))
    assert sorted(read_file_contents(tmp_path / "staging").values()) == ["[,b]", "[c]"]
    audited_batches = [
        (count, Path(path).read_text())
        for *_, count, path in collect_tuples(audit.read())
    ]
    assert sorted(audited_batches) == [(1, "[c]"), (2, "[,b]")]
    with pytest.raises(Exception, match="other content"):
        replay_messages(messages_df, f"{tmp_path}/staging", audit, BatchPolicy(3))


def test_replay_shuffles_bodies_once_and_splits_skewed_windows(spark, monkeypatch):
    monkeypatch.setattr(batching, "MESSAGES_PER_LANE", 70)
    rng, policy = random.Random(3), BatchPolicy(10)
    timestamps = [NOON + timedelta(seconds=n * 7 % 400) for n in range(300)]
    rows = [(n, ts, str(n) if n % 9 else None) for n, ts in enumerate(timestamps)]
    rows += rng.choices(rows, k=200) + rows[5:6] * 400
    messages_df = make_df(spark, MESSAGE_SCHEMA, rows)
    assignments_df = batching.plan_batch_assignments(messages_df, policy)
    keys = ["window_start", "batch_seq", "lane"]
    batches_df = batching.pack_batches(
        batching.attach_bodies(assignments_df, messages_df, policy), keys
    )
    assert "body" not in assignments_df.columns
    assert len(re.findall(r"\bExchange", get_query_plan(batches_df))) == 1

    rows.sort(key=lambda row: (row[1], row[0]))
    windows = itertools.groupby(rows, lambda row: row[1].minute // 5)
    ordered_batches = [
        batch for _, window in windows for batch in itertools.batched(window, 10)
    ]
    expected = [
        f"[{','.join(body or '' for *_, body in batch)}]" for batch in ordered_batches
    ]
    assert [row[-1] for row in sorted(collect_tuples(batches_df))] == expected


def test_salvage_recovers_events_and_ignores_objects_nested_in_invalid_bodies(spark):
    event = '{"application":"a,{","type":"]"}'
    invalid_bodies = [
        "",
        "a=1&b=2",
        '{"application":"cut',
        '{"application":"a","type":"b","data":{"a":"b"}',
        '{"sdk":[{"id":1},{"type":"plugin"},{"id":3}],"n":NaN} x',
        '{"application":"a","type":"b","n":NaN}',
        f"[{event}]",
        json.dumps(event),
    ]
    payloads = [(body, f"[{event},{body}, {event}]") for body in invalid_bodies]
    expected = [
        (body, index, text, index != 1, True)
        for body in invalid_bodies
        for index, text in enumerate([event, body, f" {event}"])
    ]
    objects_df = make_df(
        spark, "object_key string, payload string", [*payloads, ("ok", f"[{event}]")]
    )
    assert_same_rows(split_corrupt_payloads(objects_df), expected)


def test_salvage_recovers_all_events_lost_to_unvalidated_batching(
    spark, tmp_path, medium_data
):
    messages_df = read_input(spark, medium_data, "queue_messages")
    staging_dir = f"{tmp_path}/staging"
    audit = open_batch_audit(spark, f"{tmp_path}/audit")
    replay_messages(messages_df, staging_dir, audit, BatchPolicy(50, 86400))
    fragments = open_fragments(spark, f"{tmp_path}/fragments")
    salvage_objects(read_objects(spark, staging_dir), staging_dir, fragments, "load")

    def is_valid_body(body):
        """Check that the body contains only JSON objects. Once batched, two comma-separated objects are two events."""
        values = (
            json.loads(f"[{body}]")
            if reference_verdict(f"[{body}]") != "malformed"
            else []
        )
        return set(map(type, values)) == {dict}

    events, sorted_messages = [], sorted(
        collect_tuples(messages_df.select("received_at", "message_id", "body"))
    )
    for _, daily_messages in itertools.groupby(
        sorted_messages, lambda message: message[0].date()
    ):
        for batch in itertools.batched((body or "" for *_, body in daily_messages), 50):
            events += filter(is_valid_body, batch)
            # If the first invalid body closes the JSON array, the build parses its object without salvage.
            first_invalid = next(itertools.filterfalse(is_valid_body, batch), "")
            events += [first_invalid.removesuffix("] x")] * first_invalid.endswith(
                "}] x"
            )
    unbatched_df = make_df(
        spark, "payload string", [(f"[{event}]",) for event in events]
    )
    actual_df, expected_df = (
        parse_events(objects_df, keep_data=False, carry=[]).dropna("all")
        for objects_df in (read_objects(spark, staging_dir), unbatched_df)
    )
    assert_same_rows(actual_df, collect_tuples(expected_df))
    assert (
        Counter(reference_verdict(row["text"]) for row in records(fragments.read()))[
            "object"
        ]
        == 0
    )


def test_salvaged_fragments_reconstruct_original_payloads(spark, any_data):
    payloads = {
        o["object_key"]: o["payload"]
        for o in read_input_records(any_data, "staged_objects")
    }
    fragments_by_key = defaultdict(list)
    for key, _, outcome, text, *_ in sorted(
        collect_tuples(staging_salvage(spark, any_data))
    ):
        fragments_by_key[key].append(text)
        assert outcome == "quarantined" or reference_verdict(text) == "object"
    assert fragments_by_key
    for key, fragments in fragments_by_key.items():
        assert payloads[key] in (f"[{','.join(fragments)}]", ",".join(fragments))
