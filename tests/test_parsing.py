"""Test parsing of strict JSON, staged payloads and timestamps. All corrupt inputs are synthetic."""

import json
import random

import pytest
from pyspark.sql.functions import col

from eventlake.analytics.ingestion import profile_json_paths
from eventlake.functions import json_tokens
from eventlake.functions.times import parse_access_time, parse_declared, parse_iso
from eventlake.plans.staging_audit import with_payload_state
from eventlake.plans.validation import classify_messages, decode_events
from eventlake.queries.ingestion import body_path_census
from eventlake.schemas import MESSAGE_SCHEMA
from eventlake.sources.staging import parse_events
from tests.support import (
    assert_same_rows,
    make_df,
    read_input_records,
    collect_tuples,
    utc,
    reference_verdict,
)

BODIES_BY_VERDICT = {
    "object": [
        *(
            '{"a":1}',
            "{}",
            ' \t{"a":1}\r\n',
            '{"a":1,"a":2}',
            '{"":1e999}',
            '{"a":"\\ud800"}',
        ),
        *('{"_seal":[1]}', '{"fault":"x","value":1}'),
    ],
    "non_object": ["[1]", "[{}]", "42", "-0.5e3", "null", "true", '"s"'],
    "malformed": [
        *(
            None,
            "",
            " ",
            "oops",
            "{'a':1}",
            '{"a":1',
            '{"a":NaN}',
            '{"a":01}',
            '{"a":+1}',
        ),
        *(
            '{"a":1} x',
            '{"a":1}] x',
            '{"a":1}} x',
            '{"a":1},{"a":2}',
            '{"a":1},"x"]',
            '1,"x":2',
        ),
        *(
            '{"a":1,}',
            '{"a":1}/**/',
            '{"a":"\t"}',
            '{"a":"\\x"}',
            "\ufeff{}",
            "{}\x0c",
            "{}\x00",
        ),
        *("[{}", '["', '"', "{}{}", "[" * 5000, '{"_seal":"\\q}', '{}],"value":[{},{}'),
    ],
}


def classify_bodies(spark, bodies):
    messages = make_df(spark, "body string", [(body,) for body in bodies])
    return dict(collect_tuples(classify_messages(messages).select("body", "verdict")))


def test_classifies_json_edge_cases(spark):
    expected = {
        body: verdict
        for verdict, bodies in BODIES_BY_VERDICT.items()
        for body in bodies
    }
    assert classify_bodies(spark, expected) == expected


def generate_corrupted_variants(valid_text, count):
    """Return variants of the text with a few characters randomly inserted or removed."""
    rng = random.Random(1)
    variants = set()
    for _ in range(count):
        text = valid_text
        for _ in range(rng.randint(1, 3)):
            offset = rng.randrange(len(text) + 1)
            inserted = rng.choice(
                ["", *'{}[],:"\\ 0e.-\n', '],"value":[', '],"fault":null']
            )
            text = text[:offset] + inserted + text[offset + rng.randint(0, 4) :]
        variants.add(text)
    return variants


def test_fuzzed_body_classification_matches_python(spark):
    bodies = generate_corrupted_variants(
        '{"a":[1,-2.5e3,{"b":null}],"_seal":"x\\"\\u00e9","d":true}', 20_000
    )
    expected = {body: reference_verdict(body) for body in bodies}
    assert classify_bodies(spark, bodies) == expected
    decoded = decode_events(make_df(spark, "body string", [(body,) for body in bodies]))
    objects = decoded.filter("status != 'not_object'").select("body")
    assert_same_rows(
        objects, [(body,) for body in bodies if expected[body] == "object"]
    )


@pytest.mark.parametrize("keep_data", [False, True])
def test_fuzzed_payloads_yield_events_from_first_json_value(spark, keep_data):
    valid_payload = (
        '[{"type":"a\\n","data":{"k":"v","n":[1]}},{"timestamp":12,"type":"b"}]'
    )
    payloads = generate_corrupted_variants(valid_payload, 20_000)
    expected = []
    for payload in payloads:
        try:
            value, _ = json.JSONDecoder().raw_decode(payload.lstrip())
        except ValueError:
            value = None
        events = value if isinstance(value, list) else [value]
        events = events if all(isinstance(event, dict) for event in events) else [{}]
        expected += [(payload, event.get("type") is not None) for event in events]
    objects = make_df(
        spark, "object_key string, payload string", [(p, p) for p in payloads]
    )
    parsed = collect_tuples(parse_events(objects, keep_data=keep_data))
    assert_same_rows([(row[0], row[3] is not None) for row in parsed], expected)


def test_fallback_tokenizer_matches_python_on_fuzzed_bodies():
    bodies = generate_corrupted_variants(
        '{"a":[1,-2.5e3,{"b":null},[]],"c":"x\\"\\u00e9","a":{},"d":true}', 20_000
    )
    for body in [*bodies, *filter(None, sum(BODIES_BY_VERDICT.values(), []))]:
        tokens = json_tokens.tokenize_first_value(body, alone=True)
        assert (tokens is None) == (
            body == "[" * 5000 or reference_verdict(body) == "malformed"
        )
        assert tokens is None or json.loads("".join(tokens)) == json.loads(body)


def test_parses_json_exceeding_spark_parser_limits(spark):
    deep_array = "[" * 1100 + "]" * 1100
    long_number = "7" * 1100
    long_key = "n" * 60_000
    entries = [
        ("k", deep_array),
        ("k", long_number),
        (long_key, "1"),
        ("k", "[" * 50_000 + "]" * 50_000),
    ]
    bodies = [
        f'{{"type":"Error","timestamp":60,"data":{{"{k}":{v}}}}}' for k, v in entries
    ]
    expected = dict.fromkeys(bodies, "object") | {
        deep_array: "non_object",
        bodies[0] + "]": "malformed",
    }
    assert classify_bodies(spark, expected) == expected
    time = utc("1970-01-01T00:01:00")
    messages = make_df(spark, MESSAGE_SCHEMA, [(1, time, body) for body in bodies[:3]])
    assert collect_tuples(decode_events(messages).select("type")) == [("Error",)] * 3

    payloads = [(f'[{{"type":"Trace"}},{body}]',) for body in bodies]
    objects = make_df(spark, "payload string", payloads)
    events = [
        [(None, None, "Trace", None), (None, time, "Error", [entry])]
        for entry in entries
    ]
    assert collect_tuples(parse_events(objects, carry=[])) == sum(events, [])
    assert (
        collect_tuples(with_payload_state(objects).drop("payload")) == [("ok", 2)] * 4
    )

    paths = {row[:2] for row in collect_tuples(profile_json_paths(messages))}
    assert len(paths) == 1105
    assert {
        ("$.data.k" + "[]" * 1099, "array"),
        (f"$.data.{long_key}", "number"),
    } <= paths


def test_typed_decoding(spark):
    time_field = '"timestamp":"2024-01-01T05:00:00+10:00"'
    time = utc("2023-12-31T19:00:00")
    expected = {
        f'{{"APPLICATION":" a ",{time_field},"type":"x","Type":"trace"}}': (
            " a ",
            time,
            "Trace",
            "ok",
        ),
        f'{{"application":7,{time_field},"Type":"x","type":2}}': (
            None,
            time,
            "Performance",
            "ok",
        ),
        f'{{{time_field},"type":"Error","TYPE":null}}': (None, time, None, "bad_type"),
        f'{{{time_field},"type":1.0}}': (None, time, None, "bad_type"),
        '{"timestamp":1709632800,"type":"0"}': (None, None, "Error", "bad_timestamp"),
        f'[{{{time_field},"type":0}}]': (None, None, None, "not_object"),
    }
    decoded = decode_events(
        make_df(spark, "body string", [(body,) for body in expected])
    )
    assert {row[0]: row[1:] for row in collect_tuples(decoded)} == expected


def test_staged_payloads(spark):
    null_row = (None, None, None, None)
    event = '{"application":"a"}'
    event_row = ("a", None, None, None)
    expected = {
        f"[{event},\n {event}]": [event_row, event_row],
        f"{event}\n{event}": [event_row],
        f'[{event},{event}],"value":[{{"application":"z"}}]': [event_row, event_row],
        f'[{event},{event}],"value":[]': [event_row, event_row],
        f'[{event}]],"value":[[],[]': [event_row],
        "[]": [],
        " \n": [],
        **{
            f"[{event},{invalid},{event}]": [null_row]
            for invalid in ("x", "4", "null", "[]", '""', "")
        },
        f'[{event},{{"type":"\\q"}}]': [null_row],
        f"[{event},{{'type':'x'}}]": [null_row],
        '[{"Application":"a"}]': [null_row],
        f'[{{"application":"a","timestamp":"no","data":5}},{event}]': [
            event_row,
            event_row,
        ],
        '{"application":7,"type":[1, 2],"other":1}': [("7", None, "[1,2]", None)],
        '{"timestamp":1709632800}': [(None, utc("2024-03-05T10:00:00"), None, None)],
        '[{"timestamp":1709632800000},{"timestamp":"1709632800"}]': [
            null_row,
            null_row,
        ],
        '{"data":{"n":0,"z":null,"n":1}}': [
            (None, None, None, [("z", None), ("n", "1")])
        ],
    }
    objects = make_df(
        spark, "object_key string, payload string", [(p, p) for p in expected]
    )
    actual = {payload: [] for payload in expected}
    for payload, *fields in collect_tuples(parse_events(objects)):
        actual[payload].append(tuple(fields))
    assert actual == expected


def test_payload_states(spark):
    wrong_shapes = ["[{},null]", "[[{}]]", '["{}"]', "null", '"[]"']
    expected = [
        ("\r\n", "blank", 0),
        ("[]", "ok", 0),
        ('{"a":1,"a":2}', "ok", 1),
        (' [{},{"a":[]}] ', "ok", 2),
        *((text, "wrong_shape", None) for text in wrong_shapes),
        ("[{}] x", "malformed", None),
    ]
    objects = make_df(spark, "payload string", [row[:1] for row in expected])
    assert_same_rows(with_payload_state(objects), expected)


@pytest.mark.parametrize(
    ("parse", "readable", "unreadable"),
    [
        (
            parse_iso,
            {
                "2024-02-29T23:59:59.9999999Z": "2024-02-29T23:59:59.999999",
                "2024-03-01T00:00:00,5": "2024-03-01T00:00:00.5",
                "2024-03-01T05:30+0530": "2024-03-01T00:00:00",
                "9999-12-31T23:00:00Z": "9999-12-31T23:00:00",
            },
            [
                "2023-02-29T00:00:00Z",
                "2024-03-01",
                "2024-03-01 00:00:00",
                "9999-12-31T23:00:00-02",
            ],
        ),
        (
            parse_declared,
            {"2024-12-09T09:13:36.173Z": "2024-12-09T09:13:36.173"},
            [
                "2024-12-09T09:13:36Z",
                "2024-12-09T24:00:00.000Z",
                "2024-12-09T09:13:36.173Z\n",
            ],
        ),
        (
            parse_access_time,
            {
                "31/Dec/2024:23:30:00 -0045": "2025-01-01T00:15:00",
                "01/Jan/2025:00:00:00 +2000": "2024-12-31T04:00:00",
            },
            [
                "9/Dec/2024:11:13:50 +0000",
                "31/Nov/2024:11:13:50 +0000",
                "09/Dec/2024:11:13:50 +0060",
            ],
        ),
    ],
)
def test_time_formats(spark, parse, readable, unreadable):
    expected = {text: utc(time) for text, time in readable.items()} | dict.fromkeys(
        unreadable
    )
    df = make_df(spark, "text string", [(text,) for text in expected])
    assert dict(collect_tuples(df.select("text", parse(col("text"))))) == expected


def test_json_path_profile_matches_recursive_traversal(spark, any_data):
    json_types = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        type(None): "null",
    }

    def walk(path, value):
        yield path, json_types.get(type(value), "number")
        if isinstance(value, dict):
            for name, member in value.items():
                yield from walk(f"{path}.{name}", member)
        elif isinstance(value, list):
            for element in value:
                yield from walk(f"{path}[]", element)

    received_times = {}
    for message in read_input_records(any_data, "queue_messages"):
        if reference_verdict(message["body"]) == "object":
            for typed_path in set(walk("$", json.loads(message["body"]))) - {
                ("$", "object")
            }:
                received_times.setdefault(typed_path, []).append(message["received_at"])
    expected = [
        (*typed_path, len(times), min(times), max(times))
        for typed_path, times in received_times.items()
    ]
    assert_same_rows(body_path_census(spark, any_data), expected)
