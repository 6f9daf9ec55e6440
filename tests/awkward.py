"""Small edge-case input tables with ties, duplicates, nulls, unusual names and malformed text.

All rows are synthetic, including the IP addresses and the deliberately malformed JSON.
"""

import json
import random
from datetime import datetime, timedelta, timezone

from tests.support import utc

LONG_NAME = "長" * 100
APPLICATIONS = ["shop"] * 8 + [
    "007",
    "a/b=c %2F+",
    "it's ${x}\\{[*]}",
    "naïve🙂",
    "Shop",
    "",
    None,
]
APPLICATIONS += [LONG_NAME]
SERVED_APPLICATIONS = [
    "shop",
    "007",
    "a/b=c %2F+",
    "it's ${x}\\{[*]}",
    "idle",
    "sh*",
    LONG_NAME,
]
EDGE_CASE_TYPES = ["eRRor", "0", "2", "3", "Error\n", 'a,"b"', "", None]
TYPES = ["Error", "Performance"] * 4 + ["Trace", *EDGE_CASE_TYPES]

# Timestamps cluster around these values to cover midnights and gaps of exactly one window.
BASE_TIMESTAMPS = [utc("2025-01-01T00:00:00")] * 6 + [
    utc("2024-12-16T00:00:00"),
    utc("2024-12-14T12:00:00"),
    utc("1970-01-01T00:00:00"),
]
OFFSET_SECONDS = [
    0,
    0,
    0,
    -1e-6,
    1e-6,
    1,
    59,
    60,
    -60,
    61,
    300,
    -300,
    900,
    1800,
    3600.000001,
    25200,
]

INVALID_BODIES = [
    None,
    "",
    "42",
    "null",
    '"text"',
    '[{"type":"Error"}]',
    '{"application":"shop","data":{"a":"cut',
    '{"application":"shop"} x',
    '{"application":"shop"}] x',
    "{'application':'shop'}",
    '{"load":NaN}',
    '{"a":1,}',
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    return {
        "app_events": _with_duplicates(rng, [_random_event(rng) for _ in range(600)]),
        "queue_messages": _with_duplicates(rng, _random_messages(rng), flood=1100),
        "staged_objects": _random_staged_objects(rng),
        "lake_rows": _random_lake_rows(rng),
        "gateway_requests": _with_duplicates(
            rng, [_random_request(rng) for _ in range(300)]
        ),
        "served_apps": [(name,) for name in SERVED_APPLICATIONS],
    }


def _with_duplicates(
    rng: random.Random, rows: list[tuple], flood: int = 20
) -> list[tuple]:
    rows = rows + rng.choices(rows, k=len(rows) // 10) + rows[:1] * flood
    rng.shuffle(rows)
    return rows


def _random_timestamp(rng: random.Random) -> datetime:
    return rng.choice(BASE_TIMESTAMPS) + timedelta(seconds=rng.choice(OFFSET_SECONDS))


def _maybe_null(rng: random.Random, value: object) -> object:
    return value if rng.random() < 0.9 else None


def _random_event_data(rng: random.Random) -> dict | None:
    choices = {
        "session": ["s1", "s1", "s2", "S1"],
        "device": [f"n{rng.randrange(40)}", "n0"],
        "user": [f"n{rng.randrange(150)}"],
        "release": ["1.9.0", "1.10.0", "01.9.0", "1.9", "1.9.0\n"],
        "route": ["/", "/a", "/é", "/🙂", "/\uffee"],
        "duration_ms": [
            "999",
            "1000",
            "007",
            str(rng.randrange(10**6)),
            "1234567890",
            "-1",
            "١٢",
        ],
        "bytes": [str(rng.randrange(10**4)), "NaN"],
        "span": [f"p{rng.randrange(120)}"],
        "parent": [f"p{rng.randrange(120)}"],
        "code": ["E1", "E2"],
        "message": ["No  item 12", " no item 7\n", "NO İTEM ٣", "\u00a0x"],
        "stack": ["at a (b.js:1)\nat c (b.js:2)" * 3],
    }
    data = {key: rng.choice(values * 6 + ["", None]) for key, values in choices.items()}
    sampled_keys = rng.sample(sorted(data), rng.choice([0, 9, 10, 11, 12, 12, 12, 12]))
    return _maybe_null(rng, {key: data[key] for key in sampled_keys})


def _random_event(rng: random.Random) -> tuple:
    return (
        rng.choice(APPLICATIONS),
        _maybe_null(rng, _random_timestamp(rng)),
        rng.choice(TYPES),
        _random_event_data(rng),
    )


def _random_body(rng: random.Random) -> str:
    event_time = _random_timestamp(rng)
    raw_timestamps = [
        event_time.isoformat(timespec="milliseconds").replace("+00:00", "Z"),
        event_time.astimezone(timezone(timedelta(hours=5, minutes=30))).isoformat(),
        event_time.replace(tzinfo=None).isoformat(),
        int(event_time.timestamp()),
    ] * 3 + [
        "1735689600",
        1735689600000,
        1.5,
        "2025-02-30T08:00:00.000Z",
        "now",
        "",
        None,
        {},
    ]
    fields = [
        ("application", rng.choice([*APPLICATIONS, 7, True])),
        ("timestamp", rng.choice(raw_timestamps)),
        ("type", rng.choice([*TYPES, 1, 3, [1, {"b": 1, "a": None}]])),
        (
            "data",
            rng.choice(
                [
                    _random_event_data(rng),
                    {"n": 1, "o": {"z": [1, 2], "a": "é"}},
                    5,
                    '{"a":"b"}',
                ]
            ),
        ),
        rng.choice(
            [
                ("TYPE", "trace"),
                ("type", "Trace"),
                ("a.b", [[], {"c": -1e3, '"': "\\"}]),
            ]
        ),
    ]
    serialized_fields = (
        f'"{name}" :{json.dumps(value, separators=(",", ":"))}'
        for name, value in fields
    )
    sampled_fields = [field for field in serialized_fields if rng.random() < 0.9]
    return (
        rng.choice(["", " \r\n"])
        + "{"
        + rng.choice([",", ",\n\t"]).join(sampled_fields)
        + "}"
    )


def _random_messages(rng: random.Random) -> list[tuple]:
    bodies = [_random_body(rng) for _ in range(300)] + INVALID_BODIES
    deliveries = {
        (rng.randrange(-5, 250), _random_timestamp(rng)): body for body in bodies
    }
    return [(*delivery_key, body) for delivery_key, body in deliveries.items()]


def _random_staged_objects(rng: random.Random) -> list[tuple]:
    def make_payload(*extra_bodies: str) -> str:
        return (
            "["
            + ",".join(
                [
                    _random_body(rng),
                    *extra_bodies,
                    *(_random_body(rng) for _ in range(5)),
                ]
            )
            + "]"
        )

    duplicate_payload = make_payload()
    invalid_bodies = [
        body or "" for body in INVALID_BODIES if body != '{"application":"shop"}] x'
    ]
    payloads = [
        duplicate_payload,
        duplicate_payload,
        duplicate_payload,
        "",
        " \n",
        "[]",
        "[]",
        "42",
        _random_body(rng),
    ]
    payloads += [make_payload() for _ in range(8)] + [
        make_payload(body) for body in invalid_bodies
    ]
    keys = [
        "_hidden",
        ".dot",
        "../up/x.json",
        "a b+c%20:*{[é",
        *map(str, range(len(payloads))),
    ]
    return [
        (key, _random_timestamp(rng), payload) for key, payload in zip(keys, payloads)
    ]


def _random_lake_rows(rng: random.Random) -> list[tuple]:
    rows = []
    for _ in range(150):
        event_time = _maybe_null(rng, _random_timestamp(rng))
        partition_time = _random_timestamp(rng)
        partition_time = (
            event_time if event_time and rng.random() < 0.8 else partition_time
        )
        valid_partition = (
            partition_time.year,
            partition_time.month,
            partition_time.day,
        )
        partition = rng.choice(
            [valid_partition] * 20
            + [(None, None, None), (2024, 12, 32), (2025, None, 1)]
        )
        row = (event_time, rng.choice(TYPES), rng.choice(APPLICATIONS), *partition)
        for run in rng.choices(range(6), k=rng.choice([1, 3, 5])):
            rows.append(
                (f"run-{run}", utc("2025-02-01T00:00:00") - timedelta(run // 2), *row)
            )
    return rows


def _random_request(rng: random.Random) -> tuple:
    tz = timezone(timedelta(minutes=rng.choice([0, 0, 330, -480])))
    request_time = (
        _random_timestamp(rng).astimezone(tz).strftime("%d/%b/%Y:%H:%M:%S %z")
    )
    raw_timestamps = [request_time] * 20 + [
        request_time.upper(),
        request_time[:14],
        request_time + "\n",
        "30/Feb/2025:00:00:00 +0000",
        None,
    ]
    text_values = ["-", "-", "", None, 'two\nlines, "quoted" \\ é']
    return (
        rng.choice(["-", f"r{rng.randrange(200)}"]),
        rng.choice(["192.0.2.1"] * 4 + ["2001:db8::1", "-", "", None]),
        *rng.choices(text_values, k=2),
        rng.choice(raw_timestamps),
        rng.choice(["POST", "GET", None]),
        "/ingest",
        rng.choice(
            ["200", "200", "500", "500", "504", "429", "5000", "20x", "-", None]
        ),
        "HTTP/1.1",
        rng.choice(["0", "12", "1234567890", "-1", "-", None]),
        *rng.choices(text_values, k=5),
        rng.choice(["200", "200", "400", "-", None]),
    )
