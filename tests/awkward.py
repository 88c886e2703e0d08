"""Generators for small datasets dense with edge cases that are rare in production data.

All people, addresses and corrupted payloads are synthetic. Values are sampled from short lists
and timestamps from coarse intervals to produce ties, duplicates and exact boundary values, and
every dataset is skewed towards one hot key.
"""

import json
import random
from datetime import timedelta

from streamtable.functions.times import DAY, HOUR, MINUTE, utc
from streamtable.operators.joins import MAX_BROADCAST_BYTES_SETTING
from streamtable.operators.skew import MIN_SLICE_ROWS_SETTING
from streamtable.sources.datasets import BATCH_BYTES_SETTING
from tests.building import make_event, make_message, write

# Force small inputs through the large-input code paths: slicing, salted joins, one batch per file.
LARGE_INPUT_SETTINGS = {
    MIN_SLICE_ROWS_SETTING: "2",
    MAX_BROADCAST_BYTES_SETTING: "0",
    BATCH_BYTES_SETTING: "1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

_MICROSECOND = timedelta(microseconds=1)
_MILLISECOND = timedelta(milliseconds=1)
_SECOND = timedelta(seconds=1)

_FIRST_NAMES = [
    "Ana",
    "Anna",
    " ANNA ",
    "Änna",
    "Hanna",
    "An😀a",
    'A"n\\a',
    "",
    None,
    "a" * 256,
]
_LAST_NAMES = ["Berg", "Borg", "Burgh", "BERG", "Бёрг", "B", " ", None, "b" * 255]
_EMAILS = [
    *["probe@post.example"] * 9,
    *[f"u{n}@{host}.example" for n in range(3) for host in "abcd"],
    *[
        " Probe@Post.example ",
        "É@x.example",
        "a@b@c.example",
        "a@.b",
        "a@b.",
        "a@..b",
        "a@b",
    ],
    *[
        "@x.example",
        "x@",
        "a b@x.example",
        "a@x.example\n",
        "+33600000000",
        "",
        " ",
        None,
    ],
]
_PHONES = [
    *["+33600000000", "+33799999999", "+33599999999", "+33800000000", "+33000000000"],
    *["+3360000000٠", "+33600000000\n", "0" * 21, "", None],
]
_POST_CODES = [
    "10000",
    "12345",
    "99999",
    "09999",
    "54321",
    " 12345",
    "1234",
    "12345\n",
    "",
    None,
]
_ADDRESSES = [
    *["1 Elm Row, Lyth"] * 5,
    *[" 1 ELM ROW, LYTH ", "2 Oak,\nWay, Ürn", "3 Ash,", "x", None],
]
_GENDERS = ["male", "female", "Male", " female", "", None]
_INVALID_TIMESTAMPS = [
    *["2024-02-30T00:00:00Z", "2024-02-26T24:00:00Z", "2024-02-26T23:59:60Z"],
    *[
        "2024-02-26T00:00:00.1234567Z",
        "2024-02-26T00:00:00+00:00",
        "2024-02-26T00:00:00Z\n",
    ],
    *["0000-01-01T00:00:00Z", "0001-01-01T00:00:00Z", "26/02/2024", "", None],
]
_NON_STRING_VALUES = [
    None,
    12345,
    -7,
    1.5,
    True,
    [200, "x"],
    {"z": 1, "a": None},
    2**40,
]
_NON_OBJECT_PAYLOADS = [
    *[
        None,
        "",
        " ",
        "null",
        "ping",
        "[]",
        '[{"email": "a@b"}]',
        '"{}"',
        "{'email': 'a@b'}",
    ],
    *[
        '{"email": "a@b"',
        '{"email": "a@b"} x',
        '{"email": "a@b"}{}',
        '{"id": "a"},{"id": "b"}',
    ],
    *[
        '{"email": "\\u12", "id": "a"}',
        '{"email": "a\tb"}',
        '{"id": 01}',
        '{"id": "a"}]}',
    ],
]
_EDGE_CASE_OBJECTS = [
    *[
        "{}",
        ' \n{"Email": "a@b"} ',
        '{"": 1, "a.b": []}',
        '{"id": "first", "id": "last"}',
    ],
    *[
        '{"email": "a@b", "email": null}',
        '{"email": 1, "email": "a@b"}',
        '{"id": {"k":1,"k":2}}',
    ],
]
_AGES = [0, 9, 10, 33, 120, 121, -1, "33", 33.0, 33.5, 2**31, None, "n/a", [33]]


def generate_edge_case_datasets(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input dataset, in random order."""
    rng = random.Random(seed)
    datasets = {
        "user_messages": _make_messages(rng, 450, _make_user_record),
        "profile_messages": _make_messages(rng, 240, _make_profile_record),
        "user_writes": _make_writes(rng),
        "user_events": _events(rng),
        "events": _make_flat_events(rng),
        "signup_forms": [_make_signup_form(rng, form_id) for form_id in range(120)],
        "user_accounts": [_make_account(rng, user_id) for user_id in range(1, 60)],
        "profile_responses": [
            _make_response(rng, response_id) for response_id in range(150)
        ],
        "task_runs": _make_attempts(rng),
        "metric_samples": _samples(rng),
        "post_codes": [
            {
                "post_code": "10000",
                "city": "Lyth",
                "region_name": "North",
                "population": 10,
            },
            {
                "post_code": "12345",
                "city": "Ürn",
                "region_name": "South",
                "population": None,
            },
            {"post_code": "99999", "city": None, "region_name": None, "population": 3},
        ],
    }
    for rows in datasets.values():
        rng.shuffle(rows)
    return datasets


def _sample_near_boundary(rng, start, step, n_steps, jitter=_MICROSECOND):
    return start + rng.randrange(n_steps) * step + rng.choice([-1, 0, 0, 0, 1]) * jitter


def _with_duplicates(rng, rows):
    return rows + rng.choices(rows, k=len(rows) // 10) + [rows[0]] * (len(rows) // 3)


def _make_user_fields(rng, at):
    registered_date = (
        _sample_near_boundary(rng, at - MINUTE, 30 * _SECOND, 4)
        .isoformat()
        .replace("+00:00", "Z")
    )
    return {
        "first_name": rng.choice(_FIRST_NAMES),
        "last_name": rng.choice(_LAST_NAMES),
        "gender": rng.choice(_GENDERS),
        "address": rng.choice(_ADDRESSES),
        "post_code": rng.choice(_POST_CODES),
        "email": rng.choice(_EMAILS),
        "username": rng.choice(["probe", "probe", "Probe", "", None]),
        "registered_date": rng.choice(
            [registered_date, registered_date, rng.choice(_INVALID_TIMESTAMPS)]
        ),
        "phone": rng.choice(_PHONES),
        "picture": rng.choice(["https://pictures.example/1", "  "]),
    }


def _make_user_record(rng, at):
    record_id = rng.choice(["hot", "hot", "HOT", "", f"id{rng.randrange(40)}"])
    return {"id": record_id, **_make_user_fields(rng, at)}


def _make_profile_record(rng, at):
    birth_dates = [
        "1990-01-02T03:04:05Z",
        "1990-01-02T03:04:05.678+02:00",
        "1500-03-01T00:00:00-09:30",
    ]
    return {
        **{
            name: value
            for name, value in _make_user_fields(rng, at).items()
            if rng.random() < 0.8
        },
        "dob": rng.choice(
            [
                *birth_dates,
                *birth_dates,
                "1990-01-02",
                "1990-01-02T03:04:05",
                *_INVALID_TIMESTAMPS,
            ]
        ),
        "age": rng.choice(_AGES),
        "nationality": rng.choice(["XA", "XA", " xa", "é", ""]),
        "postcode": rng.choice([12345, "H4 9"]),
    }


def _corrupt_record(rng, record, rate):
    """Return a copy with keys randomly dropped or given a value of another type, at any depth."""
    corrupted = {}
    for name, value in record.items():
        draw = rng.random()
        if draw > 2 * rate:
            corrupted[name] = (
                _corrupt_record(rng, value, rate) if isinstance(value, dict) else value
            )
        elif draw > rate:
            corrupted[name] = rng.choice(_NON_STRING_VALUES)
    return corrupted


def _make_messages(rng, count, make_record):
    start_times = [utc(2024, 2, 26), utc(2024, 3, 1), utc(2024, 3, 2), utc(2024, 3, 4)]
    rows = []
    for i in range(count):
        at = _sample_near_boundary(
            rng, rng.choice(start_times) - 2 * HOUR, 10 * MINUTE, 30
        )
        record = _corrupt_record(rng, make_record(rng, at), rate=0.02)
        payload = json.dumps(record, ensure_ascii=rng.random() < 0.5)
        if rng.random() < 0.25:
            payload = rng.choice(
                [
                    *_NON_OBJECT_PAYLOADS,
                    *_EDGE_CASE_OBJECTS,
                    b'{"id": "\xff"}',
                    b"\x00\xfe",
                ]
            )
        row = make_message(
            2**33 + i, payload, at, partition=rng.choice([0, 0, 0, 1, 2, 7])
        )
        rows.append({**row, "msg_key": rng.choice([None, None, b"", b"\xff"])})
    return rows


def _make_writes(rng):
    start_times = [
        utc(2024, 2, 12),
        utc(2024, 2, 19),
        utc(2024, 2, 21),
        utc(2024, 2, 26),
    ]
    rows = []
    for offset_delta in rng.sample(range(-40, 400), 380):
        position = {
            "offset": 2**33 + offset_delta,
            "partition": rng.choice([0, 0, 0, 0, 1, 2, 9]),
        }
        created_at = written_at = _sample_near_boundary(
            rng, rng.choice(start_times), 6 * HOUR, 5
        )
        fields = _make_user_fields(rng, created_at)
        if fields["email"] == _EMAILS[0] and rng.random() < 0.7:
            fields |= {"address": _ADDRESSES[0], "post_code": None, "phone": _PHONES[0]}
        for _ in range(rng.choice([1, 1, 1, 2, 4])):
            rows.append(
                write(
                    **position, created_at=created_at, written_at=written_at, **fields
                )
            )
            written_at += rng.choice([_MICROSECOND, 6 * HOUR, DAY, 7 * DAY])
            created_at = rng.choice([created_at, created_at, written_at])
            fields["phone"] = rng.choice([fields["phone"], *_PHONES[-2:]])
    return _with_duplicates(rng, rows)


def _events(rng):
    start_times = [
        utc(2023, 12, 1),
        utc(2024, 1, 1),
        utc(2024, 2, 1),
        utc(2024, 2, 2),
        utc(2024, 2, 26),
    ]
    event_types = [
        *["signup", "view", "cart", "purchase", "error"] * 3,
        "search",
        "VIEW",
        "cart ",
        None,
    ]
    amounts = [
        "12.50",
        "12",
        "-0.5",
        "999999999999.99",
        "1e3",
        "12,50",
        "1.234",
        "5\n",
        "",
        None,
    ]
    edge_case_millis = [
        None,
        0,
        -1,
        1_708_000_000,
        253_402_300_800_000,
        -62_135_596_800_001,
        2**63 - 1,
    ]
    edge_case_millis += [-62_135_596_800_000, -50_000_000_000_000, 253_402_300_799_999]
    delays = [
        0 * HOUR,
        0 * HOUR,
        MINUTE,
        HOUR,
        HOUR + _MICROSECOND,
        DAY,
        30 * DAY,
        -HOUR,
        -2 * HOUR,
    ]
    rows = []
    for i in range(600):
        event_time = _sample_near_boundary(
            rng, rng.choice(start_times) - 3 * HOUR, 30 * MINUTE, 14, _MILLISECOND
        )
        user_id = rng.choice(
            [1, 1, 1, 2, 999, None, rng.randrange(40), rng.randrange(40)]
        )
        row = make_event(
            f"{rng.choice('aZé😀')}{i}", user_id, rng.choice(event_types), event_time
        )
        event_data = {
            "amount": rng.choice(amounts),
            "device": rng.choice(["phone", "Phone", "", None]),
            "page": rng.choice(["/", "/é", f"/{i}"]),
        }
        row["event_data"] = rng.choice(
            [event_data, event_data, event_data, {"Page": "/"}, {}, None]
        )
        row["created_at"] = (
            event_time + rng.choice(delays) if rng.random() < 0.95 else None
        )
        if i and rng.random() < 0.1:
            row["event_ms"] = rng.choice(edge_case_millis)
        rows.append(row)
    # Add a single session that spans three days.
    rows += [
        make_event(f"long{n}", 3, "view", utc(2024, 1, 10) + n * 30 * MINUTE)
        for n in range(150)
    ]
    return _with_duplicates(rng, rows)


def _make_flat_events(rng):
    timestamps = [
        utc(2024, 1, 1),
        utc(2024, 1, 1) + _MICROSECOND,
        utc(1970, 1, 1) - _MICROSECOND,
        None,
    ]
    properties = [
        '{"k": 1}',
        '{"a": [1, {"b": null}], "s": "é\\n", "n": null, "t": true}',
    ]
    rows = [
        {
            "event_id": rng.randrange(20),
            "ts": rng.choice(timestamps),
            "user_id": rng.choice([1, None]),
            "event_type": rng.choice(["view", "", "null", None]),
            "value": rng.choice([1.5, 2.5, None]),
            "props": rng.choice(
                [*properties * 8, *_NON_OBJECT_PAYLOADS, *_EDGE_CASE_OBJECTS[:-1]]
            ),
        }
        for _ in range(200)
    ]
    return _with_duplicates(rng, rows)


def _make_signup_form(rng, form_id):
    # The third timestamp falls in the repeated DST hour of the tests' time zone.
    timestamps = [utc(2023, 12, 31, 23), utc(2024, 2, 29), utc(2023, 11, 5, 4), None]
    base_time = rng.choice(timestamps)
    return {
        "form_id": form_id,
        "first_name": rng.choice(_FIRST_NAMES),
        "last_name": rng.choice(_LAST_NAMES),
        "gender": rng.choice(_GENDERS),
        "street": rng.choice(["Elm Row", "", None]),
        "city": rng.choice(["Lyth", "Ürn\n"]),
        "mail_domain": rng.choice(["post.example", "Post.example", None]),
        "house_number": rng.choice([1, -1, 999, None]),
        "post_code": rng.choice([42, 12345, None]),
        "phone_number": rng.choice([600_000_000, 2**40, None]),
        "name_suffix": rng.choice([10, 10, 999, None]),
        "submitted_at": base_time
        and base_time + rng.choice([0, 1, 120_000]) * _MICROSECOND,
    }


def _make_account(rng, user_id):
    created_at = _sample_near_boundary(rng, utc(2023, 12, 25), 7 * DAY, 7)
    return {
        **_make_user_fields(rng, created_at),
        "user_id": user_id,
        "email": _EMAILS[0] if user_id < 3 else rng.choice(_EMAILS),
        "nationality": rng.choice(["XA", "XA", "😀" * 5, "XA    ", None]),
        "created_at": rng.choice([created_at, created_at, created_at, None]),
    }


def _make_response(rng, response_id):
    profile = {
        "gender": rng.choice(_GENDERS),
        "name": {"first": rng.choice(_FIRST_NAMES), "last": rng.choice(_LAST_NAMES)},
        "location": {
            "street": {"number": 7, "name": "Elm Row"},
            **{
                "city": "Lyth",
                "state": "",
                "country": "Ürn",
                "postcode": rng.choice([42, "H4"]),
            },
        },
        "dob": {"date": "1990-01-02T03:04:05.678Z", "age": rng.choice(_AGES)},
        "picture": {"large": "https://pictures.example/1"},
        **{
            "email": rng.choice(_EMAILS),
            "phone": "(000) 1",
            "cell": "(000) 2",
            "nat": "XA",
        },
    }
    profile = _corrupt_record(rng, profile, rate=0.04)
    edge_case_results = [[profile, {"nat": "XB"}], [], None, profile, [None], [5], "x"]
    results = rng.choice([[profile]] * 9 + edge_case_results)
    body = json.dumps({"results": results, "info": {}})
    return {
        "response_id": response_id,
        "fetched_at": utc(2024, 1, 1),
        "http_status": rng.choice([*[200] * 12, 399, 400, 503, None]),
        "body": (
            body
            if rng.random() < 0.85
            else rng.choice([*_NON_OBJECT_PAYLOADS, "{}", "<html>"])
        ),
    }


def _make_attempts(rng):
    default_states = [*["success"] * 4, "failed", "Success", None]
    rows = []
    for workflow, n_runs in [("hot", 200), ("Hot", 30), ("broken", 5), ("lone", 1)]:
        states = ["failed"] if workflow == "broken" else default_states
        for minute in rng.sample(range(n_runs + n_runs // 3), n_runs):
            scheduled_at = (
                utc(2024, 3, 2, 23) + minute * MINUTE + rng.choice([0, 0, 59]) * _SECOND
            )
            for try_number in rng.choice([[1], [1], [1, 2], [2]]):
                rows.append(
                    {
                        "attempt_id": len(rows),
                        "workflow": workflow,
                        "scheduled_at": scheduled_at,
                        "try_number": try_number,
                        "run_state": rng.choice(states),
                        "started_at": rng.choice([scheduled_at, scheduled_at, None]),
                        "ended_at": rng.choice(
                            [
                                scheduled_at,
                                scheduled_at - _MICROSECOND,
                                scheduled_at + 1.5 * _SECOND,
                                None,
                            ]
                        ),
                    }
                )
    return rows


def _samples(rng):
    levels_by_metric = {
        "up": [0, 0, 1],
        "lag_seconds": [30, 30.5, float("inf")],
        "queued_tasks": [999, 1000],
        "disk_pct": [80, 81],
        "Disk_pct": [99],
        "failure_count": [0, 1.5, 2, 40],
    }
    intervals = [
        *[15 * _SECOND] * 60,
        20 * _SECOND,
        20 * _SECOND + _MICROSECOND,
        _MICROSECOND,
        5 * _SECOND,
    ]
    rows = []
    for target, n_samples in [("hot", 600), ("Hot", 100), ("short", 3)]:
        for metric, levels in levels_by_metric.items():
            sampled_at = utc(2024, 3, 2, 23)
            level = levels[-1]
            counter = 0
            for _ in range(n_samples):
                sampled_at += rng.choice(intervals)
                if rng.random() < (0.2 if metric == "up" else 0.04):
                    level = rng.choice(levels)
                counter = level if rng.random() < 0.02 else counter + level
                reading = counter if metric == "failure_count" else level
                if rng.random() < 0.015:
                    reading = rng.choice([None, float("nan"), float("-inf"), 0.5])
                rows.append(
                    {
                        "target": target,
                        "metric": metric,
                        "sampled_at": sampled_at,
                        "reading": reading,
                    }
                )
    return _with_duplicates(rng, rows)
