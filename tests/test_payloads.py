"""Test that JSON decoding matches Python's parser and round-trips with encoding."""

import json
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, explode, format_string, isnotnull

from streamtable.functions.payloads import (
    encode_object,
    int_value,
    json_type,
    deduplicate_map_keys,
)
from streamtable.operators.records import decode_text, with_payload
from streamtable.plans import ingest, live, publishing, storage
from tests.building import NOON, make_df, make_message, write_dataset
from tests.comparing import assert_rows, collect_tuples
from tests.decoding import as_text, parse_json_object

JSON_NUMBER_LITERALS = [
    "12345678.5",
    "0.1234567890123456789012",
    "1e999",
    "1e3",
    "1.50",
    "-0",
    "[2E+1,-0.0]",
]


def generate_corrupted_payloads():
    """Return variants of a synthetic message, truncated or corrupted at every byte position."""
    valid_payload = json.dumps(
        {"a": "é\n", "skipped": [1, {"k": None}], "b": {"n": [True]}}
    ).encode()
    rng = random.Random(1)
    tokens = [
        b"",
        b'"',
        b"\\",
        b",",
        b":",
        b"{",
        b"}",
        b"[",
        b"]",
        b" ",
        b"\t",
        b"7",
        b"\xff",
    ]
    payloads = {valid_payload[:end] for end in range(len(valid_payload) + 1)}
    for pos in range(len(valid_payload) + 1):
        payloads |= {
            valid_payload[:pos] + token + valid_payload[pos + skip :]
            for token in tokens
            for skip in (0, 1)
        }
    for payload in rng.choices(sorted(payloads), k=3000):
        pos = rng.randrange(len(payload) + 1)
        payloads.add(payload[:pos] + rng.choice(tokens) + payload[pos + 1 :])
    return sorted(payloads)


def test_decoding_requires_single_complete_json_object(spark):
    payloads = generate_corrupted_payloads()
    messages = make_df(spark, "msg_value binary", [(payload,) for payload in payloads])
    objects = {payload: parse_json_object(payload) for payload in payloads}
    expected_validity = [
        (payload, fields is not None) for payload, fields in objects.items()
    ]
    for schema in [
        {},
        {"a": "string", "b": "string"},
        {"a": "variant", "b": "variant"},
        "variant",
    ]:
        parsed_df = with_payload(messages, schema)
        assert_rows(
            parsed_df.select("msg_value", isnotnull("payload")), expected_validity
        )
    expected_texts = [
        (p, *[as_text((obj or {}).get(key)) for key in "ab"])
        for p, obj in objects.items()
    ]
    assert_rows(decode_text(messages, ["a", "b"]).drop("payload"), expected_texts)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(st.none() | st.text(), st.none() | st.text()), min_size=20))
def test_encode_decode_round_trip(spark, records):
    encoded_df = make_df(spark, "a string, b string", records).select(
        encode_object("ab")
    )
    assert_rows(
        decode_text(encoded_df.toDF("msg_value"), ["a", "b"]).select("a", "b"), records
    )


def test_values_keep_their_json_type(spark):
    cases = [
        ('"7"', "string", None),
        ("7", "number", 7),
        ("7.0", "number", None),
        ("7e0", "number", None),
        ("-2147483648", "number", -(2**31)),
        ("2147483648", "number", None),
        ("null", "null", None),
        ("false", "boolean", None),
        ("[]", "array", None),
        ('{"k": 1, "k": 2}', "object", None),
    ]
    df = make_df(spark, "text string", [(text,) for text, *_ in cases])
    messages = df.withColumn("msg_value", format_string('{"v": %s}', "text"))
    value = col("payload.v")
    parsed_df = with_payload(messages, {"v": "variant"})
    assert_rows(parsed_df.select("text", json_type(value), int_value(value)), cases)


def test_deduplicate_map_keys_keeps_last_value(spark):
    messages = make_df(
        spark, "msg_value string", [('{"a": 1, "b": 2, "a": null, "b": "x"}',)]
    )
    entries = with_payload(messages, "string").select(
        explode(deduplicate_map_keys(col("payload")))
    )
    assert collect_tuples(entries) == [("a", None), ("b", "x")]


def test_payload_with_forged_end_marker_is_rejected(spark):
    # Each synthetic payload closes the JSON wrapper early to hide the trailing content.
    forged_payloads = [
        f'{{"email":"a"}},{{"~end":{marker}}}]}} junk'
        for marker in ('"x"', '"~"', "1.5", "{}")
    ]
    messages = make_df(spark, "msg_value string", zip(forged_payloads))
    for schema in [{}, {"email": "string"}, {"email": "variant"}, "string", "variant"]:
        assert with_payload(messages, schema).filter(isnotnull("payload")).isEmpty()


def test_decimals_decode_as_text_only_in_string_fields(spark):
    cases = [
        ('{"a": 1.50, "b": 2.5}', "1.50", "number"),
        ('{"a": "\\" 1.50,", "b": [0.5 , "x"]}', '" 1.50,', "array"),
        ('{"b": null, "a" : {"k": 1e0}}', '{"k":1e0}', "null"),
        *[
            (f'{{"b": 1, "a": {invalid}}}', None, None)
            for invalid in ("01.5", "1.", "+1.5", "1, 2.5: 3")
        ],
    ]
    messages = make_df(spark, "msg_value string", [case[:1] for case in cases])
    parsed_df = with_payload(messages, {"a": "string", "b": "variant"})
    assert_rows(
        parsed_df.select("msg_value", "payload.a", json_type(col("payload.b"))), cases
    )


@pytest.mark.parametrize(
    "plan, column",
    [
        (ingest.ingest_users_stream, "phone"),
        (ingest.unify_user_topics_stream, "phone"),
        (ingest.ingest_profiles_stream, "phone"),
        (ingest.daily_signups_by_gender, "gender"),
        (live.latest_profile_stream, "phone"),
        (storage.shape_user_events, "data_value"),
        (publishing.publish_api_profiles, "phone"),
    ],
)
def test_number_literals_are_preserved_verbatim(spark, tmp_path, plan, column):
    records = list(
        enumerate(
            f'{{"email":"{n}","gender":{n},"phone": {n} }}'
            for n in JSON_NUMBER_LITERALS
        )
    )
    for topic in ("user_messages", "profile_messages"):
        write_dataset(tmp_path, topic, [make_message(*record) for record in records])
    write_dataset(
        tmp_path,
        "events",
        [{"props": f'{{"k": {number}}}'} for number in JSON_NUMBER_LITERALS],
    )
    base_response = {"fetched_at": NOON, "http_status": 200}
    responses = [
        {**base_response, "response_id": n, "body": f'{{"results":[{r}]}}'}
        for n, r in records
    ]
    write_dataset(tmp_path, "profile_responses", responses)
    assert_rows(
        plan(spark, str(tmp_path)).select(column).distinct(), zip(JSON_NUMBER_LITERALS)
    )
