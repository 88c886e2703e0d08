"""Test producers and converters against row-by-row Python reference implementations."""

import json
import re
import uuid
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import col, lit

from streamtable.functions.times import EPOCH
from streamtable.jobs import producers
from streamtable.plans import ingest, publishing, storage
from streamtable.schemas import PROFILE_SCHEMA, USER_FIELDS
from streamtable.sources.datasets import load, load_stream
from streamtable.sources.tables import TableSpec
from streamtable.streaming.runner import start_stream
from tests.building import NOON
from tests.comparing import assert_rows, collect_dicts, read_dataset, collect_tuples
from tests.decoding import as_text, parse_json_object


def concat_or_none(*parts):
    return None if None in parts else "".join(map(str, parts))


def format_iso_timestamp(ts):
    return ts and ts.isoformat().replace("+00:00", "Z")


def record_of(form):
    first, last = (
        name and name.lower() for name in (form["first_name"], form["last_name"])
    )
    username = concat_or_none(first, ".", last, form["name_suffix"])
    return (
        form["first_name"],
        form["last_name"],
        form["gender"],
        concat_or_none(form["house_number"], " ", form["street"], ", ", form["city"]),
        concat_or_none(form["post_code"]),
        concat_or_none(username, "@", form["mail_domain"]),
        username,
        format_iso_timestamp(form["submitted_at"]),
        concat_or_none("+33", form["phone_number"]),
        concat_or_none("https://pictures.example/seed/", username, "/200/200"),
    )


def assert_distinct_uuids(ids):
    assert [str(uuid.UUID(text)) for text in ids] == ids
    assert len(set(ids)) == len(ids)


def test_each_signup_form_is_published_as_user_record(spark, data_dir):
    published_df = publishing.publish_signups(spark, data_dir)
    expected = map(record_of, read_dataset(data_dir, "signup_forms"))
    assert_rows(published_df.select(*USER_FIELDS), expected)

    rows = collect_dicts(published_df)
    assert_distinct_uuids([row["id"] for row in rows])
    offsets_by_partition = defaultdict(list)
    for row in rows:
        offsets_by_partition[row["msg_partition"]].append(row["msg_offset"])
    assert set(offsets_by_partition) == ({0, 1, 2} if rows else set())
    assert all(
        offsets == list(range(len(offsets)))
        for offsets in offsets_by_partition.values()
    )


def test_messages_have_all_fields_and_stable_ids_when_republished(
    spark, awkward_dir, namespace
):
    topic = namespace.topic("signups")
    forms = load(spark, awkward_dir, "signup_forms")
    producers.publish_forms(forms, topic)
    producers.publish_forms(forms.repartition(5), topic)
    messages = collect_dicts(topic.read())
    assert {tuple(json.loads(row["msg_value"])) for row in messages} == {
        producers.RECORD_FIELDS
    }
    assert {row["msg_key"] for row in messages} == {None}
    assert set(Counter(row["msg_value"] for row in messages).values()) == {2}


def test_each_successful_attempt_publishes_one_synthetic_user(
    spark, data_dir, namespace
):
    topic = namespace.topic("signups")
    attempts = load(spark, data_dir, "task_runs")
    users = collect_dicts(producers.publish_synthetic_users(attempts, topic, seed=3))
    assert {user.pop("attempt_id"): user["registered_date"] for user in users} == {
        run["attempt_id"]: format_iso_timestamp(run["scheduled_at"])
        for run in read_dataset(data_dir, "task_runs")
        if run["run_state"] == "success"
    }
    assert_distinct_uuids([user["id"] for user in users])
    for user in users:
        name = f"{user['first_name']}.{user['last_name']}".lower()
        assert 10 <= int(user["username"].removeprefix(name)) <= 999
        assert re.fullmatch(rf"{user['username']}@\w+\.example", user["email"])
        assert re.fullmatch(r"[1-9]\d{0,2} [\w ]+, \w+", user["address"])
        assert re.fullmatch(r"[1-9]\d{4}", user["post_code"])
        assert re.fullmatch(r"\+33[67]\d{8}", user["phone"])
        assert user["username"] in user["picture"]
    published = [
        tuple(json.loads(row["msg_value"]).items())
        for row in collect_dicts(topic.read())
    ]
    assert sorted(published) == sorted(tuple(user.items()) for user in users)


def test_synthetic_users_depend_on_seed_not_partitioning(spark, sample_dir):
    def generate_users(seed, num_partitions):
        df = spark.range(0, 200, 1, num_partitions).withColumn("at", lit(NOON))
        return collect_tuples(
            producers.generate_synthetic_users(df.toDF("n", "at"), "n", "at", seed)
        )

    assert generate_users(1, 1) == generate_users(1, 7)
    assert not set(generate_users(1, 1)) & set(generate_users(2, 1))
    runs = [
        collect_tuples(publishing.publish_generated_users(spark, sample_dir))
        for _ in range(2)
    ]
    assert runs[0] == runs[1]


def test_synthetic_users_match_in_batch_and_streaming(spark, awkward_dir, namespace):
    batch_df, stream_df = (
        producers.generate_synthetic_users(
            loader(spark, awkward_dir, "task_runs"), "attempt_id", "ended_at", 5
        )
        for loader in (load, load_stream)
    )
    table = namespace.table("invented", TableSpec(dict(batch_df.dtypes)))
    start_stream(
        stream_df, table.append, namespace.checkpoint("invented")
    ).awaitTermination()
    assert_rows(table.read(), collect_tuples(batch_df))


def test_synthetic_fields_are_uniform_and_independent(spark):
    df = spark.range(200_000).select(col("id").alias("n"), lit(NOON).alias("at"))
    users = producers.generate_synthetic_users(df, "n", "at", seed=0)
    group_counts = [
        n
        for *_, n in collect_tuples(
            users.groupBy("first_name", "last_name", "gender").count()
        )
    ]
    assert len(group_counts) == 200
    assert all(n == pytest.approx(1000, rel=0.15) for n in group_counts)


def parse_birth_timestamp(value):
    pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)"
    try:
        return datetime.fromisoformat(value) if re.fullmatch(pattern, value) else None
    except (TypeError, ValueError):
        return None


def test_profiles_are_stored_with_typed_fields(spark, data_dir):
    expected = []
    for message in read_dataset(data_dir, "profile_messages"):
        fields = parse_json_object(message["msg_value"]) or {}
        age = fields.get("age")
        row = {name: as_text(fields.get(name)) for name in PROFILE_SCHEMA}
        row["dob"] = parse_birth_timestamp(fields.get("dob"))
        row["age"] = age if type(age) is int and -(2**31) <= age < 2**31 else None
        expected.append(
            (message["msg_partition"], message["msg_offset"], *row.values())
        )

    stored_df = ingest.ingest_profiles_stream(spark, data_dir)
    assert_rows(stored_df.drop("id"), expected)
    assert_distinct_uuids([row["id"] for row in collect_dicts(stored_df)])
    assert_rows(
        ingest.ingest_profiles_stream(spark, data_dir), collect_tuples(stored_df)
    )


def test_shape_user_events_deduplicates_rows_and_explodes_props(spark, data_dir):
    distinct_rows = {tuple(row.items()) for row in read_dataset(data_dir, "events")}
    expected = []
    for row in map(dict, distinct_rows):
        ts = row["ts"] and row["ts"].replace(tzinfo=timezone.utc)
        event_ms = ts and (ts - EPOCH) // timedelta(milliseconds=1)
        event = (row["event_id"], row["user_id"], row["event_type"], event_ms, ts)
        entries = parse_json_object(row["props"]) or {None: None}
        expected += [(*event, key, as_text(value)) for key, value in entries.items()]

    result = storage.shape_user_events(spark, data_dir)
    assert_rows(result.drop("event_uuid"), expected)
    ids = [
        event_uuid
        for (event_uuid,) in collect_tuples(result.select("event_uuid").distinct())
    ]
    assert_distinct_uuids(ids)
    assert len(ids) == len(distinct_rows)
    assert_rows(storage.shape_user_events(spark, data_dir), collect_tuples(result))


def test_responses_are_published_or_dead_lettered_with_body(
    spark, awkward_dir, namespace
):
    topic = namespace.topic("profiles")
    failed_table = namespace.table("failed", producers.FAILED_RESPONSES)
    responses = load(spark, awkward_dir, "profile_responses")
    with pytest.raises(ValueError, match="has no profile"):
        producers.publish_profiles(responses, topic)
    report = producers.publish_profiles(responses, topic, failed_table)
    published = [
        json.loads(row["msg_value"]).values() for row in collect_dicts(topic.read())
    ]
    assert_rows(
        report.filter("outcome = 'published'").select(*PROFILE_SCHEMA), published
    )
    rejected_df = report.filter("outcome != 'published'").select(
        "response_id", "outcome"
    )
    assert_rows(
        failed_table.read(), collect_tuples(responses.join(rejected_df, "response_id"))
    )
