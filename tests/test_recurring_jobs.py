"""Test exactly-once processing across overlapping and interrupted job runs."""

import re
from collections import defaultdict

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit, when

from streamtable.functions.times import DAY, HOUR, MINUTE, parse_zoned_time, utc
from streamtable.jobs import producers
from streamtable.jobs.activity_store import ActivityStore
from streamtable.jobs.feeds import Outbox
from streamtable.jobs.user_table import USERS, user_rows
from streamtable.plans import ingest
from streamtable.schemas import PROFILE_SCHEMA, USER_EVENT_SCHEMA
from streamtable.session import get_shared_folder
from streamtable.sources.connectors import FolderStore
from streamtable.sources.datasets import load
from streamtable.sources.files import Folder
from streamtable.streaming.ingest import start_user_ingest
from streamtable.streaming.runner import start_stream
from tests.building import NOON, make_event, make_df
from tests.comparing import assert_rows, collect_dicts, read_dataset, collect_tuples
from tests.crashing import InjectedCrash, crash_after_write, crash_before_write


def test_each_successful_attempt_is_stored_in_expected_run(spark, data_dir):
    stored_df = ingest.feed_and_query_external_store(spark, data_dir)
    attempts = read_dataset(data_dir, "task_runs")
    cutoff = utc(2024, 3, 3, 23)
    scheduled_times = [
        attempt["scheduled_at"]
        for attempt in attempts
        if attempt["run_state"] == "success"
    ]
    expected = [
        (1 + (ts >= cutoff), ts.isoformat().replace("+00:00", "Z"))
        for ts in scheduled_times
    ]
    assert_rows(stored_df.select("run_no", "registered_date"), expected)
    partitions = defaultdict(list)
    for user in collect_dicts(stored_df):
        assert None not in user.values() and re.match(
            f"{user['username']}@", user["email"]
        )
        partitions[user["msg_partition"]].append((user["run_no"], user["msg_offset"]))
    for run_offsets in partitions.values():
        assert [offset for _, offset in sorted(run_offsets)] == list(
            range(len(run_offsets))
        )


def test_each_valid_response_is_stored_by_first_run_to_read_it(spark, data_dir):
    flattened_df = producers.flatten_responses(
        load(spark, data_dir, "profile_responses")
    )
    typed_df = flattened_df.filter("outcome = 'published'").withColumn(
        "dob", parse_zoned_time(col("dob"))
    )
    run_no = when(col("fetched_at") < lit(utc(2024, 2, 1)), 1).otherwise(2)
    stored_df = ingest.publish_and_ingest_profiles(spark, data_dir)
    assert_rows(
        stored_df.drop("id"), collect_tuples(typed_df.select(run_no, *PROFILE_SCHEMA))
    )
    assert stored_df.select("id").distinct().count() == stored_df.count()


@pytest.mark.parametrize("crash", [crash_before_write, crash_after_write])
def test_outbox_publishes_exactly_once_after_crash(spark, namespace, crash):
    def publish(n_records):
        Outbox(namespace, namespace.topic("t")).publish(
            spark.range(n_records), ["id"], "id"
        )

    with crash(2), pytest.raises(InjectedCrash):
        publish(3)
    for _ in range(2):
        publish(5)
    published_df = namespace.topic("t").read().select(col("msg_value").cast("string"))
    assert_rows(published_df, [(f'{{"id":{n}}}',) for n in range(5)])


def test_replaying_topic_batch_into_store_is_idempotent(spark, namespace):
    topic = namespace.topic("t")
    checkpoint = namespace.checkpoint("c")
    users = FolderStore(namespace.location("store")).table(spark, "users", USERS)
    topic.publish(spark.range(4), ["id"], "id")

    def write_and_crash(batch_df, batch):
        users.append(batch_df, batch)
        raise InjectedCrash("crash caused by the test")

    stream_df = topic.read_stream().transform(user_rows)
    with pytest.raises(StreamingQueryException, match="caused by the test"):
        start_stream(stream_df, write_and_crash, checkpoint).awaitTermination()
    start_user_ingest(topic.read_stream(), users, checkpoint).awaitTermination()
    assert users.read().count() == 4


def test_interrupted_activity_run_is_recovered_by_next_run(spark, namespace):
    def run_job(*events):
        job = ActivityStore(namespace, FolderStore(namespace.location("store")))
        job.run(make_df(spark, USER_EVENT_SCHEMA, events))
        return job

    midnight = NOON + 12 * HOUR
    untimed_event = {"event_id": "untimed", "user_id": 1}
    first_event = make_event("a", 1, "view", midnight + 10 * MINUTE, page="home")
    with crash_before_write(3), pytest.raises(InjectedCrash):
        run_job(first_event, untimed_event)
    run_job(make_event("b", 1, "view", midnight - 10 * MINUTE, arrived=NOON + 9 * DAY))
    job = run_job(first_event)
    expected_daily = [
        (None, 1, 1, 0, 0),
        (NOON.date(), 1, 1, 1, 1_200_000),
        (midnight.date(), 1, 1, 0, 0),
    ]
    assert_rows(job.dashboard.read(), expected_daily)
    stored_df = job.events.read().select("event_id", "event_data.page")
    assert_rows(stored_df, [("a", "home"), ("b", None), ("untimed", None)])


def test_incremental_activity_run_reads_input_once_and_leaves_no_staging_files(
    spark, namespace
):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    existing = make_event("a", 1, "view", NOON)
    new = make_event("b", 1, "view", NOON + MINUTE, page="home")
    incomplete_events = [
        make_event("anonymous", None, None, NOON),
        {"event_id": "untimed", "user_id": 2},
    ]
    job = ActivityStore(namespace, FolderStore(namespace.location("store")))
    job.run(make_df(spark, USER_EVENT_SCHEMA, [existing]))
    deliveries = make_df(
        spark, USER_EVENT_SCHEMA, [existing, new, new, *incomplete_events]
    )
    job.run(deliveries.mapInArrow(count_rows, deliveries.schema))
    job.run(make_df(spark, USER_EVENT_SCHEMA, []))
    assert_rows(
        job.dashboard.read(), [(None, 1, 1, 0, 0), (NOON.date(), 3, 1, 1, 60_000)]
    )
    stored_df = job.events.read().select("event_id", "event_data.page")
    assert_rows(
        stored_df, [("a", None), ("anonymous", None), ("b", "home"), ("untimed", None)]
    )
    assert rows_read.value == deliveries.count()
    assert not Folder(spark, get_shared_folder(spark)).glob("deliveries_*")


def test_new_event_updates_metrics_for_session_start_date(spark, namespace):
    midnight = NOON + 12 * HOUR
    long_session = [
        make_event(f"long {n}", 1, "view", midnight - MINUTE - n * 30 * MINUTE)
        for n in range(60)
    ]
    short_session_event = make_event("short", 2, "view", midnight - MINUTE)
    job = ActivityStore(namespace, FolderStore(namespace.location("store")))
    job.run(make_df(spark, USER_EVENT_SCHEMA, [*long_session, short_session_event]))
    job.run(
        make_df(
            spark,
            USER_EVENT_SCHEMA,
            [make_event(user, user, "view", midnight) for user in (1, 2)],
        )
    )
    expected_daily = [
        ((NOON - DAY).date(), 12, 1, 1, (59 * 30 + 1) * 60_000),
        (NOON.date(), 49, 2, 1, 60_000),
        (midnight.date(), 2, 2, 0, 0),
    ]
    assert_rows(job.dashboard.read(), expected_daily)
