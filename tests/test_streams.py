"""Tests for streaming jobs with late data, restarts and crashes."""

from datetime import datetime, timedelta, timezone
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, when

from streamtable.functions.times import DAY, HOUR, MINUTE
from streamtable.jobs.user_table import USERS
from streamtable.plans import ingest, live
from streamtable.plans.index import get_equivalent_sql
from streamtable.sources.datasets import load, load_stream
from streamtable.sources.tables import Table
from streamtable.streaming.ingest import (
    ENRICHED_EVENTS_SPEC,
    UnifiedIngest,
    enrich_events,
    start_user_ingest,
)
from streamtable.streaming.kpis import LiveKpis
from streamtable.streaming.profiles import LatestProfiles
from streamtable.streaming.runner import start_stream
from streamtable.streaming.sessions import UserSessions
from tests.building import NOON, make_event, make_message, make_user, write_dataset
from tests.comparing import assert_matches_sql, assert_rows, collect_dicts, read_dataset
from tests.crashing import crash_after_write, crash_before_write

SECOND = timedelta(seconds=1)

WRITES_PER_BATCH = {
    ingest.ingest_users_stream: 1,
    ingest.ingest_users_checked_stream: 2,
    ingest.unify_user_topics_stream: 2,
    ingest.ingest_events_stream: 1,
    ingest.enrich_events_stream: 1,
    live.dedupe_users_stream: 2,
    live.latest_profile_stream: 1,
    live.live_kpis_stream: 3,
    live.user_sessions_stream: 2,
    live.signup_activation_stream: 2,
    live.service_down_alerts_stream: 2,
}


@pytest.fixture
def after(spark, tmp_path, namespace):
    """Provide a function that appends rows to a dataset, runs a plan and returns its output."""

    def append_and_run(plan, dataset, *rows):
        write_dataset(tmp_path, dataset, rows)
        return plan(spark, str(tmp_path), home=namespace.path)

    return append_and_run


def run_with_injected_crashes(run_job, writes_per_batch):
    """Crash a job before, then after, its second batch's last write, and rerun it twice."""
    for crash in (crash_before_write(2 * writes_per_batch), crash_after_write(1)):
        with crash, pytest.raises(
            StreamingQueryException, match="crash caused by the test"
        ):
            run_job()
    run_job()
    return run_job()


def test_ingest_with_processing_time_keeps_all_rows(spark, tmp_path, namespace):
    write_dataset(
        tmp_path, "user_messages", [make_message(n, make_user()) for n in range(5)]
    )
    table = namespace.table("users", USERS)
    started_at = datetime.now(timezone.utc)
    source = load_stream(spark, str(tmp_path), "user_messages")
    start_user_ingest(source, table, namespace.checkpoint("users")).awaitTermination()
    rows = collect_dicts(table.read())
    (created_at,) = {row["created_at"] for row in rows}
    assert started_at - SECOND <= created_at <= datetime.now(timezone.utc)
    assert [row["expires_at"] for row in rows] == [created_at + DAY] * 5
    assert table.partitions() == {tuple(created_at.date().isoformat().split("-"))}


def test_ingest_drops_rows_with_null_timestamp(spark, tmp_path, namespace):
    write_dataset(
        tmp_path, "user_messages", [make_message(n, make_user()) for n in range(2)]
    )
    table = namespace.table("users", USERS)
    source = load_stream(spark, tmp_path, "user_messages")
    clock = when(col("msg_offset") == 1, col("msg_timestamp"))
    start_user_ingest(
        source, table, namespace.checkpoint("users"), clock=clock
    ).awaitTermination()
    assert_rows(table.read().select("msg_offset"), [(1,)])


def test_missing_or_invalid_source_raises(spark, tmp_path, namespace):
    with pytest.raises(FileNotFoundError):
        load_stream(spark, tmp_path, "user_messages")

    spark.range(1).write.parquet(f"{tmp_path}/profile_messages.parquet")
    with pytest.raises(ValueError, match="lacks the columns"):
        load_stream(spark, tmp_path, "profile_messages")

    (tmp_path / "user_messages.parquet").mkdir()
    table = namespace.table("users", USERS)
    source = load_stream(spark, tmp_path, "user_messages")
    (tmp_path / "user_messages.parquet" / "part-0.parquet").write_text(
        "not a Parquet file"
    )
    with pytest.raises(StreamingQueryException):
        start_user_ingest(
            source, table, namespace.checkpoint("users")
        ).awaitTermination()


def test_enrich_events_supports_stream_static_join(
    spark, awkward_dir, namespace, as_if_large
):
    table = namespace.table("enriched", ENRICHED_EVENTS_SPEC)
    accounts = load(spark, awkward_dir, "user_accounts")
    enriched = enrich_events(load_stream(spark, awkward_dir, "user_events"), accounts)
    start_stream(
        enriched, table.append, namespace.checkpoint("enriched")
    ).awaitTermination()
    assert_matches_sql(
        table.read(), get_equivalent_sql(ingest.enrich_events_stream), awkward_dir
    )


def test_progress_metrics_account_for_every_message(spark, data_dir):
    messages = read_dataset(data_dir, "user_messages")
    progress = collect_dicts(ingest.ingest_progress_metrics(spark, data_dir))
    n_files = len(load(spark, data_dir, "user_messages").inputFiles())
    assert len({row["batch_id"] for row in progress}) == (n_files if messages else 0)
    assert all(row["rows_read"] == row["rows_written"] for row in progress)
    assert all(row["batch_seconds"] > 0 for row in progress)
    for partition in {row["msg_partition"] for row in [*messages, *progress]}:
        sent = [row for row in messages if row["msg_partition"] == partition]
        metrics = [row for row in progress if row["msg_partition"] == partition]
        assert sum(row["rows_read"] for row in metrics) == len(sent)
        assert sum(r["bytes_read"] for r in metrics) == sum(
            len(r["msg_value"] or "") for r in sent
        )
        assert min(row["first_offset"] for row in metrics) == min(
            row["msg_offset"] for row in sent
        )
        assert max(row["last_offset"] for row in metrics) == max(
            row["msg_offset"] for row in sent
        )


def test_undecodable_messages_preserve_raw_bytes(after, tmp_path, namespace):
    write_dataset(tmp_path, "profile_messages", [make_message(0, "[]")])
    after(
        ingest.unify_user_topics_stream,
        "user_messages",
        make_message(0, b"\xff"),
        make_message(1, {}),
    )
    assert_rows(
        UnifiedIngest(namespace).undecodable.read().select("source_table", "msg_value"),
        [("user_messages", b"\xff"), ("profile_messages", b"[]")],
    )


def test_late_event_merges_two_existing_sessions(after):
    def run_sessions(spark, data_dir, home):
        return live.user_sessions_stream(spark, data_dir, home=home).drop("user_id")

    start = NOON + 11.5 * HOUR
    end = NOON + 12.5 * HOUR
    events = [make_event("a", 1, "view", start), make_event("b", 1, "error", end)]
    assert_rows(
        after(run_sessions, "user_events", *events),
        [(start, start, 1, 0), (end, end, 1, 1)],
    )
    late_event = make_event("c", 1, "view", NOON + 12 * HOUR, arrived=NOON + 90 * DAY)
    assert_rows(
        after(run_sessions, "user_events", late_event, events[1]), [(start, end, 3, 1)]
    )


def test_deduplication_prefers_earlier_message_that_arrives_late(after):
    def send_and_dedupe(offset, minutes):
        message = make_message(offset, {"id": "a"}, NOON + minutes * MINUTE)
        return after(live.dedupe_users_stream, "user_messages", message).select(
            "msg_offset"
        )

    assert_rows(send_and_dedupe(0, minutes=10), [(0,)])
    assert_rows(send_and_dedupe(1, minutes=30), [(0,), (1,)])
    assert_rows(send_and_dedupe(2, minutes=20), [(0,)])
    assert_rows(send_and_dedupe(3, minutes=0), [(3,)])


def test_late_samples_trigger_resolve_and_retract_alert(after):
    def update_alerts(*samples):
        rows = [
            ("db", "up", NOON + second * SECOND, value) for second, value in samples
        ]
        return after(live.service_down_alerts_stream, "metric_samples", *rows).drop(
            "target"
        )

    outage = (NOON, NOON + MINUTE, NOON + MINUTE)
    assert_rows(update_alerts((0, 0), (15, 0), (45, 0), (60, 0)), [])
    assert_rows(update_alerts((30, 0)), [(*outage, None)])
    assert_rows(update_alerts((86_400 * 3, 1)), [(*outage, NOON + 3 * DAY)])
    assert_rows(update_alerts((120, 1)), [(*outage, NOON + 2 * MINUTE)])
    assert_rows(update_alerts((20, None)), [])


def test_activation_counts_purchase_that_arrives_before_signup(after):
    def update_activations(*events):
        activations = after(live.signup_activation_stream, "user_events", *events)
        return activations.select("n_purchases", "first_purchase_at")

    assert_rows(update_activations(make_event("a", 1, "purchase", NOON + DAY)), [])
    assert_rows(
        update_activations(make_event("b", 1, "signup", NOON)), [(1, NOON + DAY)]
    )
    outside_window = make_event("d", 1, "purchase", NOON + DAY + SECOND)
    assert_rows(
        update_activations(make_event("c", 1, "purchase", NOON), outside_window),
        [(2, NOON)],
    )


def test_kpis_quarantine_late_events_with_their_payload(after, namespace):
    late_event = make_event(
        "late", 1, "purchase", NOON, arrived=NOON + HOUR + SECOND, amount="5"
    )
    after(
        live.live_kpis_stream,
        "user_events",
        late_event,
        make_event("on time", 1, "view", NOON),
    )
    kpis = after(live.live_kpis_stream, "user_events", late_event)
    assert_rows(kpis.select("n_events", "revenue"), [(1, 0), (1, 0)])
    quarantined = LiveKpis(namespace).set_aside()
    assert_rows(quarantined.select("event_id", "event_data.amount"), [("late", "5")])


def test_batch_writes_only_changed_sessions(after, namespace):
    events = [make_event(n, 1, "view", NOON + n * HOUR) for n in range(5)]
    after(live.user_sessions_stream, "user_events", *events)
    late_events = [
        make_event("a", 1, "view", NOON + MINUTE),
        make_event("b", 1, "view", NOON + 3 * HOUR - MINUTE),
    ]
    assert after(live.user_sessions_stream, "user_events", *late_events).count() == 5
    table = UserSessions(namespace, "user_sessions").table
    changes = table.read_with_version().filter("version > 1")
    assert_rows(
        changes.select("session_start", "deleted"),
        [(NOON, False), (NOON + 3 * HOUR - MINUTE, False), (NOON + 3 * HOUR, True)],
    )


@pytest.fixture
def folders_read():
    """Provide a function that runs a callable and returns the table directories it scanned."""

    def record_scans(func):
        with mock.patch.object(
            Table, "_scan", autospec=True, side_effect=Table._scan
        ) as scan_spy:
            func()
        return [
            directory for call in scan_spy.call_args_list for directory in call.args[1]
        ]

    return record_scans


def test_ongoing_outage_does_not_scan_old_partitions(after, folders_read):
    def update_alerts(*samples):
        rows = [
            ("db", "up", NOON + second * SECOND, value) for second, value in samples
        ]
        return after(live.service_down_alerts_stream, "metric_samples", *rows).drop(
            "target"
        )

    end = 3 * 86_400
    update_alerts(*[(second, 0) for second in range(0, end, 20)])
    scanned_dirs = folders_read(lambda: update_alerts((end, 0)))
    assert {name.partition("sample_date=")[2] for name in scanned_dirs} == {
        "",
        "2024-02-29",
    }
    last_down_at = NOON + 3 * DAY
    assert_rows(
        update_alerts((end + 15, 1)),
        [(NOON, NOON + MINUTE, last_down_at, last_down_at + 15 * SECOND)],
    )


def test_profile_batch_does_not_scan_existing_data(
    spark, after, tmp_path, namespace, folders_read
):
    after(
        live.latest_profile_stream,
        "user_messages",
        make_message(0, make_user(phone="newer")),
    )
    write_dataset(
        tmp_path,
        "user_messages",
        [make_message(1, make_user(phone="older"), NOON - DAY)],
    )
    profiles = LatestProfiles(spark, namespace.location("latest_profiles"))
    source = load_stream(spark, tmp_path, "user_messages")
    checkpoint = namespace.checkpoint("latest_profiles")
    assert not folders_read(
        lambda: profiles.start(source, checkpoint).awaitTermination()
    )
    for _ in range(2):
        totals = profiles.read().select("phone", "first_seen_at", "n_messages")
        assert_rows(totals, [("newer", NOON - DAY, 2)])
        profiles.compact()


def test_progress_metrics_resume_in_same_namespace(after):
    after(
        ingest.ingest_progress_metrics,
        "user_messages",
        make_message(0, {}),
        make_message(1, {}),
    )
    progress = after(
        ingest.ingest_progress_metrics, "user_messages", make_message(2, {})
    )
    assert_rows(progress.select("batch_id", "rows_written"), [(0, 2), (1, 1)])


def test_dashboard_refresh_resumes_in_same_namespace(
    spark, tmp_path_factory, namespace
):
    for load_no in (1, 2, 2):
        data_dir = tmp_path_factory.mktemp("load")
        write_dataset(
            data_dir, "user_events", [make_event(load_no, load_no, "view", NOON)]
        )
        summary = live.refresh_dashboard_incrementally(
            spark, data_dir, [], namespace.path, load_no
        )
    assert_rows(summary.select("n_events", "n_users", "refreshed_by"), [(2, 2, 2)])
