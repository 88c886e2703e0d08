"""Test that batch jobs are idempotent and modify only the affected data."""

from datetime import date, timedelta

import pytest

from streamtable.functions.times import DAY, HOUR
from streamtable.jobs import snapshots, user_table
from streamtable.jobs.accounts import AccountLoader
from streamtable.jobs.bulk_insert import BulkInsert
from streamtable.jobs.dashboard import DailyActivity
from streamtable.jobs.message_audit import AUDIT, audit_messages
from streamtable.schemas import (
    ACCOUNT_SCHEMA,
    MESSAGE_SCHEMA,
    USER_EVENT_SCHEMA,
    USER_WRITE_SCHEMA,
)
from tests.building import NOON, make_event, make_df, make_message, make_user, write
from tests.comparing import assert_rows, list_data_files
from tests.crashing import InjectedCrash, crash_before_write

MICROSECOND = timedelta(microseconds=1)


@pytest.fixture
def users_with(spark, namespace):
    def populate_table(*writes, lifetime=DAY):
        table = namespace.table("users", user_table.USERS)
        user_table.import_writes(
            table, make_df(spark, USER_WRITE_SCHEMA, writes), lifetime
        )
        return table

    return populate_table


def list_day_partition_files(table, day):
    return {
        path for path in list_data_files(table.path) if path.parent.name == f"day={day}"
    }


def test_purge_leaves_only_live_rows_on_disk_after_crash_and_retry(spark, users_with):
    table = users_with(
        write(0, NOON - 5 * DAY, phone="expired with its day"),
        write(1, NOON - 3 * DAY, phone="superseded"),
        write(1, NOON - 3 * DAY, written_at=NOON, phone=None),
        write(2, NOON - DAY, phone="expires just now"),
        *[write(3, NOON - DAY + MICROSECOND, phone="just alive")] * 2,
    )
    with crash_before_write(1), pytest.raises(InjectedCrash):
        user_table.purge(table, NOON)
    assert table.read().count() == 6

    files_before = list_data_files(table.path)
    for _ in range(2):
        assert user_table.purge(table, NOON) == []
        rewritten_df = spark.read.parquet(
            *map(str, list_data_files(table.path) - files_before)
        )
        assert_rows(
            rewritten_df.select("msg_offset", "phone"), [(1, None), (3, "just alive")]
        )
    assert table.partitions() == {("2024", "02", "23"), ("2024", "02", "25")}
    assert not list_day_partition_files(table, "21")


def test_purge_rewrites_only_partially_expired_partitions_and_rerun_is_noop(users_with):
    table = users_with(
        write(0, NOON - 5 * DAY),
        write(1, NOON - DAY),
        write(2, NOON - DAY + HOUR),
        write(3, NOON),
    )
    unaffected_files = list_day_partition_files(table, "26")
    user_table.purge(table, NOON)
    assert list_day_partition_files(table, "26") == unaffected_files
    assert_rows(table.read().select("msg_offset"), [(2,), (3,)])
    state_after_purge = table.version, list_data_files(table.path)
    user_table.purge(table, NOON)
    assert (table.version, list_data_files(table.path)) == state_after_purge


def test_expired_update_supersedes_older_write_with_longer_ttl(users_with):
    users_with(write(0, phone="old"), write(1), lifetime=9 * DAY)
    table = users_with(write(0, written_at=NOON + HOUR, phone="new"), lifetime=HOUR)
    sql = "SELECT msg_offset FROM live_users"
    assert_rows(user_table.query_live_rows(table.read(), sql, NOON + DAY), [(1,)])


def test_day_and_time_range_reads_prune_partitions(users_with):
    table = users_with(*[write(n, NOON + n * DAY) for n in range(6)])
    cases = [
        (user_table.read_day(table, date(2024, 2, 27)), [1], {"27"}),
        (user_table.read_day(table, date(2024, 1, 27)), [], set()),
        (user_table.read_created_between(table, NOON + DAY), [1], {"27"}),
        (
            user_table.read_created_between(table, NOON + 3 * DAY, NOON + 4 * DAY),
            [3],
            {"29", "01"},
        ),
    ]
    for df, offsets, days in cases:
        assert_rows(df.select("msg_offset"), zip(offsets))
        assert {path.split("day=")[1][:2] for path in df.inputFiles()} == days


def test_backfill_overwrites_only_partitions_in_range(spark, users_with):
    table = users_with(*[write(n, NOON + n * DAY, email="stored") for n in range(3)])
    unaffected_files = list_day_partition_files(table, "26")
    replayed_messages = [
        make_message(7 + n, make_user(email="replayed"), NOON + n * DAY)
        for n in range(2)
    ]
    for _ in range(2):
        user_table.backfill(
            table,
            make_df(spark, MESSAGE_SCHEMA, replayed_messages),
            date(2024, 2, 27),
            date(2024, 2, 28),
        )
        assert_rows(
            table.read().select("day", "email"), [("26", "stored"), ("27", "replayed")]
        )
    assert list_day_partition_files(table, "26") == unaffected_files


def test_merge_backlog_is_idempotent_and_preserves_corrections(spark, users_with):
    table = users_with(write(0, NOON - DAY, phone="corrected"))
    unaffected_files = list_data_files(table.path)
    messages_df = make_df(
        spark,
        MESSAGE_SCHEMA,
        [make_message(n, make_user(phone="as sent")) for n in range(2)],
    )
    with crash_before_write(1), pytest.raises(InjectedCrash):
        user_table.merge_backlog(table, messages_df)
    for _ in range(2):
        user_table.merge_backlog(table, messages_df)
    assert_rows(
        table.read().select("msg_offset", "phone"), [(0, "corrected"), (1, "as sent")]
    )
    assert list_day_partition_files(table, "25") == unaffected_files


def test_nightly_snapshots_are_appended_and_restored_individually(
    namespace, users_with
):
    backup_table = namespace.table("backup", snapshots.SNAPSHOTS)
    snapshot_date = date(2024, 2, 27)
    midnight = NOON + 12 * HOUR
    table = users_with(
        write(0, phone="first"), write(1, midnight - DAY), write(2, midnight)
    )
    snapshots.take_snapshots(backup_table, table.read(), through=snapshot_date)
    files_before = list_data_files(backup_table.path)
    table = users_with(write(0, written_at=midnight + MICROSECOND, phone="second"))
    for _ in range(2):
        snapshots.take_snapshots(backup_table, table.read())
    assert {
        path.parent.name for path in list_data_files(backup_table.path) ^ files_before
    } == {"snapshot_date=2024-02-28"}
    restored_table = namespace.table("restored", user_table.USERS)
    with pytest.raises(ValueError, match="no snapshot"):
        snapshots.restore_snapshot(backup_table, date(2024, 1, 1), restored_table)
    snapshots.restore_snapshot(backup_table, snapshot_date, restored_table)
    restored_df = restored_table.read().select("msg_offset", "phone", "written_at")
    assert_rows(restored_df, [(0, "first", NOON), (2, None, midnight)])
    with pytest.raises(ValueError, match="already"):
        snapshots.restore_snapshot(backup_table, snapshot_date, restored_table)


def test_account_loader_deduplicates_emails_keeping_first_loaded(spark, namespace):
    def make_accounts_df(*rows):
        columns = ["user_id", "email", "phone"]
        return make_df(spark, ACCOUNT_SCHEMA, [dict(zip(columns, row)) for row in rows])

    initial_df = make_accounts_df((4, "a", "0" * 21), (5, "a"), (6, "a"), (7, None))
    with crash_before_write(2), pytest.raises(InjectedCrash):
        AccountLoader(namespace).load(initial_df, NOON)
    loader = AccountLoader(namespace)
    for batch_df in (
        initial_df,
        make_accounts_df((1, "a"), (2, "A"), (3, None)),
        initial_df,
    ):
        loader.load(batch_df, NOON)
    assert_rows(
        loader.outcomes().select("user_id", "outcome", "holder_id"),
        [
            *[(user_id, "loaded", None) for user_id in (2, 3, 5, 7)],
            *[(user_id, "duplicate_email", 5) for user_id in (1, 6)],
            (4, "too_long", None),
        ],
    )


def test_bulk_insert_reports_rows_with_null_keys(spark, namespace):
    job = BulkInsert(namespace)
    rows = [(1, NOON, 42, "x"), (2, None, 43, "y"), (None, NOON, 44, "z")]
    records_df = make_df(
        spark, "id int, at timestamp, post_code int, unknown string", rows
    )
    assert_rows(
        job.insert(records_df, "forms", "id", "at").select("post_code"),
        [("43",), ("44",)],
    )
    assert_rows(
        job.users.read().select("source_id", "post_code", "email"), [(1, "42", None)]
    )


def test_audit_stores_payload_only_for_rejected_messages(spark, namespace):
    audit_table = namespace.table("audit", AUDIT)
    payloads = [make_user(), b"\xff", "{}"]
    audit_messages(
        audit_table,
        make_df(
            spark, MESSAGE_SCHEMA, [make_message(*item) for item in enumerate(payloads)]
        ),
    )
    assert_rows(
        audit_table.read().select("status", "msg_value"),
        [("ok", None), ("malformed", b"\xff"), ("missing_field", b"{}")],
    )


def test_dashboard_refresh_rewrites_only_affected_partitions(spark, namespace):
    initial_df = make_df(
        spark,
        USER_EVENT_SCHEMA,
        [make_event(n, 1, "view", NOON + n * DAY) for n in range(2)],
    )
    late_df = make_df(
        spark,
        USER_EVENT_SCHEMA,
        [make_event(n + 2, n, "view", NOON, NOON + 9 * DAY) for n in (1, 2)],
    )
    job = DailyActivity(namespace)
    with pytest.raises(ValueError, match="load 1 must come before"):
        job.refresh(2, late_df)
    job.refresh(1, initial_df)
    unaffected_files = job.summary.read([("2024-02-27",)]).inputFiles()
    with crash_before_write(2), pytest.raises(InjectedCrash):
        job.refresh(2, late_df)

    job = DailyActivity(namespace)
    assert job.loads_done == 1
    for load_no, batch_df in [(2, late_df), (2, late_df), (1, initial_df)]:
        job.refresh(load_no, batch_df)
    assert_rows(
        job.summary.read().drop("event_type"),
        [(date(2024, 2, 26), 3, 2, 2), (date(2024, 2, 27), 1, 1, 1)],
    )
    assert job.summary.read([("2024-02-27",)]).inputFiles() == unaffected_files
