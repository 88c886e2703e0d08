"""Plans for loading, querying and maintaining the stored tables."""

import logging
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    explode_outer,
    lit,
    when,
)

from streamtable.functions.times import utc
from streamtable.jobs import snapshots, user_table
from streamtable.jobs.accounts import AccountLoader
from streamtable.jobs.bulk_insert import BulkInsert
from streamtable.jobs.event_shaping import NORMALIZED_EVENTS, normalize_events
from streamtable.operators.keyed import latest_per_key
from streamtable.operators.records import union_by_name
from streamtable.operators.writes import (
    ROW_TTL,
    get_current_rows,
    get_rows_by_ingest_time,
)
from streamtable.plans.periods import LOG_END, NOW
from streamtable.reports import storage
from streamtable.schemas import DATE_PARTS, POSITION, USER_FIELDS, USER_KEY
from streamtable.sources.catalog import create_table_as
from streamtable.sources.datasets import load
from streamtable.sources.namespaces import Namespace
from streamtable.sources.tables import Table

_log = logging.getLogger(__name__)

_LOOKUP_START = utc(2024, 2, 19, 18)
_LOOKUP_END = utc(2024, 2, 21, 6)
_TIMELINE_FIRST = utc(2024, 2, 13)
_TIMELINE_LAST = LOG_END + ROW_TTL

LIVE_USERS_PER_HOUR_SQL = """
    SELECT timestamp_seconds(floor(unix_seconds(created_at) / 3600) * 3600) AS hour_start,
           gender,
           count(*) AS n_rows,
           count(DISTINCT email) AS n_emails,
           min(expires_at) AS next_expiry
    FROM live_users
    GROUP BY ALL
"""

WRITES_PER_EMAIL_SQL = """
    SELECT email,
           count(DISTINCT msg_partition, msg_offset) AS n_messages,
           count(DISTINCT phone) AS n_phones,
           min(created_at) AS first_created_at,
           max(created_at) AS last_created_at
    FROM user_write_log
    WHERE email IS NOT NULL
    GROUP BY email
"""


def upsert_latest_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table's current rows by keeping the latest write for each key."""
    current_rows = storage.get_rows_with_version_counts(
        load(spark, data_dir, "user_writes")
    )
    return current_rows.select(*USER_KEY, *USER_FIELDS, "written_at", "n_versions")


def upsert_by_ingest_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate an upsert keyed only on ingest time; return retained rows and overwrite counts."""
    return storage.simulate_ingest_time_upsert(load(spark, data_dir, "user_writes"))


def read_day_in_order(
    spark: SparkSession, data_dir: str, day: date = date(2024, 2, 21)
) -> DataFrame:
    """Create the user table and read one daily partition in ingest order."""
    table = _create_user_table(load(spark, data_dir, "user_writes"), "read_day")
    return user_table.read_day(table, day).select(
        "row_no", "created_at", *POSITION, *USER_FIELDS
    )


def lookup_by_created_at(
    spark: SparkSession,
    data_dir: str,
    start: datetime = _LOOKUP_START,
    end: datetime | None = _LOOKUP_END,
) -> DataFrame:
    """Look up stored users by ingest time range, or by exact timestamp if ``end`` is None."""
    writes = load(spark, data_dir, "user_writes")
    projected = writes.select(*USER_KEY, "username", "email", "phone", "written_at")
    return get_rows_by_ingest_time(projected, start, end)


def query_live_users(
    spark: SparkSession,
    data_dir: str,
    sql: str = LIVE_USERS_PER_HOUR_SQL,
    as_of: datetime = LOG_END,
) -> DataFrame:
    """Run SQL against the ``live_users`` view, which excludes superseded and expired rows."""
    writes = load(spark, data_dir, "user_writes")
    return user_table.query_live_rows(writes, sql, as_of, ROW_TTL)


def save_query_as_table(
    spark: SparkSession,
    data_dir: str,
    sql: str = WRITES_PER_EMAIL_SQL,
    table: str = "writes_per_email",
) -> DataFrame:
    """Run SQL against the ``user_write_log`` view and save the full result as a new named table."""
    load(spark, data_dir, "user_writes").createOrReplaceTempView("user_write_log")
    namespace = Namespace.fresh(spark, "saved_queries")
    return create_table_as(
        spark, namespace.sql_name(table), sql, namespace.location(table)
    )


def count_stored_rows(
    spark: SparkSession, data_dir: str, as_of: datetime = LOG_END
) -> DataFrame:
    """Count writes, current rows and live rows per day and in total."""
    return storage.compute_row_counts(load(spark, data_dir, "user_writes"), as_of)


def live_rows_timeline(
    spark: SparkSession,
    data_dir: str,
    first: datetime = _TIMELINE_FIRST,
    last: datetime = _TIMELINE_LAST,
) -> DataFrame:
    """Count live rows at each hour, for storage capacity planning."""
    return storage.build_live_timeline(
        load(spark, data_dir, "user_writes"), first, last
    )


def explain_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each duplicate sign-up as a consumer replay or a producer resend."""
    return storage.classify_duplicates(load(spark, data_dir, "user_writes"))


def purge_expired_users(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = LOG_END,
    lifetime: timedelta = ROW_TTL,
) -> DataFrame:
    """Import the write log, purge superseded and expired rows, and return the remaining rows."""
    table = _create_user_table(load(spark, data_dir, "user_writes"), "purge")
    user_table.purge(table, as_of, lifetime)
    return table.read().select(*USER_KEY, *USER_FIELDS, "written_at")


def snapshot_and_restore_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take nightly snapshots of live rows, restore each to a new table, and return their union."""
    namespace = Namespace.fresh(spark, "snapshots")
    snapshot_table = namespace.table("snapshots", snapshots.SNAPSHOTS)
    snapshots.take_snapshots(snapshot_table, load(spark, data_dir, "user_writes"))
    restored = [snapshot_table.read([])]
    for snapshot_date in snapshots.list_snapshot_dates(snapshot_table):
        table = namespace.table(f"users_{snapshot_date}", user_table.USERS)
        snapshots.restore_snapshot(snapshot_table, snapshot_date, table)
        restored.append(table.read().withColumn("snapshot_date", lit(snapshot_date)))
    return union_by_name(restored).select(
        "snapshot_date", *USER_KEY, *USER_FIELDS, "written_at"
    )


def merge_backlog_into_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge lost and pending messages into the user table, preserving existing corrections."""
    existing = latest_per_key(
        load(spark, data_dir, "user_writes"), POSITION, ["written_at"]
    )
    table = _create_user_table(existing.hint("rebalance", *DATE_PARTS), "merge_backlog")
    version_before = table.version
    user_table.merge_backlog(table, load(spark, data_dir, "user_messages"))
    origin = when(col("version") > version_before, "inserted").otherwise("kept")
    return table.read_with_version().select(
        *POSITION,
        origin.alias("origin"),
        "username",
        "email",
        "phone",
        "created_at",
        *DATE_PARTS,
    )


def backfill_days(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2024, 2, 26),
    last_day: date = date(2024, 2, 29),
) -> DataFrame:
    """Backfill a date range of the user table from the topic, and summarize every partition."""
    existing = get_current_rows(load(spark, data_dir, "user_writes"))
    table = _create_user_table(existing.hint("rebalance", *DATE_PARTS), "backfill")
    user_table.backfill(
        table, load(spark, data_dir, "user_messages"), first_day, last_day
    )
    is_rebuilt = concat_ws("-", *DATE_PARTS).between(
        first_day.isoformat(), last_day.isoformat()
    )
    return (
        table.read()
        .groupBy(*DATE_PARTS)
        .agg(
            is_rebuilt.alias("rebuilt"),
            count("*").alias("n_rows"),
            count_distinct("email").alias("n_emails"),
            F.min("created_at").alias("first_created_at"),
            F.max("created_at").alias("last_created_at"),
        )
    )


def insert_users_bulk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk insert accounts and sign-up forms into one user table, matching columns by name."""
    job = BulkInsert(Namespace.fresh(spark, "bulk_insert"))
    for source, id_col, created_at_col in [
        ("user_accounts", "user_id", "created_at"),
        ("signup_forms", "form_id", "submitted_at"),
    ]:
        rejected = job.insert(
            load(spark, data_dir, source), source, id_col, created_at_col
        )
        if n_rejected := rejected.count():
            _log.warning(
                "%d rows of %s lack a key; see %s",
                n_rejected,
                source,
                job.rejected.path,
            )
    return job.users.read().drop("username", "registered_date", "picture")


def load_unique_accounts(
    spark: SparkSession, data_dir: str, now: datetime = NOW, home: str | None = None
) -> DataFrame:
    """Load accounts with unique-email and length constraints, and return each account's outcome."""
    loader = AccountLoader(Namespace.at(spark, home, "accounts"))
    loader.load(load(spark, data_dir, "user_accounts"), now)
    return loader.outcomes().select(
        "user_id", "outcome", "email", "holder_id", "created_at"
    )


def shape_user_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store flat events with a UUID, string map and epoch time; return them exploded by map entry."""
    table = Namespace.fresh(spark, "shape_events").table("events", NORMALIZED_EVENTS)
    table.append(normalize_events(load(spark, data_dir, "events")))
    entries = explode_outer("event_data").alias("data_key", "data_value")
    return table.read().select("*", entries).drop("event_data")


def _create_user_table(writes: DataFrame, namespace_name: str) -> Table:
    table = Namespace.fresh(writes.sparkSession, namespace_name).table(
        "users", user_table.USERS
    )
    user_table.import_writes(table, writes)
    return table
