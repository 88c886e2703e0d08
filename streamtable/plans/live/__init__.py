"""Plans for incrementally maintained tables."""

import uuid
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from streamtable.functions.times import DAY, utc
from streamtable.jobs.activity_store import ActivityStore
from streamtable.jobs.dashboard import DailyActivity
from streamtable.operators.records import union_by_name
from streamtable.schemas import POSITION
from streamtable.sources.connectors import FolderStore
from streamtable.sources.datasets import load, load_stream
from streamtable.sources.files import Folder
from streamtable.sources.namespaces import Namespace
from streamtable.sources.replay import split_by_arrival, stream_in_batches
from streamtable.streaming.activation import SignupActivation
from streamtable.streaming.kpis import LiveKpis
from streamtable.streaming.outages import OutageAlerts
from streamtable.streaming.profiles import LatestProfiles
from streamtable.streaming.sessions import (
    DEDUP_WINDOW,
    LiveSessions,
    MessageDeduplicator,
)

_LOAD_CUTOFFS = (utc(2024, 2, 1), utc(2024, 2, 26))


def dedupe_users_stream(
    spark: SparkSession,
    data_dir: str,
    delay: timedelta = DEDUP_WINDOW,
    home: str | None = None,
) -> DataFrame:
    """Drop duplicate user records that arrive within ``delay`` of an earlier delivery."""
    job = MessageDeduplicator(Namespace.at(spark, home, "dedupe_users"), delay)
    job.start(load_stream(spark, data_dir, "user_messages")).awaitTermination()
    return job.read().drop("msg_value")


def latest_profile_stream(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Upsert the latest profile per email; a late-arriving message never overwrites a newer one."""
    namespace = Namespace.at(spark, home, "latest_profiles")
    profiles = LatestProfiles(spark, namespace.location("latest_profiles"))
    source = load_stream(spark, data_dir, "user_messages")
    profiles.start(source, namespace.checkpoint("latest_profiles")).awaitTermination()
    return profiles.read().drop(*POSITION)


def live_kpis_stream(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Maintain event counts, error counts and revenue over sliding windows.

    Events outside the accepted time range are quarantined.
    """
    job = LiveKpis(Namespace.at(spark, home, "live_kpis"))
    job.start(load_stream(spark, data_dir, "user_events")).awaitTermination()
    return job.kpis.read()


def user_sessions_stream(
    spark: SparkSession, data_dir: str, batches: int = 3, home: str | None = None
) -> DataFrame:
    """Maintain the session table across micro-batches, correcting sessions for late events."""
    namespace = Namespace.at(spark, home, "live_sessions")
    dataset = Folder(spark, f"{data_dir}/user_events.parquet")
    if dataset.is_file():
        events = load(spark, data_dir, "user_events").drop("event_data")
        landing_dir = namespace.location(
            f"deliveries/{uuid.uuid5(uuid.NAMESPACE_URL, dataset.path)}"
        )
        source = stream_in_batches(events, "created_at", batches, landing_dir)
    else:
        source = load_stream(spark, data_dir, "user_events", batches)
    job = LiveSessions(namespace)
    job.start(source).awaitTermination()
    return job.read()


def signup_activation_stream(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Join the sign-up and purchase streams to identify new users who purchase within a day."""
    job = SignupActivation(Namespace.at(spark, home, "activation"))
    job.start(
        signups=load_stream(spark, data_dir, "user_events"),
        purchases=load_stream(spark, data_dir, "user_events"),
    ).awaitTermination()
    return job.read()


def service_down_alerts_stream(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Record an alert when a service has been down for a minute, and record its recovery."""
    job = OutageAlerts(Namespace.at(spark, home, "outages"))
    job.start(load_stream(spark, data_dir, "metric_samples")).awaitTermination()
    return job.read()


def refresh_dashboard_incrementally(
    spark: SparkSession,
    data_dir: str,
    cuts: Sequence[datetime] = _LOAD_CUTOFFS,
    home: str | None = None,
    first_load: int = 1,
) -> DataFrame:
    """Refresh the daily activity summary in incremental loads, split by arrival time at ``cuts``.

    Load numbers already recorded in ``home`` are skipped, so set ``first_load`` to continue the
    numbering when loading new data.
    """
    job = DailyActivity(Namespace.at(spark, home, "dashboard"))
    loads = split_by_arrival(load(spark, data_dir, "user_events"), "created_at", cuts)
    for load_no, events in enumerate(loads, start=first_load):
        job.refresh(load_no, events)
    return job.summary.read()


def maintain_activity_store(
    spark: SparkSession,
    data_dir: str,
    cut: datetime = _LOAD_CUTOFFS[-1],
    overlap: timedelta = DAY,
) -> DataFrame:
    """Update events, sessions and the dashboard in two runs with overlapping input.

    The result contains a snapshot of the dashboard after each run.
    """
    namespace = Namespace.fresh(spark, "activity_store")
    events = load(spark, data_dir, "user_events")
    snapshots = []
    first_batch, _ = split_by_arrival(events, "created_at", [cut])
    _, second_batch = split_by_arrival(events, "created_at", [cut - overlap])
    for run_no, batch in enumerate([first_batch, second_batch], start=1):
        job = ActivityStore(namespace, FolderStore(namespace.location("store")))
        job.run(batch)
        snapshots.append(job.dashboard.read().select(lit(run_no).alias("run_no"), "*"))
    return union_by_name(snapshots)
