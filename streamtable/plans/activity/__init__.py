"""Plans for user activity analytics based on event data."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from streamtable.operators.events import SESSION_GAP
from streamtable.plans.periods import LAST_HOUR, TEN_WEEKS_AGO
from streamtable.reports import activity, journeys
from streamtable.sources.datasets import load
from streamtable.sources.namespaces import Namespace
from streamtable.sources.tables import TableSpec


def activity_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and active users per day and event type, with the day-over-day change."""
    return activity.compute_daily_trends(load(spark, data_dir, "user_events"))


def activity_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate user activity by weekday and hour."""
    return activity.compute_weekly_pattern(load(spark, data_dir, "user_events"))


def active_users_rolling(
    spark: SparkSession,
    data_dir: str,
    first: datetime = TEN_WEEKS_AGO,
    last: datetime = LAST_HOUR,
) -> DataFrame:
    """Compute exact rolling daily, weekly and monthly active user counts for each day."""
    return activity.count_rolling_active_users(
        load(spark, data_dir, "user_events"), first, last
    )


def traffic_anomalies(
    spark: SparkSession,
    data_dir: str,
    first: datetime = TEN_WEEKS_AGO,
    last: datetime = LAST_HOUR,
) -> DataFrame:
    """Flag hours whose event count is far from the baseline for that weekday and hour."""
    return activity.detect_anomalies(load(spark, data_dir, "user_events"), first, last)


def user_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize activity and spending for each user with an account or an event."""
    events = load(spark, data_dir, "user_events")
    return activity.summarize_user_activity(
        events, load(spark, data_dir, "user_accounts")
    )


def event_attribute_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the attribute map per event type, with each key's frequency and most common value."""
    return activity.profile_attributes(load(spark, data_dir, "user_events"))


def user_sessions(
    spark: SparkSession, data_dir: str, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Build the session table, starting a new session after user inactivity longer than ``gap``."""
    sessions = journeys.sessions(load(spark, data_dir, "user_events"), gap)
    spec = TableSpec(dict(sessions.dtypes), key=("user_id", "session_no"))
    return (
        Namespace.fresh(spark, "sessions")
        .table("user_sessions", spec)
        .append(sessions)
        .read()
    )


def session_kpis(
    spark: SparkSession, data_dir: str, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Report sessions, bounces, conversions and typical session length per day and device."""
    return journeys.summarize_sessions(load(spark, data_dir, "user_events"), gap)


def event_transitions(
    spark: SparkSession, data_dir: str, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Report transitions between event types within sessions, and the time between the events."""
    return journeys.compute_transitions(load(spark, data_dir, "user_events"), gap)


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sign-up, view, cart and purchase funnel by sign-up week."""
    return journeys.compute_funnel(load(spark, data_dir, "user_events"))


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention by week for each weekly cohort of new accounts."""
    events = load(spark, data_dir, "user_events")
    return journeys.retention(events, load(spark, data_dir, "user_accounts"))
