"""Plans for sketch-based approximations and machine learning models."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from streamtable.jobs.dashboard import ActiveUserSketches
from streamtable.models.inactivity import predict_inactivity
from streamtable.models.segments import segment_users
from streamtable.models.traffic import forecast_week
from streamtable.plans.periods import TWO_WEEKS_AGO, WEEK_AGO
from streamtable.reports import delivery
from streamtable.sources.datasets import load
from streamtable.sources.namespaces import Namespace


def approx_active_users(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Estimate daily, weekly and monthly active users from compact, persisted daily sketches."""
    job = ActiveUserSketches(Namespace.at(spark, home, "active_users"))
    job.add(load(spark, data_dir, "user_events"))
    return job.estimates()


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail event delivery latency for each day."""
    return delivery.estimate_latency_percentiles(load(spark, data_dir, "user_events"))


def approx_hot_keys(
    spark: SparkSession, data_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Find heavy hitters: users and pages with enough traffic to cause partition skew."""
    return delivery.find_heavy_hitters(load(spark, data_dir, "user_events"), min_share)


def predict_inactive_users(
    spark: SparkSession, data_dir: str, cutoff: datetime = TWO_WEEKS_AGO
) -> DataFrame:
    """Predict which recently active users will be inactive for the two weeks from ``cutoff``."""
    return predict_inactivity(load(spark, data_dir, "user_events"), cutoff)


def segment_users_by_activity(
    spark: SparkSession, data_dir: str, n_segments: int = 4
) -> DataFrame:
    """Cluster users into segments by their activity mix."""
    return segment_users(load(spark, data_dir, "user_events"), n_segments)


def forecast_hourly_traffic(
    spark: SparkSession,
    data_dir: str,
    week_start: datetime = WEEK_AGO,
    history_weeks: int = 9,
) -> DataFrame:
    """Forecast a week of hourly event counts from the preceding weeks, for capacity planning."""
    return forecast_week(
        load(spark, data_dir, "user_events"), week_start, history_weeks
    )
