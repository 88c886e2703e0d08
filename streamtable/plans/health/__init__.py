"""Plans for monitoring producers, topics, the consumer and supporting services."""

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from streamtable.functions.times import MINUTE
from streamtable.plans.periods import NOW, WEEK_AGO
from streamtable.reports import alerts, delivery, schedules
from streamtable.sources.datasets import load


def find_missing_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List messages that were never written to the table, classified as lost or pending."""
    return delivery.find_unwritten_messages(*_load_messages_and_writes(spark, data_dir))


def find_changed_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """List stored values that differ from the source message and that a backfill would revert."""
    return delivery.find_field_mismatches(*_load_messages_and_writes(spark, data_dir))


def consumer_lag(
    spark: SparkSession, data_dir: str, as_of: datetime = NOW
) -> DataFrame:
    """Report the number of pending messages and the age of the oldest per topic partition."""
    return delivery.compute_consumer_lag(
        *_load_messages_and_writes(spark, data_dir), as_of
    )


def consumer_lag_history(
    spark: SparkSession, data_dir: str, first: datetime = WEEK_AGO, last: datetime = NOW
) -> DataFrame:
    """Reconstruct each partition's hourly backlog to show when the consumer fell behind."""
    return delivery.compute_lag_history(
        *_load_messages_and_writes(spark, data_dir), first, last
    )


def stored_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset ranges missing from the table, and how much of each can be replayed."""
    return delivery.detect_offset_gaps(*_load_messages_and_writes(spark, data_dir))


def topic_throughput_errors(
    spark: SparkSession, data_dir: str, width: timedelta = 5 * MINUTE
) -> DataFrame:
    """Measure the user topic's throughput and error rate per time bucket."""
    return delivery.compute_throughput(load(spark, data_dir, "user_messages"), width)


def event_disorder_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late and out-of-order events per day, to help choose watermark delays."""
    return delivery.count_out_of_order_events(load(spark, data_dir, "user_events"))


def task_run_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily successes, failures, retries and durations for each scheduled producer."""
    return schedules.compute_reliability(load(spark, data_dir, "task_runs"))


def missed_schedule_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """List intervals in which a producer delivered no data, as backfill candidates."""
    return schedules.find_schedule_gaps(load(spark, data_dir, "task_runs"))


def threshold_alerts(
    spark: SparkSession,
    data_dir: str,
    limits: Mapping[str, alerts.Threshold] = alerts.THRESHOLDS,
    hold: timedelta = alerts.MIN_ALERT_DURATION,
) -> DataFrame:
    """List sustained threshold breaches for lag, task queue size, connections and disk usage."""
    return alerts.detect_threshold_breaches(
        load(spark, data_dir, "metric_samples"), limits, hold
    )


def failure_rate_alerts(
    spark: SparkSession, data_dir: str, hold: timedelta = alerts.MIN_ALERT_DURATION
) -> DataFrame:
    """List intervals in which a failure counter's rate stayed above 0.1 per second."""
    return alerts.detect_high_failure_rates(
        load(spark, data_dir, "metric_samples"), hold=hold
    )


def service_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily availability per service and whether it met the 99% target."""
    return alerts.compute_availability(load(spark, data_dir, "metric_samples"))


def _load_messages_and_writes(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "user_messages"), load(spark, data_dir, "user_writes")
