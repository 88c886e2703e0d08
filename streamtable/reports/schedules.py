"""Reliability reports for scheduled producers, derived from their run attempts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, max_by, struct, try_divide, when

from streamtable.functions.times import (
    MINUTE,
    period_index,
    period_start,
    seconds_between,
    utc_date,
)
from streamtable.operators.sequences import find_gaps


def compute_reliability(attempts: DataFrame) -> DataFrame:
    """Summarize runs per workflow and day: last-attempt outcomes, retries and durations."""
    elapsed_seconds = seconds_between("started_at", "ended_at")
    duration = when(elapsed_seconds >= 0, elapsed_seconds)
    runs = attempts.groupBy("workflow", "scheduled_at").agg(
        max_by("run_state", struct("try_number", "attempt_id")).alias("outcome"),
        count("*").alias("n_attempts"),
        count(duration).alias("n_timed"),
        F.sum(duration).alias("total_seconds"),
        F.max(duration).alias("max_seconds"),
    )
    n_success, n_failed = (
        count_if(col("outcome") == state) for state in ("success", "failed")
    )
    return runs.groupBy("workflow", utc_date("scheduled_at").alias("run_date")).agg(
        count("*").alias("n_runs"),
        n_success.alias("n_success"),
        n_failed.alias("n_failed"),
        count_if(col("n_attempts") > 1).alias("n_retried"),
        try_divide(n_failed, n_success + n_failed).alias("failure_rate"),
        try_divide(F.sum("total_seconds"), F.sum("n_timed")).alias("mean_seconds"),
        F.max("max_seconds").alias("max_seconds"),
    )


def find_schedule_gaps(attempts: DataFrame) -> DataFrame:
    """Find minute ranges with no successful run between each workflow's first and last attempt."""
    minute_index = period_index("scheduled_at", MINUTE)
    return find_gaps(
        attempts, ["workflow"], minute_index, col("run_state") == "success"
    ).select(
        "workflow",
        period_start(col("first"), MINUTE).alias("first_minute"),
        period_start(col("last"), MINUTE).alias("last_minute"),
        (col("last") - col("first") + 1).alias("n_minutes"),
        col("n_present").alias("n_attempted"),
    )
