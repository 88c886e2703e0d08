"""Alert rules for health metrics. Alerts are returned as rows; no notifications are sent."""

from collections.abc import Mapping
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnan,
    isnotnull,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from streamtable.functions.times import MINUTE, to_micros, micros_between, utc_date
from streamtable.operators.ordered import (
    OrderedGroups,
    differs_from_previous,
    min_after,
    previous,
)
from streamtable.operators.sequences import label_runs, with_rolling_sum


class Threshold(NamedTuple):
    """An alert threshold, breached by readings above ``value`` (or equal to it if ``inclusive``)."""

    value: float
    inclusive: bool = False


# Per-metric thresholds at which a service needs more capacity.
THRESHOLDS = {
    "lag_seconds": Threshold(30),
    "queued_tasks": Threshold(1000, inclusive=True),
    "connections_pct": Threshold(80),
    "disk_pct": Threshold(80),
}
MAX_FAILURES_PER_SECOND = 0.1
RATE_WINDOW = 5 * MINUTE
MIN_ALERT_DURATION = 5 * MINUTE
AVAILABILITY_TARGET = 0.99

# The sampling interval is about 15 seconds, so a longer gap indicates a missed sample.
MAX_SAMPLE_GAP = timedelta(seconds=20)

_SERIES_KEY = ["target", "metric"]


def detect_threshold_breaches(
    samples: DataFrame,
    thresholds: Mapping[str, Threshold] = THRESHOLDS,
    hold: timedelta = MIN_ALERT_DURATION,
) -> DataFrame:
    """Return one alert per continuous threshold breach lasting at least ``hold``."""
    reading = col("reading")
    is_breach = lit(False)
    for metric, threshold in thresholds.items():
        is_over = (
            reading >= threshold.value
            if threshold.inclusive
            else reading > threshold.value
        )
        is_breach |= (col("metric") == metric) & is_over
    series = _group_into_series(samples.filter(col("metric").isin(list(thresholds))))
    runs = _aggregate_breach_runs(
        series, is_breach & ~isnan(reading), hold, peak=F.max(reading)
    )
    return runs.filter(isnotnull("fired_at"))


def detect_high_failure_rates(
    samples: DataFrame,
    max_rate: float = MAX_FAILURES_PER_SECOND,
    window: timedelta = RATE_WINDOW,
    hold: timedelta = MIN_ALERT_DURATION,
) -> DataFrame:
    """Return one alert per run of failure rates above ``max_rate`` lasting at least ``hold``.

    The rate is computed over the trailing ``window``. A decrease is treated as a counter reset,
    so the new reading is used as the increase.
    """
    reading = col("reading")
    prev_reading = col("before")
    counters = samples.filter(
        (col("metric") == "failure_count") & (F.abs(reading) < float("inf"))
    )
    series = _group_into_series(counters).scan(
        before=previous("reading"), is_first=differs_from_previous("sampled_at")
    )
    increase = zeroifnull(
        when(reading < prev_reading, reading).otherwise(reading - prev_reading)
    )
    deduplicated = series.rows.filter("is_first")
    increases = deduplicated.select(
        *_SERIES_KEY, "sampled_at", increase.alias("increase")
    )
    summed = with_rolling_sum(
        increases, _SERIES_KEY, "sampled_at", "increase", window, "failures"
    )
    rate = col("failures") / window.total_seconds()
    runs = _aggregate_breach_runs(
        series.with_rows(summed), rate > max_rate, hold, peak_rate=F.max(rate)
    )
    return runs.filter(isnotnull("fired_at")).drop("metric")


def detect_outages(samples: DataFrame, hold: timedelta = MINUTE) -> DataFrame:
    """Return one row per run of ``up`` = 0, with the time of the next 1 as ``recovered_at``.

    ``fired_at`` is null for an outage shorter than ``hold``.
    """
    series = _group_into_series(samples.filter(col("metric") == "up")).scan(
        next_up_at=min_after(when(col("reading") == 1, col("sampled_at")))
    )
    runs = _aggregate_breach_runs(
        series, col("reading") == 0, hold, recovered_at=F.min("next_up_at")
    )
    return runs.drop("metric")


def compute_availability(
    samples: DataFrame, sla_target: float = AVAILABILITY_TARGET
) -> DataFrame:
    """Compute daily availability per service: the share of 0/1 ``up`` readings that equal 1."""
    readings = samples.filter(col("metric") == "up").distinct()
    n_up, n_down = (count_if(col("reading") == value) for value in (1, 0))
    availability = try_divide(n_up, n_up + n_down)
    return readings.groupBy("target", utc_date("sampled_at").alias("sample_date")).agg(
        n_up.alias("n_up"),
        n_down.alias("n_down"),
        (count("*") - n_up - n_down).alias("n_unknown"),
        availability.alias("up_share"),
        (availability >= sla_target).alias("sla_met"),
    )


def _group_into_series(samples: DataFrame) -> OrderedGroups:
    # Duplicate samples neither extend nor split a run.
    readings = samples.select(*_SERIES_KEY, "sampled_at", "reading")
    return OrderedGroups.of_copies(readings, _SERIES_KEY, ["sampled_at"])


def _aggregate_breach_runs(
    series: OrderedGroups, is_breach: Column, hold: timedelta, **aggregations: Column
) -> DataFrame:
    meets_min_duration = micros_between("started_at", "sampled_at") >= to_micros(hold)
    return (
        label_runs(series, is_breach, MAX_SAMPLE_GAP)
        .groupBy(*_SERIES_KEY, "started_at")
        .agg(
            F.min(when(meets_min_duration, col("sampled_at"))).alias("fired_at"),
            F.max("sampled_at").alias("last_at"),
            *[expr.alias(name) for name, expr in aggregations.items()],
        )
    )
