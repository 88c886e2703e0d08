"""Hourly traffic forecast: a weekly trend with multiplicative weekday and hour seasonality."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    avg,
    col,
    floor,
    greatest,
    least,
    lit,
    median,
    try_divide,
    when,
    zeroifnull,
)

from streamtable.functions.numbers import floor_div
from streamtable.functions.times import HOUR, period_index_of, period_start
from streamtable.reports.activity import HOURS_PER_WEEK, count_hourly_events

# Clip history to within this factor of the hour-of-week median to dampen spikes and outages.
_MAX_DEVIATION = 3


def forecast_week(
    raw_events: DataFrame, week_start: datetime, history_weeks: int
) -> DataFrame:
    """Return forecast and actual event counts for each hour of the week from ``week_start``.

    The model is fitted on the preceding ``history_weeks`` only. Events are aggregated by hour
    first, so the model itself processes 168 rows per week.
    """
    if history_weeks < 1:
        raise ValueError("a forecast needs at least one week of history")
    start = period_index_of(week_start, HOUR)
    hours = range(start - history_weeks * HOURS_PER_WEEK, start + HOURS_PER_WEEK)
    hour = col("hour_no") - hours.start
    observed = when(col("hour_no") < start, col("n_events"))
    baseline = median(observed).over(Window.partitionBy(hour % HOURS_PER_WEEK))
    low = floor(col("usual") / _MAX_DEVIATION)
    high = (col("usual") + 1) * _MAX_DEVIATION
    clipped = when(observed.isNotNull(), least(greatest(observed, low), high))
    history = count_hourly_events(raw_events, hours).withColumn("usual", baseline)
    history = history.withColumn("learned", clipped)

    def mean(value: Column, *partition_cols: Column) -> Column:
        return avg(value).over(Window.partitionBy(*partition_cols))

    target = col("learned")
    # Center the week index on the history so the least-squares fit needs only means.
    week = floor_div(hour, HOURS_PER_WEEK) - (history_weeks - 1) / 2
    slope = zeroifnull(
        try_divide(mean(week * target), lit((history_weeks**2 - 1) / 12))
    )
    level = mean(target) + slope * week
    weekday_factor = try_divide(mean(target, floor_div(hour, 24) % 7), mean(target))
    hour_factor = try_divide(mean(target, hour % 24), mean(target))
    forecast = greatest(level * weekday_factor * hour_factor, lit(0.0))
    return (
        history.withColumn("forecast_events", forecast)
        .filter(col("hour_no") >= start)
        .select(
            period_start(col("hour_no"), HOUR).alias("hour_start"),
            col("n_events").alias("actual_events"),
            "forecast_events",
        )
    )
