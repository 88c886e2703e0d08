"""User activity reports. Events delivered more than once are counted only once."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_from_unix_date,
    greatest,
    isnotnull,
    lead,
    least,
    lit,
    map_entries,
    median,
    min_by,
    pmod,
    posexplode_outer,
    sort_array,
    struct,
    try_divide,
    unix_date,
    weekday,
    when,
    zeroifnull,
)

from streamtable.functions.numbers import MONEY
from streamtable.functions.times import (
    DAY,
    HOUR,
    WEEK,
    period_index,
    period_start,
    utc_date,
)
from streamtable.operators.calendars import (
    explode_periods,
    period_range,
    totals_per_period,
)
from streamtable.operators.events import (
    in_periods,
    is_event_type,
    deduplicate_events,
    purchase_amount,
    filter_valid_events,
    with_event_time,
)
from streamtable.operators.joins import with_group_total

HOURS_PER_WEEK = WEEK // HOUR

_ROLLING_DAYS = {"users_1d": 1, "users_7d": 7, "users_30d": 30}


def compute_daily_trends(deliveries: DataFrame) -> DataFrame:
    """Count events and users per day and event type, with the change from the prior calendar day."""
    daily_counts = (
        deduplicate_events(
            filter_valid_events(deliveries), "event_date", "event_type", "user_id"
        )
        .groupBy("event_date", "event_type")
        .agg(count("*").alias("n_events"), count_distinct("user_id").alias("n_users"))
    )
    date_window = Window.partitionBy("event_type").orderBy(unix_date("event_date"))
    previous_day_count = zeroifnull(
        F.sum("n_events").over(date_window.rangeBetween(-1, -1))
    )
    change = col("n_events") - previous_day_count
    return daily_counts.withColumns(
        {
            "events_change": change,
            "change_ratio": try_divide(change, previous_day_count),
        }
    )


def compute_weekly_pattern(deliveries: DataFrame) -> DataFrame:
    """Count events and users for each of the 168 hours of the week. Weekday 0 is Monday."""
    hour_of_week = 24 * weekday("event_date") + pmod(
        period_index("event_time", HOUR), lit(24)
    )
    counts = (
        deduplicate_events(
            filter_valid_events(deliveries), hour_of_week.alias("hour"), "user_id"
        )
        .groupBy("hour")
        .agg(count("*").alias("n_events"), count_distinct("user_id").alias("n_users"))
    )
    zero_filled = totals_per_period(
        counts, "hour", range(HOURS_PER_WEEK), ["n_events", "n_users"]
    )
    return zero_filled.select(
        (col("hour") / 24).cast("int").alias("weekday_no"),
        (col("hour") % 24).cast("int").alias("hour_of_day"),
        "n_events",
        "n_users",
        try_divide("n_events", F.sum("n_events").over(Window.partitionBy())).alias(
            "share"
        ),
    )


def count_rolling_active_users(
    deliveries: DataFrame, first: datetime, last: datetime
) -> DataFrame:
    """Compute exact rolling 1-, 7- and 30-day active user counts for each day in a period.

    Each user is attributed to their most recent active day, over an interval that lasts until their
    next one. Intervals are aggregated before being exploded into days, avoiding a 30x fan-out per user.
    """
    days = period_range(first, last, DAY)
    max_lookback = max(_ROLLING_DAYS.values())
    in_lookback_range = in_periods(range(days.start - max_lookback + 1, days.stop), DAY)
    active_days = (
        filter_valid_events(deliveries.filter(in_lookback_range), "user_id")
        .select("user_id", period_index("event_time", DAY).alias("active_on"))
        .distinct()
    )
    active_on = col("active_on")
    next_active = lead(active_on).over(Window.partitionBy("user_id").orderBy(active_on))
    intervals = (
        active_days.withColumn(
            "until", least(next_active, active_on + max_lookback, lit(days.stop))
        )
        .groupBy("active_on", "until")
        .count()
        .withColumn(
            "day", explode_periods(greatest(active_on, lit(days.start)), col("until"))
        )
    )
    counts = {
        name: when(col("day") - active_on < window_days, col("count"))
        for name, window_days in _ROLLING_DAYS.items()
    }
    return totals_per_period(
        intervals.withColumns(counts), "day", days, list(counts)
    ).select(
        date_from_unix_date(col("day").cast("int")).alias("activity_date"),
        *counts,
        try_divide("users_1d", "users_30d").alias("stickiness"),
    )


def summarize_user_activity(deliveries: DataFrame, accounts: DataFrame) -> DataFrame:
    """Summarize activity and revenue for every user with an account or an event."""
    events = deduplicate_events(
        with_event_time(deliveries.filter(isnotnull("user_id"))),
        "user_id",
        "event_type",
        "event_time",
        purchase_amount().alias("amount"),
    )
    event_struct = when(
        isnotnull("event_time"), struct("event_time", "event_id", "event_type")
    )
    activity = events.groupBy("user_id").agg(
        count("*").alias("n_events"),
        count_distinct(utc_date("event_time")).alias("n_active_days"),
        F.min("event_time").alias("first_event_at"),
        F.max(event_struct).alias("last"),
        count_if(is_event_type("purchase")).alias("n_purchases"),
        F.sum("amount").alias("revenue"),
    )
    registered_users = accounts.select("user_id", lit(True).alias("has_account"))
    return activity.join(registered_users, "user_id", "full").select(
        "user_id",
        isnotnull("has_account").alias("has_account"),
        zeroifnull("n_events").alias("n_events"),
        zeroifnull("n_active_days").alias("n_active_days"),
        "first_event_at",
        col("last.event_time").alias("last_event_at"),
        col("last.event_type").alias("last_event_type"),
        zeroifnull("n_purchases").alias("n_purchases"),
        zeroifnull("revenue").cast(MONEY).alias("revenue"),
    )


def profile_attributes(deliveries: DataFrame) -> DataFrame:
    """Compute coverage, cardinality and the top value per event type and ``event_data`` key."""
    entries = F.filter(
        map_entries("event_data"), lambda entry: entry["value"].isNotNull()
    )
    events = deduplicate_events(
        deliveries, "event_type", sort_array(entries).alias("entries")
    )
    # Count each event once after the explode, using its row at position 0 (null if it has no entries).
    value_counts = (
        events.select(
            "event_type", posexplode_outer("entries").alias("position", "entry")
        )
        .groupBy("event_type", col("entry.key").alias("data_key"), "entry.value")
        .agg(
            count("*").alias("n"),
            count_if(zeroifnull("position") == 0).alias("n_first"),
        )
    )
    key_stats = value_counts.groupBy("event_type", "data_key").agg(
        F.sum("n").alias("n_events"),
        F.sum("n_first").alias("n_first"),
        count("*").alias("n_values"),
        min_by("value", struct(-col("n"), "value")).alias("top_value"),
        F.max("n").alias("top_count"),
    )
    with_totals = with_group_total(key_stats, "n_first", ["event_type"]).filter(
        isnotnull("data_key")
    )
    return with_totals.select(
        "event_type",
        "data_key",
        "n_events",
        (col("n_events") / col("total")).alias("coverage"),
        "n_values",
        "top_value",
        "top_count",
    )


def count_hourly_events(deliveries: DataFrame, hours: range) -> DataFrame:
    """Return ``n_events`` for each ``hour_no`` in ``hours``, including hours with no events."""
    hour_no = period_index("event_time", HOUR).alias("hour_no")
    events = deduplicate_events(
        filter_valid_events(deliveries.filter(in_periods(hours, HOUR))), hour_no
    )
    unit_counts = events.withColumn("n_events", lit(1))
    return totals_per_period(unit_counts, "hour_no", hours, ["n_events"])


def detect_anomalies(
    deliveries: DataFrame,
    first: datetime,
    last: datetime,
    factor: float = 3,
    min_delta: int = 10,
) -> DataFrame:
    """Compare each hour's event count with the period's median for the same hour of the week.

    An hour is a ``surge`` or a ``drop`` if it deviates from the median by a ratio greater than
    ``factor`` and by at least ``min_delta`` events.
    """
    hourly_counts = count_hourly_events(deliveries, period_range(first, last, HOUR))
    hour_of_week_window = Window.partitionBy(pmod("hour_no", lit(HOURS_PER_WEEK)))
    n_events = col("n_events")
    baseline = col("usual_events")
    anomaly_label = (
        when(F.abs(n_events - baseline) < min_delta, "normal")
        .when(n_events > factor * baseline, "surge")
        .when(factor * n_events < baseline, "drop")
        .otherwise("normal")
    )
    return hourly_counts.select(
        period_start(col("hour_no"), HOUR).alias("hour_start"),
        n_events,
        median(n_events).over(hour_of_week_window).alias("usual_events"),
    ).withColumn("verdict", anomaly_label)
