"""Validation and deduplication of raw user events. Redelivered events are exact duplicates."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, isnotnull, rank, row_number, when

from streamtable.functions.numbers import parse_amount
from streamtable.functions.times import from_epoch_ms, utc_date
from streamtable.operators.skew import find_hot_keys

SESSION_GAP = timedelta(minutes=30)


def with_event_time(raw_events: DataFrame) -> DataFrame:
    """Add ``event_time`` and ``event_date`` (client time) and ``arrival_date`` (ingestion time)."""
    return raw_events.withColumn(
        "event_time", from_epoch_ms(col("event_ms"))
    ).withColumns(
        {"event_date": utc_date("event_time"), "arrival_date": utc_date("created_at")}
    )


def filter_valid_events(raw_events: DataFrame, *required_cols: str) -> DataFrame:
    """Return the events that have an event time and no nulls in ``required_cols``."""
    df = with_event_time(raw_events)
    for name in ("event_ms", "event_time", *required_cols):
        df = df.filter(isnotnull(name))
    return df


def in_periods(periods: range, interval: timedelta) -> Column:
    """Check whether an event falls within ``periods``. Supports predicate pushdown."""
    interval_ms = interval // timedelta(milliseconds=1)
    return col("event_ms").between(
        periods.start * interval_ms, periods.stop * interval_ms - 1
    )


def deduplicate_events(
    raw_events: DataFrame, *columns: Column | str, grouped_by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per event, shuffling only ``event_id`` and the given columns.

    The ``grouped_by`` columns are also kept and used as the partition key, so aggregating by them
    needs no second shuffle. Falls back to ``distinct`` if a group is too large for one task.
    """
    df = raw_events.select(*grouped_by, "event_id", *columns)
    if not grouped_by or find_hot_keys(df, grouped_by) is not None:
        return df.distinct()
    # Duplicates share a rank, so row_number equals rank only for the first occurrence.
    window = Window.partitionBy(*grouped_by).orderBy(*df.drop(*grouped_by).columns)
    is_first = row_number().over(window) == rank().over(window)
    return df.withColumn("_is_first", is_first).filter("_is_first").drop("_is_first")


def is_event_type(event_type: str) -> Column:
    """Check whether an event has exactly this type, using null-safe equality."""
    return col("event_type").eqNullSafe(event_type)


def purchase_amount() -> Column:
    """Return the purchase amount, or null for other event types and unparseable amounts."""
    return when(is_event_type("purchase"), parse_amount(col("event_data")["amount"]))
