"""Sessionization of each key's activity by inactivity gap."""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from streamtable.functions.times import to_micros, micros_between, period_index

# Maps column names to aggregate functions, which must be safe to reapply to partial results.
Measures = Mapping[str, Callable[[str], Column]]

PERIOD = "_period"


def as_spans(df: DataFrame, time_col: str) -> DataFrame:
    """Convert each row to a zero-length session that starts and ends at ``time_col``."""
    return df.withColumns(
        {"session_start": col(time_col), "session_end": col(time_col)}
    )


def with_period(df: DataFrame, start_col: str, gap: timedelta) -> DataFrame:
    """Add ``PERIOD``, the index of the ``gap``-wide period containing ``start_col``."""
    if gap <= timedelta(0):
        raise ValueError("the gap must be positive")
    return df.withColumn(PERIOD, period_index(start_col, gap))


def merge_spans(
    spans: DataFrame,
    keys: Sequence[str],
    gap: timedelta,
    measures: Measures,
    within_period: Measures | None = None,
) -> DataFrame:
    """Merge each key's spans that overlap or are at most ``gap`` apart into numbered sessions.

    Spans run from ``session_start`` to ``session_end`` and may be single rows or earlier results.
    Spans starting in the same ``gap``-wide period always share a session and are pre-aggregated.
    The window then processes one row per period (48 a day for a 30-minute gap), even for a hot key.
    Input already partitioned by key and the ``with_period`` column skips the first shuffle.

    ``within_period`` overrides ``measures`` during pre-aggregation. Start times can tie only at
    that stage, so tie-breaker columns are not needed afterwards.
    """

    def build_aggregates(measures: Measures) -> list[Column]:
        return [
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            *[aggregate(name).alias(name) for name, aggregate in measures.items()],
        ]

    if PERIOD not in spans.columns:
        spans = with_period(spans, "session_start", gap)
    partials = spans.groupBy(*keys, PERIOD).agg(
        *build_aggregates({**measures, **(within_period or {})})
    )
    window = Window.partitionBy(*keys).orderBy(PERIOD)
    prev_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partials.withColumn(
            "_after_silence", micros_between(prev_end, "session_start") > to_micros(gap)
        )
        .withColumn("session_no", count_if("_after_silence").over(window) + 1)
        .groupBy(*keys, "session_no")
        .agg(*build_aggregates(measures))
    )
