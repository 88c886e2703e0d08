"""Operators on ordered sequences: as-of joins, range counts, gaps, runs and rolling sums.

Each uses a single ordered scan of a key's rows instead of a pairwise join.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, explode, lit, struct, when

from streamtable.functions.times import (
    to_micros,
    micros_between,
    period_index,
    add_duration,
)
from streamtable.operators.ordered import (
    OrderedGroups,
    differs_from_previous,
    max_before,
    min_after,
    previous,
    sum_after,
    sum_before,
)
from streamtable.operators.records import union_by_name
from streamtable.session import materialize


def join_as_of(
    df: DataFrame,
    versions: DataFrame,
    key: str,
    row_id: str,
    row_time: str,
    version_time: str,
) -> DataFrame:
    """Join each row to the latest version of its key at or before ``row_time``.

    ``versions`` must have at most one row per key and timestamp. Null keys and timestamps never
    match. Rows with the same ``row_id`` are assumed to be exact duplicates and are deduplicated.
    """
    value_cols = [
        version_time,
        *[c for c in versions.columns if c not in (key, version_time)],
    ]
    changes = versions.dropna(subset=[key, version_time]).select(
        key,
        col(version_time).alias(row_time),
        lit(False).alias("_is_row"),
        struct(*value_cols).alias("_version"),
    )
    timeline = materialize(
        union_by_name([df.withColumn("_is_row", lit(True)), changes])
    )
    scanned = OrderedGroups.of_copies(
        timeline, [key], [row_time, "_is_row", row_id]
    ).scan(
        _current=max_before(col("_version")), _is_first=differs_from_previous(row_id)
    )
    return scanned.rows.filter("_is_row AND _is_first").select(
        *df.columns, "_current.*"
    )


def count_following(
    anchors: DataFrame,
    points: DataFrame,
    key: str,
    row_id: str,
    time: str,
    reach: timedelta,
) -> DataFrame:
    """For each anchor, count the points with the same key in ``[time, time + reach]``.

    Returns the anchor's ``key``, ``row_id`` and ``time``, with ``n_following`` and
    ``first_following_at``. The count is the cumulative point count at the end of the anchor's
    range minus the cumulative count at its start.
    """
    range_start, point, range_end = range(3)

    def build_markers(df: DataFrame, marker_type: int, timestamp: Column) -> DataFrame:
        return df.select(
            key, row_id, time, timestamp.alias("_at"), lit(marker_type).alias("_kind")
        )

    timeline = union_by_name(
        [
            build_markers(anchors, range_start, col(time)),
            build_markers(points, point, col(time)),
            build_markers(anchors, range_end, add_duration(time, reach)),
        ]
    )
    is_point = col("_kind") == point
    scanned = OrderedGroups.of(
        materialize(timeline), [key], ["_at", "_kind", row_id]
    ).scan(
        _passed=sum_before(is_point.cast("int")),
        _next=min_after(when(is_point, col("_at"))),
    )
    n_following = F.max("_passed") - F.min("_passed")
    return (
        scanned.rows.filter(~is_point)
        .groupBy(key, row_id, time)
        .agg(
            n_following.alias("n_following"),
            when(n_following > 0, F.min("_next")).alias("first_following_at"),
        )
    )


def find_gaps(
    df: DataFrame, keys: Sequence[str], position: Column, is_filled: Column
) -> DataFrame:
    """Find each key's maximal ranges of integer positions where no row satisfies ``is_filled``.

    Positions range from a key's minimum to its maximum, filled or not. Each gap has its ``first``
    and ``last`` position, ``n_present`` (the number of its positions that have an unfilled row)
    and ``is_enclosed`` (whether it has a filled position on both sides).
    """
    markers = df.select(
        *keys, position.alias("_at"), (~is_filled.eqNullSafe(True)).alias("_open")
    )
    filled_position = when(~col("_open"), col("_at"))
    # Filled rows sort first, so the first row at a position determines whether it is filled.
    scanned = OrderedGroups.of_copies(markers, keys, ["_at", "_open"]).scan(
        _after=max_before(filled_position), _is_first=differs_from_previous("_at")
    )
    prev_filled = col("_after")
    next_filled = F.max(filled_position)
    is_consecutive = (filled_position == prev_filled + 1).eqNullSafe(True)
    return (
        scanned.rows.filter(col("_is_first") & ~is_consecutive)
        .groupBy(*keys, "_after")
        .agg(
            coalesce(prev_filled + 1, F.min("_at")).alias("first"),
            coalesce(next_filled - 1, F.max("_at")).alias("last"),
            count_if("_open").alias("n_present"),
            (prev_filled.isNotNull() & next_filled.isNotNull()).alias("is_enclosed"),
        )
        .filter(col("first") <= col("last"))
        .drop("_after")
    )


def label_runs(
    series: OrderedGroups, is_active: Column, max_gap: timedelta
) -> DataFrame:
    """Return the active rows of each time series, labelled with their run's ``started_at``.

    A run ends at an inactive row or when the time to the next row exceeds ``max_gap``.
    """
    (time,) = series.order
    active_at = when(is_active, col(time))
    continues_run = coalesce(
        micros_between("_active_before", time) <= to_micros(max_gap), lit(False)
    )
    run_start = when(~continues_run, active_at)
    scanned = series.scan(_active_before=previous(active_at)).scan(
        _started=max_before(run_start)
    )
    return (
        scanned.rows.filter(is_active)
        .withColumn("started_at", coalesce(run_start, "_started"))
        .drop("_active_before", "_started")
    )


def with_rolling_sum(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    value_col: str,
    duration: timedelta,
    output_col: str,
) -> DataFrame:
    """Add the rolling sum of ``value_col`` over ``(time - duration, time]``.

    Time is split into blocks of ``duration``, so each window covers a prefix of the row's block and
    a suffix of the previous block, whose rows are replicated into it. Two running sums give both.
    Unlike a sliding window frame, this stays linear for dense series, and it needs no subtraction.
    """
    is_original = col("_is_own")
    amount = col(value_col)
    timeline = materialize(
        df.withColumn("_is_own", explode(lit([False, True])))
        .filter(is_original | (amount != 0))
        .withColumn(
            "_at", when(is_original, col(time)).otherwise(add_duration(time, duration))
        )
        .withColumn("_block", period_index("_at", duration))
    )
    scanned = OrderedGroups.of(timeline, [*keys, "_block"], ["_at", "_is_own"]).scan(
        _head=sum_before(when(is_original, amount)),
        _tail=sum_after(when(~is_original, amount)),
    )
    rolling_sum = col("_tail") + col("_head") + amount
    return scanned.rows.filter(is_original).select(
        *df.columns, rolling_sum.alias(output_col)
    )
