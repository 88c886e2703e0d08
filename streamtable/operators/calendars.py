"""Date and hour spines, used to zero-fill empty periods in reports."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, greatest, least, lit, sequence, when

from streamtable.functions.numbers import total
from streamtable.functions.times import period_index_of
from streamtable.operators.records import union_by_name


def period_range(first: datetime, last: datetime, interval: timedelta) -> range:
    """Return the indices of the periods covering ``first`` through ``last``, inclusive."""
    if last < first:
        raise ValueError(f"the period from {first} to {last} is empty")
    return range(period_index_of(first, interval), period_index_of(last, interval) + 1)


def clamp_period(index: Column, periods: range) -> Column:
    """Clamp a period index between ``periods.start`` and ``periods.stop``, inclusive."""
    return least(greatest(index, lit(periods.start)), lit(periods.stop))


def explode_periods(start: Column, stop: Column) -> Column:
    """Generate one row per period index in ``[start, stop)``."""
    return explode(when(start < stop, sequence(start, stop - 1)))


def totals_per_period(
    df: DataFrame, period: str, periods: range, measures: Sequence[str]
) -> DataFrame:
    """Sum ``measures`` by the ``period`` column, zero-filling any missing ``periods``."""
    spine = df.sparkSession.range(periods.start, periods.stop, numPartitions=1).toDF(
        period
    )
    return (
        union_by_name([df, spine])
        .groupBy(period)
        .agg(*[total(c).alias(c) for c in measures])
    )
