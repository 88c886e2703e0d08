"""Exact medians for groups that do not fit in a single task's memory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from streamtable.functions.numbers import floor_div
from streamtable.operators.joins import lookup_join
from streamtable.session import materialize

_BUCKET_WIDTH = 4096


def exact_median(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Compute the ``median`` of an integer column per group, averaging the middle two if needed.

    Spark's ``median`` collects a group's values in memory. This builds a histogram instead, finds
    the buckets containing the median, and counts individual values only within those buckets.
    ``df`` is read twice.
    """
    bucketed = df.dropna(subset=[column]).withColumn(
        "_band", floor_div(col(column), _BUCKET_WIDTH)
    )
    group_window = Window.partitionBy(*keys)
    count, n_below = col("count"), col("_below")
    contains_median = (2 * n_below <= col("_total")) & (
        col("_total") <= 2 * (n_below + count)
    )

    median_buckets = materialize(
        bucketed.groupBy(*keys, "_band")
        .count()
        .withColumn("_total", F.sum(count).over(group_window))
        .withColumn("_below", F.sum(count).over(group_window.orderBy("_band")) - count)
        .filter(contains_median)
        .drop("count")
    )
    bucket_window = Window.partitionBy(*keys, "_band").orderBy(column)
    return (
        lookup_join(bucketed, median_buckets, [*keys, "_band"], "inner")
        .groupBy(*keys, "_band", "_total", "_below", column)
        .count()
        .withColumn("_below", n_below + F.sum(count).over(bucket_window) - count)
        .filter(contains_median)
        .groupBy(*keys)
        .agg(avg(column).alias("median"))
    )
