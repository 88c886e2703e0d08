"""Deduplication by key. Map-side reduction keeps the shuffle small for hot keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, max_by, struct


def latest_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the last row for each key when sorted by ``order``."""
    return earliest_per_key(df, key, [desc(column) for column in order])


def earliest_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key when sorted by ``order``.

    Spark applies a window group limit both before and after the shuffle, so each task emits one
    row per key. Columns that are unused downstream are pruned.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return df.withColumn("_place", row_number).filter(col("_place") == 1).drop("_place")


def latest_with_totals(
    df: DataFrame, key: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return each key's latest row with per-key ``aggregates``, which may replace columns."""
    retained_cols = [name for name in df.columns if name not in aggregates]
    latest_df = df.groupBy(*key).agg(
        max_by(
            struct(*[c for c in retained_cols if c not in key]), struct(*order)
        ).alias("_row"),
        *[aggregate.alias(name) for name, aggregate in aggregates.items()],
    )
    return latest_df.select(
        *[c if c in key else f"_row.{c}" for c in retained_cols], *aggregates
    )
