"""Incrementally refreshed summary tables for the activity dashboard."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    trunc,
)

from streamtable.functions.times import week_start
from streamtable.operators.events import deduplicate_events, filter_valid_events
from streamtable.sources.namespaces import Namespace
from streamtable.sources.tables import BatchId, TableSpec

_GROUP_COLUMNS = {"event_date": "date", "event_type": "string"}
_PER_USER_SPEC = TableSpec(
    {**_GROUP_COLUMNS, "user_id": "bigint", "n_events": "bigint"},
    partition_by=("event_date",),
)
_SUMMARY_SPEC = TableSpec(
    {
        **_GROUP_COLUMNS,
        "n_events": "bigint",
        "n_users": "bigint",
        "refreshed_by": "int",
    },
    key=tuple(_GROUP_COLUMNS),
    partition_by=("event_date",),
)
_SKETCHES_SPEC = TableSpec({"event_date": "date", "users": "binary"})

# 2 ** 14 buckets: about 8 KB per day, with a standard error of 0.8 %.
_SKETCH_BITS = 14


class DailyActivity:
    """Maintains exact event and user counts per day and event type in the ``summary`` table.

    Distinct user counts are not additive across loads, so each load also stores per-user counts.
    """

    _WRITER = "loads"

    def __init__(self, namespace: Namespace):
        self.summary = namespace.table("daily_activity", _SUMMARY_SPEC)
        self._per_user = namespace.table("daily_activity_per_user", _PER_USER_SPEC)

    @property
    def loads_done(self) -> int:
        """The number of consecutive loads committed to the summary, starting from load 1."""
        return self.summary.last_batch(self._WRITER) or 0

    def refresh(self, load_number: int, deliveries_df: DataFrame) -> None:
        """Ingest a load and rewrite the affected date partitions. Replaying a load is a no-op.

        A load covers all rows in a ``created_at`` range, so all duplicates of an event arrive
        in the same load.
        """
        if load_number <= self.loads_done:
            return
        if load_number > self.loads_done + 1:
            raise ValueError(
                f"load {self.loads_done + 1} must come before load {load_number}"
            )
        batch_id = BatchId(self._WRITER, load_number)
        events_df = deduplicate_events(
            filter_valid_events(deliveries_df), *_GROUP_COLUMNS, "user_id"
        )
        counts_df = events_df.groupBy(*_GROUP_COLUMNS, "user_id").agg(
            count("*").alias("n_events")
        )
        affected_partitions = self._per_user.append(
            self._per_user.clustered(counts_df), batch_id
        ).partitions
        totals_df = (
            self._per_user.read(affected_partitions)
            .groupBy(*_GROUP_COLUMNS)
            .agg(
                F.sum("n_events").alias("n_events"),
                count_distinct("user_id").alias("n_users"),
            )
            .withColumn("refreshed_by", lit(load_number))
        )
        self.summary.rewrite(
            lambda _existing_df: totals_df, affected_partitions, batch_id
        )


class ActiveUserSketches:
    """HyperLogLog sketches of daily active users, merged to estimate counts for longer periods."""

    def __init__(self, namespace: Namespace):
        self.sketches = namespace.table("active_user_sketches", _SKETCHES_SPEC)

    def add(self, deliveries_df: DataFrame) -> None:
        """Merge deliveries into each day's sketch. Repeated users are counted once."""
        new_sketches_df = (
            filter_valid_events(deliveries_df, "user_id")
            .groupBy("event_date")
            .agg(hll_sketch_agg("user_id", _SKETCH_BITS).alias("users"))
        )

        def merge_sketches(existing_df: DataFrame) -> DataFrame:
            combined_df = existing_df.unionByName(new_sketches_df)
            return combined_df.groupBy("event_date").agg(
                hll_union_agg("users").alias("users")
            )

        self.sketches.rewrite(merge_sketches)

    def estimates(self) -> DataFrame:
        """Estimate ``approx_users`` per day, week and month using only the stored sketches."""
        period_starts = {
            "day": col("event_date"),
            "week": week_start("event_date"),
            "month": trunc("event_date", "month"),
        }
        return (
            self.sketches.read()
            .withColumns(period_starts)
            .unpivot("users", list(period_starts), "grain", "period_start")
            .groupBy("grain", "period_start")
            .agg(hll_sketch_estimate(hll_union_agg("users")).alias("approx_users"))
        )
