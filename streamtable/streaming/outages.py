"""Alerts for sustained service outages and their recovery. Alerts are recorded, never sent."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, least, struct, when
from pyspark.sql.streaming import StreamingQuery

from streamtable.functions.times import MINUTE, add_duration, utc_date
from streamtable.operators.joins import lookup_join
from streamtable.operators.records import union_by_name
from streamtable.reports.alerts import MAX_SAMPLE_GAP, detect_outages
from streamtable.schemas import METRIC_SAMPLE_SCHEMA
from streamtable.session import materialize
from streamtable.sources.namespaces import Namespace
from streamtable.sources.tables import BatchId, TableSpec
from streamtable.streaming.runner import start_stream

_SAMPLES_SPEC = TableSpec(
    {**METRIC_SAMPLE_SCHEMA, "sample_date": "date"}, partition_by=("sample_date",)
)

_OUTAGES_SPEC = TableSpec(
    {
        "target": "string",
        "started_at": "timestamp",
        "fired_at": "timestamp",
        "last_at": "timestamp",
        "recovered_at": "timestamp",
    },
    key=("target", "started_at"),
)


class OutageAlerts:
    """Tracks all outages in a table and fires an alert once an outage has lasted for ``hold``.

    A late sample can extend, merge, split or end outages, so samples are stored by date and each
    target in a batch is recomputed from a cutoff (``horizon``) shortly before its earliest new
    sample. An outage that started before the cutoff resumes from its stored row, regardless of age.
    """

    def __init__(self, namespace: Namespace, hold: timedelta = MINUTE):
        self._outages = namespace.keyed_table("outages", _OUTAGES_SPEC)
        self._samples = namespace.table("outages_samples", _SAMPLES_SPEC)
        self._checkpoint = namespace.checkpoint("outages")
        self._hold = hold

    def start(
        self, samples_df: DataFrame, trigger: str | None = None
    ) -> StreamingQuery:
        """Start monitoring the ``up`` metric in a stream of health samples."""
        up_metric_df = samples_df.filter(col("metric") == "up")
        up_metric_df = up_metric_df.withColumn("sample_date", utc_date("sampled_at"))
        return start_stream(up_metric_df, self._write, self._checkpoint, trigger)

    def read(self) -> DataFrame:
        """Return the outages that have fired an alert."""
        return self._outages.read().filter(isnotnull("fired_at"))

    def _write(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        new_samples_df = self._samples.append(batch_df, batch_id).read()
        if self._outages.holds(batch_id):
            return
        cutoffs_df = materialize(self._horizons(new_samples_df))
        min_date = cutoffs_df.agg(utc_date(F.min("horizon")).cast("string")).first()[0]
        partitions = {
            part
            for part in self._samples.partitions()
            if min_date and part >= (min_date,)
        }
        recent_samples_df = lookup_join(
            self._samples.read(partitions), cutoffs_df, ["target"], "inner"
        )
        detected_df = detect_outages(
            recent_samples_df.filter("sampled_at >= horizon"), self._hold
        )
        target_outages_df = self._outages.read_matching(cutoffs_df.select("target"))
        existing_df = lookup_join(target_outages_df, cutoffs_df, ["target"])
        affected_df = materialize(
            existing_df.filter("recovered_at IS NULL OR recovered_at >= horizon")
        )
        carryover_df = affected_df.filter("started_at < horizon")
        stale_df = affected_df.filter("started_at >= horizon").select(
            *_OUTAGES_SPEC.columns
        )
        updates_df = union_by_name(
            [
                _merge_ongoing_outages(detected_df, carryover_df),
                _get_recovered_outages(carryover_df),
            ]
        )
        self._outages.upsert(updates_df, batch_id, replacing=stale_df)

    def _horizons(self, new_samples_df: DataFrame) -> DataFrame:
        # An outage that started this long before a new sample has already fired or ended.
        lookback = self._hold + MAX_SAMPLE_GAP
        return new_samples_df.groupBy("target").agg(
            add_duration(F.min("sampled_at"), -lookback).alias("horizon"),
            F.min(when(col("reading") == 1, col("sampled_at"))).alias("new_up_at"),
        )


def _merge_ongoing_outages(
    detected_df: DataFrame, carryover_df: DataFrame
) -> DataFrame:
    """Restore the stored ``started_at`` and ``fired_at`` of outages that span the cutoff."""
    start_columns = ("started_at", "fired_at")
    ongoing_df = carryover_df.filter("last_at >= horizon")
    existing_df = ongoing_df.select(
        "target", struct(*start_columns, "last_at").alias("stored")
    )
    is_continuation = col("started_at") <= col("stored.last_at")
    return lookup_join(detected_df, existing_df, ["target"]).withColumns(
        {
            name: when(is_continuation, col("stored")[name]).otherwise(col(name))
            for name in start_columns
        }
    )


def _get_recovered_outages(carryover_df: DataFrame) -> DataFrame:
    """Return outages that ended before the cutoff and now have a new or earlier recovery time."""
    recovered_at = least("recovered_at", "new_up_at")
    ended_df = carryover_df.filter("last_at < horizon")
    changed_df = ended_df.filter(~recovered_at.eqNullSafe(col("recovered_at")))
    return changed_df.withColumn("recovered_at", recovered_at)
