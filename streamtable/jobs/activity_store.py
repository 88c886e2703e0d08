"""Recurring job that maintains the external event table, session table and daily dashboard."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, isnull, unix_millis

from streamtable.functions.numbers import total
from streamtable.functions.times import utc_date
from streamtable.jobs.ledger import process_once
from streamtable.operators.events import is_event_type, with_event_time
from streamtable.operators.records import union_by_name
from streamtable.operators.sizes import estimate_full_scan_bytes
from streamtable.schemas import USER_EVENT_SCHEMA
from streamtable.session import staged
from streamtable.sources.connectors import Store
from streamtable.sources.namespaces import Namespace
from streamtable.sources.tables import WriteResult, BatchId, Partition, TableSpec
from streamtable.streaming.sessions import UserSessions

_EVENTS_SPEC = TableSpec(USER_EVENT_SCHEMA, key=("event_id",))
_COUNTED_EVENTS_SPEC = TableSpec(
    {
        "event_id": "string",
        "user_id": "bigint",
        "n_errors": "int",
        "event_time": "timestamp",
        "event_date": "date",
    },
    key=("event_id",),
    partition_by=("event_date",),
)
_MEASURES = dict.fromkeys(["n_events", "n_users", "n_sessions", "session_ms"], "bigint")
_DASHBOARD_SPEC = TableSpec({"event_date": "date", **_MEASURES}, key=("event_date",))


class ActivityStore:
    """Maintains ``events`` in ``store``, and ``sessions`` and ``dashboard`` in ``namespace``.

    Runs are incremental and need only their own deliveries. Events are deduplicated across runs,
    and only the date partitions affected by new events or changed sessions are reread.
    """

    def __init__(self, namespace: Namespace, store: Store):
        self.events = store.table(namespace.spark, "user_events", _EVENTS_SPEC)
        self.sessions = UserSessions(namespace, "activity_sessions")
        self.dashboard = namespace.keyed_table("activity_dashboard", _DASHBOARD_SPEC)
        self._counted = namespace.table("activity_events", _COUNTED_EVENTS_SPEC)

    def run(self, deliveries_df: DataFrame) -> None:
        """Ingest event deliveries, first completing any interrupted run."""
        if self._counted.partitions() and not estimate_full_scan_bytes(deliveries_df):
            # Deduplicating against already counted events takes several passes. Stage the input
            # so that each pass does not rescan its entire upstream source.
            with staged(deliveries_df, "deliveries") as staged_df:
                self._take_in(staged_df)
        else:
            self._take_in(deliveries_df)

    def _take_in(self, deliveries_df: DataFrame) -> None:
        self.events.append_new(deliveries_df)
        events_df = with_event_time(deliveries_df).withColumn(
            "n_errors", is_event_type("error").cast("int")
        )
        process_once(
            self._counted, events_df.select(*_COUNTED_EVENTS_SPEC.columns), self._count
        )

    def _count(self, new_events: WriteResult, batch_id: BatchId) -> None:
        session_events_df = new_events.read().dropna(subset=["user_id", "event_time"])
        changed_sessions = self.sessions.add_events(session_events_df, batch_id)
        self.dashboard.upsert(
            self._totals(new_events.partitions | self._start_days(changed_sessions)),
            batch_id,
        )

    def _start_days(self, sessions: WriteResult) -> set[Partition]:
        """Return session start dates from partition values, reading rows only for long sessions."""
        partitions = sessions.partitions - {(None,)}
        if (None,) in sessions.partitions:
            long_sessions_df = sessions.read().filter(isnull("start_day"))
            start_dates_df = long_sessions_df.select(
                utc_date("session_start").alias("event_date")
            )
            partitions |= self._counted.partitions_of(start_dates_df)
        return partitions

    def _totals(self, partitions: set[Partition]) -> DataFrame:
        sessions_df = self.sessions.table.read(partitions | {(None,)}).select(
            utc_date("session_start").alias("event_date"),
            (unix_millis("session_end") - unix_millis("session_start")).alias(
                "session_ms"
            ),
        )
        combined_df = union_by_name([self._counted.read(partitions), sessions_df])
        totals_df = combined_df.groupBy("event_date").agg(
            count("event_id").alias("n_events"),
            count_distinct("user_id").alias("n_users"),
            count("session_ms").alias("n_sessions"),
            total("session_ms").alias("session_ms"),
        )
        # The null partition holds long sessions from all dates, so drop the unrequested dates.
        return totals_df.filter(col("n_events") > 0)
