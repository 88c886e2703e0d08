"""Streaming sessionization that stores sessions in a table and updates them as late data arrives.

Spark's built-in session windows drop rows behind the watermark and do not emit open sessions.
These queries avoid both by using the table as state and merging each batch with nearby sessions.
"""

import math
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    bool_or,
    col,
    collect_list,
    date_add,
    date_sub,
    explode,
    flatten,
    isnotnull,
    isnull,
    lit,
    posexplode,
    sequence,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from streamtable.functions.payloads import string_value
from streamtable.functions.text import null_if_empty
from streamtable.functions.times import DAY, to_micros, micros_between, utc_date
from streamtable.operators.events import SESSION_GAP, is_event_type, filter_valid_events
from streamtable.operators.records import union_by_name, with_payload
from streamtable.operators.sessions import Measures, as_spans, merge_spans
from streamtable.schemas import POSITION, Schema, to_ddl
from streamtable.sources.feeds import Source
from streamtable.sources.namespaces import Namespace
from streamtable.sources.tables import WriteResult, BatchId, Partition, TableSpec
from streamtable.streaming.runner import cached, start_stream

DEDUP_WINDOW = timedelta(minutes=10)

_COUNTED_EVENTS_SPEC = TableSpec(
    {
        "event_id": "string",
        "user_id": "bigint",
        "n_errors": "int",
        "event_time": "timestamp",
        "arrival_date": "date",
    },
    key=("event_id",),
    partition_by=("arrival_date",),
)

_DELIVERY_COLUMNS = {
    "msg_timestamp": "timestamp",
    "msg_partition": "bigint",
    "msg_offset": "bigint",
    "msg_value": "binary",
}


class SessionTable:
    """Stores sessions per ``key``, partitioned by start date.

    Sessions longer than a day have a null ``start_day``. A row can therefore only affect sessions
    starting within about a day of it, or the few long ones, so reads are pruned to those partitions.
    """

    def __init__(
        self,
        namespace: Namespace,
        name: str,
        key: Schema,
        values: Schema,
        measures: Measures,
        gap: timedelta,
    ):
        time_columns = {
            "session_start": "timestamp",
            "session_end": "timestamp",
            "start_day": "date",
        }
        spec = TableSpec(
            {**key, **time_columns, **values},
            (*key, "session_start", "start_day"),
            ("start_day",),
        )
        self.table = namespace.keyed_table(name, spec)
        self._key = list(key)
        self._measures = measures
        self._gap = gap

    def merge(self, spans_df: DataFrame, batch_id: BatchId) -> WriteResult:
        """Merge new spans into the stored sessions, extending or combining sessions as needed.

        Only sessions containing a new span are written, and only those they replace are deleted.
        """
        if self.table.holds(batch_id):
            return self.table.last_added(batch_id.writer)
        existing_df = self.table.read_matching(
            spans_df.select(*self._key), self._days_near(spans_df)
        )
        session_key = struct("session_start", "start_day")
        input_dfs = [
            existing_df.withColumn("absorbed", array(session_key)),
            spans_df.withColumn("is_new", lit(True)),
        ]
        lineage_aggs = {
            "is_new": bool_or,
            "absorbed": lambda name: flatten(collect_list(name)),
        }
        merged_df = merge_spans(
            union_by_name(input_dfs),
            self._key,
            self._gap,
            {**self._measures, **lineage_aggs},
        )
        is_short = micros_between("session_start", "session_end") <= to_micros(DAY)
        changes_df = (
            merged_df.filter("is_new")
            .withColumn("start_day", when(is_short, utc_date("session_start")))
            .withColumn("places", array_union(array(session_key), "absorbed"))
            .select("*", posexplode("places").alias("n", "place"))
            .withColumns(
                {name: col("place")[name] for name in ("session_start", "start_day")}
            )
        )
        return self.table.apply(
            changes_df.withColumn("deleted", col("n") > 0), batch_id
        )

    def _days_near(self, spans_df: DataFrame) -> set[Partition]:
        gap_days = math.ceil(self._gap / DAY)
        start_date = date_sub(utc_date("session_start"), gap_days + 1)
        end_date = date_add(utc_date("session_end"), gap_days)
        ranges_df = spans_df.select(
            start_date.alias("first"), end_date.alias("last")
        ).distinct()
        dates_df = ranges_df.select(
            explode(sequence("first", "last")).alias("start_day")
        )
        return self.table.partitions_of(dates_df) | {(None,)}


class UserSessions(SessionTable):
    """Stores per-user sessions with event and error counts, including open sessions."""

    def __init__(self, namespace: Namespace, name: str, gap: timedelta = SESSION_GAP):
        count_columns = {"n_events": "bigint", "n_errors": "bigint"}
        measures = dict.fromkeys(count_columns, F.sum)
        super().__init__(
            namespace, name, {"user_id": "bigint"}, count_columns, measures, gap
        )

    def add_events(self, events_df: DataFrame, batch_id: BatchId) -> WriteResult:
        """Merge previously unseen events. Requires ``user_id``, ``event_time`` and ``n_errors``."""
        return self.merge(
            as_spans(events_df, "event_time").withColumn("n_events", lit(1)), batch_id
        )


class LiveSessions:
    """Incrementally updates user sessions from a stream, counting each event once."""

    def __init__(self, namespace: Namespace, gap: timedelta = SESSION_GAP):
        self._sessions = UserSessions(namespace, "user_sessions", gap)
        self._counted = namespace.table("user_sessions_events", _COUNTED_EVENTS_SPEC)
        self._checkpoint = namespace.checkpoint("user_sessions")

    def start(self, events_df: DataFrame, trigger: str | None = None) -> StreamingQuery:
        """Start sessionizing a stream of user events."""
        valid_df = filter_valid_events(events_df, "user_id").withColumn(
            "n_errors", is_event_type("error").cast("int")
        )
        projected_df = valid_df.select(*_COUNTED_EVENTS_SPEC.columns)
        return start_stream(projected_df, self._write, self._checkpoint, trigger)

    def read(self) -> DataFrame:
        """Return all stored sessions."""
        return self._sessions.table.read().drop("start_day")

    def _write(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        self._sessions.add_events(
            self._counted.append_new(batch_df, batch_id).read(), batch_id
        )


class MessageDeduplicator:
    """Drops user messages sent within ``dedup_window`` after another with the same record id.

    Messages are sessionized by record id and the earliest in each session is kept, so a
    late-arriving message replaces the kept one if it was sent earlier. Messages without a
    record id are never treated as duplicates and are all kept.
    """

    def __init__(self, namespace: Namespace, dedup_window: timedelta = DEDUP_WINDOW):
        self._bursts = SessionTable(
            namespace,
            "kept_messages",
            key={"record_id": "string"},
            values={"kept": f"struct<{to_ddl(_DELIVERY_COLUMNS)}>"},
            measures={"kept": F.min},
            gap=dedup_window,
        )
        self._without_id = namespace.table(
            "kept_messages_without_id", TableSpec(_DELIVERY_COLUMNS)
        )
        self._checkpoint = namespace.checkpoint("kept_messages")

    def start(self, messages: Source, trigger: str | None = None) -> StreamingQuery:
        """Start deduplicating a stream of user messages."""
        record_id = null_if_empty(string_value(col("payload.id"))).alias("record_id")
        parsed_source = messages.transform(with_payload, {"id": "variant"})
        keyed_source = parsed_source.transform(
            lambda df: df.select(record_id, *_DELIVERY_COLUMNS)
        )
        return start_stream(keyed_source, self._write, self._checkpoint, trigger)

    def read(self) -> DataFrame:
        """Return the deduplicated messages with their ``record_id``."""
        earliest_df = self._bursts.table.read().select("record_id", "kept.*")
        deduplicated_df = union_by_name([earliest_df, self._without_id.read()])
        return deduplicated_df.select(
            *POSITION, "record_id", "msg_timestamp", "msg_value"
        )

    def _write(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        with cached(batch_df):
            self._without_id.append(batch_df.filter(isnull("record_id")), batch_id)
            spans_df = as_spans(
                batch_df.filter(isnotnull("record_id")), "msg_timestamp"
            )
            self._bursts.merge(
                spans_df.withColumn("kept", struct(*_DELIVERY_COLUMNS)), batch_id
            )
