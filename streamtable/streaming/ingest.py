"""Streaming queries that ingest messages and events into tables."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, when
from pyspark.sql.streaming import StreamingQuery

from streamtable.functions.identifiers import stable_uuid
from streamtable.functions.numbers import floor_div
from streamtable.functions.payloads import int_value
from streamtable.functions.times import DAY, to_micros, micros_between, parse_zoned_time
from streamtable.jobs.user_table import user_rows
from streamtable.operators.events import with_event_time
from streamtable.operators.joins import lookup_join
from streamtable.operators.records import (
    decode_text,
    union_sources,
    stamp,
    with_payload,
)
from streamtable.operators.writes import ROW_TTL
from streamtable.schemas import (
    DATE_PARTS,
    INGEST_COLUMNS,
    MESSAGE_SCHEMA,
    POSITION,
    POSITION_COLUMNS,
    PROFILE_SCHEMA,
    USER_EVENT_SCHEMA,
    string_columns,
)
from streamtable.sources.connectors import ConnectorTable
from streamtable.sources.feeds import Source
from streamtable.sources.namespaces import Namespace
from streamtable.sources.tables import BatchId, Table, TableSpec
from streamtable.streaming.runner import cached, start_stream

PROFILES_SPEC = TableSpec(
    {**POSITION_COLUMNS, "id": "string", **PROFILE_SCHEMA}, key=("id",)
)

EVENTS_SPEC = TableSpec(
    {**USER_EVENT_SCHEMA, "arrival_date": "date"},
    key=("event_id",),
    partition_by=("arrival_date",),
)

ENRICHED_EVENTS_SPEC = TableSpec(
    {
        "event_id": "string",
        "user_id": "bigint",
        "event_type": "string",
        "event_time": "timestamp",
        "matched": "boolean",
        "nationality": "string",
        "account_age_days": "bigint",
    }
)

UNIFIED_FIELDS = (
    "first_name",
    "last_name",
    "gender",
    "email",
    "phone",
    "address",
    "post_code",
    "username",
    "nationality",
)
_SOURCE_POSITION_KEY = ("source_table", *POSITION)
_UNIFIED_SPEC = TableSpec(
    {
        **string_columns(["source_table", *UNIFIED_FIELDS]),
        **POSITION_COLUMNS,
        **INGEST_COLUMNS,
    },
    key=_SOURCE_POSITION_KEY,
    partition_by=DATE_PARTS,
)
_UNDECODABLE_SPEC = TableSpec(
    {"source_table": "string", **MESSAGE_SCHEMA}, key=_SOURCE_POSITION_KEY
)


def start_user_ingest(
    source: Source,
    table: Table | ConnectorTable,
    checkpoint: str,
    trigger: str | None = None,
    clock: Column | None = None,
    ttl: timedelta = ROW_TTL,
) -> StreamingQuery:
    """Decode each message in ``source``, add ingest metadata and write it, without a shuffle.

    ``clock`` defaults to processing time. It is evaluated in the streaming plan, so its value is
    checkpointed and a replayed batch produces the same keys.
    """
    users_df = source.transform(user_rows, clock, ttl)
    return start_stream(users_df, table.append, checkpoint, trigger)


def profile_rows(messages: DataFrame) -> DataFrame:
    """Parse each message into a typed profile, deriving ``id`` from topic, partition and offset.

    An unparseable birth date or age becomes null without affecting the other columns.
    """
    parsed_df = with_payload(
        messages, {**string_columns(PROFILE_SCHEMA), "age": "variant"}
    )
    columns = {
        **{name: col("payload")[name] for name in PROFILE_SCHEMA},
        "dob": parse_zoned_time(col("payload.dob")),
        "age": int_value(col("payload.age")),
        "id": stable_uuid("profile", *map(col, ["topic", *POSITION])),
    }
    return parsed_df.withColumns(columns).select(*PROFILES_SPEC.columns)


def start_profile_ingest(
    source: Source,
    table: Table | ConnectorTable,
    checkpoint: str,
    trigger: str | None = None,
) -> StreamingQuery:
    """Parse a stream of profile messages and append the typed rows to ``table``."""
    return start_stream(
        source.transform(profile_rows), table.append, checkpoint, trigger
    )


def start_event_ingest(
    source: DataFrame,
    table: Table | ConnectorTable,
    checkpoint: str,
    trigger: str | None = None,
) -> StreamingQuery:
    """Upsert events by ``event_id``, deduplicating them however late a duplicate arrives.

    Duplicates are identical to the stored row, so the upsert only needs to insert new ids. They
    also share its arrival date, so each batch is checked against only its own date partitions.
    """
    events_df = with_event_time(source).select(*EVENTS_SPEC.columns)
    return start_stream(events_df, table.append_new, checkpoint, trigger)


def enrich_events(events_df: DataFrame, accounts_df: DataFrame) -> DataFrame:
    """Add nationality and account age in whole days to each event that has a matching account."""
    lookup_df = accounts_df.select(
        "user_id",
        "nationality",
        col("created_at").alias("opened_at"),
        lit(True).alias("matched"),
    )
    columns = {
        "matched": isnotnull("matched"),
        "account_age_days": floor_div(
            micros_between("opened_at", "event_time"), to_micros(DAY)
        ),
    }
    enriched_df = lookup_join(events_df.drop("event_data"), lookup_df, ["user_id"])
    return (
        with_event_time(enriched_df)
        .withColumns(columns)
        .select(*ENRICHED_EVENTS_SPEC.columns)
    )


def start_event_enrichment(
    source: DataFrame,
    accounts_df: DataFrame,
    table: Table,
    checkpoint: str,
    trigger: str | None = None,
) -> StreamingQuery:
    """Append enriched events. The join runs per micro-batch so skewed user ids can be detected."""

    def write_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        table.append(enrich_events(batch_df, accounts_df), batch_id)

    return start_stream(source.drop("event_data"), write_batch, checkpoint, trigger)


class UnifiedIngest:
    """Ingests user topics with different schemas into ``users``; bad records go to ``undecodable``."""

    def __init__(self, namespace: Namespace):
        self.users = namespace.table("unified_users", _UNIFIED_SPEC)
        self.undecodable = namespace.table("undecodable_messages", _UNDECODABLE_SPEC)
        self._checkpoint = namespace.checkpoint("unified_users")

    def start(
        self, sources: Mapping[str, DataFrame], trigger: str | None = None
    ) -> StreamingQuery:
        """Read the named streams in a single query whose checkpoint tracks each source's offsets."""
        messages = union_sources({name: sources[name] for name in sorted(sources)})
        decoded_df = decode_text(messages, [*UNIFIED_FIELDS, "postcode"]).withColumns(
            {
                "post_code": coalesce("post_code", "postcode"),
                "is_decoded": isnotnull("payload"),
                "msg_value": when(isnull("payload"), col("msg_value")),
            }
        )
        timestamped_df = stamp(decoded_df.drop("payload"), col("msg_timestamp"))
        return start_stream(timestamped_df, self._write, self._checkpoint, trigger)

    def _write(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        with cached(batch_df):
            self.users.append(batch_df.filter("is_decoded"), batch_id)
            self.undecodable.append(batch_df.filter("NOT is_decoded"), batch_id)
