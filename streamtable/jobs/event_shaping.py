"""Normalize flat events with JSON properties to the event table schema."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, unix_micros, unix_millis

from streamtable.functions.identifiers import stable_uuid
from streamtable.functions.payloads import deduplicate_map_keys
from streamtable.operators.records import with_payload
from streamtable.schemas import FLAT_EVENT_SCHEMA
from streamtable.sources.tables import TableSpec

NORMALIZED_EVENTS = TableSpec(
    {
        "event_uuid": "string",
        "source_id": "bigint",
        "user_id": "bigint",
        "event_type": "string",
        "event_data": "map<string,string>",
        "event_ms": "bigint",
        "created_at": "timestamp",
    },
    key=("event_uuid",),
)


def normalize_events(flat_events_df: DataFrame) -> DataFrame:
    """Return one event per distinct row, with its properties parsed into a string map.

    Source IDs are not necessarily unique, so the UUID is derived from the whole row.
    """
    key_cols = [
        unix_micros(name) if name == "ts" else col(name) for name in FLAT_EVENT_SCHEMA
    ]
    return with_payload(flat_events_df.distinct(), "string", source="props").select(
        stable_uuid("event", *key_cols).alias("event_uuid"),
        col("event_id").alias("source_id"),
        "user_id",
        "event_type",
        deduplicate_map_keys(col("payload")).alias("event_data"),
        unix_millis("ts").alias("event_ms"),
        col("ts").alias("created_at"),
    )
