"""User message ingestion with data quality checks."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, when
from pyspark.sql.streaming import StreamingQuery

from streamtable.jobs.user_table import USERS, as_written
from streamtable.operators.places import with_location
from streamtable.operators.validation import (
    NON_STRING_TYPES,
    violates_any,
    list_fields_of_type,
    matches_pattern,
    with_non_string_fields,
)
from streamtable.operators.writes import ROW_TTL
from streamtable.schemas import MESSAGE_SCHEMA, POSITION, USER_FIELDS
from streamtable.sources.feeds import Source
from streamtable.sources.namespaces import Namespace
from streamtable.sources.tables import BatchId, TableSpec
from streamtable.streaming.runner import cached, start_stream

_QUARANTINE_SPEC = TableSpec({**MESSAGE_SCHEMA, "status": "string"}, key=POSITION)
_ACCEPTED_SPEC = TableSpec(
    {**USERS.columns, "region_name": "string"}, USERS.key, USERS.partition_by
)

_FORMAT_RULES = [
    matches_pattern("email", "[^@]+@[^@]+"),
    matches_pattern("post_code", r"\d{5}"),
]


def gate(messages: DataFrame) -> DataFrame:
    """Parse the user fields and add a ``status``: ``accepted`` or the first validation failure."""
    status = (
        when(isnull("payload"), "malformed")
        .when(list_fields_of_type("absent", "null").isNotNull(), "incomplete")
        .when(list_fields_of_type(*NON_STRING_TYPES).isNotNull(), "wrong_type")
        .when(violates_any(_FORMAT_RULES), "bad_format")
        .otherwise("accepted")
    )
    user_cols = {name: col("payload")[name].cast("string") for name in USER_FIELDS}
    parsed_df = with_non_string_fields(messages, USER_FIELDS).withColumns(user_cols)
    return parsed_df.withColumn("status", status).drop("payload", "odd_fields")


class CheckedIngest:
    """Routes valid messages to ``accepted`` with their region, and raw invalid ones to ``quarantine``.

    A replayed batch writes only to the tables that the first attempt did not commit to.
    """

    def __init__(self, namespace: Namespace, post_codes: DataFrame):
        self.accepted = namespace.table("accepted_users", _ACCEPTED_SPEC)
        self.quarantine = namespace.table("quarantined_messages", _QUARANTINE_SPEC)
        self._post_codes = post_codes
        self._checkpoint = namespace.checkpoint("accepted_users")

    def start(
        self,
        messages: Source,
        trigger: str | None = None,
        clock: Column | None = None,
        ttl: timedelta = ROW_TTL,
    ) -> StreamingQuery:
        """Start a streaming query that validates and stores user messages."""
        rejected_payload = when(col("status") != "accepted", col("msg_value"))
        validated_stream = messages.transform(gate).transform(as_written, clock, ttl)
        output_stream = validated_stream.transform(
            lambda df: df.withColumn("msg_value", rejected_payload)
        )
        return start_stream(output_stream, self._write, self._checkpoint, trigger)

    def _write(self, batch_df: DataFrame, batch: BatchId) -> None:
        is_accepted = col("status") == "accepted"
        with cached(batch_df):
            self.accepted.append(
                with_location(batch_df.filter(is_accepted), self._post_codes), batch
            )
            self.quarantine.append(batch_df.filter(~is_accepted), batch)
