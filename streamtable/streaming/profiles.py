"""Streaming table of the latest profile for each email address."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit
from pyspark.sql.streaming import StreamingQuery

from streamtable.functions.payloads import string_value
from streamtable.functions.text import normalize_text
from streamtable.operators.keyed import latest_with_totals
from streamtable.operators.records import with_payload
from streamtable.schemas import POSITION, POSITION_COLUMNS, string_columns
from streamtable.sources.feeds import Source
from streamtable.sources.tables import BatchId, Table, TableSpec
from streamtable.streaming.runner import start_stream

_PROFILE_FIELDS = ("first_name", "last_name", "address", "post_code", "phone")

_PROFILES_SPEC = TableSpec(
    {
        **string_columns(["email", *_PROFILE_FIELDS]),
        "updated_at": "timestamp",
        **POSITION_COLUMNS,
        "first_seen_at": "timestamp",
        "n_messages": "bigint",
    },
    key=("email",),
)


class LatestProfiles(Table):
    """Merge-on-read table of the latest profile per email, ignoring its case and outer whitespace.

    Partial aggregates for an email can be merged in any order, so each micro-batch appends only
    its own, without reading the table or keeping state. Reads and compaction merge them.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, _PROFILES_SPEC)

    def start(
        self, messages: Source, checkpoint: str, trigger: str | None = None
    ) -> StreamingQuery:
        """Start ingesting user messages. A late-arriving message never overwrites a newer one."""

        def write_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
            self.append(self._merged(batch_df), batch_id)

        return start_stream(
            messages.transform(_extract_profiles), write_batch, checkpoint, trigger
        )

    def _merged(self, profiles_df: DataFrame) -> DataFrame:
        aggregations = {
            "first_seen_at": F.min("first_seen_at"),
            "n_messages": F.sum("n_messages"),
        }
        order_by = ["updated_at", *POSITION]
        return latest_with_totals(
            profiles_df.drop("load"), ["email"], order_by, **aggregations
        )


def _extract_profiles(messages: DataFrame) -> DataFrame:
    profiles_df = with_payload(
        messages, {"email": "variant", **string_columns(_PROFILE_FIELDS)}
    ).select(
        normalize_text(string_value(col("payload.email"))).alias("email"),
        *[f"payload.{name}" for name in _PROFILE_FIELDS],
        col("msg_timestamp").alias("updated_at"),
        *POSITION,
        col("msg_timestamp").alias("first_seen_at"),
        lit(1).alias("n_messages"),
    )
    return profiles_df.filter(isnotnull("email"))
