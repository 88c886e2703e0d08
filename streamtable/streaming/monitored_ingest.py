"""User ingestion with per-batch progress metrics."""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, octet_length
from pyspark.sql.streaming import StreamingQuery

from streamtable.functions.numbers import total
from streamtable.jobs.user_table import USERS, user_rows
from streamtable.operators.records import union_by_name, stamp
from streamtable.sources.feeds import Source
from streamtable.sources.namespaces import Namespace
from streamtable.sources.tables import BatchId, TableSpec
from streamtable.streaming.runner import cached, start_stream

_PROGRESS_SPEC = TableSpec(
    {
        "batch_id": "bigint",
        "msg_partition": "bigint",
        "first_offset": "bigint",
        "last_offset": "bigint",
        "rows_read": "bigint",
        "bytes_read": "bigint",
        "rows_written": "bigint",
        "batch_started_at": "timestamp",
        "batch_seconds": "double",
    },
    key=("batch_id", "msg_partition"),
)


class MonitoredIngest:
    """Ingests into ``users`` and appends one ``progress`` row per micro-batch and topic partition.

    ``rows_written`` is counted from the output files, so data loss between the topic and the
    table shows up as a mismatch with ``rows_read``.
    """

    def __init__(self, namespace: Namespace):
        self.users = namespace.table("users", USERS)
        self.progress = namespace.table("ingest_progress", _PROGRESS_SPEC)
        self._checkpoint = namespace.checkpoint("users")

    def start(
        self, messages: Source, trigger: str | None = None, clock: Column | None = None
    ) -> StreamingQuery:
        """Start ingesting a stream of user messages and recording progress metrics."""
        timestamped_source = messages.transform(stamp, clock)
        return start_stream(timestamped_source, self._write, self._checkpoint, trigger)

    def _write(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        started_at = datetime.now(timezone.utc)
        with cached(batch_df):
            write_result = self.users.append(
                user_rows(batch_df, col("created_at")), batch_id
            )
            elapsed = datetime.now(timezone.utc) - started_at
            written_df = write_result.read().select(
                "msg_partition", lit(1).alias("written")
            )
            metrics_df = (
                union_by_name([batch_df, written_df])
                .groupBy("msg_partition")
                .agg(
                    lit(batch_id.number).alias("batch_id"),
                    F.min("msg_offset").alias("first_offset"),
                    F.max("msg_offset").alias("last_offset"),
                    count("msg_offset").alias("rows_read"),
                    total(octet_length("msg_value")).alias("bytes_read"),
                    total("written").alias("rows_written"),
                    lit(started_at).alias("batch_started_at"),
                    lit(elapsed.total_seconds()).alias("batch_seconds"),
                )
            )
            self.progress.append(metrics_df, batch_id)
