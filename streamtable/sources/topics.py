"""Parquet-backed message topics for use without a broker."""

from collections.abc import Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    get,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    xxhash64,
)

from streamtable.functions.payloads import encode_object
from streamtable.functions.times import utc_date, utc_day
from streamtable.operators.ordered import number_rows
from streamtable.schemas import MESSAGE_SCHEMA, POSITION
from streamtable.sources.feeds import Feed
from streamtable.sources.tables import (
    COMPACT_AFTER,
    WriteResult,
    BatchId,
    Properties,
    Table,
    TableSpec,
)

NUM_PARTITIONS = 3
RETENTION = timedelta(hours=48)

_LOG_SPEC = TableSpec(
    {**MESSAGE_SCHEMA, "publication": "bigint", "msg_date": "date"},
    POSITION,
    partition_by=("msg_date",),
)
_TIMESTAMP_TYPE_CREATE_TIME = 0


class FolderTopic:
    """A date-partitioned message log, created if it does not exist.

    Each topic partition's next offset is committed with the messages, so offsets continue
    without a scan, even after retention has emptied the topic. If two jobs modify the topic
    concurrently, the later one fails.
    """

    def __init__(
        self, spark: SparkSession, path: str, partitions: int = NUM_PARTITIONS
    ):
        if partitions < 1:
            raise ValueError("a topic needs at least one partition")
        self._log = Table(spark, path, _LOG_SPEC, compact_after=None)
        self._partitions = partitions
        self.name = self._log.path.rpartition("/")[2]

    def read(self) -> DataFrame:
        """Read all retained messages."""
        return self._log.read().select(*MESSAGE_SCHEMA)

    def read_stream(self) -> Feed:
        """Stream all retained and future messages exactly once.

        The stream tracks topic versions rather than data files, and each message records the
        version that committed it. It therefore ignores uncommitted files from failed producers and
        does not redeliver messages rewritten by retention or compaction.
        """

        def fetch_messages(notifications_df: DataFrame) -> DataFrame:
            notifications = notifications_df.collect()
            versions = [row.version for row in notifications]
            batch_time = timestamp_micros(
                lit(max((row.now for row in notifications), default=0))
            )
            stored_df = self._log.read_since(min(versions, default=0))
            messages_df = stored_df.filter(col("publication").isin(versions))
            return messages_df.select(*MESSAGE_SCHEMA, batch_time.alias("received_at"))

        # Evaluate the timestamp in the stream so it is checkpointed with the batch and reused on replay.
        now_micros = unix_micros(current_timestamp())
        return Feed(
            self._log.stream_versions().withColumn("now", now_micros), fetch_messages
        )

    def publish(
        self,
        df: DataFrame,
        fields: Sequence[str],
        order_by: str,
        batch: BatchId | None = None,
    ) -> None:
        """Publish the ``fields`` of each row as an unkeyed JSON message with the current timestamp.

        The unique column ``order_by`` hash-partitions the rows and orders them within each
        partition. Offsets are assigned by many tasks per partition, so a low partition count is
        not a bottleneck. An already committed ``batch`` is skipped.
        """
        if self._log.holds(batch):
            return
        self._log.compact(COMPACT_AFTER)
        partition_expr = pmod(xxhash64(order_by), lit(self._partitions))
        messages_df = df.select(
            partition_expr.alias("msg_partition"),
            col(order_by).alias("sequence"),
            encode_object(fields).alias("msg_value"),
        )
        version = self._log.version
        next_offsets = self._log.properties
        base_offsets = [
            next_offsets.get(str(partition), 0) for partition in range(self._partitions)
        ]
        base_offset = get(
            lit(base_offsets).cast("array<bigint>"), col("msg_partition").cast("int")
        )
        numbered_df = number_rows(
            messages_df, ["msg_partition"], ["sequence"]
        ).withColumns(
            {
                "msg_offset": base_offset + col("row_no") - 1,
                "topic": lit(self.name),
                "msg_key": lit(None),
                "msg_timestamp": lit(datetime.now(timezone.utc)),
                "timestamp_type": lit(_TIMESTAMP_TYPE_CREATE_TIME),
            }
        )
        self._append(numbered_df, version, batch)

    def restore(self, messages_df: DataFrame) -> None:
        """Load existing messages into a new topic, preserving their partitions, offsets and bytes."""
        if self._log.version:
            raise ValueError(f"topic {self.name} has been written to already")
        self._append(messages_df, after_version=0)

    def trim(
        self,
        as_of: datetime,
        retention: timedelta = RETENTION,
        whole_days: bool = False,
    ) -> list[str]:
        """Delete messages with a timestamp at or before ``as_of - retention``.

        Fully expired date partitions are dropped without being read. The partition containing the
        cutoff is rewritten if it has expired messages; ``whole_days`` skips that rewrite and keeps
        the partition until it fully expires. Returns the result of ``Table.reclaim()``.
        """
        cutoff = as_of - retention
        cutoff_date = utc_day(cutoff).isoformat()
        is_retained = (col("msg_date") >= cutoff_date) & (
            col("msg_timestamp") > lit(cutoff)
        )
        partitions_to_trim = {
            day for day in self._log.partitions() if day < (cutoff_date,)
        }
        if (
            not whole_days
            and not self._log.read([(cutoff_date,)]).filter(~is_retained).isEmpty()
        ):
            partitions_to_trim.add((cutoff_date,))
        if partitions_to_trim:
            self._log.rewrite(lambda df: df.filter(is_retained), partitions_to_trim)
        return self._log.reclaim()

    def _append(
        self, messages_df: DataFrame, after_version: int, batch: BatchId | None = None
    ) -> None:
        def compute_next_offsets(result: WriteResult) -> Properties:
            if self._log.version != after_version:
                raise RuntimeError(
                    f"another producer took the same offsets of topic {self.name}"
                )
            max_offsets = (
                result.read()
                .groupBy("msg_partition")
                .agg(F.max("msg_offset"))
                .collect()
            )
            return {
                str(partition): max_offset + 1 for partition, max_offset in max_offsets
            }

        metadata_cols = {
            "publication": lit(after_version + 1),
            "msg_date": utc_date("msg_timestamp"),
        }
        self._log.append(
            messages_df.withColumns(metadata_cols), batch, compute_next_offsets
        )
