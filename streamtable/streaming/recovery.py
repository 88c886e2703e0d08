"""Restart simulation for verifying that ingestion recovers on the deployed storage backend."""

from datetime import datetime

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from streamtable.jobs.user_table import USERS, user_rows
from streamtable.sources.namespaces import Namespace
from streamtable.sources.replay import stream_incremental_loads, split_by_arrival
from streamtable.sources.tables import BatchId, Table
from streamtable.streaming.ingest import start_user_ingest
from streamtable.streaming.runner import start_stream


class SimulatedCrash(RuntimeError):
    """Raised to fail a query after a batch is written but before it is committed to the checkpoint."""


def simulate_restarts(
    namespace: Namespace, messages: DataFrame, stop_at: datetime
) -> DataFrame:
    """Ingest ``messages`` in three runs that share a checkpoint, and return the table's rows.

    The first run processes messages sent before ``stop_at`` and stops cleanly. The second starts
    on the rest and crashes, and the third finishes. ``resumed`` flags rows from the last two runs.
    """
    # Disable compaction, which would obscure which run wrote each row.
    table = Table(
        namespace.spark, namespace.location("users"), USERS, compact_after=None
    )
    checkpoint = namespace.checkpoint("users")
    clock = col("msg_timestamp")
    splits = split_by_arrival(messages, "msg_timestamp", [stop_at])
    incremental_loads = stream_incremental_loads(splits, namespace.location("topic"))

    start_user_ingest(
        next(incremental_loads), table, checkpoint, clock=clock
    ).awaitTermination()
    version_at_stop = table.version

    source = next(incremental_loads)
    _write_one_batch_and_crash(user_rows(source, clock), table, checkpoint)
    start_user_ingest(source, table, checkpoint, clock=clock).awaitTermination()
    return table.read_with_version().withColumn(
        "resumed", col("version") > version_at_stop
    )


def _write_one_batch_and_crash(
    stream_df: DataFrame, table: Table, checkpoint: str
) -> None:
    written_batch_ids = []

    def write_and_crash(batch_df: DataFrame, batch_id: BatchId) -> None:
        table.append(batch_df, batch_id)
        written_batch_ids.append(batch_id)
        raise SimulatedCrash(
            f"the drill stops the stream after batch {batch_id.number}"
        )

    try:
        start_stream(stream_df, write_and_crash, checkpoint).awaitTermination()
    except StreamingQueryException:
        if not written_batch_ids:
            raise
