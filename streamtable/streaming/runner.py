"""Shared streaming helpers for checkpoints, triggers and micro-batch ids."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from streamtable.sources.feeds import Feed, Source
from streamtable.sources.tables import BatchId


def start_stream(
    rows: Source,
    write_fn: Callable[[DataFrame, BatchId], object],
    checkpoint: str,
    trigger: str | None = None,
) -> StreamingQuery:
    """Pass each micro-batch of ``rows`` to ``write_fn``, resuming from ``checkpoint``.

    ``trigger`` is an interval such as ``"30 seconds"``. If omitted, the query processes all
    available data and stops. ``awaitTermination()`` raises any failure.

    After a crash, Spark replays the last batch with the same ``BatchId``, which lets tables write
    idempotently. The writer is identified by query id rather than checkpoint path, so a query
    started from scratch is not mistaken for a replay.
    """
    feed = rows if isinstance(rows, Feed) else Feed(rows, lambda batch_df: batch_df)

    def write_batch(batch_df: DataFrame, batch_number: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        write_fn(feed.fetch(batch_df), BatchId(query_id, batch_number))

    writer = feed.notices.writeStream.foreachBatch(write_batch)
    trigger_options = {"processingTime": trigger} if trigger else {"availableNow": True}
    return (
        writer.trigger(**trigger_options)
        .option("checkpointLocation", str(checkpoint))
        .start()
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a batch for reuse within the context. Lost blocks are recomputed from the source."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
