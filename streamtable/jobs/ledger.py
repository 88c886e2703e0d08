"""Idempotent row processing for recurring jobs whose runs may overlap or be interrupted."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from streamtable.sources.files import Folder
from streamtable.sources.tables import WriteResult, BatchId, Table


def process_once(
    ledger: Table,
    df: DataFrame,
    process_batch: Callable[[WriteResult, BatchId], object],
) -> None:
    """Append rows with new keys to ``ledger`` and pass them to ``process_batch`` as one batch.

    If an earlier run recorded a batch but did not complete it, that batch is replayed first with
    the same rows and batch ID, so tables that already committed it will skip it.
    """
    writer_id = ledger.path
    completion_markers = Folder(ledger.spark, f"{ledger.path}/_finished")

    def complete_batch(write_result: WriteResult, batch_number: int) -> None:
        # An empty write creates a directory only if the table is unpartitioned.
        if write_result.partitions and (
            ledger.spec.partition_by or not write_result.read().isEmpty()
        ):
            process_batch(write_result, BatchId(writer_id, batch_number))
        completion_markers.create_text(str(batch_number), "")

    last_batch = ledger.last_batch(writer_id) or 0
    if last_batch and not completion_markers.exists(str(last_batch)):
        complete_batch(ledger.last_added(writer_id), last_batch)
    complete_batch(
        ledger.append_new(df, BatchId(writer_id, last_batch + 1)), last_batch + 1
    )
