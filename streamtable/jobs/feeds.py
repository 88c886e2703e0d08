"""Recurring jobs that publish records to a persistent topic and ingest them into a table."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame

from streamtable.jobs import producers
from streamtable.jobs.ledger import process_once
from streamtable.jobs.producers import Topic
from streamtable.jobs.user_table import USERS
from streamtable.operators.writes import ROW_TTL
from streamtable.sources.connectors import ConnectorTable, Store
from streamtable.sources.namespaces import Namespace
from streamtable.sources.tables import WriteResult, BatchId, Table, TableSpec
from streamtable.streaming.ingest import start_profile_ingest, start_user_ingest


class Outbox:
    """Topic wrapper that deduplicates records by ID across runs."""

    def __init__(self, namespace: Namespace, topic: Topic):
        self._namespace, self._topic = namespace, topic

    def publish(self, records: DataFrame, fields: Sequence[str], order_by: str) -> None:
        """Publish the records not sent yet, using ``order_by`` as the deduplication key."""

        def publish_batch(write_result: WriteResult, batch_id: BatchId) -> None:
            self._topic.publish(write_result.read(), fields, order_by, batch_id)

        selected_df = records.select(*dict.fromkeys([order_by, *fields]))
        spec = TableSpec(dict(selected_df.dtypes), key=(order_by,))
        process_once(
            self._namespace.table(f"{self._topic.name}_by_{order_by}", spec),
            selected_df,
            publish_batch,
        )


def get_checkpoint_path(state_namespace: Namespace, topic: Topic, store: Store) -> str:
    """Return the checkpoint path for ingesting ``topic`` into ``store``, unique per store."""
    return state_namespace.checkpoint(
        f"{topic.name}_to_{uuid.uuid5(uuid.NAMESPACE_URL, store.address)}"
    )


def run_synthetic_user_feed(
    attempts: DataFrame,
    seed: int,
    topic: Topic,
    store: Store,
    state_namespace: Namespace,
) -> ConnectorTable:
    """Publish a synthetic user per new successful attempt, then ingest the topic into ``store``.

    ``state_namespace`` holds the checkpoint and the ledger of published records. Returns the
    store's user table.
    """
    user_table = store.table(state_namespace.spark, "users", USERS, ROW_TTL)
    producers.publish_synthetic_users(attempts, Outbox(state_namespace, topic), seed)
    checkpoint_path = get_checkpoint_path(state_namespace, topic, store)
    start_user_ingest(
        topic.read_stream(), user_table, checkpoint_path
    ).awaitTermination()
    return user_table


def run_profile_feed(
    responses: DataFrame,
    topic: Topic,
    table: Table | ConnectorTable,
    state_namespace: Namespace,
) -> None:
    """Publish the profile from each new API response, then ingest the topic into ``table``.

    ``state_namespace`` holds the checkpoint, the ledger of published records, and the
    ``failed_replies`` dead-letter table.
    """
    dead_letter_table = state_namespace.table(
        "failed_replies", producers.FAILED_RESPONSES
    )
    producers.publish_profiles(
        responses, Outbox(state_namespace, topic), dead_letter_table
    )
    checkpoint_path = state_namespace.checkpoint(f"{topic.name}_to_profiles")
    start_profile_ingest(topic.read_stream(), table, checkpoint_path).awaitTermination()
