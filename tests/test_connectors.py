"""Test how the library calls external connectors, using mocks and local substitutes."""

from unittest import mock

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql.functions import to_json

from streamtable.functions.times import DAY
from streamtable.jobs.user_table import USERS
from streamtable.schemas import MESSAGE_SCHEMA
from streamtable.sources.connectors import (
    CassandraStore,
    ConnectorTable,
    FolderStore,
    KafkaTopic,
)
from streamtable.sources.datasets import load, load_stream
from streamtable.streaming.ingest import (
    EVENTS_SPEC,
    start_event_ingest,
    start_user_ingest,
)
from tests.building import NOON, make_df
from tests.comparing import assert_rows, collect_tuples


def test_kafka_read_uses_earliest_offsets_and_message_schema(spark):
    kafka_schema = (
        "key binary, value binary, topic string, partition int, offset bigint"
    )
    kafka_schema += ", timestamp timestamp, timestampType int"
    kafka_df = make_df(spark, kafka_schema, [(None, b"{}", "signups", 2, 7, NOON, 0)])
    with mock.patch.object(DataFrameReader, "load", return_value=kafka_df) as mock_load:
        messages_df = KafkaTopic(spark, "broker.example:9092", "signups").read()
    expected_options = {
        "format": "kafka",
        "subscribe": "signups",
        "startingOffsets": "earliest",
    }
    assert expected_options.items() <= mock_load.call_args.kwargs.items()
    assert messages_df.dtypes == list(MESSAGE_SCHEMA.items())
    assert_rows(messages_df, [(7, 2, "signups", None, b"{}", NOON, 0)])


def test_publishes_records_to_kafka_as_unkeyed_json(spark, namespace):
    original_save = DataFrameWriter.save
    captured_options = {}

    def fake_save(writer, **options):
        captured_options.update(options)
        original_save(writer, namespace.location("sent"), format="parquet")

    with mock.patch.object(DataFrameWriter, "save", fake_save):
        KafkaTopic(spark, "broker.example:9092", "signups").publish(
            spark.range(1), ["id"], "id"
        )
    assert {"format": "kafka", "topic": "signups"}.items() <= captured_options.items()
    assert_rows(spark.read.parquet(namespace.location("sent")), [(b'{"id":0}',)])


def test_ingest_writes_bucketed_rows_through_generic_connector(
    spark, awkward_dir, namespace
):
    sink = ConnectorTable(
        spark, "orc", USERS, {"path": namespace.location("store")}, buckets=4
    )
    source_df = load_stream(spark, awkward_dir, "user_messages")
    start_user_ingest(source_df, sink, namespace.checkpoint("c")).awaitTermination()
    stored_df = spark.read.orc(namespace.location("store"))
    assert_rows(stored_df.select("bucket").distinct(), zip(range(4)))
    assert sink.read().columns == list(USERS.columns)
    expected_df = load(spark, awkward_dir, "user_messages").select("msg_offset")
    assert_rows(sink.read().select("msg_offset"), collect_tuples(expected_df))


def test_upserts_events_into_store(spark, awkward_dir, namespace, as_if_large):
    store = FolderStore(namespace.location("store"))
    events_table = store.table(spark, "e", EVENTS_SPEC)
    source_df = load_stream(spark, awkward_dir, "user_events")
    assert events_table.read().isEmpty()
    start_event_ingest(
        source_df, events_table, namespace.checkpoint("c")
    ).awaitTermination()
    columns = ["event_id", to_json("event_data")]
    raw_events_df = load(spark, awkward_dir, "user_events").select(*columns)
    assert_rows(
        events_table.read().select(*columns), collect_tuples(raw_events_df.distinct())
    )
    with pytest.raises(ValueError, match="another layout"):
        store.table(spark, "e", USERS)


def test_cassandra_table_has_full_primary_key_and_ttl(spark):
    parse_plan = spark._jsparkSession.sessionState().sqlParser().parsePlan
    with mock.patch.object(spark, "sql", side_effect=parse_plan) as mock_sql:
        CassandraStore("app").table(spark, "events", EVENTS_SPEC)
        assert "PARTITIONED BY (event_id)" in mock_sql.call_args.args[0]
        table = CassandraStore("app").table(spark, "users", USERS, DAY)
    ddl = mock_sql.call_args.args[0]
    assert "PARTITIONED BY (year, month, day, bucket)" in ddl
    assert "created_at.asc,msg_partition.asc,msg_offset.asc" in ddl
    assert table.options == {"keyspace": "app", "table": "users", "ttl": "86400"}
    with pytest.raises(ValueError, match="keyspace.table"):
        CassandraStore("").table(spark, "users", USERS, DAY)
