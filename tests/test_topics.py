"""Tests for file-backed topics and topic archiving."""

from datetime import timedelta
from unittest import mock

import pytest
from pyspark.sql.functions import col, lit

from streamtable.functions.times import DAY, HOUR, utc
from streamtable.jobs.archive import ARCHIVE, archive_topic, restore_topic
from streamtable.jobs.user_table import USERS
from streamtable.schemas import MESSAGE_SCHEMA, POSITION
from streamtable.sources.datasets import load
from streamtable.sources.tables import Table
from streamtable.streaming.ingest import start_user_ingest
from tests.building import NOON, make_df, make_message
from tests.comparing import assert_rows, list_data_files, collect_tuples
from tests.crashing import InjectedCrash, crash_before_write


def offsets(messages):
    return [offset for (offset,) in collect_tuples(messages.select("msg_offset"))]


def create_messages_df(spark, *timestamps):
    return make_df(
        spark,
        MESSAGE_SCHEMA,
        [make_message(n, "{}", ts) for n, ts in enumerate(timestamps)],
    )


def test_offsets_follow_sort_order_and_continue_after_retention(
    spark, namespace, as_if_large
):
    topic = namespace.topic("t", partitions=1)
    topic.publish(spark.range(0, 300, 3).repartition(4), ["id"], order_by="id")
    expected = [(n, f'{{"id":{3 * n}}}'.encode()) for n in range(100)]
    assert_rows(topic.read().select("msg_offset", "msg_value"), expected)

    assert topic.trim(as_of=utc(3000, 1, 1)) == []
    assert not list_data_files(namespace.location("t"))
    reopened = namespace.topic("t", partitions=1)
    reopened.publish(spark.range(2), ["id"], order_by="id")
    assert offsets(reopened.read()) == [100, 101]


def test_concurrent_producers_never_commit_duplicate_offsets(spark, namespace):
    original_write = Table._write

    def write_with_concurrent_publish(table, rows):
        with mock.patch.object(Table, "_write", original_write):
            namespace.topic("t", partitions=1).publish(
                spark.range(2), ["id"], order_by="id"
            )
        return original_write(table, rows)

    topic = namespace.topic("t", partitions=1)
    with mock.patch.object(Table, "_write", write_with_concurrent_publish):
        with pytest.raises(RuntimeError, match="another producer"):
            topic.publish(spark.range(3), ["id"], order_by="id")
    topic.publish(spark.range(3), ["id"], order_by="id")
    assert offsets(topic.read()) == [0, 1, 2, 3, 4]


def test_publish_continues_restored_offsets_beyond_32_bits(spark, namespace):
    topic = namespace.topic("t", partitions=2)
    topic.restore(make_df(spark, MESSAGE_SCHEMA, [make_message(2**40, "{}")]))
    topic.publish(spark.range(20), ["id"], order_by="id")
    for partition, first_offset in [(0, 2**40), (1, 0)]:
        actual = offsets(topic.read().filter(col("msg_partition") == partition))
        assert len(actual) > 1 and actual == list(
            range(first_offset, first_offset + len(actual))
        )
    with pytest.raises(ValueError, match="already"):
        topic.restore(create_messages_df(spark, NOON))


@pytest.mark.parametrize("whole_days, left", [(False, [2, 3]), (True, [1, 2, 3])])
def test_trim_at_retention_boundary(spark, namespace, whole_days, left):
    topic = namespace.topic("t")
    after_cutoff = NOON + timedelta(microseconds=1)
    topic.restore(
        create_messages_df(spark, NOON - DAY, NOON, after_cutoff, NOON + 9 * DAY)
    )
    topic.trim(NOON + 48 * HOUR, whole_days=whole_days)
    files = list_data_files(namespace.location("t"))
    assert (
        offsets(topic.read()) == offsets(spark.read.parquet(*map(str, files))) == left
    )
    topic.trim(NOON + 48 * HOUR, whole_days=whole_days)
    assert list_data_files(namespace.location("t")) == files


def test_stream_reads_new_messages_and_skips_expired_ones(spark, namespace):
    namespace.topic("t").restore(
        create_messages_df(spark, NOON - DAY, NOON, NOON + HOUR)
    )
    topic = namespace.topic("t", partitions=1)
    table = namespace.table("users", USERS)
    topic.trim(NOON + 48 * HOUR)
    for expected in ([2], [2, 3, 4]):
        start_user_ingest(
            topic.read_stream(), table, namespace.checkpoint("c")
        ).awaitTermination()
        assert offsets(table.read()) == expected
        topic.publish(spark.range(2), ["id"], order_by="id")


def read_ingested_table(namespace, topic, consumer="users"):
    table = namespace.table(consumer, USERS)
    start_user_ingest(
        topic.read_stream(), table, namespace.checkpoint(consumer)
    ).awaitTermination()
    return table.read()


def test_delivery_is_exactly_once_after_retention_or_compaction(spark, namespace):
    topic = namespace.topic("t", partitions=1)
    topic.restore(create_messages_df(spark, NOON, NOON + HOUR, NOON + DAY))
    read_ingested_table(namespace, topic)
    topic.trim(NOON + 48 * HOUR)
    assert offsets(read_ingested_table(namespace, topic)) == [0, 1, 2]
    topic.publish(spark.range(1), ["id"], order_by="id")
    read_ingested_table(namespace, topic)
    with mock.patch("streamtable.sources.topics.COMPACT_AFTER", 2):
        for _ in range(3):
            topic.publish(spark.range(1), ["id"], order_by="id")
    assert offsets(read_ingested_table(namespace, topic)) == [0, 1, 2, 3, 4, 5, 6]
    assert offsets(read_ingested_table(namespace, topic, "latecomer")) == [
        1,
        2,
        3,
        4,
        5,
        6,
    ]


def test_failed_publish_delivers_no_messages(spark, namespace):
    topic = namespace.topic("t", partitions=1)
    with crash_before_write(1), pytest.raises(InjectedCrash):
        topic.publish(
            spark.range(3).withColumn("email", lit("lost")), ["email"], order_by="id"
        )
    assert read_ingested_table(namespace, topic).isEmpty()
    topic.publish(
        spark.range(3).withColumn("email", lit("sent")), ["email"], order_by="id"
    )
    expected = topic.read().select(*POSITION, lit("sent"))
    assert_rows(
        read_ingested_table(namespace, topic).select(*POSITION, "email"),
        collect_tuples(expected),
    )


def test_running_stream_consumes_initially_empty_topic(spark, namespace):
    topic = namespace.topic("t", partitions=1)
    table = namespace.table("users", USERS)
    query = start_user_ingest(
        topic.read_stream(), table, namespace.checkpoint("c"), "0.2 seconds"
    )
    try:
        for _ in range(2):
            topic.publish(spark.range(2), ["id"], order_by="id")
            query.processAllAvailable()
    finally:
        query.stop()
    assert offsets(table.read()) == [0, 1, 2, 3]


def test_archive_round_trip_is_lossless_after_overlapping_writes(
    spark, awkward_dir, namespace
):
    messages = load(spark, awkward_dir, "user_messages")
    archive = namespace.table("a", ARCHIVE)
    for predicate in ("msg_partition = 0", "true", "msg_partition = 1"):
        archive_topic(archive, "users", messages.filter(predicate))
    archive_topic(archive, "others", create_messages_df(spark, NOON))
    topic = namespace.topic("restored")
    restore_topic(archive, "users", topic)
    assert_rows(topic.read(), collect_tuples(messages))
