"""Plans for publishing to, inspecting, applying retention to and archiving topics."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import md5, octet_length

from streamtable.jobs import archive, producers
from streamtable.operators.records import decode_text, union_sources
from streamtable.plans.periods import NOW
from streamtable.reports.delivery import get_oldest_messages
from streamtable.schemas import POSITION
from streamtable.sources.datasets import load
from streamtable.sources.namespaces import Namespace
from streamtable.sources.topics import NUM_PARTITIONS, RETENTION


def publish_signups(
    spark: SparkSession, data_dir: str, partitions: int = NUM_PARTITIONS
) -> DataFrame:
    """Publish a user record for each sign-up form, and read the messages back."""
    topic = Namespace.fresh(spark, "publish_signups").topic("signups", partitions)
    producers.publish_forms(load(spark, data_dir, "signup_forms"), topic)
    fields = producers.RECORD_FIELDS
    return decode_text(topic.read(), fields).select(*POSITION, *fields)


def publish_generated_users(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Publish one synthetic user per successful scheduled run, for demos and load tests."""
    topic = Namespace.fresh(spark, "publish_invented").topic("signups")
    return producers.publish_synthetic_users(
        load(spark, data_dir, "task_runs"), topic, seed
    )


def publish_api_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish profiles from stored profile API responses and quarantine failed responses."""
    namespace = Namespace.fresh(spark, "publish_profiles")
    return producers.publish_profiles(
        load(spark, data_dir, "profile_responses"),
        namespace.topic("profiles"),
        namespace.table("failed_replies", producers.FAILED_RESPONSES),
    )


def peek_topic(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return the ``n`` oldest messages in the user topic, to check that data is arriving."""
    return get_oldest_messages(load(spark, data_dir, "user_messages"), n)


def apply_topic_retention(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = NOW,
    retention: timedelta = RETENTION,
) -> DataFrame:
    """Load the user topic, delete messages past the retention period, and return the rest."""
    topic = Namespace.fresh(spark, "retention").topic("signups")
    topic.restore(load(spark, data_dir, "user_messages"))
    topic.trim(as_of, retention)
    value_bytes = octet_length("msg_value").cast("bigint").alias("value_bytes")
    return topic.read().select(*POSITION, "msg_timestamp", value_bytes)


def archive_and_restore_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive both topics by day, restore them, and return the restored messages with checksums."""
    namespace = Namespace.fresh(spark, "archive")
    archive_table = namespace.table("archive", archive.ARCHIVE)
    restored = {}
    for name in ("user_messages", "profile_messages"):
        archive.archive_topic(archive_table, name, load(spark, data_dir, name))
        topic = namespace.topic(f"restored_{name}")
        archive.restore_topic(archive_table, name, topic)
        restored[name] = topic.read()
    return union_sources(restored).select(
        "source_table",
        *POSITION,
        "topic",
        "msg_timestamp",
        md5("msg_key").alias("key_md5"),
        md5("msg_value").alias("value_md5"),
    )
