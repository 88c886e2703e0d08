"""Plans for ingesting topics and event streams into tables.

Plans that replay historical data use each message's send time as its ingest time.
"""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, octet_length, size, when, zeroifnull

from streamtable.functions.times import utc
from streamtable.jobs.feeds import run_synthetic_user_feed, run_profile_feed
from streamtable.jobs.producers import publish_forms
from streamtable.jobs.user_table import USERS, query_live_rows
from streamtable.operators.records import union_by_name
from streamtable.schemas import DATE_PARTS, POSITION, PROFILE_SCHEMA, USER_FIELDS
from streamtable.sources.connectors import FolderStore
from streamtable.sources.datasets import load, load_stream
from streamtable.sources.namespaces import Namespace
from streamtable.streaming import ingest
from streamtable.streaming.checked_ingest import CheckedIngest
from streamtable.streaming.monitored_ingest import MonitoredIngest
from streamtable.streaming.recovery import simulate_restarts

_RESTART_CUTOFF = utc(2024, 3, 1)
_ATTEMPTS_CUTOFF = utc(2024, 3, 3, 23)
_RESPONSES_CUTOFF = utc(2024, 2, 1)

LIVE_USERS_PER_DAY_SQL = """
    SELECT to_date(split_part(registered_date, 'T', 1)) AS registered_on,
           count(*) AS n_users,
           count(DISTINCT email) AS n_emails
    FROM live_users
    GROUP BY ALL
"""


def ingest_users_stream(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Stream the user topic into a date-partitioned table with a one-day TTL."""
    namespace = Namespace.at(spark, home, "ingest_users")
    table = namespace.table("users", USERS, in_catalog=True)
    source = load_stream(spark, data_dir, "user_messages")
    ingest.start_user_ingest(
        source, table, namespace.checkpoint("users"), clock=col("msg_timestamp")
    ).awaitTermination()
    return table.read().drop("written_at")


def daily_signups_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the user topic, then count the stored users per day and gender."""
    users = ingest_users_stream(spark, data_dir)
    return users.groupBy(*DATE_PARTS, "gender").agg(count("*").alias("n_users"))


def publish_and_ingest_signups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish sign-up forms, ingest them at the current time, and query the table with SQL."""
    namespace = Namespace.fresh(spark, "end_to_end")
    topic = namespace.topic("signups")
    table = namespace.table("users", USERS)
    publish_forms(load(spark, data_dir, "signup_forms"), topic)
    checkpoint = namespace.checkpoint("users")
    ingest.start_user_ingest(topic.read_stream(), table, checkpoint).awaitTermination()
    return query_live_rows(
        table.read(), LIVE_USERS_PER_DAY_SQL, as_of=datetime.now(timezone.utc)
    )


def feed_and_query_external_store(
    spark: SparkSession, data_dir: str, cut: datetime = _ATTEMPTS_CUTOFF, seed: int = 0
) -> DataFrame:
    """Load synthetic users into a store via a topic in two runs, then query its live rows.

    The first run receives the attempts scheduled before ``cut``; the second receives all attempts.
    """
    namespace = Namespace.fresh(spark, "feed_store")
    store = FolderStore(namespace.location("store"))
    attempts = load(spark, data_dir, "task_runs")
    initial_attempts = attempts.filter(col("scheduled_at") < lit(cut))
    run_synthetic_user_feed(
        initial_attempts, seed, namespace.topic("signups"), store, namespace
    )
    first_run_end = lit(datetime.now(timezone.utc))
    users = run_synthetic_user_feed(
        attempts, seed, namespace.topic("signups"), store, namespace
    )
    live_users = query_live_rows(
        users.read(), "SELECT * FROM live_users", datetime.now(timezone.utc)
    )
    run_no = when(col("created_at") > first_run_end, 2).otherwise(1)
    return live_users.select(*POSITION, run_no.alias("run_no"), *USER_FIELDS)


def publish_and_ingest_profiles(
    spark: SparkSession, data_dir: str, cut: datetime = _RESPONSES_CUTOFF
) -> DataFrame:
    """Load profile responses into the typed table via a topic, exactly once across two runs.

    The first run receives the responses fetched before ``cut``; the second receives all responses.
    """
    namespace = Namespace.fresh(spark, "feed_profiles")
    topic = namespace.topic("profiles")
    table = namespace.table("typed_profiles", ingest.PROFILES_SPEC)
    responses = load(spark, data_dir, "profile_responses")
    run_profile_feed(
        responses.filter(col("fetched_at") < lit(cut)), topic, table, namespace
    )
    run_no = when(col("version") > table.version, 2).otherwise(1)
    run_profile_feed(responses, topic, table, namespace)
    return table.read_with_version().select(
        "id", run_no.alias("run_no"), *PROFILE_SCHEMA
    )


def resume_ingest_after_stop(
    spark: SparkSession, data_dir: str, stop_at: datetime = _RESTART_CUTOFF
) -> DataFrame:
    """Ingest each user message exactly once across a graceful shutdown and a crash."""
    messages = load(spark, data_dir, "user_messages")
    users = simulate_restarts(
        Namespace.fresh(spark, "restart_drill"), messages, stop_at
    )
    return users.select(*POSITION, "username", "email", "created_at", "resumed")


def ingest_users_checked_stream(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Store valid user messages enriched with their region, and quarantine invalid ones."""
    job = CheckedIngest(
        Namespace.at(spark, home, "checked"), load(spark, data_dir, "post_codes")
    )
    source = load_stream(spark, data_dir, "user_messages")
    job.start(source, clock=col("msg_timestamp")).awaitTermination()
    accepted = job.accepted.read().withColumn("status", lit("accepted"))
    raw_bytes = zeroifnull(octet_length("msg_value")).cast("bigint")
    combined = union_by_name(
        [accepted, job.quarantine.read().withColumn("raw_bytes", raw_bytes)]
    )
    return combined.select(
        *POSITION, "status", "email", "post_code", "region_name", "raw_bytes"
    )


def ingest_progress_metrics(
    spark: SparkSession, data_dir: str, batches: int = 3, home: str | None = None
) -> DataFrame:
    """Ingest the user topic's files, recording offsets, row counts and timing per micro-batch."""
    job = MonitoredIngest(Namespace.at(spark, home, "ingest_progress"))
    source = load_stream(spark, data_dir, "user_messages", batches)
    job.start(source, clock=col("msg_timestamp")).awaitTermination()
    return job.progress.read()


def ingest_profiles_stream(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Stream the typed profile topic into a table keyed by UUID."""
    namespace = Namespace.at(spark, home, "ingest_profiles")
    table = namespace.table("profiles", ingest.PROFILES_SPEC, in_catalog=True)
    source = load_stream(spark, data_dir, "profile_messages")
    ingest.start_profile_ingest(
        source, table, namespace.checkpoint("profiles")
    ).awaitTermination()
    return table.read()


def unify_user_topics_stream(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Stream the current and legacy user topics into one table with a common schema."""
    job = ingest.UnifiedIngest(Namespace.at(spark, home, "unify_topics"))
    topics = ("user_messages", "profile_messages")
    job.start(
        {name: load_stream(spark, data_dir, name) for name in topics}
    ).awaitTermination()
    return job.users.read().select(
        "source_table", *POSITION, *ingest.UNIFIED_FIELDS, "created_at"
    )


def ingest_events_stream(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Stream user events into a table, deduplicating redelivered events."""
    namespace = Namespace.at(spark, home, "ingest_events")
    table = namespace.table("events", ingest.EVENTS_SPEC, in_catalog=True)
    source = load_stream(spark, data_dir, "user_events")
    ingest.start_event_ingest(
        source, table, namespace.checkpoint("events")
    ).awaitTermination()
    event_data = col("event_data")
    derived_cols = {
        "n_entries": when(event_data.isNotNull(), size(event_data)),
        "page": event_data["page"],
    }
    return table.read().withColumns(derived_cols).drop("event_data", "arrival_date")


def enrich_events_stream(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Enrich streaming events with account attributes, keeping events with no matching account."""
    namespace = Namespace.at(spark, home, "enrich_events")
    table = namespace.table("enriched_events", ingest.ENRICHED_EVENTS_SPEC)
    ingest.start_event_enrichment(
        load_stream(spark, data_dir, "user_events"),
        load(spark, data_dir, "user_accounts"),
        table,
        namespace.checkpoint("enriched_events"),
    ).awaitTermination()
    return table.read()
