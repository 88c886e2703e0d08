"""The command line: the recurring jobs on a lasting namespace, and any plan by name."""

import argparse
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta, timezone
from functools import partial
from types import UnionType
from typing import get_args, get_type_hints

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from streamtable.functions.times import utc_day
from streamtable.jobs import archive, feeds, producers, snapshots, user_table
from streamtable.jobs.activity_store import ActivityStore
from streamtable.operators.writes import ROW_TTL
from streamtable.plans.index import Plan, get_all_plans
from streamtable.session import build_session
from streamtable.sources import connectors
from streamtable.sources.datasets import load
from streamtable.sources.namespaces import Namespace
from streamtable.sources.tables import Table
from streamtable.sources.topics import NUM_PARTITIONS, RETENTION
from streamtable.streaming.ingest import PROFILES_SPEC, start_user_ingest

Options = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Any failure is raised, so the process ends with an error."""
    options = _build_parser().parse_args(argv)
    if options.command is None:
        for name, plan in get_all_plans().items():
            print(f"{name:32} {plan.__doc__.splitlines()[0]}")
    else:
        options.command(SparkSession.getActiveSession() or build_session(), options)


def _publish(spark: SparkSession, options: Options) -> None:
    """Publish a user message for each row of DATA_DIR/signup_forms.parquet."""
    producers.publish_forms(
        load(spark, options.data_dir, "signup_forms"), _topic(spark, options)
    )


def _invent(spark: SparkSession, options: Options) -> None:
    """Publish an invented user for each new successful attempt in DATA_DIR/task_runs.parquet."""
    outbox = feeds.Outbox(Namespace(spark, options.namespace), _topic(spark, options))
    attempts = load(spark, options.data_dir, "task_runs")
    producers.publish_synthetic_users(attempts, outbox, options.seed)


def _profiles(spark: SparkSession, options: Options) -> None:
    """Publish the new replies in DATA_DIR/profile_responses.parquet, and ingest their topic."""
    namespace = Namespace(spark, options.namespace)
    store = _get_store(options)
    open_table = partial(store.table, spark) if store else namespace.table
    replies = load(spark, options.data_dir, "profile_responses")
    topic = _topic(spark, Options(**vars(options), topic="profiles"))
    feeds.run_profile_feed(
        replies, topic, open_table("typed_profiles", PROFILES_SPEC), namespace
    )


def _activity(spark: SparkSession, options: Options) -> None:
    """Store DATA_DIR/user_events.parquet, continue the sessions, and show the daily dashboard."""
    namespace = Namespace(spark, options.namespace)
    store = _get_store(options) or connectors.FolderStore(namespace.location("store"))
    job = ActivityStore(namespace, store)
    job.run(load(spark, options.data_dir, "user_events"))
    _write_or_show(job.dashboard.read(), options)


def _ingest(spark: SparkSession, options: Options) -> None:
    """Stream the topic into the user table, continuing where the last run stopped."""
    namespace = Namespace(spark, options.namespace)
    topic = _topic(spark, options)
    checkpoint = namespace.checkpoint(f"{topic.name}_to_users")
    if store := _get_store(options):
        checkpoint = feeds.get_checkpoint_path(namespace, topic, store)
    start_user_ingest(
        topic.read_stream(),
        _resolve_user_table(spark, options),
        checkpoint,
        options.trigger,
        col("msg_timestamp") if options.send_time else None,
        options.lifetime,
    ).awaitTermination()


def _merge(spark: SparkSession, options: Options) -> None:
    """Add the topic's messages of which the user table has no row."""
    user_table.merge_backlog(
        _get_namespace_user_table(spark, options), _topic(spark, options).read()
    )


def _backfill(spark: SparkSession, options: Options) -> None:
    """Rebuild a range of days of the user table from the topic."""
    table = _get_namespace_user_table(spark, options)
    messages = _topic(spark, options).read()
    _print_retired_paths(
        user_table.backfill(table, messages, options.first_day, options.last_day)
    )


def _purge(spark: SparkSession, options: Options) -> None:
    """Take the superseded and expired rows out of the user table."""
    _print_retired_paths(
        user_table.purge(_get_namespace_user_table(spark, options), options.as_of)
    )


def _trim(spark: SparkSession, options: Options) -> None:
    """Drop the messages of a topic folder that are past their retention."""
    topic = Namespace(spark, options.namespace).topic(options.topic)
    _print_retired_paths(
        topic.trim(options.as_of, options.retention, options.whole_days)
    )


def _archive(spark: SparkSession, options: Options) -> None:
    """Back up the topic's messages that the archive does not have yet."""
    backups = Table(spark, options.archive, archive.ARCHIVE)
    archive.archive_topic(backups, options.topic, _topic(spark, options).read())


def _restore(spark: SparkSession, options: Options) -> None:
    """Fill a new topic folder from the archive."""
    topic = Namespace(spark, options.namespace).topic(options.topic)
    archive.restore_topic(
        Table(spark, options.archive, archive.ARCHIVE), options.topic, topic
    )


def _snapshot(spark: SparkSession, options: Options) -> None:
    """Back up the user table's live rows of each past midnight that the archive lacks."""
    backup = Table(spark, options.archive, snapshots.SNAPSHOTS)
    writes = _resolve_user_table(spark, options).read()
    snapshots.take_snapshots(backup, writes, utc_day(options.as_of), options.lifetime)


def _recover(spark: SparkSession, options: Options) -> None:
    """Fill a new user table from the snapshot of one day."""
    backup = Table(spark, options.archive, snapshots.SNAPSHOTS)
    snapshots.restore_snapshot(
        backup, options.day, _get_namespace_user_table(spark, options)
    )


def _day(spark: SparkSession, options: Options) -> None:
    """Read one day of the user table in ingest order."""
    users = _resolve_user_table(spark, options)
    _write_or_show(user_table.read_day(users, options.day).orderBy("row_no"), options)


def _find(spark: SparkSession, options: Options) -> None:
    """Find stored users by ingest time: at START, or from START until before --end."""
    users = _resolve_user_table(spark, options)
    _write_or_show(
        user_table.read_created_between(users, options.start, options.end), options
    )


def _sql(spark: SparkSession, options: Options) -> None:
    """Run SQL in which live_users names the live rows of the user table."""
    writes = _resolve_user_table(spark, options).read()
    _write_or_show(
        user_table.query_live_rows(writes, options.statement, options.as_of), options
    )


def _run(spark: SparkSession, options: Options) -> None:
    """Run a plan on the datasets in DATA_DIR."""
    plan = get_all_plans()[options.plan]
    arguments = dict(
        _parse_plan_argument(plan, assignment) for assignment in options.set
    )
    _write_or_show(plan(spark, options.data_dir, **arguments), options)


def _parse_plan_argument(plan: Plan, assignment: str) -> tuple[str, object]:
    """Read ``name=value`` as the type that the plan declares for that keyword argument."""
    readers = {datetime: _instant, date: date.fromisoformat, timedelta: _duration}
    name, _, text = assignment.partition("=")
    declared = get_type_hints(plan).get(name)
    kind = get_args(declared)[0] if isinstance(declared, UnionType) else declared
    if kind not in (*readers, int, float, str):
        raise ValueError(
            f"{plan.__name__} has no argument {name!r} that can be set as text"
        )
    return name, readers.get(kind, kind)(text)


def _topic(spark: SparkSession, options: Options) -> producers.Topic:
    if options.kafka:
        return connectors.KafkaTopic(spark, options.kafka, options.topic)
    return Namespace(spark, options.namespace).topic(options.topic, options.partitions)


def _get_store(options: Options) -> connectors.Store | None:
    if options.cassandra:
        return connectors.CassandraStore(options.cassandra)
    return connectors.FolderStore(options.store) if options.store else None


def _resolve_user_table(
    spark: SparkSession, options: Options
) -> Table | connectors.ConnectorTable:
    if store := _get_store(options):
        return store.table(spark, "users", user_table.USERS, options.lifetime)
    return _get_namespace_user_table(spark, options)


def _get_namespace_user_table(spark: SparkSession, options: Options) -> Table:
    return Namespace(spark, options.namespace).table(
        "users", user_table.USERS, options.catalog
    )


def _write_or_show(result: DataFrame, options: Options) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.show, truncate=False)


def _print_retired_paths(paths: Sequence[str]) -> None:
    for path in paths:
        print(f"retired {path}")


def _instant(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)


def _duration(text: str) -> timedelta:
    units = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}
    if text[-1:] not in units:
        raise ValueError(f"{text!r} is not a duration such as 90s, 30m, 24h or 7d")
    return timedelta(**{units[text[-1]]: float(text[:-1])})


def _build_parser() -> argparse.ArgumentParser:
    flag = {"action": "store_true"}
    day = {"type": date.fromisoformat}
    span = {"type": _duration, "metavar": "DURATION"}
    arguments = {
        "namespace": dict(
            help="folder that holds the tables, topics and stream progress"
        ),
        "data_dir": dict(help="folder of input datasets"),
        "archive": dict(help="folder of the archive"),
        "plan": dict(
            choices=get_all_plans(), metavar="plan", help="a name that 'plans' lists"
        ),
        "statement": dict(help="Spark SQL text"),
        "start": dict(type=_instant, help="ISO-8601 time, by default in UTC"),
        "day": dict(**day, help="UTC day"),
        "first_day": dict(**day, help="first UTC day to rebuild"),
        "last_day": dict(**day, help="last UTC day to rebuild"),
        "--topic": dict(default="signups", help="name of the topic (default: signups)"),
        "--kafka": dict(
            metavar="SERVERS", help="use these brokers instead of a topic folder"
        ),
        "--cassandra": dict(
            metavar="KEYSPACE", help="keep the table in this Cassandra keyspace"
        ),
        "--store": dict(
            metavar="FOLDER", help="keep the table in this stand-in for Cassandra"
        ),
        "--seed": dict(
            type=int, default=0, help="decides which users are invented (default: 0)"
        ),
        "--partitions": dict(
            type=int, help=f"partitions to publish to (default: {NUM_PARTITIONS})"
        ),
        "--catalog": dict(
            **flag, help="keep the user table registered in Spark's catalog"
        ),
        "--trigger": dict(help="keep running at this interval, such as '30 seconds'"),
        "--send-time": dict(
            **flag, help="date rows by their send time, not processing time"
        ),
        "--lifetime": dict(**span, help="life of a row (default: 24h)"),
        "--retention": dict(
            **span, default=RETENTION, help="life of a message (default: 48h)"
        ),
        "--whole-days": dict(
            **flag, help="drop only whole days, so that nothing is rewritten"
        ),
        "--end": dict(
            type=_instant, metavar="TIME", help="ISO-8601 time, by default in UTC"
        ),
        "--as-of": dict(
            type=_instant, metavar="TIME", help="ISO-8601, in UTC (default: now)"
        ),
        "--set": dict(
            action="append", default=[], metavar="NAME=VALUE", help="a plan argument"
        ),
        "--output": dict(help="write the whole result to this new Parquet folder"),
        "--show": dict(
            type=int, default=20, help="rows to print without --output (default: 20)"
        ),
    }
    parser = argparse.ArgumentParser(prog="streamtable", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Callable[[SparkSession, Options], None], names: str) -> None:
        summary = command.__doc__
        sub = commands.add_parser(
            command.__name__.lstrip("_"), help=summary, description=summary
        )
        for name in names.split():
            sub.add_argument(name, **arguments[name])
        now = datetime.now(timezone.utc)
        sub.set_defaults(
            command=command, partitions=NUM_PARTITIONS, lifetime=ROW_TTL, as_of=now
        )

    stores = "--cassandra --store"
    add(_publish, "namespace data_dir --topic --kafka --partitions")
    add(_invent, "namespace data_dir --topic --kafka --partitions --seed")
    add(_profiles, f"namespace data_dir --kafka --partitions {stores}")
    add(_activity, f"namespace data_dir {stores} --output --show")
    add(
        _ingest,
        f"namespace --topic --kafka {stores} --catalog --trigger --send-time --lifetime",
    )
    add(_merge, "namespace --topic --kafka --catalog")
    add(_backfill, "namespace first_day last_day --topic --kafka --catalog")
    add(_purge, "namespace --catalog --as-of")
    add(_trim, "namespace --topic --as-of --retention --whole-days")
    add(_archive, "namespace archive --topic --kafka")
    add(_restore, "namespace archive --topic")
    add(_snapshot, f"namespace archive {stores} --catalog --as-of --lifetime")
    add(_recover, "namespace archive day --catalog")
    add(_day, f"namespace day {stores} --catalog --output --show")
    add(_find, f"namespace start --end {stores} --catalog --output --show")
    add(_sql, f"namespace statement {stores} --catalog --as-of --output --show")
    add(_run, "plan data_dir --set --output --show")
    commands.add_parser("plans", help="List the plans.").set_defaults(command=None)
    return parser
