"""Ingestion, queries and maintenance for the day-partitioned user table."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit

from streamtable.functions.times import DAY, in_period, utc, utc_day
from streamtable.operators.ordered import number_rows
from streamtable.operators.records import (
    all_not_null,
    conform_to_schema,
    decode_text,
    stamp,
)
from streamtable.operators.writes import (
    ROW_TTL,
    get_current_rows,
    get_live_rows,
    get_rows_by_ingest_time,
    with_expiry,
)
from streamtable.schemas import (
    DATE_PARTS,
    POSITION,
    USER_FIELDS,
    USER_KEY,
    USER_WRITE_SCHEMA,
)
from streamtable.sources.connectors import ConnectorTable
from streamtable.sources.tables import Partition, Table, TableSpec

USERS = TableSpec(
    {**USER_WRITE_SCHEMA, "expires_at": "timestamp"}, USER_KEY, DATE_PARTS
)


def user_rows(
    messages: DataFrame, clock: Column | None = None, lifetime: timedelta = ROW_TTL
) -> DataFrame:
    """Decode each message into a user table row, with ``clock`` as its ingest time.

    Malformed messages produce null fields.
    """
    return conform_to_schema(
        as_written(decode_text(messages, USER_FIELDS), clock, lifetime), USERS.columns
    )


def as_written(rows: DataFrame, clock: Column | None, lifetime: timedelta) -> DataFrame:
    """Add ingest time, day partition and expiry columns, dropping rows where ``clock`` is null."""
    timestamped_df = stamp(rows, clock).filter(all_not_null(DATE_PARTS))
    return with_expiry(
        timestamped_df.withColumn("written_at", col("created_at")), lifetime
    )


def import_writes(
    table: Table, writes: DataFrame, lifetime: timedelta = ROW_TTL
) -> None:
    """Append another consumer's write log, adding only the expiry time."""
    table.append(with_expiry(writes, lifetime))


def merge_backlog(table: Table, messages: DataFrame) -> None:
    """Insert messages missing from the table, using the message timestamp as the ingest time.

    Existing rows are never modified, so corrections are preserved. Only new messages are decoded,
    and only the position columns of existing rows are read.
    """
    new_messages = messages.join(
        table.read().select(*POSITION).distinct(), list(POSITION), "left_anti"
    )
    table.append(table.clustered(user_rows(new_messages, col("msg_timestamp"))))


def backfill(
    table: Table, messages: DataFrame, first_day: date, last_day: date
) -> list[str]:
    """Atomically overwrite a range of day partitions with the messages sent on those days.

    Returns the result of ``Table.reclaim()``.
    """
    start, last_day_start = (
        utc(day.year, day.month, day.day) for day in (first_day, last_day)
    )
    messages_in_range = messages.filter(
        in_period("msg_timestamp", start, last_day_start + DAY)
    )
    backfill_df = user_rows(messages_in_range, col("msg_timestamp"))
    partitions = table.partitions_between(*_partitions(first_day, last_day))
    table.rewrite(lambda _existing_df: backfill_df, partitions)
    return table.reclaim()


def purge(
    table: Table, as_of: datetime, lifetime: timedelta | None = None
) -> list[str]:
    """Delete all rows that are not live at ``as_of``. See ``get_live_rows`` for ``lifetime``.

    Planning needs only keys and timestamps. Partitions with no live rows are dropped without a full
    read, those with nothing to delete keep their files, and only the rest are rewritten. The commit
    is atomic, so an interrupted purge changes nothing. Returns the result of ``Table.reclaim()``.
    """
    writes = (
        with_expiry(table.read(), lifetime) if lifetime is not None else table.read()
    )
    is_unexpired = col("expires_at") > lit(as_of)
    partition_stats = writes.groupBy(*DATE_PARTS).agg(
        F.count("*").alias("n"), bool_or(is_unexpired)
    )
    stored_counts = {
        tuple(day): count
        for *day, count, has_unexpired in partition_stats.collect()
        if has_unexpired
    }
    live_df = get_live_rows(table.read(stored_counts), as_of, lifetime)
    live_counts = {
        tuple(day): count
        for *day, count in live_df.groupBy(*DATE_PARTS).count().collect()
    }
    clean_partitions = {
        day for day, count in live_counts.items() if count == stored_counts[day]
    }
    if affected_partitions := table.partitions() - clean_partitions:
        retained_df = table.clustered(
            get_live_rows(
                table.read(live_counts.keys() - clean_partitions), as_of, lifetime
            )
        )
        table.rewrite(
            lambda _existing_df: retained_df.sortWithinPartitions(*USER_KEY),
            affected_partitions,
        )
    return table.reclaim()


def read_day(table: Table | ConnectorTable, day: date) -> DataFrame:
    """Return the current rows of one day's partition, numbered by ``row_no`` in ingest order."""
    writes = table.read_between(*_partitions(day, day))
    return number_rows(
        get_current_rows(writes), DATE_PARTS, ["created_at", *POSITION], like=writes
    )


def read_created_between(
    table: Table | ConnectorTable, start: datetime, end: datetime | None = None
) -> DataFrame:
    """Apply ``get_rows_by_ingest_time`` to the table, pruning partitions outside the bounds."""
    writes = table.read_between(*_partitions(utc_day(start), utc_day(end or start)))
    return get_rows_by_ingest_time(writes, start, end)


def query_live_rows(
    writes: DataFrame,
    sql: str,
    as_of: datetime,
    lifetime: timedelta | None = None,
    view_name: str = "live_users",
) -> DataFrame:
    """Register the rows live at ``as_of`` as the temporary view ``view_name`` and run ``sql``."""
    get_live_rows(writes, as_of, lifetime).createOrReplaceTempView(view_name)
    return writes.sparkSession.sql(sql)


def _partitions(*days: date) -> list[Partition]:
    return [tuple(day.isoformat().split("-")) for day in days]
