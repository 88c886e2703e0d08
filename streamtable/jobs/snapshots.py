"""Nightly snapshots of the user table's live rows, retained beyond the row TTL."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_from_unix_date, explode, lit, sequence, when

from streamtable.functions.times import DAY, ceil_period_index
from streamtable.jobs.user_table import USERS
from streamtable.operators.keyed import latest_per_key
from streamtable.operators.writes import ROW_TTL, with_expiry
from streamtable.schemas import USER_KEY
from streamtable.sources.tables import Table, TableSpec

SNAPSHOTS = TableSpec(
    {**USERS.columns, "snapshot_date": "date"},
    key=("snapshot_date", *USER_KEY),
    partition_by=("snapshot_date",),
)


def take_snapshots(
    snapshot_table: Table,
    writes: DataFrame,
    through: date = date.max,
    lifetime: timedelta = ROW_TTL,
) -> None:
    """Snapshot the rows live at the start of each UTC day, up to and including ``through``.

    Each date has its own partition, and existing snapshots are left unchanged. All writes share
    one TTL, so the latest unexpired write for a key at midnight is its current row at that time,
    and all snapshots can be computed in a single pass.
    """
    start_day, end_day = (
        ceil_period_index(column, DAY).cast("int")
        for column in ("written_at", "expires_at")
    )
    snapshot_date = col("snapshot_date")
    unexpired_writes = (
        with_expiry(writes, lifetime)
        .withColumn(
            "night_no",
            explode(when(start_day < end_day, sequence(start_day, end_day - 1))),
        )
        .withColumn("snapshot_date", date_from_unix_date("night_no"))
        .filter(
            (snapshot_date <= lit(through))
            & ~snapshot_date.isin(list_snapshot_dates(snapshot_table))
        )
    )
    snapshot_table.append(
        snapshot_table.clustered(
            latest_per_key(unexpired_writes, SNAPSHOTS.key, ["written_at"])
        )
    )


def list_snapshot_dates(snapshot_table: Table) -> list[date]:
    """Return the available snapshot dates in ascending order."""
    return sorted(date.fromisoformat(day) for (day,) in snapshot_table.partitions())


def restore_snapshot(
    snapshot_table: Table, snapshot_date: date, target_table: Table
) -> None:
    """Restore one snapshot into a new user table, preserving the original row timestamps."""
    if snapshot_date not in list_snapshot_dates(snapshot_table):
        raise ValueError(f"{snapshot_table.path} has no snapshot of {snapshot_date}")
    if target_table.version:
        raise ValueError(f"{target_table.path} has been written to already")
    target_table.append(snapshot_table.read([(snapshot_date.isoformat(),)]))
