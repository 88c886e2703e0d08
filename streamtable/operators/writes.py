"""Views of the user table's write log, with last-write-wins semantics and TTL expiry."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from streamtable.functions.times import in_period, add_duration
from streamtable.operators.keyed import earliest_per_key, latest_per_key
from streamtable.schemas import POSITION, USER_KEY

ROW_TTL = timedelta(seconds=86_400)


def with_expiry(writes: DataFrame, ttl: timedelta = ROW_TTL) -> DataFrame:
    """Set ``expires_at`` to the write time plus ``ttl``, so rewriting a row resets its TTL."""
    return writes.withColumn("expires_at", add_duration("written_at", ttl))


def get_current_rows(writes: DataFrame) -> DataFrame:
    """Return the latest write per key, even if expired. Nulls overwrite earlier values."""
    return latest_per_key(writes, USER_KEY, ["written_at"])


def get_live_rows(
    writes: DataFrame, as_of: datetime, ttl: timedelta | None = None
) -> DataFrame:
    """Return the current rows that expire after ``as_of``.

    Each write's ``expires_at`` is used unless a uniform ``ttl`` is given. In that case an expired
    write cannot supersede a live one, so the expiry filter is pushed down to the scan.
    """
    if ttl is None:
        return get_current_rows(writes).filter(col("expires_at") > lit(as_of))
    unexpired = writes.filter(col("written_at") > lit(as_of - ttl))
    return with_expiry(get_current_rows(unexpired), ttl)


def get_rows_by_ingest_time(
    writes: DataFrame, start: datetime, end: datetime | None = None
) -> DataFrame:
    """Return current rows ingested in ``[start, end)``, or exactly at ``start`` if ``end`` is None."""
    end = end or start + timedelta(microseconds=1)
    return get_current_rows(writes.filter(in_period("created_at", start, end)))


def get_latest_writes(writes: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` from each source message's latest write, after corrections and replays."""
    projected = writes.select(*POSITION, "written_at", *columns)
    return latest_per_key(projected, POSITION, ["written_at"]).drop("written_at")


def get_first_writes(writes: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` from each source message's earliest write."""
    projected = writes.select(*POSITION, "written_at", *columns)
    return earliest_per_key(projected, POSITION, ["written_at"]).drop("written_at")
