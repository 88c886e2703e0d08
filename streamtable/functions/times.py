"""Date and timestamp arithmetic in UTC, independent of the session time zone."""

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_format,
    date_from_unix_date,
    date_sub,
    dayofmonth,
    lit,
    lpad,
    replace,
    timestamp_add,
    timestamp_micros,
    timestamp_millis,
    unix_micros,
    weekday,
    when,
)

from streamtable.functions.numbers import floor_div
from streamtable.functions.text import matches

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

# Inclusive epoch millisecond bounds for the years 1 to 9999.
_MIN_EPOCH_MS = -62_135_596_800_000
_MAX_EPOCH_MS = 253_402_300_799_999

_DATE_AND_TIME = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d"
_UTC_TIME = _DATE_AND_TIME + r"(\.\d{1,6})?Z"
_ZONED_TIME = _DATE_AND_TIME + r"(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)"


def utc(year: int, month: int, day: int, hour: int = 0, minute: int = 0) -> datetime:
    """Build a timezone-aware UTC datetime."""
    return datetime(year, month, day, hour, minute, tzinfo=timezone.utc)


def utc_day(dt: datetime) -> date:
    """Return the UTC date of a datetime."""
    return dt.astimezone(timezone.utc).date()


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def format_interval(duration: timedelta) -> str:
    """Format ``duration`` as an interval string for Spark time windows and watermarks."""
    return f"{to_micros(duration)} microseconds"


def add_duration(timestamp: Column | str, duration: timedelta) -> Column:
    """Add ``duration`` to ``timestamp`` as elapsed time, unaffected by daylight saving."""
    return timestamp_micros(unix_micros(timestamp) + to_micros(duration))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end``, including the fractional part."""
    return micros_between(start, end) / 1e6


def in_period(timestamp_col: str, start: datetime, end: datetime) -> Column:
    """Check whether ``timestamp_col`` is in the half-open interval ``[start, end)``."""
    return (col(timestamp_col) >= lit(start)) & (col(timestamp_col) < lit(end))


def period_index(timestamp: Column | str, period: timedelta) -> Column:
    """Return the index of the period containing ``timestamp``, counted from the Unix epoch."""
    return floor_div(unix_micros(timestamp), to_micros(period))


def ceil_period_index(timestamp: Column | str, period: timedelta) -> Column:
    """Return the index of the first period that starts at or after ``timestamp``."""
    return -floor_div(-unix_micros(timestamp), to_micros(period))


def period_index_of(dt: datetime, period: timedelta) -> int:
    """Compute ``period_index`` for a Python datetime."""
    return (dt - EPOCH) // period


def period_start(index: Column, period: timedelta) -> Column:
    """Return the start timestamp of the period at ``index``."""
    return timestamp_micros(index.cast("bigint") * to_micros(period))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def week_start(day: Column | str) -> Column:
    """Return the Monday of the week containing ``day``."""
    return date_sub(day, weekday(day))


def date_parts(timestamp: Column | str) -> dict[str, Column]:
    """Return the UTC ``year``, ``month`` and ``day`` of ``timestamp`` as zero-padded strings."""
    day = utc_date(timestamp)
    return {
        "year": lpad(F.year(day).cast("string"), 4, "0"),
        "month": lpad(F.month(day).cast("string"), 2, "0"),
        "day": lpad(dayofmonth(day).cast("string"), 2, "0"),
    }


def from_epoch_ms(epoch_ms: Column) -> Column:
    """Convert epoch milliseconds to a timestamp; null outside the years 1 to 9999."""
    return timestamp_millis(
        when(epoch_ms.between(_MIN_EPOCH_MS, _MAX_EPOCH_MS), epoch_ms)
    )


def format_iso_time(timestamp: Column | str) -> Column:
    """Format ``timestamp`` as ISO-8601 in UTC, with six fractional digits unless all are zero."""
    utc_ntz = timestamp_add(
        "MICROSECOND", unix_micros(timestamp), lit("1970-01-01").cast("timestamp_ntz")
    )
    text = date_format(utc_ntz, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
    return replace(text, lit(".000000"))


def parse_utc_time(text: Column) -> Column:
    """Parse an ISO-8601 timestamp with up to six fractional digits and ``Z``; null if invalid."""
    return _parse_time(text, _UTC_TIME)


def parse_zoned_time(text: Column) -> Column:
    """Parse an ISO-8601 timestamp ending in ``Z`` or a UTC offset; null if invalid."""
    return _parse_time(text, _ZONED_TIME)


def _parse_time(text: Column, pattern: str) -> Column:
    return when(
        matches(text, pattern) & ~text.startswith("0000"), text.try_cast("timestamp")
    )
