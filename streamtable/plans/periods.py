"""Default timestamps and reporting periods for the plans, all in UTC."""

from streamtable.functions.times import HOUR, WEEK, utc

# Default as-of time for reports.
NOW = utc(2024, 3, 4)

LAST_HOUR = NOW - HOUR
WEEK_AGO = NOW - WEEK
TWO_WEEKS_AGO = NOW - 2 * WEEK
TEN_WEEKS_AGO = NOW - 10 * WEEK

# End of the user table's write log, used as the as-of time for row expiry.
LOG_END = utc(2024, 2, 27, 6)
