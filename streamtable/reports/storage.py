"""Reports on the contents of the user table, derived from its write log."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lag,
    least,
    lit,
    struct,
    when,
)

from streamtable.functions.numbers import total
from streamtable.functions.times import HOUR, ceil_period_index, period_start
from streamtable.operators.calendars import (
    clamp_period,
    period_range,
    totals_per_period,
)
from streamtable.operators.keyed import latest_per_key, latest_with_totals
from streamtable.operators.ordered import OrderedGroups, min_after, min_before, previous
from streamtable.operators.records import union_by_name
from streamtable.operators.writes import ROW_TTL, get_current_rows, with_expiry
from streamtable.schemas import DATE_PARTS, POSITION, USER_KEY


def get_rows_with_version_counts(writes: DataFrame) -> DataFrame:
    """Return the current row for each key, with its number of distinct versions."""
    version_counts = writes.groupBy(*USER_KEY).agg(
        count_distinct("written_at").alias("n_versions")
    )
    return get_current_rows(writes).join(version_counts, list(USER_KEY))


def simulate_ingest_time_upsert(writes: DataFrame) -> DataFrame:
    """Simulate an upsert keyed only on day and ingest time, counting the overwritten users.

    All messages in a batch share an ingest time, so they overwrite each other under that key.
    """
    projected = writes.select(*USER_KEY, "username", "email", "written_at")
    return latest_with_totals(
        latest_per_key(projected, USER_KEY, ["written_at"]),
        [*DATE_PARTS, "created_at"],
        ["written_at", *POSITION],
        n_overwritten=count("*") - 1,
    )


def compute_row_counts(
    writes: DataFrame, as_of: datetime, ttl: timedelta = ROW_TTL
) -> DataFrame:
    """Count writes, keys, live keys and source messages per day, plus a grand total row."""
    key_stats = writes.groupBy(*USER_KEY).agg(
        count("*").alias("n_writes"),
        (F.max("written_at") > lit(as_of - ttl)).alias("is_live"),
    )
    exploded = key_stats.withColumn("is_total", explode(lit([False, True])))
    fallback_total_row = writes.sparkSession.range(1).select(
        lit(True).alias("is_total")
    )
    date_cols = [when(~col("is_total"), col(name)).alias(name) for name in DATE_PARTS]
    return (
        union_by_name([exploded, fallback_total_row])
        .groupBy("is_total", *date_cols)
        .agg(
            total("n_writes").alias("n_writes"),
            count("n_writes").alias("n_rows"),
            count_if("is_live").alias("n_live"),
            count_distinct(*POSITION).alias("n_messages"),
        )
    )


def build_live_timeline(
    writes: DataFrame,
    start_time: datetime,
    end_time: datetime,
    ttl: timedelta = ROW_TTL,
) -> DataFrame:
    """Count live and expired keys at each hour boundary in a time range.

    Each write emits +1 at the hour it becomes live and -1 at the hour it expires, and the counts
    are running sums of these deltas. Writes are rounded to hours before being compared within a
    key, so each key contributes at most two rows per hour in the range.
    """
    hours = period_range(start_time, end_time, HOUR)
    spans = (
        with_expiry(writes, ttl)
        .select(
            *USER_KEY,
            clamp_period(ceil_period_index("written_at", HOUR), hours).alias("start"),
            clamp_period(ceil_period_index("expires_at", HOUR), hours).alias("stop"),
        )
        .distinct()
    )
    previous_stop = lag("stop").over(
        Window.partitionBy(*USER_KEY).orderBy("start", "stop")
    )
    deltas = spans.withColumn("covered", previous_stop).selectExpr(
        "stack(2, greatest(start, covered), 1, int(covered IS NULL), stop, -1, 0)"
        " AS (hour_no, live, written)"
    )
    deltas_in_range = deltas.filter(col("hour_no") < hours.stop)
    cumulative_window = Window.orderBy("hour_no")
    return totals_per_period(
        deltas_in_range, "hour_no", hours, ["live", "written"]
    ).select(
        period_start(col("hour_no"), HOUR).alias("as_of"),
        F.sum("live").over(cumulative_window).alias("n_live"),
        F.sum(col("written") - col("live")).over(cumulative_window).alias("n_expired"),
    )


def classify_duplicates(writes: DataFrame) -> DataFrame:
    """Return each stored row that duplicates an earlier signup, with its original and cause.

    A signup is identified by username and registration time. The cause is ``replay`` if the same
    message was already stored, or ``resend`` if the producer sent the record again.
    """
    signup_key = ["username", "registered_date"]
    row_key = ["created_at", *POSITION]
    stored_rows = latest_per_key(
        writes.select(*row_key, *signup_key, "written_at"), row_key, ["written_at"]
    )
    stored_rows = stored_rows.filter(
        (col("username") != "") & (col("registered_date") != "")
    )
    message_id = struct(*POSITION)
    row_id = struct(*row_key)
    # Sorting by message position puts each replay directly after the row it duplicates.
    scanned = OrderedGroups.of(
        stored_rows, signup_key, [*POSITION, "created_at"], like=writes
    ).scan(
        message_before=previous(message_id),
        above=min_before(row_id),
        below=min_after(row_id),
    )
    candidates = scanned.rows.withColumn("original", least("above", "below"))
    is_replay = col("message_before") == message_id
    return candidates.filter(col("original") < row_id).select(
        *POSITION,
        "created_at",
        "username",
        when(is_replay, "replay").otherwise("resend").alias("cause"),
        col("original.msg_partition").alias("original_partition"),
        col("original.msg_offset").alias("original_offset"),
        col("original.created_at").alias("original_created_at"),
    )
