"""Message and event delivery reports: throughput, consumer lag, data loss and latency."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    nullif,
    octet_length,
    percentile_approx,
    posexplode,
    row_number,
    sort_array,
    struct,
    try_validate_utf8,
    when,
    zeroifnull,
)

from streamtable.functions.numbers import total
from streamtable.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    to_micros,
    micros_between,
    ceil_period_index,
    period_index,
    period_start,
    seconds_between,
    utc_date,
)
from streamtable.operators.calendars import clamp_period, explode_periods, period_range
from streamtable.operators.events import deduplicate_events, filter_valid_events
from streamtable.operators.joins import lookup_join
from streamtable.operators.ordered import (
    OrderedGroups,
    differs_from_previous,
    max_before,
)
from streamtable.operators.records import decode_text, union_by_name, with_payload
from streamtable.operators.search import with_rank_in
from streamtable.operators.sequences import find_gaps
from streamtable.operators.writes import get_latest_writes
from streamtable.schemas import POSITION, USER_FIELDS
from streamtable.session import materialize

# Lag above this threshold means the consumer needs more capacity.
MAX_LAG = timedelta(seconds=30)

_MIN_OFFSET_SENTINEL = -(2**63)


def get_oldest_messages(messages: DataFrame, n: int) -> DataFrame:
    """Return the ``n`` oldest messages, decoding each value as text if it is valid UTF-8."""
    sort_cols = ["msg_timestamp", *POSITION]
    return (
        messages.orderBy(*sort_cols)
        .limit(n)
        .select(
            row_number().over(Window.orderBy(*sort_cols)).alias("row_no"),
            *POSITION,
            "msg_timestamp",
            try_validate_utf8(col("msg_value").cast("string")).alias("value_text"),
        )
    )


def compute_throughput(messages: DataFrame, interval: timedelta) -> DataFrame:
    """Count messages, bytes and malformed messages per non-empty ``msg_timestamp`` bucket."""
    bucket = period_start(period_index("msg_timestamp", interval), interval).alias(
        "bucket_start"
    )
    n_messages = count("*")
    n_errors = count_if(isnull("payload"))
    return (
        with_payload(messages, {})
        .groupBy(bucket)
        .agg(
            n_messages.alias("n_messages"),
            (n_messages / interval.total_seconds()).alias("per_second"),
            total(octet_length("msg_value")).alias("n_bytes"),
            n_errors.alias("n_errors"),
            (n_errors / n_messages).alias("error_rate"),
        )
    )


def find_unwritten_messages(messages: DataFrame, writes: DataFrame) -> DataFrame:
    """Return unwritten messages: ``lost`` if below the highest stored offset, else ``pending``."""
    missing = messages.join(
        writes.select(*POSITION).distinct(), list(POSITION), "left_anti"
    )
    reason = when(_is_pending(), "pending").otherwise("lost")
    return _with_stored_offset(missing, writes).select(
        *POSITION, "msg_timestamp", reason.alias("reason")
    )


def find_field_mismatches(messages: DataFrame, writes: DataFrame) -> DataFrame:
    """Return fields whose latest stored value differs from the source message.

    Mismatches are corrections or corruption. Backfilling those days from the topic would revert them.
    """
    stored = get_latest_writes(writes, *USER_FIELDS)
    stored = stored.select(*POSITION, struct(*USER_FIELDS).alias("stored"))
    joined = decode_text(
        messages.join(stored.hint("merge"), list(POSITION)), USER_FIELDS
    )
    pairs = [struct(lit(name), col(name), col("stored")[name]) for name in USER_FIELDS]
    pair_schema = "struct<field_name string, sent_value string, stored_value string>"
    return (
        joined.filter(struct(*USER_FIELDS) != col("stored"))
        .select(*POSITION, inline(array(*[pair.cast(pair_schema) for pair in pairs])))
        .filter(~col("sent_value").eqNullSafe(col("stored_value")))
    )


def compute_consumer_lag(
    messages: DataFrame,
    writes: DataFrame,
    as_of: datetime,
    max_lag: timedelta = MAX_LAG,
) -> DataFrame:
    """Count messages past each topic partition's last stored offset, with the age of the oldest."""
    oldest_pending_at = F.min(when(_is_pending(), col("msg_timestamp")))
    lag_seconds = zeroifnull(seconds_between(oldest_pending_at, lit(as_of)))
    return (
        _with_stored_offset(messages, writes)
        .groupBy("msg_partition")
        .agg(
            F.max("msg_offset").alias("end_offset"),
            F.max("stored_offset").alias("stored_offset"),
            count_if(_is_pending()).alias("n_pending"),
            oldest_pending_at.alias("oldest_pending_at"),
            lag_seconds.alias("lag_seconds"),
            (lag_seconds > max_lag.total_seconds()).alias("needs_scaling"),
        )
    )


def compute_lag_history(
    messages: DataFrame, writes: DataFrame, first: datetime, last: datetime
) -> DataFrame:
    """Compute consumer lag per topic partition as of each hour boundary in a period.

    A partition's stored offset never decreases, so a message is pending for one contiguous range of
    hours, whose end is found by binary search. Messages are aggregated per range before ranges are
    exploded into hours, which avoids exploding or shuffling the messages themselves.
    """
    hours = period_range(first, last, HOUR)
    hourly_offsets = materialize(_get_hourly_stored_offsets(messages, writes, hours))
    joined = lookup_join(messages, hourly_offsets, ["msg_partition"])
    pending = (
        with_rank_in(joined, "stored_offsets", "msg_offset", len(hours), "hours_behind")
        .groupBy(
            "msg_partition",
            clamp_period(ceil_period_index("msg_timestamp", HOUR), hours).alias("sent"),
            (hours.start + col("hours_behind")).cast("bigint").alias("passed"),
        )
        .agg(count("*").alias("n_pending"), F.min("msg_timestamp").alias("oldest"))
        .withColumn("hour_no", explode_periods(col("sent"), col("passed")))
    )
    hour_spine = hourly_offsets.select(
        "msg_partition", posexplode("stored_offsets")
    ).select(
        "msg_partition",
        (hours.start + col("pos")).alias("hour_no"),
        nullif("col", lit(_MIN_OFFSET_SENTINEL)).alias("stored_offset"),
    )
    return (
        union_by_name([hour_spine, pending])
        .withColumn("as_of", period_start(col("hour_no"), HOUR))
        .groupBy("msg_partition", "as_of")
        .agg(
            F.max("stored_offset").alias("stored_offset"),
            total("n_pending").alias("n_pending"),
            zeroifnull(seconds_between(F.min("oldest"), "as_of")).alias("lag_seconds"),
        )
    )


def detect_offset_gaps(messages: DataFrame, writes: DataFrame) -> DataFrame:
    """Find gaps between stored offsets and count the messages in each that are still replayable."""
    stored = writes.select(*POSITION, lit(True).alias("is_stored"))
    offsets = union_by_name([stored, messages.select(*POSITION)])
    gaps = find_gaps(offsets, ["msg_partition"], col("msg_offset"), col("is_stored"))
    return gaps.filter("is_enclosed").select(
        "msg_partition",
        col("first").alias("first_missing"),
        col("last").alias("last_missing"),
        (col("last") - col("first") + 1).alias("n_missing"),
        col("n_present").alias("n_replayable"),
    )


def count_out_of_order_events(deliveries: DataFrame) -> DataFrame:
    """Count events per arrival date that are late, future-dated or out of order for their user."""
    # Break arrival-time ties by event time so simultaneous arrivals do not count as out of order.
    sort_cols = ["created_at", "event_time", "event_id"]
    arrivals = filter_valid_events(deliveries, "created_at").select(
        "user_id", *sort_cols
    )
    scanned = OrderedGroups.of_copies(arrivals, ["user_id"], sort_cols).scan(
        newest_seen=max_before(col("event_time")),
        is_first=differs_from_previous("event_id"),
    )
    latency = micros_between("event_time", "created_at")
    is_out_of_order = isnotnull("user_id") & (col("newest_seen") > col("event_time"))
    events = scanned.rows.filter("is_first")
    return events.groupBy(utc_date("created_at").alias("arrival_date")).agg(
        count("*").alias("n_events"),
        count_if(latency > to_micros(MINUTE)).alias("n_over_minute"),
        count_if(latency > to_micros(HOUR)).alias("n_over_hour"),
        count_if(latency > to_micros(DAY)).alias("n_over_day"),
        count_if(latency < 0).alias("n_ahead"),
        count_if(is_out_of_order).alias("n_out_of_order"),
    )


def estimate_latency_percentiles(
    deliveries: DataFrame,
    percentiles: Sequence[int] = (50, 95, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate latency percentiles per arrival date, with a rank error within ``1 / accuracy``."""
    latency = seconds_between("event_time", "created_at").alias("latency")
    events = deduplicate_events(
        filter_valid_events(deliveries, "created_at"), "arrival_date", latency
    )
    estimates = percentile_approx(
        "latency", [percent / 100 for percent in percentiles], accuracy
    )
    return events.groupBy("arrival_date").agg(
        count("*").alias("n_events"),
        *[
            estimates[i].alias(f"p{percent}_seconds")
            for i, percent in enumerate(percentiles)
        ],
    )


def find_heavy_hitters(deliveries: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find users and pages that account for at least ``min_share`` of their dimension's deliveries.

    Uses a single-pass, fixed-size frequent-items sketch whose error is below 5% of ``min_share``.
    The threshold is lowered by the same amount, so no hot key is missed.
    """
    threshold = 0.95 * min_share
    top_k = int(1 / threshold) + 10
    max_items_tracked = int(100 / min_share)
    keys = deliveries.select(
        col("user_id").cast("string").alias("user"),
        col("event_data")["page"].alias("page"),
    )
    return (
        keys.unpivot([], ["user", "page"], "dimension", "key_value")
        .filter(isnotnull("key_value"))
        .groupBy("dimension")
        .agg(
            expr(f"approx_top_k(key_value, {top_k}, {max_items_tracked})").alias("top"),
            count("*").alias("n_total"),
        )
        .select("dimension", inline("top").alias("key_value", "approx_rows"), "n_total")
        .filter(col("approx_rows") >= threshold * col("n_total"))
    )


def _is_pending() -> Column:
    return isnull("stored_offset") | (col("msg_offset") > col("stored_offset"))


def _with_stored_offset(messages: DataFrame, writes: DataFrame) -> DataFrame:
    stored_offsets = writes.groupBy("msg_partition").agg(
        F.max("msg_offset").alias("stored_offset")
    )
    return lookup_join(messages, materialize(stored_offsets), ["msg_partition"])


def _get_hourly_stored_offsets(
    messages: DataFrame, writes: DataFrame, hours: range
) -> DataFrame:
    """Return an array per topic partition of the highest stored offset as of each of ``hours``."""
    hourly_offsets = writes.groupBy(
        "msg_partition",
        clamp_period(ceil_period_index("written_at", HOUR), hours).alias("hour_no"),
    ).agg(F.max("msg_offset").alias("offset"))
    hour_spine = (
        messages.select("msg_partition")
        .distinct()
        .withColumn("hour_no", explode_periods(lit(hours.start), lit(hours.stop)))
    )
    running_max = F.max("offset").over(
        Window.partitionBy("msg_partition").orderBy("hour_no")
    )
    return (
        hour_spine.join(hourly_offsets, ["msg_partition", "hour_no"], "left")
        .withColumn("offset", coalesce(running_max, lit(_MIN_OFFSET_SENTINEL)))
        .groupBy("msg_partition")
        .agg(sort_array(collect_list("offset")).alias("stored_offsets"))
    )
