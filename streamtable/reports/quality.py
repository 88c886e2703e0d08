"""Data quality checks for topics and tables."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    struct,
    trim,
    try_divide,
    when,
    zeroifnull,
)

from streamtable.functions.numbers import total
from streamtable.functions.payloads import json_type, deduplicate_map_keys, string_value
from streamtable.functions.text import null_if_empty
from streamtable.functions.times import (
    to_micros,
    micros_between,
    parse_utc_time,
    utc_date,
)
from streamtable.operators.joins import with_group_total
from streamtable.operators.records import all_not_null, union_sources, with_payload
from streamtable.operators.validation import (
    Rule,
    has_max_length,
    matches_pattern,
    number_between,
    one_of,
    find_violations,
)
from streamtable.operators.writes import get_first_writes, get_latest_writes
from streamtable.schemas import MAX_LENGTHS, POSITION

FRESHNESS_THRESHOLD = timedelta(seconds=30)
FRESHNESS_TARGET = 0.95

FORMAT_RULES = {
    # Require one @, no whitespace, and a dot inside the domain. Written to avoid backtracking.
    "email": matches_pattern("email", r"[^@\s]+@[^@\s][^@\s.]*\.[^@\s]+"),
    "phone": matches_pattern("phone", r"\+33\d{9}"),
    "post_code": matches_pattern("post_code", r"\d{5}"),
    "registered_date": Rule(
        "registered_date", lambda text: parse_utc_time(text).isNotNull()
    ),
}

RANGE_RULES = {
    "post_code_range": number_between("post_code", r"(\d{5})", 10_000, 99_999),
    "phone_range": number_between("phone", r"\+33(\d{9})", 600_000_000, 799_999_999),
    "gender_allowed": one_of("gender", ["male", "female"]),
    **{
        f"{name}_length": has_max_length(name, MAX_LENGTHS[name])
        for name in ("first_name", "last_name", "email", "phone")
    },
}

_CRITICAL_KEYS = ("id", "email", "username", "registered_date")


def find_rule_violations(
    writes: DataFrame, rules: Mapping[str, Rule], label: str
) -> DataFrame:
    """Validate each stored user's latest values and return one row per user and violated rule."""
    columns = sorted({rule.column for rule in rules.values()})
    return find_violations(get_latest_writes(writes, *columns), POSITION, rules, label)


def compute_completeness(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Count null and blank values per field in one pass. A field passes if it has no nulls."""
    dtypes = dict(df.dtypes)

    def build_field_counts(name: str) -> Column:
        is_blank = trim(name) == "" if dtypes[name] == "string" else lit(False)
        return struct(
            lit(name).alias("field_name"),
            count("*").alias("n_rows"),
            count_if(isnull(name)).alias("n_null"),
            count_if(is_blank).alias("n_blank"),
        )

    field_counts = df.agg(
        array(*map(build_field_counts, fields)).alias("counts")
    ).select(inline("counts"))
    n_filled = col("n_rows") - col("n_null") - col("n_blank")
    return field_counts.withColumns(
        {"filled_share": try_divide(n_filled, "n_rows"), "passed": col("n_null") == 0}
    )


def find_duplicate_values(df: DataFrame, key: str) -> DataFrame:
    """Return each duplicated non-null value of ``key`` as ``key_value``, with its row count."""
    values = df.select(col(key).alias("key_value")).filter(isnotnull("key_value"))
    return (
        values.groupBy("key_value").agg(count("*").alias("n_rows")).filter("n_rows > 1")
    )


def extract_record_ids(messages: DataFrame) -> DataFrame:
    """Extract the producer-assigned ``id`` from each message, or null if it is not a string."""
    parsed = with_payload(messages, {"id": "variant"})
    return parsed.select(string_value(col("payload.id")).alias("id"))


def compute_freshness(
    writes: DataFrame,
    threshold: timedelta = FRESHNESS_THRESHOLD,
    target: float = FRESHNESS_TARGET,
) -> DataFrame:
    """Compute the daily share of users first ingested less than ``threshold`` after registering."""
    latencies = get_first_writes(writes, "created_at", "registered_date").select(
        utc_date("created_at").alias("ingest_date"),
        micros_between(parse_utc_time(col("registered_date")), "created_at").alias(
            "latency"
        ),
    )
    n_fresh = count_if(col("latency") < to_micros(threshold))
    fresh_share = try_divide(n_fresh, count("latency"))
    return latencies.groupBy("ingest_date").agg(
        count("*").alias("n_rows"),
        count("latency").alias("n_measured"),
        n_fresh.alias("n_fresh"),
        fresh_share.alias("fresh_share"),
        (F.max("latency") / 1e6).alias("max_latency_seconds"),
        (fresh_share >= target).alias("sla_met"),
    )


def build_scorecard(
    messages: DataFrame, threshold: timedelta = FRESHNESS_THRESHOLD
) -> DataFrame:
    """Count malformed, incomplete, duplicate, stale and clean user messages per day.

    A single pass computes daily totals and finds the first message for each record ID. A day's
    duplicate count is its messages with an ID minus its first occurrences, which avoids joining
    messages back to their originals.
    """
    critical_cols = [
        null_if_empty(string_value(col("payload")[key])).alias(key)
        for key in _CRITICAL_KEYS
    ]
    decoded = with_payload(messages, dict.fromkeys(_CRITICAL_KEYS, "variant")).select(
        "msg_timestamp", *POSITION, isnull("payload").alias("malformed"), *critical_cols
    )
    latency_micros = micros_between(
        parse_utc_time(col("registered_date")), "msg_timestamp"
    )
    flagged = decoded.withColumns(
        {
            "day": utc_date("msg_timestamp"),
            "incomplete": ~col("malformed") & ~all_not_null(_CRITICAL_KEYS),
            "stale": coalesce(latency_micros >= to_micros(threshold), lit(False)),
            "identified": isnotnull("id"),
        }
    )
    is_valid = (~col("incomplete") & ~col("stale")).alias("is_sound")
    flags = ("malformed", "incomplete", "stale", "identified")
    aggregated = flagged.groupingSets([["day"], ["id"]], "day", "id").agg(
        F.min(struct("msg_timestamp", *POSITION, is_valid)).alias("first"),
        count("*").alias("messages"),
        *[count_if(flag).alias(flag) for flag in flags],
    )

    def sum_daily_count(count_col: str) -> Column:
        return total(when(isnotnull("day"), col(count_col)))

    n_clean = count_if(isnotnull("id") & col("first.is_sound"))
    return aggregated.groupBy(utc_date("first.msg_timestamp").alias("msg_date")).agg(
        sum_daily_count("messages").alias("n_messages"),
        sum_daily_count("malformed").alias("n_malformed"),
        sum_daily_count("incomplete").alias("n_incomplete"),
        (sum_daily_count("identified") - count("id")).alias("n_duplicate"),
        sum_daily_count("stale").alias("n_stale"),
        n_clean.alias("n_clean"),
        (n_clean / sum_daily_count("messages")).alias("clean_share"),
    )


def detect_schema_drift(topics: Mapping[str, DataFrame]) -> DataFrame:
    """Report frequency and first/last seen times per topic, top-level key and JSON type."""
    objects = with_payload(union_sources(topics), "variant").filter(
        isnotnull("payload")
    )
    # Each object yields exactly one row at position 0 (null if empty), used to count objects.
    entries = objects.select(
        "source_table",
        "msg_timestamp",
        posexplode_outer(deduplicate_map_keys(col("payload"))).alias(
            "position", "key_name", "value"
        ),
    ).withColumn("json_type", json_type(col("value")))
    key_stats = entries.groupBy("source_table", "key_name", "json_type").agg(
        count("*").alias("n_messages"),
        count_if(zeroifnull("position") == 0).alias("n_objects"),
        F.min("msg_timestamp").alias("first_seen"),
        F.max("msg_timestamp").alias("last_seen"),
    )
    stats_with_total = with_group_total(
        key_stats, "n_objects", ["source_table"]
    ).filter(isnotnull("key_name"))
    return stats_with_total.select(
        "source_table",
        "key_name",
        "json_type",
        "n_messages",
        (col("n_messages") / col("total")).alias("share"),
        "first_seen",
        "last_seen",
    )
