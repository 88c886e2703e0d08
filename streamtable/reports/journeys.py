"""User journey reports: sessions, transitions, funnels and retention."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    datediff,
    isnotnull,
    lit,
    min_by,
    struct,
    unix_millis,
    when,
)

from streamtable.functions.times import (
    to_micros,
    micros_between,
    seconds_between,
    utc_date,
    week_start,
)
from streamtable.operators.events import (
    SESSION_GAP,
    is_event_type,
    deduplicate_events,
    filter_valid_events,
)
from streamtable.operators.joins import join_on, lookup_join, with_group_total
from streamtable.operators.medians import exact_median
from streamtable.operators.ordered import OrderedGroups, previous
from streamtable.operators.records import union_by_name
from streamtable.operators.sessions import PERIOD, as_spans, merge_spans, with_period
from streamtable.session import materialize

FUNNEL_STEPS = ("signup", "view", "cart", "purchase")


def sessions(deliveries: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Group each user's events into numbered sessions, split on inactivity longer than ``gap``."""
    events = deduplicate_events(
        filter_valid_events(deliveries, "user_id"), "user_id", "event_time"
    )
    spans = as_spans(events, "event_time").withColumn("n_events", lit(1))
    return merge_spans(spans, ["user_id"], gap, {"n_events": F.sum})


def summarize_sessions(
    deliveries: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Summarize session bounces, conversions and length by the first event's date and device."""
    events = deduplicate_events(
        with_period(filter_valid_events(deliveries, "user_id"), "event_time", gap),
        "event_time",
        col("event_data")["device"].alias("device"),
        is_event_type("purchase").alias("converted"),
        grouped_by=["user_id", PERIOD],
    )
    spans = as_spans(events, "event_time").withColumn("n_events", lit(1))
    aggregations = {
        "n_events": F.sum,
        "converted": F.max,
        "device": lambda name: min_by(name, "session_start"),
    }
    tiebreak_aggs = {
        "device": lambda name: F.min(struct("event_time", "event_id", name))[name]
    }
    user_sessions = materialize(
        merge_spans(
            spans, ["user_id"], gap, aggregations, within_period=tiebreak_aggs
        ).select(
            utc_date("session_start").alias("session_date"),
            "device",
            "n_events",
            "converted",
            (unix_millis("session_end") - unix_millis("session_start")).alias(
                "length_ms"
            ),
        )
    )
    group_cols = ["session_date", "device"]
    rates = user_sessions.groupBy(*group_cols).agg(
        count("*").alias("n_sessions"),
        (count_if(col("n_events") == 1) / count("*")).alias("bounce_rate"),
        (count_if("converted") / count("*")).alias("conversion_rate"),
        avg("n_events").alias("mean_events"),
    )
    medians = exact_median(user_sessions, group_cols, "length_ms").select(
        *group_cols, (col("median") / 1000).alias("median_seconds")
    )
    return join_on(rates, medians, group_cols)


def compute_transitions(
    deliveries: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Compute the count, probability and mean gap of event type transitions within sessions."""
    order_cols = ["event_time", "event_id"]
    events = filter_valid_events(deliveries, "user_id", "event_type").select(
        "user_id", *order_cols, "event_type"
    )
    scanned = OrderedGroups.of_copies(events, ["user_id"], order_cols).scan(
        before=previous(struct(*order_cols, "event_type"))
    )
    is_first_occurrence = col("before.event_id") != col("event_id")
    gap_micros = micros_between("before.event_time", "event_time")
    transition_cols = col("before.event_type").alias("from_type"), col(
        "event_type"
    ).alias("to_type")
    counts = (
        scanned.rows.filter(is_first_occurrence & (gap_micros <= to_micros(gap)))
        .groupBy(*transition_cols)
        .agg(
            count("*").alias("n_transitions"),
            (avg(gap_micros) / 1e6).alias("mean_gap_seconds"),
        )
    )
    probability = (col("n_transitions") / col("total")).alias("probability")
    return with_group_total(counts, "n_transitions", ["from_type"]).select(
        "from_type", "to_type", "n_transitions", probability, "mean_gap_seconds"
    )


def compute_funnel(
    deliveries: DataFrame, steps: Sequence[str] = FUNNEL_STEPS
) -> DataFrame:
    """Compute user counts per funnel step and the mean time to the final step, by entry week.

    Users enter at their earliest event of the first step. They reach each subsequent step at the
    earliest event of that type that is strictly later than the previous step.
    """
    events = filter_valid_events(deliveries, "user_id")

    def get_step_events(step: str) -> DataFrame:
        return events.filter(col("event_type") == step).select("user_id", "event_time")

    reached_at = F.min("event_time").alias("reached_at")
    entered_users = get_step_events(steps[0]).groupBy("user_id").agg(reached_at)
    stages = [materialize(entered_users.withColumn("entered_at", col("reached_at")))]
    for step in steps[1:]:
        candidates = lookup_join(
            get_step_events(step), stages[-1], ["user_id"], "inner"
        )
        later_events = candidates.filter(col("event_time") > col("reached_at"))
        stages.append(
            materialize(later_events.groupBy("user_id", "entered_at").agg(reached_at))
        )

    user_steps = union_by_name(
        [users.withColumn("step", lit(step)) for step, users in zip(steps, stages)]
    )
    seconds_to_convert = when(
        col("step") == steps[-1], seconds_between("entered_at", "reached_at")
    )
    return user_steps.groupBy(
        week_start(utc_date("entered_at")).alias(f"{steps[0]}_week")
    ).agg(
        *[count_if(col("step") == step).alias(f"n_{step}") for step in steps],
        avg(seconds_to_convert).alias(f"mean_seconds_to_{steps[-1]}"),
    )


def retention(deliveries: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute the share of each weekly signup cohort active in that week and each later week."""
    cohorts = accounts.filter(isnotnull("created_at")).select(
        "user_id", week_start(utc_date("created_at")).alias("cohort_week")
    )
    cohort_sizes = cohorts.groupBy("cohort_week").agg(count("*").alias("cohort_size"))
    week_no = (datediff("active_week", "cohort_week") / 7).cast("int").alias("week_no")
    active_counts = (
        filter_valid_events(deliveries, "user_id")
        .select("user_id", week_start("event_date").alias("active_week"))
        .distinct()
        .join(cohorts, "user_id")
        .filter(col("active_week") >= col("cohort_week"))
        .groupBy("cohort_week", week_no)
        .agg(count("*").alias("n_active"))
    )
    return active_counts.join(cohort_sizes, "cohort_week").select(
        "cohort_week",
        "week_no",
        "cohort_size",
        "n_active",
        (col("n_active") / col("cohort_size")).alias("retention"),
    )
