"""Predict which recently active users will become inactive.

A logistic regression is trained on a snapshot taken one horizon before the cut-off, so its labels
are known by the cut-off. Features are small integers, so users aggregate into a bounded number of
weighted examples: training costs the same for any number of users and does not depend on how the
input is partitioned.
"""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    exp,
    floor,
    lit,
    log1p,
    log2,
    when,
)

from streamtable.functions.numbers import total
from streamtable.functions.times import DAY, period_index, period_index_of
from streamtable.operators.events import (
    in_periods,
    deduplicate_events,
    filter_valid_events,
)
from streamtable.session import materialize

RECENT_DAYS = 28
HORIZON_DAYS = 14

_FEATURES = ["days_since_last", "days_since_first", "active_days", "event_doublings"]


def predict_inactivity(
    raw_events: DataFrame,
    cutoff: datetime,
    recent_days: int = RECENT_DAYS,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Score the users active in the ``recent_days`` before the UTC day of ``cutoff``.

    ``p_inactive`` is the probability of no event in the next ``horizon_days``, and uses only data
    from before the cut-off. ``went_inactive`` is the observed outcome, for evaluating the model.
    """
    cutoff_day = period_index_of(cutoff, DAY)
    days = range(cutoff_day - horizon_days - recent_days, cutoff_day + horizon_days)
    valid_events = filter_valid_events(
        raw_events.filter(in_periods(days, DAY)), "user_id"
    )
    events = deduplicate_events(
        valid_events, "user_id", period_index("event_time", DAY).alias("day")
    )
    activity = materialize(events.groupBy("user_id", "day").count())

    training_df = _build_user_features(
        activity, cutoff_day - horizon_days, recent_days, horizon_days
    )
    scoring_df = _build_user_features(activity, cutoff_day, recent_days, horizon_days)
    return scoring_df.select(
        "user_id",
        "n_recent_events",
        "went_inactive",
        _fit_probability_expr(training_df).alias("p_inactive"),
    )


def _build_user_features(
    activity: DataFrame, cutoff_day: int, recent_days: int, horizon_days: int
) -> DataFrame:
    """Build features from the days before ``cutoff_day``, and the label from that day onward."""
    is_past = col("day") < cutoff_day
    days_ago = when(is_past, cutoff_day - col("day"))
    return (
        activity.filter(
            col("day").between(cutoff_day - recent_days, cutoff_day + horizon_days - 1)
        )
        .groupBy("user_id")
        .agg(
            total(when(is_past, col("count"))).alias("n_recent_events"),
            F.min(days_ago).alias("days_since_last"),
            F.max(days_ago).alias("days_since_first"),
            count(days_ago).alias("active_days"),
            bool_and(is_past).alias("went_inactive"),
        )
        .filter(col("n_recent_events") > 0)
        .withColumn("event_doublings", floor(log2("n_recent_events")))
    )


def _fit_probability_expr(training_df: DataFrame) -> Column:
    """Fit the model and return its predicted probability as an expression over the features."""
    # A 28-day window has at most a few hundred thousand feature combinations. A single sorted
    # partition fixes the order of the floating-point sums, which makes training deterministic.
    examples = materialize(
        training_df.groupBy(
            *_FEATURES, col("went_inactive").cast("double").alias("label")
        )
        .count()
        .repartition(1)
        .sortWithinPartitions(*_FEATURES, "label")
    )
    label_counts = dict(examples.groupBy("label").sum("count").collect())
    if len(label_counts) < 2:
        # Without both classes, fall back to the base rate, Laplace-smoothed to avoid 0 and 1.
        return lit((label_counts.get(1.0, 0) + 1) / (sum(label_counts.values()) + 2))

    terms = {name: col(name) for name in _FEATURES}
    terms |= {f"log_{name}": log1p(name) for name in _FEATURES}
    assembler = VectorAssembler(inputCols=list(terms), outputCol="features")
    regression = LogisticRegression(weightCol="count", regParam=0.01, tol=1e-4)
    model = regression.fit(assembler.transform(examples.withColumns(terms)))
    weighted_terms = [
        float(weight) * term for weight, term in zip(model.coefficients, terms.values())
    ]
    return 1 / (1 + exp(-sum(weighted_terms, lit(model.intercept))))
