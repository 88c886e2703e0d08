"""Test sketch estimates against exact counts and model predictions against ground truth."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from streamtable.functions.times import DAY, EPOCH, HOUR, WEEK, to_micros
from streamtable.jobs.dashboard import ActiveUserSketches
from streamtable.models.inactivity import predict_inactivity
from streamtable.models.segments import MIX_TYPES, segment_users
from streamtable.models.traffic import forecast_week
from streamtable.plans import estimates
from streamtable.plans.periods import TEN_WEEKS_AGO, TWO_WEEKS_AGO, WEEK_AGO
from streamtable.reports.delivery import find_heavy_hitters
from streamtable.schemas import USER_EVENT_SCHEMA
from streamtable.sources.datasets import load
from tests.building import NOON, make_event, make_df
from tests.comparing import assert_rows, collect_dicts, read_dataset, collect_tuples


def read_distinct_events(data_dir, *required_fields):
    """Return deduplicated events with non-null ``required_fields``, adding event time as ``at``."""
    events = {
        row["event_id"]: row for row in read_dataset(data_dir, "user_events")
    }.values()
    for row in events:
        try:
            row["at"] = EPOCH + timedelta(milliseconds=row["event_ms"])
        except (TypeError, OverflowError):
            row["at"] = None
    return [
        row for row in events if all(row[name] is not None for name in required_fields)
    ]


def filter_events_before(events_df, cutoff):
    return events_df.filter(col("event_ms") < to_micros(cutoff - EPOCH) // 1000)


def test_active_user_estimates_are_within_tolerance(spark, data_dir):
    users_by_period = defaultdict(set)
    for row in read_distinct_events(data_dir, "at", "user_id"):
        day = row["at"].date()
        period_starts = {
            "day": day,
            "week": day - day.weekday() * DAY,
            "month": day.replace(day=1),
        }
        for period in period_starts.items():
            users_by_period[period].add(row["user_id"])
    results = collect_tuples(estimates.approx_active_users(spark, data_dir))
    assert [(grain, start) for grain, start, _ in results] == sorted(users_by_period)
    for grain, start, estimate in results:
        assert estimate == pytest.approx(
            len(users_by_period[grain, start]), rel=0.05, abs=2
        )


def test_sketches_have_bounded_size_and_count_returning_users_once(spark, namespace):
    job = ActiveUserSketches(namespace)
    for start_id in (0, 200_000):
        users_df = spark.range(start_id, start_id + 400_000).toDF("user_id")
        job.add(users_df.withColumns({"event_ms": lit(0), "created_at": lit(NOON)}))
    ((_, sketch),) = collect_tuples(job.sketches.read())
    assert len(sketch) < 20_000
    assert [n for *_, n in collect_tuples(job.estimates())] == pytest.approx(
        [600_000] * 3, rel=0.05
    )


def test_latency_percentiles_are_within_rank_error_bound(spark, data_dir):
    latencies = defaultdict(list)
    for row in read_distinct_events(data_dir, "at", "created_at"):
        latencies[row["created_at"].date()].append(
            to_micros(row["created_at"] - row["at"]) / 1e6
        )
    results = collect_tuples(estimates.approx_latency_percentiles(spark, data_dir))
    assert [row[:2] for row in results] == sorted(
        (day, len(v)) for day, v in latencies.items()
    )
    for day, n, *percentiles in results:
        sorted_latencies = sorted(latencies[day])
        assert percentiles == sorted(percentiles)
        for quantile, value in zip([0.5, 0.95, 0.99], percentiles):
            assert value in sorted_latencies
            assert bisect_left(sorted_latencies, value) <= (quantile + 0.001) * n + 1
            assert bisect_right(sorted_latencies, value) >= (quantile - 0.001) * n - 1


def assert_hot_keys(results, counts):
    for dimension, exact_counts in counts.items():
        n_total = sum(exact_counts.values())
        reported = {
            row["key_value"]: row for row in results if row["dimension"] == dimension
        }
        assert {key for key, n in exact_counts.items() if n >= 0.01 * n_total} <= set(
            reported
        )
        for key, row in reported.items():
            assert exact_counts[key] >= 0.009 * n_total
            assert abs(row["approx_rows"] - exact_counts[key]) <= 0.001 * n_total
            assert row["n_total"] == n_total


def test_hot_key_estimates_are_within_tolerance(spark, data_dir):
    counts = {"user": Counter(), "page": Counter()}
    for row in read_dataset(data_dir, "user_events"):
        keys = {
            "user": row["user_id"],
            "page": dict(row["event_data"] or []).get("page"),
        }
        for dimension, key in keys.items():
            if key is not None:
                counts[dimension][str(key)] += 1
    assert_hot_keys(collect_dicts(estimates.approx_hot_keys(spark, data_dir)), counts)


def test_detects_hot_keys_when_cardinality_exceeds_sketch_capacity(spark):
    user_id_expr = "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 113 = 1 THEN -2 ELSE id END AS user_id"
    events_df = spark.range(400_000).selectExpr(
        user_id_expr, "map('device', 'phone') AS event_data"
    )
    exact_counts = {
        str(key): n for key, n in events_df.groupBy("user_id").count().collect()
    }
    assert_hot_keys(
        collect_dicts(find_heavy_hitters(events_df)), {"user": exact_counts}
    )


def test_inactivity_model_scores_recently_active_users(spark, data_dir):
    recent_counts, retained_users = Counter(), set()
    for row in read_distinct_events(data_dir, "at", "user_id"):
        if TWO_WEEKS_AGO - 28 * DAY <= row["at"] < TWO_WEEKS_AGO:
            recent_counts[row["user_id"]] += 1
        elif TWO_WEEKS_AGO <= row["at"] < TWO_WEEKS_AGO + 14 * DAY:
            retained_users.add(row["user_id"])
    scored_df = estimates.predict_inactive_users(spark, data_dir)
    assert_rows(
        scored_df.drop("p_inactive"),
        [(u, n, u not in retained_users) for u, n in recent_counts.items()],
    )
    assert all(0 <= row["p_inactive"] <= 1 for row in collect_dicts(scored_df))


def test_inactivity_model_is_accurate_without_data_leakage(spark, large_sample_dir):
    events_df = load(spark, large_sample_dir, "user_events")
    rows = collect_tuples(predict_inactivity(events_df, TWO_WEEKS_AGO))
    is_inactive = np.array([row[2] for row in rows])
    scores = np.array([row[3] for row in rows])
    roc_auc = (
        np.sign(scores[is_inactive][:, None] - scores[~is_inactive]).mean() + 1
    ) / 2
    assert roc_auc >= 0.75
    assert abs(scores.mean() - is_inactive.mean()) <= 0.05

    history_only_df = predict_inactivity(
        filter_events_before(events_df, TWO_WEEKS_AGO).repartition(5), TWO_WEEKS_AGO
    )
    assert [row[3] for row in collect_tuples(history_only_df)] == list(scores)


def compute_user_event_mixes(data_dir):
    type_counts_by_user = defaultdict(Counter)
    for row in read_distinct_events(data_dir, "user_id"):
        type_counts_by_user[row["user_id"]][row["event_type"]] += 1
    return {
        user: (
            counts.total(),
            tuple(counts[name] / counts.total() for name in MIX_TYPES),
        )
        for user, counts in sorted(type_counts_by_user.items())
        if counts.total() >= 10
    }


def test_assigns_segment_to_every_user_with_enough_events(spark, data_dir):
    segmented_df = estimates.segment_users_by_activity(spark, data_dir)
    assert_rows(
        segmented_df.drop("segment"),
        [(u, n) for u, (n, _) in compute_user_event_mixes(data_dir).items()],
    )
    assert {row["segment"] for row in collect_dicts(segmented_df)} <= {0, 1, 2, 3}


def test_segments_are_compact_converged_and_deterministic(spark, large_sample_dir):
    events_df = load(spark, large_sample_dir, "user_events")
    rows = collect_tuples(segment_users(events_df))
    segments = np.array([segment for *_, segment in rows])
    features = np.array(
        [mix for _, mix in compute_user_event_mixes(large_sample_dir).values()]
    )

    def compute_squared_distances(labels):
        centroids = np.array(
            [features[labels == cluster].mean(axis=0) for cluster in range(4)]
        )
        return ((features[:, None] - centroids) ** 2).sum(axis=2)

    def compute_inertia(labels):
        return np.take_along_axis(
            compute_squared_distances(labels), labels[:, None], axis=1
        ).sum()

    baseline_labels = features[:, [0, 1, 3, 5]].argmax(axis=1)
    assert compute_inertia(segments) <= 0.7 * compute_inertia(baseline_labels)
    assert (
        compute_squared_distances(segments).argmin(axis=1) == segments
    ).mean() >= 0.98
    assert collect_tuples(segment_users(events_df.repartition(5))) == rows


def test_users_with_identical_event_mix_share_segment(spark):
    events_df = make_df(
        spark,
        USER_EVENT_SCHEMA,
        [make_event(n, n % 5, "view", NOON) for n in range(50)],
    )
    assert_rows(segment_users(events_df), [(user, 10, 0) for user in range(5)])


def compute_hourly_counts(data_dir):
    counts = Counter(
        (row["at"] - TEN_WEEKS_AGO) // HOUR
        for row in read_distinct_events(data_dir, "at")
    )
    return np.array([counts[hour] for hour in range(10 * 168)])


def test_forecast_covers_every_hour_of_the_week(spark, data_dir):
    forecast_df = estimates.forecast_hourly_traffic(spark, data_dir)
    expected = [
        (WEEK_AGO + i * HOUR, n)
        for i, n in enumerate(compute_hourly_counts(data_dir)[-168:])
    ]
    assert_rows(forecast_df.drop("forecast_events"), expected)
    assert all(
        0 <= row["forecast_events"] < float("inf") for row in collect_dicts(forecast_df)
    )


def test_forecast_beats_mean_baseline_without_data_leakage(spark, large_sample_dir):
    events_df = load(spark, large_sample_dir, "user_events")
    history, actual = np.split(compute_hourly_counts(large_sample_dir), [9 * 168])
    forecast = [row[2] for row in collect_tuples(forecast_week(events_df, WEEK_AGO, 9))]
    assert (
        np.abs(forecast - actual).mean()
        <= 0.75 * np.abs(history.mean() - actual).mean()
    )

    history_only_df = forecast_week(
        filter_events_before(events_df, WEEK_AGO).repartition(5), WEEK_AGO, 9
    )
    assert [row[2] for row in collect_tuples(history_only_df)] == forecast


def test_forecast_is_robust_to_single_traffic_spike(spark):
    start = WEEK_AGO - 4 * WEEK
    baseline_events = [
        make_event(n, 1, "view", start + n * HOUR / 2) for n in range(4 * 168 * 2)
    ]
    spike_events = [
        make_event(f"surge{n}", 1, "view", WEEK_AGO - DAY) for n in range(5000)
    ]
    forecast = collect_tuples(
        forecast_week(
            make_df(spark, USER_EVENT_SCHEMA, baseline_events + spike_events),
            WEEK_AGO,
            4,
        )
    )
    assert [row[2] for row in forecast] == pytest.approx([2] * 168, rel=0.25)
