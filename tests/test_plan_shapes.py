"""Properties of the physical plans that matter only on large input."""

import re
import sys
from types import SimpleNamespace
from unittest import mock

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from streamtable.operators.skew import MIN_SLICE_ROWS_SETTING
from streamtable.plans import (
    activity,
    health,
    ingest,
    people,
    publishing,
    quality,
    storage,
)
from streamtable.session import get_shared_folder
from streamtable.sources.datasets import load, load_stream
from tests.comparing import get_executed_plan


@pytest.fixture
def plan_of(spark, sample_dir, configure):
    configure("spark.sql.maxMetadataStringLength", 10_000)
    configure("spark.sql.debug.maxToStringFields", 1_000)

    def describe(plan):
        """What a plan executes, including the parts that it checkpoints on the way."""
        parts, checkpoint = [], DataFrame.checkpoint

        def described_checkpoint(rows):
            parts.append(get_executed_plan(rows))
            return checkpoint(rows)

        with mock.patch.object(DataFrame, "checkpoint", described_checkpoint):
            result = plan(spark, sample_dir)
        return "\n".join([*parts, get_executed_plan(result)])

    return describe


@pytest.mark.parametrize(
    "plan, pushed",
    [
        (storage.lookup_by_created_at, "GreaterThanOrEqual(created_at"),
        (storage.query_live_users, "GreaterThan(written_at"),
        (activity.traffic_anomalies, "LessThanOrEqual(event_ms"),
        (activity.active_users_rolling, "LessThanOrEqual(event_ms"),
        (health.failure_rate_alerts, "EqualTo(metric,failure_count)"),
    ],
)
def test_filters_reach_the_scan(plan_of, plan, pushed):
    assert pushed in plan_of(plan)


@pytest.mark.parametrize(
    "plan, unread",
    [
        (activity.activity_trends, "event_data"),
        (health.consumer_lag, "msg_value"),
        (health.stored_offset_gaps, "msg_value"),
        (people.signup_growth, "address"),
        (storage.count_stored_rows, "email"),
        (storage.query_live_users, "picture"),
    ],
)
def test_unneeded_columns_are_not_read(plan_of, plan, unread):
    schemas = re.findall(r"ReadSchema: (.*)", plan_of(plan))
    assert schemas and not any(unread in schema for schema in schemas)


@pytest.mark.parametrize(
    "plan",
    [
        quality.quality_scorecard,
        quality.check_duplicates,
        health.topic_throughput_errors,
    ],
)
def test_a_message_is_parsed_once(plan_of, plan):
    assert plan_of(plan).count("from_json(") == 1


def test_the_funnel_scans_each_step_once(plan_of):
    steps = re.findall(
        r"EqualTo\(event_type,(\w+)", plan_of(activity.conversion_funnel)
    )
    assert steps == ["signup", "view", "cart", "purchase"]


@pytest.mark.parametrize(
    "plan",
    [
        people.top_mail_domains_per_city,
        people.enrich_events_as_of,
        people.profile_change_history,
        storage.explain_duplicate_rows,
        storage.query_live_users,
        quality.check_ranges,
    ],
)
def test_every_ranking_is_cut_before_it_is_shuffled(plan_of, plan):
    text = plan_of(plan)
    assert (
        0
        < text.count("Window [row_number()")
        == len(re.findall("GroupLimit.*Partial", text))
    )


@pytest.mark.parametrize(
    "plan",
    [
        activity.event_transitions,
        health.consumer_lag_history,
        health.stored_offset_gaps,
        people.enrich_events_as_of,
        people.match_similar_users,
        storage.read_day_in_order,
    ],
)
def test_large_input_brings_no_nested_loops_and_no_python(plan_of, as_if_large, plan):
    assert not re.search("Cartesian|NestedLoop|Python|InPandas|InArrow", plan_of(plan))


@pytest.mark.parametrize(
    "plan, dataset",
    [
        (activity.event_transitions, "user_events"),
        (health.event_disorder_report, "user_events"),
        (health.stored_offset_gaps, "user_messages"),
        (health.missed_schedule_slots, "task_runs"),
        (health.failure_rate_alerts, "metric_samples"),
        (ingest.enrich_events_stream, "user_events"),
        (publishing.publish_signups, "signup_forms"),
    ],
)
def test_large_input_is_read_only_twice(
    spark, sample_dir, as_if_large, configure, plan, dataset
):
    configure(MIN_SLICE_ROWS_SETTING, 50)
    rows_read = spark.sparkContext.accumulator(0)
    reader = sys.modules[plan.__module__]

    def count(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    def counting(read):
        def counted(session, data_dir, name):
            rows = read(session, data_dir, name)
            return rows.mapInArrow(count, rows.schema) if name == dataset else rows

        return mock.patch.object(reader, read.__name__, counted, create=True)

    with counting(load), counting(load_stream):
        plan(spark, sample_dir).collect()
    assert 1 < rows_read.value / load(spark, sample_dir, dataset).count() <= 2


def test_the_many_keys_of_similar_names_are_never_broadcast(plan_of):
    assert re.search(
        r"SortMergeJoin \[key#\d+L, scope", plan_of(people.match_similar_users)
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "k8s://https://host:443"]
)
def test_a_cluster_must_name_its_shared_folder(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_the_shared_folder_is_the_one_that_the_session_names(spark):
    assert spark.conf.get("spark.checkpoint.dir") in get_shared_folder(spark)
