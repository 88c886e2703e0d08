"""Test that results stay correct when executors lose all shuffle files and cached blocks."""

from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

from streamtable.plans import activity, health, ingest, live, people
from streamtable.plans.index import get_equivalent_sql
from tests.comparing import assert_matches_sql


def simulate_executor_loss_after(spark, target, method_name: str):
    """Return a patch that drops all map outputs and cached blocks after each ``method_name`` call."""
    original_method = getattr(target, method_name)
    env = spark._jvm.org.apache.spark.SparkEnv.get()

    def call_and_drop_executor_state(*args, **kwargs):
        result = original_method(*args, **kwargs)
        env.mapOutputTracker().removeOutputsOnExecutor(env.executorId())
        for rdd_id in list(spark._jsc.getPersistentRDDs()):
            env.blockManager().removeRdd(rdd_id)
        return result

    return mock.patch.object(target, method_name, call_and_drop_executor_state)


@pytest.mark.parametrize(
    "plan",
    [
        activity.session_kpis,
        health.failure_rate_alerts,
        ingest.ingest_users_checked_stream,
        live.dedupe_users_stream,
        people.enrich_events_as_of,
    ],
)
def test_plan_recovers_from_executor_loss(spark, awkward_dir, as_if_large, plan):
    with (
        simulate_executor_loss_after(spark, DataFrame, "checkpoint"),
        simulate_executor_loss_after(spark, DataFrameWriter, "parquet"),
    ):
        result_df = plan(spark, awkward_dir)
    assert_matches_sql(result_df, get_equivalent_sql(plan), awkward_dir)
