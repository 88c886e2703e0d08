"""Test that multi-step operators recover from losing all shuffle files between steps."""

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

from streamtable.llm import plans
from tests.comparing import assert_rows, collect_tuples
from tests.test_executor_loss import simulate_executor_loss_after


@pytest.mark.parametrize("plan", [plans.balanced_shards, plans.near_duplicate_classes])
def test_plan_recovers_from_executor_loss(spark, sample_dir, plan):
    with (
        simulate_executor_loss_after(spark, DataFrame, "checkpoint"),
        simulate_executor_loss_after(spark, DataFrameWriter, "parquet"),
    ):
        result = plan(spark, sample_dir)
    assert_rows(result, collect_tuples(plan(spark, sample_dir)))
