"""Estimate DataFrame sizes from query plan statistics, without scanning the data."""

from pyspark.sql import DataFrame


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total stored size of the inputs to ``df``; very large if the size is unknown."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        _estimate_plan_bytes(leaves.apply(index)) for index in range(leaves.size())
    )


def estimate_full_scan_bytes(df: DataFrame) -> int:
    """Estimate the size of the projected columns, or return 0 if ``df`` is not a full file scan."""
    plan = source = df._jdf.queryExecution().optimizedPlan()
    while source.nodeName() == "Project":
        source = source.child()
    return _estimate_plan_bytes(plan) if source.nodeName() == "LogicalRelation" else 0


def _estimate_plan_bytes(plan) -> int:
    return int(str(plan.stats().sizeInBytes()))
