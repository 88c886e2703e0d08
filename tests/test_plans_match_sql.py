"""Test that every plan with an equivalent SQL query returns exactly that query's result."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from streamtable.plans.index import get_all_plans, get_equivalent_sql
from tests.awkward import LARGE_INPUT_SETTINGS
from tests.comparing import assert_matches_sql, run_sql

PLANS_WITH_SQL = {
    name: plan for name, plan in get_all_plans().items() if get_equivalent_sql(plan)
}


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, awkward_dir, empty_dir):
    """Run the selected comparisons concurrently, since each one leaves most cores idle."""
    data_dirs = {"sample": sample_dir, "awkward": awkward_dir, "empty": empty_dir}

    def compare(kind, name):
        session = spark.newSession()
        plan = PLANS_WITH_SQL[name]
        for setting, value in LARGE_INPUT_SETTINGS.items() if kind == "awkward" else ():
            session.conf.set(setting, value)
        assert_matches_sql(
            plan(session, data_dirs[kind]), get_equivalent_sql(plan), data_dirs[kind]
        )

    selected_tests = [
        test for test in request.session.items if "comparisons" in test.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        test: pool.submit(compare, **test.callspec.params) for test in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", PLANS_WITH_SQL)
@pytest.mark.parametrize("kind", ["sample", "awkward", "empty"])
def test_plan_matches_equivalent_sql(request, comparisons, kind, name):
    comparisons[request.node].result()


@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_sql_returns_multiple_rows_on_edge_case_data(awkward_dir, name):
    assert run_sql(get_equivalent_sql(PLANS_WITH_SQL[name]), awkward_dir).num_rows > 1
