"""Test the session summary's shuffles and its handling of duplicates, ties and nulls."""

import re
from unittest import mock

import pytest

from streamtable.functions.times import HOUR, MINUTE
from streamtable.operators.skew import MIN_SLICE_ROWS_SETTING
from streamtable.reports import journeys
from streamtable.schemas import USER_EVENT_SCHEMA
from tests.building import NOON, make_event, make_df
from tests.comparing import assert_rows, get_executed_plan


def get_shuffle_keys(events):
    """Return the partition keys of each shuffle during sessionization, in execution order."""
    with mock.patch.object(
        journeys, "materialize", wraps=journeys.materialize
    ) as materialize_spy:
        journeys.summarize_sessions(events)
    plan = get_executed_plan(materialize_spy.call_args.args[0])
    shuffles = re.findall(r"Exchange hashpartitioning\((.*)", plan)
    return [re.findall(r"(\w+)#", keys) for keys in reversed(shuffles)]


def test_events_are_shuffled_once_even_for_high_volume_user(spark, configure):
    configure(MIN_SLICE_ROWS_SETTING, 20)
    rows = [make_event(n, 1, "view", NOON + n * 10 * MINUTE) for n in range(200)]
    assert get_shuffle_keys(make_df(spark, USER_EVENT_SCHEMA, rows)) == [
        ["user_id", "_period"],
        ["user_id"],
    ]


@pytest.mark.parametrize("n_ids", [1, 200])
def test_single_user_burst_is_partitioned_by_event_id(spark, configure, n_ids):
    configure(MIN_SLICE_ROWS_SETTING, 20)
    rows = [make_event(n % n_ids, 1, "view", NOON) for n in range(200)]
    assert "event_id" in get_shuffle_keys(make_df(spark, USER_EVENT_SCHEMA, rows))[0]


@pytest.mark.parametrize("slice_rows", [2, 100_000])
def test_handles_duplicates_ties_and_nulls(spark, configure, slice_rows):
    configure(MIN_SLICE_ROWS_SETTING, slice_rows)
    rows = [
        make_event("c", 1, "view", NOON, device="desktop"),
        make_event("b", 1, "view", NOON, device="phone"),
        make_event("a", 1, "purchase", NOON + 30 * MINUTE, device="kiosk"),
        make_event("no device", 2, None, NOON),
        make_event("tied", 2, "view", NOON, device="phone"),
        make_event("later", 2, "view", NOON + 30 * MINUTE, device="phone"),
        make_event("reused id", 3, "view", NOON, device="tv"),
        make_event("reused id", 3, "view", NOON, device="tablet"),
        {**make_event("", 3, "view", NOON + HOUR, device=""), "event_id": None},
        make_event("anonymous", None, "view", NOON),
        {"event_id": "untimed", "user_id": 1},
    ]
    expected = [
        (NOON.date(), "phone", 1, 0.0, 1.0, 3.0, 1800.0),
        (NOON.date(), None, 1, 0.0, 0.0, 3.0, 1800.0),
        (NOON.date(), "tablet", 1, 0.0, 0.0, 2.0, 0.0),
        (NOON.date(), "", 1, 1.0, 0.0, 1.0, 0.0),
    ]
    assert_rows(
        journeys.summarize_sessions(make_df(spark, USER_EVENT_SCHEMA, rows * 2)),
        expected,
    )
