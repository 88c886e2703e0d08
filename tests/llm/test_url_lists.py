"""Test that captures are matched to the URL rules valid at fetch time. All hosts are fictitious."""

import random
from datetime import timedelta

import pytest

from streamtable.functions.times import DAY
from streamtable.llm.url_lists import ACTIONS, apply_url_rules, build_validity_intervals
from tests.building import NOON, make_df
from tests.comparing import assert_rows
from tests.llm.corpus import with_conflicting_columns

MICROSECOND = timedelta(microseconds=1)
ENTRIES_SCHEMA = "list_name string, pattern string, action string, dated_at timestamp"
CAPTURES_SCHEMA = "page_id bigint, url string, fetched_at timestamp"


def test_builds_validity_intervals_from_entries(spark):
    entries = [
        ("spam", "https://A.example/", "block", NOON),
        ("spam", "*.a.example", "block", NOON),
        ("spam", "a.example", "remove", NOON + DAY),
        ("spam", "a.example", "allow", NOON + DAY),
        ("spam", "a.example", "allow", NOON + 2 * DAY),
        (None, "a.example//x/", "block", NOON),
        ("spam", None, "block", NOON),
        ("spam", "", "block", NOON),
        ("spam", "b.example", None, NOON),
        ("spam", "b.example", "frown", NOON),
        ("spam", "b.example", "block", None),
    ]
    assert_rows(
        build_validity_intervals(
            with_conflicting_columns(
                make_df(spark, ENTRIES_SCHEMA, entries), "valid_to"
            )
        ),
        [
            ("spam", "a.example", "block", NOON, NOON + DAY),
            ("spam", "a.example", "allow", NOON + 2 * DAY, None),
            (None, "a.example/x", "block", NOON, None),
        ],
    )


def test_rules_match_subdomains_and_whole_path_segments_while_valid(spark):
    entries = [
        ("spam", "bad.example", "block", NOON),
        ("spam", "bad.example", "remove", NOON + DAY),
        ("appeals", "bad.example/ok", "allow", NOON),
    ]
    cases = [
        ("http://bad.example", NOON - MICROSECOND, False),
        ("http://bad.example", NOON, True),
        ("http://bad.example", NOON, True),
        ("http://bad.example", NOON + DAY - MICROSECOND, True),
        ("http://bad.example", NOON + DAY, False),
        (" HTTPS://me:pw@WWW.Bad.Example.:8080/x?y#z", NOON, True),
        (f"http://{'a.' * 50_000}bad.example{'/b' * 50_000}", NOON, True),
        ("http://notbad.example/", NOON, False),
        ("http://bad.example@good.example/?to=bad.example", NOON, False),
        ("http://bad.example/ok/deeper?x", NOON, False),
        ("http://bad.example/okay", NOON, True),
        ("http://bad.example", None, False),
        ("", NOON, False),
        (None, NOON, False),
    ]
    fetches = [(None, url, fetched_at) for url, fetched_at, _ in cases]
    captures_df = with_conflicting_columns(
        make_df(spark, CAPTURES_SCHEMA, fetches), "blocked"
    )
    result_df = apply_url_rules(captures_df, make_df(spark, ENTRIES_SCHEMA, entries))
    assert_rows(
        result_df.select("url", "fetched_at", "blocked", "at"),
        [(*c, "mine") for c in cases],
    )


def replay_list_entries(entries, host, path, fetched_at):
    active_rules = {}
    for name, rule, action, valid_from in sorted(
        entries, key=lambda e: (e[3], ACTIONS.index(e[2]))
    ):
        domain, _, prefix = rule.partition("/")
        if (
            valid_from <= fetched_at
            and f".{host}".endswith(f".{domain}")
            and prefix in ("", path)
        ):
            active_rules[name, rule] = (
                -len(domain),
                -len(rule),
                action == "allow",
                name,
                rule,
                valid_from,
            )
            if action == "remove":
                del active_rules[name, rule]
    *_, allowed, name, rule, valid_from = min(
        active_rules.values(), default=(True, None, None, None)
    )
    return not allowed, name, rule, valid_from


def test_long_rule_histories_match_sequential_replay(spark, as_if_large):
    rng = random.Random(2)
    timestamps = [
        NOON + rng.choice([-1, 1]) * int(2 ** rng.uniform(0, 53)) * MICROSECOND
        for _ in range(200)
    ]
    hosts = ["hot.example", "hot.example", "m.hot.example", "cold.example"]
    rules = [f"{host}{path}" for host in hosts for path in ("", "", "/a")]
    entries = [
        tuple(map(rng.choice, ("pq", rules, ACTIONS, timestamps))) for _ in range(500)
    ]
    fetches = [
        tuple(map(rng.choice, ([*hosts, "other.example"], "ab", timestamps)))
        for _ in range(600)
    ]
    captures = [
        (n, f"http://{host}/{path}", fetched_at)
        for n, (host, path, fetched_at) in enumerate(fetches)
    ]
    result_df = apply_url_rules(
        make_df(spark, CAPTURES_SCHEMA, captures),
        make_df(spark, ENTRIES_SCHEMA, entries),
    )
    expected = [
        (n, *replay_list_entries(entries, *fetch)) for n, fetch in enumerate(fetches)
    ]
    assert_rows(result_df.drop("url", "fetched_at"), expected)


@pytest.mark.parametrize("captures", [[], [(1, "http://a.example", NOON)]])
def test_empty_rule_list_blocks_nothing(spark, captures):
    result_df = apply_url_rules(
        make_df(spark, CAPTURES_SCHEMA, captures), make_df(spark, ENTRIES_SCHEMA, [])
    )
    assert_rows(
        result_df, [(*capture, False, None, None, None) for capture in captures]
    )
