"""Test the general operators against brute-force references on skewed input."""

import itertools
import random
import re
import statistics
from collections import Counter, defaultdict
from contextlib import ExitStack
from datetime import timedelta
from unittest import mock

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    lag,
    lit,
    md5,
    raise_error,
    repeat,
    spark_partition_id,
    to_json,
    zeroifnull,
)

from streamtable.operators import similarity
from streamtable.operators.components import connected_components
from streamtable.operators.joins import (
    MAX_BROADCAST_BYTES_SETTING,
    can_broadcast,
    join_on,
    lookup_join,
)
from streamtable.operators.medians import exact_median
from streamtable.operators.ordered import (
    OrderedGroups,
    max_before,
    min_after,
    previous,
    sum_before,
)
from streamtable.operators.sequences import with_rolling_sum
from streamtable.operators.similarity import find_similar_pairs
from streamtable.operators.skew import MIN_SLICE_ROWS_SETTING
from streamtable.plans import people
from streamtable.reports.identity import PLACEHOLDER_PHONE
from streamtable.session import preferring
from streamtable.sources.datasets import load
from tests.building import NOON, make_df
from tests.comparing import assert_rows, get_executed_plan, read_dataset, collect_tuples


@pytest.mark.parametrize("min_slice_rows", [1, 30, 10**6])
def test_sliced_scans_match_window_functions(spark, configure, min_slice_rows):
    configure(MIN_SLICE_ROWS_SETTING, min_slice_rows)
    rng = random.Random(2)
    keys = ["hot", "hot", None, None, "a", "b"]
    times = [None, 1, 1, 2]
    values = [None, None, 3, -9]
    df = make_df(
        spark,
        "key string, at int, id int, value int",
        [
            (rng.choice(keys), rng.choice(times), n, rng.choice([*values, n]))
            for n in range(900)
        ],
    )
    value = col("value")
    groups = OrderedGroups.of(df, ["key"], ["at", "id"])
    scanned = groups.scan(a=previous(value), b=sum_before(value), c=max_before(value))

    window = Window.partitionBy("key").orderBy("at", "id")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = df.select(
        "*",
        lag(value).over(window).alias("a"),
        zeroifnull(F.sum(value).over(preceding_window)),
        F.max(value).over(preceding_window),
    ).withColumn("d", F.min("a").over(window.rowsBetween(1, Window.unboundedFollowing)))
    assert (groups.cuts is None) == (min_slice_rows > 900)
    assert_rows(scanned.scan(d=min_after(col("a"))).rows, collect_tuples(expected_df))


def test_skewed_group_is_sliced_evenly_with_tied_timestamps(spark, as_if_large):
    df = spark.range(60_000).selectExpr(
        "if(id % 3 = 0, -1, id) AS key", "0 AS at", "id"
    )
    slice_sizes = (
        OrderedGroups.of(df, ["key"], ["at", "id"])
        .sliced.groupBy("key", "_slice")
        .count()
    )
    assert slice_sizes.agg(F.max("count")).first()[0] < 60_000 / 16


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_spreads_hot_keys_across_partitions(
    spark, as_if_large, configure, how
):
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.shuffle.partitions", 32)
    key_expr = "CASE id % 6 WHEN 0 THEN NULL WHEN 1 THEN -1 WHEN 2 THEN 0 WHEN 3 THEN 0 ELSE id END"
    df = spark.range(0, 12_000, 1, 8).selectExpr(f"{key_expr} AS key", "id")
    lookup_df = spark.range(0, 12_000, 2).selectExpr("id AS key", "-id AS value")
    joined_df = lookup_join(df, lookup_df, ["key"], how)
    assert_rows(joined_df, collect_tuples(df.join(lookup_df, "key", how)))
    partition_sizes = joined_df.groupBy(spark_partition_id()).count()
    assert partition_sizes.agg(F.max("count")).first()[0] <= 12_000 / 8


def test_aqe_splits_skewed_join_between_aggregations(spark, as_if_large, configure):
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "64k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "32k")
    configure("spark.sql.shuffle.partitions", 32)
    df = spark.range(0, 300_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id % 997) AS key", "id"
    )
    min_ids_df = df.groupBy("key").agg(F.min("id").alias("first"))
    result = (
        join_on(df, min_ids_df, ["key"])
        .groupBy("key")
        .agg(F.sum(col("id") - col("first")))
    )
    assert "skew=true" in get_executed_plan(result)


@pytest.mark.parametrize("max_bytes, is_broadcast", [(10**6, True), (10, False)])
def test_lookup_join_broadcasts_only_small_tables(
    spark, as_if_large, configure, max_bytes, is_broadcast
):
    configure(MAX_BROADCAST_BYTES_SETTING, max_bytes)
    df = spark.range(100).selectExpr("id % 10 AS key", "id")
    joined_df = lookup_join(df, df.groupBy("key").count(), ["key"])
    # The outermost join is the lookup join; the nested joins attach the hot keys.
    join_strategy = re.search(r"\w+Join", get_executed_plan(joined_df)).group()
    assert join_strategy == ("BroadcastHashJoin" if is_broadcast else "SortMergeJoin")
    assert_rows(joined_df, [(n % 10, n, 10) for n in range(100)])


def test_rolling_sum_of_dense_series_keeps_precision_after_outlier(spark, as_if_large):
    rng = random.Random(6)
    seconds = sorted({*rng.sample(range(40_000), 300), *range(5000, 5600)})
    values = {second: float(rng.choice([0, 1, 2.5])) for second in seconds} | {
        seconds[9]: 1e300
    }
    rows = [
        ("hot", NOON + timedelta(seconds=second), value)
        for second, value in values.items()
    ]
    series = make_df(spark, "key string, at timestamp, value double", rows)
    result = with_rolling_sum(
        series, ["key"], "at", "value", timedelta(seconds=300), "sum"
    )
    expected_sums = [
        sum(v for ts, v in values.items() if end - 300 < ts <= end) for end in values
    ]
    assert_rows(
        result, [(*row, expected) for row, expected in zip(rows, expected_sums)]
    )


def test_exact_median(spark):
    rng = random.Random(3)
    groups = {
        None: [rng.randrange(-(10**6), 10**6) for _ in range(1000)],
        "odd": [rng.randrange(20_000) for _ in range(501)],
        "tied": [0] * 400 + [5, 10**9],
        "apart": [1, 2, 10**7, 10**8],
        "lone": [42],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    medians = exact_median(
        make_df(spark, "key string, value bigint", rows), ["key"], "value"
    )
    assert_rows(
        medians, [(key, float(statistics.median(v))) for key, v in groups.items()]
    )


def find_connected_components(edges):
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    components = set()
    while neighbours:
        members, stack = set(), [next(iter(neighbours))]
        while stack:
            members.add(node := stack.pop())
            stack += neighbours.pop(node, ())
        components.add(frozenset(members))
    return components


def test_connected_components_on_chain_star_and_sparse_graphs(spark):
    rng = random.Random(4)
    edges = [(n, n + 1) for n in range(3000)] + [(-1, -n) for n in range(2, 2000)]
    edges += [tuple(rng.sample(range(5000, 6000), 2)) for _ in range(550)] * 2
    members = defaultdict(set)
    for node, component in collect_tuples(
        connected_components(make_df(spark, "a int, b int", edges))
    ):
        members[component].add(node)
    assert set(map(frozenset, members.values())) == find_connected_components(edges)


@pytest.mark.parametrize("edges", [[], [(1, 1), (2, None)]])
def test_graph_without_valid_edges_has_no_components(spark, edges):
    components = connected_components(make_df(spark, "a int, b int", edges))
    assert components.columns == ["node", "component"] and components.isEmpty()


def test_identity_resolution_links_records_by_email_or_phone(spark, data_dir):
    writes = sorted(
        read_dataset(data_dir, "user_writes"), key=lambda row: row["written_at"]
    )
    edges = []
    for position, row in {
        (w["msg_partition"], w["msg_offset"]): w for w in writes
    }.items():
        edges.append((position, position))
        if email := (row["email"] or "").strip(" ").lower():
            edges.append((position, f"email {email}"))
        if row["phone"] not in (None, "", PLACEHOLDER_PHONE):
            edges.append((position, f"phone {row['phone']}"))
    expected = []
    for component in find_connected_components(edges):
        records = [node for node in component if isinstance(node, tuple)]
        expected += [(*record, *min(records), len(records)) for record in records]
    assert_rows(people.resolve_user_identities(spark, data_dir), expected)


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


@pytest.mark.parametrize("crowd", [0, 3, 10**6])
def test_similar_pairs_match_brute_force_with_either_strategy(spark, crowd):
    rng = random.Random(5)
    short_texts = {"".join(rng.choices("ab😀", k=rng.randrange(9))) for _ in range(400)}
    long_texts = set()
    for _ in range(40):
        chars = list("maximiliane-josephine von der heidenburg")
        for _ in range(rng.randrange(3)):
            pos = rng.randrange(len(chars))
            chars[pos : pos + rng.randrange(2)] = rng.choice(["", "é"])
        long_texts.add("".join(chars))
    groups = {
        "hot": short_texts,
        "long": long_texts,
        "other": {"ab", "abb"},
        "lone": {"ab"},
    }
    groups["numbered"] = {
        f"test account {number} of the probe" for number in range(0, 300, 7)
    }
    groups["repetitive"] = {
        "ab" * n + suffix for n in range(4, 12) for suffix in ("", "a", "b", "ba")
    }
    df = make_df(
        spark, "scope string, text string", [(g, t) for g in groups for t in groups[g]]
    )
    expected = [
        (group, left, right, distance)
        for group, texts in groups.items()
        for left, right in itertools.combinations(sorted(texts), 2)
        if (distance := edit_distance(left, right)) <= 2
    ]
    pairs = find_similar_pairs(df, crowd)
    assert_rows(
        pairs.select("a.scope", "a.text", col("b.text").alias("b"), "distance"),
        expected,
    )


def test_text_in_small_scope_appears_once_per_join_side(spark):
    rows = [
        ("shared", "ada king"),
        ("shared", "ada kong"),
        ("shared", "bo"),
        ("lone", "ada kin"),
    ]
    with mock.patch.object(
        similarity, "_close_pairs", wraps=similarity._close_pairs
    ) as join_spy:
        pairs = find_similar_pairs(make_df(spark, "scope string, text string", rows))
    assert_rows(
        pairs.select("a.text", col("b.text").alias("b")), [("ada king", "ada kong")]
    )
    assert [side.count() for side in join_spy.call_args.args[:2]] == [3, 3]


@pytest.mark.parametrize("crowd", [3, 128])
def test_similar_pairs_handle_null_empty_and_duplicate_texts_at_any_scope_size(
    spark, crowd
):
    texts = ["", "a", "é😀", "abc", *[f"name {number * 37}" for number in range(16)]]
    groups = {"x" * size: texts[: size + 1] for size in range(len(texts))}
    rows = [(group, text) for group in groups for text in [*groups[group], "", None]]
    df = make_df(spark, "scope string, text string", [*rows, (None, "a"), (None, "b")])
    expected = [
        (group, left, right, distance)
        for group in groups
        for left, right in itertools.combinations(sorted(groups[group]), 2)
        if (distance := edit_distance(left, right)) <= 2
    ]
    pairs = find_similar_pairs(df, crowd)
    assert_rows(
        pairs.select("a.scope", "a.text", col("b.text").alias("b"), "distance"),
        expected,
    )


def test_large_scope_of_long_names_spreads_comparisons_across_partitions(
    spark, configure
):
    configure("spark.sql.shuffle.partitions", 32)
    name = concat(repeat(lit("x"), 200), repeat(md5(col("id").cast("string")), 9))
    df = spark.range(2000).select(lit("one address").alias("scope"), name.alias("text"))
    comparisons = Counter()
    original_close_pairs = similarity._close_pairs

    def count_comparisons(left, right, columns):
        key_counts = [side.groupBy("key").count() for side in (left, right)]
        joined_counts = key_counts[0].join(key_counts[1].toDF("key", "others"), "key")
        for partition, n in joined_counts.selectExpr(
            "pmod(hash(key), 32)", "count * others"
        ).collect():
            comparisons[partition] += n
        return original_close_pairs(left.limit(0), right, columns)

    with mock.patch.object(similarity, "_close_pairs", count_comparisons):
        find_similar_pairs(df)
    assert comparisons.total() >= 2000**2
    assert max(comparisons.values()) < comparisons.total() / 3


def test_salted_join_matches_broadcast_join_with_map_column(spark, sample_dir, request):
    events = load(spark, sample_dir, "user_events")
    accounts = load(spark, sample_dir, "user_accounts").select("user_id", "email")

    def join_accounts():
        joined_df = lookup_join(events, accounts, ["user_id"])
        return joined_df.withColumn("event_data", to_json("event_data"))

    broadcast_rows = collect_tuples(join_accounts())
    request.getfixturevalue("as_if_large")
    assert "_salt" in get_executed_plan(join_accounts())
    assert_rows(join_accounts(), broadcast_rows)


def test_can_broadcast_rejects_large_files_without_scanning(
    spark, sample_dir, configure
):
    configure(MAX_BROADCAST_BYTES_SETTING, 1000)
    accounts = load(spark, sample_dir, "user_accounts")
    assert not can_broadcast(
        accounts.withColumn("unreadable", raise_error(lit("scanned")))
    )
    assert can_broadcast(accounts.select("nationality").distinct().limit(3))


def test_temporary_config_persists_until_last_context_exits(spark):
    first, second = (
        preferring(spark, {"spark.streamtable.lent": "1"}) for _ in range(2)
    )
    with ExitStack() as stack:
        with first:
            stack.enter_context(second)
        assert spark.conf.get("spark.streamtable.lent", None) == "1"
    assert spark.conf.get("spark.streamtable.lent", None) is None
