"""Test benchmark contamination detection against SQL, and match offsets in the original text."""

import random

import pytest

from streamtable.llm.decontamination import find_contamination
from streamtable.llm.plans import benchmark_overlap
from tests.comparing import assert_rows, collect_dicts, get_executed_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_plan_matches_sql,
    make_documents,
    generate_text,
    with_conflicting_columns,
    write,
)

ITEMS_SCHEMA = "item_id long, question string, answer string"


def test_plan_matches_sql_on_sample_data(spark, sample_dir):
    assert_plan_matches_sql(spark, benchmark_overlap, sample_dir)
    assert "Exchange" not in get_executed_plan(benchmark_overlap(spark, sample_dir))


def test_plan_matches_sql_on_overlapping_windows(spark, tmp_path):
    rng = random.Random(6)

    def make_random_text(n_words):
        return "".join(
            rng.choice(["a", "A", "É"]) + rng.choice(" _\n") for _ in range(n_words)
        )

    items = [(n, make_random_text(rng.randrange(4, 16))) for n in range(25)]
    items += [
        items[0],
        (1, "x"),
        (30, None),
        (31, "?"),
        (None, "😀"),
        (100, items[2][1]),
    ]
    write(spark, tmp_path, "benchmark", items)
    texts = [
        *EDGE_CASE_TEXTS,
        (4, "x"),
        (None, "ax x xa"),
        *[make_random_text(n) for n in range(200)],
    ]
    data_dir = write(spark, tmp_path, "documents", make_documents(spark, texts))
    assert_plan_matches_sql(spark, benchmark_overlap, data_dir)


@pytest.mark.parametrize("max_automaton_bytes", [10**6, 40])
def test_hit_spans_map_to_original_text_for_any_automaton_size(
    spark, max_automaton_bytes
):
    items = [
        (10, "What is the hue of Glorp?", "Deep teal"),
        (9, None, "hue of glorp is é"),
    ]
    benchmark = with_conflicting_columns(
        spark.createDataFrame(items, ITEMS_SCHEMA), "window", "words", "text"
    )
    texts = [
        "😀é — WHAT is,\nthe hue of glorp is é? It's deep-teal!",
        None,
        "the hue of",
    ]
    texts.append(f"{generate_text(1, 100_000)} deep teal")
    result = find_contamination(
        with_conflicting_columns(make_documents(spark, texts), "n_hit", "item_ids"),
        benchmark,
        item_columns=["question", "answer"],
        window_words=4,
        max_automaton_bytes=max_automaton_bytes,
    )
    rows = collect_dicts(
        result.select("doc_id", "text", "n_hit", "item_ids", "hit_spans", "digest")
    )
    matched_texts = [
        [r["text"][span["start"] : span["end"]] for span in r["hit_spans"]]
        for r in rows
    ]
    assert matched_texts == [
        ["WHAT is,\nthe hue of glorp is é", "deep-teal"],
        [],
        [],
        ["deep teal"],
    ]
    assert [r["n_hit"] for r in rows] == [10, 0, 0, 2]
    assert [r["item_ids"] for r in rows] == [["10", "9"], [], [], ["10"]]
    assert {r["digest"] for r in rows} == {"mine"}


@pytest.mark.parametrize("texts", [[], ["two words"]])
def test_empty_benchmark_produces_no_hits(spark, texts):
    benchmark = spark.createDataFrame([], ITEMS_SCHEMA)
    result = find_contamination(make_documents(spark, texts), benchmark, ["answer"])
    assert_rows(result.select("n_words", "n_hit"), [(2, 0)] * len(texts))
