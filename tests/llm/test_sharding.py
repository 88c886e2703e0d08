"""Test distributed shard assignment against a single-heap reference implementation."""

import heapq
import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, length, lit

from streamtable.llm.plans import balanced_shards
from streamtable.llm.sharding import assign_shards, write_shards
from tests.comparing import assert_rows, collect_dicts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    with_conflicting_columns,
    write,
)


def assign_shards_with_single_heap(sizes: Counter, n_shards: int) -> dict:
    heap = [(0, shard) for shard in range(n_shards)]
    shard_by_key = {}
    for key in sorted(sizes, key=lambda key: (-sizes[key], key)):
        load, shard_by_key[key] = heap[0]
        heapq.heapreplace(heap, (load + sizes[key], shard_by_key[key]))
    return shard_by_key


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row["shard"]].append(row["slot"])
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.mark.parametrize("n_shards", [1, 7])
def test_distributed_assignment_matches_single_heap(
    spark, as_if_large, configure, n_shards
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(1)
    rows = [
        (n, n * (n % 3 > 0), rng.choice([0, 5, 5, 5, rng.randrange(900)]))
        for n in range(3000)
    ]
    sizes = Counter()
    for _, key, size in rows:
        sizes[key] += size
    df = spark.createDataFrame(rows, "doc_id long, key long, size long")
    assignments = collect_dicts(assign_shards(df, n_shards, col("key"), col("size")))
    expected = assign_shards_with_single_heap(sizes, n_shards)
    assert [row["shard"] for row in assignments] == [
        expected[key] for _, key, _ in rows
    ]
    assert_contiguous_slots(assignments)


def test_colocates_duplicate_texts_and_assigns_slots_to_edge_cases(spark, tmp_path):
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                "long " * 200_000,
                *[generate_text(n % 90, 9) for n in range(300)],
            ]
        )
    )
    rows += [(None, "x"), (4, "x"), (4, "other")]
    data_dir = write(spark, tmp_path, "documents", make_documents(spark, rows))
    sharded = balanced_shards(spark, data_dir)
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = [
        (n, len(text) + 1, zlib.crc32(text), "bytes", None) for n, text in encoded
    ]
    assert_rows(sharded.drop("shard", "slot"), expected)
    assignments = collect_dicts(sharded)
    assert len({(r["text_crc32"], r["shard"]) for r in assignments}) == len(
        {t for _, t in encoded}
    )
    assert {row["shard"] for row in assignments} == set(range(16))
    assert_contiguous_slots(assignments)


def test_write_shards_preserves_all_columns(spark, tmp_path):
    docs = with_conflicting_columns(
        make_documents(spark, ["aaa", "bb", "c", None]), "shard", "slot"
    )
    write_shards(
        assign_shards(docs, 2, col("text"), length("text")), f"{tmp_path}/shards"
    )
    result = spark.read.parquet(f"{tmp_path}/shards")
    assert sorted(result.columns) == sorted(docs.columns)
    expected = [("aaa", 0, 0), (None, 0, 1), ("bb", 1, 0), ("c", 1, 1)]
    assert_rows(
        result.select("text", "shard", "slot", "key"),
        [(*row, "mine") for row in expected],
    )


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(make_documents(spark, []), 4, col("text"), lit(1)).isEmpty()
