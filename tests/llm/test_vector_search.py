"""Test that branch-and-bound vector search matches brute-force search."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from streamtable.llm import vector_search
from streamtable.llm.plans import nearest_vectors
from streamtable.llm.vector_search import top_inner_products
from tests.comparing import assert_rows, get_executed_plan
from tests.llm.corpus import assert_plan_matches_sql, with_conflicting_columns, write

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(rows, k):
    valid_vectors = {
        (n, tuple(v))
        for n, v in rows
        if n is not None and v is not None and None not in v
    }
    for query_id, query in valid_vectors:
        if query_id % 10 == 0:
            scores = [
                (-math.sumprod(*zip(*zip([0, *query], [0, *v]))), n)
                for n, v in valid_vectors
            ]
            top_k = sorted(pair for pair in scores if pair[1] != query_id)[:k]
            yield from (
                (query_id, rank, n, -score) for rank, (score, n) in enumerate(top_k, 1)
            )


@pytest.mark.parametrize(
    "largest, block_values", [(2, 2**20), (900, 4000), (2**28, 2**20)]
)
def test_search_matches_brute_force(spark, largest, block_values):
    rng = np.random.default_rng(largest)
    decaying_vectors = (
        rng.integers(-largest, largest, (700, 50)) // (1 + np.arange(50) // 10) ** 2
    )
    rows = [(n, decaying_vectors[n * (n % 3 > 0)].tolist()) for n in range(700)]
    rows += [
        rows[10],
        (None, [1]),
        (710, None),
        (720, [1, None]),
        (730, []),
        (740, [3, -4]),
    ]
    vectors_df = with_conflicting_columns(
        spark.createDataFrame(rows, VECTORS_SCHEMA), "score", "rank", "query_id"
    )
    queries_df = vectors_df.filter("vec_id % 10 = 0")
    result_df = top_inner_products(queries_df, vectors_df, 7, block_values=block_values)
    assert_rows(result_df, brute_force_top_k(rows, 7))


def test_prunes_pairs_below_score_threshold():
    vectors = np.random.default_rng(0).integers(-100, 100, (2000, 64))
    block = pa.table({"id": range(2000), "vector": vectors.tolist()})
    columns = vector_search._Columns.of(block, n_steps=4)
    scores = vectors[:20] @ vectors.T
    thresholds = np.sort(scores)[:, -10]
    query_indices, candidate_indices, pair_scores = vector_search._prune_and_score(
        columns[:20], columns, thresholds
    )
    assert len(pair_scores) == (scores >= thresholds[:, None]).sum()
    assert (pair_scores == scores[query_indices, candidate_indices]).all()


def test_search_handles_empty_inputs_and_avoids_broadcast(spark):
    vectors_df, empty_df = (
        spark.createDataFrame(rows, VECTORS_SCHEMA)
        for rows in ([(0, [1]), (1, [2])], [])
    )
    assert top_inner_products(vectors_df, empty_df, 3).isEmpty()
    assert top_inner_products(empty_df, vectors_df, 3).isEmpty()
    result_df = top_inner_products(vectors_df, vectors_df, 3)
    assert_rows(result_df, [(0, 1, 1, 2), (1, 1, 0, 2)])
    assert "Broadcast" not in get_executed_plan(result_df)


def test_raises_on_int64_score_overflow(spark):
    overflow_df = spark.createDataFrame([(0, [2**40]), (1, [2**40])], VECTORS_SCHEMA)
    with pytest.raises(PythonException, match="64 bits"):
        top_inner_products(overflow_df, overflow_df, 1).collect()


def test_plan_matches_equivalent_sql(spark, sample_dir, tmp_path):
    assert_plan_matches_sql(spark, nearest_vectors, sample_dir)
    edge_cases = [
        [0.5, -0.001],
        None,
        [1.0, None],
        [math.nan, 0.0],
        [-math.inf, 1.0],
        [-0.3, 7.0],
    ]
    rows = [
        (50 * n, vector, None)
        for n, vector in enumerate([*edge_cases, *reversed(edge_cases)])
    ]
    assert_plan_matches_sql(
        spark, nearest_vectors, write(spark, tmp_path, "embeddings", rows)
    )
