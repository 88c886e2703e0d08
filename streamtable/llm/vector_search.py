"""Exact top-k inner-product search using columnar branch and bound.

Queries and candidates are hash-partitioned into blocks of bounded size, and a task searches one
candidate block for one query block. Vectors are stored in columnar layout, and scores accumulate a
few dimensions at a time. By Cauchy-Schwarz, the remaining dimensions add at most the product of
the two remaining norms; pairs whose upper bound cannot beat the query's k-th best score are pruned,
and the rest are compacted. Nothing is broadcast, so both sides may be large.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from streamtable.llm.words import ranks_within_groups

_DIMENSIONS_PER_STEP = 16
_QUERIES_PER_SCAN = 128
# Start with small pages, because nothing can be pruned until a query has k scores.
_FIRST_PAGE, _LARGEST_PAGE = 64, 2048
# Below this fraction of active pairs, a sparse list is cheaper than a dense matrix product.
_COMPACTION_THRESHOLD = 0.04
# Widens the bounds to cover floating-point rounding error.
_MARGIN = 1e-9


def quantize(vector: Column | str, scale: int) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if any is null or non-finite."""
    all_finite = forall(vector, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    return when(
        all_finite, transform(vector, lambda x: floor(x.cast("double") * scale))
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "vector",
    block_values: int = 2**20,
) -> DataFrame:
    """Return each query's top ``k`` candidates as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Ids and components are integers; see ``quantize``. Ties go to the smaller id, and a candidate
    with the query's own id is skipped. Rows with a null id, vector or component are dropped, as
    are duplicates. Queries with the same id share one ranking. Short or empty vectors are
    zero-padded. Other columns are ignored, and the result is empty if either input is. Raises if
    norms are so large that a score might overflow 64 bits. A block holds about ``block_values``
    components.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    query_blocks, n_query_blocks = _assign_blocks(
        queries, id_column, vector_column, block_values
    )
    candidate_blocks, n_candidate_blocks = _assign_blocks(
        candidates, id_column, vector_column, block_values
    )

    def explode_block_ids(n_blocks: int) -> Column:
        return explode(sequence(lit(0), lit(n_blocks - 1)))

    def search(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        return _search_block(query_block, candidate_block, k)

    keys = ["query_block", "candidate_block"]
    query_blocks = query_blocks.withColumnRenamed("block", keys[0]).withColumn(
        keys[1], explode_block_ids(n_candidate_blocks)
    )
    candidate_blocks = candidate_blocks.withColumnRenamed("block", keys[1]).withColumn(
        keys[0], explode_block_ids(n_query_blocks)
    )
    local_top_k = (
        query_blocks.groupBy(*keys)
        .cogroup(candidate_blocks.groupBy(*keys))
        .applyInArrow(search, "query_id long, vec_id long, score long")
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return local_top_k.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _assign_blocks(
    df: DataFrame, id_column: str, vector_column: str, block_values: int
) -> tuple[DataFrame, int]:
    """Return the valid, deduplicated vectors with their ``block``, and the number of blocks."""
    vectors = df.select(
        col(id_column).cast("long").alias("id"),
        col(vector_column).cast("array<long>").alias("vector"),
    ).filter(isnotnull("id") & forall("vector", isnotnull))
    n_rows, max_dim = vectors.agg(count("*"), F.max(size("vector"))).first()
    n_blocks = max(math.ceil(n_rows * (max_dim or 1) / block_values), 1)
    block = pmod(xxhash64("id", "vector"), lit(n_blocks)).cast("int")
    return vectors.distinct().withColumn("block", block), n_blocks


class _Columns:
    """Vectors in columnar layout: ``values[step, dimension, vector]``.

    ``remaining[step]`` is each vector's L2 norm over the dimensions from that step onward.
    """

    def __init__(self, ids: np.ndarray, values: np.ndarray, remaining: np.ndarray):
        self.ids = ids
        self.values = values
        self.remaining = remaining

    @classmethod
    def of(cls, block: pa.Table, n_steps: int) -> "_Columns":
        block = block.sort_by("id")
        dims = pc.list_value_length(block["vector"]).to_numpy()
        values = np.zeros((n_steps * _DIMENSIONS_PER_STEP, len(block)), np.int64)
        vector_indices = np.repeat(np.arange(len(block)), dims)
        values[ranks_within_groups(dims), vector_indices] = pc.list_flatten(
            block["vector"]
        ).to_numpy()
        values = values.reshape(n_steps, _DIMENSIONS_PER_STEP, len(block))
        squared_norms = np.pad(
            np.square(values, dtype=np.float64).sum(axis=1), ((0, 1), (0, 0))
        )
        return cls(
            block["id"].to_numpy(),
            values,
            np.sqrt(np.cumsum(squared_norms[::-1], axis=0)[::-1]),
        )

    def __getitem__(self, index: slice) -> "_Columns":
        return _Columns(
            self.ids[index], self.values[..., index], self.remaining[:, index]
        )


def _search_block(query_block: pa.Table, candidate_block: pa.Table, k: int) -> pa.Table:
    results = [np.zeros((3, 0), np.int64)]
    if len(query_block) and len(candidate_block):
        blocks = (query_block, candidate_block)
        max_dim = max(
            pc.max(pc.list_value_length(block["vector"])).as_py() for block in blocks
        )
        n_steps = max(math.ceil(max_dim / _DIMENSIONS_PER_STEP), 1)
        queries, candidates = (_Columns.of(block, n_steps) for block in blocks)
        score_bound = (
            queries.remaining.max() * candidates.remaining.max() * (1 + _MARGIN)
        )
        if score_bound >= 2**63:
            raise OverflowError(
                "inner products may exceed 64 bits; quantize with a smaller scale"
            )
        if score_bound < 2**53:
            # float64 represents these integers exactly and has faster matrix multiplication.
            for vectors in (queries, candidates):
                vectors.values = vectors.values.astype(np.float64)
        for start in range(0, len(query_block), _QUERIES_PER_SCAN):
            results.append(
                _scan(queries[start : start + _QUERIES_PER_SCAN], candidates, k)
            )
    return pa.table(dict(zip(["query_id", "vec_id", "score"], np.hstack(results))))


def _scan(queries: _Columns, candidates: _Columns, k: int) -> np.ndarray:
    """Return the query ids, candidate ids and scores of each query's top ``k`` pairs.

    Candidates are scanned in ascending id order, so a later one tying with the k-th best is dropped.
    """
    top_k = np.zeros((3, 0), np.int64)
    thresholds = np.full(len(queries.ids), np.iinfo(np.int64).min)
    start, page_size = 0, _FIRST_PAGE
    while start < len(candidates.ids):
        page = candidates[start : start + page_size]
        query_idx, candidate_idx, scores = _prune_and_score(queries, page, thresholds)
        is_better = (scores > thresholds[query_idx]) & (
            queries.ids[query_idx] != page.ids[candidate_idx]
        )
        top_k = np.hstack(
            [
                top_k,
                np.stack([query_idx, page.ids[candidate_idx], scores])[:, is_better],
            ]
        )
        top_k = top_k[:, np.lexsort((top_k[1], -top_k[2], top_k[0]))]
        rank = ranks_within_groups(np.bincount(top_k[0]))
        thresholds[top_k[0, rank == k - 1]] = top_k[2, rank == k - 1]
        top_k = top_k[:, rank < k]
        start = start + page_size
        page_size = min(2 * page_size, _LARGEST_PAGE)
    top_k[0] = queries.ids[top_k[0]]
    return top_k


def _prune_and_score(
    queries: _Columns, page: _Columns, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query indices, candidate indices and full scores of the unpruned pairs."""
    min_scores = thresholds - _MARGIN * queries.remaining[0] * page.remaining[0].max()
    steps = iter(range(len(page.values)))
    score_matrix = np.zeros((len(queries.ids), len(page.ids)), page.values.dtype)
    for step in steps:
        score_matrix += queries.values[step].T @ page.values[step]
        remaining_bound = np.outer(
            queries.remaining[step + 1], page.remaining[step + 1]
        )
        is_active = score_matrix + remaining_bound >= min_scores[:, None]
        if np.count_nonzero(is_active) < _COMPACTION_THRESHOLD * is_active.size:
            break
    (query_idx, candidate_idx), scores = np.nonzero(is_active), score_matrix[is_active]
    for step in steps:
        scores += (
            queries.values[step][:, query_idx] * page.values[step][:, candidate_idx]
        ).sum(axis=0)
        remaining_bound = (
            queries.remaining[step + 1, query_idx]
            * page.remaining[step + 1, candidate_idx]
        )
        is_active = scores + remaining_bound >= min_scores[query_idx]
        query_idx = query_idx[is_active]
        candidate_idx = candidate_idx[is_active]
        scores = scores[is_active]
    return query_idx, candidate_idx, scores.astype(np.int64)
