"""Connected components by iterative graph contraction."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from streamtable.operators.joins import (
    broadcast_limit,
    join_on,
    json_bytes,
    salted_join,
)
from streamtable.session import materialize_as_parquet


class _SizedFrame(NamedTuple):
    """A materialized DataFrame and its size in JSON bytes, observed during the write."""

    rows: DataFrame
    n_bytes: int


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``(a, b)`` with its ``component``, a member's ID.

    In each iteration, every node takes the label of its lowest-ranked neighbour, itself included,
    and nodes with the same label are merged. The first iteration ranks by node ID, which collapses
    every star centered on its smallest node. Later iterations rank by a reseeded hash, so the graph
    shrinks by a constant factor on average and even a long chain converges in O(log n) iterations.
    Each iteration is checkpointed to shared storage to survive executor loss.
    """
    graph = _materialize_with_size(_normalize_edges(edges), "edges")
    label_maps: list[_SizedFrame] = []
    while graph.n_bytes:
        label_maps.append(
            _materialize_with_size(
                _propagate_labels(graph.rows, len(label_maps) + 1), "names"
            )
        )
        graph = _materialize_with_size(
            _normalize_edges(_relabel_nodes(graph.rows, ["a", "b"], label_maps[-1])),
            "edges",
        )
    if not label_maps:
        return graph.rows.toDF("node", "component")
    components = label_maps.pop()
    while label_maps:
        components = _materialize_with_size(
            _relabel_nodes(label_maps.pop().rows, ["component"], components),
            "components",
        )
    return components.rows


def _propagate_labels(edges: DataFrame, iteration: int) -> DataFrame:
    def rank_node(node_col: str) -> Column:
        rank = lit(0) if iteration == 1 else xxhash64(lit(iteration), node_col)
        return struct(rank.alias("rank"), col(node_col).alias("name"))

    candidates = edges.select(
        least(rank_node("a"), rank_node("b")).alias("offer"),
        explode(array("a", "b")).alias("node"),
    )
    return candidates.groupBy("node").agg(F.min("offer")["name"].alias("component"))


def _relabel_nodes(
    df: DataFrame, columns: Sequence[str], labels: _SizedFrame
) -> DataFrame:
    is_small = labels.n_bytes <= broadcast_limit(df.sparkSession)
    join, table = (
        (join_on, broadcast(labels.rows)) if is_small else (salted_join, labels.rows)
    )
    for column in columns:
        new_labels = table.select(
            col("node").alias(column), col("component").alias("_new")
        )
        df = join(df, new_labels, [column])
        df = df.withColumn(column, coalesce("_new", column)).drop("_new")
    return df


def _normalize_edges(edges: DataFrame) -> DataFrame:
    non_loops = edges.filter(col("a") != col("b"))
    return non_loops.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _materialize_with_size(df: DataFrame, name: str) -> _SizedFrame:
    metrics = Observation()
    stored_df = materialize_as_parquet(
        df.observe(metrics, json_bytes(df).alias("n_bytes")), name
    )
    return _SizedFrame(stored_df, metrics.get["n_bytes"])
