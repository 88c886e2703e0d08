"""Assign rows to balanced shards using longest-processing-time (LPT) scheduling.

Groups are processed in descending order of size, and a min-heap assigns each to the least-loaded
shard. The heap state depends only on group sizes, so the algorithm can be parallelised: Spark
range-partitions the groups, each partition's initial shard loads are computed from a histogram of
sizes, and each task schedules its own partition. The result is identical to a sequential run.
A total size of T has fewer than sqrt(2 T) distinct sizes, which bounds the histogram.
"""

import heapq
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, greatest, lit, spark_partition_id, struct

from streamtable.operators.joins import salted_join
from streamtable.operators.ordered import number_rows
from streamtable.session import materialize, materialize_as_parquet

# Min-heap of (load, shard) pairs. Ties go to the lowest shard index.
Heap = list[tuple[int, int]]


def assign_shards(
    df: DataFrame, n_shards: int, group: Column, size: Column, id_column: str = "doc_id"
) -> DataFrame:
    """Add ``shard`` and ``slot``, a contiguous zero-based row index within the shard.

    Rows with the same ``group``, including null, share a shard; groups of equal size are assigned
    in key order. Shard sizes differ by at most the size of the largest group. A null or negative
    ``size`` is treated as 0. Slots are ordered by ``id_column``, nulls first, and duplicate rows
    get separate slots. Empty input gives empty output. Existing output columns are overwritten.

    ``df`` is scanned several times, so precompute the group key if it is expensive.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    keyed = df.select(
        struct("*").alias("row"),
        col(id_column).alias("id"),
        group.alias("key"),
        greatest(size.cast("long"), lit(0)).alias("size"),
    )
    groups = keyed.groupBy("key").agg(
        F.sum("size").alias("size"), F.count("*").alias("count")
    )
    sorted_groups = groups.orderBy(desc("size"), "key").withColumn(
        "stretch", spark_partition_id()
    )
    shards = materialize_as_parquet(
        _assign_group_shards(materialize(sorted_groups), n_shards), "group_shards"
    )
    assigned = salted_join(keyed, shards, ["key"], spread_by=["id"], key_counts=shards)
    passthrough_columns = df.drop("shard", "slot").columns
    return number_rows(assigned, ["shard"], ["id", "key"]).select(
        *[col("row")[name].alias(name) for name in passthrough_columns],
        "shard",
        (col("row_no") - 1).alias("slot"),
    )


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard. Each file holds a sorted range of slots."""
    assigned.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def _assign_group_shards(sorted_groups: DataFrame, n_shards: int) -> DataFrame:
    """Add each group's ``shard``. Expects sorted range partitions, identified by ``stretch``."""
    initial_heaps = sorted_groups.sparkSession.sparkContext.broadcast(
        _compute_initial_heaps(sorted_groups, n_shards)
    )

    def assign_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heap = None
        for batch in batches:
            heap = heap or list(initial_heaps.value[batch["stretch"][0].as_py()])
            shards = [_assign_group(heap, size) for size in batch["size"].to_pylist()]
            yield batch.append_column("shard", pa.array(shards, pa.int32()))

    return sorted_groups.mapInArrow(
        assign_partition, sorted_groups.withColumn("shard", lit(0)).schema
    )


def _compute_initial_heaps(sorted_groups: DataFrame, n_shards: int) -> dict[int, Heap]:
    """Return the heap state at the start of each partition."""
    histogram = sorted_groups.groupBy("stretch", "size").count().toArrow()
    histogram = histogram.sort_by([("stretch", "ascending"), ("size", "descending")])
    heap = [(0, shard) for shard in range(n_shards)]
    initial_heaps = {}
    for batch in histogram.to_batches(max_chunksize=65_536):
        for partition_id, size, count in zip(*batch.to_pydict().values()):
            if partition_id not in initial_heaps:
                initial_heaps[partition_id] = list(heap)
            _assign_equal_size_groups(heap, size, count)
    return initial_heaps


def _assign_group(heap: Heap, size: int) -> int:
    load, shard = heap[0]
    heapq.heapreplace(heap, (load + size, shard))
    return shard


def _assign_equal_size_groups(heap: Heap, size: int, count: int) -> None:
    """Assign ``count`` groups of equal size, in time independent of ``count``."""
    if size == 0:
        return
    if count > len(heap):
        # Water-filling: raise the least-loaded shards to a common level, in units of the group size.
        cumulative_levels = accumulate(sorted(load // size for load, _ in heap))
        target_level = min(
            (count + total) // n for n, total in enumerate(cumulative_levels, 1)
        )
        groups_per_shard = [max(target_level - load // size, 0) for load, _ in heap]
        heap[:] = sorted(
            (load + n * size, shard) for (load, shard), n in zip(heap, groups_per_shard)
        )
        count -= sum(groups_per_shard)
    for _ in range(count):
        _assign_group(heap, size)
