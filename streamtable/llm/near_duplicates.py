"""Cluster near-duplicate documents with a Jaccard similarity self-join on word shingles.

1. Identical texts are deduplicated, so exact copies add no comparison cost.
2. An LSH forest groups potentially similar texts under common nodes.
3. Texts that share nodes are assigned to common home blocks of bounded size. Each text also probes
   every earlier block that contains a member of one of its nodes. Each candidate pair is thus
   compared exactly once, however many trees produce it, and pairs are never materialized as rows.
4. A task processes one tile: a block and a bounded batch of its probes (the ``shift`` column). It
   counts shared shingles exactly and emits one row per text, with a link count and a single edge
   that keeps its cluster connected.
5. The clusters are the connected components of those edges.

Counting every link in a large group of similar but distinct texts takes quadratic work, which is
distributed across tiles. Deduplication needs only the clusters, so it first links each block of a
large group to a few shared hubs, then probes only with texts outside each node's largest cluster.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from streamtable.llm.frames import text_digest, text_chunks, with_lookup
from streamtable.llm.lsh_forest import LSHForest
from streamtable.llm.shingles import count_shingle_overlaps, shingle_hashes
from streamtable.operators.components import connected_components
from streamtable.operators.joins import join_on, lookup_join
from streamtable.session import materialize_as_parquet

_TEXTS_PER_BLOCK = 512
_BLOCKS_PER_PROBE_BATCH = 2
_HUBS_PER_LARGE_GROUP = 8


def assign_jaccard_clusters(
    docs: DataFrame,
    forest: LSHForest = LSHForest(),
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = 1024**2,
) -> DataFrame:
    """Add or replace the ``n_links`` and ``class_id`` columns for each document.

    Two rows are linked if the Jaccard similarity of their shingle sets is at least the forest's
    threshold. A cluster is a connected component of links, and ``class_id`` is its smallest
    non-null id. A text shorter than a shingle counts as one shingle. Null texts and texts without
    words have no links. Duplicate rows link to each other and are all preserved. Empty input
    produces empty output.
    """
    records = _prepare_documents(docs, id_column, text_column)
    texts = materialize_as_parquet(_deduplicate_texts(records, forest), "texts")
    clusters = _build_clusters(
        texts,
        _find_similarity_links(records, texts, forest, block_bytes, classes_only=False),
    )
    fields = struct(
        coalesce("keeper.id", col("row")[id_column]).alias("class_id"),
        zeroifnull("n_links").alias("n_links"),
    )
    return with_lookup(
        docs, {"digest": text_digest(text_column)}, clusters, fields, [id_column], texts
    )


def drop_near_duplicates(
    docs: DataFrame,
    forest: LSHForest = LSHForest(),
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = 1024**2,
) -> DataFrame:
    """Keep one row per ``assign_jaccard_clusters`` cluster, choosing the lowest id (nulls last)."""
    records = _prepare_documents(docs, id_column, text_column)
    texts = materialize_as_parquet(_deduplicate_texts(records, forest), "texts")
    clusters = _build_clusters(
        texts,
        _find_similarity_links(records, texts, forest, block_bytes, classes_only=True),
    )
    keyed = docs.select(
        struct("*").alias("row"),
        col(id_column).alias("id"),
        text_digest(text_column).alias("digest"),
    )
    clustered = lookup_join(
        keyed, clusters, ["digest"], spread_by=["id"], key_counts=texts
    )
    is_canonical = expr("keeper.digest = digest AND keeper.id <=> id")
    if records.groupBy("id").count().filter(col("count") > 1).isEmpty():
        return clustered.filter(isnull("keeper") | is_canonical).select("row.*")
    # Ids are not unique, so the canonical row itself may have duplicates.
    canonical_rows = clustered.filter(is_canonical).dropDuplicates(["digest"])
    return (
        clustered.filter(isnull("keeper")).unionByName(canonical_rows).select("row.*")
    )


def _prepare_documents(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    records = docs.select(id_column, text_column).toDF("id", "text")
    return records.withColumn("digest", text_digest("text"))


def _deduplicate_texts(records: DataFrame, forest: LSHForest) -> DataFrame:
    """Return one row per distinct text, shuffling the smaller LSH labels instead of the text."""
    labelled = records.withColumns(
        {"labels": forest.labels("text"), "bytes": octet_length("text")}
    )
    texts = labelled.groupBy("digest").agg(
        F.min("id").alias("id"),
        count("*").alias("count"),
        first("bytes").alias("bytes"),
        first("labels").alias("labels"),
    )
    with_ids = texts.withColumn("text_id", monotonically_increasing_id())
    return with_ids.withColumn("has_words", isnotnull("labels"))


def _find_similarity_links(
    records: DataFrame,
    texts: DataFrame,
    forest: LSHForest,
    block_bytes: int,
    classes_only: bool,
) -> DataFrame:
    """Return each linked text's ``n_links`` and smallest connected text id (``head``) per tile.

    With ``classes_only``, the heads yield the same clusters but ``n_links`` is not meaningful.
    """
    members = materialize_as_parquet(forest.nodes(texts), "nodes")
    homes = materialize_as_parquet(_assign_blocks(members, texts, block_bytes), "homes")
    candidates = texts.join(homes, "text_id", "left_semi").select(
        "digest", "id", "text_id", "count"
    )
    candidate_texts = lookup_join(
        records, candidates, ["digest", "id"], "inner", spread_by=[]
    )
    candidate_texts = materialize_as_parquet(
        candidate_texts.select("text_id", "count", "text").dropDuplicates(["text_id"]),
        "bodies",
    )

    def verify_candidates(tile_assignments: DataFrame) -> DataFrame:
        def verify(tile: pa.Table) -> pa.Table:
            return _verify_tile(tile, forest)

        tile_texts = join_on(tile_assignments, candidate_texts, ["text_id"], "inner")
        tiles = tile_texts.withColumn("text", col("text").cast("binary")).groupBy(
            "block", "shift"
        )
        return materialize_as_parquet(
            tiles.applyInArrow(verify, "text_id long, n_links long, head long"), "links"
        )

    if not classes_only:
        placed = members.join(homes, "text_id").withColumn("stays", lit(False))
        return verify_candidates(_seats(homes, placed, block_bytes))
    hub_links = verify_candidates(_assign_hub_tiles(homes.filter(col("n_parts") > 1)))
    heads = hub_links.groupBy("text_id").agg(F.min("head").alias("head"))
    placed = _skip_largest_cluster_probes(
        members.join(homes.join(heads, "text_id", "left"), "text_id")
    )
    return hub_links.union(verify_candidates(_seats(homes, placed, block_bytes)))


def _assign_blocks(members: DataFrame, texts: DataFrame, block_bytes: int) -> DataFrame:
    """Group candidates by smallest neighbour id and split each group into ``n_parts`` blocks."""
    node_stats = members.groupBy("node").agg(
        F.min("text_id").alias("least"), count("*").alias("size")
    )
    candidates = join_on(members, node_stats.filter(col("size") > 1), ["node"], "inner")
    min_weight = lit(block_bytes // _TEXTS_PER_BLOCK)
    weight = least(greatest("bytes", min_weight), lit(block_bytes)).alias("weight")
    anchors = candidates.groupBy("text_id").agg(F.min("least").alias("anchor"))
    anchors = anchors.join(texts.select("text_id", weight), "text_id")
    homes = join_on(
        anchors, _count_partitions(anchors, "anchor", block_bytes), ["anchor"]
    )
    return homes.withColumn("block", xxhash64("anchor", _partition_id("anchor")))


def _assign_hub_tiles(large_groups: DataFrame) -> DataFrame:
    """Build one tile per block, probing all blocks of an anchor with the same few hub texts."""
    bucket = pmod(F.hash("text_id"), lit(_HUBS_PER_LARGE_GROUP))
    hubs = large_groups.groupBy("anchor", bucket).agg(F.min("text_id").alias("text_id"))
    probes = join_on(
        large_groups.select("anchor", "block").distinct(), hubs, ["anchor"]
    )
    assignments = large_groups.select("text_id", "block", lit(True).alias("at_home"))
    assignments = assignments.union(probes.select("text_id", "block", lit(False)))
    return assignments.withColumn("shift", lit(0))


def _skip_largest_cluster_probes(members: DataFrame) -> DataFrame:
    """Set ``stays`` for each node's largest known cluster, whose members are already connected."""
    sizes = members.filter(isnotnull("head")).groupBy("node", "head").count()
    largest = sizes.groupBy("node").agg(
        F.max(struct("count", "head"))["head"].alias("largest")
    )
    in_largest_cluster = coalesce(col("head") == col("largest"), lit(False))
    return join_on(members, largest, ["node"]).withColumn("stays", in_largest_cluster)


def _seats(homes: DataFrame, placed: DataFrame, block_bytes: int) -> DataFrame:
    """Assign texts to (``block``, ``shift``) tiles as block members (``at_home``) or as probes.

    ``homes`` holds each text's home block, and ``placed`` the node memberships with their blocks.
    A member flagged ``stays`` sends no probes for that node, so the others must probe its block.
    """
    targets = placed.groupBy("node", "block").agg(
        bool_or("stays").alias("must_be_visited")
    )
    sources = placed.filter(~col("stays")).withColumnRenamed("block", "home")
    probes = (
        join_on(sources, targets, ["node"], "inner")
        .filter("block < home OR (block > home AND must_be_visited)")
        .select("text_id", "weight", "block")
    )
    probes = materialize_as_parquet(probes.distinct(), "visits")
    assignments = homes.select(probes.columns).withColumn("at_home", lit(True))
    assignments = assignments.unionByName(probes.withColumn("at_home", lit(False)))
    assignments = join_on(
        assignments,
        _count_partitions(probes, "block", _BLOCKS_PER_PROBE_BATCH * block_bytes),
        ["block"],
    )
    all_batch_ids = sequence(lit(0), coalesce("n_parts", lit(1)) - 1)
    batch_ids = when(col("at_home"), all_batch_ids).otherwise(
        array(_partition_id("block"))
    )
    return assignments.select(
        "text_id", "block", explode(batch_ids).alias("shift"), "at_home"
    )


def _count_partitions(df: DataFrame, key: str, capacity: int) -> DataFrame:
    return df.groupBy(key).agg(ceil(F.sum("weight") / capacity).alias("n_parts"))


def _partition_id(key: str) -> Column:
    return pmod(xxhash64(key, "text_id"), col("n_parts"))


def _verify_tile(tile: pa.Table, forest: LSHForest) -> pa.Table:
    """Compare a block with one probe batch by exact Jaccard, and with itself in the first batch."""
    tile = tile.sort_by([("at_home", "descending")])
    n_members = int(tile["at_home"].to_numpy().sum())
    chunks = [
        shingle_hashes(chunk, forest.shingle_words)
        for chunk in text_chunks(tile["text"])
    ]
    sizes, overlaps = count_shingle_overlaps(
        *map(np.concatenate, zip(*chunks)), n_members
    )
    adjacency = np.tril(
        overlaps / (sizes[:, None] + sizes[:n_members] - overlaps) >= forest.threshold,
        -1,
    )
    if tile["shift"][0].as_py():
        adjacency[:n_members] = False
    ids = tile["text_id"].to_numpy()
    copy_counts = tile["count"].to_numpy()
    n_links = adjacency @ copy_counts[:n_members]
    n_links[:n_members] += copy_counts @ adjacency
    columns = {
        "text_id": ids,
        "n_links": n_links,
        "head": _min_connected_ids(ids, *np.nonzero(adjacency)),
    }
    return pa.table(columns).filter(n_links > 0)


def _min_connected_ids(
    ids: np.ndarray, source: np.ndarray, other: np.ndarray
) -> np.ndarray:
    """Return the smallest id in each vertex's component, given edges (``source``, ``other``)."""
    min_ids = ids.copy()
    while (min_ids[source] != min_ids[other]).any():
        np.minimum.at(min_ids, source, min_ids[other])
        np.minimum.at(min_ids, other, min_ids[source])
    return min_ids


def _build_clusters(texts: DataFrame, links: DataFrame) -> DataFrame:
    """Return each linked text's ``digest``, ``n_links`` and canonical record (``keeper``)."""
    components = connected_components(links.select("text_id", "head").toDF("a", "b"))
    link_counts = links.groupBy("text_id").agg(F.sum("n_links").alias("to_others"))
    linked_texts = (
        texts.join(link_counts, "text_id", "left")
        .withColumn("n_links", col("count") - 1 + zeroifnull("to_others"))
        .filter(col("has_words") & (col("n_links") > 0))
        .join(components.withColumnRenamed("node", "text_id"), "text_id", "left")
        .withColumn("component", coalesce("component", "text_id"))
    )
    min_record = F.min(struct(isnull("id").alias("lacks_id"), "id", "digest"))
    canonical_rows = linked_texts.groupBy("component").agg(min_record.alias("keeper"))
    clusters = join_on(linked_texts, canonical_rows, ["component"])
    return materialize_as_parquet(
        clusters.select("digest", "n_links", "keeper"), "classes"
    )
