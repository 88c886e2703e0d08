"""Test the Jaccard similarity join against brute-force pairwise comparison."""

import random
from collections import Counter, defaultdict
from unittest import mock

import pytest
from pyspark.sql.functions import col, concat_ws, floor, lit

from streamtable.llm import near_duplicates
from streamtable.llm.lsh_forest import LSHForest
from streamtable.llm.near_duplicates import (
    drop_near_duplicates,
    assign_jaccard_clusters,
)
from streamtable.llm.plans import near_duplicate_classes
from tests.comparing import assert_rows, read_dataset, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    with_conflicting_columns,
)


def brute_force_clusters(rows, threshold=0.8):
    """Yield each row's document ID, cluster ID and number of near-duplicate neighbors."""
    words = [(text or "").lower().split() for _, text in rows]
    shingle_sets = [
        {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, bool(w)))} for w in words
    ]
    inverted_index, neighbors = defaultdict(list), []
    for idx, shingles in enumerate(shingle_sets):
        for shingle in shingles:
            inverted_index[shingle].append(idx)
    for shingles in shingle_sets:
        overlaps = Counter(
            idx for shingle in shingles for idx in inverted_index[shingle]
        ).items()
        neighbors.append(
            {
                idx
                for idx, n in overlaps
                if n / (len(shingles) + len(shingle_sets[idx]) - n) >= threshold
            }
        )
    for idx, (doc_id, _) in enumerate(rows):
        members = {idx}
        while (
            reachable := members.union(*(neighbors[member] for member in members))
        ) != members:
            members = reachable
        member_ids = {rows[member][0] for member in members} - {None}
        yield doc_id, min(member_ids, default=None), len(neighbors[idx] - {idx})


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = str(rng.random())
    return " ".join(words)


def make_edge_case_rows():
    rng = random.Random(7)
    repeated_text = generate_text(1, 150)
    chain_words = generate_text(2, 400).split()
    texts = [
        *EDGE_CASE_TEXTS,
        None,
        "",
        *[repeated_text] * 150,
        *[apply_random_edits(repeated_text, n % 5, rng) for n in range(200)],
    ]
    texts += [" ".join(chain_words[start : start + 94]) for start in range(0, 300, 10)]
    texts += [f"{generate_text(3, 60)} {generate_text(100 + n, n)}" for n in range(60)]
    texts += [
        generate_text(4, 40_000),
        apply_random_edits(generate_text(4, 40_000), 300, rng),
        "Two  WORDS",
        "two\nwords",
    ]
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        (None, repeated_text),
        (None, "alone"),
        (5, "same id"),
        *[(999, "again")] * 2,
    ]


@pytest.mark.parametrize("threshold, block_bytes", [(0.8, 20_000), (0.5, 10**6)])
def test_links_and_clusters_match_brute_force(
    spark, as_if_large, threshold, block_bytes
):
    rows = make_edge_case_rows()
    docs = with_conflicting_columns(
        make_documents(spark, rows), "class_id", "n_links", "text_id"
    )
    result = assign_jaccard_clusters(
        docs, LSHForest(threshold), block_bytes=block_bytes
    )
    assert sorted(result.columns) == sorted(docs.columns)
    assert_rows(
        result.select("doc_id", "class_id", "n_links"),
        brute_force_clusters(rows, threshold),
    )


def test_plan_matches_brute_force_on_sample_data(spark, sample_dir):
    rows = [
        (doc["doc_id"], doc["text"]) for doc in read_dataset(sample_dir, "documents")
    ]
    assert_rows(near_duplicate_classes(spark, sample_dir), brute_force_clusters(rows))


def test_keeps_one_row_per_cluster(spark):
    text = generate_text(1, 100)
    expected = [(1, f"{text} more"), (1, "same id"), (4, "twice"), (None, "no id")]
    expected += [(5, None), (6, None)]
    duplicates = [(2, text), (None, text), (4, "twice"), (None, "no id")]
    docs = with_conflicting_columns(make_documents(spark, expected + duplicates))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_rows(deduplicated.select("doc_id", "text"), expected)


def test_skipping_intra_cluster_comparisons_preserves_connectivity(spark, as_if_large):
    rows = list(enumerate(text for _, text in make_edge_case_rows()))
    deduplicated = drop_near_duplicates(make_documents(spark, rows), block_bytes=20_000)
    assert_rows(
        deduplicated.select("doc_id"),
        {(cluster_id,) for _, cluster_id, _ in brute_force_clusters(rows)},
    )


def test_deduplicating_large_cluster_takes_linear_work(spark):
    variant = concat_ws(" ", lit(generate_text(1, 100)), "id")
    docs = spark.range(6000).select(col("id").alias("doc_id"), variant.alias("text"))
    row_counts = []
    original_fn = near_duplicates._seats

    def record_row_count(*args):
        row_counts.append((result := original_fn(*args)).count())
        return result

    with mock.patch.object(near_duplicates, "_seats", record_row_count):
        assert_rows(
            drop_near_duplicates(docs, block_bytes=20_000).select("doc_id"), [(0,)]
        )
    assert sum(row_counts) < 2 * 6000


@pytest.mark.parametrize("recall", [0.5, 0.95])
def test_lsh_prefix_length_meets_target_recall_at_threshold(spark, recall):
    words_per_pair = [generate_text(n, 104).split() for n in range(400)]
    texts = [
        " ".join(words[start : start + 94])
        for words in words_per_pair
        for start in (0, 10)
    ]
    forest = LSHForest(n_trees=6, recall=recall)
    docs = make_documents(spark, texts).withColumnRenamed("doc_id", "text_id")
    nodes = forest.nodes(docs.withColumn("labels", forest.labels("text")))
    node_pair_counts = nodes.groupBy(
        "node", floor(col("text_id") / 2).alias("pair")
    ).count()
    assert len(
        set(collect_tuples(node_pair_counts.filter("count = 2").select("pair")))
    ) >= recall * len(words_per_pair)


def test_rejects_unreachable_recall():
    with pytest.raises(ValueError, match="more trees"):
        LSHForest(threshold=0.1, n_trees=2)


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_corpus_without_words_has_no_links(spark, texts):
    result = assign_jaccard_clusters(make_documents(spark, texts)).select(
        "doc_id", "class_id", "n_links"
    )
    assert_rows(result, [(n, n, 0) for n in range(len(texts))])
