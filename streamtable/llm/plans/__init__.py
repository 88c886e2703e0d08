"""Predefined plans for each corpus operator, as functions of ``(spark, data_dir)``.

Each plan processes its full dataset and returns one compact audit row per input row, with counts
and digests instead of tokens, spans or texts. A ``.sql`` file of the same name defines the expected
result in DuckDB.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from streamtable.llm import (
    bpe,
    decontamination,
    language,
    personal_data,
    secret_scan,
    toxicity,
)
from streamtable.llm.datasets import load
from streamtable.llm.frames import text_digest, empty_if_null
from streamtable.llm.near_duplicates import assign_jaccard_clusters
from streamtable.llm.sharding import assign_shards
from streamtable.llm.training import is_held_out
from streamtable.llm.vector_search import quantize, top_inner_products
from streamtable.session import materialize_as_parquet

RANK_FILE = "byte_bpe_50k.tiktoken"


def balanced_shards(
    spark: SparkSession, data_dir: str, n_shards: int = 16
) -> DataFrame:
    """Assign documents to shards of roughly equal byte size, co-locating identical texts."""
    text = empty_if_null("text").cast("binary")
    doc_sizes = load(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(text).cast("long") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
        text_digest("text").alias("digest"),
    )
    sharded = assign_shards(
        materialize_as_parquet(doc_sizes, "sizes"), n_shards, col("digest"), col("size")
    )
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def nearest_vectors(
    spark: SparkSession,
    data_dir: str,
    k: int = 10,
    query_every: int = 100,
    scale: int = 1024,
) -> DataFrame:
    """Find each query's top ``k`` embeddings by quantized inner product, excluding itself."""
    embeddings = load(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding", scale).alias("vector"))
    return top_inner_products(
        vectors.filter(col("vec_id") % query_every == 0), vectors, k
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, rank_file: str = RANK_FILE
) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and decoded bytes."""
    docs = load(spark, data_dir, "documents")
    return bpe.round_trip(docs, bpe.Vocabulary.load(rank_file), packed=True).select(
        "doc_id",
        (octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on 80% of the documents and predict on all of them."""
    docs = load(spark, data_dir, "documents").withColumn(
        "held_out", is_held_out("doc_id")
    )
    model = language.fit_language_model(docs.filter(~col("held_out")))
    predictions = language.identify_language(docs, model)
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model on 80% of the labels and score every document."""
    docs = load(spark, data_dir, "documents")
    labels = load(spark, data_dir, "labels")
    model = toxicity.fit_toxicity_model(docs, labels.filter(~is_held_out("doc_id")))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        is_held_out("doc_id").alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secrets per document, treating sources as owners and documents as repositories."""
    scanned = secret_scan.scan_secrets(load(spark, data_dir, "documents"))
    base_kinds = [detector.kind for detector in secret_scan.DETECTORS if detector.base]
    return scanned.select(
        "doc_id",
        *_build_span_report_columns("secrets", base_kinds),
        _count_spans("secrets", "verdict", secret_scan.LIVE),
        _count_spans("secrets", "verdict", secret_scan.EXAMPLE),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the personal data detected in each document."""
    scanned = personal_data.find_personal_data(load(spark, data_dir, "documents"))
    base_kinds = [
        recognizer.kind for recognizer in personal_data.RECOGNIZERS if recognizer.base
    ]
    return scanned.select(
        "doc_id", *_build_span_report_columns("personal_data", base_kinds)
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap benchmark passages, and the matching items."""
    docs = load(spark, data_dir, "documents")
    benchmark = load(spark, data_dir, "benchmark")
    return decontamination.find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate cluster and its number of similar documents."""
    clustered = assign_jaccard_clusters(load(spark, data_dir, "documents"))
    return clustered.select("doc_id", "class_id", "n_links")


def _build_span_report_columns(
    spans_column: str, base_kinds: Sequence[str]
) -> list[Column]:
    def format_spans(spans: Column | str) -> Column:
        items = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(items, ",")

    base_spans = F.filter(spans_column, lambda span: span["kind"].isin(base_kinds))
    counts = [_count_spans(spans_column, "kind", kind) for kind in base_kinds]
    return [
        *counts,
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(spans_column).alias("spans"),
    ]


def _count_spans(spans_column: str, field: str, value: str) -> Column:
    matching = F.filter(spans_column, lambda span: span[field] == value)
    return size(matching).cast("long").alias(f"n_{value}")
