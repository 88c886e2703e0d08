"""Pipeline that turns raw documents into training tokens.

Each stage takes ``(spark, docs, sf_dir)`` and processes the previous stage's full output. All but
the last return the ``documents`` schema. Extra columns are dropped, and empty input gives empty
output. ``run`` materializes each result to shared storage, so losing an executor only recomputes
part of one stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, size, when

from streamtable.llm import bpe, decontamination, language, near_duplicates, secret_scan
from streamtable.llm.datasets import load
from streamtable.llm.frames import empty_if_null
from streamtable.llm.plans import RANK_FILE
from streamtable.llm.training import is_held_out
from streamtable.session import build_session, materialize_as_parquet

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or scores low for every corpus language.

    A null ``lang`` is filled with the prediction. Without labeled training data, all rows are kept.
    """
    model = language.fit_language_model(docs.filter(~is_held_out("doc_id")))
    if not model.languages:
        return docs.select(DOCUMENT_COLUMNS)
    identified_df = language.identify_language(docs, model).filter(
        col("score") >= MIN_LANGUAGE_SCORE
    )
    return identified_df.withColumn("lang", coalesce("lang", "lang_pred")).select(
        DOCUMENT_COLUMNS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the lowest ID per group."""
    return near_duplicates.drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are kept."""
    checked_df = decontamination.find_contamination(
        docs, load(spark, sf_dir, "benchmark")
    )
    return checked_df.filter(col("n_hit") == 0).select(DOCUMENT_COLUMNS)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets, except widely copied example values. Preserves all rows and null texts."""
    redacted_df = secret_scan.redact_secrets(secret_scan.scan_secrets(docs))
    n_chars = when(size("secrets") > 0, length("text")).otherwise(col("n_chars"))
    return redacted_df.withColumn("n_chars", n_chars).select(DOCUMENT_COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and flag whether it round-trips. Null text is treated as empty."""
    return bpe.round_trip(docs, bpe.Vocabulary.load(RANK_FILE)).select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        size("token_ids").cast("long").alias("n_tokens"),
        (col("decoded") == empty_if_null("text").cast("binary")).alias("round_trip"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secret_scan", mask_secrets),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to the ``documents`` dataset in ``sf_dir``."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn a folder's documents into training tokens."
    )
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new Parquet folder for the tokens")
    options = parser.parse_args()
    run(build_session(), options.data_dir).write.parquet(options.output)
