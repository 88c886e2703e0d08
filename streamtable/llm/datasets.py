"""Schemas and loader for the corpus operators' input datasets."""

from pyspark.sql import DataFrame, SparkSession

DATASETS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "pages": "page_id long, url string, html string",
}


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the dataset ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.schema(DATASETS[name]).parquet(f"{data_dir}/{name}.parquet")
