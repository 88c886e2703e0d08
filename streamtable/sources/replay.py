"""Replay historical data in batches to simulate a live run of an incremental job."""

from collections.abc import Iterator, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from streamtable.sources.datasets import stream_files
from streamtable.sources.files import Folder


def stream_in_batches(
    df: DataFrame, arrival_col: str, num_batches: int, landing_dir: str
) -> DataFrame:
    """Stage ``df`` once in ``landing_dir`` and stream it in ``num_batches`` split by arrival."""
    spark = df.sparkSession
    if not Folder(spark, landing_dir).exists("_SUCCESS"):
        df.repartitionByRange(num_batches, arrival_col).write.mode("append").parquet(
            landing_dir
        )
    return (
        spark.readStream.schema(df.schema)
        .option("maxFilesPerTrigger", 1)
        .parquet(landing_dir)
    )


def split_by_arrival(
    df: DataFrame, arrival_col: str, cutoffs: Sequence[datetime]
) -> list[DataFrame]:
    """Split ``df`` by arrival time at each cutoff. Null arrival times go in the last split."""
    splits = []
    arrival_time = col(arrival_col)
    for cutoff in sorted(cutoffs):
        splits.append(df.filter(arrival_time < lit(cutoff)))
        df = df.filter(arrival_time.isNull() | (arrival_time >= lit(cutoff)))
    return [*splits, df]


def stream_incremental_loads(
    batch_dfs: Sequence[DataFrame], landing_dir: str
) -> Iterator[DataFrame]:
    """Append each batch to ``landing_dir`` and yield a stream of that folder after each write."""
    for batch_df in batch_dfs:
        batch_df.write.mode("append").parquet(landing_dir)
        yield stream_files(batch_df.sparkSession, landing_dir, dict(batch_df.dtypes))
