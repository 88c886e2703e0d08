"""Batch and streaming Parquet readers with explicit schemas."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from streamtable import schemas
from streamtable.schemas import Schema, to_ddl
from streamtable.sources.files import Folder

DATASETS = {
    "user_messages": schemas.MESSAGE_SCHEMA,
    "profile_messages": schemas.MESSAGE_SCHEMA,
    "user_writes": schemas.USER_WRITE_SCHEMA,
    "user_events": schemas.USER_EVENT_SCHEMA,
    "events": schemas.FLAT_EVENT_SCHEMA,
    "signup_forms": schemas.SIGNUP_FORM_SCHEMA,
    "user_accounts": schemas.ACCOUNT_SCHEMA,
    "profile_responses": schemas.PROFILE_RESPONSE_SCHEMA,
    "task_runs": schemas.TASK_RUN_SCHEMA,
    "metric_samples": schemas.METRIC_SAMPLE_SCHEMA,
    "post_codes": schemas.POST_CODE_SCHEMA,
}

# Caps the micro-batch size, so a failure during a large backlog reprocesses only one batch.
BATCH_BYTES_SETTING = "spark.streamtable.maxBytesPerBatch"
_DEFAULT_BATCH_BYTES = 512 * 1024**3


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the dataset ``<data_dir>/<name>.parquet``, which may be a file or a folder."""
    return spark.read.schema(to_ddl(DATASETS[name])).parquet(
        f"{data_dir}/{name}.parquet"
    )


def load_stream(
    spark: SparkSession, data_dir: str, name: str, batches: int = 1
) -> DataFrame:
    """Stream a dataset from the beginning. See ``stream_files`` for ``batches``.

    Raises ValueError if the files are missing columns, which would otherwise be read as nulls.
    """
    path = f"{data_dir}/{name}.parquet"
    schema = DATASETS[name]
    stream_df = stream_files(spark, path, schema, batches)
    if missing_columns := set(schema) - set(_read_column_names(spark, path) or schema):
        raise ValueError(f"{path} lacks the columns {sorted(missing_columns)}")
    return stream_df


def stream_files(
    spark: SparkSession, path: str, schema: Schema, batches: int = 1
) -> DataFrame:
    """Stream a Parquet file or folder, including files added to the folder later.

    Existing files are split into at least ``batches`` micro-batches, if there are enough files.
    """
    source = Folder(spark, path)
    if not source.exists():
        raise FileNotFoundError(f"nothing to stream at {path}")
    batch_bytes = int(spark.conf.get(BATCH_BYTES_SETTING, str(_DEFAULT_BATCH_BYTES)))
    if batches > 1:
        batch_bytes = min(batch_bytes, source.size() // batches + 1)
    reader = spark.readStream.schema(to_ddl(schema)).option(
        "maxBytesPerTrigger", batch_bytes
    )
    if source.is_file():
        # The file source rejects a single-file path but accepts a glob that matches it.
        parent, _, filename = source.path.rpartition("/")
        return reader.parquet(f"{parent}/{{{filename}}}")
    return reader.parquet(source.path)


def _read_column_names(spark: SparkSession, path: str) -> list[str] | None:
    """Return the column names of the files at ``path``, or None if there are no files yet."""
    try:
        return spark.read.parquet(path).columns
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return None
