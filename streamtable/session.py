"""Spark session configuration and the shared checkpoint folder for intermediate results."""

import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from streamtable.sources.files import Folder

# Duplicate keys in nested objects are valid JSON, but can only be allowed at the session level.
JSON_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}

# Unlike Spark's default timestamp encoding, this one has statistics, so filters skip row groups.
WRITE_SETTINGS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}

_LAUNCH_SETTINGS = {
    **JSON_SETTINGS,
    **WRITE_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Streaming jobs plan many small queries, so per-query overhead matters.
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Keeps a long-running job from filling the shared folder with intermediate results.
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Beyond 2,000 shuffle partitions Spark averages block sizes, which would hide skewed joins.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
}

# Number of threads using each temporary session setting applied by ``preferring``.
_setting_ref_counts: Counter[tuple[str, str]] = Counter()
_settings_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings. By default, the launcher sets the master."""
    builder = SparkSession.builder.appName("streamtable")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_LAUNCH_SETTINGS, **(settings or {})}).getOrCreate()


def set_defaults(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    """Apply any ``settings`` not already set on the session and return their keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


@contextmanager
def preferring(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply ``set_defaults`` temporarily, unsetting each setting once no thread is using it."""
    session_id = spark._jsparkSession.sessionUUID()
    with _settings_lock:
        new_keys = set_defaults(spark, settings)
        refs = [
            (session_id, k)
            for k in settings
            if k in new_keys or (session_id, k) in _setting_ref_counts
        ]
        _setting_ref_counts.update(refs)
    try:
        yield
    finally:
        with _settings_lock:
            _setting_ref_counts.subtract(refs)
            for _, key in refs:
                if not _setting_ref_counts[session_id, key]:
                    del _setting_ref_counts[session_id, key]
                    spark.conf.unset(key)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder, which is shared by all executors and survives executor loss.

    The path comes from ``spark.checkpoint.dir``. That setting is required except in local mode,
    which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="streamtable-"))
    return (
        Folder(spark, configured_dir).path if configured_dir else sc.getCheckpointDir()
    )


def make_unique_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/{purpose}_{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared folder to avoid recomputing results that are reused."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_parquet(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``rows`` as Parquet for compression, column pruning and accurate size stats."""
    path = make_unique_path(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def staged(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Like ``materialize_as_parquet``, but delete the files on exit. Use for recurring jobs."""
    spark = rows.sparkSession
    folder = Folder(spark, get_shared_folder(spark))
    subfolder = folder.new_subfolder(f"{purpose}_")
    try:
        with preferring(spark, WRITE_SETTINGS):
            rows.write.parquet(f"{folder.path}/{subfolder}")
        yield spark.read.schema(rows.schema).parquet(f"{folder.path}/{subfolder}")
    finally:
        folder.remove_if_own(subfolder)
