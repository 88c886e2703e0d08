"""Sample labelled texts for classifier training."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    isnotnull,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)

from streamtable.operators.joins import lookup_join
from streamtable.session import materialize_as_parquet

SAMPLE_ORDER = ("turn", "tie")

_SAMPLING_RANGE = 2**40
# Oversample to make up for texts removed by deduplication.
_OVERSAMPLING_FACTOR = 1.25


def is_held_out(doc_id: Column | str, folds: int = 5) -> Column:
    """Return whether a document is in the holdout fold. A null id is never held out."""
    id_bytes = concat_ws("", doc_id).cast("binary")
    return isnotnull(doc_id) & (crc32(id_bytes) % folds == 0)


def sample_balanced(df: DataFrame, key_column: str, n_rows: int) -> DataFrame:
    """Select enough rows for a sample of ``n_rows``, balanced by ``label``.

    Adds a sort key, ``turn``, such that any prefix of the sample is also balanced. Sampling hashes
    ``key_column``, so it does not depend on partitioning. Rows with a null label are dropped.
    """
    labelled = df.filter(isnotnull("label"))
    label_counts = materialize_as_parquet(
        labelled.groupBy("label").count(), "label_counts"
    )
    sample_rank = (
        pmod(xxhash64(key_column), lit(_SAMPLING_RANGE))
        / _SAMPLING_RANGE
        * col("count")
    )
    ranked = (
        lookup_join(labelled, label_counts, ["label"])
        .withColumn("turn", sample_rank)
        .drop("count")
    )
    return ranked.filter(
        col("turn") < _OVERSAMPLING_FACTOR * n_rows / max(label_counts.count(), 1)
    )


def limit_sample(sample: DataFrame, max_rows: int, max_bytes: int) -> DataFrame:
    """Return the first distinct (``text``, ``label``) pairs in ``SAMPLE_ORDER``.

    Keeps at most ``max_rows`` and stops after the text that reaches ``max_bytes``, without
    truncating it. The cut-off is computed from sizes alone, so long texts are never shuffled into
    a single task.
    """
    pairs = sample.filter(isnotnull("text")).groupBy("text", "label")
    derived_columns = {"tie": xxhash64("text", "label"), "bytes": octet_length("text")}
    pairs = materialize_as_parquet(
        pairs.agg(F.min("turn").alias("turn")).withColumns(derived_columns), "sample"
    )
    preceding_rows = Window.orderBy(*SAMPLE_ORDER).rowsBetween(
        Window.unboundedPreceding, -1
    )
    (cutoff,) = (
        pairs.select(*SAMPLE_ORDER, "bytes")
        .orderBy(*SAMPLE_ORDER)
        .limit(max_rows)
        .withColumn("used", zeroifnull(F.sum("bytes").over(preceding_rows)))
        .filter(col("used") < max_bytes)
        .agg(F.max(struct(*SAMPLE_ORDER)))
        .first()
    )
    max_rank, max_tiebreaker = cutoff or (-1, 0)
    return pairs.filter(
        (pairs.turn < max_rank)
        | ((pairs.turn == max_rank) & (pairs.tie <= max_tiebreaker))
    )
