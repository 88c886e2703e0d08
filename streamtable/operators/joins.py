"""Skew-resistant many-to-one joins that avoid sending a hot key to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

from streamtable.operators.sizes import estimate_full_scan_bytes
from streamtable.operators.skew import find_hot_keys, find_hot_keys_from_counts
from streamtable.session import materialize

# Maximum size of a broadcast lookup table, in bytes of serialized JSON.
MAX_BROADCAST_BYTES_SETTING = "spark.streamtable.maxBroadcastBytes"
_DEFAULT_MAX_BROADCAST_BYTES = 64 * 1024**2


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    spread_by: Sequence[str] | None = None,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to ``table``, which has at most one row per key, using null-safe equality.

    ``table`` is measured first, so materialize it if it is expensive to compute. A small table is
    broadcast to avoid shuffling ``rows``. Otherwise this falls back to ``salted_join``.
    """
    if can_broadcast(table):
        return join_on(rows, broadcast(table), on, how)
    return salted_join(rows, table, on, how, spread_by, key_counts)


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    spread_by: Sequence[str] | None = None,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Join like ``lookup_join``, but always shuffle both sides.

    Rows with a hot key are salted with a hash of ``spread_by``, and the matching ``table`` row is
    replicated per salt. ``spread_by`` defaults to all hashable columns; if it is empty, salting is
    skipped. Hot keys are detected by sampling unless ``key_counts`` provides each key's ``count``.
    """
    if spread_by is None:
        spread_by = [
            field.name for field in rows.schema if _is_hashable(field.dataType)
        ]
    hot_keys = None
    if spread_by and not rows.isStreaming:
        hot_keys = (
            find_hot_keys(rows, on)
            if key_counts is None
            else find_hot_keys_from_counts(key_counts, on)
        )
    if hot_keys is None:
        return join_on(rows, table, on, how)
    n_salts = coalesce("_slices", lit(1))
    rows, table = (join_on(side, broadcast(hot_keys), on) for side in (rows, table))
    rows = rows.withColumn("_salt", pmod(xxhash64(*spread_by), n_salts))
    table = table.withColumn("_salt", explode(sequence(lit(0), n_salts - 1)))
    return join_on(rows, table.drop("_slices"), [*on, "_salt"], how).drop(
        "_slices", "_salt"
    )


def join_on(
    rows: DataFrame, other: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on columns of the same name using null-safe equality.

    A null-safe join hashes differently from an aggregation on the same key, so it always gets its
    own shuffles. Adaptive query execution needs those to split skew caused by identical rows,
    which salting cannot distribute.
    """
    aliases = {name: f"_their_{name}" for name in on}
    conditions = [col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()]
    return rows.join(other.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def with_group_total(
    counts: DataFrame, count_col: str, keys: Sequence[str]
) -> DataFrame:
    """Add ``total``, the sum of ``count_col`` in each row's group. Supports groups of any size."""
    counts = materialize(counts)
    return lookup_join(
        counts, counts.groupBy(*keys).agg(F.sum(count_col).alias("total")), keys
    )


def can_broadcast(table: DataFrame) -> bool:
    """Check whether ``table`` fits within the broadcast threshold.

    The file size estimate can reject a table without a scan. Otherwise its size is measured.
    """
    limit = broadcast_limit(table.sparkSession)
    return (
        estimate_full_scan_bytes(table) <= limit
        and table.agg(json_bytes(table)).first()[0] <= limit
    )


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size of a broadcast table, as measured by ``json_bytes``."""
    return int(
        spark.conf.get(MAX_BROADCAST_BYTES_SETTING, str(_DEFAULT_MAX_BROADCAST_BYTES))
    )


def json_bytes(rows: DataFrame) -> Column:
    """Return an aggregate expression for the size in bytes of ``rows`` serialized as JSON."""
    quoted_cols = ["`{}`".format(name.replace("`", "``")) for name in rows.columns]
    return coalesce(F.sum(octet_length(to_json(struct(*quoted_cols)))), lit(0))


def _is_hashable(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return all(_is_hashable(field.dataType) for field in data_type)
    if isinstance(data_type, ArrayType):
        return _is_hashable(data_type.elementType)
    return not isinstance(data_type, MapType | VariantType)
