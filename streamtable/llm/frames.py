"""Helpers for adding computed columns to a DataFrame without intermediate name collisions."""

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    sha2,
    struct,
    substring,
    unhex,
)

from streamtable.operators.joins import lookup_join

# UDFs process about this many bytes of an Arrow batch at a time, or a single longer text.
_CHUNK_BYTES = 256 * 1024
_MIN_ROW_BYTES = 64


def empty_if_null(text: Column | str) -> Column:
    """Replace null text with an empty string."""
    return coalesce(text, lit(""))


def text_digest(text: Column | str) -> Column:
    """Return a 128-bit hash to shuffle in place of the text. Null hashes as an empty string."""
    return unhex(substring(sha2(empty_if_null(text), 256), 1, 32))


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Evaluate a struct once and add its fields as columns, replacing any with the same name."""
    temp_column = _unique_name()
    struct_df = df.withColumn(temp_column, struct_expr)
    field_names = struct_df.schema[temp_column].dataType.names
    return struct_df.withColumns(
        {name: col(temp_column)[name] for name in field_names}
    ).drop(temp_column)


def with_lookup(
    df: DataFrame,
    join_keys: Mapping[str, Column],
    lookup_df: DataFrame,
    struct_expr: Column,
    spread_by: Sequence[str] = (),
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Left join ``lookup_df`` and add the fields of ``struct_expr`` via ``with_struct_fields``.

    ``join_keys`` maps each key column of ``lookup_df`` to an expression over ``df``.
    ``struct_expr`` can reference the lookup columns, which are null for unmatched rows, and the
    input row as ``row``. See ``lookup_join`` for the remaining parameters.
    """
    keyed_df = df.select(
        struct("*").alias("row"),
        *[expr.alias(name) for name, expr in join_keys.items()],
    )
    spread_by, temp_column = [f"row.{name}" for name in spread_by], _unique_name()
    joined_df = lookup_join(
        keyed_df, lookup_df, list(join_keys), spread_by=spread_by, key_counts=key_counts
    )
    return with_struct_fields(
        joined_df.select("row.*", struct_expr.alias(temp_column)), col(temp_column)
    ).drop(temp_column)


def map_texts(
    text: Column | str, func: Callable[[list[str]], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to texts in chunks of bounded size. Nulls are passed as empty strings."""
    return map_chunks(text, partial(map, func), return_type)


def map_chunks(
    text: Column | str,
    func: Callable[[Iterator[list[str]]], Iterator[pa.Array]],
    return_type: str,
) -> Column:
    """Like ``map_texts``, but ``func`` may consume several chunks before yielding a result."""

    @arrow_udf(return_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from func(text_chunks(batch))
            # Arrow's memory pool would otherwise retain freed memory for the worker's lifetime.
            pa.default_memory_pool().release_unused()

    # Prevent Spark from evaluating the UDF twice when a filter and the output both use its result.
    return process_batches.asNondeterministic()(empty_if_null(text).cast("binary"))


def text_chunks(texts: pa.Array) -> Iterator[list[str]]:
    """Decode UTF-8 values in chunks of bounded size. Invalid bytes become U+FFFD."""
    for chunk in bounded_slices(texts, pc.binary_length(texts).to_numpy()):
        yield [text.decode(errors="replace") for text in chunk.to_pylist()]


def bounded_slices(
    values: pa.Array,
    sizes: np.ndarray,
    chunk_bytes: int = _CHUNK_BYTES,
    least_bytes: int = _MIN_ROW_BYTES,
) -> Iterator[pa.Array]:
    """Split ``values`` into consecutive slices of bounded size, given their ``sizes`` in bytes."""
    chunk_ids = np.cumsum(np.maximum(sizes, least_bytes), dtype=np.int64) // chunk_bytes
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    for start, end in zip(starts, [*starts[1:], len(values)]):
        yield values[start:end]


def _unique_name() -> str:
    return f"_{uuid.uuid4().hex}"
