"""Row-level transformations between messages and table rows, for both batch and streaming."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    current_timestamp,
    explode_outer,
    isnotnull,
    lit,
)

from streamtable.functions.payloads import parse_object
from streamtable.functions.times import date_parts
from streamtable.schemas import Schema, string_columns
from streamtable.session import JSON_SETTINGS, set_defaults


def with_payload(
    rows: DataFrame, shape: Schema | str, source: str = "msg_value"
) -> DataFrame:
    """Parse the JSON object in ``source`` into ``payload``, which is null if there is none.

    ``shape`` is the schema passed to ``parse_object``. The column comes from a generator, which
    blocks predicate pushdown, so each row is parsed once however often it is used downstream.
    """
    set_defaults(rows.sparkSession, JSON_SETTINGS)
    return rows.withColumn(
        "payload", explode_outer(array(parse_object(col(source), shape)))
    )


def decode_text(messages: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Add ``payload`` and extract each of its ``fields`` as a string column.

    Strings are unchanged and other values are serialized as JSON. Missing keys, JSON nulls and
    malformed messages all yield null.
    """
    parsed = with_payload(messages, string_columns(fields))
    return parsed.select("*", *[f"payload.{name}" for name in fields])


def stamp(rows: DataFrame, clock: Column | None = None) -> DataFrame:
    """Add ``created_at`` and its date parts from ``clock``, which defaults to processing time.

    Rows read from a ``Feed`` already have their processing time in ``received_at``.
    """
    now = col("received_at") if "received_at" in rows.columns else current_timestamp()
    timestamped = rows.withColumn("created_at", now if clock is None else clock)
    return timestamped.withColumns(date_parts("created_at"))


def conform_to_schema(rows: DataFrame, shape: Schema) -> DataFrame:
    """Select and cast the columns of the schema ``shape``, filling missing columns with null."""
    existing_cols = set(rows.columns)
    return rows.select(
        *[
            (col(name) if name in existing_cols else lit(None))
            .cast(data_type)
            .alias(name)
            for name, data_type in shape.items()
        ]
    )


def all_not_null(columns: Sequence[str]) -> Column:
    """Check whether all ``columns`` are non-null."""
    return reduce(and_, map(isnotnull, columns))


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_sources(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Union all ``sources``, recording each row's source name in ``source_table``."""
    return union_by_name(
        [
            df.select(lit(name).alias("source_table"), "*")
            for name, df in sources.items()
        ]
    )
