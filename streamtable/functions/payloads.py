"""Strict parsing and serialization of JSON payloads."""

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    concat,
    from_json,
    get,
    lit,
    map_entries,
    map_from_entries,
    map_keys,
    regexp_replace,
    schema_of_variant,
    size,
    struct,
    to_json,
    transform,
    transform_values,
    try_parse_json,
    try_validate_utf8,
    when,
)

from streamtable.schemas import Schema, to_ddl

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "~error",
}

# Randomly generated per process and never persisted, so no payload can contain it.
_MARKER = f"~{uuid.uuid4().hex}"

# Match a number that would not round-trip through a double or a long, and all preceding text.
_INTEGER = r"(?:-?[1-9]\d*+|0)(?![.eE\d])"
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?(?=\s*+[,\]}])"
_UP_TO_FLOAT = rf'\G((?:[^"\d-]++|{_STRING}|{_INTEGER})*+)({_NUMBER})'
_MAY_CONTAIN_FLOAT = r"[-.eE][-+]?\d++\s*+[,\]}]"


def encode_object(columns: Iterable[str]) -> Column:
    """Serialize ``columns`` as a UTF-8 encoded JSON object, including null fields."""
    return to_json(struct(*columns), {"ignoreNullFields": "false"}).cast("binary")


def parse_object(payload: Column, schema: Schema | str) -> Column:
    """Parse a string or binary payload as exactly one UTF-8 JSON object; null if it is not one.

    Pass a schema to get a struct of its fields, or a single data type to get a map of all keys.
    Use ``string`` to read any value as text, and ``variant`` to inspect its JSON type later.
    Numbers read as strings keep their exact original representation.

    ``from_json`` alone ignores trailing content and returns a row of nulls for malformed input.
    The payload is therefore wrapped in an envelope and followed by a sentinel it cannot forge.
    It is valid only if parsing succeeds and the sentinel is the very next value.
    """
    is_map = isinstance(schema, str)
    item_type = (
        f"map<string,{schema}>"
        if is_map
        else f"struct<{to_ddl({**schema, '~end': 'string'})}>"
    )

    def parse(text: Column) -> Column:
        framed_json = concat(
            lit('{"~items":['), text, lit(f',{{"~end":"{_MARKER}"}}]}}')
        )
        frame = from_json(
            framed_json,
            f"`~items` array<{item_type}>, `~error` string",
            _STRICT_JSON_OPTIONS,
        )
        return _evaluate_once(frame, _unwrap_frame)

    def parse_quoted(text: Column) -> Column:
        def restore_floats(item: Column) -> Column:
            return when(
                item.isNotNull() & text.contains(_MARKER), _unquote_fields(item, schema)
            )

        return _evaluate_once(
            parse(text), lambda item: restore_floats(item).otherwise(item)
        )

    text = try_validate_utf8(payload.cast("string"))
    has_string_fields = schema == "string" if is_map else "string" in schema.values()
    return (
        _evaluate_once(quote_floats(text), parse_quoted)
        if has_string_fields
        else parse(text)
    )


def quote_floats(json_text: Column) -> Column:
    """Wrap float literals in marker-delimited strings so Spark preserves their exact digits."""

    def quote(text: Column) -> Column:
        quoted = regexp_replace(text, _UP_TO_FLOAT, f'$1"{_MARKER}$2{_MARKER}"')
        return when(text.rlike(_MAY_CONTAIN_FLOAT), quoted).otherwise(text)

    return _evaluate_once(json_text, quote)


def unquote_floats(value_text: Column) -> Column:
    """Undo ``quote_floats`` in the text of a parsed value."""
    return regexp_replace(value_text, f'"?{_MARKER}"?', "")


def _evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    # Bind the expression to a lambda argument so it is not re-evaluated for every reference.
    return get(transform(array(expr), func), 0)


def _unwrap_frame(frame: Column) -> Column:
    items = frame["~items"]
    is_single_object = (size(items) == 2) & (
        get(items, 1)["~end"].cast("string") == _MARKER
    )
    return when(frame["~error"].isNull() & is_single_object, get(items, 0))


def _unquote_fields(item: Column, schema: Schema | str) -> Column:
    def unquote_field(name: str, data_type: str) -> Column:
        if data_type == "variant":
            return try_parse_json(unquote_floats(to_json(item[name])))
        return unquote_floats(item[name])

    if isinstance(schema, str):
        return transform_values(item, lambda _key, value: unquote_floats(value))
    fields = {**schema, "~end": "string"}
    return struct(
        *[
            unquote_field(name, data_type).alias(name)
            for name, data_type in fields.items()
        ]
    )


def deduplicate_map_keys(map_col: Column) -> Column:
    """Deduplicate the keys of a map parsed from JSON, keeping the last occurrence of each."""
    keys = map_keys(map_col)

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return ~array_contains(F.slice(keys, index + 2, size(keys)), entry["key"])

    has_duplicates = size(array_distinct(keys)) < size(keys)
    deduplicated = map_from_entries(F.filter(map_entries(map_col), is_last_occurrence))
    return when(has_duplicates, deduplicated).otherwise(map_col)


def json_type(value: Column) -> Column:
    """Return the JSON type of a variant: string, null, boolean, array, object or number."""
    spark_type = schema_of_variant(value)
    return (
        when(spark_type == "STRING", "string")
        .when(spark_type == "VOID", "null")
        .when(spark_type == "BOOLEAN", "boolean")
        .when(spark_type.startswith("ARRAY"), "array")
        .when(spark_type.startswith("OBJECT"), "object")
        .when(value.isNotNull(), "number")
    )


def is_string(value: Column) -> Column:
    """Check whether a variant is a JSON string; null if the key was missing."""
    return schema_of_variant(value) == "STRING"


def string_value(value: Column) -> Column:
    """Extract a JSON string from a variant; null for any other type."""
    return when(is_string(value), value.cast("string"))


def int_value(value: Column) -> Column:
    """Extract a 32-bit JSON integer from a variant; null for floats and quoted numbers."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("int"))
