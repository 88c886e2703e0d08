"""Column-level validation rules and schema validation for user messages."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    coalesce,
    col,
    ifnull,
    isnotnull,
    isnull,
    length,
    lit,
    regexp_extract,
    struct,
    when,
)

from streamtable.functions.payloads import is_string, json_type
from streamtable.functions.text import matches, null_if_empty
from streamtable.operators.records import with_payload

NON_STRING_TYPES = ("number", "boolean", "array", "object")


class Rule(NamedTuple):
    """A validation rule for one column. Null values always pass."""

    column: str
    holds: Callable[[Column], Column]

    def is_broken(self) -> Column:
        """Return a non-null boolean column that is true for rows that violate the rule."""
        value = col(self.column)
        return value.isNotNull() & self.holds(value).eqNullSafe(False)


def matches_pattern(column: str, pattern: str) -> Rule:
    """Require the entire value to match a regular expression."""
    return Rule(column, lambda value: matches(value, pattern))


def has_max_length(column: str, max_length: int) -> Rule:
    """Require the value to have at most ``max_length`` code points."""
    return Rule(column, lambda value: length(value) <= max_length)


def one_of(column: str, allowed: Sequence[str]) -> Rule:
    """Require the value to exactly match one of ``allowed``."""
    return Rule(column, lambda value: value.isin(*allowed))


def number_between(column: str, pattern: str, min_value: int, max_value: int) -> Rule:
    """Require the number captured by ``pattern`` to be in the inclusive range. Non-matches pass."""

    def is_valid(value: Column) -> Column:
        number = regexp_extract(value, pattern, 1).try_cast("bigint")
        return ~matches(value, pattern) | number.between(min_value, max_value)

    return Rule(column, is_valid)


def violates_any(rules: Sequence[Rule]) -> Column:
    """Return whether a row violates at least one of ``rules``."""
    return array_contains(array(*[rule.is_broken() for rule in rules]), True)


def find_violations(
    df: DataFrame, id_cols: Sequence[str], rules: Mapping[str, Rule], rule_col: str
) -> DataFrame:
    """Return one row per violation: ``id_cols``, the rule name in ``rule_col``, and ``bad_value``."""
    bad_values = [
        when(rule.is_broken(), col(rule.column)).alias(name)
        for name, rule in rules.items()
    ]
    unpivoted = df.select(*id_cols, *bad_values).unpivot(
        list(id_cols), list(rules), rule_col, "bad_value"
    )
    return unpivoted.filter(isnotnull("bad_value"))


def with_non_string_fields(messages: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Parse ``fields`` as variants into ``payload`` and list non-string fields in ``odd_fields``.

    Each entry has the field's ``name`` and JSON ``type``, which is ``absent`` for a missing key. The
    array is null if all fields are strings, as a fast path for the common case.
    """
    values = {name: col("payload")[name] for name in sorted(fields)}
    all_strings = reduce(
        and_, [is_string(value).eqNullSafe(True) for value in values.values()]
    )
    field_types = [
        struct(
            lit(name).alias("name"), ifnull(json_type(v), lit("absent")).alias("type")
        )
        for name, v in values.items()
    ]
    non_string_fields = F.filter(
        array(*field_types), lambda field: field["type"] != "string"
    )
    parsed = with_payload(messages, dict.fromkeys(fields, "variant"))
    return parsed.withColumn("odd_fields", when(~all_strings, non_string_fields))


def list_fields_of_type(*json_types: str) -> Column:
    """Return the sorted, comma-separated names of ``odd_fields`` of these types, or null if none."""
    matching_fields = F.filter(
        "odd_fields", lambda field: field["type"].isin(*json_types)
    )
    return null_if_empty(array_join(matching_fields["name"], ","))


def check_schema(messages: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Add each message's validation ``status`` and the ``bad_fields`` that caused it.

    Statuses in order of precedence are ``malformed``, ``missing_field``, ``wrong_type`` and
    ``ok``. Extra keys and JSON nulls are allowed.
    """
    checked = with_non_string_fields(messages, fields).withColumns(
        {
            "missing": list_fields_of_type("absent"),
            "mistyped": list_fields_of_type(*NON_STRING_TYPES),
        }
    )
    status = (
        when(isnull("payload"), "malformed")
        .when(isnotnull("missing"), "missing_field")
        .when(isnotnull("mistyped"), "wrong_type")
        .otherwise("ok")
    )
    bad_fields = when(isnotnull("payload"), coalesce("missing", "mistyped"))
    return checked.select(
        *messages.columns, status.alias("status"), bad_fields.alias("bad_fields")
    )
