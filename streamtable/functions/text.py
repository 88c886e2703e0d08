"""String matching and normalization."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    lower,
    nullif,
    substring_index,
    trim,
    when,
)


def matches(text: Column, pattern: str) -> Column:
    """Check whether all of ``text``, including any trailing newline, matches a regex."""
    return text.rlike(rf"\A(?:{pattern})\z")


def null_if_empty(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def normalize_text(text: Column | str) -> Column:
    """Trim and lowercase ``text``; null if the result is empty."""
    return lower(null_if_empty(trim(text)))


def substring_after_last(text: Column, separator: str) -> Column:
    """Return the substring after the last ``separator``; null if there is no separator."""
    return when(text.contains(separator), substring_index(text, separator, -1))


def concat_text(*parts: Column | str) -> Column:
    """Concatenate columns and string literals; null if any part is null."""
    return concat(*[lit(part).cast("string") for part in parts])
