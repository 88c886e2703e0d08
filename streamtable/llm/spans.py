"""Find all matches of a pattern, with their offsets, using only built-in functions."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_position,
    coalesce,
    concat,
    concat_ws,
    element_at,
    flatten,
    get,
    left,
    length,
    lit,
    log2,
    regexp_extract_all,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    upper,
    when,
    zeroifnull,
)

_CONTEXT_BEFORE, _CONTEXT_AFTER = 48, 24


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``.

    Spark would otherwise re-evaluate it for each reference inside an array function.
    """
    return transform(array(value), body)[0]


def find_all(text: Column, pattern: str, only_if: Column | None = None) -> Column:
    """Return the leftmost non-overlapping matches as ``start``, ``end``, ``value`` and ``context``.

    Offsets are in code points, and ``end`` is exclusive. ``context`` is the surrounding text,
    truncated at the neighbouring matches. ``only_if`` is a cheap prefilter that must be true for
    any text with a match. Offsets are computed as prefix sums of lengths, so the running time
    stays near linear regardless of the number of matches.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            before = right(gaps[i], lit(_CONTEXT_BEFORE))
            after = left(gaps[i + 1], lit(_CONTEXT_AFTER))
            return struct(
                (end - length(matches[i])).alias("start"),
                end.alias("end"),
                matches[i].alias("value"),
                concat_ws(" ", before, after).alias("context"),
            )

        segment_lengths = transform(
            matches, lambda value, i: length(gaps[i]) + length(value)
        )
        return transform(_prefix_sums(segment_lengths), build_span)

    def build_spans_if_matched(matches: Column) -> Column:
        spans = let(split(text, pattern), lambda gaps: build_spans(matches, gaps))
        return when(size(matches) > 0, spans)

    match_spans = let(regexp_extract_all(text, lit(pattern), 0), build_spans_if_matched)
    return coalesce(
        match_spans if only_if is None else when(only_if, match_spans), array()
    )


def sort_spans(spans: Column, kinds: Sequence[str]) -> Column:
    """Sort spans by ``start``, then by the position of their ``kind`` in ``kinds``."""

    def with_sort_key(span: Column) -> Column:
        kind_rank = array_position(lit(list(kinds)), span["kind"])
        return struct(span["start"], kind_rank, span.alias("span"))

    return sort_array(transform(spans, with_sort_key))["span"]


def redact(text: Column, spans: Column) -> Column:
    """Replace each span with ``[KIND]``. Overlapping spans are merged and use the first one's kind."""

    def to_boundaries(span: Column) -> Column:
        return array(
            struct(span["start"].alias("at"), lit(1).alias("depth"), span["kind"]),
            struct(span["end"].alias("at"), lit(-1).alias("depth"), span["kind"]),
        )

    def build_redacted_text(boundaries: Column) -> Column:
        def join_segments(arrays: Column) -> Column:
            def build_segment(boundary: Column, i: Column) -> Column:
                start = zeroifnull(get(boundaries, i - 1)["at"])
                preceding_text = array_join(
                    F.slice(arrays["letters"], start + 1, boundary["at"] - start), ""
                )
                starts_redaction = (boundary["depth"] == 1) & (arrays["depths"][i] == 1)
                return when(
                    starts_redaction,
                    concat(preceding_text, lit("["), upper(boundary["kind"]), lit("]")),
                )

            trailing_text = substr(text, element_at(boundaries, -1)["at"] + 1)
            return concat(
                array_join(transform(boundaries, build_segment), ""), trailing_text
            )

        # Unlike a UTF-8 string, an array supports random access by code point.
        chars = split(text, "").alias("letters")
        return let(
            struct(chars, _prefix_sums(boundaries["depth"]).alias("depths")),
            join_segments,
        )

    boundaries = sort_array(flatten(transform(spans, to_boundaries)))
    return when(size(spans) > 0, let(boundaries, build_redacted_text)).otherwise(text)


def _prefix_sums(numbers: Column) -> Column:
    """Compute inclusive prefix sums of a non-empty array in a logarithmic number of passes."""

    def add_shifted(sums: Column, exponent: Column) -> Column:
        offset = F.pow(2, exponent).cast("int")
        return transform(sums, lambda x, i: x + zeroifnull(get(sums, i - offset)))

    def scan(values: Column) -> Column:
        exponents = sequence(lit(0), log2(size(values)).cast("int"))
        return aggregate(exponents, values, add_shifted)

    return let(numbers, scan)
