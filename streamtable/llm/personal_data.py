"""Detect personal data (PII) with regex matching, checksum validation and context scoring.

Detection is a single expression of built-in functions, so it runs in the JVM without a shuffle.
The patterns use possessive quantifiers and start only at the boundary of a character run. They
match the same text as their simpler forms, but avoid quadratic time and deep recursion on long runs
of digits or letters.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    concat,
    conv,
    forall,
    greatest,
    isnotnull,
    least,
    left,
    length,
    lit,
    regexp_replace,
    replace,
    reverse,
    split,
    struct,
    substr,
    transform,
    when,
)

from streamtable.llm.spans import find_all, sort_spans, let

_CUE_WEIGHT = 0.35


@dataclass(frozen=True)
class Recognizer:
    """A detection rule for one kind of personal data.

    Matches validated by ``confirm`` start at ``score``. Context keywords in ``cues`` raise the
    score and those in ``counter_cues`` lower it. A ``base`` kind is reported regardless of score.
    ``needs`` is a substring of every match, used as a prefilter so most documents skip the regex.
    """

    kind: str
    pattern: str
    score: float
    cues: str
    counter_cues: str = "example|sample|dummy"
    confirm: Callable[[Column], Column] = isnotnull
    needs: str = ""
    base: bool = False


def is_luhn_valid(digits: Column) -> Column:
    """Check whether a digit string passes the Luhn checksum used by payment cards."""

    def weight_digit(digit: Column, index: Column) -> Column:
        value = digit.cast("int") * (index % 2 + 1)
        return when(value > 9, value - 9).otherwise(value)

    terms = transform(split(reverse(digits), ""), weight_digit)
    return aggregate(terms, lit(0), lambda total, term: total + term) % 10 == 0


def is_mod_97_valid(iban: Column) -> Column:
    """Check whether an IBAN, given without spaces, passes the mod-97 checksum."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        value = conv(char, 36, 10).cast("int")
        return (remainder * when(value > 9, 100).otherwise(10) + value) % 97

    rotated = concat(substr(iban, lit(5)), left(iban, lit(4)))
    return aggregate(split(rotated, ""), lit(0), update_remainder) == 1


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card(value: Column) -> Column:
    return let(
        _extract_digits(value),
        lambda digits: when(length(digits).between(12, 19), is_luhn_valid(digits)),
    )


def _is_phone(value: Column) -> Column:
    return length(_extract_digits(value)).between(9, 15)


def _is_iban(value: Column) -> Column:
    return is_mod_97_valid(replace(value, lit(" ")))


def _is_issued_ssn(value: Column) -> Column:
    return ~value.rlike("^(000|666|9)|-00-|-0000")


_CARD_CUES = "card|credit|debit|visa|mastercard|amex|karte|carte|tarjeta"
_PHONE_CUES = "phone|tel|telefon|teléfono|téléphone|mobile|cell|call|fax"
_NUMBER_CUES = "order|invoice|tracking|serial|isbn|sku|part"

# Matches a card number after its first digit, with no separators or in four groups of four.
_CARD_SUFFIX_PATTERN = r"(?:[0-9]{14,15}|[0-9]{3}(?:[ -][0-9]{4}){3})(?![0-9])"

RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        score=0.8,
        cues="e-?mail|mailto|contact|courriel|correo",
        needs="@",
        base=True,
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        score=0.55,
        cues="ip|address|host|server|client",
        counter_cues="version|release|build|section",
        confirm=_is_ip,
        base=True,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        score=0.6,
        cues=_CARD_CUES,
        counter_cues=_NUMBER_CUES,
        confirm=_is_card,
        base=True,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        score=0.6,
        cues=_PHONE_CUES,
        counter_cues=_NUMBER_CUES,
        confirm=_is_phone,
        needs="+",
        base=True,
    ),
    # The base patterns overmatch a card or phone next to another number, such as an expiry date.
    Recognizer(
        "adjoined_card",
        rf"[2-6](?<![0-9]{{2}})(?:(?<=[0-9][ -].){_CARD_SUFFIX_PATTERN}|{_CARD_SUFFIX_PATTERN}(?=[ -][0-9]))",
        score=0.5,
        cues=_CARD_CUES,
        counter_cues=_NUMBER_CUES,
        confirm=_is_card,
    ),
    Recognizer(
        "adjoined_phone",
        r"\+[0-9]{1,3} ?\(?[0-9]{2,4}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?= (?:[ ().-]*+[0-9]){5})",
        score=0.5,
        cues=_PHONE_CUES,
        counter_cues=_NUMBER_CUES,
        needs="+",
    ),
    Recognizer(
        "iban",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}"
        r"(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7} [A-Z0-9]{1,4})(?!\w)",
        score=0.7,
        cues="iban|account|bank|konto|compte|cuenta",
        confirm=_is_iban,
    ),
    Recognizer(
        "ssn",
        r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        score=0.35,
        cues="ssn|social security",
        confirm=_is_issued_ssn,
        needs="-",
    ),
    Recognizer(
        "local_phone",
        r"[(0-9](?<![\w+(-].)(?<![0-9] .)[0-9]{2,3}\)?[ .-][0-9]{3}-[0-9]{4}(?![\w-])",
        score=0.3,
        cues=_PHONE_CUES,
        counter_cues=_NUMBER_CUES,
        confirm=_is_phone,
        needs="-",
    ),
)


def find_personal_data(
    docs: DataFrame,
    text_column: str = "text",
    min_score: float = 0.5,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> DataFrame:
    """Add ``personal_data``: spans with ``kind``, ``start``, ``end`` and ``score`` (0 to 1).

    Non-base kinds must score at least ``min_score``. Offsets are in code points. Kinds are matched
    independently and may overlap; spans with the same start follow the order of ``recognizers``.
    Null and empty texts have no spans. All rows are preserved, including duplicates, and an
    existing column of the same name is replaced. Pass the spans to ``spans.redact`` to remove them.
    """
    spans = concat(
        *[
            _find_recognizer_spans(col(text_column), recognizer, min_score)
            for recognizer in recognizers
        ]
    )
    kinds = [recognizer.kind for recognizer in recognizers]
    return docs.withColumn("personal_data", sort_spans(spans, kinds))


def _find_recognizer_spans(
    text: Column, recognizer: Recognizer, min_score: float
) -> Column:
    def score_match(match: Column) -> Column:
        def context_contains(cues: str) -> Column:
            return match["context"].rlike(rf"(?iU)\b(?:{cues})\b").cast("int")

        cue_score = context_contains(recognizer.cues) - context_contains(
            recognizer.counter_cues
        )
        score = greatest(
            least(recognizer.score + _CUE_WEIGHT * cue_score, lit(1)), lit(0)
        )
        kind = lit(recognizer.kind).alias("kind")
        return struct(kind, match["start"], match["end"], score.alias("score"))

    matches = find_all(
        text, recognizer.pattern, only_if=text.contains(recognizer.needs)
    )
    spans = transform(
        F.filter(matches, lambda m: recognizer.confirm(m["value"])), score_match
    )
    return (
        spans
        if recognizer.base
        else F.filter(spans, lambda span: span["score"] >= min_score)
    )
