"""Test PII detection against reference regular expressions. All personal data is synthetic."""

import hashlib
import random
import re

from pyspark.sql.functions import col, regexp_replace, size

from streamtable.llm.personal_data import find_personal_data
from streamtable.llm.plans import personal_data_spans
from streamtable.llm.spans import redact
from tests.comparing import assert_rows, get_executed_plan, read_dataset, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    with_conflicting_columns,
    write,
)


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text):
    reversed_digits = extract_digits(text)[::-1]
    luhn_sum = sum(reversed_digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2]
    )
    return 12 <= len(reversed_digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def build_reference_report(text):
    spans = sorted(
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, (pattern, is_valid)) in enumerate(
            REFERENCE_RULES.items()
        )
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, kind, end in spans
    )
    counts = [sum(span[2] == kind for span in spans) for kind in REFERENCE_RULES]
    return (
        *counts,
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
        serialized_spans,
    )


def test_base_spans_match_reference_patterns(spark, sample_dir, tmp_path):
    rng = random.Random(5)
    fragments = [
        *"@@.. -+(_é😀a",
        "b.c",
        "1.",
        "25.",
        "256.",
        "0",
        "0" * 11,
        "4242",
        "7",
        "+1",
        "٣",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        *["".join(rng.choices(fragments, k=150)) for _ in range(900)],
    ]
    texts += [doc["text"] for doc in read_dataset(sample_dir, "documents")]
    result = personal_data_spans(
        spark, write(spark, tmp_path, "documents", make_documents(spark, texts))
    )
    extended_span_pattern = r",(adjoined|local)_[\w:]+|^(adjoined|local)_[\w:]+,?"
    base_report = result.withColumn(
        "spans", regexp_replace("spans", extended_span_pattern, "")
    )
    assert_rows(
        base_report,
        [(n, *build_reference_report(text)) for n, text in enumerate(texts)],
    )
    assert not re.search("Exchange|Python|Arrow", get_executed_plan(result))


def test_handles_long_repetitive_text_and_many_matches(spark):
    texts = ["a" * 500_000 + "@", "1" * 500_000, "1 " * 200_000, "a@" + "b." * 200_000]
    texts.append("é 10.0.0.1, " * 20_000)
    result = find_personal_data(make_documents(spark, texts))
    assert_rows(
        result.select("doc_id", size("personal_data")), enumerate([0, 0, 0, 1, 20_000])
    )


def test_extended_rules_validate_checksums_and_context(spark):
    cases = [
        ("to GB82 WEST 1234 5698 7654 32 now", "to [IBAN] now"),
        ("to GB83 WEST 1234 5698 7654 32 now", "to GB83 WEST 1234 5698 7654 32 now"),
        ("😀 DE89370400440532013000", "😀 [IBAN]"),
        ("SSN: 123-45-6789.", "SSN: [SSN]."),
        ("SSN: 000-45-6789.", "SSN: 000-45-6789."),
        ("shelf 123-45-6789", "shelf 123-45-6789"),
        ("(202) 555-0142 is my phone", "[LOCAL_PHONE] is my phone"),
        ("call +1 (202) 555-0142", "call [PHONE]"),
        ("invoice 202-555-0142", "invoice 202-555-0142"),
        ("+1 (202) 555-0142 4242424242424242", "[ADJOINED_PHONE] [ADJOINED_CARD]"),
        ("4242 4242 4242 4242 12 27", "[ADJOINED_CARD] 12 27"),
        ("4242 4242 4242 4243 12 27", "4242 4242 4242 4243 12 27"),
        (None, None),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, [text for text, _ in cases]), "personal_data", "score"
    )
    redacted_text = redact(col("text"), col("personal_data"))
    result = find_personal_data(docs).select("doc_id", redacted_text, "score")
    assert_rows(result, [(n, text, "mine") for n, (_, text) in enumerate(cases)])


def test_context_keywords_adjust_base_span_score(spark):
    docs = make_documents(
        spark, [f"{keyword} 1.2.3.4" for keyword in ("version", "", "IP")]
    )
    result = find_personal_data(docs).select("doc_id", "personal_data.score")
    penalized, baseline, boosted = (scores for _, scores in collect_tuples(result))
    assert [0] <= penalized < baseline < boosted <= [1]


def test_empty_input_returns_no_rows(spark):
    assert find_personal_data(make_documents(spark, [])).collect() == []
