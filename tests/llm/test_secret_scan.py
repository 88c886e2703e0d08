"""Test secret scanning against reference regular expressions. All credentials here are fake."""

import hashlib
import random
import re

import pytest
from pyspark.sql.functions import inline, regexp_replace

from streamtable.llm.plans import secret_spans
from streamtable.llm.secret_scan import redact_secrets, scan_secrets
from tests.comparing import assert_rows, read_dataset
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    with_conflicting_columns,
    write,
)

SECRET_NAME_PATTERN = "password|passwd|secret|token|api_?key"
REFERENCE_RULES = {
    "assign": (rf"""(?ai)(?:{SECRET_NAME_PATTERN})["']? *[:=] *["']?([\w+/.=-]+)""", 6),
    "access": ("(AKIA[A-Z0-9]+)", 20),
    "hex": ("([0-9a-f]+)", 24),
}
HIGH_ENTROPY_STRING = "q7Lm2Zx9Rt4Vb8Nc3Kd6"


def build_reference_report(text):
    spans = sorted(
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, (pattern, min_length)) in enumerate(
            REFERENCE_RULES.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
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
    rng = random.Random(4)
    fragments = ["Token", "api_key", "PASSWD", "ſecret", *'=: "😀\n', "AKIA", "Q7Z" * 3]
    fragments += ["0a1b2c3d4e5f", "x.y"]
    texts = [
        *EDGE_CASE_TEXTS,
        *["".join(rng.choices(fragments, k=60)) for _ in range(400)],
    ]
    texts += ["é token=abcdef " * 20_000, "a" * 500_000, "token" + " " * 200_000]
    texts += [doc["text"] for doc in read_dataset(sample_dir, "documents")]
    result = secret_spans(
        spark, write(spark, tmp_path, "documents", make_documents(spark, texts))
    )
    expected = [(n, *build_reference_report(text)) for n, text in enumerate(texts)]
    extended_span_pattern = r",random[\d:]+|^(random[\d:]+,?)+"
    base_report = result.withColumn(
        "spans", regexp_replace("spans", extended_span_pattern, "")
    )
    assert_rows(base_report.drop("n_live", "n_example"), expected)


def test_owner_count_distinguishes_examples_from_live_credentials(spark, as_if_large):
    shared_secrets = f"token={HIGH_ENTROPY_STRING}a npm_{HIGH_ENTROPY_STRING}a"
    single_owner_secrets = f"token={HIGH_ENTROPY_STRING}b npm_{HIGH_ENTROPY_STRING}b"
    rows = [(n, f"{shared_secrets} {n}", None, f"owner {n % 6}") for n in range(12)]
    rows += [(n, single_owner_secrets, None, "one owner") for n in range(20, 60)] * 2
    rows += [(None, "password: hunter", None, None), (None, None, None, None)]
    scanned = scan_secrets(
        with_conflicting_columns(make_documents(spark, rows), "secrets", "secret")
    )
    assert scanned.filter("owner = 'mine'").count() == len(rows)
    assert_rows(
        scanned.select(inline("secrets")).drop("start", "end").distinct(),
        [
            ("assign", "example", 12, 6),
            ("assign", "live", 40, 1),
            ("prefixed", "live", 40, 1),
            ("assign", "weak", 1, 1),
        ],
    )
    expected_texts = [
        *(row[1] for row in rows[:12]),
        "[ASSIGN] [PREFIXED]",
        "[ASSIGN]",
        None,
    ]
    assert_rows(redact_secrets(scanned).select("text").distinct(), zip(expected_texts))


def test_extended_rules_redact_only_likely_live_secrets(spark):
    format_pem_boundary = "-----{} TEST PRIVATE KEY-----".format
    cases = [
        (f"😀 Bearer {HIGH_ENTROPY_STRING} ok", "😀 Bearer [BEARER] ok"),
        (
            f"db://me:{HIGH_ENTROPY_STRING}@host.example",
            "db://[URL_LOGIN]@host.example",
        ),
        (
            f"eyJ{HIGH_ENTROPY_STRING}.{HIGH_ENTROPY_STRING}.{HIGH_ENTROPY_STRING}",
            "[WEB_TOKEN]",
        ),
        (
            f"a {format_pem_boundary('BEGIN')}\n{HIGH_ENTROPY_STRING}\n{format_pem_boundary('END')} b",
            "a [PRIVATE_KEY] b",
        ),
        (
            f"use {HIGH_ENTROPY_STRING}{HIGH_ENTROPY_STRING}, not Un{'ordinary' * 3}",
            f"use [RANDOM], not Un{'ordinary' * 3}",
        ),
        (f"secret='{'0a1b2c3d' * 3}' and {'9f8e7d6c' * 3}.", "[ASSIGN]' and [HEX]."),
        *[
            (text, text)
            for text in ("db://me:password@host.example", f"npm_{'x' * 30}")
        ],
    ]
    redacted = redact_secrets(
        scan_secrets(make_documents(spark, [text for text, _ in cases]))
    )
    assert_rows(redacted.select("doc_id", "text"), enumerate(text for _, text in cases))


@pytest.mark.parametrize("texts", [[], ["nothing here"]])
def test_corpus_without_secrets_has_no_spans(spark, texts):
    assert_rows(
        scan_secrets(make_documents(spark, texts)).select("secrets"),
        [([],)] * len(texts),
    )
