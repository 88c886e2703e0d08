"""Detect secrets and classify them by how widely they occur across the corpus.

A value shared by many unrelated owners is treated as an example copied from documentation. A
random-looking value with few owners is probably a live credential. Candidates are therefore grouped
by hash to count distinct repositories and owners. Raw values are never shuffled or stored.

Only built-in functions are used. All counts use map-side partial aggregation, so even a value or
text that makes up a third of the corpus does not cause task skew.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    inline,
    length,
    lit,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    when,
)

from streamtable.llm.frames import text_digest, with_lookup
from streamtable.llm.spans import find_all, sort_spans, let, redact
from streamtable.operators.joins import lookup_join
from streamtable.session import materialize_as_parquet

EXAMPLE, LIVE, WEAK = "example", "live", "weak"


@dataclass(frozen=True)
class Detector:
    """A detection rule for one kind of secret.

    The secret is the match without its ``lead`` prefix, and must have at least ``min_length``
    characters. A ``base`` kind is always reported; others only when classified as live. Every match
    contains a substring from ``needs``, used as a prefilter so most documents skip the regex.
    """

    kind: str
    pattern: str
    lead: str = ""
    min_length: int = 1
    needs: Sequence[str] = ("",)
    base: bool = False


_ASSIGNMENT = r"""(?i:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?"""

DETECTORS = (
    Detector(
        "assign",
        rf"{_ASSIGNMENT}[A-Za-z0-9+/_.=-]+",
        _ASSIGNMENT,
        6,
        (":", "="),
        base=True,
    ),
    Detector("access", "AKIA[A-Z0-9]+", min_length=20, needs=("AKIA",), base=True),
    Detector("hex", "[0-9a-f]{24,}", base=True),
    Detector(
        "prefixed",
        r"(?<![\w-])(?:gh[opsu]_|glpat-|xox[abps]-|[rs]k_live_|npm_|hf_)[\w-]{16,}",
        needs=("_", "-"),
    ),
    Detector(
        "web_token",
        r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{16,}",
        needs=("eyJ",),
    ),
    Detector("bearer", r"(?<=Bearer )[\w.~+/-]{20,}=*", needs=("Bearer ",)),
    Detector(
        "url_login", r"(?<=://)[^\s:/@]++:[^\s/@]++(?=@)", "[^:]+:", needs=("://",)
    ),
    Detector(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]++-----END [A-Z ]*PRIVATE KEY-----",
        needs=("PRIVATE KEY",),
    ),
    # Match long tokens with an uppercase letter; lowercase hex has its own detector.
    Detector(
        "random", r"(?<![\w+/.-])(?=[A-Za-z0-9]{24,64}+(?![\w+/]))[a-z0-9]*+[A-Z]\w*+"
    ),
)

_PLACEHOLDER = (
    r"(?i)example|sample|dummy|change_?me|your[_-]|password|x{5}|0{8}|1234567|abcdefg"
)


def scan_secrets(
    docs: DataFrame,
    owner_column: str = "source",
    repository_column: str = "doc_id",
    text_column: str = "text",
    min_example_owners: int = 5,
    min_example_repositories: int = 10,
    detectors: Sequence[Detector] = DETECTORS,
) -> DataFrame:
    """Add ``secrets``: spans with ``kind``, ``start``, ``end`` and corpus-wide statistics.

    Each span has ``n_repositories``, ``n_owners`` and a ``verdict``: ``example`` if both counts
    reach their thresholds, otherwise ``live`` if the value looks generated, or ``weak`` if not.
    Offsets are in code points; spans with the same start follow the order of ``detectors``.

    Null and empty texts have no spans. Null owners count as one owner, and null repositories as one
    repository per owner. Duplicate rows are counted once but all preserved. Empty input produces
    empty output, and an existing ``secrets`` column is replaced.
    """
    records = docs.select(text_column, owner_column, repository_column)
    candidates = concat(
        *[_find_candidates(col("text"), detector) for detector in detectors]
    )
    findings = records.toDF("text", "owner", "repository").select(
        "*", inline(candidates)
    )
    findings = materialize_as_parquet(
        findings.withColumn("text", text_digest("text")), "secret_candidates"
    )
    counts = materialize_as_parquet(
        _count_owners_and_repositories(findings), "secret_holders"
    )
    is_example = (counts.n_owners >= min_example_owners) & (
        counts.n_repositories >= min_example_repositories
    )
    verdict = when(is_example, EXAMPLE).when(col("looks_live"), LIVE).otherwise(WEAK)
    base_kinds = [detector.kind for detector in detectors if detector.base]
    span = struct("kind", "start", "end", "verdict", "n_repositories", "n_owners")
    spans = sort_spans(collect_list(span), [detector.kind for detector in detectors])
    spans_by_text = (
        lookup_join(findings.drop("owner").distinct(), counts, ["secret"])
        .withColumn("verdict", verdict)
        .filter(col("kind").isin(base_kinds) | (col("verdict") == LIVE))
        .groupBy("text", "repository")
        .agg(spans.alias("secrets"))
    )
    fields = struct(coalesce("secrets", array()).alias("secrets"))
    # Including the repository in the join key spreads duplicate texts over tasks without salting.
    join_keys = {"text": text_digest(text_column), "repository": col(repository_column)}
    return with_lookup(
        docs, join_keys, materialize_as_parquet(spans_by_text, "secrets"), fields
    )


def redact_secrets(scanned: DataFrame, text_column: str = "text") -> DataFrame:
    """Redact the spans found by ``scan_secrets``, except examples. Null texts remain null."""
    sensitive_spans = F.filter("secrets", lambda span: span["verdict"] != EXAMPLE)
    return scanned.withColumn(text_column, redact(col(text_column), sensitive_spans))


def _find_candidates(text: Column, detector: Detector) -> Column:
    def parse_match(match: Column) -> Column:
        def build_candidate(secret: Column) -> Column:
            candidate = struct(
                lit(detector.kind).alias("kind"),
                match["start"],
                match["end"],
                text_digest(secret).alias("secret"),
                _is_plausible_secret(secret).alias("looks_live"),
            )
            return when(length(secret) >= detector.min_length, candidate)

        return let(
            regexp_replace(match["value"], f"^(?:{detector.lead})", ""), build_candidate
        )

    matches = find_all(
        text, detector.pattern, reduce(or_, map(text.contains, detector.needs))
    )
    return array_compact(transform(matches, parse_match))


def _is_plausible_secret(secret: Column) -> Column:
    """Check that a value is long and varied, mixes letters and digits, and is not a placeholder."""
    n_distinct_chars = size(array_distinct(split(secret, "")))
    has_letter_and_digit = secret.rlike("[A-Za-z]") & secret.rlike("[0-9]")
    return (
        (length(secret) >= 12)
        & (n_distinct_chars >= 8)
        & has_letter_and_digit
        & ~secret.rlike(_PLACEHOLDER)
    )


def _count_owners_and_repositories(findings: DataFrame) -> DataFrame:
    per_owner = (
        findings.select("secret", "owner", "repository")
        .distinct()
        .groupBy("secret", "owner")
    )
    totals = [F.sum("count").alias("n_repositories"), count("*").alias("n_owners")]
    return per_owner.count().groupBy("secret").agg(*totals)
