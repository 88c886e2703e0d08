"""Data quality checks."""

from pyspark.sql import DataFrame, SparkSession

from streamtable.jobs.message_audit import AUDIT, audit_messages
from streamtable.operators.records import union_sources
from streamtable.reports import quality
from streamtable.schemas import POSITION, USER_FIELDS
from streamtable.sources.datasets import load
from streamtable.sources.namespaces import Namespace

_CRITICAL_FIELDS = {
    "user_writes": USER_FIELDS,
    "user_events": ("user_id", "event_type", "event_ms", "created_at"),
}


def check_message_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each user message as malformed, missing a field, incorrectly typed or valid."""
    table = Namespace.fresh(spark, "message_audit").table("audit", AUDIT)
    audit_messages(table, load(spark, data_dir, "user_messages"))
    return table.read().select(*POSITION, "status", "bad_fields")


def check_field_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """List stored emails, phones, post codes and registration times with an invalid format."""
    writes = load(spark, data_dir, "user_writes")
    return quality.find_rule_violations(
        writes, quality.FORMAT_RULES, label="field_name"
    )


def check_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """List stored values that violate a numeric range, allowed-value or length constraint."""
    writes = load(spark, data_dir, "user_writes")
    return quality.find_rule_violations(writes, quality.RANGE_RULES, label="rule_name")


def check_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and blank values in the critical fields of stored users and events."""
    return union_sources(
        {
            name: quality.compute_completeness(load(spark, data_dir, name), fields)
            for name, fields in _CRITICAL_FIELDS.items()
        }
    )


def check_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate event ids, record ids and account emails."""
    checks = {
        "user_events": (load(spark, data_dir, "user_events"), "event_id"),
        "user_messages": (
            quality.extract_record_ids(load(spark, data_dir, "user_messages")),
            "id",
        ),
        "user_accounts": (load(spark, data_dir, "user_accounts"), "email"),
    }
    return union_sources(
        {name: quality.find_duplicate_values(*args) for name, args in checks.items()}
    )


def check_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per day whether 95% of users were stored within 30 seconds of registering."""
    return quality.compute_freshness(load(spark, data_dir, "user_writes"))


def quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily schema validity, completeness, duplicates and freshness for the user topic."""
    return quality.build_scorecard(load(spark, data_dir, "user_messages"))


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each topic's payload keys and value types, and when they were first and last seen."""
    topics = ("user_messages", "profile_messages")
    return quality.detect_schema_drift(
        {name: load(spark, data_dir, name) for name in topics}
    )
