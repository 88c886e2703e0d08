"""Identity resolution and profile history for stored records, which have no user ID."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    nullif,
    struct,
    trim,
    when,
)

from streamtable.functions.text import normalize_text, concat_text, null_if_empty
from streamtable.operators.components import connected_components
from streamtable.operators.events import with_event_time
from streamtable.operators.joins import lookup_join
from streamtable.operators.keyed import latest_per_key
from streamtable.operators.ordered import OrderedGroups, min_after, previous, sum_before
from streamtable.operators.places import with_location
from streamtable.operators.sequences import join_as_of
from streamtable.operators.similarity import find_similar_pairs
from streamtable.operators.writes import get_latest_writes
from streamtable.schemas import POSITION
from streamtable.session import materialize

# Entered by users who decline to give a number, so it must not be used to match identities.
PLACEHOLDER_PHONE = "+33000000000"

_CONTACT_FIELDS = ("address", "post_code", "phone")


def build_contact_history(writes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of the address, post code and phone for each email."""

    def normalize_emails(df: DataFrame) -> DataFrame:
        return df.filter(trim("email") != "").withColumn(
            "email", normalize_text("email")
        )

    records = normalize_emails(
        get_latest_writes(writes, "email", "created_at", *_CONTACT_FIELDS)
    )
    contact = struct(*_CONTACT_FIELDS)
    is_change = ~contact.eqNullSafe(col("contact_before"))
    scanned = (
        OrderedGroups.of(
            records, ["email"], ["created_at", *POSITION], like=normalize_emails(writes)
        )
        .scan(contact_before=previous(contact))
        .scan(
            changes_before=sum_before(is_change.cast("int")),
            valid_to=min_after(when(is_change, col("created_at"))),
        )
    )
    version_no = (col("changes_before") + is_change.cast("int")).alias("version_no")
    return scanned.rows.groupBy("email", version_no, *_CONTACT_FIELDS).agg(
        F.min("created_at").alias("valid_from"),
        F.min("valid_to").alias("valid_to"),
        count("*").alias("n_records"),
    )


def enrich_events_with_location(
    deliveries: DataFrame, accounts: DataFrame, writes: DataFrame, post_codes: DataFrame
) -> DataFrame:
    """Enrich each event with its user's post code and region as of the event time."""
    events = with_event_time(deliveries).select("event_id", "user_id", "event_time")
    profiles = latest_per_key(
        writes.filter(col("email") != "").select(
            "email", "written_at", "post_code", *POSITION
        ),
        ["email", "written_at"],
        POSITION,
    )
    events_with_profile = join_as_of(
        lookup_join(events, accounts.select("user_id", "email"), ["user_id"]),
        profiles.select(
            "email", col("written_at").alias("profile_written_at"), "post_code"
        ),
        key="email",
        row_id="event_id",
        row_time="event_time",
        version_time="profile_written_at",
    )
    return with_location(events_with_profile, post_codes).select(
        *events.columns, "profile_written_at", "post_code", "region_name"
    )


def find_similar_name_pairs(writes: DataFrame) -> DataFrame:
    """Find name pairs at the same address with a case-insensitive edit distance of 1 or 2."""
    full_name = concat_text(
        normalize_text("first_name"), " ", normalize_text("last_name")
    )
    name_counts = (
        get_latest_writes(writes, "first_name", "last_name", "address")
        .groupBy(normalize_text("address").alias("scope"), full_name.alias("text"))
        .count()
    )
    return find_similar_pairs(materialize(name_counts).dropna()).select(
        col("a.scope").alias("address"),
        col("a.text").alias("name_a"),
        col("b.text").alias("name_b"),
        "distance",
        col("a.count").alias("n_a"),
        col("b.count").alias("n_b"),
    )


def resolve_identities(writes: DataFrame) -> DataFrame:
    """Map each record to a person, returning that person's first record and record count.

    A person is a connected component of records linked by shared emails or phones. Records with
    the same email are collapsed into one node up front. Only phones shared across nodes create
    edges, each pointing to the smallest node with that phone. This keeps the graph sparse and
    much smaller than the table.
    """
    phone = nullif(null_if_empty("phone"), lit(PLACEHOLDER_PHONE))
    node = coalesce(
        concat_text("email ", normalize_text("email")),
        concat_text("phone ", phone),
        concat_text("record ", col("msg_partition"), " ", col("msg_offset")),
    )
    records = materialize(
        get_latest_writes(writes, "email", "phone").select(
            *POSITION, node.alias("node"), phone.alias("phone")
        )
    )
    shared_phones = materialize(
        records.filter(isnotnull("phone"))
        .groupBy("phone")
        .agg(F.min("node").alias("b"), F.max("node").alias("greatest"))
        .filter(col("b") != col("greatest"))
    )
    edges = lookup_join(records, shared_phones, ["phone"], "inner").selectExpr(
        "node AS a", "b"
    )
    resolved_records = materialize(
        lookup_join(records, connected_components(edges), ["node"]).select(
            *POSITION, coalesce("component", "node").alias("person")
        )
    )
    multi_record_identities = materialize(
        resolved_records.groupBy("person")
        .agg(F.min(struct(*POSITION)).alias("first"), count("*").alias("n_records"))
        .filter(col("n_records") > 1)
    )
    return lookup_join(resolved_records, multi_record_identities, ["person"]).select(
        *POSITION,
        coalesce("first.msg_partition", "msg_partition").alias("person_partition"),
        coalesce("first.msg_offset", "msg_offset").alias("person_offset"),
        coalesce("n_records", lit(1)).alias("n_records"),
    )
