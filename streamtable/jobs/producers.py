"""Producers for sign-up form records, synthetic users, and profiles from a web API."""

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lower, size, try_variant_get, when

from streamtable.functions.identifiers import RandomColumnGenerator, stable_uuid
from streamtable.functions.payloads import int_value, quote_floats, unquote_floats
from streamtable.functions.text import concat_text
from streamtable.functions.times import format_iso_time
from streamtable.operators.records import with_payload
from streamtable.schemas import PROFILE_SCHEMA, PROFILE_RESPONSE_SCHEMA, USER_FIELDS
from streamtable.session import materialize
from streamtable.sources.connectors import KafkaTopic
from streamtable.sources.tables import Table, TableSpec
from streamtable.sources.topics import FolderTopic

Topic = FolderTopic | KafkaTopic

RECORD_FIELDS = ("id", *USER_FIELDS)
FAILED_RESPONSES = TableSpec(
    {**PROFILE_RESPONSE_SCHEMA, "outcome": "string"}, key=("response_id",)
)

# Fictional values to sample for synthetic users, keyed by form field.
_WORD_CHOICES = {
    "first_name": "Arlen Brisa Corvin Delia Evrin Fenna Galen Hesper Ilario Junia".split(),
    "last_name": "Ashvale Brandel Cordry Dunmere Elwick Farrow Galt Hollin Ivers Jessop".split(),
    "gender": ["male", "female"],
    "street": [
        "Alder Walk",
        "Beacon Rise",
        "Copper Row",
        "Dune Way",
        "Ember Yard",
        "Fern Quay",
    ],
    "city": ["Avenmoor", "Belcrest", "Carrowdale", "Dovemouth", "Eastmere", "Fallowby"],
    "mail_domain": ["inbox.example", "letters.example", "mail.example", "post.example"],
}

# Inclusive (min, max) bounds for each numeric field of a synthetic form.
_NUMBER_RANGES = {
    "name_suffix": (10, 999),
    "house_number": (1, 999),
    "post_code": (10_000, 99_999),
    "phone_number": (600_000_000, 799_999_999),
}

# Schema of one entry in a response's results. Age is a variant so "33" and 33.5 can be rejected.
_SERVICE_PROFILE_SCHEMA = """struct<
    gender string, email string, phone string, cell string, nat string,
    name struct<first string, last string>,
    dob struct<date string, age variant>,
    picture struct<large string>,
    location struct<
        street struct<number string, name string>,
        city string, state string, country string, postcode string>>"""


class Publisher(Protocol):
    """Publishing interface shared by topics and topic wrappers."""

    def publish(self, records: DataFrame, fields: Sequence[str], order_by: str) -> None:
        """Publish the ``fields`` of each record as one message."""


def build_signup_records(forms: DataFrame, id_namespace: str = "signup") -> DataFrame:
    """Return the ``form_id`` and user record for each form.

    A derived field is null if any of its inputs is null. The record's ``id`` is determined by
    ``id_namespace`` and ``form_id``, so it stays the same when the record is republished.
    """
    forms_with_username = forms.withColumn(
        "username",
        concat_text(lower("first_name"), ".", lower("last_name"), col("name_suffix")),
    )
    derived_columns = {
        "id": stable_uuid(id_namespace, col("form_id")),
        "address": concat_text(
            col("house_number"), " ", col("street"), ", ", col("city")
        ),
        "post_code": col("post_code").cast("string"),
        "email": concat_text(col("username"), "@", col("mail_domain")),
        "registered_date": format_iso_time("submitted_at"),
        "phone": concat_text("+33", col("phone_number")),
        "picture": concat_text(
            "https://pictures.example/seed/", col("username"), "/200/200"
        ),
    }
    return forms_with_username.withColumns(derived_columns).select(
        "form_id", *RECORD_FIELDS
    )


def publish_forms(forms: DataFrame, topic: Publisher) -> None:
    """Publish one user message per sign-up form."""
    topic.publish(build_signup_records(forms), RECORD_FIELDS, order_by="form_id")


def generate_synthetic_users(
    df: DataFrame, id_column: str, registered_at_column: str, seed: int
) -> DataFrame:
    """Generate one synthetic user record per row of a batch or streaming DataFrame.

    Generated values are deterministic for a given ``seed`` and ``id_column`` value.
    """
    generator = RandomColumnGenerator(seed, col(id_column))
    forms = df.select(
        col(id_column).alias("form_id"),
        col(registered_at_column).alias("submitted_at"),
        *[
            generator.choice(name, choices).alias(name)
            for name, choices in _WORD_CHOICES.items()
        ],
        *[
            generator.integer(name, *bounds).alias(name)
            for name, bounds in _NUMBER_RANGES.items()
        ],
    )
    return build_signup_records(forms, f"invented:{seed}").withColumnRenamed(
        "form_id", id_column
    )


def publish_synthetic_users(
    attempts: DataFrame, topic: Publisher, seed: int
) -> DataFrame:
    """Publish one synthetic user per successful producer attempt and return the records."""
    successful_attempts = attempts.filter(col("run_state") == "success")
    users = generate_synthetic_users(
        successful_attempts, "attempt_id", "scheduled_at", seed
    )
    topic.publish(users, RECORD_FIELDS, order_by="attempt_id")
    return users


def flatten_responses(responses: DataFrame) -> DataFrame:
    """Add each response's ``outcome`` and, if ``published``, its first profile as flat columns.

    An invalid field does not affect the others. Non-string values in string fields are serialized
    as JSON with sorted keys.
    """
    results = col("payload.results").try_cast("array<variant>")
    outcome = (
        when(isnull("http_status") | (col("http_status") >= 400), "http_error")
        .when(isnull("payload"), "malformed")
        .when(size(results) > 0, "published")
        .otherwise("no_results")
    )
    first_profile = try_variant_get("payload.results", "$[0]", _SERVICE_PROFILE_SCHEMA)
    quoted_df = responses.withColumn("quoted_body", quote_floats(col("body")))
    parsed_df = (
        with_payload(quoted_df, {"results": "variant"}, source="quoted_body")
        .withColumn("outcome", outcome)
        .withColumn("entry", when(col("outcome") == "published", first_profile))
    )
    entry = col("entry")
    location = col("entry.location")
    street = concat_text(location["street"]["number"], " ", location["street"]["name"])
    string_columns = {
        "first_name": entry["name"]["first"],
        "last_name": entry["name"]["last"],
        "dob": entry["dob"]["date"],
        "nationality": entry["nat"],
        "picture": entry["picture"]["large"],
        "address": concat_text(
            street, ", ", location.city, ", ", location.state, ", ", location.country
        ),
        "postcode": location["postcode"],
        **{name: entry[name] for name in ("gender", "email", "phone", "cell")},
    }
    profile_columns = {
        name: unquote_floats(column) for name, column in string_columns.items()
    }
    profile_columns["age"] = int_value(entry["dob"]["age"])
    return parsed_df.withColumns(profile_columns).select(
        *responses.columns, "outcome", *PROFILE_SCHEMA
    )


def publish_profiles(
    responses: DataFrame, topic: Publisher, dead_letter_table: Table | None = None
) -> DataFrame:
    """Publish the profile from each valid response and return the outcome of every response.

    Responses without a profile go to ``dead_letter_table``. If no table is given, such a response
    raises ``ValueError`` and nothing is published.
    """
    is_published = col("outcome") == "published"
    flattened_df = materialize(
        flatten_responses(responses).withColumn(
            "body", when(~is_published, col("body"))
        )
    )
    if dead_letter_table:
        dead_letter_table.append(
            dead_letter_table.lacking(flattened_df.filter(~is_published))
        )
    elif failed_response := flattened_df.filter(~is_published).first():
        raise ValueError(
            f"reply {failed_response.response_id} has no profile: {failed_response.outcome}"
        )
    topic.publish(
        flattened_df.filter(is_published), list(PROFILE_SCHEMA), order_by="response_id"
    )
    return flattened_df.select("response_id", "outcome", *PROFILE_SCHEMA)
