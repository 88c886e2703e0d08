"""Explicit schemas for messages, records and input datasets.

A schema maps column names to Spark SQL types, in column order. Readers, decoders and table
definitions are all derived from these, so no schema inference is needed.
"""

from collections.abc import Iterable, Mapping

Schema = Mapping[str, str]


def string_columns(names: Iterable[str]) -> dict[str, str]:
    """Build a schema in which every column is a string."""
    return dict.fromkeys(names, "string")


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a Spark DDL string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


USER_FIELDS = (
    "first_name",
    "last_name",
    "gender",
    "address",
    "post_code",
    "email",
    "username",
    "registered_date",
    "phone",
    "picture",
)
POSITION = ("msg_partition", "msg_offset")
DATE_PARTS = ("year", "month", "day")

# All rows in a batch share an ingest time, so the key also needs the source partition and offset.
USER_KEY = (*DATE_PARTS, "created_at", *POSITION)

POSITION_COLUMNS = dict.fromkeys(POSITION, "bigint")
INGEST_COLUMNS = {"created_at": "timestamp", **string_columns(DATE_PARTS)}

MESSAGE_SCHEMA = {
    "msg_offset": "bigint",
    "msg_partition": "bigint",
    "topic": "string",
    "msg_key": "binary",
    "msg_value": "binary",
    "msg_timestamp": "timestamp",
    "timestamp_type": "int",
}

PROFILE_SCHEMA = {
    **string_columns(["first_name", "last_name", "gender", "email"]),
    "dob": "timestamp",
    "age": "int",
    **string_columns(
        ["phone", "cell", "nationality", "picture", "address", "postcode"]
    ),
}

USER_WRITE_SCHEMA = {
    **POSITION_COLUMNS,
    **string_columns(USER_FIELDS),
    **INGEST_COLUMNS,
    "written_at": "timestamp",
}

USER_EVENT_SCHEMA = {
    "event_id": "string",
    "user_id": "bigint",
    "event_type": "string",
    "event_data": "map<string,string>",
    "event_ms": "bigint",
    "created_at": "timestamp",
}

FLAT_EVENT_SCHEMA = {
    "event_id": "bigint",
    "ts": "timestamp",
    "user_id": "bigint",
    "event_type": "string",
    "value": "double",
    "props": "string",
}

SIGNUP_FORM_SCHEMA = {
    "form_id": "bigint",
    **string_columns(
        ["first_name", "last_name", "gender", "street", "city", "mail_domain"]
    ),
    "house_number": "int",
    "post_code": "int",
    "phone_number": "bigint",
    "name_suffix": "int",
    "submitted_at": "timestamp",
}

ACCOUNT_SCHEMA = {
    "user_id": "bigint",
    **string_columns(["first_name", "last_name", "email", "phone", "nationality"]),
    "created_at": "timestamp",
}

# Maximum lengths of the account table's string columns, in characters.
MAX_LENGTHS = {
    "first_name": 255,
    "last_name": 255,
    "email": 255,
    "phone": 20,
    "nationality": 5,
}

PROFILE_RESPONSE_SCHEMA = {
    "response_id": "bigint",
    "fetched_at": "timestamp",
    "http_status": "int",
    "body": "string",
}

TASK_RUN_SCHEMA = {
    "attempt_id": "bigint",
    "workflow": "string",
    "scheduled_at": "timestamp",
    "try_number": "int",
    "run_state": "string",
    "started_at": "timestamp",
    "ended_at": "timestamp",
}

METRIC_SAMPLE_SCHEMA = {
    "target": "string",
    "metric": "string",
    "sampled_at": "timestamp",
    "reading": "double",
}

POST_CODE_SCHEMA = {
    **string_columns(["post_code", "city", "region_name"]),
    "population": "bigint",
}
