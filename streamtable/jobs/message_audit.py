"""Record the schema validation status of every user message and retain rejected payloads."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from streamtable.operators.validation import check_schema
from streamtable.schemas import MESSAGE_SCHEMA, POSITION, USER_FIELDS
from streamtable.sources.tables import Table, TableSpec

AUDIT = TableSpec(
    {**MESSAGE_SCHEMA, "bad_fields": "string", "status": "string"},
    key=POSITION,
    partition_by=("status",),
)


def audit_messages(audit_table: Table, messages: DataFrame) -> None:
    """Validate messages in a single pass and append the results, partitioned by status.

    Rejected messages keep their raw bytes so they can be repaired and republished.
    """
    raw_if_rejected = when(col("status") != "ok", col("msg_value"))
    audit_table.append(
        check_schema(messages, USER_FIELDS).withColumn("msg_value", raw_if_rejected)
    )
