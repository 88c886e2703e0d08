"""Insert records with any schema into a user table, matching columns by name."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from streamtable.operators.records import all_not_null, conform_to_schema, stamp
from streamtable.schemas import DATE_PARTS, INGEST_COLUMNS, USER_FIELDS, string_columns
from streamtable.sources.namespaces import Namespace
from streamtable.sources.tables import TableSpec

_SOURCE_COLUMNS = {"source_table": "string", "source_id": "bigint"}
_COLUMNS = {**_SOURCE_COLUMNS, **string_columns(USER_FIELDS), **INGEST_COLUMNS}
_USERS_SPEC = TableSpec(
    _COLUMNS, key=("created_at", *_SOURCE_COLUMNS), partition_by=DATE_PARTS
)


class BulkInsert:
    """Loads ``users``. Rows have no message offset, so the key includes their source table and ID.

    Rows with a null key column are written to ``rejected``.
    """

    def __init__(self, namespace: Namespace):
        self.users = namespace.table("inserted_users", _USERS_SPEC)
        self.rejected = namespace.table("rejected_users", TableSpec(_COLUMNS))

    def insert(
        self, df: DataFrame, source: str, id_col: str, created_at_col: str
    ) -> DataFrame:
        """Append ``df`` and return the rejected rows. Missing columns are filled with null."""
        with_source_df = df.withColumns(
            {"source_table": lit(source), "source_id": col(id_col)}
        )
        conformed_df = conform_to_schema(
            stamp(with_source_df, col(created_at_col)), _COLUMNS
        )
        has_key = all_not_null(_USERS_SPEC.key)
        rejected = self.rejected.append(conformed_df.filter(~has_key))
        self.users.append(self.users.clustered(conformed_df.filter(has_key)))
        return rejected.read()
