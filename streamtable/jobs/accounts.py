"""Load accounts while enforcing relational constraints: unique emails and maximum lengths."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, when

from streamtable.operators.joins import lookup_join
from streamtable.operators.keyed import earliest_per_key
from streamtable.operators.records import union_by_name
from streamtable.operators.validation import has_max_length, violates_any
from streamtable.schemas import ACCOUNT_SCHEMA, MAX_LENGTHS
from streamtable.session import materialize
from streamtable.sources.namespaces import Namespace
from streamtable.sources.tables import Table, TableSpec

_LOADED_SPEC = TableSpec(ACCOUNT_SCHEMA, key=("user_id",))
_REJECTED_SPEC = TableSpec(
    {**ACCOUNT_SCHEMA, "outcome": "string", "holder_id": "bigint"}, key=("user_id",)
)


class AccountLoader:
    """Writes each incoming account to ``loaded``, or to ``rejected`` with a rejection reason."""

    def __init__(self, namespace: Namespace):
        self.loaded = namespace.table("accounts", _LOADED_SPEC)
        self.rejected = namespace.table("rejected_accounts", _REJECTED_SPEC)

    def load(self, accounts_df: DataFrame, now: datetime) -> None:
        """Insert accounts as if row by row in ascending ``user_id`` order.

        Each email goes to the first valid account. Previously loaded or rejected IDs are skipped,
        so loads are idempotent and safe to retry. A null ``created_at`` defaults to ``now``.
        """
        incoming_df = accounts_df.withColumn(
            "created_at", coalesce("created_at", lit(now))
        )
        incoming_df = _anti_join(incoming_df, self.rejected, "user_id")
        is_too_long = violates_any(
            [has_max_length(name, limit) for name, limit in MAX_LENGTHS.items()]
        )

        valid_df = _anti_join(incoming_df, self.loaded, "user_id").filter(~is_too_long)
        deduplicated_df = earliest_per_key(
            valid_df.filter(isnotnull("email")), ["email"], ["user_id"]
        )
        self.loaded.append(
            union_by_name(
                [
                    _anti_join(deduplicated_df, self.loaded, "email"),
                    valid_df.filter(isnull("email")),
                ]
            )
        )

        email_owners_df = (
            self.loaded.read()
            .select("email", col("user_id").alias("holder_id"))
            .dropna()
        )
        rejected_df = lookup_join(
            materialize(_anti_join(incoming_df, self.loaded, "user_id")),
            email_owners_df,
            ["email"],
        )
        rejection_cols = {
            "outcome": when(is_too_long, "too_long").otherwise("duplicate_email"),
            "holder_id": when(~is_too_long, col("holder_id")),
        }
        self.rejected.append(rejected_df.withColumns(rejection_cols))

    def outcomes(self) -> DataFrame:
        """Return all processed accounts with ``outcome`` and, for duplicates, ``holder_id``."""
        loaded_df = self.loaded.read().withColumn("outcome", lit("loaded"))
        return union_by_name([loaded_df, self.rejected.read()])


def _anti_join(df: DataFrame, table: Table, join_key: str) -> DataFrame:
    return df.join(table.read().select(join_key), join_key, "left_anti")
