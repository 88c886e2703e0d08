"""Keyed tables that support upserts."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from streamtable.operators.keyed import latest_per_key
from streamtable.schemas import Schema
from streamtable.sources.tables import (
    COMPACT_AFTER,
    WriteResult,
    BatchId,
    Partition,
    Table,
    TableSpec,
)


class KeyedTable(Table):
    """A merge-on-read table that returns the latest row for each key.

    Upserts are append-only, so their cost scales with the size of the change. Readers merge the
    versions of each key, and a partition is compacted after ``compact_after`` writes.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: TableSpec,
        compact_after: int = COMPACT_AFTER,
    ):
        super().__init__(spark, path, spec, compact_after=compact_after)

    def upsert(
        self,
        df: DataFrame,
        batch: BatchId | None = None,
        replacing: DataFrame | None = None,
    ) -> None:
        """Upsert one row per key. Rows in ``replacing`` are deleted unless their key is in ``df``."""
        changes_df = df.select(*self.spec.columns).withColumn("deleted", lit(False))
        if replacing is not None:
            changes_df = changes_df.unionByName(
                replacing.withColumn("deleted", lit(True))
            )
        self.apply(changes_df, batch)
        self.compact(self._compact_after)

    def apply(self, changes_df: DataFrame, batch: BatchId | None = None) -> WriteResult:
        """Apply upserts and deletes from change records that carry a ``deleted`` flag."""
        return self.append(
            self.clustered(changes_df) if self.spec.partition_by else changes_df, batch
        )

    def read_matching(
        self, lookup_df: DataFrame, partitions: Collection[Partition] | None = None
    ) -> DataFrame:
        """Read the rows that match ``lookup_df``, whose columns must be immutable for each key."""
        stored_df = self._scan(self._folders(partitions))
        return self._visible(
            stored_df.join(lookup_df.distinct(), lookup_df.columns, "left_semi")
        )

    @property
    def _stored_columns(self) -> Schema:
        return {**self.spec.columns, "deleted": "boolean"}

    def _merged(self, stored_df: DataFrame) -> DataFrame:
        # Within a single write, an upsert takes precedence over a tombstone for the same key.
        return latest_per_key(stored_df, self.spec.key, ["load", ~col("deleted")])

    def _visible(self, stored_df: DataFrame) -> DataFrame:
        return (
            self._merged(stored_df).filter(~col("deleted")).select(*self.spec.columns)
        )

    def _write(self, df: DataFrame) -> list[str]:
        changes_df = (
            df if "deleted" in df.columns else df.withColumn("deleted", lit(False))
        )
        return super()._write(changes_df)
