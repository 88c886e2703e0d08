"""A namespace is the root folder for one deployment's tables, topics and checkpoints."""

import re
from dataclasses import dataclass

from pyspark.sql import SparkSession

from streamtable.session import make_unique_path
from streamtable.sources.keyed_tables import KeyedTable
from streamtable.sources.tables import Table, TableSpec
from streamtable.sources.topics import NUM_PARTITIONS, FolderTopic


@dataclass(frozen=True)
class Namespace:
    """Opens tables and topics under ``path`` by name, creating them if they do not exist."""

    spark: SparkSession
    path: str

    @classmethod
    def fresh(cls, spark: SparkSession, label: str) -> "Namespace":
        """Create an empty namespace in the session's shared folder."""
        return cls(spark, make_unique_path(spark, label))

    @classmethod
    def at(cls, spark: SparkSession, path: str | None, label: str) -> "Namespace":
        """Return the namespace at ``path``, or a new one if no path is given."""
        return cls(spark, path) if path else cls.fresh(spark, label)

    def location(self, name: str) -> str:
        """Return the storage path for ``name``."""
        return f"{self.path}/{name}"

    def sql_name(self, name: str) -> str:
        """Return the qualified table name, deriving the database from the namespace's folder name."""
        database = re.sub(
            r"[^A-Za-z0-9]", "_", self.path.rstrip("/").rpartition("/")[2]
        )
        return f"{database}.{name}"

    def table(self, name: str, spec: TableSpec, in_catalog: bool = False) -> Table:
        """Open an append table. With ``in_catalog``, register it for SQL under its ``sql_name``."""
        sql_name = self.sql_name(name) if in_catalog else None
        return Table(self.spark, self.location(name), spec, sql_name)

    def keyed_table(self, name: str, spec: TableSpec) -> KeyedTable:
        """Open a table that supports upserts."""
        return KeyedTable(self.spark, self.location(name), spec)

    def topic(self, name: str, partitions: int = NUM_PARTITIONS) -> FolderTopic:
        """Open a file-backed topic."""
        return FolderTopic(self.spark, self.location(name), partitions)

    def checkpoint(self, name: str) -> str:
        """Return the checkpoint location for the stream ``name``."""
        return self.location(f"checkpoints/{name}")
