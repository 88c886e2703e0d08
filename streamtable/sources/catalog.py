"""Spark catalog registration, which exposes stored data to SQL users and dashboards."""

from collections.abc import Collection, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from streamtable.schemas import Schema, to_ddl
from streamtable.sources.files import Folder


def ensure_namespace(spark: SparkSession, table_name: str, table_path: str) -> None:
    """Create the database of a qualified table name, if absent, in the table's parent folder."""
    database = table_name.rpartition(".")[0]
    if database:
        location = _quote_literal(table_path.rstrip("/").rpartition("/")[0])
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} LOCATION {location}"
        )


def create_table_as(spark: SparkSession, name: str, query: str, path: str) -> DataFrame:
    """Save the full result of ``query`` as a new table at ``path`` and read it back by name.

    Raises if the table or the path already exists.
    """
    if Folder(spark, path).exists():
        raise FileExistsError(path)
    ensure_namespace(spark, name, path)
    spark.sql(query).write.format("parquet").option("path", path).saveAsTable(
        _quote_identifier(name)
    )
    return spark.table(_quote_identifier(name))


class CatalogEntry:
    """An external table over selected partitions of ``path``, created with its database if absent.

    Because the table is external, dropping a partition does not delete its files.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        path: str,
        schema: Schema,
        partition_by: Sequence[str],
    ):
        self._spark = spark
        self._name = _quote_identifier(name)
        ensure_namespace(spark, name, path)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._name} ({to_ddl(schema)}) USING parquet "
            f"PARTITIONED BY ({', '.join(map(_quote_identifier, partition_by))}) LOCATION {_quote_literal(path)} "
            f"TBLPROPERTIES ('streamtable.path' = {_quote_literal(path)})"
        )
        if (
            spark.sql(f"SHOW TBLPROPERTIES {self._name} ('streamtable.path')")
            .first()
            .value
            != path
        ):
            raise ValueError(f"the catalog has another table named {name}")

    def set_folders(self, partitions: Collection[str]) -> None:
        """Sync the table's partitions to exactly the given ``column=value/...`` paths."""
        existing = {
            row[0] for row in self._spark.sql(f"SHOW PARTITIONS {self._name}").collect()
        }
        self.change_folders(set(partitions) - existing, existing - set(partitions))

    def change_folders(self, to_add: Collection[str], to_drop: Collection[str]) -> None:
        """Add and drop the given partitions without listing the existing ones."""
        if to_add:
            clauses = " ".join(map(_build_partition_clause, to_add))
            self._spark.sql(f"ALTER TABLE {self._name} ADD IF NOT EXISTS {clauses}")
        if to_drop:
            clauses = ", ".join(map(_build_partition_clause, to_drop))
            self._spark.sql(f"ALTER TABLE {self._name} DROP IF EXISTS {clauses}")


def _build_partition_clause(folder: str) -> str:
    pairs = [segment.split("=", 1) for segment in folder.split("/")]
    assignments = [
        f"{_quote_identifier(name)} = {_quote_literal(unquote(value))}"
        for name, value in pairs
    ]
    return f"PARTITION ({', '.join(assignments)})"


def _quote_identifier(name: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
