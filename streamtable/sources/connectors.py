"""Connectors for Kafka topics, Cassandra tables and a file-based substitute for Cassandra.

Kafka and Cassandra require their Spark connectors on the classpath.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import timedelta
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, current_timestamp, lit, pmod

from streamtable.functions.payloads import encode_object
from streamtable.operators.keyed import latest_per_key
from streamtable.operators.records import conform_to_schema
from streamtable.schemas import MESSAGE_SCHEMA, to_ddl
from streamtable.session import preferring
from streamtable.sources.files import Folder
from streamtable.sources.tables import BatchId, Partition, TableSpec

# Maps each message column to its name in Spark's Kafka source.
_KAFKA_COLUMNS = {
    "msg_offset": "offset",
    "msg_partition": "partition",
    "topic": "topic",
    "msg_key": "key",
    "msg_value": "value",
    "msg_timestamp": "timestamp",
    "timestamp_type": "timestampType",
}

_CASSANDRA_CATALOG = {
    "spark.sql.catalog.cassandra": "com.datastax.spark.connector.datasource.CassandraCatalog"
}


def from_kafka_rows(df: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to ``MESSAGE_SCHEMA``."""
    return df.select(
        *[
            col(_KAFKA_COLUMNS[name]).cast(dtype).alias(name)
            for name, dtype in MESSAGE_SCHEMA.items()
        ]
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic with the same read and write interface as ``FolderTopic``.

    ``options`` are passed to the connector, e.g. ``maxOffsetsPerTrigger`` or security settings.
    """

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self) -> DataFrame:
        """Read all retained messages."""
        return from_kafka_rows(
            self.spark.read.load(format="kafka", **self._read_options())
        )

    def read_stream(self) -> DataFrame:
        """Stream messages from the earliest offset, unless resuming from a checkpoint."""
        return from_kafka_rows(
            self.spark.readStream.load(format="kafka", **self._read_options())
        )

    def publish(
        self,
        records: DataFrame,
        fields: Sequence[str],
        order_by: str,
        batch: BatchId | None = None,
    ) -> None:
        """Publish each record as an unkeyed JSON message; raise unless all are acknowledged.

        Not idempotent: the broker cannot detect a replayed ``batch``, so it is sent again.
        """
        payloads = records.sortWithinPartitions(order_by).select(
            encode_object(fields).alias("value")
        )
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }
        payloads.write.save(format="kafka", mode="append", **options)

    def _read_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            # Splits the offset range of a large partition over several tasks.
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
            **self.options,
        }


@dataclass(frozen=True)
class ConnectorTable:
    """An existing table in a store that upserts by key, making batch replays idempotent.

    If ``buckets`` is set, an extra ``bucket`` column spreads each logical partition across that
    many physical partitions.
    """

    spark: SparkSession
    data_source: str
    spec: TableSpec
    options: Mapping[str, str]
    buckets: int = 0

    def append(self, df: DataFrame, batch: BatchId | None = None) -> None:
        """Conform ``df`` to the table schema and upsert it."""
        df = conform_to_schema(df, self.spec.columns)
        if self.buckets:
            df = df.withColumn(
                "bucket", pmod(F.hash(*self.spec.key), lit(self.buckets))
            )
        self._save(df)

    def append_new(self, df: DataFrame, batch: BatchId | None = None) -> None:
        """Deduplicate ``df`` by key and upsert it. Rewriting an identical row has no effect."""
        self.append(df.dropDuplicates(list(self.spec.key)), batch)

    def read(self) -> DataFrame:
        """Read all rows in the table."""
        df = self._load()
        if self.buckets:
            # Partition pruning requires a filter on every column of the partition key.
            df = df.filter(col("bucket").isin(list(range(self.buckets))))
        return df.select(*self.spec.columns)

    def read_between(self, lower: Partition, upper: Partition) -> DataFrame:
        """Read the partitions from ``lower`` to ``upper``, inclusive."""
        df = self.read()
        partition_cols = self.spec.partition_by
        for name, value, _ in takewhile(
            lambda part: part[1] == part[2], zip(partition_cols, lower, upper)
        ):
            df = df.filter(col(name) == value)
        partition_values = array(*[col(name).cast("string") for name in partition_cols])
        return df.filter(partition_values.between(lit(list(lower)), lit(list(upper))))

    def _save(self, df: DataFrame) -> None:
        df.write.save(format=self.data_source, mode="append", **self.options)

    def _load(self) -> DataFrame:
        return self.spark.read.load(format=self.data_source, **self.options)


@dataclass(frozen=True)
class CassandraStore:
    """A Cassandra keyspace on the hosts configured in ``spark.cassandra.connection.host``.

    When a table's key starts with the date, each day is spread across ``buckets`` partitions.
    The bucket count must not change for an existing table.
    """

    keyspace: str
    replicas: int = 1
    buckets: int = 256

    @property
    def address(self) -> str:
        """The identifier of this store."""
        return f"cassandra:{self.keyspace}"

    def table(
        self,
        spark: SparkSession,
        name: str,
        spec: TableSpec,
        ttl: timedelta | None = None,
    ) -> ConnectorTable:
        """Return the table, creating it and its keyspace if absent. Rows expire after ``ttl``."""
        full_name = f"{self.keyspace}.{name}"
        if not re.fullmatch(r"\w+\.\w+", full_name):
            raise ValueError(f"{full_name!r} is not of the form keyspace.table")
        definition = f"({to_ddl(spec.columns)}) USING cassandra PARTITIONED BY ({', '.join(spec.key)})"
        buckets = self.buckets if set() < set(spec.partition_by) < set(spec.key) else 0
        if buckets:
            clustering_key = ",".join(
                f"{c}.asc" for c in spec.key if c not in spec.partition_by
            )
            definition = (
                f"({to_ddl(spec.columns)}, bucket int) USING cassandra "
                f"PARTITIONED BY ({', '.join(spec.partition_by)}, bucket) "
                f"TBLPROPERTIES (clustering_key = '{clustering_key}')"
            )
        with preferring(spark, _CASSANDRA_CATALOG):
            spark.sql(
                f"CREATE DATABASE IF NOT EXISTS cassandra.{self.keyspace} WITH DBPROPERTIES "
                f"(class = 'SimpleStrategy', replication_factor = '{self.replicas}')"
            )
            spark.sql(f"CREATE TABLE IF NOT EXISTS cassandra.{full_name} {definition}")
        options = {"keyspace": self.keyspace, "table": name}
        if ttl:
            options["ttl"] = str(int(ttl.total_seconds()))
        return ConnectorTable(
            spark, "org.apache.spark.sql.cassandra", spec, options, buckets
        )


@dataclass(frozen=True)
class FolderStore:
    """A substitute for an external store, backed by Parquet folders under ``address``."""

    address: str

    def table(
        self,
        spark: SparkSession,
        name: str,
        spec: TableSpec,
        ttl: timedelta | None = None,
    ) -> ConnectorTable:
        """Get or create the table. ``ttl`` is not enforced, so readers must skip expired rows."""
        folder = Folder(spark, f"{self.address}/{name}")
        ddl = to_ddl(spec.columns)
        if (
            not folder.create_text("_layout", ddl)
            and folder.read_text("_layout") != ddl
        ):
            raise ValueError(f"{folder.path} holds a table of another layout")
        return _FolderTable(spark, "parquet", spec, {"path": folder.path})


class _FolderTable(ConnectorTable):
    """A merge-on-read table: storage is append-only, so reads select the latest write per key."""

    def _save(self, df: DataFrame) -> None:
        writer = df.withColumn("stored_at", current_timestamp()).write.mode("append")
        writer.partitionBy(*self.spec.partition_by).save(
            format=self.data_source, **self.options
        )

    def _load(self) -> DataFrame:
        schema = to_ddl({**self.spec.columns, "stored_at": "timestamp"})
        writes = self.spark.read.load(
            format=self.data_source, schema=schema, **self.options
        )
        return latest_per_key(writes, self.spec.key, ["stored_at"])


Store = CassandraStore | FolderStore
