"""Partitioned Parquet tables with atomic, idempotent writes.

Spark's Parquet writer can leave partial output, duplicates replayed micro-batches, and overwrites
a partition by deleting it first. To avoid this, every write goes to a new ``load=...`` folder and
is then committed by a small manifest file that lists the table's current folders::

    users/load=0000000001-5c1f.../year=2024/month=02/day=21/part-....parquet
    users/_manifest/0000000001.json

A job that fails before committing leaves the table unchanged, and readers keep the snapshot they
started with. A table supports one writer at a time: a write fails on a concurrent modification.
"""

from collections import defaultdict
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, substring_index

from streamtable.operators.joins import can_broadcast
from streamtable.schemas import Schema, to_ddl
from streamtable.session import WRITE_SETTINGS, preferring
from streamtable.sources.catalog import CatalogEntry
from streamtable.sources.files import Folder
from streamtable.sources.manifests import Manifest, ManifestLog

# The values of a table's partition columns, as strings.
Partition = tuple[str | None, ...]

Properties = dict[str, int]

# A partition is compacted once it spans this many load folders.
COMPACT_AFTER = 24

# Compaction skips a folder larger than this multiple of the total size of all newer folders.
_SETTLED_RATIO = 2

# Even a few rows can produce many files, so avoid coalescing the write into a single task.
_PARTITIONED_WRITE_SETTINGS = {
    **WRITE_SETTINGS,
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}

# Caps file listing parallelism; Spark would otherwise launch one task per folder.
_LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# Maximum number of table versions per micro-batch when processing a backlog.
_VERSIONS_PER_BATCH = 1000

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, key columns and partition columns."""

    columns: Schema
    key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()


class BatchId(NamedTuple):
    """A writer and its increasing batch number. A table commits each batch only once."""

    writer: str
    number: int


@dataclass(frozen=True)
class WriteResult:
    """The partitions and rows added by a write. Reading the rows back truncates their lineage."""

    partitions: set[Partition]
    read: Callable[[], DataFrame]


class Table:
    """A table at ``path``, created if missing and registered in the catalog if given ``sql_name``.

    Appends auto-compact partitions at about ``compact_after`` folders; None disables this.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: TableSpec,
        sql_name: str | None = None,
        compact_after: int | None = COMPACT_AFTER,
    ):
        self.spark = spark
        self.spec = spec
        self._compact_after = compact_after
        self._root = Folder(spark, path)
        self.path = self._root.path
        layout = f"({to_ddl(self._stored_columns)}) by ({', '.join(spec.partition_by)})"
        self._manifests = ManifestLog(self._root, layout)
        self._catalog_entry = None
        if sql_name:
            self._catalog_entry = CatalogEntry(
                spark,
                sql_name,
                self.path,
                self._scanned_columns,
                ("load", *spec.partition_by),
            )
            self._catalog_entry.set_folders(self._folders(None))

    @property
    def version(self) -> int:
        """The current table version, equal to the number of committed writes."""
        return self._manifests.latest().version

    @property
    def properties(self) -> Properties:
        """Table properties that writers committed along with their data."""
        return self._manifests.latest().properties

    def last_batch(self, writer_id: str) -> int | None:
        """Return the last batch number committed by ``writer_id``, if any."""
        return self._manifests.latest().batches.get(writer_id, {}).get("number")

    def holds(self, batch: BatchId | None) -> bool:
        """Return whether ``batch`` has already been committed."""
        last_committed = self.last_batch(batch.writer) if batch else None
        return last_committed is not None and batch.number <= last_committed

    def partitions(self) -> set[Partition]:
        """Return the partitions that contain data files."""
        return {_parse_partition(folder) for folder in self._manifests.latest().folders}

    def partitions_between(self, start: Partition, end: Partition) -> set[Partition]:
        """Return the existing partitions from ``start`` to ``end``, inclusive."""
        return {
            partition for partition in self.partitions() if start <= partition <= end
        }

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        """Return the existing partitions that match the partition values in ``df``."""
        existing = self.partitions()
        if not existing or not self.spec.partition_by:
            return existing
        partitions_df = df.select(
            *[col(name).cast("string") for name in self.spec.partition_by]
        )
        return existing & {tuple(row) for row in partitions_df.distinct().collect()}

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the table. With ``partitions``, all others are pruned before file listing."""
        return self._visible(self._scan(self._folders(partitions)))

    def read_between(self, start: Partition, end: Partition) -> DataFrame:
        """Read the partitions from ``start`` to ``end``, inclusive."""
        return self.read(self.partitions_between(start, end))

    def read_with_version(self) -> DataFrame:
        """Read every stored row with the table ``version`` that added or last rewrote it."""
        version = substring_index("load", "-", 1).cast("bigint")
        return (
            self._scan(self._folders(None)).withColumn("version", version).drop("load")
        )

    def read_since(self, version: int) -> DataFrame:
        """Read the stored rows added or rewritten at or after ``version``."""
        folders = [
            name for name in self._folders(None) if name >= _format_load_prefix(version)
        ]
        return self._scan(folders).drop("load")

    def stream_versions(self) -> DataFrame:
        """Return a stream that emits one row for each table ``version`` as it is committed."""
        options = {
            "pathGlobFilter": "*.json",
            "maxFilesPerTrigger": _VERSIONS_PER_BATCH,
        }
        reader = self.spark.readStream.schema("version bigint").options(**options)
        return reader.json(f"{self.path}/_manifest")

    def last_added(self, writer_id: str) -> WriteResult:
        """Return the result of the last batch committed by ``writer_id``."""
        return self._added(self._manifests.latest().batches[writer_id]["folders"])

    def append(
        self,
        df: DataFrame,
        batch: BatchId | None = None,
        properties_fn: Callable[[WriteResult], Properties] | None = None,
    ) -> WriteResult:
        """Append ``df`` without a shuffle, setting any derived properties in the same commit.

        Replaying a writer's last ``batch`` writes nothing and returns the original result.
        """
        if self.holds(batch):
            return self.last_added(batch.writer)
        if self._compact_after:
            self.compact(self._compact_after)
        manifest = self._manifests.latest()
        folders = self._write(df)
        result = self._added(folders)
        self._publish(
            manifest,
            folders,
            batch=batch,
            properties=properties_fn and properties_fn(result),
        )
        return result

    def append_new(self, df: DataFrame, batch: BatchId | None = None) -> WriteResult:
        """Deduplicate ``df`` by key and append the rows whose key is not already in the table."""
        if not self.holds(batch):
            key_cols = list(self.spec.key)
            new_df = df.dropDuplicates(key_cols).join(
                self._keys_near(df), key_cols, "left_anti"
            )
            df = self.clustered(new_df) if self.spec.partition_by else new_df
        return self.append(df, batch)

    def lacking(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose key is not in the table."""
        return df.join(self._keys_near(df), list(self.spec.key), "left_anti")

    def rewrite(
        self,
        transform_fn: Callable[[DataFrame], DataFrame],
        partitions: Collection[Partition] | None = None,
        batch: BatchId | None = None,
    ) -> None:
        """Atomically overwrite ``partitions`` (default: all) with ``transform_fn`` of their rows.

        Files in other partitions are left untouched.
        """
        if not self.holds(batch):
            manifest = self._manifests.latest()
            old_folders = self._folders(partitions)
            new_folders = self._write(
                transform_fn(self._visible(self._scan(old_folders)))
            )
            self._publish(manifest, new_folders, retired=old_folders, batch=batch)

    def compact(self, min_folders: int = 2) -> None:
        """Compact the recent load folders of each partition that has at least ``min_folders``.

        Compaction is size-tiered: large, older folders are skipped until newer ones reach a similar
        total size, so each row is rewritten a logarithmic number of times. Folders retired by an
        earlier compaction are reclaimed first; those retired now are kept for active readers.
        """
        manifest = self._manifests.latest()
        partition_folders = defaultdict(list)
        for folder in manifest.folders:
            partition_folders[_parse_partition(folder)].append(folder)
        fragmented = [
            folders
            for folders in partition_folders.values()
            if len(folders) >= min_folders
        ]
        if to_compact := [
            folder for folders in fragmented for folder in self._unsettled(folders)
        ]:
            self.reclaim()
            merge = (
                self._visible
                if len(to_compact) == sum(map(len, fragmented))
                else self._merged
            )
            self._publish(
                manifest,
                self._write(self.clustered(merge(self._scan(to_compact)))),
                retired=to_compact,
            )

    def clustered(self, df: DataFrame) -> DataFrame:
        """Rebalance by the partition columns to avoid small files; Spark splits skewed partitions."""
        return df.hint("rebalance", *self.spec.partition_by)

    def retired_folders(self) -> list[str]:
        """Return the folders superseded by a rewrite that still exist under ``path``."""
        return [
            folder
            for folder in self._manifests.latest().retired
            if self._root.exists(folder)
        ]

    def reclaim(self) -> list[str]:
        """Delete the retired folders written by this instance and return the paths of the rest.

        Files from other runs are never deleted here; that cleanup is left to the storage owner.
        """
        for folder in self._manifests.latest().retired:
            self._root.remove_if_own(folder)
        return [f"{self.path}/{folder}" for folder in self.retired_folders()]

    @property
    def _stored_columns(self) -> Schema:
        return self.spec.columns

    @property
    def _scanned_columns(self) -> Schema:
        return {**self._stored_columns, "load": "string"}

    def _merged(self, stored_df: DataFrame) -> DataFrame:
        """Merge a partition's most recent writes into stored rows that can replace them."""
        return stored_df.drop("load")

    def _visible(self, stored_df: DataFrame) -> DataFrame:
        """Merge all of a partition's writes into the rows visible to readers."""
        return self._merged(stored_df)

    def _unsettled(self, folders_oldest_first: list[str]) -> list[str]:
        sizes = [self._root.size(folder) for folder in folders_oldest_first]
        for start, size in enumerate(sizes):
            if size <= _SETTLED_RATIO * sum(sizes[start + 1 :]):
                return folders_oldest_first[start:]
        return []

    def _added(self, folders: Sequence[str]) -> WriteResult:
        return WriteResult(
            set(map(_parse_partition, folders)),
            lambda: self._scan(folders).drop("load"),
        )

    def _keys_near(self, df: DataFrame) -> DataFrame:
        """Return stored keys, including every key of ``df`` that is already in the table.

        Duplicates share a partition with the original row, so other partitions are pruned. Small
        inputs are broadcast to filter the stored keys during the scan, which avoids a shuffle.
        """
        key_cols = list(self.spec.key)
        partitions = self.partitions_of(df)
        stored_keys = self.read(partitions).select(*key_cols)
        incoming_keys = df.select(*key_cols)
        if partitions and can_broadcast(incoming_keys):
            return stored_keys.join(broadcast(incoming_keys), key_cols, "left_semi")
        return stored_keys

    def _folders(self, partitions: Collection[Partition] | None) -> list[str]:
        return [
            folder
            for folder in self._manifests.latest().folders
            if partitions is None or _parse_partition(folder) in partitions
        ]

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        schema = self._scanned_columns
        if not folders:
            null_exprs = [
                f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in schema.items()
            ]
            return self.spark.range(0).filter("false").selectExpr(*null_exprs)
        reader = self.spark.read.schema(to_ddl(schema)).option("basePath", self.path)
        parallelism = self.spark.sparkContext.defaultParallelism
        with preferring(self.spark, {_LISTING_TASKS_SETTING: str(parallelism)}):
            return reader.parquet(
                *[f"{self.path}/{folder}" for folder in folders]
            ).select(*schema)

    def _write(self, df: DataFrame) -> list[str]:
        load_folder = self._root.new_subfolder(_format_load_prefix(self.version + 1))
        cast_exprs = [
            f"CAST(`{name}` AS {dtype}) AS `{name}`"
            for name, dtype in self._stored_columns.items()
        ]
        writer = df.selectExpr(*cast_exprs).write.partitionBy(*self.spec.partition_by)
        settings = (
            _PARTITIONED_WRITE_SETTINGS if self.spec.partition_by else WRITE_SETTINGS
        )
        with preferring(df.sparkSession, settings):
            writer.parquet(f"{self.path}/{load_folder}")
        return self._root.glob(
            "/".join([load_folder, *[f"{name}=*" for name in self.spec.partition_by]])
        )

    def _publish(
        self,
        base_manifest: Manifest,
        added: list[str],
        retired: Sequence[str] = (),
        batch: BatchId | None = None,
        properties: Properties | None = None,
    ) -> None:
        batch_entry = (
            {batch.writer: {"number": batch.number, "folders": added}} if batch else {}
        )
        new_manifest = replace(
            base_manifest,
            folders=sorted({*base_manifest.folders, *added} - set(retired)),
            retired=(
                [*self.retired_folders(), *retired]
                if retired
                else base_manifest.retired
            ),
            batches={**base_manifest.batches, **batch_entry},
            properties={**base_manifest.properties, **(properties or {})},
        )
        self._manifests.advance(new_manifest)
        if self._catalog_entry:
            self._catalog_entry.change_folders(added, retired)


def _format_load_prefix(version: int) -> str:
    return f"load={version:010d}-"


def _parse_partition(folder: str) -> Partition:
    values = [unquote(segment.partition("=")[2]) for segment in folder.split("/")[1:]]
    return tuple(None if value == _NULL_PARTITION else value for value in values)
