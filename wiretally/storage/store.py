"""A transactional store of Parquet tables with atomic multi-table commits.

Adding traffic to totals is not idempotent, so the totals and the record of what they include must
be committed atomically. A transaction therefore only ever writes new folders, and then publishes
a versioned manifest that lists the folders of each table:

    <root>/manifests/0000000007.json
    <root>/tables/totals/write=v7-<unique>/part-*.parquet

Readers use the latest manifest, so files left by a failed run are never visible. Rows are merged
on write, so a read is a plain scan. A store supports one writer at a time.
"""

import json
from collections import Counter
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, expr

from wiretally.schemas import conform_to_schema
from wiretally.storage.buckets import default_buckets, scan_bucketed, write_bucketed
from wiretally.storage.filesystem import FileSystem, escape_glob
from wiretally.storage.scratch import ScratchTable

# Appended folders are compacted into one above this threshold, to keep manifests small.
_MAX_FOLDERS = 100


class MergeFunction(Protocol):
    """A callable that merges `stored` and `new` rows into one row per key."""

    def __call__(self, stored: DataFrame, new: DataFrame) -> DataFrame: ...


@dataclass(frozen=True)
class Table:
    """A table definition. A table may be partitioned or bucketed, but not both."""

    name: str
    schema: str
    # SQL expression for the date or integer partition key. Partitions are read and rewritten
    # independently.
    partition_by: str | None = None
    # Bucketing columns. Joins on this key do not shuffle the table.
    bucket_by: Sequence[str] = ()


@dataclass(frozen=True)
class Part:
    """A manifest entry for one data folder of a table, relative to the store root."""

    folder: str
    partition: str | None = None
    buckets: int | None = None


@dataclass(frozen=True)
class AppendResult:
    """A scan of the appended rows and the partitions they were written to."""

    rows: DataFrame
    partitions: list[str]


class ConcurrentWriteError(RuntimeError):
    """Another writer committed first. No changes were committed, so the job is safe to retry."""


class Store:
    """The tables stored under `root`. A table that has never been written reads as empty."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.files = FileSystem(spark, root)
        self.root = self.files.absolute(root)

    def snapshot(self) -> "Snapshot":
        """Return a snapshot of the latest committed version."""
        return Snapshot(self, self._newest_version())

    def read(self, table: Table) -> DataFrame:
        return self.snapshot().read(table)

    def begin(self) -> "Transaction":
        """Begin a transaction on the latest version. Use `transaction` to also commit it."""
        return Transaction(self, self._newest_version())

    @contextmanager
    def transaction(self) -> Iterator["Transaction"]:
        """Commit the block's changes atomically on success, or discard them if it raises."""
        transaction = self.begin()
        initial_manifest = transaction.manifest()
        yield transaction
        if transaction.manifest() == initial_manifest:
            return
        try:
            self.files.publish_text(
                self.manifest_path(transaction.run), transaction.manifest()
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.root} was changed by another writer"
            ) from error

    def obsolete_folders(self) -> list[str]:
        """List the folders of superseded and failed runs, for a retention job to delete.

        The store never deletes them itself, since a reader of an older snapshot may need them.
        Call this only while no writer is running, because uncommitted folders are listed too.
        """
        live = {
            part.folder for parts in self.snapshot().parts.values() for part in parts
        }
        live_parents = {folder.rpartition("/")[0] for folder in live}
        obsolete = []
        for table in self.files.names(f"{self.root}/tables"):
            write_dirs = self.files.names(f"{self.root}/tables/{table}")
            for write_dir in (
                name for name in write_dirs if name.startswith("write=v")
            ):
                folder = f"tables/{table}/{write_dir}"
                folders = (
                    self.partition_folders(folder)
                    if folder in live_parents
                    else [folder]
                )
                obsolete += [
                    f"{self.root}/{path}" for path in folders if path not in live
                ]
        return obsolete

    def partition_folders(self, folder: str) -> list[str]:
        names = self.files.names(f"{self.root}/{folder}")
        return [f"{folder}/{name}" for name in names if name.startswith("partition=")]

    def manifest_path(self, version: int) -> str:
        return f"{self.root}/manifests/{version:010d}.json"

    def _newest_version(self) -> int:
        """Find the latest version by exponential search.

        Versions are contiguous, so there is no need to list years of manifests.
        """
        latest, step = 0, 1
        while step:
            if self.files.exists(self.manifest_path(latest + step)):
                latest, step = latest + step, step * 2
            else:
                step //= 2
        return latest


class Snapshot:
    """A consistent view of all tables at one version. Version 0 is the empty store."""

    def __init__(self, store: Store, version: int):
        self.store = store
        self.version = version
        path = store.manifest_path(version)
        manifest = json.loads(store.files.read_text(path)) if version else {}
        self.parts: dict[str, list[Part]] = {
            name: [Part(**part) for part in parts]
            for name, parts in manifest.get("tables", {}).items()
        }
        # The last committed micro-batch ID of each stream.
        self.batches: dict[str, int] = manifest.get("batches", {})

    def read(
        self, table: Table, partitions: Collection[object] | None = None
    ) -> DataFrame:
        """Read `table`, optionally pruned to the given `partitions`."""
        parts = self.parts.get(table.name, [])
        if partitions is not None:
            selected_partitions = set(map(str, partitions))
            parts = [part for part in parts if part.partition in selected_partitions]
        return self._scan(table, parts)

    def read_by_key(self, table: Table) -> DataFrame:
        """Read a bucketed `table` so that a join on its bucket key does not shuffle it."""
        if not (parts := self.parts.get(table.name)):
            return self.read(table)
        store = self.store
        write_dirs = ",".join(part.folder.rpartition("/")[2] for part in parts)
        pattern = f"{escape_glob(store.root)}/tables/{table.name}/{{{write_dirs}}}"
        return scan_bucketed(
            store.spark, pattern, table.schema, table.bucket_by, parts[0].buckets
        )

    def partitions(self, table: Table) -> list[str]:
        return sorted({part.partition for part in self.parts.get(table.name, [])})

    def _scan(self, table: Table, parts: list[Part]) -> DataFrame:
        paths = [escape_glob(f"{self.store.root}/{part.folder}") for part in parts]
        if paths:
            return self.store.spark.read.schema(table.schema).parquet(*paths)
        return conform_to_schema(self.store.spark.range(0), table.schema).limit(0)


class Transaction(Snapshot):
    """A snapshot with uncommitted changes that are not visible to other readers."""

    @property
    def run(self) -> int:
        """The version that committing this transaction will create."""
        return self.version + 1

    def replace(self, table: Table, rows: DataFrame) -> None:
        """Overwrite `table` with `rows`."""
        self.parts[table.name] = self._write(table, rows)

    def replace_partitions(
        self, table: Table, partitions: Collection[object], rows: DataFrame
    ) -> None:
        """Overwrite the given `partitions` of `table` with `rows`."""
        replaced = set(map(str, partitions))
        retained = [
            part
            for part in self.parts.get(table.name, [])
            if part.partition not in replaced
        ]
        self.parts[table.name] = retained + self._write(table, rows)

    def upsert(self, table: Table, rows: DataFrame, merge: MergeFunction) -> list[str]:
        """Merge `rows`, which must be unique by key, into `table`; return the rewritten partitions.

        Any merge error, such as an overflowing sum, is raised before the commit.
        """
        if table.partition_by:
            staged = ScratchTable(rows, touched=collect_set(expr(table.partition_by)))
            affected = sorted(map(str, staged.metrics["touched"]))
            self.replace_partitions(
                table, affected, merge(self.read(table, affected), staged.rows)
            )
            staged.drop()
            return affected
        if table.bucket_by and (parts := self.parts.get(table.name)):
            merged = merge(self.read_by_key(table), rows)
            # The join output already has one task per bucket. Stored rows are reshuffled only when
            # the session now uses more partitions than the table has buckets.
            buckets = max(parts[0].buckets, default_buckets(self.store.spark))
            self.parts[table.name] = self._write(
                table, merged, buckets, buckets > parts[0].buckets
            )
        else:
            self.replace(table, merge(self.read(table), rows))
        return []

    def append(
        self, table: Table, rows: DataFrame, shuffle: bool = True
    ) -> AppendResult:
        """Append `rows` to `table` without merging.

        With `shuffle=False`, each task writes its own rows directly, which suits data that is
        already clustered by partition or bucket.
        """
        existing = self.parts.get(table.name, [])
        added = self._write(
            table, rows, existing[0].buckets if existing else None, shuffle
        )
        parts = existing + added
        folder_counts = Counter(part.partition for part in parts)
        if to_compact := [
            part for part in parts if folder_counts[part.partition] > _MAX_FOLDERS
        ]:
            parts = [
                part for part in parts if folder_counts[part.partition] <= _MAX_FOLDERS
            ]
            parts += self._write(table, self._scan(table, to_compact))
        self.parts[table.name] = parts
        affected = [part.partition for part in added if part.partition]
        return AppendResult(self._scan(table, added), affected)

    def manifest(self) -> str:
        tables = {
            name: [asdict(part) for part in parts] for name, parts in self.parts.items()
        }
        return json.dumps({"tables": tables, "batches": self.batches})

    def _write(
        self,
        table: Table,
        rows: DataFrame,
        buckets: int | None = None,
        shuffle: bool = True,
    ) -> list[Part]:
        store = self.store
        target = store.files.new_folder(
            f"{store.root}/tables/{table.name}", f"write=v{self.run}"
        )
        folder = f"tables/{table.name}/{target.name}"
        rows = conform_to_schema(rows, table.schema)
        if table.bucket_by:
            buckets = buckets or default_buckets(store.spark)
            output = rows.repartition(buckets, *table.bucket_by) if shuffle else rows
            write_bucketed(output, target.path, table.bucket_by, buckets)
            return [Part(folder, buckets=buckets)]
        if table.partition_by:
            # Partition on an extra column so that the files keep the full schema and folders from
            # different runs can be read in a single scan.
            with_partition = rows.withColumn("partition", expr(table.partition_by))
            output = (
                with_partition.hint("rebalance", "partition")
                if shuffle
                else with_partition
            )
            output.write.partitionBy("partition").parquet(target.path)
            return [
                Part(path, path.rpartition("=")[2])
                for path in store.partition_folders(folder)
            ]
        rows.write.parquet(target.path)
        return [Part(folder)]
