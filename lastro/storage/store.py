"""A Parquet table store with atomic multi-table commits.

Data is only ever written to new folders. A commit takes effect when its manifest, a small JSON file listing
the folders of every table, appears under `_commits`. A run interrupted before then leaves the last snapshot
intact. A store supports one writer at a time.

Two features keep the cost of a batch from growing with an append-only table. Partition pruning lets a reader load
only the folders of the partitions it requests. Tiered compaction merges a partition's folders of one generation into
a single folder of the next whenever eight have accumulated, so each row is rewritten only O(log n) times.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from lastro.schemas import MissingInputError
from lastro.session import run_concurrently, configure
from lastro.storage.buckets import read_bucketed, write_bucketed
from lastro.storage.files import Folder, FolderAllocator

_COMMITS_DIR = "_commits"
_PARTITION_COLUMN = "partition"
_FOLDERS_PER_COMPACTION = 8


@dataclass(frozen=True)
class Change:
    """The tables to replace or append to in one commit. Tables not listed are unchanged.

    The tables in `drop` and the partitions in `clear` are removed first. `partition_by` sets a table's SQL partition
    expression, which persists across commits and must yield a non-null value of letters, digits and hyphens.
    `bucket_by` sets the bucket key and count of a replaced, unpartitioned table, until that table is next written.
    """

    replace: Mapping[str, DataFrame] = field(default_factory=dict)
    append: Mapping[str, DataFrame] = field(default_factory=dict)
    drop: Collection[str] = ()
    clear: Mapping[str, Collection[object]] = field(default_factory=dict)
    partition_by: Mapping[str, str] = field(default_factory=dict)
    bucket_by: Mapping[str, tuple[str, int]] = field(default_factory=dict)


@dataclass(frozen=True)
class Snapshot:
    """The state of a store's tables as of one commit. Version 0 is the empty store."""

    spark: SparkSession
    root: str
    version: int = 0
    folders: Mapping[str, list[str]] = field(default_factory=dict)
    schemas: Mapping[str, dict] = field(default_factory=dict)
    notes: Mapping[str, object] = field(default_factory=dict)
    partition_by: Mapping[str, str] = field(default_factory=dict)
    bucket_by: Mapping[str, tuple[str, int]] = field(default_factory=dict)

    def __contains__(self, name: str) -> bool:
        return name in self.folders

    def table(self, name: str, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read a stored table, optionally pruned to `partitions`. Pruned folders are never listed."""
        self._require(name)
        folders, schema = self.folders[name], StructType.fromJson(self.schemas[name])
        if name in self.bucket_by:
            location = Folder(self.spark, self.root).location(folders[0])
            return read_bucketed(self.spark, location, schema, *self.bucket_by[name])
        if partitions is not None:
            selected_partitions = {None, *map(str, partitions)}
            folders = [
                folder
                for folder in folders
                if _parse_partition(folder) in selected_partitions
            ]
        return self.read_folders(folders, schema)

    def tables(self, *names: str) -> dict[str, DataFrame]:
        """Read tables into a dict keyed by name. If any are missing, raise an error listing all of them."""
        self._require(*names)
        return {name: self.table(name) for name in names}

    def read_folders(self, folders: Iterable[str], schema: StructType) -> DataFrame:
        """Read the given Parquet folders, relative to the store root."""
        return self.spark.read.schema(schema).parquet(
            *(f"{self.root}/{folder}" for folder in folders)
        )

    def _require(self, *names: str) -> None:
        if missing := [f"table {name}" for name in names if name not in self]:
            raise MissingInputError(f"Missing in {self.root}: {', '.join(missing)}")


class Store:
    """The tables stored under `root`. `current` is the latest committed snapshot."""

    def __init__(self, spark: SparkSession, root: str):
        self._files = FolderAllocator(configure(spark), str(root))
        manifests = [
            name for name in self._files.names(_COMMITS_DIR) if name.endswith(".json")
        ]
        manifest = (
            json.loads(self._files.read_text(f"{_COMMITS_DIR}/{max(manifests)}"))
            if manifests
            else {}
        )
        self.current = Snapshot(spark, str(root), **manifest)

    def commit(self, change: Change, **notes: object) -> Snapshot:
        """Write a change and publish it as a new snapshot, with `notes` as commit metadata."""
        previous = self.current
        dfs = {**change.replace, **change.append}
        partition_by = {**previous.partition_by, **change.partition_by}
        if invalid := [
            name
            for name in change.bucket_by
            if name not in change.replace or name in partition_by
        ]:
            raise ValueError(
                f"Only replaced tables without partitions can be bucketed, not {', '.join(invalid)}"
            )
        bucket_by = {
            name: spec
            for name, spec in previous.bucket_by.items()
            if name not in (*dfs, *change.drop)
        }
        bucket_by |= change.bucket_by
        folders = {
            name: previous.folders[name]
            for name in previous.folders
            if name not in change.drop
        }
        for name, partitions in change.clear.items():
            cleared = set(map(str, partitions))
            folders[name] = [
                folder
                for folder in folders.get(name, [])
                if _parse_partition(folder) not in cleared
            ]

        def write_table(name: str) -> list[str]:
            if name in bucket_by:
                folder = self._new_folder(name, generation=0)
                write_bucketed(
                    dfs[name], self._files.location(folder), *bucket_by[name]
                )
                return [folder]
            existing_folders = folders.get(name, []) if name in change.append else []
            new_folders = self._write(
                name, dfs[name], partition_by.get(name), generation=0
            )
            return self._merged(
                name,
                [*existing_folders, *new_folders],
                dfs[name].schema,
                partition_by.get(name),
            )

        folders |= dict(zip(dfs, run_concurrently(previous.spark, write_table, dfs)))
        schemas = {
            **previous.schemas,
            **{name: df.schema.jsonValue() for name, df in dfs.items()},
        }
        manifest = {
            "version": previous.version + 1,
            "folders": folders,
            "schemas": {name: schemas[name] for name in folders},
            "notes": notes,
            "partition_by": partition_by,
            "bucket_by": bucket_by,
        }
        self._files.publish_text(
            f"{_COMMITS_DIR}/{previous.version + 1:012d}.json", json.dumps(manifest)
        )
        self.current = Snapshot(previous.spark, previous.root, **manifest)

        # Retain the previous snapshot for readers that are still using it.
        in_use = (
            folder
            for paths in (*previous.folders.values(), *folders.values())
            for folder in paths
        )
        self._files.remove_own(
            keep=frozenset(
                folder.partition(f"/{_PARTITION_COLUMN}=")[0] for folder in in_use
            )
        )
        return self.current

    def _new_folder(self, name: str, generation: int) -> str:
        return self._files.new(
            f"{re.sub('[^0-9A-Za-z]', '_', name)}/v{self.current.version + 1}-g{generation}"
        )

    def _write(
        self, name: str, df: DataFrame, partition_by: str | None, generation: int
    ) -> list[str]:
        """Write `df` to a new folder. Return that folder, or its partition subfolders if the table is partitioned."""
        folder = self._new_folder(name, generation)
        if partition_by is None:
            df.write.parquet(f"{self.current.root}/{folder}")
            return [folder]
        # Rebalancing writes a small partition as a single file and splits a large one across tasks.
        rebalanced = df.withColumn(_PARTITION_COLUMN, expr(partition_by)).hint(
            "rebalance", _PARTITION_COLUMN
        )
        rebalanced.write.partitionBy(_PARTITION_COLUMN).parquet(
            f"{self.current.root}/{folder}"
        )
        return sorted(
            f"{folder}/{entry}"
            for entry in self._files.names(folder)
            if entry.startswith(_PARTITION_COLUMN)
        )

    def _merged(
        self,
        name: str,
        folders: list[str],
        schema: StructType,
        partition_by: str | None,
    ) -> list[str]:
        """Compact a table and return its resulting folders.

        Each (generation, partition) group that reaches the compaction threshold is merged, lowest generation first.
        """
        while True:
            groups = {
                folder: (_parse_generation(folder), _parse_partition(folder))
                for folder in folders
            }
            counts = Counter(groups.values())
            generation = min(
                (
                    group[0]
                    for group, count in counts.items()
                    if count >= _FOLDERS_PER_COMPACTION
                ),
                default=None,
            )
            if generation is None:
                return folders
            to_compact = {
                folder
                for folder, group in groups.items()
                if group[0] == generation and counts[group] >= _FOLDERS_PER_COMPACTION
            }
            compacted = self._write(
                name,
                self.current.read_folders(sorted(to_compact), schema),
                partition_by,
                generation + 1,
            )
            folders = [
                *(folder for folder in folders if folder not in to_compact),
                *compacted,
            ]


def _parse_partition(folder: str) -> str | None:
    return folder.partition(f"/{_PARTITION_COLUMN}=")[2] or None


def _parse_generation(folder: str) -> int:
    match = re.search(r"/v\d+-g(\d+)-", folder)
    return int(match[1]) if match else 0
