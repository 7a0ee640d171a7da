"""Atomic, idempotent commits across multiple Parquet tables.

Spark commits one output directory at a time, but a transaction and its audit row must become
visible together. Each write is therefore staged in a new directory under ``data/``, and a numbered
manifest under ``_commits/`` then lists the directories that make up each table. Readers see only
listed directories, so an interrupted job has no effect. Batches that are already committed are
skipped. A store supports one writer at a time.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cashloom.errors import StorageError
from cashloom.scale.joins import skew_join, union_all
from cashloom.schemas import MONTH_PARTITION_COLUMN
from cashloom.sources.filesystem import FileSystem, join
from cashloom.sources.tables import read_with_schema_check
from cashloom.sources.workspace import scratch_space, run_concurrently

COMMITS = "_commits"
DATA = "data"

# Once a table has this many parts, all but the first (usually by far the largest) are compacted.
MAX_PARTS = 32

_log = logging.getLogger(__name__)


class Batch(NamedTuple):
    """An idempotency key: the name of a load, or the stream name and number of a micro-batch."""

    name: str
    number: int = 0


@dataclass(frozen=True)
class Part:
    """A set of data files: a directory name under ``data/``, or the full path of external files."""

    folder: str
    schema: dict
    outside: bool = False
    # Rows in earlier parts are superseded if their ``key`` appears in the ``replaced`` directory.
    key: tuple[str, ...] = ()
    replaced: str | None = None

    @classmethod
    def outside_at(cls, path: str, schema: StructType) -> Part:
        return cls(path, schema.jsonValue(), outside=True)


@dataclass(frozen=True)
class Replace:
    """Overwrite the table with ``rows``."""

    rows: DataFrame | Part


@dataclass(frozen=True)
class Append:
    """Append ``rows`` to the table."""

    rows: DataFrame | Part


@dataclass(frozen=True)
class Upsert:
    """Upsert ``rows`` by ``key`` without rewriting the table (merge-on-read).

    If given, ``touched`` lists all keys to replace; those missing from ``rows`` are deleted.
    """

    rows: DataFrame | Part
    key: tuple[str, ...]
    touched: DataFrame | Part | None = None


Write = Replace | Append | Upsert
Writes = Mapping[str, Write]


@dataclass(frozen=True)
class Version:
    """A snapshot of all tables in a store at one commit. Version 0 is the empty store."""

    store: TableStore
    number: int = 0
    tables: dict[str, list[Part]] = field(default_factory=dict)
    # Maps each batch name to its latest committed batch number and the version that committed it.
    batches: dict[str, tuple[int, int]] = field(default_factory=dict)
    # Cached maximum IDs by directory and column. Safe because data directories are immutable.
    highest_ids: dict[str, dict[str, int | None]] = field(default_factory=dict)

    def read(
        self, table: str, matching: DataFrame | None = None, where: Column | None = None
    ) -> DataFrame:
        """Read the table, optionally semi-joined to ``matching`` on all of the latter's columns.

        ``where`` is a predicate on the table's key, pushed down to skip directories and row groups.
        """
        if table not in self.tables:
            raise StorageError(f"No complete table {table} in {self.store.root}")
        return self.store.combine(self.tables[table], matching, where)

    def highest(self, table: str, column: str) -> int | None:
        """Return the maximum of ``column`` across the table's parts, caching it per part."""
        parts = self.tables.get(table, [])
        cache = [self.highest_ids.setdefault(part.folder, {}) for part in parts]
        uncached = {
            i: self.store.open(p) for i, p in enumerate(parts) if column not in cache[i]
        }
        if uncached:
            max_ids = dict(
                _numbered_union(uncached).groupBy("_part").agg(F.max(column)).collect()
            )
            for index in uncached:
                cache[index][column] = max_ids.get(index)
        return max(
            (ids[column] for ids in cache if ids[column] is not None), default=None
        )

    def holds(self, batch: Batch) -> bool:
        return (
            batch.name in self.batches and batch.number <= self.batches[batch.name][0]
        )

    def latest_write(self, table: str) -> DataFrame:
        """Return only the rows from the table's most recent write."""
        return self.store.open(self.tables[table][-1])

    def commit(self, writes: Writes, batch: Batch | None = None) -> Version:
        """Commit ``writes`` as the next version. Fails if this version is no longer the latest."""
        actions = [
            partial(self._parts_after, table, write) for table, write in writes.items()
        ]
        staged_tables = dict(
            zip(writes, run_concurrently(self.store.spark, actions), strict=True)
        )
        number = self.number + 1
        batch_entry = {batch.name: (batch.number, number)} if batch else {}
        tables = self.tables | staged_tables
        active_dirs = {part.folder for parts in tables.values() for part in parts}
        max_ids = {
            folder: ids
            for folder, ids in self.highest_ids.items()
            if folder in active_dirs
        }
        version = Version(
            self.store, number, tables, self.batches | batch_entry, max_ids
        )
        self.store.publish(version)
        _log.info(
            "Committed version %d of %s: %s", number, self.store.root, ", ".join(writes)
        )
        return version

    def _parts_after(self, table: str, write: Write) -> list[Part]:
        part = self.store.stage(table, write.rows)
        existing_parts = (
            [] if isinstance(write, Replace) else self.tables.get(table, [])
        )
        if isinstance(write, Upsert) and existing_parts:
            if any(
                other.replaced and tuple(other.key) != write.key
                for other in existing_parts
            ):
                raise StorageError(
                    f"Rows of {table} were replaced by another key than {write.key}"
                )
            keys_part = (
                part
                if write.touched is None
                else self.store.stage("keys", write.touched)
            )
            part = replace(part, key=write.key, replaced=keys_part.folder)
        if len(existing_parts) >= MAX_PARTS:
            existing_parts = [
                existing_parts[0],
                self.store.merge(table, existing_parts[1:]),
            ]
        return [*existing_parts, part]


class TableStore:
    """A directory of versioned tables that are committed together atomically."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._files = FileSystem(spark, root)
        self.root = self._files.absolute(root)

    def latest(self) -> Version:
        manifest_name = self._files.last_name(join(self.root, COMMITS, "*.json"))
        return self.version(
            int(manifest_name.removesuffix(".json")) if manifest_name else 0
        )

    def version(self, number: int) -> Version:
        if number == 0:
            return Version(self)
        manifest = json.loads(self._files.read_text(self._commit_path(number)))
        tables = {
            name: [Part(**p) for p in parts]
            for name, parts in manifest["tables"].items()
        }
        return Version(
            self, number, tables, manifest["batches"], manifest.get("highest_ids", {})
        )

    def commit_once(
        self, batch: Batch, build_writes: Callable[[Version], Writes]
    ) -> Version:
        """Commit the writes that ``build_writes`` derives from the latest version.

        If the batch is already committed, skip it and return the version recorded for its name.
        """
        latest = self.latest()
        if latest.holds(batch):
            _, number = latest.batches[batch.name]
            _log.info(
                "Skipped %s, which is in version %d of %s",
                batch.name,
                number,
                self.root,
            )
            return self.version(number)
        with scratch_space(self.spark):
            return latest.commit(build_writes(latest), batch)

    def publish(self, version: Version) -> None:
        tables = {
            name: [asdict(p) for p in parts] for name, parts in version.tables.items()
        }
        manifest = json.dumps(
            {
                "tables": tables,
                "batches": version.batches,
                "highest_ids": version.highest_ids,
            }
        )
        if not self._files.publish_text(self._commit_path(version.number), manifest):
            raise StorageError(
                f"Another job has changed {self.root}; run this one again"
            )

    def stage(
        self,
        table: str,
        rows: DataFrame | Part,
        in_subfolders: bool = True,
        **options: object,
    ) -> Part:
        """Write ``rows`` with the given writer options. They stay invisible until committed."""
        if isinstance(rows, Part):
            return rows
        folder = f"{table}-{uuid4().hex}"
        rows, partition_by = self._layout(table, rows) if in_subfolders else (rows, [])
        rows.write.options(**options).partitionBy(partition_by).parquet(
            join(self.root, DATA, folder)
        )
        return Part(folder, rows.schema.jsonValue())

    def path(self, part: Part) -> str:
        return part.folder if part.outside else join(self.root, DATA, part.folder)

    def open(self, part: Part) -> DataFrame:
        schema = StructType.fromJson(part.schema)
        if part.outside:
            return read_with_schema_check(self.spark, self.path(part), schema)
        return self.spark.read.schema(schema).parquet(self.path(part))

    def combine(
        self,
        parts: list[Part],
        matching: DataFrame | None = None,
        where: Column | None = None,
    ) -> DataFrame:
        """Union consecutive parts, excluding rows superseded by a later part."""
        df = _numbered_union(
            {index: self.open(part) for index, part in enumerate(parts)}
        )
        keys_df = self._replaced_keys(parts)
        if where is not None:
            df = df.where(where)
            keys_df = None if keys_df is None else keys_df.where(where)
        if matching is not None:
            df = skew_join(df, matching, matching.columns, "left_semi")
        if keys_df is not None:
            is_superseded = F.col("_part") < F.col("_replaced_in")
            df = skew_join(
                df, keys_df, keys_df.columns[:-1], "left_anti", is_superseded
            )
        return df.drop("_part")

    def merge(self, table: str, parts: list[Part]) -> Part:
        """Compact consecutive parts into a single equivalent part."""
        merged = self.stage(table, self.combine(parts))
        keys = self._replaced_keys(parts)
        if keys is None:
            return merged
        keys = keys.drop("_replaced_in")
        return replace(
            merged, key=tuple(keys.columns), replaced=self.stage("keys", keys).folder
        )

    def unused_folders(self) -> list[str]:
        """List directories orphaned by interrupted writes or referenced only by older versions."""
        parts = [part for table in self.latest().tables.values() for part in table]
        active_dirs = {part.folder for part in parts} | {
            part.replaced for part in parts
        }
        data_dir = join(self.root, DATA)
        names = self._files.names(data_dir) if self._files.exists(data_dir) else []
        return sorted(join(data_dir, name) for name in names if name not in active_dirs)

    def _layout(self, table: str, rows: DataFrame) -> tuple[DataFrame, list[str]]:
        """Return the DataFrame prepared for writing and its partition columns."""
        if MONTH_PARTITION_COLUMN not in rows.columns:
            return rows, []
        # Rebalancing splits skewed month partitions across tasks and coalesces small ones.
        rebalanced = rows.hint("rebalance", MONTH_PARTITION_COLUMN)
        return rebalanced.sortWithinPartitions(MONTH_PARTITION_COLUMN, "user_id"), [
            MONTH_PARTITION_COLUMN
        ]

    def _replaced_keys(self, parts: list[Part]) -> DataFrame | None:
        """Return each replaced key with the index of the last part that replaces it."""
        key_dfs = {
            index: self.open(replace(part, folder=part.replaced)).select(*part.key)
            for index, part in enumerate(parts)
            if part.replaced
        }
        if not key_dfs:
            return None
        key_cols = parts[max(key_dfs)].key
        return (
            _numbered_union(key_dfs)
            .groupBy(*key_cols)
            .agg(F.max("_part").alias("_replaced_in"))
        )

    def _commit_path(self, number: int) -> str:
        return join(self.root, COMMITS, f"{number:010d}.json")


def _numbered_union(dfs: Mapping[int, DataFrame]) -> DataFrame:
    return union_all(df.withColumn("_part", F.lit(index)) for index, df in dfs.items())
