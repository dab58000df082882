"""A file-based warehouse with atomic multi-table commits.

A table is a list of plain Parquet folders that are read directly. Every write goes to new folders and is committed by
atomically publishing a small manifest that lists the folders of all tables. Readers see only what the manifest lists,
so a job that fails midway leaves every table unchanged.
"""

from __future__ import annotations

import copy
import json
import uuid
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, collect_set, lit, trunc
from pyspark.sql.types import StructType

from daymark.frames import empty_df
from daymark.operators.skew import join_lookup
from daymark.session import materialize
from daymark.storage.files import HadoopFiles

_FORMAT_VERSION = 2
_PARTITION_COLUMN = "part"
_COMPACTED_SUFFIX = "-compacted"


@dataclass(frozen=True)
class Table:
    """A table definition. A table without a ``key`` is append-only.

    ``partition`` derives a short partition value from a row's key, so that upserts and lookups touch only the
    partitions of their keys. An upsert overwrites the row with the same key, unless ``merge`` defines how to combine
    the existing and incoming rows.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    partition: Callable[[], Column] | None = None
    merge: Callable[[DataFrame], DataFrame] | None = None
    file_format: str = "parquet"

    def part(self) -> Column:
        """Return each row's partition value as a string."""
        return coalesce(self.partition().cast("string"), lit("none"))


def text_table(name: str) -> Table:
    """Define a table of UTF-8 text files with one ``line`` per row."""
    return Table(name, "line string", file_format="text")


def by_week(day_column: str) -> Callable[[], Column]:
    """Return a partition function that truncates a date to the Monday of its week."""
    return lambda: trunc(day_column, "week")


class Warehouse:
    """A snapshot of the tables under ``root`` from the latest manifest at open time, plus this instance's commits.

    Assumes a single writer: a commit based on a stale manifest raises ``FileExistsError``.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.files = HadoopFiles(spark)
        self._in_transaction = False
        self._manifest = {
            "format": _FORMAT_VERSION,
            "version": 0,
            "tables": {},
            "marks": {},
        }
        if manifest_path := self.files.last_match(f"{self.root}/_manifests", "*.json"):
            self._manifest = json.loads(self.files.read_text(manifest_path))
        if self._manifest.get("format") != _FORMAT_VERSION:
            raise ValueError(
                f"{self.root} holds tables in a layout that this version cannot read"
            )

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Commit the block's changes atomically, or roll back on error. A nested transaction joins the outer one."""
        if self._in_transaction:
            yield
            return
        snapshot, self._in_transaction = copy.deepcopy(self._manifest), True
        try:
            yield
            if self._manifest != snapshot:
                version = self._manifest["version"] = snapshot["version"] + 1
                self.files.publish_text(
                    f"{self.root}/_manifests/{version:012d}.json",
                    json.dumps(self._manifest),
                )
        except BaseException:
            self._manifest = snapshot
            raise
        finally:
            self._in_transaction = False

    def folders(self, table: Table) -> list[str]:
        """Return a table's data paths, oldest first."""
        paths = self._manifest["tables"].get(table.name, [])
        return [
            self.root + path[1:] if path.startswith("./") else path for path in paths
        ]

    def set_folders(self, table: Table, folders: Sequence[str]) -> None:
        """Set a table's paths in the manifest. Files that are no longer referenced are not deleted."""
        root_prefix = f"{self.root}/"
        with self.transaction():
            self._manifest["tables"][table.name] = [
                (
                    f"./{path.removeprefix(root_prefix)}"
                    if path.startswith(root_prefix)
                    else self.files.absolute(path)
                )
                for path in folders
            ]

    def swap(
        self, table: Table, outdated: Collection[str], added: Sequence[str]
    ) -> None:
        """Replace the ``outdated`` folders with the ``added`` ones in the manifest."""
        removed = set(outdated)
        self.set_folders(
            table,
            [*(path for path in self.folders(table) if path not in removed), *added],
        )

    def has(self, table: Table) -> bool:
        """Return whether a table exists in the manifest, even if it is empty."""
        return table.name in self._manifest["tables"]

    def adopt(self, table: Table, path: str) -> None:
        """Register the files at ``path``, if any, as a new table without copying or modifying them."""
        if not self.has(table) and self.files.exists(path):
            self.set_folders(table, [path])

    def mark(self, name: str) -> int | None:
        """Return a progress marker from the manifest, such as a stream's last batch id."""
        return self._manifest["marks"].get(name)

    def set_mark(self, name: str, value: int) -> None:
        """Store a progress marker in the manifest."""
        with self.transaction():
            self._manifest["marks"][name] = value

    def new_folder(self, table: Table) -> str:
        """Return a unique path for the next write to a table."""
        return f"{self.root}/{table.name}/{self._manifest['version'] + 1:09d}-{uuid.uuid4().hex[:12]}"

    def read(self, table: Table, folders: Sequence[str] | None = None) -> DataFrame:
        """Read a table, optionally limited to the given ``folders``."""
        folders = self.folders(table) if folders is None else list(folders)
        if not folders:
            return empty_df(self.spark, table.schema)
        reader = self.spark.read.schema(table.schema).option(
            "recursiveFileLookup", True
        )
        return reader.load(folders, format=table.file_format)

    def folders_for(self, table: Table, keys: DataFrame) -> list[str]:
        """Return the folders that may contain ``keys``: their partitions plus any unpartitioned folders."""
        folders = self.folders(table)
        if not (table.partition and folders):
            return folders
        partitions = {
            f"{_PARTITION_COLUMN}={name}"
            for name in keys.agg(collect_set(table.part())).first()[0]
        }
        names = [path.rpartition("/")[2] for path in folders]
        return [
            path
            for path, name in zip(folders, names)
            if name in partitions or not name.startswith(f"{_PARTITION_COLUMN}=")
        ]

    def read_matching(self, table: Table, keys: DataFrame) -> DataFrame:
        """Return the rows that match ``keys``. For a small batch of keys, the table is not shuffled."""
        df = self.read(table, folders := self.folders_for(table, keys))
        return (
            join_lookup(
                df, keys.distinct(), keys.columns, keys.columns, "left_semi", salts=1
            )
            if folders
            else df
        )

    def _write(self, table: Table, df: DataFrame, suffix: str = "") -> list[str]:
        """Write rows and return the new paths. Columns outside the schema are dropped and missing ones are null."""
        df = df.to(StructType.fromDDL(table.schema))
        folder = self.new_folder(table) + suffix
        if not table.partition:
            df.write.save(folder, format=table.file_format)
            return [folder]
        df.withColumn(_PARTITION_COLUMN, table.part()).hint(
            "rebalance", _PARTITION_COLUMN
        ).write.parquet(folder, partitionBy=_PARTITION_COLUMN)
        return [
            f"{folder}/{name}"
            for name in self.files.names(folder)
            if name.startswith(f"{_PARTITION_COLUMN}=")
        ]

    def replace(
        self, table: Table, df: DataFrame, outdated: Collection[str] | None = None
    ) -> DataFrame:
        """Replace the ``outdated`` folders (all by default) with ``df`` and return its rows read back from storage."""
        added = self._write(table, df)
        self.swap(table, self.folders(table) if outdated is None else outdated, added)
        return self.read(table, added)

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append rows and return them as read back from storage."""
        return self.replace(table, df, outdated=())

    def upsert(self, table: Table, df: DataFrame) -> DataFrame:
        """Upsert rows, which must be unique by key, and return them. Only the affected partitions are rewritten."""
        if not self.folders(table):
            return self.append(table, df)
        df = materialize(df.to(StructType.fromDDL(table.schema)))
        existing = self.read(table, affected_folders := self.folders_for(table, df))
        if table.merge:
            self.replace(table, table.merge(existing.union(df)), affected_folders)
        else:
            join_condition = [existing[name].eqNullSafe(df[name]) for name in table.key]
            self.replace(
                table,
                existing.join(df, join_condition, "left_anti").union(df),
                affected_folders,
            )
        return df

    def compact(self, *tables: Table) -> None:
        """Rewrite the data appended to each table since its last compaction into larger files."""
        for table in tables:
            managed_paths = [
                path for path in self.folders(table) if path.startswith(f"{self.root}/")
            ]
            if (
                len(
                    uncompacted := [
                        path
                        for path in managed_paths
                        if _COMPACTED_SUFFIX not in path.removeprefix(self.root)
                    ]
                )
                > 1
            ):
                self.swap(
                    table,
                    uncompacted,
                    self._write(
                        table,
                        self.read(table, uncompacted).hint("rebalance"),
                        _COMPACTED_SUFFIX,
                    ),
                )

    def unused_folders(self) -> list[str]:
        """Return the folders that no table references. They can be deleted manually while no job or reader is running."""
        tables = self._manifest["tables"]
        referenced = {
            path.removeprefix("./") for paths in tables.values() for path in paths
        }

        def find_unreferenced(folder: str) -> Iterator[str]:
            for name in self.files.names(f"{self.root}/{folder}"):
                if any(path.startswith(f"{folder}/{name}/") for path in referenced):
                    yield from find_unreferenced(f"{folder}/{name}")
                elif f"{folder}/{name}" not in referenced and not name.startswith("_"):
                    yield f"{self.root}/{folder}/{name}"

        return [path for table in tables for path in find_unreferenced(table)]
