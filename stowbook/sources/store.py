"""A versioned folder of Parquet tables with atomic multi-table commits.

A plain (unversioned) folder holds one ``<name>.parquet`` per table. A commit writes its Parquet
files to a new subfolder and then publishes a small JSON manifest that lists the files of every
table. Readers start from the latest manifest, so they never see a partially written version.
Nothing is overwritten or deleted: a truncated table is listed without files, and a dropped table as
null. The store assumes a single writer at a time.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Collection, Iterable, Mapping
from itertools import groupby
from operator import itemgetter
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from stowbook.catalog import Catalog
from stowbook.changes import TableEdit
from stowbook.plans.combine import empty_table, union_by_name
from stowbook.plans.scratch import run_concurrently
from stowbook.schema import SPECS, TableSpec
from stowbook.session import SKEW_SETTINGS, apply_default_settings
from stowbook.sources import names
from stowbook.sources.files import Folder

VERSIONS_FOLDER = "versions"
# Key in ``marks`` for the name of the SQL database whose views track this store.
DATABASE = "database"
COMMIT_FOLDER_PATTERN = re.compile(r"v(?P<version>\d+)-[0-9a-f]{8}")
ADDED, REMOVED = "added", "removed"
PART_SUFFIXES = {ADDED: "parquet", REMOVED: "removed"}

# Compaction thresholds: with this many removal parts, or total parts, a table is fully rewritten.
MAX_REMOVAL_PARTS = 8
MAX_PARTS = 256


class TableStore:
    """A snapshot of a folder's tables at one version.

    Attributes:
        version: The requested version, or else the latest when opened; 0 before any commit.
        marks: Small metadata values committed atomically with the tables, such as a log offset.
    """

    def __init__(self, spark: SparkSession, location: str, version: int | None = None):
        apply_default_settings(spark, SKEW_SETTINGS)
        self.spark = spark
        self.folder = Folder(spark, location)
        if version is None:
            manifest_files = self.folder.names(VERSIONS_FOLDER)
            version = (
                int(manifest_files[-1].removesuffix(".json")) if manifest_files else 0
            )
        manifest = (
            json.loads(self.folder.read_text(_manifest_path(version)))
            if version
            else {}
        )
        self.version = version
        self.marks: dict[str, Any] = manifest.get("marks", {})
        self._tables: dict[str, dict | None] = manifest.get("tables", {})

    @property
    def table_names(self) -> list[str]:
        """Names of the tables written by commits, which therefore satisfy their constraints."""
        return sorted(
            name for name, entry in self._tables.items() if _is_store_managed(entry)
        )

    @property
    def catalog(self) -> Catalog:
        """The catalog pinned to this version; later commits are not visible in it."""
        snapshot = TableStore(self.spark, self.folder.location, self.version)
        return Catalog(snapshot.read, clean=self.table_names)

    def has(self, name: str) -> bool:
        return (
            self._tables[name] is not None
            if name in self._tables
            else self._is_plain(name)
        )

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema, without schema inference."""
        if name in SPECS and name not in self._tables:
            plain_path = self.folder.path(f"{name}.parquet")
            return self.spark.read.schema(SPECS[name].schema).parquet(plain_path)

        entry = self._tables.get(name)
        if entry is None:
            raise LookupError(f"{self.folder.location} has no table named {name}")
        schema = StructType.fromJson(entry["schema"])
        if not entry["parts"]:
            return empty_table(self.spark, schema.toDDL())
        layers = {ADDED: [], REMOVED: []}
        for layer, (kind, parts) in enumerate(
            groupby(entry["parts"], key=itemgetter("kind"))
        ):
            paths = [self.folder.path(part["path"]) for part in parts]
            df = self.spark.read.schema(schema).parquet(*paths)
            layers[kind].append(df.withColumn("_layer", lit(layer)))
        df = union_by_name(layers[ADDED])
        if layers[REMOVED]:
            removed_df = union_by_name(layers[REMOVED])
            key_conditions = [
                df[column] == removed_df[column] for column in entry["key"]
            ]
            df = df.join(
                removed_df,
                [*key_conditions, df["_layer"] < removed_df["_layer"]],
                "left_anti",
            )
        return df.select(schema.names)

    def commit(
        self,
        changes: Mapping[str, DataFrame | TableEdit],
        marks: Mapping[str, Any] | None = None,
        *,
        base: TableStore | None = None,
    ) -> None:
        """Write the changes and publish them as the next version.

        Args:
            changes: Full replacement contents or an edit, keyed by table name. An edit writes only
                the changed rows, so its cost scales with the batch rather than the table.
            marks: Metadata to record with this version.
            base: Another store to shallow-clone. This version references its declared tables,
                without copying files, instead of inheriting the previous tables and marks.
        """
        subfolder = f"v{self.version + 1:06d}-{uuid.uuid4().hex[:8]}"
        tables = base._references() if base else dict(self._tables)
        pending_writes: dict[str, DataFrame] = {}
        for name, change in changes.items():
            entry = tables.get(name)
            table_df = (
                self._edited(name, entry, change)
                if isinstance(change, TableEdit)
                else change
            )
            if not (isinstance(change, TableEdit) and _can_append_parts(entry)):
                entry = {"parts": []}
                change = TableEdit(added=table_df)
            entry, dfs_by_path = _append_parts(entry, change, f"{subfolder}/{name}")
            tables[name] = {**entry, "schema": table_df.schema.jsonValue()}
            # Sort by key so that Parquet statistics let lookups skip most of each file.
            key_cols = SPECS[name].key if name in SPECS else ()
            pending_writes |= {
                p: df.sortWithinPartitions(*key_cols) if key_cols else df
                for p, df in dfs_by_path.items()
            }

        def write_part(path: str) -> None:
            pending_writes[path].write.parquet(self.folder.path(path))

        run_concurrently(self.spark, write_part, pending_writes)
        self._publish(tables, {**({} if base else self.marks), **(marks or {})})

    def clear(
        self, specs: Iterable[TableSpec], marks: Mapping[str, Any] | None = None
    ) -> None:
        """Publish a version in which these tables are empty and have their declared schemas."""
        empty_entries = {
            spec.name: {"schema": spec.schema.jsonValue(), "parts": []}
            for spec in specs
        }
        self._publish(self._tables | empty_entries, {**self.marks, **(marks or {})})

    def drop(self, table_names: Iterable[str], marks: Collection[str] = ()) -> None:
        """Publish a version without the given tables and marks."""
        remaining_marks = {
            name: value for name, value in self.marks.items() if name not in marks
        }
        self._publish(self._tables | dict.fromkeys(table_names), remaining_marks)

    def declare(self, database: str, specs: Iterable[TableSpec]) -> None:
        """Point these tables' SQL views at this version, and drop the views of missing tables."""
        entries = self._references()

        def sync_view(spec: TableSpec) -> None:
            if spec.name in entries:
                parts = [
                    (p["path"], p["kind"] == ADDED) for p in entries[spec.name]["parts"]
                ]
                names.declare(self.spark, database, spec, parts)
            else:
                names.drop_view(self.spark, database, spec)

        run_concurrently(self.spark, sync_view, specs)

    def outdated_folders(self) -> list[str]:
        """Return the subfolders of earlier or failed commits that this version does not read."""
        parts = [part for entry in self._tables.values() for part in entry["parts"]]
        referenced_folders = {part["path"].split("/")[0] for part in parts}
        return [
            self.folder.path(name)
            for name in self.folder.names()
            if (match := COMMIT_FOLDER_PATTERN.fullmatch(name))
            and int(match["version"]) <= self.version
            and name not in referenced_folders
        ]

    def _publish(self, tables: dict[str, dict | None], marks: dict[str, Any]) -> None:
        manifest_json = json.dumps({"marks": marks, "tables": tables}, indent=1)
        self.folder.publish_text(_manifest_path(self.version + 1), manifest_json)
        changed_tables = [
            name
            for name, entry in tables.items()
            if entry != self._tables.get(name, {})
        ]
        self.version, self.marks, self._tables = self.version + 1, marks, tables
        if DATABASE in marks and self.spark.catalog.databaseExists(marks[DATABASE]):
            self.declare(
                marks[DATABASE],
                [SPECS[name] for name in changed_tables if name in SPECS],
            )

    def _references(self) -> dict[str, dict]:
        """Return manifest entries with full paths for the declared tables, including plain ones."""
        file_names = self.folder.names()
        plain_entries = {
            name: {
                "schema": spec.schema.jsonValue(),
                "parts": [{"kind": ADDED, "path": f"{name}.parquet"}],
                "is_plain": True,
            }
            for name, spec in SPECS.items()
            if f"{name}.parquet" in file_names
        }
        return {
            name: entry
            | {
                "parts": [
                    p | {"path": self.folder.path(p["path"])} for p in entry["parts"]
                ]
            }
            for name, entry in (plain_entries | self._tables).items()
            if entry and name in SPECS
        }

    def _edited(self, name: str, entry: dict | None, edit: TableEdit) -> DataFrame:
        """Return the table with the edit applied, dropping invalid rows from a plain link table."""
        if _is_store_managed(entry):
            return edit.apply_to(self.read(name))
        if name in SPECS and self.has(name):
            return edit.apply_to(self.catalog.table(SPECS[name]))
        return edit.added

    def _is_plain(self, name: str) -> bool:
        return name in SPECS and self.folder.exists(f"{name}.parquet")


def _is_store_managed(entry: dict | None) -> bool:
    return entry is not None and not entry.get("is_plain")


def _can_append_parts(entry: dict | None) -> bool:
    kinds = (
        [part["kind"] for part in entry["parts"]] if _is_store_managed(entry) else []
    )
    return 0 < len(kinds) < MAX_PARTS and kinds.count(REMOVED) < MAX_REMOVAL_PARTS


def _append_parts(
    entry: dict, edit: TableEdit, path_prefix: str
) -> tuple[dict, dict[str, DataFrame]]:
    """Return the manifest entry with the edit's parts appended, and their DataFrames by path."""
    entry = {**entry, "parts": [*entry["parts"]]}
    dfs_by_path = {}
    for kind, df in [(REMOVED, edit.removed), (ADDED, edit.added)]:
        if df is not None:
            path = f"{path_prefix}.{PART_SUFFIXES[kind]}"
            entry["parts"].append({"kind": kind, "path": path})
            dfs_by_path[path] = df
    if edit.removed is not None:
        entry["key"] = edit.removed.columns
    return entry, dfs_by_path


def _manifest_path(version: int) -> str:
    return f"{VERSIONS_FOLDER}/{version:012d}.json"
