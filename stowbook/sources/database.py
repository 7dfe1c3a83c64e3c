"""Create, insert, truncate and drop operations on tables shared by jobs and SQL queries."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from stowbook.changes import TableEdit
from stowbook.schema import APP_USERS, CATALOG_TABLES, TableSpec
from stowbook.sources.files import Folder
from stowbook.sources.store import DATABASE, TableStore


class TableExistsError(Exception):
    """Raised when creating a table under a name or in a folder that is already in use."""


class Database:
    """The tables in one folder, exposed to SQL as ``<name>.<table>``.

    Every change commits one version of the folder's ``TableStore``, and every commit, from any
    writer, refreshes the SQL views. Reopening a folder in a new session registers its views again.
    Files are never deleted.

    Args:
        name: SQL database name. Defaults to the stored name, or one derived from the folder path.
    """

    def __init__(self, spark: SparkSession, location: str, name: str | None = None):
        self.spark = spark
        self.folder = Folder(spark, location)
        store = self.store
        digest = hashlib.sha256(self.folder.location.encode()).hexdigest()
        self.name = name or store.marks.get(DATABASE) or f"stowbook_{digest[:12]}"
        spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) COMMENT :digest LOCATION :location",
            {
                "name": self.name,
                "digest": digest,
                "location": self.folder.path("_managed"),
            },
        )
        if spark.catalog.getDatabase(self.name).description != digest:
            raise TableExistsError(f"the name {self.name} belongs to other tables")
        existing_specs = [
            spec for spec in (*CATALOG_TABLES, APP_USERS) if store.has(spec.name)
        ]
        store.declare(self.name, existing_specs)

    @property
    def store(self) -> TableStore:
        """The folder's table store at its latest version."""
        return TableStore(self.spark, self.folder.location)

    def table_name(self, spec: TableSpec) -> str:
        return f"{self.name}.{spec.name}"

    def exists(self, spec: TableSpec) -> bool:
        return self.store.has(spec.name)

    def create_tables(
        self,
        specs: Iterable[TableSpec],
        table_data: Mapping[str, DataFrame] | None = None,
    ) -> None:
        """Create the tables atomically. None may exist yet, and each requires its parent tables.

        The tables are empty unless ``table_data`` is given. It must hold validated rows for every
        spec and may include additional tables.
        """
        store, specs = self.store, list(specs)
        for spec in specs:
            if store.has(spec.name):
                raise TableExistsError(
                    f"{spec.name} already exists in {self.folder.location}"
                )
            missing = [
                p.name for p in spec.parents if p not in specs and not store.has(p.name)
            ]
            if missing:
                raise ValueError(
                    f"{spec.name} needs its parent tables first: {', '.join(missing)}"
                )
        if table_data is None:
            store.clear(specs, {DATABASE: self.name})
        else:
            projected = {
                spec.name: table_data[spec.name].select(*spec.columns) for spec in specs
            }
            store.commit({**table_data, **projected}, {DATABASE: self.name})

    def create_table(self, spec: TableSpec) -> None:
        self.create_tables([spec])

    def insert(self, table_data: Mapping[TableSpec, DataFrame]) -> None:
        """Append rows. They must already be validated, as Parquet enforces no constraints."""
        edits = {
            spec.name: TableEdit(added=df.select(*spec.columns))
            for spec, df in table_data.items()
        }
        self.store.commit(edits, {DATABASE: self.name})

    def scan(self, spec: TableSpec) -> DataFrame:
        return self.store.read(spec.name)

    def clear_tables(self, specs: Iterable[TableSpec]) -> None:
        """Truncate the given tables if they exist, keeping their schemas."""
        store = self.store
        store.clear(
            [spec for spec in specs if store.has(spec.name)], {DATABASE: self.name}
        )

    def drop_table(self, spec: TableSpec) -> None:
        self.drop_tables([spec])

    def drop_tables(self, specs: Iterable[TableSpec]) -> None:
        """Drop the given tables if they exist. Tables that reference them keep their rows."""
        store, specs = self.store, list(specs)
        store.drop(spec.name for spec in specs)
        store.declare(self.name, specs)


@contextmanager
def temporary_database(spark: SparkSession, parent: str) -> Iterator[Database]:
    """Yield a database in a new subfolder of ``parent``, and drop the SQL database on exit.

    The data files are kept, so DataFrames that read them remain valid.
    """
    database = Database(spark, f"{parent}/run-{uuid.uuid4().hex}")
    try:
        yield database
    finally:
        spark.sql("DROP DATABASE IDENTIFIER(:name) CASCADE", {"name": database.name})
