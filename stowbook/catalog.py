"""Lazy DataFrame access to the stored tables."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from stowbook.changes import TableEdit
from stowbook.plans.combine import semi_join, union_by_name
from stowbook.plans.scratch import materialize_all
from stowbook.schema import (
    DISKS,
    PHOTO_ON_DISK,
    PHOTOS,
    RAM_ON_DISK,
    RAMS,
    RECORD_TABLES,
    SPECS,
    TableSpec,
)

RECORD_KEY = ["entity", "record_id"]

# The column that holds the size or available capacity of each record type.
AMOUNT_COLUMNS = {PHOTOS: "photo_size", DISKS: "free_space", RAMS: "ram_size"}


class Catalog:
    """Photos, disks, RAM modules and the links between them.

    Raw link tables may contain duplicates, nulls and orphans. A *link* is a distinct pair whose
    foreign keys both reference existing records; only these appear in results. A photo-disk link
    is a *copy*, and a RAM-disk link is an *attachment*.

    Args:
        read_table: Loads a table by name. Called on first access, so a job only requires the
            tables it uses.
        clean: Names of link tables that are already validated and can skip validation.
    """

    def __init__(
        self, read_table: Callable[[str], DataFrame], clean: Collection[str] = ()
    ):
        self._read = read_table
        self._clean = frozenset(clean)
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def of(cls, **tables: DataFrame) -> Catalog:
        """Create a catalog from DataFrames keyed by table name."""
        return cls(tables.__getitem__)

    def raw(self, spec: TableSpec) -> DataFrame:
        """Return a table without validation, including any invalid link rows."""
        if spec.name not in self._opened:
            self._opened[spec.name] = self._read(spec.name)
        return self._opened[spec.name]

    def table(self, spec: TableSpec) -> DataFrame:
        """Return all rows of a record table, or the valid links of a link table."""
        return (
            self.links_among(spec, self.raw(spec)) if spec.parents else self.raw(spec)
        )

    def links_among(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Return the valid links in ``df``. Filter first to avoid validating the whole table."""
        if spec.name not in self._clean:
            # Join the photo or RAM table last so that distinct() can reuse that join's shuffle.
            for parent in reversed(spec.parents):
                df = df.join(self.raw(parent), parent.id_column, "left_semi")
            df = df.select(*spec.key).distinct()
        return df.select(*spec.key)

    def pairs(self, spec: TableSpec) -> DataFrame:
        """Return the distinct pairs of a link table without validating either foreign key."""
        return self.raw(spec) if spec.name in self._clean else self.raw(spec).distinct()

    @property
    def photos(self) -> DataFrame:
        return self.raw(PHOTOS)

    @property
    def disks(self) -> DataFrame:
        return self.raw(DISKS)

    @property
    def rams(self) -> DataFrame:
        return self.raw(RAMS)

    @property
    def copies(self) -> DataFrame:
        """All copies, joined with their photo and disk columns."""
        return self.photo_links.join(self.disks, "disk_id")

    @property
    def photo_links(self) -> DataFrame:
        """Distinct photo-disk pairs joined with photos; ``disk_id`` is not validated.

        Aggregate by disk before joining the disks table to avoid join skew from disks with many
        photos.
        """
        return self.pairs(PHOTO_ON_DISK).join(self.photos, "photo_id")

    @property
    def priced_links(self) -> DataFrame:
        """Distinct photo-disk pairs joined with disks; ``photo_id`` is not validated."""
        return self.pairs(PHOTO_ON_DISK).join(self.disks, "disk_id")

    @property
    def ram_links(self) -> DataFrame:
        """Distinct RAM-disk pairs joined with RAM modules; ``disk_id`` is not validated."""
        return self.pairs(RAM_ON_DISK).join(self.rams, "ram_id")

    @property
    def records(self) -> DataFrame:
        """``entity``, ``record_id`` and ``amount`` of every photo, disk and RAM module."""
        return union_by_name(
            self.raw(spec).select(record_fields(spec)) for spec in RECORD_TABLES
        )

    def after(self, edits: Mapping[str, TableEdit]) -> Catalog:
        """Return a new catalog with the edits applied, leaving this one unchanged."""
        return self.replacing(
            {
                name: edit.apply_to(self.table(SPECS[name]))
                for name, edit in edits.items()
            }
        )

    def narrowed_to(self, requests: DataFrame, column: str) -> Catalog:
        """Return a catalog where tables that have ``column`` are semi-joined to ``requests``."""

        def read_filtered(name: str) -> DataFrame:
            df = self.raw(SPECS[name])
            return semi_join(df, requests, [column]) if column in df.columns else df

        return Catalog(read_filtered, self._clean)

    def only(self, column: str, value: int | str | None) -> Catalog:
        """Return a catalog filtered to ``column == value`` where applicable; None keeps all rows."""

        def read_filtered(name: str) -> DataFrame:
            df = self.raw(SPECS[name])
            return df.filter(col(column) == value) if column in df.columns else df

        return self if value is None else Catalog(read_filtered, self._clean)

    def with_saved_links(self, *specs: TableSpec) -> Catalog:
        """Return a catalog with the given link tables validated and materialized for reuse."""
        unvalidated = [spec for spec in specs if spec.name not in self._clean]
        if not unvalidated:
            return self
        materialized = materialize_all(*[self.table(spec) for spec in unvalidated])
        return self.replacing(
            {spec.name: df for spec, df in zip(unvalidated, materialized)}
        )

    def replacing(self, tables: Mapping[str, DataFrame]) -> Catalog:
        """Return a catalog with the given tables replaced. Link tables must already be validated."""
        return Catalog(
            lambda name: tables[name] if name in tables else self.raw(SPECS[name]),
            self._clean | set(tables),
        )


def record_fields(spec: TableSpec) -> list[Column]:
    """Return the columns common to all record types: ``entity``, ``record_id`` and ``amount``."""
    return [*record_key(spec), col(AMOUNT_COLUMNS[spec]).alias("amount")]


def record_key(spec: TableSpec) -> list[Column]:
    """Return ``entity`` and ``record_id``, the composite key across the three record tables."""
    return [lit(spec.entity).alias("entity"), col(spec.id_column).alias("record_id")]


def union_tables(
    tables: Mapping[TableSpec, DataFrame], *extra_columns: str
) -> DataFrame:
    """Union the five tables, adding ``table_name`` and filling missing columns with null."""
    id_columns = [spec.id_column for spec in RECORD_TABLES]
    columns = dict.fromkeys(
        id_columns + [name for spec in RECORD_TABLES for name in spec.columns]
    )
    tagged_dfs = [
        df.withColumn("table_name", lit(spec.name)) for spec, df in tables.items()
    ]
    return union_by_name(tagged_dfs).select("table_name", *extra_columns, *columns)


def normalize_links(df: DataFrame, spec: TableSpec, *extra_columns: str) -> DataFrame:
    """Project link rows onto the schema shared by both link tables."""
    return df.select(
        lit(spec.name).alias("table_name"),
        col(spec.key[0]).alias("record_id"),
        "disk_id",
        *extra_columns,
    )
