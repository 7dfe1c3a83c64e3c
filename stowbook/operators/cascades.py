"""Cascade record deletes and id changes to the link tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct

from stowbook.catalog import Catalog
from stowbook.changes import TableEdit
from stowbook.functions.checks import any_of
from stowbook.plans.combine import flag_matches, repartition_evenly, union_by_name
from stowbook.plans.scratch import materialize, materialize_all
from stowbook.schema import DISKS, LINK_TABLES, PHOTO_ON_DISK, PHOTOS, TableSpec


def cascade_deletes(
    catalog: Catalog, deleted: Mapping[TableSpec, DataFrame]
) -> dict[str, TableEdit]:
    """Return the edits that delete the given rows and keep the catalog consistent.

    Deleting a record also deletes its links, and the space of each removed copy is reclaimed
    unless its disk is deleted too. ``deleted`` must hold distinct, existing keys of either record
    tables or link tables, but not both.
    """
    removed = dict(deleted)
    child_tables = [link for link in LINK_TABLES if deleted.keys() & set(link.parents)]
    if child_tables:
        orphaned = materialize_all(
            *[find_orphaned_links(catalog, link, deleted) for link in child_tables]
        )
        removed |= dict(zip(child_tables, orphaned))
    edits = {spec.name: TableEdit(removed=keys) for spec, keys in removed.items()}

    if PHOTOS in deleted or PHOTO_ON_DISK in deleted:
        remaining_disks = TableEdit(removed=deleted.get(DISKS)).apply_to(catalog.disks)
        updated_disks = materialize(
            _reclaim_disk_space(remaining_disks, removed[PHOTO_ON_DISK], catalog.photos)
        )
        stale_keys = [
            updated_disks.select("disk_id"),
            *([deleted[DISKS]] if DISKS in deleted else []),
        ]
        edits[DISKS.name] = TableEdit(
            added=updated_disks, removed=union_by_name(stale_keys)
        )
    return edits


def remap_link_ids(
    links: DataFrame, spec: TableSpec, id_mapping: DataFrame
) -> DataFrame:
    """Return every link with its remapped ids, its ``old_key`` and an ``is_changed`` flag.

    ``id_mapping`` has ``entity``, ``old_id`` and ``new_id``, one row per renumbered record.
    """
    links = links.withColumn("old_key", struct(*spec.key))
    for parent in spec.parents:
        links = remap_id_column(links, parent, id_mapping, "left")
    is_changed = any_of(col(name) != col("old_key")[name] for name in spec.key)
    return links.select(*spec.key, "old_key", is_changed.alias("is_changed"))


def remap_id_column(
    df: DataFrame, parent: TableSpec, id_mapping: DataFrame, how: str
) -> DataFrame:
    """Replace the parent's id where a mapping exists. An inner join keeps only remapped rows."""
    id_column = parent.id_column
    parent_mapping = id_mapping.filter(col("entity") == parent.entity)
    return (
        df.join(
            parent_mapping.select(col("old_id").alias(id_column), "new_id"),
            id_column,
            how,
        )
        .withColumn(id_column, coalesce("new_id", id_column))
        .select(df.columns)
    )


def find_orphaned_links(
    catalog: Catalog, spec: TableSpec, deleted: Mapping[TableSpec, DataFrame]
) -> DataFrame:
    """Return the links in a table that reference a deleted record on either side."""
    parents = [parent for parent in spec.parents if parent in deleted]
    links = catalog.raw(spec)
    for parent in parents:
        links = flag_matches(
            links, deleted[parent], parent.key, f"lost_{parent.entity}"
        )
    orphaned = links.filter(any_of(col(f"lost_{parent.entity}") for parent in parents))
    return catalog.links_among(spec, repartition_evenly(orphaned))


def _reclaim_disk_space(
    disks: DataFrame, removed_copies: DataFrame, photos: DataFrame
) -> DataFrame:
    """Return the disks that gain free space, widened to bigint since it may overflow 32 bits."""
    reclaimed = (
        removed_copies.join(photos, "photo_id")
        .groupBy("disk_id")
        .agg(F.sum("photo_size").alias("returned"))
        .filter("returned > 0")
    )
    return (
        disks.join(reclaimed, "disk_id")
        .withColumn("free_space", col("free_space") + col("returned"))
        .drop("returned")
    )
