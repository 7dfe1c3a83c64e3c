"""Catalog history: every version of each record and link, with its validity interval in the log."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, when

from stowbook.catalog import Catalog
from stowbook.operators.call_log import (
    DISK_LIFETIME_KEY,
    LIFETIME_KEY,
    Replay,
    replay_calls,
)
from stowbook.plans.combine import union_by_name
from stowbook.plans.ordered import preceding
from stowbook.plans.scratch import materialize_all
from stowbook.schema import PHOTO_ON_DISK, RAM_ON_DISK, RECORD_TABLES, TableSpec


class CatalogHistory(NamedTuple):
    """The five catalog tables as versioned rows.

    ``since`` is the ``seq`` that created a row, or null if the row predates the log. ``until`` is
    the ``seq`` that removed it, or null if it still exists at the end of the log. Disk rows hold
    their initial free space. Link rows include their item's fields, and their disk's
    ``disk_company`` and ``cost_per_byte``.
    """

    photos: DataFrame
    disks: DataFrame
    rams: DataFrame
    copies: DataFrame
    attachments: DataFrame


def build_catalog_history(catalog: Catalog, calls: DataFrame) -> CatalogHistory:
    """Build the catalog's full version history from a single replay of the write calls."""
    replay = replay_calls(catalog, calls)
    photos, disks, rams = materialize_all(
        *[_record_versions(catalog, replay, spec) for spec in RECORD_TABLES]
    )
    # A link's applied adds and removes alternate, so the count of prior removes is its version.
    events = preceding(
        replay.admitted.filter("is_applied").select(
            *LIFETIME_KEY, *DISK_LIFETIME_KEY, "seq", "is_add"
        ),
        LIFETIME_KEY + DISK_LIFETIME_KEY,
        ["seq"],
        totals={"stay_no": (~col("is_add")).cast("int")},
    )
    copies, attachments = materialize_all(
        _link_versions(catalog, events, PHOTO_ON_DISK, photos, disks),
        _link_versions(catalog, events, RAM_ON_DISK, rams, disks),
    )
    return CatalogHistory(
        photos.drop("era"), disks.drop("era"), rams.drop("era"), copies, attachments
    )


def _filter_by_entity(df: DataFrame, spec: TableSpec) -> DataFrame:
    return df.filter(col("entity") == spec.entity).withColumnRenamed(
        "record_id", spec.id_column
    )


def _record_versions(catalog: Catalog, replay: Replay, spec: TableSpec) -> DataFrame:
    lifetimes = _filter_by_entity(replay.lives, spec).selectExpr(
        spec.id_column, "era", "born AS since", "died AS until"
    )
    existing = catalog.table(spec).join(
        lifetimes.filter("since IS NULL"), spec.id_column, "left"
    )
    inserted = replay.births(spec).withColumnsRenamed(
        {"born": "since", "died": "until"}
    )
    records = union_by_name([existing, inserted])
    return records.selectExpr(
        *spec.columns, "coalesce(era, 0) AS era", "since", "until"
    )


def _link_versions(
    catalog: Catalog,
    events: DataFrame,
    spec: TableSpec,
    items: DataFrame,
    disks: DataFrame,
) -> DataFrame:
    """Return link versions, each valid until it is removed or either parent record is deleted."""
    item_spec = spec.parents[0]
    version_key = [*spec.key, "era", "disk_era", "stay_no"]
    link_events = _filter_by_entity(events, item_spec).select(
        *version_key,
        when(col("is_add"), col("seq")).alias("since"),
        when(~col("is_add"), col("seq")).alias("removed"),
    )
    # Reading the raw table is safe: the groupBy below deduplicates and the joins drop orphans.
    existing_links = catalog.raw(spec).selectExpr(
        "*", "0 AS era", "0 AS disk_era", "0 AS stay_no"
    )
    disk_versions = disks.selectExpr(
        "disk_id",
        "era AS disk_era",
        "company AS disk_company",
        "cost_per_byte",
        "since AS disk_born",
        "until AS disk_died",
    )
    return (
        union_by_name([link_events, existing_links])
        .groupBy(version_key)
        .agg(F.max("since").alias("since"), F.max("removed").alias("removed"))
        .join(disk_versions, DISK_LIFETIME_KEY)
        .join(items.withColumnRenamed("since", "born"), [item_spec.id_column, "era"])
        .filter("since IS NOT NULL OR coalesce(born, disk_born) IS NULL")
        .withColumn("until", least("removed", "until", "disk_died"))
        .select(
            *item_spec.columns,
            "disk_id",
            "disk_company",
            "cost_per_byte",
            "since",
            "until",
        )
    )
