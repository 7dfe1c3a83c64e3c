"""Storage, RAM and cost aggregates by disk, description and company.

Link rows are aggregated before they are joined to a wider table, and partial aggregation reduces
hot keys (a disk with many photos or a common description) within each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    grouping,
    lit,
    try_divide,
    when,
)

from stowbook.catalog import Catalog, record_fields
from stowbook.functions.measures import copy_cost, total
from stowbook.plans.combine import union_by_name
from stowbook.plans.ranking import top_k, top_k_per_group
from stowbook.schema import DISKS, PHOTO_ON_DISK, PHOTOS, RAM_ON_DISK, RAMS


def photos_per_disk(catalog: Catalog) -> DataFrame:
    """Return every disk with ``n_photos``, ``stored_size``, ``avg_size`` and ``storage_cost``."""
    photo_stats = catalog.photo_links.groupBy("disk_id").agg(
        count("*").alias("n_photos"), F.sum("photo_size").alias("stored_size")
    )
    disks = catalog.disks.join(photo_stats, "disk_id", "left").fillna(
        0, ["n_photos", "stored_size"]
    )
    return with_mean_and_cost(disks)


def with_mean_and_cost(disks: DataFrame) -> DataFrame:
    """Derive ``avg_size`` and ``storage_cost`` from a disk's photo count, stored size and price."""
    return disks.withColumns(
        {
            "avg_size": coalesce(try_divide("stored_size", "n_photos"), lit(0.0)),
            "storage_cost": col("stored_size") * col("cost_per_byte"),
        }
    )


def ram_per_disk(catalog: Catalog) -> DataFrame:
    """Return every disk with ``n_rams``, ``total_ram`` and whether all RAM is from its company."""
    ram_stats = catalog.ram_links.groupBy("disk_id").agg(
        count("*").alias("n_rams"),
        F.sum("ram_size").alias("total_ram"),
        F.min("company").alias("first_maker"),
        F.max("company").alias("last_maker"),
    )
    is_same_company = (col("first_maker") == col("company")) & (
        col("last_maker") == col("company")
    )
    return catalog.disks.join(ram_stats, "disk_id", "left").select(
        *catalog.disks.columns,
        coalesce("n_rams", lit(0)).alias("n_rams"),
        coalesce("total_ram", lit(0)).alias("total_ram"),
        coalesce(is_same_company, lit(True)).alias("is_exclusive"),
    )


def top_disks_by_stored_size(catalog: Catalog, k: int) -> DataFrame:
    """Return the top ``k`` non-empty disks by stored size, breaking ties by lowest id."""
    non_empty_disks = photos_per_disk(catalog).filter("n_photos > 0")
    sizes = non_empty_disks.select("disk_id", col("stored_size").alias("total_size"))
    return top_k(sizes, [desc("total_size"), "disk_id"], k).select(
        "pos", "disk_id", "total_size"
    )


def copies_per_photo(catalog: Catalog) -> DataFrame:
    """Return every photo with ``n_copies`` and the total ``storage_cost`` of those copies."""
    copy_stats = catalog.priced_links.groupBy("photo_id").agg(
        count("*").alias("n_copies"), F.sum("cost_per_byte").alias("cost_per_byte")
    )
    return (
        catalog.photos.join(copy_stats, "photo_id", "left")
        .fillna(0, ["n_copies", "cost_per_byte"])
        .select(*PHOTOS.columns, "n_copies", copy_cost().alias("storage_cost"))
    )


def cost_per_description(catalog: Catalog) -> DataFrame:
    """Return the ``total_cost`` of all photo copies, grouped by description."""
    by_description = copies_per_photo(catalog).groupBy("description")
    return by_description.agg(F.sum("storage_cost").alias("total_cost"))


def max_disk_count_per_description(catalog: Catalog) -> DataFrame:
    """Return, for each description, the maximum number of its photos stored on a single disk."""
    counts_per_disk = catalog.photo_links.groupBy("description", "disk_id").count()
    counts_per_disk = counts_per_disk.join(catalog.disks, "disk_id", "left_semi")
    zero_counts = catalog.photos.select("description", lit(0).alias("count"))
    return (
        union_by_name([counts_per_disk, zero_counts])
        .groupBy("description")
        .agg(F.max("count").alias("max_on_one_disk"))
    )


def top_descriptions_by_cost(catalog: Catalog, k: int) -> DataFrame:
    """Return each disk company's top ``k`` descriptions by cost, with their share of its total."""
    costs = catalog.copies.groupBy("company", "description").agg(
        F.sum(copy_cost()).alias("total_cost")
    )
    company_costs = costs.groupBy("company").agg(
        F.sum("total_cost").alias("company_cost")
    )
    return (
        top_k_per_group(costs, ["company"], [desc("total_cost"), "description"], k)
        .join(company_costs, "company")
        .withColumn("cost_share", try_divide("total_cost", "company_cost"))
        .select("company", "pos", "description", "total_cost", "cost_share")
    )


def capacity_rollup(catalog: Catalog) -> DataFrame:
    """Roll up disk totals by company and speed, by company, and overall, labeled by ``grain``."""
    disks = (
        photos_per_disk(catalog)
        .join(ram_per_disk(catalog).select("disk_id", "total_ram"), "disk_id")
        .withColumnRenamed("n_photos", "n_copies")
        .withColumn("n_disks", lit(1))
    )
    measures = [
        "n_disks",
        "free_space",
        "n_copies",
        "stored_size",
        "storage_cost",
        "total_ram",
    ]
    # A rollup of empty input has no grand total row, so add a placeholder row to guarantee one.
    placeholder_row = disks.sparkSession.range(1).select(lit(0).alias("n_disks"))
    grain = (
        when(grouping("company") == 1, "total")
        .when(grouping("speed") == 1, "company")
        .otherwise("speed")
    )
    return (
        union_by_name([disks, placeholder_row])
        .rollup("company", "speed")
        .agg(grain.alias("grain"), *[total(name).alias(name) for name in measures])
        .filter("n_disks > 0 OR grain = 'total'")
        .select("grain", "company", "speed", *measures)
    )


def replication_classes(catalog: Catalog) -> DataFrame:
    """Aggregate photo count, size and storage cost by replication factor (``n_copies``)."""
    return (
        copies_per_photo(catalog)
        .groupBy("n_copies")
        .agg(
            count("*").alias("n_photos"),
            F.sum("photo_size").alias("logical_size"),
            F.sum(col("photo_size") * col("n_copies")).alias("stored_size"),
            F.sum("storage_cost").alias("storage_cost"),
        )
    )


def find_unused_records(catalog: Catalog) -> DataFrame:
    """Return photos with no copies, RAM modules not attached to a disk, and disks with no photos."""
    link_specs = {PHOTOS: PHOTO_ON_DISK, RAMS: RAM_ON_DISK, DISKS: PHOTO_ON_DISK}
    unused_records = []
    for spec, link_spec in link_specs.items():
        (other_parent,) = [parent for parent in link_spec.parents if parent is not spec]
        links = catalog.raw(link_spec).join(
            catalog.raw(other_parent), other_parent.id_column, "left_semi"
        )
        used_ids = links.select(spec.id_column).distinct()
        unlinked = catalog.raw(spec).join(used_ids, spec.id_column, "left_anti")
        unused_records.append(unlinked.select(record_fields(spec)))
    return union_by_name(unused_records)
