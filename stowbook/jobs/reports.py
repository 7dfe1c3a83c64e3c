"""Reports over the stored catalog, each covering all disks, photos or descriptions.

An optional ``disk_id``, ``photo_id`` or ``description`` filters a report to that key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, try_divide

from stowbook.jobs.workspace import open_catalog
from stowbook.operators import closeness, conflicts, fitting, usage
from stowbook.plans.combine import flag_matches, literal_table


def average_photo_size(
    spark: SparkSession, source: str, disk_id: int | None = None
) -> DataFrame:
    """Return the average photo size per disk, or 0 for an empty disk."""
    catalog = open_catalog(spark, source).only("disk_id", disk_id)
    return usage.photos_per_disk(catalog).select("disk_id", "avg_size")


def total_ram(
    spark: SparkSession, source: str, disk_id: int | None = None
) -> DataFrame:
    """Return the total RAM per disk. A shared module counts in full for each of its disks."""
    catalog = open_catalog(spark, source).only("disk_id", disk_id)
    return usage.ram_per_disk(catalog).select("disk_id", "total_ram")


def company_exclusive(
    spark: SparkSession, source: str, disk_id: int | None = None
) -> DataFrame:
    """Check whether each disk has only RAM from its own manufacturer; true if it has no RAM."""
    catalog = open_catalog(spark, source).only("disk_id", disk_id)
    return usage.ram_per_disk(catalog).select("disk_id", "is_exclusive")


def cost_for_description(
    spark: SparkSession, source: str, description: str | None = None
) -> DataFrame:
    """Return the total storage cost of all photo replicas per description."""
    return usage.cost_per_description(
        open_catalog(spark, source).only("description", description)
    )


def disk_with_at_least(
    spark: SparkSession, source: str, num: int = 3, description: str | None = None
) -> DataFrame:
    """Check, per description, whether any single disk stores at least ``num`` matching photos."""
    if num < 1:
        raise ValueError(f"num must be at least 1, not {num}")
    max_counts = usage.max_disk_count_per_description(
        open_catalog(spark, source).only("description", description)
    )
    return max_counts.withColumn("has_at_least", col("max_on_one_disk") >= num)


def disks_with_most_data(spark: SparkSession, source: str, k: int = 5) -> DataFrame:
    """Return the top ``k`` disks by total size of stored photos."""
    return usage.top_disks_by_stored_size(open_catalog(spark, source), k)


def photos_fitting_disk(
    spark: SparkSession, source: str, k: int = 5, disk_id: int | None = None
) -> DataFrame:
    """Return, per disk, the ``k`` highest ids of photos that fit in its free space."""
    return fitting.photos_fitting(
        open_catalog(spark, source).only("disk_id", disk_id), k
    )


def photos_fitting_disk_and_ram(
    spark: SparkSession, source: str, k: int = 5, disk_id: int | None = None
) -> DataFrame:
    """Return, per disk, the ``k`` lowest ids of photos that fit in both its free space and RAM."""
    return fitting.photos_fitting_with_ram(
        open_catalog(spark, source).only("disk_id", disk_id), k
    )


def most_available_disks(spark: SparkSession, source: str, k: int = 5) -> DataFrame:
    """Return the top ``k`` disks by number of photos that would individually fit on them."""
    return fitting.top_disks_by_fit_count(open_catalog(spark, source), k)


def cheapest_disk_for_photo(spark: SparkSession, source: str) -> DataFrame:
    """Return, per photo, the cheapest disk with room for another replica and the added cost."""
    return fitting.cheapest_eligible_disks(open_catalog(spark, source))


def close_photos(
    spark: SparkSession, source: str, k: int = 10, photo_id: int | None = None
) -> DataFrame:
    """Return, per photo, the ``k`` lowest ids of other photos on at least half of its disks."""
    query_ids = (
        None
        if photo_id is None
        else literal_table(spark, "photo_id bigint", [[photo_id]])
    )
    return closeness.lowest_close_photos(open_catalog(spark, source), k, query_ids)


def disk_report(spark: SparkSession, source: str) -> DataFrame:
    """Return all per-disk metrics: contents, fill ratio, cost, RAM, conflicts and fit counts."""
    catalog = open_catalog(spark, source)
    disks = (
        usage.photos_per_disk(catalog)
        .join(
            usage.ram_per_disk(catalog).select("disk_id", "total_ram", "is_exclusive"),
            "disk_id",
        )
        .join(fitting.fit_counts(catalog).select("disk_id", "n_fit"), "disk_id")
    )
    disks = flag_matches(
        disks, conflicts.find_conflicting_disks(catalog), ["disk_id"], "is_conflicting"
    )
    return disks.select(
        "disk_id",
        "n_photos",
        "stored_size",
        "avg_size",
        try_divide("stored_size", col("stored_size") + col("free_space")).alias(
            "fill_ratio"
        ),
        "storage_cost",
        "total_ram",
        "is_exclusive",
        "is_conflicting",
        "n_fit",
    )


def company_capacity_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Roll up disks, space, RAM and cost by manufacturer and speed, with subtotals and a total."""
    return usage.capacity_rollup(open_catalog(spark, source))


def costliest_descriptions_per_company(
    spark: SparkSession, source: str, k: int = 5
) -> DataFrame:
    """Return the top ``k`` descriptions by storage cost for each disk manufacturer."""
    return usage.top_descriptions_by_cost(open_catalog(spark, source), k)


def replication_profile(spark: SparkSession, source: str) -> DataFrame:
    """Return the photo count, space and cost for each replication factor, including zero."""
    return usage.replication_classes(open_catalog(spark, source))


def unused_records(spark: SparkSession, source: str) -> DataFrame:
    """Return photos with no replicas, unattached RAM modules and disks with no photos."""
    unused = usage.find_unused_records(open_catalog(spark, source))
    return unused.withColumn("amount", col("amount").try_cast("int"))


def conflicting_disks(spark: SparkSession, source: str) -> DataFrame:
    """Return the disks that share a photo with another disk."""
    return conflicts.find_conflicting_disks(open_catalog(spark, source))


def sole_copy_risk(spark: SparkSession, source: str) -> DataFrame:
    """Return, per disk, the data lost if it fails alone or with all its manufacturer's disks."""
    return conflicts.compute_loss_exposure(open_catalog(spark, source))


def disk_overlaps(spark: SparkSession, source: str) -> DataFrame:
    """Return every pair of disks that share photos, with the size of the overlap."""
    return conflicts.compute_overlaps(open_catalog(spark, source))


def redundant_disks(spark: SparkSession, source: str) -> DataFrame:
    """Return disks that could be decommissioned because one other disk stores all their photos."""
    return conflicts.find_covered_disks(open_catalog(spark, source))


def surplus_copy_savings(spark: SparkSession, source: str) -> DataFrame:
    """Return every replica except each photo's cheapest, with its size and storage cost."""
    return conflicts.find_surplus_copies(open_catalog(spark, source))


def conflict_groups(spark: SparkSession, source: str) -> DataFrame:
    """Return connected components of disks that share photos; each can be moved independently."""
    return conflicts.find_conflict_components(open_catalog(spark, source))


def conflict_distance(spark: SparkSession, source: str) -> DataFrame:
    """Return each disk's hop count from the disk with the most data in the shared-photo graph."""
    return conflicts.compute_hops_from_fullest(open_catalog(spark, source))
