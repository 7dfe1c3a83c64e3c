"""Materialized view of cost per description, updated incrementally as calls remove copies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from stowbook.catalog import Catalog
from stowbook.functions.checks import any_of
from stowbook.functions.measures import copy_cost
from stowbook.operators.usage import cost_per_description
from stowbook.plans.combine import flag_matches, repartition_evenly
from stowbook.schema import PHOTO_ON_DISK

# Maps each operation that removes copies to the join keys that match those copies.
COPY_REMOVAL_OPS = {
    "remove_photo_from_disk": ("photo_id", "disk_id"),
    "delete_photo": ("photo_id",),
    "delete_disk": ("disk_id",),
}


def compute_initial_costs(catalog: Catalog) -> DataFrame:
    """Return the cost table before any calls are applied."""
    return cost_per_description(catalog).select(
        "description",
        col("total_cost").alias("cost_before"),
        lit(0).cast("bigint").alias("copies_lost"),
        col("total_cost").alias("cost_after"),
    )


def find_newly_removed_copies(
    catalog: Catalog, calls: DataFrame, already_removed: DataFrame
) -> DataFrame:
    """Return the copies that ``calls`` remove, with their cost, excluding ``already_removed``."""
    copies = catalog.pairs(PHOTO_ON_DISK)
    for op, join_keys in COPY_REMOVAL_OPS.items():
        removed_keys = calls.filter(col("op") == op).select(*join_keys).distinct()
        copies = flag_matches(copies, repartition_evenly(removed_keys), join_keys, op)
    return (
        copies.filter(any_of(col(op) for op in COPY_REMOVAL_OPS))
        .join(already_removed, list(PHOTO_ON_DISK.key), "left_anti")
        .join(catalog.photos, "photo_id")
        .join(catalog.disks, "disk_id")
        .select("photo_id", "disk_id", "description", copy_cost().alias("copy_cost"))
    )


def compute_updated_costs(costs: DataFrame, removed_copies: DataFrame) -> DataFrame:
    """Return the cost table rows affected by the removed copies, with their new values."""
    deltas = removed_copies.groupBy("description").agg(
        count("*").alias("n_lost"), F.sum("copy_cost").alias("lost_cost")
    )
    return costs.join(deltas, "description").select(
        "description",
        "cost_before",
        (col("copies_lost") + col("n_lost")).alias("copies_lost"),
        (col("cost_after") - col("lost_cost")).alias("cost_after"),
    )
