"""Queries for which photos fit which disks. Photos are checked independently; exact fits count."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    desc,
    explode,
    getbit,
    least,
    length,
    lit,
    sequence,
    struct,
    transform,
)

from stowbook.catalog import Catalog
from stowbook.functions.measures import copy_cost
from stowbook.operators.usage import ram_per_disk
from stowbook.plans.combine import flag_matches, join_aggregate, union_by_name
from stowbook.plans.ranking import top_k, top_k_per_group, explode_positions
from stowbook.plans.scratch import materialize
from stowbook.plans.thresholds import (
    MAX_WEIGHT,
    clamp_bound,
    count_within_bounds,
    top_k_within_bounds,
)
from stowbook.schema import PHOTO_ON_DISK

PLACEMENT_KEY = list(PHOTO_ON_DISK.key)


def photos_fitting(catalog: Catalog, k: int, descending: bool = True) -> DataFrame:
    """Return the first ``k`` photos by id that fit each disk's free space."""
    disks = catalog.disks.select("disk_id", clamp_bound(col("free_space")))
    return _top_k_fitting_photos(catalog.photos, disks, k, descending)


def photos_fitting_with_ram(
    catalog: Catalog, k: int, descending: bool = False
) -> DataFrame:
    """Return the first ``k`` photos by id that fit both each disk's free space and its total RAM."""
    disks = ram_per_disk(catalog).select(
        "disk_id", clamp_bound(least("free_space", "total_ram"))
    )
    return _top_k_fitting_photos(catalog.photos, materialize(disks), k, descending)


def fit_counts(catalog: Catalog) -> DataFrame:
    """Return every disk with ``n_fit``, the number of stored photos that fit its free space."""
    disks = catalog.disks.select("*", clamp_bound(col("free_space")))
    counts = count_within_bounds(
        catalog.photos.select(col("photo_size").alias("weight")), disks
    )
    return (
        disks.join(counts, "bound").withColumnRenamed("n_within", "n_fit").drop("bound")
    )


def top_disks_by_fit_count(catalog: Catalog, k: int) -> DataFrame:
    """Return the top ``k`` disks by fit count, breaking ties by highest speed, then lowest id."""
    order = [desc("n_fit"), desc("speed"), "disk_id"]
    return top_k(fit_counts(catalog), order, k).select("pos", "disk_id", "n_fit")


def cheapest_eligible_disks(catalog: Catalog) -> DataFrame:
    """For each photo, find the cheapest disk that has enough free space and no copy of it.

    Ties are broken by lowest id. If no disk is eligible, ``disk_id`` and ``added_cost`` are null.
    Looking up the cheapest disk per size resolves most photos. Photos already stored on that disk
    fall back to a second search.
    """
    catalog = catalog.with_saved_links(PHOTO_ON_DISK)
    copies = catalog.table(PHOTO_ON_DISK)
    # Subtracting from MAX_WEIGHT turns "free_space >= photo_size" into "weight <= bound".
    disks = catalog.disks.select(
        "disk_id",
        "cost_per_byte",
        (MAX_WEIGHT - clamp_bound(col("free_space"))).alias("weight"),
    )
    photos = catalog.photos.select(
        "photo_id", "photo_size", (MAX_WEIGHT - col("photo_size")).alias("bound")
    )
    scored_disks = disks.withColumn("score", struct("cost_per_byte", "disk_id"))
    cheapest = top_k_within_bounds(scored_disks, photos, 1).select("bound", "score.*")
    candidates = photos.join(cheapest, "bound", "left")
    candidates = materialize(flag_matches(candidates, copies, PLACEMENT_KEY, "is_held"))
    conflicts = candidates.filter("is_held").select(photos.columns)
    fallbacks = conflicts.join(
        _cheapest_disks_without_copy(conflicts, disks, copies), "photo_id", "left"
    )
    return union_by_name([candidates.filter("NOT is_held"), fallbacks]).select(
        "photo_id", "disk_id", copy_cost().alias("added_cost")
    )


def _top_k_fitting_photos(
    photos: DataFrame, disks: DataFrame, k: int, descending: bool
) -> DataFrame:
    sign = -1 if descending else 1
    items = photos.select(
        col("photo_size").alias("weight"), (col("photo_id") * sign).alias("score")
    )
    return disks.join(top_k_within_bounds(items, disks, k), "bound").select(
        "disk_id", "pos", (col("score") * sign).alias("photo_id")
    )


def _cheapest_disks_without_copy(
    photos: DataFrame, disks: DataFrame, copies: DataFrame
) -> DataFrame:
    """Find each photo's cheapest eligible disk using only equi-joins. Exact for any copy count.

    The weights up to a bound decompose into at most 32 dyadic ranges, one per set bit of
    ``bound + 1``. If a photo is stored on ``h`` disks in a range, the cheapest other disk in that
    range is among its ``h + 1`` cheapest. A photo therefore joins to at most one disk per existing
    copy, plus 32.
    """
    end = col("bound").cast("bigint") + 1
    search_ranges = photos.select("photo_id", _explode_dyadic_ranges(end, bit=1))
    # A disk with a copy belongs to the range of the highest bit where its weight differs from `end`.
    level = length(F.bin(end.bitwiseXOR(col("weight")))) - 1
    copy_ranges = (
        copies.join(photos, "photo_id")
        .join(disks, "disk_id")
        .filter("weight <= bound")
        .select("photo_id", _range_id(end, level).alias("range_id"))
    )
    search_depths = materialize(
        union_by_name([search_ranges, copy_ranges])
        .groupBy("photo_id", "range_id")
        .count()
    )

    disk_ranges = disks.select(
        "disk_id", "cost_per_byte", _explode_dyadic_ranges(col("weight"), bit=0)
    )
    max_depth = search_depths.agg(F.max("count")).first()[0] or 1
    ranked = top_k_per_group(
        disk_ranges, ["range_id"], ["cost_per_byte", "disk_id"], max_depth
    )
    return (
        join_aggregate(
            explode_positions(search_depths, col("count")), ranked, ["range_id", "pos"]
        )
        .join(copies, PLACEMENT_KEY, "left_anti")
        .groupBy("photo_id")
        .agg(F.min(struct("cost_per_byte", "disk_id")).alias("best"))
        .select("photo_id", "best.*")
    )


def _explode_dyadic_ranges(value: Column, bit: int) -> Column:
    """Explode to one ``range_id`` per bit position at which ``value`` has the given ``bit``."""
    levels = F.filter(
        sequence(lit(0), lit(31)), lambda level: getbit(value, level) == bit
    )
    return explode(transform(levels, lambda level: _range_id(value, level))).alias(
        "range_id"
    )


def _range_id(value: Column, level: Column) -> Column:
    """Return the id of the weight range with ``value``'s bits above ``level`` and a 0 at ``level``."""
    return call_function("shiftright", value.cast("bigint"), level + 1) * 32 + level
