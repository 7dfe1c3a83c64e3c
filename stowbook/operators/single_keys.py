"""Point queries for one photo, disk, RAM module or description, using the key as a scan filter.

Each function returns a small dict of named results, which is empty if the key is not found.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, col, desc

from stowbook.catalog import Catalog
from stowbook.operators import usage
from stowbook.plans.scratch import materialize
from stowbook.schema import PHOTO_ON_DISK

N_FITTING, N_CLOSE = 5, 10


def about_photo(catalog: Catalog, photo_id: int) -> dict[str, Any]:
    """Return a photo's fields and the lowest ids of other photos on at least half of its disks."""
    filtered_catalog = catalog.only("photo_id", photo_id)
    photo = filtered_catalog.photos.first()
    if photo is None:
        return {}
    disks = materialize(filtered_catalog.table(PHOTO_ON_DISK).select("disk_id"))
    close_photos = catalog.photos.filter(col("photo_id") != photo_id)
    if n_disks := disks.count():
        shared_links = (
            catalog.raw(PHOTO_ON_DISK).join(disks, "disk_id", "left_semi").distinct()
        )
        matches = (
            shared_links.groupBy("photo_id").count().filter(2 * col("count") >= n_disks)
        )
        close_photos = close_photos.join(matches, "photo_id", "left_semi")
    return {
        **photo.asDict(),
        "photo_description": photo.description,
        "close_ids": _collect_top_photo_ids(close_photos, asc("photo_id"), N_CLOSE),
    }


def about_disk(catalog: Catalog, disk_id: int) -> dict[str, Any]:
    """Return a disk's fields and metrics, and the top photo ids that fit its free space and RAM."""
    filtered_catalog = catalog.only("disk_id", disk_id)
    avg_sizes = usage.photos_per_disk(filtered_catalog).select("disk_id", "avg_size")
    disk = usage.ram_per_disk(filtered_catalog).join(avg_sizes, "disk_id").first()
    if disk is None:
        return {}
    fitting_photos = catalog.photos.filter(col("photo_size") <= disk.free_space)
    fitting_ram_photos = fitting_photos.filter(col("photo_size") <= disk.total_ram)
    return {
        **disk.asDict(),
        "disk_company": disk.company,
        "fitting_ids": _collect_top_photo_ids(
            fitting_photos, desc("photo_id"), N_FITTING
        ),
        "fitting_ram_ids": _collect_top_photo_ids(
            fitting_ram_photos, asc("photo_id"), N_FITTING
        ),
    }


def about_ram(catalog: Catalog, ram_id: int) -> dict[str, Any]:
    ram = catalog.only("ram_id", ram_id).rams.first()
    return {} if ram is None else {**ram.asDict(), "ram_company": ram.company}


def about_description(catalog: Catalog, description: str, num: int) -> dict[str, Any]:
    """Return the cost of a description's copies and whether any disk holds at least ``num``."""
    filtered_catalog = catalog.only("description", description)
    costs = usage.cost_per_description(filtered_catalog)
    max_counts = usage.max_disk_count_per_description(filtered_catalog)
    row = costs.join(max_counts, "description").first()
    if row is None:
        return {}
    return {"total_cost": row.total_cost, "has_at_least": row.max_on_one_disk >= num}


def _collect_top_photo_ids(photos: DataFrame, order_by: Column, k: int) -> list[int]:
    return [
        row.photo_id
        for row in photos.select("photo_id").orderBy(order_by).limit(k).collect()
    ]
