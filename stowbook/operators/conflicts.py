"""Analyses of shared photos. Two disks *conflict* if they hold a copy of the same photo."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    least,
    lit,
    struct,
    when,
)

from stowbook.catalog import Catalog
from stowbook.functions.measures import copy_cost, total
from stowbook.operators.usage import top_disks_by_stored_size
from stowbook.plans import graphs
from stowbook.plans.combine import join_aggregate, union_by_name
from stowbook.plans.components import connected_components
from stowbook.plans.distances import shortest_distances
from stowbook.plans.overlap import find_proper_supersets
from stowbook.plans.scratch import materialize, run_concurrently
from stowbook.plans.sets import (
    deduplicate_sets,
    compute_set_fingerprints,
    label_equal_sets,
    member_pairs,
    get_set_members,
)
from stowbook.schema import PHOTO_ON_DISK


def find_conflicting_disks(catalog: Catalog) -> DataFrame:
    """Return the ids of disks that share at least one photo with another disk.

    Subtracts the link rows of a disk's exclusive photos from its total link rows. Duplicate rows
    count on both sides, so no deduplication or self-join is needed.
    """
    links = catalog.raw(PHOTO_ON_DISK)
    all_link_counts = links.join(catalog.photos, "photo_id", "left_semi").withColumn(
        "n", lit(1)
    )
    exclusive_link_counts = (
        links.join(catalog.disks, "disk_id", "left_semi")
        .groupBy("photo_id")
        .agg(
            F.min("disk_id").alias("lowest_disk_id"),
            F.max("disk_id").alias("disk_id"),
            (-count("*")).alias("n"),
        )
        .filter("lowest_disk_id = disk_id")
        .join(catalog.photos.select("photo_id"), "photo_id")
    )
    return (
        union_by_name([all_link_counts, exclusive_link_counts])
        .groupBy("disk_id")
        .agg(F.sum("n").alias("n_shared_rows"))
        .filter("n_shared_rows > 0")
        .join(catalog.disks, "disk_id")
        .select("disk_id")
    )


def compute_loss_exposure(catalog: Catalog) -> DataFrame:
    """Per disk, count and sum the photos stored only on it or only on its manufacturer's disks."""
    photos = (
        catalog.priced_links.groupBy("photo_id", "company")
        .count()
        .groupBy("photo_id")
        .agg(
            (F.sum("count") == 1).alias("is_sole"),
            (count("*") == 1).alias("is_one_company"),
        )
        .join(catalog.photos, "photo_id")
    )
    exposure = (
        join_aggregate(catalog.pairs(PHOTO_ON_DISK), photos, "photo_id")
        .groupBy("disk_id")
        .agg(
            count("*").alias("n_photos"),
            count_if("is_sole").alias("n_sole"),
            total(when(col("is_sole"), col("photo_size"))).alias("sole_size"),
            count_if("is_one_company").alias("n_one_company"),
            total(when(col("is_one_company"), col("photo_size"))).alias(
                "one_company_size"
            ),
        )
    )
    return catalog.disks.select("disk_id").join(exposure, "disk_id", "left").fillna(0)


def find_surplus_copies(catalog: Catalog) -> DataFrame:
    """Return all copies except each photo's cheapest (lowest disk id on ties), with their cost."""
    cheapest_copies = (
        catalog.priced_links.groupBy("photo_id")
        .agg(F.min(struct("cost_per_byte", "disk_id")).alias("kept"))
        .join(catalog.photos, "photo_id")
        .select("photo_id", "photo_size", col("kept.disk_id").alias("kept_disk_id"))
    )
    return (
        join_aggregate(catalog.priced_links, cheapest_copies, "photo_id")
        .filter("disk_id != kept_disk_id")
        .select(
            "photo_id",
            "disk_id",
            "kept_disk_id",
            col("photo_size").alias("freed_space"),
            copy_cost().alias("saved_cost"),
        )
    )


def find_shared_disk_sets(catalog: Catalog) -> DataFrame:
    """Return the photos' distinct disk sets of size two or more, one row per ``member``.

    ``n_owners`` and ``total_size`` aggregate the photos with exactly that set, so downstream cost
    does not grow with the number of identically replicated photos.
    """
    copies = catalog.table(PHOTO_ON_DISK)
    fingerprints = compute_set_fingerprints(copies, "photo_id", "disk_id").filter(
        "set_size > 1"
    )
    disk_sets = deduplicate_sets(
        fingerprints.join(catalog.photos, "photo_id"),
        "photo_id",
        F.sum("photo_size").alias("total_size"),
    )
    return materialize(get_set_members(disk_sets, copies, "photo_id", "disk_id"))


def compute_overlaps(catalog: Catalog) -> DataFrame:
    """Return each conflicting disk pair with its shared photo count, size and Jaccard index."""
    catalog = catalog.with_saved_links(PHOTO_ON_DISK)
    photo_counts = materialize(catalog.table(PHOTO_ON_DISK).groupBy("disk_id").count())
    return (
        member_pairs(find_shared_disk_sets(catalog))
        .groupBy(col("member").alias("disk_a"), col("other_member").alias("disk_b"))
        .agg(
            F.sum("n_owners").alias("n_shared"),
            F.sum("total_size").alias("shared_size"),
        )
        .join(photo_counts.toDF("disk_a", "n_a"), "disk_a")
        .join(photo_counts.toDF("disk_b", "n_b"), "disk_b")
        .withColumn("jaccard", expr("n_shared / (n_a + n_b - n_shared)"))
        .select("disk_a", "disk_b", "n_shared", "shared_size", "jaccard")
    )


def find_covered_disks(catalog: Catalog) -> DataFrame:
    """Return the disks whose photos are a subset of another disk's photos.

    Disks with identical photo sets are grouped by fingerprint, without pairwise comparison. One
    representative per group is checked for proper supersets, only among the disks that hold its
    rarest photo.
    """
    copies = catalog.with_saved_links(PHOTO_ON_DISK).table(PHOTO_ON_DISK)
    disks = materialize(label_equal_sets(copies, "disk_id", "photo_id"))
    representatives = disks.filter("disk_id = set_id")
    supersets = find_proper_supersets(
        get_set_members(representatives, copies, "disk_id", "photo_id")
    ).join(
        representatives.select(col("set_id").alias("other_id"), "n_owners"), "other_id"
    )
    duplicates = disks.filter("disk_id != set_id").select(
        "set_id", col("disk_id").alias("twin_id")
    )
    coverage = (
        union_by_name([supersets, duplicates])
        .groupBy("set_id")
        .agg(
            total("n_owners").alias("n_larger"),
            F.min("other_id").alias("lowest_larger"),
            F.min("twin_id").alias("second_twin"),
        )
    )
    lowest_duplicate_id = expr("if(disk_id = set_id, second_twin, set_id)")
    return join_aggregate(disks, coverage, "set_id").select(
        "disk_id",
        col("set_size").alias("n_photos"),
        (col("n_larger") + col("n_owners") - 1).alias("n_covering"),
        least("lowest_larger", lowest_duplicate_id).alias("covering_disk_id"),
        (col("n_owners") > 1).alias("has_twin"),
    )


def find_conflict_components(catalog: Catalog) -> DataFrame:
    """Label each disk with the lowest disk id in its connected component of the conflict graph."""
    copies = catalog.with_saved_links(PHOTO_ON_DISK).table(PHOTO_ON_DISK)
    # Count each photo on its lowest disk id, and add edges from its other disks to that disk.
    anchor_disks = materialize(
        copies.groupBy("photo_id").agg(F.min("disk_id").alias("home"))
    )
    labels = connected_components(
        copies.join(anchor_disks, "photo_id").select("disk_id", "home")
    )
    disks = materialize(
        catalog.disks.join(labels.toDF("disk_id", "component"), "disk_id", "left")
        .join(
            anchor_disks.groupBy(col("home").alias("disk_id")).count(),
            "disk_id",
            "left",
        )
        .select("disk_id", coalesce("component", "disk_id").alias("component"), "count")
    )
    component_stats = disks.groupBy("component").agg(
        F.min("disk_id").alias("group_id"),
        count("*").alias("n_disks"),
        total("count").alias("n_photos"),
    )
    return join_aggregate(disks, component_stats, "component").select(
        "disk_id", "group_id", "n_disks", "n_photos"
    )


def compute_hops_from_fullest(catalog: Catalog) -> DataFrame:
    """Return each disk's distance in the conflict graph from the disk storing the most data."""
    catalog = catalog.with_saved_links(PHOTO_ON_DISK)
    source = top_disks_by_stored_size(catalog, 1).select(col("disk_id").alias("member"))
    distances = shortest_distances(find_shared_disk_sets(catalog), source)
    return catalog.disks.select("disk_id").join(
        distances.toDF("disk_id", "hops"), "disk_id", "left"
    )


def build_maintenance_schedule(
    catalog: Catalog, block_rows: int = graphs.BLOCK_ROWS
) -> DataFrame:
    """Return each disk's conflict count and a ``round_no`` that no conflicting disk shares."""
    members = find_shared_disk_sets(catalog.with_saved_links(PHOTO_ON_DISK))
    degrees, colours = run_concurrently(
        members.sparkSession,
        lambda graph_fn: materialize(graph_fn(members)),
        [
            graphs.neighbour_counts,
            partial(graphs.greedy_colours, block_rows=block_rows),
        ],
    )
    return (
        catalog.disks.select(col("disk_id").alias("member"))
        .join(degrees, "member", "left")
        .join(colours, "member", "left")
        .fillna(0)
        .select(
            col("member").alias("disk_id"),
            col("n_neighbours").alias("n_conflicts"),
            (col("colour") + 1).alias("round_no"),
        )
    )
