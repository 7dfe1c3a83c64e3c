"""Approximate reports built from fixed-size, mergeable sketches."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    least,
    lit,
    percentile_approx,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    xxhash64,
)

from stowbook.catalog import Catalog
from stowbook.plans.overlap import mark_probes
from stowbook.plans.scratch import materialize
from stowbook.plans.sets import (
    deduplicate_sets,
    compute_set_fingerprints,
    member_pairs,
    get_set_members,
)
from stowbook.schema import PHOTO_ON_DISK

# 2^14 registers give a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14
# 2^10 hashes per disk: exact up to that many photos, with a standard error of about 0.02 above it.
CONTENT_SKETCH_BITS = 10
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
N_QUANTILES = 250


def distinct_per_company(catalog: Catalog) -> DataFrame:
    """Return each company's disk count and approximate distinct photo and description counts.

    HLL sketches ignore duplicates, so the link rows need no deduplication. Descriptions are hashed
    first to keep long strings out of the shuffle, and because the sketch would skip empty strings.
    """
    photos = catalog.photos.select(
        "photo_id", xxhash64("description").alias("description")
    )
    estimates = [
        hll_sketch_estimate(hll_sketch_agg(column, DISTINCT_SKETCH_BITS)).alias(name)
        for name, column in [
            ("approx_photos", "photo_id"),
            ("approx_descriptions", "description"),
        ]
    ]
    distinct_counts = (
        catalog.raw(PHOTO_ON_DISK)
        .join(photos, "photo_id")
        .join(catalog.disks, "disk_id")
        .groupBy("company")
        .agg(*estimates)
    )
    disk_counts = catalog.disks.groupBy("company").agg(count("*").alias("n_disks"))
    return disk_counts.join(distinct_counts, "company", "left").fillna(0)


def size_percentiles(catalog: Catalog) -> DataFrame:
    """Return each company's copy count and approximate p50, p90 and p99 copy sizes."""
    percentiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    sizes = percentile_approx(
        "photo_size", list(percentiles.values()), QUANTILE_ACCURACY
    )
    return catalog.copies.groupBy("company").agg(
        count("*").alias("n_copies"),
        *[sizes[i].alias(name) for i, name in enumerate(percentiles)],
    )


def frequent_descriptions(photos: DataFrame, min_support: float) -> DataFrame:
    """Return descriptions with a relative frequency of at least ``min_support``, and their counts.

    A frequent-items sketch yields at most ``2 / min_support`` candidates with no false negatives.
    Only those candidates are counted, so the long tail is never shuffled.
    """
    (candidates,) = photos.freqItems(["description"], min_support / 2).first()
    return (
        photos.filter(col("description").isin(candidates))
        .groupBy("description")
        .agg(count("*").alias("approx_photos"))
        .filter(col("approx_photos") / max(photos.count(), 1) >= min_support)
    )


def find_similar_disks(catalog: Catalog, sought: float, accepted: float) -> DataFrame:
    """Find pairs of disks with near-duplicate photo sets, by Jaccard similarity.

    Uses prefix filtering: two disks that reach the target similarity ``sought`` must share one of
    their rarest photos, so only those are indexed and a widely replicated photo alone generates no
    candidates. Candidates that pass a set-size filter are compared with theta sketches. A pair is
    returned if its estimate is at least ``accepted``, a threshold that allows for sketch error.
    """
    copies = catalog.with_saved_links(PHOTO_ON_DISK).table(PHOTO_ON_DISK)
    members = copies.select(
        col("disk_id").alias("set_id"), col("photo_id").alias("member")
    )
    set_stats = materialize(
        members.groupBy("set_id").agg(
            count("*").alias("n_photos"),
            ceil(count("*") * Decimal(str(sought))).cast("bigint").alias("need"),
            theta_sketch_agg("member", CONTENT_SKETCH_BITS).alias("sketch"),
        )
    )
    sizes = set_stats.drop("sketch")
    sketches = set_stats.select("set_id", "sketch")
    probes = mark_probes(members.join(sizes, "set_id"), members).filter("is_probe")
    prefix_index = materialize(
        probes.select("member", "set_id").toDF("photo_id", "disk_id")
    )

    intersection_size = theta_sketch_estimate(
        theta_intersection("sketch_a", "sketch_b")
    )
    union_size = theta_sketch_estimate(theta_union("sketch_a", "sketch_b"))
    return (
        _disk_pairs_sharing_photos(prefix_index)
        .join(sizes.toDF("disk_a", "n_a", "need_a"), "disk_a")
        .join(sizes.toDF("disk_b", "n_b", "need_b"), "disk_b")
        .filter("n_a >= need_b AND n_b >= need_a")
        .join(sketches.toDF("disk_a", "sketch_a"), "disk_a")
        .join(sketches.toDF("disk_b", "sketch_b"), "disk_b")
        .withColumn(
            "approx_similarity", least(intersection_size / union_size, lit(1.0))
        )
        .filter(col("approx_similarity") >= accepted)
        .select("disk_a", "disk_b", "approx_similarity")
    )


def approx_fit_counts(catalog: Catalog) -> DataFrame:
    """Estimate how many photos fit each disk, to within 0.5% of the total photo count.

    One pass over the photos computes evenly spaced size quantiles, so the disks only need a scan.
    """
    probabilities = [(index + 0.5) / N_QUANTILES for index in range(N_QUANTILES)]
    n_photos, quantiles = catalog.photos.agg(
        count("*"), percentile_approx("photo_size", probabilities, QUANTILE_ACCURACY)
    ).first()
    quantile_array = lit(quantiles or []).cast("array<int>")
    n_fitting_quantiles = F.size(
        F.filter(quantile_array, lambda size: size <= col("free_space"))
    )
    estimate = F.round(n_fitting_quantiles / N_QUANTILES * n_photos).cast("bigint")
    return catalog.disks.select("disk_id", "free_space", estimate.alias("approx_fit"))


def _disk_pairs_sharing_photos(copies: DataFrame) -> DataFrame:
    """Return disk pairs that share a photo, deduplicating identical disk sets before pairing."""
    fingerprints = compute_set_fingerprints(copies, "photo_id", "disk_id").filter(
        "set_size > 1"
    )
    members = get_set_members(
        deduplicate_sets(fingerprints, "photo_id"), copies, "photo_id", "disk_id"
    )
    return (
        member_pairs(members)
        .selectExpr("member AS disk_a", "other_member AS disk_b")
        .distinct()
    )
