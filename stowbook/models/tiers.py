"""Cluster disks into storage tiers with k-means on (ln speed, ln cost).

MLlib's k-means uses random initialization. This implementation starts from equal-frequency bins
of the disks sorted by speed and can only improve on them, so the tiers are deterministic and never
worse than that baseline.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, lit, log, struct

from stowbook.plans.ordered import preceding
from stowbook.plans.scratch import materialize

Centroid = tuple[float, float]

# Stop iterating once at most this fraction of the disks would be reassigned to another centroid.
CONVERGENCE_TOLERANCE = 0.005


def cluster_disks(disks: DataFrame, n_tiers: int) -> DataFrame:
    """Return each disk's ``tier`` and its centroid, with tiers numbered by ascending centroid."""
    if n_tiers < 1:
        raise ValueError(f"n_tiers must be at least 1, not {n_tiers}")
    disks = disks.select(
        "disk_id", log("speed").alias("x"), log("cost_per_byte").alias("y")
    )
    points = materialize(disks.groupBy("x", "y").count())
    n_points, n_disks = points.agg(count("*"), F.sum("count")).first()
    if n_points <= n_tiers:
        assignment_centroids = centroids = [
            (row.x, row.y) for row in points.collect()
        ] or [(0.0, 0.0)]
    else:
        assignment_centroids, centroids = _run_lloyd(
            points, _init_centroids(points, n_disks, n_tiers), n_disks
        )

    sorted_indices = sorted(range(len(centroids)), key=centroids.__getitem__)
    tiers = [
        struct(
            lit(sorted_indices.index(index) + 1).alias("tier"),
            lit(x).alias("centre_log_speed"),
            lit(y).alias("centre_log_cost"),
        )
        for index, (x, y) in enumerate(centroids)
    ]
    assigned_tier = array(*tiers)[_nearest_centroid(assignment_centroids)["index"]]
    return disks.select("disk_id", assigned_tier.alias("own")).select(
        "disk_id", "own.*"
    )


def _weighted_mean(weight_expr: str) -> Column:
    """Return the mean point weighted by a SQL expression (null coordinates if all weights are 0)."""
    x, y = (
        f"try_divide(sum({weight_expr} * {axis}), sum({weight_expr}))" for axis in "xy"
    )
    return expr(f"struct({x}, {y})")


def _nearest_centroid(centroids: Sequence[Centroid]) -> Column:
    """Return a struct with the nearest centroid's squared ``distance`` and ``index``."""
    candidates = ", ".join(
        f"struct(pow(x - {x}D, 2) + pow(y - {y}D, 2) AS distance, {index} AS index)"
        for index, (x, y) in enumerate(centroids)
    )
    return expr(f"array_min(array({candidates}))")


def _init_centroids(points: DataFrame, n_disks: int, n_tiers: int) -> list[Centroid]:
    """Return the means of equal-frequency bins, splitting a boundary point's weight across bins."""
    bin_sizes = [
        n_disks // n_tiers + (bin_index < n_disks % n_tiers)
        for bin_index in range(n_tiers)
    ]
    means = [
        _weighted_mean(
            f"greatest(least(start + count, {high}) - greatest(start, {low}), 0)"
        )
        for low, high in pairwise(accumulate(bin_sizes, initial=0))
    ]
    with_offsets = preceding(points, [], ["x", "y"], totals={"start": col("count")})
    return [tuple(mean) for mean in with_offsets.agg(*means).first()]


def _run_lloyd(
    points: DataFrame, centroids: list[Centroid], n_disks: int
) -> tuple[list[Centroid], list[Centroid]]:
    """Run Lloyd's algorithm. Return the centroids used for assignment and the cluster means."""
    previous = None
    while True:
        assigned = points.withColumns(
            {
                "now": _nearest_centroid(centroids)["index"],
                "before": _nearest_centroid(previous or centroids)["index"],
            }
        )
        n_reassigned, *means = assigned.agg(
            expr("sum(if(now != before, count, 0))"),
            *[
                _weighted_mean(f"if(now = {index}, count, 0)")
                for index in range(len(centroids))
            ],
        ).first()
        if previous and n_reassigned <= CONVERGENCE_TOLERANCE * n_disks:
            return previous, centroids
        previous, centroids = centroids, [
            tuple(mean) for mean in means if mean[0] is not None
        ]
        if len(centroids) < len(previous):
            previous, centroids = None, _reseed_empty_clusters(
                points, centroids, len(previous)
            )


def _reseed_empty_clusters(
    points: DataFrame, centroids: list[Centroid], n_tiers: int
) -> list[Centroid]:
    """Reseed each empty cluster at the point farthest from its nearest centroid."""
    while len(centroids) < n_tiers:
        farthest = points.orderBy(
            _nearest_centroid(centroids)["distance"].desc(), "x", "y"
        ).first()
        centroids = [*centroids, (farthest.x, farthest.y)]
    return centroids
