"""Jobs that compute estimates from sketches or from models trained on the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_intersect, isnotnull, posexplode, size

from stowbook.functions.measures import total
from stowbook.jobs.workspace import Workspace, open_catalog
from stowbook.models import disk_price, next_disks, photo_size, tiers
from stowbook.operators import estimates
from stowbook.plans.scratch import materialize


def approx_distinct_per_company(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the number of distinct photos and descriptions on each company's disks."""
    return estimates.distinct_per_company(open_catalog(spark, source))


def approx_size_percentiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the median and upper percentiles of photo size on each company's disks."""
    return estimates.size_percentiles(open_catalog(spark, source))


def approx_frequent_descriptions(
    spark: SparkSession, source: str, min_share: float = 0.01
) -> DataFrame:
    """Find the descriptions that occur in at least ``min_share`` of all photos."""
    return estimates.frequent_descriptions(
        open_catalog(spark, source).photos, min_share
    )


def approx_similar_disks(
    spark: SparkSession, source: str, sought: float = 0.8, accepted: float = 0.7
) -> DataFrame:
    """Find pairs of disks with nearly the same photos, such as mirrors that have drifted.

    Finds pairs with similarity >= ``sought``; some pairs down to ``accepted`` may be included.
    """
    if not 0 < accepted <= sought <= 1:
        raise ValueError(
            "similarities lie between 0 and 1, and accepted is at most sought"
        )
    return estimates.find_similar_disks(open_catalog(spark, source), sought, accepted)


def approx_fitting_counts(spark: SparkSession, source: str) -> DataFrame:
    """Estimate, for each disk, how many photos are small enough to fit in its free space."""
    return estimates.approx_fit_counts(open_catalog(spark, source))


def predict_photo_size(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    requests: str | None = None,
) -> DataFrame:
    """Predict the size of each incoming photo from its description.

    The model is trained on stored photos only. Its error on incoming photos with a known size
    is logged and saved as ``size_errors``, along with the error of a median baseline.
    """
    workspace = Workspace(spark, source, output, requests)
    incoming_photos = workspace.calls("add_photo").filter(isnotnull("description"))
    model = photo_size.SizeModel.fit(workspace.catalog.photos)
    predictions = materialize(model.predict(incoming_photos).drop("description"))
    workspace.report("size_errors", photo_size.evaluate_predictions(predictions))
    return predictions.select("seq", "predicted_size")


def disk_price_model(spark: SparkSession, source: str) -> DataFrame:
    """Compare each disk's price with the price predicted from its speed and company."""
    return disk_price.expected_prices(open_catalog(spark, source).disks)


def disk_tiers(spark: SparkSession, source: str, n_tiers: int = 4) -> DataFrame:
    """Cluster disks into storage tiers by speed and cost, numbered from slowest to fastest."""
    return tiers.cluster_disks(open_catalog(spark, source).disks, n_tiers)


def suggest_disks(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    requests: str | None = None,
    k: int = 3,
) -> DataFrame:
    """Recommend the top ``k`` disks that each placed photo is most likely to be copied to next.

    The model is trained on stored copies only. ``is_requested`` flags recommendations that match
    a call in the log. The hit count is logged and saved as ``suggestion_hits``, along with that
    of a popularity baseline.
    """
    workspace = Workspace(spark, source, output, requests)
    recs = next_disks.recommend_disks(workspace.catalog, k)
    recs = materialize(
        next_disks.with_requested_disks(recs, workspace.deliveries("add_photo_to_disk"))
    )
    hit_counts = recs.agg(
        total(size(array_intersect("likeliest", "requested"))).alias("model_hits"),
        total(size(array_intersect("popular", "requested"))).alias("baseline_hits"),
    )
    workspace.report("suggestion_hits", hit_counts)
    return recs.select(
        "*", posexplode("likeliest").alias("place", "disk_id")
    ).selectExpr(
        "photo_id",
        "place + 1 AS pos",
        "disk_id",
        "array_contains(requested, disk_id) AS is_requested",
    )
