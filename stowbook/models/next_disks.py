"""Recommend the disks a photo is likely to be copied to next.

This is item-to-item collaborative filtering: disks that share many photos are neighbours (the
``companion`` column). A disk's score is its popularity plus its highest co-occurrence strength with
any of the photo's current disks. The top ``k`` disks for a photo on ``n`` disks are therefore among
the most popular disks and the top ``n + k`` neighbours of each current disk, so only those are
scored. Photos on the same disks get the same recommendations, so each distinct disk set is scored
once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    desc,
    expr,
    flatten,
    floor,
    inline,
    least,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from stowbook.catalog import Catalog
from stowbook.plans.combine import join_aggregate, union_by_name
from stowbook.plans.ordered import preceding
from stowbook.plans.ranking import top_k_per_group, explode_positions
from stowbook.plans.scratch import materialize, materialize_all
from stowbook.plans.sets import label_equal_sets, get_set_members
from stowbook.schema import PHOTO_ON_DISK

# Added to a disk's photo count so that a single shared photo carries little weight.
SMOOTHING = 5

# Number of neighbours packed into one row, and target number of a set's disks per salt bucket.
PAGE_SIZE = 32


def recommend_disks(catalog: Catalog, k: int) -> DataFrame:
    """For each photo with at least one copy, recommend ``k`` disks that don't already store it.

    Each row has ``photo_id`` and two lists: ``likeliest``, ranked by model score, and ``popular``,
    ranked by popularity alone. The most popular disks are always candidates, so a list is shorter
    than ``k`` only if fewer than ``k`` disks lack the photo.
    """
    if k < 1:
        raise ValueError(f"a list needs at least 1 place, not {k}")
    copies = catalog.with_saved_links(PHOTO_ON_DISK).table(PHOTO_ON_DISK)
    photo_sets, disks = materialize_all(
        label_equal_sets(copies, "photo_id", "disk_id"),
        catalog.disks.join(copies.groupBy("disk_id").count(), "disk_id", "left").select(
            col("disk_id").alias("member"), coalesce("count", lit(0)).alias("n_photos")
        ),
    )
    disk_sets = photo_sets.filter("photo_id = set_id")
    members = materialize(
        get_set_members(disk_sets, copies, "photo_id", "disk_id").join(disks, "member")
    )
    popularity = col("n_photos") / max(photo_sets.count(), 1)
    disks = disks.withColumn("popularity", popularity)
    candidates = [
        _get_neighbour_candidates(members, _rank_cooccurring_disks(members, disks), k),
        _get_popular_candidates(disk_sets, disks, k),
        members.select("set_id", "set_size", "member", lit(True).alias("is_own")),
    ]
    recommendations = _select_top_k_lists(union_by_name(candidates), k)
    return join_aggregate(photo_sets, recommendations, "set_id").select(
        "photo_id", "likeliest", "popular"
    )


def with_requested_disks(recommendations: DataFrame, requests: DataFrame) -> DataFrame:
    """Add ``requested``: the recommended disks that also appear in ``requests`` for that photo."""
    requests = requests.selectExpr("photo_id AS requested_id", "disk_id")
    join_condition = "photo_id = requested_id AND array_contains(concat(likeliest, popular), disk_id)"
    return (
        recommendations.join(requests, expr(join_condition), "left")
        .groupBy(recommendations.columns)
        .agg(collect_set("disk_id").alias("requested"))
    )


def _get_neighbour_candidates(
    members: DataFrame, neighbours: DataFrame, k: int
) -> DataFrame:
    """Return the top ``set_size + k`` neighbours of each disk in each set."""
    pages = materialize(
        neighbours.groupBy(
            "member", expr(f"(pos - 1) div {PAGE_SIZE}").alias("page")
        ).agg(collect_list(struct("pos", "companion", "score")).alias("entries"))
    )
    n_candidates = col("set_size") + k
    members = members.select("set_id", "set_size", "member")
    last_pages = (
        pages.filter("page > 0").groupBy("member").agg(F.max("page").alias("last_page"))
    )
    extra_pages = explode_positions(
        join_aggregate(members.filter(n_candidates > PAGE_SIZE), last_pages, "member"),
        least(floor((n_candidates - 1) / PAGE_SIZE), "last_page"),
    ).select(*members.columns, col("pos").alias("page"))
    return (
        union_by_name([members.withColumn("page", lit(0)), extra_pages])
        .join(pages, ["member", "page"])
        .select("set_id", "set_size", inline("entries"))
        .filter(col("pos") <= n_candidates)
        .selectExpr("set_id", "set_size", "companion AS member", "score")
    )


def _get_popular_candidates(
    disk_sets: DataFrame, disks: DataFrame, k: int
) -> DataFrame:
    """Return the ``set_size + k`` most popular disks for each set, with their ``rank``."""
    max_set_size = disk_sets.agg(F.max("set_size")).first()[0] or 0
    ranked = materialize(
        top_k_per_group(disks, [], [desc("n_photos"), "member"], max_set_size + k)
    )
    return (
        explode_positions(disk_sets.select("set_id", "set_size"), col("set_size") + k)
        .join(ranked, "pos")
        .selectExpr(
            "set_id", "set_size", "member", "popularity AS score", "pos AS rank"
        )
    )


def _select_top_k_lists(candidates: DataFrame, k: int) -> DataFrame:
    """Build each set's ``likeliest`` and ``popular`` lists, shuffling the candidates only once.

    To limit skew, a large set's candidates are salted into buckets (the ``lane`` column), and each
    bucket passes only its top ``k`` to the final merge.
    """

    def top_k(entries: Column) -> Column:
        return F.slice(sort_array(entries), 1, k)

    sort_keys = {
        "likeliest": expr("struct(-score AS weakness, member)"),
        "popular": expr("if(rank IS NULL, NULL, struct(rank, member))"),
    }
    salt = pmod(xxhash64("member"), ceil(col("set_size") / PAGE_SIZE))
    return (
        candidates.withColumn("lane", salt)
        .repartition("set_id", "lane")
        .groupBy("set_id", "lane", "member")
        .agg(*[F.max(name).alias(name) for name in ("score", "rank", "is_own")])
        .filter("is_own IS NULL")
        .groupBy("set_id", "lane")
        .agg(*[top_k(collect_list(key)).alias(name) for name, key in sort_keys.items()])
        .groupBy("set_id")
        .agg(
            *[
                top_k(flatten(collect_list(name)))["member"].alias(name)
                for name in sort_keys
            ]
        )
    )


def _rank_cooccurring_disks(members: DataFrame, disks: DataFrame) -> DataFrame:
    """Rank each disk's neighbours by popularity plus the fraction of its photos linking to them.

    Each photo links its anchor disk (the one with the fewest photos, and so the most informative)
    to each of its other disks. This keeps the row count linear in the number of copies, whereas
    pairing all of its disks would be quadratic.
    """
    anchors = members.groupBy("set_id").agg(
        F.min(struct("n_photos", "member")).alias("anchor")
    )
    to_anchor = struct("member", "n_photos", col("anchor.member").alias("companion"))
    from_anchor = struct(
        "anchor.member", "anchor.n_photos", col("member").alias("companion")
    )
    edges = (
        join_aggregate(members, anchors, "set_id")
        .filter("member != anchor.member")
        .select("n_owners", inline(array(to_anchor, from_anchor)))
        .groupBy("member", "n_photos", "companion")
        .agg((F.sum("n_owners") / (col("n_photos") + SMOOTHING)).alias("strength"))
    )
    scored = materialize(
        edges.join(
            disks.selectExpr("member AS companion", "popularity"), "companion"
        ).selectExpr(
            "member",
            "companion",
            "strength + popularity AS score",
            "-score AS weakness",
        )
    )
    ranked = preceding(
        scored, ["member"], ["weakness", "companion"], {"n_better": lit(1)}
    )
    return ranked.selectExpr("member", "n_better + 1 AS pos", "companion", "score")
