"""Find close photos: those stored on at least half of a given photo's disks.

A self-join of the copies on disk would generate every pair of photos on a hot disk. Instead:

* Photos with the same disks are interchangeable, so only distinct *disk sets* are compared. A
  set's id is its lowest photo id, so the lowest close photo ids are in the lowest close sets.
* A set is close to another if it contains one of that set's half-size subsets. A small set has
  few such subsets, so each is looked up in an inverted index of the lowest set ids containing it.
  The work per set is constant, regardless of disk skew.
* Sets too large to enumerate their subsets are matched by an exact overlap search, which skips
  their most frequent disks and terminates early once the lowest matching ids are known.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_prepend,
    array_remove,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    from_json,
    isnull,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from stowbook.catalog import Catalog
from stowbook.plans.combine import join_aggregate, semi_join, union_by_name
from stowbook.plans.overlap import find_lowest_matches
from stowbook.plans.ranking import top_k_per_group
from stowbook.plans.scratch import materialize, run_concurrently
from stowbook.plans.sets import label_equal_sets, get_set_members, with_set_sizes
from stowbook.plans.sizing import shuffle_partitions
from stowbook.schema import PHOTO_ON_DISK

# These columns hold a subset of up to four disks, sorted ascending and padded with 0. A set is
# small if its half-size subsets fit in them; it then has at most 162 subsets of up to four disks.
SUBSET_COLUMNS = ["disk_1", "disk_2", "disk_3", "disk_4"]
MAX_SMALL_SET_SIZE = 2 * len(SUBSET_COLUMNS)


def lowest_close_photos(
    catalog: Catalog, k: int, photo_ids: DataFrame | None = None
) -> DataFrame:
    """For each photo, or each of ``photo_ids``, return the ``k`` lowest ids of other close photos.

    The relation is not symmetric, and every photo is close to a photo that has no copies.
    """
    copies = catalog.with_saved_links(PHOTO_ON_DISK).table(PHOTO_ON_DISK)
    photo_sets = materialize(
        label_equal_sets(copies, "photo_id", "disk_id").drop("n_owners")
    )
    members = get_set_members(
        photo_sets.filter("photo_id = set_id"), copies, "photo_id", "disk_id"
    )
    members = query_members = materialize(members)
    query_photos = catalog.photos.select("photo_id").join(
        photo_sets, "photo_id", "left"
    )
    if photo_ids is not None:
        query_photos = materialize(
            query_photos.join(photo_ids.distinct(), "photo_id", "left_semi")
        )
        query_members = materialize(semi_join(members, query_photos, ["set_id"]))
        # Only disks that hold a query photo can contribute to an overlap.
        on_query_disks = semi_join(
            members.select("set_id", "member"), query_members, ["member"]
        )
        members = materialize(with_set_sizes(on_query_disks))

    # Fetch one extra id, since each photo is removed from its own list.
    n_listed = k + 1
    close_lists = _close_photo_lists(query_members, members, photo_sets, n_listed)
    first_photos = catalog.photos.orderBy("photo_id").limit(n_listed)
    global_lowest_ids = first_photos.agg(sort_array(collect_list("photo_id"))).scalar()
    candidate_ids = when(isnull("set_id"), global_lowest_ids).otherwise(col("ids"))
    close_ids = F.slice(array_remove(candidate_ids, col("photo_id")), 1, k)
    return (
        join_aggregate(query_photos, close_lists, "set_id", "left")
        .select("photo_id", close_ids.alias("others"))
        .select("photo_id", posexplode("others").alias("pos", "close_id"))
        .withColumn("pos", col("pos") + 1)
    )


def _close_photo_lists(
    asking: DataFrame, members: DataFrame, photo_sets: DataFrame, n_listed: int
) -> DataFrame:
    """Return the lowest close photo ``ids`` for each query set in ``asking``."""
    matches = run_concurrently(
        members.sparkSession,
        lambda match_fn: match_fn(asking, members, n_listed),
        [_match_small_sets, _match_large_sets],
    )
    close_sets = union_by_name(matches).select(
        "set_id", explode("ids").alias("other_id")
    )
    photos_by_set = _collect_lowest_n(
        photo_sets, ["set_id"], "photo_id", n_listed
    ).toDF("other_id", "ids")
    return _merge_lowest_n(
        join_aggregate(close_sets, photos_by_set, "other_id"), n_listed
    )


def _match_small_sets(
    asking: DataFrame, members: DataFrame, n_listed: int
) -> DataFrame:
    """Return the lowest close set ids for each small query set, as ``set_id`` and ``ids``."""
    half_subsets = materialize(
        _enumerate_subsets(asking, lambda size: [(size + 1) // 2])
    )
    disks = array_remove(array(*SUBSET_COLUMNS), 0)
    subset_members = (
        half_subsets.select(SUBSET_COLUMNS)
        .distinct()
        .select(
            struct(*SUBSET_COLUMNS).alias("set_id"),
            explode(disks).alias("member"),
            F.size(disks).alias("need"),
        )
    )
    large_sets = members.filter(col("set_size") > MAX_SMALL_SET_SIZE)
    supersets = find_lowest_matches(subset_members, large_sets, n_listed)
    large_entries = supersets.selectExpr("set_id.*", "other_id AS set_id")
    small_entries = _enumerate_subsets(
        members, lambda size: range(1, len(SUBSET_COLUMNS) + 1)
    )
    if asking is not members:
        small_entries = join_aggregate(
            small_entries,
            half_subsets.select(SUBSET_COLUMNS).distinct(),
            SUBSET_COLUMNS,
            "left_semi",
        )
    index = _collect_lowest_n(
        union_by_name([small_entries, large_entries]),
        SUBSET_COLUMNS,
        "set_id",
        n_listed,
    )
    return _merge_lowest_n(
        join_aggregate(half_subsets, index, SUBSET_COLUMNS), n_listed
    )


def _match_large_sets(
    asking: DataFrame, members: DataFrame, n_listed: int
) -> DataFrame:
    """Return the lowest close set ids for each large query set, as ``set_id`` and ``ids``."""
    large_sets = asking.filter(col("set_size") > MAX_SMALL_SET_SIZE)
    matches = find_lowest_matches(
        large_sets.withColumn("need", expr("(set_size + 1) div 2")),
        members.filter(col("set_size") > len(SUBSET_COLUMNS)),
        n_listed,
    )
    return _collect_lowest_n(matches, ["set_id"], "other_id", n_listed)


def _enumerate_subsets(
    members: DataFrame, subset_sizes: Callable[[int], Iterable[int]]
) -> DataFrame:
    """Explode each small set into subsets; ``subset_sizes`` maps a set size to the sizes to emit."""
    small_sets = (
        members.filter(col("set_size") <= MAX_SMALL_SET_SIZE)
        .repartition(shuffle_partitions(members.sparkSession), "set_id")
        .groupBy("set_id", "set_size")
        .agg(array_prepend(sort_array(collect_list("member")), 0).alias("disks"))
    )
    # Per set size, the indices into ``disks`` that make up each subset. Index 0 is the padding.
    subset_indices = [
        [
            indices + (0,) * (len(SUBSET_COLUMNS) - length)
            for length in subset_sizes(size)
            for indices in combinations(range(1, size + 1), length)
        ]
        for size in range(MAX_SMALL_SET_SIZE + 1)
    ]
    indices_by_size = from_json(
        lit(json.dumps(subset_indices)), "array<array<array<int>>>"
    )
    return small_sets.withColumn(
        "choice", explode(indices_by_size[col("set_size")])
    ).selectExpr(
        "set_id",
        *[
            f"disks[choice[{position}]] AS {name}"
            for position, name in enumerate(SUBSET_COLUMNS)
        ],
    )


def _collect_lowest_n(
    df: DataFrame, group_cols: list[str], value_col: str, n: int
) -> DataFrame:
    """Collect the ``n`` lowest values of each group into a sorted ``ids`` array."""
    lowest = top_k_per_group(
        df.select(*group_cols, value_col), group_cols, [value_col], n
    )
    return lowest.groupBy(group_cols).agg(
        sort_array(collect_list(value_col)).alias("ids")
    )


def _merge_lowest_n(id_lists: DataFrame, n: int) -> DataFrame:
    """Merge each set's few short ``ids`` arrays, keeping the ``n`` lowest distinct ids."""
    merged = sort_array(array_distinct(flatten(collect_list("ids"))))
    return id_lists.groupBy("set_id").agg(F.slice(merged, 1, n).alias("ids"))
