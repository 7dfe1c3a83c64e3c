"""Placement planning for photo copies. Plans are only returned; applying them is a separate step.

Requests and disks are hash-partitioned into bins of bounded size, and each bin is packed greedily
in one task: largest photo first, onto the cheapest eligible disk. Bins never share capacity, so the
union of their plans is valid. Unassigned requests are repartitioned and retried until none has an
eligible disk. Cheaper disks are preferred, but the globally cheapest is not guaranteed.
"""

from __future__ import annotations

import math
from collections import defaultdict
from itertools import count

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from stowbook.catalog import Catalog
from stowbook.functions.measures import total
from stowbook.operators.usage import photos_per_disk
from stowbook.plans.combine import (
    empty_table,
    flag_matches,
    join_aggregate,
    semi_join,
    union_by_name,
)
from stowbook.plans.ordered import preceding
from stowbook.plans.scratch import materialize, materialize_all
from stowbook.plans.thresholds import MAX_WEIGHT, clamp_bound, count_within_bounds
from stowbook.schema import PHOTO_ON_DISK

# Packing compares every request with every disk in a bin, so bins are kept much smaller than a
# task could hold. Bin size affects the resulting plan, so it is not a memory tuning setting.
BIN_ROWS = 5_000

REQUEST_KEY = ["photo_id", "from_disk_id"]
PLAN_SCHEMA = "photo_id bigint, from_disk_id bigint, photo_size int, to_disk_id bigint"
SENTINEL_ID = 0


def plan_initial_placement(catalog: Catalog, bin_rows: int = BIN_ROWS) -> DataFrame:
    """Assign a disk to every photo without a copy; null only if no disk has enough space left."""
    placed = catalog.priced_links.select("photo_id").distinct()
    requests = catalog.photos.join(placed, "photo_id", "left_anti").select(
        "photo_id", lit(SENTINEL_ID).cast("bigint").alias("from_disk_id"), "photo_size"
    )
    plan = assign_disks(
        requests, catalog.disks, catalog.raw(PHOTO_ON_DISK).limit(0), bin_rows
    )
    return plan.select("photo_id", "photo_size", col("to_disk_id").alias("disk_id"))


def plan_evacuation(
    catalog: Catalog, source_disks: DataFrame, bin_rows: int = BIN_ROWS
) -> DataFrame:
    """Assign every copy on ``source_disks`` to a remaining disk; null only if none is eligible."""
    source_disks = source_disks.select("disk_id").distinct()
    disks = materialize(
        flag_matches(catalog.disks, source_disks, ["disk_id"], "is_leaving")
    )
    placements = catalog.raw(PHOTO_ON_DISK)
    requests = (
        placements.distinct()
        .join(disks.where("is_leaving"), "disk_id", "left_semi")
        .join(catalog.photos, "photo_id")
        .withColumnRenamed("disk_id", "from_disk_id")
    )
    return assign_disks(requests, disks.where("NOT is_leaving"), placements, bin_rows)


def plan_rebalance(
    catalog: Catalog,
    max_fill: float,
    max_moved: float,
    max_extra_cost: int = 0,
    bin_rows: int = BIN_ROWS,
) -> DataFrame:
    """Plan moves that offload overfilled disks or reduce storage cost.

    ``max_moved`` is the move budget, as a fraction of all stored data. Candidates are taken from
    each disk filled beyond ``max_fill`` until it is back within that limit, and from the most
    expensive disks up to half the budget. If the total exceeds the budget, the largest candidates
    are dropped.

    ``relief`` moves are assigned first and may target any disk, even a more expensive one.
    ``saving`` moves only target disks cheaper than the source disks of all ``saving`` candidates.
    ``to_disk_id`` is null only if no allowed target without a copy of the photo can store it within
    ``max_fill``. Finally, cost-increasing moves are dropped, most expensive first, until the whole
    plan adds less than ``max_extra_cost`` to the storage cost.
    """
    catalog = catalog.with_saved_links(PHOTO_ON_DISK)
    fill_limit = floor((col("stored_size") + col("free_space")) * max_fill)
    disks = materialize(
        photos_per_disk(catalog).withColumn("excess", col("stored_size") - fill_limit)
    )
    budget = int(disks.agg(total("stored_size")).first()[0] * max_moved)
    candidates = _limit_to_move_budget(
        materialize(_move_candidates(catalog, disks, budget // 2)), budget
    )
    targets = disks.where("excess < 0").withColumn("free_space", -col("excess"))
    placements = catalog.table(PHOTO_ON_DISK)
    relief_moves = materialize(
        assign_disks(
            candidates.where("reason = 'relief'"), targets, placements, bin_rows
        )
    )

    new_placements = relief_moves.withColumnRenamed("to_disk_id", "disk_id").dropna()
    saving_candidates = candidates.where("reason = 'saving'")
    (min_source_price,) = saving_candidates.agg(F.min("old_price")).first()
    cheaper_targets = _remaining_space(
        targets.where(col("cost_per_byte") < min_source_price), new_placements
    )
    saving_moves = assign_disks(
        saving_candidates,
        materialize(cheaper_targets),
        union_by_name([placements, new_placements]),
        bin_rows,
    )

    prices = disks.select(col("disk_id").alias("to_disk_id"), "cost_per_byte")
    saved_cost = col("photo_size").cast("bigint") * (
        col("old_price") - col("cost_per_byte")
    )
    plan = (
        union_by_name([relief_moves, saving_moves])
        .join(candidates.drop("photo_size"), REQUEST_KEY)
        .join(prices, "to_disk_id", "left")
        .select(
            *REQUEST_KEY,
            "to_disk_id",
            "photo_size",
            saved_cost.alias("saved_cost"),
            "reason",
        )
    )
    return _limit_extra_cost(materialize(plan), max_extra_cost)


def assign_disks(
    requests: DataFrame, disks: DataFrame, placements: DataFrame, bin_rows: int
) -> DataFrame:
    """Add ``to_disk_id`` to the requests, iterating until no unassigned one has an eligible disk.

    No disk is overfilled, assigned the same photo twice, or assigned a photo it already has in
    ``placements``.
    """
    pending = requests = materialize(requests.select(*REQUEST_KEY, "photo_size"))
    disks = _select_free_space(disks)
    placements = placements.select("photo_id", "disk_id")
    plans = []
    for pass_no in count():
        plan, is_final = _run_assignment_pass(
            pending, disks, placements, bin_rows, seed=pass_no
        )
        plans.append(plan)
        if is_final:
            break
        new_placements = plan.withColumnRenamed("to_disk_id", "disk_id")
        pending, disks = materialize_all(
            pending.join(plan, REQUEST_KEY, "left_anti"),
            _remaining_space(disks, new_placements),
        )
        if pending.isEmpty():
            break
        placements = union_by_name(
            [placements, new_placements.select(placements.columns)]
        )
        pending, disks, placements = _filter_matchable(pending, disks, placements)
    return requests.join(union_by_name(plans).drop("photo_size"), REQUEST_KEY, "left")


def _move_candidates(
    catalog: Catalog, disks: DataFrame, saving_budget: int
) -> DataFrame:
    """Select copies to move off overfilled or expensive disks, each with its current price."""
    by_price = disks.withColumn("cheapness", -col("cost_per_byte"))
    source_disks = (
        preceding(
            by_price, [], ["cheapness", "disk_id"], {"dearer_size": col("stored_size")}
        )
        .withColumn("quota", saving_budget - col("dearer_size"))
        .where("excess > 0 OR quota > 0")
        .select("disk_id", "cost_per_byte", "excess", "quota")
    )
    # Largest first to minimize moves. Copies larger than the disk's total to offload sort last.
    sort_key = expr(
        "if(photo_size <= greatest(excess, quota), -photo_size, photo_size)"
    )
    copies = catalog.photo_links.where("photo_size > 0").drop("description")
    movable = materialize(
        join_aggregate(copies, source_disks, "disk_id").withColumn("turn", sort_key)
    )
    reduces_excess = col("shed") < col("excess")
    return (
        preceding(
            movable, ["disk_id"], ["turn", "photo_id"], {"shed": col("photo_size")}
        )
        .where(reduces_excess | (col("shed") + col("photo_size") <= col("quota")))
        .select(
            "photo_id",
            col("disk_id").alias("from_disk_id"),
            "photo_size",
            col("cost_per_byte").alias("old_price"),
            when(reduces_excess, "relief").otherwise("saving").alias("reason"),
        )
    )


def _limit_to_move_budget(candidates: DataFrame, budget: int) -> DataFrame:
    smallest_first = preceding(
        candidates, [], ["photo_size", *REQUEST_KEY], {"spent": col("photo_size")}
    )
    return materialize(smallest_first.where(col("spent") + col("photo_size") <= budget))


def _limit_extra_cost(plan: DataFrame, max_extra_cost: int) -> DataFrame:
    no_extra_cost = plan.where("saved_cost >= 0 OR to_disk_id IS NULL")
    cost_budget = no_extra_cost.agg(total("saved_cost")).first()[0] + max_extra_cost
    extra_cost_moves = plan.where("saved_cost < 0").withColumn(
        "extra", -col("saved_cost")
    )
    cheapest_first = preceding(
        extra_cost_moves, [], ["extra", *REQUEST_KEY], {"paid": col("extra")}
    )
    within_budget = cheapest_first.where(col("paid") + col("extra") < cost_budget)
    return union_by_name([no_extra_cost, within_budget.select(plan.columns)])


def _select_free_space(disks: DataFrame) -> DataFrame:
    return disks.select("disk_id", "cost_per_byte", col("free_space").cast("bigint"))


def _remaining_space(disks: DataFrame, new_placements: DataFrame) -> DataFrame:
    allocated = new_placements.groupBy("disk_id").agg(
        F.sum("photo_size").alias("taken")
    )
    remaining = col("free_space") - coalesce("taken", lit(0))
    return _select_free_space(
        disks.join(allocated, "disk_id", "left").withColumn("free_space", remaining)
    )


def _run_assignment_pass(
    requests: DataFrame,
    disks: DataFrame,
    placements: DataFrame,
    bin_rows: int,
    seed: int,
) -> tuple[DataFrame, bool]:
    """Run one pass and return its assignments and whether it covered every request-disk pair."""
    spark = requests.sparkSession
    n_requests, mean_size = requests.agg(F.count("*"), avg("photo_size")).first()
    n_disks = disks.count() if n_requests else 0
    if not n_disks:
        return empty_table(spark, PLAN_SCHEMA), True
    n_bins = math.ceil((n_requests + n_disks) / bin_rows)

    # With fewer disks than bins, a disk with enough free space is split across several bins.
    max_splits = math.ceil(n_bins / n_disks)
    photo_capacity = expr(f"free_space div {max(1, math.ceil(mean_size))}")
    base_bin = pmod(xxhash64(lit(seed), "disk_id"), lit(n_bins))
    disk_splits = (
        disks.withColumn(
            "n_parts", greatest(lit(1), least(photo_capacity, lit(max_splits)))
        )
        .withColumn("part", explode(sequence(lit(1), "n_parts")))
        .select(
            ((base_bin + col("part")) % n_bins).alias("bin"),
            "disk_id",
            "cost_per_byte",
            expr("free_space div n_parts").alias("free_space"),
        )
    )
    binned_requests = requests.withColumn(
        "bin", pmod(xxhash64(lit(seed), *REQUEST_KEY), lit(n_bins))
    )
    placements = join_aggregate(
        placements, disk_splits.select("disk_id", "bin"), "disk_id"
    )
    excluded_pairs = semi_join(
        placements, binned_requests, ["photo_id", "bin"]
    ).distinct()
    disks_and_exclusions = materialize(
        union_by_name([disk_splits, excluded_pairs]).fillna(SENTINEL_ID)
    )
    plan = (
        binned_requests.groupBy("bin")
        .cogroup(disks_and_exclusions.groupBy("bin"))
        .applyInPandas(_pack_bin, PLAN_SCHEMA)
    )
    if max_splits > 1:
        # Two splits of one disk may be assigned the same photo. Deduplicate by keeping the lowest
        # from_disk_id; the other requests stay pending.
        by_placement = plan.groupBy("photo_id", "photo_size", "to_disk_id")
        plan = by_placement.agg(F.min("from_disk_id").alias("from_disk_id"))
    return materialize(plan), n_bins == 1


def _pack_bin(requests: pd.DataFrame, shelf: pd.DataFrame) -> pd.DataFrame:
    """Assign one bin's requests, largest first, to the cheapest eligible disks.

    ``shelf`` contains the bin's disks, whose ``photo_id`` is ``SENTINEL_ID``, plus one row for each
    excluded photo-disk pair.
    """
    disks = shelf[shelf.photo_id == SENTINEL_ID].sort_values(
        ["cost_per_byte", "disk_id"]
    )
    disk_ids = disks.disk_id.tolist()
    free_space = disks.free_space.to_numpy(copy=True)
    index_by_disk_id = {disk_id: index for index, disk_id in enumerate(disk_ids)}
    excluded_by_photo = defaultdict(list)
    for photo_id, disk_id in zip(shelf.photo_id, shelf.disk_id):
        excluded_by_photo[photo_id].append(index_by_disk_id[disk_id])

    plan = []
    for row in requests.sort_values(
        ["photo_size", *REQUEST_KEY], ascending=False
    ).itertuples():
        is_eligible = free_space >= row.photo_size
        is_eligible[excluded_by_photo[row.photo_id]] = False
        if is_eligible.any():
            cheapest_index = is_eligible.argmax()
            free_space[cheapest_index] -= row.photo_size
            excluded_by_photo[row.photo_id].append(cheapest_index)
            plan.append(
                (
                    row.photo_id,
                    row.from_disk_id,
                    row.photo_size,
                    disk_ids[cheapest_index],
                )
            )
    return pd.DataFrame(plan, columns=[*REQUEST_KEY, "photo_size", "to_disk_id"])


def _filter_matchable(
    requests: DataFrame, disks: DataFrame, placements: DataFrame
) -> list[DataFrame]:
    """Return the requests and disks that can still be matched, and the relevant placements.

    A request or disk is matchable if it has more matches by size than are excluded by existing
    placements. Comparing the two counts avoids joining each request to every disk it fits.
    """
    photos = materialize(requests.select("photo_id", "photo_size").distinct())
    excluded_pairs = materialize(
        placements.join(photos, "photo_id")
        .join(disks, "disk_id")
        .where("photo_size <= free_space")
        .select("photo_id", "disk_id")
        .distinct()
    )

    def filter_side(df: DataFrame, key: str, other_df: DataFrame) -> DataFrame:
        with_fit_counts = df.join(count_within_bounds(other_df, df), "bound")
        with_exclusion_counts = join_aggregate(
            with_fit_counts, excluded_pairs.groupBy(key).count(), key, "left"
        )
        return with_exclusion_counts.where("n_within > coalesce(count, 0)").select(
            df.drop("bound").columns
        )

    size = col("photo_size")
    free_space = clamp_bound(col("free_space"))
    requests, disks = materialize_all(
        filter_side(
            requests.withColumn("bound", MAX_WEIGHT - size),
            "photo_id",
            disks.select((MAX_WEIGHT - free_space).alias("weight")),
        ),
        filter_side(
            disks.select("*", free_space),
            "disk_id",
            photos.select(size.alias("weight")),
        ),
    )
    return [requests, disks, excluded_pairs]
