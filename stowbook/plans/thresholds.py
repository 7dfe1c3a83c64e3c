"""Questions of the form "among all items with a weight of at most this bound", for many bounds.

Written as a join on ``weight <= bound`` these would pair every item with every bound. Here items
and bounds are sorted onto one axis instead, and a running aggregate is read off at each bound.

Weights are 32-bit integers from 0 up. The axis is cut at the square numbers, which gives at most
46,341 sections of at most 92,681 values, and finer ones where values are small. Rows are reduced
per distinct value first. So every window below has a fixed size limit, whatever the data.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    floor,
    get,
    greatest,
    inline,
    isnull,
    least,
    lit,
    posexplode_outer,
    sort_array,
    sqrt,
    struct,
)

from stowbook.plans.combine import join_aggregate, union_by_name
from stowbook.plans.ranking import top_k_per_group
from stowbook.plans.scratch import materialize
from stowbook.plans.sizing import iter_chunks, max_task_rows

MAX_WEIGHT = 2**31 - 1

# Five merges of twelve lists reach back 248,832 rows. A section has at most 185,363: two for each
# of its values, and one for what it inherits.
MERGE_WIDTH, MERGE_STEPS = 12, 5


def clamp_bound(value: Column) -> Column:
    """A bound of any integer type, lowered to the greatest possible weight."""
    return least(value, lit(MAX_WEIGHT)).cast("int").alias("bound")


def count_within_bounds(items: DataFrame, bounds: DataFrame) -> DataFrame:
    """For each distinct ``bound``, how many items have a ``weight`` up to it, in ``n_within``."""
    points = union_by_name(
        [
            items.select(col("weight").alias("bound"), lit(1).alias("n_here")),
            bounds.select("bound", lit(0).alias("n_here")),
        ]
    )
    axis = materialize(
        points.groupBy("bound")
        .agg(F.sum("n_here").alias("n_here"), (F.min("n_here") == 0).alias("is_bound"))
        .withColumn("section", _sqrt_bucket("bound"))
    )
    lower_sections = (
        axis.groupBy("section")
        .agg(F.sum("n_here").alias("n_here"))
        .select(
            "section",
            (F.sum("n_here").over(Window.orderBy("section")) - col("n_here")).alias(
                "n_lower"
            ),
        )
    )
    in_section = F.sum("n_here").over(Window.partitionBy("section").orderBy("bound"))
    # One row per section, so never more than 46,341.
    return (
        axis.join(broadcast(lower_sections), "section")
        .withColumn("n_within", col("n_lower") + in_section)
        .filter("is_bound")
        .select("bound", "n_within")
    )


def top_k_within_bounds(
    items: DataFrame, bounds: DataFrame, k: int, group: Sequence[str] = ()
) -> DataFrame:
    """For each distinct ``bound``, the ``k`` lowest scores of the items with a weight up to it.

    ``items`` has ``weight`` and a unique ``score`` of any ordered type. The result has one row
    per bound and listed item: ``bound``, ``pos`` from 1, and ``score``. With ``group``, each
    value of those columns has its own items and bounds.
    """
    section = [*group, "section"]
    items = items.select(
        *group, _sqrt_bucket("weight"), col("weight").alias("bound"), "score"
    )
    askers = bounds.select(*group, _sqrt_bucket("bound"), "bound").distinct()

    sections = union_by_name(
        [_top_k_scores_per_key(items, section, k), askers.select(section).distinct()]
    )
    inherited = materialize(
        _running_top_k(sections, group, "section", k, inclusive=False)
    )

    # An item matters only if it beats the last of what its section inherits from the lower ones.
    # That is one value per section, whatever k is, so most items are dropped where they are read.
    # Only without groups is the number of sections bounded.
    bars = inherited.select(*section, get("lowest", k - 1).alias("bar"))
    bars = bars if group else broadcast(bars)
    hopefuls = items.join(bars, section).filter("(score > bar) IS NOT TRUE")

    # Inherited scores have no weight, which puts them at the start of their section.
    points = union_by_name(
        [_top_k_scores_per_key(hopefuls, [*section, "bound"], k), askers, inherited]
    )
    # A plain explode would infer a filter on the list, and so run the last merge a second time.
    return (
        _running_top_k(points, section, "bound", k, inclusive=True)
        .select(*group, "bound", posexplode_outer("lowest").alias("pos", "score"))
        .filter("pos IS NOT NULL")
        .withColumn("pos", col("pos") + 1)
    )


def join_top_k_within_bounds(
    items: DataFrame, bounds: DataFrame, k: int, group: Sequence[str]
) -> DataFrame:
    """Each row of ``bounds`` with every ``score`` that ``lowest_within`` lists for it.

    This is for very many groups. Few of a group's items are ever listed, as a rule, and those are
    handed to its bounds as one short list. Only the other groups need the sorted axis.
    """
    items = (
        _prune_dominated_items(items, k, group)
        .hint("rebalance", *group)
        .sortWithinPartitions(*group)
    )
    items, group = materialize(_prune_dominated_items(items, k, group)), list(group)
    longest = math.isqrt(max_task_rows(items.sparkSession))
    crowded = materialize(items.groupBy(group).count().filter(col("count") > longest))
    lists = (
        items.join(crowded, group, "left_anti")
        .groupBy(group)
        .agg(sort_array(collect_list(struct("score", "weight"))).alias("listed"))
    )
    lowest = F.slice(F.filter("listed", lambda item: item.weight <= col("bound")), 1, k)
    offers = [join_aggregate(bounds, lists, group).select("*", inline(lowest))]
    if not crowded.isEmpty():
        items, asking = (
            rows.join(crowded, group, "left_semi") for rows in (items, bounds)
        )
        found = top_k_within_bounds(items, asking, k, group)
        offers.append(join_aggregate(asking, found, [*group, "bound"]))
    return union_by_name(rows.select(*bounds.columns, "score") for rows in offers)


def _prune_dominated_items(items: DataFrame, k: int, group: Sequence[str]) -> DataFrame:
    """Thin out the items where they are, keeping all that any bound could list.

    An item goes if its portion holds ``k`` of its group that weigh no more and score lower. Scores
    and group columns must be integers.
    """
    portion_rows = max_task_rows(items.sparkSession)

    def thin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for portion in iter_chunks(batches, portion_rows):
            scores, weights, *labels = (
                portion[n].to_numpy() for n in ("score", "weight", *group)
            )
            order = np.lexsort([scores, weights, *labels])
            starts = np.any(
                [np.diff(label[order], prepend=0) for label in labels], axis=0
            )
            # Each group ranks below all before it, so one running minimum serves them all.
            ranks = np.unique(scores, return_inverse=True)[1][
                order
            ] - starts.cumsum() * len(order)
            is_kept = np.zeros(len(order), bool)
            for _ in range(k):
                is_kept |= ranks == np.minimum.accumulate(
                    np.where(is_kept, len(order), ranks)
                )
            yield from portion.take(order[is_kept]).to_batches()

    return items.mapInArrow(thin, items.schema)


def _sqrt_bucket(value: str) -> Column:
    return floor(sqrt(greatest(value, lit(0)))).alias("section")


def _top_k_scores_per_key(items: DataFrame, place: Sequence[str], k: int) -> DataFrame:
    """One row per place, with the ``k`` ``lowest`` scores of its items."""
    kept = top_k_per_group(items.select(*place, "score"), place, ["score"], k)
    return kept.groupBy(*place).agg(collect_list("score").alias("lowest"))


def _running_top_k(
    points: DataFrame, within: Sequence[str], axis: str, k: int, *, inclusive: bool
) -> DataFrame:
    """At every point without a list, the ``k`` ``lowest`` scores of all lists before it.

    With ``inclusive``, a list at the same place on the axis counts too. Each step merges a row's
    list with those of the stretches before its own, so the stretch that a list stands for grows
    ``MERGE_WIDTH``-fold. All steps share one sort, and the plan is the same for every ``k``.
    """
    partition = f"PARTITION BY {', '.join(within)}" if within else ""
    window = f"{partition} ORDER BY {axis} NULLS FIRST, is_asking {'ASC' if inclusive else 'DESC'}"
    labels = [*within, axis, "is_asking"]
    points = points.withColumns(
        {"is_asking": isnull("lowest"), "lowest": coalesce("lowest", array())}
    )
    for step in range(MERGE_STEPS):
        offsets = (n * MERGE_WIDTH**step for n in range(1, MERGE_WIDTH))
        earlier = ", ".join(
            f"lag(lowest, {offset}, array()) OVER ({window})" for offset in offsets
        )
        merged = f"slice(sort_array(concat(lowest, {earlier})), 1, {k})"
        points = points.selectExpr(*labels, f"{merged} AS lowest")
    return points.filter("is_asking").drop("is_asking")
