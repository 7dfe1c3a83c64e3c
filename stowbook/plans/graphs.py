"""Neighbour counts and graph colouring over cliques given as one row per ``set_id`` and ``member``.

Two members are neighbours if they share a set. Colouring never enumerates the edges within a set,
so the cost of a very large set is proportional to its row count.
"""

from __future__ import annotations

from collections import defaultdict

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    count,
    expr,
    lit,
    max_by,
    struct,
    xxhash64,
)

from stowbook.plans.combine import empty_table, join_aggregate, union_by_name
from stowbook.plans.components import symmetrize_edges
from stowbook.plans.ordered import preceding
from stowbook.plans.scratch import materialize, materialize_all
from stowbook.plans.sets import label_equal_sets, member_pairs, with_set_sizes

# Sets up to this size are expanded into pairs when counting neighbours.
MAX_PAIRWISE_SET_SIZE = 64
WORD_BITS = 63
# Rows that one task colours at a time. This affects the result, so it is not a memory setting.
BLOCK_ROWS = 40_000


def neighbour_counts(members: DataFrame) -> DataFrame:
    """Return the exact ``n_neighbours`` of every member. ``members`` must include ``set_size``.

    Members of the same large sets form an equivalence class with the same neighbours through
    those sets, so classes are paired instead of members. Small sets then add the neighbours that
    no large set has already contributed.
    """
    small_set_pairs = _build_adjacency(
        members.where(col("set_size") <= MAX_PAIRWISE_SET_SIZE)
    )
    large_sets = members.where(col("set_size") > MAX_PAIRWISE_SET_SIZE).select(
        "set_id", "member"
    )
    if large_sets.isEmpty():
        return small_set_pairs.groupBy("member").agg(count("*").alias("n_neighbours"))

    labelled = label_equal_sets(
        large_sets.toDF("large_id", "member"), "member", "large_id"
    )
    classes = materialize(
        labelled.select("member", col("set_id").alias("class_id"), "n_owners")
    )
    representatives = classes.where("member = class_id")
    class_sets = with_set_sizes(large_sets.join(representatives, "member", "left_semi"))
    self_loops = representatives.select("member", col("member").alias("other_member"))
    class_edges = materialize(
        union_by_name([_build_adjacency(class_sets), self_loops]).toDF(
            "class_id", "other_class"
        )
    )

    class_sizes = representatives.select(
        col("class_id").alias("other_class"), "n_owners"
    )
    class_counts = (
        class_edges.join(class_sizes, "other_class")
        .groupBy("class_id")
        .agg((F.sum("n_owners") - 1).alias("n_neighbours"))
    )
    extra_counts = (
        small_set_pairs.join(classes, "member", "left")
        .join(
            classes.drop("n_owners").toDF("other_member", "other_class"),
            "other_member",
            "left",
        )
        .join(class_edges, ["class_id", "other_class"], "left_anti")
        .select("member", lit(1).alias("n_neighbours"))
    )
    return (
        union_by_name(
            [
                join_aggregate(classes, class_counts, "class_id").select(
                    "member", "n_neighbours"
                ),
                extra_counts,
            ]
        )
        .groupBy("member")
        .agg(F.sum("n_neighbours").alias("n_neighbours"))
    )


def greedy_colours(members: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Assign each member the lowest ``colour``, from 0, not used by an already coloured neighbour.

    Each iteration partitions the uncoloured members into numbered blocks, one per task. A member
    is coloured only if it has no uncoloured neighbour in a lower block, so tasks never conflict.
    """
    pending = members.select("set_id", "member")
    used_colours = empty_table(
        members.sparkSession, "set_id bigint, word bigint, bits bigint"
    )
    coloured = []
    while True:
        active = _select_colourable_members(pending, block_rows, seed=len(coloured))
        coloured.append(materialize(_colour_blocks(active, used_colours)))
        new_colours = pending.join(coloured[-1], "member").select(
            "set_id",
            expr(f"colour div {WORD_BITS}").alias("word"),
            expr(f"shiftleft(1L, colour % {WORD_BITS})").alias("bits"),
        )
        pending = materialize(pending.join(coloured[-1], "member", "left_anti"))
        if pending.isEmpty():
            return union_by_name(coloured)
        used_colours = _union_bitmaps(
            union_by_name([used_colours, new_colours]), "set_id"
        )
        used_colours = materialize(
            used_colours.join(
                pending.select("set_id").distinct(), "set_id", "left_semi"
            )
        )


def _build_adjacency(members: DataFrame) -> DataFrame:
    return symmetrize_edges(
        member_pairs(members).select("member", "other_member").distinct()
    )


def _select_colourable_members(
    pending: DataFrame, block_rows: int, seed: int
) -> DataFrame:
    """Return the rows, with their ``block``, of the members that can be coloured in this iteration.

    Members are ordered by a hash of their largest set, so that a clique tends to share a block. A
    member with more than ``block_rows`` rows gets its own block.
    """
    set_hash = xxhash64(lit(seed), "set_id")
    largest_set_hash = max_by(set_hash, struct("set_size", set_hash)).alias("home")
    member_stats = (
        with_set_sizes(pending)
        .groupBy("member")
        .agg(count("*").alias("n_rows"), largest_set_hash)
    )
    offsets = preceding(
        materialize(member_stats), [], ["home", "member"], {"start": col("n_rows")}
    )
    blocks = offsets.select(
        "member",
        expr(f"if(n_rows > {block_rows}, -1 - start, start div {block_rows})").alias(
            "block"
        ),
    )
    assigned = materialize(pending.join(blocks, "member"))
    min_blocks = assigned.groupBy("set_id").agg(F.min("block").alias("owner"))
    conflicting = (
        join_aggregate(assigned, min_blocks, "set_id")
        .where("block != owner")
        .select("member")
    )
    return materialize(
        join_aggregate(assigned, conflicting.distinct(), "member", "left_anti")
    )


def _colour_blocks(active: DataFrame, used_colours: DataFrame) -> DataFrame:
    """Colour each block, given a bitmap of the colours already used in each set.

    All sets in which a member is the only active one are merged into a single clique, so a member
    of very many sets is sent to its task as only a few rows.
    """
    rows = with_set_sizes(active).withColumns(
        {
            "is_shared": col("set_size") > 1,
            "clique": expr("if(set_size > 1, set_id, member)"),
        }
    )
    clique_key = ["block", "is_shared", "clique"]
    memberships, taken = materialize_all(
        rows.select(*clique_key, "member").distinct(),
        _union_bitmaps(
            rows.select(*clique_key, "set_id").distinct().join(used_colours, "set_id"),
            *clique_key,
        ),
    )
    blocks = memberships.groupBy("block").cogroup(taken.groupBy("block"))
    return blocks.applyInPandas(_colour_block, "member bigint, colour int")


def _colour_block(memberships: pd.DataFrame, taken: pd.DataFrame) -> pd.DataFrame:
    bitmaps = defaultdict(int)
    cliques_by_member = defaultdict(list)
    for clique, word, bits in zip(
        zip(taken.is_shared, taken.clique), taken.word, taken.bits
    ):
        bitmaps[clique] |= bits << (word * WORD_BITS)
    for clique, member in zip(
        zip(memberships.is_shared, memberships.clique), memberships.member
    ):
        cliques_by_member[member].append(clique)

    colours = []
    for member in sorted(
        cliques_by_member, key=lambda member: (-len(cliques_by_member[member]), member)
    ):
        forbidden = 0
        for clique in cliques_by_member[member]:
            forbidden |= bitmaps[clique]
        lowest_free_bit = (forbidden + 1) & ~forbidden
        for clique in cliques_by_member[member]:
            bitmaps[clique] |= lowest_free_bit
        colours.append((member, lowest_free_bit.bit_length() - 1))
    return pd.DataFrame(colours, columns=["member", "colour"])


def _union_bitmaps(bitmaps: DataFrame, *key: str) -> DataFrame:
    return bitmaps.groupBy(*key, "word").agg(bit_or("bits").alias("bits"))
