"""Deduplication and pair generation for sets stored as one row per member."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from stowbook.plans.combine import join_aggregate
from stowbook.plans.sizing import shuffle_partitions

FINGERPRINT_COLUMNS = ["set_size", "hash_1", "hash_2"]

# Members per side of one tile in ``member_pairs``.
TILE_SIZE = 256


def compute_set_fingerprints(
    rows: DataFrame, owner_col: str, member_col: str, *extra_aggs: Column
) -> DataFrame:
    """Return one row per owner with its ``set_size`` and a 128-bit hash of its distinct members.

    The hash is order-independent and uses partial aggregation, so no set is held in memory whole.
    """
    return rows.groupBy(owner_col).agg(
        count("*").alias("set_size"),
        bit_xor(xxhash64(lit(1), member_col)).alias("hash_1"),
        bit_xor(xxhash64(lit(2), member_col)).alias("hash_2"),
        *extra_aggs,
    )


def deduplicate_sets(
    fingerprints: DataFrame, owner_col: str, *extra_aggs: Column
) -> DataFrame:
    """Deduplicate ``compute_set_fingerprints`` output, using each set's lowest owner as ``set_id``."""
    return fingerprints.groupBy(*FINGERPRINT_COLUMNS).agg(
        F.min(owner_col).alias("set_id"), count("*").alias("n_owners"), *extra_aggs
    )


def label_equal_sets(rows: DataFrame, owner_col: str, member_col: str) -> DataFrame:
    """Return one row per owner with the ``set_size``, ``set_id`` and ``n_owners`` of its set."""
    fingerprints = compute_set_fingerprints(rows, owner_col, member_col)
    labelled = join_aggregate(
        fingerprints, deduplicate_sets(fingerprints, owner_col), FINGERPRINT_COLUMNS
    )
    return labelled.select(owner_col, "set_size", "set_id", "n_owners")


def get_set_members(
    sets: DataFrame, rows: DataFrame, owner_col: str, member_col: str
) -> DataFrame:
    """Return one row per set and ``member``, taken from the set's representative owner."""
    members = rows.select(
        col(owner_col).alias("set_id"), col(member_col).alias("member")
    )
    return members.join(sets.drop(owner_col, "hash_1", "hash_2"), "set_id")


def with_set_sizes(members: DataFrame) -> DataFrame:
    """Add ``set_size`` to rows that have a ``set_id``."""
    sizes = members.groupBy("set_id").agg(count("*").alias("set_size"))
    return join_aggregate(members, sizes, "set_id")


def member_pairs(members: DataFrame) -> DataFrame:
    """Pair each ``member`` with every greater ``other_member`` in the same set.

    Use this when the pairs themselves are the required output. The self-join of a large set is
    split into tiles of bounded size, which are distributed across all tasks.
    """
    n_buckets = ceil(col("set_size") / TILE_SIZE)
    member_bucket = pmod(xxhash64("member"), n_buckets)
    all_buckets = explode(sequence(lit(0), n_buckets - 1))
    tile_key = ["set_id", "tile_row", "tile_column"]
    n_partitions = shuffle_partitions(members.sparkSession)
    left = members.select(
        "*", member_bucket.alias("tile_row"), all_buckets.alias("tile_column")
    )
    right = members.select(
        "set_id",
        col("member").alias("other_member"),
        member_bucket.alias("tile_column"),
        all_buckets.alias("tile_row"),
    )
    return (
        left.repartition(n_partitions, *tile_key)
        .join(right.repartition(n_partitions, *tile_key), tile_key)
        .filter(col("member") < col("other_member"))
        .drop("tile_row", "tile_column")
    )
