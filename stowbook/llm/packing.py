"""Best-fit packing of documents into training sequences, with a reported optimality gap.

Only documents longer than a sequence are split (Ding et al., 2024). The pieces are hashed into
partitions of bounded size, and each is packed by best-fit decreasing. Dual feasible functions give
a lower bound on a partition's sequence count; a partition that meets its bound is optimal and is
not repacked. Partitions with a nonzero gap are paired up and repacked together.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from stowbook.llm.documents import unique_column_name
from stowbook.llm.tokenizing import ID_TYPE, broadcast_encoder
from stowbook.llm.workers import (
    iter_chunks,
    from_buffers,
    to_buffers,
    enumerate_runs,
    sizes_to_offsets,
)
from stowbook.plans.combine import union_by_name
from stowbook.plans.scratch import materialize
from stowbook.plans.sizing import shuffle_partitions

PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
PLACEMENT_COLUMNS = ["sequence_id", "offset", "partition", "lower_bound", "gap"]
PLAN_SCHEMA = ", ".join(
    f"{column} bigint" for column in ["item", "length", *PLACEMENT_COLUMNS]
)

# The lower bound tries rounding lengths to halves, thirds and so on, up to this denominator.
FINEST_ROUNDING = 21


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split it only if it exceeds ``capacity``.

    Returns one row per zero-based ``piece`` of each ``doc_id``, with the ``start`` and ``length``
    of its packed ``ids``. A null or empty text yields one piece containing only ``end_id``.
    Duplicate rows are processed independently, and other columns are ignored.
    """
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_path, end_id)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, texts in iter_chunks(batch["text"]):
                ids, offsets = to_buffers(encoder.value.encode(texts))
                n_tokens = np.diff(offsets) // ID_TYPE.itemsize
                doc_idx, piece_idx = enumerate_runs(-(-n_tokens // capacity))
                lengths = np.minimum(n_tokens[doc_idx] - piece_idx * capacity, capacity)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][row_slice].take(doc_idx),
                        "piece": piece_idx.astype(np.int32),
                        "start": piece_idx * capacity,
                        "length": lengths,
                        "ids": from_buffers(
                            ids, sizes_to_offsets(lengths) * ID_TYPE.itemsize
                        ),
                    }
                )

    return docs.select(col("doc_id").cast("bigint"), "text").mapInArrow(
        tokenize_batches, PIECES_SCHEMA
    )


def pack(
    pieces: DataFrame,
    capacity: int,
    pieces_per_partition: int = 16_384,
    repack_rounds: int = 3,
) -> DataFrame:
    """Bin-pack rows by ``length``, assigning each a ``sequence_id`` and a contiguous ``offset``.

    Also adds the row's ``partition``, the ``lower_bound`` on that partition's sequence count, and
    the ``gap`` between the actual count and the bound. Existing columns with these names are
    replaced; all others are preserved. Planning shuffles only ids and lengths. Duplicate rows are
    placed independently. A length that is null or outside 1 to ``capacity`` raises ``ValueError``.

    Args:
        pieces_per_partition: Number of pieces a task packs at a time; doubled when repacking.
        repack_rounds: Maximum number of other partitions that one with a gap is repacked with.
    """
    item_col = unique_column_name(pieces, "item")
    pieces = materialize(
        pieces.drop(*PLACEMENT_COLUMNS).withColumn(
            item_col, monotonically_increasing_id()
        )
    )
    n_pieces, n_valid = pieces.agg(
        count("*"), count_if(col("length").between(1, capacity))
    ).first()
    if n_valid < n_pieces:
        raise ValueError(
            f"{n_pieces - n_valid} pieces have no length from 1 to {capacity}"
        )

    # Use a power-of-two partition count so that flipping any bit of an id gives a valid partner.
    n_bits = (max(n_pieces - 1, 0) // pieces_per_partition).bit_length()
    items = pieces.select(col(item_col).alias("item"), col("length").cast("bigint"))
    items = items.withColumn("partition", pmod(xxhash64("item"), lit(1 << n_bits)))
    plan = _apply_per_group(
        items, col("partition"), lambda table: _pack_partition(table, capacity)
    )
    optimal_plans = []
    for bit in range(min(repack_rounds, n_bits)):
        optimal_plans.append(plan.filter("gap = 0"))
        pair_key = col("partition").bitwiseOR(1 << bit)
        plan = _apply_per_group(
            plan.filter("gap > 0"),
            pair_key,
            lambda table: _repack_partition_pair(table, capacity),
        )
    placements = union_by_name([*optimal_plans, plan]).select(
        col("item").alias(item_col), *PLACEMENT_COLUMNS
    )
    return pieces.join(placements, item_col).drop(item_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and document ``spans``."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "length", "doc_id", "ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            transform("pieces", lambda piece: piece.dropFields("ids")).alias("spans"),
        )
    )


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's bin index, placing items longest first in the fullest bin that fits."""
    bins = np.empty(len(lengths), np.int64)
    n_bins = 0
    open_bins = []
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        best_fit_idx = bisect_left(open_bins, (length,))
        if best_fit_idx < len(open_bins):
            free_space, bin_idx = open_bins.pop(best_fit_idx)
        else:
            free_space = capacity
            bin_idx = n_bins
            n_bins = n_bins + 1
        bins[item] = bin_idx
        if free_space > length:
            insort(open_bins, (free_space - length, bin_idx))
    return bins


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins needed to pack the items.

    A dual feasible function transforms lengths so that any items that fit in a bin still do, which
    makes the transformed total, measured in bins, a lower bound. This takes the best bound over the
    identity and the rounding functions of Fekete and Schepers (2001). For every threshold, each is
    composed with a function that drops items shorter than the threshold and charges a full bin for
    items that leave less free space than the threshold.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    sizes = np.arange(capacity + 1)
    thresholds = np.arange(capacity // 2 + 1)
    n_large = len(lengths) - np.cumsum(counts)[capacity - thresholds]
    dual_functions = [sizes] + [
        np.where(
            n * sizes % capacity, n * sizes // capacity * capacity, (n - 1) * sizes
        )
        for n in range(2, FINEST_ROUNDING + 1)
    ]

    def compute_bound(mapped_sizes: np.ndarray) -> int:
        prefix_sums = sizes_to_offsets(counts * mapped_sizes)
        mapped_capacity = mapped_sizes[capacity]
        medium_totals = prefix_sums[capacity - thresholds + 1] - prefix_sums[thresholds]
        return int((n_large - (-medium_totals // mapped_capacity)).max())

    return max(map(compute_bound, dual_functions))


def _apply_per_group(
    df: DataFrame, group_key: Column, plan_func: Callable[[pa.Table], pa.Table]
) -> DataFrame:
    """Apply ``plan_func`` per group. Repartitions so Spark does not coalesce the narrow rows."""
    repartitioned = df.withColumn("group", group_key).repartition(
        shuffle_partitions(df.sparkSession), "group"
    )
    return materialize(
        repartitioned.groupBy("group").applyInArrow(plan_func, PLAN_SCHEMA)
    )


def _pack_partition(table: pa.Table, capacity: int) -> pa.Table:
    table = table.sort_by("item")
    bins = best_fit_decreasing(table["length"].to_numpy(), capacity)
    return _build_partition_plan(table, bins, table["partition"][0].as_py(), capacity)


def _repack_partition_pair(table: pa.Table, capacity: int) -> pa.Table:
    """Repack two partitions together and redistribute the sequences, never increasing their count.

    The lower-numbered partition gets the fullest sequences, which tends to close its gap. This
    concentrates free space in the higher-numbered one, whose next partner also holds free space.
    """
    table = table.sort_by("item").drop_columns("group")
    partitions = np.unique(table["partition"])
    if len(partitions) == 1:
        return table
    lengths = table["length"].to_numpy()
    bins = np.unique(table["sequence_id"], return_inverse=True)[1]
    in_open_bin = np.bincount(bins, lengths)[bins] < capacity
    repacked_bins = bins.copy()
    repacked_bins[in_open_bin] = len(bins) + best_fit_decreasing(
        lengths[in_open_bin], capacity
    )
    candidates = [bins, repacked_bins, best_fit_decreasing(lengths, capacity)]
    bins = min(candidates, key=lambda candidate: len(np.unique(candidate)))

    fullest_first = np.argsort(-np.bincount(bins, lengths), kind="stable")
    n_preceding = sizes_to_offsets(np.bincount(bins)[fullest_first])[:-1]
    in_lower_partition = np.isin(bins, fullest_first[n_preceding < len(bins) / 2])
    return pa.concat_tables(
        _build_partition_plan(table.filter(mask), bins[mask], partition, capacity)
        for partition, mask in zip(
            partitions, [in_lower_partition, ~in_lower_partition]
        )
    )


def _build_partition_plan(
    table: pa.Table, bins: np.ndarray, partition: int, capacity: int
) -> pa.Table:
    """Build a partition's plan, using each sequence's first item id as its unique sequence id."""
    order = np.argsort(bins, kind="stable")
    items = table["item"].to_numpy()[order]
    lengths = table["length"].to_numpy()[order]
    _, bin_starts, bin_idx = np.unique(
        bins[order], return_index=True, return_inverse=True
    )
    offsets = sizes_to_offsets(lengths)[:-1]
    bound = lower_bound(lengths, capacity)
    partition_stats = {
        "partition": partition,
        "lower_bound": bound,
        "gap": len(bin_starts) - bound,
    }
    return pa.table(
        {
            "item": items,
            "length": lengths,
            "sequence_id": items[bin_starts[bin_idx]],
            "offset": offsets - offsets[bin_starts[bin_idx]],
            **{
                name: np.full(len(items), value, np.int64)
                for name, value in partition_stats.items()
            },
        }
    )
