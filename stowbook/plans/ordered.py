"""Skew-tolerant running totals and last non-null values per key.

A plain window sends all rows of a key to one task. Here, key sizes are estimated first. Keys that
fit in one task use the plain window. Hot keys are range-partitioned into ordered slices that run
in parallel, and each slice is then adjusted by the aggregates of the preceding slices.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    last,
    lit,
    max_by,
    spark_partition_id,
    struct,
    when,
)

from stowbook.plans.scratch import materialize
from stowbook.plans.sizing import max_task_rows, streamed_rows_per_task

SLICE_COLUMN = "slice_no"

# Key sizes are estimated from a sample of about this many rows per ``max_task_rows`` input rows.
SAMPLES_PER_TASK = 400


class HotKeySplit(NamedTuple):
    """Rows of non-hot keys (``calm``) and the materialized slices of any hot keys (``sliced``)."""

    calm: DataFrame
    sliced: DataFrame | None


def slice_hot_keys(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> HotKeySplit:
    """Separate the keys too large for one task and split them into slices numbered by ``slice_no``.

    Slice numbers increase with ``order``, which must be unique within a key. Null is treated as a
    regular key. Sampling only decides which keys are hot; every row ends up in one of the outputs.
    ``rows`` is evaluated more than once, so materialize it first if it is expensive to compute.
    """
    cold_rows, hot_rows, n_slices = (
        _split_off_hot_keys(rows, key) if key else _treat_as_single_hot_key(rows)
    )
    if n_slices <= 1:
        return HotKeySplit(rows, None)
    sliced = hot_rows.repartitionByRange(n_slices, *key, *order)
    return HotKeySplit(
        cold_rows, materialize(sliced.withColumn(SLICE_COLUMN, spark_partition_id()))
    )


def preceding(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    totals: Mapping[str, Column] | None = None,
    latest: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running aggregates over the preceding rows of each key, excluding the current row.

    Args:
        rows: The input DataFrame. It is evaluated more than once.
        key: Columns to partition by; empty to treat all rows as one partition.
        order: Columns to sort each partition by, ascending and without ties.
        totals: New columns that hold an expression's running sum; 0 for the first row.
        latest: New columns that hold an expression's last non-null value.
    """
    totals = dict(totals or {})
    latest = dict(latest or {})
    cold_rows, sliced = slice_hot_keys(rows, key, order)
    result = look_back(cold_rows, key, order, totals, latest)
    if sliced is None:
        return result
    return result.unionByName(
        _look_back_across_slices(sliced, key, order, totals, latest)
    )


def _treat_as_single_hot_key(rows: DataFrame) -> tuple[DataFrame, DataFrame, int]:
    n_rows = rows.count()
    return (
        rows.limit(0),
        rows,
        math.ceil(n_rows / streamed_rows_per_task(rows.sparkSession, n_rows)),
    )


def _split_off_hot_keys(
    rows: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame, int]:
    """Return the non-hot rows, the hot-key rows, and the number of tasks the hot keys need."""
    sample_rate = min(1.0, SAMPLES_PER_TASK / max_task_rows(rows.sparkSession))
    key_sizes = (
        rows.sample(sample_rate, seed=0)
        .groupBy(_null_safe_key(key).alias("hot_key"))
        .agg((count("*") / sample_rate).alias("n_rows"))
    )
    n_rows, max_key_size = key_sizes.agg(F.sum("n_rows"), F.max("n_rows")).first()
    rows_per_task = streamed_rows_per_task(rows.sparkSession, n_rows or 0)
    if (max_key_size or 0) <= rows_per_task:
        return rows, rows.limit(0), 0

    hot_keys = materialize(key_sizes.filter(col("n_rows") > rows_per_task))
    (n_hot_rows,) = hot_keys.agg(F.sum("n_rows")).first()
    is_hot = _null_safe_key(key) == col("hot_key")
    cold_rows, hot_rows = (
        rows.join(hot_keys, is_hot, how) for how in ("left_anti", "left_semi")
    )
    return cold_rows, hot_rows, math.ceil((n_hot_rows or 0) / rows_per_task)


def look_back(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    totals: Mapping[str, Column],
    latest: Mapping[str, Column],
) -> DataFrame:
    """Compute ``preceding`` with a single plain window, for input known to have no hot keys."""
    window = (
        Window.partitionBy(*key)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return rows.withColumns(
        {
            name: coalesce(F.sum(value).over(window), lit(0))
            for name, value in totals.items()
        }
        | {
            name: last(value, ignorenulls=True).over(window)
            for name, value in latest.items()
        }
    )


def _look_back_across_slices(
    sliced: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    totals: Mapping[str, Column],
    latest: Mapping[str, Column],
) -> DataFrame:
    slice_key = [*key, SLICE_COLUMN]
    slice_aggregates = sliced.groupBy(*slice_key).agg(
        *[F.sum(value).alias(name) for name, value in totals.items()],
        *[
            max_by(value, when(value.isNotNull(), struct(*order))).alias(name)
            for name, value in latest.items()
        ],
    )
    prefix_aggregates = look_back(
        slice_aggregates,
        key,
        [SLICE_COLUMN],
        {name: col(name) for name in totals},
        {name: col(name) for name in latest},
    ).select(
        _null_safe_key(slice_key).alias("carried_to"),
        struct(*totals, *latest).alias("carried"),
    )

    return (
        look_back(sliced, slice_key, order, totals, latest)
        .join(
            materialize(prefix_aggregates),
            _null_safe_key(slice_key) == col("carried_to"),
        )
        .withColumns(
            {name: col(name) + col("carried")[name] for name in totals}
            | {name: coalesce(name, col("carried")[name]) for name in latest}
        )
        .drop(SLICE_COLUMN, "carried_to", "carried")
    )


def _null_safe_key(key: Sequence[str]) -> Column:
    """Combine the key columns into a single value with null-safe equality."""
    return struct(*key) if key else lit(0)
