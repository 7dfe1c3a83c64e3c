"""Top-k ranking that avoids shuffling an entire group to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, explode, least, lit, row_number, sequence

from stowbook.plans.combine import repartition_evenly
from stowbook.plans.ordered import preceding

# The largest k for which Spark, by default, applies a window group limit before the shuffle.
MAX_GROUP_LIMIT = 1000
POSITIONS_PER_ROW = 10_000


def top_k_per_group(
    rows: DataFrame, group_by: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based rank in ``pos``.

    A skewed group shuffles only ``k`` rows per input partition, or is sliced for very large ``k``.
    """
    if k < 1:
        raise ValueError(f"a list needs at least 1 place, not {k}")
    if k > MAX_GROUP_LIMIT:
        indexed = preceding(rows, group_by, order, totals={"pos": lit(1)})
        ranked = indexed.withColumn("pos", col("pos") + 1)
    else:
        window = Window.partitionBy(*group_by).orderBy(*order)
        ranked = rows.withColumn("pos", row_number().over(window))
    return ranked.filter(col("pos") <= k)


def top_k(rows: DataFrame, order: Sequence[Column | str], k: int) -> DataFrame:
    """Return the first ``k`` rows overall, with a 1-based rank in ``pos``."""
    top_rows = rows.orderBy(*order).limit(k)
    return top_rows.withColumn("pos", row_number().over(Window.orderBy(*order)))


def explode_positions(rows: DataFrame, max_pos: Column) -> DataFrame:
    """Repeat each row for every ``pos`` from 1 to ``max_pos``, splitting long ranges across tasks."""
    chunk_starts = sequence(lit(1), max_pos, lit(POSITIONS_PER_ROW))
    positions = sequence("pos", least(col("pos") + POSITIONS_PER_ROW - 1, max_pos))
    return repartition_evenly(rows.withColumn("pos", explode(chunk_starts))).withColumn(
        "pos", explode(positions)
    )
