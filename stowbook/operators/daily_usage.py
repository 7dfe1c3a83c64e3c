"""End-of-day usage snapshots for every disk, computed from a single replay of the call log.

Client clocks can lag, so dates are not monotonic in ``seq``. A day ends just before the first call
with a later date, and the last day ends at the end of the log.
"""

from __future__ import annotations

from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    isnull,
    lead,
    least,
    lit,
    sequence,
    size,
    to_date,
    when,
)

from stowbook.calls import WRITE_OPS, filter_calls
from stowbook.catalog import Catalog
from stowbook.operators.call_log import (
    DISK_LIFETIME_KEY,
    TABLES_BY_OP,
    Replay,
    replay_calls,
)
from stowbook.operators.usage import photos_per_disk
from stowbook.plans.combine import literal_table, union_by_name
from stowbook.schema import DISKS, RAMS


def usage_by_day(catalog: Catalog, log: DataFrame) -> DataFrame:
    """Return one row per date in the log and disk that exists at the end of that day."""
    dates, cutoff_seqs = _get_day_boundaries(log)
    ops = [op for op, specs in TABLES_BY_OP.items() if RAMS not in specs]
    replay = replay_calls(
        catalog, filter_calls(log.filter(col("op").isin(ops)), *WRITE_OPS)
    )

    def day_index(seq_col: str) -> Column:
        """Return the index of the first day whose snapshot includes the call, or 0 for null."""
        return size(
            F.filter(
                lit(cutoff_seqs).cast("array<bigint>"), lambda c: c <= col(seq_col)
            )
        )

    sign = when(col("is_add"), 1).otherwise(-1)
    daily_deltas = (
        replay.admitted.filter("is_applied")
        .groupBy(*DISK_LIFETIME_KEY, day_index("seq").alias("day"))
        .agg(
            F.sum(sign).alias("n_photos"),
            F.sum(sign * col("size")).alias("stored_size"),
        )
        .withColumn("free_space", -col("stored_size"))
    )
    metric_cols = ["free_space", "n_photos", "stored_size"]
    end_day = when(isnull("died"), len(dates)).otherwise(day_index("died"))
    initial_states = _build_disk_lifetimes(catalog, replay).select(
        *DISK_LIFETIME_KEY,
        *metric_cols,
        "cost_per_byte",
        day_index("born").alias("day"),
        end_day.alias("end_day"),
    )
    # Each window partition holds one initial state and at most one delta per day, regardless of
    # call volume. Days without changes are forward-filled after the last shuffle.
    lifetime_window = Window.partitionBy(*DISK_LIFETIME_KEY).orderBy(
        "day", desc("end_day")
    )
    running_window = lifetime_window.rowsBetween(Window.unboundedPreceding, 0)
    snapshots = (
        union_by_name([initial_states, daily_deltas])
        .select(
            "disk_id",
            "day",
            least(
                lead("day").over(lifetime_window), F.max("end_day").over(running_window)
            ).alias("next_day"),
            F.max("cost_per_byte").over(running_window).alias("cost_per_byte"),
            *[F.sum(name).over(running_window).alias(name) for name in metric_cols],
        )
        .filter("day < next_day")
        .withColumn("day", explode(sequence("day", col("next_day") - 1)))
    )
    calendar = literal_table(
        log.sparkSession, "day int, usage_date date", enumerate(dates)
    )
    return snapshots.join(calendar, "day").selectExpr(
        "usage_date",
        "disk_id",
        "free_space",
        "n_photos",
        "stored_size",
        "stored_size * cost_per_byte AS storage_cost",
    )


def _get_day_boundaries(log: DataFrame) -> tuple[list[date], list[int]]:
    """Return the log's sorted dates and the exclusive ``seq`` cutoff of each date but the last."""
    day_starts = sorted(
        log.groupBy(to_date("sent_at").alias("day")).min("seq").dropna().collect()
    )
    cutoff_seqs = accumulate((first_seq for _, first_seq in day_starts[:0:-1]), min)
    return [day for day, _ in day_starts], list(cutoff_seqs)[::-1]


def _build_disk_lifetimes(catalog: Catalog, replay: Replay) -> DataFrame:
    """Return the initial state of every existing or inserted disk.

    ``born`` and ``died`` hold the ``seq`` of the disk's insert and delete, if any.
    """
    lifetimes = replay.lives.filter(col("entity") == DISKS.entity).selectExpr(
        "record_id AS disk_id", "era AS disk_era", "born", "died"
    )
    existing_disks = photos_per_disk(catalog).join(
        lifetimes.filter("born IS NULL"), "disk_id", "left"
    )
    disks = union_by_name(
        [existing_disks, replay.births(DISKS).withColumnRenamed("era", "disk_era")]
    )
    return disks.fillna(0, ["disk_era", "n_photos", "stored_size"])
