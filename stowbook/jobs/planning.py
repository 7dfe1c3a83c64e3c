"""Read-only jobs that plan replica placement and disk maintenance.

Many valid plans exist. The result is deterministic for a given input and ``part_rows``, the
number of rows planned together in one partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stowbook.jobs.workspace import Workspace, open_catalog
from stowbook.operators import conflicts, planning
from stowbook.operators.planning import BIN_ROWS
from stowbook.plans.graphs import BLOCK_ROWS


def place_unplaced_photos(
    spark: SparkSession, source: str, part_rows: int = BIN_ROWS
) -> DataFrame:
    """Assign a disk to every photo that has no replicas, preferring low-cost disks.

    Disk capacity is never exceeded. A photo stays unassigned only if no disk has room left for it.
    """
    return planning.plan_initial_placement(open_catalog(spark, source), part_rows)


def evacuate_disks(
    spark: SparkSession,
    source: str,
    requests: str | None = None,
    part_rows: int = BIN_ROWS,
) -> DataFrame:
    """Plan a destination for each replica on the disks targeted by ``delete_disk`` calls.

    No disk exceeds its capacity or receives a photo it already stores. A replica stays
    unassigned only if no remaining disk can accept it.
    """
    workspace = Workspace(spark, source, requests=requests)
    return planning.plan_evacuation(
        workspace.catalog, workspace.calls("delete_disk"), part_rows
    )


def rebalance_disks(
    spark: SparkSession,
    source: str,
    max_fill: float = 0.95,
    max_moved: float = 0.1,
    max_extra_cost: int = 0,
    part_rows: int = BIN_ROWS,
) -> DataFrame:
    """Plan moves that offload full disks and reduce cost, preserving each photo's replica count.

    Returns one row per move with its ``saved_cost`` and ``reason``: relief for a disk filled
    beyond ``max_fill``, which may increase cost, or saving. The moves total at most a
    ``max_moved`` fraction of the stored data and can be applied in any order. Cost increases
    from relief moves are limited to the savings plus ``max_extra_cost``.
    """
    if not (0 < max_fill <= 1 and 0 <= max_moved <= 1):
        raise ValueError("max_fill and max_moved are shares between 0 and 1")
    catalog = open_catalog(spark, source)
    moves = planning.plan_rebalance(
        catalog, max_fill, max_moved, max_extra_cost, part_rows
    )
    return moves.filter("to_disk_id IS NOT NULL")


def maintenance_rounds(
    spark: SparkSession, source: str, part_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Schedule disk maintenance so that no two replicas of a photo are offline at once.

    Each disk gets the earliest ``round_no`` that does not conflict with another disk.
    """
    return conflicts.build_maintenance_schedule(open_catalog(spark, source), part_rows)
