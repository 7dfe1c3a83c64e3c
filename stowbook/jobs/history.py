"""Jobs that apply the full call log, commit it in batches, or derive history from it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stowbook.calls import PLACEMENT_OPS, WRITE_OPS, filter_calls
from stowbook.catalog import Catalog, union_tables
from stowbook.changes import TableEdit, diff_rows
from stowbook.jobs.workspace import REJECTED_CALLS, Workspace
from stowbook.operators import cost_view, daily_usage, placements, usage
from stowbook.operators.call_log import apply_calls
from stowbook.plans.scratch import materialize
from stowbook.schema import CATALOG_TABLES, PHOTO_ON_DISK, WRITE_CALLS, TableSpec
from stowbook.sources.positions import (
    LAST_SEQ,
    commit_new_calls,
    split_into_batches,
    prepare_batch,
)
from stowbook.sources.store import TableStore

DESCRIPTION_COSTS = "description_costs"
LOST_COPIES = "lost_copies"


def apply_call_log(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    requests: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Apply all calls in the write log as a single version and return each call's status.

    Rejected calls go to ``rejected_calls``. With ``strict``, any rejected call fails the job and
    nothing is written. In-place runs apply and return only unprocessed calls, so retries are
    idempotent; late-arriving calls go to ``late_calls``.
    """
    workspace = Workspace(spark, source, output, requests)
    checkpoint_store = workspace.output if workspace.is_in_place else None
    batch = prepare_batch(workspace.requests(WRITE_CALLS), checkpoint_store)
    change_set = apply_calls(
        workspace.catalog, filter_calls(batch.new_calls, *WRITE_OPS)
    )
    if batch.appended or not workspace.is_in_place:
        workspace.commit(change_set, REJECTED_CALLS, strict, batch)
    return change_set.outcomes.select("seq", "op", "status")


def preview_call_log(
    spark: SparkSession,
    source: str,
    requests: str | None = None,
    ops: Sequence[str] | None = None,
) -> DataFrame:
    """Dry-run the write log, or only the given ``ops``, and return the rows removed and added.

    An updated record yields two rows, and one with no net change yields none. Nothing is committed.
    """
    workspace = Workspace(spark, source, requests=requests)
    catalog = workspace.catalog
    is_selected_op = col("op").isin(*(ops or WRITE_OPS))
    edits = apply_calls(
        catalog, workspace.deliveries(*WRITE_OPS).filter(is_selected_op)
    ).edits

    def diff_table(spec: TableSpec) -> DataFrame:
        """Diff one table. Link rows have only key columns, so removals need no table lookup."""
        edit = edits[spec.name]
        if spec.parents:
            return diff_rows(catalog.links_among(spec, edit.removed), edit.added)
        return edit.difference(catalog.table(spec))

    return union_tables(
        {spec: diff_table(spec) for spec in CATALOG_TABLES}, "change_kind"
    )


def explain_rejected_calls(
    spark: SparkSession, source: str, requests: str | None = None
) -> DataFrame:
    """Dry-run the write log and return each rejected call with the constraint it violates.

    Insufficient space violates the free space CHECK. Deleting a missing row is not a violation.
    """
    workspace = Workspace(spark, source, requests=requests)
    change_set = apply_calls(workspace.catalog, workspace.deliveries(*WRITE_OPS))
    return change_set.rejected.select("seq", "op", "violation", "status")


def classify_outcomes(
    spark: SparkSession, source: str, requests: str | None = None
) -> DataFrame:
    """Dry-run the full write log and count its calls by operation, violation and status."""
    workspace = Workspace(spark, source, requests=requests)
    change_set = apply_calls(workspace.catalog, workspace.deliveries(*WRITE_OPS))
    return change_set.counts("op", "violation")


def commit_call_log(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    requests: str | None = None,
    n_batches: int = 3,
) -> DataFrame:
    """Commit the write log in batches ordered by ``seq`` and return the final disk statistics.

    The output starts as a copy of the catalog. Each batch commits one version of all five tables
    and records its last ``seq`` as a high-water mark. A rerun on the same output resumes from
    that mark and writes any earlier, previously unseen calls to ``late_calls``.
    """
    workspace = Workspace(spark, source, output, requests)
    store = workspace.resume(
        {spec.name: workspace.catalog.table(spec) for spec in CATALOG_TABLES}
    )
    for batch in split_into_batches(
        workspace.requests(WRITE_CALLS), store.marks.get(LAST_SEQ), n_batches
    ):
        commit_batch(store, batch)
    return get_disk_stats(store.catalog)


def commit_batch(store: TableStore, batch: DataFrame) -> None:
    """Apply the batch's unprocessed write calls and commit them as the store's next version."""

    def build_edits(new_calls: DataFrame) -> dict[str, TableEdit]:
        change_set = apply_calls(store.catalog, filter_calls(new_calls, *WRITE_OPS))
        return {
            **change_set.edits,
            REJECTED_CALLS: TableEdit(added=change_set.rejected),
        }

    commit_new_calls(store, batch, build_edits)


def get_disk_stats(catalog: Catalog) -> DataFrame:
    """Return each disk with the count and total size of its photos and of its RAM modules."""
    ram_stats = usage.ram_per_disk(catalog).select("disk_id", "n_rams", "total_ram")
    return (
        usage.photos_per_disk(catalog)
        .join(ram_stats, "disk_id")
        .select(
            "disk_id",
            "company",
            "speed",
            "cost_per_byte",
            col("free_space").cast("bigint"),
            "n_photos",
            "stored_size",
            "n_rams",
            "total_ram",
        )
    )


def placement_history(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    requests: str | None = None,
) -> DataFrame:
    """Save and return each photo-disk placement with the calls that started and ended it."""
    workspace = Workspace(spark, source, output, requests)
    catalog = workspace.catalog
    change_set = placements.place_photos(catalog, workspace.calls(*PLACEMENT_OPS))
    return workspace.publish(
        "placement_history", placements.stays(catalog, change_set.outcomes)
    )


def daily_disk_usage(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    requests: str | None = None,
) -> DataFrame:
    """Save and return end-of-day snapshots of each disk's contents, free space and cost."""
    workspace = Workspace(spark, source, output, requests)
    snapshots = daily_usage.usage_by_day(
        workspace.catalog, workspace.requests(WRITE_CALLS)
    )
    return workspace.publish("daily_disk_usage", snapshots)


def refresh_description_costs(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    requests: str | None = None,
) -> DataFrame:
    """Incrementally update the saved cost per description from a batch of deletes and unlinks.

    The first run computes the table from the source. Later runs on the same output upsert only
    descriptions with removed copies. Removed copies are tracked, so reruns are idempotent. Costs
    use the source version pinned by the first run, as the source may since have applied the batch.
    """
    workspace = Workspace(spark, source, output, requests)
    initial_tables = {
        DESCRIPTION_COSTS: cost_view.compute_initial_costs(workspace.catalog),
        LOST_COPIES: workspace.catalog.raw(PHOTO_ON_DISK).limit(0),
    }
    store = workspace.resume(initial_tables, costed_version=workspace.source.version)
    catalog = TableStore(spark, source, store.marks["costed_version"]).catalog
    call_log = workspace.requests(WRITE_CALLS)
    removed_copies = materialize(
        cost_view.find_newly_removed_copies(catalog, call_log, store.read(LOST_COPIES))
    )
    updated_costs = cost_view.compute_updated_costs(
        store.read(DESCRIPTION_COSTS), removed_copies
    )
    store.commit(
        {
            DESCRIPTION_COSTS: TableEdit.upsert(updated_costs, ["description"]),
            LOST_COPIES: TableEdit(added=removed_copies.select(*PHOTO_ON_DISK.key)),
        }
    )
    return store.read(DESCRIPTION_COSTS)
