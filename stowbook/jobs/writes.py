"""Jobs that each apply one type of request to the catalog.

Each job commits the changed tables as one version, together with a ``rejected_...`` quarantine
table of rejected requests, and reports the outcome of every request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, when

from stowbook.calls import DELETE_OPS, INSERT_OPS, LINK_OPS, SINGLE_INSERT_OPS
from stowbook.catalog import normalize_links
from stowbook.changes import ChangeSet, TableEdit
from stowbook.functions.checks import row_violation
from stowbook.functions.status import is_ok, status_code
from stowbook.jobs.workspace import REJECTED_CALLS, Workspace
from stowbook.operators import placements, records, renumbering, uploads
from stowbook.operators.cascades import cascade_deletes
from stowbook.operators.users import apply_user_calls
from stowbook.plans.combine import flag_matches, join_aggregate, union_by_name
from stowbook.plans.scratch import materialize, materialize_all
from stowbook.schema import (
    APP_USERS,
    DISKS,
    ID_CHANGES,
    LINK_TABLES,
    PHOTO_ON_DISK,
    PHOTOS,
    RAM_ON_DISK,
    RAW_RECORDS,
    SPECS,
    USER_CALLS,
    WRITE_CALLS,
    TableSpec,
)


def add_photos(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    requests: str | None = None,
) -> DataFrame:
    """Insert photos from ``add_photo`` calls and return each call's status and violation."""
    return _insert(Workspace(spark, source, output, requests), "add_photo")


def add_disks(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    requests: str | None = None,
) -> DataFrame:
    """Insert disks from ``add_disk`` calls and return each call's status and violation."""
    return _insert(Workspace(spark, source, output, requests), "add_disk")


def add_rams(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    requests: str | None = None,
) -> DataFrame:
    """Insert RAM modules from ``add_ram`` calls and return each call's status and violation."""
    return _insert(Workspace(spark, source, output, requests), "add_ram")


def add_rams_to_disks(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    requests: str | None = None,
) -> DataFrame:
    """Attach RAM modules to disks. Both records must exist and must not already be linked."""
    return _insert(Workspace(spark, source, output, requests), "add_ram_to_disk")


def add_disks_and_photos(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    requests: str | None = None,
) -> DataFrame:
    """Insert each disk and photo pair atomically, without linking the two records."""
    workspace = Workspace(spark, source, output, requests)
    op = "add_disk_and_photo"
    change_set = records.insert_rows_atomically(
        workspace.catalog, INSERT_OPS[op], workspace.calls(op)
    )
    return workspace.commit(change_set, REJECTED_CALLS).select(
        "seq", "disk_id", "photo_id", "status"
    )


def upsert_disks(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    requests: str | None = None,
) -> DataFrame:
    """Upsert disks from ``add_disk`` calls, using the latest valid call per id.

    Returns every disk after the merge, with its ``merge_action``.
    """
    workspace = Workspace(spark, source, output, requests)
    calls = materialize(
        records.with_status(workspace.calls("add_disk"), row_violation(DISKS))
    )
    merged = materialize(records.upsert_rows(workspace.catalog.disks, DISKS, calls))
    changed = merged.filter("merge_action != 'unchanged'").drop("merge_action")
    workspace.commit(
        ChangeSet(calls, {DISKS.name: TableEdit.upsert(changed, DISKS.key)}),
        REJECTED_CALLS,
    )
    return merged


def delete_photos(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    requests: str | None = None,
) -> DataFrame:
    """Delete photos and their replicas, freeing the space on each affected disk."""
    workspace = Workspace(spark, source, output, requests)
    outcomes = _delete(workspace, "delete_photo", copies_removed=PHOTO_ON_DISK)
    freed_space = col("copies_removed") * coalesce("photo_size", lit(0))
    return outcomes.join(workspace.catalog.photos, "photo_id", "left").select(
        *outcomes.columns, freed_space.alias("space_returned")
    )


def delete_disks(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    requests: str | None = None,
) -> DataFrame:
    """Delete disks and their links, keeping the photo and RAM records."""
    workspace = Workspace(spark, source, output, requests)
    return _delete(
        workspace,
        "delete_disk",
        photo_links_removed=PHOTO_ON_DISK,
        ram_links_removed=RAM_ON_DISK,
    )


def delete_rams(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    requests: str | None = None,
) -> DataFrame:
    """Delete RAM modules and detach them from their disks."""
    workspace = Workspace(spark, source, output, requests)
    return _delete(workspace, "delete_ram", links_removed=RAM_ON_DISK)


def cascade_delete(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    requests: str | None = None,
) -> DataFrame:
    """Apply photo, disk and RAM deletes as one batch, and return the remaining links."""
    workspace = Workspace(spark, source, output, requests)
    target_ids = materialize_all(
        *[_get_delete_target_ids(workspace, op) for op in DELETE_OPS]
    )
    edits = cascade_deletes(
        workspace.catalog, dict(zip(DELETE_OPS.values(), target_ids))
    )
    workspace.commit_edits(edits)
    return union_by_name(
        normalize_links(workspace.output.read(spec.name), spec) for spec in LINK_TABLES
    )


def preview_changes(
    spark: SparkSession, source: str, requests: str | None = None
) -> DataFrame:
    """Dry-run the photo deletes and return the rows they would remove and add."""
    workspace = Workspace(spark, source, requests=requests)
    edits = cascade_deletes(
        workspace.catalog, {PHOTOS: _get_delete_target_ids(workspace, "delete_photo")}
    )
    differences = union_by_name(
        edit.difference(workspace.catalog.table(SPECS[name])).withColumn(
            "table_name", lit(name)
        )
        for name, edit in edits.items()
    )
    return differences.select(
        "table_name", "change_kind", "photo_id", "disk_id", "free_space"
    )


def add_photos_to_disks(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    requests: str | None = None,
) -> DataFrame:
    """Copy photos to disks in call order, rejecting any that exceed the remaining free space."""
    workspace = Workspace(spark, source, output, requests)
    change_set = placements.place_photos(
        workspace.catalog, workspace.calls("add_photo_to_disk")
    )
    outcomes = workspace.commit(change_set, REJECTED_CALLS)
    return outcomes.select("seq", "photo_id", "disk_id", "status", "free_space_after")


def remove_photos_from_disks(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    requests: str | None = None,
) -> DataFrame:
    """Remove photos from disks, freeing the space once per replica."""
    workspace = Workspace(spark, source, output, requests)
    change_set = placements.remove_photos(
        workspace.catalog, workspace.calls("remove_photo_from_disk")
    )
    outcomes = workspace.commit(change_set, REJECTED_CALLS)
    return outcomes.select("seq", "photo_id", "disk_id", "status", "free_space_after")


def remove_rams_from_disks(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    requests: str | None = None,
) -> DataFrame:
    """Detach RAM modules from disks, and return the disk's remaining RAM after each call."""
    workspace = Workspace(spark, source, output, requests)
    change_set = placements.remove_rams(
        workspace.catalog, workspace.calls("remove_ram_from_disk")
    )
    outcomes = workspace.commit(change_set, REJECTED_CALLS)
    return outcomes.select("seq", "ram_id", "disk_id", "status", "total_ram_after")


def change_ids(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    requests: str | None = None,
) -> DataFrame:
    """Update record ids and return the status of each request.

    In-place updates cascade to the link tables to avoid orphaned links.
    """
    workspace = Workspace(spark, source, output, requests)
    renumber = (
        renumbering.renumber_with_links
        if workspace.is_in_place
        else renumbering.renumber_records
    )
    change_set = renumber(workspace.catalog, workspace.requests(ID_CHANGES))
    return workspace.commit(change_set, "rejected_id_changes").select(
        "change_no", "entity", "status"
    )


def cascade_update(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    requests: str | None = None,
) -> DataFrame:
    """Update record ids, cascade to the link tables, and return every link with its new ids."""
    workspace = Workspace(spark, source, output, requests)
    change_set = renumbering.renumber_with_links(
        workspace.catalog, workspace.requests(ID_CHANGES)
    )
    workspace.commit(change_set, "rejected_id_changes")

    def read_flagged_links(spec: TableSpec) -> DataFrame:
        updated_links = change_set.edits[spec.name].added
        links = flag_matches(
            workspace.output.read(spec.name), updated_links, spec.key, "is_changed"
        )
        return normalize_links(links, spec, "is_changed")

    return union_by_name(read_flagged_links(spec) for spec in LINK_TABLES)


def import_raw_records(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    requests: str | None = None,
) -> DataFrame:
    """Cast and validate each uploaded text record, and merge the valid ones into the catalog."""
    workspace = Workspace(spark, source, output, requests)
    change_set = uploads.import_records(
        workspace.catalog, workspace.requests(RAW_RECORDS)
    )
    outcomes = workspace.commit(change_set, "rejected_records")
    return outcomes.select("record_no", "record_id", "status", "violation")


def commit_uploads(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    requests: str | None = None,
) -> DataFrame:
    """Import each upload atomically and return the outcome of every upload."""
    workspace = Workspace(spark, source, output, requests)
    change_set, outcomes = uploads.import_uploads(
        workspace.catalog, workspace.requests(RAW_RECORDS)
    )
    workspace.commit(change_set, "rejected_records")
    return outcomes


def affected_rows(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    requests: str | None = None,
) -> DataFrame:
    """Return the status, status code, violation and affected row count of each user call.

    A rolled-back delete still counts its row as affected. Call counts by operation and status
    are logged and saved as ``user_call_counts``.
    """
    workspace = Workspace(spark, source, output, requests)
    change_set = apply_user_calls(
        workspace.catalog.table(APP_USERS), workspace.requests(USER_CALLS)
    )
    workspace.report("user_call_counts", change_set.counts("op"))
    return change_set.outcomes.select(
        "seq",
        "op",
        "status",
        status_code(col("status")).alias("status_code"),
        "violation",
        is_ok().cast("int").alias("rows_affected"),
    )


def _insert(workspace: Workspace, op: str) -> DataFrame:
    spec = (SINGLE_INSERT_OPS | LINK_OPS)[op]
    change_set = records.insert_rows(workspace.catalog, spec, workspace.calls(op))
    return workspace.commit(change_set, REJECTED_CALLS).select(
        "seq", *spec.key, "status", "violation"
    )


def _delete(workspace: Workspace, op: str, **link_specs: TableSpec) -> DataFrame:
    """Commit the deletes and add a column per link table counting the links each call removed."""
    spec = DELETE_OPS[op]
    change_set = records.delete_rows(workspace.catalog, spec, workspace.calls(op))
    outcomes = workspace.commit(change_set, REJECTED_CALLS)
    removed_links = union_by_name(
        change_set.edits[link_spec.name].removed.select(
            spec.id_column, lit(1).alias(name)
        )
        for name, link_spec in link_specs.items()
    )
    counts = removed_links.groupBy(spec.id_column).agg(
        *[count(name).alias(name) for name in link_specs]
    )
    return join_aggregate(outcomes, counts, spec.id_column, "left").select(
        "seq",
        spec.id_column,
        "status",
        *[
            coalesce(when(is_ok(), col(name)), lit(0)).alias(name)
            for name in link_specs
        ],
    )


def _get_delete_target_ids(workspace: Workspace, op: str) -> DataFrame:
    """Return the distinct ids of existing records targeted by the given delete operation."""
    spec = DELETE_OPS[op]
    requested_ids = (
        workspace.requests(WRITE_CALLS).filter(col("op") == op).select(spec.id_column)
    )
    return requested_ids.distinct().join(
        workspace.catalog.raw(spec), spec.id_column, "left_semi"
    )
