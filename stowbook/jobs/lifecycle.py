"""Jobs that create, load, back up, clear, drop and restore tables."""

from __future__ import annotations

import logging
import uuid
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, isnotnull, lit, when

from stowbook.calls import SINGLE_INSERT_OPS
from stowbook.catalog import Catalog, union_tables
from stowbook.changes import ChangeSet
from stowbook.functions.measures import total
from stowbook.functions.status import is_ok
from stowbook.jobs.workspace import Workspace, open_catalog
from stowbook.operators import loading
from stowbook.operators.records import insert_rows
from stowbook.operators.users import apply_user_calls
from stowbook.plans.combine import literal_table, union_by_name
from stowbook.plans.scratch import materialize, new_scratch_folder, run_concurrently
from stowbook.schema import (
    APP_USERS,
    BIGINT,
    CATALOG_TABLES,
    DISKS,
    LINK_TABLES,
    RECORD_TABLES,
    USER_CALLS,
    TableSpec,
)
from stowbook.sources.database import Database, temporary_database
from stowbook.sources.files import Folder
from stowbook.sources.positions import LAST_SEQ, SEEN_CALLS
from stowbook.sources.store import TableStore

log = logging.getLogger(__name__)

TRACKED_USERS = replace(APP_USERS, columns={**APP_USERS.columns, "added_seq": BIGINT})
TABLE_STATS_SCHEMA = (
    "table_name string, is_present boolean, n_columns int, n_rows bigint"
)


def load_catalog(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Create and load the five catalog tables in ``output``, and return row counts by outcome.

    Each row is classified as invalid, orphan, duplicate or loaded. Rejected rows are quarantined
    in ``rejected_<table>`` with a reason. Existing tables are never overwritten. The tables are
    committed as a single version, which other jobs can use without revalidating links, and are
    registered for SQL access under ``database``.
    """
    catalog = open_catalog(spark, source)
    target_db = Database(
        spark, output or new_scratch_folder(spark, "catalog"), database
    )
    tables = {}
    for spec in CATALOG_TABLES:
        raw_df = catalog.raw(spec)
        parents = {parent: tables[parent.name] for parent in spec.parents}
        tables[spec.name], tables[_quarantine_table_name(spec)] = (
            loading.validate_links(raw_df, spec, parents)
            if parents
            else loading.validate_records(raw_df, spec)
        )
    target_db.create_tables(CATALOG_TABLES, tables)
    log.info("loaded database %s in %s", target_db.name, target_db.folder.location)
    return union_by_name(
        _build_load_report(catalog, target_db.store, spec) for spec in CATALOG_TABLES
    )


def build_catalog_from_calls(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Create the three record tables in ``output`` and populate them from insert calls only.

    Returns every inserted record with the ``seq`` of its call. Rejected calls are quarantined in
    ``rejected_<table>`` with their status.
    """
    workspace = Workspace(spark, source)
    target_db = Database(
        spark, output or new_scratch_folder(spark, "catalog"), database
    )
    target_db.create_tables(RECORD_TABLES)
    empty_catalog = target_db.store.catalog

    def apply_inserts(op: str) -> ChangeSet:
        return insert_rows(empty_catalog, SINGLE_INSERT_OPS[op], workspace.calls(op))

    change_sets = dict(
        zip(
            SINGLE_INSERT_OPS.values(),
            run_concurrently(spark, apply_inserts, SINGLE_INSERT_OPS),
        )
    )
    target_db.store.commit(
        {
            spec.name: change_set.edits[spec.name]
            for spec, change_set in change_sets.items()
        }
        | {
            _quarantine_table_name(spec): change_set.rejected
            for spec, change_set in change_sets.items()
        }
    )
    return union_by_name(
        target_db.scan(spec)
        .join(
            change_set.outcomes.filter(is_ok()).select(spec.id_column, "seq"),
            spec.id_column,
        )
        .withColumns({"entity": lit(spec.entity), "record_id": col(spec.id_column)})
        for spec, change_set in change_sets.items()
    ).select(
        "entity",
        "record_id",
        "seq",
        coalesce("description", "company").alias("label"),
        coalesce("photo_size", "ram_size").alias("record_size"),
        "speed",
        "free_space",
        "cost_per_byte",
    )


def reset_catalog(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Simulate a reset on temporary tables: create, load, truncate, reload and drop them.

    Returns one row per stage and table: whether the table exists afterwards, and its column and
    row counts. The source is not modified; use ``clear_catalog`` or ``drop_catalog`` for that.
    """
    catalog = open_catalog(spark, source).with_saved_links(*LINK_TABLES)
    report_rows = []
    with temporary_database(spark, output or new_scratch_folder(spark, "output")) as db:
        source_tables = {spec: catalog.table(spec) for spec in CATALOG_TABLES}
        stages = [
            ("created", db.create_tables, CATALOG_TABLES),
            ("filled", db.insert, source_tables),
            ("cleared", db.clear_tables, CATALOG_TABLES),
            ("refilled", db.insert, source_tables),
            ("disks_dropped", db.drop_tables, [DISKS]),
            ("all_dropped", db.drop_tables, CATALOG_TABLES),
        ]
        for stage, action, argument in stages:
            action(argument)
            table_stats = run_concurrently(
                spark, partial(_get_table_stats, db), CATALOG_TABLES
            )
            report_rows += [(stage, *stats) for stats in table_stats]
    return literal_table(spark, f"stage string, {TABLE_STATS_SCHEMA}", report_rows)


def back_up_catalog(
    spark: SparkSession, source: str, backup: str | None = None
) -> DataFrame:
    """Write the five tables to a new directory as plain Parquet and return their backup location.

    Defaults to a new directory under ``backups`` in the catalog directory.
    """
    store = TableStore(spark, source)
    catalog = store.catalog
    backup_folder = Folder(
        spark, backup or store.folder.path(f"backups/{uuid.uuid4().hex}")
    )

    def back_up_table(spec: TableSpec) -> tuple[str, str]:
        catalog.table(spec).write.parquet(backup_folder.path(f"{spec.name}.parquet"))
        return spec.name, backup_folder.location

    backup_locations = run_concurrently(spark, back_up_table, CATALOG_TABLES)
    return literal_table(spark, "table_name string, backup string", backup_locations)


def clear_catalog(spark: SparkSession, source: str) -> DataFrame:
    """Truncate the five catalog tables. The change is visible to both jobs and SQL queries."""
    db = Database(spark, source)
    db.clear_tables(CATALOG_TABLES)
    return _describe_tables(db)


def drop_catalog(spark: SparkSession, source: str) -> DataFrame:
    """Drop the five catalog tables if they exist, and reset the write log's high-water mark."""
    db = Database(spark, source)
    db.drop_tables(CATALOG_TABLES)
    store = db.store
    if LAST_SEQ in store.marks:
        store.drop([SEEN_CALLS], marks=[LAST_SEQ])
    return _describe_tables(db)


def restore_backup(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Create the five tables in ``output`` from the backup in ``source``, and return all rows."""
    backup_folder = Folder(spark, source)
    # Use the Parquet files' own schema, since free_space may exceed the range of its declared type.
    backup_tables = {
        s.name: spark.read.parquet(backup_folder.path(f"{s.name}.parquet"))
        for s in CATALOG_TABLES
    }
    catalog = Catalog.of(**backup_tables)
    target_db = Database(spark, output or new_scratch_folder(spark, "catalog"))
    target_db.create_tables(
        CATALOG_TABLES, {s.name: catalog.table(s) for s in CATALOG_TABLES}
    )
    return union_tables({spec: target_db.scan(spec) for spec in CATALOG_TABLES})


def restore_catalog(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Run a recovery drill in ``output``: load, back up, truncate, drop and restore.

    Returns every row of the restored catalog. If ``output`` already holds a catalog, it is backed
    up and restored as is, so the job is safe to rerun. The source is not modified.
    """
    output = output or new_scratch_folder(spark, "catalog")
    if not any(TableStore(spark, output).has(spec.name) for spec in CATALOG_TABLES):
        catalog = open_catalog(spark, source)
        tables = {spec.name: catalog.table(spec) for spec in CATALOG_TABLES}
        Database(spark, output).create_tables(CATALOG_TABLES, tables)
    backup_path = back_up_catalog(spark, output).first().backup
    log.info("backed up to %s", backup_path)
    clear_catalog(spark, output)
    drop_catalog(spark, output)
    restored_df = restore_backup(spark, backup_path, output)
    return restored_df.withColumn("free_space", col("free_space").try_cast("int"))


def maintain_users(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    requests: str | None = None,
) -> DataFrame:
    """Create a user table, apply the user calls to it, read it back and drop it.

    ``added_seq`` is the ``seq`` of the inserting call, or null for a pre-existing user. Deletes
    that request a rollback have no effect. Rejected inserts remain quarantined in the output.
    """
    workspace = Workspace(spark, source, requests=requests)
    existing_users = workspace.catalog.table(APP_USERS).withColumn(
        "added_seq", expr("bigint(NULL)")
    )
    with temporary_database(spark, output or new_scratch_folder(spark, "output")) as db:
        db.create_tables([TRACKED_USERS], {APP_USERS.name: existing_users})
        change_set = apply_user_calls(
            db.scan(APP_USERS), workspace.requests(USER_CALLS)
        )
        rejected_inserts = change_set.rejected.filter(isnotnull("violation"))
        db.store.commit(
            {**change_set.edits, _quarantine_table_name(APP_USERS): rejected_inserts}
        )
        final_users = materialize(db.scan(APP_USERS))
        db.drop_table(APP_USERS)
    return final_users


def _describe_tables(tables: Database) -> DataFrame:
    table_stats = [_get_table_stats(tables, spec) for spec in CATALOG_TABLES]
    return literal_table(tables.spark, TABLE_STATS_SCHEMA, table_stats)


def _get_table_stats(
    tables: Database, spec: TableSpec
) -> tuple[str, bool, int | None, int | None]:
    if not tables.exists(spec):
        return spec.name, False, None, None
    df = tables.scan(spec)
    return spec.name, True, len(df.columns), df.count()


def _quarantine_table_name(spec: TableSpec) -> str:
    return f"rejected_{spec.name}"


def _build_load_report(
    catalog: Catalog, store: TableStore, spec: TableSpec
) -> DataFrame:
    categories = ["read", loading.INVALID, loading.ORPHAN, loading.REPEATED, "loaded"]
    count_dfs = [
        catalog.raw(spec).select(lit("read").alias("reason"), lit(1).alias("n_rows")),
        store.read(_quarantine_table_name(spec)).select("reason", "n_rows"),
        store.read(spec.name).select(
            lit("loaded").alias("reason"), lit(1).alias("n_rows")
        ),
    ]
    return union_by_name(count_dfs).agg(
        lit(spec.name).alias("table_name"),
        *[
            total(when(col("reason") == c, col("n_rows"))).alias(f"rows_{c}")
            for c in categories
        ],
    )
