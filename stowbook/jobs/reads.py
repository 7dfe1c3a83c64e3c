"""Jobs that answer queries, either directly or from a call log with redeliveries deduplicated."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from stowbook.calls import WRITE_OPS
from stowbook.jobs.workspace import Workspace, open_catalog
from stowbook.operators import questions, records, replay, single_keys
from stowbook.plans.combine import literal_table
from stowbook.plans.scratch import run_concurrently
from stowbook.schema import DISKS, PHOTOS, RAMS, READ_CALLS, RECORD_TABLES, TableSpec

EXAMPLE_DESCRIPTION = "keeper's pick"

# Output schema of ``ask_catalog``: column name -> (data type, default for an unknown key).
ANSWER_COLUMNS = {
    "photo_id": ("bigint", None),
    "photo_description": ("string", None),
    "photo_size": ("int", None),
    "disk_id": ("bigint", None),
    "disk_company": ("string", None),
    "speed": ("int", None),
    "free_space": ("bigint", None),
    "cost_per_byte": ("int", None),
    "ram_id": ("bigint", None),
    "ram_company": ("string", None),
    "ram_size": ("int", None),
    "avg_size": ("double", 0.0),
    "total_ram": ("bigint", 0),
    "is_exclusive": ("boolean", False),
    "fitting_ids": ("array<bigint>", []),
    "fitting_ram_ids": ("array<bigint>", []),
    "close_ids": ("array<bigint>", []),
    "total_cost": ("bigint", 0),
    "has_at_least": ("boolean", False),
}


def ask_catalog(
    spark: SparkSession,
    source: str,
    photo_id: int | None = None,
    disk_id: int | None = None,
    ram_id: int | None = None,
    description: str | None = None,
    num: int = 3,
) -> DataFrame:
    """Look up a photo, a disk, a RAM module and a description, and return the results in one row.

    Only the given keys are looked up. An unknown or omitted key yields nulls, 0, false and empty
    lists. If no key is given, each table's minimum id and an example description are used.
    """
    if num < 1:
        raise ValueError(f"num must be at least 1, not {num}")
    catalog, keys = open_catalog(spark, source), [
        photo_id,
        disk_id,
        ram_id,
        description,
    ]
    if all(key is None for key in keys):
        min_ids = [
            catalog.raw(spec).agg(F.min(spec.id_column)).first()[0]
            for spec in RECORD_TABLES
        ]
        keys = [*min_ids, EXAMPLE_DESCRIPTION]
    lookups = [
        single_keys.about_photo,
        single_keys.about_disk,
        single_keys.about_ram,
        partial(single_keys.about_description, num=num),
    ]
    tasks = [
        partial(lookup, catalog, key)
        for lookup, key in zip(lookups, keys)
        if key is not None
    ]
    values = {name: default for name, (_, default) in ANSWER_COLUMNS.items()}
    for result in run_concurrently(spark, lambda task: task(), tasks):
        values |= result
    schema = ", ".join(f"{name} {dtype}" for name, (dtype, _) in ANSWER_COLUMNS.items())
    result_df = literal_table(
        spark, schema, [[values[name] for name in ANSWER_COLUMNS]]
    )
    return result_df.withColumn("free_space", col("free_space").try_cast("int"))


def get_photos(
    spark: SparkSession, source: str, requests: str | None = None
) -> DataFrame:
    """Look up the photo for each ``get_photo`` call; unmatched ids yield null fields."""
    return _look_up_records(
        Workspace(spark, source, requests=requests), "get_photo", PHOTOS
    )


def get_disks(
    spark: SparkSession, source: str, requests: str | None = None
) -> DataFrame:
    """Look up the disk for each ``get_disk`` call; unmatched ids yield null fields."""
    return _look_up_records(
        Workspace(spark, source, requests=requests), "get_disk", DISKS
    )


def get_rams(
    spark: SparkSession, source: str, requests: str | None = None
) -> DataFrame:
    """Look up the RAM module for each ``get_ram`` call; unmatched ids yield null fields."""
    return _look_up_records(
        Workspace(spark, source, requests=requests), "get_ram", RAMS
    )


def get_photos_as_of(
    spark: SparkSession, source: str, requests: str | None = None
) -> DataFrame:
    """Look up each photo as of the last write call visible to the caller."""
    workspace = Workspace(spark, source, requests=requests)
    return questions.look_up_photos_as_of(
        workspace.catalog.photos,
        workspace.calls("add_photo", "delete_photo"),
        workspace.questions("get_photo"),
    )


def answer_value_calls(
    spark: SparkSession, source: str, requests: str | None = None
) -> DataFrame:
    """Answer every scalar query about a disk or a description."""
    workspace = Workspace(spark, source, requests=requests)
    return questions.answer_scalar_queries(
        workspace.catalog, workspace.questions(*questions.VALUE_OPS)
    )


def answer_list_calls(
    spark: SparkSession,
    source: str,
    requests: str | None = None,
    n_fitting: int = 5,
    n_close: int = 10,
) -> DataFrame:
    """Answer every list query for the photos that fit on a disk or are close to a photo."""
    workspace = Workspace(spark, source, requests=requests)
    queries = workspace.questions(*questions.LIST_OPS)
    return questions.answer_list_queries(workspace.catalog, queries, n_fitting, n_close)


def replay_session(
    spark: SparkSession,
    source: str,
    requests: str | None = None,
    n_fitting: int = 5,
    n_close: int = 10,
) -> DataFrame:
    """Answer every query against the catalog as of the last write visible to its caller.

    Returns one row per call with the expected response. Nothing is committed.
    """
    workspace = Workspace(spark, source, requests=requests)
    write_calls = workspace.deliveries(*WRITE_OPS)
    queries = workspace.requests(READ_CALLS).dropDuplicates(["call_id"])
    return replay.answer_queries_as_of(
        workspace.catalog, write_calls, queries, n_fitting, n_close
    )


def _look_up_records(workspace: Workspace, op: str, spec: TableSpec) -> DataFrame:
    keys = workspace.questions(op).select("call_id", spec.id_column)
    typed_cols = [
        col(name).try_cast(dtype).alias(name) for name, dtype in spec.columns.items()
    ]
    return records.look_up_by_key(
        workspace.catalog.table(spec).select(typed_cols), spec, keys
    )
