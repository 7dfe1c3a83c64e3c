"""Batch evaluation of logged read calls. Each distinct query is computed only once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, lit, struct, when

from stowbook.catalog import Catalog
from stowbook.functions.status import is_ok
from stowbook.operators import fitting, usage
from stowbook.operators.closeness import lowest_close_photos
from stowbook.operators.records import insert_and_delete_rows
from stowbook.plans.combine import join_aggregate, union_by_name
from stowbook.plans.ordered import preceding
from stowbook.plans.scratch import materialize, run_concurrently
from stowbook.schema import PHOTOS

DISK_VALUE_OPS = ("average_photo_size", "total_ram", "company_exclusive")
DESCRIPTION_VALUE_OPS = ("cost_for_description", "disk_with_at_least")
VALUE_OPS = DISK_VALUE_OPS + DESCRIPTION_VALUE_OPS
LIST_OPS = ("photos_fitting_disk", "photos_fitting_disk_and_ram", "close_photos")


def answer_scalar_queries(catalog: Catalog, queries: DataFrame) -> DataFrame:
    """Return one row per call, with its result in ``mean_answer``, ``sum_answer`` or ``flag_answer``.

    An unknown or null argument yields 0 or false. A ``num`` that is null or below 1 yields null.
    """
    op, queries = col("op"), materialize(queries)
    disk_queries = queries.filter(op.isin(*DISK_VALUE_OPS))
    description_queries = queries.filter(op.isin(*DESCRIPTION_VALUE_OPS))
    disk_stats = _disk_answers(catalog.narrowed_to(disk_queries, "disk_id"))
    description_stats = _description_answers(
        catalog.narrowed_to(description_queries, "description")
    )
    results = union_by_name(
        [
            join_aggregate(disk_queries, disk_stats, "disk_id", "left"),
            join_aggregate(
                description_queries, description_stats, "description", "left"
            ),
        ]
    )
    results = results.fillna(0).fillna(False)
    has_at_least = when(col("num") >= 1, col("max_on_one_disk") >= col("num"))
    return results.select(
        "call_id",
        "op",
        when(op == "average_photo_size", col("avg_size")).alias("mean_answer"),
        when(op == "total_ram", col("total_ram"))
        .when(op == "cost_for_description", col("total_cost"))
        .alias("sum_answer"),
        when(op == "company_exclusive", col("is_exclusive"))
        .when(op == "disk_with_at_least", has_at_least)
        .alias("flag_answer"),
    )


def answer_list_queries(
    catalog: Catalog, queries: DataFrame, n_fitting: int, n_close: int
) -> DataFrame:
    """Return one row per call and result photo. Unknown arguments and empty results yield no rows."""
    is_photo_query = col("op") == "close_photos"
    subject_id = when(is_photo_query, col("photo_id")).otherwise(col("disk_id"))
    queries = materialize(
        queries.select("call_id", "op", subject_id.alias("subject_id"))
    )
    photo_ids = queries.filter(is_photo_query).select(
        col("subject_id").alias("photo_id")
    )
    disk_ids = queries.filter(~is_photo_query).select(
        col("subject_id").alias("disk_id")
    )
    filtered_catalog = catalog.narrowed_to(disk_ids, "disk_id")
    handlers = {
        "photos_fitting_disk": lambda: fitting.photos_fitting(
            filtered_catalog, n_fitting
        ),
        "photos_fitting_disk_and_ram": lambda: fitting.photos_fitting_with_ram(
            filtered_catalog, n_fitting
        ),
        "close_photos": lambda: lowest_close_photos(catalog, n_close, photo_ids),
    }

    def compute_results(op: str) -> DataFrame:
        results = handlers[op]().toDF("subject_id", "pos", "answer_id")
        return materialize(results.withColumn("op", lit(op)))

    results = union_by_name(
        run_concurrently(queries.sparkSession, compute_results, LIST_OPS)
    )
    return queries.join(results, ["op", "subject_id"]).select(
        "call_id", "op", "pos", "answer_id"
    )


def look_up_photos_as_of(
    photos: DataFrame, calls: DataFrame, lookups: DataFrame
) -> DataFrame:
    """Resolve each lookup against the photos table as of its ``seen_seq``, inclusive.

    ``calls`` are photo inserts and deletes. Successful calls and lookups are merged into one
    timeline per photo id, and each lookup takes the latest preceding version.
    """
    is_insert = col("op") == "add_photo"
    outcomes = insert_and_delete_rows(
        photos, PHOTOS, calls, is_insert, lit(True)
    ).outcomes
    fields = ["description", "photo_size", "added_seq"]
    version = struct(*[when(is_insert, col(name)).alias(name) for name in fields])
    versions = (
        outcomes.filter(is_ok())
        .withColumn("added_seq", col("seq"))
        .select("photo_id", "seq", version.alias("version"))
    )
    # Nulls sort first: a version (null call_id) precedes lookups with the same seq, and a lookup
    # with a null seen_seq precedes all versions.
    lookup_events = lookups.select("photo_id", col("seen_seq").alias("seq"), "call_id")
    timeline = union_by_name([versions, lookup_events])
    return (
        preceding(
            timeline, ["photo_id"], ["seq", "call_id"], latest={"seen": col("version")}
        )
        .filter(isnotnull("call_id"))
        .join(
            photos.withColumn("added_seq", lit(None).cast("bigint")), "photo_id", "left"
        )
        .withColumn("seen", coalesce("seen", struct(*fields)))
        .select(
            "call_id",
            "photo_id",
            isnotnull("seen.photo_size").alias("is_found"),
            "seen.*",
        )
    )


def _disk_answers(catalog: Catalog) -> DataFrame:
    ram_stats = usage.ram_per_disk(catalog).select(
        "disk_id", "total_ram", "is_exclusive"
    )
    return (
        usage.photos_per_disk(catalog)
        .select("disk_id", "avg_size")
        .join(ram_stats, "disk_id")
    )


def _description_answers(catalog: Catalog) -> DataFrame:
    max_counts = usage.max_disk_count_per_description(catalog)
    return usage.cost_per_description(catalog).join(max_counts, "description")
