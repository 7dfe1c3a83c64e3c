"""Remapping the ids of stored records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, min_by, when

from stowbook.catalog import Catalog
from stowbook.changes import ChangeSet, TableEdit
from stowbook.functions.status import ALREADY_EXISTS, BAD_PARAMS, NOT_EXISTS, OK, is_ok
from stowbook.operators.cascades import remap_id_column, remap_link_ids
from stowbook.plans.combine import flag_matches
from stowbook.plans.scratch import materialize, materialize_all
from stowbook.schema import LINK_TABLES, RECORD_TABLES


def renumber_records(catalog: Catalog, requests: DataFrame) -> ChangeSet:
    """Validate renumbering requests and remap the record ids of those that are accepted.

    All requests are validated against the pre-batch tables, so swaps and chains fail. Valid
    requests are deduplicated by old id and then by new id, keeping the earliest each time.
    """
    id_changes = requests.select(
        "change_no", "entity", _entity_id_column("old"), _entity_id_column("new")
    )
    for prefix in ("old", "new"):
        existing_ids = catalog.records.withColumnRenamed("record_id", f"{prefix}_id")
        id_changes = flag_matches(
            id_changes, existing_ids, ["entity", f"{prefix}_id"], f"has_{prefix}"
        )
    error_status = (
        when(isnull("new_id") | (col("new_id") < 1), BAD_PARAMS)
        .when(~col("has_old"), NOT_EXISTS)
        .when(col("has_new"), ALREADY_EXISTS)
    )
    validated = materialize(
        id_changes.withColumn("status", error_status).drop("has_old", "has_new")
    )

    first_per_old_id = (
        validated.filter(isnull("status"))
        .groupBy("entity", "old_id")
        .agg(
            F.min("change_no").alias("change_no"),
            min_by("new_id", "change_no").alias("new_id"),
        )
    )
    first_per_new_id = first_per_old_id.groupBy("entity", "new_id").agg(
        F.min("change_no").alias("change_no")
    )
    flagged = flag_matches(validated, first_per_old_id, ["change_no"], "gets_old")
    flagged = flag_matches(flagged, first_per_new_id, ["change_no"], "gets_new")
    conflict_status = when(col("gets_new"), OK).when(col("gets_old"), ALREADY_EXISTS)
    status = coalesce("status", conflict_status, lit(NOT_EXISTS))
    outcomes = materialize(
        flagged.withColumn("status", status).drop("gets_old", "gets_new")
    )

    id_mapping = outcomes.filter(is_ok())
    edits = {
        spec.name: TableEdit(
            added=remap_id_column(catalog.raw(spec), spec, id_mapping, "inner"),
            removed=id_mapping.filter(col("entity") == spec.entity).select(
                col("old_id").alias(spec.id_column)
            ),
        )
        for spec in RECORD_TABLES
    }
    return ChangeSet(outcomes, edits)


def renumber_with_links(catalog: Catalog, requests: DataFrame) -> ChangeSet:
    """Run ``renumber_records`` and cascade the new ids to both link tables."""
    change_set = renumber_records(catalog, requests)
    id_mapping = change_set.outcomes.filter(is_ok())
    remapped_links = materialize_all(
        *[
            remap_link_ids(catalog.table(s), s, id_mapping).filter("is_changed")
            for s in LINK_TABLES
        ]
    )
    link_edits = {
        spec.name: TableEdit(
            added=remapped.select(*spec.key), removed=remapped.select("old_key.*")
        )
        for spec, remapped in zip(LINK_TABLES, remapped_links)
    }
    return ChangeSet(change_set.outcomes, {**change_set.edits, **link_edits})


def _entity_id_column(prefix: str) -> Column:
    """Select the old or new id column for the request's entity; null for an unknown entity."""
    by_entity = [
        when(col("entity") == spec.entity, col(f"{prefix}_{spec.id_column}"))
        for spec in RECORD_TABLES
    ]
    return coalesce(*by_entity).alias(f"{prefix}_id")
