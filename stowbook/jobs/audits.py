"""Read-only jobs that report constraint violations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stowbook.calls import INSERT_OPS, SINGLE_INSERT_OPS
from stowbook.jobs.workspace import Workspace, open_catalog
from stowbook.operators import audits, uploads
from stowbook.plans.combine import union_by_name
from stowbook.schema import LINK_TABLES, RAW_RECORDS, WRITE_CALLS


def check_types(spark: SparkSession, source: str) -> DataFrame:
    """List uploaded values that fail to parse as their column's integer type, with the reason."""
    return uploads.find_type_errors(Workspace(spark, source).requests(RAW_RECORDS))


def check_not_null(spark: SparkSession, source: str) -> DataFrame:
    """List every required field that is null in an insert call."""
    return audits.missing_values(
        Workspace(spark, source).requests(WRITE_CALLS), INSERT_OPS
    )


def check_predicates(spark: SparkSession, source: str) -> DataFrame:
    """List every value in an insert call that violates a CHECK constraint on its range."""
    return audits.failed_checks(
        Workspace(spark, source).requests(WRITE_CALLS), INSERT_OPS
    )


def check_unique(
    spark: SparkSession, source: str, requests: str | None = None
) -> DataFrame:
    """List the ids on which valid inserts conflict with each other or with an existing record."""
    workspace = Workspace(spark, source, requests=requests)
    return union_by_name(
        audits.contested_keys(workspace.catalog.table(spec), spec, workspace.calls(op))
        .withColumnRenamed(spec.id_column, "record_id")
        .select(lit(spec.entity).alias("entity"), "*")
        for op, spec in SINGLE_INSERT_OPS.items()
    )


def check_foreign_keys(spark: SparkSession, source: str) -> DataFrame:
    """List the foreign keys in the link tables that have no matching parent record."""
    catalog = open_catalog(spark, source)
    return union_by_name(audits.missing_parents(catalog, spec) for spec in LINK_TABLES)
