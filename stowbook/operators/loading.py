"""Validation and deduplication that split a bulk load into accepted and rejected rows."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, expr, isnull, lit, when

from stowbook.functions.checks import is_valid
from stowbook.plans.combine import flag_matches, union_by_name
from stowbook.plans.ranking import top_k_per_group
from stowbook.plans.scratch import materialize
from stowbook.schema import TableSpec

INVALID = "invalid"
ORPHAN = "orphan"
REPEATED = "repeated"


class ValidationResult(NamedTuple):
    """The rows to load, and the distinct rejected rows with a ``reason`` and an ``n_rows`` count."""

    kept: DataFrame
    set_aside: DataFrame


def validate_records(df: DataFrame, spec: TableSpec) -> ValidationResult:
    """Keep one valid row per key. When rows with the same key differ, keep the one that sorts first.

    Duplicates are detected on the key columns alone to avoid shuffling the other columns.
    """
    valid = df.filter(is_valid(spec))
    key = list(spec.key)
    duplicate_keys = materialize(valid.groupBy(key).count().filter("count > 1"))
    duplicates = _count_identical_rows(
        valid.join(duplicate_keys, key, "left_semi"), spec
    )
    deduplicated = top_k_per_group(duplicates, key, list(spec.columns), 1)
    flagged_duplicates = flag_matches(
        duplicates, deduplicated, list(spec.columns), "is_kept"
    )
    invalid = _count_identical_rows(df.filter(~is_valid(spec)), spec).withColumn(
        "reason", lit(INVALID)
    )
    accepted = union_by_name(
        [valid.join(duplicate_keys, key, "left_anti"), deduplicated]
    )
    return ValidationResult(
        accepted.select(*spec.columns),
        _rejected_row_counts(union_by_name([flagged_duplicates, invalid]), spec),
    )


def validate_links(
    df: DataFrame, spec: TableSpec, parents: Mapping[TableSpec, DataFrame]
) -> ValidationResult:
    """Deduplicate links and keep the valid ones whose foreign keys both exist in ``parents``."""
    links = _count_identical_rows(df, spec).withColumn(
        "reason", when(~is_valid(spec), INVALID)
    )
    for parent, table in parents.items():
        links = (
            flag_matches(links, table, parent.key, "has_parent")
            .withColumn("reason", coalesce("reason", when(~col("has_parent"), ORPHAN)))
            .drop("has_parent")
        )
    links = materialize(links).withColumn("is_kept", isnull("reason"))
    return ValidationResult(
        links.filter("is_kept").select(*spec.columns), _rejected_row_counts(links, spec)
    )


def _count_identical_rows(df: DataFrame, spec: TableSpec) -> DataFrame:
    return df.groupBy(*spec.columns).agg(count("*").alias("n_rows"))


def _rejected_row_counts(row_counts: DataFrame, spec: TableSpec) -> DataFrame:
    return row_counts.select(
        *spec.columns,
        coalesce("reason", lit(REPEATED)).alias("reason"),
        expr("n_rows - if(is_kept, 1, 0)").alias("n_rows"),
    ).filter("n_rows > 0")
