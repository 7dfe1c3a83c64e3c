"""Constraint-checked inserts, deletes, upserts and lookups for any declared table.

Each request in a batch has a unique ``seq``, and the result is the same as applying the requests
sequentially in that order. A rejected request changes nothing and does not reserve its key.

Key conflicts are resolved with an aggregation and the results are joined back on ``seq``, so a hot
key does not skew a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from stowbook.catalog import RECORD_KEY, Catalog, record_key
from stowbook.changes import ChangeSet, TableEdit
from stowbook.functions.checks import is_valid, row_violation
from stowbook.functions.status import (
    FOREIGN_KEY_VIOLATION,
    UNIQUE_VIOLATION,
    delete_status,
    is_ok,
    violation_to_status,
)
from stowbook.operators.cascades import cascade_deletes
from stowbook.plans.claims import find_losing_requests
from stowbook.plans.combine import flag_matches, semi_join, union_by_name
from stowbook.plans.ordered import preceding
from stowbook.plans.scratch import materialize
from stowbook.schema import TableSpec


def with_status(requests: DataFrame, violation: Column) -> DataFrame:
    """Add a ``violation`` column and the ``status`` derived from it."""
    validated = requests.withColumn("violation", violation)
    return validated.withColumn("status", violation_to_status(col("violation")))


def insert_rows(catalog: Catalog, spec: TableSpec, requests: DataFrame) -> ChangeSet:
    """Insert rows, enforcing the table's constraints.

    Only the first violation is reported, in this order: not null, check, foreign key, unique key.
    """
    validated = requests.withColumn("violation", row_violation(spec))
    for parent in spec.parents:
        validated = flag_matches(
            validated, catalog.raw(parent), parent.key, "has_parent"
        )
        validated = validated.withColumn(
            "violation", _coalesce_violation(~col("has_parent"), FOREIGN_KEY_VIOLATION)
        ).drop("has_parent")
    existing_keys = semi_join(catalog.raw(spec).select(*spec.key), requests, spec.key)
    earliest = first_per_key(validated.filter(isnull("violation")), spec.key)
    accepted = earliest.join(existing_keys.distinct(), list(spec.key), "left_anti")
    outcomes = materialize(_reject_duplicate_keys(validated, accepted))
    return ChangeSet(
        outcomes,
        {spec.name: TableEdit(added=outcomes.filter(is_ok()).select(*spec.columns))},
    )


def insert_rows_atomically(
    catalog: Catalog, specs: Sequence[TableSpec], requests: DataFrame
) -> ChangeSet:
    """Insert one record into each of several tables, atomically per request."""
    validated = materialize(requests.withColumn("violation", row_violation(*specs)))
    eligible = validated.filter(isnull("violation"))
    for spec in specs:
        eligible = eligible.join(catalog.raw(spec), spec.id_column, "left_anti")
    requested_keys = union_by_name(
        eligible.select(col("seq").alias("turn"), *record_key(s)) for s in specs
    )
    rejected = find_losing_requests(requested_keys, RECORD_KEY).withColumnRenamed(
        "turn", "seq"
    )
    outcomes = materialize(
        _reject_duplicate_keys(validated, eligible.join(rejected, "seq", "left_anti"))
    )
    accepted = outcomes.filter(is_ok())
    return ChangeSet(
        outcomes, {s.name: TableEdit(added=accepted.select(*s.columns)) for s in specs}
    )


def delete_rows(catalog: Catalog, spec: TableSpec, requests: DataFrame) -> ChangeSet:
    """Delete rows by key and cascade the deletes.

    The first request for an existing key is OK. Null, unknown and duplicate keys are NOT_EXISTS.
    """
    targets = semi_join(catalog.raw(spec), requests, spec.key)
    if spec.parents:
        targets = catalog.links_among(spec, targets)
    accepted = first_per_key(requests, spec.key).join(
        targets, list(spec.key), "left_semi"
    )
    outcomes = materialize(
        flag_matches(requests, accepted, ["seq"], "has_won")
        .withColumn("status", delete_status(col("has_won")))
        .drop("has_won")
    )
    deleted = outcomes.filter(is_ok()).select(*spec.key)
    return ChangeSet(outcomes, cascade_deletes(catalog, {spec: deleted}))


def insert_and_delete_rows(
    table: DataFrame,
    spec: TableSpec,
    requests: DataFrame,
    is_insert: Column,
    is_committed: Column,
) -> ChangeSet:
    """Apply interleaved inserts and deletes to one table, without cascading.

    A request whose ``is_committed`` is false gets a status as usual and is then rolled back.
    Inserted rows record their request's ``seq`` in ``added_seq``.

    No sequential replay is needed. A key always exists after a valid insert, even one rejected as a
    duplicate, and never after a delete, so the latest preceding request determines its state.
    """
    exists_after = when(is_committed & (~is_insert | is_valid(spec)), is_insert)
    with_prior_state = preceding(
        requests, spec.key, ["seq"], latest={"left_in_use": exists_after}
    )
    with_prior_state = flag_matches(with_prior_state, table, spec.key, "is_stored")
    key_exists = coalesce("left_in_use", "is_stored")
    violation = coalesce(row_violation(spec), when(key_exists, UNIQUE_VIOLATION))
    status = when(is_insert, violation_to_status(col("violation"))).otherwise(
        delete_status(key_exists)
    )
    outcomes = materialize(
        with_prior_state.withColumn("violation", when(is_insert, violation))
        .withColumn("status", status)
        .drop("left_in_use", "is_stored")
    )
    applied = outcomes.filter(is_ok() & is_committed)
    latest_per_key = applied.groupBy(*spec.key).agg(F.max("seq").alias("seq"))
    added = applied.filter(is_insert).join(latest_per_key, "seq", "left_semi")
    edit = TableEdit(
        added=added.select(*spec.columns, col("seq").alias("added_seq")),
        removed=applied.filter(~is_insert).select(*spec.key).distinct(),
    )
    return ChangeSet(outcomes, {spec.name: edit})


def upsert_rows(table: DataFrame, spec: TableSpec, requests: DataFrame) -> DataFrame:
    """Upsert the latest valid request per key and return the merged table.

    ``merge_action`` marks each row as inserted, updated or unchanged.
    """
    fields = struct(*[name for name in spec.columns if name not in spec.key])
    incoming = (
        requests.filter(is_valid(spec))
        .groupBy(*spec.key)
        .agg(max_by(fields, "seq").alias("new"))
    )
    action = (
        when(isnull("old"), "inserted")
        .when(col("new") != col("old"), "updated")
        .otherwise("unchanged")
    )
    return (
        table.select(*spec.key, fields.alias("old"))
        .join(incoming, list(spec.key), "full")
        .withColumn("merged", coalesce("new", "old"))
        .select(*spec.key, "merged.*", action.alias("merge_action"))
    )


def look_up_by_key(table: DataFrame, spec: TableSpec, keys: DataFrame) -> DataFrame:
    """Return each row of ``keys`` with ``is_found`` and the stored fields (null if not found)."""
    fields = [name for name in spec.columns if name not in spec.key]
    found = semi_join(table, keys, spec.key).withColumn("is_found", lit(True))
    return keys.join(found, list(spec.key), "left").select(
        *keys.columns, isnotnull("is_found").alias("is_found"), *fields
    )


def first_per_key(
    requests: DataFrame, key: Sequence[str], order_col: str = "seq"
) -> DataFrame:
    """Return each key with the minimum ``order_col`` among its requests."""
    return requests.groupBy(*key).agg(F.min(order_col).alias(order_col))


def _reject_duplicate_keys(validated: DataFrame, accepted: DataFrame) -> DataFrame:
    flagged = flag_matches(validated, accepted, ["seq"], "has_won")
    return with_status(
        flagged, _coalesce_violation(~col("has_won"), UNIQUE_VIOLATION)
    ).drop("has_won")


def _coalesce_violation(condition: Column, violation: str) -> Column:
    """Return the existing violation if there is one, else ``violation`` where ``condition`` holds."""
    return coalesce("violation", when(condition, violation))
