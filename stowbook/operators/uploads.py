"""Parse uploaded text into typed photo, disk and RAM records. Invalid values never fail the job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from stowbook.catalog import RECORD_KEY, Catalog
from stowbook.changes import ChangeSet, TableEdit
from stowbook.functions.checks import any_of, row_violation
from stowbook.functions.integers import is_integer_text, parse_integer
from stowbook.functions.status import (
    ALREADY_EXISTS,
    BAD_PARAMS,
    OK,
    TYPE_VIOLATION,
    UNIQUE_VIOLATION,
    is_ok,
)
from stowbook.operators.records import first_per_key, with_status
from stowbook.plans.claims import find_losing_requests
from stowbook.plans.combine import flag_matches, join_aggregate, union_by_name
from stowbook.plans.scratch import materialize
from stowbook.schema import BIGINT, RECORD_TABLES, TableSpec

# Maps each numeric field to its source column in the upload.
TEXT_COLUMNS = {
    "photo_id": "id_text",
    "photo_size": "size_text",
    "disk_id": "id_text",
    "speed": "speed_text",
    "free_space": "free_space_text",
    "cost_per_byte": "cost_text",
    "ram_id": "id_text",
    "ram_size": "size_text",
}
TEXT_TYPES = {
    TEXT_COLUMNS[name]: data_type
    for spec in RECORD_TABLES
    for name, data_type in spec.columns.items()
    if name in TEXT_COLUMNS
}


def find_type_errors(raw_records: DataFrame) -> DataFrame:
    """Return each value that fails to parse as its integer type, with a syntax or range reason."""
    parse_errors = [
        when(
            isnotnull(text_column)
            & parse_integer(col(text_column), data_type).isNull(),
            struct(
                lit(text_column).alias("column_name"),
                col(text_column).alias("raw_value"),
            ),
        )
        for text_column, data_type in TEXT_TYPES.items()
    ]
    reason = when(is_integer_text(col("raw_value")), "range").otherwise("syntax")
    return (
        raw_records.select("record_no", inline(array(*parse_errors)))
        .filter(isnotnull("column_name"))
        .withColumn("reason", reason)
    )


def validate_raw_records(raw_records: DataFrame) -> DataFrame:
    """Add the parsed ``record_id`` and the first row-level ``violation``, if any."""
    parsed = raw_records.withColumns(_parsed_fields(*RECORD_TABLES))
    violation = lit(TYPE_VIOLATION)
    for spec in RECORD_TABLES:
        has_parse_error = any_of(
            isnotnull(TEXT_COLUMNS[name]) & isnull(name)
            for name in _parsed_fields(spec)
        )
        entity_violation = when(has_parse_error, TYPE_VIOLATION).otherwise(
            row_violation(spec)
        )
        violation = when(col("entity") == spec.entity, entity_violation).otherwise(
            violation
        )
    return parsed.select(
        *raw_records.columns,
        parse_integer(col("id_text"), BIGINT).alias("record_id"),
        violation.alias("violation"),
    )


def import_records(catalog: Catalog, raw_records: DataFrame) -> ChangeSet:
    """Import row by row, keeping the valid row with the lowest ``record_no`` for each new id."""
    validated = materialize(validate_raw_records(raw_records))
    new_records = first_per_key(
        validated.filter(isnull("violation")), RECORD_KEY, "record_no"
    ).join(catalog.records, RECORD_KEY, "left_anti")
    flagged = flag_matches(validated, new_records, ["record_no"], "has_won")
    violation = coalesce("violation", when(~col("has_won"), UNIQUE_VIOLATION))
    outcomes = materialize(with_status(flagged, violation).drop("has_won"))
    return ChangeSet(outcomes, _build_insert_edits(outcomes.filter(is_ok())))


def import_uploads(
    catalog: Catalog, raw_records: DataFrame
) -> tuple[ChangeSet, DataFrame]:
    """Import each upload as one transaction, ordered by its lowest ``record_no``.

    An upload with an invalid row gets BAD_PARAMS. It gets ALREADY_EXISTS if one of its keys is
    already in the catalog, is duplicated within the upload, or belongs to an earlier accepted
    upload. A rejected upload reserves no keys.

    Returns:
        The change set, in which each row has the status of its upload, and a summary with one row
        per upload containing ``n_records``, ``n_invalid``, ``status`` and ``rows_written``.
    """
    validated = materialize(validate_raw_records(raw_records))
    uploads = materialize(
        validated.groupBy("upload_id").agg(
            F.min("record_no").alias("turn"),
            count("*").alias("n_records"),
            count("violation").alias("n_invalid"),
        )
    )
    key_counts = (
        validated.join(uploads.filter("n_invalid = 0"), "upload_id")
        .groupBy("turn", *RECORD_KEY)
        .count()
    )
    key_counts = materialize(
        flag_matches(key_counts, catalog.records, RECORD_KEY, "is_stored")
    )
    duplicate_key_uploads = (
        key_counts.filter("is_stored OR count > 1").select("turn").distinct()
    )
    claims = join_aggregate(key_counts, duplicate_key_uploads, "turn", "left_anti")
    conflicting_uploads = union_by_name(
        [duplicate_key_uploads, find_losing_requests(claims, RECORD_KEY)]
    )

    status = when(col("n_invalid") > 0, BAD_PARAMS).when(col("clashes"), ALREADY_EXISTS)
    upload_summary = materialize(
        flag_matches(uploads, conflicting_uploads, ["turn"], "clashes")
        .select(
            "upload_id", "n_records", "n_invalid", status.otherwise(OK).alias("status")
        )
        .withColumn("rows_written", when(is_ok(), col("n_records")).otherwise(0))
    )
    outcomes = validated.join(upload_summary.select("upload_id", "status"), "upload_id")
    return (
        ChangeSet(outcomes, _build_insert_edits(outcomes.filter(is_ok()))),
        upload_summary,
    )


def _parsed_fields(*specs: TableSpec) -> dict[str, Column]:
    return {
        name: parse_integer(col(TEXT_COLUMNS[name]), data_type)
        for spec in specs
        for name, data_type in spec.columns.items()
        if name in TEXT_COLUMNS
    }


def _build_insert_edits(accepted: DataFrame) -> dict[str, TableEdit]:
    return {
        spec.name: TableEdit(
            added=accepted.filter(col("entity") == spec.entity)
            .withColumns(_parsed_fields(spec))
            .select(*spec.columns)
        )
        for spec in RECORD_TABLES
    }
