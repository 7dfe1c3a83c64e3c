"""Request statuses and their mapping to and from constraint violations."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, create_map, lit, try_element_at, when

OK = "OK"
NOT_EXISTS = "NOT_EXISTS"
ALREADY_EXISTS = "ALREADY_EXISTS"
ERROR = "ERROR"
BAD_PARAMS = "BAD_PARAMS"

# Numeric codes exposed to callers. ERROR is never assigned to a row; errors fail the job instead.
STATUS_CODES = {OK: 0, NOT_EXISTS: 1, ALREADY_EXISTS: 2, ERROR: 3, BAD_PARAMS: 4}

TYPE_VIOLATION = "TYPE_VIOLATION"
NOT_NULL_VIOLATION = "NOT_NULL_VIOLATION"
CHECK_VIOLATION = "CHECK_VIOLATION"
FOREIGN_KEY_VIOLATION = "FOREIGN_KEY_VIOLATION"
UNIQUE_VIOLATION = "UNIQUE_VIOLATION"

VIOLATION_STATUSES = {
    TYPE_VIOLATION: BAD_PARAMS,
    NOT_NULL_VIOLATION: BAD_PARAMS,
    CHECK_VIOLATION: BAD_PARAMS,
    FOREIGN_KEY_VIOLATION: NOT_EXISTS,
    UNIQUE_VIOLATION: ALREADY_EXISTS,
}


def violation_to_status(violation: Column) -> Column:
    """Map a constraint violation to an insert status; a null violation maps to OK."""
    return coalesce(_map_values(violation, VIOLATION_STATUSES), lit(OK))


def status_to_violation(status: Column) -> Column:
    """Map a well-formed insert's status to its violation. Insufficient space violates a CHECK."""
    violations = [CHECK_VIOLATION, FOREIGN_KEY_VIOLATION, UNIQUE_VIOLATION]
    return _map_values(
        status, {VIOLATION_STATUSES[violation]: violation for violation in violations}
    )


def delete_status(is_found: Column) -> Column:
    """Return OK if the target of a delete or unlink exists, otherwise NOT_EXISTS."""
    return when(is_found, OK).otherwise(NOT_EXISTS)


def status_code(status: Column) -> Column:
    """Map a status to its numeric code."""
    return _map_values(status, STATUS_CODES)


def is_ok() -> Column:
    """Return whether the ``status`` column is OK, meaning the request was applied."""
    return col("status") == OK


def _map_values(column: Column, mapping: Mapping[str, str | int]) -> Column:
    entries = [lit(item) for entry in mapping.items() for item in entry]
    return try_element_at(create_map(*entries), column)
