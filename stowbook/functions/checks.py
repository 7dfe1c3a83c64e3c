"""Row-level constraint checks (NOT NULL and CHECK)."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import expr, isnull, lit, when

from stowbook.functions.status import CHECK_VIOLATION, NOT_NULL_VIOLATION
from stowbook.schema import TableSpec


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR; false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def violates_check(predicate: str) -> Column:
    """Return whether a CHECK predicate is false. A null result passes, as in SQL."""
    return expr(f"({predicate}) IS FALSE")


def row_violation(*specs: TableSpec) -> Column:
    """Return the first row-level constraint violation across the given tables, or null."""
    has_null = any_of(isnull(name) for spec in specs for name in spec.columns)
    fails_check = any_of(
        violates_check(check) for spec in specs for check in spec.checks.values()
    )
    return when(has_null, NOT_NULL_VIOLATION).when(fails_check, CHECK_VIOLATION)


def is_valid(*specs: TableSpec) -> Column:
    """Return whether a row satisfies all NOT NULL and CHECK constraints of the given tables."""
    return row_violation(*specs).isNull()
