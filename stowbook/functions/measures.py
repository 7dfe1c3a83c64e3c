"""Cost and aggregate expressions shared across reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit


def copy_cost() -> Column:
    """Return the cost of one copy, computed as bigint to avoid 32-bit overflow."""
    return col("photo_size").cast("bigint") * col("cost_per_byte")


def total(column: Column | str) -> Column:
    """Sum the column, returning 0 for empty or all-null input."""
    return coalesce(F.sum(column), lit(0))
