"""Strict parsing of integers from uploaded text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import when
from pyspark.sql.types import DataType

# ASCII digits with an optional sign, padded with plain spaces only. A cast alone would also
# accept tabs and newlines, and "$" would match before a trailing newline.
INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"


def is_integer_text(text: Column) -> Column:
    """Return whether the text is a well-formed integer, regardless of range."""
    return text.rlike(INTEGER_PATTERN)


def parse_integer(text: Column, data_type: DataType) -> Column:
    """Parse the text as ``data_type``, returning null if it is malformed or out of range."""
    return when(is_integer_text(text), text.try_cast(data_type))
