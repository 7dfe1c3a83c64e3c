"""Operations on the user table, which is independent of the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from stowbook.calls import USER_OPS, filter_unique_calls
from stowbook.changes import ChangeSet
from stowbook.operators.records import insert_and_delete_rows
from stowbook.schema import APP_USERS


def apply_user_calls(users: DataFrame, call_log: DataFrame) -> ChangeSet:
    """Apply inserts and deletes in order. A delete with ``is_persistent`` false is rolled back."""
    is_insert = col("op") == "add_user"
    is_committed = is_insert | coalesce("is_persistent", lit(True))
    return insert_and_delete_rows(
        users,
        APP_USERS,
        filter_unique_calls(call_log, *USER_OPS),
        is_insert,
        is_committed,
    )
