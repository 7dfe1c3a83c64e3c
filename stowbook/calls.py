"""Call log operation types and helpers for filtering a log by operation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stowbook.schema import DISKS, PHOTO_ON_DISK, PHOTOS, RAM_ON_DISK, RAMS

# Target tables for each write operation.
INSERT_OPS = {
    "add_photo": (PHOTOS,),
    "add_disk": (DISKS,),
    "add_ram": (RAMS,),
    "add_disk_and_photo": (DISKS, PHOTOS),
}
DELETE_OPS = {"delete_photo": PHOTOS, "delete_disk": DISKS, "delete_ram": RAMS}
LINK_OPS = {"add_photo_to_disk": PHOTO_ON_DISK, "add_ram_to_disk": RAM_ON_DISK}
UNLINK_OPS = {
    "remove_photo_from_disk": PHOTO_ON_DISK,
    "remove_ram_from_disk": RAM_ON_DISK,
}

SINGLE_INSERT_OPS = {
    op: specs[0] for op, specs in INSERT_OPS.items() if len(specs) == 1
}
PLACEMENT_OPS = ("add_photo_to_disk", "remove_photo_from_disk")
WRITE_OPS = (*INSERT_OPS, *DELETE_OPS, *LINK_OPS, *UNLINK_OPS)
USER_OPS = ("add_user", "delete_user")

# Inserts carry full records. All other calls are matched on their key columns only.
ARGUMENTS = {
    **{
        op: [name for spec in specs for name in spec.columns]
        for op, specs in INSERT_OPS.items()
    },
    **{op: list(spec.key) for op, spec in (DELETE_OPS | LINK_OPS | UNLINK_OPS).items()},
    "add_user": ["user_id", "user_name"],
    "delete_user": ["user_id", "is_persistent"],
}


def filter_unique_calls(call_log: DataFrame, *ops: str) -> DataFrame:
    """Return ``seq``, ``op`` and the argument columns for ``ops``, deduplicated by ``seq``."""
    return filter_calls(call_log, *ops).dropDuplicates(["seq"])


def filter_calls(call_log: DataFrame, *ops: str) -> DataFrame:
    """Return the calls for ``ops``, including redeliveries. Needs no shuffle or streaming state."""
    arg_columns = dict.fromkeys(name for op in ops for name in ARGUMENTS[op])
    return call_log.filter(col("op").isin(*ops)).select("seq", "op", *arg_columns)


def filter_read_calls(call_log: DataFrame, *ops: str) -> DataFrame:
    """Return the read calls for ``ops``, deduplicated by ``call_id``."""
    return call_log.filter(col("op").isin(*ops)).dropDuplicates(["call_id"])
