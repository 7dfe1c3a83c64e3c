"""Schemas and constraints of the stored tables and the request tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
INT = IntegerType()
STRING = StringType()


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table's schema and constraints.

    Parquet does not enforce constraints, so the operators read them from here. Every column is
    treated as NOT NULL on insert.

    Attributes:
        name: Name of the table and of its folder.
        columns: Ordered mapping of column name to data type.
        key: Primary key columns.
        checks: CHECK constraints, as one SQL predicate per column. As in SQL, a null passes.
        parents: Tables that this table references through a cascading foreign key.
        entity: Entity name that requests use for a row of this table.
    """

    name: str
    columns: Mapping[str, DataType]
    key: tuple[str, ...]
    checks: Mapping[str, str] = field(default_factory=dict)
    parents: tuple[TableSpec, ...] = ()
    entity: str | None = None

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(name, data_type) for name, data_type in self.columns.items()]
        )

    @property
    def id_column(self) -> str:
        """The primary key column. Only valid for tables with a single-column key."""
        (column,) = self.key
        return column


PHOTOS = TableSpec(
    name="photos",
    columns={"photo_id": BIGINT, "description": STRING, "photo_size": INT},
    key=("photo_id",),
    checks={"photo_id": "photo_id > 0", "photo_size": "photo_size >= 0"},
    entity="photo",
)

DISKS = TableSpec(
    name="disks",
    columns={
        "disk_id": BIGINT,
        "company": STRING,
        "speed": INT,
        "free_space": INT,
        "cost_per_byte": INT,
    },
    key=("disk_id",),
    checks={
        "disk_id": "disk_id > 0",
        "speed": "speed > 0",
        "free_space": "free_space >= 0",
        "cost_per_byte": "cost_per_byte > 0",
    },
    entity="disk",
)

RAMS = TableSpec(
    name="rams",
    columns={"ram_id": BIGINT, "company": STRING, "ram_size": INT},
    key=("ram_id",),
    checks={"ram_id": "ram_id > 0", "ram_size": "ram_size > 0"},
    entity="ram",
)

PHOTO_ON_DISK = TableSpec(
    name="photo_on_disk",
    columns={"photo_id": BIGINT, "disk_id": BIGINT},
    key=("photo_id", "disk_id"),
    parents=(PHOTOS, DISKS),
)

RAM_ON_DISK = TableSpec(
    name="ram_on_disk",
    columns={"ram_id": BIGINT, "disk_id": BIGINT},
    key=("ram_id", "disk_id"),
    parents=(RAMS, DISKS),
)

APP_USERS = TableSpec(
    name="app_users",
    columns={"user_id": BIGINT, "user_name": STRING},
    key=("user_id",),
    entity="user",
)

WRITE_CALLS = TableSpec(
    name="write_calls",
    columns={
        "seq": BIGINT,
        "sent_at": TimestampNTZType(),
        "op": STRING,
        **PHOTOS.columns,
        **DISKS.columns,
        **RAMS.columns,
    },
    key=("seq",),
)

READ_CALLS = TableSpec(
    name="read_calls",
    columns={
        "call_id": BIGINT,
        "op": STRING,
        "seen_seq": BIGINT,
        "photo_id": BIGINT,
        "disk_id": BIGINT,
        "ram_id": BIGINT,
        "description": STRING,
        "num": INT,
    },
    key=("call_id",),
)

USER_CALLS = TableSpec(
    name="user_calls",
    columns={
        "seq": BIGINT,
        "op": STRING,
        **APP_USERS.columns,
        "is_persistent": BooleanType(),
    },
    key=("seq",),
)

RAW_RECORDS = TableSpec(
    name="raw_records",
    columns={
        "record_no": BIGINT,
        "upload_id": BIGINT,
        "entity": STRING,
        "id_text": STRING,
        "description": STRING,
        "company": STRING,
        "size_text": STRING,
        "speed_text": STRING,
        "free_space_text": STRING,
        "cost_text": STRING,
    },
    key=("record_no",),
)

ID_CHANGES = TableSpec(
    name="id_changes",
    columns={
        "change_no": BIGINT,
        "entity": STRING,
        "old_photo_id": BIGINT,
        "new_photo_id": BIGINT,
        "old_disk_id": BIGINT,
        "new_disk_id": BIGINT,
        "old_ram_id": BIGINT,
        "new_ram_id": BIGINT,
    },
    key=("change_no",),
)

RECORD_TABLES = (PHOTOS, DISKS, RAMS)
LINK_TABLES = (PHOTO_ON_DISK, RAM_ON_DISK)
CATALOG_TABLES = RECORD_TABLES + LINK_TABLES
REQUEST_TABLES = (WRITE_CALLS, READ_CALLS, USER_CALLS, RAW_RECORDS, ID_CHANGES)

SPECS = {spec.name: spec for spec in (*CATALOG_TABLES, APP_USERS, *REQUEST_TABLES)}
