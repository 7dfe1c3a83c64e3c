"""SQL views for stored tables. Each view reads the files listed in the latest manifest."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession

from stowbook.schema import TableSpec


def declare(
    spark: SparkSession,
    database: str,
    spec: TableSpec,
    parts: Sequence[tuple[str, bool]],
) -> None:
    """Create or replace the view ``<database>.<table>``, with constraints as table properties.

    Each part is a ``(path, is_added)`` pair. If ``is_added`` is true, the part holds rows to add;
    otherwise it holds keys to delete from earlier parts.
    """
    properties = {
        "primary_key": spec.key,
        "not_null": spec.columns,
        "checks": spec.checks.values(),
        "foreign_keys": [
            f"{parent.name}({parent.id_column})" for parent in spec.parents
        ],
    }
    properties_sql = ", ".join(
        f"'{name}' = '{', '.join(items)}'" for name, items in properties.items()
    )
    view_name = f"{quote_identifier(database)}.{spec.name}"
    query = _build_table_query(spec, parts)
    spark.sql(
        f"CREATE OR REPLACE VIEW {view_name} TBLPROPERTIES ({properties_sql}) AS {query}"
    )


def drop_view(spark: SparkSession, database: str, spec: TableSpec) -> None:
    spark.sql(f"DROP VIEW IF EXISTS {quote_identifier(database)}.{spec.name}")


def quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def _build_table_query(spec: TableSpec, parts: Sequence[tuple[str, bool]]) -> str:
    def union_parts(columns: Sequence[str], select_added: bool) -> str:
        return " UNION ALL ".join(
            f"SELECT {', '.join(columns)}, {layer} AS layer FROM parquet.{quote_identifier(path)}"
            for layer, (path, is_added) in enumerate(parts)
            if is_added == select_added
        )

    added_sql = union_parts(list(spec.columns), True)
    removed_sql = union_parts(spec.key, False)
    if not added_sql:
        null_cols = [
            f"NULL::{data_type.simpleString()} AS {name}"
            for name, data_type in spec.columns.items()
        ]
        return f"SELECT {', '.join(null_cols)} LIMIT 0"
    query = f"SELECT {', '.join(spec.columns)} FROM ({added_sql}) a"
    is_deleted = " AND ".join(
        [*(f"a.{name} = r.{name}" for name in spec.key), "a.layer < r.layer"]
    )
    return (
        f"{query} ANTI JOIN ({removed_sql}) r ON {is_deleted}" if removed_sql else query
    )
