"""Helpers for building, reading and comparing small test tables."""

from __future__ import annotations

from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stowbook.catalog import Catalog
from stowbook.definitions import with_shared_ctes
from stowbook.schema import CATALOG_TABLES, SPECS


def make_arrow_table(schema: StructType, rows) -> pa.Table:
    """Build an Arrow table from tuples in column order, or dicts whose missing keys become null."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark: SparkSession, schema_or_ddl: str | StructType, rows) -> DataFrame:
    schema = (
        StructType.fromDDL(schema_or_ddl)
        if isinstance(schema_or_ddl, str)
        else schema_or_ddl
    )
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_catalog(spark: SparkSession, **rows_by_table) -> Catalog:
    """Build a catalog from rows keyed by table name. Omitted tables are empty."""
    return Catalog.of(
        **{
            spec.name: make_df(spark, spec.schema, rows_by_table.get(spec.name, []))
            for spec in CATALOG_TABLES
        }
    )


def write_file(path: Path, table_name: str, rows) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(SPECS[table_name].schema, rows), path)


def write_tables(directory: Path, **rows_by_table) -> str:
    """Write every table to ``directory`` as Parquet and return its path. Omitted tables are empty."""
    for name in SPECS:
        write_file(directory / f"{name}.parquet", name, rows_by_table.get(name, []))
    return str(directory)


def read_table(directory: str, name: str) -> list[dict]:
    return pq.read_table(f"{directory}/{name}.parquet").to_pylist()


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def run_duckdb(directory: str, query: str) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as connection:
        for name in SPECS:
            connection.read_parquet(f"{directory}/{name}.parquet").create_view(name)
        result = connection.sql(query)
        return result.columns, result.fetchall()


def query_duckdb_rows(directory: str, query: str) -> list[tuple]:
    """Return the rows of a DuckDB query, which may reference shared CTEs such as ``copies``."""
    return run_duckdb(directory, with_shared_ctes(query))[1]


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match in any order. Floats are compared approximately, all else exactly."""

    def sort_key(row: tuple) -> str:
        return repr([value for value in row if not isinstance(value, float)])

    def approx_row(row: tuple) -> tuple:
        return tuple(
            pytest.approx(v, rel=1e-9) if isinstance(v, float) else v for v in row
        )

    actual = (
        collect_rows(actual) if isinstance(actual, DataFrame) else map(tuple, actual)
    )
    assert sorted(actual, key=sort_key) == [
        approx_row(row) for row in sorted(expected, key=sort_key)
    ]
