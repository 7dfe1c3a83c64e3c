"""Ad-hoc SQL over the catalog."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession

from stowbook.catalog import Catalog
from stowbook.schema import TableSpec

QueryParameters = Mapping[str, Any] | Sequence[Any]


def query_catalog(
    spark: SparkSession,
    catalog: Catalog,
    specs: Iterable[TableSpec],
    query: str,
    params: QueryParameters,
) -> DataFrame:
    """Run a read-only query with the tables exposed as CTEs, so no views are left registered.

    Link tables expose only their valid links. ``params`` binds ``:name`` markers if it is a mapping
    and ``?`` markers if it is a sequence. Values are bound as literals and never parsed as SQL.

    DDL or DML could modify tables and bypass their constraints. The text is therefore wrapped in
    parentheses, so anything other than a query fails to parse before it can run.
    """
    tables = {spec.name: catalog.table(spec) for spec in specs}
    statement = f"(\n{query.strip().removesuffix(';')}\n)"
    if tables:
        ctes = ", ".join(f"{name} AS (TABLE {{{name}}})" for name in tables)
        statement = f"WITH {ctes} " + statement.replace("{", "{{").replace("}", "}}")
    sql_args = dict(params) if isinstance(params, Mapping) else list(params)
    try:
        return spark.sql(statement, sql_args, **tables)
    except ParseException as error:
        raise ValueError(f"only a well-formed query can be run: {error}") from None
