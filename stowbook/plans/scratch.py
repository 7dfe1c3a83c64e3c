"""Materialize intermediate results in the cluster's shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from stowbook.sources.files import Folder

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def is_local_session(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint folder.

    If no checkpoint folder is configured, a local session falls back to a temporary folder. On a
    cluster this is an error, since executors cannot read each other's local files.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root is None:
        if not is_local_session(spark):
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="stowbook-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/stowbook-{sc.applicationId}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write the DataFrame to the shared folder as Parquet and read it back.

    This truncates the lineage and survives executor loss. Unlike ``checkpoint()``, Parquet allows
    downstream column pruning and gives the optimizer accurate size statistics. The result belongs
    to ``spark``, which defaults to the session of ``rows``.
    """
    spark = spark or rows.sparkSession
    path = (
        f"{_scope_folder.get() or _new_intermediate_folder(spark)}/{uuid.uuid4().hex}"
    )
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized in this scope on exit, to bound a long-running job's scratch usage."""
    with Folder(spark, _new_intermediate_folder(spark)).made_for_now() as folder:
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item concurrently, so that small jobs can use idle cores."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize several independent DataFrames concurrently."""
    return run_concurrently(dfs[0].sparkSession, materialize, dfs)


@cache
def _new_intermediate_folder(spark: SparkSession) -> str:
    """Return the session's folder for intermediate results, created once and deleted on JVM exit."""
    return Folder(spark, new_scratch_folder(spark, "steps")).make_temporary()
