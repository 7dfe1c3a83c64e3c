"""Spark session configuration that the jobs are designed for."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Let AQE split skewed join partitions, even if that adds a shuffle.
SKEW_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Streaming state holds every call and pair seen so far, which would not fit on the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

SETTINGS = {
    **SKEW_SETTINGS,
    **STATE_SETTINGS,
    # A cost that overflows 64 bits must fail the job instead of wrapping around.
    "spark.sql.ansi.enabled": "true",
    # Each batch or pass reuses about 250 generated classes; the default cache holds only 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every expression slows down building large plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "stowbook", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with ``SETTINGS``; master, memory and directories come from the cluster."""
    settings = {**SETTINGS, **(overrides or {})}
    return SparkSession.builder.appName(app_name).config(map=settings).getOrCreate()


def apply_default_settings(spark: SparkSession, settings: Mapping[str, str]) -> None:
    """Apply settings to an existing session without overriding explicitly configured values."""
    for name, value in settings.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
