"""Registry of all jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from stowbook.jobs import (
    audits,
    estimates,
    exchange,
    history,
    lifecycle,
    planning,
    reads,
    reports,
    writes,
)
from stowbook.streaming import ingest, monitors

BATCH_JOB_MODULES = (
    lifecycle,
    writes,
    history,
    audits,
    reads,
    reports,
    planning,
    estimates,
    exchange,
)
STREAM_MODULES = (ingest, monitors)

JobRegistry = dict[str, Callable[..., DataFrame]]


def discover_jobs(*modules: ModuleType) -> JobRegistry:
    """Collect the public functions whose first two parameters are ``spark`` and ``source``."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
    }


JOBS = discover_jobs(*BATCH_JOB_MODULES, *STREAM_MODULES)
