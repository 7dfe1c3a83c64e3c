"""Input and output locations for a single job run."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from stowbook.calls import filter_unique_calls, filter_calls, filter_read_calls
from stowbook.catalog import Catalog
from stowbook.changes import ChangeSet, TableEdit
from stowbook.plans.scratch import new_scratch_folder
from stowbook.schema import READ_CALLS, SPECS, WRITE_CALLS, TableSpec
from stowbook.sources.positions import PreparedBatch
from stowbook.sources.store import TableStore

log = logging.getLogger(__name__)

REJECTED_CALLS = "rejected_calls"


class RejectedBatchError(Exception):
    """Raised when an all-or-nothing batch contains a rejected request."""


def open_catalog(spark: SparkSession, source: str) -> Catalog:
    """Open the latest version of the catalog in the ``source`` folder."""
    return TableStore(spark, source).catalog


class Workspace:
    """The source, requests and output locations of a job; see ``stowbook.jobs`` for details."""

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        output: str | None = None,
        requests: str | None = None,
    ):
        self.spark = spark
        self.source = TableStore(spark, source)
        self.catalog = self.source.catalog
        self._requests = (
            self.source if requests is None else TableStore(spark, requests)
        )
        self._output = output

    @cached_property
    def output(self) -> TableStore:
        store = TableStore(
            self.spark, self._output or new_scratch_folder(self.spark, "output")
        )
        log.info("writing to %s", store.folder.location)
        # In-place commits build on the version that was read, so concurrent writes are detected.
        return (
            self.source
            if store.folder.location == self.source.folder.location
            else store
        )

    @property
    def is_in_place(self) -> bool:
        return self.output is self.source

    def requests(self, spec: TableSpec) -> DataFrame:
        return self._requests.read(spec.name)

    def calls(self, *ops: str) -> DataFrame:
        return filter_unique_calls(self.requests(WRITE_CALLS), *ops)

    def deliveries(self, *ops: str) -> DataFrame:
        return filter_calls(self.requests(WRITE_CALLS), *ops)

    def questions(self, *ops: str) -> DataFrame:
        return filter_read_calls(self.requests(READ_CALLS), *ops)

    def commit(
        self,
        change_set: ChangeSet,
        quarantine_table: str,
        strict: bool = False,
        batch: PreparedBatch | None = None,
    ) -> DataFrame:
        """Commit the edits and the rejected requests as one version, and return the outcomes.

        With ``strict``, any rejected request fails the job before anything is written.
        ``batch`` records the position up to which a log has been applied.
        """
        if strict and not change_set.rejected.isEmpty():
            raise RejectedBatchError(
                "the batch holds rejected requests; nothing was written"
            )
        appends, marks = (batch.appended, batch.marks) if batch else ({}, {})
        self.commit_edits(
            change_set.edits, {quarantine_table: change_set.rejected, **appends}, marks
        )
        return change_set.outcomes

    def commit_edits(
        self,
        edits: Mapping[str, TableEdit],
        appends: Mapping[str, DataFrame] | None = None,
        marks: Mapping[str, int] | None = None,
    ) -> None:
        """Commit edits to the source tables together with new rows for append-only tables."""
        append_edits = {
            name: TableEdit(added=df) for name, df in (appends or {}).items()
        }
        if self.is_in_place:
            self.output.commit(append_edits | dict(edits), marks)
        else:
            updated_catalog = self.catalog.after(edits)
            tables = {name: updated_catalog.table(SPECS[name]) for name in edits}
            self.output.commit(append_edits | tables, marks, base=self.source)

    def resume(
        self, initial_tables: Mapping[str, DataFrame], **initial_marks: int
    ) -> TableStore:
        """Return the output store, creating any missing tables from ``initial_tables``."""
        missing = initial_tables.keys() - set(self.output.table_names)
        if missing:
            base = None if self.output.version or self.is_in_place else self.source
            self.output.commit(
                {name: initial_tables[name] for name in missing},
                initial_marks,
                base=base,
            )
        return self.output

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Commit a result table, overwriting any existing table of that name, and read it back."""
        self.output.commit({name: df})
        return self.output.read(name)

    def report(self, name: str, summary: DataFrame) -> None:
        """Publish and log a summary that has a small, fixed number of rows."""
        for row in self.publish(name, summary).collect():
            log.info("%s: %s", name, row.asDict())
