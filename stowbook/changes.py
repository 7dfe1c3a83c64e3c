"""Table changes produced by a batch of requests. Nothing is written until they are committed."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, col, explode, lit, when

from stowbook.functions.status import is_ok
from stowbook.plans.combine import union_by_name


@dataclass(frozen=True)
class TableEdit:
    """A change to one table: delete the ``removed`` keys, then insert the ``added`` rows.

    ``removed`` contains exactly the key columns. Its size scales with the batch, not the table.
    """

    added: DataFrame | None = None
    removed: DataFrame | None = None

    @classmethod
    def upsert(cls, df: DataFrame, key_columns: Sequence[str]) -> TableEdit:
        """Create an edit that inserts ``df``, replacing existing rows with the same key."""
        return cls(added=df, removed=df.select(*key_columns))

    def apply_to(self, table: DataFrame) -> DataFrame:
        if self.removed is not None:
            table = self._match_removed(table, "left_anti")
        return table if self.added is None else union_by_name([table, self.added])

    def difference(self, table: DataFrame) -> DataFrame:
        """Return the net rows this edit would remove or add, labelled with ``change_kind``."""
        removed_df = (
            table.limit(0)
            if self.removed is None
            else self._match_removed(table, "left_semi")
        )
        return diff_rows(
            removed_df, table.limit(0) if self.added is None else self.added
        )

    def _match_removed(self, table: DataFrame, how: str) -> DataFrame:
        return table.join(self.removed, self.removed.columns, how).select(table.columns)


@dataclass(frozen=True)
class ChangeSet:
    """One outcome row per request with its ``status``, and the resulting edits by table name."""

    outcomes: DataFrame
    edits: Mapping[str, TableEdit]

    @property
    def rejected(self) -> DataFrame:
        return self.outcomes.filter(~is_ok())

    def counts(self, *group_by: str) -> DataFrame:
        """Count requests as ``n_calls``, grouped by the given columns and ``status``."""
        return (
            self.outcomes.groupBy(*group_by, "status")
            .count()
            .withColumnRenamed("count", "n_calls")
        )


def diff_rows(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the multiset symmetric difference, with each row labelled ``removed`` or ``added``."""
    signed_dfs = [old_df.withColumn("gain", lit(-1)), new_df.withColumn("gain", lit(1))]
    change_kind = when(col("gain") > 0, "added").otherwise("removed")
    exploded_kind = explode(array_repeat(change_kind, F.abs("gain").cast("int"))).alias(
        "change_kind"
    )
    net_counts = (
        union_by_name(signed_dfs)
        .groupBy(old_df.columns)
        .agg(F.sum("gain").alias("gain"))
    )
    return net_counts.select(*old_df.columns, exploded_kind)
