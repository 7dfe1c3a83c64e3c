"""Exactly-once processing of an ordered call log, by committing the offset with the tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, percentile_approx

from stowbook.changes import TableEdit
from stowbook.plans.combine import union_by_name
from stowbook.plans.scratch import materialize, scratch_scope
from stowbook.sources.store import TableStore

LAST_SEQ = "last_seq"
SEEN_CALLS = "seen_calls"
LATE_CALLS = "late_calls"

EditBuilder = Callable[[DataFrame], Mapping[str, DataFrame | TableEdit]]


def filter_after_position(
    df: DataFrame, position: Column, start: int | None
) -> DataFrame:
    """Return the rows whose position is greater than ``start``, or all rows if it is None."""
    return df if start is None else df.filter(position > start)


def compute_batch_boundaries(
    df: DataFrame, position: Column, n_batches: int
) -> list[int]:
    """Return ascending upper bounds of roughly equal batches, ending at the maximum position."""
    if n_batches < 1:
        raise ValueError(f"n_batches must be at least 1, not {n_batches}")
    fractions = [index / n_batches for index in range(1, n_batches + 1)]
    quantiles, max_position = df.agg(
        percentile_approx(position, fractions), F.max(position)
    ).first()
    return (
        []
        if max_position is None
        else sorted({min(end, max_position) for end in quantiles[:-1]} | {max_position})
    )


def split_into_batches(
    log: DataFrame, start: int | None, n_batches: int
) -> list[DataFrame]:
    """Split the calls after ``start`` into batches by ascending ``seq``.

    Calls at or before ``start`` are included in the first batch.
    """
    seq = col("seq")
    boundaries = (
        []
        if n_batches == 1
        else compute_batch_boundaries(
            filter_after_position(log, seq, start), seq, n_batches
        )[:-1]
    )
    return [
        filter_after_position(
            log if end is None else log.filter(seq <= end), seq, begin
        )
        for begin, end in pairwise([None, *boundaries, None])
    ]


class PreparedBatch(NamedTuple):
    """A batch's new calls, plus the tracking rows and metadata to commit with their edits."""

    new_calls: DataFrame
    appended: dict[str, DataFrame]
    marks: dict[str, int]


def prepare_batch(
    batch: DataFrame, store: TableStore | None, prefix: str = ""
) -> PreparedBatch:
    """Classify a batch's calls against the store's committed offset, if there is one.

    A call at or below the offset can no longer be applied in order. It is dropped as a redelivery
    if it was seen before, and otherwise goes to ``late_calls``. ``prefix`` namespaces the state
    when a store tracks several logs.
    """
    seq = col("seq")
    committed_seq = store.marks.get(prefix + LAST_SEQ) if store else None
    first_seq, last_seq = batch.agg(F.min(seq), F.max(seq)).first()
    prepared = PreparedBatch(filter_after_position(batch, seq, committed_seq), {}, {})
    newly_seen = []
    if last_seq is None:
        return prepared
    if committed_seq is None or last_seq > committed_seq:
        prepared.marks[prefix + LAST_SEQ] = last_seq
        newly_seen.append(prepared.new_calls)
    if committed_seq is not None and first_seq <= committed_seq:
        late_calls = batch.filter(seq <= committed_seq)
        if store.has(prefix + SEEN_CALLS):
            seen_calls = store.read(prefix + SEEN_CALLS).filter(seq >= first_seq)
            late_calls = late_calls.join(seen_calls, "seq", "left_anti")
        late_calls = materialize(late_calls.dropDuplicates(["seq"]))
        if not late_calls.isEmpty():
            prepared.appended[prefix + LATE_CALLS] = late_calls
            newly_seen.append(late_calls)
    if newly_seen:
        prepared.appended[prefix + SEEN_CALLS] = union_by_name(newly_seen).select("seq")
    return prepared


def commit_new_calls(
    store: TableStore, batch: DataFrame, build_edits: EditBuilder, prefix: str = ""
) -> None:
    """Commit the edits for the batch's new calls. A batch of only redeliveries is a no-op."""
    with scratch_scope(store.spark):
        new_calls, appended, marks = prepare_batch(batch, store, prefix)
        if appended:
            edits = {name: TableEdit(added=df) for name, df in appended.items()}
            store.commit(edits | dict(build_edits(new_calls) if marks else {}), marks)
