"""First-come, first-served conflict resolution for requests that claim several keys atomically.

A request wins if no earlier *winning* request holds any of its keys. A losing request holds no
keys, so one ranking pass is not enough: of (a, b), (b, c) and (c, d), the first and the third win.

Only keys claimed by multiple requests are considered. Those claims are range-partitioned and sorted
by ``turn``, and each task scans its partition with bounded state. One scan resolves any dependency
chain that fits in that state; requests that depend on earlier ones are deferred to the next pass.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from stowbook.plans.combine import join_aggregate, union_by_name
from stowbook.plans.scratch import materialize
from stowbook.plans.sizing import max_task_rows


def find_losing_requests(claims: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the ``turn`` of every request that loses a key conflict.

    ``claims`` must have one row per request and claimed key, with no nulls or duplicates. ``turn``
    is a bigint that identifies the request and defines the processing order.
    """
    key = list(key)
    rejected = []
    while True:
        contested = materialize(_filter_contested_claims(claims, key))
        decisions = materialize(_resolve_conflicts(contested, key))
        rejected.append(decisions.filter("NOT has_won").select("turn"))
        pending = decisions.filter("has_won IS NULL")
        if pending.isEmpty():
            return union_by_name(rejected)

        granted_claims = contested.join(
            decisions.filter("has_won"), "turn", "left_semi"
        )
        pending_claims = contested.join(pending, "turn", "left_semi")
        rejected.append(
            materialize(
                pending_claims.join(granted_claims, key, "left_semi")
                .select("turn")
                .distinct()
            )
        )
        claims = pending_claims.join(rejected[-1], "turn", "left_anti")


def _filter_contested_claims(claims: DataFrame, key: list[str]) -> DataFrame:
    contested_keys = (
        claims.groupBy(*key)
        .agg(F.min("turn").alias("first_turn"), count("*").alias("n_claims"))
        .filter("n_claims > 1")
        .drop("n_claims")
    )
    return join_aggregate(claims.select("turn", *key), contested_keys, key)


def _resolve_conflicts(contested: DataFrame, key: list[str]) -> DataFrame:
    """Return ``has_won`` for each ``turn``, or null if it depends on requests outside its scan."""
    max_rows = max_task_rows(contested.sparkSession)

    def resolve_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        claims = chain.from_iterable(
            zip(*batch.to_pydict().values()) for batch in batches
        )
        for decisions in batched(_resolve_in_order(claims, max_rows), max_rows):
            turns, won_flags = zip(*decisions)
            yield pa.record_batch(
                {"turn": turns, "has_won": pa.array(won_flags, pa.bool_())}
            )

    sorted_claims = contested.repartitionByRange("turn").sortWithinPartitions("turn")
    output_schema = "turn bigint, has_won boolean"
    return sorted_claims.select("turn", "first_turn", *key).mapInArrow(
        resolve_partition, output_schema
    )


def _resolve_in_order(
    claims: Iterable[tuple], max_keys: int
) -> Iterator[tuple[int, bool | None]]:
    """Resolve sorted claims, resetting state at the next turn once it exceeds ``max_keys`` keys."""
    granted_keys = set()
    pending_keys = set()
    start_turn = None
    for turn, request_claims in groupby(claims, key=itemgetter(0)):
        if start_turn is None or len(granted_keys) + len(pending_keys) > max_keys:
            granted_keys = set()
            pending_keys = set()
            start_turn = turn
        request_keys = []
        has_conflict = False
        is_pending = False
        for claim in request_claims:
            first_turn, claim_key = claim[1], claim[2:]
            has_conflict |= claim_key in granted_keys
            is_pending |= first_turn < start_turn or claim_key in pending_keys
            if len(request_keys) <= max_keys:
                request_keys.append(claim_key)
        if has_conflict:
            yield turn, False
        else:
            (pending_keys if is_pending else granted_keys).update(request_keys)
            yield turn, None if is_pending else True
