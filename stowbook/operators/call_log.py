"""Apply a log of inserts, deletes and link changes using joins and window functions.

Links never affect whether a record exists, so the log is replayed in sequential stages, each of
which processes all keys at once:

1. *Eras.* An id is available after a delete call, whether or not the call matched a record. The
   deletes therefore split an id's history into intervals (``era``) with at most one record each.
2. *Lifetimes.* The stored record occupies era 0. Any other era goes to the first insert that can
   claim it; a paired insert must claim two eras atomically. The delete that closes the era ends
   the record's lifetime.
3. *Links.* A link references two lifetimes, so a reused id starts without links. Deleting an item
   cascades to a removal from each of its disks, and link events go through admission per disk.

Only ids and numeric columns pass through these stages. String columns are read from the log when
a result needs them, and redelivered calls are deduplicated within shuffles that happen anyway.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from stowbook.calls import DELETE_OPS, INSERT_OPS, LINK_OPS, UNLINK_OPS
from stowbook.catalog import Catalog, record_fields, record_key
from stowbook.changes import ChangeSet, TableEdit
from stowbook.functions.checks import row_violation
from stowbook.functions.status import (
    ALREADY_EXISTS,
    BAD_PARAMS,
    NOT_EXISTS,
    OK,
    status_to_violation,
)
from stowbook.operators.admission import admission_status, admit, link_edit
from stowbook.plans.claims import find_losing_requests
from stowbook.plans.combine import bloom_filter_by_keys, union_by_name
from stowbook.plans.ordered import SLICE_COLUMN, look_back, preceding, slice_hot_keys
from stowbook.plans.scratch import materialize, materialize_all
from stowbook.schema import DISKS, LINK_TABLES, PHOTOS, RAMS, RECORD_TABLES, TableSpec

# The id comes first because sorting is only fast when the leading column has high cardinality.
RECORD_KEY = ["record_id", "entity"]
LIFETIME_KEY = [*RECORD_KEY, "era"]
DISK_LIFETIME_KEY = ["disk_id", "disk_era"]

# Maps each operation to the record tables whose ids it references.
TABLES_BY_OP = (
    INSERT_OPS
    | {op: (spec,) for op, spec in DELETE_OPS.items()}
    | {op: spec.parents for op, spec in (LINK_OPS | UNLINK_OPS).items()}
)


class Replay(NamedTuple):
    """A replayed log: the calls as delivered, the lifetimes they start or end, and link events."""

    calls: DataFrame
    lives: DataFrame
    admitted: DataFrame

    def births(self, spec: TableSpec) -> DataFrame:
        """Return the records the log inserts into a table, with ``era``, ``born`` and ``died``."""
        inserts = self.calls.filter(
            _is_op(op for op, specs in INSERT_OPS.items() if spec in specs)
        )
        lifetimes = self.lives.filter(_is_entity(spec)).select("era", "born", "died")
        records = inserts.select(col("seq").alias("born"), *spec.columns)
        return records.join(lifetimes, "born").dropDuplicates(["born"])


def replay_calls(catalog: Catalog, calls: DataFrame) -> Replay:
    """Replay a call log. The log may contain redeliveries and is scanned several times."""
    calls = calls.withColumn("violation", _argument_violation())
    records, links = _prefilter_stored_rows(catalog, calls)
    lifetimes = materialize(
        _build_lifetimes(materialize(_build_record_events(records, calls)))
    )
    starts = _build_lifetime_starts(records, lifetimes)
    events = materialize(
        _filter_to_live_disks(
            materialize(_build_link_events(starts, links, calls)), starts
        )
    )
    return Replay(calls, lifetimes, admit(events, DISK_LIFETIME_KEY, LIFETIME_KEY))


def apply_calls(catalog: Catalog, calls: DataFrame) -> ChangeSet:
    """Return the statuses and table edits of running the write calls serially in ``seq`` order.

    Redelivered calls are applied once. The edits only remove keys that exist in their tables.
    """
    replay = replay_calls(catalog, calls)
    edits = {
        spec.name: TableEdit(
            _get_inserted_records(replay, spec).drop("era"),
            _get_deleted_ids(replay.lives, spec),
        )
        for spec in (PHOTOS, RAMS)
    }
    edits[DISKS.name] = _build_disk_edit(catalog, replay)
    # Materialize so the row count is known: with few deleted disks, the link tables are scanned
    # without a shuffle.
    deleted_disks = materialize(_get_deleted_ids(replay.lives, DISKS))
    edits |= {
        spec.name: _build_link_table_edit(catalog, replay, spec, deleted_disks)
        for spec in LINK_TABLES
    }
    return ChangeSet(_resolve_call_statuses(*replay), edits)


def _is_op(ops: Iterable[str]) -> Column:
    return col("op").isin(*ops)


def _is_entity(spec: TableSpec) -> Column:
    return col("entity") == spec.entity


def _argument_violation() -> Column:
    """Return the constraint violation detectable from an insert's arguments alone, if any."""
    target_tables = INSERT_OPS | {op: (spec,) for op, spec in LINK_OPS.items()}
    violations = [
        when(col("op") == op, row_violation(*specs))
        for op, specs in target_tables.items()
    ]
    return coalesce(*violations)


def _explode_record_ids(calls: DataFrame) -> DataFrame:
    """Explode each delivery of a valid call into one row per referenced record id."""
    record_structs = [
        when(
            _is_op(op for op, specs in TABLES_BY_OP.items() if spec in specs),
            struct(*record_fields(spec)),
        )
        for spec in RECORD_TABLES
    ]
    return (
        calls.filter("violation IS NULL")
        .select("seq", "op", inline(array(*record_structs)))
        .filter("record_id IS NOT NULL")
    )


def _select_link_pairs(
    df: DataFrame, link: TableSpec, *extra_cols: Column | str
) -> DataFrame:
    return df.dropna(subset=link.key).select(
        *record_key(link.parents[0]), "disk_id", *extra_cols
    )


def _prefilter_stored_rows(
    catalog: Catalog, calls: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the stored records and links, Bloom-filtered to drop most unreferenced items.

    The stored tables are only scanned, so downstream shuffle volume scales with the batch size.
    All disks are kept, because deleting an item frees space on disks that no call references.
    """
    links = [_select_link_pairs(catalog.raw(link), link) for link in LINK_TABLES]
    items = union_by_name([catalog.records.filter(~_is_entity(DISKS)), *links])
    items, disks = materialize_all(
        bloom_filter_by_keys(
            items, _explode_record_ids(calls).filter(~_is_entity(DISKS)), RECORD_KEY
        ),
        catalog.disks.select(record_fields(DISKS)),
    )
    records = union_by_name([items.filter("disk_id IS NULL").drop("disk_id"), disks])
    return records, items.filter("disk_id IS NOT NULL").drop("amount")


def _build_record_events(records: DataFrame, calls: DataFrame) -> DataFrame:
    """Return one row per insert or delete and referenced id, with the id's ``era`` at that call.

    ``amount`` is the inserted size or free space. ``stored_amount`` is the stored record's value
    and is only set in that record's era.
    """
    record_refs = _explode_record_ids(calls.filter(_is_op(INSERT_OPS | DELETE_OPS)))
    # Redelivered deletes leave gaps in an id's era numbers, which only need to be distinct.
    running_totals = {"era": _is_op(DELETE_OPS).cast("int")}
    return (
        preceding(
            record_refs,
            RECORD_KEY,
            ["seq"],
            running_totals,
            {"previous_seq": col("seq")},
        )
        .filter("seq IS DISTINCT FROM previous_seq")
        .drop("previous_seq")
        .join(records.withColumnRenamed("amount", "stored_amount"), RECORD_KEY, "left")
        .withColumn("stored_amount", when(col("era") == 0, col("stored_amount")))
    )


def _build_lifetimes(record_events: DataFrame) -> DataFrame:
    """Return one row per era whose record the log inserts or deletes.

    ``born`` is the ``seq`` of the insert, or null for a stored record. ``died`` is the ``seq`` of
    the delete, or null if the record still exists at the end of the log.
    """
    inserts = record_events.filter(_is_op(INSERT_OPS)).withColumnRenamed("seq", "turn")
    claims = inserts.join(
        inserts.filter("stored_amount IS NOT NULL"), "turn", "left_anti"
    )
    accepted_inserts = claims.join(
        find_losing_requests(claims, LIFETIME_KEY), "turn", "left_anti"
    )
    lifetime_bounds = [
        accepted_inserts.select(*LIFETIME_KEY, "amount", col("turn").alias("born")),
        record_events.select(
            *LIFETIME_KEY,
            col("stored_amount").alias("amount"),
            when(_is_op(DELETE_OPS), col("seq")).alias("died"),
        ),
    ]
    return (
        union_by_name(lifetime_bounds)
        .groupBy(*LIFETIME_KEY)
        .agg(*[F.max(name).alias(name) for name in ("amount", "born", "died")])
        .filter("amount IS NOT NULL AND coalesce(born, died) IS NOT NULL")
    )


def _build_lifetime_starts(records: DataFrame, lifetimes: DataFrame) -> DataFrame:
    """Return each lifetime as a ``life`` struct with its insert's ``seq`` (null if stored).

    A stored record that the log deletes appears twice; the ``is_traced`` row has the delete's seq.
    """
    return union_by_name(
        [records, lifetimes.withColumn("is_traced", lit(True))]
    ).selectExpr(
        *RECORD_KEY,
        "born AS seq",
        "is_traced",
        "struct(coalesce(era, 0) AS era, amount, died, born IS NULL AS is_stored) AS life",
    )


def _is_alive() -> Column:
    """Check whether the ``latest`` lifetime preceding a row is still active at the row's ``seq``."""
    return expr("latest IS NOT NULL AND (latest.died < seq) IS NOT TRUE")


def _build_link_events(
    starts: DataFrame, links: DataFrame, calls: DataFrame
) -> DataFrame:
    """Return link and unlink calls whose item exists, plus removals cascaded from item deletes.

    A single shuffle by item co-locates calls, lifetimes and stored links.
    """

    def select_link_calls(link: TableSpec) -> DataFrame:
        targets_table = _is_op(
            op for op, spec in (LINK_OPS | UNLINK_OPS).items() if spec is link
        )
        return _select_link_pairs(
            calls.filter(targets_table), link, "seq", _is_op(LINK_OPS).alias("is_add")
        )

    combined = union_by_name(
        [starts.filter(~_is_entity(DISKS)), links, *map(select_link_calls, LINK_TABLES)]
    )
    # Nulls sort first: the stored record, then its stored links, then the calls.
    order_by = ["seq", "disk_id", "is_traced"]
    non_skewed, skewed = slice_hot_keys(combined, RECORD_KEY, order_by)
    events = [_attach_item_lifetimes(non_skewed, order_by, look_back)]
    if skewed is not None:
        events.append(
            _attach_item_lifetimes(skewed.drop(SLICE_COLUMN), order_by, preceding)
        )
    return union_by_name(events)


def _attach_item_lifetimes(
    df: DataFrame, order_by: list[str], window_fn: Callable[..., DataFrame]
) -> DataFrame:
    """Attach the item's lifetime to each link row.

    If the item is deleted, the first row of each item-disk pair also emits a release event.
    """
    # A RAM module takes no space.
    size = when(_is_entity(PHOTOS), col("latest.amount")).otherwise(0).alias("size")
    links = (
        window_fn(df, RECORD_KEY, order_by, {}, {"latest": col("life")})
        .filter(isnotnull("disk_id") & _is_alive())
        .select(
            *RECORD_KEY, "latest.era", "latest.died", size, "disk_id", "seq", "is_add"
        )
    )
    counts = {"n_earlier": lit(1), "n_stored": isnull("seq").cast("int")}
    links = window_fn(
        links, [*LIFETIME_KEY, "disk_id"], ["seq"], counts, {"previous_seq": col("seq")}
    )
    event_seqs = expr("array(nullif(seq, previous_seq), if(n_earlier = 0, died, NULL))")
    return (
        links.withColumn("moment", explode(event_seqs))
        .filter("moment IS NOT NULL")
        .selectExpr(
            *LIFETIME_KEY,
            "disk_id",
            "size",
            "moment AS seq",
            "moment <=> died AS is_release",
            "moment <=> seq AND is_add AS is_add",
            "seq IS NULL OR n_stored > 0 AS opening_linked",
        )
    )


def _filter_to_live_disks(events: DataFrame, starts: DataFrame) -> DataFrame:
    """Keep events whose disk exists at their ``seq``, in the schema that ``admit`` expects."""
    disks = starts.filter(_is_entity(DISKS))
    combined = union_by_name([events, disks.withColumnRenamed("record_id", "disk_id")])
    return (
        preceding(
            combined, ["disk_id"], ["seq", "is_traced"], latest={"latest": col("life")}
        )
        .filter(isnull("life") & _is_alive())
        .withColumn("opening_linked", expr("opening_linked AND latest.is_stored"))
        .selectExpr(
            *events.columns,
            "latest.era AS disk_era",
            "latest.amount AS opening_free",
            "latest.died IS NULL AS disk_lasts",
        )
    )


def _resolve_call_statuses(
    calls: DataFrame, lifetimes: DataFrame, admitted: DataFrame
) -> DataFrame:
    applied_seqs = lifetimes.select(
        explode(array("born", "died")).alias("seq")
    ).dropna()
    statuses = [
        applied_seqs.withColumn("status", lit(OK)),
        admitted.filter("NOT is_release").select(
            "seq", admission_status().alias("status")
        ),
    ]
    default_status = (
        when(isnotnull("violation"), BAD_PARAMS)
        .when(_is_op(INSERT_OPS), ALREADY_EXISTS)
        .otherwise(NOT_EXISTS)
    )
    status_violation = when(
        _is_op(INSERT_OPS | LINK_OPS), status_to_violation(col("status"))
    )
    return (
        calls.join(union_by_name(statuses), "seq", "left")
        .dropDuplicates(["seq"])
        .withColumn("status", coalesce("status", default_status))
        .withColumn("violation", coalesce("violation", status_violation))
    )


def _get_deleted_ids(lifetimes: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the ids of a table's stored records that the log deletes."""
    deleted = lifetimes.filter(_is_entity(spec)).filter(
        "born IS NULL AND died IS NOT NULL"
    )
    return deleted.select(col("record_id").alias(spec.id_column))


def _get_inserted_records(replay: Replay, spec: TableSpec) -> DataFrame:
    """Return the records the log inserts into a table and does not delete, with their ``era``."""
    active = replay._replace(lives=replay.lives.filter("died IS NULL"))
    return active.births(spec).select(*spec.columns, "era")


def _build_disk_edit(catalog: Catalog, replay: Replay) -> TableEdit:
    """Build the disk edit: inserts, deletes, and final free space of disks whose copies changed."""
    final_free_space = (
        replay.admitted.filter("is_applied AND size > 0")
        .groupBy("disk_id", col("disk_era").alias("era"))
        .agg(max_by("free_after", "seq").alias("closing_free"))
    )
    deleted = _get_deleted_ids(replay.lives, DISKS)
    affected = final_free_space.filter("era = 0")
    updated = catalog.disks.join(affected, "disk_id").join(
        deleted, "disk_id", "left_anti"
    )
    inserted = _get_inserted_records(replay, DISKS).join(
        final_free_space, ["disk_id", "era"], "left"
    )
    added = union_by_name([updated, inserted]).withColumn(
        "free_space", coalesce("closing_free", "free_space")
    )
    return TableEdit(
        added.select(*DISKS.columns),
        removed=union_by_name([deleted, affected.select("disk_id")]),
    )


def _build_link_table_edit(
    catalog: Catalog, replay: Replay, spec: TableSpec, deleted_disks: DataFrame
) -> TableEdit:
    """Build the edit that applies events on remaining disks and drops links to deleted disks."""
    item_spec = spec.parents[0]
    events = replay.admitted.filter(_is_entity(item_spec) & col("disk_lasts"))
    edit = link_edit(
        events.withColumnRenamed("record_id", item_spec.id_column), spec.key
    )
    orphaned = catalog.raw(spec).join(deleted_disks, "disk_id", "left_semi")
    return TableEdit(
        edit.added,
        removed=union_by_name([edit.removed, orphaned.select(*spec.key).dropna()]),
    )
