"""Streaming monitors for the catalog. Rows may arrive out of order, and late rows are never dropped.

That rules out a watermark, so deduplication state grows with the stream. The state is keyed by call
or by photo-disk pair, which distributes it evenly, and the feed stores it off-heap in RocksDB.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_sub,
    expr,
    greatest,
    isnotnull,
    lit,
    to_date,
    when,
    window,
)

from stowbook.catalog import Catalog
from stowbook.changes import TableEdit
from stowbook.functions.measures import total
from stowbook.jobs.workspace import Workspace
from stowbook.operators.usage import with_mean_and_cost
from stowbook.plans.combine import empty_table, join_aggregate, semi_join, union_by_name
from stowbook.plans.scratch import materialize
from stowbook.schema import PHOTO_ON_DISK, WRITE_CALLS
from stowbook.sources.store import TableStore
from stowbook.streaming.feed import Feed

STATE_SCHEMAS = {
    "disk_usage": (
        "disk_id bigint, n_photos bigint, stored_size bigint, avg_size double, storage_cost bigint"
    ),
    "conflicting_disks": "disk_id bigint, n_shared_photos bigint",
    "seen_photos": "photo_id bigint, only_disk_id bigint",
    "call_counts": "hour_start timestamp_ntz, op string, n_calls bigint, photo_volume bigint",
    "alerts": "seq bigint, photo_id bigint, deadline timestamp_ntz",
    "unanswered": "seq bigint, photo_id bigint, sent_at timestamp_ntz, deadline timestamp_ntz",
    "request_days": "photo_id bigint, day date, first_at timestamp_ntz, last_at timestamp_ntz",
    "clock": "sent_at timestamp_ntz",
}


def stream_disk_usage(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    inbox: str | None = None,
    poll: str | None = None,
) -> DataFrame:
    """Update each disk's photo count, stored size, mean size and cost as links arrive."""
    workspace = Workspace(spark, source, output)
    feed = Feed(
        "disk_usage",
        workspace,
        PHOTO_ON_DISK,
        _empty_state_tables(spark, "disk_usage"),
        inbox,
        poll,
    )
    feed.run(
        _deduplicate_pairs(feed.rows),
        lambda pairs: _update_disk_usage(feed.store, workspace.catalog, pairs),
    )
    return feed.store.read("disk_usage")


def stream_conflicting_disks(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    inbox: str | None = None,
    poll: str | None = None,
) -> DataFrame:
    """Report a disk and its shared photo count as soon as one of its photos is on a second disk."""
    workspace = Workspace(spark, source, output)
    initial_state = _empty_state_tables(spark, "conflicting_disks", "seen_photos")
    feed = Feed(
        "conflicting_disks", workspace, PHOTO_ON_DISK, initial_state, inbox, poll
    )

    def process_batch(pairs: DataFrame) -> dict[str, TableEdit]:
        for parent in PHOTO_ON_DISK.parents:
            pairs = pairs.join(
                workspace.catalog.table(parent), parent.id_column, "left_semi"
            )
        return _count_shared_photos(feed.store, materialize(pairs))

    feed.run(_deduplicate_pairs(feed.rows), process_batch)
    return feed.store.read("conflicting_disks")


def stream_call_counts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    inbox: str | None = None,
    poll: str | None = None,
) -> DataFrame:
    """Aggregate write call counts and photo volume per hour and operation, including late calls."""
    workspace = Workspace(spark, source, output)
    initial_state = _empty_state_tables(spark, "call_counts")
    feed = Feed(
        "call_counts",
        workspace,
        WRITE_CALLS,
        initial_state,
        inbox,
        poll,
        _timestamped_call_selector("photo_size"),
    )
    counts = (
        feed.rows.dropDuplicates(["seq"])
        .groupBy(window("sent_at", "1 hour"), "op")
        .agg(
            count("*").alias("n_calls"),
            total(greatest("photo_size", lit(0))).alias("photo_volume"),
        )
        .select(
            col("window.start").alias("hour_start"), "op", "n_calls", "photo_volume"
        )
    )
    feed.run(
        counts,
        lambda updates: {
            "call_counts": TableEdit.upsert(updates, ["hour_start", "op"])
        },
    )
    return feed.store.read("call_counts")


def stream_unplaced_alerts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    inbox: str | None = None,
    poll: str | None = None,
) -> DataFrame:
    """Alert on submitted photos with no ``add_photo_to_disk`` request within 24 hours.

    An alert is raised once the latest ``sent_at`` has passed the deadline, and retracted if a
    request sent within the 24-hour window arrives late.
    """
    workspace = Workspace(spark, source, output)
    initial_state = _empty_state_tables(
        spark, "alerts", "unanswered", "request_days", "clock"
    )
    feed = Feed(
        "unplaced_alerts",
        workspace,
        WRITE_CALLS,
        initial_state,
        inbox,
        poll,
        _timestamped_call_selector("photo_id"),
    )
    feed.run(feed.rows, lambda batch: _update_alerts(feed.store, batch))
    return feed.store.read("alerts")


def _empty_state_tables(spark: SparkSession, *names: str) -> dict[str, DataFrame]:
    return {name: empty_table(spark, STATE_SCHEMAS[name]) for name in names}


def _timestamped_call_selector(arg_column: str) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that selects the calls with a timestamp, keeping one argument column."""
    return lambda calls: calls.filter(isnotnull("sent_at")).select(
        "seq", "sent_at", "op", arg_column
    )


def _deduplicate_pairs(links: DataFrame) -> DataFrame:
    """Drop null and duplicate pairs. Joins run later, per batch, where a skewed key can be split."""
    return links.dropna().dropDuplicates(list(PHOTO_ON_DISK.key))


def _update_disk_usage(
    store: TableStore, catalog: Catalog, new_pairs: DataFrame
) -> dict[str, TableEdit]:
    """Return an upsert that adds the new pairs to the running totals of their disks."""
    deltas = (
        new_pairs.join(catalog.photos, "photo_id")
        .groupBy("disk_id")
        .agg(count("*").alias("n_new"), F.sum("photo_size").alias("new_size"))
    )
    current_usage = store.read("disk_usage")
    totals = (
        deltas.join(catalog.disks, "disk_id")
        .join(current_usage, "disk_id", "left")
        .withColumn("n_photos", expr("coalesce(n_photos, 0) + n_new"))
        .withColumn("stored_size", expr("coalesce(stored_size, 0) + new_size"))
    )
    updates = materialize(with_mean_and_cost(totals).select(current_usage.columns))
    return {"disk_usage": TableEdit.upsert(updates, ["disk_id"])}


def _count_shared_photos(
    store: TableStore, new_copies: DataFrame
) -> dict[str, TableEdit]:
    """Increment the shared photo counts of the disks affected by the new copies.

    The state holds a disk id only while a photo has a single copy, so it does not grow with the
    number of copies.
    """
    seen_photos = store.read("seen_photos").withColumn("was_seen", lit(True))
    photos = materialize(
        new_copies.groupBy("photo_id")
        .agg(count("*").alias("n_new"), F.max("disk_id").alias("new_disk_id"))
        .join(seen_photos, "photo_id", "left")
        .withColumn("is_shared", isnotnull("was_seen") | (col("n_new") > 1))
    )
    first_copy_disks = photos.select(col("only_disk_id").alias("disk_id")).dropna()
    new_copy_disks = new_copies.join(photos.filter("is_shared"), "photo_id").select(
        "disk_id"
    )
    disk_updates = materialize(
        union_by_name([first_copy_disks, new_copy_disks])
        .groupBy("disk_id")
        .count()
        .join(store.read("conflicting_disks"), "disk_id", "left")
        .select(
            "disk_id",
            expr("count + coalesce(n_shared_photos, 0)").alias("n_shared_photos"),
        )
    )
    seen_updates = photos.filter("was_seen IS NULL OR only_disk_id IS NOT NULL").select(
        "photo_id", when(~col("is_shared"), col("new_disk_id")).alias("only_disk_id")
    )
    return {
        "conflicting_disks": TableEdit.upsert(disk_updates, ["disk_id"]),
        "seen_photos": TableEdit.upsert(seen_updates, ["photo_id"]),
    }


def _update_alerts(
    store: TableStore, calls: DataFrame
) -> dict[str, DataFrame | TableEdit]:
    """Re-evaluate the submissions of the photos in this batch, then raise and retract alerts."""
    event_times = union_by_name([store.read("clock"), calls.select("sent_at")])
    max_event_time = event_times.agg(F.max("sent_at").alias("sent_at"))
    calls = calls.filter(isnotnull("photo_id"))
    new_days = (
        calls.filter(col("op") == "add_photo_to_disk")
        .groupBy("photo_id", to_date("sent_at").alias("day"))
        .agg(F.min("sent_at").alias("first_at"), F.max("sent_at").alias("last_at"))
    )
    unanswered = store.read("unanswered")
    pending, existing_days = (
        semi_join(table, calls, ["photo_id"])
        for table in (unanswered, store.read("request_days"))
    )
    new_submissions = (
        calls.filter(col("op") == "add_photo")
        .withColumns(
            {"deadline": expr("sent_at + INTERVAL 24 HOURS"), "is_new": lit(True)}
        )
        .distinct()
        .join(pending, "seq", "left_anti")
    )
    evaluated = materialize(
        _mark_answered(
            union_by_name([pending, new_submissions]),
            union_by_name([existing_days, new_days]),
        )
    )

    unanswered_edit = TableEdit(
        added=evaluated.filter("is_new AND NOT is_answered").select(unanswered.columns),
        removed=evaluated.filter("is_new IS NULL AND is_answered").select("seq"),
    )
    overdue = (
        unanswered_edit.apply_to(unanswered)
        .filter(col("deadline") < max_event_time.scalar())
        .drop("sent_at")
    )
    return {
        "alerts": TableEdit(
            overdue.join(store.read("alerts"), "seq", "left_anti"),
            unanswered_edit.removed,
        ),
        "unanswered": unanswered_edit,
        "request_days": TableEdit(new_days),
        "clock": max_event_time,
    }


def _mark_answered(submissions: DataFrame, request_days: DataFrame) -> DataFrame:
    """Add ``is_answered``: whether a request was sent between a submission and its deadline.

    The 24 hours after a submission span the end of its day and the start of the next, so only the
    last request of that day and the first request of the next need checking. This allows an
    equi-join instead of a range join over all requests for the photo.
    """
    next_day_requests = request_days.drop("last_at").withColumn(
        "day", date_sub("day", 1)
    )
    request_bounds = (
        union_by_name([request_days.drop("first_at"), next_day_requests])
        .groupBy("photo_id", "day")
        .agg(
            F.max("last_at").alias("last_today"),
            F.min("first_at").alias("first_tomorrow"),
        )
    )
    submissions_with_day = submissions.withColumn("day", to_date("sent_at"))
    is_answered = expr("(last_today >= sent_at OR first_tomorrow <= deadline) IS TRUE")
    return join_aggregate(
        submissions_with_day, request_bounds, ["photo_id", "day"], "left"
    ).select(*submissions.columns, is_answered.alias("is_answered"))
