"""Point-in-time queries: answer each read call from the catalog state that its caller saw.

Calls are not replayed one by one. The write log is resolved once into versioned rows with validity
intervals, and each query is joined to the intervals that contain its ``moment``.
"""

from __future__ import annotations

import sys
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    isnotnull,
    isnull,
    least,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from stowbook.catalog import Catalog
from stowbook.functions.measures import copy_cost
from stowbook.operators.questions import DISK_VALUE_OPS, LIST_OPS
from stowbook.operators.versions import CatalogHistory, build_catalog_history
from stowbook.plans.combine import join_aggregate, bloom_filter_by_keys, union_by_name
from stowbook.plans.ordered import preceding
from stowbook.plans.overlap import find_lowest_matches
from stowbook.plans.ranking import top_k_per_group, explode_positions
from stowbook.plans.scratch import materialize, materialize_all, run_concurrently
from stowbook.plans.sizing import shuffle_partitions
from stowbook.plans.thresholds import clamp_bound, join_top_k_within_bounds
from stowbook.plans.timeline import (
    join_as_of,
    is_unbounded_span,
    compress_timeline,
    sum_spans_at_points,
)
from stowbook.schema import PHOTOS, RAMS, TableSpec

LOOKUP_OPS = ("get_photo", "get_disk", "get_ram")
FITTING_OPS = ("photos_fitting_disk", "photos_fitting_disk_and_ram")
DISK_FIELDS = ["company", "speed", "free_space", "cost_per_byte"]


def answer_queries_as_of(
    catalog: Catalog, calls: DataFrame, queries: DataFrame, n_fitting: int, n_close: int
) -> DataFrame:
    """Return one row per query, evaluated after applying all ``calls`` up to its ``seen_seq``.

    If ``seen_seq`` is null, no calls are applied.

    A lookup populates ``is_found`` and its record's fields. Other queries populate ``mean_answer``,
    ``sum_answer``, ``flag_answer`` or ``list_answer``, where an unknown or null key gives 0, false
    or an empty list. A ``num`` that is null or below 1, or an unknown operation, gives only nulls.
    """
    as_of_queries = materialize(queries.withColumn("moment", col("seen_seq")))
    history = build_catalog_history(catalog, calls)
    handlers = [
        partial(_answer_disk_queries, n_fitting=n_fitting),
        partial(_close_photos, k=n_close),
        _count_disks_with_at_least,
        _answer_lookup_and_cost_queries,
    ]
    answers = run_concurrently(
        as_of_queries.sparkSession,
        lambda handler: materialize(handler(history, as_of_queries)),
        handlers,
    )
    has_flag = _is_op("company_exclusive") | (
        _is_op("disk_with_at_least") & (col("num") >= 1)
    )

    def coalesce_when(name: str, condition: Column, default: Column) -> Column:
        return when(condition, coalesce(name, default)).alias(name)

    return (
        as_of_queries.select("call_id", "op", "seen_seq", "num")
        .join(union_by_name(answers), "call_id", "left")
        .select(
            "call_id",
            "op",
            "seen_seq",
            coalesce_when("is_found", _is_op(*LOOKUP_OPS), lit(False)),
            "description",
            "photo_size",
            *DISK_FIELDS,
            "ram_size",
            coalesce_when("mean_answer", _is_op("average_photo_size"), lit(0.0)),
            coalesce_when(
                "sum_answer", _is_op("total_ram", "cost_for_description"), lit(0)
            ),
            coalesce_when("flag_answer", has_flag, lit(False)),
            coalesce_when("list_answer", _is_op(*LIST_OPS), array()),
        )
    )


def _is_op(*ops: str) -> Column:
    return col("op").isin(*ops)


def _select_queries(asked: DataFrame, op: str, *arg_columns: str) -> DataFrame:
    return asked.filter(_is_op(op)).select("call_id", "moment", *arg_columns)


def _answer_lookup_and_cost_queries(
    past: CatalogHistory, asked: DataFrame
) -> DataFrame:
    def look_up_as_of(op: str, spec: TableSpec, records: DataFrame) -> DataFrame:
        queries = _select_queries(asked, op, *spec.key)
        matched = join_as_of(
            queries, bloom_filter_by_keys(records, queries, spec.key), spec.key
        )
        return matched.drop(*spec.key).withColumn("is_found", lit(True))

    cost_queries = _select_queries(asked, "cost_for_description", "description")
    key = ["description"]
    copies = bloom_filter_by_keys(past.copies, cost_queries, key)
    costs = sum_spans_at_points(cost_queries, copies, key, {"sum_answer": copy_cost()})
    lookups = [
        look_up_as_of("get_photo", PHOTOS, past.photos),
        look_up_as_of("get_ram", RAMS, past.rams),
    ]
    return union_by_name([*lookups, costs.drop("description")]).drop("moment")


def _answer_disk_queries(
    past: CatalogHistory, asked: DataFrame, n_fitting: int
) -> DataFrame:
    """Answer every disk query whose disk exists as of the query's ``moment``."""
    asked = asked.filter(_is_op("get_disk", *DISK_VALUE_OPS, *FITTING_OPS))
    asked = asked.select("call_id", "op", "moment", "disk_id")
    key = ["disk_id"]
    contents = [
        past.copies.select("disk_id", "since", "until", "photo_size"),
        past.attachments.withColumn(
            "is_foreign", col("company") != col("disk_company")
        ),
    ]
    measures = {
        "n_photos": isnotnull("photo_size").cast("int"),
        "stored_size": col("photo_size"),
        "total_ram": col("ram_size"),
        "n_foreign": col("is_foreign").cast("int"),
    }
    states = join_as_of(asked, materialize(_with_capacity(past)), key)
    states = sum_spans_at_points(states, union_by_name(contents), key, measures)
    states = materialize(
        states.withColumn("free_space", col("capacity") - col("stored_size"))
    )

    lookups = states.filter(_is_op("get_disk")).select("call_id", *DISK_FIELDS)
    scalar_answers = states.filter(_is_op(*DISK_VALUE_OPS)).selectExpr(
        "call_id",
        "try_divide(stored_size, n_photos) AS mean_answer",
        "total_ram AS sum_answer",
        "n_foreign = 0 AS flag_answer",
    )
    list_answers = _fitting_photos(
        past.photos, states.filter(_is_op(*FITTING_OPS)), n_fitting
    )
    return union_by_name(
        [lookups.withColumn("is_found", lit(True)), scalar_answers, list_answers]
    )


def _with_capacity(past: CatalogHistory) -> DataFrame:
    """Return the disk versions with ``capacity``, the free space that they would have if empty."""
    initial_copies = past.copies.filter("since IS NULL")
    used_space = initial_copies.groupBy("disk_id").agg(
        F.sum("photo_size").alias("taken")
    )
    initial_used_space = coalesce(when(isnull("since"), col("taken")), lit(0))
    return (
        join_aggregate(past.disks, used_space, "disk_id", "left")
        .withColumn("capacity", col("free_space") + initial_used_space)
        .drop("free_space", "taken")
    )


def _fitting_photos(photos: DataFrame, disk_states: DataFrame, k: int) -> DataFrame:
    """Merge the top ``k`` fitting photos from each timeline node covering a query's ``moment``."""
    ignores_ram = _is_op("photos_fitting_disk")
    sign = when(ignores_ram, -1).otherwise(1).alias("sign")
    max_size = least("free_space", when(~ignores_ram, col("total_ram")))
    timeline, bounds, photos = compress_timeline(
        disk_states.select("call_id", sign, "moment", clamp_bound(max_size)),
        photos.selectExpr("photo_id", "photo_size AS weight", "since", "until"),
        [],
    )
    # Sorting by time colocates each node's photos, so most are pruned before the top-k shuffle.
    changed_at = coalesce("since", "until")
    changed_photos = (
        materialize(photos.filter(~is_unbounded_span()))
        .repartitionByRange(
            shuffle_partitions(photos.sparkSession), changed_at, "photo_id"
        )
        .sortWithinPartitions(changed_at)
    )
    candidates = (
        timeline.tiles(
            union_by_name([photos.filter(is_unbounded_span()), changed_photos])
        )
        .withColumn("sign", explode(lit([-1, 1])))
        .selectExpr("node", "sign", "weight", "photo_id * sign AS score")
    )
    top_scores = F.slice(sort_array(collect_list("score")), 1, k)
    return (
        join_top_k_within_bounds(
            candidates, timeline.paths(bounds), k, ["node", "sign"]
        )
        .groupBy("call_id")
        .agg(transform(top_scores, lambda score: F.abs(score)).alias("list_answer"))
    )


def _count_disks_with_at_least(past: CatalogHistory, asked: DataFrame) -> DataFrame:
    """Flag the queries for which some disk holds at least ``num`` photos with the description.

    Qualifying disks are counted from the points where a disk's running count crosses ``num``.
    """
    asked = _select_queries(asked, "disk_with_at_least", "description", "num")
    copies = bloom_filter_by_keys(past.copies, asked, ["description"])
    group_key = ["description", "disk_id"]
    additions = copies.selectExpr(*group_key, "since", "1 AS step")
    removals = copies.dropna(subset="until").selectExpr(
        *group_key, "until AS since", "-1 AS step"
    )
    deltas = (
        union_by_name([additions, removals])
        .groupBy(*group_key, "since")
        .agg(F.sum("step").alias("step"))
    )
    deltas = preceding(
        materialize(deltas), group_key, ["since"], totals={"before": col("step")}
    )
    crossings = explode_positions(deltas, F.abs("step")).selectExpr(
        "description",
        "least(before, before + step) + pos AS num",
        "if(step > 0, 1, -1) AS direction",
        "since",
        "CAST(NULL AS bigint) AS until",
    )
    counts = sum_spans_at_points(
        asked, crossings, ["description", "num"], {"n_disks": col("direction")}
    )
    return counts.selectExpr("call_id", "n_disks > 0 AS flag_answer")


def _close_photos(past: CatalogHistory, asked: DataFrame, k: int) -> DataFrame:
    """Answer ``close_photos`` queries with a set overlap search on (disk, timeline node) pairs.

    A query's set pairs each of its photo's disks with every node covering its ``moment``. Another
    photo then shares exactly one member with it for each of those disks that it is on at that time.
    """
    asked = _select_queries(asked, "close_photos", "photo_id", "seen_seq")
    key = ["photo_id"]
    photos = past.photos.select("photo_id", "since", "until")
    copies = past.copies.select("photo_id", "disk_id", "since", "until")
    timeline, points, query_copies = compress_timeline(
        asked, bloom_filter_by_keys(copies, asked, key), key
    )
    asked, query_disks = materialize_all(
        join_as_of(asked, bloom_filter_by_keys(photos, asked, key), key),
        timeline.matches(points, query_copies, key).selectExpr(
            "call_id", "seen_seq AS moment", "disk_id"
        ),
    )
    min_overlaps = query_disks.groupBy("call_id").agg(
        expr("(count(*) + 1) div 2").alias("need")
    )
    member = struct("disk_id", "node")
    disk_copies = bloom_filter_by_keys(copies, query_disks, ["disk_id"])
    timeline, points, disk_copies = compress_timeline(
        query_disks, disk_copies, ["disk_id"]
    )
    query_sets = timeline.paths(join_aggregate(points, min_overlaps, "call_id")).select(
        col("call_id").alias("set_id"), member.alias("member"), "need"
    )
    candidate_sets = timeline.tiles(disk_copies).select(
        col("photo_id").alias("set_id"), member.alias("member")
    )
    candidate_sets = materialize(candidate_sets).withColumn(
        "set_size", lit(sys.maxsize)
    )

    # Fetch k + 1 matches, since a photo is excluded from its own result.
    matches = find_lowest_matches(
        query_sets, candidate_sets, k + 1, "disk_id"
    ).withColumnRenamed("set_id", "call_id")
    diskless_queries = asked.join(min_overlaps, "call_id", "left_anti").select(
        "call_id", "moment"
    )
    close_photos = union_by_name(
        [matches, _lowest_id_photos(diskless_queries, photos, k + 1)]
    )
    return (
        top_k_per_group(close_photos, ["call_id"], ["other_id"], k + 1)
        .join(asked, "call_id")
        .filter("other_id != photo_id")
        .groupBy("call_id")
        .agg(F.slice(sort_array(collect_list("other_id")), 1, k).alias("list_answer"))
    )


def _lowest_id_photos(asked: DataFrame, photos: DataFrame, k: int) -> DataFrame:
    """Return a superset of the ``k`` lowest photo ids (``other_id``) as of each query."""
    unchanged_photos = photos.filter(is_unbounded_span()).orderBy("photo_id").limit(k)
    n_unchanged, max_id = unchanged_photos.agg(count("*"), F.max("photo_id")).first()
    if n_unchanged == k:
        photos = photos.filter(col("photo_id") <= max_id)
    timeline, asked, photos = compress_timeline(asked, photos, [])
    candidates = timeline.tiles(photos.withColumnRenamed("photo_id", "other_id"))
    lowest_per_node = top_k_per_group(candidates, ["node"], ["other_id"], k)
    return join_aggregate(timeline.paths(asked), lowest_per_node, "node").select(
        "call_id", "other_id"
    )
