"""Session replay returns the same point-in-time query results as sequential execution."""

import random
from collections import Counter, deque

import pytest

from stowbook.calls import WRITE_OPS
from stowbook.jobs.reads import replay_session
from stowbook.plans.thresholds import join_top_k_within_bounds
from stowbook.plans.timeline import Timeline, compress_timeline
from tests.helpers import assert_same_rows, make_df, read_table, write_tables
from tests.model import FIELDS, ReferenceModel, read_ordered_calls


def close_photos(model, photo_id):
    disk_ids = {disk for photo, disk in model.copies if photo == photo_id}
    shared_counts = Counter(photo for photo, disk in model.copies if disk in disk_ids)
    other_ids = model.photos.keys() - {photo_id} if photo_id in model.photos else ()
    return sorted(
        other_id
        for other_id in other_ids
        if 2 * shared_counts[other_id] >= len(disk_ids)
    )[:10]


def expected_answer(model, query):
    """Return the expected non-null result columns for a read call."""
    disk_id = query["disk_id"]
    disk = model.disks.get(disk_id)

    def get_fitting_photo_ids(*limits):
        max_size = min([disk["free_space"], *limits]) if disk else -1
        return sorted(
            i for i, photo in model.photos.items() if photo["photo_size"] <= max_size
        )

    def get_matching_copies():
        copies = [(model.photos[p], model.disks[d]) for p, d in model.copies]
        return [
            copy for copy in copies if copy[0]["description"] == query["description"]
        ]

    match query["op"]:
        case "get_photo" | "get_disk" | "get_ram" as op:
            entity = op.removeprefix("get_")
            record = model.records[entity].get(query[f"{entity}_id"])
            return {"is_found": bool(record)} | {
                f: record[f] for f in FIELDS[entity][1:] if record
            }
        case "average_photo_size":
            sizes = model.sizes_on("photo", disk_id)
            return {
                "mean_answer": pytest.approx(sum(sizes) / max(len(sizes), 1), rel=1e-9)
            }
        case "total_ram":
            return {"sum_answer": sum(model.sizes_on("ram", disk_id))}
        case "company_exclusive":
            rams = [
                model.records["ram"][i] for i, d in model.links["ram"] if d == disk_id
            ]
            return {
                "flag_answer": bool(disk)
                and {r["company"] for r in rams} <= {disk["company"]}
            }
        case "cost_for_description":
            return {
                "sum_answer": sum(
                    p["photo_size"] * d["cost_per_byte"]
                    for p, d in get_matching_copies()
                )
            }
        case "disk_with_at_least" if (query["num"] or 0) >= 1:
            counts_by_disk = Counter(d["disk_id"] for _, d in get_matching_copies())
            return {
                "flag_answer": max(counts_by_disk.values(), default=0) >= query["num"]
            }
        case "photos_fitting_disk":
            return {"list_answer": get_fitting_photo_ids()[::-1][:5]}
        case "photos_fitting_disk_and_ram":
            return {
                "list_answer": get_fitting_photo_ids(
                    sum(model.sizes_on("ram", disk_id))
                )[:5]
            }
        case "close_photos":
            return {"list_answer": close_photos(model, query["photo_id"])}
    return {}


@pytest.mark.job("replay_session")
def test_queries_read_state_as_of_seen_seq(run):
    model = ReferenceModel(run.source)
    pending_writes = deque(read_ordered_calls(run.source, *WRITE_OPS))
    expected = {}

    def get_seen_seq(query):
        return float("-inf") if query["seen_seq"] is None else query["seen_seq"]

    for query in sorted(read_table(run.source, "read_calls"), key=get_seen_seq):
        while pending_writes and pending_writes[0]["seq"] <= get_seen_seq(query):
            model.apply(pending_writes.popleft())
        expected[query["call_id"]] = expected_answer(model, query)

    assert sorted(row.call_id for row in run.rows) == sorted(expected)
    for row in run.rows:
        actual = {name: row[name] for name in run.columns[3:] if row[name] is not None}
        assert actual == expected[row.call_id], row


@pytest.mark.parametrize("last", [0, 7, 8])
def test_point_matches_each_containing_interval_once(spark, last):
    endpoints = [None, *range(last + 1)]
    points = range(last + 1)
    intervals = list(
        enumerate((since, until) for since in endpoints for until in endpoints)
    )
    matches_df = Timeline(last).matches(
        make_df(spark, "moment bigint", [(point,) for point in points]),
        make_df(
            spark,
            "span int, since bigint, until bigint",
            [(i, *interval) for i, interval in intervals],
        ),
        [],
    )
    expected = [
        (point, i)
        for i, (since, until) in intervals
        for point in points
        if (since is None or since <= point) and (until is None or point < until)
    ]
    assert_same_rows(matches_df, expected)


def test_queries_are_not_cross_joined_with_placements_on_hot_disk(watched, tmp_path):
    (session, materialized), queried_ids, added_ids = (
        watched,
        range(1, 101),
        range(101, 501),
    )
    # Each pair of queried photos shares two dedicated disks, and all photos share disk 1.
    paired_id = {photo: photo + 1 if photo % 2 else photo - 1 for photo in queried_ids}
    source = write_tables(
        tmp_path,
        photos=[(photo, "", 0) for photo in [*queried_ids, *added_ids]],
        disks=[(disk, "", 1, 0, 1) for disk in range(1, 102)],
        photo_on_disk=[
            (p, disk) for p in queried_ids for disk in (1, p + 1, paired_id[p] + 1)
        ],
        write_calls=[
            dict(seq=p, op="add_photo_to_disk", photo_id=p, disk_id=1)
            for p in added_ids
        ],
        read_calls=[
            dict(call_id=p, op="close_photos", photo_id=p, seen_seq=500)
            for p in queried_ids
        ],
    )
    result_df = replay_session(session, source).select("call_id", "list_answer")
    assert_same_rows(result_df, [(photo, [paired_id[photo]]) for photo in queried_ids])
    assert max(map(len, materialized)) < len(queried_ids) * len(added_ids) / 10


def test_compress_timeline_preserves_interval_containment(scaled_out):
    endpoints = [None, -(2**63), -5, 0, 3, 9, 2**63 - 1]
    intervals = [
        (key, since, until)
        for key in range(9)
        for since in endpoints
        for until in endpoints
    ]
    intervals = [(i, *interval) for i, interval in enumerate(intervals)]
    rng = random.Random(4)
    points = [(i, key, rng.choice(endpoints)) for key in range(9) for i in range(key)]
    timeline, *compressed_dfs = compress_timeline(
        make_df(scaled_out, "call_id int, key int, moment bigint", points),
        make_df(scaled_out, "span int, key int, since bigint, until bigint", intervals),
        ["key"],
    )

    def is_at_or_before(endpoint, point):
        return None not in (endpoint, point) and endpoint <= point

    expected = [
        (call_id, interval_id)
        for call_id, key, point in points
        for interval_id, interval_key, since, until in intervals
        if key == interval_key and (since is None or is_at_or_before(since, point))
        if not is_at_or_before(until, point)
    ]
    assert_same_rows(
        timeline.matches(*compressed_dfs, ["key"]).select("call_id", "span"), expected
    )


def test_join_top_k_handles_groups_with_few_and_many_candidates(spark):
    rng = random.Random(5)
    items = [(0, weight, -weight) for weight in range(600)]
    items += [(rng.randrange(1, 9), rng.randrange(600), score) for score in range(900)]
    bounds = [(group, bound) for group in range(10) for bound in (-1, 1, 30, 700)]
    top_k_df = join_top_k_within_bounds(
        make_df(spark, "node int, weight int, score bigint", items),
        make_df(spark, "node int, bound int", bounds),
        3,
        ["node"],
    )
    expected = [
        (group, bound, score)
        for group, bound in bounds
        for score in sorted(
            s for g, weight, s in items if g == group and weight <= bound
        )[:3]
    ]
    assert_same_rows(top_k_df, expected)
