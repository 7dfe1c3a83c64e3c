"""Planning jobs have no unique correct output, so these tests check invariants."""

from collections import Counter, defaultdict

import pytest

from stowbook.operators import planning
from tests.helpers import query_duckdb_rows, assert_same_rows, make_catalog, make_df
from tests.model import ReferenceModel, read_ordered_calls


def assert_valid_and_complete(model, target_disk_ids, plan):
    """Apply the (photo ID, disk ID or None) pairs and check no unassigned photo can be placed."""

    def place_photo(photo_id, disk_id):
        return model.apply(
            {"op": "add_photo_to_disk", "photo_id": photo_id, "disk_id": disk_id}
        )

    for photo_id, disk_id in plan:
        if disk_id is not None:
            assert disk_id in target_disk_ids
            assert place_photo(photo_id, disk_id) == "OK"
    for photo_id in {photo_id for photo_id, disk_id in plan if disk_id is None}:
        assert all(
            place_photo(photo_id, disk_id) != "OK" for disk_id in target_disk_ids
        )


@pytest.mark.job("place_unplaced_photos")
def test_unplaced_photos_are_assigned_when_capacity_allows(run):
    model = ReferenceModel(run.source)
    unplaced_ids = model.photos.keys() - {photo_id for photo_id, _ in model.copies}
    assert sorted(row[:2] for row in run.rows) == [
        (photo_id, model.photos[photo_id]["photo_size"])
        for photo_id in sorted(unplaced_ids)
    ]
    assert_valid_and_complete(
        model, model.disks, [(r.photo_id, r.disk_id) for r in run.rows]
    )


@pytest.mark.job("evacuate_disks")
def test_evacuation_reassigns_copies_to_remaining_disks(run):
    model = ReferenceModel(run.source)
    evacuated_ids = {
        call["disk_id"] for call in read_ordered_calls(run.source, "delete_disk")
    }
    assert sorted(row[:2] for row in run.rows) == sorted(
        c for c in model.copies if c[1] in evacuated_ids
    )
    plan = [(row.photo_id, row.to_disk_id) for row in run.rows]
    assert_valid_and_complete(model, model.disks.keys() - evacuated_ids, plan)


@pytest.mark.job("rebalance_disks")
def test_rebalance_moves_are_feasible_and_reduce_cost(run):
    model = ReferenceModel(run.source)
    used_bytes = {
        disk_id: sum(model.sizes_on("photo", disk_id)) for disk_id in model.disks
    }
    max_bytes = {
        disk_id: 0.95 * (used_bytes[disk_id] + model.free_space(disk_id))
        for disk_id in used_bytes
    }
    cost_per_byte = {
        disk_id: disk["cost_per_byte"] for disk_id, disk in model.disks.items()
    }
    sources = {(move.photo_id, move.from_disk_id) for move in run.rows}
    targets = {(move.photo_id, move.to_disk_id) for move in run.rows}
    assert len(sources) == len(targets) == len(run.rows)
    assert sources <= model.copies and not targets & model.copies

    received_bytes = Counter()
    for move in run.rows:
        assert move.photo_size == model.photos[move.photo_id]["photo_size"]
        saving = move.photo_size * (
            cost_per_byte[move.from_disk_id] - cost_per_byte[move.to_disk_id]
        )
        assert move.saved_cost == saving
        if move.reason == "relief":
            assert used_bytes[move.from_disk_id] > max_bytes[move.from_disk_id]
        else:
            assert saving > 0
        received_bytes[move.to_disk_id] += move.photo_size
    assert all(
        used_bytes[disk_id] + size <= max_bytes[disk_id]
        for disk_id, size in received_bytes.items()
    )
    bytes_moved_for_savings = sum(
        move.photo_size for move in run.rows if move.reason == "saving"
    )
    assert bytes_moved_for_savings <= 0.05 * sum(used_bytes.values())
    assert received_bytes.total() <= 0.1 * sum(used_bytes.values())
    assert sum(move.saved_cost for move in run.rows) > 0


def test_rebalance_offloads_full_disks_to_costlier_disks_up_to_fill_limit(spark):
    # No move saves cost here, so offloading the full disks needs an extra cost budget.
    copies = [(photo_id, photo_id % 20 + 1) for photo_id in range(1, 201)]
    full_cheap_disks = [(disk_id, "", 1, 0, 1) for disk_id in range(1, 21)]
    catalog = make_catalog(
        spark,
        photos=[(photo_id, "", 10) for photo_id, _ in copies],
        disks=[*full_cheap_disks, (21, "", 1, 112, 5), (22, "", 1, 62, 7)],
        photo_on_disk=copies,
    )
    moves = planning.plan_rebalance(
        catalog, 0.9, 1, max_extra_cost=1000, bin_rows=20
    ).collect()
    relief_moves = [move for move in moves if move.reason == "relief"]
    assert sorted(move.from_disk_id for move in relief_moves) == list(range(1, 21))
    assert Counter(move.to_disk_id for move in relief_moves) == {21: 10, 22: 5, None: 5}


@pytest.mark.job("maintenance_rounds")
def test_each_disk_gets_earliest_conflict_free_round(run):
    conflicts = defaultdict(set)
    for disk_id, other_id in query_duckdb_rows(
        run.source, "SELECT disk_a, disk_b FROM conflicts"
    ):
        conflicts[disk_id].add(other_id)
    round_by_disk = {row.disk_id: row.round_no for row in run.rows}
    assert (
        len(run.rows) == len(round_by_disk)
        and round_by_disk.keys() == ReferenceModel(run.source).disks.keys()
    )
    for disk_id, n_conflicts, round_no in run.rows:
        blocked_rounds = {round_by_disk[other_id] for other_id in conflicts[disk_id]}
        assert n_conflicts == len(conflicts[disk_id])
        assert round_no == min(set(range(1, len(blocked_rounds) + 2)) - blocked_rounds)


def test_large_disk_is_shared_across_bins_without_duplicate_copies(scaled_out):
    catalog = make_catalog(
        scaled_out,
        photos=[(photo_id, "", 1) for photo_id in range(1, 101)],
        disks=[(disk_id, "", 1, 1000, 1) for disk_id in (1, 2, 3)],
        photo_on_disk=[
            (photo_id, disk_id) for photo_id in range(1, 101) for disk_id in (1, 2)
        ],
    )
    evacuated_df = make_df(scaled_out, "disk_id bigint", [(1,), (2,)])
    plan = planning.plan_evacuation(catalog, evacuated_df, bin_rows=30).collect()
    assert sorted(row.photo_id for row in plan if row.to_disk_id == 3) == list(
        range(1, 101)
    )
    assert sum(row.to_disk_id is None for row in plan) == 100


def test_placement_picks_cheapest_disk_with_capacity_including_exact_fit(spark):
    catalog = make_catalog(
        spark,
        photos=[(1, "", 10), (2, "", 4), (3, "", 21)],
        disks=[(1, "", 1, 20, 9), (2, "", 1, 10, 1)],
    )
    assert_same_rows(
        planning.plan_initial_placement(catalog), [(1, 10, 2), (2, 4, 1), (3, 21, None)]
    )
