"""Suggestions are stored as arrays, and photos on many disks match an unpartitioned ranking."""

import random
from collections import Counter

from stowbook.jobs.estimates import suggest_disks
from stowbook.models import next_disks
from tests.helpers import assert_same_rows, make_catalog, write_tables


def test_suggestions_are_evaluated_in_one_row_per_photo(watched, tmp_path):
    (session, saved), photo_ids = watched, range(1, 201)
    source = write_tables(
        tmp_path,
        photos=[(photo, "", 0) for photo in photo_ids],
        disks=[(disk, "", 1, 0, 1) for disk in range(1, 6)],
        photo_on_disk=[(photo, 1) for photo in photo_ids],
        write_calls=[dict(seq=1, op="add_photo_to_disk", photo_id=9, disk_id=3)] * 2,
    )
    expected = [
        (p, pos, pos + 1, (p, pos) == (9, 2)) for p in photo_ids for pos in (1, 2, 3)
    ]
    assert_same_rows(suggest_disks(session, source), expected)
    assert max(map(len, saved)) == len(photo_ids)


def test_disk_sets_spanning_pages_and_partitions_get_top_ranked_disks(spark):
    rng, disks = random.Random(7), range(1, 101)
    disk_sets = {
        p: set(rng.sample(disks, n))
        for p, n in enumerate([2, 5, 31, 70, 98, 100] * 3, 1)
    }
    n_photos = Counter(disk for ids in disk_sets.values() for disk in ids)
    pair_counts = Counter()
    for ids in disk_sets.values():
        anchor = min(ids, key=lambda disk: (n_photos[disk], disk))
        pair_counts.update(
            pair for d in ids - {anchor} for pair in [(anchor, d), (d, anchor)]
        )

    def rank(current_disks, seed_disks):
        def sort_key(disk):
            scores = [
                pair_counts[s, disk] / (n_photos[s] + next_disks.SMOOTHING)
                for s in seed_disks
            ]
            return -(max(scores, default=0) + n_photos[disk] / len(disk_sets)), disk

        return sorted(set(disks) - current_disks, key=sort_key)[:3]

    catalog = make_catalog(
        spark,
        photos=[(photo, "", 0) for photo in disk_sets],
        disks=[(disk, "", 1, 0, 1) for disk in disks],
        photo_on_disk=[
            (photo, disk) for photo, ids in disk_sets.items() for disk in ids
        ],
    )
    expected = [
        (p, rank(ids, ids), rank(ids, []))
        for p, ids in disk_sets.items()
        if len(ids) < 100
    ]
    assert_same_rows(next_disks.recommend_disks(catalog, 3), expected)
