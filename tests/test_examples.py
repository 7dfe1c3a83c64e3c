"""Test operators on a small catalog with hand-computed expected results."""

import pytest
from pyspark.errors import ArithmeticException
from pyspark.sql.functions import col

from stowbook.calls import WRITE_OPS, filter_unique_calls
from stowbook.operators import closeness, conflicts, fitting, records, usage
from stowbook.operators.call_log import apply_calls
from stowbook.operators.users import apply_user_calls
from stowbook.schema import (
    APP_USERS,
    DISKS,
    PHOTO_ON_DISK,
    PHOTOS,
    RAMS,
    USER_CALLS,
    WRITE_CALLS,
)
from tests.helpers import assert_same_rows, make_catalog, make_df, collect_rows

MAX_INT = 2**31 - 1


@pytest.fixture(scope="module")
def catalog(spark):
    descriptions = ["Tree", "Tree", "Tree", "Sea", "Sea", "Sky", "Sea"]
    return make_catalog(
        spark,
        photos=zip(range(1, 8), descriptions, [10, 20, 0, 30, 5, 100, 15]),
        disks=[
            (1, "North", 10, 30, 2),
            (2, "South", 20, 30, 3),
            (3, "North", 5, 0, 1),
            (4, "South", 5, 12, 4),
            (5, "North", 5, 12, 1),
            (6, "South", 1, 4, 5),
        ],
        rams=[(1, "North", 8), (2, "North", 4), (3, "South", 16), (4, "South", 2)],
        photo_on_disk=[(1, 1), (2, 1), (3, 1), (1, 2), (4, 2), (1, 3), (2, 3), (5, 4)],
        ram_on_disk=[(1, 1), (2, 1), (2, 2), (3, 2)],
    )


def column(df, order_by, column_name):
    return [row[column_name] for row in df.orderBy(order_by).collect()]


def to_lists_by_key(df):
    """Group (key, position, item) rows into a list of items per key, ordered by position."""
    items_by_key = {}
    for key, _, item in sorted(collect_rows(df)):
        items_by_key.setdefault(key, []).append(item)
    return items_by_key


@pytest.mark.parametrize(
    "spec, fields, repeated_id",
    [
        (DISKS, ("North", 10, 10, 10), 1),
        (RAMS, ("North", 10), 3),
        (PHOTOS, ("Tree", 10), 3),
    ],
    ids=["disk", "ram", "photo"],
)
def test_insert_rejects_duplicate_id(spark, spec, fields, repeated_id):
    rows = [
        {"seq": seq, **dict(zip(spec.columns, (record_id, *fields)))}
        for seq, record_id in enumerate([1, 2, 3, repeated_id])
    ]
    change = records.insert_rows(
        make_catalog(spark), spec, make_df(spark, WRITE_CALLS.schema, rows)
    )
    assert column(change.outcomes, "seq", "status") == [
        "OK",
        "OK",
        "OK",
        "ALREADY_EXISTS",
    ]


def test_rolled_back_delete_reports_ok_and_keeps_row(spark):
    calls = [
        (1, "add_user", 1, "first"),
        (2, "add_user", 2, "second"),
        (3, "add_user", 2, "second"),
        (4, "delete_user", 1),
        (5, "delete_user", 2, None, False),
    ]
    users_df = make_df(spark, APP_USERS.schema, [])
    change = apply_user_calls(users_df, make_df(spark, USER_CALLS.schema, calls))
    assert column(change.outcomes, "seq", "status") == [
        "OK",
        "OK",
        "ALREADY_EXISTS",
        "OK",
        "OK",
    ]
    assert collect_rows(change.edits["app_users"].apply_to(users_df)) == [
        (2, "second", 2)
    ]


def test_reused_id_has_no_links_and_free_space_reflects_current_size(spark, catalog):
    link_key = {"photo_id": 1, "disk_id": 3}
    steps = [
        ({"op": "add_photo_to_disk", **link_key}, "ALREADY_EXISTS"),
        ({"op": "add_photo_to_disk", "photo_id": 5, "disk_id": 3}, "BAD_PARAMS"),
        ({"op": "delete_photo", "photo_id": 1}, "OK"),
        ({"op": "add_photo_to_disk", **link_key}, "NOT_EXISTS"),
        ({"op": "add_photo", "photo_id": 1, "description": "", "photo_size": 4}, "OK"),
        ({"op": "remove_photo_from_disk", **link_key}, "NOT_EXISTS"),
        ({"op": "add_photo_to_disk", **link_key}, "OK"),
        ({"op": "add_photo_to_disk", "photo_id": 5, "disk_id": 3}, "OK"),
    ]
    calls_df = make_df(
        spark,
        WRITE_CALLS.schema,
        [{"seq": n, **step[0]} for n, step in enumerate(steps)],
    )
    change = apply_calls(catalog, filter_unique_calls(calls_df, *WRITE_OPS))
    updated_catalog = catalog.after(change.edits)
    assert column(change.outcomes, "seq", "status") == [status for _, status in steps]
    assert column(updated_catalog.disks, "disk_id", "free_space") == [
        40,
        40,
        1,
        12,
        12,
        4,
    ]
    assert collect_rows(
        updated_catalog.table(PHOTO_ON_DISK).filter("photo_id = 1")
    ) == [(1, 3)]


def test_orphan_link_is_not_restored_by_later_insert(spark):
    catalog = make_catalog(
        spark,
        disks=[(1, "", 1, 9, 1), (2, "", 1, 9, 1)],
        photo_on_disk=[(5, 1), (5, 2)],
    )
    calls = [
        {
            "seq": 1,
            "op": "add_photo",
            "photo_id": 5,
            "description": "",
            "photo_size": 4,
        },
        {"seq": 2, "op": "add_photo_to_disk", "photo_id": 5, "disk_id": 1},
        {"seq": 3, "op": "delete_disk", "disk_id": 1},
    ]
    change = apply_calls(
        catalog,
        filter_unique_calls(make_df(spark, WRITE_CALLS.schema, calls), *WRITE_OPS),
    )
    assert column(change.outcomes, "seq", "status") == ["OK", "OK", "OK"]
    assert catalog.after(change.edits).table(PHOTO_ON_DISK).isEmpty()


def test_metrics_per_disk(catalog):
    assert column(usage.photos_per_disk(catalog), "disk_id", "avg_size") == [
        10,
        20,
        15,
        5,
        0,
        0,
    ]
    ram_usage_df = usage.ram_per_disk(catalog)
    assert column(ram_usage_df, "disk_id", "total_ram") == [12, 20, 0, 0, 0, 0]
    assert column(ram_usage_df.filter(~col("is_exclusive")), "disk_id", "disk_id") == [
        2
    ]


def test_metrics_per_description(catalog):
    assert_same_rows(
        usage.cost_per_description(catalog), [("Tree", 120), ("Sea", 110), ("Sky", 0)]
    )
    assert_same_rows(
        usage.max_disk_count_per_description(catalog),
        [("Tree", 3), ("Sea", 1), ("Sky", 0)],
    )


def test_disk_rankings(catalog):
    assert column(usage.top_disks_by_stored_size(catalog, 5), "pos", "disk_id") == [
        2,
        1,
        3,
        4,
    ]
    assert column(fitting.top_disks_by_fit_count(catalog, 5), "pos", "disk_id") == [
        2,
        1,
        4,
        5,
        3,
    ]
    assert column(conflicts.find_conflicting_disks(catalog), "disk_id", "disk_id") == [
        1,
        2,
        3,
    ]


def test_fitting_photos(catalog):
    large_disk_photos = [7, 5, 4, 3, 2]
    small_disk_photos = [5, 3, 1]
    expected_by_space = {
        1: large_disk_photos,
        2: large_disk_photos,
        3: [3],
        4: small_disk_photos,
        5: small_disk_photos,
        6: [3],
    }
    expected_by_ram = {1: [1, 3, 5], 2: [1, 2, 3, 5, 7], 3: [3], 4: [3], 5: [3], 6: [3]}
    assert to_lists_by_key(fitting.photos_fitting(catalog, 5)) == expected_by_space
    assert (
        to_lists_by_key(fitting.photos_fitting_with_ram(catalog, 5)) == expected_by_ram
    )


def test_close_photos(catalog):
    expected_linked = {1: [2], 2: [1, 3], 3: [1, 2], 4: [1]}
    expected_unlinked = {6: [1, 2, 3, 4, 5, 7], 7: [1, 2, 3, 4, 5, 6]}
    assert (
        to_lists_by_key(closeness.lowest_close_photos(catalog, 10))
        == expected_linked | expected_unlinked
    )


def test_cost_raises_on_int64_overflow(spark):
    catalog = make_catalog(
        spark,
        photos=[(1, "", MAX_INT)],
        disks=[(disk_id, "", 1, 0, MAX_INT) for disk_id in (1, 2, 3)],
        photo_on_disk=[(1, 1), (1, 2), (1, 3)],
    )
    with pytest.raises(ArithmeticException):
        usage.cost_per_description(catalog).collect()
