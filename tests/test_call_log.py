"""Test that applying a call log avoids unnecessary shuffles and materialization."""

from datetime import date, datetime

from stowbook.calls import WRITE_OPS, filter_calls
from stowbook.changes import TableEdit
from stowbook.operators import call_log
from stowbook.operators.daily_usage import usage_by_day
from stowbook.schema import PHOTO_ON_DISK, WRITE_CALLS
from tests.helpers import assert_same_rows, make_catalog, make_df


def test_log_with_duplicate_calls_is_applied_without_materializing_descriptions(
    watched,
):
    session, saved_tables = watched
    catalog = make_catalog(
        session,
        photos=[(1, "old", 4)],
        disks=[(1, "maker", 1, 1, 1)],
        photo_on_disk=[(1, 1)] * 2,
    )
    calls = [
        dict(seq=1, op="add_photo_to_disk", photo_id=1, disk_id=1),
        dict(seq=2, op="delete_photo", photo_id=1),
        dict(seq=3, op="add_photo_to_disk", photo_id=1, disk_id=1),
        dict(seq=4, op="add_photo", photo_id=1, description="new", photo_size=5),
        dict(seq=5, op="add_photo_to_disk", photo_id=1, disk_id=1),
    ]
    calls_df = filter_calls(make_df(session, WRITE_CALLS.schema, calls * 2), *WRITE_OPS)
    change = call_log.apply_calls(catalog, calls_df)
    expected_statuses = ["ALREADY_EXISTS", "OK", "NOT_EXISTS", "OK", "OK"]
    assert_same_rows(
        change.outcomes.select("seq", "status"), list(enumerate(expected_statuses, 1))
    )
    updated_catalog = catalog.after(change.edits)
    assert_same_rows(
        updated_catalog.copies.select("description", "free_space"), [("new", 0)]
    )
    assert saved_tables and not [
        table for table in saved_tables if "description" in table.column_names
    ]


def test_prefilter_keeps_referenced_rows_with_few_false_positives(spark):
    photo_ids = range(1, 3001)
    referenced_ids = range(10, 3001, 10)
    catalog = make_catalog(
        spark,
        photos=[(p, "", 1) for p in photo_ids],
        photo_on_disk=[(p, 1) for p in photo_ids],
    )
    calls = [
        dict(seq=photo_id, op="delete_photo", photo_id=photo_id)
        for photo_id in referenced_ids
    ]
    calls_df = make_df(spark, WRITE_CALLS.schema, calls).selectExpr(
        "*", "NULL AS violation"
    )
    for filtered_df in call_log._prefilter_stored_rows(catalog, calls_df):
        retained_ids = {row.record_id for row in filtered_df.collect()}
        assert (
            retained_ids >= set(referenced_ids)
            and len(retained_ids) < len(photo_ids) / 3
        )


def test_link_validation_shuffles_only_for_its_two_joins(scaled_out, capsys):
    catalog = make_catalog(
        scaled_out,
        photos=[(1, "", 1)],
        disks=[(1, "", 1, 1, 1)],
        photo_on_disk=[(1, 1), (1, 1), (1, 2), (2, 1), (None, 1)],
    )
    links_df = catalog.table(PHOTO_ON_DISK)
    links_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 4
    assert_same_rows(links_df, [(1, 1)])


def test_upsert_computes_net_diff_with_single_semi_join(scaled_out, capsys):
    schema = "id int, name string"
    target_df = make_df(scaled_out, schema, [(1, None), (2, "b"), (2, "b"), (3, "c")])
    edit = TableEdit.upsert(make_df(scaled_out, schema, [(1, None), (2, "B")]), ["id"])
    diff_df = edit.difference(target_df)
    diff_df.explain()
    assert capsys.readouterr().out.count("LeftSemi") == 1
    assert_same_rows(diff_df, [(2, "b", "removed")] * 2 + [(2, "B", "added")])


def test_unchanged_days_are_forward_filled_after_running_totals(spark, capsys):
    catalog = make_catalog(spark, photos=[(1, "", 4)], disks=[(1, "", 1, 10, 2)])
    calls = [
        dict(seq=day, op="ping", sent_at=datetime(2024, 3, day)) for day in range(1, 7)
    ]
    calls[2] |= dict(op="add_photo_to_disk", photo_id=1, disk_id=1)
    calls[5] |= dict(op="delete_disk", disk_id=1)
    daily_usage_df = usage_by_day(catalog, make_df(spark, WRITE_CALLS.schema, calls))
    daily_usage_df.explain()
    plan = capsys.readouterr().out
    assert plan.index("Generate explode(sequence") < plan.index("Window")
    states = [(1, 10, 0, 0, 0)] * 2 + [(1, 6, 1, 4, 8)] * 3
    assert_same_rows(
        daily_usage_df,
        [(date(2024, 3, day), *state) for day, state in enumerate(states, 1)],
    )
