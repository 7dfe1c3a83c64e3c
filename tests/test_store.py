"""Table store commits are atomic, so jobs can be chained, retried and resumed."""

import pytest
from pyspark.sql.functions import raise_error

from stowbook.calls import WRITE_OPS
from stowbook.changes import TableEdit
from stowbook.jobs import history, lifecycle, reads, reports, writes
from stowbook.jobs.workspace import RejectedBatchError
from stowbook.schema import CATALOG_TABLES
from stowbook.sources.store import MAX_REMOVAL_PARTS, TableStore
from tests.awkward import generate_edge_case_tables
from tests.helpers import assert_same_rows, make_df, collect_rows, write_tables
from tests.model import ReferenceModel, read_ordered_calls

ALL_TABLES = [spec.name for spec in CATALOG_TABLES]


def test_incremental_edits_accumulate_and_are_compacted(spark, tmp_path):
    store, expected = TableStore(spark, tmp_path), {}
    for step in range(MAX_REMOVAL_PARTS + 2):
        key, deleted_key = step % 4, (step + 2) % 5
        expected.pop(deleted_key, None)
        expected[key] = step
        added_df = make_df(spark, "key int, value int", [(key, step)])
        store.commit(
            {
                "pairs": TableEdit(
                    added_df,
                    removed=make_df(spark, "key int", [(key,), (deleted_key,)]),
                )
            }
        )
        assert_same_rows(TableStore(spark, tmp_path).read("pairs"), expected.items())
    assert (
        len({path.rsplit("/", 1)[0] for path in store.read("pairs").inputFiles()}) == 1
    )
    assert collect_rows(TableStore(spark, tmp_path, version=1).read("pairs")) == [
        (0, 0)
    ]


def test_failed_commit_is_not_visible_and_can_be_retried(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    store.commit({"a": spark.range(1), "b": spark.range(1)})
    failing_df = spark.range(2).filter(raise_error("stopped midway").isNull())
    with pytest.raises(Exception, match="stopped midway"):
        store.commit({"a": spark.range(2), "b": failing_df})

    reopened = TableStore(spark, tmp_path)
    assert (reopened.version, reopened.read("a").count()) == (1, 1)
    reopened.commit({"a": spark.range(2)})
    assert (reopened.read("a").count(), reopened.read("b").count()) == (2, 1)
    (orphaned_dir,) = reopened.outdated_folders()
    assert "/v000002-" in orphaned_dir
    assert not any(
        orphaned_dir.rsplit("/")[-1] in path for path in reopened.read("a").inputFiles()
    )


def test_second_concurrent_writer_fails(spark, tmp_path):
    first = TableStore(spark, tmp_path)
    second = TableStore(spark, tmp_path)
    first.commit({"a": spark.range(1)})
    with pytest.raises(FileExistsError):
        second.commit({"a": spark.range(2)})


def test_jobs_can_be_chained_in_place(spark, awkward, tmp_path):
    model = ReferenceModel(awkward)
    catalog_dir = str(tmp_path)
    lifecycle.load_catalog(spark, awkward, catalog_dir)
    jobs = {
        "add_photo": writes.add_photos,
        "add_photo_to_disk": writes.add_photos_to_disks,
        "delete_photo": writes.delete_photos,
        "add_disk": writes.add_disks,
        "delete_disk": writes.delete_disks,
    }
    for op, job in jobs.items():
        statuses = [
            (call["seq"], model.apply(call)) for call in read_ordered_calls(awkward, op)
        ]
        outcomes_df = job(spark, catalog_dir, output=catalog_dir, requests=awkward)
        assert_same_rows(outcomes_df.select("seq", "status"), statuses)
    model.assert_matches(TableStore(spark, catalog_dir), ALL_TABLES)


def test_in_place_write_to_unversioned_dir_drops_invalid_and_duplicate_links(
    spark, tmp_path
):
    catalog_dir = write_tables(
        tmp_path,
        disks=[(1, "", 1, 0, 1)],
        rams=[(1, "", 8), (2, "", 8)],
        ram_on_disk=[(1, 1), (1, 1), (9, 1), (None, 1)],
        write_calls=[{"seq": 1, "op": "add_ram_to_disk", "ram_id": 2, "disk_id": 1}],
    )
    writes.add_rams_to_disks(spark, catalog_dir, output=catalog_dir)
    assert_same_rows(
        TableStore(spark, catalog_dir).read("ram_on_disk"), [(1, 1), (2, 1)]
    )


def test_commit_call_log_resumes_and_skips_duplicate_batch(spark, awkward, tmp_path):
    early_calls = [
        call
        for call in generate_edge_case_tables(seed=1)["write_calls"]
        if call["seq"] < 1000
    ]
    early_log = write_tables(tmp_path / "early", write_calls=early_calls)
    output = str(tmp_path / "out")
    for requests in (early_log, awkward, early_log):
        history.commit_call_log(spark, awkward, output, requests, n_batches=1)

    model = ReferenceModel(awkward)
    store = TableStore(spark, output)
    for call in read_ordered_calls(awkward, *WRITE_OPS):
        model.apply(call)
    model.assert_matches(store, ALL_TABLES)
    assert store.version == 3


def test_separate_output_is_complete_catalog_with_declared_schema(spark, tmp_path):
    source = write_tables(
        tmp_path / "source",
        photos=[(1, "Sea", 5), (2, "Sea", 7)],
        disks=[(1, "", 1, 0, 3)],
        rams=[(1, "", 8)],
        photo_on_disk=[(1, 1), (2, 1)],
        ram_on_disk=[(1, 1), (1, 1), (9, 1)],
        write_calls=[(1, None, "delete_photo", 1), (2, None, "add_photo", 3, "Sky", 1)],
    )
    first_output = str(tmp_path / "first")
    second_output = str(tmp_path / "second")
    writes.delete_photos(spark, source, first_output)
    writes.add_photos(spark, first_output, second_output)
    assert_same_rows(
        reports.cost_for_description(spark, second_output), [("Sea", 21), ("Sky", 0)]
    )
    assert collect_rows(reports.total_ram(spark, second_output)) == [(1, 8)]
    for job in (reads.get_disks, reports.unused_records):
        assert job(spark, second_output).dtypes == job(spark, source).dtypes


def test_apply_call_log_is_idempotent(spark, tmp_path):
    placement_call = {"seq": 1, "op": "add_photo_to_disk", "photo_id": 1, "disk_id": 1}
    calls = [placement_call, (2, None, "add_photo", 1, "Sea", 1)]
    catalog_dir = write_tables(tmp_path, disks=[(1, "", 1, 9, 1)], write_calls=calls)
    statuses_df = history.apply_call_log(spark, catalog_dir, catalog_dir).select(
        "seq", "status"
    )
    assert_same_rows(statuses_df, [(1, "NOT_EXISTS"), (2, "OK")])
    assert history.apply_call_log(spark, catalog_dir, catalog_dir).isEmpty()
    assert TableStore(spark, catalog_dir).version == 1


def test_strict_batch_with_rejected_call_writes_nothing(spark, tmp_path):
    source = write_tables(tmp_path / "in", write_calls=[{"seq": 1, "op": "delete_ram"}])
    with pytest.raises(RejectedBatchError):
        history.apply_call_log(spark, source, str(tmp_path / "out"), strict=True)
    assert not (tmp_path / "out").exists()


@pytest.mark.job("import_raw_records", on=["sample"])
def test_import_is_idempotent(spark, run):
    rerun_df = writes.import_raw_records(
        spark, run.output.folder.location, requests=run.source
    )
    assert rerun_df.filter("status = 'OK'").isEmpty()


@pytest.mark.job("upsert_disks", on=["sample"])
def test_upsert_is_idempotent(spark, run):
    rerun_df = writes.upsert_disks(
        spark, run.output.folder.location, requests=run.source
    )
    assert_same_rows(rerun_df, [(*row[:-1], "unchanged") for row in run.rows])


@pytest.mark.job("refresh_description_costs", on=["sample"])
def test_cost_refresh_is_idempotent(spark, run):
    rerun_df = history.refresh_description_costs(
        spark, run.source, run.output.folder.location
    )
    assert_same_rows(rerun_df, run.rows)


def test_cost_refresh_includes_deletes_already_applied_to_catalog(spark, tmp_path):
    tables = {
        "photos": [(1, "Sea", 5)],
        "disks": [(1, "", 1, 0, 3)],
        "photo_on_disk": [(1, 1)],
    }
    catalog_dir = write_tables(tmp_path / "catalog", **tables)
    batch_dir = write_tables(
        tmp_path / "batch", write_calls=[(1, None, "delete_photo", 1)]
    )
    costs_dir = str(tmp_path / "costs")
    assert collect_rows(
        history.refresh_description_costs(spark, catalog_dir, costs_dir)
    ) == [("Sea", 15, 0, 15)]
    writes.delete_photos(spark, catalog_dir, output=catalog_dir, requests=batch_dir)
    refreshed_df = history.refresh_description_costs(
        spark, catalog_dir, costs_dir, requests=batch_dir
    )
    assert collect_rows(refreshed_df) == [("Sea", 15, 1, 0)]
