"""Streaming jobs tolerate failures around commits and records redelivered in later batches."""

import time
from collections import Counter
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from stowbook.calls import PLACEMENT_OPS
from stowbook.definitions import sql_definitions
from stowbook.plans.scratch import materialize
from stowbook.sources.store import TableStore
from stowbook.streaming import monitors
from tests.helpers import (
    assert_same_rows,
    read_table,
    collect_rows,
    run_duckdb,
    write_file,
)
from tests.model import ReferenceModel, read_ordered_calls


def expected_placement_totals(source):
    model, counts = ReferenceModel(source), Counter()
    for call in read_ordered_calls(source, *PLACEMENT_OPS):
        counts[
            call["disk_id"], call["op"] if model.apply(call) == "OK" else "rejected"
        ] += 1
    return [
        (disk_id, model.free_space(disk_id), len(model.sizes_on("photo", disk_id)))
        + tuple(counts[disk_id, kind] for kind in (*PLACEMENT_OPS, "rejected"))
        for disk_id in model.disks
    ]


def inject_commit_failure(patch, target_dir, fail_after_commit: bool) -> None:
    original_commit = TableStore.commit

    def failing_commit(store, *args, **kwargs):
        is_target = store.folder.location.endswith(str(target_dir))
        if fail_after_commit or not is_target:
            original_commit(store, *args, **kwargs)
        if is_target:
            raise RuntimeError("stopped on purpose")

    patch.setattr(TableStore, "commit", failing_commit)


@pytest.mark.parametrize(
    "job, table",
    [
        (monitors.stream_disk_usage, "photo_on_disk"),
        (monitors.stream_unplaced_alerts, "write_calls"),
        (monitors.stream_conflicting_disks, "photo_on_disk"),
        (monitors.stream_call_counts, "write_calls"),
    ],
)
def test_commit_failures_and_redeliveries_do_not_affect_results(
    spark, awkward, tmp_path, job, table
):
    rows = sorted(read_table(awkward, table), key=lambda row: row.get("seq", 0))
    input_dir = tmp_path / "inbox"
    midpoint = len(rows) // 2

    def run_job():
        return job(spark, awkward, str(tmp_path / "out"), str(input_dir))

    write_file(input_dir / "1.parquet", table, rows[:midpoint])
    run_job()
    write_file(input_dir / "2.parquet", table, rows[midpoint:] + rows[: midpoint // 2])
    for fail_after_commit in (False, True):
        with pytest.MonkeyPatch.context() as patch:
            inject_commit_failure(patch, tmp_path / "out", fail_after_commit)
            with pytest.raises(StreamingQueryException, match="stopped on purpose"):
                run_job()
    query = sql_definitions().get(job.__name__)
    assert_same_rows(
        run_job(),
        run_duckdb(awkward, query)[1] if query else expected_placement_totals(awkward),
    )


def test_late_arriving_placement_retracts_alert(spark, tmp_path):
    def process_batch(batch_id, *calls):
        write_file(tmp_path / "inbox" / f"{batch_id}.parquet", "write_calls", calls)
        dirs = [str(tmp_path / name) for name in ("source", "out", "inbox")]
        return collect_rows(monitors.stream_unplaced_alerts(spark, *dirs))

    sent_at = datetime(2024, 3, 1, 12)
    deadline = datetime(2024, 3, 2, 12)
    add_photo_call = (1, sent_at, "add_photo", 7)
    assert process_batch(1, add_photo_call, (2, deadline, "ping")) == []
    assert process_batch(2, (4, datetime(2024, 3, 9), "ping"), add_photo_call) == [
        (1, 7, deadline)
    ]
    assert process_batch(3, (3, deadline, "add_photo_to_disk", 7), add_photo_call) == []
