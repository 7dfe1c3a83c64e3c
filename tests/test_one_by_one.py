"""Batch jobs produce the same statuses and tables as applying their requests sequentially."""

import re
from collections import Counter, defaultdict

import pytest

from stowbook.calls import ARGUMENTS, DELETE_OPS, PLACEMENT_OPS, WRITE_OPS
from stowbook.schema import CATALOG_TABLES
from tests.helpers import query_duckdb_rows, assert_same_rows, read_table
from tests.model import FIELDS, ReferenceModel, is_valid_value, read_ordered_calls

ALL_TABLES = [spec.name for spec in CATALOG_TABLES]

# Maps each job to the operations it applies and the tables it must write.
WRITE_JOB_CASES = {
    "add_photos": (["add_photo"], ["photos"]),
    "add_disks": (["add_disk"], ["disks"]),
    "add_rams": (["add_ram"], ["rams"]),
    "add_disks_and_photos": (["add_disk_and_photo"], ["disks", "photos"]),
    "delete_photos": (["delete_photo"], ["photos", "disks", "photo_on_disk"]),
    "delete_disks": (["delete_disk"], ["disks", "photo_on_disk", "ram_on_disk"]),
    "delete_rams": (["delete_ram"], ["rams", "ram_on_disk"]),
    "add_photos_to_disks": (["add_photo_to_disk"], ["disks", "photo_on_disk"]),
    "remove_photos_from_disks": (
        ["remove_photo_from_disk"],
        ["disks", "photo_on_disk"],
    ),
    "add_rams_to_disks": (["add_ram_to_disk"], ["ram_on_disk"]),
    "remove_rams_from_disks": (["remove_ram_from_disk"], ["ram_on_disk"]),
    "apply_call_log": (WRITE_OPS, ALL_TABLES),
}

UPLOAD_COLUMNS = {
    "photo": ["id_text", "description", "size_text"],
    "disk": ["id_text", "company", "speed_text", "free_space_text", "cost_text"],
    "ram": ["id_text", "company", "size_text"],
}


def replay_on_model(source, ops):
    model = ReferenceModel(source)
    return model, [
        (call["seq"], model.apply(call)) for call in read_ordered_calls(source, *ops)
    ]


def parse_record(row):
    """Parse an uploaded row into a record, or return None if it is invalid."""
    record = {}
    for field, column in zip(
        FIELDS.get(row["entity"], []), UPLOAD_COLUMNS.get(row["entity"], [])
    ):
        value = row[column]
        if column.endswith("_text"):
            is_number = value is not None and re.fullmatch(" *[+-]?[0-9]+ *", value)
            limit = 2**63 if column == "id_text" else 2**31
            value = int(value) if is_number and int(value) < limit else None
        record[field] = value
    return (
        record
        if record and all(is_valid_value(*item) for item in record.items())
        else None
    )


def commit_upload(model, rows):
    records = [parse_record(row) for row in rows]
    if None in records:
        return "BAD_PARAMS"
    records_by_key = {
        (row["entity"], int(row["id_text"])): parsed
        for row, parsed in zip(rows, records)
    }
    if len(records_by_key) < len(rows) or any(
        i in model.records[entity] for entity, i in records_by_key
    ):
        return "ALREADY_EXISTS"
    for (entity, record_id), record in records_by_key.items():
        model.records[entity][record_id] = record
    return "OK"


@pytest.mark.job(*WRITE_JOB_CASES)
def test_statuses_tables_and_rejected_calls_match_model(run):
    ops, written_tables = WRITE_JOB_CASES[run.job]
    model, statuses = replay_on_model(run.source, ops)
    assert_same_rows([(row.seq, row.status) for row in run.rows], statuses)
    progress_tables = ["seen_calls"] if run.job == "apply_call_log" else []
    assert run.output.table_names == sorted(
        [*written_tables, "rejected_calls", *progress_tables]
    )
    assert all(run.output.has(name) for name in ALL_TABLES)
    model.assert_matches(run.output, written_tables)
    rejected_df = run.output.read("rejected_calls").select("seq", "status")
    assert_same_rows(rejected_df, [row for row in statuses if row[1] != "OK"])


def expected_call_outcomes(source):
    model = ReferenceModel(source)
    constraint_by_status = {
        "BAD_PARAMS": "CHECK",
        "NOT_EXISTS": "FOREIGN_KEY",
        "ALREADY_EXISTS": "UNIQUE",
    }
    for call in read_ordered_calls(source, *WRITE_OPS):
        status, violation = model.apply(call), None
        if status != "OK" and call["op"].startswith("add_"):
            has_null = any(call[name] is None for name in ARGUMENTS[call["op"]])
            violation = (
                "NOT_NULL" if has_null else constraint_by_status[status]
            ) + "_VIOLATION"
        yield call["seq"], call["op"], violation, status


@pytest.mark.job("classify_outcomes")
def test_dry_run_reports_constraint_violation_for_rejected_inserts(run):
    counts = Counter(call[1:] for call in expected_call_outcomes(run.source))
    assert_same_rows(run.rows, [(*key, n_calls) for key, n_calls in counts.items()])


@pytest.mark.job("explain_rejected_calls", on=["sample"])
def test_every_rejected_call_is_explained(run):
    assert_same_rows(
        run.rows,
        [call for call in expected_call_outcomes(run.source) if call[3] != "OK"],
    )


@pytest.mark.job("preview_call_log", on=["sample"])
def test_preview_lists_net_changes_for_all_tables(run):
    before = ReferenceModel(run.source)
    after = replay_on_model(run.source, WRITE_OPS)[0]
    expected = []
    for spec in CATALOG_TABLES:
        old_rows = set(before.table(spec.name))
        new_rows = set(after.table(spec.name))
        for change_type, rows in [
            ("removed", old_rows - new_rows),
            ("added", new_rows - old_rows),
        ]:
            records = [dict(zip(spec.columns, row)) for row in rows]
            expected += [
                (spec.name, change_type, *map(record.get, run.columns[2:]))
                for record in records
            ]
    assert_same_rows(run.rows, expected)


@pytest.mark.job("daily_disk_usage")
def test_daily_snapshot_is_taken_before_first_call_of_later_day(run):
    model, expected = ReferenceModel(run.source), []
    calls_by_seq = {call["seq"]: call for call in read_table(run.source, "write_calls")}
    pending_days = sorted(
        {call["sent_at"].date() for call in calls_by_seq.values() if call["sent_at"]}
    )

    def record_snapshot(day):
        for disk_id, disk in model.disks.items():
            sizes = model.sizes_on("photo", disk_id)
            cost = sum(sizes) * disk["cost_per_byte"]
            expected.append(
                (day, disk_id, disk["free_space"], len(sizes), sum(sizes), cost)
            )

    for _, call in sorted(calls_by_seq.items()):
        while call["sent_at"] and pending_days[0] < call["sent_at"].date():
            record_snapshot(pending_days.pop(0))
        if call["op"] in WRITE_OPS:
            model.apply(call)
    record_snapshot(*pending_days)
    assert_same_rows(run.rows, expected)


@pytest.mark.job("restore_catalog")
def test_restored_catalog_matches_loaded_rows(run):
    model = ReferenceModel(run.source)
    model.assert_matches(run.output, ALL_TABLES)
    for spec in CATALOG_TABLES:
        table_rows = [
            [row[c] for c in spec.columns]
            for row in run.rows
            if row.table_name == spec.name
        ]
        assert_same_rows(table_rows, model.table(spec.name))


@pytest.mark.job("ask_catalog")
def test_single_key_queries_match_model(run):
    model = ReferenceModel(run.source)
    photo, disk, ram = (records[min(records)] for records in model.records.values())
    photo_sizes, ram_sizes = (
        model.sizes_on(entity, disk["disk_id"]) for entity in ("photo", "ram")
    )
    attached_rams = [
        model.records["ram"][r] for r, d in model.links["ram"] if d == disk["disk_id"]
    ]
    size_by_photo = {p: model.photos[p]["photo_size"] for p in sorted(model.photos)}
    fitting_ids = [p for p, size in size_by_photo.items() if size <= disk["free_space"]]
    photo_disk_ids = {d for p, d in model.copies if p == photo["photo_id"]}
    shared_counts = Counter(p for p, d in model.copies if d in photo_disk_ids)
    matching_copies = [
        (p, d)
        for p, d in model.copies
        if model.photos[p]["description"] == "keeper's pick"
    ]
    expected = (
        *photo.values(),
        *disk.values(),
        *ram.values(),
        sum(photo_sizes) / max(len(photo_sizes), 1),
        sum(ram_sizes),
        all(module["company"] == disk["company"] for module in attached_rams),
        fitting_ids[::-1][:5],
        [p for p in fitting_ids if size_by_photo[p] <= sum(ram_sizes)][:5],
        [
            p
            for p in size_by_photo
            if p != photo["photo_id"] and 2 * shared_counts[p] >= len(photo_disk_ids)
        ][:10],
        sum(
            size_by_photo[p] * model.disks[d]["cost_per_byte"]
            for p, d in matching_copies
        ),
        any(
            n_photos >= 3
            for n_photos in Counter(d for _, d in matching_copies).values()
        ),
    )
    assert_same_rows(run.rows, [expected])


@pytest.mark.job("cascade_delete")
def test_cascade_delete_keeps_tables_consistent(run):
    replay_on_model(run.source, DELETE_OPS)[0].assert_matches(run.output, ALL_TABLES)


@pytest.mark.job("add_photos_to_disks")
def test_every_placement_reports_remaining_free_space(run):
    model = ReferenceModel(run.source)
    expected = [
        (
            call["seq"],
            call["photo_id"],
            disk_id,
            model.apply(call),
            model.free_space(disk_id),
        )
        for call in read_ordered_calls(run.source, "add_photo_to_disk")
        for disk_id in [call["disk_id"]]
    ]
    assert_same_rows(run.rows, expected)


@pytest.mark.job("commit_call_log")
def test_call_log_is_committed_in_batches(run):
    model, statuses = replay_on_model(run.source, WRITE_OPS)
    expected = []
    for disk_id, disk in model.disks.items():
        photo_sizes = model.sizes_on("photo", disk_id)
        ram_sizes = model.sizes_on("ram", disk_id)
        fields = [
            disk[name] for name in ("company", "speed", "cost_per_byte", "free_space")
        ]
        expected.append(
            (
                disk_id,
                *fields,
                len(photo_sizes),
                sum(photo_sizes),
                len(ram_sizes),
                sum(ram_sizes),
            )
        )
    assert_same_rows(run.rows, expected)
    model.assert_matches(run.output, ALL_TABLES)
    assert run.output.version == 4
    assert run.output.marks["last_seq"] == statuses[-1][0]


@pytest.mark.job("placement_history")
def test_history_lists_every_placement_interval(run):
    model = ReferenceModel(run.source)
    intervals = defaultdict(list, {pair: [[None, None]] for pair in model.copies})
    for call in read_ordered_calls(run.source, *PLACEMENT_OPS):
        if model.apply(call) == "OK":
            pair_intervals = intervals[call["photo_id"], call["disk_id"]]
            if call["op"] == "add_photo_to_disk":
                pair_intervals.append([call["seq"], None])
            else:
                pair_intervals[-1][1] = call["seq"]
    expected = [
        (*pair, i, *interval)
        for pair in intervals
        for i, interval in enumerate(intervals[pair], 1)
    ]
    assert_same_rows(run.rows, expected)


@pytest.mark.job("commit_uploads")
def test_uploads_are_atomic(run):
    model = ReferenceModel(run.source)
    uploads = defaultdict(list)
    expected = []
    for row in sorted(
        read_table(run.source, "raw_records"), key=lambda row: row["record_no"]
    ):
        uploads[row["upload_id"]].append(row)
    for upload_id, rows in uploads.items():
        status = commit_upload(model, rows)
        n_invalid = sum(not parse_record(r) for r in rows)
        expected.append(
            (upload_id, len(rows), n_invalid, status, len(rows) * (status == "OK"))
        )
    assert_same_rows(run.rows, expected)
    model.assert_matches(run.output, ["photos", "disks", "rams"])
    n_rejected = sum(row.n_records - row.rows_written for row in run.rows)
    assert run.output.read("rejected_records").count() == n_rejected


@pytest.mark.job("import_raw_records")
def test_imported_records_are_merged_into_catalog(run):
    model, rejected = ReferenceModel(run.source), []
    for row in sorted(
        read_table(run.source, "raw_records"), key=lambda row: row["record_no"]
    ):
        if commit_upload(model, [row]) != "OK":
            rejected.append((row["record_no"], row["id_text"]))
    model.assert_matches(run.output, ["photos", "disks", "rams"])
    assert_same_rows(
        run.output.read("rejected_records").select("record_no", "id_text"), rejected
    )


@pytest.mark.job("change_ids", "cascade_update")
def test_id_changes_preserve_other_fields(run):
    model = ReferenceModel(run.source)
    id_changes_query = (
        "SELECT entity, old_id, new_id FROM judged_id_changes WHERE status = 'OK'"
    )
    for entity, old_id, new_id in query_duckdb_rows(run.source, id_changes_query):
        model.records[entity][old_id][f"{entity}_id"] = new_id
    model.assert_matches(run.output, ["photos", "disks", "rams"])


@pytest.mark.job("upsert_disks")
def test_upsert_writes_the_rows_it_returns(run):
    assert_same_rows(run.output.read("disks"), [row[:-1] for row in run.rows])


@pytest.mark.job("affected_rows")
def test_user_calls_are_counted_by_status(run):
    counts = Counter((row.op, row.status) for row in run.rows)
    assert_same_rows(
        run.output.read("user_call_counts"), [(*k, n) for k, n in counts.items()]
    )
