"""Tests for named tables, exports, relational databases, ad-hoc SQL and the CLI."""

import pyarrow.parquet as pq
import pytest

from stowbook import cli
from stowbook.jobs import lifecycle
from stowbook.registry import JOBS
from stowbook.schema import CATALOG_TABLES, PHOTO_ON_DISK, PHOTOS
from stowbook.sources.database import Database, TableExistsError
from stowbook.sources.store import TableStore
from tests.helpers import assert_same_rows, make_df, read_table, collect_rows


def test_create_table_records_constraints_and_rejects_existing_table(spark, tmp_path):
    database = Database(spark, tmp_path / "the keeper's tables")
    with pytest.raises(ValueError, match="parent"):
        database.create_table(PHOTO_ON_DISK)
    database.create_tables(reversed(CATALOG_TABLES))
    properties = dict(
        spark.sql(f"SHOW TBLPROPERTIES {database.table_name(PHOTOS)}").collect()
    )
    assert properties["checks"] == "photo_id > 0, photo_size >= 0"
    with pytest.raises(TableExistsError):
        database.create_table(PHOTOS)


def test_clear_and_drop_preserve_data_files_and_are_repeatable(spark, tmp_path):
    database = Database(spark, tmp_path)
    for _ in range(2):
        database.create_table(PHOTOS)
        database.insert({PHOTOS: make_df(spark, PHOTOS.schema, [(1, "Tree", 10)])})
        assert database.scan(PHOTOS).count() == 1
        database.clear_tables([PHOTOS])
        assert database.scan(PHOTOS).isEmpty()
        database.drop_tables(CATALOG_TABLES)
        assert not database.exists(PHOTOS)
    assert collect_rows(TableStore(spark, tmp_path, version=2).read("photos")) == [
        (1, "Tree", 10)
    ]


@pytest.mark.job("load_catalog", on=["awkward"])
def test_loaded_catalog_reloads_without_rejects_and_cannot_be_overwritten(spark, run):
    catalog_path = run.output.folder.location
    expected = [
        (row.table_name, row.rows_loaded, 0, 0, 0, row.rows_loaded) for row in run.rows
    ]
    assert_same_rows(lifecycle.load_catalog(spark, catalog_path), expected)
    with pytest.raises(TableExistsError):
        lifecycle.load_catalog(
            spark, run.source, catalog_path, database="under_another_name"
        )


def test_every_job_has_a_cli_subcommand():
    parser = cli.build_parser()
    for name in JOBS:
        assert parser.parse_args([name, "--source", "tables"]).job == name
    assert "close_photos" in parser.format_help()


def test_cli_forwards_options_and_saves_result(spark, sample, tmp_path):
    output_path = str(tmp_path / "top.parquet")
    cli.main(
        ["disks_with_most_data", "--source", sample, "--k", "2", "--save", output_path]
    )
    assert sorted(row["pos"] for row in read_table(tmp_path, "top")) == [1, 2]
