"""Fixtures for Spark sessions, datasets and running jobs in the background."""

from __future__ import annotations

import inspect
import os
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter, Row, SparkSession

from stowbook.plans.sizing import TASK_ROWS_SETTING
from stowbook.registry import JOBS
from stowbook.session import build_session
from stowbook.sources.store import TableStore
from tests.awkward import generate_edge_case_tables
from tests.helpers import write_tables

DATA_SETS = ["sample", "awkward"]
PARALLEL_JOBS = 3


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # The suite runs many tiny queries, so these settings trade peak throughput for fast startup.
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.buffer.pageSize": "1m",
    }
    session = build_session("stowbook tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def scaled_out(spark) -> SparkSession:
    """Return a session in which a few dozen rows trigger the code paths for large tables."""
    session = spark.newSession()
    session.conf.set(TASK_ROWS_SETTING, "30")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    return session


@pytest.fixture(params=["spark", "scaled_out"])
def any_spark(request) -> SparkSession:
    return request.getfixturevalue(request.param)


@pytest.fixture
def watched(spark, monkeypatch) -> tuple[SparkSession, list[pa.Table]]:
    """Return an isolated session and a list that captures every Parquet table it writes."""
    session = spark.newSession()
    written_tables = []
    original_write = DataFrameWriter.parquet

    def write_and_capture(writer, path, *args, **kwargs):
        original_write(writer, path, *args, **kwargs)
        if writer._spark is session:
            written_tables.append(pq.read_table(path.removeprefix("file:")))

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_capture)
    return session, written_tables


@pytest.fixture(scope="session")
def sample() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            returncode=4,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@dataclass
class Run:
    """A completed job run: its source path, returned result and committed output."""

    job: str
    source: str
    columns: list[str]
    rows: list[Row]
    output: TableStore


@pytest.fixture(scope="session")
def start_run(spark, scaled_out, sample, awkward, tmp_path_factory):
    """Yield a function that submits a job once per dataset. Jobs mostly wait, so they run concurrently."""
    setups = {"sample": (spark, sample), "awkward": (scaled_out, awkward)}
    output_root = tmp_path_factory.mktemp("outputs")
    futures: dict[tuple[str, str], Future] = {}

    def run_job(job: str, dataset: str) -> Run:
        session, source = setups[dataset]
        output = str(output_root / dataset / job)
        options = {"output": output} | (
            {"part_rows": 30} if session is scaled_out else {}
        )
        supported_options = options.keys() & inspect.signature(JOBS[job]).parameters
        result = JOBS[job](
            session, source, **{name: options[name] for name in supported_options}
        )
        return Run(
            job, source, result.columns, result.collect(), TableStore(session, output)
        )

    def submit_job(job: str, dataset: str) -> Future:
        if (job, dataset) not in futures:
            futures[job, dataset] = pool.submit(run_job, job, dataset)
        return futures[job, dataset]

    pool = ThreadPoolExecutor(PARALLEL_JOBS)
    yield submit_job
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="session", autouse=True)
def head_start(request, start_run) -> None:
    for item in request.session.items:
        if "run" in item.fixturenames:
            start_run(*item.callspec.params["run"])


@pytest.fixture
def run(request, start_run) -> Run:
    """Wait for and return the run specified by the test's ``job`` marker."""
    return start_run(*request.param).result()


def pytest_collection_modifyitems(items):
    """Move tests that wait for a background job to the end."""
    items.sort(key=lambda item: "run" in item.fixturenames)


def pytest_generate_tests(metafunc):
    marker = metafunc.definition.get_closest_marker("job")
    if marker:
        cases = [
            (job, dataset)
            for job in marker.args
            for dataset in marker.kwargs.get("on", DATA_SETS)
        ]
        metafunc.parametrize("run", cases, indirect=True, ids="-".join)
