"""Per-task row limits and batch chunking."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import SparkSession

TASK_ROWS_SETTING = "spark.stowbook.taskRows"
DEFAULT_TASK_ROWS = 200_000

# A task that streams its rows may process this multiple of the in-memory row limit.
STREAMING_FACTOR = 25


def max_task_rows(spark: SparkSession) -> int:
    """Return the in-memory row limit per task. Smaller inputs are not worth splitting."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def streamed_rows_per_task(spark: SparkSession, n_rows: float) -> int:
    """Return the rows one task may stream: ``n_rows`` split evenly, clamped to fixed limits."""
    min_rows = max_task_rows(spark)
    rows_per_partition = math.ceil(n_rows / shuffle_partitions(spark))
    return min(max(rows_per_partition, min_rows), STREAMING_FACTOR * min_rows)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.Table]:
    """Regroup a task's batches into tables of ``chunk_size`` rows; the last may be shorter."""
    buffer, n_buffered = [], 0
    for batch in batches:
        while n_buffered + batch.num_rows >= chunk_size:
            n_needed = chunk_size - n_buffered
            yield pa.Table.from_batches([*buffer, batch.slice(0, n_needed)])
            buffer = []
            n_buffered = 0
            batch = batch.slice(n_needed)
        buffer.append(batch)
        n_buffered += batch.num_rows
    if n_buffered:
        yield pa.Table.from_batches(buffer)
