"""Helpers for running vectorized functions over text columns on workers with bounded memory."""

from __future__ import annotations

import operator
import pickle
from collections.abc import Callable, Iterator
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

# Texts are processed in chunks of up to this size. A longer text gets its own chunk.
CHUNK_BYTES = 4 << 20
MAX_MODEL_BYTES = 256 << 20


def broadcast_per_worker(
    spark: SparkSession, factory: Callable[..., Any], *args: Any
) -> Broadcast:
    """Return a broadcast whose value is ``factory(*args)``, built once per Python worker.

    The value is reused across tasks, so automata, compressors and caches are not reinitialized.
    """
    payload = cloudpickle.dumps(partial(factory, *args))
    if len(payload) > MAX_MODEL_BYTES:
        raise ValueError(
            f"a model of {len(payload)} bytes is too large to send to every worker"
        )
    return spark.sparkContext.broadcast(
        _CallOnUnpickle(operator.call, _CallOnUnpickle(pickle.loads, payload))
    )


def map_texts(
    column: Column | str, func: Callable[[pa.BinaryArray], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to a string or binary column in chunks, treating nulls as empty."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for _, chunk in iter_chunks(batch):
                yield func(chunk)

    return arrow_udf(apply, return_type)(column)


def iter_chunks(
    values: pa.Array, max_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[slice, pa.BinaryArray]]:
    """Yield the row slice and binary values of each chunk of up to ``max_bytes``."""
    values = values.cast(pa.binary()).fill_null(b"")
    for row_slice in batch_by_size(np.diff(to_buffers(values)[1]), max_bytes):
        yield row_slice, values[row_slice]


def batch_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices of items totalling at most ``max_size``. An oversized item gets its own slice."""
    ends, start = np.cumsum(sizes, dtype=np.int64), 0
    while start < len(sizes):
        stop = int(
            np.searchsorted(ends, ends[start] - sizes[start] + max_size, side="right")
        )
        stop = max(stop, start + 1)
        yield slice(start, stop)
        start = stop


def to_buffers(values: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a binary array's contiguous data buffer and its offsets, rebased to zero."""
    _, offset_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32, len(values) + 1, 4 * values.offset)
    data = np.frombuffer(data_buffer or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def from_buffers(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from a data buffer and offsets without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def enumerate_runs(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given run lengths, return each item's run index and its position within that run."""
    run_idx = np.repeat(np.arange(len(sizes)), sizes)
    return run_idx, np.arange(len(run_idx)) - sizes_to_offsets(sizes)[run_idx]


class _CallOnUnpickle:
    """Unpickles to the result of ``func(*args)``."""

    def __init__(self, func: Callable[..., Any], *args: Any):
        self._call = func, args

    def __reduce__(self) -> tuple:
        return self._call
