"""Token ids stored as length-delimited binary records, with an index for shuffled reads.

A folder contains record files, one index per file, and a manifest. All numbers are little-endian.

``*.records``
    One frame per document: the payload length (8 bytes), the masked CRC-32 of that length (4), the
    payload, and its masked CRC-32 (4). The payload is the document id (8), a non-null flag for that
    id (1), the token width in bytes (1: two if the vocabulary allows, else four), and the token ids.
``*.index``
    For each frame, its offset in the record file and its token count (8 bytes each).
``manifest.parquet``
    The files in order, with their record and token counts and starting offsets. Each task attempt
    writes its own files; the manifest is written last and lists only those of committed attempts.

Tasks access the folder through PyArrow file systems: a shared mount, HDFS, S3, GCS or Azure.
"""

from __future__ import annotations

import re
import struct
import uuid
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, SubTreeFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, lit, spark_partition_id, xxhash64

from stowbook.llm.tokenizing import ID_TYPE, DocumentEncoder, broadcast_encoder
from stowbook.llm.workers import (
    CHUNK_BYTES,
    iter_chunks,
    sizes_to_offsets,
    batch_by_size,
)
from stowbook.plans.ordered import preceding
from stowbook.plans.scratch import materialize
from stowbook.plans.sizing import shuffle_partitions
from stowbook.sources.files import Folder

MANIFEST_FILE = "manifest.parquet"
LENGTH_BYTES, CHECKSUM_BYTES = 8, 4
PAYLOAD_HEADER = "<q?B"
INDEX_TYPE = np.dtype("<i8")
# Standard CRC mask, added after rotation so that data with embedded checksums stays verifiable.
MASK_DELTA = 0xA282EAD8
MAX_OPEN_FILES = 64

MANIFEST_SCHEMA = "file string, n_records bigint, n_tokens bigint, n_bytes bigint"
INDEX_SCHEMA = "record_no bigint, start bigint, n_tokens bigint, file string, offset bigint, stop bigint"
RECORDS_SCHEMA = (
    "record_no bigint, start bigint, n_tokens bigint, doc_id bigint, ids binary"
)


class CorruptRecordError(Exception):
    """Raised when a frame does not match its length, its checksums or its index entry."""


def write_records(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    file_bytes: int = 256 << 20,
) -> None:
    """Write each document's token ids plus ``end_id`` to a new folder, sorted by ``doc_id``.

    A null or empty text yields only ``end_id``. Duplicate rows each produce a record; rows with the
    same id are ordered by text hash, and null ids sort last. Files roll over once they reach
    ``file_bytes``, but a record is never split. An empty input produces a manifest with no files.
    """
    spark = docs.sparkSession
    target = Folder(spark, folder)
    if target.names():
        raise FileExistsError(f"{target.location} is not empty")
    location = target.make("")
    encoder = broadcast_encoder(spark, tokenizer_path, end_id)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frames = _encode_documents(batches, encoder.value)
        fs = _open_folder(location)
        partition_id = TaskContext.get().partitionId()
        attempt_id = uuid.uuid4().hex[:12]
        for file_idx, first_frame in enumerate(frames):
            name = f"part-{partition_id:08d}-{file_idx:06d}-{attempt_id}"
            yield _write_file(fs, name, chain([first_frame], frames), file_bytes)

    # The extra sort keys let range partitioning split even a skewed id or a heavily duplicated row.
    keyed_df = docs.select(
        col("doc_id").cast("bigint"),
        "text",
        xxhash64("text").alias("text_hash"),
        spark_partition_id().alias("origin"),
    )
    sort_keys = [asc_nulls_last("doc_id"), "text_hash", "origin"]
    sorted_df = keyed_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    file_stats = materialize(
        sorted_df.select("doc_id", "text").mapInArrow(write_partition, MANIFEST_SCHEMA)
    )
    running_totals = {"first_record": col("n_records"), "first_token": col("n_tokens")}
    preceding(file_stats, [], ["file"], totals=running_totals).write.parquet(
        target.path(MANIFEST_FILE)
    )


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read each record's ``doc_id``, packed ``ids`` and ``n_tokens``, verifying all checksums.

    ``record_no`` and ``start`` count the preceding records and tokens. Files are read sequentially.
    """
    location = Folder(spark, folder).location

    def read_partition(
        manifest_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _fetch_batches(_read_index_entries(manifest_batches, location), location)

    return _read_manifest(spark, folder).mapInArrow(read_partition, RECORDS_SCHEMA)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read one entry per record from the index files only. Pass any subset to ``fetch_records``."""
    location = Folder(spark, folder).location
    return _read_manifest(spark, folder).mapInArrow(
        lambda batches: _read_index_entries(batches, location), INDEX_SCHEMA
    )


def fetch_records(entries: DataFrame, folder: str) -> DataFrame:
    """Fetch the records for index entries by random access, preserving order and partitioning."""
    location = Folder(entries.sparkSession, folder).location
    return entries.mapInArrow(
        lambda batches: _fetch_batches(batches, location), RECORDS_SCHEMA
    )


def read_shuffled(spark: SparkSession, folder: str, seed: int) -> DataFrame:
    """Read all records in an order determined solely by ``seed``. Only the index is shuffled."""
    shuffle_key = xxhash64(lit(seed), "record_no")
    entries = read_index(spark, folder).repartitionByRange(
        shuffle_partitions(spark), shuffle_key
    )
    return fetch_records(entries.sortWithinPartitions(shuffle_key), folder)


def encode_frame(payload: bytes) -> bytes:
    length = len(payload).to_bytes(LENGTH_BYTES, "little")
    return b"".join(
        [length, masked_checksum(length), payload, masked_checksum(payload)]
    )


def decode_frame(frame: memoryview) -> memoryview:
    """Validate a buffer holding exactly one frame and return its payload."""
    header_bytes = LENGTH_BYTES + CHECKSUM_BYTES
    length = frame[:LENGTH_BYTES]
    payload = frame[header_bytes:-CHECKSUM_BYTES]
    if frame[LENGTH_BYTES:header_bytes] != masked_checksum(length):
        raise CorruptRecordError("the length fails its checksum")
    if int.from_bytes(length, "little") != len(frame) - header_bytes - CHECKSUM_BYTES:
        raise CorruptRecordError(
            "the length differs from what the index and the file hold"
        )
    if frame[-CHECKSUM_BYTES:] != masked_checksum(payload):
        raise CorruptRecordError("the payload fails its checksum")
    return payload


def masked_checksum(data: bytes | memoryview) -> bytes:
    checksum = zlib.crc32(data)
    masked = ((checksum >> 15 | checksum << 17) + MASK_DELTA) & 0xFFFFFFFF
    return masked.to_bytes(CHECKSUM_BYTES, "little")


def _read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    manifest = spark.read.parquet(Folder(spark, folder).path(MANIFEST_FILE))
    return manifest.repartitionByRange(shuffle_partitions(spark), "file")


def _open_folder(location: str) -> FileSystem:
    uri = re.sub(r"^s3[an]:", "s3:", quote(location, safe=":/@"))
    fs, path = FileSystem.from_uri(uri)
    return SubTreeFileSystem(path, fs)


def _encode_documents(
    batches: Iterator[pa.RecordBatch], encoder: DocumentEncoder
) -> Iterator[tuple[bytes, int]]:
    """Yield each document's encoded frame and token count."""
    width = 2 if encoder.largest_id < 1 << 16 else 4
    for batch in batches:
        for row_slice, texts in iter_chunks(batch["text"]):
            for doc_id, packed_ids in zip(
                batch["doc_id"][row_slice].to_pylist(), encoder.encode(texts)
            ):
                ids = np.frombuffer(packed_ids.as_buffer(), ID_TYPE).astype(
                    f"<u{width}"
                )
                header = struct.pack(
                    PAYLOAD_HEADER, doc_id or 0, doc_id is not None, width
                )
                yield encode_frame(header + ids.tobytes()), len(ids)


def _write_file(
    fs: FileSystem, name: str, frames: Iterator[tuple[bytes, int]], file_bytes: int
) -> pa.RecordBatch:
    """Write frames until the file reaches ``file_bytes``, and return its manifest row."""
    index, n_bytes = array("q"), 0
    with fs.open_output_stream(
        f"{name}.records", buffer_size=CHUNK_BYTES
    ) as records_stream:
        for frame, n_tokens in frames:
            index.extend([n_bytes, n_tokens])
            n_bytes += records_stream.write(frame)
            if n_bytes >= file_bytes:
                break
    with fs.open_output_stream(f"{name}.index") as index_stream:
        index_stream.write(np.asarray(index, INDEX_TYPE).tobytes())
    stats = {
        "n_records": len(index) // 2,
        "n_tokens": sum(index[1::2]),
        "n_bytes": n_bytes,
    }
    return pa.RecordBatch.from_pylist([{"file": name, **stats}])


def _read_index_entries(
    manifest_batches: Iterator[pa.RecordBatch], location: str
) -> Iterator[pa.RecordBatch]:
    fs = _open_folder(location)
    for file_info in chain.from_iterable(
        batch.to_pylist() for batch in manifest_batches
    ):
        with fs.open_input_stream(f"{file_info['file']}.index") as index_stream:
            content = index_stream.read()
        if len(content) != 2 * INDEX_TYPE.itemsize * file_info["n_records"]:
            raise CorruptRecordError(
                f"the index of {file_info['file']} differs from the manifest"
            )
        offsets, n_tokens = np.frombuffer(content, INDEX_TYPE).reshape(-1, 2).T
        yield pa.record_batch(
            {
                "record_no": file_info["first_record"] + np.arange(len(offsets)),
                "start": file_info["first_token"] + sizes_to_offsets(n_tokens)[:-1],
                "n_tokens": n_tokens,
                "file": pa.repeat(file_info["file"], len(offsets)),
                "offset": offsets,
                "stop": np.append(offsets[1:], file_info["n_bytes"]),
            }
        )


def _fetch_batches(
    batches: Iterator[pa.RecordBatch], location: str
) -> Iterator[pa.RecordBatch]:
    open_file = lru_cache(MAX_OPEN_FILES)(_open_folder(location).open_input_file)
    for batch in batches:
        sizes = batch["stop"].to_numpy() - batch["offset"].to_numpy()
        for row_slice in batch_by_size(sizes, CHUNK_BYTES):
            entries, records = batch[row_slice], []
            for group in _group_contiguous_entries(entries.to_pylist()):
                file, base_offset = (
                    open_file(f"{group[0]['file']}.records"),
                    group[0]["offset"],
                )
                data = memoryview(
                    file.read_at(group[-1]["stop"] - base_offset, base_offset)
                )
                records += [
                    _parse_record(
                        data[e["offset"] - base_offset : e["stop"] - base_offset], e
                    )
                    for e in group
                ]
            doc_ids, ids = zip(*records)
            yield (
                entries.select(["record_no", "start", "n_tokens"])
                .append_column("doc_id", pa.array(doc_ids, pa.int64()))
                .append_column("ids", pa.array(ids, pa.binary()))
            )


def _group_contiguous_entries(entries: list[dict]) -> list[list[dict]]:
    """Group entries whose frames are contiguous in a file, so each group needs only one read."""
    groups, prev_end = [], None
    for entry in entries:
        if prev_end != (entry["file"], entry["offset"]):
            groups.append([])
        groups[-1].append(entry)
        prev_end = entry["file"], entry["stop"]
    return groups


def _parse_record(frame: memoryview, entry: dict) -> tuple[int | None, bytes]:
    try:
        payload = decode_frame(frame)
        doc_id, has_id, width = struct.unpack_from(PAYLOAD_HEADER, payload)
        ids = np.frombuffer(
            payload, f"<u{width}", offset=struct.calcsize(PAYLOAD_HEADER)
        )
        if len(ids) != entry["n_tokens"]:
            raise CorruptRecordError("the number of ids differs from the index")
    except CorruptRecordError as error:
        error.add_note(f"at byte {entry['offset']} of {entry['file']}.records")
        raise
    return doc_id if has_id else None, ids.astype(ID_TYPE).tobytes()
