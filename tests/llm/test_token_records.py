"""Test token record round trips, ordered and shuffled reads, and corruption detection."""

import struct
import zlib

import pytest
from pyspark.errors import PythonException

from stowbook.llm import token_records
from stowbook.llm.tokenizing import resolve_tokenizer_path
from tests.helpers import assert_same_rows
from tests.llm.samples import (
    make_documents_df,
    reference_token_ids,
    edge_case_documents,
    packed,
)

TOKENIZER = "byte_bpe_50k.json"


def write(spark, rows, output_dir) -> str:
    docs_df = make_documents_df(spark, rows)
    token_records.write_records(
        docs_df, str(output_dir), resolve_tokenizer_path(TOKENIZER), 2, file_bytes=3000
    )
    return str(output_dir)


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return write(
        session,
        edge_case_documents()[::-1],
        tmp_path_factory.mktemp("records") / "a 100% b",
    )


def test_frame_matches_documented_layout():
    def masked_crc32(data: bytes) -> int:
        checksum = zlib.crc32(data)
        return (checksum // 2**15 + checksum % 2**15 * 2**17 + 0xA282EAD8) % 2**32

    fields = struct.unpack("<QI3sI", token_records.encode_frame(b"abc"))
    assert fields == (
        3,
        masked_crc32(struct.pack("<Q", 3)),
        b"abc",
        masked_crc32(b"abc"),
    )


def test_decode_frame_detects_every_bit_flip_and_truncation():
    frame = token_records.encode_frame(b"payload")
    # Inject synthetic corruption.
    frame_bits = int.from_bytes(frame)
    flipped_frames = [
        (frame_bits ^ 1 << n).to_bytes(len(frame)) for n in range(8 * len(frame))
    ]
    for corrupt_frame in flipped_frames + [frame[:n] for n in range(len(frame))]:
        with pytest.raises(token_records.CorruptRecordError):
            token_records.decode_frame(memoryview(corrupt_frame))


def test_edge_case_documents_round_trip_in_doc_id_order(spark, written):
    records = sorted(token_records.read_records(spark, written).collect())
    expected = [
        (n, packed([*reference_token_ids(TOKENIZER, text), 2]))
        for n, text in edge_case_documents()
    ]
    assert_same_rows([(record.doc_id, record.ids) for record in records], expected)
    assert [record.doc_id for record in records] == [
        doc_id for doc_id, _ in edge_case_documents()
    ]
    token_offset = 0
    for record_no, record in enumerate(records):
        assert record[:3] == (record_no, token_offset, len(record.ids) // 4)
        token_offset += record.n_tokens


def test_shuffled_read_is_deterministic_and_returns_each_record_once(spark, written):
    shuffled, same_seed_rows, other_seed_rows = (
        token_records.read_shuffled(spark, written, seed).collect()
        for seed in (1, 1, 2)
    )
    assert shuffled == same_seed_rows != other_seed_rows
    assert sorted(shuffled) == sorted(
        token_records.read_records(spark, written).collect()
    )


def test_read_ignores_orphan_files_and_fails_on_corrupt_file(spark, tmp_path):
    write(spark, [(1, "some text")], tmp_path)
    (records_path,) = tmp_path.glob("*.records")
    (tmp_path / "part-of-a-lost-attempt.records").write_bytes(
        records_path.read_bytes()[:9]
    )
    assert token_records.read_records(spark, str(tmp_path)).count() == 1
    # Inject synthetic corruption.
    records_path.write_bytes(records_path.read_bytes()[:-6] + b"damage")
    with pytest.raises(PythonException, match="fails its checksum"):
        token_records.read_records(spark, str(tmp_path)).collect()


def test_empty_input_writes_no_records_and_existing_output_is_rejected(spark, tmp_path):
    assert token_records.read_records(spark, write(spark, [], tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        write(spark, [], tmp_path)
