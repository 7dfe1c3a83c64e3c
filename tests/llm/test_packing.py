"""Tests that packing preserves all tokens, respects sequence capacity and reports correct bounds."""

import random
from collections import defaultdict

import numpy as np
import pytest

from stowbook.llm import packing
from stowbook.llm.tokenizing import resolve_tokenizer_path
from tests.helpers import assert_same_rows, make_df
from tests.llm.samples import (
    make_documents_df,
    reference_token_ids,
    edge_case_documents,
    packed,
)

TOKENIZER = "word_bpe_49k.json"


def brute_force_min_bins(lengths, capacity: int) -> int:
    """Return the minimum number of bins, found by exhaustive search."""
    states = {()}
    for length in lengths:
        states = {
            tuple(sorted([*loads[:n], load + length, *loads[n + 1 :]]))
            for loads in states
            for n, load in enumerate([*loads, 0])
            if load + length <= capacity
        }
    return min(map(len, states))


def validate_and_count_sequences(rows, capacity: int) -> int:
    end_offsets = defaultdict(int)
    rows_by_partition = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == end_offsets[row.sequence_id]
        end_offsets[row.sequence_id] += row.length
        rows_by_partition[row.partition].append(row)
    assert max(end_offsets.values()) <= capacity
    for partition_rows in rows_by_partition.values():
        bound = packing.lower_bound(
            np.array([row.length for row in partition_rows]), capacity
        )
        n_sequences = len({row.sequence_id for row in partition_rows})
        assert {(row.lower_bound, row.gap) for row in partition_rows} == {
            (bound, n_sequences - bound)
        }
    return len(end_offsets)


def test_optimum_is_between_lower_bound_and_best_fit():
    rng = random.Random(1)
    for _ in range(300):
        capacity = rng.choice([1, 7, 12, 30])
        lengths = np.array([rng.randint(1, capacity) for _ in range(rng.randint(1, 8))])
        loads = np.bincount(packing.best_fit_decreasing(lengths, capacity), lengths)
        bound = packing.lower_bound(lengths, capacity)
        optimum = brute_force_min_bins(lengths, capacity)
        assert lengths.sum() / capacity <= bound <= optimum <= len(loads)
        assert loads.max() <= capacity


@pytest.mark.parametrize(
    "lengths, optimum", [([34] * 30, 15), ([70] * 10 + [35] * 10, 15)]
)
def test_lower_bound_is_tighter_than_total_length_bound(lengths, optimum):
    assert packing.lower_bound(np.array(lengths), 100) == optimum


def test_exchanges_reduce_sequence_count(spark):
    rng = random.Random(2)
    rows = [(n, rng.randint(15, 100)) for n in range(640)]
    pieces = make_df(spark, "item bigint, length int", rows)
    baseline, with_exchanges = (
        packing.pack(pieces, 100, 40, n_exchanges).collect() for n_exchanges in (0, 3)
    )
    assert_same_rows([row[:2] for row in with_exchanges], rows)
    assert validate_and_count_sequences(
        with_exchanges, 100
    ) < validate_and_count_sequences(baseline, 100)


def test_edge_case_documents_round_trip_through_packing(spark):
    docs = make_documents_df(spark, edge_case_documents())
    expected = []
    for doc_id, text in edge_case_documents():
        ids = [*reference_token_ids(TOKENIZER, text), 0]
        for start in range(0, len(ids), 256):
            expected.append(
                (doc_id, packed(ids[start : start + 256]), start // 256, start)
            )
    packed_pieces = packing.pack(
        packing.tokenize_and_split(docs, resolve_tokenizer_path(TOKENIZER), 256, 0), 256
    )
    rows = packed_pieces.collect()
    assert_same_rows(
        [(row.doc_id, row.ids, row.piece, row.start) for row in rows], expected
    )

    sequences = packing.assemble_sequences(packed_pieces).collect()
    assert len(sequences) == validate_and_count_sequences(rows, 256)
    recovered = [
        (span.doc_id, sequence.ids[4 * span.offset :][: 4 * span.length])
        for sequence in sequences
        for span in sequence.spans
    ]
    assert_same_rows(recovered, [piece[:2] for piece in expected])


def test_pack_handles_empty_input_and_rejects_invalid_lengths(spark):
    pieces = packing.tokenize_and_split(
        make_documents_df(spark, []), resolve_tokenizer_path(TOKENIZER), 256, 0
    )
    assert packing.pack(pieces, 256).collect() == []
    with pytest.raises(ValueError, match="3 pieces"):
        packing.pack(make_df(spark, "length int", [(None,), (0,), (5,), (9,)]), 8)
