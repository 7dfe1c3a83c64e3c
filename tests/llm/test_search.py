"""Test exact and approximate vector search against brute-force results."""

import math

import numpy as np
import pytest

from stowbook.llm import approximate_search, exact_search, vectors
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.samples import (
    brute_force_top_k,
    embeddings,
    random_vectors,
    invalid_vectors,
)


def test_exact_search_across_many_shards_blocks_and_tiles(spark, monkeypatch):
    monkeypatch.setattr(vectors, "CELL_COMPONENTS", 4 * 30)
    monkeypatch.setattr(vectors, "MERGE_FAN_IN", 3)
    monkeypatch.setattr(exact_search, "TILE_QUERIES", 7)
    monkeypatch.setattr(exact_search, "TILE_CANDIDATES", 11)
    valid_vectors = random_vectors(300, 4) + [(-5, [0.0] * 4), (305, [1.5]), (310, [])]
    embeddings_df = embeddings(
        spark, valid_vectors + valid_vectors[:20] + invalid_vectors(400)
    )
    corpus_df = exact_search.quantize(embeddings_df, 4)
    quantized = {n: [math.floor(4 * x) for x in vector] for n, vector in valid_vectors}
    expected = brute_force_top_k(
        {n: v for n, v in quantized.items() if n % 5 == 0}, quantized, 5
    )
    assert_same_rows(
        exact_search.top_k(corpus_df.filter("vec_id % 5 = 0"), corpus_df, 5), expected
    )


@pytest.mark.parametrize(
    "large", [2**30, 2**62], ids=["beyond doubles", "beyond 64 bits"]
)
def test_large_integer_scores_are_exact(spark, large):
    vectors_by_id = {1: [large, 1], 2: [large, 2], 3: [-large, 3], 4: [1, 1]}
    df = embeddings(spark, vectors_by_id.items(), "bigint")
    assert_same_rows(
        exact_search.top_k(df, df, 5),
        brute_force_top_k(vectors_by_id, vectors_by_id, 5),
    )


@pytest.mark.parametrize(
    "search", [exact_search.top_k, approximate_search.nearest_neighbours]
)
@pytest.mark.parametrize("rows", [[], [(1, [1.0])]], ids=["empty", "alone"])
def test_query_without_candidates_returns_no_rows(spark, search, rows):
    df = embeddings(spark, rows)
    assert search(df, df, 3).collect() == []


def test_approximate_search_returns_all_candidates_when_fewer_than_k(spark):
    valid_vectors = random_vectors(70, 40) + [(-1, [2.0])]
    df = embeddings(
        spark,
        valid_vectors + valid_vectors[:5] + [(99, [0.0] * 40)] + invalid_vectors(100),
    )
    result_df = approximate_search.search(
        approximate_search.build_index(df), df, 80, n_probes=1
    )
    assert_same_rows(
        result_df, brute_force_top_k(dict(valid_vectors), dict(valid_vectors), 80)
    )


def test_recall_and_exact_scores_with_skewed_inverted_list(spark):
    vectors_by_id = dict(random_vectors(3000, 64))
    corpus_df = embeddings(spark, vectors_by_id.items())
    queries_df = corpus_df.filter("vec_id % 50 = 0")
    index = approximate_search.build_index(corpus_df)
    shard_sizes = [size for _, size in index.rows.groupBy("shard").count().collect()]
    assert sum(shard_sizes) == 3000 and max(shard_sizes) < 1.3 * index.shard_rows

    n_probes = approximate_search.tune_n_probes(
        index, queries_df, 10, target_recall=0.95
    )
    assert n_probes < len(index.list_sizes)
    result_df = approximate_search.search(index, queries_df, 10, n_probes)
    actual = collect_rows(result_df)
    expected = brute_force_top_k(
        {n: v for n, v in vectors_by_id.items() if n % 50 == 0}, vectors_by_id, 10
    )
    recall = len(
        {(q, n) for q, _, n, _ in actual} & {(q, n) for q, _, n, _ in expected}
    ) / len(expected)
    assert len(actual) == len(expected) and recall >= 0.9
    assert approximate_search.measure_recall(
        result_df, queries_df, corpus_df, 10
    ) == pytest.approx(recall, abs=0.01)
    assert all(
        score == pytest.approx(np.dot(vectors_by_id[q], vectors_by_id[n]), 1e-12)
        for q, _, n, score in actual
    )
    assert sorted(actual) == sorted(actual, key=lambda hit: (hit[0], -hit[3], hit[2]))


def test_scan_prunes_candidates_after_first_block():
    candidates = np.full((100, 128), 0.05, np.float32)
    # These candidates are within the distance bound, but their distance is concentrated in
    # the first block, which is implausible for rotated vectors, so they are pruned early.
    candidates[2:] = [0.2] * 16 + [0] * 112
    candidates[1, -1] = 1
    blocks = np.split(candidates, 8, axis=1)
    query = np.zeros((1, 128), np.float32)
    assert approximate_search.scan_tile(query, blocks, np.array([1.0]))[1].tolist() == [
        0
    ]
