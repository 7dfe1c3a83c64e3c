"""Exact top-k search by inner product.

Every block of queries is paired with every corpus shard. Scores are computed by tiled matrix
multiplication, and each tile is reduced to its top hits by partial selection. The per-shard top-k
lists are then merged with a tree reduction.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    explode,
    expr,
    floor,
    lit,
    pmod,
    size,
    transform,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from stowbook.llm import vectors
from stowbook.llm.vectors import top_k_hits, embeddings_to_matrix

TILE_QUERIES, TILE_CANDIDATES = 256, 4096
# Doubles represent every integer below this value exactly.
MAX_EXACT_DOUBLE_INT = 2**53


def quantize(df: DataFrame, scale: int) -> DataFrame:
    """Drop invalid vectors and quantize each component to ``floor(scale * x)`` within 64 bits."""
    quantized = transform("embedding", lambda x: floor(x.cast("double") * scale))
    return vectors.filter_valid_vectors(df).withColumn("embedding", quantized)


def top_k(queries: DataFrame, corpus: DataFrame, k: int) -> DataFrame:
    """Return ``vec_id``, ``score`` and ``rank`` of the top ``k`` candidates per ``query_id``.

    The whole corpus is searched except for the query's own id, and ties are broken by the smaller
    id. If both tables hold integers, scores are exact integers clamped to the 64-bit range, so
    scores that overflow tie at the limit. Otherwise scores are doubles.

    Null vectors are dropped, as are those with a null id or a null or non-finite component. Rows
    are deduplicated by id, and shorter vectors are zero-padded. A query without candidates produces
    no rows. Other columns are ignored.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    queries, corpus = (
        vectors.deduplicate_vectors(vectors.filter_valid_vectors(df))
        for df in (queries, corpus)
    )
    n_rows, n_dimensions = (
        corpus.agg(count("*"), F.max(size("embedding"))).fillna(0).first()
    )
    n_shards = max(
        1, math.ceil(n_rows / vectors.shard_rows(corpus, n_rows, n_dimensions))
    )
    element_types = [
        df.schema["embedding"].dataType.elementType for df in (queries, corpus)
    ]
    is_integral = all(
        isinstance(element_type, IntegralType) for element_type in element_types
    )

    shard_hits_df = vectors.scan_cells(
        queries.withColumn("shard", explode(expr(f"sequence(0L, {n_shards - 1})"))),
        corpus.withColumn("shard", pmod(xxhash64("vec_id"), lit(n_shards))),
        partial(_scan_shard, k=k, n_dimensions=n_dimensions, is_integral=is_integral),
        vectors.max_cell_rows(n_dimensions),
        "bigint" if is_integral else "double",
    )
    return vectors.merge_top_k(shard_hits_df, n_shards, k)


def _scan_shard(
    queries: pa.Table, shard: pa.Table, k: int, n_dimensions: int, is_integral: bool
) -> tuple[np.ndarray, ...]:
    query_ids = queries["vec_id"].to_numpy()
    ids = shard["vec_id"].to_numpy()
    query_matrix, shard_matrix = (
        embeddings_to_matrix(table["embedding"], n_dimensions)
        for table in (queries, shard)
    )
    dtype = (
        _choose_exact_dtype(query_matrix, shard_matrix) if is_integral else np.float64
    )
    query_matrix = query_matrix.astype(dtype)
    shard_matrix = shard_matrix.astype(dtype)
    empty_hits = ids[:0], np.empty(0, np.int64 if is_integral else np.float64), ids[:0]

    results = [empty_hits]
    for query_start in range(0, len(query_matrix), TILE_QUERIES):
        hits = empty_hits
        for candidate_start in range(0, len(shard_matrix), TILE_CANDIDATES):
            tile = (
                query_matrix[query_start:][:TILE_QUERIES]
                @ shard_matrix[candidate_start:][:TILE_CANDIDATES].T
            )
            tile = _replace_non_finite(tile, is_integral)
            # Select k + 1 because the query itself may be among the top hits.
            rows, columns = _top_k_indices(tile, k + 1)
            scores = tile[rows, columns].astype(empty_hits[1].dtype)
            rows = query_start + rows
            candidate_ids = ids[candidate_start + columns]
            is_not_self = candidate_ids != query_ids[rows]
            new_hits = (
                rows[is_not_self],
                scores[is_not_self],
                candidate_ids[is_not_self],
            )
            hits = top_k_hits(*map(np.concatenate, zip(hits, new_hits)), k)
        results.append(hits)
    return tuple(map(np.concatenate, zip(*results)))


def _choose_exact_dtype(left: np.ndarray, right: np.ndarray) -> type:
    """Return the fastest dtype in which all inner products of these integer matrices are exact."""
    max_magnitudes = [
        max(int(m.max(initial=1)), -int(m.min(initial=0))) for m in (left, right)
    ]
    bound = left.shape[1] * math.prod(max_magnitudes)
    if bound < MAX_EXACT_DOUBLE_INT:
        return np.float64
    return np.int64 if bound <= np.iinfo(np.int64).max else object


def _replace_non_finite(tile: np.ndarray, is_integral: bool) -> np.ndarray:
    if tile.dtype == object:
        return tile.clip(np.iinfo(np.int64).min, np.iinfo(np.int64).max).astype(
            np.int64
        )
    return tile if is_integral else np.nan_to_num(tile, copy=False)


def _top_k_indices(tile: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each row's top ``k`` scores without sorting. Lower columns win ties."""
    k = min(k, tile.shape[1])
    kth_score = np.partition(tile, -k, axis=1)[:, -k, None]
    is_selected = tile >= kth_score
    tied_rows = np.flatnonzero(is_selected.sum(axis=1) > k)
    is_above = tile[tied_rows] > kth_score[tied_rows]
    is_equal = tile[tied_rows] == kth_score[tied_rows]
    n_remaining = k - is_above.sum(axis=1, keepdims=True)
    is_selected[tied_rows] = is_above | (
        is_equal & (is_equal.cumsum(axis=1) <= n_remaining)
    )
    return np.nonzero(is_selected)
