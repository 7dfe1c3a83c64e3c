"""Approximate nearest neighbour search by inner product, using an IVF index with ADSampling.

Adding one dimension maps all vectors onto the unit sphere, where maximum inner product equals
minimum distance. The vectors are randomly rotated and assigned to inverted lists by k-means. The
index stores the rotated vectors in column blocks, and a query scans its nearest lists block by
block. Because the rotation spreads distance evenly across dimensions, a hypothesis test on the
partial distance prunes most candidates early (Gao and Long, 2023). The rest are scored exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, explode, expr, lit, pmod

from stowbook.llm import exact_search, vectors
from stowbook.llm.vectors import top_k_hits, embeddings_to_matrix
from stowbook.llm.workers import (
    from_buffers,
    to_buffers,
    enumerate_runs,
    sizes_to_offsets,
    broadcast_per_worker,
)
from stowbook.plans.combine import literal_table
from stowbook.plans.scratch import materialize
from stowbook.plans.sizing import iter_chunks

BLOCK_DIMENSIONS = 16
# The probability of pruning a true neighbour decays exponentially with the square of this value.
SIGNIFICANCE = 2.1
# Allows for float32 rounding error in squared distances on the unit sphere.
TOLERANCE = 1e-5
TILE_ROWS = 1024
# Once less than this fraction of a tile's pairs remains, gathering them is faster than a matmul.
SPARSE_FRACTION = 1 / 32
SCORING_BATCH_PAIRS = 4096

SAMPLES_PER_LIST = 16
K_MEANS_ITERATIONS = 8


@dataclass(frozen=True)
class Quantizer:
    """Coarse quantizer that maps vectors to the rotated unit sphere and then to inverted lists."""

    largest_norm: float
    rotation: np.ndarray
    centroids: np.ndarray

    @property
    def n_dimensions(self) -> int:
        return len(self.rotation) - 1

    @property
    def blocks(self) -> dict[str, slice]:
        """Mapping from each block column of the index to the dimensions it stores."""
        n_blocks = max(1, len(self.rotation) // BLOCK_DIMENSIONS)
        offsets = np.linspace(0, len(self.rotation), n_blocks + 1).astype(int).tolist()
        return {
            f"block_{n}": slice(offsets[n], offsets[n + 1]) for n in range(n_blocks)
        }

    def place_candidates(self, embeddings: pa.ChunkedArray) -> np.ndarray:
        scaled = (
            embeddings_to_matrix(embeddings, self.n_dimensions).astype(float)
            / self.largest_norm
        )
        extra_dimension = np.sqrt(
            np.maximum(1 - (scaled**2).sum(axis=1, keepdims=True), 0)
        )
        return np.hstack([scaled, extra_dimension]) @ self.rotation

    def place_queries(self, embeddings: pa.ChunkedArray) -> np.ndarray:
        matrix = embeddings_to_matrix(embeddings, self.n_dimensions).astype(float)
        return _normalize_rows(matrix) @ self.rotation[:-1]

    def lists_by_nearness(self, embeddings: pa.ChunkedArray) -> np.ndarray:
        return np.argsort(
            -self.place_queries(embeddings) @ self.centroids.T, axis=1, kind="stable"
        )


@dataclass(frozen=True)
class Index:
    """IVF index whose ``rows`` hold each valid vector with its ``list_no``, ``shard`` and blocks.

    The inverted lists are concatenated and split into shards of ``shard_rows`` rows, so a large
    list spans several shards and small lists share one.
    """

    quantizer: Quantizer
    list_sizes: np.ndarray
    shard_rows: int
    rows: DataFrame


def nearest_neighbours(
    queries: DataFrame, corpus: DataFrame, k: int, target_recall: float = 0.97
) -> DataFrame:
    """Index the corpus, tune the number of probes for ``target_recall``, and run ``search``."""
    index = build_index(corpus)
    return search(index, queries, k, tune_n_probes(index, queries, k, target_recall))


def build_index(
    corpus: DataFrame,
    n_lists: int | None = None,
    sample_components: int = 8 << 20,
    seed: int = 0,
) -> Index:
    """Index all valid vectors in ``n_lists`` lists, by default the square root of the row count.

    Only the centroids are fitted on a sample, which holds at most ``sample_components`` values.
    """
    spark = corpus.sparkSession
    corpus = _clean_vectors(corpus)
    agg_exprs = count("*"), F.max(F.size("embedding")), F.max(vectors.squared_norm())
    n_rows, n_dimensions, max_squared_norm = corpus.agg(*agg_exprs).fillna(1).first()
    n_sampled = min(n_rows, max(1, sample_components // n_dimensions))
    n_lists = max(1, min(n_lists or math.isqrt(n_rows), n_sampled // SAMPLES_PER_LIST))

    rng = np.random.default_rng(seed)
    rotation = np.linalg.qr(rng.normal(size=(n_dimensions + 1,) * 2))[0]
    quantizer = Quantizer(math.sqrt(max_squared_norm), rotation, centroids=rotation[:1])
    if n_rows:
        sample = _sample_by_hash(corpus, n_rows, n_sampled).toArrow().sort_by("vec_id")
        centroids = _fit_k_means(
            quantizer.place_candidates(sample["embedding"]), n_lists, rng
        )
        quantizer = replace(quantizer, centroids=centroids)

    quantizer_bc = broadcast_per_worker(spark, lambda: quantizer)
    blocks_ddl = ", ".join(f"{block} binary" for block in quantizer.blocks)
    schema = f"{corpus.schema.toDDL()}, list_no bigint, {blocks_ddl}"
    assigned_df = materialize(
        corpus.mapInArrow(
            lambda batches: _assign_to_lists(batches, quantizer_bc.value), schema
        )
    )
    sizes = np.zeros(len(quantizer.centroids), np.int64)
    for list_no, size in assigned_df.groupBy("list_no").count().collect():
        sizes[list_no] = size

    shard_rows = vectors.shard_rows(corpus, n_rows, n_dimensions)
    spans = zip(range(len(sizes)), sizes_to_offsets(sizes).tolist(), sizes.tolist())
    lists_df = literal_table(spark, "list_no bigint, start bigint, size bigint", spans)
    shard = expr(f"(start + pmod(xxhash64(vec_id), size)) div {shard_rows}")
    index_df = (
        assigned_df.join(lists_df, "list_no")
        .withColumn("shard", shard)
        .drop("start", "size")
    )
    return Index(quantizer, sizes, shard_rows, index_df)


def search(index: Index, queries: DataFrame, k: int, n_probes: int) -> DataFrame:
    """Return ``vec_id``, ``score`` and ``rank`` of the approximate top ``k`` per ``query_id``.

    Each query probes its ``n_probes`` nearest lists, plus more if needed to reach ``k``
    candidates. The query's own id is excluded, and ties are broken by the smaller id. The score is
    the inner product of the original vectors, in double precision.

    Null and zero vectors are dropped, as are those with a null id, a null or non-finite component,
    or a squared norm that overflows a double. Rows are deduplicated by id, and shorter vectors are
    zero-padded. A query without candidates produces no rows. Other columns are ignored.
    """
    if min(k, n_probes) < 1:
        raise ValueError(f"k and n_probes must be at least 1, not {k} and {n_probes}")
    queries = _clean_vectors(queries)
    quantizer = index.quantizer
    sizes = index.list_sizes
    quantizer_bc = broadcast_per_worker(queries.sparkSession, lambda: quantizer)
    route = partial(
        _route_queries, sizes=sizes, shard_rows=index.shard_rows, k=k, n_probes=n_probes
    )
    schema = f"{queries.schema.toDDL()}, probed binary, shards array<bigint>"
    routed_df = materialize(
        queries.mapInArrow(lambda batches: route(batches, quantizer_bc.value), schema)
    )
    shard_hits_df = vectors.scan_cells(
        routed_df.withColumn("shard", explode("shards")).drop("shards"),
        index.rows,
        lambda shard_queries, shard: _scan_shard(
            shard_queries, shard, quantizer_bc.value, k
        ),
        vectors.max_cell_rows(quantizer.n_dimensions),
        "double",
    )
    return vectors.merge_top_k(
        shard_hits_df, math.ceil(sizes.sum() / index.shard_rows), k
    )


def tune_n_probes(
    index: Index,
    queries: DataFrame,
    k: int,
    target_recall: float,
    sample_queries: int = 256,
) -> int:
    """Return the fewest probes whose lists contain ``target_recall`` of the true neighbours.

    Ground truth comes from an exact search of the whole index for ``sample_queries`` queries.
    """
    queries = _clean_vectors(queries)
    sample_df = materialize(_sample_by_hash(queries, queries.count(), sample_queries))
    ground_truth_df = exact_search.top_k(sample_df, index.rows, k)
    true_lists = (
        index.rows.join(broadcast(ground_truth_df), "vec_id")
        .select("query_id", "list_no")
        .toArrow()
    )
    if not true_lists.num_rows:
        return 1
    sample = sample_df.toArrow().sort_by("vec_id")
    list_ranks = np.argsort(
        index.quantizer.lists_by_nearness(sample["embedding"]), axis=1
    )
    probes_needed = (
        list_ranks[
            np.searchsorted(sample["vec_id"], true_lists["query_id"]),
            true_lists["list_no"],
        ]
        + 1
    )
    return int(np.quantile(probes_needed, target_recall, method="higher"))


def measure_recall(
    results_df: DataFrame, queries: DataFrame, corpus: DataFrame, k: int
) -> float:
    """Return recall@k against exact search. A result tied with a true neighbour counts as a hit."""
    ground_truth = exact_search.top_k(
        _clean_vectors(queries), _clean_vectors(corpus), k
    ).groupBy("query_id")
    thresholds_df = materialize(
        ground_truth.agg(count("*").alias("n_true"), F.min("score").alias("bar"))
    )
    hits_df = results_df.join(thresholds_df, "query_id").filter(
        "score >= bar - 1e-12 * abs(bar)"
    )
    (n_true,) = thresholds_df.agg(F.sum("n_true")).first()
    return hits_df.count() / n_true if n_true else 1.0


def scan_tile(
    queries: np.ndarray, blocks: list[np.ndarray], bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (query, candidate) index pairs within each query's squared distance bound.

    After each block, a pair is pruned if its partial distance, extrapolated to all dimensions,
    exceeds the bound by more than the random rotation can account for.
    """
    n_dimensions = queries.shape[1]
    n_scanned = 0
    pairs = None
    distances = np.zeros((len(queries), len(blocks[0])), np.float32)
    for block in blocks:
        query_block = queries[:, n_scanned:][:, : block.shape[1]]
        n_scanned = n_scanned + block.shape[1]
        margin = (1 + SIGNIFICANCE / math.sqrt(n_scanned)) ** 2
        thresholds = (
            bounds * min(1, margin * n_scanned / n_dimensions) + TOLERANCE
        ).astype(np.float32)
        if pairs is None:
            distances += (query_block**2).sum(axis=1)[:, None] + (block**2).sum(axis=1)
            distances -= 2 * query_block @ block.T
            is_active = distances <= thresholds[:, None]
            if (
                n_scanned == n_dimensions
                or np.count_nonzero(is_active) < SPARSE_FRACTION * is_active.size
            ):
                pairs = np.array(np.nonzero(is_active))
                distances = distances[is_active]
        else:
            distances += ((query_block[pairs[0]] - block[pairs[1]]) ** 2).sum(axis=1)
            is_active = distances <= thresholds[pairs[0]]
            pairs = pairs[:, is_active]
            distances = distances[is_active]
    return pairs[0], pairs[1]


class _ShardScan:
    """Tracks the running top-k hits of a batch of queries and the resulting pruning bounds."""

    def __init__(
        self, queries: pa.Table, shard: pa.Table, quantizer: Quantizer, k: int
    ):
        self._k = k
        self._query_ids = queries["vec_id"].to_numpy()
        self._ids = shard["vec_id"].to_numpy()
        self._queries = embeddings_to_matrix(
            queries["embedding"], quantizer.n_dimensions
        )
        self._originals = embeddings_to_matrix(
            shard["embedding"], quantizer.n_dimensions
        )
        self._points = quantizer.place_queries(queries["embedding"]).astype(np.float32)
        self._blocks = [
            _unpack_rows(shard[block], np.float32, dimensions.stop - dimensions.start)
            for block, dimensions in quantizer.blocks.items()
        ]
        norms = np.linalg.norm(self._queries.astype(float), axis=1)
        self._scales = np.maximum(norms * quantizer.largest_norm, np.finfo(float).tiny)
        self._scores = np.full((queries.num_rows, k), -np.inf)
        self._hit_ids = np.zeros((queries.num_rows, k), np.int64)

    def visit(self, query_idx: np.ndarray, candidate_idx: np.ndarray) -> None:
        """Scan the given candidates for the given queries and update their top-k hits."""
        blocks = [block[candidate_idx] for block in self._blocks]
        rows, columns = scan_tile(
            self._points[query_idx], blocks, self._bounds(query_idx, blocks)
        )
        query_idx, candidate_idx = query_idx[rows], candidate_idx[columns]
        is_not_self = self._query_ids[query_idx] != self._ids[candidate_idx]
        if is_not_self.any():
            self._admit(query_idx[is_not_self], candidate_idx[is_not_self])

    def hits(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        is_hit = self._scores > -np.inf
        return np.nonzero(is_hit)[0], self._scores[is_hit], self._hit_ids[is_hit]

    def _bounds(self, query_idx: np.ndarray, blocks: list[np.ndarray]) -> np.ndarray:
        """Return each query's k-th best squared distance, or an initial bound from ``blocks``."""
        cosines = self._scores[query_idx, -1] / self._scales[query_idx]
        is_unbounded = np.isinf(cosines)
        if is_unbounded.any() and len(blocks[0]) > self._k:
            tile_cosines = self._points[query_idx[is_unbounded]] @ np.hstack(blocks).T
            cosines[is_unbounded] = np.partition(tile_cosines, -self._k - 1, axis=1)[
                :, -self._k - 1
            ]
        return 2 - 2 * cosines

    def _admit(self, query_idx: np.ndarray, candidate_idx: np.ndarray) -> None:
        scores = np.empty(len(query_idx))
        for start in range(0, len(query_idx), SCORING_BATCH_PAIRS):
            batch = slice(start, start + SCORING_BATCH_PAIRS)
            products = (
                self._queries[query_idx[batch]].astype(float)
                * self._originals[candidate_idx[batch]]
            )
            # Sum sequentially so that identical vectors get identical scores in every task.
            scores[batch] = products.cumsum(axis=1)[:, -1]
        updated_idx = np.unique(query_idx)
        query_idx, scores, ids = top_k_hits(
            np.concatenate([query_idx, updated_idx.repeat(self._k)]),
            np.concatenate([scores, self._scores[updated_idx].ravel()]),
            np.concatenate(
                [self._ids[candidate_idx], self._hit_ids[updated_idx].ravel()]
            ),
            self._k,
        )
        self._scores[updated_idx] = scores.reshape(-1, self._k)
        self._hit_ids[updated_idx] = ids.reshape(-1, self._k)


def _scan_shard(
    queries: pa.Table, shard: pa.Table, quantizer: Quantizer, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    scan = _ShardScan(queries, shard, quantizer, k)
    list_nos = shard["list_no"].to_numpy()
    probed = _unpack_rows(
        queries["probed"], np.uint8, math.ceil(len(quantizer.centroids) / 8)
    )
    for list_no in np.unique(list_nos).tolist():
        query_idx = np.flatnonzero(probed[:, list_no // 8] & (1 << list_no % 8))
        candidate_idx = np.flatnonzero(list_nos == list_no)
        for candidate_start in range(0, len(candidate_idx), TILE_ROWS):
            for query_start in range(0, len(query_idx), TILE_ROWS):
                scan.visit(
                    query_idx[query_start:][:TILE_ROWS],
                    candidate_idx[candidate_start:][:TILE_ROWS],
                )
    return scan.hits()


def _clean_vectors(df: DataFrame) -> DataFrame:
    has_valid_norm = vectors.squared_norm().between(
        math.ulp(0), float(np.finfo(float).max)
    )
    return vectors.deduplicate_vectors(
        vectors.filter_valid_vectors(df).filter(has_valid_norm)
    )


def _sample_by_hash(df: DataFrame, n_rows: int, sample_size: int) -> DataFrame:
    """Sample up to ``sample_size`` rows by id hash. A pre-filter keeps most rows out of the sort."""
    hash_fraction = pmod(F.hash("vec_id"), lit(1 << 30)) / (1 << 30)
    oversampled_df = df.filter(hash_fraction * n_rows < 2 * sample_size + 64)
    return oversampled_df.orderBy(hash_fraction, "vec_id").limit(sample_size)


def _fit_k_means(
    points: np.ndarray, n_lists: int, rng: np.random.Generator
) -> np.ndarray:
    """Fit spherical k-means and return the centroids. Empty clusters keep their last centroid."""
    centroids = points[rng.permutation(len(points))[:n_lists]]
    for _ in range(K_MEANS_ITERATIONS):
        sums = np.zeros_like(centroids)
        for tile in np.array_split(points, math.ceil(len(points) / TILE_ROWS)):
            np.add.at(sums, np.argmax(tile @ centroids.T, axis=1), tile)
        centroids = np.where(
            sums.any(axis=1, keepdims=True), _normalize_rows(sums), centroids
        )
    return centroids


def _assign_to_lists(
    batches: Iterator[pa.RecordBatch], quantizer: Quantizer
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, TILE_ROWS):
        points = quantizer.place_candidates(chunk["embedding"])
        nearest_list = np.argmax(points @ quantizer.centroids.T, axis=1)
        chunk = chunk.append_column("list_no", pa.array(nearest_list))
        for block, dimensions in quantizer.blocks.items():
            chunk = chunk.append_column(
                block, _pack_rows(points[:, dimensions].astype(np.float32))
            )
        yield from chunk.to_batches()


def _route_queries(
    batches: Iterator[pa.RecordBatch],
    quantizer: Quantizer,
    sizes: np.ndarray,
    shard_rows: int,
    k: int,
    n_probes: int,
) -> Iterator[pa.RecordBatch]:
    """Add a ``probed`` bitmap of each query's lists to probe, and the ``shards`` that hold them."""
    offsets = sizes_to_offsets(sizes)
    first_shards = offsets[:-1] // shard_rows
    n_shards = np.where(
        sizes > 0, (offsets[1:] - 1) // shard_rows - first_shards + 1, 0
    )
    segment_lists, segment_idx = enumerate_runs(n_shards)
    segment_shards = first_shards[segment_lists] + segment_idx
    for chunk in iter_chunks(batches, TILE_ROWS):
        order = quantizer.lists_by_nearness(chunk["embedding"])
        n_preceding = sizes[order].cumsum(axis=1) - sizes[order]
        probed = np.zeros(order.shape, bool)
        np.put_along_axis(
            probed, order, (np.arange(len(sizes)) < n_probes) | (n_preceding <= k), 1
        )
        shards = [
            np.unique(segment_shards[list_mask[segment_lists]]) for list_mask in probed
        ]
        chunk = chunk.append_column(
            "probed", _pack_rows(np.packbits(probed, axis=1, bitorder="little"))
        )
        yield from chunk.append_column(
            "shards", pa.array(shards, pa.list_(pa.int64()))
        ).to_batches()


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(
        np.linalg.norm(matrix, axis=1, keepdims=True), np.finfo(float).tiny
    )


def _pack_rows(matrix: np.ndarray) -> pa.BinaryArray:
    """Serialize each matrix row as one binary value."""
    return from_buffers(matrix.tobytes(), np.arange(len(matrix) + 1) * matrix[0].nbytes)


def _unpack_rows(packed: pa.ChunkedArray, dtype: type, width: int) -> np.ndarray:
    data = (
        to_buffers(packed.cast(pa.binary()).combine_chunks())[0] if len(packed) else b""
    )
    return np.frombuffer(data, dtype).reshape(len(packed), width)
