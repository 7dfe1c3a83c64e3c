"""Shared helpers for exact and approximate vector search: validation, blocking and top-k merging.

A *cell* pairs one block of queries with one corpus shard, both of bounded size, and is processed
in a single UDF call. Each query's top-k hits are stored in one array, so a cell returns one row per
query regardless of how many candidates it scans. Nothing that grows with the data is broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bitwise_not,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    forall,
    isnotnull,
    lit,
    pmod,
    posexplode,
    sort_array,
    xxhash64,
)

from stowbook.llm.workers import enumerate_runs, sizes_to_offsets
from stowbook.plans.scratch import materialize
from stowbook.plans.sizing import shuffle_partitions

# Maximum number of vector components in a corpus shard or query block.
CELL_COMPONENTS = 4 << 20
MERGE_FAN_IN = 64


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Select ``vec_id`` and ``embedding`` from rows with a non-null id and only finite components."""
    is_finite = forall("embedding", lambda component: F.abs(component) < math.inf)
    valid_vectors = vectors.filter(isnotnull("vec_id") & is_finite)
    return valid_vectors.select(col("vec_id").cast("bigint"), "embedding")


def deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    """Keep the lexicographically largest embedding per ``vec_id`` and materialize the result."""
    return materialize(
        vectors.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))
    )


def squared_norm() -> Column:
    return aggregate(
        col("embedding").cast("array<double>"), lit(0.0), lambda acc, x: acc + x * x
    )


def max_cell_rows(n_dimensions: int) -> int:
    """Return the maximum number of vectors in a query block or corpus shard."""
    return max(1, CELL_COMPONENTS // max(n_dimensions, 1))


def shard_rows(corpus: DataFrame, n_rows: int, n_dimensions: int) -> int:
    """Return the rows per shard: within the cell limit, and few enough to give each core a shard."""
    n_cores = corpus.sparkSession.sparkContext.defaultParallelism
    return min(max_cell_rows(n_dimensions), max(1, math.ceil(n_rows / n_cores)))


def scan_cells(
    routed_queries: DataFrame,
    corpus: DataFrame,
    scan_fn: Callable[[pa.Table, pa.Table], tuple[np.ndarray, np.ndarray, np.ndarray]],
    block_rows: int,
    score_type: str,
) -> DataFrame:
    """Return each query's top hits in every ``shard`` it is routed to.

    A shard's queries are hashed into blocks of about ``block_rows``, so a hot shard is spread
    across tasks. ``scan_fn`` receives a cell's queries and corpus shard, both sorted by id. It must
    return the hits as query row indices, scores and ids, sorted by row index.
    """
    n_blocks = ceil(count("*") / block_rows).alias("n_blocks")
    block_counts = materialize(routed_queries.groupBy("shard").agg(n_blocks))
    hashed_block = pmod(xxhash64("vec_id"), "n_blocks")
    all_blocks = explode(expr("sequence(0, n_blocks - 1)"))
    query_groups, corpus_groups = (
        df.join(block_counts, "shard")
        .select(*df.columns, block.alias("block"))
        .repartition(shuffle_partitions(corpus.sparkSession), "shard", "block")
        .groupBy("shard", "block")
        for df, block in [(routed_queries, hashed_block), (corpus, all_blocks)]
    )

    def scan_cell(queries: pa.Table, shard: pa.Table) -> pa.Table:
        queries = queries.sort_by("vec_id")
        rows, scores, ids = scan_fn(queries, shard.sort_by("vec_id"))
        # Invert the id so that a descending sort ranks by score and breaks ties by smaller id.
        hits = pa.StructArray.from_arrays([scores, ~ids], ["score", "inverted_id"])
        offsets = sizes_to_offsets(
            np.bincount(rows, minlength=queries.num_rows)
        ).astype(np.int32)
        hit_lists = pa.ListArray.from_arrays(offsets, hits)
        return pa.table(
            {
                "query_id": queries["vec_id"],
                "shard": queries["shard"],
                "hits": hit_lists,
            }
        )

    hit_type = f"struct<score: {score_type}, inverted_id: bigint>"
    schema = f"query_id bigint, shard bigint, hits array<{hit_type}>"
    return query_groups.cogroup(corpus_groups).applyInArrow(scan_cell, schema)


def merge_top_k(hit_lists: DataFrame, n_shards: int, k: int) -> DataFrame:
    """Merge per-shard hits by tree aggregation and return each query's top ``k``, one per row."""
    top_hits = F.slice(sort_array(flatten(collect_list("hits")), asc=False), 1, k)
    while n_shards > 1:
        parent_shard = expr(f"shard div {MERGE_FAN_IN}").alias("shard")
        hit_lists = hit_lists.groupBy("query_id", parent_shard).agg(
            top_hits.alias("hits")
        )
        n_shards = math.ceil(n_shards / MERGE_FAN_IN)
    return hit_lists.select(
        "query_id", posexplode("hits").alias("place", "hit")
    ).select(
        "query_id",
        (col("place") + 1).alias("rank"),
        bitwise_not("hit.inverted_id").alias("vec_id"),
        "hit.score",
    )


def top_k_hits(
    rows: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the top ``k`` hits per query row, sorted by row. Score ties go to the smaller id."""
    order = np.lexsort((~ids, scores, -rows))[::-1]
    order = order[enumerate_runs(np.bincount(rows))[1] < k]
    return rows[order], scores[order], ids[order]


def embeddings_to_matrix(
    embeddings: pa.Array | pa.ChunkedArray, n_dimensions: int
) -> np.ndarray:
    """Return a matrix with one row per vector, zero-padded or truncated to ``n_dimensions``."""
    vectors = (
        embeddings.combine_chunks()
        if isinstance(embeddings, pa.ChunkedArray)
        else embeddings
    )
    components = vectors.flatten().to_numpy()
    lengths = vectors.value_lengths().to_numpy()
    if (lengths == n_dimensions).all():
        return components.reshape(len(vectors), n_dimensions)
    matrix = np.zeros((len(vectors), n_dimensions), components.dtype)
    row, column = enumerate_runs(lengths)
    in_bounds = column < n_dimensions
    matrix[row[in_bounds], column[in_bounds]] = components[in_bounds]
    return matrix
