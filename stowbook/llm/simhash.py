"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and BK-trees.

Fingerprints are deduplicated first, so exact copies add no search cost. The bits are split into
``radius + 2`` blocks, and two fingerprints within the radius match on at least two of them (Manku
et al., 2007). Each pair of blocks therefore serves as a bucket key, and buckets with a single
fingerprint are dropped. Each bucket is hashed into shards of bounded size, each shard is indexed by
a BK-tree, and the bucket's fingerprints probe those trees. Tasks emit only a spanning forest of the
matches they find, so the pairs of a dense cluster are never output in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    isnull,
    lit,
    min_by,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from stowbook.llm import bk_trees
from stowbook.llm.documents import select_unique_by_keys, row_key
from stowbook.llm.workers import map_texts, sizes_to_offsets, batch_by_size
from stowbook.plans.combine import join_aggregate
from stowbook.plans.components import connected_components, find_local_roots
from stowbook.plans.scratch import materialize
from stowbook.plans.sizing import shuffle_partitions

HASH_SEED = 42
MAX_RADIUS = 14
# Trees are broadcast up to this total size. Above it, they are shuffled in a sort-merge join.
MAX_BROADCAST_BYTES = 32 << 20
NODE_BYTES, TREE_BYTES = 12, 80
# Maximum (probe, node) pairs per search step, unless a single shard needs more.
MAX_TRAVERSALS = 1 << 20


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a text's 64-bit SimHash: the bits set in over half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``shingle_words`` words is one shingle. A null text or one without words has fingerprint zero.
    """

    def fingerprint_batch(texts: pa.BinaryArray) -> pa.Array:
        packed = b"".join(
            _fingerprint(text, shingle_words) for text in texts.to_pylist()
        )
        return pa.array(np.frombuffer(packed, "<i8"))

    return map_texts(text, fingerprint_batch, "bigint")


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Assign each document to a group of near-duplicates.

    Returns ``doc_id``, ``row_key``, ``fingerprint``, ``component_id`` and ``is_first``.
    Fingerprints are linked if their Hamming distance is at most ``radius``, and ``component_id`` is
    the smallest id in the connected component, or null only if all its ids are null. Texts without
    words are grouped like any others. Duplicate rows each get an output row, and other columns are
    ignored. ``is_first`` marks the representative ``row_key`` of each group.
    """
    fingerprint_col = fingerprint("text", shingle_words).alias("fingerprint")
    fingerprints = materialize(
        docs.select("doc_id", row_key().alias("row_key"), fingerprint_col)
    )
    components = connected_components(
        links(fingerprints.select("fingerprint"), radius)
    ).toDF("fingerprint", "group")
    grouped = materialize(
        join_aggregate(fingerprints, components, "fingerprint", "left").withColumn(
            "group", coalesce("group", "fingerprint")
        )
    )
    first_key = min_by("row_key", struct(isnull("doc_id"), "row_key")).alias("first")
    return join_aggregate(
        grouped, grouped.groupBy("group").agg(first_key), "group"
    ).select(
        "doc_id",
        "row_key",
        "fingerprint",
        col("first.doc_id").alias("component_id"),
        (col("row_key") == col("first")).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Keep exactly one document per group, the one with the smallest id, with columns unchanged."""
    groups = near_duplicate_groups(docs, shingle_words, radius)
    return select_unique_by_keys(docs, groups.filter("is_first").select("row_key"))


def links(fingerprints: DataFrame, radius: int, shard_size: int = 1024) -> DataFrame:
    """Return fingerprint pairs with the same connected components as all pairs within ``radius``."""
    if not 0 <= radius <= MAX_RADIUS:
        raise ValueError(
            f"the radius must be from 0 to {MAX_RADIUS} bits, not {radius}"
        )
    shards = _shard_fingerprints(
        fingerprints.toDF("fingerprint").distinct(), radius, shard_size
    )
    tree_schema = "bucket bigint, shard bigint, nodes array<bigint>, edges array<int>"
    trees = materialize(shards.mapInArrow(_build_trees, tree_schema))
    (n_bytes,) = trees.agg(F.sum(size("nodes") * NODE_BYTES + TREE_BYTES)).first()

    # Links are symmetric, so a shard probes only its own tree and those of lower-numbered shards.
    target_shard = explode(sequence(lit(0), "shard")).alias("shard")
    probes = trees.select(
        "bucket", col("nodes").alias("probes"), target_shard
    ).repartition(
        shuffle_partitions(trees.sparkSession), "bucket", "shard", col("probes")[0]
    )
    hinted_trees = (
        broadcast(trees)
        if (n_bytes or 0) <= MAX_BROADCAST_BYTES
        else trees.hint("merge")
    )
    searches = probes.join(hinted_trees, ["bucket", "shard"]).select(
        "probes", "nodes", "edges"
    )
    return searches.mapInArrow(
        partial(_search_trees, radius=radius), "node bigint, root bigint"
    )


def _fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, bk_trees.N_BITS)
        .sum(0, np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).tobytes()


def _shard_fingerprints(
    fingerprints: DataFrame, radius: int, shard_size: int
) -> DataFrame:
    """Group ``fingerprints`` by ``bucket`` and ``shard``, dropping single-fingerprint buckets."""
    n_blocks = radius + 2
    block_masks = [
        sum(1 << bit for bit in range(n, bk_trees.N_BITS, n_blocks))
        for n in range(n_blocks)
    ]
    pair_masks = np.array(
        [a | b for a, b in combinations(block_masks, 2)], np.uint64
    ).view(np.int64)
    bucket_keys = [
        xxhash64(lit(m), col("fingerprint").bitwiseAND(m)) for m in pair_masks.tolist()
    ]
    bucketed = fingerprints.withColumn("bucket", explode(array(*bucket_keys)))
    candidate_buckets = bucketed.groupBy("bucket").count().filter("count > 1")
    shard = pmod(xxhash64("fingerprint"), ceil(col("count") / shard_size))
    return (
        join_aggregate(bucketed, candidate_buckets, "bucket")
        .groupBy("bucket", shard.alias("shard"))
        .agg(collect_list("fingerprint").alias("fingerprints"))
    )


def _build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints, sizes = _flatten(batch["fingerprints"])
        offsets = sizes_to_offsets(sizes).astype(np.int32)
        nodes, edges = (
            pa.ListArray.from_arrays(offsets, values)
            for values in bk_trees.build(fingerprints, sizes)
        )
        yield pa.record_batch(
            {
                "bucket": batch["bucket"],
                "shard": batch["shard"],
                "nodes": nodes,
                "edges": edges,
            }
        )


def _search_trees(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        max_comparisons = _flatten(batch["probes"])[1] * _flatten(batch["nodes"])[1]
        for row_slice in batch_by_size(max_comparisons, MAX_TRAVERSALS):
            nodes, tree_sizes = _flatten(batch["nodes"][row_slice])
            edges = _flatten(batch["edges"][row_slice])[0]
            probes = _flatten(batch["probes"][row_slice])
            src, dst = bk_trees.search(nodes, edges, tree_sizes, *probes, radius)
            linked_nodes, roots = find_local_roots(src[src != dst], dst[src != dst])
            yield pa.record_batch({"node": linked_nodes, "root": roots})


def _flatten(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and the length of each list."""
    return lists.flatten().to_numpy(), lists.value_lengths().to_numpy().astype(np.int64)
