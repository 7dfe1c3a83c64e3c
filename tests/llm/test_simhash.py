"""Test SimHash fingerprints, BK-trees and near-duplicate groups against brute-force results."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from stowbook.llm import bk_trees, simhash
from tests.helpers import assert_same_rows, make_df, collect_rows
from tests.llm.samples import make_documents_df, edge_case_documents, random_text


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def reference_simhash(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    bit_counts = [sum(h >> bit & 1 for h in hashes) for bit in range(64)]
    return to_signed_int64(
        sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))
    )


def reference_components(nodes, edges) -> dict:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def brute_force_close_pairs(fingerprints, radius: int):
    return [
        pair
        for pair in combinations(set(fingerprints), 2)
        if hamming_distance(*pair) <= radius
    ]


def generate_fingerprint_clusters(seed: int) -> list[int]:
    """Generate fingerprints: a dense cluster, a long chain, bitwise complements and random noise."""
    rng = random.Random(seed)
    centre, fingerprints = rng.getrandbits(64), [0, 2**64 - 1, rng.getrandbits(64)]
    for _ in range(100):
        fingerprints.append(
            fingerprints[-1]
            ^ sum(1 << b for b in rng.sample(range(64), rng.randint(2, 4)))
        )
    fingerprints += [
        centre ^ sum(1 << b for b in rng.sample(range(24), n % 6)) for n in range(400)
    ]
    return [
        to_signed_int64(fp)
        for fp in fingerprints + [rng.getrandbits(64) for _ in range(100)]
    ]


@pytest.mark.parametrize("radius", [0, 3, 9])
def test_bk_tree_radius_search_matches_brute_force(radius):
    buckets = [
        generate_fingerprint_clusters(1),
        [7],
        generate_fingerprint_clusters(2)[:150],
    ]
    probes = [
        generate_fingerprint_clusters(1)[::2],
        [7, 6, -8],
        generate_fingerprint_clusters(2),
    ]
    bucket_sizes, probe_counts = (
        np.array(list(map(len, side))) for side in (buckets, probes)
    )
    trees = bk_trees.build(np.concatenate(buckets), bucket_sizes)
    matches = bk_trees.search(
        *trees, bucket_sizes, np.concatenate(probes), probe_counts, radius
    )
    expected = [
        (probe, node)
        for bucket, bucket_probes in zip(buckets, probes)
        for probe in bucket_probes
        for node in bucket
        if hamming_distance(probe, node) <= radius
    ]
    assert sorted(zip(*matches)) == sorted(expected)


@pytest.mark.parametrize("broadcast_bytes", [10**9, 0], ids=["broadcast", "shuffled"])
def test_sharding_skewed_buckets_preserves_connected_components(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(simhash, "MAX_BROADCAST_BYTES", broadcast_bytes)
    fingerprints = generate_fingerprint_clusters(3)
    df = make_df(spark, "fingerprint bigint", [(fp,) for fp in fingerprints])
    edges = collect_rows(simhash.links(df, radius=3, shard_size=16))
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, brute_force_close_pairs(fingerprints, 3)
    )


def test_groups_and_drops_exact_and_near_duplicates_with_edge_cases(spark):
    original = random_text(7, 3000)
    rows = edge_case_documents() + [
        (200 + n, original + " more" * (n // 2)) for n in range(8)
    ]
    rows.append((None, original.upper()))
    fingerprints = [reference_simhash(text) for _, text in rows]
    components = reference_components(
        fingerprints, brute_force_close_pairs(fingerprints, 3)
    )
    docs_with_id = [
        (doc_id, fp)
        for (doc_id, _), fp in zip(rows, fingerprints)
        if doc_id is not None
    ]
    min_doc_ids = {
        component: min(
            (doc_id for doc_id, fp in docs_with_id if fp in component), default=None
        )
        for component in components.values()
    }
    expected = [
        (n, fp, min_doc_ids[components[fp]]) for (n, _), fp in zip(rows, fingerprints)
    ]
    assert len({fp for _, fp, min_doc_id in expected if min_doc_id == 200}) > 1

    docs_df = make_documents_df(spark, rows)
    groups_df = simhash.near_duplicate_groups(docs_df).select(
        "doc_id", "fingerprint", "component_id"
    )
    assert_same_rows(groups_df, expected)
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id"),
        [(min_doc_id,) for min_doc_id in min_doc_ids.values()],
    )


def test_empty_input_returns_no_groups(spark):
    assert simhash.near_duplicate_groups(make_documents_df(spark, [])).collect() == []


def test_drop_near_duplicates_shuffles_documents_once(scaled_out, capsys):
    docs_df = scaled_out.range(20).selectExpr(
        "id AS doc_id", "concat('text ', id % 7) AS text"
    )
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    deduplicated_df.explain()
    plan = capsys.readouterr().out
    # The documents are the first branch of the physical plan, which ends at their Range source.
    assert plan[: plan.index("Range (0, 20")].count("Exchange") == 1
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == list(range(7))
