"""Check the shared DataFrame transforms against brute force, with large and small task sizes."""

import random
from collections import defaultdict
from itertools import combinations, permutations

import pytest
from pyspark.sql.functions import col, desc, expr
from stowbook.plans import distances, graphs, overlap, ranking, sets
from stowbook.plans.claims import find_losing_requests
from stowbook.plans.components import connected_components
from stowbook.plans.ordered import SLICE_COLUMN, preceding, slice_hot_keys
from stowbook.plans.thresholds import (
    MAX_WEIGHT,
    count_within_bounds,
    top_k_within_bounds,
)
from tests.helpers import assert_same_rows, make_df, collect_rows


def make_members_df(spark, groups):
    rows = [
        (set_id, m, len(group)) for set_id, group in enumerate(groups) for m in group
    ]
    return make_df(spark, "set_id bigint, member bigint, set_size bigint", rows)


def build_adjacency(groups):
    neighbours = defaultdict(set)
    for group in groups:
        for member in group:
            neighbours[member] |= set(group) - {member}
    return neighbours


def test_running_totals_and_latest_values_with_hot_and_null_keys(any_spark):
    choice = random.Random(1).choice
    rows = [
        (choice([1, 1, None, None, seq]), seq, choice([None] * 30 + [-3, 7]))
        for seq in range(600)
    ]
    total, latest, expected = defaultdict(int), {}, []
    for key, seq, value in rows:
        expected.append((key, seq, value, total[key], latest.get(key)))
        if value is not None:
            total[key], latest[key] = total[key] + value, value
    df = make_df(any_spark, "key int, seq int, value int", rows)
    result = preceding(
        df, ["key"], ["seq"], {"sum": col("value")}, {"last": col("value")}
    )
    assert_same_rows(result, expected)


def test_hot_key_is_split_into_balanced_slices(scaled_out):
    df = scaled_out.range(2400).withColumn("key", expr("if(id % 3 = 0, 0, id)"))
    unskewed_df, sliced_df = slice_hot_keys(df, ["key"], ["id"])
    sizes = [row["count"] for row in sliced_df.groupBy(SLICE_COLUMN).count().collect()]
    assert unskewed_df.count() == 1600 and sum(sizes) == 800
    assert max(sizes) <= 1.25 * 2400 / 8


def test_losing_requests_with_hot_key_and_large_request(any_spark):
    rng = random.Random(3)
    requests = [
        {rng.choice([0, rng.randrange(90)]), rng.randrange(90)} for _ in range(90)
    ]
    requests[40:40] = [
        {0, 100},
        set(range(100, 200)),
        set(range(100, 200)),
        {199, 200},
        {200},
    ]
    claimed_keys, expected = set(), []
    for seq, keys in enumerate(requests):
        if keys & claimed_keys:
            expected.append((seq,))
        else:
            claimed_keys |= keys
    claims = [(seq, key) for seq, keys in enumerate(requests) for key in keys]
    assert_same_rows(
        find_losing_requests(make_df(any_spark, "turn long, key int", claims), ["key"]),
        expected,
    )


def test_long_conflict_chain_rejects_every_other_request(spark):
    claims_df = spark.range(20_000).selectExpr(
        "id AS turn", "explode(array(id, id + 1)) AS key"
    )
    assert sorted(collect_rows(find_losing_requests(claims_df, ["key"]))) == [
        (n,) for n in range(1, 20_000, 2)
    ]


def test_count_and_top_k_within_bounds_match_brute_force(spark):
    rng = random.Random(4)
    values = [*range(3, 40), 46_340**2 - 1, 46_340**2, MAX_WEIGHT]
    items = [(rng.choice(values), score) for score in rng.sample(range(-500, 500), 150)]
    bounds = [0, *values, 1000]
    items_df = make_df(spark, "weight int, score int", items)
    bounds_df = make_df(spark, "bound int", [(bound,) for bound in bounds * 2])
    scores_by_bound = {
        bound: sorted(s for weight, s in items if weight <= bound) for bound in bounds
    }
    assert_same_rows(
        count_within_bounds(items_df, bounds_df),
        [(b, len(scores_by_bound[b])) for b in bounds],
    )
    assert_same_rows(
        top_k_within_bounds(items_df, bounds_df, 7),
        [
            (b, pos, score)
            for b in bounds
            for pos, score in enumerate(scores_by_bound[b][:7], 1)
        ],
    )


def test_top_k_carries_items_across_largest_bucket(spark):
    first, last = 46_339**2, 46_340**2 - 1
    bounds_df = spark.range(first - 1, last + 1).select(
        col("id").cast("int").alias("bound")
    )
    items_df = bounds_df.selectExpr("bound AS weight", "bound AS score")
    last_bound_df = top_k_within_bounds(items_df, bounds_df, 2).filter(
        col("bound") == last
    )
    assert_same_rows(last_bound_df, [(last, 1, first - 1), (last, 2, first)])


def test_top_k_returns_all_eligible_items_when_k_exceeds_item_count(spark):
    items_df = make_df(
        spark, "weight int, score int", [(weight, -weight) for weight in range(1, 40)]
    )
    bounds_df = make_df(spark, "bound int", [(0,), (30,)])
    expected = [(30, pos, pos - 31) for pos in range(1, 31)]
    assert_same_rows(top_k_within_bounds(items_df, bounds_df, 500), expected)
    assert top_k_within_bounds(items_df.limit(0), bounds_df, 500).isEmpty()


def test_top_k_per_group_with_large_k_and_skewed_group(scaled_out):
    df = scaled_out.range(3000).withColumn("group", expr("if(id < 10, id, -1)"))
    expected = [(n, n, 1) for n in range(10)] + [
        (3000 - pos, -1, pos) for pos in range(1, 1501)
    ]
    assert_same_rows(
        ranking.top_k_per_group(df, ["group"], [desc("id")], 1500), expected
    )


def test_exploded_positions_are_contiguous_across_tasks(spark):
    last_positions = [1, ranking.POSITIONS_PER_ROW, 2 * ranking.POSITIONS_PER_ROW + 1]
    df = make_df(spark, "last bigint", [(last,) for last in last_positions])
    expected = [(last, pos) for last in last_positions for pos in range(1, last + 1)]
    assert_same_rows(ranking.explode_positions(df, col("last")), expected)


def test_member_pairs_emits_each_pair_once_across_tiles(spark):
    size = 2 * sets.TILE_SIZE + 5
    pairs_df = sets.member_pairs(make_members_df(spark, [range(size)])).select(
        "member", "other_member"
    )
    assert pairs_df.count() == pairs_df.distinct().count() == size * (size - 1) // 2


def test_proper_supersets_match_brute_force(any_spark):
    rng = random.Random(5)
    groups = [{0, *rng.sample(range(40), rng.choice([0, 1, 3, 35]))} for _ in range(25)]
    pairs = permutations(range(len(groups)), 2)
    expected = [(a, b) for a, b in pairs if groups[a] < groups[b]]
    assert_same_rows(
        overlap.find_proper_supersets(make_members_df(any_spark, groups)), expected
    )


def test_lowest_matches_avoids_all_pairs_for_frequent_members(spark):
    rng = random.Random(6)
    # The second cluster shares frequent members with the first, but too few to match it.
    clusters = [range(10)] * 300 + [range(6, 16)] * 300 + [range(3, 13)] * 5
    groups = [{*cluster, *rng.sample(range(100, 400), 2)} for cluster in clusters]
    groups += [set(rng.sample(range(16), 4)) | {500 + n, 600 + n} for n in range(40)]
    members_df = make_members_df(spark, groups)
    queries_df = members_df.withColumn("need", expr("set_size div 2 + 1"))
    matches_by_set = defaultdict(list)
    for set_id, other_id in overlap.find_lowest_matches(
        queries_df, members_df, 5
    ).collect():
        matches_by_set[set_id].append(other_id)
    for set_id, group in enumerate(groups):
        expected = [
            n for n, other in enumerate(groups) if len(group & other) > len(group) // 2
        ]
        assert sorted(matches_by_set[set_id])[:5] == expected[:5]
    assert sum(map(len, matches_by_set.values())) < 300 * 300 / 2


def test_connected_components_of_chain_star_and_clique(any_spark):
    chain = [(node, node + 1) for node in range(150)]
    star = [(200, leaf) for leaf in range(200, 260)]
    edges = chain + star + list(combinations(range(300, 306), 2))
    components = defaultdict(list)
    for node, label in connected_components(
        make_df(any_spark, "a long, b long", edges)
    ).collect():
        components[label].append(node)
    expected = [list(range(151)), list(range(200, 260)), list(range(300, 306))]
    assert sorted(map(sorted, components.values())) == expected


def test_shortest_distances_needs_far_fewer_iterations_than_hops(
    scaled_out, monkeypatch
):
    with_shortcuts = distances._with_shortcuts
    iterations = []

    def spy_with_shortcuts(*args):
        for edges_df in with_shortcuts(*args):
            iterations.append(edges_df)
            yield edges_df

    monkeypatch.setattr(distances, "_with_shortcuts", spy_with_shortcuts)
    chain = [[node, node + 1] for node in range(200)]
    clique = range(200, 230)
    unreachable = [range(300, 330), [400, 401], [401, 402], [402, 400]]
    members_df = make_members_df(scaled_out, [*chain, clique, *unreachable])
    distances_df = distances.shortest_distances(
        members_df, make_df(scaled_out, "member bigint", [(20,)])
    )
    assert_same_rows(
        distances_df, [(node, abs(min(node, 201) - 20)) for node in range(230)]
    )
    assert len(iterations) <= 16


def test_shortest_distances_prunes_visited_and_unreachable_nodes(spark, monkeypatch):
    with_shortcuts = distances._with_shortcuts
    edge_counts = []
    session = spark.newSession()

    def spy_with_shortcuts(edges_df, sources_df):
        if edges_df.sparkSession is session:
            edge_counts.append(edges_df.count())
        return with_shortcuts(edges_df, sources_df)

    monkeypatch.setattr(distances, "_with_shortcuts", spy_with_shortcuts)
    star = [[0, leaf] for leaf in range(100, 400)]
    chain = [[n, n + 1] for n in range(8)]
    members_df = make_members_df(session, [*star, *chain, range(500, 700)])
    distances_df = distances.shortest_distances(
        members_df, make_df(session, "member bigint", [(0,)])
    )
    assert_same_rows(
        distances_df, [(leaf, 1) for _, leaf in star] + [(n, n) for n in range(9)]
    )
    assert 0 < sum(edge_counts) <= 4 * len(chain)


def test_neighbour_counts_are_exact_for_large_sets(spark):
    groups = [
        range(100),
        range(70, 180),
        range(300, 380),
        [0, 1],
        [0, 179, 300, 500],
        [500, 501],
    ]
    expected = [
        (member, len(neighbours))
        for member, neighbours in build_adjacency(groups).items()
    ]
    assert_same_rows(graphs.neighbour_counts(make_members_df(spark, groups)), expected)


@pytest.mark.parametrize("block_rows", [graphs.BLOCK_ROWS, 30])
def test_greedy_colouring_with_multi_block_clique_and_hub(spark, block_rows):
    groups = [range(100), *[[0, leaf] for leaf in range(200, 240)], [99, 200, 201]]
    colours = dict(
        graphs.greedy_colours(make_members_df(spark, groups), block_rows).collect()
    )
    for member, neighbours in build_adjacency(groups).items():
        assert colours[member] == min(
            set(range(200)) - {colours[other] for other in neighbours}
        )
