"""Tests that resharding preserves all rows, balances shard sizes and minimizes data movement."""

import random
from collections import defaultdict
from itertools import permutations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stowbook.llm.flow import Arc, min_cost_max_flow
from stowbook.llm.resharding import ShardedCorpus, plan_transfers, reshard
from tests.helpers import assert_same_rows
from tests.llm.samples import make_documents_df, edge_case_documents, random_text


def text_size_bytes(text: str | None) -> int:
    return len((text or "").encode()) + 1


def validate_and_measure_shards(
    spark, shards: ShardedCorpus, expected_rows
) -> dict[int, int]:
    """Assert that all rows are present and slots are contiguous, then return each shard's size."""
    rows = shards.read(spark).collect()
    slots_by_shard = defaultdict(list)
    sizes = defaultdict(int)
    assert_same_rows([(row.doc_id, row.text) for row in rows], expected_rows)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
        sizes[row.shard] += text_size_bytes(row.text)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert sizes == shards.sizes
    return sizes


@pytest.mark.parametrize("seed", range(10))
def test_min_cost_flow_solves_assignment_problem(seed):
    rng, nodes = random.Random(seed), range(5)
    costs = {(a, b): rng.randrange(20) for a in nodes for b in nodes}
    arcs = [Arc(a, -1 - b, 7, cost) for (a, b), cost in costs.items()]
    arcs += [Arc("in", a, 3) for a in nodes] + [Arc(-1 - b, "out", 3) for b in nodes]
    flows = min_cost_max_flow(arcs, "in", "out")
    min_cost = min(
        sum(costs[pair] for pair in enumerate(assignment))
        for assignment in permutations(nodes)
    )
    assert flows[-10:] == [3] * 10
    assert sum(flow * arc.cost for arc, flow in zip(arcs, flows)) == 3 * min_cost


def test_plan_transfers_moves_only_bytes_over_capacity():
    sizes = {0: 90, 1: 10, 2: 50, 5: 30}
    capacities = [40, 60, 55, 35]
    transfers = plan_transfers(sizes, capacities)
    assert sum(t.size for t in transfers if t.source != t.target) == (90 - 40) + 30
    for shard in range(6):
        assert sum(t.size for t in transfers if t.source == shard) == sizes.get(
            shard, 0
        )
        assert (
            sum(t.size for t in transfers if t.target == shard)
            <= [*capacities, 0, 0][shard]
        )
    with pytest.raises(ValueError, match="cannot hold"):
        plan_transfers(sizes, [100])


def test_reshard_reuses_files_within_capacity_and_can_reshard_its_output(
    spark, tmp_path
):
    table_dir = tmp_path / "old 100%"
    table_dir.mkdir()
    rows = [(n, random_text(n if n % 3 else 0, 20)) for n in range(400)]
    for name, file_rows in dict(a=rows[:300], b=rows[300:360], c=rows[360:]).items():
        pq.write_table(
            pa.table(list(zip(*file_rows)), ["doc_id", "text"]),
            table_dir / f"[{name}].parquet",
        )
    max_doc_size = max(text_size_bytes(text) for _, text in rows)

    original = ShardedCorpus.of_table(spark, str(table_dir))
    five_shards = reshard(
        spark, original, original.even_capacities(5), str(tmp_path / "five")
    )
    assert set(five_shards.files) & set(original.files) == set(original.files[1:])
    sizes = validate_and_measure_shards(spark, five_shards, rows)
    assert (
        len(sizes) == 5
        and max(sizes.values()) - min(sizes.values()) <= 2 * max_doc_size
    )

    five_shards = ShardedCorpus.load(spark, str(tmp_path / "five"))
    total_size = original.sizes.total()
    two_shards = reshard(
        spark, five_shards, [total_size // 10, total_size], str(tmp_path / "two")
    )
    assert validate_and_measure_shards(spark, two_shards, rows)[0] == pytest.approx(
        total_size // 10, abs=max_doc_size
    )


@pytest.mark.parametrize("rows", [[], edge_case_documents()], ids=["empty", "odd"])
def test_reshard_preserves_edge_case_rows_and_all_columns(spark, tmp_path, rows):
    docs = make_documents_df(spark, rows)
    docs.write.parquet(str(tmp_path / "old"))
    original = ShardedCorpus.of_table(spark, str(tmp_path / "old"))
    resharded = reshard(
        spark, original, original.even_capacities(16), str(tmp_path / "new")
    )
    assert set(validate_and_measure_shards(spark, resharded, rows)) <= set(range(16))
    assert resharded.read(spark).columns == docs.columns
