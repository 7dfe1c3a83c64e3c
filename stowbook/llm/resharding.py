"""Corpus resharding with minimal data movement.

A shard is a list of Parquet files, and a document's size is its text length in bytes plus one. A
minimum-cost flow from the old shard sizes to the new capacities determines how many bytes each
shard keeps and how many it sends to each other shard. These transfers split the files into blocks
of consecutive rows. A file that stays entirely in its shard is reused; the others are rewritten
block by block, without shuffling any text.
"""

from __future__ import annotations

import json
import re
from collections import Counter, defaultdict, deque
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, octet_length, struct
from pyspark.sql.types import StructType

from stowbook.llm.documents import unique_column_name
from stowbook.llm.flow import Arc, min_cost_max_flow
from stowbook.plans.combine import literal_table
from stowbook.plans.ordered import preceding
from stowbook.plans.scratch import materialize
from stowbook.sources.files import Folder

MANIFEST_FILE = "shards.json"


class ShardFile(NamedTuple):
    uri: str
    shard: int
    n_rows: int
    size: int


class Transfer(NamedTuple):
    """Bytes moved from a source shard to a target shard, or retained if the two are the same."""

    source: int
    target: int
    size: int


class Block(NamedTuple):
    """The documents of a file whose midpoints fall in the byte range ``[start, stop)``."""

    uri: str
    start: int
    stop: int
    target: int


@dataclass(frozen=True)
class ShardedCorpus:
    """A sharded corpus. Each shard is the concatenation of its files, in the order listed."""

    schema: StructType
    files: list[ShardFile]

    @classmethod
    def of_table(cls, spark: SparkSession, path: str) -> ShardedCorpus:
        """Load an unpartitioned Parquet table as one shard per file, numbered largest first."""
        df = spark.read.parquet(path)
        files = sorted(_list_shard_files(df, lit(0)), key=lambda file: -file.size)
        return cls(
            df.schema, [file._replace(shard=shard) for shard, file in enumerate(files)]
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> ShardedCorpus:
        """Load a corpus from the manifest that ``reshard`` wrote to ``folder``."""
        manifest = json.loads(Folder(spark, folder).read_text(MANIFEST_FILE))
        files = [ShardFile(**file) for file in manifest["files"]]
        return cls(StructType.fromJson(manifest["schema"]), files)

    @property
    def sizes(self) -> Counter:
        sizes = Counter()
        for file in self.files:
            sizes[file.shard] += file.size
        return sizes

    def even_capacities(self, n_shards: int) -> list[int]:
        """Return shard capacities that sum to the corpus size and differ by at most one byte."""
        base_size, remainder = divmod(self.sizes.total(), n_shards)
        return [base_size + (shard < remainder) for shard in range(n_shards)]

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all documents, adding or replacing the ``shard`` and contiguous ``slot`` columns."""
        n_rows, file_offsets = Counter(), []
        for file in self.files:
            file_offsets.append((file.uri, file.shard, n_rows[file.shard]))
            n_rows[file.shard] += file.n_rows
        offsets_df = literal_table(
            spark, "uri string, shard int, first_slot bigint", file_offsets
        )
        rows = _with_row_location(
            _read(spark, self.schema, [file.uri for file in self.files])
        )
        doc_struct = col("doc").withField("shard", col("shard"))
        doc_struct = doc_struct.withField("slot", col("first_slot") + col("row_no"))
        return (
            rows.join(offsets_df, "uri").select(doc_struct.alias("doc")).select("doc.*")
        )


def document_size(text: Column | str = "text") -> Column:
    return coalesce(octet_length(text), lit(0)).cast("bigint") + 1


def reshard(
    spark: SparkSession, corpus: ShardedCorpus, capacities: Sequence[int], output: str
) -> ShardedCorpus:
    """Reshard a corpus to the given per-shard capacities and write the result to a new folder.

    Documents are never split, so a shard may deviate from its capacity by half a document per
    block. Existing files are never modified, and the manifest references those that are reused.
    The manifest is written last, so an interrupted run publishes no shards.

    Rows are moved by position with all their columns, so null or duplicate ids and duplicate rows
    need no special handling; a null text has size one. Identical texts are not co-located, since
    they could overflow a shard. An empty corpus produces shards with no files.
    """
    folder = Folder(spark, output)
    reused_files, blocks = split_into_blocks(
        corpus.files, plan_transfers(corpus.sizes, capacities)
    )
    affected_df = _read(spark, corpus.schema, sorted({block.uri for block in blocks}))
    shard_col = unique_column_name(affected_df, "shard")
    path = folder.path("blocks")

    rows = _with_row_location(affected_df)
    row_ranges = _blocks_to_row_ranges(rows, blocks)
    assigned_df = rows.join(row_ranges, "uri").filter(
        "row_no BETWEEN first_row AND last_row"
    )
    assigned_df.select("doc.*", col("target").alias(shard_col)).write.parquet(
        path, partitionBy=shard_col
    )
    written_df = spark.read.schema(
        StructType([*corpus.schema]).add(shard_col, "integer")
    ).parquet(path)

    resharded = ShardedCorpus(
        corpus.schema, reused_files + _list_shard_files(written_df, col(shard_col))
    )
    manifest = {
        "schema": resharded.schema.jsonValue(),
        "files": [file._asdict() for file in resharded.files],
    }
    folder.publish_text(MANIFEST_FILE, json.dumps(manifest, indent=1))
    return resharded


def plan_transfers(
    sizes: Mapping[int, int], capacities: Sequence[int]
) -> list[Transfer]:
    """Plan transfers that fit the new capacities while moving the fewest bytes between shards.

    A byte stays in its shard at zero cost or is routed through a hub node at unit cost. The hub
    keeps the size of the flow network linear in the number of shards.
    """
    if sum(capacities) < sum(sizes.values()):
        raise ValueError(
            f"capacities of {sum(capacities)} cannot hold {sum(sizes.values())} bytes"
        )
    retained_shards = [shard for shard in sizes if shard < len(capacities)]
    arcs = [
        *[Arc("source", ("old", shard), size) for shard, size in sizes.items()],
        *[
            Arc(("old", shard), ("new", shard), sizes[shard])
            for shard in retained_shards
        ],
        *[Arc(("old", shard), "hub", size, cost=1) for shard, size in sizes.items()],
        *[
            Arc("hub", ("new", shard), capacity)
            for shard, capacity in enumerate(capacities)
        ],
        *[
            Arc(("new", shard), "sink", capacity)
            for shard, capacity in enumerate(capacities)
        ],
    ]
    flow = {
        arc[:2]: size
        for arc, size in zip(arcs, min_cost_max_flow(arcs, "source", "sink"))
    }
    in_place = [
        Transfer(shard, shard, flow[("old", shard), ("new", shard)])
        for shard in retained_shards
    ]
    sent = [(shard, flow[("old", shard), "hub"]) for shard in sizes]
    received = [
        (shard, flow["hub", ("new", shard)]) for shard in range(len(capacities))
    ]
    moves = [
        Transfer(source, target, stop - start)
        for source, start, stop, target in _align_intervals(sent, received)
    ]
    return [transfer for transfer in in_place + moves if transfer.size]


def split_into_blocks(
    files: Iterable[ShardFile], transfers: Iterable[Transfer]
) -> tuple[list[ShardFile], list[Block]]:
    """Return the files that can be reused unchanged, and the blocks of all other files."""
    files_by_shard = defaultdict(list)
    targets_by_shard = defaultdict(list)
    for file in files:
        files_by_shard[file.shard].append((file, file.size))
    for transfer in transfers:
        targets_by_shard[transfer.source].append((transfer.target, transfer.size))

    reused_files, blocks = [], []
    for shard, shard_files in files_by_shard.items():
        for file, start, stop, target in _align_intervals(
            shard_files, targets_by_shard[shard]
        ):
            if target == shard and stop - start == file.size:
                reused_files.append(file)
            else:
                blocks.append(Block(file.uri, start, stop, target))
    return reused_files, blocks


def _align_intervals(
    sources: Iterable[tuple], targets: Iterable[tuple]
) -> Iterator[tuple]:
    """Intersect two sequences of consecutive (key, size) intervals with the same total size.

    Yields ``(source, start, stop, target)`` for each overlap, with offsets relative to the source.
    """
    pending_targets = deque([target, size] for target, size in targets if size)
    for source, size in sources:
        start = 0
        while start < size:
            stop = min(size, start + pending_targets[0][1])
            yield source, start, stop, pending_targets[0][0]
            pending_targets[0][1] -= stop - start
            if not pending_targets[0][1]:
                pending_targets.popleft()
            start = stop


def _blocks_to_row_ranges(rows: DataFrame, blocks: Iterable[Block]) -> DataFrame:
    """Convert blocks to row number ranges, materialized so Spark knows the result is small."""
    sizes = materialize(
        rows.select("uri", "row_no", document_size("doc.text").alias("size"))
    )
    block_schema = "uri string, start bigint, stop bigint, target int"
    midpoint = expr("offset + size div 2")
    return materialize(
        preceding(sizes, ["uri"], ["row_no"], totals={"offset": col("size")})
        .join(literal_table(rows.sparkSession, block_schema, blocks), "uri")
        .filter((midpoint >= col("start")) & (midpoint < col("stop")))
        .groupBy("uri", "start", "target")
        .agg(F.min("row_no").alias("first_row"), F.max("row_no").alias("last_row"))
    )


def _read(spark: SparkSession, schema: StructType, uris: Iterable[str]) -> DataFrame:
    """Read files by URI. Spark reports URIs but reads glob paths, so unquote and escape them."""
    paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri)) for uri in uris]
    return spark.read.schema(schema).parquet(*paths)


def _with_row_location(df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Wrap each row in a ``doc`` struct and add its file ``uri`` and ``row_no`` in that file."""
    metadata = df.metadataColumn("_metadata")
    location_cols = metadata["file_path"].alias("uri"), metadata["row_index"].alias(
        "row_no"
    )
    return df.select(struct("*").alias("doc"), *location_cols, *extra_cols)


def _list_shard_files(df: DataFrame, shard: Column) -> list[ShardFile]:
    """Return one entry per data file, matching Spark's own file listing for the table."""
    per_file = _with_row_location(df, shard.alias("shard")).groupBy("uri", "shard")
    file_stats = per_file.agg(count("*"), F.sum(document_size("doc.text")))
    return sorted(ShardFile(*row) for row in file_stats.collect())
