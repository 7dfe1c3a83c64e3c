"""Jobs that run each operator, with its configuration, on a full table from a source folder.

The folder holds ``documents``, ``labels``, ``embeddings`` and ``pages`` as ``<name>.parquet``.
When an operator's output is large, the job returns a per-row checksum instead.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    expr,
    lit,
    lower,
    lpad,
    sha2,
)

from stowbook.llm import (
    approximate_search,
    byte_bpe,
    exact_search,
    packing,
    quality,
    resharding,
    simhash,
    token_records,
    toxicity,
)
from stowbook.llm.tokenizing import ID_TYPE, resolve_tokenizer_path
from stowbook.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls
from stowbook.plans.scratch import new_scratch_folder

URL_RULES = [
    Rule(ALLOW, "org"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
]


class Target(NamedTuple):
    """A target column in ``labels`` and the fold of documents held out for evaluation."""

    column: str
    n_folds: int
    held_out_fold: int

    def is_held_out(self) -> Column:
        """Flag rows in the held-out fold. False for null ids, which have no training label either."""
        fold = crc32(col("doc_id").cast("string").cast("binary")) % self.n_folds
        return fold.eqNullSafe(self.held_out_fold)

    def training_labels(self, spark: SparkSession, source: str) -> DataFrame:
        labels = read_table(spark, source, "labels").filter(~self.is_held_out())
        return labels.select("doc_id", col(self.column).alias("label"))

    def report(self, scored_df: DataFrame) -> DataFrame:
        predicted = (col("score") >= 0.5).cast("int").alias("predicted")
        return scored_df.select(
            "doc_id", self.is_held_out().alias("held_out"), "score", predicted
        )


QUALITY = Target("quality", n_folds=3, held_out_fold=1)
TOXICITY = Target("toxic", n_folds=5, held_out_fold=0)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def exact_neighbours(
    spark: SparkSession, source: str, k: int = 5, every: int = 50
) -> DataFrame:
    """Return the exact top ``k`` by inner product for vectors whose id is a multiple of ``every``.

    Components are first quantized to integers with a step size of 1/256.
    """
    corpus = exact_search.quantize(read_table(spark, source, "embeddings"), scale=256)
    return exact_search.top_k(corpus.filter(col("vec_id") % every == 0), corpus, k)


def approximate_neighbours(
    spark: SparkSession,
    source: str,
    k: int = 20,
    every: int = 20,
    target_recall: float = 0.97,
) -> DataFrame:
    """Return the approximate top ``k`` for vectors whose id is a multiple of ``every``."""
    corpus = read_table(spark, source, "embeddings")
    queries = corpus.filter(col("vec_id") % every == 0)
    return approximate_search.nearest_neighbours(queries, corpus, k, target_recall)


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's quality probability and whether it was held out of training."""
    docs = read_table(spark, source, "documents")
    model = quality.train(docs, QUALITY.training_labels(spark, source))
    return QUALITY.report(quality.score_documents(docs, model))


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's toxicity probability and whether it was held out of training."""
    docs = read_table(spark, source, "documents")
    return TOXICITY.report(
        toxicity.score_documents(docs, TOXICITY.training_labels(spark, source))
    )


def near_duplicates(
    spark: SparkSession, source: str, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate group."""
    docs = read_table(spark, source, "documents")
    hex_fingerprint = lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    groups_df = simhash.near_duplicate_groups(docs, shingle_words, radius)
    return groups_df.select("doc_id", hex_fingerprint, "component_id")


def url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Classify each page as allowed or blocked, and report the matching rule and terms."""
    classified_df = classify_urls(read_table(spark, source, "pages"), URL_RULES)
    terms = array_join("findings.terms", " ").alias("terms")
    return classified_df.select("page_id", "host", "path", "rule", "verdict", terms)


def packed_pieces(
    spark: SparkSession,
    source: str,
    capacity: int = 2048,
    tokenizers: str | None = None,
) -> DataFrame:
    """Pack documents into sequences of up to ``capacity`` tokens; return each piece's position."""
    return pack_documents(read_table(spark, source, "documents"), capacity, tokenizers)


def pack_documents(
    docs: DataFrame, capacity: int = 2048, tokenizers: str | None = None
) -> DataFrame:
    """Return the packing plan for ``docs``, with each piece's token ids replaced by a checksum."""
    tokenizer_path = resolve_tokenizer_path("word_bpe_49k.json", tokenizers)
    pieces_df = packing.tokenize_and_split(docs, tokenizer_path, capacity, end_id=0)
    return packing.pack(
        pieces_df.withColumn("ids_crc32", crc32("ids")).drop("ids"), capacity
    )


def balanced_shards(
    spark: SparkSession, source: str, output: str | None = None, n_shards: int = 16
) -> DataFrame:
    """Reshard the document files into shards of equal byte size and list their contents.

    ``law`` names the metric being balanced. ``grown_shard`` is null because a row's placement after
    adding a shard would depend on the other rows.
    """
    source_corpus = resharding.ShardedCorpus.of_table(
        spark, f"{source}/documents.parquet"
    )
    output = output or new_scratch_folder(spark, "shards")
    resharded_corpus = resharding.reshard(
        spark, source_corpus, source_corpus.even_capacities(n_shards), output
    )
    return resharded_corpus.read(spark).select(
        "doc_id",
        resharding.document_size().alias("size"),
        crc32(coalesce("text", lit("")).cast("binary")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def token_files(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    tokenizers: str | None = None,
) -> DataFrame:
    """Write the documents' token ids as binary records, then read back a summary of each record."""
    output = output or new_scratch_folder(spark, "records")
    tokenizer_path = resolve_tokenizer_path("byte_bpe_50k.json", tokenizers)
    token_records.write_records(
        read_table(spark, source, "documents"), output, tokenizer_path, end_id=2
    )
    records_df = token_records.read_records(spark, output)
    return records_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def bpe_round_trip(
    spark: SparkSession, source: str, tokenizers: str | None = None
) -> DataFrame:
    """Encode and decode each document with byte-level BPE, and return digests of both outputs."""
    ranks = byte_bpe.read_ranks(
        resolve_tokenizer_path("byte_bpe_50k.tiktoken", tokenizers)
    )
    encoded_df = byte_bpe.encode(read_table(spark, source, "documents"), ranks)
    return byte_bpe.decode(encoded_df, ranks).select(
        "doc_id",
        expr(f"length(ids) div {ID_TYPE.itemsize}").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
