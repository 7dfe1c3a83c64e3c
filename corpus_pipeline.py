"""Pipeline from raw documents to packed training sequences: filter, deduplicate, pack.

Each stage takes a SparkSession, the output of the previous stage, and the input table directory.
Every stage except the last preserves the document schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stowbook.llm import jobs, quality, simhash, toxicity
from stowbook.plans.scratch import materialize


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and drop those it rejects."""
    return quality.filter_by_quality(
        docs, quality.train(docs, jobs.QUALITY.training_labels(spark, sf_dir))
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a compression-based classifier built from the labelled ones."""
    return toxicity.drop_toxic(docs, jobs.TOXICITY.training_labels(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per cluster of SimHash fingerprints linked by Hamming distance <= 3."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, radius=3)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a 2048-token sequence."""
    return jobs.pack_documents(docs, capacity=2048)


STAGES = [
    ("quality", drop_low_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet.

    Null text is treated as empty. Duplicate rows get the same filter result and are deduplicated
    afterwards. A filter without training labels keeps every row. Empty input gives empty output.
    """
    df = jobs.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        df = materialize(stage(spark, df, sf_dir))
    return df
