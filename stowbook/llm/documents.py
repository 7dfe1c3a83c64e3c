"""Helpers for keying documents, filtering them by key, and sampling labelled training data."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    length,
    lit,
    struct,
    xxhash64,
)

from stowbook.plans.scratch import materialize

# Maximum fraction of a training sample's byte budget that a single text may use.
MAX_TEXT_FRACTION = 1 / 8


def row_key() -> Column:
    """Return a document key that tolerates null or reused ids. Only duplicate rows share a key."""
    return struct(col("doc_id"), xxhash64("text").alias("text_hash"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_columns = {column.lower() for column in df.columns}
    while name in existing_columns:
        name += "_"
    return name


def exclude_by_keys(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the documents whose ``row_key`` is not in the single-column ``keys_df``."""
    key_col = unique_column_name(docs, "row_key")
    return (
        docs.withColumn(key_col, row_key())
        .join(keys_df.toDF(key_col), key_col, "left_anti")
        .drop(key_col)
    )


def select_unique_by_keys(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return one document for each ``row_key`` in the single-column ``keys_df``."""
    key_col = unique_column_name(docs, "row_key")
    # Persisted keys have nullable fields. Casting in the join would shuffle the texts again.
    deduplicated_df = docs.withColumn(
        key_col, row_key().cast(keys_df.schema[0].dataType)
    ).dropDuplicates([key_col])
    return deduplicated_df.join(keys_df.toDF(key_col), key_col, "left_semi").drop(
        key_col
    )


def binary_labels(labels: DataFrame) -> DataFrame:
    """Return one 0/1 ``label`` per ``doc_id``, ignoring other values. Conflicts resolve to 1."""
    valid_df = (
        labels.select("doc_id", col("label").cast("int"))
        .filter("label IN (0, 1)")
        .dropna()
    )
    return valid_df.groupBy("doc_id").agg(F.max("label").alias("label"))


def collect_training_sample(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> tuple[pa.BinaryArray, np.ndarray]:
    """Collect up to ``max_rows`` untruncated texts and their labels, within ``max_bytes`` in total.

    Sampling is hash-based, so it does not depend on partitioning. Identical texts are deduplicated.
    Only the sampled ids are broadcast, and no text outside the sample is shuffled.
    """
    matched_labels = binary_labels(labels).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels = matched_labels.orderBy(xxhash64("doc_id")).limit(max_rows)
    examples_df = materialize(
        docs.select("doc_id", coalesce("text", lit("")).cast("binary").alias("text"))
        .join(broadcast(sampled_labels), "doc_id")
        .filter(length("text") <= max_bytes * MAX_TEXT_FRACTION)
        .groupBy("text")
        .agg(F.max("label").alias("label"))
        .withColumns({"turn": xxhash64("text"), "n_bytes": length("text")})
    )
    text_sizes = (
        examples_df.select("turn", "n_bytes").orderBy("turn").limit(max_rows).toArrow()
    )
    selected_hashes = text_sizes["turn"].to_numpy()[
        np.cumsum(text_sizes["n_bytes"].to_numpy()) <= max_bytes
    ]
    is_selected = (
        col("turn") <= int(selected_hashes[-1]) if len(selected_hashes) else lit(False)
    )
    sample = examples_df.filter(is_selected).toArrow().sort_by("turn")
    return sample["text"].cast(pa.binary()).combine_chunks(), sample["label"].to_numpy()
