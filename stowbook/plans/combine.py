"""Union and join helpers shared across operators."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    isnotnull,
    lit,
    pmod,
    shiftright,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Sizing for ``bloom_filter_by_keys``: maximum 64-bit words to broadcast, and requests per word.
MAX_BLOOM_FILTER_WORDS = 1 << 20
REQUESTS_PER_WORD = 16


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    first, *rest = dfs
    if not rest:
        return first
    # A balanced tree of unions keeps planning time low when there are many inputs.
    middle = len(rest) // 2
    left = union_by_name([first, *rest[:middle]])
    right = union_by_name(rest[middle:])
    return left.unionByName(right, allowMissingColumns=True)


def repartition_evenly(df: DataFrame) -> DataFrame:
    """Rebalance the rows so that the next step does not reuse their existing partitioning.

    Adaptive query execution splits a skewed join key only if both sides come directly from a
    shuffle and nothing downstream relies on the join's partitioning. Rebalancing a join input
    satisfies the first condition, and rebalancing its output satisfies the second.
    """
    return df.hint("rebalance")


def join_aggregate(
    df: DataFrame, aggregated: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed DataFrame to one that was aggregated by the join key."""
    return df.join(
        repartition_evenly(aggregated), on if isinstance(on, str) else list(on), how
    )


def semi_join(df: DataFrame, requests: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose key appears in ``requests``. Either side may be skewed.

    Spark broadcasts the keys if ``requests`` is small, so a large table is then only scanned.
    An outer or anti join from ``requests`` to that table would always shuffle it.
    """
    return repartition_evenly(
        join_aggregate(df, requests.select(*key).distinct(), key, "left_semi")
    )


def bloom_filter_by_keys(
    df: DataFrame, requests: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Keep rows whose key appears in ``requests``, plus false positives, without shuffling ``df``.

    Each requested key sets two bits in a Bloom filter of bounded size, so the false positive rate
    rises as the filter fills. The key columns must have the same types on both sides.
    """
    n_words = min(requests.count() // REQUESTS_PER_WORD + 1, MAX_BLOOM_FILTER_WORDS)
    key_hash = xxhash64(*key)
    word_index = pmod(shiftright(key_hash, 12), lit(n_words))
    first_bit, second_bit = (
        call_function(
            "shiftleft", lit(1).cast("bigint"), hash_part.bitwiseAND(63).cast("int")
        )
        for hash_part in (key_hash, shiftright(key_hash, 6))
    )
    bitmask = first_bit.bitwiseOR(second_bit)
    bloom_filter = requests.groupBy(word_index.alias("word_no")).agg(
        bit_or(bitmask).alias("word")
    )
    might_contain = (word_index == col("word_no")) & (
        col("word").bitwiseAND(bitmask) == bitmask
    )
    return df.join(broadcast(bloom_filter), might_contain).select(df.columns)


def flag_matches(
    df: DataFrame, lookup: DataFrame, key: Sequence[str], flag_column: str
) -> DataFrame:
    """Flag whether each row's key exists in ``lookup``, which must be unique by ``key``."""
    lookup_keys = lookup.select(*key, lit(True).alias(flag_column))
    return df.join(lookup_keys, list(key), "left").withColumn(
        flag_column, isnotnull(flag_column)
    )


def empty_table(spark: SparkSession, schema_ddl: str) -> DataFrame:
    """Create an empty DataFrame from a DDL schema string."""
    null_columns = [
        lit(None).cast(f.dataType).alias(f.name) for f in StructType.fromDDL(schema_ddl)
    ]
    return spark.range(1).select(null_columns).limit(0)


def literal_table(
    spark: SparkSession, schema_ddl: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from local rows. Spark knows its size and broadcasts it only if small."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
