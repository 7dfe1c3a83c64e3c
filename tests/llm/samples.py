"""Small test corpora and vectors that cover edge cases. All texts are synthetic."""

from __future__ import annotations

import math
import random
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from stowbook.llm.tokenizing import resolve_tokenizer_path
from tests.helpers import make_df

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    row_key label score hits fingerprint group item length ids shard slot doc uri block size offset
    text_hash list_no rank query_id _metadata
""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two Words",
    "It's 1,024.5 o'clock...  we'll SEE!\n\n\nNew\r\nlines \n",
    "ÉCOLE école ΟΔΟΣ 日本語のテキスト 🙂🙂 e\u0301 \u00a0nbsp \u2003em \x00 \x1c\x85",
    "a special name <|endoftext|> in the text",
    "z" * 30_000,
]


def random_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    syllables = ["ta", "ren", "mi", "ol", "su", "ven", "ka", "dor", "li", "en"]
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return " ".join(word + rng.choice([""] * 9 + [",", ".\n"]) for word in words)


def edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return edge-case, normal and very long texts, plus a duplicate row, a duplicate id and null ids."""
    rows = list(
        enumerate(
            EDGE_CASE_TEXTS + [random_text(n, 5 + 9 * n) for n in range(30)], start=-3
        )
    )
    return rows + [
        (100, random_text(100, 40_000)),
        *[(101, random_text(101, 50))] * 2,
        *[(102, random_text(seed, 50)) for seed in (102, 103)],
        (None, random_text(104, 50)),
        (None, None),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def make_documents_df(spark: SparkSession, rows) -> DataFrame:
    return with_conflicting_columns(
        make_df(spark, "doc_id bigint, text string", rows).coalesce(3)
    )


def make_labels_df(spark: SparkSession, rows) -> DataFrame:
    return make_df(spark, "doc_id bigint, label int", rows)


def embeddings(spark: SparkSession, rows, element_type: str = "float") -> DataFrame:
    return with_conflicting_columns(
        make_df(spark, f"vec_id bigint, embedding array<{element_type}>", rows)
    )


def random_vectors(
    n_rows: int, n_dimensions: int, seed: int = 0
) -> list[tuple[int, list]]:
    """Return random vectors with varying norms. Every third vector is a duplicate of the first."""
    rng = np.random.default_rng(seed)
    matrix = rng.normal(size=(n_rows, n_dimensions)) * rng.uniform(0.5, 2, (n_rows, 1))
    matrix[::3] = matrix[0]
    return list(enumerate(matrix.astype(np.float32).tolist()))


def invalid_vectors(first_id: int) -> list[tuple]:
    vectors = [None, [9.0, None], [9.0, math.nan], [math.inf, 9.0], [-math.inf]]
    return [*enumerate(vectors, first_id), (None, [9.0, 9.0])]


def brute_force_top_k(queries: dict, corpus: dict, k: int) -> list[tuple]:
    """Return (query id, rank, candidate id, inner product clamped to int64) for each top-k match."""
    rows = []
    for query_id, query in queries.items():
        inner_products = {
            n: sum(a * b for a, b in zip(query, v))
            for n, v in corpus.items()
            if n != query_id
        }
        scores = {
            n: max(-(2**63), min(score, 2**63 - 1))
            for n, score in inner_products.items()
        }
        top_ids = sorted(scores, key=lambda n: (-scores[n], n))[:k]
        rows += [(query_id, rank, n, scores[n]) for rank, n in enumerate(top_ids, 1)]
    return rows


def as_bytes(texts) -> pa.BinaryArray:
    return pa.array([(text or "").encode() for text in texts], pa.binary())


def packed(ids) -> bytes:
    return np.array(ids, "<u4").tobytes()


@cache
def _tokenizer(name: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return tokenizer


def reference_token_ids(name: str, text: str | None) -> list[int]:
    """Return the token ids that the ``tokenizers`` library produces for the full text."""
    return _tokenizer(name).encode(text or "", add_special_tokens=False).ids
