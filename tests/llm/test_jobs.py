"""Tests for the LLM jobs and the corpus pipeline on the sample tables."""

import hashlib
import os
import zlib
from itertools import accumulate
from pathlib import Path

import duckdb
import pytest

import corpus_pipeline
from stowbook.llm import approximate_search, jobs
from stowbook.llm.definitions import EXACT_NEIGHBOURS_SQL, URL_VERDICTS_SQL
from stowbook.plans.scratch import materialize
from tests.helpers import assert_same_rows, make_df, read_table
from tests.llm.samples import (
    make_documents_df,
    reference_token_ids,
    edge_case_documents,
    packed,
)


@pytest.fixture(scope="module")
def corpus() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


def read_texts(directory: str) -> dict[int, str]:
    return dict(
        sorted(
            (row["doc_id"], row["text"]) for row in read_table(directory, "documents")
        )
    )


def read_labels(directory: str, column: str) -> dict[int, int]:
    return {row["doc_id"]: row[column] for row in read_table(directory, "labels")}


@pytest.mark.parametrize(
    "job, query",
    [
        (jobs.exact_neighbours, EXACT_NEIGHBOURS_SQL),
        (jobs.url_verdicts, URL_VERDICTS_SQL),
    ],
    ids=["exact_neighbours", "url_verdicts"],
)
def test_job_matches_reference_sql(spark, corpus, job, query):
    with duckdb.connect() as connection:
        for name in ("embeddings", "pages"):
            connection.read_parquet(f"{corpus}/{name}.parquet").create_view(name)
        expected = connection.sql(query)
        result = job(spark, corpus)
        assert result.columns == expected.columns
        assert_same_rows(result, expected.fetchall())


@pytest.mark.parametrize(
    "job, target",
    [(jobs.quality_scores, jobs.QUALITY), (jobs.toxicity_scores, jobs.TOXICITY)],
    ids=["quality", "toxicity"],
)
def test_classifier_predicts_held_out_labels(spark, corpus, job, target):
    rows = job(spark, corpus).collect()
    true_labels = read_labels(corpus, target.column)
    folds = {
        n: zlib.crc32(str(n).encode()) % target.n_folds for n in read_texts(corpus)
    }
    expected = [(n, fold == target.held_out_fold) for n, fold in folds.items()]
    assert_same_rows([row[:2] for row in rows], expected)
    training_rows = target.training_labels(spark, corpus).collect()
    assert {folds[row.doc_id] for row in training_rows} == {*folds.values()} - {
        target.held_out_fold
    }

    held_out_rows = [row for row in rows if row.held_out and row.doc_id in true_labels]
    for label in (0, 1):
        class_rows = [row for row in held_out_rows if true_labels[row.doc_id] == label]
        assert (
            sum(row.predicted == label for row in class_rows)
            >= 0.8 * len(class_rows)
            > 0
        )
    assert sum(
        row.predicted == true_labels[row.doc_id] for row in held_out_rows
    ) >= 0.95 * len(held_out_rows)


def test_approximate_neighbours_meet_recall_target(spark, corpus):
    embeddings = jobs.read_table(spark, corpus, "embeddings")
    neighbours = jobs.approximate_neighbours(spark, corpus)
    queries = embeddings.filter("vec_id % 20 = 0")
    assert approximate_search.measure_recall(neighbours, queries, embeddings, 20) >= 0.9


def test_token_job_checksums_match_reference_tokenizer(spark, sample):
    texts = read_texts(sample)
    ids = {
        n: reference_token_ids("byte_bpe_50k.json", text) for n, text in texts.items()
    }
    offsets = accumulate((len(token_ids) + 1 for token_ids in ids.values()), initial=0)
    assert_same_rows(
        jobs.token_files(spark, sample),
        [
            (n, offset, len(ids[n]) + 1, zlib.crc32(packed([*ids[n], 2])))
            for n, offset in zip(ids, offsets)
        ],
    )
    digests = {
        n: [hashlib.sha256(b) for b in (packed(ids[n]), texts[n].encode())] for n in ids
    }
    assert_same_rows(
        jobs.bpe_round_trip(spark, sample),
        [(n, len(ids[n]), *(digest.hexdigest() for digest in digests[n])) for n in ids],
    )


def test_shard_sizes_are_balanced_within_one_document(spark, corpus):
    rows = jobs.balanced_shards(spark, corpus).collect()
    texts = {n: text.encode() for n, text in read_texts(corpus).items()}
    expected = [(n, len(text) + 1, zlib.crc32(text)) for n, text in texts.items()]
    assert_same_rows([row[:3] for row in rows], expected)
    sizes = [sum(row.size for row in rows if row.shard == shard) for shard in range(16)]
    assert sizes == pytest.approx(
        [sum(sizes) / 16] * 16, abs=max(row.size for row in rows)
    )


def test_each_stage_drops_only_its_target_documents(spark, corpus):
    docs, texts = jobs.read_table(spark, corpus, "documents"), read_texts(corpus)
    schema, ids_by_stage = docs.schema, [set(texts)]
    for _, stage in corpus_pipeline.STAGES:
        assert docs.schema == schema
        docs = materialize(stage(spark, docs, corpus))
        ids_by_stage.append({row.doc_id for row in docs.select("doc_id").collect()})
    all_ids, quality_ids, non_toxic_ids, deduplicated_ids, packed_ids = ids_by_stage

    filters = [
        ("quality", 1, all_ids, quality_ids),
        ("toxic", 0, quality_ids, non_toxic_ids),
    ]
    for column, keep_label, input_ids, output_ids in filters:
        true_labels = {
            n: label
            for n, label in read_labels(corpus, column).items()
            if n in input_ids
        }
        assert sum(
            (n in output_ids) == (true_labels[n] == keep_label) for n in true_labels
        ) >= 0.97 * len(true_labels)
    assert packed_ids == deduplicated_ids < non_toxic_ids < quality_ids < all_ids
    assert (
        len({texts[n] for n in deduplicated_ids})
        == len(deduplicated_ids)
        > 0.8 * len(non_toxic_ids)
    )


@pytest.mark.parametrize("rows", [[], edge_case_documents()], ids=["empty", "odd"])
def test_pipeline_handles_edge_cases_without_labels(spark, tmp_path, rows):
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    empty_labels = make_df(spark, "doc_id bigint, quality int, toxic int", [])
    empty_labels.write.parquet(str(tmp_path / "labels.parquet"))
    packed_ids = (
        corpus_pipeline.run(spark, str(tmp_path)).filter("piece = 0").select("doc_id")
    )
    first_id_by_text = {
        (text or "").strip(): (doc_id,) for doc_id, text in reversed(rows)
    }
    assert_same_rows(packed_ids, first_id_by_text.values())
