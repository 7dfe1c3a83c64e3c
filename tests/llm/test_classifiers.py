"""Tests for the quality and toxicity classifiers, using synthetic texts and labels."""

import random

import pytest

from stowbook.llm import quality, toxicity
from stowbook.llm.documents import collect_training_sample
from tests.helpers import assert_same_rows
from tests.llm.samples import (
    make_documents_df,
    make_labels_df,
    edge_case_documents,
    random_text,
)

# Nonsense words used as placeholders for insults.
INSULTS = ["grobnix", "zwackle", "fupsquib", "jibblox"]
EDGE_CASE_LABELS = [(None, 1), (3, None), (4, 7), (999_999, 1)]


def junk(seed: int) -> str:
    words = random_text(seed, 40).split()
    return [
        "!! ".join(words).upper(),
        " | ".join(words),
        " ".join(word for word in words[:6] for _ in range(9)),
    ][seed % 3]


def insulting(seed: int, n_words: int = 80) -> str:
    return " ".join(
        [random_text(seed, n_words), *random.Random(seed).sample(INSULTS, 3)]
    )


def make_labelled_corpus(spark, make_minority_text, minority_label: int, extra_rows):
    """Build documents from id 1000, a quarter in the minority class, and label those below id 1200."""
    true_labels = {
        n: minority_label if n % 4 == 0 else 1 - minority_label
        for n in range(1000, 1300)
    }
    rows = [
        (n, make_minority_text(n) if n % 4 == 0 else random_text(n, 30 + n % 200))
        for n in true_labels
    ]
    training_labels = [(n, label) for n, label in true_labels.items() if n < 1200]
    return (
        rows + extra_rows,
        make_labels_df(spark, training_labels * 2 + EDGE_CASE_LABELS),
        true_labels,
    )


def test_training_sample_respects_limits_regardless_of_partitioning(spark):
    rows = [(n, random_text(n % 150, 20)) for n in range(200)]
    docs = make_documents_df(spark, rows)
    labels = make_labels_df(spark, [(n, n % 2) for n in range(200)])
    texts, _ = collect_training_sample(docs, labels, max_rows=50, max_bytes=3000)
    assert 2700 < sum(map(len, texts.to_pylist())) <= 3000
    assert collect_training_sample(docs.repartition(5), labels, 50, 3000)[0] == texts
    texts, classes = collect_training_sample(docs, labels, max_rows=10, max_bytes=10**6)
    assert 8 <= len(texts) <= 10
    assert set(zip(texts.to_pylist(), classes)) <= {
        (text.encode(), n % 2) for n, text in rows
    }


def test_quality_filter_rejects_unseen_junk_and_scores_edge_cases(spark):
    mostly_junk = random_text(1, 300) + " " + " ".join(map(junk, range(300)))
    rows, labels, true_labels = make_labelled_corpus(
        spark, junk, 0, [*edge_case_documents(), (2000, mostly_junk)]
    )
    docs = make_documents_df(spark, rows)
    model = quality.train(docs, labels)
    scored = (
        quality.score_documents(docs, model).select("doc_id", "text", "score").collect()
    )
    assert_same_rows([row[:2] for row in scored], rows)
    assert all(0 <= row.score <= 1 for row in scored)
    predicted = {row.doc_id: row.score >= 0.5 for row in scored}
    assert (
        {n: predicted[n] for n in true_labels} == true_labels
        and predicted[100]
        and not predicted[2000]
    )
    assert len({row.score for row in scored if not (row.text or "").strip()}) == 1

    filtered = quality.filter_by_quality(docs, model)
    assert filtered.columns == docs.columns
    assert_same_rows(
        filtered.select("doc_id", "text"), [r[:2] for r in scored if r.score >= 0.5]
    )


def test_toxicity_filter_detects_insults_anywhere_in_unseen_documents(spark):
    unseen_toxic_rows = [
        (2000, insulting(1, n_words=5000)),
        (2001, random_text(2, 60) + " “GROBNIX”, (Zwackle)!!"),
        (None, insulting(3)),
        (102, insulting(4)),
    ]
    rows, labels, true_labels = make_labelled_corpus(
        spark, insulting, 1, edge_case_documents() + unseen_toxic_rows
    )
    docs = make_documents_df(spark, rows)
    filtered = toxicity.drop_toxic(docs, labels)
    assert filtered.columns == docs.columns
    expected = [
        row
        for row in rows
        if row not in unseen_toxic_rows and not true_labels.get(row[0])
    ]
    assert_same_rows(filtered.select("doc_id", "text"), expected)


def test_windows_cover_words_of_any_length():
    word = "".join(chr(0x4E00 + n) for n in range(100))
    windows = [window.decode() for window in toxicity.windows_of(word.encode())]
    assert all(
        any(word[n : n + 12] in window for window in windows) for n in range(100)
    )
    assert toxicity.windows_of("«Ab»—c".encode()) == [b" ab ", b" c "]


@pytest.mark.parametrize(
    "rows", [[], edge_case_documents()], ids=["no documents", "no labels"]
)
def test_nothing_is_rejected_without_training_data(spark, rows):
    docs = make_documents_df(spark, rows)
    labels = make_labels_df(spark, EDGE_CASE_LABELS)
    quality_rows = quality.score_documents(docs, quality.train(docs, labels)).collect()
    assert [row.score for row in quality_rows] == [0.5] * len(rows)
    toxicity_rows = toxicity.score_documents(docs, labels).collect()
    assert len(toxicity_rows) == len(rows) and all(
        0 < row.score < 0.5 for row in toxicity_rows
    )
