"""Test piecewise and backtracking BPE encoding against the reference tokenizer libraries."""

import random
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from stowbook.llm import byte_bpe, words
from stowbook.llm.tokenizing import DocumentEncoder, resolve_tokenizer_path
from tests.helpers import assert_same_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    as_bytes,
    make_documents_df,
    reference_token_ids,
    edge_case_documents,
    packed,
)

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u2003\u3000\u0301.,!?'<|>sdtAZ09éΣ日🙂",
    *["  ", "'ll", "the", "<|endoftext|>"],
]
TEXT_LISTS = st.lists(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=14).map("".join), max_size=6
)


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def named_encoder(request):
    tokenizer_json = Path(resolve_tokenizer_path(request.param)).read_text(
        encoding="utf-8"
    )
    return request.param, DocumentEncoder(tokenizer_json, end_id=2)


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(resolve_tokenizer_path("byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def codec(ranks):
    return (
        byte_bpe.Encoder(ranks),
        byte_bpe.Decoder(ranks),
        make_tiktoken_encoding(ranks),
    )


def make_tiktoken_encoding(ranks):
    pattern = byte_bpe.SPLIT_PATTERN
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@settings(deadline=None, database=None)
@given(TEXT_LISTS)
def test_split_words_splits_on_whitespace(texts):
    result = words.split_words(as_bytes(["skipped", *texts])[1:])
    expected = [text.encode().split() for text in texts]
    assert result.counts.tolist() == list(map(len, expected))
    assert [result.distinct[n] for n in result.index] == sum(expected, [])


def test_word_cache_resets_when_full_and_stays_correct(monkeypatch):
    monkeypatch.setattr(words, "MEMO_ENTRIES", 4)
    cache, cache_misses = words.WordCache(), []

    def to_uppercase(uncached_words):
        cache_misses.extend(uncached_words)
        return [word.upper() for word in uncached_words]

    for batch in (b"a b c", b"a d e", b"a d", b"b"):
        assert cache.apply(to_uppercase, batch.split()) == batch.upper().split()
    assert cache_misses == b"a b c d e b".split()


@settings(deadline=None, database=None, max_examples=400)
@given(texts=TEXT_LISTS)
def test_piecewise_encoding_matches_full_text_encoding(named_encoder, texts):
    tokenizer_name, encoder = named_encoder
    expected = [
        packed([*reference_token_ids(tokenizer_name, text), 2]) for text in texts
    ]
    assert (
        encoder.works_by_piece
        and encoder.encode(as_bytes(texts)).to_pylist() == expected
    )


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    encoder = DocumentEncoder(tokenizer.to_str(), end_id=2)
    texts = EDGE_CASE_TEXTS[1:7]
    expected = [packed([*tokenizer.encode(text).ids, 2]) for text in texts]
    assert (
        not encoder.works_by_piece
        and encoder.encode(as_bytes(texts)).to_pylist() == expected
    )


@settings(deadline=None, database=None, max_examples=400)
@given(
    texts=TEXT_LISTS | st.lists(st.text(st.characters(max_codepoint=0x7FF)), max_size=3)
)
def test_backtracking_matches_tiktoken_and_round_trips(codec, texts):
    encoder, decoder, tiktoken_encoding = codec
    token_ids = encoder.encode(as_bytes(texts))
    assert token_ids.to_pylist() == [
        packed(tiktoken_encoding.encode_ordinary(text)) for text in texts
    ]
    assert decoder.decode(token_ids) == as_bytes(texts)


@pytest.mark.parametrize("seed", range(5))
def test_backtracking_matches_tiktoken_for_arbitrary_merge_ranks(seed):
    rng = random.Random(seed)
    tokens = [bytes([byte]) for byte in range(256)]
    tokens += [bytes(rng.choices(b"ab", k=rng.randint(2, 6))) for _ in range(50)]
    ranks = {token: rank for rank, token in enumerate(dict.fromkeys(tokens))}
    texts = ["".join(rng.choices("ab", k=rng.randint(1, 60))) for _ in range(200)]
    expected = list(
        map(packed, map(make_tiktoken_encoding(ranks).encode_ordinary, texts))
    )
    assert byte_bpe.Encoder(ranks).encode(as_bytes(texts)).to_pylist() == expected


def test_unknown_token_id_decodes_to_replacement_character(codec):
    token_ids = pa.array([packed([64, 50_256, 2**32 - 1])])
    assert codec[1].decode(token_ids).to_pylist() == ["a\ufffd\ufffd".encode()]


def test_edge_case_documents_round_trip(spark, ranks, codec):
    docs_df = make_documents_df(spark, edge_case_documents())
    result_df = byte_bpe.decode(byte_bpe.encode(docs_df, ranks), ranks)
    assert result_df.columns == [*docs_df.columns, "decoded"]
    expected = [
        (doc_id, packed(codec[2].encode_ordinary(text or "")), (text or "").encode())
        for doc_id, text in edge_case_documents()
    ]
    assert_same_rows(result_df.select("doc_id", "ids", "decoded"), expected)
    assert (
        byte_bpe.decode(
            byte_bpe.encode(make_documents_df(spark, []), ranks), ranks
        ).collect()
        == []
    )
