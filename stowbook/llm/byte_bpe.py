"""Byte-level BPE with a linear-time encoder and a matching decoder.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is
*compatible*: running BPE on the pair's concatenated bytes yields the same two tokens. The encoder
therefore never replays the merges for a whole word. It takes the longest token at each position,
found with an Aho-Corasick automaton, and backtracks to shorter tokens until all adjacent pairs are
compatible. Dead-end positions are never retried (van Antwerpen and Neubeck, 2024).
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Mapping
from functools import lru_cache, partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from ahocorasick import Automaton
from pyspark.sql import DataFrame

from stowbook.llm.tokenizing import ID_TYPE
from stowbook.llm.words import WordCache, split_at_token_boundaries
from stowbook.llm.workers import (
    from_buffers,
    to_buffers,
    map_texts,
    broadcast_per_worker,
)

# Pre-tokenization regex for the rank files: contractions, letters, digits, symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

PAIR_CACHE_SIZE = 1 << 18
UNKNOWN_ID_BYTES = "�".encode()

Ranks = Mapping[bytes, int]


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file. Each line holds a base64-encoded token and its rank, which is also its id."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def encode(
    docs: DataFrame, ranks: Ranks, text_col: str = "text", ids_col: str = "ids"
) -> DataFrame:
    """Add ``ids_col`` with the packed token ids of the full ``text_col``, without special tokens.

    Null or empty text produces no ids, and invalid UTF-8 is treated as U+FFFD. Rows are encoded
    independently, without a shuffle. An existing ``ids_col`` is overwritten, and other columns are
    preserved.
    """
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            "a byte-level vocabulary needs a token for each of the 256 bytes"
        )
    encoder = broadcast_per_worker(docs.sparkSession, Encoder, dict(ranks))
    return docs.withColumn(
        ids_col,
        map_texts(text_col, lambda texts: encoder.value.encode(texts), "binary"),
    )


def decode(
    df: DataFrame, ranks: Ranks, ids_col: str = "ids", output_col: str = "decoded"
) -> DataFrame:
    """Decode the packed ``ids_col`` to bytes in ``output_col``. Cast it to string to get the text.

    Null ids decode to empty bytes, and unknown ids decode to U+FFFD. An existing ``output_col`` is
    overwritten, and other columns are preserved.
    """
    decoder = broadcast_per_worker(df.sparkSession, Decoder, dict(ranks))
    return df.withColumn(
        output_col, map_texts(ids_col, lambda ids: decoder.value.decode(ids), "binary")
    )


class Encoder:
    """Backtracking BPE encoder.

    The automaton operates on characters, so tokens and words are stored as Latin-1 strings.
    """

    def __init__(self, ranks: Ranks):
        self._ranks = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self._automaton = Automaton()
        for token in self._ranks:
            self._automaton.add_word(token, token)
        self._automaton.make_automaton()
        self._shorter = {token: self._longest_prefix(token) for token in self._ranks}
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._are_compatible = lru_cache(PAIR_CACHE_SIZE)(
            partial(_is_valid_token_pair, self._ranks)
        )
        self._memo = WordCache()

    def encode(self, texts: pa.BinaryArray) -> pa.BinaryArray:
        pieces = split_at_token_boundaries(texts)
        ids = self._memo.apply(
            lambda uncached: list(map(self._encode_piece, uncached)), pieces.distinct
        )
        return pieces.replaced_by(ids)

    def _encode_piece(self, piece: bytes) -> bytes:
        ids = [
            self._ranks[token]
            for word in self._split(piece.decode(errors="replace"))
            for token in self._tokens_of(word.encode().decode("latin-1"))
        ]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _tokens_of(self, word: str) -> list[str]:
        if word in self._ranks:
            return [word]
        # Matches are ordered by end position, so the last match for each start is the longest.
        longest_match = {
            last_idx + 1 - len(token): token
            for last_idx, token in self._automaton.iter(word)
        }
        tokens, dead_ends, pos, token = [""], set(), 0, longest_match[0]
        while pos < len(word):
            end = pos + len(token)
            if not token:
                dead_ends.add(pos)
                pos -= len(tokens[-1])
                token = self._shorter[tokens.pop()]
            elif end in dead_ends or not self._are_compatible(tokens[-1], token):
                token = self._shorter[token]
            else:
                tokens.append(token)
                pos, token = end, longest_match.get(end)
        return tokens[1:]

    def _longest_prefix(self, token: str) -> str:
        """Return the longest proper prefix in the vocabulary, or "" for a single-byte token."""
        prefixes = (token[:length] for length in range(len(token) - 1, 0, -1))
        return next((prefix for prefix in prefixes if prefix in self._ranks), "")


class Decoder:
    """Lookup table from token id to bytes. Ids past the end of the vocabulary use the last entry."""

    def __init__(self, ranks: Ranks):
        id_to_token = {rank: token for token, rank in ranks.items()}
        lookup_table = [
            id_to_token.get(rank, UNKNOWN_ID_BYTES)
            for rank in range(max(id_to_token) + 2)
        ]
        self._tokens = pa.array(lookup_table, pa.binary())

    def decode(self, packed_ids: pa.BinaryArray) -> pa.BinaryArray:
        data, offsets = to_buffers(packed_ids)
        if (offsets % ID_TYPE.itemsize).any():
            raise ValueError(f"packed ids take {ID_TYPE.itemsize} bytes each")
        ids = np.minimum(data.view(ID_TYPE), len(self._tokens) - 1)
        decoded, token_offsets = to_buffers(self._tokens.take(ids))
        return from_buffers(decoded, token_offsets[offsets // ID_TYPE.itemsize])


def _is_valid_token_pair(ranks: Mapping[str, int], left: str, right: str) -> bool:
    """Check whether merging two tokens' bytes, lowest rank first, reproduces the same two tokens.

    For the first token of a word, ``left`` is empty and ``right`` must result from its own bytes.
    """
    parts = list(left + right)
    while merges := [
        (ranks[first + second], pos)
        for pos, (first, second) in enumerate(pairwise(parts))
        if first + second in ranks
    ]:
        _, pos = min(merges)
        parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
    return parts == ([left, right] if left else [right])
