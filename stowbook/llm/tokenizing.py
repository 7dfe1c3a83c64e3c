"""Tokenize text using a Hugging Face ``tokenizers`` tokenizer file."""

from __future__ import annotations

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from stowbook.llm.words import WordCache, split_at_token_boundaries
from stowbook.llm.workers import from_buffers, broadcast_per_worker, batch_by_size

ID_TYPE = np.dtype("<u4")
CALL_BYTES = 4096

# Covers every kind of split boundary, next to characters that could make a tokenizer merge across it.
PROBE_TEXT = "It's a  test, isn't it?! Yes.\n\nNo:\t1,000.5 e.g. \r\n x ... ΟΔΟΣ. é 日本  y \n\n"


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            f"pass the folder that holds {name}, or name it in TOKENIZER_DIR"
        )
    return str(Path(folder, name))


def broadcast_encoder(spark: SparkSession, path: str, end_id: int) -> Broadcast:
    """Broadcast a ``DocumentEncoder`` to every worker. Only the driver needs the tokenizer file."""
    return broadcast_per_worker(
        spark, DocumentEncoder, Path(path).read_text(encoding="utf-8"), end_id
    )


class DocumentEncoder:
    """Encodes documents as token ids and appends ``end_id`` to each.

    No other special tokens are added, and special-token strings in the input are treated as plain
    text. If the tokenizer encodes ``PROBE_TEXT`` identically piece by piece and as a whole, each
    distinct piece is encoded only once, which is much faster. Otherwise texts are encoded whole.
    """

    def __init__(self, tokenizer_json: str, end_id: int):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end = np.array([end_id], ID_TYPE).tobytes()
        self._memo = WordCache()
        self.largest_id = max(end_id, *self._tokenizer.get_vocab().values())

        probe = [PROBE_TEXT.encode()]
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self.works_by_piece = all(token.special for token in added_tokens) and (
            self._encode_by_piece(pa.array(probe)).to_pylist()
            == self._encode_each(probe)
        )

    def encode(self, texts: pa.BinaryArray) -> pa.BinaryArray:
        """Return the token ids of each text, packed as bytes."""
        if self.works_by_piece:
            ids = self._encode_by_piece(texts)
        else:
            ids = pa.array(self._encode_each(texts.to_pylist()), pa.binary())
        return pc.binary_join_element_wise(ids, self._end, b"")

    def _encode_by_piece(self, texts: pa.BinaryArray) -> pa.BinaryArray:
        pieces = split_at_token_boundaries(texts)
        return pieces.replaced_by(self._memo.apply(self._encode_each, pieces.distinct))

    def _encode_each(self, texts: list[bytes]) -> list[bytes]:
        packed_ids = []
        for batch_slice in batch_by_size(
            np.fromiter(map(len, texts), np.int64), CALL_BYTES
        ):
            batch = [text.decode(errors="replace") for text in texts[batch_slice]]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            offsets = np.searchsorted(encoding.word_ids, np.arange(len(batch) + 1))
            ids = from_buffers(
                np.array(encoding.ids, ID_TYPE), offsets * ID_TYPE.itemsize
            )
            packed_ids += ids.to_numpy(zero_copy_only=False).tolist()
        return packed_ids
