"""Split texts into words so that expensive operations run once per distinct word."""

from __future__ import annotations

import string
from collections.abc import Callable, Sequence
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa

from stowbook.llm.workers import from_buffers, to_buffers, sizes_to_offsets

WHITE_SPACE = string.whitespace.encode()

MEMO_ENTRIES = 700_000
MAX_CACHED_WORD_BYTES = 48

# Character classes inferred from a single byte. Classes >= INK are guaranteed non-whitespace.
UNKNOWN, SPACE, INK, LETTER, STOP = range(5)
# UTF-8 lead bytes of all non-ASCII whitespace characters.
UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"


def _classify_byte(byte: int) -> int:
    if byte in WHITE_SPACE:
        return SPACE
    if byte in string.ascii_letters.encode():
        return LETTER
    if byte in b".,;:!?":
        return STOP
    is_non_space = 0x20 < byte < 0x7F or (
        byte >= 0xC2 and byte not in UNICODE_SPACE_LEAD_BYTES
    )
    return INK if is_non_space else UNKNOWN


BYTE_CLASSES = bytes(map(_classify_byte, range(256)))


class Words(NamedTuple):
    """The dictionary-encoded words of a batch of texts.

    Attributes:
        distinct: The unique words.
        index: The index into ``distinct`` of each word occurrence, in text order.
        starts: The start offset of each text in ``index``, followed by the total word count.
    """

    distinct: list[bytes]
    index: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, words: pa.BinaryArray, starts: np.ndarray) -> Words:
        encoded = words.dictionary_encode()
        distinct = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        return cls(distinct, encoded.indices.to_numpy(), starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.starts)

    @property
    def text_numbers(self) -> np.ndarray:
        """The index of the text containing each word occurrence."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def replaced_by(self, replacements: Sequence[bytes]) -> pa.BinaryArray:
        """Rebuild each text by concatenating ``replacements``, given one per distinct word."""
        data, offsets = to_buffers(pa.array(replacements, pa.binary()).take(self.index))
        return from_buffers(data, offsets[self.starts])


class WordCache:
    """Caches the per-word results of a single batch function for recently seen short words.

    The cache keeps no reference to the function. This avoids a reference cycle, so it is freed
    immediately along with the object that owns both.
    """

    def __init__(self, max_entries: int | None = None):
        self._n_entries = max_entries
        self._known: dict[bytes, Any] = {}

    def apply(
        self, func: Callable[[list[bytes]], Sequence], words: list[bytes]
    ) -> list:
        results = list(map(self._known.get, words))
        uncached = [i for i, result in enumerate(results) if result is None]
        for i, result in zip(uncached, func([words[i] for i in uncached]), strict=True):
            results[i] = result
        if len(self._known) + len(uncached) > (self._n_entries or MEMO_ENTRIES):
            # Clear the cache and refill it from the current batch, which includes the frequent words.
            self._known, uncached = {}, range(len(words))
        self._known.update(
            (words[i], results[i])
            for i in uncached
            if len(words[i]) <= MAX_CACHED_WORD_BYTES
        )
        return results


def split_words(texts: pa.BinaryArray, separators: bytes = WHITE_SPACE) -> Words:
    """Split texts into maximal runs of non-separator bytes."""
    data, offsets = to_buffers(texts)
    raw = data.tobytes()
    in_word = np.frombuffer(
        raw.translate(bytes(b not in separators for b in range(256))), bool
    )
    continues_word = np.zeros(len(raw) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:])
    words = from_buffers(
        raw.translate(None, separators), sizes_to_offsets(ends - starts + 1)
    )
    return Words.of(words, np.searchsorted(starts, offsets))


def split_at_token_boundaries(texts: pa.BinaryArray) -> Words:
    """Split texts losslessly at positions where word-based tokenizers would also split them.

    Splits occur before the last whitespace character preceding a word, and between a letter and
    any of ``.,;:!?``. Each piece can then be encoded independently without changing its token ids.
    """
    data, offsets = to_buffers(texts)
    byte_classes = np.frombuffer(data.tobytes().translate(BYTE_CLASSES), np.uint8)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (byte_classes[:-1] == SPACE) & (byte_classes[1:] >= INK)
    # Don't treat a text's trailing whitespace as preceding the first word of the next text.
    is_boundary[offsets - 1] = False
    is_boundary[1:-1] |= (byte_classes[:-1] == LETTER) & (byte_classes[1:] == STOP)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return Words.of(
        from_buffers(data, boundaries), np.searchsorted(boundaries, offsets)
    )
