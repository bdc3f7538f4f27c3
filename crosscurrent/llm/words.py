"""Tokenizes a batch of texts into hashed words and n-grams, without a Python object per word."""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from crosscurrent.llm.arrays import (
    hash_ranges,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    find_true_runs,
    unpack_binary,
)

WHITE_SPACE = rb"[\x20\x09-\x0D]"
ASCII_NON_ALPHANUMERIC = rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]"

_SPACE_BYTE = ord(" ")
_NGRAM_HASH_MULTIPLIER = np.uint64(0xD1342543DE82EF95)


class WordSpans(NamedTuple):
    """The words of a text batch as byte ranges of ``data``. ``offsets`` groups them by text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_ranges(self.data, self.starts, self.ends)


def _normalize_bytes(
    texts: pa.Array, separators: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase A-Z, replace separators with spaces and append a space to each text's bytes."""
    translation_table = re.sub(separators, b" ", bytes(range(256)).lower())
    data, offsets = unpack_binary(
        pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
    )
    return (
        np.frombuffer(bytearray(data).translate(translation_table), np.uint8),
        offsets,
    )


def _split_on_spaces(data: np.ndarray, text_offsets: np.ndarray) -> WordSpans:
    starts, ends = find_true_runs(data != _SPACE_BYTE)
    return WordSpans(data, starts, ends, np.searchsorted(starts, text_offsets))


def split_words(texts: pa.Array, separators: bytes) -> WordSpans:
    """Lowercase A-Z and split on ``separators``, a regex character class of ASCII bytes."""
    return _split_on_spaces(*_normalize_bytes(texts, separators))


def split_normalized_words(texts: pa.Array) -> WordSpans:
    """Split texts in any script into words, ignoring case, punctuation and typographic quotes."""
    data, offsets = _normalize_bytes(pc.utf8_lower(texts), ASCII_NON_ALPHANUMERIC)
    lead_indices = np.flatnonzero(data >= 0xC2)
    # U+0080 to U+00BF, U+2000 to U+203F and U+3000 to U+303F contain spaces and punctuation.
    two_byte_starts = lead_indices[data[lead_indices] == 0xC2]
    three_byte_starts = lead_indices[
        np.isin(data[lead_indices], (0xE2, 0xE3)) & (data[lead_indices + 1] == 0x80)
    ]
    data[two_byte_starts[:, None] + np.arange(2)] = _SPACE_BYTE
    data[three_byte_starts[:, None] + np.arange(3)] = _SPACE_BYTE
    return _split_on_spaces(data, offsets)


def hash_ngrams(columns: list[np.ndarray]) -> np.ndarray:
    """Combine the hashes in ``columns`` into one order-sensitive hash per row."""
    combined = columns[0].copy()
    for column in columns[1:]:
        combined *= _NGRAM_HASH_MULTIPLIER
        combined += column
    return mix64(combined)


def ngrams(
    hashes: np.ndarray, offsets: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and offsets of each text's n-grams. Texts under ``n`` words have none."""
    counts = np.maximum(np.diff(offsets) - n + 1, 0)
    num_windows = max(len(hashes) - n + 1, 0)
    window_hashes = hash_ngrams(
        [hashes[shift : shift + num_windows] for shift in range(n)]
    )
    return window_hashes[concat_ranges(offsets[:-1], counts)], lengths_to_offsets(
        counts
    )
