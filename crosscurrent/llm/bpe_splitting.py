"""Normalize and pre-tokenize texts into the words that BPE encodes independently.

The rules come from the tokenizer config and are interpreted by the ``tokenizers`` library. That is
slow, so the rules common to vocabularies with an end-of-word suffix have a vectorized fast path.
"""

from __future__ import annotations

import json
import re
from collections.abc import Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from crosscurrent.llm.arrays import lengths_to_offsets, pack_binary

# Byte-level vocabularies map printable bytes to themselves and the rest to code points from U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE = [byte for byte in range(256) if byte not in _PRINTABLE]
BYTE_TO_CHAR = [
    chr(b if b in _PRINTABLE else 256 + _UNPRINTABLE.index(b)) for b in range(256)
]
_CODEPOINT_TO_BYTE = {ord(char): byte for byte, char in enumerate(BYTE_TO_CHAR)}

_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
_WORD_PATTERN = "|".join([*_CONTRACTIONS, r"[\p{L}]+", r"[\p{N}]", r"[^\s\p{L}\p{N}]+"])
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# Latin letters and common punctuation are already NFC and lowercase alike in all Unicode versions.
_NON_LATIN_PATTERN = re.compile(r"[^\x00-\u02ff\u2010-\u2027]")
_SPACE, _LETTER, _NUMBER, _OTHER = range(4)


def letters_to_bytes(letters: str) -> bytes:
    """Decode characters from a byte-level vocabulary into the bytes they represent."""
    return letters.translate(_CODEPOINT_TO_BYTE).encode("latin-1")


def _classify_char(library: Tokenizer, character: str) -> int:
    """Classify a character using the tokenizer, so the result follows its Unicode version."""
    split = library.pre_tokenizer.pre_tokenize_str
    if not split(character):
        return _SPACE
    if len(split(f"a{character}")) == 1:
        return _LETTER
    return _OTHER if len(split(f"!{character}")) == 1 else _NUMBER


def _classify_bytes(library: Tokenizer, data: np.ndarray) -> np.ndarray:
    """Return the class of the character that each UTF-8 byte belongs to."""
    lookup = bytes(_classify_char(library, chr(byte)) for byte in range(128)) * 2
    classes = np.frombuffer(bytearray(data).translate(lookup), np.uint8)
    non_ascii = np.flatnonzero(data >= 0x80)
    codepoints = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    distinct, inverse = np.unique(codepoints, return_inverse=True)
    char_classes = np.array(
        [_classify_char(library, chr(code)) for code in distinct], np.uint8
    )
    classes[non_ascii] = char_classes[inverse][np.cumsum(data[non_ascii] >= 0xC0) - 1]
    return classes


def _split_vectorized(
    library: Tokenizer, texts: Sequence[str]
) -> tuple[pa.Array, np.ndarray]:
    def normalize(text: str) -> bytes:
        is_latin = text.isascii() or not _NON_LATIN_PATTERN.search(text)
        return (
            text.lower() if is_latin else library.normalizer.normalize_str(text)
        ).encode()

    encoded = list(map(normalize, texts))
    data = np.frombuffer(b" ".join([*encoded, b"  "]), np.uint8)
    classes = _classify_bytes(library, data)
    is_start = (classes != np.roll(classes, 1)) | (classes == _NUMBER) & (
        data & 0xC0 != 0x80
    )
    quotes = np.flatnonzero(is_start & (data == ord("'")))
    for contraction in _CONTRACTIONS:
        matches = data[quotes[:, None] + np.arange(len(contraction))] == list(
            contraction.encode()
        )
        match_starts = quotes[matches.all(axis=1)]
        is_start[match_starts + 1], is_start[match_starts + len(contraction)] = (
            False,
            True,
        )

    boundaries = np.flatnonzero(is_start)
    is_word = classes[boundaries[:-1]] != _SPACE
    words = pack_binary(
        data[classes != _SPACE], lengths_to_offsets(np.diff(boundaries)[is_word])
    )
    text_starts = lengths_to_offsets([len(text) + 1 for text in encoded])
    return words, np.searchsorted(boundaries[:-1][is_word], text_starts)


def _split_per_text(
    library: Tokenizer, texts: Sequence[str]
) -> tuple[pa.Array, np.ndarray]:
    words, counts = [], []
    for text in (
        map(library.normalizer.normalize_str, texts) if library.normalizer else texts
    ):
        pre_tokens = library.pre_tokenizer.pre_tokenize_str(text)
        words += [letters_to_bytes(pre_token) for pre_token, _ in pre_tokens]
        counts.append(len(pre_tokens))
    return pa.array(words, pa.large_binary()), lengths_to_offsets(counts)


def split_texts(
    config: Mapping[str, Any], texts: Sequence[str]
) -> tuple[pa.Array, np.ndarray]:
    """Normalize and pre-tokenize ``texts``, returning UTF-8 words and per-text offsets."""
    empty_model = {"type": "BPE", "vocab": {}, "merges": []}
    tokenizer = Tokenizer.from_str(json.dumps({**config, "model": empty_model}))
    can_vectorize = (config["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
    can_vectorize &= (
        config["pre_tokenizer"].get("pretokenizers") == _WORD_PRE_TOKENIZERS
    )
    return (_split_vectorized if can_vectorize else _split_per_text)(tokenizer, texts)
