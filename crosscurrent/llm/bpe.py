"""Byte-level BPE encoding and decoding of documents, matching the ``tokenizers`` library's output."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator, Mapping
from pathlib import Path
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from crosscurrent.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    pack_binary,
    batch_slices,
    concat_ranges,
    unpack_binary,
)
from crosscurrent.llm.bpe_automaton import MergeAutomaton
from crosscurrent.llm.bpe_splitting import BYTE_TO_CHAR, letters_to_bytes, split_texts
from crosscurrent.llm.frames import Columns, map_batches, map_texts
from crosscurrent.llm.memory import returning_memory

DEFAULT_TOKENIZER_FILE = "word_bpe_49k.json"

_TOKENS_PER_BATCH = 2**20


def _check_supported(config: Mapping[str, Any]) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    decoder = config["decoder"]
    unsupported = {
        "a model other than BPE": model.get("type") != "BPE",
        "words that are not split into bytes": (
            pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1].get("type")
            != "ByteLevel"
        ),
        "dropout, subword prefixes or ignored merges": any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        ),
        "added tokens that are not matched literally": any(
            token[option]
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip", "normalized")
        ),
        "a decoder other than ByteLevel": decoder and decoder["type"] != "ByteLevel",
    }
    if found := [feature for feature, present in unsupported.items() if present]:
        raise ValueError(f"The tokenizer has {' and '.join(found)}")


class BpeTokenizer(NamedTuple):
    """A compiled BPE tokenizer. ``ids`` maps the automaton's token indices to vocabulary ids."""

    rules: Mapping[str, Any]
    added: Mapping[str, int]
    marks_word_ends: bool
    automaton: MergeAutomaton
    ids: np.ndarray
    labels: pa.Array
    separator: bytes

    @classmethod
    @returning_memory
    def from_file(cls, path: str | Path | None = None) -> BpeTokenizer:
        """Compile a ``tokenizers`` JSON file, by default ``DEFAULT_TOKENIZER_FILE`` in ``$TOKENIZER_DIR``."""
        path = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
        )
        config = json.loads(path.read_bytes())
        _check_supported(config)
        vocabulary = config["model"]["vocab"]
        suffix = config["model"].get("end_of_word_suffix")
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }

        endings = ("", suffix) if suffix else ("",)
        symbols = [char + ending for char in BYTE_TO_CHAR for ending in endings]
        token_to_index = {symbol: index for index, symbol in enumerate(symbols)}
        merges = []
        for merge in config["model"]["merges"]:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            if (
                left not in token_to_index
                or right not in token_to_index
                or left + right in token_to_index
            ):
                raise ValueError(
                    f"The merge {left} {right} makes no new token of earlier ones"
                )
            merges.append((token_to_index[left], token_to_index[right]))
            token_to_index[left + right] = len(token_to_index)

        to_bytes = letters_to_bytes if config["decoder"] else str.encode
        labels = {
            token_id: to_bytes(token)
            for token, token_id in vocabulary.items()
            if token not in added_tokens
        }
        labels |= {token_id: token.encode() for token, token_id in added_tokens.items()}
        return cls(
            rules={name: config[name] for name in ("normalizer", "pre_tokenizer")},
            added=added_tokens,
            marks_word_ends=bool(suffix),
            automaton=MergeAutomaton.compile(len(symbols), merges),
            ids=np.array([vocabulary[token] for token in token_to_index], np.int32),
            labels=pa.array(map(labels.get, range(max(labels) + 1)), pa.binary()),
            separator=b"" if config["decoder"] else b" ",
        )

    def _encode_plain(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        words, text_offsets = split_texts(self.rules, texts)
        words = words.dictionary_encode()
        symbols, offsets = unpack_binary(words.dictionary)
        if self.marks_word_ends:
            symbols = symbols.astype(np.int32) * 2
            symbols[offsets[1:] - 1] += 1
        tokens, offsets = self.automaton.encode(symbols, offsets)
        word_indices = words.indices.to_numpy()
        token_counts = np.diff(offsets).take(word_indices)
        ids = self.ids.take(tokens).take(
            concat_ranges(offsets.take(word_indices), token_counts)
        )
        return ids, lengths_to_offsets(token_counts)[text_offsets]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts as flat token ids and offsets. Each added token maps directly to its own id."""
        added_pattern = (
            "|".join(map(re.escape, sorted(self.added, key=len, reverse=True)))
            or "(?!)"
        )
        text_parts = [
            re.split(f"({added_pattern})", text) for text in texts.to_pylist()
        ]
        ids, offsets = self._encode_plain(
            [segment for parts in text_parts for segment in parts[::2]]
        )
        segment_offsets = lengths_to_offsets([len(parts[::2]) for parts in text_parts])
        added_ids = [self.added[token] for parts in text_parts for token in parts[1::2]]
        added_offsets = segment_offsets - np.arange(len(segment_offsets))
        return (
            np.insert(ids, np.delete(offsets, segment_offsets), added_ids),
            offsets[segment_offsets] + added_offsets,
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each sequence of token ids to bytes, skipping out-of-vocabulary ids."""
        in_vocab = (ids >= 0) & (ids < len(self.labels))
        in_vocab &= (
            self.labels.is_valid().to_numpy(zero_copy_only=False).take(ids, mode="clip")
        )
        if not in_vocab.all():
            ids = ids[in_vocab]
            offsets = lengths_to_offsets(in_vocab)[offsets]
        return pc.binary_join(
            to_list_array(self.labels.take(ids), offsets), self.separator
        )


def _cast_to_utf8(df: DataFrame, col_name: str) -> DataFrame:
    return df.withColumn(col_name, make_valid_utf8(col(col_name).cast("string")))


def encode_documents(docs: DataFrame, tokenizer: BpeTokenizer) -> DataFrame:
    """Tokenize each document into ``doc_id``, ``n_tokens`` and ``ids``, adding no special tokens.

    Null or empty text produces no ids, and there is no limit on text or word length. Rows are
    processed independently, so duplicate rows and null document ids pass through. Other columns
    are dropped, and an empty input produces an empty result. No shuffle is required.
    """

    def encode_batch(doc_ids: pa.Array, texts: pa.Array) -> Columns:
        ids, offsets = tokenizer.encode(texts)
        return {
            "doc_id": doc_ids,
            "n_tokens": np.diff(offsets),
            "ids": to_list_array(ids, offsets),
        }

    return map_texts(
        docs, encode_batch, "doc_id bigint, n_tokens bigint, ids array<int>"
    )


def count_tokens(docs: DataFrame, tokenizer: BpeTokenizer) -> DataFrame:
    """Like ``encode_documents``, but return only counts, so token ids never leave the Python worker."""

    def count_batch_tokens(doc_ids: pa.Array, texts: pa.Array) -> Columns:
        return {"doc_id": doc_ids, "n_tokens": np.diff(tokenizer.encode(texts)[1])}

    return map_texts(docs, count_batch_tokens, "doc_id bigint, n_tokens bigint")


def decode_documents(encoded_df: DataFrame, tokenizer: BpeTokenizer) -> DataFrame:
    """Decode rows of ``doc_id`` and ``ids`` into ``doc_id`` and ``text``.

    Null and unknown token ids are skipped, and a null list decodes to an empty string. A tokenizer
    without a decoder returns its token strings separated by spaces.
    """

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            token_counts = batch["ids"].value_lengths().fill_null(0).to_numpy()
            for row_slice in batch_slices(token_counts, _TOKENS_PER_BATCH):
                ids = batch["ids"][row_slice].flatten().fill_null(-1).to_numpy()
                texts = tokenizer.decode(
                    ids, lengths_to_offsets(token_counts[row_slice])
                )
                yield {"doc_id": batch["doc_id"][row_slice], "text": texts}

    ids_df = encoded_df.select(col("doc_id").cast("bigint"), "ids")
    return _cast_to_utf8(
        map_batches(ids_df, decode_batches, "doc_id bigint, text binary"), "text"
    )


def round_trip(docs: DataFrame, tokenizer: BpeTokenizer) -> DataFrame:
    """Encode and decode in one pass, returning ``doc_id``, ``n_tokens``, ``packed_ids`` and ``decoded``.

    Token ids are packed as little-endian unsigned 32-bit integers, the format that data loaders
    memory-map. Edge cases are handled as in ``encode_documents``.
    """

    def encode_and_decode(doc_ids: pa.Array, texts: pa.Array) -> Columns:
        ids, offsets = tokenizer.encode(texts)
        return {
            "doc_id": doc_ids,
            "n_tokens": np.diff(offsets),
            "packed_ids": pack_binary(ids.astype("<u4"), offsets),
            "decoded": tokenizer.decode(ids, offsets),
        }

    schema = "doc_id bigint, n_tokens bigint, packed_ids binary, decoded binary"
    return _cast_to_utf8(map_texts(docs, encode_and_decode, schema), "decoded")
