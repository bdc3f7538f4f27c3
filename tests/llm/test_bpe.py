"""Test the BPE automaton against naive merging, and the tokenizer against ``tokenizers``."""

from __future__ import annotations

import hashlib
import itertools
import json
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from crosscurrent.llm import bpe_automaton, frames, queries
from crosscurrent.llm.arrays import lengths_to_offsets
from crosscurrent.llm.bpe import (
    DEFAULT_TOKENIZER_FILE,
    BpeTokenizer,
    count_tokens,
    decode_documents,
    encode_documents,
    round_trip,
)
from crosscurrent.llm.bpe_automaton import MergeAutomaton
from tests.llm.corpus import documents, prose
from tests.support import assert_same_rows, column, make_df, collect_records

EDGE_CASE_FRAGMENTS = [
    *"abdeSTst'lvrm 1２\n\t!?éİΣσßǅ中文😀\u0301  \x1c\x85\x00",
    *("<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "</w>", "'ll", "'re"),
]


def random_merges(seed):
    rng = random.Random(seed)
    vocab = ["0", "1", "2"]
    merges = []
    while len(merges) < 25:
        left, right = (int(rng.random() ** 2 * len(vocab)) for _ in range(2))
        if vocab[left] + vocab[right] not in vocab:
            vocab.append(vocab[left] + vocab[right])
            merges.append((left, right))
    return merges


def reference_bpe_merge(word, merges):
    for token, pair in enumerate(merges, start=3):
        remaining, word = word, []
        while remaining:
            size = 2 if tuple(remaining[:2]) == pair else 1
            word.append(token if size == 2 else remaining[0])
            remaining = remaining[size:]
    return word


@pytest.mark.parametrize("seed", range(12))
@pytest.mark.parametrize("fewest_in_step", [1, 10**6])
def test_automaton_matches_reference_bpe_merge(seed, fewest_in_step, monkeypatch):
    monkeypatch.setattr(bpe_automaton, "_FEWEST_IN_STEP", fewest_in_step)
    merges = random_merges(seed)
    words = [
        word
        for size in range(1, 7)
        for word in itertools.product(range(3), repeat=size)
    ]
    words += [(0,) * 33, (0, 1) * 20]
    tokens, offsets = MergeAutomaton.compile(3, merges).encode(
        np.concatenate(words), lengths_to_offsets(list(map(len, words)))
    )
    actual = [word_tokens.tolist() for word_tokens in np.split(tokens, offsets[1:-1])]
    assert actual == [reference_bpe_merge(word, merges) for word in words]


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_encode_and_decode_match_library(tokenizer_folder, name):
    path = tokenizer_folder / name
    rng = random.Random(1)
    tokenizer = BpeTokenizer.from_file(path)
    reference = Tokenizer.from_file(str(path))
    characters = [
        chr(codepoint)
        for codepoint in range(0x20000)
        if not 0xD800 <= codepoint < 0xE000
    ]
    texts = [
        *("", " ", "a" * 500_001, "ab" * 300, "!" * 777),
        *(
            "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(30)))
            for _ in range(3000)
        ),
        *(
            "".join(characters[start : start + 64])
            for start in range(0, len(characters), 64)
        ),
        "a ".join(characters[:0x300]),
    ]
    ids, offsets = tokenizer.encode(pa.array(texts))
    decoded = tokenizer.decode(ids, offsets).to_pylist()
    for text, actual_ids, actual_bytes in zip(
        texts, np.split(ids, offsets[1:-1]), decoded, strict=True
    ):
        expected_ids = reference.encode(text, add_special_tokens=False).ids
        assert actual_ids.tolist() == expected_ids, text
        assert actual_bytes.decode() == reference.decode(
            expected_ids, skip_special_tokens=False
        )


def test_query_digests_match_library(spark, samples, library_tokenizer):
    expected = []
    for row in pq.read_table(samples / "sf0.001/documents.parquet").to_pylist():
        ids = library_tokenizer.encode(row["text"], add_special_tokens=False).ids
        decoded = library_tokenizer.decode(ids, skip_special_tokens=False)
        expected.append(
            {
                "doc_id": row["doc_id"],
                "n_tokens": len(ids),
                "ids_sha256": hashlib.sha256(
                    np.array(ids, "<u4").tobytes()
                ).hexdigest(),
                "decoded_sha256": hashlib.sha256(decoded.encode()).hexdigest(),
            }
        )
    assert_same_rows(queries.bpe_round_trip(spark, str(samples / "sf0.001")), expected)


def test_handles_edge_case_rows(spark, tokenizer, library_tokenizer):
    rows = [
        (1, None),
        (2, ""),
        (None, "No id"),
        (3, "Twice"),
        (3, "Twice"),
        (4, prose(1, 90_000)),
    ]
    expected_ids = [
        library_tokenizer.encode(text or "", add_special_tokens=False).ids
        for _, text in rows
    ]
    encoded_df = encode_documents(documents(spark, rows), tokenizer)
    assert [tuple(row.values()) for row in collect_records(encoded_df)] == [
        (doc_id, len(ids), ids) for (doc_id, _), ids in zip(rows, expected_ids)
    ]
    expected_texts = [library_tokenizer.decode(ids) for ids in expected_ids]
    assert column(decode_documents(encoded_df, tokenizer), "text") == expected_texts
    assert (
        column(round_trip(documents(spark, rows), tokenizer), "decoded")
        == expected_texts
    )
    assert round_trip(documents(spark, []), tokenizer).isEmpty()


@pytest.mark.parametrize("operator", [round_trip, encode_documents, count_tokens])
def test_peak_memory_is_bounded_for_large_batch(
    spark, tokenizer, monkeypatch, operator
):
    stats = {}

    def traced_map_batches(df, compute, schema):
        batches = df.toArrow().combine_chunks().to_batches()
        tracemalloc.start()
        try:
            stats["rows"] = sum(len(columns["doc_id"]) for columns in compute(batches))
            stats["peak"] = tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()
        return make_df(spark, schema, [])

    monkeypatch.setattr(frames, "map_batches", traced_map_batches)
    operator(documents(spark, dict.fromkeys(range(2000), prose(1, 300))), tokenizer)
    assert stats["rows"] == 2000
    assert stats["peak"] < 16 * 2**20


def test_invalid_utf8_is_read_as_replacement_character(
    spark, tokenizer, library_tokenizer
):
    # The text is intentionally invalid UTF-8.
    docs_df = spark.sql("SELECT 1 AS doc_id, cast(X'61FF62' AS string) AS text")
    expected_ids = library_tokenizer.encode("a\ufffdb", add_special_tokens=False).ids
    assert column(encode_documents(docs_df, tokenizer), "ids") == [expected_ids]


def test_decode_skips_null_and_unknown_ids(spark, tokenizer):
    df = make_df(
        spark, "doc_id int, ids array<int>", [(1, None), (2, [0, None, -5, 10**6, 1])]
    )
    assert column(decode_documents(df, tokenizer), "text") == ["", '! "']


@pytest.mark.parametrize(
    ("change", "complaint"),
    [
        ({"dropout": 0.1}, "dropout"),
        ({"merges": [["th", "e"]]}, "no new token of earlier"),
    ],
)
def test_rejects_unsupported_tokenizer_config(
    tokenizer_folder, tmp_path, change, complaint
):
    spec = json.loads((tokenizer_folder / DEFAULT_TOKENIZER_FILE).read_bytes())
    spec["model"] |= change
    (tmp_path / "changed.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match=complaint):
        BpeTokenizer.from_file(tmp_path / "changed.json")
