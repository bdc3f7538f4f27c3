"""Test content-defined chunking and that deduplication removes only repeated passages."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from crosscurrent.llm import queries, substring_dedup
from crosscurrent.llm.arrays import unpack_binary
from crosscurrent.llm.substring_dedup import (
    GearChunker,
    gear_hashes,
    remove_duplicate_substrings,
)
from tests.llm.corpus import documents, prose
from tests.support import assert_same_rows, collect_by_key, collect_records

UNSPACED_TEXT = "".join(
    map(chr, random.Random(1).choices(range(0x4E00, 0x9000), k=400))
)
TEXTS = [
    "",
    "a",
    prose(1, 300),
    "",
    UNSPACED_TEXT,
    "é" * 1001,
    "ab " * 400,
    "short one",
    prose(2, 40),
]


def split_into_chunks(*texts):
    chunks = GearChunker().chunks(pa.array(texts, pa.string()))
    return [
        chunks.data[start:end].tobytes().decode()
        for start, end in itertools.pairwise(chunks.cuts)
    ]


def reference_substring_dedup(rows):
    """Scan documents in ID order, removing runs of already seen chunks of at least 128 bytes."""
    seen, results = set(), []
    for doc_id, text in sorted(rows):
        flagged_chunks = [
            (chunk in seen, seen.add(chunk) or chunk)
            for chunk in split_into_chunks(text or "")
        ]
        offset, spans, deduped_text = 0, [], ""
        for is_duplicate, run in itertools.groupby(
            flagged_chunks, key=lambda pair: pair[0]
        ):
            passage = "".join(chunk for _, chunk in run)
            start = offset
            offset = offset + len(passage.encode())
            if is_duplicate and offset - start >= 128:
                spans.append({"start": start, "end": offset})
            else:
                deduped_text += passage
        removed_bytes = offset - len(deduped_text.encode())
        results.append(
            {
                "doc_id": doc_id,
                "removed_bytes": removed_bytes,
                "spans": spans,
                "text": deduped_text,
            }
        )
    return results


def test_gear_hashes_match_reference_rolling_hash():
    expected = []
    for text in TEXTS:
        rolling_hash = 0
        for byte in text.encode():
            rolling_hash = (
                (rolling_hash << 1) + int(substring_dedup._GEAR_TABLE[byte])
            ) % 2**16
            expected.append(rolling_hash)
    assert gear_hashes(*unpack_binary(pa.array(TEXTS))).tolist() == expected


def test_chunking_is_lossless_and_independent_of_adjacent_texts():
    assert split_into_chunks(*TEXTS) == [
        chunk for text in TEXTS for chunk in split_into_chunks(text)
    ]
    assert "".join(split_into_chunks(*TEXTS)) == "".join(TEXTS)
    assert max(len(chunk.encode()) for chunk in split_into_chunks(*TEXTS)) < 260
    assert (
        25 < np.mean([len(chunk) for chunk in split_into_chunks(prose(3, 5000))]) < 45
    )


def test_insertion_changes_only_nearby_chunks():
    text = prose(1, 2000)
    edited_text = f"{text[:5000]} something new {text[5000:]}"
    assert len(set(split_into_chunks(text)) - set(split_into_chunks(edited_text))) <= 3


def test_removes_duplicates_over_fifty_words_but_keeps_short_boilerplate(
    spark, scattered
):
    footer, rows = prose("footer", 12), {}
    for n in range(600):
        rows[n] = (
            f"{prose((n, 1), n % 37)} {prose(n % 200, 51)} {prose((n, 2), 40)} {footer}"
        )
    actual = collect_by_key(
        remove_duplicate_substrings(documents(spark, rows)), "doc_id"
    )
    assert [n for n in rows if actual[n]["removed_bytes"]] == list(range(200, 600))
    assert all(
        actual[n]["text"].endswith(f"{prose((n, 2), 40)} {footer}") for n in rows
    )
    assert_same_rows(list(actual.values()), reference_substring_dedup(rows.items()))


def test_query_matches_reference_dedup(spark, samples):
    docs = pq.read_table(samples / "sf0.001/documents.parquet").to_pylist()
    expected = reference_substring_dedup([(doc["doc_id"], doc["text"]) for doc in docs])
    assert_same_rows(
        queries.repeated_passages(spark, str(samples / "sf0.001")), expected
    )


def test_handles_edge_case_rows(spark):
    long_text = prose("long", 150_000)
    duplicate_text = prose("twice", 60)
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, long_text),
        (5, UNSPACED_TEXT),
        (6, f"首{UNSPACED_TEXT}"),
        (7, "ha " * 900),
    ]
    unchanged_rows = [(8, duplicate_text), (8, duplicate_text), (None, duplicate_text)]
    expected = reference_substring_dedup(rows) + [
        {"doc_id": doc_id, "removed_bytes": 0, "spans": [], "text": text}
        for doc_id, text in unchanged_rows
    ]
    assert [bool(row["spans"]) for row in expected[:7]] == [
        False,
        False,
        False,
        True,
        False,
        True,
        True,
    ]
    assert_same_rows(
        remove_duplicate_substrings(documents(spark, rows + unchanged_rows)), expected
    )
    assert collect_records(remove_duplicate_substrings(documents(spark, []))) == []
