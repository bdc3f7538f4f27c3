"""Test the token length histogram and derived statistics against per-document sums."""

from __future__ import annotations

import math
from fractions import Fraction

import pyarrow.parquet as pq

from crosscurrent.llm import queries
from crosscurrent.llm.token_counts import (
    length_histogram,
    length_quantiles,
    suffix_sums,
    truncated_totals,
)
from tests.llm.corpus import documents, prose
from tests.support import assert_same_rows, column, make_df, collect_records

LENGTHS = [0, 0, 1, 7, 7, 7, 4095, 4096, 9000, 2**31]


def reference_length_bins(lengths):
    return [
        {
            "n_tokens": limit,
            "n_docs": lengths.count(limit),
            "docs_at_least": sum(length >= limit for length in lengths),
            "tokens_at_least": sum(length for length in lengths if length >= limit),
            "total_docs": len(lengths),
            "total_tokens": sum(lengths),
            "quantile": sum(length <= limit for length in lengths) / len(lengths),
            "truncated_tokens": sum(min(length, limit) for length in lengths),
        }
        for limit in set(lengths)
    ]


def reference_token_counts(library_tokenizer, texts):
    return [
        len(library_tokenizer.encode(text or "", add_special_tokens=False))
        for text in texts
    ]


def test_query_matches_reference_histogram(spark, samples, library_tokenizer):
    texts = column(pq.read_table(samples / "sf0.001/documents.parquet"), "text")
    expected = reference_length_bins(reference_token_counts(library_tokenizer, texts))
    assert_same_rows(queries.token_lengths(spark, str(samples / "sf0.001")), expected)


def test_truncated_totals_and_quantiles_match_reference(spark):
    histogram_df = suffix_sums(make_df(spark, "n_tokens bigint", zip(LENGTHS)))
    assert_same_rows(histogram_df, reference_length_bins(LENGTHS))

    limits = [0, 1, 5, 7, 4096, 5000, 2**40]
    retained_tokens = [
        sum(min(length, limit) for length in LENGTHS) for limit in limits
    ]
    assert [
        tuple(row.values())
        for row in collect_records(truncated_totals(histogram_df, limits))
    ] == [
        (
            limit,
            sum(length > limit for length in LENGTHS),
            n_tokens,
            sum(LENGTHS) - n_tokens,
        )
        for limit, n_tokens in zip(limits, retained_tokens)
    ]
    quantiles = [0.1, 0.3, 0.31, 0.6, 0.7, 1]
    assert column(length_quantiles(histogram_df, quantiles), "n_tokens") == [
        LENGTHS[math.ceil(Fraction(str(quantile)) * len(LENGTHS)) - 1]
        for quantile in quantiles
    ]


def test_handles_edge_case_rows(spark, tokenizer, library_tokenizer):
    rows = [
        (1, None),
        (2, ""),
        (None, "No id"),
        (3, "Twice"),
        (3, "Twice"),
        (4, prose(1, 50_000)),
    ]
    expected = reference_length_bins(
        reference_token_counts(library_tokenizer, [text for _, text in rows])
    )
    assert_same_rows(length_histogram(documents(spark, rows), tokenizer), expected)


def test_empty_table_has_no_bins(spark, tokenizer):
    histogram_df = length_histogram(documents(spark, []), tokenizer)
    assert histogram_df.isEmpty()
    assert column(length_quantiles(histogram_df, [0.5]), "n_tokens") == [None]
    assert column(truncated_totals(histogram_df, [8]), "tokens_kept") == [0]
