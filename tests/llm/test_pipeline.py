"""Test that each pipeline stage removes exactly the content it targets."""

from __future__ import annotations

import random

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from crosscurrent.session import materialize
from tests.llm.corpus import (
    replace_random_words,
    prose,
    with_conflicting_columns,
    words,
)
from tests.support import column, make_df, collect_by_key, collect_records

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
VOCABULARY = words("vocabulary", 400)
BENCHMARK_ITEM = prose("item", 30)
# Fake secret key, used only for testing.
KEY = "5f1c9a7e3b8d2046c1e9f7a35b0d8c6e42a19f73"


def random_text(seed, count=120):
    return " ".join(random.Random(seed).choices(VOCABULARY, k=count))


TOXIC_TEXTS = {n: f"{random_text(n)} you stupid idiot" for n in range(100, 140)}
TEXTS = {
    **{n: random_text(n) for n in range(100)},
    **TOXIC_TEXTS,
    200: random_text(1),
    201: replace_random_words(random_text(2), 1, 1),
    300: f"{random_text(300)} {replace_random_words(BENCHMARK_ITEM, 1, 3)}",
    400: f'{random_text(400)} token = "{KEY}"',
    500: None,
    501: "",
    502: random_text(502, 100_000),
    None: random_text(503),
}


def write_documents(spark, data_dir, texts):
    tables = {
        "documents": (
            DOCUMENTS_SCHEMA,
            [(n, text, None, None, text and len(text) or 0) for n, text in texts],
        ),
        "labels": (
            "doc_id bigint, toxic int",
            [(n, int(n in TOXIC_TEXTS)) for n in range(20, 130)],
        ),
        "benchmark": ("item_id bigint, text string", [(1, BENCHMARK_ITEM)]),
    }
    for name, table in tables.items():
        pq.write_table(make_df(spark, *table).toArrow(), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_documents(
        spark, tmp_path_factory.mktemp("corpus"), [*TEXTS.items(), (3, TEXTS[3])]
    )


def test_each_stage_removes_only_targeted_content(spark, folder):
    docs_df = with_conflicting_columns(
        spark.read.parquet(f"{folder}/documents.parquet")
    )
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [set(TOXIC_TEXTS), {200, 201}, {300}, set()]
    ):
        output_df = materialize(stage(spark, docs_df, folder))
        assert output_df.dtypes == docs_df.dtypes
        assert (
            set(column(docs_df, "doc_id")) - set(column(output_df, "doc_id"))
            == dropped_ids
        )
        docs_df = output_df
    for doc_id, row in collect_by_key(docs_df, "doc_id").items():
        assert row["text"] == (
            TEXTS[doc_id] and TEXTS[doc_id].replace(KEY, "[REDACTED]")
        )
        assert row["n_chars"] == len(row["text"] or "")


def test_run_tokenizes_retained_documents(spark, folder, library_tokenizer):
    actual = collect_by_key(corpus_pipeline.run(spark, folder), "doc_id")
    assert actual.keys() == TEXTS.keys() - {*TOXIC_TEXTS, 200, 201, 300}
    for doc_id, row in actual.items():
        text = (TEXTS[doc_id] or "").replace(KEY, "[REDACTED]")
        expected_ids = library_tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(row["packed_ids"], "<u4").tolist() == expected_ids


def test_handles_empty_corpus(spark, tmp_path):
    assert (
        collect_records(
            corpus_pipeline.run(spark, write_documents(spark, tmp_path, []))
        )
        == []
    )
