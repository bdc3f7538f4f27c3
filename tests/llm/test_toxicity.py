"""Tests for ordinal regression parameter recovery and toxicity grading on held-out documents."""

from __future__ import annotations

import random
from statistics import mean

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, pmod, xxhash64

from crosscurrent.llm import queries, toxicity
from crosscurrent.llm.ordinal import (
    DesignMatrix,
    SparseRows,
    fit_ordinal,
    penalised_loss,
)
from crosscurrent.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    grade_documents,
    severity_grades,
    train_severity,
)
from tests.llm.corpus import documents, words
from tests.support import column, make_df, collect_by_key, collect_records

GRADES_SCHEMA = "doc_id bigint, grade int"
VOCABULARY = words("vocabulary", 300)


def make_graded_text(seed, grade):
    """Generate random text with placeholder tokens for abusive language up to ``grade``."""
    neutral_tokens = random.Random(seed).choices(VOCABULARY, k=40)
    return " ".join(neutral_tokens + ["grumble", "snarl", "howl"][:grade] * 2)


@pytest.fixture(scope="module")
def labelled(spark):
    docs = documents(spark, {n: make_graded_text(n, n % 4) for n in range(400)})
    return docs, make_df(spark, GRADES_SCHEMA, [(n, n % 4) for n in range(400)])


@pytest.fixture(scope="module")
def model(labelled):
    return train_severity(*labelled)


@pytest.fixture(scope="module")
def drawn():
    """Sample a cumulative-link model with weights (2, -1, 0) and thresholds (-1, 0.5, 2)."""
    rng = np.random.default_rng(1)
    values = rng.normal(size=(20_000, 3))
    levels = np.searchsorted(
        [-1, 0.5, 2], values @ [2, -1, 0] + rng.logistic(size=len(values))
    )
    rows = SparseRows(
        np.tile(np.arange(3), len(values)), values.ravel(), np.arange(0, 60_001, 3)
    )
    return DesignMatrix.of(rows, 3), levels, np.ones(len(levels))


def test_fit_ordinal_recovers_weights_and_thresholds(drawn):
    weights, thresholds = fit_ordinal(*drawn, penalty=0.0, iterations=100)
    assert [*weights, *thresholds] == pytest.approx([2, -1, 0, -1, 0.5, 2], abs=0.06)


def test_gradient_matches_finite_differences(drawn):
    def compute_loss(parameters):
        return penalised_loss(parameters, *drawn, 5)[0]

    point = np.array([0.3, -0.2, 0.1, -0.5, 0.2, -0.1])
    numerical_grad = [
        (compute_loss(point + step) - compute_loss(point - step)) / 2e-6
        for step in np.eye(6) * 1e-6
    ]
    assert penalised_loss(point, *drawn, 5)[1] == pytest.approx(
        numerical_grad, rel=1e-4
    )


def test_predicts_grades_of_unseen_documents(spark, model):
    assert list(model.thresholds) == sorted(model.thresholds)
    docs = documents(spark, {n: make_graded_text(n, n % 4) for n in range(1000, 1200)})
    for row in collect_records(grade_documents(docs, model)):
        assert row["grade"] == round(row["expected_severity"]) == row["doc_id"] % 4
        assert row["toxic"] == (row["grade"] > 0)


def test_holdout_recall_and_false_positive_rate(spark, samples):
    docs, labels = (
        queries.read_table(spark, str(samples / "sf0.1"), t)
        for t in ("documents", "labels")
    )
    holdout_df = docs.filter(pmod(xxhash64("text"), lit(4)) == 0)
    train_grades = severity_grades(docs, labels.join(holdout_df, "doc_id", "left_anti"))
    graded_df = grade_documents(holdout_df, train_severity(docs, train_grades)).select(
        "doc_id", "toxic"
    )
    predictions = graded_df.join(
        labels.select("doc_id", col("toxic").alias("label")), "doc_id"
    ).collect()
    assert mean(row.toxic for row in predictions if row.label) > 0.93
    assert mean(row.toxic for row in predictions if not row.label) < 0.01


def test_toxicity_severity_query_grades_all_documents(spark, samples):
    predictions = collect_by_key(
        queries.toxicity_severity(spark, str(samples / "sf0.001")), "doc_id"
    )
    labels = spark.read.parquet(str(samples / "sf0.001/labels.parquet")).collect()
    assert len(predictions) == 200
    assert mean(predictions[row.doc_id]["toxic"] == row.toxic for row in labels) > 0.97


def test_training_is_independent_of_partitioning(labelled, model, scattered):
    retrained = train_severity(*(df.repartition(5) for df in labelled))
    assert np.array_equal(retrained.weights, model.weights)
    assert retrained.thresholds == model.thresholds


def test_sampling_respects_row_and_feature_limits(labelled):
    tables = toxicity._sample_by_grade(*labelled, TrainingConfig(rows_per_grade=7))
    assert list(map(len, tables)) == [7] * 4
    for table in toxicity._sample_by_grade(
        *labelled, TrainingConfig(features_per_grade=500)
    ):
        assert 400 < sum(len(packed) // 4 for packed in column(table, "values")) <= 500


def test_grading_and_filtering_handle_edge_cases(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (None, make_graded_text(1, 3)),
        (3, make_graded_text(3, 0)),
        (3, make_graded_text(3, 0)),
    ]
    docs = documents(
        spark,
        [
            *rows,
            (3, make_graded_text(3, 2)),
            (4, " ".join([make_graded_text(4, 3)] * 5000)),
        ],
    )
    assert column(grade_documents(docs, model), "toxic") == [
        False,
        False,
        True,
        False,
        False,
        True,
        True,
    ]
    non_toxic_df = drop_toxic(docs, model)
    assert (non_toxic_df.columns, column(non_toxic_df, "doc_id")) == (
        docs.columns,
        [1, 2, 3, 3],
    )
    assert collect_records(grade_documents(documents(spark, []), model)) == []


@pytest.mark.parametrize(
    ("grades", "wanted"),
    [([], 0), ([(1, 0), (1, 2), (None, 1), (2, None), (99, 1)], 2)],
)
def test_fewer_than_two_grades_produce_constant_model(spark, grades, wanted):
    docs = documents(spark, {1: "one", 2: "two"})
    graded_df = grade_documents(
        docs, train_severity(docs, make_df(spark, GRADES_SCHEMA, grades))
    )
    assert column(graded_df, "expected_severity") == [wanted] * 2
