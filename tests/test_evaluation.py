"""Test metrics against worked examples, and AUC and quantiles against brute-force references."""

from __future__ import annotations

import random
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, floor, least, lit, log2, randn

from crosscurrent.operators import auc
from crosscurrent.operators.sentiment import approx_tone_deciles
from crosscurrent.plans import evaluation as evaluation_queries
from crosscurrent.plans import news
from tests.brute_force import reference_auc
from tests.support import column, make_df, collect_by_key, collect_records

SCORED_SCHEMA = "run string, did_crash int, probability double"


def make_auc_edge_cases() -> dict[str, list[tuple[int, float]]]:
    rng = random.Random(1)
    labels = [int(rng.random() < 0.3) for _ in range(900)]
    return {
        "smooth": [(label, rng.random() ** (2 - label)) for label in labels],
        "tied": [(label, rng.choice([-0.0, 0.0, 0.5, label])) for label in labels],
        "crowded": [
            (label, 0.4321 + (label + 2 * rng.random()) * 1e-9) for label in labels
        ],
        "textbook": [(0, 0.1), (0, 0.4), (1, 0.4), (1, 0.8)],
        "calm": [(0, 0.2)],
    }


@pytest.mark.parametrize(
    ("measure", "error"), [(auc.roc_auc, 1e-12), (auc.approx_roc_auc, 0.005)]
)
def test_auc_matches_pairwise_reference(spark, measure, error):
    runs = make_auc_edge_cases()
    scored_df = make_df(
        spark,
        SCORED_SCHEMA,
        [(run, *prediction) for run in runs for prediction in runs[run]],
    )
    auc_by_run = collect_by_key(measure(scored_df, ["run"]), "run")
    for run, predictions in runs.items():
        assert auc_by_run[run]["auc"] == pytest.approx(
            reference_auc(*zip(*predictions)), abs=error
        ), run
        assert auc_by_run[run]["crash_rows"] + auc_by_run[run]["normal_rows"] == len(
            predictions
        )


def test_auc_grade_thresholds_are_exclusive(spark):
    auc_df = make_df(spark, "auc double", [[0.95], [0.9], [0.8], [0.7], [None]])
    assert column(auc.auc_grade(auc_df), "grade") == [
        "excellent",
        "good",
        "decent",
        None,
        None,
    ]


def test_monthly_approx_auc_is_within_tolerance(spark, folder, expected):
    predictions_by_run_month = defaultdict(list)
    for row in collect_records(expected("usable_replies")):
        key = row["model_run"], row["score_date"].replace(day=1)
        predictions_by_run_month[key].append((row["did_crash"], row["probability"]))
    actual = collect_by_key(
        evaluation_queries.approx_roc_auc(spark, folder), "model_run", "month_start"
    )
    assert actual.keys() == predictions_by_run_month.keys()
    for key, predictions in predictions_by_run_month.items():
        assert actual[key]["auc"] == pytest.approx(
            reference_auc(*zip(*predictions)), abs=0.005
        )


def assert_close_deciles(deciles, articles):
    tones_by_series = defaultdict(list)
    for row in collect_records(articles):
        if row["tone"] is not None:
            tones_by_series[row["series_id"]].append(row["tone"])
    actual = collect_by_key(deciles, "series_id")
    assert actual.keys() == tones_by_series.keys()
    for series_id, row in actual.items():
        sorted_tones = sorted(tones_by_series[series_id])
        assert row["tone_count"] == len(sorted_tones)
        for name, quantile in (("p10", 0.1), ("p50", 0.5), ("p90", 0.9)):
            value = row[name]
            ranks = range(
                bisect_left(sorted_tones, value) + 1,
                bisect_right(sorted_tones, value) + 1,
            )
            assert (
                min(abs(rank - quantile * len(sorted_tones)) for rank in ranks)
                <= 0.005 * len(sorted_tones) + 1
            )


def test_tone_deciles_query_is_within_tolerance(spark, folder, expected):
    assert_close_deciles(
        news.approx_tone_deciles(spark, folder), expected("scan_articles")
    )


def test_tone_deciles_for_series_spanning_multiple_partitions(spark):
    series_id = least(floor(log2(col("id") + 1)), lit(9)).alias("series_id")
    articles = spark.range(0, 100_000, 1, 16).select(series_id, randn(3).alias("tone"))
    assert_close_deciles(approx_tone_deciles(articles), articles)
