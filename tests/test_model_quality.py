"""Evaluate the crash model on held-out data using the full hyperparameters."""

from __future__ import annotations

from statistics import correlation, mean

import pytest
from crosscurrent.lake import Lake
from crosscurrent.operators.features import FLAGS, GOLD_FEATURES, ROLLING_MEANS
from crosscurrent.operators.model import (
    DEFAULT_BOOSTING_PARAMS,
    CrashModel,
    predict_crash,
)
from crosscurrent.operators.splits import is_test
from crosscurrent.plans import models, stores
from crosscurrent.plans.inputs import gold_rows, scored_ticks, stored_metrics
from crosscurrent.signals import DAY_KEY
from tests.brute_force import reference_auc
from tests.support import column, collect_by_key, collect_records


def compute_auc(rows, score_col="crash_probability"):
    return reference_auc(column(rows, "did_crash"), column(rows, score_col))


@pytest.fixture(scope="module")
def folder(samples):
    return str(samples / "sf0.01")


@pytest.fixture(scope="module")
def lake(spark, tmp_path_factory):
    return Lake(spark, str(tmp_path_factory.mktemp("trained")))


@pytest.fixture(scope="module")
def model(spark, lake):
    return CrashModel.load(spark, lake.models_folder)


def assert_negative_sentiment_increases_risk(rows):
    low_sentiment_probs = [
        row["crash_probability"] for row in rows if row["sentiment"] < -0.45
    ]
    high_sentiment_probs = [
        row["crash_probability"] for row in rows if row["sentiment"] > -0.06
    ]
    assert min(len(low_sentiment_probs), len(high_sentiment_probs)) >= 100
    assert mean(low_sentiment_probs) > mean(high_sentiment_probs)


def with_vix(predictions_df, gold_df):
    return collect_records(
        predictions_df.join(gold_df.select(*DAY_KEY, "vix"), list(DAY_KEY))
    )


@pytest.fixture(scope="module")
def later_days(spark, folder):
    """Yield the chronological split's test rows. Its queries share one fully trained model."""
    fit_result = models._fit_by_time(spark, folder, DEFAULT_BOOSTING_PARAMS)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(models, "_fit_by_time", lambda *_: fit_result)
        rows = with_vix(
            models.train_chronological(spark, folder).filter(is_test()), fit_result[0]
        )
        assert len(rows) >= 1000
        yield rows


def test_holdout_auc_meets_vix_baseline_before_and_after_reload(
    spark, folder, later_days
):
    assert compute_auc(later_days) >= compute_auc(later_days, "vix")
    roundtrip_rows = collect_records(models.model_roundtrip(spark, folder))
    assert compute_auc(roundtrip_rows, "probability_after") == pytest.approx(
        compute_auc(later_days)
    )


def test_more_trees_improve_training_auc(spark, folder, later_days):
    curve = collect_by_key(models.validation_curve(spark, folder), "round_no")
    assert curve[100]["train_auc"] > curve[1]["train_auc"]
    assert curve[100]["validation_auc"] >= compute_auc(later_days, "vix")


def test_model_precision_exceeds_base_rate(spark, folder, later_days):
    metrics = collect_by_key(models.dual_detection(spark, folder), "detector")["model"]
    assert metrics["caught"] / metrics["warnings"] > metrics["crash_rows"] / len(
        later_days
    )


def test_raw_feed_model_auc_meets_vix_baseline_within_tolerance(spark, folder):
    predictions_df = models.feeds_to_model(spark, folder).filter(is_test())
    test_rows = with_vix(predictions_df, stores.feeds_to_gold(spark, folder))
    assert len(test_rows) >= 1000
    assert compute_auc(test_rows) >= compute_auc(test_rows, "vix") - 0.05


def test_crash_probability_correlates_negatively_with_weekly_sentiment(spark, samples):
    folder = str(samples / "sf0.1")
    ranked_df = models.predict_latest_day(spark, folder).select(
        *DAY_KEY, "crash_probability"
    )
    rows = collect_records(ranked_df.join(gold_rows(spark, folder), list(DAY_KEY)))
    assert len(rows) >= 100
    assert (
        correlation(
            column(rows, "crash_probability"), column(rows, "sentiment_7day_avg")
        )
        < 0
    )


def test_backtest_auc_exceeds_vix_baseline(spark, folder):
    rows = with_vix(
        models.backtest_crash_model(spark, folder), gold_rows(spark, folder)
    )
    assert len(rows) >= 1000
    assert compute_auc(rows) >= compute_auc(rows, "vix") + 0.05
