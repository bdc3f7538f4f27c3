"""Queries that build and validate the model's features, labels and train/test splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crosscurrent.operators import features, labels, splits
from crosscurrent.operators.auc import series_auc
from crosscurrent.operators.training_sets import gold_candidates
from crosscurrent.plans.inputs import (
    gold_rows,
    scored_days,
    scored_ticks,
    stored_metrics,
)
from crosscurrent.reports import datasets
from crosscurrent.session import materialize
from crosscurrent.signals import DAY_KEY, SIGNALS, series_window


def metric_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Add risk, divergence and volatility flags and interaction terms to stored daily signals."""
    flagged = features.metric_flags(scored_days(spark, folder))
    return flagged.select(*DAY_KEY, *SIGNALS, *features.FLAGS, *features.INTERACTIONS)


def rolling_means(spark: SparkSession, folder: str) -> DataFrame:
    """Compute three-row and seven-row rolling means of the three signals per series."""
    averaged = features.rolling_means(scored_days(spark, folder), series_window())
    return averaged.select(*DAY_KEY, *features.ROLLING_MEANS)


def lag_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily signals lagged by one row, both raw and with nulls filled."""
    window = series_window()
    return (
        scored_days(spark, folder)
        .transform(features.lag_features, window)
        .transform(features.lag_features_filled, window)
        .select(*DAY_KEY, *features.LAGS, *features.FILLED_LAGS)
    )


def crash_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Label each day based on the market drops over the next seven rows."""
    labelled = labels.crash_labels(scored_days(spark, folder))
    return labelled.select(
        *DAY_KEY, "horizon_rows", "forward_drop", "did_crash", "crash_severity"
    )


def live_feature_vector(spark: SparkSession, folder: str) -> DataFrame:
    """Build the model's 29 features for each live tick, without historical data."""
    vectors = features.live_feature_vector(scored_ticks(spark, folder))
    return vectors.select("tick_id", *features.GOLD_FEATURES)


def chronological_split(spark: SparkSession, folder: str) -> DataFrame:
    """Split the gold rows chronologically: the first 80% of each series is train, the rest test."""
    split = splits.chronological_split(gold_rows(spark, folder))
    return split.select(*DAY_KEY, "row_no", "did_crash", "split")


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """Randomly split the gold rows 80/20, stratified by class and with exact split sizes."""
    labelled = materialize(gold_rows(spark, folder).select(*DAY_KEY, "did_crash"))
    return splits.stratified_split(labelled)


def class_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Count crash and normal rows overall and per chronological split, with class weights."""
    return splits.class_balance(chronological_split(spark, folder))


def etl_row_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report the gold job's input, dropped and output row counts and labels per series."""
    return datasets.etl_row_audit(gold_candidates(stored_metrics(spark, folder)))


def live_feature_skew(spark: SparkSession, folder: str) -> DataFrame:
    """Measure per-feature training-serving skew against the live job's history-free values."""
    return datasets.live_feature_skew(gold_rows(spark, folder))


def label_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Report monthly agreement between the same-day and forward-looking crash labels."""
    return datasets.label_agreement(labels.crash_labels(scored_days(spark, folder)))


def rule_crash_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the subsequent crash rate for each risk level and divergence type."""
    return datasets.rule_crash_rates(labels.crash_labels(scored_days(spark, folder)))


def rule_score_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the per-series AUC of the rule score and raw VIX as baseline crash predictors."""
    return series_auc(
        gold_rows(spark, folder), score_auc="anomaly_score", vix_auc="vix"
    )
