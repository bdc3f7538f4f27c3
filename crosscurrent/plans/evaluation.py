"""Queries that evaluate the holdout predictions of all external models at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, trunc

from crosscurrent.operators import auc, evaluation, predictions
from crosscurrent.plans.inputs import table

_BY_MODEL = ("model_run",)


def _read_valid_predictions(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.usable_replies(table(spark, folder, "holdout_scores"))


def prediction_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Return a crash flag, confidence band and display text for each prediction, even if null."""
    banded = predictions.prediction_bands(
        table(spark, folder, "holdout_scores"), "probability"
    )
    text = predictions.probability_text(col("probability")).alias("probability_text")
    return banded.select("score_id", "crash_predicted", "confidence", text)


def sample_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each model's first ten predictions with their true labels, for inspection."""
    return evaluation.sample_predictions(
        _read_valid_predictions(spark, folder), _BY_MODEL, "score_id"
    )


def binary_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each model's confusion matrix, accuracy, precision, recall, F1 and error rates."""
    matrix = evaluation.confusion_matrix(
        _read_valid_predictions(spark, folder), _BY_MODEL
    )
    return evaluation.binary_metrics(matrix)


def classification_report(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each model's per-class precision, recall, F1 and support, with averages."""
    matrix = evaluation.confusion_matrix(
        _read_valid_predictions(spark, folder), _BY_MODEL
    )
    return evaluation.classification_report(matrix, _BY_MODEL)


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Compute and grade each model's exact ROC AUC."""
    return auc.auc_grade(auc.roc_auc(_read_valid_predictions(spark, folder), _BY_MODEL))


def approx_roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate each model's monthly ROC AUC from histograms, to within 0.005."""
    with_month = _read_valid_predictions(spark, folder).withColumn(
        "month_start", trunc("score_date", "month")
    )
    return auc.approx_roc_auc(with_month, [*_BY_MODEL, "month_start"])


def cutoff_tradeoff(spark: SparkSession, folder: str) -> DataFrame:
    """Report each model's trade-off between true and false positives across decision thresholds."""
    return evaluation.cutoff_tradeoff(_read_valid_predictions(spark, folder), _BY_MODEL)
