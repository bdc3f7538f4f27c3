"""Derive the predicted class, confidence level and live job response from a crash probability."""

from __future__ import annotations

from http import HTTPStatus

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, when

from crosscurrent.functions.numbers import format_fixed
from crosscurrent.functions.text import json_record
from crosscurrent.signals import LIVE_SOURCE, SIGNALS

PREDICTION_COLUMNS = ("crash_probability", "crash_predicted", "confidence")

CRASH_THRESHOLD = 0.5

# Confidence is high outside this probability range.
UNCERTAIN_BAND_MIN = 0.3
UNCERTAIN_BAND_MAX = 0.7


def is_probability(value: Column) -> Column:
    """Return whether ``value`` is in [0, 1]. False for NaN."""
    return value.between(0.0, 1.0)


def probability_text(probability: Column) -> Column:
    """Format a probability as a percentage with one decimal place, or N/A if null or invalid."""
    percent = concat(format_fixed(probability * 100, 1), lit("%"))
    return when(is_probability(probability), percent).otherwise("N/A")


def prediction_bands(
    df: DataFrame, probability_col: str = "crash_probability"
) -> DataFrame:
    """Add ``crash_predicted`` and ``confidence``. Null or invalid probabilities predict no crash."""
    probability = col(probability_col)
    is_valid = is_probability(probability)
    confidence = when(
        probability.between(UNCERTAIN_BAND_MIN, UNCERTAIN_BAND_MAX), "medium"
    ).when(is_valid, "high")
    return df.withColumns(
        {
            "crash_predicted": when(is_valid, probability > CRASH_THRESHOLD).otherwise(
                False
            ),
            "confidence": confidence.otherwise("unavailable"),
        }
    )


def tick_status(ticks: DataFrame) -> DataFrame:
    """Add the live job's response to predicted ticks: ``status_code``, ``status`` and ``body``."""
    status = when(col("is_anomaly"), "anomaly").otherwise("normal")
    body = json_record(
        status=status,
        **{signal: col(signal) for signal in SIGNALS},
        ml_crash_prob=col("crash_probability"),
        data_source=lit(LIVE_SOURCE),
    )
    return ticks.withColumns(
        {"status_code": lit(HTTPStatus.OK.value), "status": status, "body": body}
    )
