"""Build training sets in two schemas: gold (29 features) and history CSV (30 features)."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, isnotnull

from crosscurrent.functions.numbers import to_indicator
from crosscurrent.operators import features
from crosscurrent.operators.features import GOLD_FEATURES
from crosscurrent.operators.labels import crash_labels, has_full_horizon
from crosscurrent.operators.scoring import (
    FIXED_THRESHOLDS,
    NO_DIVERGENCE,
    detect_anomalies,
)
from crosscurrent.operators.splits import chronological_split
from crosscurrent.signals import SIGNALS
from crosscurrent.sources.history import HISTORY_KEY

GOLD_COLUMNS = (
    "series_id",
    "did_crash",
    "crash_severity",
    "metric_date",
    "recorded_at",
    *GOLD_FEATURES,
    "risk_level",
    "divergence_type",
)

# Keys and timestamps are never null; other gold columns can be null only if one of these is.
_GOLD_INPUTS = (
    *features.BASE_FEATURES,
    *features.LAGS,
    "risk_level",
    "divergence_type",
)

CSV_FLAGS = (
    "is_anomaly",
    *features.RISK_FLAGS,
    *features.PATTERN_FLAGS,
    "div_none",
    "vix_high",
    "vix_panic",
    "vix_elevated_high",
    "vix_elevated",
    "vix_normal",
)
CSV_ROLLING_MEANS = {
    f"{signal.removesuffix('_return')}_{window_size}d_avg": (signal, window_size)
    for window_size in (3, 7)
    for signal in SIGNALS
}
CSV_INTERACTIONS = {
    "sentiment_market_interaction": ("sentiment", "market_return"),
    "vix_divergence_interaction": ("vix", "divergence_magnitude"),
    "sentiment_vix_interaction": ("sentiment", "vix"),
}
CSV_FEATURES = (
    *features.BASE_FEATURES,
    *CSV_FLAGS,
    *CSV_ROLLING_MEANS,
    *CSV_INTERACTIONS,
    *features.FILLED_LAGS,
)

_INTEGER_FEATURES = {"anomaly_score", *features.FLAGS, *CSV_FLAGS}


def feature_schema(names: Iterable[str]) -> str:
    """Return a DDL schema string for the given gold or CSV features."""
    return ", ".join(
        f"{name} {'int' if name in _INTEGER_FEATURES else 'double'}" for name in names
    )


def gold_candidates(metrics: DataFrame) -> DataFrame:
    """Add features and labels to daily metrics in a single shuffle, keeping incomplete rows."""
    return (
        metrics.transform(features.normalize_metrics)
        .transform(features.history_features)
        .transform(crash_labels)
        .transform(features.metric_flags)
    )


def is_complete() -> Column:
    """Return whether all gold columns of a candidate row are non-null.

    False for the first row of a series, for a row with a null signal and for the row after it.
    """
    return reduce(operator.and_, map(isnotnull, _GOLD_INPUTS))


def drop_incomplete(candidates: DataFrame) -> DataFrame:
    """Drop incomplete candidate rows and select ``GOLD_COLUMNS``."""
    return candidates.filter(is_complete()).select(*GOLD_COLUMNS)


def gold_training_set(
    metrics: DataFrame, *, require_full_horizon: bool = False
) -> DataFrame:
    """Build the gold training set from scored daily metrics.

    The last rows of a series are labelled from fewer than seven following rows, which undercounts
    crashes. Set ``require_full_horizon`` to exclude them.
    """
    candidates = gold_candidates(metrics)
    if require_full_horizon:
        candidates = candidates.filter(has_full_horizon())
    return drop_incomplete(candidates)


def score_history(history: DataFrame) -> DataFrame:
    """Add the row-level features of the CSV schema.

    Unlike in gold, null signals are not imputed as neutral and ``vix_high`` includes the panic
    band. The band just below panic is named ``vix_elevated_high``.
    """
    vix_bands = features.vix_flags()
    return detect_anomalies(
        history, neutral_nulls=False, round_magnitude=False
    ).withColumns(
        {
            **features.anomaly_flags(),
            "div_none": to_indicator(col("divergence_type") == NO_DIVERGENCE),
            **vix_bands,
            "vix_high": to_indicator(col("vix") > FIXED_THRESHOLDS.vix_high),
            "vix_elevated_high": vix_bands["vix_high"],
            **features.interaction_features(CSV_INTERACTIONS),
        }
    )


def csv_training_set(history: DataFrame) -> DataFrame:
    """Build the CSV training set: 30 features, the source label and a per-file chronological split.

    Each file is read as a single value, so a window partition holds no more data than one input
    row already did.
    """
    file_window = Window.partitionBy("file_id").orderBy("metric_date", "line_no")
    # Apply window functions first, so that only the six input columns are shuffled.
    return (
        history.transform(chronological_split, window=file_window)
        .transform(features.lag_features_filled, file_window)
        .transform(features.rolling_means, file_window, CSV_ROLLING_MEANS)
        .transform(score_history)
        .select(*HISTORY_KEY, *CSV_FEATURES, "did_crash", "split")
    )
