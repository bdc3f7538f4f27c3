"""Compute the crash model's 29 features from a series' history or from a single live tick."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import avg, coalesce, col, first, lag, lit

from crosscurrent.functions.numbers import to_indicator, round_quickly
from crosscurrent.operators import scoring
from crosscurrent.operators.scoring import FIXED_THRESHOLDS
from crosscurrent.signals import SIGNALS, series_window

MEAN_DECIMAL_PLACES = 6

BASE_FEATURES = (*SIGNALS, "divergence_magnitude", "anomaly_score")

# Flag column -> the risk level or divergence type it encodes.
RISK_FLAGS = {
    "is_high_risk": scoring.HIGH,
    "is_medium_risk": scoring.MEDIUM,
    "is_low_risk": scoring.LOW,
}
PATTERN_FLAGS = {
    "div_positive_news_negative_market": scoring.GOOD_NEWS_FALL,
    "div_negative_news_positive_market": scoring.BAD_NEWS_RISE,
    "div_moderate_divergence": scoring.STRESSED_DIVERGENCE,
}
VIX_FLAGS = ("vix_panic", "vix_high", "vix_elevated", "vix_normal")
FLAGS = ("is_anomaly", *RISK_FLAGS, *PATTERN_FLAGS, "div_high_vix", *VIX_FLAGS)

# Rolling mean column -> (signal, window size in rows).
ROLLING_MEANS = {
    f"{signal}_{window_size}day_avg": (signal, window_size)
    for window_size in (3, 7)
    for signal in ("sentiment", "vix", "market_return")
}
LOOKBACK_ROWS = max(window_size for _, window_size in ROLLING_MEANS.values()) - 1

# Source columns for each interaction and lag feature.
INTERACTIONS = {
    "sentiment_x_market": ("sentiment", "market_return"),
    "vix_x_divergence": ("vix", "divergence_magnitude"),
    "sentiment_x_vix": ("sentiment", "vix"),
}
LAGS = dict(zip(("prev_day_sentiment", "prev_day_market", "prev_day_vix"), SIGNALS))
FILLED_LAGS = dict(zip(("prev_sentiment", "prev_market", "prev_vix"), SIGNALS))

GOLD_FEATURES = (*BASE_FEATURES, *FLAGS, *ROLLING_MEANS, *INTERACTIONS, *LAGS)


def anomaly_flags() -> dict[str, Column]:
    """Return ``is_anomaly``, ``RISK_FLAGS`` and ``PATTERN_FLAGS`` as 0/1 for scored rows."""
    risk_level = col("risk_level")
    divergence_type = col("divergence_type")
    return {
        "is_anomaly": to_indicator(col("is_anomaly").cast("boolean")),
        **{
            name: to_indicator(risk_level == category)
            for name, category in RISK_FLAGS.items()
        },
        **{
            name: to_indicator(divergence_type == category)
            for name, category in PATTERN_FLAGS.items()
        },
    }


def vix_flags() -> dict[str, Column]:
    """One-hot encode ``vix`` into the four ``VIX_FLAGS`` bands. All are 0 if ``vix`` is null."""
    vix = col("vix")
    return {
        "vix_panic": to_indicator(vix > FIXED_THRESHOLDS.vix_panic),
        "vix_high": to_indicator(
            (vix > FIXED_THRESHOLDS.vix_high) & (vix <= FIXED_THRESHOLDS.vix_panic)
        ),
        "vix_elevated": to_indicator(
            (vix > FIXED_THRESHOLDS.vix_elevated) & (vix <= FIXED_THRESHOLDS.vix_high)
        ),
        "vix_normal": to_indicator(vix <= FIXED_THRESHOLDS.vix_elevated),
    }


def interaction_features(
    column_pairs: Mapping[str, tuple[str, str]] = INTERACTIONS,
) -> dict[str, Column]:
    """Return the product of each column pair, keyed by feature name."""
    return {
        name: col(left) * col(right) for name, (left, right) in column_pairs.items()
    }


def normalize_metrics(metrics: DataFrame) -> DataFrame:
    """Cast the decimal columns of the daily metrics to double."""
    decimal_cols = (*SIGNALS, "divergence_magnitude")
    return metrics.withColumns(
        {name: col(name).cast("double") for name in decimal_cols}
    )


def metric_flags(days: DataFrame) -> DataFrame:
    """Add row-level features to scored rows: non-null 0/1 flags and interaction terms."""
    high_vix_flag = to_indicator(
        col("divergence_type").isin(scoring.HIGH_VIX, scoring.PANIC_VIX)
    )
    return days.withColumns(
        {
            **anomaly_flags(),
            "div_high_vix": high_vix_flag,
            **vix_flags(),
            **interaction_features(),
        }
    )


def rolling_means(
    days: DataFrame,
    window: WindowSpec,
    means: Mapping[str, tuple[str, int]] = ROLLING_MEANS,
) -> DataFrame:
    """Add trailing means, ignoring nulls. Frames are row-based and may be partial at the start."""

    def rolling_mean(signal: str, window_size: int) -> Column:
        return round_quickly(
            avg(signal).over(window.rowsBetween(1 - window_size, 0)),
            MEAN_DECIMAL_PLACES,
        )

    return days.withColumns(
        {
            name: rolling_mean(signal, window_size)
            for name, (signal, window_size) in means.items()
        }
    )


def lag_features(days: DataFrame, window: WindowSpec) -> DataFrame:
    """Add each signal lagged by one row. Lags are null for the first row of a window partition."""
    return days.withColumns(
        {name: lag(signal).over(window) for name, signal in LAGS.items()}
    )


def lag_features_filled(days: DataFrame, window: WindowSpec) -> DataFrame:
    """Add each signal lagged by one row, filling nulls with the window's first value."""
    return days.withColumns(
        {
            name: coalesce(lag(signal).over(window), first(signal).over(window))
            for name, signal in FILLED_LAGS.items()
        }
    )


def history_features(days: DataFrame) -> DataFrame:
    """Add the per-series lookback features: ``ROLLING_MEANS`` and ``LAGS``."""
    window = series_window()
    return rolling_means(lag_features(days, window), window)


def stateless_features() -> dict[str, Column]:
    """Return serving-time approximations of the training features unavailable for a live tick.

    Rolling means and lags use the current value, pattern flags are 0, and ``div_high_vix`` is
    derived from the VIX level instead of the divergence type.
    """
    return {
        **dict.fromkeys(PATTERN_FLAGS, lit(0)),
        "div_high_vix": to_indicator(col("vix") > FIXED_THRESHOLDS.vix_high),
        **{name: col(signal) for name, (signal, _) in ROLLING_MEANS.items()},
        **{name: col(signal) for name, signal in LAGS.items()},
    }


def live_feature_vector(ticks: DataFrame) -> DataFrame:
    """Add the remaining ``GOLD_FEATURES`` to scored ticks, using only the current row."""
    return metric_flags(ticks).withColumns(stateless_features())
