"""Rule-based anomaly scoring: rate the divergence between the three signals from 0 to 100."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, when

from crosscurrent.functions.frames import require_columns
from crosscurrent.functions.numbers import round_exact
from crosscurrent.signals import SIGNALS, or_neutral
from crosscurrent.sources.stored import (
    flatten_ticks,
    latest_tick_per_day,
    read_daily_signals,
)

ANOMALY_RESULT_COLUMNS = (
    "anomaly_score",
    "is_anomaly",
    "risk_level",
    "divergence_type",
    "divergence_magnitude",
)

# Risk levels, the minimum scores for medium and high risk, and the score cap.
LOW, MEDIUM, HIGH = "LOW", "MEDIUM", "HIGH"
MEDIUM_SCORE = 50
HIGH_SCORE = 70
MAX_SCORE = 100

# Divergence types.
GOOD_NEWS_FALL = "positive_news_negative_market"
BAD_NEWS_RISE = "negative_news_positive_market"
STRESSED_DIVERGENCE = "moderate_divergence_with_stress"
PANIC_VIX = "panic_level_vix"
HIGH_VIX = "high_vix"
NO_DIVERGENCE = "none"


@dataclass(frozen=True)
class Thresholds:
    """Thresholds for the scoring rules. Sentiment thresholds accept a number or a column name."""

    sentiment_high: float | str = -0.06
    sentiment_low: float | str = -0.45
    market_move: float = 0.5
    stressed_gap: float = 1.5
    wide_gap: float = 2.5
    vix_elevated: float = 20.0
    vix_high: float = 25.0
    vix_panic: float = 35.0


FIXED_THRESHOLDS = Thresholds()
CALIBRATED_THRESHOLDS = Thresholds(
    sentiment_high="sentiment_high", sentiment_low="sentiment_low"
)


class _ScoringRule(NamedTuple):
    holds: Column
    points: int
    divergence_type: str | None = None


def _threshold_column(value: float | str) -> Column:
    return col(value) if isinstance(value, str) else lit(value)


def _build_scoring_rules(thresholds: Thresholds) -> list[list[_ScoringRule]]:
    """Build the three rule groups. Only the first matching rule in each group adds points."""
    sentiment, market_return, vix, divergence = map(
        col, ("_tone", "_move", "_fear", "_gap")
    )
    is_good_news = sentiment > _threshold_column(thresholds.sentiment_high)
    is_bad_news = sentiment < _threshold_column(thresholds.sentiment_low)
    is_vix_elevated = vix > thresholds.vix_elevated
    return [
        [
            _ScoringRule(
                is_good_news & (market_return < -thresholds.market_move),
                50,
                GOOD_NEWS_FALL,
            ),
            _ScoringRule(
                is_bad_news & (market_return > thresholds.market_move),
                40,
                BAD_NEWS_RISE,
            ),
            _ScoringRule(
                (divergence > thresholds.stressed_gap) & is_vix_elevated,
                35,
                STRESSED_DIVERGENCE,
            ),
        ],
        [
            _ScoringRule(vix > thresholds.vix_panic, 50, PANIC_VIX),
            _ScoringRule(vix > thresholds.vix_high, 30, HIGH_VIX),
            _ScoringRule(is_vix_elevated, 15),
        ],
        [_ScoringRule(divergence > thresholds.wide_gap, 20)],
    ]


def _first_match(
    cases: Iterable[tuple[Column, int | str]], default: int | str
) -> Column:
    first, *rest = cases
    case_expr = when(*first)
    for condition, value in rest:
        case_expr = case_expr.when(condition, value)
    return case_expr.otherwise(default)


def risk_level(score: Column) -> Column:
    """Map an anomaly score to HIGH, MEDIUM or LOW."""
    return _first_match(
        [(score >= HIGH_SCORE, HIGH), (score >= MEDIUM_SCORE, MEDIUM)], LOW
    )


def detect_anomalies(
    signals: DataFrame,
    thresholds: Thresholds = FIXED_THRESHOLDS,
    *,
    neutral_nulls: bool = True,
    round_magnitude: bool = True,
) -> DataFrame:
    """Add ``ANOMALY_RESULT_COLUMNS`` to a batch or streaming DataFrame without a shuffle.

    The score sums points for sentiment that contradicts the market direction, for the volatility
    level and for a large divergence between sentiment and return. The first matching rule with a
    divergence type sets ``divergence_type``. Null signals are scored as neutral, or fail every
    comparison if ``neutral_nulls`` is False. The input signal columns are not modified.
    """
    require_columns(signals, SIGNALS)
    read_signal = or_neutral if neutral_nulls else col
    sentiment, market_return, vix = (
        read_signal(signal).cast("double") for signal in SIGNALS
    )
    temp_cols = {
        "_tone": sentiment,
        "_move": market_return,
        "_fear": vix,
        "_gap": F.abs(sentiment - market_return),
    }

    rule_groups = _build_scoring_rules(thresholds)
    points = sum(
        _first_match([(rule.holds, rule.points) for rule in group], 0)
        for group in rule_groups
    )
    type_cases = [
        (rule.holds, rule.divergence_type)
        for group in rule_groups
        for rule in group
        if rule.divergence_type
    ]
    score = col("anomaly_score")
    divergence = col("_gap")
    return (
        signals.withColumns(temp_cols)
        .withColumn("anomaly_score", least(points, lit(MAX_SCORE)))
        .withColumns(
            {
                "is_anomaly": score >= MEDIUM_SCORE,
                "risk_level": risk_level(score),
                "divergence_type": _first_match(type_cases, NO_DIVERGENCE),
                "divergence_magnitude": (
                    round_exact(divergence, 2) if round_magnitude else divergence
                ),
            }
        )
        .drop(*temp_cols)
    )


def score_ticks(records: DataFrame) -> DataFrame:
    """Flatten nested live records, deduplicate by ``tick_id`` and score each tick."""
    return detect_anomalies(flatten_ticks(records).dropDuplicates(["tick_id"]))


def score_latest_ticks(records: DataFrame) -> DataFrame:
    """Score the latest tick per series and day. Selecting the latest also removes duplicates."""
    return detect_anomalies(latest_tick_per_day(flatten_ticks(records)))


def score_stored_days(stored_days: DataFrame) -> DataFrame:
    """Parse the daily key-value table and score it with the fixed thresholds."""
    return detect_anomalies(read_daily_signals(stored_days))
