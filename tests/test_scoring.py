"""Test divergence scoring and threshold calibration at boundary values."""

from __future__ import annotations

from datetime import date, timedelta

from crosscurrent.operators.calibration import attach_thresholds, calibrate_thresholds
from crosscurrent.operators.scoring import (
    BAD_NEWS_RISE,
    CALIBRATED_THRESHOLDS,
    GOOD_NEWS_FALL,
    HIGH_VIX,
    NO_DIVERGENCE,
    PANIC_VIX,
    STRESSED_DIVERGENCE,
    detect_anomalies,
)
from tests.support import column, make_df, collect_records

SIGNALS_SCHEMA = "sentiment double, market_return double, vix double"

# Maps (sentiment, market return, VIX) to the expected (score, level, type, magnitude).
CASES = {
    (-0.31, 1.2, 18.5): (0, "LOW", NO_DIVERGENCE, 1.51),
    (-0.18, -2.5, 21.3): (50, "MEDIUM", STRESSED_DIVERGENCE, 2.32),
    (-0.6, 2.0, 28): (90, "HIGH", BAD_NEWS_RISE, 2.6),
    (0, 0, 20): (0, "LOW", NO_DIVERGENCE, 0.0),
    (0, -0.51, 20): (50, "MEDIUM", GOOD_NEWS_FALL, 0.51),
    (-0.06, -0.51, 20): (0, "LOW", NO_DIVERGENCE, 0.45),
    (0, -0.5, 20): (0, "LOW", NO_DIVERGENCE, 0.5),
    (-0.46, 0.51, 20): (40, "LOW", BAD_NEWS_RISE, 0.97),
    (-0.45, 0.51, 20): (0, "LOW", NO_DIVERGENCE, 0.96),
    (-0.46, 0.51, 20.01): (55, "MEDIUM", BAD_NEWS_RISE, 0.97),
    (-0.25, 1.25, 25): (15, "LOW", NO_DIVERGENCE, 1.5),
    (-0.25, 0, 25.01): (30, "LOW", HIGH_VIX, 0.25),
    (-0.25, 0, 35): (30, "LOW", HIGH_VIX, 0.25),
    (-0.25, 0, 35.01): (50, "MEDIUM", PANIC_VIX, 0.25),
    (-0.5, 2.0, 15): (40, "LOW", BAD_NEWS_RISE, 2.5),
    (-0.25, 4.5, 15): (20, "LOW", NO_DIVERGENCE, 4.75),
    (0.5, -2.5, 15): (70, "HIGH", GOOD_NEWS_FALL, 3.0),
    (0.5, -3, 40): (100, "HIGH", GOOD_NEWS_FALL, 3.5),
}


def test_anomaly_scoring_at_boundary_values(spark):
    for row in collect_records(detect_anomalies(make_df(spark, SIGNALS_SCHEMA, CASES))):
        *signals, score, is_anomaly, level, divergence_type, magnitude = row.values()
        assert (score, level, divergence_type, magnitude) == CASES[tuple(signals)]
        assert is_anomaly == (level != "LOW")


def test_null_signals_are_neutral_by_default_and_ignored_in_strict_mode(spark):
    signals_df = make_df(spark, SIGNALS_SCHEMA, [(None, -1.0, None)])
    (neutral_row,) = collect_records(detect_anomalies(signals_df))
    (strict_row,) = collect_records(detect_anomalies(signals_df, neutral_nulls=False))
    assert (neutral_row["sentiment"], neutral_row["anomaly_score"]) == (None, 50)
    assert (strict_row["divergence_magnitude"], strict_row["anomaly_score"]) == (
        None,
        0,
    )


def test_thresholds_are_calibrated_from_top_and_bottom_deciles(spark):
    sentiments = {
        1: [n / 10 for n in range(-9, 2)],
        2: [-0.3] * 10,
        3: [0.0, *[0.4] * 9],
        9: [1.0],
    }
    daily_rows = [
        (series_id, date(2024, 1, 1) + timedelta(offset), value)
        for series_id, values in sentiments.items()
        for offset, value in enumerate(values)
    ]
    thresholds_df = calibrate_thresholds(
        make_df(spark, "series_id bigint", [[1], [2], [3], [4]]),
        make_df(
            spark, "series_id bigint, metric_date date, sentiment double", daily_rows
        ),
    )
    assert {
        row["series_id"]: tuple(row.values())[1:]
        for row in collect_records(thresholds_df)
    } == {
        1: (10, True, 0.1, -0.8),
        2: (10, True, -0.15, -0.45),
        3: (9, False, 0.0, -0.5),
        4: (0, False, 0.0, -0.5),
    }


def test_series_without_thresholds_uses_fallback(spark):
    signals_df = make_df(
        spark, f"series_id bigint, {SIGNALS_SCHEMA}", [(1, 0, -1, 20), (2, 0, -1, 20)]
    )
    thresholds_schema = "series_id bigint, sentiment_high double, sentiment_low double"
    joined_df = attach_thresholds(
        signals_df, make_df(spark, thresholds_schema, [(1, -0.15, -0.45)])
    )
    scored_df = detect_anomalies(joined_df, CALIBRATED_THRESHOLDS).orderBy("series_id")
    assert column(scored_df, "anomaly_score") == [50, 0]
