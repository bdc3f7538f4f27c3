"""Queries that score days and ticks with the divergence rule and summarize the anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crosscurrent.operators.calibration import calibrate_monthly
from crosscurrent.operators.scoring import ANOMALY_RESULT_COLUMNS
from crosscurrent.plans.inputs import (
    YEAR,
    scored_ticks,
    stored_metrics,
    table,
    year_of_feeds,
)
from crosscurrent.reports import anomalies, episodes
from crosscurrent.signals import DAY_KEY, SIGNALS
from crosscurrent.sources.stored import read_daily_signals


def detect_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Return anomaly results for the stored daily signals, using the fixed thresholds."""
    return stored_metrics(spark, folder).select(*DAY_KEY, *ANOMALY_RESULT_COLUMNS)


def detect_calibrated(spark: SparkSession, folder: str) -> DataFrame:
    """Align a year of raw feeds and score it with per-series sentiment thresholds."""
    return year_of_feeds(spark, folder).scored.select(
        *DAY_KEY, *SIGNALS, *ANOMALY_RESULT_COLUMNS
    )


def score_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Score each stored live tick, using neutral defaults for missing signals."""
    return scored_ticks(spark, folder)


def anomaly_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Group consecutive anomalous ticks into episodes with a start, peak and end."""
    return episodes.anomaly_episodes(scored_ticks(spark, folder))


def top_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most severe stored daily records per series, for review."""
    return anomalies.top_anomalies(stored_metrics(spark, folder))


def anomaly_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Return one dashboard row per day: anomalous series count, severity and the worst series."""
    return anomalies.anomaly_timeline(stored_metrics(spark, folder))


def backfill_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run the backfill, reporting per-series results and the stored rows it would change."""
    stored = read_daily_signals(table(spark, folder, "daily_signals"), YEAR)
    return anomalies.backfill_summary(year_of_feeds(spark, folder).scored, stored)


def calibrated_vs_fixed(spark: SparkSession, folder: str) -> DataFrame:
    """Report where calibrated (backfill) and fixed (live) thresholds disagree on the same days."""
    return anomalies.calibrated_vs_fixed(year_of_feeds(spark, folder).scored)


def calibrate_by_cutoff(spark: SparkSession, folder: str) -> DataFrame:
    """Report monthly anomalies, calibrating only on earlier news to avoid look-ahead bias."""
    feeds = year_of_feeds(spark, folder)
    thresholds = calibrate_monthly(feeds.instruments, feeds.sentiment, feeds.period)
    return anomalies.monthly_anomalies(feeds.aligned, thresholds)
