"""Queries over the news warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crosscurrent.operators import calibration, sentiment
from crosscurrent.plans.inputs import YEAR, table, year_of_feeds
from crosscurrent.sources.articles import dated_articles


def scan_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the year's economic articles with their date and tone."""
    return year_of_feeds(spark, folder).articles


def daily_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate article sentiment per series and day, flagging days with few articles."""
    return year_of_feeds(spark, folder).sentiment


def sentiment_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each series' daily sentiment distribution to sanity-check its thresholds."""
    return calibration.sentiment_distribution(daily_sentiment(spark, folder))


def calibrate_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    """Calibrate per-instrument positive and negative sentiment thresholds on the year's news."""
    return year_of_feeds(spark, folder).thresholds


def approx_tone_deciles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate the 10th, 50th and 90th tone percentiles per series in a single pass."""
    return sentiment.approx_tone_deciles(scan_articles(spark, folder))


def theme_filter_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how the live job's broader theme filter changes monthly counts and sentiment."""
    return sentiment.theme_filter_gap(
        dated_articles(table(spark, folder, "articles"), YEAR)
    )
