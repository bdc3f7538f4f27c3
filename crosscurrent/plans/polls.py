"""Queries over the half-hourly poll payloads and the news archives they reference."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crosscurrent.operators import assembly, predictions, sentiment
from crosscurrent.operators.model import predict_crash
from crosscurrent.operators.scoring import detect_anomalies
from crosscurrent.plans.inputs import table
from crosscurrent.reports import feeds as feed_reports
from crosscurrent.sources import archives, prices, volatility


def _polls_and_archives(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    return table(spark, folder, "polls"), table(spark, folder, "news_archives")


def latest_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Return the news archive listed in each poll's manifest, and whether it has landed."""
    return archives.latest_archive(*_polls_and_archives(spark, folder))


def read_article_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read article lines from all zipped news archives, logging and skipping corrupt files."""
    return archives.read_article_archives(table(spark, folder, "news_archives"))


def unreadable_archives(spark: SparkSession, folder: str) -> DataFrame:
    """List the unreadable news archives to refetch, each with its failure reason."""
    return archives.unreadable_archives(table(spark, folder, "news_archives"))


def snapshot_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Compute economic news sentiment for each landed 15-minute archive."""
    return sentiment.snapshot_sentiment(table(spark, folder, "news_archives"))


def latest_return(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the return between the last two closes in each poll's chart payload."""
    parsed = prices.latest_return(table(spark, folder, "polls"))
    columns = [
        "poll_id",
        "close_count",
        "market_return",
        "close_price",
        "price_missing",
    ]
    return parsed.select(columns).distinct()


def latest_vix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each poll's latest VIX observation, with a one-week lookback and a neutral default."""
    parsed = volatility.latest_vix(table(spark, folder, "polls"))
    return parsed.select("poll_id", "obs_date", "vix", "vix_missing").distinct()


def assemble_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Assemble the three signals for each poll. A failed feed does not affect the other two."""
    return assembly.assemble_ticks(*_polls_and_archives(spark, folder))


def tick_status(spark: SparkSession, folder: str) -> DataFrame:
    """Build the live job's JSON response for each poll, without a crash model."""
    ticks = predict_crash(detect_anomalies(assemble_ticks(spark, folder)), model=None)
    return predictions.tick_status(ticks).select(
        "poll_id", "status_code", "status", "crash_predicted", "confidence", "body"
    )


def live_feed_health(spark: SparkSession, folder: str) -> DataFrame:
    """Report missed runs and feed failures, which can mimic a calm market, per series and day."""
    return feed_reports.live_feed_health(assemble_ticks(spark, folder))


def unread_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Report how much of the 15-minute news feed the half-hourly polls miss."""
    return feed_reports.unread_archives(*_polls_and_archives(spark, folder))
