"""Queries that align prices, volatility and news to a common calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crosscurrent.operators import alignment
from crosscurrent.period import Period
from crosscurrent.plans.inputs import YEAR, table, year_of_feeds
from crosscurrent.reports import feeds as feed_reports
from crosscurrent.session import materialize
from crosscurrent.sources import volatility

_FEED_TABLES = {"news": "articles", "market": "price_bars", "vix": "vix_payloads"}


def read_price_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest version of each daily price bar for the year and its lookback window."""
    return year_of_feeds(spark, folder).bars


def parse_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten two years of volatility payloads into one valid observation per series and day."""
    start_date = Period.trailing(YEAR.end, volatility.HISTORY_DAYS).start
    return volatility.parse_observations(
        table(spark, folder, "vix_payloads"), start_date
    )


def daily_return(spark: SparkSession, folder: str) -> DataFrame:
    """Return each weekday's close, previous close and percent return, across holidays and halts."""
    feeds = year_of_feeds(spark, folder)
    return alignment.daily_return(feeds.calendar, feeds.bars)


def asof_vix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the VIX as of each weekday, with a one-week lookback and a neutral default."""
    feeds = year_of_feeds(spark, folder)
    return alignment.asof_vix(feeds.calendar, feeds.observations)


def align_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the three signals per instrument and weekday, flagging imputed values."""
    return year_of_feeds(spark, folder).aligned.drop("close_price")


def source_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether the year uses observed data or neutral defaults, per instrument and feed."""
    feeds = year_of_feeds(spark, folder)
    # Materialize to avoid parsing the warehouse twice: the two consumers need different columns.
    sentiment = materialize(feeds.sentiment)
    aligned = alignment.align_signals(
        feeds.calendar, sentiment, feeds.bars, feeds.observations
    )
    source_tables = {
        feed: feeds.sources.scan(name) for feed, name in _FEED_TABLES.items()
    }
    return feed_reports.source_quality(aligned, sentiment, source_tables)
