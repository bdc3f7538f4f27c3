"""Filter news warehouse articles by economic theme and parse their date and tone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, substring_index

from crosscurrent.functions.dates import parse_packed_date
from crosscurrent.functions.numbers import parse_number
from crosscurrent.functions.text import contains_any
from crosscurrent.period import Period

# Theme terms that identify economic articles. The backfill also matches ECON, but only when it is
# followed by at least one character.
BACKFILL_TERMS = ("FINANCE", "STOCK", "MARKET")
LIVE_TERMS = (
    "ECON",
    "FINANCE",
    "STOCK",
    "MARKET",
    "TAX",
    "WB_",
    "GENERAL_BUSINESS",
    "WORLDBANK",
)


def has_backfill_theme() -> Column:
    """Check whether ``themes`` matches the backfill's economic terms."""
    themes = col("themes")
    matches_econ = themes.contains("ECON") & (
        ~themes.endswith("ECON") | themes.like("%ECON_%")
    )
    return matches_econ | contains_any(themes, BACKFILL_TERMS)


def has_live_theme() -> Column:
    """Check whether ``themes`` matches the broader set of terms used by the live jobs."""
    return contains_any(col("themes"), LIVE_TERMS)


def parse_tone() -> Column:
    """Parse the first entry of the comma-separated ``tone_list``; null if it is not numeric."""
    return parse_number(substring_index("tone_list", ",", 1))


def dated_articles(articles: DataFrame, period: Period) -> DataFrame:
    """Return all articles with a valid publication date in ``period``, with parsed date and tone.

    The range filter uses the raw integer column to allow predicate pushdown to the Parquet scan.
    """
    published = col("published")
    start = int(f"{period.start:%Y%m%d}000000")
    end = int(f"{period.end:%Y%m%d}235959")
    return (
        articles.filter(published.between(start, end))
        .select(
            "article_id",
            "series_id",
            "themes",
            parse_packed_date(published).alias("metric_date"),
            parse_tone().alias("tone"),
        )
        .filter(col("metric_date").isNotNull())
    )


def scan_articles(articles: DataFrame, period: Period) -> DataFrame:
    """Return economic articles in ``period`` with their date and tone, without deduplicating."""
    return dated_articles(articles, period).filter(has_backfill_theme()).drop("themes")
