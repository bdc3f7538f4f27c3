"""Names, sources and missing-value defaults for the three signals."""

from __future__ import annotations

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql.functions import coalesce, lit

DAY_KEY = ("series_id", "metric_date")
TICK_KEY = ("tick_id", "series_id", "tick_at")
POLL_KEY = ("poll_id", "series_id", "polled_at")

SIGNALS = ("sentiment", "market_return", "vix")

# Maps each feed to the column that flags its data as missing.
MISSING_FLAGS = {
    "news": "sentiment_missing",
    "market": "price_missing",
    "vix": "vix_missing",
}

# Defaults for missing values: neutral sentiment, zero return and a typical VIX level.
NEUTRAL_DEFAULTS = {
    "sentiment": 0.0,
    "market_return": 0.0,
    "vix": 20.0,
    "close_price": 0.0,
}

# Provenance labels for stored records: one per feed for the backfill, and one for the live job.
BACKFILL_SOURCES = {
    "sentiment": "news_warehouse",
    "market": "price_history",
    "vix": "vix_history",
}
LIVE_SOURCE = "news_archive"


def series_window() -> WindowSpec:
    """Return a per-series window ordered by date. One row per day bounds the partition size."""
    return Window.partitionBy("series_id").orderBy("metric_date")


def or_neutral(signal: str, value: Column | str | None = None) -> Column:
    """Fill nulls in the ``signal`` column, or ``value`` if given, with the signal's default."""
    return coalesce(signal if value is None else value, lit(NEUTRAL_DEFAULTS[signal]))
