"""Aligns the daily feeds to a weekday calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, isnull, lit, sequence, weekday

from crosscurrent.functions.numbers import percent_change, round_exact
from crosscurrent.operators.asof import AsofLookup, asof_join
from crosscurrent.period import Period
from crosscurrent.signals import DAY_KEY, or_neutral

# Maximum lookback per feed. News is never forward-filled. Both close lookups are relative to the
# current day, so on a holiday they resolve to the same bar and the return is zero.
NEWS = AsofLookup("sentiment", max_age=0)
CLOSE = AsofLookup("close_price", max_age=7)
PREVIOUS_CLOSE = AsofLookup("close_price", max_age=14, strict=True)
VIX = AsofLookup("vix", max_age=7)


def weekday_calendar(instruments: DataFrame, period: Period) -> DataFrame:
    """Return one row per instrument and weekday in ``period``, including holidays."""
    days = explode(sequence(lit(period.start), lit(period.end))).alias("metric_date")
    return instruments.select("series_id", days).filter(weekday("metric_date") < 5)


def _select_close_prices(bars: DataFrame) -> DataFrame:
    return bars.select("series_id", col("bar_date").alias("metric_date"), "close_price")


def _select_vix_readings(observations: DataFrame) -> DataFrame:
    return observations.select("series_id", col("obs_date").alias("metric_date"), "vix")


def _with_market_return(aligned: DataFrame) -> DataFrame:
    change = percent_change(col("previous.value"), col("close.value"))
    rounded = or_neutral("market_return", round_exact(col("market_return"), 2))
    return aligned.withColumn("market_return", change).withColumn(
        "market_return", rounded
    )


def daily_return(calendar: DataFrame, bars: DataFrame) -> DataFrame:
    """Compute each day's close, previous close and percent return.

    The return is 0.0 if either close is missing from its lookback window.
    """
    aligned = asof_join(
        calendar, [_select_close_prices(bars)], close=CLOSE, previous=PREVIOUS_CLOSE
    )
    return _with_market_return(aligned).select(
        *DAY_KEY,
        col("close.value").alias("close_price"),
        col("previous.value").alias("previous_close"),
        "market_return",
    )


def asof_vix(calendar: DataFrame, observations: DataFrame) -> DataFrame:
    """Return each day's latest VIX reading within the past week, or the neutral value."""
    return asof_join(
        calendar, [_select_vix_readings(observations)], reading=VIX
    ).select(
        *DAY_KEY,
        col("reading.date").alias("obs_date"),
        or_neutral("vix", "reading.value").alias("vix"),
    )


def align_signals(
    calendar: DataFrame, sentiment: DataFrame, bars: DataFrame, observations: DataFrame
) -> DataFrame:
    """Return the sentiment, market return, VIX and close price for every day in ``calendar``.

    Missing values are filled with the neutral value and flagged, so they are not mistaken for a
    calm market.
    """
    feeds = [
        sentiment.select(*DAY_KEY, "sentiment"),
        _select_close_prices(bars),
        _select_vix_readings(observations),
    ]
    aligned = asof_join(
        calendar, feeds, news=NEWS, close=CLOSE, previous=PREVIOUS_CLOSE, reading=VIX
    )
    return _with_market_return(aligned).select(
        *DAY_KEY,
        or_neutral("sentiment", "news.value").alias("sentiment"),
        "market_return",
        or_neutral("vix", "reading.value").alias("vix"),
        or_neutral("close_price", "close.value").alias("close_price"),
        isnull("news").alias("sentiment_missing"),
        isnull("close").alias("price_missing"),
        isnull("reading").alias("vix_missing"),
    )
