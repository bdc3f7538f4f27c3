"""Calibrates each series' sentiment thresholds from its 10th and 90th daily sentiment percentiles.

The input has one row per series and day, so the list collected for a series is bounded by the
number of calendar days, regardless of how many articles the series has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    get,
    greatest,
    least,
    lit,
    nullifzero,
    size,
    sort_array,
    stddev_samp,
    trunc,
    when,
)

from crosscurrent.functions.frames import union_all
from crosscurrent.period import Period

MIN_CALIBRATION_DAYS = 10

# Calibrated thresholds are clamped to these bounds.
MIN_HIGH_THRESHOLD = -0.15
MAX_LOW_THRESHOLD = -0.45

# Default thresholds for a series with too few days of news.
FALLBACK_HIGH = 0.0
FALLBACK_LOW = -0.5


def _nullify_zero_sentiment(daily: DataFrame) -> DataFrame:
    """Replace zero sentiment with null, as it usually means missing tone data and is uninformative.

    The aggregates skip nulls. A filter would be pushed down and evaluate each day's rounding twice.
    """
    return daily.withColumn("sentiment", nullifzero("sentiment"))


def _sorted_sentiments() -> Column:
    return sort_array(collect_list("sentiment")).alias("sentiments")


def _decile(n: int) -> Column:
    """Return the ``n``-th decile of the sorted ``sentiments`` array, without interpolation."""
    return get("sentiments", (size("sentiments") * n / 10).cast("int"))


def _threshold_columns() -> list[Column]:
    day_count = size("sentiments")
    has_enough_days = day_count >= MIN_CALIBRATION_DAYS
    high = greatest(_decile(9), lit(MIN_HIGH_THRESHOLD))
    low = least(_decile(1), lit(MAX_LOW_THRESHOLD))
    return [
        day_count.cast("bigint").alias("day_count"),
        has_enough_days.alias("calibrated"),
        when(has_enough_days, high).otherwise(FALLBACK_HIGH).alias("sentiment_high"),
        when(has_enough_days, low).otherwise(FALLBACK_LOW).alias("sentiment_low"),
    ]


def sentiment_distribution(daily: DataFrame) -> DataFrame:
    """Return count, mean, stddev, min, max, p10 and p90 of non-zero daily sentiment per series."""
    return (
        _nullify_zero_sentiment(daily)
        .groupBy("series_id")
        .agg(
            count("sentiment").alias("day_count"),
            avg("sentiment").alias("mean_sentiment"),
            stddev_samp("sentiment").alias("stddev_sentiment"),
            F.min("sentiment").alias("min_sentiment"),
            F.max("sentiment").alias("max_sentiment"),
            _sorted_sentiments(),
        )
        .filter(col("day_count") > 0)
        .withColumns({"p10": _decile(1), "p90": _decile(9)})
        .drop("sentiments")
    )


def calibrate_thresholds(instruments: DataFrame, daily: DataFrame) -> DataFrame:
    """Compute each instrument's high and low thresholds for unusual news sentiment."""
    series_sentiments = (
        _nullify_zero_sentiment(daily).groupBy("series_id").agg(_sorted_sentiments())
    )
    return (
        instruments.select("series_id")
        .join(series_sentiments, "series_id", "left")
        .withColumn("sentiments", coalesce("sentiments", array()))
        .select("series_id", *_threshold_columns())
    )


def calibrate_monthly(
    instruments: DataFrame, daily: DataFrame, period: Period
) -> DataFrame:
    """Compute thresholds per instrument and month of ``period``, using only earlier months."""
    months = explode(lit(period.month_starts())).alias("month_start")
    target_months = instruments.select("series_id", months, lit(True).alias("wanted"))
    news = _nullify_zero_sentiment(daily).select(
        "series_id", trunc("metric_date", "month").alias("month_start"), "sentiment"
    )
    window = Window.partitionBy("series_id").orderBy("month_start")
    prior_sentiments = collect_list("sentiments").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        union_all(target_months, news)
        .repartition("series_id")
        .groupBy("series_id", "month_start")
        .agg(
            F.max("wanted").alias("wanted"),
            collect_list("sentiment").alias("sentiments"),
        )
        .withColumn("sentiments", sort_array(flatten(prior_sentiments)))
        .filter("wanted")
        .select("series_id", "month_start", *_threshold_columns())
    )


def attach_thresholds(signals: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add ``sentiment_high`` and ``sentiment_low`` to each row, using the fallbacks if missing.

    There is no broadcast hint because the thresholds table grows with the number of series. Aligned
    signals are already partitioned by series, so they are not shuffled again.
    """
    fallback = {"sentiment_high": FALLBACK_HIGH, "sentiment_low": FALLBACK_LOW}
    series_thresholds = thresholds.select("series_id", *fallback)
    return signals.join(series_thresholds, "series_id", "left").fillna(fallback)
