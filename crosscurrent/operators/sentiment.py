"""Compute sentiment as the mean article tone, clamped to [-10, 10] and rounded to 2 decimals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    percentile_approx,
    rint,
    trunc,
    try_divide,
    when,
)

from crosscurrent.functions.numbers import clamp, round_exact
from crosscurrent.signals import DAY_KEY, or_neutral
from crosscurrent.sources.archives import ARCHIVE_COLUMNS, unpack_archives
from crosscurrent.sources.articles import has_backfill_theme, has_live_theme

SENTIMENT_LIMIT = 10.0
MIN_CONFIDENT_ARTICLES = 100

TONE_TOTALS = ("tone_count", "tone_millionths", "tone_trillionths")

# Valid tones are in [-100, 100]. Corrupt values are clamped to this limit to prevent overflow.
_TONE_MAGNITUDE_LIMIT = 1e6


def tone_totals(tone: str = "tone") -> list[Column]:
    """Return aggregates of column ``tone`` that merge exactly across partitions and batches.

    A floating-point sum depends on row order, and its last bit can change how a mean is rounded at
    a tie. To avoid this, tones are summed in fixed point as two 64-bit integers: millionths, and
    the remainder in trillionths.
    """
    scaled = clamp(col(tone), -_TONE_MAGNITUDE_LIMIT, _TONE_MAGNITUDE_LIMIT) * 1e6
    millionths = rint(scaled)
    return [
        count(tone).alias(f"{tone}_count"),
        F.sum(millionths.cast("bigint")).alias(f"{tone}_millionths"),
        F.sum(rint((scaled - millionths) * 1e6).cast("bigint")).alias(
            f"{tone}_trillionths"
        ),
    ]


def with_sentiment(
    totals: DataFrame, tone: str = "tone", name: str = "sentiment"
) -> DataFrame:
    """Add sentiment computed from ``tone_totals``, defaulting to neutral if there are no tones."""
    millionths = col(f"{tone}_millionths") + col(f"{tone}_trillionths") / 1e6
    mean = try_divide(millionths, col(f"{tone}_count") * 1e6)
    clamped_df = totals.withColumn(name, clamp(mean, -SENTIMENT_LIMIT, SENTIMENT_LIMIT))
    return clamped_df.withColumn(
        name, or_neutral("sentiment", round_exact(col(name), 2))
    )


def daily_sentiment(articles: DataFrame) -> DataFrame:
    """Aggregate sentiment per series and day, flagging days with too few articles or no tones."""
    # A downstream join on series_id would push this filter into its own branch only. Applying it
    # to every branch lets them all reuse a single warehouse scan.
    filtered_df = articles.filter(col("series_id").isNotNull())
    totals = filtered_df.groupBy(*DAY_KEY).agg(
        count("*").alias("article_count"), *tone_totals()
    )
    is_low_confidence = (col("article_count") < MIN_CONFIDENT_ARTICLES) | (
        col("tone_count") == 0
    )
    return with_sentiment(totals).select(
        *DAY_KEY,
        "sentiment",
        "article_count",
        is_low_confidence.alias("low_confidence"),
    )


def economic_tones(archives: DataFrame) -> DataFrame:
    """Unpack ``archives`` and set ``tone`` to null for non-economic articles."""
    unpacked_df = unpack_archives(archives)
    return unpacked_df.withColumn("tone", when(has_live_theme(), col("tone"))).drop(
        "themes"
    )


def snapshot_sentiment(archives: DataFrame) -> DataFrame:
    """Compute economic-article sentiment per archive. Empty and corrupt archives are neutral."""
    is_readable = (count("problem") == 0).alias("readable")
    totals = (
        economic_tones(archives)
        .groupBy(*ARCHIVE_COLUMNS)
        .agg(is_readable, *tone_totals())
    )
    return with_sentiment(totals).select(
        *ARCHIVE_COLUMNS,
        "readable",
        col("tone_count").alias("article_count"),
        "sentiment",
    )


def theme_filter_gap(articles: DataFrame) -> DataFrame:
    """Compare counts and sentiment for the backfill and live theme filters, per series and month."""
    tone = col("tone")
    return (
        articles.filter(has_live_theme())
        .withColumns({"backfill": when(has_backfill_theme(), tone), "live": tone})
        .groupBy("series_id", trunc("metric_date", "month").alias("month_start"))
        .agg(*tone_totals("backfill"), *tone_totals("live"))
        .filter(col("live_count") > 0)
        .transform(with_sentiment, "backfill", "backfill_sentiment")
        .transform(with_sentiment, "live", "live_sentiment")
        .select(
            "series_id",
            "month_start",
            col("backfill_count").alias("backfill_articles"),
            col("live_count").alias("live_articles"),
            "backfill_sentiment",
            "live_sentiment",
        )
    )


def approx_tone_deciles(
    articles: DataFrame, relative_error: float = 0.001
) -> DataFrame:
    """Approximate the p10, p50 and p90 tone per series using a mergeable sketch.

    Each result is an observed tone with a relative rank error of at most ``relative_error``.
    """
    quantiles = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    sketch = percentile_approx(
        "tone", list(quantiles.values()), round(1 / relative_error)
    )
    return (
        articles.groupBy("series_id")
        .agg(count("tone").alias("tone_count"), sketch.alias("quantiles"))
        .filter(col("tone_count") > 0)
        .withColumns(
            {name: get("quantiles", index) for index, name in enumerate(quantiles)}
        )
        .drop("quantiles")
    )
