"""Feed completeness reports. Missing data is scored as a calm market, so it only surfaces here."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    pmod,
    when,
    zeroifnull,
)

from crosscurrent.functions.dates import (
    SECONDS_PER_DAY,
    SECONDS_PER_HALF_HOUR,
    window_index,
    utc_date,
)
from crosscurrent.functions.frames import union_all
from crosscurrent.functions.text import struct_of
from crosscurrent.operators.sentiment import snapshot_sentiment
from crosscurrent.signals import MISSING_FLAGS
from crosscurrent.sources.archives import manifest_url

POLLS_PER_DAY = SECONDS_PER_DAY // SECONDS_PER_HALF_HOUR


def source_quality(
    aligned: DataFrame, sentiment: DataFrame, raw_feeds: Mapping[str, DataFrame]
) -> DataFrame:
    """Report the backfill data status and number of missing days per series and feed.

    ``raw_feeds`` maps each feed to its raw table. A feed with no usable days is marked ``failed``
    if it has raw rows for the series, and ``unavailable`` otherwise.
    """
    coverage = aligned.groupBy("series_id").agg(
        count("*").alias("days"),
        *(count_if(flag).alias(flag) for flag in MISSING_FLAGS.values()),
    )
    low_conf = sentiment.groupBy("series_id").agg(
        count_if("low_confidence").alias("thin_days")
    )
    raw_counts = [
        df.groupBy("series_id").agg(count("*").alias(f"{feed}_rows"))
        for feed, df in raw_feeds.items()
    ]
    counts = union_all(coverage, low_conf, *raw_counts)

    def summarize_feed(feed: str) -> Column:
        missing = col(MISSING_FLAGS[feed])
        status = when(missing < col("days"), "real").when(
            col(f"{feed}_rows") > 0, "failed"
        )
        return struct_of(
            feed=lit(feed),
            status=status.otherwise("unavailable"),
            missing_days=missing,
            low_confidence_days=(
                zeroifnull("thin_days") if feed == "news" else lit(None)
            ),
        )

    return (
        counts.groupBy("series_id")
        .agg(
            *(F.sum(name).alias(name) for name in counts.columns if name != "series_id")
        )
        .filter(col("days") > 0)
        .select("series_id", inline(array(*map(summarize_feed, MISSING_FLAGS))))
    )


def live_feed_health(ticks: DataFrame) -> DataFrame:
    """Count missed half-hour slots and feed failures in assembled polls, per series and day.

    Polled slots are aggregated into a bitmask to avoid a second shuffle.
    """
    slot = pmod(
        window_index("polled_at", SECONDS_PER_HALF_HOUR), lit(POLLS_PER_DAY)
    ).cast("int")
    slot_mask = bit_or(call_function("shiftleft", lit(1).cast("bigint"), slot))
    news_missing, price_missing, vix_missing = map(col, MISSING_FLAGS.values())
    return ticks.groupBy("series_id", utc_date("polled_at").alias("metric_date")).agg(
        count("*").alias("poll_count"),
        (POLLS_PER_DAY - bit_count(slot_mask)).cast("bigint").alias("missed_slots"),
        *(
            count_if(flag).alias(f"{feed}_fallbacks")
            for feed, flag in MISSING_FLAGS.items()
        ),
        count_if(news_missing & price_missing & vix_missing).alias("total_outages"),
    )


def unread_archives(polls: DataFrame, archives: DataFrame) -> DataFrame:
    """Count the archives and economic articles not read by any poll, per feed and day."""
    polled_urls = (
        polls.select(manifest_url()).distinct().withColumn("was_read", lit(True))
    )
    is_unread = isnull("was_read")
    article_count = col("article_count")
    return (
        snapshot_sentiment(archives)
        .join(polled_urls, "archive_url", "left")
        .groupBy("feed_name", utc_date("snapshot_at").alias("snapshot_date"))
        .agg(
            count("*").alias("archive_count"),
            count_if(is_unread).alias("unread_count"),
            F.sum(article_count).alias("article_count"),
            F.sum(when(is_unread, article_count).otherwise(0)).alias("unread_articles"),
        )
    )
