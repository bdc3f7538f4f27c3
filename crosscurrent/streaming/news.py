"""Streaming sentiment aggregation for articles and zipped news archives.

Each micro-batch appends partial aggregates under its batch ID, which are summed on read. Replays
are idempotent, and a late article appends one row instead of rewriting a date partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, lit

from crosscurrent.functions.dates import (
    SECONDS_PER_QUARTER_HOUR,
    parse_packed_timestamp,
    slot_start,
    utc_date,
)
from crosscurrent.lake import Lake, Table
from crosscurrent.operators.sentiment import (
    TONE_TOTALS,
    economic_tones,
    tone_totals,
    with_sentiment,
)
from crosscurrent.sources.articles import has_live_theme, parse_tone
from crosscurrent.sources.tables import Sources
from crosscurrent.streaming.runner import CATCH_UP, Schedule, stream_id


def _sums(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def _append_totals(
    table: Table, totals: DataFrame, batch_id: int, checkpoint_dir: str
) -> None:
    """Append totals idempotently. Batch IDs are per checkpoint, so a table allows only one stream."""
    table.claim(stream_id(table.spark, checkpoint_dir))
    with table.computed_once(totals) as df:
        table.insert_missing(df.withColumn("batch_id", lit(batch_id)))


def stream_sentiment(
    sources: Sources, lake: Lake, schedule: Schedule = CATCH_UP
) -> None:
    """Maintain tone totals of economic articles per series and 15-minute publication window."""
    checkpoint_dir = lake.progress_folder("sentiment")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals = batch_df.groupBy("series_id", "window_start").agg(*tone_totals())
        dated = totals.filter("tone_count > 0").withColumn(
            "metric_date", utc_date("window_start")
        )
        _append_totals(lake.article_totals, dated, batch_id, checkpoint_dir)

    window_start = slot_start(
        parse_packed_timestamp(col("published")), SECONDS_PER_QUARTER_HOUR
    )
    tones = (
        sources.stream("articles", schedule.files_per_batch)
        .filter(has_live_theme())
        .select(
            "series_id", window_start.alias("window_start"), parse_tone().alias("tone")
        )
        .filter(isnotnull("window_start"))
    )
    schedule.run(tones, write_batch, checkpoint_dir)


def quarter_hour_sentiment(article_totals: DataFrame) -> DataFrame:
    """Compute sentiment per series and 15-minute window from ``stream_sentiment`` output."""
    totals = article_totals.groupBy("series_id", "window_start").agg(
        *_sums(*TONE_TOTALS)
    )
    return with_sentiment(totals).select(
        "series_id",
        "window_start",
        col("tone_count").alias("article_count"),
        "sentiment",
    )


def stream_archive_sentiment(
    sources: Sources, lake: Lake, schedule: Schedule = CATCH_UP
) -> None:
    """Extract archives as they arrive and maintain totals per feed and day."""
    checkpoint_dir = lake.progress_folder("archive_sentiment")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals = batch_df.groupBy(
            "feed_name", utc_date("snapshot_at").alias("metric_date")
        ).agg(
            count_if(isnull("line_no")).alias("archive_count"),
            count("problem").alias("unreadable_count"),
            F.max("snapshot_at").alias("last_snapshot_at"),
            *tone_totals(),
        )
        _append_totals(lake.feed_totals, totals, batch_id, checkpoint_dir)

    lines = economic_tones(sources.stream("news_archives", schedule.files_per_batch))
    schedule.run(lines, write_batch, checkpoint_dir)


def feed_sentiment(feed_totals: DataFrame) -> DataFrame:
    """Compute sentiment per feed and day from ``stream_archive_sentiment`` output."""
    totals = feed_totals.groupBy("feed_name", "metric_date").agg(
        *_sums("archive_count", "unreadable_count", *TONE_TOTALS),
        F.max("last_snapshot_at").alias("last_snapshot_at"),
    )
    return with_sentiment(totals).select(
        "feed_name",
        col("metric_date").alias("snapshot_date"),
        "archive_count",
        "unreadable_count",
        col("tone_count").alias("article_count"),
        "sentiment",
        "last_snapshot_at",
    )
