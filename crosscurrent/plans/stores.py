"""Queries that batch-write the lake's tables and read the results back."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from crosscurrent.jobs import backfill, gold
from crosscurrent.lake import Lake, anomalies, bronze, metrics
from crosscurrent.lake.exports import LABEL_FIRST
from crosscurrent.operators.assembly import polls_as_ticks
from crosscurrent.operators.explanations import explain_days, explain_ticks
from crosscurrent.operators.features import GOLD_FEATURES
from crosscurrent.operators.model import predict_crash
from crosscurrent.operators.scoring import (
    ANOMALY_RESULT_COLUMNS,
    detect_anomalies,
    score_latest_ticks,
)
from crosscurrent.operators.splits import chronological_split
from crosscurrent.plans import inputs
from crosscurrent.plans.inputs import scratch_lake, table, year_of_feeds
from crosscurrent.plans.polls import assemble_ticks
from crosscurrent.session import staged
from crosscurrent.signals import DAY_KEY, SIGNALS
from crosscurrent.sources.stored import latest_tick_per_day
from crosscurrent.sources.tables import Sources

METRIC_COLUMNS = (
    *DAY_KEY,
    "recorded_at",
    *SIGNALS,
    *ANOMALY_RESULT_COLUMNS,
    "backfilled",
)
RATING_COLUMNS = ("anomaly_score", "risk_level", "divergence_type")

# The two event loads overlap on this date: it ends the first load and starts the second.
SHARED_LOAD_DAY = date(2024, 2, 10)


def lake_with_stored_days(spark: SparkSession, folder: str) -> Lake:
    """Create a scratch lake with the stored daily signals loaded into its metrics table."""
    lake = scratch_lake(spark, "month")
    metrics.import_stored_days(lake, table(spark, folder, "daily_signals"))
    return lake


def _lake_with_backfilled_metrics(spark: SparkSession, folder: str) -> Lake:
    lake = scratch_lake(spark, "month")
    with staged(year_of_feeds(spark, folder).scored) as daily_metrics:
        metrics.insert_daily_metrics(lake, daily_metrics)
    return lake


def run_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the year on top of the stored daily signals and return the full metrics table."""
    lake = lake_with_stored_days(spark, folder)
    backfill.run_backfill(Sources(spark, folder), lake, inputs.YEAR.end)
    return lake.metrics.read().select(*METRIC_COLUMNS, "metric_id")


def write_bronze_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the backfill's bronze audit records, one per series, day and feed."""
    lake = scratch_lake(spark, "month")
    feeds = year_of_feeds(spark, folder)
    with staged(
        feeds.aligned.join(feeds.instruments, "series_id", "left")
    ) as daily_signals:
        bronze.write_bronze_daily(lake, daily_signals)
    fields = ("raw_tone", "symbol", "daily_return_pct", "vix_code", "vix_value")
    return bronze.read_bronze_daily(lake).select(*DAY_KEY, "feed", *fields, "lake_key")


def write_bronze_live(spark: SparkSession, folder: str) -> DataFrame:
    """Write the live job's nested bronze audit record for each poll and return it flattened."""
    lake = scratch_lake(spark)
    bronze.write_bronze_live(lake, polls_as_ticks(assemble_ticks(spark, folder)))
    return lake.bronze_live.read().select(
        col("tick_id").alias("poll_id"),
        *DAY_KEY,
        col("tick_at").alias("polled_iso"),
        "sources.news.sentiment",
        col("sources.market.return_pct").alias("market_return"),
        col("sources.vix.reading").alias("vix"),
        "sources.market.close_price",
        "lake_key",
    )


def upsert_daily_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert each day's latest tick into the stored daily metrics and return the table."""
    lake = lake_with_stored_days(spark, folder)
    with staged(
        score_latest_ticks(table(spark, folder, "tick_records"))
    ) as latest_ticks:
        metrics.upsert_daily_metrics(lake, latest_ticks)
    return lake.metrics.read().select(*METRIC_COLUMNS, "metric_id")


def union_backfill_live(spark: SparkSession, folder: str) -> DataFrame:
    """Return the metrics table after a backfill followed by an upsert of live ticks."""
    lake = _lake_with_backfilled_metrics(spark, folder)
    ticks = polls_as_ticks(assemble_ticks(spark, folder))
    with staged(detect_anomalies(latest_tick_per_day(ticks))) as latest_ticks:
        metrics.upsert_daily_metrics(lake, latest_ticks)
    return lake.metrics.read().select(
        *METRIC_COLUMNS,
        "metric_id",
        isnotnull("data_sources").alias("has_data_sources"),
        isnotnull("data_source").alias("has_data_source"),
    )


def write_silver_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the year's anomalous days as silver records, without a text generator."""
    lake = scratch_lake(spark)
    with staged(anomalies.day_events(year_of_feeds(spark, folder).scored)) as events:
        lake.silver.insert_missing(explain_days(events), bulk=True)
    return lake.silver.read().select(
        *DAY_KEY,
        "event_id",
        "event_at",
        *SIGNALS,
        *RATING_COLUMNS,
        "divergence_magnitude",
        "explanation",
        "backfilled",
        "lake_key",
    )


def append_anomaly_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return the events table after two tick loads that overlap by a day, with no duplicates."""
    lake = scratch_lake(spark)
    day = col("metric_date")
    ticks = predict_crash(inputs.scored_ticks(spark, folder), model=None)
    with staged(anomalies.tick_events(ticks)) as events:
        for load_filter in (day <= SHARED_LOAD_DAY, day >= SHARED_LOAD_DAY):
            anomalies.append_anomaly_events(
                lake, events.filter(load_filter), explain_ticks
            )
    return lake.events.read().select(
        "tick_id",
        "series_id",
        "event_id",
        "event_at",
        "metric_date",
        *SIGNALS,
        *RATING_COLUMNS,
        "crash_probability",
        "explanation",
        "backfilled",
    )


def run_gold_etl(spark: SparkSession, folder: str) -> DataFrame:
    """Build the gold table (29 features, forward-looking crash labels) from stored metrics."""
    lake = scratch_lake(spark)
    gold.run_gold_etl(inputs.stored_metrics(spark, folder), lake.gold)
    return lake.gold.read()


def refresh_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert live ticks into the metrics table and refresh gold, including earlier days' labels."""
    lake = lake_with_stored_days(spark, folder)
    gold.run_gold_etl(lake.metrics.read(), lake.gold, lake.grain)
    with staged(
        score_latest_ticks(table(spark, folder, "tick_records"))
    ) as latest_ticks:
        metrics.upsert_daily_metrics(lake, latest_ticks)
        gold.refresh_gold(lake, latest_ticks)
    return lake.gold.read()


def feeds_to_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Build the gold table from raw feeds via backfilled metrics, so its scores are calibrated."""
    lake = _lake_with_backfilled_metrics(spark, folder)
    gold.run_gold_etl(lake.metrics.read(), lake.gold)
    return lake.gold.read()


def export_label_first_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export chronologically split gold rows as headerless, label-first CSV for tree trainers."""
    output_folder = scratch_lake(spark).exports_folder
    LABEL_FIRST.write(
        chronological_split(inputs.gold_rows(spark, folder)), output_folder
    )
    return LABEL_FIRST.read(spark, output_folder).select(
        "split", "did_crash", *GOLD_FEATURES
    )
