"""Shared inputs for the named queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from crosscurrent.jobs.feeds import DailyFeeds
from crosscurrent.lake import Grain, Lake
from crosscurrent.operators.features import normalize_metrics
from crosscurrent.operators.scoring import score_stored_days, score_ticks
from crosscurrent.operators.training_sets import gold_training_set
from crosscurrent.period import Period
from crosscurrent.session import scratch_folder
from crosscurrent.sources.tables import Sources

# Date range covered by the historical feed queries.
YEAR = Period.trailing(date(2024, 12, 31))


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a source table by name."""
    return Sources(spark, folder).read(name)


def year_of_feeds(spark: SparkSession, folder: str) -> DailyFeeds:
    """Return the historical feeds for ``YEAR``."""
    return DailyFeeds(Sources(spark, folder), YEAR)


def stored_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Score the stored daily signals, keeping the signal columns as decimals."""
    return score_stored_days(table(spark, folder, "daily_signals"))


def scored_days(spark: SparkSession, folder: str) -> DataFrame:
    """Score the stored daily signals and cast the signal columns to doubles."""
    return normalize_metrics(stored_metrics(spark, folder))


def gold_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the gold training set on the fly from the stored daily signals."""
    return gold_training_set(stored_metrics(spark, folder))


def scored_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate and score the stored live ticks."""
    return score_ticks(table(spark, folder, "tick_records"))


def scratch_lake(spark: SparkSession, grain: Grain = "day") -> Lake:
    """Create an empty, application-scoped lake. Prefer monthly partitions for a full-year load."""
    return Lake(spark, scratch_folder(spark, "lake"), grain)
