"""Writes to the daily metrics table: one row per series and day, shared by the backfill and live job.

Each write evaluates its input several times, so expensive DataFrames should be staged first.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, date_format, lit, when

from crosscurrent.functions.dates import utc_noon
from crosscurrent.functions.numbers import to_decimal
from crosscurrent.functions.text import struct_of
from crosscurrent.lake.day_index import write_indexed
from crosscurrent.lake.layout import Lake
from crosscurrent.lake.table import ConflictResolver
from crosscurrent.operators.scoring import score_stored_days
from crosscurrent.signals import BACKFILL_SOURCES, LIVE_SOURCE

# Precision and scale of each stored decimal column.
_DECIMALS = {
    "sentiment": (12, 4),
    "market_return": (12, 4),
    "vix": (8, 2),
    "divergence_magnitude": (12, 4),
}


def cast_to_storage_decimals(df: DataFrame) -> DataFrame:
    """Round any double-typed signal and magnitude columns to their storage decimal types."""
    double_cols = (
        name for name, dtype in df.dtypes if name in _DECIMALS and dtype == "double"
    )
    return df.withColumns(
        {name: to_decimal(col(name), *_DECIMALS[name]) for name in double_cols}
    )


def overflowed_values() -> Column:
    """Return an aggregate counting the values in scored rows that overflow to null when stored."""
    overflow_counts = (
        count(name) - count(to_decimal(col(name), *precision_and_scale))
        for name, precision_and_scale in _DECIMALS.items()
    )
    return sum(overflow_counts).alias("overflowed_values")


def backfill_provenance() -> dict[str, Column]:
    """Return the provenance columns that mark a record as backfilled."""
    sources = struct_of(
        **{feed: lit(source) for feed, source in BACKFILL_SOURCES.items()}
    )
    return {"backfilled": lit(True), "data_sources": sources}


def _merge(
    lake: Lake, df: DataFrame, resolver: ConflictResolver, *, bulk: bool = False
) -> int:
    df = cast_to_storage_decimals(df)
    return write_indexed(lake, df, lambda: lake.metrics.merge(df, resolver, bulk=bulk))


def import_stored_days(lake: Lake, stored_days_df: DataFrame) -> int:
    """Score the daily records of the key-value table and insert those missing from the lake."""
    metrics_df = cast_to_storage_decimals(score_stored_days(stored_days_df))
    return write_indexed(
        lake, metrics_df, lambda: lake.metrics.insert_missing(metrics_df, bulk=True)
    )


def insert_daily_metrics(lake: Lake, scored_days_df: DataFrame) -> int:
    """Write scored backfill rows, replacing live rows but not rows from an earlier backfill."""
    metrics_df = scored_days_df.withColumns(
        {
            "recorded_at": utc_noon(col("metric_date")),
            "metric_id": date_format("metric_date", "'daily_'yyyyMMdd"),
            **backfill_provenance(),
        }
    )
    return _merge(lake, metrics_df, _unless_backfilled, bulk=True)


def _unless_backfilled(stored: Mapping[str, Column], incoming: Column) -> Column:
    return when(stored["metric_id"].isNull(), incoming)


def _to_live_metrics(latest_ticks_df: DataFrame) -> DataFrame:
    return latest_ticks_df.withColumns(
        {
            "recorded_at": col("tick_at"),
            "backfilled": lit(False),
            "data_source": lit(LIVE_SOURCE),
        }
    )


def _recency_key(row: Mapping[str, Column] | Column) -> Column:
    # Imported rows have a null tick_id. Nulls sort first, so a tick with the same timestamp wins.
    return struct_of(time=row["recorded_at"], id=row["tick_id"])


def upsert_daily_metrics(lake: Lake, latest_ticks_df: DataFrame) -> int:
    """Upsert scored ticks from ``latest_tick_per_day``. A late tick never overwrites a newer one."""

    def resolve_upsert(stored: Mapping[str, Column], incoming: Column) -> Column:
        return when(
            stored["backfilled"] | (_recency_key(incoming) > _recency_key(stored)),
            incoming,
        )

    return _merge(lake, _to_live_metrics(latest_ticks_df), resolve_upsert)


def correct_daily_metrics(lake: Lake, latest_ticks_df: DataFrame) -> int:
    """Like ``upsert_daily_metrics``, but a tick also replaces its own row, and backfilled rows are kept."""

    def resolve_correction(stored: Mapping[str, Column], incoming: Column) -> Column:
        return when(
            ~stored["backfilled"] & (_recency_key(incoming) >= _recency_key(stored)),
            incoming,
        )

    return _merge(lake, _to_live_metrics(latest_ticks_df), resolve_correction)
