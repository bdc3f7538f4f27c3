"""Read signals stored by previous runs: nested live readings and the daily key-value table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from crosscurrent.functions.dates import utc_date
from crosscurrent.functions.frames import latest_per_key
from crosscurrent.functions.numbers import finite_or_null
from crosscurrent.period import Period
from crosscurrent.signals import DAY_KEY, SIGNALS, TICK_KEY, or_neutral

_READING_PATHS = {
    "sentiment": "sources.news.sentiment",
    "market_return": "sources.market.return_pct",
    "vix": "sources.vix.reading",
}


def flatten_ticks(records: DataFrame) -> DataFrame:
    """Flatten nested tick records from a batch or stream, without deduplicating.

    Readings that are non-finite or null at any level get the neutral default and set ``used_default``.
    """
    readings = (
        finite_or_null(col(path)).alias(signal)
        for signal, path in _READING_PATHS.items()
    )
    sentiment, market_return, vix = map(col, SIGNALS)
    return records.select(*TICK_KEY, *readings).select(
        *TICK_KEY,
        *(or_neutral(signal).alias(signal) for signal in SIGNALS),
        (sentiment.isNull() | market_return.isNull() | vix.isNull()).alias(
            "used_default"
        ),
    )


def latest_tick_per_day(ticks: DataFrame) -> DataFrame:
    """Return the latest tick per series and UTC day (``metric_date``), breaking ties by ID."""
    dated_ticks = ticks.withColumn("metric_date", utc_date("tick_at"))
    return latest_per_key(dated_ticks, DAY_KEY, ["tick_at", "tick_id"])


def read_daily_signals(
    daily_signals: DataFrame, period: Period | None = None
) -> DataFrame:
    """Read the daily key-value table, casting its date and timestamp strings.

    The ``period`` filter uses the raw string column to allow predicate pushdown to the Parquet scan.
    """
    if period is not None:
        start = period.start.isoformat()
        end = period.end.isoformat()
        daily_signals = daily_signals.filter(col("metric_date").between(start, end))
    return daily_signals.withColumns(
        {
            "metric_date": col("metric_date").cast("date"),
            "recorded_at": col("recorded_at").cast("timestamp"),
        }
    )
