"""Crash labels based on forward-looking or same-day negative returns."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lead, least, lit, when

from crosscurrent.functions.numbers import to_indicator
from crosscurrent.signals import series_window

HORIZON = 7

# Label thresholds in percent. The first two apply to cumulative losses over the horizon.
CRASH_DROP = -3
SEVERE_DROP = -5
SAME_DAY_DROP = -2

SEVERE = "severe"


def same_day_crash() -> Column:
    """Return whether the row's market return is below ``SAME_DAY_DROP``."""
    return col("market_return") < SAME_DAY_DROP


def has_full_horizon() -> Column:
    """Return whether a row's label was computed from a full ``HORIZON`` of following rows."""
    return col("horizon_rows") == HORIZON


def forward_drop(days: DataFrame) -> DataFrame:
    """Add the sum of negative returns and the row count over the series' next ``HORIZON`` rows.

    Gains do not offset losses. Terms are summed from the nearest row to the farthest. This order is
    part of the label definition, because it affects floating-point sums at a threshold.
    """
    window, zero = series_window(), lit(0.0)
    forward_returns = (
        lead("market_return", offset).over(window) for offset in range(1, HORIZON + 1)
    )
    return days.withColumns(
        {
            "horizon_rows": count("*").over(window.rowsBetween(1, HORIZON)).cast("int"),
            "forward_drop": reduce(
                operator.add, (least(ret, zero) for ret in forward_returns)
            ),
        }
    )


def crash_labels(days: DataFrame) -> DataFrame:
    """Add ``did_crash`` and ``crash_severity``, including for rows with an incomplete horizon."""
    cumulative_loss = col("forward_drop")
    severity = when(cumulative_loss < SEVERE_DROP, SEVERE).when(
        cumulative_loss < CRASH_DROP, "moderate"
    )
    return forward_drop(days).withColumns(
        {
            "did_crash": to_indicator(cumulative_loss < CRASH_DROP),
            "crash_severity": severity.otherwise("none"),
        }
    )
