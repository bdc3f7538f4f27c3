"""As-of join of daily readings onto a calendar."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, last, lit, when

from crosscurrent.functions.frames import union_all
from crosscurrent.functions.text import struct_of
from crosscurrent.signals import DAY_KEY, series_window


@dataclass(frozen=True)
class AsofLookup:
    """A lookup of the latest non-null value of ``column`` that is at most ``max_age`` days old.

    A ``strict`` lookup excludes the current day.
    """

    column: str
    max_age: int
    strict: bool = False

    def over(self, window: WindowSpec) -> Column:
        """Return each row's matching date and value in ``window``, or null if there is no match."""
        day = col("metric_date")
        value = col(self.column)
        lookback = window.rowsBetween(
            Window.unboundedPreceding, -1 if self.strict else 0
        )
        matched_date = last(when(value.isNotNull(), day), ignorenulls=True).over(
            lookback
        )
        matched = struct_of(
            date=matched_date, value=last(value, ignorenulls=True).over(lookback)
        )
        return when(datediff(day, matched_date) <= self.max_age, matched)


def asof_join(
    calendar: DataFrame, feeds: Sequence[DataFrame], **lookups: AsofLookup
) -> DataFrame:
    """Return a nullable ``struct<date, value>`` per lookup for each series and day in ``calendar``.

    Each feed must have at most one row per ``series_id`` and ``metric_date``. The calendar and feeds
    are unioned, aggregated to one row per day and sorted, and every lookup is a running window over
    that order. Any number of lookups therefore needs only one shuffle and no range join.
    """
    columns = sorted({"on_calendar", *(lookup.column for lookup in lookups.values())})
    window = series_window()
    return (
        union_all(calendar.select(*DAY_KEY, lit(True).alias("on_calendar")), *feeds)
        .repartition("series_id")
        .groupBy(*DAY_KEY)
        .agg(*(F.max(name).alias(name) for name in columns))
        .withColumns({name: lookup.over(window) for name, lookup in lookups.items()})
        .filter("on_calendar")
        .select(*DAY_KEY, *lookups)
    )
