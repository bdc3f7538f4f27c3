"""Pipeline that transforms the three historical feeds into scored daily records."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from crosscurrent.operators import alignment
from crosscurrent.operators.calibration import attach_thresholds, calibrate_thresholds
from crosscurrent.operators.scoring import CALIBRATED_THRESHOLDS, detect_anomalies
from crosscurrent.operators.sentiment import daily_sentiment
from crosscurrent.period import Period
from crosscurrent.sources.articles import scan_articles
from crosscurrent.sources.prices import read_price_bars
from crosscurrent.sources.tables import Sources
from crosscurrent.sources.volatility import parse_observations


@dataclass(frozen=True)
class DailyFeeds:
    """Daily pipeline stages for one period, each exposed as a lazy DataFrame."""

    sources: Sources
    period: Period

    @cached_property
    def instruments(self) -> DataFrame:
        """The series to track."""
        return self.sources.read("instruments")

    @cached_property
    def calendar(self) -> DataFrame:
        """Date spine with one row per instrument and weekday."""
        return alignment.weekday_calendar(self.instruments, self.period)

    @cached_property
    def articles(self) -> DataFrame:
        """Economic news articles with their date and tone."""
        return scan_articles(self.sources.read("articles"), self.period)

    @cached_property
    def sentiment(self) -> DataFrame:
        """Daily sentiment per series, for dates with news."""
        return daily_sentiment(self.articles)

    @cached_property
    def bars(self) -> DataFrame:
        """The latest version of each price bar."""
        return read_price_bars(self.sources.read("price_bars"), self.period)

    @cached_property
    def observations(self) -> DataFrame:
        """Volatility observations, including the lookback window before the period starts."""
        lookback_start = self.period.with_lookback(alignment.VIX.max_age).start
        return parse_observations(self.sources.read("vix_payloads"), lookback_start)

    @cached_property
    def aligned(self) -> DataFrame:
        """Sentiment, price and volatility signals aligned to the calendar."""
        return alignment.align_signals(
            self.calendar, self.sentiment, self.bars, self.observations
        )

    @cached_property
    def thresholds(self) -> DataFrame:
        """Per-instrument sentiment thresholds, calibrated over the full period."""
        return calibrate_thresholds(self.instruments, self.sentiment)

    @cached_property
    def scored(self) -> DataFrame:
        """Aligned daily signals, scored for anomalies using the calibrated thresholds."""
        return detect_anomalies(
            attach_thresholds(self.aligned, self.thresholds), CALIBRATED_THRESHOLDS
        )
