"""Rescore polls that were stored before their news archive arrived."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from crosscurrent.jobs import Report, log_report
from crosscurrent.lake import Lake
from crosscurrent.lake.anomalies import revise_anomalous_ticks, with_stored_explanation
from crosscurrent.lake.bronze import live_records
from crosscurrent.lake.metrics import correct_daily_metrics
from crosscurrent.operators.assembly import attach_news
from crosscurrent.operators.generation import TextGenerator
from crosscurrent.operators.model import CrashModel, predict_crash
from crosscurrent.operators.predictions import tick_status
from crosscurrent.operators.scoring import detect_anomalies
from crosscurrent.session import run_concurrently, staged
from crosscurrent.signals import TICK_KEY
from crosscurrent.sources.archives import archives_for
from crosscurrent.sources.stored import latest_tick_per_day

_NON_NEWS_COLUMNS = (
    "market_return",
    "vix",
    "close_price",
    "price_missing",
    "vix_missing",
)


def repair_late_news(
    lake: Lake,
    archives: DataFrame,
    model: CrashModel | None = None,
    generator: TextGenerator | None = None,
    since: date = date.min,
) -> Report:
    """Backfill late-arriving news from ``archives`` into polls dated on or after ``since``.

    Updates metrics, and inserts, updates or deletes events and silver rows. Original bronze records
    are preserved, and repaired records are stored separately. Live results are written last, so the
    next run completes an interrupted repair, and rerunning a completed repair is a no-op.
    """
    polls_missing_news = lake.live_results.read_days(first=since).filter(
        "sentiment_missing"
    )
    candidates = polls_missing_news.filter(isnotnull("archive_url")).select(
        *TICK_KEY, "metric_date", "archive_url", *_NON_NEWS_COLUMNS
    )
    enriched_polls = attach_news(candidates, archives_for(candidates, archives))
    repaired_polls = enriched_polls.filter(~col("sentiment_missing"))
    with staged(predict_crash(detect_anomalies(repaired_polls), model)) as ticks:
        if ticks.isEmpty():
            return log_report("news repair", polls=0)
        task_results = run_concurrently(
            lake.spark,
            bronze_records=lambda: lake.bronze_repairs.insert_missing(
                live_records(ticks)
            ),
            metric_rows=lambda: correct_daily_metrics(lake, latest_tick_per_day(ticks)),
            anomalies=lambda: revise_anomalous_ticks(lake, ticks, generator),
        )
        anomaly_counts = task_results.pop("anomalies")
        live_results = with_stored_explanation(lake, tick_status(ticks))
        poll_count = lake.live_results.replace(live_results, keys=ticks)
    return log_report("news repair", polls=poll_count, **task_results, **anomaly_counts)
