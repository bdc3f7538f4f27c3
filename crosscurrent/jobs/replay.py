"""Rebuild the live job's output tables from its bronze audit trail."""

from __future__ import annotations

from crosscurrent.jobs import Report, log_report
from crosscurrent.lake import Lake
from crosscurrent.lake.anomalies import record_anomalous_ticks
from crosscurrent.lake.bronze import read_bronze_live
from crosscurrent.lake.metrics import upsert_daily_metrics
from crosscurrent.operators.generation import TextGenerator
from crosscurrent.operators.model import CrashModel, predict_crash
from crosscurrent.operators.scoring import score_ticks
from crosscurrent.session import run_concurrently, staged
from crosscurrent.signals import TICK_KEY
from crosscurrent.sources.stored import latest_tick_per_day


def replay_bronze(
    lake: Lake, model: CrashModel | None = None, generator: TextGenerator | None = None
) -> Report:
    """Rescore the live bronze records and update the metrics, silver and events tables.

    Bronze is not modified. Malformed records without a complete tick key are skipped.
    """
    records = read_bronze_live(lake).dropna(subset=list(TICK_KEY))
    with staged(predict_crash(score_ticks(records), model)) as ticks:
        task_results = run_concurrently(
            lake.spark,
            metrics=lambda: upsert_daily_metrics(lake, latest_tick_per_day(ticks)),
            anomalies=lambda: record_anomalous_ticks(lake, ticks, generator),
        )
    return log_report(
        "replay", metric_rows=task_results["metrics"], **task_results["anomalies"]
    )
