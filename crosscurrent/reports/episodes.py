"""Group consecutive half-hourly live anomalies into episodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, max_by, struct

from crosscurrent.operators.ranking import with_global_row_number
from crosscurrent.operators.scoring import HIGH, ANOMALY_RESULT_COLUMNS
from crosscurrent.session import materialize
from crosscurrent.signals import TICK_KEY


def anomaly_episodes(ticks: DataFrame) -> DataFrame:
    """Return the start, peak and end of each run of consecutive anomalous ticks in a series.

    Only a normal tick ends an episode and sets its ``cleared_at``. Ticks may be heavily skewed by
    series, so this avoids window functions. It uses gaps and islands instead: the difference
    between two global row numbers counts the preceding normal ticks and is constant per episode.
    """
    scored = ticks.select(*TICK_KEY, *ANOMALY_RESULT_COLUMNS)
    numbered = with_global_row_number(
        scored, ["series_id", "tick_at", "tick_id"], "place"
    )
    anomalies = with_global_row_number(
        numbered.filter("is_anomaly"), ["place"], "anomaly_no"
    )
    peak_sort_key = struct("anomaly_score", -col("place"))
    episodes = anomalies.groupBy(
        "series_id", expr("place - anomaly_no AS normal_before")
    ).agg(
        (F.max("place") + 1).alias("place"),
        F.min("tick_at").alias("started_at"),
        F.max("tick_at").alias("last_seen_at"),
        count("*").alias("tick_count"),
        count_if(col("risk_level") == HIGH).alias("high_ticks"),
        F.max("anomaly_score").alias("peak_score"),
        max_by("tick_id", peak_sort_key).alias("peak_tick_id"),
        max_by("divergence_type", peak_sort_key).alias("peak_type"),
    )
    episodes = with_global_row_number(episodes, ["place"], "run_no")
    offsets = materialize(
        episodes.groupBy("series_id").agg(F.min("run_no").alias("first_run"))
    )
    next_ticks = numbered.select(
        "series_id", "place", col("tick_at").alias("cleared_at")
    )
    return (
        episodes.join(offsets, "series_id")
        .join(next_ticks, ["series_id", "place"], "left")
        .select(
            "series_id",
            (col("run_no") - col("first_run") + 1).cast("int").alias("episode_no"),
            *("started_at", "last_seen_at", "cleared_at", "tick_count", "high_ticks"),
            *("peak_score", "peak_tick_id", "peak_type"),
        )
    )
