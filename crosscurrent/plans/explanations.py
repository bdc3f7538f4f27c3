"""Queries that build text generator prompts and human-readable explanations for anomaly alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crosscurrent.operators import explanations
from crosscurrent.operators.generation import TextGenerator, spread_calls
from crosscurrent.operators.model import CrashModel, predict_crash
from crosscurrent.plans.inputs import scored_days, scored_ticks
from crosscurrent.signals import DAY_KEY, TICK_KEY


def backfill_prompts(spark: SparkSession, folder: str) -> DataFrame:
    """Build the text generator prompt for each high-risk day."""
    return explanations.backfill_prompts(scored_days(spark, folder)).select(
        *DAY_KEY,
        "divergence_type",
        "sentiment_text",
        "return_text",
        "vix_text",
        "prompt",
    )


def live_prompts(spark: SparkSession, folder: str) -> DataFrame:
    """Build the prompt for each anomalous tick, without a crash model."""
    ticks = predict_crash(scored_ticks(spark, folder), model=None)
    return explanations.live_prompts(ticks).select(
        "tick_id",
        "risk_level",
        "divergence_type",
        "score_text",
        "probability_text",
        "prompt",
    )


def explain_anomalies(
    spark: SparkSession, folder: str, generator: TextGenerator | None = None
) -> DataFrame:
    """Return an explanation and its origin for each anomalous day.

    Only high-risk days are sent to ``generator``. If it is ``None``, they get fallback text.
    """
    anomalies = scored_days(spark, folder).filter("is_anomaly")
    explained = explanations.explain_days(spread_calls(anomalies, DAY_KEY), generator)
    return explained.select(*DAY_KEY, "risk_level", "explanation", "origin")


def narrate_anomalies(
    spark: SparkSession,
    folder: str,
    generator: TextGenerator | None = None,
    model: CrashModel | None = None,
) -> DataFrame:
    """Explain each anomalous tick in two or three sentences, with the crash risk from ``model``.

    The text comes from the LLM behind ``generator``. If it is ``None`` or a call fails, a template
    is filled with the tick's values instead, and ``origin`` records the fallback.
    """
    anomalies = predict_crash(scored_ticks(spark, folder).filter("is_anomaly"), model)
    return explanations.explain_ticks_with_template_fallback(
        spread_calls(anomalies, ["tick_id"]), generator
    ).select(
        *TICK_KEY,
        "anomaly_score",
        "risk_level",
        "divergence_type",
        "explanation",
        "origin",
    )
