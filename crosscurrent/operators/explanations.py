"""Build prompts and explanations for anomalies, using an optional caller-supplied LLM."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, isnotnull, isnull, lit, when

from crosscurrent.functions.numbers import format_round_trip, format_fixed
from crosscurrent.functions.text import fill_template
from crosscurrent.operators import scoring
from crosscurrent.operators.generation import TextGenerator, answers
from crosscurrent.operators.predictions import probability_text
from crosscurrent.signals import SIGNALS, or_neutral

# Default explanations, stored when no generated text is available.
HIGH_RISK_FALLBACK = "High-risk divergence detected. Manual review recommended."
MEDIUM_RISK_TEXT = "Medium-risk divergence detected."
LIVE_FALLBACK = "LLM explanation unavailable"

# The ``origin`` value for explanations produced by the text generator.
GENERATED = "generated"

BACKFILL_PROMPT = (
    "A trading day was rated high-risk under the pattern {divergence_type}. News sentiment stood at"
    " {sentiment_text}, the market moved by {return_text} and the volatility index was at"
    " {vix_text} on that day. Give a two-sentence explanation of what these readings mean together."
)
LIVE_PROMPT = (
    "A live market reading was flagged under the pattern {divergence_type} with a score of"
    " {score_text}. News sentiment is {sentiment} on a scale of -10 to +10, the market has moved by"
    " {market_return}% and the volatility index is at {vix} right now. The model puts the chance of"
    " a crash at {probability_text}. Give a risk manager an explanation in two or three sentences"
    " of what is unusual here and why it matters."
)

_DIVERGENCE_DESCRIPTIONS = {
    scoring.GOOD_NEWS_FALL: "The market is falling although the news is comparatively upbeat.",
    scoring.BAD_NEWS_RISE: "The market is rising although the news is clearly negative.",
    scoring.STRESSED_DIVERGENCE: "News and prices have drifted apart while volatility is elevated.",
    scoring.PANIC_VIX: "Volatility has reached panic level.",
    scoring.HIGH_VIX: "Volatility is high.",
}
_EXPLANATION_TEMPLATE = (
    "{story} Sentiment is {sentiment_text}, the return is {return_text} and the volatility index"
    " stands at {vix_text}, for a score of {score_text}. That makes it a {risk}-risk anomaly{odds}."
)


def _is_high_risk() -> Column:
    return col("risk_level") == scoring.HIGH


def _format_signals() -> dict[str, Column]:
    sentiment, market_return, vix = map(or_neutral, SIGNALS)
    return {
        "sentiment_text": format_fixed(sentiment, 2),
        "return_text": concat(format_fixed(market_return, 2), lit("%")),
        "vix_text": format_fixed(vix, 1),
    }


def _format_score_and_probability() -> dict[str, Column]:
    return {
        "score_text": concat("anomaly_score", lit(f"/{scoring.MAX_SCORE}")),
        "probability_text": probability_text(col("crash_probability")),
    }


def _live_prompt() -> Column:
    signals = {signal: format_round_trip(col(signal)) for signal in SIGNALS}
    return fill_template(LIVE_PROMPT, **signals, **_format_score_and_probability())


def backfill_prompts(days: DataFrame) -> DataFrame:
    """Filter scored days to high-risk rows and add formatted signals and a ``prompt``."""
    formatted_df = days.filter(_is_high_risk()).withColumns(_format_signals())
    return formatted_df.withColumn("prompt", fill_template(BACKFILL_PROMPT))


def live_prompts(ticks: DataFrame) -> DataFrame:
    """Return anomalous ticks with a formatted score and crash probability, and a ``prompt``."""
    return ticks.filter("is_anomaly").withColumns(
        {**_format_score_and_probability(), "prompt": _live_prompt()}
    )


def _with_explanation(
    df: DataFrame, response: Column, fallback_text: Column, fallback_origin: Column
) -> DataFrame:
    """Add ``explanation`` and ``origin``, using the fallback values when ``response`` is null."""
    return (
        df.withColumn("answer", response)
        .withColumns(
            {
                "explanation": coalesce("answer", fallback_text),
                "origin": when(isnull("answer"), fallback_origin).otherwise(GENERATED),
            }
        )
        .drop("answer")
    )


def explain_days(
    anomalies: DataFrame, generator: TextGenerator | None = None
) -> DataFrame:
    """Explain anomalous days. Only high-risk days justify an LLM call; the rest get static text."""
    is_high_risk = _is_high_risk()
    prompt = when(is_high_risk, fill_template(BACKFILL_PROMPT, **_format_signals()))
    response = answers(generator, col("prompt"))
    fallback_text = when(is_high_risk, HIGH_RISK_FALLBACK).otherwise(MEDIUM_RISK_TEXT)
    fallback_origin = when(is_high_risk, "fallback").otherwise("fixed")
    return _with_explanation(
        anomalies.withColumn("prompt", prompt), response, fallback_text, fallback_origin
    )


def explain_ticks(
    anomalies: DataFrame, generator: TextGenerator | None = None
) -> DataFrame:
    """Explain anomalous ticks, using ``LIVE_FALLBACK`` if the generator fails or is not set."""
    prompts_df = anomalies.withColumn("prompt", _live_prompt())
    response = answers(generator, col("prompt"), trim=False)
    return _with_explanation(prompts_df, response, lit(LIVE_FALLBACK), lit("fallback"))


def explain_ticks_with_template_fallback(
    anomalies: DataFrame, generator: TextGenerator | None = None
) -> DataFrame:
    """Like ``explain_ticks``, but fall back to a template filled with the tick's values."""
    divergence_type = col("divergence_type")
    probability_clause = fill_template(
        ", with a {probability_text} chance of a crash",
        **_format_score_and_probability(),
    )
    fallback_text = fill_template(
        _EXPLANATION_TEMPLATE,
        story=coalesce(
            *(
                when(divergence_type == name, text)
                for name, text in _DIVERGENCE_DESCRIPTIONS.items()
            )
        ),
        risk=when(_is_high_risk(), "high").otherwise("medium"),
        odds=when(isnotnull("crash_probability"), probability_clause).otherwise(""),
        **_format_signals(),
        **_format_score_and_probability(),
    )
    response = answers(generator, _live_prompt())
    return _with_explanation(anomalies, response, fallback_text, lit("template"))
