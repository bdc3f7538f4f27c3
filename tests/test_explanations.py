"""Test that prompts include signal values and that text generator failures do not drop rows."""

from __future__ import annotations

import re
import time

import pyarrow.compute as pc
import pytest
from pyspark import TaskContext

from crosscurrent.operators.explanations import (
    HIGH_RISK_FALLBACK,
    MEDIUM_RISK_TEXT,
    explain_days,
)
from crosscurrent.operators.model import train_crash_model
from crosscurrent.operators.scoring import detect_anomalies
from crosscurrent.plans import explanations
from crosscurrent.plans.inputs import gold_rows
from crosscurrent.signals import DAY_KEY, NEUTRAL_DEFAULTS, SIGNALS
from tests.support import column, make_df, collect_by_key, collect_records


def get_expected_anomalies_by_tick_id(expected):
    return collect_by_key(
        expected("score_ticks").filter(pc.field("is_anomaly")), "tick_id"
    )


def test_backfill_prompts(spark, folder, expected):
    high_risk_days = collect_by_key(
        expected("stored_days").filter(pc.field("risk_level") == "HIGH"), *DAY_KEY
    )
    prompts = collect_by_key(explanations.backfill_prompts(spark, folder), *DAY_KEY)
    assert prompts.keys() == high_risk_days.keys()
    for key, row in high_risk_days.items():
        sentiment, market_return, vix = (
            NEUTRAL_DEFAULTS[s] if row[s] is None else row[s] for s in SIGNALS
        )
        *fields, prompt = list(prompts[key].values())[2:]
        assert fields == [
            row["divergence_type"],
            f"{sentiment:.2f}",
            f"{market_return:.2f}%",
            f"{vix:.1f}",
        ]
        assert all(text in prompt for text in [*fields, "two-sentence"])


def test_live_prompts(spark, folder, expected):
    ticks = get_expected_anomalies_by_tick_id(expected)
    prompts = collect_by_key(explanations.live_prompts(spark, folder), "tick_id")
    assert prompts.keys() == ticks.keys()
    for tick_id, tick in ticks.items():
        *fields, prompt = list(prompts[tick_id].values())[2:]
        assert fields == [
            tick["divergence_type"],
            f"{tick['anomaly_score']}/100",
            "N/A",
        ]
        assert all(text in prompt for text in [*fields, "-10 to +10"])
        numbers = map(float, re.findall(r"-?\d+\.\d+", prompt))
        assert list(numbers) == [tick[signal] for signal in SIGNALS]


def test_narration_uses_generator_or_falls_back_to_template(spark, folder, expected):
    ticks = get_expected_anomalies_by_tick_id(expected)
    template_rows = collect_by_key(
        explanations.narrate_anomalies(spark, folder), "tick_id"
    )
    assert template_rows.keys() == ticks.keys()
    for tick_id, row in template_rows.items():
        assert (row["origin"], len(row["explanation"].split(". "))) == ("template", 3)
        assert f"{ticks[tick_id]['market_return']:.2f}%" in row["explanation"]
    # Stub the generator with a fixed response.
    generated_df = explanations.narrate_anomalies(
        spark, folder, lambda _: " It fell. Take care. "
    )
    assert set(column(generated_df, "explanation")) == {"It fell. Take care."}


def test_generator_is_called_once_per_high_risk_day(spark, tmp_path):
    call_log = tmp_path / "calls"

    def stub_generator(prompt):
        with call_log.open("a") as log:
            log.write("call\n")
        # Stub responses: valid text, whitespace, None, and a KeyError for the unmapped value.
        return {"40.0": "Fine.", "41.0": " \n", "42.0": None}[
            re.search(r"4\d\.0", prompt)[0]
        ]

    signals = [(0.5, -3.0, vix) for vix in (40, 41, 42, 43)] + [(0.0, -1.0, 10)]
    schema = "sentiment double, market_return double, vix double"
    scored_df = detect_anomalies(make_df(spark, schema, signals))
    rows = collect_records(
        explain_days(scored_df, stub_generator).filter("explanation != ''")
    )
    assert column(rows, "origin") == [
        "generated",
        "fallback",
        "fallback",
        "fallback",
        "fixed",
    ]
    expected_texts = ["Fine.", *[HIGH_RISK_FALLBACK] * 3, MEDIUM_RISK_TEXT]
    assert column(rows, "explanation") == expected_texts
    assert len(call_log.read_text().splitlines()) == 4


@pytest.mark.parametrize(
    "query", [explanations.explain_anomalies, explanations.narrate_anomalies]
)
def test_generator_calls_are_distributed_across_partitions(spark, folder, query):
    explained_df = query(spark, folder, lambda _: str(TaskContext.get().partitionId()))
    assert (
        len(set(column(explained_df.filter("origin = 'generated'"), "explanation")))
        == 4
    )


def test_uses_fixed_or_fallback_text_without_generator(spark, folder):
    explained_df = explanations.explain_anomalies(spark, folder)
    assert set(column(explained_df, "origin")) == {"fixed", "fallback"}


def test_narration_includes_crash_probability(spark, folder):
    always_crash_model = train_crash_model(
        gold_rows(spark, folder).filter("did_crash = 1")
    )
    for generator in (None, str.strip):
        narrated_df = explanations.narrate_anomalies(
            spark, folder, generator, always_crash_model
        )
        assert all("100.0%" in text for text in column(narrated_df, "explanation"))
