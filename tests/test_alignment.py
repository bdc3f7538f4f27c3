"""Tests for as-of joins across holidays, trading halts and lookback boundaries."""

from __future__ import annotations

from datetime import date

import pytest

from crosscurrent.operators import alignment
from crosscurrent.period import Period
from tests.support import make_df, collect_by_key


def day(month_day: str) -> date:
    return date.fromisoformat(f"2024-{month_day}")


@pytest.fixture(scope="module")
def aligned(spark):
    def make_feed_df(schema, values):
        rows = [(1, day(month_day), value) for month_day, value in values.items()]
        return make_df(spark, f"series_id bigint, {schema}", rows)

    closes = {
        "01-11": 100,
        "01-12": 102,
        "01-16": 99.96,
        "01-30": 104.958,
        "02-14": 110,
    }
    instruments = make_df(spark, "series_id bigint", [[1], [2]])
    signals = alignment.align_signals(
        alignment.weekday_calendar(instruments, Period(day("01-08"), day("02-18"))),
        make_feed_df(
            "metric_date date, sentiment double",
            {"01-11": -0.4, "01-12": 0.0, "01-14": 3.0},
        ),
        make_feed_df("bar_date date, close_price double", closes),
        make_feed_df("obs_date date, vix double", {"01-11": 21.5, "02-04": 30.0}),
    )
    return collect_by_key(signals, "series_id", "metric_date")


def test_calendar_covers_all_weekdays_per_instrument(aligned):
    assert len(aligned) == 2 * 30
    assert all(metric_date.weekday() < 5 for _, metric_date in aligned)


@pytest.mark.parametrize(
    ("when", "market_return", "missing"),
    [
        pytest.param("01-11", 0.0, False, id="no earlier close"),
        pytest.param("01-12", 2.0, False, id="ordinary day"),
        pytest.param("01-15", 0.0, False, id="holiday"),
        pytest.param("01-16", -2.0, False, id="after the holiday"),
        pytest.param("01-23", 0.0, False, id="close seven days old"),
        pytest.param("01-24", 0.0, True, id="close eight days old"),
        pytest.param("01-30", 5.0, False, id="previous close fourteen days old"),
        pytest.param("02-14", 0.0, False, id="previous close fifteen days old"),
    ],
)
def test_market_return_and_price_missing_flag(aligned, when, market_return, missing):
    row = aligned[1, day(when)]
    assert (row["market_return"], row["price_missing"]) == (market_return, missing)


def test_vix_is_forward_filled_for_one_week_and_never_backward_filled(aligned):
    days = ("01-10", "01-11", "01-18", "01-19", "02-05")
    assert [aligned[1, day(month_day)]["vix"] for month_day in days] == [
        20.0,
        21.5,
        21.5,
        20.0,
        30.0,
    ]


def test_sentiment_is_not_forward_filled_and_zero_is_not_missing(aligned):
    rows = [aligned[1, day(month_day)] for month_day in ("01-11", "01-12", "01-15")]
    actual = [(row["sentiment"], row["sentiment_missing"]) for row in rows]
    assert actual == [(-0.4, False), (0.0, False), (0.0, True)]


def test_values_do_not_leak_across_series(aligned):
    empty_series_values = {
        tuple(row.values())[2:]
        for (series_id, _), row in aligned.items()
        if series_id == 2
    }
    assert empty_series_values == {(0.0, 0.0, 20.0, 0.0, True, True, True)}
