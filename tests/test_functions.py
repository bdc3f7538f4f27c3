"""Test parsing, rounding and formatting functions against plain Python equivalents."""

from __future__ import annotations

import math
import random
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from crosscurrent.functions import dates, numbers, text
from crosscurrent.functions.frames import latest_per_key, require_columns
from crosscurrent.period import Period
from tests import brute_force, odd_rows
from tests.support import evaluate_column, make_df, collect_records


def make_rounding_edge_cases(places: int) -> list[float]:
    rng = random.Random(places)
    integers = [*range(-300, 300), *(rng.randrange(10**11) for _ in range(2000))]
    ties = [(number + 0.5) / 10**places for number in integers]
    near_ties = [
        math.nextafter(tie, direction)
        for tie in ties
        for direction in (-math.inf, math.inf)
    ]
    return [*ties, *near_ties, 0.0, 1e300, -1e-300, 2.0**60]


@pytest.mark.parametrize("places", [1, 2, 4])
def test_round_exact_matches_python(spark, places):
    values = make_rounding_edge_cases(places)
    rounded = evaluate_column(
        spark, "double", values, numbers.round_exact(col("x"), places)
    )
    assert rounded == [round(value, places) for value in values]


def test_rounding_normalizes_negative_zero(spark):
    for round_fn in (numbers.round_exact, numbers.round_quickly):
        rounded = evaluate_column(
            spark, "double", [-0.001, None], round_fn(col("x"), 2)
        )
        assert str(rounded) == "[0.0, None]"


def test_format_fixed_matches_python(spark):
    values = [value for value in make_rounding_edge_cases(2) if abs(value) < 1e12]
    formatted = evaluate_column(
        spark, "double", values, numbers.format_fixed(col("x"), 2)
    )
    assert formatted == [f"{value:.2f}" for value in values]


def test_format_round_trip_is_lossless(spark):
    values = [0.0, 0.1 + 0.2, -0.00005, 1.234e-7, 1e-30, 35.005, 1e22]
    formatted = evaluate_column(
        spark, "double", values, numbers.format_round_trip(col("x"))
    )
    assert list(map(float, formatted)) == values
    assert formatted[2] == "-0.00005"


def test_to_decimal_returns_null_on_overflow(spark):
    decimals = evaluate_column(
        spark, "double", [2.675, 1e9, None], numbers.to_decimal(col("x"), 8, 2)
    )
    assert decimals == [Decimal("2.67"), None, None]


def test_parse_number_accepts_only_finite_decimals(spark):
    parsed = evaluate_column(
        spark, "string", odd_rows.NUMBERS, numbers.parse_number(col("x"))
    )
    expected_values = map(brute_force.tone_of, odd_rows.NUMBERS)
    assert parsed == [
        None if value is None else float(value) for value in expected_values
    ]


def test_parse_packed_timestamp_returns_null_for_invalid_values(spark):
    def reference_parse(timestamp):
        try:
            digits = str(timestamp)
            return datetime(
                int(digits[:-10]), *(int(digits[-n:][:2]) for n in (10, 8, 6, 4, 2))
            )
        except ValueError:
            return None

    timestamps = [*odd_rows.TIMESTAMPS, 20230229000000, 19000229000000, 20000229000000]
    parsed = evaluate_column(
        spark, "bigint", timestamps, dates.parse_packed_timestamp(col("x"))
    )
    assert parsed == list(map(reference_parse, timestamps))


def test_date_extraction_and_timestamp_formatting_use_utc(spark):
    timestamps = [datetime(2024, 3, 10, 2, 30), datetime(1969, 12, 31, 23, 59, 59, 500)]
    assert evaluate_column(spark, "timestamp", timestamps, dates.utc_date("x")) == [
        ts.date() for ts in timestamps
    ]
    formatted = evaluate_column(
        spark, "timestamp", timestamps, dates.format_iso_timestamp("x")
    )
    assert formatted == [f"{ts.isoformat()}+00:00" for ts in timestamps]


def test_parse_json_requires_one_complete_document(spark):
    # Every document except the first is intentionally invalid.
    documents = [
        ' {"a":1}\n',
        '{"a":1',
        '{"a":1}x',
        '{"a":1}{"a":2}',
        '[{"a":1}]',
        "{'a':1}",
        "",
    ]
    parsed = evaluate_column(
        spark, "string", documents, text.parse_json("x", "struct<a: int>")["a"]
    )
    assert parsed == [1, None, None, None, None, None, None]


def test_latest_per_key_returns_entire_row_including_nulls(spark):
    df = make_df(
        spark,
        "id int, at int, note string",
        [(1, 1, "old"), (1, 2, None), (2, 1, "one")],
    )
    assert sorted(
        collect_records(latest_per_key(df, ["id"], ["at"])), key=lambda row: row["id"]
    ) == [
        {"id": 1, "at": 2, "note": None},
        {"id": 2, "at": 1, "note": "one"},
    ]


def test_require_columns_reports_missing_columns(spark):
    with pytest.raises(ValueError, match="sentiment, vix"):
        require_columns(spark.range(1), ["sentiment", "id", "vix"])


def test_period_bounds_lookback_and_validation():
    year = Period.trailing(date(2024, 12, 31))
    assert year.start == date(2024, 1, 1)
    assert year.with_lookback(10).month_starts()[:2] == [
        date(2023, 12, 1),
        date(2024, 1, 1),
    ]
    with pytest.raises(ValueError):
        Period(year.end, year.start)
