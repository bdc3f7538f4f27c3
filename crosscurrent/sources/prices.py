"""Price sources: daily bars for the backfill and chart responses for live polls."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    get,
    lit,
    max_by,
    size,
    to_json,
    try_element_at,
    try_variant_get,
    when,
)

from crosscurrent.functions.numbers import finite_or_null, percent_change, round_exact
from crosscurrent.functions.text import parse_json
from crosscurrent.period import Period
from crosscurrent.signals import NEUTRAL_DEFAULTS

LOOKBACK_DAYS = 10

_PRICES = ("open_price", "high_price", "low_price", "close_price")
_RESULT_TYPE = "struct<indicators: struct<quote: array<struct<close: array<double>>>>>"


def read_price_bars(bars: DataFrame, period: Period) -> DataFrame:
    """Return the latest bar per series and day for ``period`` plus a ten-day lookback.

    All values come from the latest bar; its nulls are not filled from earlier versions. Non-finite
    prices become null.
    """
    scan_period = period.with_lookback(LOOKBACK_DAYS)
    # ``bar_id`` is unique, so each ``max_by`` picks the same bar. Unused aggregates are pruned.
    return (
        bars.filter(col("bar_date").between(scan_period.start, scan_period.end))
        .groupBy("series_id", "bar_date")
        .agg(
            *(
                finite_or_null(max_by(price, "bar_id")).alias(price)
                for price in _PRICES
            ),
            max_by("volume", "bar_id").alias("volume"),
        )
    )


def parse_chart_json(chart: Column | str) -> Column:
    """Extract the first quote's non-null closes, oldest first; empty if the response is malformed.

    If the typed parse returns null, a slower fallback tolerates malformed later results and quotes.
    """

    def parse_first_result(data_type: str) -> Column:
        response = parse_json(
            chart, f"struct<chart: struct<result: array<{data_type}>>>"
        )
        return get(response["chart"]["result"], 0)

    typed_closes = get(parse_first_result(_RESULT_TYPE)["indicators"]["quote"], 0)[
        "close"
    ]
    variant_closes = try_variant_get(
        parse_first_result("variant"), "$.indicators.quote[0].close", "variant"
    )
    fallback_closes = parse_json(to_json(variant_closes), "array<double>")
    return array_compact(coalesce(typed_closes, fallback_closes, array()))


def latest_return(polls: DataFrame) -> DataFrame:
    """Add the latest close and the return between the last two closes in ``chart_json``.

    With fewer than two closes or a previous close of zero, both are 0.0 and ``price_missing`` is true.
    """
    last_close, prev_close = (
        try_element_at("closes", lit(index)) for index in (-1, -2)
    )
    is_missing = col("market_return").isNull()

    def round_or_default(name: str) -> Column:
        return when(is_missing, NEUTRAL_DEFAULTS[name]).otherwise(
            round_exact(col(name), 2)
        )

    return (
        polls.withColumn("closes", parse_chart_json("chart_json"))
        .withColumns(
            {
                "close_count": size("closes"),
                "market_return": percent_change(prev_close, last_close),
                "close_price": last_close,
            }
        )
        .withColumns(
            {
                "market_return": round_or_default("market_return"),
                "close_price": round_or_default("close_price"),
                "price_missing": is_missing,
            }
        )
        .drop("closes")
    )
