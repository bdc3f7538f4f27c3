"""Parse volatility service responses, which contain JSON arrays of dated observations."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    datediff,
    get,
    isnotnull,
    max_by,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
)

from crosscurrent.functions.dates import parse_iso_date, utc_date
from crosscurrent.functions.numbers import parse_number
from crosscurrent.functions.text import parse_json, struct_of
from crosscurrent.signals import or_neutral

HISTORY_DAYS = 730
MAX_STALENESS_DAYS = 7
LATEST_OBSERVATION_COUNT = 10
MISSING_VALUE_MARKER = "."

_OBSERVATIONS_TYPE = "array<struct<date: string, value: string>>"


def _parse_observations(json_col: str) -> Column:
    """Parse a response's observations, with a slower fallback that tolerates non-object elements."""
    typed = parse_json(json_col, f"struct<observations: {_OBSERVATIONS_TYPE}>")[
        "observations"
    ]
    variants = parse_json(json_col, "struct<observations: array<variant>>")[
        "observations"
    ]
    return coalesce(typed, variants.try_cast(_OBSERVATIONS_TYPE))


def parse_observations(payloads: DataFrame, since: date) -> DataFrame:
    """Return the last valid reading, in fetch order, per series and day on or after ``since``."""
    elements = posexplode(_parse_observations("json_text")).alias("position", "element")
    raw_date = col("element.date")
    raw_value = col("element.value")
    # Invalid elements get a null rank. Filtering them instead would parse every element twice.
    rank = when(
        isnotnull("obs_date") & isnotnull("vix"), struct("payload_id", "position")
    )
    return (
        payloads.select("series_id", "payload_id", elements)
        .filter(raw_date >= since.isoformat())
        .withColumns(
            {"obs_date": parse_iso_date(raw_date), "vix": parse_number(raw_value)}
        )
        .groupBy("series_id", "obs_date")
        .agg(max_by("vix", rank).alias("vix"))
        .filter(isnotnull("vix"))
    )


def latest_vix(polls: DataFrame) -> DataFrame:
    """Add ``vix`` and ``obs_date`` from the latest reading in ``vix_json`` at most a week old.

    Selects the first of the ten latest observations that is not marked as missing. If there is
    none, or it is not numeric, ``vix`` gets the neutral default and ``vix_missing`` is true. Each
    response is searched within its own row to avoid a shuffle.
    """
    poll_date = utc_date("polled_at")

    def with_age(obs: Column, position: Column) -> Column:
        age = datediff(poll_date, parse_iso_date(obs["date"]))
        return struct_of(age=age, position=position, value=obs["value"])

    observations = transform(_parse_observations("vix_json"), with_age)
    recent = F.filter(observations, lambda obs: obs["age"] <= MAX_STALENESS_DAYS)
    latest = F.slice(sort_array(recent), 1, LATEST_OBSERVATION_COUNT)
    readings = F.filter(
        latest, lambda obs: ~obs["value"].eqNullSafe(MISSING_VALUE_MARKER)
    )
    has_vix = col("vix").isNotNull()
    return (
        polls.withColumn("chosen", get(readings, 0))
        .withColumn("vix", parse_number(col("chosen.value")))
        .withColumns(
            {
                "obs_date": when(has_vix, date_sub(poll_date, col("chosen.age"))),
                "vix": or_neutral("vix"),
                "vix_missing": ~has_vix,
            }
        )
        .drop("chosen")
    )
