"""Parse exported history CSV files, stored one per row, using each file's own header."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_position,
    array_remove,
    call_function,
    coalesce,
    col,
    concat,
    lit,
    posexplode,
    regexp_extract,
    regexp_replace,
    size,
    split,
    struct,
    substring_index,
    trim,
    when,
)

from crosscurrent.functions.dates import parse_iso_date
from crosscurrent.functions.numbers import parse_number

# Required history file columns, in export order.
HISTORY_COLUMNS = (
    "date",
    "sentiment",
    "market_return",
    "vix",
    "close_price",
    "did_crash",
)
HISTORY_KEY = ("file_id", "line_no", "series_id", "metric_date")

_NUMERIC_COLUMNS = ("sentiment", "market_return", "vix", "close_price")

# Skips an optional byte-order mark and leading empty lines, then captures the header in group 1.
_FIRST_LINE_PATTERN = r"(?s)\A\x{FEFF}?+(?:\r?\n)*+(.*?)(?:\r?\n|\z)"
_LABEL_PATTERN = r"(?i)\A(?:true|false|1|0)\z"


def _csv_text() -> Column:
    return coalesce("csv_text", lit(""))


def _header() -> Column:
    return split(regexp_extract(_csv_text(), _FIRST_LINE_PATTERN, 1), ",")


def _data_lines() -> Column:
    return array_remove(
        split(regexp_replace(_csv_text(), _FIRST_LINE_PATTERN, ""), r"\r?\n"), ""
    )


def _missing_columns() -> Column:
    return array_except(lit(list(HISTORY_COLUMNS)), _header())


def _extract_field(line: Column, position: Column) -> Column:
    """Return the trimmed field at 1-based ``position``; empty if absent. Faster than ``split``."""
    comma = lit(",")
    prefix = call_function("substring_index", concat(line, comma), comma, position)
    return trim(substring_index(prefix, ",", -1))


def _parse_label(value: Column) -> Column:
    return when(value.rlike(_LABEL_PATTERN), value.try_cast("boolean"))


def validate_history_files(history_files: DataFrame) -> DataFrame:
    """Validate each file's header and report its missing columns and data line count."""
    return history_files.withColumn("missing", _missing_columns()).select(
        "file_id",
        "file_name",
        (size("missing") == 0).alias("is_valid"),
        array_join("missing", ",").alias("missing_columns"),
        size(_data_lines()).cast("bigint").alias("data_lines"),
    )


def read_history_csv(history_files: DataFrame) -> DataFrame:
    """Parse valid files into typed rows, dropping invalid dates and nulling other malformed fields.

    ``line_no`` counts a file's non-empty lines after the header. Spark's CSV reader is unsuitable
    because it applies one column order to all files and does not provide line numbers.
    """
    indices = (
        array_position("header", name).cast("int").alias(name)
        for name in HISTORY_COLUMNS
    )
    lines = (
        history_files.filter(size(_missing_columns()) == 0)
        .withColumn("header", _header())
        .withColumn("places", struct(*indices))
        .select(
            "file_id",
            "series_id",
            "places",
            posexplode(_data_lines()).alias("at", "line"),
        )
    )

    def get_field(name: str) -> Column:
        return _extract_field(col("line"), col("places")[name])

    return lines.select(
        "file_id",
        (col("at") + 1).alias("line_no"),
        "series_id",
        parse_iso_date(get_field("date")).alias("metric_date"),
        *(parse_number(get_field(name)).alias(name) for name in _NUMERIC_COLUMNS),
        _parse_label(get_field("did_crash")).alias("did_crash"),
    ).filter(col("metric_date").isNotNull())
