"""Helpers for building test inputs and comparing results."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crosscurrent.sources.tables import SCHEMAS

Rows = DataFrame | pa.Table | list[dict[str, Any]]


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence[Any]]
) -> DataFrame:
    """Create a DataFrame from a DDL schema and ``rows``. Naive timestamps are treated as UTC."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def evaluate_column(
    spark: SparkSession, data_type: str, inputs: Iterable[Any], expr: Column
) -> list[Any]:
    """Evaluate ``expr`` for each input value, supplied as column ``x``."""
    result_df = make_df(spark, f"x {data_type}", [[value] for value in inputs]).select(
        expr.alias("y")
    )
    return column(result_df, "y")


def collect_records(rows: Rows) -> list[dict[str, Any]]:
    """Collect rows as dictionaries, converting timestamp columns to naive UTC."""
    if isinstance(rows, list):
        return rows
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    fields = [
        (
            field.with_type(pa.timestamp("us"))
            if pa.types.is_timestamp(field.type)
            else field
        )
        for field in table.schema
    ]
    return table.cast(pa.schema(fields)).to_pylist()


def column(rows: Rows, name: str) -> list[Any]:
    """Collect the values of one column in row order."""
    return [row[name] for row in collect_records(rows)]


def collect_by_key(rows: Rows, *key: str) -> dict[Any, dict[str, Any]]:
    """Collect rows into a dictionary indexed by the ``key`` columns, asserting uniqueness."""
    records = collect_records(rows)
    by_key = {
        row[key[0]] if len(key) == 1 else tuple(row[k] for k in key): row
        for row in records
    }
    assert len(by_key) == len(records), f"{key} is not unique"
    return by_key


def only(rows: Rows, *columns: str) -> list[dict[str, Any]]:
    """Collect rows as dictionaries containing only the given columns."""
    return [{name: row[name] for name in columns} for row in collect_records(rows)]


def assert_same_rows(actual: Rows, expected: Rows) -> None:
    """Assert that rows and column order match, ignoring row order and float rounding error."""

    def sort_key(row: dict[str, Any]) -> list[str]:
        return [
            f"{v + 0.0:.6e}" if isinstance(v, float) else str(v) for v in row.values()
        ]

    def values_match(left: Any, right: Any) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-12)
        return left == right

    actual_rows, expected_rows = (
        sorted(collect_records(rows), key=sort_key) for rows in (actual, expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, not {len(expected_rows)}"
    for left, right in zip(actual_rows, expected_rows):
        assert list(left) == list(right), f"columns {list(left)}, not {list(right)}"
        assert all(
            map(values_match, left.values(), right.values())
        ), f"{left} is not {right}"


def connect_duckdb(source_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each source table."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.read_parquet(f"{source_dir}/{table}.parquet").create_view(table)
    return connection


def write_landing_file(table: pa.Table, landing_dir: Path) -> None:
    """Atomically add ``table`` to ``landing_dir`` as its most recently modified Parquet file."""
    landing_dir.mkdir(exist_ok=True)
    file_index = len(list(landing_dir.iterdir()))
    staging_path = landing_dir / "_incoming"
    pq.write_table(table, staging_path)
    os.utime(staging_path, (0, 1_700_000_000 + file_index))
    staging_path.rename(landing_dir / f"delivery-{file_index}.parquet")


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
