"""Shared Spark session and source table fixtures for all tests."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from crosscurrent.lake import Lake
from crosscurrent.plans.statements import SqlStatements
from crosscurrent.session import local_session
from crosscurrent.sources.tables import Sources
from tests import brute_force, odd_rows
from tests.support import connect_duckdb, collect_records


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Create a non-UTC Spark session so every test also checks time zone independence."""
    session = local_session(
        4,
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def folder(samples: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of the smallest sample tables, with edge-case rows added to each."""
    landing_dir = tmp_path_factory.mktemp("landed")
    odd_rows.add_to(samples / "sf0.001", landing_dir)
    return str(landing_dir)


@pytest.fixture(scope="session")
def sources(spark: SparkSession, folder: str) -> Sources:
    return Sources(spark, folder)


@pytest.fixture(scope="session")
def expected(folder: str) -> Callable[[str], pa.Table]:
    """Return a function that runs a named SQL statement in DuckDB on the tables in ``folder``."""
    connection = connect_duckdb(folder)
    statements = SqlStatements.load()
    return lambda name: connection.sql(statements.standalone(name)).to_arrow_table()


@pytest.fixture
def lake(spark: SparkSession, tmp_path: Path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"), grain="month")


@pytest.fixture(scope="session")
def archives(folder: str) -> list[dict]:
    """Return the rows of the ``news_archives`` table."""
    return collect_records(pq.read_table(f"{folder}/news_archives.parquet"))


@pytest.fixture(scope="session")
def scored_polls(folder: str) -> list[dict]:
    """Return every poll with its signals and verdict, computed without Spark."""
    return brute_force.scored_polls(folder)
