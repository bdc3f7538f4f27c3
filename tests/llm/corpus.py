"""Synthetic test documents and naive reference implementations of the corpus operators."""

from __future__ import annotations

import random
import string
from collections.abc import Hashable, Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    """a b bucket chances component_id count digest gaps grade ids kept matches measured
    member n_tokens original path payload row score seen spans team toxic values
    vector whole""".split()
)

# Use many small partitions and disable broadcasts so that groups are actually split up.
MULTI_PARTITION_CONF = {
    "spark.sql.shuffle.partitions": "7",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
}


def words(seed: Hashable, count: int) -> list[str]:
    """Generate random words so that different seeds share no word sequences."""
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))
        for _ in range(count)
    ]


def prose(seed: Hashable, count: int) -> str:
    return " ".join(words(seed, count))


def replace_random_words(text: str, seed: Hashable, count: int) -> str:
    """Return ``text`` with ``count`` randomly chosen words replaced."""
    tokens = text.split()
    positions = random.Random(str(seed)).sample(range(len(tokens)), count)
    for position, word in zip(positions, words(("edit", seed), count)):
        tokens[position] = word
    return " ".join(tokens)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def documents(spark: SparkSession, rows: Iterable[Sequence] | Mapping) -> DataFrame:
    """Build a DataFrame of ``doc_id`` and ``text``, with extra columns to expose name collisions."""
    rows = rows.items() if isinstance(rows, Mapping) else rows
    return with_conflicting_columns(make_df(spark, "doc_id bigint, text string", rows))


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def run_duckdb_query(data_dir: Path, table: str, query: str) -> pa.Table:
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    return connection.sql(query).to_arrow_table()
