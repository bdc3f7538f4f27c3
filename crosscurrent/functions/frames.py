"""DataFrame helpers shared across operators."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, max_by, pmod, sequence, struct


def union_all(*frames: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda acc, frame: acc.unionByName(frame, allowMissingColumns=True), frames
    )


def latest_per_key(
    frame: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, according to the ``order`` columns.

    Partial aggregation reduces each partition before the shuffle, so hot keys do not cause
    data skew.
    """
    value_struct = struct(*(name for name in frame.columns if name not in keys))
    latest_rows = frame.groupBy(*keys).agg(
        max_by(value_struct, struct(*order)).alias("winner")
    )
    return latest_rows.select(*keys, "winner.*")


def salted_left_join(
    left: DataFrame, right: DataFrame, key: str, num_salts: int = 64
) -> DataFrame:
    """Left join on ``key``, using salting to handle skewed or null join keys in ``left``.

    Left rows are assigned to ``num_salts`` buckets by row hash, so salts are deterministic across
    task retries. ``right`` is replicated once per salt and should therefore be narrow.
    """
    salted_left = left.withColumn("_salt", pmod(F.hash(*left.columns), lit(num_salts)))
    replicated_right = right.withColumn(
        "_salt", explode(sequence(lit(0), lit(num_salts - 1)))
    )
    return salted_left.join(replicated_right, [key, "_salt"], "left").drop("_salt")


def require_columns(frame: DataFrame, required_columns: Iterable[str]) -> None:
    """Raise a ``ValueError`` listing any required columns missing from ``frame``."""
    present = set(frame.columns)
    missing = [name for name in required_columns if name not in present]
    if missing:
        raise ValueError(f"Missing columns: {', '.join(missing)}")


def shuffle_join(
    left: DataFrame, right: DataFrame, on: list[Column], how: str
) -> DataFrame:
    """Sort-merge join two growing tables so that neither is broadcast through the driver.

    Spark chooses broadcast joins by file size, and sorted keys compress so well that millions can
    fit under the broadcast threshold. A sort-merge join can also spill to disk, unlike a hash table.
    """
    return left.join(right.hint("merge"), on, how)
