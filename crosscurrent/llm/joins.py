"""Size-aware, skew-tolerant joins against materialized tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from crosscurrent.session import materialize

BROADCAST_BYTES = 32 * 2**20
ROWS_PER_SALT = 20_000

# Each hot key takes 16 bytes. Any key excluded by this limit has under 1/65,536 of the rows.
_MAX_HOT_KEYS = 2**16


def _is_broadcastable(df: DataFrame, row_bytes: int) -> bool:
    return df.count() * row_bytes <= BROADCAST_BYTES


def with_join_hint(df: DataFrame, row_bytes: int = 64) -> DataFrame:
    """Count a materialized table and add a broadcast hint if it is small enough.

    ``row_bytes`` is an upper bound on the row size. Intended for joins on ids, as larger tables are
    shuffled. For skewed join keys, use ``broadcast_or_salted_join``.
    """
    return broadcast(df) if _is_broadcastable(df, row_bytes) else df


def _find_hot_keys(df: DataFrame, key: str, size: Column) -> DataFrame:
    """Return the hashes of the most frequent keys and the number of salts each needs."""
    num_salts = ceil(F.sum(size) / ROWS_PER_SALT).alias("_salts")
    hot_keys = (
        df.groupBy(xxhash64(key).alias("_hot_key")).agg(num_salts).filter("_salts > 1")
    )
    return materialize(
        hot_keys.orderBy(desc("_salts"), "_hot_key").limit(_MAX_HOT_KEYS)
    )


def salted_join(
    rows: DataFrame,
    groups: DataFrame,
    key: str,
    how: str = "inner",
    *,
    spread_by: str,
    size: Column | None = None,
) -> DataFrame:
    """Inner or left join on a skewed ``key``, which must have the same type on both sides.

    Rows with a hot key are salted by the hash of ``spread_by``, about ``ROWS_PER_SALT`` per salt,
    so task retries are deterministic. Only ``groups`` with hot keys are replicated across salts.

    ``size`` is an optional column of ``groups`` giving the number of ``rows`` with each key. If it
    is omitted, the rows are counted in a separate pass that treats null as a regular key.
    """
    hot_keys = (
        _find_hot_keys(rows, key, lit(1))
        if size is None
        else _find_hot_keys(groups, key, size)
    )
    num_salts = coalesce("_salts", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.join(broadcast(hot_keys), xxhash64(key) == col("_hot_key"), "left")
        return joined.select(*df.columns, salt.alias("_salt"))

    salted_rows = add_salt(rows, pmod(xxhash64(spread_by), num_salts))
    replicated_groups = add_salt(groups, explode(sequence(lit(0), num_salts - 1)))
    return salted_rows.join(replicated_groups, [key, "_salt"], how).drop("_salt")


def broadcast_or_salted_join(
    rows: DataFrame,
    groups: DataFrame,
    key: str,
    how: str = "inner",
    *,
    spread_by: str,
    size: Column | None = None,
    row_bytes: int = 64,
) -> DataFrame:
    """Use a broadcast join if the materialized ``groups`` table is small, else ``salted_join``."""
    if _is_broadcastable(groups, row_bytes):
        return rows.join(broadcast(groups), key, how)
    return salted_join(rows, groups, key, how, spread_by=spread_by, size=size)
