"""Test joins on skewed keys with adaptive query execution and automatic broadcasts disabled."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import col, expr, spark_partition_id

from crosscurrent.llm import joins
from crosscurrent.llm.joins import broadcast_or_salted_join, salted_join
from tests.support import make_df, settings

GROUPS_SCHEMA = "key bigint, size bigint, name string"
NO_AQE_OR_BROADCAST_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "16",
}


@pytest.fixture
def rows(spark, monkeypatch):
    """Build 6,000 rows split evenly between the hot key -1, null keys and unique keys."""
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 20)
    join_key = expr("CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id END").alias("key")
    with settings(spark, NO_AQE_OR_BROADCAST_CONF):
        yield spark.range(6000).select("id", join_key)


@pytest.fixture
def groups(spark):
    group_rows = [
        (-1, 2000, "hot"),
        (-1, 2000, "hot too"),
        (4, 1, "rare"),
        (5, 0, "unused"),
    ]
    return make_df(spark, GROUPS_SCHEMA, [*group_rows, (None, 2000, "none")])


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("knows_sizes", [True, False])
def test_salted_join_matches_unsalted_join(rows, groups, how, knows_sizes):
    size_col = col("size") if knows_sizes else None
    salted_df = salted_join(rows, groups, "key", how, spread_by="id", size=size_col)
    unsalted_df = rows.join(groups, "key", how)
    assert salted_df.columns == unsalted_df.columns
    assert Counter(salted_df.collect()) == Counter(unsalted_df.collect())


def test_salting_distributes_hot_and_null_keys_across_partitions(rows, groups):
    def get_max_partition_size(df):
        return max(
            count for _, count in df.groupBy(spark_partition_id()).count().collect()
        )

    assert get_max_partition_size(rows.join(groups, "key", "left")) >= 4000
    assert (
        get_max_partition_size(salted_join(rows, groups, "key", "left", spread_by="id"))
        < 900
    )


@pytest.mark.parametrize(
    ("row_bytes", "shuffled"), [(64, False), (joins.BROADCAST_BYTES, True)]
)
def test_broadcasts_only_below_size_threshold(
    rows, groups, capsys, row_bytes, shuffled
):
    broadcast_or_salted_join(
        rows, groups, "key", spread_by="id", row_bytes=row_bytes
    ).explain()
    assert ("SortMergeJoin" in capsys.readouterr().out) == shuffled


def test_salted_join_handles_empty_inputs(rows, groups):
    assert salted_join(rows.limit(0), groups, "key", spread_by="id").count() == 0
    assert (
        salted_join(rows, groups.limit(0), "key", "left", spread_by="id").count()
        == 6000
    )
