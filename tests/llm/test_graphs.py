"""Test connected components and all-pairs tiling on multi-partition inputs."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql.functions import col, greatest, least, lit, when

from crosscurrent.llm.components import connected_components
from crosscurrent.llm.frames import work_tables
from crosscurrent.llm.tiles import build_all_pair_tiles, map_tiles
from tests.llm.corpus import reference_connected_components
from tests.support import make_df

MEMBERS_SCHEMA = "bucket bigint, member bigint, team bigint"


def test_connected_components_on_chains_stars_and_random_edges(spark, scattered):
    rng = random.Random(1)
    edges = [
        *itertools.pairwise(range(-200, 0)),
        *itertools.pairwise(rng.sample(range(300), 300)),
        *((2000, leaf) for leaf in range(1000, 1900)),
        *((rng.randrange(3000, 3500), rng.randrange(3000, 3500)) for _ in range(260)),
    ]
    with work_tables() as materialize:
        edges_df = materialize(make_df(spark, "a bigint, b bigint", edges))
        actual = connected_components(edges_df, materialize).collect()
    assert sorted(actual) == sorted(
        reference_connected_components(itertools.chain(*edges), edges).items()
    )


def test_tiles_emit_each_cross_group_pair_once(spark, scattered):
    members = [
        *((1, n, 0 if n % 3 else n) for n in range(90)),
        *((2, n, n // 2) for n in range(5)),
        *((3, n, 0) for n in range(30)),
    ]

    def emit_pairs(tiles):
        for a, b in tiles.pairs():
            left = tiles.rows.take(a)
            right = tiles.rows.take(b)
            is_cross_group = left["team"].to_numpy() != right["team"].to_numpy()
            yield {
                "bucket": left["bucket"],
                "a": left["member"],
                "b": right["member"],
                "apart": is_cross_group,
            }

    with work_tables() as materialize:
        tiled_df = build_all_pair_tiles(
            make_df(spark, MEMBERS_SCHEMA, members), 8, materialize
        )
        actual = map_tiles(
            tiled_df, emit_pairs, "bucket bigint, a bigint, b bigint, apart boolean"
        )
        actual = (
            actual.filter("apart")
            .select("bucket", least("a", "b"), greatest("a", "b"))
            .collect()
        )
    pairs = itertools.combinations(members, 2)
    assert sorted(actual) == [
        (a[0], a[1], b[1]) for a, b in pairs if a[0] == b[0] and a[2] != b[2]
    ]


@pytest.mark.parametrize("outsiders", [0, 10])
def test_tiling_large_group_has_linear_cost(spark, outsiders):
    group_id = when(col("id") < outsiders, col("id")).otherwise(-1)
    members_df = (
        spark.range(100_000)
        .select(lit(1), "id", group_id)
        .toDF("bucket", "member", "team")
    )
    with work_tables() as materialize:
        tile_sizes = [
            size
            for _, size in build_all_pair_tiles(members_df, 500, materialize)
            .groupBy("tile")
            .count()
            .collect()
        ]
    assert sum(tile_sizes) <= (103_000 if outsiders else 0)
    assert max(tile_sizes, default=0) < 650
