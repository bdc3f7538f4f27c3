"""Pairwise comparison within hash buckets, using bounded-size tiles to handle bucket skew.

A tile is either one block of members compared with itself (a diagonal tile) or two blocks compared
with each other. Pairs are generated inside a task, which emits only the comparison results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    when,
    xxhash64,
)

from crosscurrent.llm.arrays import segment_ids, batch_slices, concat_ranges
from crosscurrent.llm.frames import Columns, Materializer, map_batches
from crosscurrent.llm.joins import broadcast_or_salted_join

_ALONE, _LEFT, _RIGHT = range(3)
_PAIRS_PER_BATCH = 2**15


class Tiles(NamedTuple):
    """A record batch of complete tiles, with the row offset of each tile."""

    rows: pa.RecordBatch
    offsets: np.ndarray

    def _middles(self) -> np.ndarray:
        """Return the start of each tile's right block, which is the tile's start if diagonal."""
        is_left = self.rows["side"].to_numpy() == _LEFT
        return self.offsets[:-1] + np.add.reduceat(
            is_left, self.offsets[:-1], dtype=np.int64
        )

    def blocks(self) -> Iterator[tuple[slice, slice]]:
        """Yield each tile's left and right row slices, which are equal for a diagonal tile."""
        sides = self.rows["side"].to_numpy()
        for (start, end), right_start in zip(pairwise(self.offsets), self._middles()):
            yield slice(start, end if sides[start] == _ALONE else right_start), slice(
                right_start, end
            )

    def pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the row indices of all candidate pairs in each tile, in bounded-size batches."""
        row_idx = np.arange(len(self.rows))
        tile_idx = segment_ids(self.offsets)
        sides = self.rows["side"]
        right_starts = np.where(
            sides.to_numpy() == _ALONE, row_idx + 1, self._middles()[tile_idx]
        )
        pair_counts = np.where(
            sides.to_numpy() == _RIGHT, 0, self.offsets[tile_idx + 1] - right_starts
        )
        for batch in batch_slices(pair_counts, _PAIRS_PER_BATCH):
            yield np.repeat(row_idx[batch], pair_counts[batch]), concat_ranges(
                right_starts[batch], pair_counts[batch]
            )


def drop_singleton_buckets(members: DataFrame, materializer: Materializer) -> DataFrame:
    """Keep rows whose ``bucket`` has multiple members, adding the count as ``bucket_size``."""
    bucket_sizes = members.groupBy("bucket").agg(count("*").alias("bucket_size"))
    shared_buckets = materializer(bucket_sizes.filter("bucket_size > 1"))
    return broadcast_or_salted_join(
        members, shared_buckets, "bucket", spread_by="member", size=col("bucket_size")
    )


def _assign_block(num_blocks: Column) -> Column:
    return pmod(xxhash64("member", "bucket"), num_blocks)


def sample_tiles(members: DataFrame, block_rows: int) -> DataFrame:
    """Split each ``bucket`` of ``bucket_size`` members into diagonal tiles, at linear cost.

    In buckets larger than ``block_rows``, each ``member`` is only compared with a random sample.
    """
    block = _assign_block(ceil(col("bucket_size") / block_rows))
    return members.withColumns({"tile": xxhash64("bucket", block), "side": lit(_ALONE)})


def build_all_pair_tiles(
    members: DataFrame, block_rows: int, materializer: Materializer
) -> DataFrame:
    """Build tiles covering each pair in a ``bucket`` once; pairs within a ``team`` may be skipped.

    ``team`` identifies a group whose members need not be compared with each other. In an oversized
    bucket, the largest group gets dedicated blocks that are only paired with the remaining blocks.
    This avoids comparing a large group of duplicates with itself.
    """
    bucket_stats = materializer(
        members.groupBy("bucket", "team")
        .count()
        .groupBy("bucket")
        .agg(
            max_by("team", "count").alias("main_team"),
            F.max("count").alias("insiders"),
            (F.sum("count") - F.max("count")).alias("outsiders"),
        )
        .filter("outsiders > 0")
    )
    bucket_size = col("insiders") + col("outsiders")
    is_oversized = bucket_size > block_rows
    num_regular_blocks = ceil(col("outsiders") / block_rows)
    num_dedicated_blocks = when(
        is_oversized, ceil(col("insiders") / block_rows)
    ).otherwise(0)
    in_dedicated_block = is_oversized & (col("team") == col("main_team"))
    block = when(
        in_dedicated_block, num_regular_blocks + _assign_block(num_dedicated_blocks)
    )
    block = block.otherwise(_assign_block(num_regular_blocks))
    num_paired_blocks = num_regular_blocks + when(in_dedicated_block, 0).otherwise(
        num_dedicated_blocks
    )

    own_block = col("own_block")
    other_block = col("other_block")
    return (
        broadcast_or_salted_join(
            members, bucket_stats, "bucket", spread_by="member", size=bucket_size
        )
        .withColumn("own_block", block)
        .withColumn("other_block", explode(sequence(lit(0), num_paired_blocks - 1)))
        .select(
            *members.columns,
            xxhash64(
                "bucket",
                least(own_block, other_block),
                greatest(own_block, other_block),
            ).alias("tile"),
            when(own_block < other_block, _LEFT)
            .when(own_block > other_block, _RIGHT)
            .otherwise(_ALONE)
            .alias("side"),
        )
    )


def _iter_complete_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[Tiles]:
    """Regroup sorted batches, buffering each batch's last tile until it is known to be complete."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        tile_ids = buffer["tile"].to_numpy()
        offsets = np.append(0, np.flatnonzero(tile_ids[1:] != tile_ids[:-1]) + 1)
        if offsets[-1]:
            yield Tiles(buffer[: offsets[-1]], offsets)
            buffer = buffer[offsets[-1] :]
    if buffer:
        yield Tiles(buffer, np.array([0, len(buffer)]))


def map_tiles(
    tiled_df: DataFrame, compare: Callable[[Tiles], Iterable[Columns]], schema: str
) -> DataFrame:
    """Repartition by tile and apply ``compare`` to each batch of complete tiles."""

    def compare_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for tiles in _iter_complete_tiles(batches):
            yield from compare(tiles)

    partitioned_df = tiled_df.repartition("tile").sortWithinPartitions(
        "tile", "side", "member"
    )
    return map_batches(partitioned_df, compare_tiles, schema)
