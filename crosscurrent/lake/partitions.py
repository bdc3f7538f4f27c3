"""Discovery and pruning of a table's daily or monthly partitions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from datetime import date
from typing import Literal, get_args

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, trunc

from crosscurrent import files

Grain = Literal["day", "month"]
GRAINS: tuple[Grain, ...] = get_args(Grain)


def partition_start(grain: Grain) -> Column:
    """Return the start date of the partition containing a row's ``metric_date``."""
    return col("metric_date") if grain == "day" else trunc("metric_date", grain)


@dataclass(frozen=True)
class PartitionIndex:
    """Partition paths keyed by start date. The size is bounded at one entry per day or month."""

    grain: Grain
    paths: Mapping[date, str]

    @classmethod
    def under(
        cls, spark: SparkSession, directories: Iterable[str], grain: Grain
    ) -> PartitionIndex:
        """Discover the partitions in ``directories``, with later directories taking precedence.

        ``grain`` only applies if none are found: a table keeps the grain it was first written with.
        """
        paths = {}
        for directory in directories:
            for name in files.list_names(spark, directory):
                prefix, _, start = name.partition("=")
                if prefix in GRAINS:
                    grain = prefix
                    paths[date.fromisoformat(start)] = f"{directory}/{name}"
        return cls(grain, paths)

    def between(self, start_date: date, end_date: date) -> PartitionIndex:
        """Return the partitions that overlap ``start_date`` through ``end_date``, inclusive."""
        lower_bound = start_date if self.grain == "day" else start_date.replace(day=1)
        return self._only(lambda start: lower_bound <= start <= end_date)

    def touched_by(self, df: DataFrame) -> PartitionIndex:
        """Return the partitions that rows of ``df`` map to. Evaluates ``df`` unless the index is empty."""
        if not self.paths:
            return self
        start_rows = df.select(partition_start(self.grain)).distinct().collect()
        affected_starts = {start for (start,) in start_rows}
        return self._only(lambda start: start in affected_starts)

    def _only(self, predicate: Callable[[date], bool]) -> PartitionIndex:
        return PartitionIndex(
            self.grain,
            {start: path for start, path in self.paths.items() if predicate(start)},
        )
