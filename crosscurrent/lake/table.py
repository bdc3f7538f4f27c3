"""Keyed writes to plain Parquet or JSON directories, partitioned by day or month.

A keyed write can be retried or interrupted without losing or duplicating rows, and modifies only
the partitions its rows belong to. A table supports one writer at a time and requires a file system
with atomic directory renames.
"""

from __future__ import annotations

import posixpath
import secrets
from collections.abc import Callable, Mapping
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass, field
from datetime import date
from typing import Literal

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, lit, struct, when
from pyspark.sql.types import StructType

from crosscurrent import files
from crosscurrent.functions.frames import shuffle_join
from crosscurrent.lake.partitions import Grain, PartitionIndex, partition_start
from crosscurrent.session import staged

ConflictResolver = Callable[[Mapping[str, Column], Column], Column]
"""Maps a stored row's columns and an incoming struct to the row to write; null keeps the stored row."""

_FORMAT_OPTIONS = {
    "parquet": {"compression": "snappy"},
    "json": {
        "ignoreNullFields": "false",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
        "timeZone": "UTC",
    },
}

# Internal directories and staging markers. The leading underscore makes other readers skip them.
_STAGING_DIR = "_drafts"
_RETIRED_DIR = "_retired"
_WRITER_MARKER = "_writer"
_EMPTY = "_EMPTY"
_READY = "_READY"
_PUBLISHED = "_PUBLISHED"


@dataclass(frozen=True)
class Table:
    """A file-based table with one row per ``key``, partitioned by the day or month of ``metric_date``.

    Input rows must be unique on the key. Extra columns are ignored, and missing ones are stored as
    null. Unless the table is empty, keyed writes evaluate their input twice, first to find the
    affected partitions. All writes return the number of rows inserted or replaced.
    """

    spark: SparkSession
    folder: str
    schema: str
    key: tuple[str, ...]
    grain: Grain
    format: Literal["parquet", "json"] = "parquet"
    _own_files: dict[str, list[str]] = field(
        default_factory=dict, init=False, compare=False
    )

    def partitions(self) -> PartitionIndex:
        """Return the current partitions, including fully staged ones that are not yet published."""
        return PartitionIndex.under(
            self.spark, [self.folder, *self._waiting_drafts()], self.grain
        )

    def read(self) -> DataFrame:
        """Read all rows, or return an empty DataFrame if nothing has been written."""
        partitions = self.partitions()
        if not partitions.paths and files.exists(self.spark, self.folder):
            return self._load(self.folder)
        return self._rows_in(partitions)

    def read_days(self, first: date = date.min, last: date = date.max) -> DataFrame:
        """Read the rows from ``first`` through ``last`` without listing files in other partitions."""
        df = self._rows_in(self.partitions().between(first, last))
        return df.filter(
            col("metric_date").between(first.isoformat(), last.isoformat())
        )

    def read_near(self, df: DataFrame) -> DataFrame:
        """Read the stored partitions that the rows of ``df`` map to."""
        return self._rows_in(self.partitions().touched_by(df))

    def missing(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose key is not in the table."""
        partitions = self.partitions().touched_by(df)
        return self._without(df, self._rows_in(partitions)) if partitions.paths else df

    def computed_once(self, df: DataFrame) -> AbstractContextManager[DataFrame]:
        """Stage an expensive ``df`` for a keyed write, unless the table is empty and reads it only once."""
        return staged(df) if self.partitions().paths else nullcontext(df)

    def append(self, df: DataFrame, *, bulk: bool = False) -> int:
        """Append rows whose keys are known to be new. Use ``bulk`` when they span many days."""
        return self._write(
            self._marked(df), self.folder, self._settle().grain, bulk=bulk
        )

    def insert_missing(self, df: DataFrame, *, bulk: bool = False) -> int:
        """Insert rows with new keys, leaving stored rows unchanged."""
        return self.append(self.missing(df), bulk=bulk)

    def merge(
        self, df: DataFrame, resolver: ConflictResolver, *, bulk: bool = False
    ) -> int:
        """Upsert ``df``, inserting new keys and resolving key conflicts with ``resolver``.

        The changed rows are computed first, reading only the stored columns that ``resolver`` needs.
        Only their partitions are written, and by appending unless a stored row must be replaced.
        """
        partitions = self._settle().touched_by(df)
        if not partitions.paths:
            return self.append(df, bulk=bulk)

        col_names = StructType.fromDDL(self.schema).names
        stored_cols = {name: col(f"stored_{name}") for name in col_names}
        stored_df = self._rows_in(partitions).toDF(
            *(f"stored_{name}" for name in col_names)
        )
        join_condition = [col(name).eqNullSafe(stored_cols[name]) for name in self.key]
        is_matched = stored_cols["metric_date"].isNotNull()
        incoming = struct(*col_names)
        resolved_row = when(is_matched, resolver(stored_cols, incoming)).otherwise(
            incoming
        )
        merged_df = shuffle_join(self._conformed(df), stored_df, join_condition, "left")
        merged_df = merged_df.select(
            resolved_row.alias("row"), is_matched.alias("replaces")
        )
        with staged(
            merged_df.filter(isnotnull("row")).select("row.*", "replaces")
        ) as changes_df:
            (has_updates,) = changes_df.agg(F.max("replaces")).first()
            if has_updates is None:
                return 0
            return (
                self.replace(changes_df, bulk=bulk)
                if has_updates
                else self.append(changes_df, bulk=bulk)
            )

    def replace(
        self, df: DataFrame, keys: DataFrame | None = None, *, bulk: bool = False
    ) -> int:
        """Write ``df`` in place of the stored rows matching its keys, or the superset ``keys`` if given."""
        keys = df if keys is None else keys
        partitions = self._settle().touched_by(keys)
        if not partitions.paths:
            return self.append(df, bulk=bulk)
        unchanged_df = self._marked(
            self._without(self._rows_in(partitions), keys), is_new=False
        )
        return self._rewrite(
            unchanged_df.unionByName(self._marked(df)), partitions, bulk
        )

    def overwrite(self, df: DataFrame, grain: Grain | None = None) -> int:
        """Overwrite the table with ``df``, partitioned by ``grain`` or else unpartitioned with no shuffle."""
        flagged_df = self._marked(df)
        return self._write(flagged_df, self.folder, grain, mode="overwrite", bulk=True)

    def claim(self, writer: str) -> None:
        """Register ``writer`` as the table's permanent owner, and raise if another writer owns it."""
        path = f"{self.folder}/{_WRITER_MARKER}"
        if other_writers := set(files.list_names(self.spark, path)) - {writer}:
            raise ValueError(
                f"{self.folder} belongs to the writer {other_writers.pop()}, not to {writer}"
            )
        files.touch(self.spark, f"{path}/{writer}")

    def _rewrite(self, df: DataFrame, partitions: PartitionIndex, bulk: bool) -> int:
        """Overwrite ``partitions`` with ``df``, creating new partitions as needed.

        Rows are written once to a staging directory, whose partitions are then moved into place.
        Once staging is complete, readers prefer the partitions still in that directory over the
        table's, and the next writer finishes an interrupted publish.
        """
        staging_dir = files.TempDirectory(
            self.spark, f"{self.folder}/{_STAGING_DIR}", "draft"
        )
        try:
            rows_written = self._write(
                df, staging_dir.path, partitions.grain, bulk=bulk
            )
        except Exception:
            staging_dir.remove()
            raise
        staged_partitions = PartitionIndex.under(
            self.spark, [staging_dir.path], partitions.grain
        )
        for empty_partition in partitions.paths.keys() - staged_partitions.paths.keys():
            files.touch(
                self.spark,
                f"{staging_dir.path}/{partitions.grain}={empty_partition}/{_EMPTY}",
            )
        files.touch(self.spark, f"{staging_dir.path}/{_READY}")
        self._publish(staging_dir.path)
        staging_dir.remove()
        return rows_written

    def _publish(self, staging_dir: str) -> None:
        """Swap each staged partition into the table. Safe to retry after a failure at any point.

        A replaced partition is removed with the staging directory only if this instance wrote it.
        Other files are never deleted: they are moved to ``_retired`` for their owner to expire.
        """
        retired_dir = f"{self.folder}/{_RETIRED_DIR}/{posixpath.basename(staging_dir)}"
        for staged_path in PartitionIndex.under(
            self.spark, [staging_dir], self.grain
        ).paths.values():
            name = posixpath.basename(staged_path)
            target_path = f"{self.folder}/{name}"
            if files.exists(self.spark, target_path):
                is_owned = files.list_names(
                    self.spark, target_path
                ) == self._own_files.get(name)
                backup_dir = (
                    f"{staging_dir}/{_RETIRED_DIR}" if is_owned else retired_dir
                )
                files.move(self.spark, target_path, f"{backup_dir}/{name}")
            self._own_files[name] = files.list_names(self.spark, staged_path)
            files.move(self.spark, staged_path, target_path)

    def _settle(self) -> PartitionIndex:
        """Publish any pending writes from an interrupted run, then return the partitions."""
        for staging_dir in self._waiting_drafts():
            self._publish(staging_dir)
            self._own_files.clear()
            retired_dir = f"{self.folder}/{_RETIRED_DIR}/finished-{posixpath.basename(staging_dir)}"
            files.move(self.spark, staging_dir, retired_dir)
        return PartitionIndex.under(self.spark, [self.folder], self.grain)

    def _waiting_drafts(self) -> list[str]:
        def is_pending(staging_dir: str) -> bool:
            names = files.list_names(self.spark, staging_dir)
            return _READY in names and _PUBLISHED not in names

        staging_root = f"{self.folder}/{_STAGING_DIR}"
        staging_dirs = (
            f"{staging_root}/{name}"
            for name in files.list_names(self.spark, staging_root)
        )
        return list(filter(is_pending, staging_dirs))

    def _write(
        self,
        df: DataFrame,
        path: str,
        grain: Grain | None,
        *,
        mode: str = "append",
        bulk: bool = False,
    ) -> int:
        """Write ``df`` to a few evenly sized files and return the number of rows flagged ``is_new``.

        Both shuffle strategies spread a skewed day over many tasks. Rebalancing is size-based and
        would give one task hundreds of small partitions, so a ``bulk`` load uses range partitioning.
        """
        if grain is not None:
            with_partition_df = df.withColumn(grain, partition_start(grain))
            if bulk and grain == "day":
                parallelism = self.spark.sparkContext.defaultParallelism
                df = with_partition_df.repartitionByRange(parallelism, grain, *self.key)
            else:
                df = with_partition_df.hint("rebalance", grain)
        observation = Observation()
        observed_df = df.observe(observation, count_if("is_new").alias("written")).drop(
            "is_new"
        )
        self._writer(observed_df, mode).save(path, partitionBy=grain)
        return observation.get["written"]

    def _writer(self, df: DataFrame, mode: str) -> DataFrameWriter:
        # Use a random attempt id so that the job does not also commit files left by a killed job.
        return (
            df.write.format(self.format)
            .mode(mode)
            .options(**_FORMAT_OPTIONS[self.format], partitionOverwriteMode="static")
            .option("mapreduce.job.application.attempt.id", secrets.randbits(31))
        )

    def _rows_in(self, partitions: PartitionIndex) -> DataFrame:
        return self._load(*partitions.paths.values())

    def _load(self, *paths: str) -> DataFrame:
        if not paths:
            return self._conformed(self.spark.range(0).limit(0).select())
        return self.spark.read.load(
            [*paths], self.format, self.schema, **_FORMAT_OPTIONS[self.format]
        )

    def _conformed(self, df: DataFrame) -> DataFrame:
        return df.to(StructType.fromDDL(self.schema))

    def _marked(self, df: DataFrame, is_new: bool = True) -> DataFrame:
        return self._conformed(df).withColumn("is_new", lit(is_new))

    def _without(self, df: DataFrame, other_df: DataFrame) -> DataFrame:
        keys = other_df.select(*(col(name).alias(f"other_{name}") for name in self.key))
        join_condition = [
            col(name).eqNullSafe(col(f"other_{name}")) for name in self.key
        ]
        return shuffle_join(df, keys, join_condition, "left_anti")
