"""Read directories of raw CSV and ZIP files into the schemas of their landing tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    substr,
    try_url_decode,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from crosscurrent import files
from crosscurrent.functions.dates import parse_packed_timestamp

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def read_history_files(
    spark: SparkSession, input_dir: str, series_id: int = 0
) -> DataFrame:
    """Read each CSV file under ``input_dir`` as a ``history_files`` row, keyed by its path hash.

    The series comes from the ``series_id=<n>`` partition directory and defaults to ``series_id``.
    """
    path = col("_metadata.file_path")
    path_series_id = regexp_extract(path, r"/series_id=(-?\d+)/", 1).try_cast("bigint")
    reader = spark.read.options(pathGlobFilter="*.csv", recursiveFileLookup=True)
    return reader.text(input_dir, wholetext=True).select(
        xxhash64(path).alias("file_id"),
        coalesce(path_series_id, lit(series_id)).alias("series_id"),
        path.alias("file_name"),
        col("value").alias("csv_text"),
    )


@dataclass(frozen=True)
class ZipFolder:
    """A directory of news archive files, read recursively from ``path``.

    An archive's URL is ``base_url`` plus its relative path, so a mirror of the feed hosts uses the
    base ``http://``. Characters not allowed in file names may be percent-encoded. The feed is
    ``feed_name``, falling back to the subdirectory. The snapshot time is the yyyymmddhhmmss prefix
    of the file name, falling back to the modification time. Files whose names do not match
    ``pattern`` are skipped.
    """

    path: str
    base_url: str = "http://"
    feed_name: str | None = None
    pattern: str = "*.zip"

    def load(
        self, spark: SparkSession, reader: DataFrameReader | DataStreamReader
    ) -> DataFrame:
        """Load the files as ``news_archives`` rows using a batch or streaming reader."""
        reader = reader.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
        zip_files = reader.load(
            self.path, pathGlobFilter=self.pattern, recursiveFileLookup=True
        )
        root = files.qualify_path(spark, self.path)
        path = _url_decode(col("_metadata.file_path"))
        relative_path = _url_decode(substr(path, lit(len(root) + 2)))
        subdir = regexp_replace(relative_path, "/?[^/]*$", "")
        packed_ts = regexp_extract("_metadata.file_name", r"\A\d{14}", 0).try_cast(
            "bigint"
        )
        modified_at = col("_metadata.file_modification_time")
        return zip_files.select(
            concat(lit(self.base_url), relative_path).alias("archive_url"),
            coalesce(lit(self.feed_name), subdir).alias("feed_name"),
            coalesce(parse_packed_timestamp(packed_ts), modified_at).alias(
                "snapshot_at"
            ),
            col("content").alias("zip_bytes"),
        )


def _url_decode(text: Column) -> Column:
    return coalesce(try_url_decode(replace(text, lit("+"), lit("%2B"))), text)


def read_news_archives(
    spark: SparkSession, path: str, feed_name: str, base_url: str
) -> DataFrame:
    """Read one feed's ``ZipFolder``, treating only timestamp-prefixed files as snapshots."""
    return ZipFolder(path, base_url, feed_name, f"{'[0-9]' * 14}*.zip").load(
        spark, spark.read
    )
