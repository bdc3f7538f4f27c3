"""Schemas and readers for the landing tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader

from crosscurrent import files
from crosscurrent.sources.loose_files import ZipFolder

READINGS_TYPE = (
    "struct<news: struct<sentiment: double>,"
    " market: struct<return_pct: double, close_price: double>,"
    " vix: struct<reading: double>>"
)
DATA_SOURCES_TYPE = "struct<sentiment: string, market: string, vix: string>"

# Timestamps are stored as timezone-naive UTC; reading them as ``timestamp`` gives the same instants.
SCHEMAS = {
    "instruments": "series_id bigint, symbol string, vix_code string",
    "articles": """article_id bigint, series_id bigint, published bigint, source_host string,
        themes string, tone_list string""",
    "price_bars": """bar_id bigint, series_id bigint, bar_date date, open_price double,
        high_price double, low_price double, close_price double, volume bigint""",
    "vix_payloads": "payload_id bigint, series_id bigint, fetched_at timestamp, json_text string",
    "polls": """poll_id bigint, series_id bigint, polled_at timestamp, manifest_text string,
        chart_json string, vix_json string""",
    "news_archives": """archive_url string, feed_name string, snapshot_at timestamp,
        zip_bytes binary""",
    "tick_records": f"tick_id bigint, series_id bigint, tick_at timestamp, sources {READINGS_TYPE}",
    "daily_signals": f"""series_id bigint, metric_date string, recorded_at string,
        sentiment decimal(12,4), market_return decimal(12,4), vix decimal(8,2), backfilled boolean,
        metric_id string, data_sources {DATA_SOURCES_TYPE}, data_source string""",
    "history_files": "file_id bigint, series_id bigint, file_name string, csv_text string",
    "holdout_scores": """score_id bigint, model_run string, series_id bigint, score_date date,
        did_crash int, probability double""",
}

# Tables that store whole documents per row, which cost far more to parse than to shuffle.
_DOCUMENT_TABLES = ("vix_payloads", "polls", "news_archives", "history_files")

# Typical size of a Parquet row group, the smallest unit a task can read.
_ROW_GROUP_BYTES = 128 * 2**20


def repartition_if_needed(df: DataFrame, path: str) -> DataFrame:
    """Repartition ``df`` if its source file or directory ``path`` has too few splits for all cores.

    Shuffles only when both the file count and the estimated row group count are below the core
    count, so at most one row group per core is shuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    num_files, num_bytes = files.get_file_count_and_size(df.sparkSession, path)
    return (
        df.repartition(cores)
        if 0 < max(num_files, num_bytes / _ROW_GROUP_BYTES) < cores
        else df
    )


@dataclass(frozen=True)
class Sources:
    """A landing directory with one ``<table>.parquet`` file or subdirectory per input table.

    ``elsewhere`` overrides the paths of tables stored outside the directory. If ``zips`` is set,
    news archives are read from those ZIP files instead of their Parquet table.
    """

    spark: SparkSession
    folder: str
    elsewhere: Mapping[str, str] = field(default_factory=dict)
    zips: ZipFolder | None = None

    def path(self, table: str) -> str:
        """Return the storage path of ``table``."""
        if self._is_zipped(table):
            return self.zips.path
        return self.elsewhere.get(table, f"{self.folder}/{table}.parquet")

    def scan(self, table: str) -> DataFrame:
        """Read all current rows of ``table`` without repartitioning."""
        return self._load(table, self.spark.read, self.path(table))

    def read(self, table: str) -> DataFrame:
        """Scan ``table``, repartitioning document tables as needed for parallel parsing."""
        return self._spread(table, self.scan(table))

    def stream(self, table: str, files_per_batch: int | None = None) -> DataFrame:
        """Read ``table`` as a stream, in file arrival order."""
        reader = self.spark.readStream
        path = self.path(table)
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if files.is_file(self.spark, path):
            # The file stream source needs a directory or glob, so match a single file with a glob.
            path = f"{path[:-1]}[{path[-1]}]"
        return self._spread(table, self._load(table, reader, path))

    def _is_zipped(self, table: str) -> bool:
        return table == "news_archives" and self.zips is not None

    def _load(
        self, table: str, reader: DataFrameReader | DataStreamReader, path: str
    ) -> DataFrame:
        if self._is_zipped(table):
            return self.zips.load(self.spark, reader)
        return reader.schema(SCHEMAS[table]).parquet(path)

    def _spread(self, table: str, df: DataFrame) -> DataFrame:
        return (
            repartition_if_needed(df, self.path(table))
            if table in _DOCUMENT_TABLES
            else df
        )
