"""Writes web pages to dictionary-compressed WARC archives, and reads them back."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    make_valid_utf8,
    nullif,
    sha2,
    when,
    xxhash64,
)

from crosscurrent import files
from crosscurrent.functions.frames import require_columns
from crosscurrent.llm.frames import Columns, map_batches, text_slices
from crosscurrent.llm.joins import broadcast_or_salted_join, salted_join
from crosscurrent.llm.warc_format import (
    CompressionConfig,
    WarcRecord,
    format_record,
    pack_archives,
    unpack_archive,
)
from crosscurrent.session import materialize, staged

SUFFIX = ".warc.zst"
RECORD_COLUMNS = """page_id bigint, url string, record_id string, record_type string,
    refers_to_record string, declared_digest string, payload binary, archive string,
    offset bigint, stored_bytes bigint"""

_BATCH_BYTES = 4 * 2**20
_HEADER_BYTES = 512
_MAX_CONCURRENT_RENAMES = 32


def _rename_archive_files(spark: SparkSession, directory: str) -> None:
    """Replace the text writer's hard-coded ``.txt`` suffix with the archive suffix."""

    def rename(name: str) -> None:
        files.move(
            spark,
            f"{directory}/{name}",
            f"{directory}/{name.removesuffix('.txt')}{SUFFIX}",
        )

    part_files = [
        name for name in files.list_names(spark, directory) if name.endswith(".txt")
    ]
    with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
        list(pool.map(rename, part_files))


def write_warc(
    pages: DataFrame,
    directory: str,
    fetched_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    compression: CompressionConfig = CompressionConfig(),
) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to a new ``directory``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the smallest page id gets the
    response record and the others get revisit records. Rows that tie for that id are all responses,
    and a row with a null id is never a revisit target. A null html becomes an empty payload and a
    null url becomes ``about:blank``. Pages are never split, regardless of size. Other columns are
    ignored, and empty input writes no records.

    Output goes through Spark's own writer, so it works on any supported storage, and failed or
    retried tasks leave no partial or duplicate files.
    """
    require_columns(pages, ["page_id", "url", "html"])
    date = (
        (fetched_at or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = coalesce("html", lit("")).cast("binary")
    hashed_pages = pages.select(
        col("page_id").cast("bigint"),
        make_valid_utf8("url").alias("url"),
        payload.alias("payload"),
        sha2(payload, 256).alias("digest"),
    )

    def format_records(batches: Iterable[pa.RecordBatch]) -> Iterator[bytes]:
        for batch in batches:
            for chunk in text_slices(batch["payload"]):
                yield from (
                    format_record(**row, date=date) for row in batch[chunk].to_pylist()
                )

    def write_archives(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for archive in pack_archives(format_records(batches), compression):
            # The text writer emits the bytes unchanged and restores the archive's final line feed.
            yield {"archive": [archive[:-1]]}

    # Short payloads are not deduplicated. Per-page join keys avoid skew from the many empty ones.
    is_dedup_candidate = length("payload") >= min_revisit_bytes
    page_key = xxhash64("page_id", "url").cast("string")
    hashed_pages = hashed_pages.withColumn(
        "shared", when(is_dedup_candidate, col("digest")).otherwise(page_key)
    )
    duplicate_groups = (
        hashed_pages.filter(is_dedup_candidate)
        .groupBy("shared")
        .agg(F.min("page_id").alias("original"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    with staged(duplicate_groups) as originals:
        copy_count = col("copies")
        joined = broadcast_or_salted_join(
            hashed_pages,
            originals,
            "shared",
            "left",
            spread_by="page_id",
            size=copy_count,
            row_bytes=192,
        )
        joined = joined.withColumn("original", nullif("original", "page_id"))
        joined = joined.drop("shared", "copies")
        archives = map_batches(joined, write_archives, "archive binary")
        as_text = archives.select(col("archive").cast("string"))
        as_text.write.option("maxRecordsPerFile", 1).text(
            directory, compression="none", lineSep="\n"
        )
    _rename_archive_files(pages.sparkSession, directory)


def _record_to_row(record: WarcRecord, path: str) -> dict:
    fields = record.fields
    return {
        "page_id": int(fields["Page-ID"]) if "Page-ID" in fields else None,
        "url": fields.get("WARC-Target-URI"),
        "record_id": fields["WARC-Record-ID"],
        "record_type": fields["WARC-Type"],
        "refers_to_record": fields.get("WARC-Refers-To"),
        "declared_digest": fields.get("WARC-Payload-Digest"),
        "payload": record.payload,
        "archive": path,
        "offset": record.offset,
        "stored_bytes": record.stored_bytes,
    }


def _read_archives(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
    rows = (
        _record_to_row(record, path.as_py())
        for batch in batches
        for path, content in zip(batch["path"], batch["content"])
        for record in unpack_archive(content.as_py())
    )
    for first_row in rows:
        buffer, buffered_bytes = [first_row], len(first_row["payload"])
        while buffered_bytes < _BATCH_BYTES and (row := next(rows, None)):
            buffer.append(row)
            buffered_bytes += len(row["payload"]) + _HEADER_BYTES
        yield {name: [row[name] for row in buffer] for name in first_row}


def read_warc(spark: SparkSession, directory: str) -> DataFrame:
    """Read every record of the archives in ``directory``, with the ``RECORD_COLUMNS`` schema.

    Revisit records have an empty payload. A corrupt archive fails the job to avoid silent data loss.
    """
    archives = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{SUFFIX}")
        .load(directory)
    )
    return map_batches(
        archives.select("path", "content"), _read_archives, RECORD_COLUMNS
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Fill each revisit's ``columns`` from its response, and add that page's id as ``refers_to``.

    These are null if the response is missing. ``records`` is scanned four times, so write it to
    storage first.
    """
    is_revisit = col("record_type") == "revisit"
    responses = records.filter(~is_revisit)
    targets = responses.select(
        col("record_id").alias("refers_to_record"),
        col("page_id").alias("refers_to"),
        *columns,
    )
    targets = materialize(targets.dropDuplicates(["refers_to_record"]))
    revisits = records.filter(is_revisit).drop(*columns)
    revisits = salted_join(
        revisits, targets, "refers_to_record", "left", spread_by="record_id"
    )
    return responses.unionByName(revisits, allowMissingColumns=True)
