"""Tests for WARC round trips and file format compatibility with other readers."""

from __future__ import annotations

import struct
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard
from pyspark.errors import AnalysisException

from crosscurrent.llm import queries
from crosscurrent.llm.statements import PAGE_RECORDS_SQL
from crosscurrent.llm.warc import read_warc, resolve_revisits, write_warc
from crosscurrent.llm.warc_format import (
    CompressionConfig,
    format_record,
    pack_archives,
    unpack_archive,
)
from tests.llm.corpus import prose, run_duckdb_query, with_conflicting_columns
from tests.support import (
    assert_same_rows,
    column,
    make_df,
    collect_by_key,
    collect_records,
)

PAGES_SCHEMA = "page_id bigint, url string, html string"


def make_page(seed):
    boilerplate = (
        f"<html><head><title>Shop</title></head><body><nav>{prose('menu', 80)}</nav>"
    )
    return f"{boilerplate}<p>{prose(seed, 20)}</p></body></html>"


def test_round_trip_matches_reference_sql(spark, samples, tmp_path, scattered):
    pages = pq.read_table(samples / "sf0.001/pages.parquet")
    bodies = [
        None,
        None,
        "",
        "x" * 99,
        "x" * 99,
        "é" * 50,
        "é" * 50,
        *[make_page(1)] * 40,
    ]
    extra_rows = [
        {"page_id": 900 - n, "url": None, "html": html} for n, html in enumerate(bodies)
    ]
    combined = pa.concat_tables([pages, pa.Table.from_pylist(extra_rows, pages.schema)])
    pq.write_table(combined, tmp_path / "pages.parquet")
    expected = run_duckdb_query(tmp_path, "pages", PAGE_RECORDS_SQL)
    assert column(expected, "record_type").count("revisit") == 40
    assert_same_rows(queries.warc_round_trip(spark, str(tmp_path)), expected)


def test_each_record_is_one_zstd_frame_using_header_dictionary(spark, tmp_path):
    rows = [(n, f"http://shop.example/{n}", make_page(n)) for n in range(400)]
    output_dir = tmp_path / "archives"
    warc_date = datetime(2024, 5, 1, tzinfo=UTC)
    config = CompressionConfig(archive_bytes=40_000)
    write_warc(
        make_df(spark, PAGES_SCHEMA, rows).coalesce(1),
        str(output_dir),
        warc_date,
        compression=config,
    )
    assert len(list(output_dir.glob("*.warc.zst"))) > 2

    index = collect_by_key(read_warc(spark, str(output_dir)), "page_id")
    bytes_without_dict = 0
    assert len(index) == len(rows)
    for page_id, url, html in rows:
        entry = index[page_id]
        archive = Path(entry["archive"].removeprefix("file:")).read_bytes()
        magic, dict_size = struct.unpack_from("<II", archive)
        dictionary = zstandard.ZstdCompressionDict(archive[8 : 8 + dict_size])
        frame = archive[entry["offset"] :][: entry["stored_bytes"]]
        assert magic == 0x184D2A5D
        assert (
            zstandard.get_frame_parameters(frame).dict_id == dictionary.dict_id() != 0
        )
        record = zstandard.ZstdDecompressor(dictionary).decompress(frame).decode()
        assert record.startswith("WARC/1.1\r\nWARC-Type: response\r\n")
        assert (
            f"WARC-Date: 2024-05-01T00:00:00Z\r\nWARC-Target-URI: {url}\r\n" in record
        )
        assert record.endswith(f"\r\n\r\n{html}\r\n\r\n")
        bytes_without_dict += len(zstandard.compress(record.encode()))
    assert (
        sum(path.stat().st_size for path in output_dir.glob("*.warc.zst"))
        < 0.7 * bytes_without_dict
    )


def test_round_trip_handles_edge_cases(spark, tmp_path):
    large_body = prose(1, 500_000)
    warc_like_body = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00"
    rows = [
        (1, None, None),
        (2, "http://a.example/ü b\r\nWARC-Type: revisit", warc_like_body),
        (3, "http://a.example/", large_body),
        *[(4, "http://b.example/", make_page(1))] * 2,
        (5, "http://c.example/", make_page(1)),
        (None, "http://d.example/", make_page(1)),
        *[(None, "", make_page(2))] * 2,
    ]
    write_warc(
        with_conflicting_columns(make_df(spark, PAGES_SCHEMA, rows)),
        str(tmp_path / "odd"),
    )
    resolved_df = resolve_revisits(read_warc(spark, str(tmp_path / "odd")), "payload")
    expected = [
        {"page_id": page_id, "payload": (html or "").encode(), "refers_to": original_id}
        for (page_id, _, html), original_id in zip(
            rows, [*[None] * 5, 4, 4, None, None]
        )
    ]
    assert_same_rows(resolved_df.select("page_id", "payload", "refers_to"), expected)
    assert column(resolved_df.filter("page_id < 3").orderBy("page_id"), "url") == [
        "about:blank",
        "http://a.example/%C3%BC%20b%0D%0AWARC-Type:%20revisit",
    ]


def test_write_accepts_empty_input_and_rejects_existing_path(spark, tmp_path):
    write_warc(make_df(spark, PAGES_SCHEMA, []), str(tmp_path / "none"))
    assert collect_records(read_warc(spark, str(tmp_path / "none"))) == []
    with pytest.raises(AnalysisException, match="already exists"):
        write_warc(make_df(spark, PAGES_SCHEMA, []), str(tmp_path / "none"))


@pytest.mark.parametrize("count", [1, 2, 7, 8, 9])
def test_builds_dictionary_from_few_empty_records(count):
    records = [format_record(n, None, b"", "0", None, "") for n in range(count)]
    (archive,) = pack_archives(records, CompressionConfig())
    assert len(list(unpack_archive(archive))) == count


def test_unpack_rejects_truncated_and_corrupt_archives():
    records = [
        format_record(n, None, make_page(n).encode(), "0", None, "") for n in range(9)
    ]
    (archive,) = pack_archives(records, CompressionConfig())
    # Deliberately corrupt the archive: first by truncation, then by flipping a bit.
    with pytest.raises(ValueError, match="ends inside"):
        list(unpack_archive(archive[:-20]))
    with pytest.raises(zstandard.ZstdError):
        list(unpack_archive(archive[:-11] + bytes([archive[-11] ^ 1]) + archive[-10:]))
