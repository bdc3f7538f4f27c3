"""Test reading standalone files in place of the landing tables."""

from __future__ import annotations

from datetime import datetime

from crosscurrent.operators.sentiment import snapshot_sentiment
from crosscurrent.sources.history import HISTORY_COLUMNS, read_history_csv
from crosscurrent.sources.loose_files import read_history_files, read_news_archives
from tests.odd_rows import article_line, make_zip
from tests.support import collect_by_key, collect_records


def test_csv_series_id_is_parsed_from_partition_path(spark, tmp_path):
    for name, vix in (
        ("history.csv", 18.5),
        ("series_id=-7/part.csv", 21.5),
        ("notes.txt", 99),
    ):
        path = tmp_path / name
        path.parent.mkdir(exist_ok=True)
        path.write_text(
            f"{','.join(HISTORY_COLUMNS)}\n2024-01-02,0.1,1.2,{vix},450,False\n"
        )
    rows = collect_by_key(
        read_history_csv(read_history_files(spark, str(tmp_path), series_id=3)),
        "file_id",
    )
    assert {row["series_id"]: row["vix"] for row in rows.values()} == {
        3: 18.5,
        -7: 21.5,
    }


def test_zip_snapshot_timestamp_is_parsed_from_filename(spark, tmp_path):
    for name in ("20240213011500.gkg.csv.zip", "backup.zip"):
        (tmp_path / name).write_bytes(make_zip(article_line("TAX", "-1.25")))
    archives_df = read_news_archives(
        spark, str(tmp_path), "desk", "http://desk.example/"
    )
    assert collect_records(snapshot_sentiment(archives_df)) == [
        {
            "archive_url": "http://desk.example/20240213011500.gkg.csv.zip",
            "feed_name": "desk",
            "snapshot_at": datetime(2024, 2, 13, 1, 15),
            "readable": True,
            "article_count": 1,
            "sentiment": -1.25,
        }
    ]
