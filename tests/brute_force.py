"""Brute-force reference implementations of logic that cannot be expressed in SQL."""

from __future__ import annotations

import io
import math
import re
import zipfile
import zlib
from collections.abc import Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa

from crosscurrent.plans.statements import SqlStatements
from crosscurrent.sources.articles import LIVE_TERMS
from tests.support import connect_duckdb, collect_records


def tone_of(tone_list: str) -> Fraction | None:
    """Parse the first entry of a tone list as an exact fraction; None if it is invalid."""
    text = tone_list.split(",")[0].strip(" ")
    if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text, re.ASCII):
        return Fraction(text) if math.isfinite(float(text)) else None
    return None


def article_lines(
    content: bytes | None,
) -> list[tuple[int, str, Fraction | None]] | None:
    """Return (line number, themes, tone) per complete line; None if the archive is unreadable."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content or b""))
        text = archive.read(archive.infolist()[0]).decode(errors="ignore")
    except (zipfile.BadZipFile, zlib.error, IndexError):
        return None
    rows = (line.split("\t") for line in re.split("\r\n|\r|\n", text))
    return [
        (n, row[6], tone_of(row[15])) for n, row in enumerate(rows, 1) if len(row) > 15
    ]


def economic_tones(content: bytes | None) -> list[Fraction]:
    """Return the valid tones of an archive's economic articles."""
    return [
        tone
        for _, themes, tone in article_lines(content) or []
        if tone is not None and any(term in themes for term in LIVE_TERMS)
    ]


def reference_sentiment(tones: Sequence[Fraction]) -> float:
    """Compute the exact mean tone, clamped to [-10, 10] and rounded to two decimal places."""
    return round(float(min(10, max(-10, sum(tones) / len(tones)))), 2) if tones else 0.0


def scored_polls(data_dir: str) -> list[dict]:
    """Compute each poll's signals, flags and anomaly result in SQL, processing archives in Python."""
    conn = connect_duckdb(data_dir)
    get_sql = SqlStatements.load().standalone
    archives = conn.sql("SELECT archive_url, zip_bytes FROM news_archives").fetchall()
    news = [
        {"archive_url": url, "tone": reference_sentiment(tones)}
        for url, content in archives
        if (tones := economic_tones(content))
    ]
    conn.register("news", pa.Table.from_pylist(news))
    query = f"""
        WITH signals AS (
            SELECT *, coalesce(tone, 0) AS sentiment, tone IS NULL AS sentiment_missing
            FROM (SELECT DISTINCT poll_id, series_id, polled_at FROM polls)
            JOIN ({get_sql("latest_return")}) USING (poll_id)
            JOIN ({get_sql("latest_vix")}) USING (poll_id)
            JOIN ({get_sql("latest_archive")}) USING (poll_id)
            LEFT JOIN news USING (archive_url)
        )
        SELECT * FROM ({get_sql("fixed_rule")})"""
    return collect_records(conn.sql(query).to_arrow_table())


def reference_auc(labels: Sequence[int], scores: Sequence[float]) -> float | None:
    """Compute ROC AUC by comparing every positive-negative pair."""
    is_crash = np.array(labels, dtype=bool)
    values = np.array(scores, dtype=float)
    score_diffs = np.subtract.outer(values[is_crash], values[~is_crash])
    return float((np.sign(score_diffs).mean() + 1) / 2) if score_diffs.size else None
