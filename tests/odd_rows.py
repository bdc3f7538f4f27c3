"""Edge-case rows for every source table. All data, including corrupt records, is synthetic."""

from __future__ import annotations

import io
import json
import math
import random
import zipfile
from collections.abc import Iterator
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import count, cycle, product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

BUSY = 9001
SILENT = 9002
BROKEN = -9003
UNLISTED = 9004
FIRST_ID = 10**12

NUMBERS = (
    *(
        "-1.5",
        "+0.5",
        " 2.675 ",
        "25e-3",
        ".5",
        "5.",
        "-0",
        "1E1",
        "99.999999",
        "-55",
        "0.125",
    ),
    *(
        "",
        " ",
        "NaN",
        "Infinity",
        "-inf",
        "1e999",
        "high",
        "1d",
        "0x10",
        "1_0",
        "\t1",
        "1\n",
        "١",
    ),
)
THEMES = (
    *(
        "ECON_RATES",
        "ECONOMY",
        "SECOND",
        "ECON",
        "SPORT;ECON",
        "ECON;ECON",
        "ECON\n",
        "ECONÉ",
    ),
    *(
        "FINANCE",
        "LIVESTOCK",
        "TAXI",
        "WB_1",
        "WBX",
        "GENERAL BUSINESS",
        "market",
        "",
        None,
    ),
)
TIMESTAMPS = (
    *(20240101000000, 20241231235959, 20231231235959, 20250101000000, 20240229121459),
    *(20240230120000, 20241301120000, 20240100120000, 20240305240000, 20240305126000),
    *(20240305120060, 20241231240000, 19691231234459, 20240305, 0, -5, 2**63 - 1, None),
)
INVALID_RESPONSES = (None, "", "null", "[]", "{}", "7", "<html>Bad gateway</html>")


def make_zip(*members: bytes) -> bytes:
    """Build a ZIP archive with members stored in descending filename order."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, content in zip("zyx", members):
            archive.writestr(name, content)
    return buffer.getvalue()


def article_line(themes: str, tone: str, num_fields: int = 27) -> bytes:
    """Build one tab-delimited news archive record."""
    fields = ['"'] * 27
    fields[6], fields[15] = themes, f"{tone},1,2"
    return "\t".join(fields[:num_fields]).encode()


def chart(closes: str) -> str:
    """Build a chart API response from a raw JSON fragment of closing prices."""
    return '{"chart":{"result":[{"indicators":{"quote":[{"close":' + closes + "}]}}]}}"


def observations(*pairs: tuple[object, object]) -> str:
    """Build a VIX API response from (date, value) pairs."""
    return json.dumps(
        {"observations": [{"date": day, "value": value} for day, value in pairs]}
    )


def _malformed_json_variants(body: str) -> list[str]:
    return [
        body[:-1],
        body[:-9],
        f"{body} x",
        body * 2,
        f"[{body}]",
        body.replace('"', "'"),
    ]


def _url(archive_id: int) -> str:
    return f"http://odd.example/{archive_id}.gkg.csv.zip"


def _instruments() -> Iterator[tuple]:
    for series_id in (BUSY, SILENT, BROKEN):
        yield series_id, f'Ö"{series_id}', ""


def _articles() -> Iterator[tuple]:
    ids = count(FIRST_ID)
    timestamps = (
        int(f"{date(2024, 4, 1) + timedelta(n):%Y%m%d}101500") for n in count()
    )
    for timestamp in TIMESTAMPS:
        yield next(ids), BUSY, timestamp, None, "STOCK", "-0.7,1"
    for themes in THEMES:
        yield next(ids), BUSY, next(timestamps), None, themes, "0.3"
    for tone in (*NUMBERS, None):
        yield next(ids), BUSY, next(timestamps), None, "MARKET", tone and f"{tone},3,4"
    rounding_cases = (
        ["0.1", "0.2", "-0.225"],
        ["2.67", "2.68"],
        ["-0.004"],
        ["0.0050001"],
    )
    for tones in (*rounding_cases, ["1"] * 100):
        timestamp = next(timestamps)
        yield from (
            (next(ids), BUSY, timestamp, None, "MARKET", tone) for tone in tones
        )
    yield from [(next(ids), BUSY, next(timestamps), None, "MARKET", "none")] * 120
    yield next(ids), BROKEN, 0, None, None, None
    yield next(ids), UNLISTED, 20240102000000, None, "MARKET", "1"


def _price_bars() -> Iterator[tuple]:
    closes = [
        (-11, 90.0),
        (-10, 95.0),
        (0, 100.0),
        (1, 0.0),
        (2, 5.0),
        (3, math.nan),
        (4, 7.0),
    ]
    closes += [
        (4, None),
        (5, math.inf),
        (8, 8.0),
        (8, 200.0),
        (9, 200.25),
        (23, 190.0),
        (38, -4.0),
    ]
    for bar_id, (offset, close) in enumerate(closes, FIRST_ID):
        yield bar_id, BUSY, date(2024, 1, 1) + timedelta(
            offset
        ), -math.inf, None, 0.0, close, None
    yield -1, BROKEN, date(2025, 1, 1), 1.0, 1.0, 1.0, 1.0, 1
    yield -2, UNLISTED, date(2024, 5, 1), 1.0, 1.0, 1.0, 1.0, 1


def _vix_payloads() -> Iterator[tuple]:
    invalid_dates = (
        "2024-02-30",
        "2024-1-05",
        "20240105",
        "2024-01-05T00:00",
        " 2024-01-05",
        None,
        7,
    )
    responses = [
        observations(
            *((f"2024-03-{n:02}", value) for n, value in enumerate(NUMBERS, 1))
        ),
        observations(*((day, "40") for day in invalid_dates), ("2024-06-01", 36.5)),
        observations(("2022-12-31", "30"), ("2023-01-01", "31"), ("2023-12-25", "32")),
        observations(("2024-05-01", "21"), ("2024-05-02", "22"), ("2024-05-02", "23")),
        observations(("2024-05-01", "26"), ("2024-05-02", "."), ("2030-01-01", "9")),
        '{"observations":[3,null,"x",[],{"date":"2024-07-01","value":"27"},{"date":"2024-07-09"}]}',
        '{"observations":[{"date":"2024-08-01","value":[1]},{"value":"28","date":"2024-08-02"}]}',
        '{"observations":{"date":"2024-09-02","value":"50"}}',
        *_malformed_json_variants(
            observations(("2024-10-01", "51"), ("2024-10-02", "52"))
        ),
    ]
    ids = count(FIRST_ID)
    fetched_at = datetime(2025, 1, 5)
    yield from ((next(ids), BUSY, fetched_at, response) for response in responses)
    yield from (
        (next(ids), BROKEN, fetched_at, response) for response in INVALID_RESPONSES
    )


def _news_archives() -> Iterator[tuple]:
    valid_line = article_line("TAX", "-1.25")
    contents = [
        make_zip(
            b"\n".join(article_line(t or "", "0.4") for t in THEMES),
            article_line("TAX", "9"),
        ),
        make_zip(b"\r\n".join(article_line("ECON", tone) for tone in NUMBERS)),
        make_zip(
            b"\r".join(
                [
                    valid_line,
                    b"",
                    valid_line,
                    *(article_line("", "2", n) for n in (15, 16)),
                ]
            )
        ),
        make_zip(
            valid_line.replace(b"TAX", b"T\xffA\xc3X\x0b\xe2\x80\xa8")
            + b"\r\xff\n"
            + valid_line
            + b"\n"
        ),
        make_zip(article_line("STOCK", "55")),
        make_zip(b""),
        make_zip(),
        make_zip(valid_line)[:-30],
        make_zip(valid_line).replace(b"-1.25", b"-1.26"),
        b"not a zip file",
        b"",
        None,
    ]
    for i, content in enumerate(contents):
        snapshot_at = datetime(2024, 2, 13, 22, 30) + timedelta(minutes=15 * i)
        yield _url(i), "odd", snapshot_at, content


def _polls() -> Iterator[tuple]:
    manifests = [
        f"1 a http://odd.example/links.zip\n2 b {_url(i)}\n" for i in range(13)
    ]
    manifests += [
        f"\r\n \t1\x0b\ta  {_url(1)} more\r\n3 c {_url(2)}",
        f"1 {_url(0)}\n{_url(0)} a b\n1 2 3 {_url(0)}\n1 2 {_url(3)}",
        f"1 a {_url(0).upper()}\n1 a gkgXcsvXzip",
        "",
        None,
    ]
    closes = ("[100,null,102,99.96,null]", "[100]", "[0,5]", "[5,0]", "[2,2.675]")
    closes += ("[]", "null", "7", '"[1,2]"')
    closes += (
        '[1,"2",3]',
        '[1,2,"NaN"]',
        "[1,true,3]",
        "[1,[2],3]",
        "[1,{},3]",
        "[1e2,99.999]",
    )
    chart_responses = [
        *map(chart, closes),
        *INVALID_RESPONSES,
        *_malformed_json_variants(chart("[1,2]")),
    ]
    chart_responses += [
        chart('[4,5]},{"close":["x"]'),
        chart("[6,5]").replace("}}]}}", "}},3]}}"),
    ]
    dates = [f"2024-02-{day:02}" for day in range(6, 18)]
    vix_responses = [
        observations((dates[6], "19"), (dates[7], v)) for v in (*NUMBERS, None, ".", 31)
    ]
    vix_responses += [observations(("2024-02-05", "44"))]
    vix_responses += [observations((dates[0], "45"), ("2024-02-31", "9"))]
    vix_responses += [
        observations((dates[1], "46"), *((day, ".") for day in dates[n:]))
        for n in (2, 3)
    ]
    vix_responses += [
        observations((dates[7], "."), (dates[7], "47"), (dates[7], "48")),
        *INVALID_RESPONSES,
    ]
    vix_responses += _malformed_json_variants(observations((dates[7], "49")))
    for i, payloads in enumerate(
        zip(cycle(manifests), cycle(chart_responses), vix_responses)
    ):
        polled_at = datetime(2024, 2, 13, 23, 59, 59) - timedelta(minutes=20 * (i // 2))
        yield from [(FIRST_ID + i, BUSY, polled_at, *payloads)] * (1 + i % 3)


def _tick_records() -> Iterator[tuple]:
    def make_readings(
        sentiment: float | None, return_pct: float | None, vix: float | None
    ) -> dict:
        market = {"return_pct": return_pct, "close_price": None}
        return {
            "news": {"sentiment": sentiment},
            "market": market,
            "vix": {"reading": vix},
        }

    combinations = product(
        (0.00005, -0.45, math.nan), (-0.51, 2.00015, None), (35.005, -math.inf)
    )
    sources = [
        None,
        {},
        {"news": {}},
        *(make_readings(*signals) for signals in combinations),
    ]
    timestamps = [datetime(2023, 3, day, 6) for day in (1, 2, 3, 4, 25)]
    timestamps += [
        datetime(2022, 12, 31, 23, 59, 59, 999_999),
        datetime(2024, 3, 10, 2, 30),
    ]
    for i, (tick_at, source) in enumerate(zip(cycle(timestamps), sources)):
        yield from [(FIRST_ID + i * 2**32, BUSY, tick_at, source)] * (1 + i % 2)


def _daily_signals() -> Iterator[tuple]:
    rng = random.Random(5)
    choices = (
        ("-0.06", "-0.0599", "-0.45", "-0.4501", "-0.001", "0.125", "-0.5", "1.675"),
        ("-0.5", "-0.5001", "0.5", "0.5001", "-1", "-2", "2", "-0.1", "-2.7", "-0.2"),
        ("20", "20.01", "21.25", "25", "25.01", "35", "35.01"),
    )
    clock_times = ("06:00:00", "06:00:00.000001", "00:00:00")
    live_times = {f"2023-03-0{day}": time for day, time in enumerate(clock_times, 2)}
    for offset in (*range(70), 200, 201):
        day = str(date(2023, 1, 1) + timedelta(offset))
        signals = [
            None if rng.random() < 0.06 else Decimal(rng.choice(c)) for c in choices
        ]
        recorded_at = f"{day}T{live_times.get(day, '12:00:00')}+00:00"
        metric_id = None if day in live_times else "daily"
        yield BUSY, day, recorded_at, *signals, day not in live_times, metric_id, None, None
    for day_of_month, (backfilled, metric_id) in enumerate(
        product((True, False), ("daily", None)), 2
    ):
        day = f"2024-01-0{day_of_month}"
        yield BROKEN, day, f"{day}T23:00:00+00:00", *[
            None
        ] * 3, backfilled, metric_id, None, None
    yield UNLISTED, "1969-12-31", "1969-12-31T12:00:00+00:00", 1, -3, 40, True, None, None, None


def _history_files() -> Iterator[tuple]:
    header = "date,sentiment,market_return,vix,close_price,did_crash"
    labels = cycle(("True", "FALSE", " 1 ", "0", "yes", "t", "1.0", ""))
    numeric_lines = [
        f"2022-01-0{1 + n % 9},{text},-1,,9,{next(labels)}"
        for n, text in enumerate(NUMBERS)
    ]
    malformed_lines = [
        "2022-02-30,1,1,1,1,0",
        " 2022-02-02 ,1",
        " ",
        "2022-02-01,,-3,40,1,1,x",
        "2022-02-03",
    ]
    contents = [
        "\n".join([header, *numeric_lines]),
        "\N{BYTE ORDER MARK}\r\n\n"
        + "\r\n\r\n".join([header, *malformed_lines])
        + "\r",
        f"vix,note,{header}\n26,x,2022-03-01,0.1,-2.5,99,10,true\n",
        f"{header.title()}\n2022-03-01,0,0,0,0,0",
        f"{header.replace(',vix', ', vix')}\nx\ny",
        *(header, "\n\n", "", None),
    ]
    for file_id, text in enumerate(contents, FIRST_ID):
        yield file_id, BUSY, "odd.csv", text


def _holdout_scores() -> Iterator[tuple]:
    thresholds = (0.0, 0.07, 0.29, 0.3, 0.5, 0.57, 0.7, 1.0)
    adjacent_floats = [
        math.nextafter(threshold, direction)
        for threshold in thresholds
        for direction in (-1, 2)
    ]
    predictions = [
        ("odd", *pair)
        for pair in product((0, 1), (*thresholds, *adjacent_floats, 0.0125, 0.0005))
    ]
    predictions += [
        ("unusable", *pair)
        for pair in ((None, 0.5), (2, 0.5), (1, math.nan), (0, None))
    ]
    predictions += [
        ("only crashes", 1, 0.4),
        *(("close", n // 5, 0.5 + n * 1e-12) for n in range(10)),
    ]
    for score_id, (run, label, probability) in enumerate(predictions, FIRST_ID):
        yield score_id, run, BUSY, date(2021, 2, 28), label, probability


_EDGE_CASE_GENERATORS = {
    "instruments": _instruments,
    "articles": _articles,
    "price_bars": _price_bars,
    "vix_payloads": _vix_payloads,
    "polls": _polls,
    "news_archives": _news_archives,
    "tick_records": _tick_records,
    "daily_signals": _daily_signals,
    "history_files": _history_files,
    "holdout_scores": _holdout_scores,
}


def add_to(samples_dir: Path, output_dir: Path) -> None:
    """Copy each table from ``samples_dir`` to ``output_dir`` with edge-case rows appended."""
    for table_name, make_rows in _EDGE_CASE_GENERATORS.items():
        base_table = pq.read_table(samples_dir / f"{table_name}.parquet")
        rows = [
            dict(zip(base_table.column_names, row, strict=True)) for row in make_rows()
        ]
        combined = pa.concat_tables(
            [base_table, pa.Table.from_pylist(rows, base_table.schema)]
        )
        pq.write_table(combined, output_dir / f"{table_name}.parquet")
