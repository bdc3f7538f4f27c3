"""End-to-end CLI tests, from raw feed ingestion to live scoring."""

from __future__ import annotations

import json

import pytest

from crosscurrent import cli
from tests.support import assert_same_rows, column


@pytest.fixture
def run(spark, monkeypatch, capsys):
    """Provide a CLI runner that uses the test Spark session and returns the parsed JSON report."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_command(command):
        cli.main(command.split())
        return json.loads(capsys.readouterr().out or "null")

    return run_command


def test_lake_pipeline(run, folder, lake):
    options = f"--sources {folder} --lake {lake.root} --grain month"
    report = run(f"feeds-to-model {options} --end 2024-02-12 --days-back 40 --trees 2")
    assert report["backfill"]["metric_rows"] == report["gold"]["rows_in"] > 0

    run(f"live {options} --generator builtins:str.upper")
    events = lake.events.read().filter("NOT backfilled")
    assert None not in column(events, "crash_probability")
    assert {text[:21] for text in column(events, "explanation")} == {
        "A LIVE MARKET READING"
    }
    assert set(run(f"replay --lake {lake.root}").values()) == {0}
    assert run(f"repair-news {options}") == {"polls": 0}

    refresh_report = run(f"refresh-gold --lake {lake.root} --changed-since 2024-02-13")
    assert refresh_report["rebuilt"]
    assert refresh_report["rows_out"] > report["gold"]["rows_out"]


def test_daily_import_pipeline(run, folder, lake):
    options = f"--sources {folder} --lake {lake.root} --grain month"
    imported_count = run(f"import-days {options}")["metric_rows"]
    run(f"stream --name daily-latest {options}")
    assert (
        run(f"gold --lake {lake.root} --folders-by month")["rows_in"] > imported_count
    )
    backtest = run(f"backtest --lake {lake.root} --trees 2 --cutoffs 2023-10-01")
    assert list(backtest) == ["2023-10-01", "overall"]


def test_csv_pipeline(run, folder, tmp_path):
    run(f"export-history --sources {folder} --output {tmp_path} --end 2024-12-31")
    dataset = run(f"files-dataset --files {tmp_path}/history --output {tmp_path}")
    (metrics,) = run(f"csv-train --output {tmp_path} --trees 2")["metrics"]
    assert (
        sum(metrics[name] for name in ("tn", "fp", "fn", "tp")) == dataset["test_rows"]
    )


def test_named_query_saves_result_as_parquet(run, spark, folder, tmp_path, expected):
    run(f"query top_anomalies --sources {folder} --save-as {tmp_path}/top")
    assert_same_rows(spark.read.parquet(f"{tmp_path}/top"), expected("top_anomalies"))


def test_named_query_accepts_generator_only_if_supported(run, spark, folder, tmp_path):
    options = (
        f"--sources {folder} --generator builtins:str.upper --save-as {tmp_path}/texts"
    )
    run(f"query narrate_anomalies {options}")
    assert set(column(spark.read.parquet(f"{tmp_path}/texts"), "origin")) == {
        "generated"
    }
    with pytest.raises(SystemExit, match="takes no --generator"):
        run(f"query top_anomalies {options}")


@pytest.mark.parametrize(
    ("line", "complaint"),
    [
        ("backfill --lake here", "required: --sources"),
        ("query table --sources here", "'table'"),
    ],
)
def test_rejects_invalid_arguments(capsys, line, complaint):
    with pytest.raises(SystemExit):
        cli.parse_arguments(line.split())
    assert complaint in capsys.readouterr().err
