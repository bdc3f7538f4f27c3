"""Command-line interface with one subcommand per job. Job reports are printed as JSON."""

from __future__ import annotations

import inspect
import json
import logging
import pkgutil
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from typing import Any

from pyspark.sql import SparkSession

from crosscurrent.jobs import (
    Report,
    backfill,
    backtest,
    gold,
    history,
    repair,
    replay,
    training,
)
from crosscurrent.jobs.feeds import DailyFeeds
from crosscurrent.lake import GRAINS, Lake
from crosscurrent.lake.metrics import import_stored_days
from crosscurrent.operators.model import (
    DEFAULT_BOOSTING_PARAMS,
    Boosting,
    CrashModel,
    load_if_available,
)
from crosscurrent.period import Period
from crosscurrent.plans import named_query
from crosscurrent.session import build_session
from crosscurrent.sources.loose_files import ZipFolder, read_history_files
from crosscurrent.sources.tables import Sources
from crosscurrent.streaming import live, news, ticks
from crosscurrent.streaming.runner import Schedule

Command = Callable[[SparkSession, Namespace], Report | None]

_STREAMS = {
    "detect": ticks.stream_detect,
    "daily-latest": ticks.stream_daily_latest,
    "daily-features": ticks.stream_daily_features,
    "sentiment": news.stream_sentiment,
    "archive-sentiment": news.stream_archive_sentiment,
}

_OPTIONS: dict[str, dict[str, Any]] = {
    "--sources": {"required": True, "help": "folder of the landed tables"},
    "--zips": {
        "help": "folder of plain ZIP files, read in place of the table of news archives"
    },
    "--base-url": {
        "default": "http://",
        "help": "what precedes a ZIP file's path in its url",
    },
    "--lake": {"required": True, "help": "root folder of the lake"},
    "--grain": {
        "choices": GRAINS,
        "default": "day",
        "help": "partitions of new tables",
    },
    "--output": {"required": True, "help": "folder for the CSV files"},
    "--files": {"required": True, "help": "folder of history CSV files"},
    "--end": {"type": date.fromisoformat, "help": "last day; today if left out"},
    "--days-back": {
        "type": int,
        "default": backfill.BACKFILL_DAYS,
        "help": "days before the end",
    },
    "--changed-since": {
        "type": date.fromisoformat,
        "required": True,
        "help": "first changed day",
    },
    "--since": {
        "type": date.fromisoformat,
        "default": date.min,
        "help": "first day to look at",
    },
    "--cutoffs": {
        "type": date.fromisoformat,
        "nargs": "+",
        "required": True,
        "help": "refit days",
    },
    "--folders-by": {"choices": GRAINS, "help": "write folders by date"},
    "--trees": {
        "type": int,
        "default": DEFAULT_BOOSTING_PARAMS.trees,
        "help": "trees to boost",
    },
    "--generator": {
        "type": pkgutil.resolve_name,
        "help": "text generator, as module:function",
    },
    "--model": {"help": "folder of saved models; the lake's own if left out"},
    "--every": {"help": "keep running at this interval, such as '30 minutes'"},
    "--files-per-batch": {"type": int, "help": "most files in one batch"},
    "--name": {
        "choices": list(_STREAMS),
        "required": True,
        "help": "the stream to run",
    },
    "query": {"type": named_query, "help": "name of a function in crosscurrent.plans"},
    "--save-as": {
        "help": "new folder for the whole result as Parquet; else it is previewed"
    },
    "--rows": {"type": int, "default": 10, "help": "rows to preview"},
}
_LAKE_OPTIONS = ("--lake", "--grain")
_SOURCE_OPTIONS = ("--sources", "--zips", "--base-url")
_PERIOD_OPTIONS = ("--end", "--days-back")
_MODEL_OPTIONS = ("--model", "--generator")
_STREAM_OPTIONS = ("--every", "--files-per-batch")


def _build_lake(spark: SparkSession, args: Namespace) -> Lake:
    return Lake(spark, args.lake, args.grain)


def _build_sources(spark: SparkSession, args: Namespace) -> Sources:
    return Sources(
        spark, args.sources, zips=args.zips and ZipFolder(args.zips, args.base_url)
    )


def _resolve_end_date(args: Namespace) -> date:
    return args.end or datetime.now(UTC).date()


def _import_days(spark: SparkSession, args: Namespace) -> Report:
    """Score daily records from a legacy system and import them into the metrics table."""
    daily_signals = Sources(spark, args.sources).read("daily_signals")
    return {"metric_rows": import_stored_days(_build_lake(spark, args), daily_signals)}


def _backfill(spark: SparkSession, args: Namespace) -> Report:
    """Score raw feeds for a date range and write the bronze, metrics, silver and events tables."""
    sources = Sources(spark, args.sources)
    lake = _build_lake(spark, args)
    return backfill.run_backfill(
        sources, lake, _resolve_end_date(args), args.days_back, args.generator
    )


def _gold(spark: SparkSession, args: Namespace) -> Report:
    """Build the gold training set from the metrics table."""
    lake = _build_lake(spark, args)
    return gold.run_gold_etl(lake.metrics.read(), lake.gold, args.folders_by)


def _refresh_gold(spark: SparkSession, args: Namespace) -> Report:
    """Incrementally refresh gold from the metrics table, starting at the given date."""
    lake = _build_lake(spark, args)
    return gold.refresh_gold(lake, lake.metrics.read_days(first=args.changed_since))


def _train(spark: SparkSession, args: Namespace) -> Report:
    """Train the crash model on gold, save it and evaluate it."""
    return training.run_training(_build_lake(spark, args), Boosting(trees=args.trees))


def _backtest(spark: SparkSession, args: Namespace) -> Report:
    """Run a walk-forward backtest, refitting the model on the data available at each cutoff."""
    lake = _build_lake(spark, args)
    boosting = Boosting(trees=args.trees)
    return backtest.run_backtest(
        lake.metrics.read(), args.cutoffs, lake.backtest, boosting
    )


def _feeds_to_model(spark: SparkSession, args: Namespace) -> Report:
    """Run the backfill, gold and training jobs in sequence."""
    sources = Sources(spark, args.sources)
    lake = _build_lake(spark, args)
    return training.feeds_to_model(
        sources,
        lake,
        _resolve_end_date(args),
        args.days_back,
        args.generator,
        Boosting(trees=args.trees),
    )


def _live(spark: SparkSession, args: Namespace) -> None:
    """Stream poll records and keep all lake tables up to date."""
    sources = _build_sources(spark, args)
    schedule = Schedule(args.every, args.files_per_batch)
    live.run_live(
        sources, _build_lake(spark, args), args.model, args.generator, schedule
    )


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run one of the single-purpose streams over ticks, articles or archives."""
    schedule = Schedule(args.every, args.files_per_batch)
    _STREAMS[args.name](
        _build_sources(spark, args), _build_lake(spark, args), schedule=schedule
    )


def _stream_events(spark: SparkSession, args: Namespace) -> None:
    """Stream ticks and write anomalies to the events and silver tables."""
    lake = _build_lake(spark, args)
    schedule = Schedule(args.every, args.files_per_batch)
    model = load_if_available(spark, args.model or lake.models_folder)
    ticks.stream_anomaly_events(
        Sources(spark, args.sources), lake, model, args.generator, schedule
    )


def _stream_alerts(spark: SparkSession, args: Namespace) -> None:
    """Stream ticks, store each with its crash probability, and generate anomaly explanations."""
    sources = Sources(spark, args.sources)
    schedule = Schedule(args.every, args.files_per_batch)
    ticks.stream_crash_alerts(
        sources, _build_lake(spark, args), args.model, args.generator, schedule
    )


def _repair_news(spark: SparkSession, args: Namespace) -> Report:
    """Rescore polls whose news archive arrived after the live job stored them."""
    lake = _build_lake(spark, args)
    archives = _build_sources(spark, args).read("news_archives")
    model = load_if_available(spark, args.model or lake.models_folder)
    return repair.repair_late_news(lake, archives, model, args.generator, args.since)


def _replay(spark: SparkSession, args: Namespace) -> Report:
    """Rebuild metrics, silver and events from the live bronze records."""
    lake = _build_lake(spark, args)
    model = load_if_available(spark, args.model or lake.models_folder)
    return replay.replay_bronze(lake, model, args.generator)


def _export_history(spark: SparkSession, args: Namespace) -> None:
    """Export aligned signals for a date range as six-column history CSV files."""
    period = Period.trailing(_resolve_end_date(args), args.days_back)
    history.run_history_export(
        DailyFeeds(Sources(spark, args.sources), period), args.output
    )


def _csv_dataset(spark: SparkSession, args: Namespace) -> Report:
    """Build the 30-feature dataset from the history_files source table."""
    return history.run_csv_dataset(
        Sources(spark, args.sources).read("history_files"), args.output
    )


def _files_dataset(spark: SparkSession, args: Namespace) -> Report:
    """Build the 30-feature dataset from a directory of history CSV files."""
    return history.run_csv_dataset(read_history_files(spark, args.files), args.output)


def _csv_train(spark: SparkSession, args: Namespace) -> Report:
    """Train, save and evaluate a model on the 30-feature dataset."""
    return history.run_csv_training(spark, args.output, Boosting(trees=args.trees))


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query, and preview or save its result."""
    model = args.model and CrashModel.load(spark, args.model)
    optional_kwargs = {"generator": args.generator, "model": model}
    query_kwargs = {
        name: value for name, value in optional_kwargs.items() if value is not None
    }
    if (
        unsupported := query_kwargs.keys()
        - inspect.signature(args.query).parameters.keys()
    ):
        raise SystemExit(
            f"The query {args.query.__name__} takes no --{unsupported.pop()}"
        )
    result = args.query(spark, args.sources, **query_kwargs)
    if args.save_as is None:
        result.show(args.rows, truncate=False)
    else:
        result.write.parquet(args.save_as)


_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {
    "import-days": (_import_days, ["--sources", *_LAKE_OPTIONS]),
    "backfill": (
        _backfill,
        ["--sources", *_LAKE_OPTIONS, *_PERIOD_OPTIONS, "--generator"],
    ),
    "gold": (_gold, [*_LAKE_OPTIONS, "--folders-by"]),
    "refresh-gold": (_refresh_gold, [*_LAKE_OPTIONS, "--changed-since"]),
    "train": (_train, [*_LAKE_OPTIONS, "--trees"]),
    "backtest": (_backtest, [*_LAKE_OPTIONS, "--cutoffs", "--trees"]),
    "feeds-to-model": (
        _feeds_to_model,
        ["--sources", *_LAKE_OPTIONS, *_PERIOD_OPTIONS, "--generator", "--trees"],
    ),
    "live": (
        _live,
        [*_SOURCE_OPTIONS, *_LAKE_OPTIONS, *_MODEL_OPTIONS, *_STREAM_OPTIONS],
    ),
    "stream": (_stream, ["--name", *_SOURCE_OPTIONS, *_LAKE_OPTIONS, *_STREAM_OPTIONS]),
    "stream-events": (
        _stream_events,
        ["--sources", *_LAKE_OPTIONS, *_MODEL_OPTIONS, *_STREAM_OPTIONS],
    ),
    "stream-alerts": (
        _stream_alerts,
        ["--sources", *_LAKE_OPTIONS, *_MODEL_OPTIONS, *_STREAM_OPTIONS],
    ),
    "repair-news": (
        _repair_news,
        [*_SOURCE_OPTIONS, *_LAKE_OPTIONS, *_MODEL_OPTIONS, "--since"],
    ),
    "replay": (_replay, [*_LAKE_OPTIONS, *_MODEL_OPTIONS]),
    "export-history": (_export_history, ["--sources", "--output", *_PERIOD_OPTIONS]),
    "files-dataset": (_files_dataset, ["--files", "--output"]),
    "csv-dataset": (_csv_dataset, ["--sources", "--output"]),
    "csv-train": (_csv_train, ["--output", "--trees"]),
    "query": (_query, ["query", "--sources", *_MODEL_OPTIONS, "--save-as", "--rows"]),
}


def parse_arguments(argv: Sequence[str] | None = None) -> Namespace:
    """Parse command-line arguments, setting ``command`` to the selected job's handler."""
    parser = ArgumentParser(prog="crosscurrent")
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, (command, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser.parse_args(argv)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified on the command line."""
    args = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("crosscurrent").setLevel(logging.INFO)
    report = args.command(build_session(), args)
    if report is not None:
        print(json.dumps(report, indent=2))
