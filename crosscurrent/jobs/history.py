"""CSV pipeline: export history files, build a dataset from them, and train a model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from crosscurrent.jobs import Report, log_report
from crosscurrent.jobs.feeds import DailyFeeds
from crosscurrent.lake.exports import FULL_DATASET, HISTORY, LABEL_LAST, REJECTED_FILES
from crosscurrent.operators.labels import same_day_crash
from crosscurrent.operators.model import (
    DEFAULT_BOOSTING_PARAMS,
    Boosting,
    train_crash_model,
)
from crosscurrent.operators.predictions import prediction_bands
from crosscurrent.operators.splits import is_train
from crosscurrent.operators.training_sets import CSV_FEATURES, csv_training_set
from crosscurrent.reports.datasets import dataset_summary
from crosscurrent.reports.models import evaluate
from crosscurrent.session import run_concurrently, staged
from crosscurrent.signals import DAY_KEY, SIGNALS
from crosscurrent.sources.history import read_history_csv, validate_history_files

_PREDICTION_COLUMNS = (
    "file_id",
    "line_no",
    "did_crash",
    "split",
    "crash_probability",
    "crash_predicted",
)


def run_history_export(feeds: DailyFeeds, output_dir: str) -> None:
    """Export each series' aligned daily signals in date order, with a same-day crash label."""
    history_rows = (
        feeds.aligned.withColumn(
            "did_crash", when(same_day_crash(), "True").otherwise("False")
        )
        .sortWithinPartitions(*DAY_KEY)
        .withColumnRenamed("metric_date", "date")
    )
    HISTORY.write(history_rows, output_dir)


def read_history_export(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the rows written by ``run_history_export``."""
    return HISTORY.read(spark, output_dir).select(
        "series_id",
        col("date").alias("metric_date"),
        *SIGNALS,
        "close_price",
        col("did_crash").cast("boolean"),
    )


def run_csv_dataset(history_files: DataFrame, output_dir: str) -> Report:
    """Write the full 30-feature dataset, its train/test splits and the list of rejected files."""
    rejected = validate_history_files(history_files).filter(~col("is_valid"))

    def write_rejected_files() -> int:
        with staged(rejected) as staged_rejected:
            REJECTED_FILES.write(staged_rejected, output_dir)
            return staged_rejected.count()

    with staged(csv_training_set(read_history_csv(history_files))) as dataset:
        task_results = run_concurrently(
            history_files.sparkSession,
            full=lambda: FULL_DATASET.write(dataset, output_dir),
            sides=lambda: LABEL_LAST.write(dataset, output_dir),
            rejected_files=write_rejected_files,
            summary=lambda: dataset_summary(dataset, by=[]).first().asDict(),
        )
    return log_report(
        "CSV data set",
        rejected_files=task_results["rejected_files"],
        **task_results["summary"],
    )


def run_csv_training(
    spark: SparkSession, output_dir: str, boosting: Boosting = DEFAULT_BOOSTING_PARAMS
) -> Report:
    """Train a model on the ``run_csv_dataset`` train split, save it with the data and evaluate it.

    Rows with nulls are dropped. The headerless split files have no ids, so the full file is scored.
    """
    train_set = LABEL_LAST.read(spark, output_dir).filter(is_train()).dropna()
    model = train_crash_model(train_set, CSV_FEATURES, key=(), boosting=boosting)
    scored = prediction_bands(
        model.predict(FULL_DATASET.read(spark, output_dir).dropna())
    )
    predictions_writer = scored.select(*_PREDICTION_COLUMNS).write.mode("overwrite")
    run_concurrently(
        spark,
        model=lambda: model.save(spark, f"{output_dir}/models"),
        predictions=lambda: predictions_writer.parquet(f"{output_dir}/predictions"),
    )
    return log_report(
        "CSV training", **evaluate(read_csv_predictions(spark, output_dir))
    )


def read_csv_predictions(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the predictions written by ``run_csv_training``."""
    return spark.read.parquet(f"{output_dir}/predictions")
