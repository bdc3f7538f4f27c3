"""Queries over history CSV files and the 30-feature dataset derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crosscurrent.jobs import history as history_jobs
from crosscurrent.lake.exports import FULL_DATASET
from crosscurrent.operators import training_sets
from crosscurrent.operators.features import BASE_FEATURES
from crosscurrent.operators.model import DEFAULT_BOOSTING_PARAMS, Boosting
from crosscurrent.plans.inputs import table, year_of_feeds
from crosscurrent.reports import datasets
from crosscurrent.session import scratch_folder
from crosscurrent.sources import history


def validate_history_files(spark: SparkSession, folder: str) -> DataFrame:
    """Check each history file for the six required columns and list any that are missing."""
    return history.validate_history_files(table(spark, folder, "history_files")).drop(
        "file_name"
    )


def read_history_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Parse all valid history files into typed rows, using each file's own header."""
    return history.read_history_csv(table(spark, folder, "history_files"))


def score_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return history rows with their anomaly score and other row-level (non-window) features."""
    return training_sets.score_history(read_history_csv(spark, folder)).select(
        *history.HISTORY_KEY,
        *BASE_FEATURES,
        *training_sets.CSV_FLAGS,
        *training_sets.CSV_INTERACTIONS,
    )


def dataset_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each history file's days, split sizes, crashes, anomalies and risk counts."""
    dataset = training_sets.csv_training_set(read_history_csv(spark, folder))
    return datasets.dataset_summary(dataset, by=["file_id"])


def run_history_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the year's aligned signals as six-column history CSV, and read the files back."""
    output_folder = scratch_folder(spark, "export")
    history_jobs.run_history_export(year_of_feeds(spark, folder), output_folder)
    return history_jobs.read_history_export(spark, output_folder)


def run_csv_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Write the 30-feature dataset as full, train and test CSVs, and read the full dataset back."""
    output_folder = scratch_folder(spark, "dataset")
    history_jobs.run_csv_dataset(table(spark, folder, "history_files"), output_folder)
    return FULL_DATASET.read(spark, output_folder)


def run_csv_training(
    spark: SparkSession, folder: str, boosting: Boosting = DEFAULT_BOOSTING_PARAMS
) -> DataFrame:
    """Train on the headerless training CSV and score every row with no missing values."""
    output_folder = scratch_folder(spark, "dataset")
    history_jobs.run_csv_dataset(table(spark, folder, "history_files"), output_folder)
    history_jobs.run_csv_training(spark, output_folder, boosting)
    return history_jobs.read_csv_predictions(spark, output_folder)
