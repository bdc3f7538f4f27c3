"""Queries that train the crash classifier and run inference with it."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, rank

from crosscurrent.functions.frames import latest_per_key
from crosscurrent.jobs import training
from crosscurrent.jobs.backtest import run_backtest
from crosscurrent.jobs.gold import run_gold_etl
from crosscurrent.lake import Lake
from crosscurrent.operators import model as crash_model
from crosscurrent.operators.features import GOLD_FEATURES
from crosscurrent.operators.labels import has_full_horizon
from crosscurrent.operators.model import (
    DEFAULT_BOOSTING_PARAMS,
    Boosting,
    CrashModel,
    train_crash_model,
)
from crosscurrent.operators.predictions import PREDICTION_COLUMNS, prediction_bands
from crosscurrent.operators.ranking import with_global_row_number
from crosscurrent.operators.splits import (
    chronological_split,
    is_test,
    is_train,
    stratified_split,
)
from crosscurrent.operators.training_sets import gold_candidates, is_complete
from crosscurrent.plans.inputs import (
    YEAR,
    gold_rows,
    scored_ticks,
    scratch_lake,
    stored_metrics,
)
from crosscurrent.reports import models as model_reports
from crosscurrent.session import materialize, staged
from crosscurrent.signals import DAY_KEY, SIGNALS
from crosscurrent.sources.tables import Sources

# Quarter start dates preceded by at least six months of stored daily signals.
BACKTEST_CUTOFFS = (date(2023, 7, 1), date(2023, 10, 1), date(2024, 1, 1))

# The only gold columns needed for training.
_TRAINING_COLUMNS = (*DAY_KEY, *GOLD_FEATURES, "did_crash")


def _fit_stratified(spark: SparkSession, folder: str, boosting: Boosting) -> CrashModel:
    """Fit the same model as the training job, skipping its exports and reports."""
    with staged(gold_rows(spark, folder).select(*_TRAINING_COLUMNS)) as gold:
        return train_crash_model(
            stratified_split(gold).filter(is_train()), boosting=boosting
        )


def _fit_by_time(
    spark: SparkSession, folder: str, boosting: Boosting
) -> tuple[DataFrame, CrashModel]:
    """Return the chronologically split gold rows and a model fitted on the training split."""
    split = materialize(chronological_split(gold_rows(spark, folder)))
    return split, train_crash_model(split.filter(is_train()), boosting=boosting)


def lake_with_model(spark: SparkSession, folder: str, boosting: Boosting) -> Lake:
    """Create a scratch lake containing only a saved model trained on the stored daily signals."""
    lake = scratch_lake(spark)
    _fit_stratified(spark, folder, boosting).save(spark, lake.models_folder)
    return lake


def run_training(
    spark: SparkSession, folder: str, boosting: Boosting = DEFAULT_BOOSTING_PARAMS
) -> DataFrame:
    """Write the gold table, run the training job, and return each row's split and prediction."""
    lake = scratch_lake(spark)
    run_gold_etl(stored_metrics(spark, folder), lake.gold)
    training.run_training(lake, boosting)
    return lake.predictions.read()


def feeds_to_model(
    spark: SparkSession, folder: str, boosting: Boosting = DEFAULT_BOOSTING_PARAMS
) -> DataFrame:
    """Train, save and evaluate a model from raw feeds, and return each row's prediction."""
    lake = scratch_lake(spark, "month")
    training.feeds_to_model(Sources(spark, folder), lake, YEAR.end, boosting=boosting)
    return lake.predictions.read()


def train_chronological(
    spark: SparkSession, folder: str, boosting: Boosting = DEFAULT_BOOSTING_PARAMS
) -> DataFrame:
    """Score every gold row with a model trained only on the earlier days of each series."""
    split, model = _fit_by_time(spark, folder, boosting)
    return prediction_bands(model.predict(split)).select(
        *DAY_KEY, "split", "did_crash", "crash_probability", "crash_predicted"
    )


def backtest_crash_model(
    spark: SparkSession, folder: str, boosting: Boosting = DEFAULT_BOOSTING_PARAMS
) -> DataFrame:
    """Return walk-forward predictions, training on the labels known at each quarter's start."""
    results = scratch_lake(spark).backtest
    run_backtest(stored_metrics(spark, folder), BACKTEST_CUTOFFS, results, boosting)
    return results.read()


def validation_curve(
    spark: SparkSession, folder: str, boosting: Boosting = DEFAULT_BOOSTING_PARAMS
) -> DataFrame:
    """Report chronological train and test AUC by tree count, to show where overfitting starts."""
    return model_reports.validation_curve(
        *_fit_by_time(spark, folder, boosting), boosting.trees
    )


def dual_detection(
    spark: SparkSession, folder: str, boosting: Boosting = DEFAULT_BOOSTING_PARAMS
) -> DataFrame:
    """Compare rule-based, model-based and combined alerts on the chronological test split."""
    split, model = _fit_by_time(spark, folder, boosting)
    return model_reports.dual_detection(
        prediction_bands(model.predict(split.filter(is_test())))
    )


def model_roundtrip(
    spark: SparkSession, folder: str, boosting: Boosting = DEFAULT_BOOSTING_PARAMS
) -> DataFrame:
    """Score test rows before saving the model, then after loading it with the columns reversed."""
    split, trained = _fit_by_time(spark, folder, boosting)
    models_folder = scratch_lake(spark).models_folder
    trained.save(spark, models_folder)
    loaded = CrashModel.load(spark, models_folder)
    before = trained.predict(split.filter(is_test()), "probability_before")
    reordered = before.select(
        *DAY_KEY, "did_crash", "probability_before", *reversed(GOLD_FEATURES)
    )
    return loaded.predict(reordered, "probability_after").drop(*GOLD_FEATURES)


def feature_importance(
    spark: SparkSession, folder: str, boosting: Boosting = DEFAULT_BOOSTING_PARAMS
) -> DataFrame:
    """Report the importance of each of the model's 29 features."""
    return model_reports.feature_importance(
        spark, _fit_stratified(spark, folder, boosting)
    )


def predict_crash(
    spark: SparkSession, folder: str, boosting: Boosting = DEFAULT_BOOSTING_PARAMS
) -> DataFrame:
    """Return each live tick's crash probability and prediction bands, using a saved model."""
    model = CrashModel.load(
        spark, lake_with_model(spark, folder, boosting).models_folder
    )
    predictions = crash_model.predict_crash(scored_ticks(spark, folder), model)
    return predictions.select(
        "tick_id", "series_id", *SIGNALS, "anomaly_score", *PREDICTION_COLUMNS
    )


def predict_latest_day(
    spark: SparkSession, folder: str, boosting: Boosting = DEFAULT_BOOSTING_PARAMS
) -> DataFrame:
    """Rank all series by crash risk on their latest day, using features from actual history.

    The model is trained only on days with a complete label horizon.
    """
    complete = gold_candidates(stored_metrics(spark, folder)).filter(is_complete())
    gold = materialize(complete.select(*_TRAINING_COLUMNS, "horizon_rows"))
    model = train_crash_model(gold.filter(has_full_horizon()), boosting=boosting)
    # Dropping the older days by rank is cheaper than passing their features through an aggregate.
    recency = rank().over(Window.partitionBy("series_id").orderBy(desc("metric_date")))
    latest_days = gold.withColumn("recency", recency).filter(col("recency") == 1)
    deduplicated = latest_per_key(latest_days, ["series_id"], ["metric_date"])
    predictions = prediction_bands(model.predict(deduplicated)).select(
        *DAY_KEY, "anomaly_score", *PREDICTION_COLUMNS
    )
    return with_global_row_number(
        predictions, [desc("crash_probability"), "series_id"], "risk_rank"
    )
