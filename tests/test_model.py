"""Test the crash classifier and its training, prediction and evaluation queries."""

from __future__ import annotations

import math
from datetime import date
from pathlib import Path

import pytest
from pyspark import SparkContext
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql.functions import col, lit, when
from crosscurrent.operators.features import GOLD_FEATURES
from crosscurrent.operators.model import (
    Boosting,
    CrashModel,
    LatestModelLoader,
    load_if_available,
    train_crash_model,
)
from crosscurrent.plans import history, models
from crosscurrent.plans.inputs import stored_metrics
from crosscurrent.signals import DAY_KEY
from tests.brute_force import reference_auc
from tests.support import (
    assert_same_rows,
    column,
    make_df,
    collect_by_key,
    only,
    collect_records,
    settings,
)

# A few trees are enough to test query logic. Model quality is tested with the full hyperparameters.
SMALL_BOOSTING_CONFIG = Boosting(trees=4)


def side(rows, split):
    return [row for row in collect_records(rows) if row["split"] == split]


def compute_auc(rows, score_col="crash_probability"):
    return reference_auc(column(rows, "did_crash"), column(rows, score_col))


def make_synthetic_training_df(spark, labels):
    rows = [(n, date(2024, 1, 1), float(n), label) for n, label in enumerate(labels)]
    return make_df(
        spark, "series_id bigint, metric_date date, x double, did_crash int", rows
    )


def test_training_is_independent_of_partitioning(spark):
    df = make_synthetic_training_df(spark, [int(n % 10 < n // 40) for n in range(300)])
    first_df, second_df = (
        train_crash_model(train_df, ["x"], boosting=SMALL_BOOSTING_CONFIG).predict(df)
        for train_df in (df, df.repartition(7))
    )
    assert_same_rows(first_df, second_df)


def test_training_is_independent_of_cluster_size(spark, monkeypatch):
    df = make_synthetic_training_df(
        spark, [int(n * 7919 % 100 < n // 400) for n in range(40_000)]
    )
    probabilities = []
    for cores in (1, 16):
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        with settings(spark, {"spark.sql.shuffle.partitions": str(cores)}):
            model = train_crash_model(
                df.repartition(cores), ["x"], (), SMALL_BOOSTING_CONFIG
            )
        probabilities.append(column(model.predict(df), "crash_probability"))
    assert probabilities[0] == probabilities[1]
    assert [SMALL_BOOSTING_CONFIG.task_count(count) for count in (1, 10**9)] == [
        4,
        4004,
    ]


def test_max_rows_limits_training_and_params_are_saved(spark, tmp_path, monkeypatch):
    row_counts, original_fit = [], GBTClassifier.fit
    monkeypatch.setattr(
        GBTClassifier,
        "fit",
        lambda *args: row_counts.append(args[1].count()) or original_fit(*args),
    )
    params = Boosting(trees=1, max_rows=100)
    model = train_crash_model(
        make_synthetic_training_df(spark, [0, 1] * 200), ["x"], boosting=params
    )
    model.save(spark, str(tmp_path))
    assert (row_counts, CrashModel.load(spark, str(tmp_path)).boosting) == (
        [100],
        params,
    )


def test_predictions_match_pipeline_without_running_vector_assembler(
    spark, monkeypatch
):
    df = make_synthetic_training_df(spark, [0] * 50 + [1] * 50).withColumn(
        "odd", col("series_id") % 2 == 1
    )
    missing_values_df = df.withColumn(
        "x", when(col("x") > 5, col("x")).when(col("odd"), math.nan)
    )
    with monkeypatch.context() as patch:
        patch.setattr(
            VectorAssembler, "transform", lambda *_: pytest.fail("The assembler ran")
        )
        model = train_crash_model(df, ["odd", "x"], boosting=SMALL_BOOSTING_CONFIG)
        actual_df = model.predict(missing_values_df)
    probability = vector_to_array(col("probability"))[1].alias("crash_probability")
    expected_df = model.pipeline.transform(missing_values_df).select(
        "series_id", probability
    )
    assert_same_rows(actual_df.select(*expected_df.columns), expected_df)


def test_latest_model_loader_loads_each_version_once(spark, tmp_path):
    loader = LatestModelLoader(spark, str(tmp_path))
    model = train_crash_model(make_synthetic_training_df(spark, [0]), ["x"])
    assert loader.if_available() is None
    model.save(spark, str(tmp_path))
    cached_model = loader.if_available()
    assert loader.if_available() is cached_model is not None
    model.save(spark, str(tmp_path))
    assert loader.if_available() is not cached_model


def test_class_weights_balance_crash_and_normal_rows(spark):
    df = make_synthetic_training_df(
        spark, [int(n % 10 == 0) for n in range(2000)]
    ).withColumn("x", lit(1.0))
    model = train_crash_model(df, ["x"], boosting=SMALL_BOOSTING_CONFIG)
    probabilities = column(model.predict(df), "crash_probability")
    assert probabilities[0] == pytest.approx(0.5, abs=0.05)


def test_loads_latest_complete_model_version(spark, tmp_path):
    assert load_if_available(spark, str(tmp_path)) is None
    for name in ("old", "new"):
        df = make_synthetic_training_df(spark, [0]).withColumnRenamed("x", name)
        train_crash_model(df, [name]).save(spark, str(tmp_path))
    incomplete_dir = tmp_path / "version-9999"
    incomplete_dir.mkdir()
    assert load_if_available(spark, str(tmp_path)).features == ["new"]
    Path(incomplete_dir, "_COMPLETE").touch()
    assert load_if_available(spark, str(tmp_path)) is None


@pytest.mark.parametrize(
    ("query", "gold"),
    [(models.run_training, "run_gold_etl"), (models.feeds_to_model, "feeds_to_gold")],
)
def test_training_jobs_predict_every_gold_row(spark, folder, expected, query, gold):
    rows = collect_records(query(spark, folder, SMALL_BOOSTING_CONFIG))
    assert_same_rows(
        only(rows, *DAY_KEY, "did_crash"), only(expected(gold), *DAY_KEY, "did_crash")
    )
    assert len(side(rows, "test")) == math.ceil(len(rows) / 5)
    assert all(
        row["crash_predicted"] == (row["crash_probability"] > 0.5) for row in rows
    )


@pytest.fixture(scope="module")
def by_time(spark, folder):
    return collect_records(
        models.train_chronological(spark, folder, SMALL_BOOSTING_CONFIG)
    )


def test_chronological_training_preserves_split(by_time, expected):
    columns = (*DAY_KEY, "split", "did_crash")
    assert_same_rows(
        only(by_time, *columns), only(expected("chronological_split"), *columns)
    )


def test_no_label_leakage_from_test_split(spark, folder, by_time, monkeypatch):
    original_split = models.chronological_split
    flipped_label = when(col("split") == "test", 1 - col("did_crash")).otherwise(
        col("did_crash")
    )
    monkeypatch.setattr(
        models,
        "chronological_split",
        lambda df: original_split(df).withColumn("did_crash", flipped_label),
    )
    retrained_df = models.train_chronological(spark, folder, SMALL_BOOSTING_CONFIG)
    assert_same_rows(
        *(only(rows, *DAY_KEY, "crash_probability") for rows in (retrained_df, by_time))
    )


def test_validation_curve_matches_models_with_same_tree_count(spark, folder, by_time):
    curve = collect_by_key(
        models.validation_curve(spark, folder, SMALL_BOOSTING_CONFIG), "round_no"
    )
    single_tree_rows = collect_records(
        models.train_chronological(spark, folder, Boosting(trees=1))
    )
    assert sorted(curve) == [1, 2, 3, 4]
    for point, rows in ((curve[1], single_tree_rows), (curve[4], by_time)):
        for prefix, split in (("train", "train"), ("validation", "test")):
            assert point[f"{prefix}_rows"] == len(side(rows, split))
            assert point[f"{prefix}_auc"] == pytest.approx(
                compute_auc(side(rows, split)), abs=0.001
            )


def test_model_roundtrip_preserves_predictions(spark, folder, by_time):
    actual_by_key = collect_by_key(
        models.model_roundtrip(spark, folder, SMALL_BOOSTING_CONFIG), *DAY_KEY
    )
    expected_by_key = collect_by_key(side(by_time, "test"), *DAY_KEY)
    assert actual_by_key.keys() == expected_by_key.keys()
    for key, row in actual_by_key.items():
        assert row["probability_before"] == row["probability_after"]
        assert row["probability_after"] == pytest.approx(
            expected_by_key[key]["crash_probability"]
        )


def test_dual_detection(spark, folder, by_time, expected):
    gold_by_key = collect_by_key(expected("run_gold_etl"), *DAY_KEY)
    test_by_key = collect_by_key(side(by_time, "test"), *DAY_KEY)
    rule_alerts = {key for key in test_by_key if gold_by_key[key]["is_anomaly"]}
    model_alerts = {key for key in test_by_key if test_by_key[key]["crash_predicted"]}
    crashes = {key for key in test_by_key if test_by_key[key]["did_crash"]}
    alerts_by_detector = {
        "rules": rule_alerts,
        "model": model_alerts,
        "either": rule_alerts | model_alerts,
        "both": rule_alerts & model_alerts,
    }
    actual_rows = collect_records(
        models.dual_detection(spark, folder, SMALL_BOOSTING_CONFIG)
    )
    assert [tuple(row.values()) for row in actual_rows] == [
        (name, len(test_by_key), len(crashes), len(keys), len(keys & crashes))
        for name, keys in alerts_by_detector.items()
    ]


def test_feature_importance_lists_features_in_order(spark, folder):
    importance_df = models.feature_importance(
        spark, folder, SMALL_BOOSTING_CONFIG
    ).orderBy("feature_no")
    assert column(importance_df, "feature_name") == list(GOLD_FEATURES)


def test_stratified_training_stages_only_keys_features_and_labels(
    spark, folder, monkeypatch
):
    staged_columns = []
    original_staged = models.staged
    monkeypatch.setattr(
        models,
        "staged",
        lambda df: staged_columns.append(df.columns) or original_staged(df),
    )
    models.feature_importance(spark, folder, Boosting(trees=1))
    assert staged_columns == [[*DAY_KEY, *GOLD_FEATURES, "did_crash"]]


def test_series_are_ranked_by_latest_crash_probability(spark, folder, expected):
    sorted_gold_rows = sorted(
        collect_records(expected("run_gold_etl")), key=lambda row: row["metric_date"]
    )
    latest_rows = list({row["series_id"]: row for row in sorted_gold_rows}.values())
    ranked_rows = collect_records(
        models.predict_latest_day(spark, folder, SMALL_BOOSTING_CONFIG).orderBy(
            "risk_rank"
        )
    )
    columns = (*DAY_KEY, "anomaly_score")
    assert_same_rows(only(ranked_rows, *columns), only(latest_rows, *columns))
    assert ranked_rows == sorted(
        ranked_rows, key=lambda row: (-row["crash_probability"], row["series_id"])
    )
    assert column(ranked_rows, "risk_rank") == list(range(1, len(ranked_rows) + 1))


def test_older_days_are_filtered_before_deduplication(spark, folder, monkeypatch):
    row_counts = []
    original_latest_per_key = models.latest_per_key
    monkeypatch.setattr(
        models,
        "latest_per_key",
        lambda *args: row_counts.append(args[0].count())
        or original_latest_per_key(*args),
    )
    ranked_df = models.predict_latest_day(spark, folder, Boosting(trees=1))
    assert row_counts == [ranked_df.count()]


def test_csv_model_learns_same_day_label(spark, samples):
    predictions_df = history.run_csv_training(
        spark, str(samples / "sf0.01"), SMALL_BOOSTING_CONFIG
    )
    assert compute_auc(side(predictions_df, "test")) > 0.95


def test_csv_model_predicts_every_row_without_nulls(spark, folder, expected):
    complete_rows = [
        row
        for row in collect_records(expected("run_csv_dataset"))
        if None not in row.values()
    ]
    columns = ("file_id", "line_no", "did_crash", "split")
    predictions_df = history.run_csv_training(spark, folder, SMALL_BOOSTING_CONFIG)
    assert_same_rows(only(predictions_df, *columns), only(complete_rows, *columns))
