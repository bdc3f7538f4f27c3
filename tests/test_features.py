"""Tests for rolling averages, labels, train/test splits and ranking on hand-checkable inputs."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import desc

from crosscurrent.operators import ranking
from crosscurrent.operators.features import GOLD_FEATURES
from crosscurrent.operators.scoring import detect_anomalies
from crosscurrent.operators.splits import chronological_split, stratified_split
from crosscurrent.operators.training_sets import (
    CSV_FEATURES,
    gold_candidates,
    gold_training_set,
)
from crosscurrent.plans import features
from crosscurrent.signals import DAY_KEY
from tests.support import (
    assert_same_rows,
    column,
    make_df,
    only,
    collect_records,
    settings,
)

RETURNS = [0.5, -1.0, -2.0, 4.0, 0.25, 0.5, 1.0, 0.0, -0.5, -3.0]


def detect_anomalies_for_returns(spark, returns):
    timestamps = (
        datetime(2024, 1, 1) + timedelta(days=n * n) for n in range(len(returns))
    )
    schema = """series_id bigint, metric_date date, recorded_at timestamp, sentiment double,
        market_return double, vix double"""
    rows = [
        (1, ts.date(), ts, -0.2, market_return, 15.0)
        for ts, market_return in zip(timestamps, returns)
    ]
    return detect_anomalies(make_df(spark, schema, reversed(rows)))


def make_labelled_df(spark, normal_count, crash_count):
    rows = [
        (n % 7, date(2024, 1, 1) + timedelta(n // 7), int(n < crash_count))
        for n in range(normal_count + crash_count)
    ]
    return make_df(spark, "series_id bigint, metric_date date, did_crash int", rows)


def test_gold_and_csv_feature_counts():
    assert (len(set(GOLD_FEATURES)), len(set(CSV_FEATURES))) == (29, 30)


def test_rolling_averages_and_labels_use_row_based_windows(spark):
    rows = collect_records(
        gold_candidates(detect_anomalies_for_returns(spark, RETURNS)).orderBy(
            "metric_date"
        )
    )
    assert column(rows, "market_return_3day_avg")[:4] == [
        0.5,
        -0.25,
        -0.833333,
        0.333333,
    ]
    assert column(rows, "market_return_7day_avg")[6:] == [
        0.464286,
        0.392857,
        0.464286,
        0.321429,
    ]
    assert column(rows, "forward_drop") == [-3.0, -2.5, *[-3.5] * 6, -3.0, 0.0]
    assert column(rows, "did_crash") == [0, 0, 1, 1, 1, 1, 1, 1, 0, 0]
    assert column(rows, "horizon_rows") == [7, 7, 7, 6, 5, 4, 3, 2, 1, 0]


def test_future_data_affects_labels_without_leaking_into_features(spark):
    baseline_rows, severe_rows = (
        collect_records(
            gold_training_set(
                detect_anomalies_for_returns(spark, [*RETURNS[:-1], last_return])
            ).sort("metric_date")
        )
        for last_return in (-3.0, -5.0)
    )
    assert column(severe_rows, "crash_severity") == [
        "none",
        *["severe"] * 6,
        "moderate",
        "none",
    ]
    assert only(baseline_rows[:-1], *GOLD_FEATURES) == only(
        severe_rows[:-1], *GOLD_FEATURES
    )


def test_require_full_horizon_drops_rows_with_incomplete_horizon(spark):
    assert (
        gold_training_set(
            detect_anomalies_for_returns(spark, RETURNS), require_full_horizon=True
        ).count()
        == 2
    )


@pytest.mark.parametrize(("days", "train"), [(262, 209), (5, 4), (1, 0)])
def test_chronological_split_rounds_train_size_down(spark, days, train):
    split_df = chronological_split(
        make_labelled_df(spark, 7 * days, 0).filter("series_id = 0")
    )
    assignments = column(split_df.orderBy("metric_date"), "split")
    assert assignments == ["train"] * train + ["test"] * (days - train)


@pytest.mark.parametrize("sizes", [(207, 54), (1, 1), (4, 17), (0, 6), (0, 0)])
def test_stratified_split_has_exact_sizes(spark, sizes):
    rows = collect_records(stratified_split(make_labelled_df(spark, *sizes)))
    test_counts = Counter(row["did_crash"] for row in rows if row["split"] == "test")
    assert (len(rows), test_counts.total()) == (sum(sizes), math.ceil(sum(sizes) / 5))
    for label, size in enumerate(sizes):
        assert (
            abs(test_counts[label] - test_counts.total() * size / max(len(rows), 1)) < 1
        )


def test_stratified_split_depends_only_on_seed(spark, monkeypatch):
    labelled_df = make_labelled_df(spark, 700, 300)
    baseline_rows = collect_records(stratified_split(labelled_df))
    assert baseline_rows != collect_records(stratified_split(labelled_df, seed=1))
    monkeypatch.setattr(ranking, "SORTABLE_ROWS", 20)
    monkeypatch.setattr(ranking, "BITS_PER_PASS", 3)
    assert_same_rows(stratified_split(labelled_df.repartition(5)), baseline_rows)


def test_stratified_split_preserves_all_gold_rows(spark, folder, expected):
    actual_df = features.stratified_split(spark, folder).drop("split")
    assert_same_rows(actual_df, only(expected("run_gold_etl"), *DAY_KEY, "did_crash"))


def test_global_row_number_is_consecutive_across_partitions(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = ranking.with_global_row_number(
            spark.range(1000), [desc("id")], "place"
        )
    assert numbered_df.rdd.getNumPartitions() > 1
    assert all(row["place"] == 1000 - row["id"] for row in collect_records(numbered_df))
