"""Test that physical plans are suitable for large and skewed inputs."""

from __future__ import annotations

import re
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from crosscurrent.lake import table
from crosscurrent.plans import (
    alignment,
    detection,
    evaluation,
    features,
    history,
    news,
    polls,
)
from crosscurrent.plans.inputs import gold_rows
from crosscurrent.session import materialize, shared_folder, staged
from crosscurrent.sources.tables import Sources
from crosscurrent.streaming.news import stream_sentiment
from tests.support import column, write_landing_file, settings

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def plan_of(spark, capsys):
    """Return a function that captures a DataFrame's physical plan as untruncated text."""

    def explain(df: DataFrame) -> str:
        with settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
            df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return explain


def test_warehouse_scan_is_pruned_and_partially_aggregated_before_single_shuffle(
    spark, folder, plan_of
):
    post_shuffle, pre_shuffle = plan_of(news.daily_sentiment(spark, folder)).split(
        "Exchange"
    )
    assert "GreaterThanOrEqual(published,20240101000000)" in pre_shuffle
    assert "partial_sum" in pre_shuffle
    assert not re.search("source_host|article_id", pre_shuffle + post_shuffle)


def test_scoring_a_year_scans_each_feed_once(spark, folder, plan_of):
    with settings(spark, NO_BROADCAST):
        scored_df = detection.detect_calibrated(spark, folder)
        scored_df.collect()
    scans = re.findall(r"FileScan parquet .*?(\w+)\.parquet", plan_of(scored_df))
    assert [
        scans.count(feed) for feed in ("articles", "price_bars", "vix_payloads")
    ] == [1, 1, 1]


def test_gold_plan_has_one_shuffle_and_one_sort(spark, folder, plan_of):
    plan = plan_of(gold_rows(spark, folder))
    assert (plan.count("Exchange"), plan.count("Sort [")) == (1, 1)


def test_window_group_limit_is_applied_before_shuffle(spark, folder, plan_of):
    _, pre_shuffle = plan_of(evaluation.sample_predictions(spark, folder)).split(
        "Exchange"
    )
    assert "WindowGroupLimit" in pre_shuffle


@pytest.mark.parametrize(
    "query",
    [
        alignment.source_quality,
        detection.backfill_summary,
        detection.calibrate_by_cutoff,
        detection.anomaly_timeline,
        evaluation.roc_auc,
        evaluation.cutoff_tradeoff,
        features.stratified_split,
        features.class_balance,
        features.rule_score_auc,
        history.dataset_summary,
        polls.latest_archive,
        polls.latest_vix,
    ],
)
def test_plans_avoid_broadcast_cartesian_single_partition_and_python_udfs(
    spark, folder, plan_of, query
):
    with settings(spark, NO_BROADCAST):
        plan = plan_of(query(spark, folder))
    assert not re.search("Broadcast|Cartesian|SinglePartition|EvalPython", plan)


def test_documents_are_repartitioned_only_with_fewer_files_than_cores(
    spark, sources, tmp_path, plan_of
):
    assert "Exchange" in plan_of(sources.read("polls"))
    shuffled = []
    for _ in range(spark.sparkContext.defaultParallelism):
        write_landing_file(sources.scan("polls").toArrow(), tmp_path / "polls.parquet")
        shuffled.append(
            "Exchange" in plan_of(Sources(spark, str(tmp_path)).read("polls"))
        )
    assert shuffled == [True, True, True, False]


def test_missing_totals_check_pushes_down_batch_id_filter(sources, lake, plan_of):
    stream_sentiment(sources, lake)
    next_batch_df = materialize(lake.article_totals.read()).withColumn(
        "batch_id", lit(1)
    )
    assert "EqualNullSafe(batch_id,1)" in plan_of(
        lake.article_totals.missing(next_batch_df)
    )


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(3)).inputFiles()
    )
    with staged(spark.range(3)) as staged_df:
        assert all(checkpoint_dir in path for path in staged_df.inputFiles())
        assert staged_df.count() == 3


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
