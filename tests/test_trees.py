"""Test that batch scoring matches MLlib's row-by-row predictions."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql.functions import col

from crosscurrent.operators.features import live_feature_vector
from crosscurrent.operators.model import (
    Boosting,
    CrashModel,
    predict_crash,
    train_crash_model,
)
from crosscurrent.operators.scoring import detect_anomalies
from crosscurrent.operators.trees import parse_trees
from tests.support import (
    assert_same_rows,
    make_df,
    collect_by_key,
    collect_records,
    settings,
)

SCHEMA = "id int, x double, y double, z double, did_crash int"
FEATURES = ["x", "y", "z"]


@pytest.fixture(scope="module")
def noise(spark):
    rng = random.Random(1)
    rows = [
        (n, rng.gauss(), rng.gauss() * 1e-9, rng.gauss() * 1e9, rng.randrange(2))
        for n in range(4000)
    ]
    return make_df(spark, SCHEMA, rows)


@pytest.fixture(scope="module")
def model(noise):
    return train_crash_model(noise, FEATURES, ["id"], Boosting(trees=3))


def score_with_pipeline(model, df, key):
    probability = vector_to_array(col("probability"))[1].alias("crash_probability")
    return collect_records(model.pipeline.transform(df).select(key, probability))


def forbid_gbt_transform(monkeypatch):
    monkeypatch.setattr(
        GBTClassificationModel,
        "transform",
        lambda *_: pytest.fail("Rows were scored one by one"),
    )


@pytest.mark.parametrize(("depth", "least_leaves"), [(0, 1), (5, 8), (20, 257)])
def test_batch_predictions_match_mllib(spark, noise, monkeypatch, depth, least_leaves):
    params = Boosting(trees=2, depth=depth, min_leaf_rows=1)
    model = train_crash_model(noise, FEATURES, ["id"], params)
    trees = parse_trees(model.ensemble)
    assert max(len(leaves) for _, leaves in trees) >= least_leaves

    edge_cases = [None, math.nan, math.inf, -math.inf, -0.0]
    for threshold in (root[1] for root, leaves in trees if len(leaves) > 1):
        edge_cases += [threshold, math.nextafter(threshold, math.inf)]
    df = noise.union(
        make_df(spark, SCHEMA, [(-n, v, v, v, 0) for n, v in enumerate(edge_cases, 1)])
    )
    expected_rows = score_with_pipeline(model, df, "id")
    forbid_gbt_transform(monkeypatch)
    assert_same_rows(model.predict(df).select("id", "crash_probability"), expected_rows)


def test_predictions_are_independent_of_arrow_batch_size(spark, noise, model):
    expected_by_id = collect_by_key(model.predict(noise), "id")
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert collect_by_key(model.predict(noise), "id") == expected_by_id


def test_parse_trees_rejects_unsupported_split(model, monkeypatch):
    debug_string = model.ensemble.toDebugString.replace(" <= ", " in ", 1)
    monkeypatch.setattr(GBTClassificationModel, "toDebugString", debug_string)
    with pytest.raises(ValueError, match="Could read"):
        parse_trees(model.ensemble)


def test_loaded_model_scores_ticks_in_single_arrow_udf_pass(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(2)
    signals = [
        (n, rng.gauss(-0.3, 0.3), rng.gauss(), rng.uniform(10, 45)) for n in range(500)
    ]
    schema = "tick_id bigint, sentiment double, market_return double, vix double"
    ticks_df = detect_anomalies(make_df(spark, schema, signals))
    features_df = live_feature_vector(ticks_df)
    labelled_df = features_df.withColumn(
        "did_crash", col("vix") - 9 * col("market_return") > 35
    )
    trained_model = train_crash_model(
        labelled_df, key=["tick_id"], boosting=Boosting(trees=3)
    )
    trained_model.save(spark, str(tmp_path))
    expected_rows = score_with_pipeline(trained_model, features_df, "tick_id")

    forbid_gbt_transform(monkeypatch)
    actual_df = predict_crash(ticks_df, CrashModel.load(spark, str(tmp_path)))
    assert_same_rows(actual_df.select("tick_id", "crash_probability"), expected_rows)
    assert (
        actual_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )
