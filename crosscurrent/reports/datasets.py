"""Training set reports: row counts, labels, and comparisons with the rule and live features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    struct,
    trunc,
    try_divide,
    when,
)

from crosscurrent.functions.numbers import percentage
from crosscurrent.operators.auc import class_counts
from crosscurrent.operators.features import GOLD_FEATURES, stateless_features
from crosscurrent.operators.labels import SEVERE, has_full_horizon, same_day_crash
from crosscurrent.operators.splits import is_test, is_train
from crosscurrent.operators.training_sets import is_complete

# Absolute tolerance for treating two feature values as equal.
DIFF_TOLERANCE = 1e-9


def _is_severe() -> Column:
    return col("crash_severity") == SEVERE


def dataset_summary(dataset: DataFrame, by: Sequence[str]) -> DataFrame:
    """Summarize days, split sizes, crashes and anomalies per group of the 30-feature dataset."""
    counts = dataset.groupBy(*by).agg(
        count("*").alias("total_days"),
        count_if(is_train()).alias("train_rows"),
        count_if(is_test()).alias("test_rows"),
        count_if("did_crash").alias("crash_days"),
        count_if(col("is_anomaly") == 1).alias("anomaly_days"),
        count_if(col("is_high_risk") == 1).alias("high_days"),
        count_if(col("is_medium_risk") == 1).alias("medium_days"),
    )
    return counts.withColumns(
        {
            "crash_pct": percentage(col("crash_days"), col("total_days")),
            "anomaly_pct": percentage(col("anomaly_days"), col("total_days")),
        }
    )


def etl_row_audit(candidates: DataFrame) -> DataFrame:
    """Count kept and dropped gold candidates per series, with label counts for the kept rows."""
    is_kept = col("is_kept")
    return (
        candidates.withColumn("is_kept", is_complete())
        .withColumn("did_crash", when(is_kept, col("did_crash")))
        .groupBy("series_id")
        .agg(
            count("*").alias("rows_in"),
            count_if(is_kept).alias("rows_out"),
            count_if(~is_kept).alias("rows_dropped"),
            *class_counts(),
            count_if(is_kept & _is_severe()).alias("severe_rows"),
        )
        .withColumn("crash_pct", percentage(col("crash_rows"), col("rows_out")))
    )


def label_agreement(labelled: DataFrame) -> DataFrame:
    """Cross-tabulate the same-day and forward crash labels by month."""
    same_day = same_day_crash()
    forward = col("did_crash") == 1
    return (
        labelled.filter(has_full_horizon() & isnotnull("market_return"))
        .groupBy(trunc("metric_date", "month").alias("month_start"))
        .agg(
            count_if(same_day & forward).alias("both_labels"),
            count_if(same_day & ~forward).alias("same_day_only"),
            count_if(~same_day & forward).alias("forward_only"),
            count_if(~same_day & ~forward).alias("neither_label"),
        )
    )


def rule_crash_rates(labelled: DataFrame) -> DataFrame:
    """Compute the forward crash rate and its lift per risk level and divergence type."""
    group_stats = (
        labelled.filter(has_full_horizon())
        .groupBy("risk_level", "divergence_type")
        .agg(
            count("*").alias("day_count"),
            F.sum("did_crash").alias("crash_days"),
            count_if(_is_severe()).alias("severe_days"),
            avg("did_crash").alias("crash_rate"),
            avg("forward_drop").alias("mean_forward_drop"),
        )
    )
    # collect_list is bounded: 3 risk levels and 6 divergence types give at most 18 groups.
    with_overall_rate = group_stats.agg(
        collect_list(struct("*")).alias("ratings"),
        (F.sum("crash_days") / F.sum("day_count")).alias("overall_rate"),
    ).select(inline("ratings"), "overall_rate")
    *leading_cols, mean_drop_col = group_stats.columns
    lift = try_divide("crash_rate", "overall_rate").alias("lift")
    return with_overall_rate.select(*leading_cols, lift, mean_drop_col)


def live_feature_skew(gold: DataFrame) -> DataFrame:
    """Measure training-serving skew between each gold feature and its live approximation.

    Features without an approximation use the same logic in both paths, so their skew is zero.
    """
    live_features = stateless_features()

    def compute_abs_diff(name: str) -> Column:
        abs_diff = F.abs(col(name) - live_features[name])
        return when(abs_diff > DIFF_TOLERANCE, abs_diff).otherwise(0.0).alias(name)

    def summarize_skew(name: str) -> Column:
        diff = col(name) if name in live_features else col("no_gap")
        return struct(lit(name), count("*"), count_if(diff > 0), avg(diff), F.max(diff))

    return (
        gold.select(*map(compute_abs_diff, live_features), lit(0.0).alias("no_gap"))
        .agg(array(*map(summarize_skew, GOLD_FEATURES)).alias("lines"))
        .select(inline("lines"))
        .toDF("feature_name", "row_count", "differing_rows", "mean_gap", "max_gap")
        .filter(col("row_count") > 0)
    )
