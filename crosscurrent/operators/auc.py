"""Area under the ROC curve: the fraction of (crash, normal) pairs in which the crash scores higher.

Pairs are counted from cumulative sums and never materialized. A tie counts as half. Every function
takes rows with a ``did_crash`` label of 0 or 1 and a finite score.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    floor,
    rank,
    try_divide,
    when,
)

from crosscurrent.session import materialize

# The AUC threshold that must be exceeded for each grade.
GRADES = {"excellent": 0.9, "good": 0.8, "decent": 0.7}

BANDS_PER_PARTITION = 4
BINS_PER_ERROR = 4


def class_counts() -> list[Column]:
    """Return the aggregate expressions ``crash_rows`` and ``normal_rows``."""
    label = col("did_crash")
    return [
        count_if(label == 1).alias("crash_rows"),
        count_if(label == 0).alias("normal_rows"),
    ]


def _pair_count() -> Column:
    return col("crash_rows").cast("double") * col("normal_rows")


def _pair_fraction(count_col: str) -> Column:
    return try_divide(count_col, _pair_count())


def _merge_range_counts(
    ranges: DataFrame, keys: Sequence[str], order_col: str, *sum_cols: str
) -> DataFrame:
    """Merge counts across score ranges. A crash also outranks every normal row in a lower range."""
    window = (
        Window.partitionBy(*keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    normal_rows_below = F.sum("normal_rows").over(window) - col("normal_rows")
    return (
        ranges.withColumn(
            "wins", col("wins") + col("crash_rows").cast("double") * normal_rows_below
        )
        .groupBy(*keys)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("crash_rows", "normal_rows", "wins", *sum_cols)
            )
        )
    )


def _compute_auc(group_counts: DataFrame, by: Sequence[str]) -> DataFrame:
    return group_counts.select(
        *by, "crash_rows", "normal_rows", _pair_fraction("wins").alias("auc")
    )


def _with_score_bands(scored: DataFrame, score: str) -> DataFrame:
    """Add ``band``, the score's quantile bucket, to split rows into ranges of similar size."""
    num_bands = (
        int(scored.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        * BANDS_PER_PARTITION
    )
    quantiles = scored.approxQuantile(
        score, [n / num_bands for n in range(1, num_bands)], 0.25 / num_bands
    )
    splits = sorted({-math.inf, 0.0, math.inf, *quantiles})
    return Bucketizer(splits=splits, inputCol=score, outputCol="band").transform(scored)


def roc_auc(
    scored: DataFrame, by: Sequence[str], score: str = "probability"
) -> DataFrame:
    """Compute the exact ``auc`` per group, for groups of any size; null if a group lacks a class.

    Tied scores are aggregated before the shuffle. Distinct scores are ranked within quantile bands,
    so neither a large group nor a dense score range ends up in a single task. The band boundaries
    only distribute the work and do not affect the result.
    """
    without_negative_zero = (col(score) + 0.0).alias(score)
    score_counts = (
        _with_score_bands(scored.select(*by, "did_crash", without_negative_zero), score)
        .groupBy(*by, "band", score)
        .agg(*class_counts())
        .withColumn("wins", _pair_count() / 2)
    )
    return _compute_auc(
        _merge_range_counts(
            _merge_range_counts(score_counts, [*by, "band"], score), by, "band"
        ),
        by,
    )


def approx_roc_auc(
    scored: DataFrame,
    by: Sequence[str],
    score: str = "probability",
    error: float = 0.005,
) -> DataFrame:
    """Estimate ``auc`` per group to within ``error``, for scores in [0, 1]. Class counts are exact.

    One pass counts the classes in narrow bins, so only histograms are shuffled. Pairs within a bin
    count as ties, and their number bounds the error. The rare groups whose scores are too tightly
    clustered to meet that tolerance fall back to the exact computation.
    """
    bins = (
        scored.groupBy(*by, floor(col(score) * (BINS_PER_ERROR / error)).alias("bin"))
        .agg(*class_counts(), (F.min(score) < F.max(score)).alias("is_mixed"))
        .withColumn("wins", _pair_count() / 2)
        .withColumn("doubt", when(col("is_mixed"), col("wins")).otherwise(0.0))
    )
    group_counts = materialize(_merge_range_counts(bins, by, "bin", "doubt"))
    exceeds_tolerance = col("doubt") > _pair_count() * error
    fallback_keys = group_counts.filter(exceeds_tolerance).select(*by)
    if fallback_keys.isEmpty():
        return _compute_auc(group_counts, by)
    fallback_rows = scored.select(*by, "did_crash", score).join(
        fallback_keys, list(by), "left_semi"
    )
    exact_auc = roc_auc(materialize(fallback_rows), by, score)
    return _compute_auc(group_counts.filter(~exceeds_tolerance), by).unionByName(
        exact_auc
    )


def series_auc(daily: DataFrame, **scores: str) -> DataFrame:
    """Compute the exact AUC of each named score column per series, from the rank sum of crashes.

    A series has one row per day, so it is ranked within its partition, without another shuffle.
    """
    crash_count = col("crash_rows")

    def crash_rank(score: str) -> Column:
        window = Window.partitionBy("series_id").orderBy(score)
        average_rank = (rank().over(window) + count("*").over(window)) / 2
        return col("did_crash") * average_rank

    return (
        daily.withColumns({name: crash_rank(score) for name, score in scores.items()})
        .groupBy("series_id")
        .agg(*class_counts(), *(F.sum(name).alias(name) for name in scores))
        .withColumns(
            {name: col(name) - crash_count * (crash_count + 1) / 2 for name in scores}
        )
        .withColumns({name: _pair_fraction(name) for name in scores})
    )


def auc_grade(metrics: DataFrame) -> DataFrame:
    """Add a ``grade`` label for ``auc``, or null if it exceeds none of the thresholds."""
    grade_exprs = (
        when(col("auc") > threshold, grade) for grade, threshold in GRADES.items()
    )
    return metrics.withColumn("grade", coalesce(*grade_exprs))
