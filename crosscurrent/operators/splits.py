"""Train/test splits and class balance statistics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
)

from crosscurrent.operators.ranking import nth_by_hash
from crosscurrent.signals import DAY_KEY, series_window

TRAIN, TEST = "train", "test"
TEST_PERCENT = 20
SEED = 42


def is_train() -> Column:
    """Return whether a row belongs to the training set."""
    return col("split") == TRAIN


def is_test() -> Column:
    """Return whether a row belongs to the test set."""
    return col("split") == TEST


def chronological_split(
    rows: DataFrame, test_percent: int = TEST_PERCENT, window: WindowSpec | None = None
) -> DataFrame:
    """Add ``row_no`` and ``split``, assigning the earliest rows to train and the rest to test.

    The training set size is rounded down. Rows are split per series unless another ordered
    ``window`` is given.
    """
    window = window or series_window()
    row_no = row_number().over(window)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_train_row = row_no.cast("bigint") * 100 <= count("*").over(unbounded_window) * (
        100 - test_percent
    )
    return rows.withColumns(
        {"row_no": row_no, "split": when(is_train_row, TRAIN).otherwise(TEST)}
    )


def _allocate_test_counts(
    class_sizes: Mapping[int, int], test_percent: int
) -> dict[int, int]:
    """Allocate test rows proportionally by class. Rounding up cumulatively keeps the sum exact."""
    test_counts: dict[int, int] = {}
    cumulative_rows = 0
    for label, size in sorted(class_sizes.items()):
        cumulative_rows += size
        test_counts[label] = (cumulative_rows * test_percent + 99) // 100 - sum(
            test_counts.values()
        )
    return test_counts


def stratified_split(
    rows: DataFrame,
    test_percent: int = TEST_PERCENT,
    seed: int = SEED,
    key: Sequence[str] = DAY_KEY,
) -> DataFrame:
    """Add ``split`` with a random test set of exact size that preserves class proportions.

    Rows are ranked by a seeded hash of their unique ``key``, and the lowest hashes in each class
    form the test set. Finding each cutoff takes a few passes over the key and label, so ``rows``
    should be materialized; the rows themselves are never shuffled. The split is independent of row
    order and partitioning.

    Adjacent days share most of their label horizon, so ``chronological_split`` is less prone to
    data leakage.
    """
    label = col("did_crash")
    sort_key = [xxhash64(lit(seed), *key).alias("draw"), *key]
    class_sizes = dict(rows.groupBy(label).count().collect())
    is_test_row = lit(False)
    for label_value, test_count in _allocate_test_counts(
        class_sizes, test_percent
    ).items():
        if test_count:
            sort_keys_df = rows.filter(label == label_value).select(*sort_key)
            cutoff = struct(
                *map(
                    lit, nth_by_hash(sort_keys_df, test_count, class_sizes[label_value])
                )
            )
            is_test_row |= (label == label_value) & (
                struct(*sort_key) <= cutoff.cast(sort_keys_df.schema)
            )
    return rows.withColumn("split", when(is_test_row, TEST).otherwise(TRAIN))


def class_balance(rows: DataFrame) -> DataFrame:
    """Return label counts and shares per split and overall (``all``), plus training weights."""
    row_count = col("row_count")
    split_window = Window.partitionBy("split")
    negative_count = F.sum(when(col("did_crash") == 0, row_count).otherwise(0)).over(
        split_window
    )
    return (
        rows.groupBy("split", "did_crash")
        .count()
        .withColumn("split", explode(array("split", lit("all"))))
        .repartition("split")
        .groupBy("split", "did_crash")
        .agg(F.sum("count").alias("row_count"))
        .withColumns(
            {
                "row_share": row_count / F.sum(row_count).over(split_window),
                "class_weight": when(is_train(), negative_count / row_count),
            }
        )
    )
