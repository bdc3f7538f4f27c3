"""Row numbering, top-N and n-th row selection without moving a whole table or group to one task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    get,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
)

from crosscurrent.session import checkpointed

# Maximum rows to sort in a single task, and the number of hash bits resolved per counting pass.
SORTABLE_ROWS = 5_000
BITS_PER_PASS = 12

# ``monotonically_increasing_id`` stores the row index within a partition in its lower 33 bits.
_ROW_INDEX_MASK = 2**33 - 1


def top_n_per_group(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    count: int,
    name: str,
) -> DataFrame:
    """Return the top ``count`` rows per group, with a 1-based row number in column ``name``.

    For counts up to ``spark.sql.optimizer.windowGroupLimitThreshold``, Spark applies the limit to
    each partition before the shuffle, so large groups do not cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn(name, row_number).filter(col(name) <= count)


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a 1-based global row number as ``name``. ``order_by`` must not produce ties.

    Rows are range-partitioned and sorted, then each partition's row indexes are offset by the total
    size of the preceding partitions. Range boundaries are sampled, so the sorted rows are
    checkpointed to ensure that a retried task reads the same partition that was counted.
    """
    sorted_df = checkpointed(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("range_no", spark_partition_id())
        .withColumn(
            "range_row", monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
        )
    )
    partition_sizes = dict(sorted_df.groupBy("range_no").count().collect())
    preceding_sizes = (
        partition_sizes.get(partition_id, 0)
        for partition_id in range(max(partition_sizes, default=0))
    )
    partition_offset = get(
        lit(list(accumulate(preceding_sizes, initial=1))), "range_no"
    )
    return sorted_df.select(
        *df.columns, (partition_offset + col("range_row")).alias(name)
    )


def nth_by_hash(df: DataFrame, rank: int, row_count: int) -> Row:
    """Return the row at 1-based ``rank`` among ``row_count`` rows ordered by all columns.

    The first column must be a 64-bit hash. Uses radix selection: each pass counts rows by hash
    prefix and keeps the bucket containing the target rank, until few enough rows remain to sort.
    Only counts are shuffled.
    """
    shift = 64
    while row_count > SORTABLE_ROWS and shift > 0:
        shift = max(shift - BITS_PER_PASS, 0)
        bucket = shiftright(df.columns[0], shift)
        for bucket_id, row_count in sorted(df.groupBy(bucket).count().collect()):
            if rank <= row_count:
                df = df.filter(bucket == bucket_id)
                break
            rank -= row_count
    return df.orderBy(*df.columns).offset(rank - 1).first()
