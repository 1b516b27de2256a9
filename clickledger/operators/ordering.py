"""Distributed row numbering and running sums for data too large to sort in one task.

Rows are range-partitioned into partitions of roughly equal size. Each partition is processed
independently, then offset by the total of the preceding partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from clickledger.operators.steps import sized
from clickledger.session import materialize

# `monotonically_increasing_id` stores the row index within a partition in its lower 33 bits.
MAX_ROWS_PER_PARTITION = 2**33


def row_index_in_partition() -> Column:
    """Return the zero-based index of each row within its partition."""
    return monotonically_increasing_id() % MAX_ROWS_PER_PARTITION


def range_partition(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition rows and add a partition ID, `slice`, that is non-decreasing in sort order.

    Range boundaries are sampled, so cache or materialize the result before reusing it.
    Ties on all sort columns are broken by input partition ID.
    """
    return (
        df.withColumn("slice", spark_partition_id())
        .repartitionByRange(*order_by, "slice")
        .withColumn("slice", spark_partition_id())
    )


def _compute_partition_offsets(
    partitioned: DataFrame, key: Sequence[str], value: Column
) -> DataFrame:
    """For each key and partition, sum `value` over that key's preceding partitions."""
    preceding_window = (
        Window.partitionBy(*key)
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset = coalesce(F.sum("subtotal").over(preceding_window), lit(0))
    subtotals = partitioned.groupBy(*key, "slice").agg(F.sum(value).alias("subtotal"))
    if not key:
        # There is only one subtotal per partition, and the global window needs them in one task.
        subtotals = subtotals.coalesce(1)
    return subtotals.select(*key, "slice", offset.alias("opening_sum"))


def with_running_sum(
    partitioned: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add a per-key running sum to the output of `range_partition` on `key`, then `order_by`."""
    running_window = (
        Window.partitionBy(*key, "slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned.join(
            _compute_partition_offsets(partitioned, key, value), [*key, "slice"]
        )
        .withColumn(output_col, col("opening_sum") + F.sum(value).over(running_window))
        .drop("opening_sum", "slice")
    )


def range_partition_with_index(
    df: DataFrame, order_by: Sequence[Column | str], index_col: str
) -> DataFrame:
    """Range-partition and sort rows, then add a zero-based index within each partition."""
    return (
        range_partition(df, order_by)
        .sortWithinPartitions(*order_by)
        .withColumn(index_col, row_index_in_partition())
    )


def with_global_index(
    df: DataFrame,
    order_by: Sequence[Column | str],
    index_col: str,
    size_bytes: int | None = None,
) -> DataFrame:
    """Add a zero-based index in global sort order. Coalesce partitions if `size_bytes` is given."""
    partitioned = range_partition_with_index(df, order_by, index_col)
    partitioned = materialize(
        partitioned if size_bytes is None else sized(partitioned, size_bytes)
    )
    # Safe to broadcast: there is one offset per shuffle partition, regardless of row count.
    offsets = broadcast(_compute_partition_offsets(partitioned, [], lit(1)))
    return (
        partitioned.join(offsets, "slice")
        .withColumn(index_col, col("opening_sum") + col(index_col))
        .drop("opening_sum", "slice")
    )


def rank_top_n(
    df: DataFrame, order_by: Sequence[Column | str], count: int, rank_col: str
) -> DataFrame:
    """Return the top `count` rows, ranked from 1. Each task emits only its local top `count`."""
    top_rows = df.orderBy(*order_by).limit(count)
    return top_rows.withColumn(rank_col, row_number().over(Window.orderBy(*order_by)))
