"""Exact ranks, medians and positions in groups too large to sort in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    floor,
    isnotnull,
    log1p,
    signum,
    struct,
    when,
    zeroifnull,
)

from tillworks.scratch import materialize

BUCKETS_PER_LOG_UNIT = 1024


def cumulative_weights(
    df: DataFrame, value_col: str, by: Sequence[str] = (), weight: Column | None = None
) -> DataFrame:
    """Compute cumulative weights for the distinct numeric values of ``value_col`` in each group.

    Returns ``by``, ``value_col``, the ``weight`` of the rows with that value (the row count by
    default), ``weight_below`` for all smaller values, and the group's ``total_weight``.

    Values are partitioned into logarithmic buckets about 0.1% wide, which are sorted independently.
    Only the bucket totals are sorted per group, and their number is bounded by the range of a
    double.
    """
    bucket = floor(signum(value_col) * log1p(F.abs(value_col)) * BUCKETS_PER_LOG_UNIT)
    value_weights = (
        df.filter(isnotnull(value_col))
        .groupBy(*by, value_col)
        .agg((count("*") if weight is None else F.sum(weight)).alias("weight"))
        .withColumn("band", struct(*by, bucket.alias("number")))
    )

    def sum_preceding_weights(window: Window) -> Column:
        return zeroifnull(
            F.sum("weight").over(window.rowsBetween(Window.unboundedPreceding, -1))
        )

    group_window = Window.partitionBy(*[f"band.{name}" for name in by])
    bucket_offsets = (
        value_weights.groupBy("band")
        .agg(F.sum("weight").alias("weight"))
        .select(
            "band",
            sum_preceding_weights(group_window.orderBy("band.number")).alias(
                "below_band"
            ),
            F.sum("weight").over(group_window).alias("total_weight"),
        )
    )
    offset_in_bucket = sum_preceding_weights(
        Window.partitionBy("band").orderBy(value_col)
    )
    return value_weights.join(bucket_offsets, "band").select(
        *by,
        value_col,
        "weight",
        (col("below_band") + offset_in_bucket).alias("weight_below"),
        "total_weight",
    )


def value_at(value_col: str, position: Column) -> Column:
    """Aggregate ``cumulative_weights`` output to the value at a 1-based position."""
    return F.max(when(col("weight_below") < position, col(value_col)))


def median_of(value_col: str) -> Column:
    """Aggregate ``cumulative_weights`` output to the median, averaging the middle two if needed."""
    midpoint = (col("total_weight") + 1) / 2
    return (
        value_at(value_col, floor(midpoint)) + value_at(value_col, ceil(midpoint))
    ) / 2


def with_position(df: DataFrame, name: str, block: Column, index: Column) -> DataFrame:
    """Add consecutive 1-based row numbers to stored rows, ordered by ``block`` and then ``index``.

    A block is a group of rows with consecutive indexes, such as a file. Only one row per block is
    sorted to compute the block offsets. ``df`` is scanned twice.
    """
    indexed = df.withColumns({"_block": block, "_index": index})
    window = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, 0)
    block_offsets = (
        indexed.groupBy("_block")
        .agg(count("*").alias("size"), F.max("_index").alias("last_index"))
        .select(
            "_block", (F.sum("size").over(window) - col("last_index")).alias("_shift")
        )
    )
    return (
        indexed.join(materialize(block_offsets), "_block")
        .withColumn(name, col("_index") + col("_shift"))
        .drop("_block", "_index", "_shift")
    )
