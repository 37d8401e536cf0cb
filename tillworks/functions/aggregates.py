"""Aggregates whose null handling and tie-breaking differ from Spark's defaults."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    isnotnull,
    lit,
    min_by,
    negative,
    sort_array,
    struct,
    when,
)


def total(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 instead of null if there are none."""
    return coalesce(F.sum(value), lit(0))


def first_non_null(value: str, order_by: str) -> Column:
    """Return the first non-null value by ``order_by``, regardless of physical row order."""
    return expr(f"min_by({value}, if({value} IS NULL, NULL, {order_by}))")


def max_by_weight(value: Column | str, weight: Column | str) -> Column:
    """Return the non-null value with the largest weight, breaking ties by smallest value."""
    return min_by(value, when(isnotnull(value), struct(negative(weight), value)))


def count_distinct_labels(label: str) -> Column:
    """Count distinct non-null values of a product hierarchy column, from department to product.

    The product catalog bounds the set size regardless of group size. Unlike a second
    ``count_distinct``, this does not expand rows before the shuffle. Do not use for household ids.
    """
    return expr(f"bigint(size(collect_set({label})))")


def label_index(label: str, reference_df: DataFrame) -> Column:
    """Return a label's 1-based index among the 64 most frequent in ``reference_df``, else 0."""
    top_labels = (
        reference_df.groupBy(label).count().orderBy(desc("count"), label).limit(64)
    )
    sorted_labels = top_labels.agg(sort_array(collect_list(label))).scalar()
    return array_position(sorted_labels, col(label).cast("string"))


def count_distinct_labels_bitmap(label: str, index_col: str) -> Column:
    """Like ``count_distinct_labels``, but shuffles each label with a ``label_index`` as one bit."""
    bitmap = f"bit_or(if({index_col} > 0, shiftleft(1L, int({index_col} - 1)), 0L))"
    return expr(f"bit_count({bitmap})") + count_distinct_labels(
        f"if({index_col} = 0, {label}, NULL)"
    )
