"""Approximate aggregations using bounded-size sketches, to avoid shuffling every id."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    expr,
    isnotnull,
    least,
    lit,
    percentile_approx,
    spark_partition_id,
    substring,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    xxhash64,
)

from tillworks.functions.dates import iso_date, month_start
from tillworks.functions.text import literal, quoted
from tillworks.scratch import materialize

# A Theta sketch keeps the 2^13 smallest hashes: at most 64 KB, with a standard error near 1.1%.
# It depends only on the set of households, never on the number or order of their lines.
SKETCH_SIZE_LOG2 = 13
MERGE_BUCKETS = 64


def _household_sketch() -> Column:
    # Hash first so that an empty id is counted; the sketch ignores empty strings.
    return theta_sketch_agg(xxhash64("household_id"), SKETCH_SIZE_LOG2).alias("sketch")


def brand_month_sketches(enriched: DataFrame) -> DataFrame:
    """Build a Theta sketch of purchasing households for each brand and month."""
    return (
        enriched.filter(isnotnull("brand"))
        .groupBy("brand", month_start("transaction_date").alias("month_start"))
        .agg(count("*").alias("line_count"), _household_sketch())
    )


def household_reach(sketches: DataFrame) -> DataFrame:
    """Estimate each brand's distinct households per month and for ``all`` months from sketches."""
    periods = array(substring(iso_date("month_start"), 1, 7), lit("all"))
    household_estimate = theta_sketch_estimate(
        theta_union_agg("sketch", SKETCH_SIZE_LOG2)
    )
    return (
        sketches.withColumn("period_label", explode(periods))
        .groupBy("brand", "period_label")
        .agg(
            F.sum("line_count").alias("line_count"),
            household_estimate.alias("household_estimate"),
        )
    )


def audience_overlap(enriched: DataFrame) -> DataFrame:
    """Estimate the household union and intersection sizes for each pair of categories.

    Combines one sketch per category to avoid a self-join on households. The product hierarchy
    bounds the number of categories, and therefore the result size.
    """
    category_sketches = materialize(
        enriched.filter(isnotnull("category"))
        .groupBy("category")
        .agg(_household_sketch())
    )
    subsequent_categories = F.filter(
        "categories", lambda category: category > col("category_a")
    )
    union_size = theta_sketch_estimate(
        theta_union("sketch_a", "sketch_b", SKETCH_SIZE_LOG2)
    )
    intersection_size = theta_sketch_estimate(
        theta_intersection("sketch_a", "sketch_b")
    )
    return (
        category_sketches.toDF("category_a", "sketch_a")
        .withColumn(
            "categories", category_sketches.agg(collect_list("category")).scalar()
        )
        .repartition("category_a")
        .withColumn("category_b", explode(subsequent_categories))
        .join(category_sketches.toDF("category_b", "sketch_b"), "category_b")
        .withColumns(
            {"either_estimate": union_size, "both_estimate": intersection_size}
        )
        .select(
            "category_a",
            "category_b",
            "either_estimate",
            least("both_estimate", "either_estimate").alias("both_estimate"),
        )
    )


def basket_quantiles(
    baskets: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate quantiles of basket spend per store, each within ``rank_error`` of its rank."""
    quantiles = percentile_approx(
        "total_spend",
        [percentile / 100 for percentile in percentiles],
        math.ceil(1 / rank_error),
    )
    return baskets.groupBy("store_id").agg(
        count("*").alias("basket_count"),
        *[
            quantiles[index].alias(f"p{percentile}")
            for index, percentile in enumerate(percentiles)
        ],
    )


def heavy_keys(
    lines: DataFrame, columns: Sequence[str], min_share: float = 0.005
) -> DataFrame:
    """Find heavy hitters (values in at least ``min_share`` of the lines) in a single pass.

    Sketches are merged in buckets so that no single task merges them all, then the bucket counts
    are summed. The error is under a quarter of ``min_share``, so a threshold of three quarters of
    it gives no false negatives, and no false positives below half of ``min_share``.
    """
    max_items_tracked = math.ceil(28 / min_share)
    sketch_exprs = [
        f"{literal(c)}, approx_top_k({quoted(c)}, {max_items_tracked}, {max_items_tracked})"
        for c in columns
    ]
    return (
        lines.groupBy(spark_partition_id() % MERGE_BUCKETS)
        .agg(
            count("*").alias("lane_lines"),
            expr(f"map({', '.join(sketch_exprs)}) AS sketches"),
        )
        .selectExpr("lane_lines", "explode(sketches) AS (key_column, leaders)")
        .selectExpr(
            "lane_lines", "key_column", "posexplode_outer(leaders) AS (place, leader)"
        )
        .groupBy("key_column", col("leader.item").alias("key_value"))
        .agg(
            F.sum("leader.count").alias("line_estimate"),
            expr("sum(if(place > 0, 0, lane_lines)) AS lanes_once"),
        )
        .withColumn(
            "total_lines", F.sum("lanes_once").over(Window.partitionBy("key_column"))
        )
        .filter(isnotnull("key_value"))
        .filter(col("line_estimate") >= 0.75 * min_share * col("total_lines"))
        .drop("lanes_once")
    )
