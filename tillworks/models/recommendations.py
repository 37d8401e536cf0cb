"""Product recommendations per household.

Grocery purchases are mostly repeat purchases. The model is a Dirichlet-multinomial: a household's
preferences are its own purchase counts plus pseudo-counts proportional to overall product
popularity. The prior weight (total pseudo-count) is fitted to observed repeat-purchase rates.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count_distinct,
    desc,
    explode,
    expr,
    lit,
    try_divide,
)

from tillworks.operators.frames import global_aggregate, top_per_group
from tillworks.scratch import materialize

WEIGHT_WITHOUT_HABITS = 1e6


def _prior_weight(household_stats: DataFrame, product_shares: DataFrame) -> float:
    """Estimate the prior weight by the method of moments, weighting all households equally."""
    pair_count = expr("all_purchases * (all_purchases - 1)")
    repeat_rate = (
        household_stats.agg(avg(try_divide("matching_pairs", pair_count))).first()[0]
        or 0.0
    )
    baseline_rate = product_shares.agg(F.sum(expr("share * share"))).first()[0] or 0.0
    if repeat_rate <= baseline_rate:
        return WEIGHT_WITHOUT_HABITS
    return max(1.0, (1 - repeat_rate) / (repeat_rate - baseline_rate))


def product_recommendations(
    lines: DataFrame, as_of: date, count: int = 10
) -> DataFrame:
    """Return the top ``count`` products per household, using only lines dated before ``as_of``.

    ``score`` is the probability that the product is the household's next purchase. A product it
    has never bought cannot outscore the ``count`` most popular ones, so limiting candidates to
    those and its past purchases still gives an exact ranking.
    """
    history = materialize(
        lines.filter(col("transaction_date") < as_of)
        .groupBy("household_id", "product_id")
        .agg(count_distinct("transaction_date").alias("purchases"))
    )
    product_shares = materialize(
        history.groupBy("product_id")
        .agg(F.sum("purchases").alias("share"))
        .withColumn(
            "share", col("share") / global_aggregate(history, F.sum("purchases"))
        )
    )
    household_stats = history.groupBy("household_id").agg(
        F.sum("purchases").alias("all_purchases"),
        F.sum(expr("purchases * (purchases - 1)")).alias("matching_pairs"),
    )
    prior_weight = _prior_weight(household_stats, product_shares)

    popular_products = product_shares.orderBy(desc("share"), "product_id").limit(count)
    popular_ids = global_aggregate(popular_products, collect_list("product_id"))
    popular_candidates = household_stats.withColumn("popular", popular_ids).select(
        "household_id",
        explode("popular").alias("product_id"),
        lit(0).alias("purchases"),
    )
    candidates = (
        history.unionByName(popular_candidates)
        .groupBy("household_id", "product_id")
        .agg(F.sum("purchases").alias("purchases"))
        .join(product_shares, "product_id")
        .withColumn("taste", col("purchases") + prior_weight * col("share"))
    )
    sort_order = ["taste DESC", "product_id"]
    return (
        top_per_group(candidates, ["household_id"], sort_order, count, "offer_rank")
        .join(household_stats, "household_id")
        .withColumn("score", col("taste") / (col("all_purchases") + prior_weight))
        .select("household_id", "offer_rank", "product_id", "score")
    )
