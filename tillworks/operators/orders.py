"""The order model: its fact table, product dimension and standard aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    grouping_id,
    isnotnull,
    nullifzero,
    try_divide,
    when,
)

from tillworks.functions.aggregates import count_distinct_labels, total
from tillworks.functions.dates import parse_date, week_start
from tillworks.functions.numbers import clip_lower, to_cents, safe_amount_ratio
from tillworks.functions.text import quoted, strip
from tillworks.operators.casting import cast_to_schema
from tillworks.operators.cleaning import ROW_NO, deduplicate_and_cast
from tillworks.operators.frames import global_aggregate, with_column_no_pushdown
from tillworks.operators.sieve import deduplicate_valid
from tillworks.schemas import CATALOG, ORDER_LINES
from tillworks.scratch import materialize

LINE_KEY = ["order_id", "product_id"]
WEEK_KEY = ["household_id", "week_start"]
LINE_IDS = ["order_id", "household_id", "product_id"]
FACT_COLUMNS = [
    *LINE_IDS,
    "quantity",
    "unit_price",
    "discount",
    "transaction_date",
    "line_total",
]
PRODUCT_ATTRIBUTES = ["product_name", "category", "subcategory", "brand"]
# An order line's value before its discount.
GROSS_VALUE = "quantity * unit_price"


def is_promoted(threshold: float = 0.0) -> Column:
    """True if the discount (an amount per line, not per unit) exceeds ``threshold``."""
    return expr(f"discount > {float(threshold)}D")


def valid_order_lines(lines: DataFrame) -> DataFrame:
    """Normalise raw or typed order lines and drop those missing an ID or a valid date.

    Duplicates are kept. ``line_total`` is net of the discount, and is negative when the discount
    exceeds the line's gross value.
    """
    with_date = with_column_no_pushdown(
        lines, "transaction_date", parse_date("order_timestamp")
    )
    amounts = {
        "quantity": clip_lower("quantity", 0),
        "unit_price": clip_lower("price", 0),
        "discount": expr("greatest(discount, 0)"),
    }
    return (
        cast_to_schema(with_date, ORDER_LINES)
        .dropna(subset=[*LINE_IDS, "transaction_date"])
        .withColumns({name: strip(name) for name in LINE_IDS} | amounts)
        .withColumn("line_total", expr(f"{GROSS_VALUE} - discount"))
        .drop("price")
    )


def fact_transactions(lines: DataFrame, order: Sequence[str] = (ROW_NO,)) -> DataFrame:
    """Build the fact table from the first valid row per order and product."""
    key_exprs = {name: strip(name) for name in LINE_KEY}
    return deduplicate_valid(lines, key_exprs, order, valid_order_lines).select(
        FACT_COLUMNS
    )


def dim_products(catalog: DataFrame, order: Sequence[str] = (ROW_NO,)) -> DataFrame:
    """Build the product dimension from each product's first catalog row, without normalising it."""
    return (
        deduplicate_and_cast(catalog, CATALOG, order)
        .filter(isnotnull("product_id"))
        .select("product_id", *PRODUCT_ATTRIBUTES)
    )


def enrich_order_lines(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Add product attributes (null for unmatched products) and ``week_start`` to each line."""
    return facts.join(products, "product_id", "left").select(
        *map(quoted, facts.columns),
        *PRODUCT_ATTRIBUTES,
        week_start("transaction_date").alias("week_start"),
    )


def order_basket_size(facts: DataFrame) -> DataFrame:
    """Compute each order's size and spend. Assumes one fact row per order and product."""
    return facts.groupBy("order_id").agg(
        count("*").alias("line_count"),
        total("quantity").alias("item_count"),
        count("*").alias("unique_products"),
        total("line_total").alias("total_spend"),
    )


def household_weekly(enriched: DataFrame) -> DataFrame:
    """Aggregate spend, orders, units per order and distinct categories by household and week."""
    order_count = count_distinct("order_id")
    item_count = total("quantity")
    return enriched.groupBy(*WEEK_KEY).agg(
        total("line_total").alias("total_spend"),
        order_count.alias("order_count"),
        item_count.alias("item_count"),
        (item_count / order_count).alias("avg_basket_size"),
        count_distinct_labels("category").alias("category_count"),
    )


def household_category_mix(enriched: DataFrame) -> DataFrame:
    """Compute each category's share of weekly household spend; null categories form one group."""
    spend = enriched.groupBy(*WEEK_KEY, "category").agg(
        total("line_total").alias("spend")
    )
    return (
        spend.withColumn(
            "week_spend", F.sum("spend").over(Window.partitionBy(*WEEK_KEY))
        )
        .withColumn("spend_share", safe_amount_ratio("spend", "week_spend"))
        .drop("week_spend")
    )


def category_rollup(enriched: DataFrame) -> DataFrame:
    """Roll up lines, units and spend by subcategory (level 0), category (1) and overall (3)."""
    return (
        enriched.rollup("category", "subcategory")
        .agg(
            grouping_id().cast("int").alias("rollup_level"),
            count("*").alias("line_count"),
            total("quantity").alias("units"),
            total("line_total").alias("spend"),
        )
        .select(
            "rollup_level", "category", "subcategory", "line_count", "units", "spend"
        )
    )


def category_affinity(enriched: DataFrame) -> DataFrame:
    """Divide a category's share of each household's spend by its share of overall spend.

    An affinity of 1 is average. Lines with a null category are excluded from all totals.
    """
    spend = materialize(
        enriched.filter(isnotnull("category"))
        .groupBy("household_id", "category")
        .agg(total("line_total").alias("spend"))
    )
    category_totals = (
        spend.groupBy("category")
        .agg(F.sum("spend").alias("category_spend"))
        .withColumn("grand_total", global_aggregate(spend, F.sum("spend")))
    )
    spend_share = safe_amount_ratio("spend", "household_spend")
    overall_share = safe_amount_ratio("category_spend", "grand_total")
    affinity = when(
        to_cents("category_spend") != 0, try_divide(spend_share, overall_share)
    )
    return (
        spend.withColumn(
            "household_spend", F.sum("spend").over(Window.partitionBy("household_id"))
        )
        .join(category_totals, "category")
        .select(
            *spend.columns,
            spend_share.alias("household_share"),
            overall_share.alias("overall_share"),
            affinity.alias("affinity"),
        )
    )


def promo_totals(facts: DataFrame, threshold: float = 0.0) -> DataFrame:
    """Sum each product's priced lines into promo and baseline totals, additive across batches."""
    aggregates = []
    for prefix, condition in (
        ("promo", is_promoted(threshold)),
        ("base", ~is_promoted(threshold)),
    ):
        aggregates += [
            count_if(condition).alias(f"{prefix}_lines"),
            total(when(condition, col("quantity"))).alias(f"{prefix}_units"),
            total(when(condition, col("line_total"))).alias(f"{prefix}_spend"),
        ]
    return facts.filter(isnotnull("line_total")).groupBy("product_id").agg(*aggregates)


def lift_from_totals(totals: DataFrame) -> DataFrame:
    """Compute unit lift and incremental sales from ``promo_totals``.

    Both are null for a product with no promo lines or no baseline lines.
    """
    promo_avg_units = try_divide("promo_units", "promo_lines")
    base_avg_units = try_divide("base_units", "base_lines")
    expected_spend = nullifzero("promo_lines") * try_divide("base_spend", "base_lines")
    return totals.select(
        "product_id",
        "promo_lines",
        "base_lines",
        promo_avg_units.alias("promo_avg_units"),
        base_avg_units.alias("base_avg_units"),
        (try_divide(promo_avg_units, base_avg_units) - 1).alias("unit_lift"),
        (col("promo_spend") - expected_spend).alias("incremental_sales"),
    )


def promo_lift(facts: DataFrame, threshold: float = 0.0) -> DataFrame:
    """Compare each product's promo and baseline lines. The lift is descriptive, not causal."""
    return lift_from_totals(promo_totals(facts, threshold))
