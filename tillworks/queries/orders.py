"""Queries for the order flow's tables and their standard aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillworks.operators import orders
from tillworks.queries.settings import promo_discount_threshold
from tillworks.schemas import CATALOG, ORDER_LINES
from tillworks.sources.feeds import read_raw


def fact_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Clean and deduplicate raw order lines, and compute each line's net value."""
    return orders.fact_transactions(read_raw(spark, folder, ORDER_LINES))


def dim_products(spark: SparkSession, folder: str) -> DataFrame:
    """Build the product dimension with its category hierarchy."""
    return orders.dim_products(read_raw(spark, folder, CATALOG))


def enrich_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich cleaned order lines with the catalog's product name, category hierarchy and brand."""
    return orders.enrich_order_lines(
        fact_transactions(spark, folder), dim_products(spark, folder)
    )


def household_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Report each household's weekly spend, order count, basket size and category count."""
    return orders.household_weekly(enrich_order_lines(spark, folder))


def household_category_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Break down each household's weekly spend by category."""
    return orders.household_category_mix(enrich_order_lines(spark, folder))


def promo_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each product's promotion lift by comparing promoted and baseline order lines."""
    return orders.promo_lift(
        fact_transactions(spark, folder), promo_discount_threshold(spark)
    )


def category_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate line counts, units and spend at each level of the category hierarchy."""
    return orders.category_rollup(enrich_order_lines(spark, folder))


def category_affinity(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each household's affinity for each category, relative to all households."""
    return orders.category_affinity(enrich_order_lines(spark, folder))


def order_basket_size(spark: SparkSession, folder: str) -> DataFrame:
    """Report the size and value of every order."""
    return orders.order_basket_size(fact_transactions(spark, folder))
