"""Reports on households, stores, products and promotions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillworks.analytics import (
    copurchase,
    households,
    margins,
    promo_calendar,
    promotions,
    sales,
    sketches,
)
from tillworks.operators.revisions import product_history
from tillworks.queries import baskets, orders
from tillworks.queries.settings import create_warehouse
from tillworks.sources.feeds import read_feed


def household_rfm(spark: SparkSession, folder: str) -> DataFrame:
    """Score every household from 1 to 5 on recency, frequency and spend."""
    return households.household_rfm(baskets.clean_transactions(spark, folder))


def loyalty_tier_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compare activity and spend across loyalty tiers and household sizes."""
    return households.loyalty_tier_profile(
        baskets.household_summary(spark, folder),
        baskets.clean_households(spark, folder),
    )


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Report retention and spend for each monthly cohort of first-time shoppers."""
    return households.cohort_retention(baskets.clean_transactions(spark, folder))


def household_trip_rhythm(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each household's typical interval between trips and flag overdue households."""
    return households.household_trip_rhythm(baskets.clean_transactions(spark, folder))


def rolling_active_households(spark: SparkSession, folder: str) -> DataFrame:
    """Count active households over trailing 1-, 7- and 28-day windows for each date."""
    return households.rolling_active_households(
        baskets.clean_transactions(spark, folder)
    )


def household_monthly_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Build month-end snapshots of each household for point-in-time analysis."""
    return households.household_monthly_snapshot(
        baskets.clean_transactions(spark, folder)
    )


def store_daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Report each store's daily shoppers, units and spend, with weekly comparisons."""
    return sales.store_daily_sales(baskets.clean_transactions(spark, folder))


def weekday_department_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate sales by weekday and department, with all subtotals."""
    return sales.weekday_department_sales(baskets.enriched_lines(spark, folder))


def top_products_by_department(spark: SparkSession, folder: str) -> DataFrame:
    """List the ten best-selling products per department and month."""
    return sales.top_products_by_department(baskets.enriched_lines(spark, folder))


def brand_switching(spark: SparkSession, folder: str) -> DataFrame:
    """Count brand transitions between a household's consecutive purchases in a category."""
    return sales.brand_switching(baskets.enriched_lines(spark, folder))


def brand_audience(spark: SparkSession, folder: str) -> DataFrame:
    """Build media audiences of a category's regular buyers who never buy its leading brand."""
    return sales.brand_audience(orders.enrich_order_lines(spark, folder))


def category_sales_as_was(spark: SparkSession, folder: str) -> DataFrame:
    """Report monthly sales by product category as of the sale date, alongside the current one."""
    changes = read_feed(spark, folder, "catalog_changes")
    history = product_history(orders.dim_products(spark, folder), changes)
    return sales.category_sales_as_was(orders.fact_transactions(spark, folder), history)


def household_promo_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each household's promotion sensitivity, adjusted for its product mix."""
    return promotions.household_promo_sensitivity(
        orders.fact_transactions(spark, folder)
    )


def promo_depth_response(spark: SparkSession, folder: str) -> DataFrame:
    """Report how units per line vary with discount depth in each category."""
    return promotions.promo_depth_response(orders.enrich_order_lines(spark, folder))


def promo_events(spark: SparkSession, folder: str) -> DataFrame:
    """Detect each product's promotion periods and measure their incremental units."""
    return promotions.promo_events(orders.fact_transactions(spark, folder))


def promo_calendar_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Show which planned promotions ran, which did not, and which ran without a plan."""
    calendar = read_feed(spark, folder, promo_calendar.CALENDAR_SCHEMA.name)
    return promo_calendar.promo_calendar_audit(
        orders.fact_transactions(spark, folder), calendar
    )


def promo_margins(spark: SparkSession, folder: str) -> DataFrame:
    """Report promo and non-promo margins and below-cost sales by category and month."""
    costs = read_feed(spark, folder, margins.COSTS_SCHEMA.name)
    return margins.promo_margins(orders.enrich_order_lines(spark, folder), costs)


def promo_cannibalization(spark: SparkSession, folder: str) -> DataFrame:
    """Measure whether promoting a product cannibalizes sales in the rest of its subcategory."""
    return promotions.promo_cannibalization(orders.enrich_order_lines(spark, folder))


def price_elasticity(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each subcategory's price elasticity from weekly units and prices paid."""
    return promotions.price_elasticity(orders.enrich_order_lines(spark, folder))


def product_pair_affinity(spark: SparkSession, folder: str) -> DataFrame:
    """Find product pairs bought in the same order, with confidence and lift."""
    return copurchase.product_pair_affinity(orders.fact_transactions(spark, folder))


def frequent_itemsets(spark: SparkSession, folder: str) -> DataFrame:
    """Find all frequent itemsets in orders, as candidates for product bundles."""
    return copurchase.frequent_itemsets(orders.fact_transactions(spark, folder))


def product_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster products into connected components linked by strong co-purchase affinity."""
    return copurchase.product_clusters(product_pair_affinity(spark, folder))


def product_centrality(spark: SparkSession, folder: str) -> DataFrame:
    """Rank products by centrality in the co-purchase graph."""
    return copurchase.product_centrality(product_pair_affinity(spark, folder))


def approx_household_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Store a sketch per brand and month, then estimate household reach from the sketches."""
    table = create_warehouse(spark).table("brand_month_sketches")
    table.replace(sketches.brand_month_sketches(baskets.enriched_lines(spark, folder)))
    return sketches.household_reach(table.read())


def approx_audience_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the household overlap between pairs of categories."""
    return sketches.audience_overlap(baskets.enriched_lines(spark, folder))


def approx_basket_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper quantiles of basket spend in each store."""
    return sketches.basket_quantiles(baskets.basket_totals(spark, folder))


def approx_heavy_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find the heavy-hitter household, product and store IDs in the transaction lines."""
    transactions = baskets.clean_transactions(spark, folder)
    return sketches.heavy_keys(transactions, ["household_id", "product_id", "store_id"])
