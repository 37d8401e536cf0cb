"""Model queries for segmentation, scoring, forecasting and promotion planning.

Predictive models train only on rows before their cutoff date. The defaults hold out the final
weeks or months up to January 2025, so predictions can be evaluated against actuals.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillworks.models import (
    forecast,
    lookalikes,
    promo_planning,
    propensity,
    recommendations,
    segments,
    uplift,
)
from tillworks.queries import baskets, orders


def lookalike_households(spark: SparkSession, folder: str) -> DataFrame:
    """Find each household's five most similar households by category spend."""
    return lookalikes.lookalike_households(baskets.enriched_lines(spark, folder))


def household_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster households into six behavioral segments."""
    return segments.household_segments(baskets.household_summary(spark, folder))


def product_recommendations(
    spark: SparkSession, folder: str, as_of: date = date(2024, 12, 1)
) -> DataFrame:
    """Recommend ten products for each household."""
    return recommendations.product_recommendations(
        baskets.clean_transactions(spark, folder), as_of
    )


def churn_scores(
    spark: SparkSession, folder: str, as_of: date = date(2024, 11, 1)
) -> DataFrame:
    """Predict which households will make no purchases in the next three months."""
    return propensity.churn_scores(baskets.basket_totals(spark, folder), as_of)


def promo_response_scores(
    spark: SparkSession, folder: str, as_of: date = date(2025, 1, 1)
) -> DataFrame:
    """Predict which households will buy on promotion in the next month."""
    return propensity.promo_response_scores(
        orders.fact_transactions(spark, folder), as_of
    )


def product_demand_forecast(
    spark: SparkSession, folder: str, first_week: date = date(2024, 12, 30)
) -> DataFrame:
    """Forecast each product's weekly units four weeks ahead."""
    return forecast.product_demand_forecast(
        orders.fact_transactions(spark, folder), first_week
    )


def causal_promo_uplift(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the incremental spend caused by promotions for each household."""
    return uplift.causal_promo_uplift(
        orders.enrich_order_lines(spark, folder),
        baskets.clean_households(spark, folder),
    )


def promo_plan_optimization(
    spark: SparkSession, folder: str, first_week: date = date(2025, 2, 3)
) -> DataFrame:
    """Select promotions for the next four weeks to maximize incremental sales within a budget."""
    return promo_planning.promo_plan(
        orders.enrich_order_lines(spark, folder), first_week
    )
