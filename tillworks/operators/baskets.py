"""Transaction line enrichment and basket- and household-level aggregations."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    concat,
    count,
    expr,
    isnull,
    lit,
    mode,
    try_divide,
)

from tillworks.functions.aggregates import (
    first_non_null,
    count_distinct_labels,
    label_index,
    count_distinct_labels_bitmap,
    total,
)
from tillworks.functions.dates import days_between, is_weekend, iso_date, weekday_name
from tillworks.functions.text import quoted
from tillworks.operators.cleaning import PRODUCT_LABELS, ROW_NO
from tillworks.operators.sieve import is_large

log = logging.getLogger(__name__)

BASKET_KEY = ["household_id", "transaction_date"]


def basket_id() -> Column:
    """Build the basket ID. A basket is a household's purchases on one day, across all stores."""
    return concat("household_id", lit("_"), iso_date("transaction_date"))


def enrich_transactions(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Add product attributes, list-price total, weekday and basket ID to cleaned transactions.

    If a product column name collides with one in ``lines``, the product column gets the suffix
    ``_product``.
    """
    attributes = (*PRODUCT_LABELS, "unit_price")
    product_lookup = products.select("product_id", *attributes).withColumnsRenamed(
        {name: f"{name}_product" for name in attributes if name in lines.columns}
    )
    return lines.join(product_lookup, "product_id", "left").select(
        *map(quoted, lines.columns),
        *product_lookup.columns[1:],
        expr("quantity * unit_price AS line_total"),
        weekday_name("transaction_date").alias("day_of_week"),
        is_weekend("transaction_date").alias("is_weekend"),
        basket_id().alias("basket_id"),
    )


def warn_of_unmatched(enriched: DataFrame) -> None:
    """Count enriched lines with a null department and log a warning if there are any."""
    if unmatched_count := enriched.filter(isnull("department")).count():
        log.warning(
            "%d till lines have no department after enrichment", unmatched_count
        )


def filter_to_baskets(df: DataFrame, basket_keys: DataFrame) -> DataFrame:
    """Filter enriched lines or summaries to the (household, date) pairs in ``basket_keys``.

    The join key is the basket ID. Joining on the summary's grouping columns would make Spark
    reuse the join's partitioning for the aggregation, which prevents it from splitting the skewed
    partition of a shared loyalty card.
    """
    return df.join(
        basket_keys.select(basket_id().alias("basket_id")), "basket_id", "left_semi"
    )


def basket_totals(lines: DataFrame, order: str = ROW_NO) -> DataFrame:
    """Compute each basket's store, item count and spend without joining to products."""
    return (
        lines.dropna(subset=BASKET_KEY)
        .groupBy(*BASKET_KEY)
        .agg(
            first_non_null("store_id", order).alias("store_id"),
            total("quantity").alias("item_count"),
            total("sales_amount").alias("total_spend"),
        )
    )


def basket_summary(
    enriched: DataFrame, order: str = ROW_NO, products: DataFrame | None = None
) -> DataFrame:
    """Aggregate enriched lines to one row per basket.

    Spend is the amount paid, not the list-price total, and ``avg_item_price`` is a mean per line.
    The basket's store is the first non-null one by ``order``. Partial aggregation runs before the
    single shuffle, so even for a shared card's skewed basket each task shuffles at most one set of
    product IDs. If cleaned ``products`` are provided and the input is large, distinct labels are
    counted with bitmaps; the result is the same.
    """
    counts = {name: count_distinct_labels(name) for name in ("department", "category")}
    if products is not None and is_large(enriched):
        label_indexes = {f"_{name}": label_index(name, products) for name in counts}
        enriched = enriched.withColumns(label_indexes)
        counts = {
            name: count_distinct_labels_bitmap(name, f"_{name}") for name in counts
        }
    return (
        enriched.dropna(subset=BASKET_KEY)
        .groupBy(*BASKET_KEY)
        .agg(
            first_non_null("store_id", order).alias("store_id"),
            total("quantity").alias("item_count"),
            count_distinct_labels("product_id").alias("unique_products"),
            total("sales_amount").alias("total_spend"),
            try_divide(F.sum("sales_amount"), count("sales_amount")).alias(
                "avg_item_price"
            ),
            counts["department"].alias("departments_visited"),
            counts["category"].alias("category_breadth"),
        )
        .select(basket_id().alias("basket_id"), "*")
    )


def household_summary(baskets: DataFrame, households: DataFrame) -> DataFrame:
    """Aggregate baskets to one row per purchasing household, with loyalty attributes if available.

    The favourite store is the one with the most baskets, with ties broken by the smallest ID.
    """
    summaries = (
        baskets.dropna(subset=["household_id"])
        .groupBy("household_id")
        .agg(
            count("*").alias("total_trips"),
            total("total_spend").alias("total_spend"),
            avg("item_count").alias("avg_basket_size"),
            avg("total_spend").alias("avg_basket_spend"),
            mode("store_id", deterministic=True).alias("favorite_store"),
            F.min("transaction_date").alias("first_visit"),
            F.max("transaction_date").alias("last_visit"),
        )
    )
    return _with_span_and_membership(summaries, households)


def _with_span_and_membership(summaries: DataFrame, households: DataFrame) -> DataFrame:
    members = households.select("household_id", "loyalty_tier", "household_size")
    with_span = summaries.withColumn(
        "days_active", days_between("first_visit", "last_visit")
    )
    return with_span.join(members, "household_id", "left")


def as_store_totals(baskets: DataFrame, sign: int = 1) -> DataFrame:
    """Convert each basket to a delta for its household-store totals; ``sign=-1`` retracts it."""
    return baskets.selectExpr(
        "household_id",
        "store_id",
        f"{sign}L AS trips",
        f"{sign} * item_count AS items",
        f"{sign} * total_spend AS spend",
        "transaction_date AS first_visit",
        "transaction_date AS last_visit",
    )


def _visit_aggregates() -> list[Column]:
    return [
        F.min("first_visit").alias("first_visit"),
        F.max("last_visit").alias("last_visit"),
    ]


def sum_store_totals(df: DataFrame) -> DataFrame:
    """Sum deltas or existing totals by household and store."""
    sums = [F.sum(name).alias(name) for name in ("trips", "items", "spend")]
    return (
        df.groupBy("household_id", "store_id")
        .agg(*sums, *_visit_aggregates())
        .filter("trips > 0")
    )


def summary_from_store_totals(totals: DataFrame, households: DataFrame) -> DataFrame:
    """Compute the same result as ``household_summary`` from pre-aggregated store totals."""
    summaries = totals.groupBy("household_id").agg(
        expr("sum(trips) AS total_trips"),
        expr("sum(spend) AS total_spend"),
        expr("sum(items) / sum(trips) AS avg_basket_size"),
        expr("sum(spend) / sum(trips) AS avg_basket_spend"),
        expr(
            "min(if(store_id IS NULL, NULL, struct(-trips, store_id))).store_id AS favorite_store"
        ),
        *_visit_aggregates(),
    )
    return _with_span_and_membership(summaries, households)
