"""Sales by store, department, brand and category."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    grouping,
    isnotnull,
    isnull,
    lag,
    last,
    struct,
    try_divide,
    unix_date,
    when,
)

from tillworks.functions.aggregates import max_by_weight, total
from tillworks.functions.dates import is_weekend, month_start, weekday_name
from tillworks.functions.numbers import to_cents_sql
from tillworks.operators.baskets import BASKET_KEY
from tillworks.operators.frames import top_per_group
from tillworks.scratch import materialize


def store_daily_sales(lines: DataFrame) -> DataFrame:
    """Report daily households, units and spend per store, with 7-day rolling and lagged spend."""
    store_window = Window.partitionBy("store_id").orderBy(unix_date("transaction_date"))
    return (
        lines.groupBy("store_id", "transaction_date")
        .agg(
            count_distinct("household_id").alias("household_count"),
            total("quantity").alias("units"),
            total("sales_amount").alias("spend"),
        )
        .withColumns(
            {
                "spend_7d": F.sum("spend").over(store_window.rangeBetween(-6, 0)),
                "spend_week_ago": F.sum("spend").over(
                    store_window.rangeBetween(-7, -7)
                ),
            }
        )
    )


def weekday_department_sales(enriched: DataFrame) -> DataFrame:
    """Aggregate by department and weekday (level 0), with subtotals (1, 2) and a grand total (3).

    A basket falls on one weekday, so basket counts are additive across weekdays. They only need
    deduplicating across departments, which expands each line to two rows instead of a cube's four.
    """
    per_basket = (
        enriched.groupingSets(
            [[*BASKET_KEY, "department"], BASKET_KEY], *BASKET_KEY, "department"
        )
        .agg(
            grouping("department").alias("all_departments"),
            count("*").alias("lines"),
            F.sum("sales_amount").alias("paid"),
        )
        .withColumn("day_of_week", weekday_name("transaction_date"))
    )
    department_cols = ["all_departments", "department"]
    per_weekday = per_basket.groupBy(*department_cols, "day_of_week").agg(
        F.sum("lines").alias("line_count"),
        count("*").alias("basket_count"),
        total("paid").alias("spend"),
        total(when(is_weekend("transaction_date"), col("paid"))).alias("weekend_spend"),
    )
    measures = ["line_count", "basket_count", "spend", "weekend_spend"]
    rollup_level = 2 * col("all_departments") + grouping("day_of_week")
    return (
        per_weekday.groupingSets(
            [[*department_cols, "day_of_week"], department_cols],
            *department_cols,
            "day_of_week",
        )
        .agg(
            rollup_level.alias("rollup_level"),
            *[F.sum(name).alias(name) for name in measures],
        )
        .select("rollup_level", "department", "day_of_week", *measures)
    )


def top_products_by_department(enriched: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank the top products by spend per department and month, breaking ties by lowest id."""
    group_cols = ["department", "month_start"]
    product_sales = (
        enriched.filter(isnotnull("department"))
        .withColumn("month_start", month_start("transaction_date"))
        .groupBy(*group_cols, "product_id")
        .agg(
            total("sales_amount").alias("spend"),
            count_distinct("household_id").alias("household_count"),
        )
        .withColumn(
            "department_spend", F.sum("spend").over(Window.partitionBy(*group_cols))
        )
        .withColumn("spend_share", try_divide("spend", "department_spend"))
    )
    ranked = top_per_group(
        product_sales,
        group_cols,
        [f"{to_cents_sql('spend')} DESC", "product_id"],
        top_n,
        "sales_rank",
    )
    return ranked.select(
        *group_cols,
        "sales_rank",
        "product_id",
        "spend",
        "household_count",
        "spend_share",
    )


def brand_switching(enriched: DataFrame) -> DataFrame:
    """Count brand transitions between each household's consecutive purchases in a category.

    A purchase is one household, category and date, attributed to the brand with the most units.
    """
    partition_cols = ["household_id", "category"]
    purchase_window = Window.partitionBy(*partition_cols).orderBy(
        "transaction_date", desc("units"), "brand"
    )
    from_brand_total = F.sum("move_count").over(
        Window.partitionBy("category", "from_brand")
    )
    return (
        enriched.filter("category IS NOT NULL AND brand IS NOT NULL AND quantity > 0")
        .groupBy(*partition_cols, "transaction_date", "brand")
        .agg(F.sum("quantity").alias("units"))
        .withColumn("day_before", lag("transaction_date").over(purchase_window))
        .filter("day_before IS DISTINCT FROM transaction_date")
        .withColumn("from_brand", lag("brand").over(purchase_window))
        .filter(isnotnull("from_brand"))
        .groupBy("category", "from_brand", col("brand").alias("to_brand"))
        .agg(
            count("*").alias("move_count"),
            count_distinct("household_id").alias("household_count"),
        )
        .withColumn("move_share", col("move_count") / from_brand_total)
    )


def brand_audience(enriched_orders: DataFrame, min_orders: int = 3) -> DataFrame:
    """List each category's regular buyers who have never bought its top brand in that category."""
    purchases = materialize(
        enriched_orders.filter("category IS NOT NULL AND quantity > 0").select(
            "category", "brand", "household_id", "order_id", "quantity", "line_total"
        )
    )
    top_brands = materialize(
        purchases.filter(isnotnull("brand"))
        .groupBy("category", "brand")
        .agg(F.sum("quantity").alias("units"))
        .groupBy("category")
        .agg(max_by_weight("brand", "units").alias("leader"))
    )
    return (
        purchases.join(top_brands, "category")
        .groupBy("category", "household_id", "leader")
        .agg(
            count_distinct("order_id").alias("order_count"),
            total("line_total").alias("spend"),
            count_if(col("brand") == col("leader")).alias("leader_lines"),
        )
        .filter((col("order_count") >= min_orders) & (col("leader_lines") == 0))
        .drop("leader_lines")
        .withColumnRenamed("leader", "brand")
    )


def category_sales_as_was(facts: DataFrame, history: DataFrame) -> DataFrame:
    """Report monthly sales by product category as of the sale date and by current category.

    Daily sales and versions are unioned and sorted by date per product, so the cost does not
    multiply with the number of versions as it would in a range join.
    """
    daily_sales = facts.groupBy("product_id", col("transaction_date").alias("day")).agg(
        count("*").alias("line_count"), F.sum("line_total").alias("spend")
    )
    versions = history.select(
        "product_id",
        col("valid_from").alias("day"),
        struct("category").alias("version"),
    )
    as_of_window = Window.partitionBy("product_id").orderBy(
        asc_nulls_first("day"), isnull("version")
    )
    latest_version = last("version", ignorenulls=True)
    unbounded_window = as_of_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        daily_sales.unionByName(versions, allowMissingColumns=True)
        .withColumns(
            {
                "category_then": latest_version.over(as_of_window)["category"],
                "category_now": latest_version.over(unbounded_window)["category"],
            }
        )
        .filter(isnull("version"))
        .groupBy(
            month_start("day").alias("month_start"), "category_then", "category_now"
        )
        .agg(F.sum("line_count").alias("line_count"), total("spend").alias("spend"))
    )
