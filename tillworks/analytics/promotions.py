"""Promotion performance reports. These are descriptive and do not establish causality."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    count_if,
    covar_pop,
    datediff,
    expr,
    isnotnull,
    least,
    lit,
    log,
    min_by,
    row_number,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from tillworks.functions.aggregates import total
from tillworks.functions.dates import week_start
from tillworks.functions.numbers import to_cents
from tillworks.operators.frames import global_aggregate
from tillworks.operators.orders import GROSS_VALUE, is_promoted
from tillworks.scratch import materialize

SUBCATEGORY_KEY = ["category", "subcategory"]


def is_mostly_discounted() -> Column:
    """Return an aggregate that is true if more than half of a group's lines are discounted."""
    return 2 * count_if(is_promoted()) > count("*")


def aggregate_product_weeks(
    lines: DataFrame, keep: list[str] | tuple[()] = ()
) -> DataFrame:
    """Sum order lines per product and week, keeping the product attributes named in ``keep``.

    A week is ``promoted`` if more than half of the product's lines have a discount.
    """
    week = week_start("transaction_date").alias("week_start")
    has_line_total = isnotnull("line_total")
    return lines.groupBy(*keep, "product_id", week).agg(
        total("quantity").alias("units"),
        total(expr(GROSS_VALUE)).alias("gross"),
        total(when(has_line_total, col("discount"))).alias("discount"),
        is_mostly_discounted().alias("promoted"),
    )


def household_promo_sensitivity(facts: DataFrame) -> DataFrame:
    """Compare each household's promoted line count with the count expected for its product mix."""
    lines = materialize(
        facts.filter(isnotnull("line_total")).select(
            "household_id", "product_id", "discount", expr(GROSS_VALUE).alias("gross")
        )
    )
    promo_rates = lines.groupBy("product_id").agg(
        avg(is_promoted().cast("int")).alias("rate")
    )
    return (
        lines.join(materialize(promo_rates), "product_id")
        .groupBy("household_id")
        .agg(
            count("*").alias("line_count"),
            count_if(is_promoted()).alias("promo_lines"),
            try_divide(F.sum("discount"), F.sum("gross")).alias("discount_rate"),
            F.sum("rate").alias("expected_promo_lines"),
        )
        .withColumn("promo_index", try_divide("promo_lines", "expected_promo_lines"))
    )


def promo_depth_response(enriched: DataFrame, num_bands: int = 10) -> DataFrame:
    """Compute average units per line by category and discount depth band; band 0 is no discount."""
    gross_cents = to_cents(GROSS_VALUE)
    band = least(
        ceil(num_bands * to_cents("discount") / gross_cents), lit(num_bands)
    ).cast("int")
    baseline_units = F.max(when(col("depth_band") == 0, col("avg_units"))).over(
        Window.partitionBy("category")
    )
    return (
        enriched.filter(gross_cents > 0)
        .groupBy("category", band.alias("depth_band"))
        .agg(
            count("*").alias("line_count"),
            avg("quantity").alias("avg_units"),
            F.sum("discount").alias("total_discount"),
        )
        .withColumn("unit_lift", col("avg_units") / baseline_units - 1)
    )


def promo_events(facts: DataFrame, baseline_weeks: int = 4) -> DataFrame:
    """Find each product's consecutive promotion weeks and compare them with a trailing baseline.

    The baseline excludes other promotion weeks and weeks before the data begins. A week
    without sales counts as zero units.
    """
    product_weeks = materialize(
        aggregate_product_weeks(facts).drop("gross", "discount")
    )
    elapsed_days = datediff(
        "week_start", global_aggregate(product_weeks, F.min("week_start"))
    )
    product_window = Window.partitionBy("product_id").orderBy("week_no")
    baseline_window = product_window.rangeBetween(-baseline_weeks, -1)
    promoted = col("promoted")
    non_promo_units = zeroifnull(
        F.sum(when(~promoted, col("units"))).over(baseline_window)
    )
    non_promo_weeks = least("week_no", lit(baseline_weeks)) - count_if(promoted).over(
        baseline_window
    )
    return (
        product_weeks.withColumn("week_no", (elapsed_days / 7).cast("int"))
        .withColumn("baseline_units", try_divide(non_promo_units, non_promo_weeks))
        .filter(promoted)
        .withColumn("run", col("week_no") - row_number().over(product_window))
        .groupBy("product_id", "run")
        .agg(
            F.min("week_start").alias("start_week"),
            count("*").alias("week_count"),
            F.sum("units").alias("units"),
            min_by("baseline_units", "week_no").alias("baseline_units"),
        )
        .withColumn("incremental_units", expr("units - week_count * baseline_units"))
        .drop("run")
    )


def promo_cannibalization(enriched: DataFrame) -> DataFrame:
    """Compare sales in the rest of a product's subcategory in its promo and non-promo weeks.

    Only promotion weeks are joined; the rest are derived by subtracting from subcategory totals.
    """
    product_weeks = materialize(
        aggregate_product_weeks(
            enriched.dropna(subset=SUBCATEGORY_KEY), keep=SUBCATEGORY_KEY
        ).drop("gross", "discount")
    )
    subcategory_window = Window.partitionBy(*SUBCATEGORY_KEY)
    subcategory_weeks = (
        product_weeks.groupBy(*SUBCATEGORY_KEY, "week_start")
        .agg(F.sum("units").alias("week_units"))
        .withColumn("shelf_weeks", count("*").over(subcategory_window))
        .withColumn("shelf_units", F.sum("week_units").over(subcategory_window))
    )
    return (
        product_weeks.withColumn(
            "own_units", F.sum("units").over(Window.partitionBy("product_id"))
        )
        .filter("promoted")
        .join(subcategory_weeks, [*SUBCATEGORY_KEY, "week_start"])
        .groupBy("product_id")
        .agg(
            count("*").alias("promo_weeks"),
            (F.max("shelf_weeks") - count("*")).alias("other_weeks"),
            F.sum(expr("week_units - units")).alias("during_promotion"),
            F.max(expr("shelf_units - own_units")).alias("at_any_time"),
        )
        .filter(col("other_weeks") > 0)
        .select(
            "product_id",
            "promo_weeks",
            "other_weeks",
            expr("during_promotion / promo_weeks").alias("sibling_units_promo"),
            expr("(at_any_time - during_promotion) / other_weeks").alias(
                "sibling_units_other"
            ),
        )
        .withColumn(
            "sibling_ratio", try_divide("sibling_units_promo", "sibling_units_other")
        )
    )


def price_elasticity(enriched: DataFrame) -> DataFrame:
    """Regress log weekly units on log price paid per subcategory, with product fixed effects.

    The elasticity is the fitted slope, or null where prices did not vary.
    """
    paid_lines = enriched.dropna(subset=SUBCATEGORY_KEY).filter(
        (col("quantity") > 0) & (to_cents("line_total") >= 1)
    )
    weighted_variance = F.sum(expr("weeks * price_variance"))
    weighted_covariance = F.sum(expr("weeks * covariance"))
    return (
        paid_lines.groupBy(*SUBCATEGORY_KEY, "product_id", "week_start")
        .agg(
            log(F.sum("quantity")).alias("log_units"),
            log(F.sum("line_total") / F.sum("quantity")).alias("log_price"),
        )
        .groupBy(*SUBCATEGORY_KEY, "product_id")
        .agg(
            count("*").alias("weeks"),
            covar_pop("log_price", "log_units").alias("covariance"),
            var_pop("log_price").alias("price_variance"),
        )
        .groupBy(*SUBCATEGORY_KEY)
        .agg(
            F.sum("weeks").alias("observation_count"),
            count("*").alias("product_count"),
            when(
                weighted_variance >= 1e-9, weighted_covariance / weighted_variance
            ).alias("elasticity"),
        )
    )
