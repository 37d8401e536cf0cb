"""Monitor the transaction feed for late, missing, drifting and mispriced data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    explode,
    isnotnull,
    isnull,
    lit,
    log,
    sequence,
    struct,
    weekday,
    when,
)

from tillworks.functions.dates import days_between, month_start
from tillworks.functions.numbers import to_cents
from tillworks.operators.frames import global_aggregate
from tillworks.scratch import materialize


def late_arrival_profile(lines: DataFrame) -> DataFrame:
    """Summarize the delivery lag, in days, of each store's cleaned lines.

    Percentiles are exact. They come from a lag histogram whose size is bounded by the date range.
    """
    lag, count = col("lag"), col("count")
    store_window = Window.partitionBy("store_id")

    def percentile(percent: int) -> Column:
        return F.min(when(100 * col("so_far") >= percent * col("in_store"), lag))

    return (
        lines.groupBy(
            "store_id", days_between("transaction_date", "delivered_on").alias("lag")
        )
        .count()
        .withColumn("so_far", F.sum(count).over(store_window.orderBy(lag)))
        .withColumn("in_store", F.sum(count).over(store_window))
        .groupBy("store_id")
        .agg(
            F.sum(count).alias("line_count"),
            F.sum(when(lag > 1, count).otherwise(0)).alias("late_lines"),
            F.sum(when(lag < 0, count).otherwise(0)).alias("early_lines"),
            percentile(50).alias("median_lag"),
            percentile(99).alias("p99_lag"),
            F.max(lag).alias("max_lag"),
        )
    )


def store_feed_gaps(lines: DataFrame) -> DataFrame:
    """Find date ranges with no sales between each store's first and last sale."""
    previous_date = F.lag("transaction_date").over(
        Window.partitionBy("store_id").orderBy("transaction_date")
    )
    return (
        lines.select("store_id", "transaction_date")
        .filter(isnotnull("store_id"))
        .distinct()
        .select(
            "store_id",
            date_add(previous_date, 1).alias("gap_start"),
            date_sub("transaction_date", 1).alias("gap_end"),
            (days_between(previous_date, "transaction_date") - 1).alias("gap_days"),
        )
        .filter(col("gap_days") > 0)
    )


def delivery_volume_anomalies(feed: DataFrame, tolerance: float = 2.0) -> DataFrame:
    """Flag days whose row count deviates from the baseline by more than a factor of ``tolerance``.

    The baseline is the median for the same weekday over the previous four weeks. Days with no rows
    are included.
    """
    calendar = feed.agg(
        sequence(F.min("delivered_on"), F.max("delivered_on")).alias("days")
    )
    daily_counts = feed.groupBy("delivered_on").agg(F.count("*").alias("row_count"))
    weekday_window = Window.partitionBy(weekday("delivered_on")).orderBy("delivered_on")
    baseline_window = weekday_window.rowsBetween(-4, -1)
    row_count = col("row_count")
    baseline = col("baseline")
    median = F.percentile(row_count, 0.5).over(baseline_window)
    return (
        calendar.select(explode("days").alias("delivered_on"))
        .join(daily_counts, "delivered_on", "left")
        .fillna({"row_count": 0})
        .withColumn("baseline", when(F.count("*").over(baseline_window) == 4, median))
        .withColumn(
            "flag",
            when(isnull(baseline), "unknown")
            .when(row_count > baseline * tolerance, "high")
            .when(row_count < baseline / tolerance, "low")
            .otherwise("normal"),
        )
    )


def department_mix_drift(enriched_lines: DataFrame) -> DataFrame:
    """Measure month-over-month drift in each store's department mix.

    ``drift`` is the population stability index (PSI), with add-one smoothing so that a department
    with no lines contributes a finite term.
    """
    group_keys = ["store_id", "month_start"]
    month = month_start("transaction_date").alias("month_start")
    counts = materialize(
        enriched_lines.groupBy("store_id", month, "department").count()
    )
    current = counts.withColumns({"lines": col("count"), "previous_lines": lit(0)})
    previous = counts.withColumns(
        {
            "month_start": add_months("month_start", 1),
            "lines": lit(0),
            "previous_lines": col("count"),
        }
    )

    def psi_term(lines: Column, previous_lines: Column) -> Column:
        share = (lines + 1) / (col("line_count") + col("departments"))
        previous_share = (previous_lines + 1) / (
            col("previous_count") + col("departments")
        )
        return (share - previous_share) * log(share / previous_share)

    observed_psi = F.sum(psi_term(col("lines"), col("previous_lines")))
    unobserved_psi = (col("departments") - F.count("*")) * psi_term(lit(0), lit(0))
    store_month_window = Window.partitionBy(*group_keys)
    return (
        current.unionByName(previous)
        .groupBy(*group_keys, "department")
        .agg(
            F.sum("lines").alias("lines"),
            F.sum("previous_lines").alias("previous_lines"),
        )
        .withColumns(
            {
                "line_count": F.sum("lines").over(store_month_window),
                "previous_count": F.sum("previous_lines").over(store_month_window),
                "departments": global_aggregate(
                    counts, count_distinct(struct("department"))
                ),
            }
        )
        .filter("line_count > 0 AND previous_count > 0")
        .groupBy(*group_keys, "line_count", "previous_count", "departments")
        .agg((observed_psi + unobserved_psi).alias("drift"))
        .drop("departments")
    )


def price_variance_audit(enriched_lines: DataFrame) -> DataFrame:
    """Compare amounts charged with list prices, per store and department."""
    paid_cents = to_cents("sales_amount")
    list_cents = to_cents("line_total")
    return (
        enriched_lines.filter("line_total > 0 AND sales_amount IS NOT NULL")
        .groupBy("store_id", "department")
        .agg(
            F.count("*").alias("line_count"),
            F.sum("line_total").alias("list_value"),
            F.sum("sales_amount").alias("paid_value"),
            (F.sum("sales_amount") / F.sum("line_total")).alias("paid_ratio"),
            count_if(paid_cents > list_cents).alias("over_lines"),
            count_if(paid_cents < list_cents).alias("under_lines"),
        )
    )
