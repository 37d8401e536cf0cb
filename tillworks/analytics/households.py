"""Household purchase frequency, recency and spend reports.

Lines are always pre-aggregated per household and day or month before any window function runs.
This bounds each household's partition by the date range, even for a skewed key such as a guest
card that accounts for a large share of all lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    explode,
    expr,
    last_day,
    lead,
    least,
    lit,
    median,
    months_between,
    sequence,
    struct,
    unix_date,
    when,
)

from tillworks.functions.aggregates import total
from tillworks.functions.dates import days_between, month_start
from tillworks.functions.numbers import to_cents
from tillworks.operators.baskets import BASKET_KEY
from tillworks.operators.frames import global_aggregate
from tillworks.operators.ranking import cumulative_weights, median_of, value_at
from tillworks.scratch import materialize


def household_rfm(lines: DataFrame, num_bins: int = 5) -> DataFrame:
    """Score households from 1 to ``num_bins`` on recency, frequency and spend by exact quantile.

    Tied values get the same score, so bins may differ in size.
    """
    totals = materialize(
        lines.groupBy("household_id").agg(
            F.max("transaction_date").alias("last_visit"),
            count_distinct("transaction_date").alias("total_trips"),
            total("sales_amount").alias("total_spend"),
        )
    )
    metrics = {
        "r_score": unix_date("last_visit").cast("double"),
        "f_score": col("total_trips").cast("double"),
        "m_score": to_cents("total_spend"),
    }
    unpivoted = totals.withColumns(metrics).unpivot([], list(metrics), "score", "merit")
    cutoff_ranks = [
        ceil(col("total_weight") * i / num_bins) for i in range(1, num_bins)
    ]
    cutoffs = dict(
        cumulative_weights(unpivoted, "merit", by=["score"])
        .groupBy("score")
        .agg(array(*[value_at("merit", rank) for rank in cutoff_ranks]))
        .collect()
    )

    def compute_score(name: str) -> Column:
        above_cutoff = [
            (metrics[name] > cutoff).cast("int") for cutoff in cutoffs.get(name, ())
        ]
        return sum(above_cutoff, lit(1)).alias(name)

    scores = [compute_score(name) for name in metrics]
    recency = days_between("last_visit", global_aggregate(totals, F.max("last_visit")))
    return totals.select(
        "household_id",
        recency.alias("recency_days"),
        "total_trips",
        "total_spend",
        *scores,
    )


def loyalty_tier_profile(summaries: DataFrame, members: DataFrame) -> DataFrame:
    """Aggregate activity and spend by tier and household size, including inactive members."""
    group_key = struct("loyalty_tier", "household_size").alias("group")
    shoppers = materialize(
        summaries.select("household_id", group_key, "total_trips", "total_spend")
    )
    inactive = members.join(shoppers, "household_id", "left_anti").select(
        "household_id", group_key
    )
    medians = (
        cumulative_weights(shoppers, "total_spend", by=["group"])
        .groupBy("group")
        .agg(median_of("total_spend").alias("median_spend"))
    )
    return (
        shoppers.unionByName(inactive, allowMissingColumns=True)
        .groupBy("group")
        .agg(
            count("*").alias("household_count"),
            count("total_trips").alias("shopper_count"),
            total("total_trips").alias("total_trips"),
            total("total_spend").alias("total_spend"),
        )
        .join(medians, "group", "left")
        .select("group.*", "*")
        .drop("group")
    )


def cohort_retention(lines: DataFrame) -> DataFrame:
    """Compute monthly retention and spend for household cohorts by first purchase month."""
    month = month_start("transaction_date").alias("month_start")
    cohort_age = (
        months_between("month_start", "cohort_month").cast("int").alias("months_since")
    )
    # Every household is active in its cohort month, so the maximum count is the cohort size.
    cohort_size = F.max("active_households").over(Window.partitionBy("cohort_month"))
    return (
        lines.groupBy("household_id", month)
        .agg(F.sum("sales_amount").alias("spend"))
        .withColumn(
            "cohort_month",
            F.min("month_start").over(Window.partitionBy("household_id")),
        )
        .groupBy("cohort_month", cohort_age)
        .agg(count("*").alias("active_households"), total("spend").alias("spend"))
        .select(
            "cohort_month",
            "months_since",
            cohort_size.alias("cohort_size"),
            "active_households",
            (col("active_households") / cohort_size).alias("retention"),
            "spend",
        )
    )


def _trips_with_gaps(lines: DataFrame) -> DataFrame:
    """Return each household's trip dates with the days to the next (``gap``), null for the last."""
    next_trip_date = lead("transaction_date").over(
        Window.partitionBy("household_id").orderBy("transaction_date")
    )
    trips = lines.select(*BASKET_KEY).distinct()
    return trips.withColumn("gap", days_between("transaction_date", next_trip_date))


def household_trip_rhythm(lines: DataFrame, overdue_factor: float = 3.0) -> DataFrame:
    """Compute the median and maximum gap between trips for households with at least two trips.

    A household is overdue once it is inactive for over ``overdue_factor`` times its median gap.
    """
    trip_stats = materialize(
        _trips_with_gaps(lines)
        .groupBy("household_id")
        .agg(
            count("*").alias("total_trips"),
            median("gap").alias("median_gap"),
            F.max("gap").alias("max_gap"),
            F.max("transaction_date").alias("last_visit"),
        )
    )
    recency = days_between(
        "last_visit", global_aggregate(trip_stats, F.max("last_visit"))
    )
    return (
        trip_stats.filter(col("total_trips") >= 2)
        .withColumn("days_since_last", recency)
        .withColumn(
            "overdue", col("days_since_last") > overdue_factor * col("median_gap")
        )
        .drop("last_visit")
    )


def rolling_active_households(
    lines: DataFrame, periods: tuple[int, ...] = (1, 7, 28)
) -> DataFrame:
    """Count active households over trailing windows of ``periods`` days, for each day with sales.

    Each trip is valid until the household's next one, so at most one trip represents a household
    on any day. Summing trips therefore gives an exact distinct count of households.
    """
    valid_days = least("gap", lit(max(periods))).cast("int").alias("standing_days")
    age, trips = col("age"), col("count")
    active_counts = [
        total(when(age < days, trips)).alias(f"active_{days}d") for days in periods
    ]
    return (
        _trips_with_gaps(lines)
        .groupBy("transaction_date", valid_days)
        .count()
        .withColumn("age", explode(sequence(lit(0), col("standing_days") - 1)))
        .groupBy(date_add("transaction_date", age).alias("transaction_date"))
        .agg(bool_or(age == 0).alias("has_sales"), *active_counts)
        .filter("has_sales")
        .drop("has_sales")
    )


def household_monthly_snapshot(lines: DataFrame) -> DataFrame:
    """Build month-end snapshots per household since its first trip, including inactive months."""
    monthly_totals = materialize(
        lines.groupBy(
            "household_id", month_start("transaction_date").alias("active_month")
        ).agg(
            count_distinct("transaction_date").alias("trips"),
            total("sales_amount").alias("spend"),
            F.max("transaction_date").alias("last_visit"),
        )
    )
    household_window = Window.partitionBy("household_id")
    fill_end_month = coalesce(
        add_months(
            lead("active_month").over(household_window.orderBy("active_month")), -1
        ),
        global_aggregate(monthly_totals, F.max("active_month")),
    )
    months = sequence("active_month", "quiet_until", expr("INTERVAL 1 MONTH"))
    is_active = col("month_start") == col("active_month")
    trailing_3m_window = household_window.orderBy("month_start").rowsBetween(-2, 0)
    return (
        monthly_totals.withColumn("quiet_until", fill_end_month)
        .withColumn("month_start", explode(months))
        .withColumns(
            {c: when(is_active, col(c)).otherwise(0) for c in ("trips", "spend")}
        )
        .select(
            "household_id",
            "month_start",
            "trips",
            "spend",
            F.sum("trips").over(trailing_3m_window).alias("trips_3m"),
            F.sum("spend").over(trailing_3m_window).alias("spend_3m"),
            days_between("last_visit", last_day("month_start")).alias(
                "days_since_last"
            ),
        )
    )
