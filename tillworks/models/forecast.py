"""Weekly product demand forecasts using exponential smoothing tuned by recent backtests."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    datediff,
    expr,
    lit,
    posexplode,
    when,
)

from tillworks.analytics.promotions import aggregate_product_weeks
from tillworks.functions.aggregates import total
from tillworks.scratch import materialize

# Candidate weekly decay factors. The first is the default when the backtests are inconclusive.
DECAYS = (0.9, 0.8, 0.85, 0.95, 0.98)
BACKTESTS = 3


def _smoothed_level(decay: float, holdout: int, trading_ages: Sequence[int]) -> Column:
    """Return a product's weighted mean weekly units, excluding the latest ``holdout`` weeks.

    A week in which the chain traded but the product had no sales counts as zero.
    """
    total_weight = sum(decay**age for age in trading_ages if age > holdout)
    weighted_sum = expr(f"sum(if(age > {holdout}, units * pow({decay}, age), 0))")
    return weighted_sum / total_weight if total_weight else lit(0.0)


def _best_decay(history: DataFrame, horizon: int, trading_ages: Sequence[int]) -> float:
    """Select the decay with the lowest squared error across rolling-origin backtests."""

    def compute_error(decay: float, holdout: int) -> Column:
        level = _smoothed_level(decay, holdout, trading_ages)
        actual = expr(
            f"sum(if(age > {holdout - horizon} AND age <= {holdout}, units, 0))"
        )
        # Omit the squared actual units, which are the same for every decay.
        return level * (horizon * level - 2 * actual)

    origins = [horizon * (i + 1) for i in range(BACKTESTS)]
    errors = history.groupBy("product_id").agg(
        *[
            sum(compute_error(decay, holdout) for holdout in origins).alias(
                f"error_{i}"
            )
            for i, decay in enumerate(DECAYS)
        ]
    )
    totals = errors.agg(*map(total, errors.columns[1:])).first()
    return DECAYS[totals.index(min(totals))]


def product_demand_forecast(
    facts: DataFrame, first_week: date, horizon: int = 4
) -> DataFrame:
    """Forecast each product's units for ``horizon`` weeks starting on the Monday ``first_week``.

    Only earlier line items are used for training. ``actual_units`` holds each week's observed units.
    """
    if first_week.weekday() != 0:
        raise ValueError(f"{first_week} is not a Monday")
    age = (datediff(lit(first_week), "week_start") / 7).cast("int").alias("age")
    in_scope = facts.filter(
        col("transaction_date") < first_week + timedelta(weeks=horizon)
    )
    weekly_units = materialize(
        aggregate_product_weeks(in_scope).select("product_id", age, "units")
    )
    history = weekly_units.filter("age > 0")
    trading_ages = sorted(age for (age,) in history.select("age").distinct().collect())
    decay = _best_decay(history, horizon, trading_ages)

    actuals = [
        total(when(col("age") == -offset, col("units"))) for offset in range(horizon)
    ]
    return (
        weekly_units.groupBy("product_id")
        .agg(
            _smoothed_level(decay, 0, trading_ages).alias("forecast_units"),
            array(*actuals).alias("actuals"),
            F.max("age").alias("oldest"),
        )
        .filter("oldest > 0")
        .select("*", posexplode("actuals").alias("ahead", "actual_units"))
        .withColumn("week_start", date_add(lit(first_week), 7 * col("ahead")))
        .select("product_id", "week_start", "actual_units", "forecast_units")
    )
