"""Promotion planning: select products, weeks and discount depths within a discount budget.

``fit_demand`` estimates demand from past promotions, and ``choose_plan`` uses those estimates to
allocate the budget.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, timedelta
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    explode,
    expr,
    greatest,
    isnotnull,
    lead,
    least,
    lit,
    map_from_arrays,
    posexplode,
    struct,
    to_json,
    try_divide,
    try_element_at,
    when,
)

from tillworks.analytics.promotions import SUBCATEGORY_KEY, aggregate_product_weeks
from tillworks.functions.aggregates import total
from tillworks.models.plan_search import allocate_budget, shelf_plans
from tillworks.operators.frames import global_aggregate
from tillworks.scratch import materialize

DEPTHS = (0.05, 0.1, 0.15, 0.2, 0.25, 0.3, 0.4, 0.5)
# Weight of chain-wide data in each category's response estimate; regularizes small categories.
CHAIN_WEIGHT = 0.02
# Maximum number of slot occupancy states per shelf; task memory grows with the state count.
MAX_SLOT_STATES = 1024


def _lookup(values: Mapping[date, float], date_col: Column) -> Column:
    lookup_map = map_from_arrays(lit(list(values)), lit(list(values.values())))
    return try_element_at(lookup_map.cast("map<date,double>"), date_col)


def weekly_activity(product_weeks: DataFrame) -> dict[date, float]:
    """Compute an activity index for each trading week, relative to the average week.

    ``product_weeks`` is the output of ``aggregate_product_weeks``. The index compares units of
    non-promoted products with their baseline. Using total units would attribute part of the
    promotion effect to seasonality.
    """
    product_window = Window.partitionBy("product_id")
    promoted = col("promoted")
    non_promo_units = when(~promoted, col("units"))
    weeks_with_sales = product_weeks.filter("units > 0")
    week_count = global_aggregate(weeks_with_sales, count_distinct("week_start"))
    baseline_units = try_divide(
        F.sum(non_promo_units).over(product_window),
        week_count - count_if(promoted).over(product_window),
    )
    weekly_totals = (
        weeks_with_sales.withColumns(
            {"usual": baseline_units, "weeks_sold": count("*").over(product_window)}
        )
        .groupBy("week_start")
        .agg(
            total(non_promo_units).alias("ordinary_units"),
            total(when(promoted, col("usual"))).alias("usual_of_promoted"),
            total(expr("usual / weeks_sold")).alias("part_of_usual"),
        )
        .collect()
    )
    total_baseline = sum(week.part_of_usual for week in weekly_totals)
    return {
        week.week_start: (
            week.ordinary_units / (total_baseline - week.usual_of_promoted)
            if week.ordinary_units
            else 1.0
        )
        for week in weekly_totals
    }


def fit_demand(product_weeks: DataFrame, activity: Mapping[date, float]) -> DataFrame:
    """Estimate each product's baseline weekly demand and its category's discount response.

    ``product_weeks`` is the output of ``aggregate_product_weeks`` with the shelf (subcategory) key
    columns, and ``activity`` is the output of ``weekly_activity``.
    Returns ``weekly_units``, ``price``, ``response`` and ``dip``: relative to baseline, a discount
    depth d raises that week's units by response * d and lowers the next week's by dip * d. The fit
    uses least squares on units, so it is dominated by steady sellers, whose promotions are
    reliably observed.
    """
    product_window = Window.partitionBy("product_id")
    ordered_window = product_window.orderBy("week_start")
    promoted = col("promoted")
    next_week = date_add("week_start", 7)
    non_promo_units = F.sum(when(~promoted, col("units"))).over(product_window)
    promoted_activity = F.sum(when(promoted, col("activity")).otherwise(0)).over(
        product_window
    )
    has_next_week = lead("week_start").over(ordered_window) == next_week
    promoted_next_week = (
        has_next_week & lead(promoted).over(ordered_window)
    ).eqNullSafe(True)
    product_stats = materialize(
        product_weeks.withColumn("activity", _lookup(activity, col("week_start")))
        .withColumns(
            {
                "weekly_units": try_divide(
                    non_promo_units, sum(activity.values()) - promoted_activity
                ),
                "depth": when(
                    promoted, try_divide(least("discount", "gross"), "gross")
                ),
                "next_units": when(
                    has_next_week, lead("units").over(ordered_window)
                ).otherwise(0),
                "next_activity": when(
                    ~promoted_next_week, _lookup(activity, next_week)
                ),
            }
        )
        .filter("weekly_units > 0")
        .groupBy(*SUBCATEGORY_KEY, "product_id", "weekly_units")
        .agg(
            (F.sum("gross") / F.sum("units")).alias("price"),
            *_least_squares_sums("during", "units", "activity"),
            *_least_squares_sums("after", "next_units", "next_activity"),
        )
    )

    def estimate_slope(period: str) -> Column:
        sum_xy, sum_xx = (
            col(name) + CHAIN_WEIGHT * global_aggregate(product_stats, F.sum(name))
            for name in (f"{period}_cross", f"{period}_square")
        )
        return try_divide(sum_xy, sum_xx)

    sum_cols = [
        f"{period}_{kind}"
        for period in ("during", "after")
        for kind in ("cross", "square")
    ]
    category_effects = (
        product_stats.groupBy(struct("category").alias("peers"))
        .agg(*[F.sum(name).alias(name) for name in sum_cols])
        .select(
            "peers",
            greatest(estimate_slope("during"), lit(0.0)).alias("response"),
            greatest(-estimate_slope("after"), lit(0.0)).alias("dip"),
        )
    )
    return product_stats.join(
        category_effects, struct("category") == col("peers")
    ).drop("peers", *sum_cols)


def _least_squares_sums(period: str, units_col: str, activity_col: str) -> list[Column]:
    expected = col("weekly_units") * col(activity_col)
    regressor = expected * col("depth")
    return [
        total(regressor * (col(units_col) - expected)).alias(f"{period}_cross"),
        total(regressor * regressor).alias(f"{period}_square"),
    ]


def choose_plan(
    demand: DataFrame,
    seasonality: Mapping[date, float],
    budget: float,
    depths: Sequence[float] = DEPTHS,
    slots_per_shelf: int = 2,
) -> DataFrame:
    """Select promotions for the weeks in ``seasonality``, a map of week to expected activity.

    Every product is scored for every week and depth. A product is promoted at most once, and a
    shelf has at most ``slots_per_shelf`` promotions per week to limit cannibalization. Null labels
    are valid shelf keys. A grouped UDF finds each shelf's best plan at every cost level, and the
    budget is then allocated across shelves (see ``plan_search``). ``incremental_sales`` is net of
    the discount and the post-promotion dip.
    """
    if budget < 0:
        raise ValueError("the budget cannot be negative")
    if (slots_per_shelf + 1) ** len(seasonality) > MAX_SLOT_STATES:
        raise ValueError(
            "too many weeks or slots for one plan; plan fewer weeks at a time"
        )
    candidates = (
        demand.select(
            "*", posexplode(lit(sorted(seasonality))).alias("week_no", "week_start")
        )
        .withColumn(
            "baseline_units",
            col("weekly_units") * _lookup(seasonality, col("week_start")),
        )
        .withColumn("discount_depth", explode(lit(list(depths))))
        .withColumn(
            "expected_units", expr("baseline_units * (1 + response * discount_depth)")
        )
        .withColumn("discount_cost", expr("expected_units * price * discount_depth"))
        .withColumn(
            "incremental_sales",
            expr(
                "baseline_units * (response - dip) * discount_depth * price - discount_cost"
            ),
        )
        .filter((col("incremental_sales") > 0) & (col("discount_cost") <= budget))
        .select(
            to_json(struct(*SUBCATEGORY_KEY)).alias("shelf"),
            "week_no",
            "product_id",
            *SUBCATEGORY_KEY,
            "week_start",
            "discount_depth",
            "baseline_units",
            "expected_units",
            "discount_cost",
            "incremental_sales",
        )
    )

    def plan_shelf(shelf_candidates: pa.Table) -> pa.Table:
        shelf_candidates = shelf_candidates.sort_by(
            [
                (name, "ascending")
                for name in ("product_id", "week_no", "discount_depth")
            ]
        )
        row_indices = shelf_plans(shelf_candidates, budget, slots_per_shelf)
        plan_no, slot = np.nonzero(row_indices >= 0)
        return shelf_candidates.take(row_indices[plan_no, slot]).append_column(
            "plan_no", pa.array(plan_no)
        )

    schema = candidates.withColumn("plan_no", expr("0L")).schema.toNullable()
    # The data is small but the search is expensive, so stop Spark coalescing it into one partition.
    partitioned = candidates.repartition(
        demand.sparkSession.sparkContext.defaultParallelism, "shelf"
    )
    plans = materialize(partitioned.groupBy("shelf").applyInArrow(plan_shelf, schema))
    plan_totals = plans.groupBy("shelf", "plan_no").sum(
        "discount_cost", "incremental_sales"
    )
    totals_by_shelf = [
        list(rows)
        for _, rows in groupby(sorted(plan_totals.collect()), lambda row: row.shelf)
    ]
    plan_indices = allocate_budget(
        [np.array([row[2:] for row in rows]).T for rows in totals_by_shelf], budget
    )
    selected_keys = [
        rows[index][:2]
        for rows, index in zip(totals_by_shelf, plan_indices)
        if index >= 0
    ]
    selected_keys = demand.sparkSession.createDataFrame(
        selected_keys, "shelf string, plan_no bigint"
    )
    return (
        plans.join(selected_keys, ["shelf", "plan_no"])
        .drop("shelf", "plan_no", "week_no")
        .withColumn("budget", lit(float(budget)))
    )


def promo_plan(
    enriched: DataFrame, first_week: date, horizon: int = 4, budget_share: float = 0.01
) -> DataFrame:
    """Plan promotions for ``horizon`` weeks starting on ``first_week``, which must be a Monday.

    Only order lines dated before ``first_week`` are used. The discount budget is ``budget_share``
    of forecast baseline sales. Each week uses the activity index of the same week a year earlier,
    falling back to the average if that is unavailable.
    """
    if first_week.weekday():
        raise ValueError("first_week must be a Monday")
    history = enriched.filter(
        (col("transaction_date") < first_week) & isnotnull("line_total")
    )
    product_weeks = materialize(aggregate_product_weeks(history, keep=SUBCATEGORY_KEY))
    activity = weekly_activity(product_weeks)

    # A week that follows one with no sales is usually incomplete, so exclude it from seasonality.
    complete_weeks = {
        week: level
        for week, level in activity.items()
        if week - timedelta(7) in activity
    }
    plan_weeks = [first_week + timedelta(weeks=offset) for offset in range(horizon)]
    seasonality = {
        week: complete_weeks.get(week - timedelta(weeks=52), 1.0) for week in plan_weeks
    }

    demand = fit_demand(product_weeks, activity)
    weekly_sales = demand.agg(total(expr("weekly_units * price"))).first()[0]
    return choose_plan(
        demand, seasonality, budget_share * weekly_sales * sum(seasonality.values())
    )
