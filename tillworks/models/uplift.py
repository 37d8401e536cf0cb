"""Causal uplift of promotions on spend, estimated per household.

Comparing households that used a discount with those that did not would introduce selection bias.
Instead, the treatment is set by the chain: the share of a shelf's (subcategory's) sales whose
products are on promotion in a week. Every household that shops the shelf is exposed, whether or
not it uses the discount.

* The outcome is spend on the whole shelf, so substitution within a shelf is not counted as uplift.
* Fixed effects control for each household's baseline spend on a shelf and for category seasonality.
* Lagged exposure is included to capture purchases that were only pulled forward.
* Every product is weighted by its probability of being on promotion (see ``promo_evidence``). A
  slow seller's discount is observed only when it sells, which would make noise look like an
  effect. Each household's exposure is therefore a leave-one-out estimate from all other
  households' lines.

The estimate is causal if promotion timing is independent of shelf-specific demand shocks within a
category. It excludes personal coupons and counts spend diverted from other shelves as uplift.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    count_if,
    explode,
    lit,
    struct,
    try_divide,
    zeroifnull,
)

from tillworks.functions.aggregates import total
from tillworks.models.promo_evidence import PromoMixture, fit_mixture
from tillworks.operators.orders import is_promoted
from tillworks.scratch import materialize

# Lower bound on a household's residual variance, relative to its squared spend.
MIN_NOISE = 0.01

_PRODUCT_WEEK = ["shelf", "product_id", "week_start"]


class Response(NamedTuple):
    """The relative change in spend under full exposure, in that week and in the following weeks.

    ``variance`` is the variance of their sum. All three fields are None if exposure never varies.
    """

    immediate: float | None = None
    carryover: float | None = None
    variance: float | None = None


def _product_weeks(purchases: DataFrame) -> DataFrame:
    """Sum purchases per product and week, and add the product's ``share`` of its shelf's spend."""
    product_window = Window.partitionBy("shelf", "product_id")
    shelf_window = Window.partitionBy("shelf")
    share = try_divide(
        F.sum("spend").over(product_window), F.sum("spend").over(shelf_window)
    )
    sums = [F.sum(name).alias(name) for name in ("spend", "lines", "discounted")]
    return purchases.groupBy(*_PRODUCT_WEEK).agg(*sums).withColumn("share", share)


def _exposure_deviation(
    mixture: PromoMixture | None, lines_expr: str, discounted_expr: str
) -> Column:
    """Return a product's contribution to its shelf's exposure, centred on the base rate."""
    if mixture is None:
        return lit(0.0)
    return col("share") * (
        mixture.chance(F.expr(lines_expr), F.expr(discounted_expr)) - mixture.rate
    )


def _shelf_weeks(product_weeks: DataFrame, mixture: PromoMixture | None) -> DataFrame:
    """Compute ``spend`` and ``exposure`` for every shelf and trading week, even without sales."""
    weeks = product_weeks.agg(collect_set("week_start")).first()[0]
    week_start = explode(lit(weeks).cast("array<date>"))
    calendar = (
        product_weeks.select("shelf").distinct().withColumn("week_start", week_start)
    )
    exposure = total(_exposure_deviation(mixture, "lines", "discounted")) + (
        mixture.rate if mixture else 0
    )
    return (
        product_weeks.unionByName(calendar, allowMissingColumns=True)
        .groupBy("shelf", "week_start")
        .agg(total("spend").alias("spend"), exposure.alias("exposure"))
    )


def _household_shelf_totals(
    purchases: DataFrame,
    product_weeks: DataFrame,
    design: DataFrame,
    mixture: PromoMixture | None,
) -> DataFrame:
    """Aggregate weekly regression statistics per household and shelf.

    ``luck`` is the leave-one-out bias correction: the part of ``xy`` due to the effect of the
    household's own lines on exposure, net of what category seasonality absorbs.
    """
    own_purchases = purchases.toDF(
        "household_id", *_PRODUCT_WEEK, "spend", "own_lines", "own_discounted"
    )
    leave_one_out = _exposure_deviation(
        mixture, "lines - own_lines", "discounted - own_discounted"
    )
    own_contribution = total(
        _exposure_deviation(mixture, "lines", "discounted") - leave_one_out
    )
    mean_cols = [name for name in design.columns if name.startswith("mean_")]
    return (
        own_purchases.join(product_weeks.drop("spend"), _PRODUCT_WEEK)
        .groupBy("household_id", "shelf", "week_start")
        .agg(F.sum("spend").alias("spend"), own_contribution.alias("moved"))
        .join(design.drop("spend"), ["shelf", "week_start"])
        .withColumn("moved", F.expr("moved * (1 - shelf_share)"))
        .groupBy("household_id", "shelf", *mean_cols)
        .agg(
            F.expr("sum(spend) AS spend"),
            F.expr("sum(spend * spend) AS squares"),
            F.expr("sum(spend * season) AS in_season"),
            F.expr("sum(spend * x) AS xy"),
            F.expr("sum(spend * moved) - sum(spend) * sum(season * moved) AS luck"),
        )
    )


def _build_design(shelf_weeks: DataFrame, carryover_weeks: int) -> DataFrame:
    """Add ``expected`` spend from shelf and season fixed effects, and the residualized regressors.

    ``x`` is residualized exposure and ``p`` is residualized lagged exposure. ``season`` is the
    week's share of its category's spend, and weights the per-shelf averages named ``mean_...``.
    """
    shelf_window = Window.partitionBy("shelf")
    category_window = Window.partitionBy("shelf.category")
    week_window = Window.partitionBy("shelf.category", "week_start")
    lag_window = shelf_window.orderBy("week_start").rowsBetween(-carryover_weeks, -1)

    def mean_over(expr: str, window: Window) -> Column:
        weighted_sum = F.sum(F.expr(f"expected * {expr}")).over(window)
        return try_divide(weighted_sum, F.sum("expected").over(window))

    def residualize(name: str) -> Column:
        return (
            col(name)
            - mean_over(name, shelf_window)
            - mean_over(name, week_window)
            + mean_over(name, category_window)
        )

    spend = F.sum("spend")
    mean_exprs = {"xx": "x * x", "xp": "x * p"} | {
        n: n for n in ("exposure", "prior", "season")
    }
    return (
        shelf_weeks.withColumn("prior", zeroifnull(avg("exposure").over(lag_window)))
        .withColumn(
            "season", try_divide(spend.over(week_window), spend.over(category_window))
        )
        .withColumn("expected", col("season") * spend.over(shelf_window))
        .withColumn(
            "shelf_share",
            try_divide(spend.over(shelf_window), spend.over(category_window)),
        )
        .withColumns({"x": residualize("exposure"), "p": residualize("prior")})
        .withColumns(
            {
                f"mean_{name}": mean_over(expr, shelf_window)
                for name, expr in mean_exprs.items()
            }
        )
    )


def _fit_chain_response(design: DataFrame, bias_correction: float) -> Response:
    """Fit relative spend by weighted least squares, with a robust (sandwich) variance estimate."""

    def collect_sums(*terms: str) -> np.ndarray:
        return np.array(design.agg(*[total(F.expr(term)) for term in terms]).first())

    def build_cross_products(weight: str) -> list[str]:
        return [f"{weight} * {left} * {right}" for left in "xp" for right in "xp"]

    information, score = np.split(
        collect_sums(*build_cross_products("expected"), "spend * x", "spend * p"), [4]
    )
    if information[0] < 1e-9:
        return Response()
    inverse = np.linalg.pinv(information.reshape(2, 2), rcond=1e-9)
    immediate, carryover = (inverse @ (score - [bias_correction, 0])).tolist()
    residual = f"spend - expected * (1 + {immediate}D * x + {carryover}D * p)"
    score_cov = collect_sums(*build_cross_products(f"pow({residual}, 2)")).reshape(2, 2)
    return Response(
        immediate, carryover, max(float((inverse @ score_cov @ inverse).sum()), 0.0)
    )


def _household_evidence(household_shelves: DataFrame, response: Response) -> DataFrame:
    """Aggregate the statistics for each household's response estimate, ``xy / xx``.

    Both are scaled by the household's noise, so that ``xx`` is the precision of that estimate.
    Noise is the residual variance of its weekly shelf spend around the seasonal baseline. Weeks
    without a purchase are accounted for through the shelf means, so they need no rows.
    """
    return (
        household_shelves.withColumn("xy", F.expr("xy - luck"))
        .withColumn(
            "straying",
            F.expr("squares - spend * (2 * in_season - spend * mean_season)"),
        )
        .groupBy("household_id")
        .agg(
            F.sum("spend").alias("spend"),
            total(F.expr("spend * mean_exposure")).alias("exposed_spend"),
            total(F.expr("spend * mean_prior")).alias("later_spend"),
            F.expr("sum(spend * mean_xx) AS xx"),
            (F.sum("xy") - F.expr("sum(spend * mean_xp)") * response.carryover).alias(
                "xy"
            ),
            F.expr(
                f"sum(greatest(straying, {MIN_NOISE} * squares) * mean_xx) AS noise"
            ),
        )
        .withColumns(
            {name: F.expr(f"{name} * try_divide(xx, noise)") for name in ("xx", "xy")}
        )
    )


def _unseen_weeks_factor(
    product_weeks: DataFrame,
    design: DataFrame,
    mixture: PromoMixture | None,
    slope: float | None,
) -> float:
    """Return a factor that scales exposure down to correct for unobserved zero-sales weeks.

    Promoted weeks are overrepresented because they are more likely to have sales. If a share e of
    weeks is promoted, they account for a share q = e + e * (1 - e) * slope of spend. Since q is
    observable for both slow and fast sellers, the equation is solved for e.
    """
    if mixture is None or slope is None or slope <= 0:
        return 1.0
    promoted_spend = col("spend") * mixture.chance(col("lines"), col("discounted"))
    (q,) = product_weeks.agg(F.sum(promoted_spend) / F.sum("spend")).first()
    (observed_exposure,) = design.selectExpr(
        "sum(expected * exposure) / sum(expected)"
    ).first()
    return min(
        1.0,
        2
        * q
        / (1 + slope + math.sqrt((1 + slope) ** 2 - 4 * slope * q))
        / observed_exposure,
    )


def _shrink_slopes(groups: DataFrame) -> DataFrame:
    """Update each group's ``slope`` from its own data using empirical Bayes shrinkage.

    The prior variance of the slopes is estimated from the groups' residual variance in excess of
    sampling noise. The posterior variance is added to ``slope_variance``.
    """
    residual = F.expr("xy - slope * xx")
    excess_variance = try_divide(
        F.sum(residual * residual - col("xx")), F.sum(F.expr("xx * xx"))
    )
    prior_variance = max(groups.agg(excess_variance).first()[0] or 0.0, 0.0)
    posterior_variance = prior_variance / (1 + prior_variance * zeroifnull("xx"))
    return groups.withColumns(
        {
            "slope": col("slope") + posterior_variance * zeroifnull(residual),
            "slope_variance": col("slope_variance") + posterior_variance,
        }
    )


def causal_promo_uplift(
    enriched: DataFrame, households: DataFrame, carryover_weeks: int = 2
) -> DataFrame:
    """Estimate each household's incremental spend due to promotions, from enriched order lines.

    The response is fitted chain-wide, then adjusted per loyalty tier and per household.

    Returns ``spend`` (with each line floored at zero), the spend-weighted mean shelf ``exposure``,
    ``immediate_uplift``, ``carryover`` (negative under stockpiling), their sum ``net_uplift``, and
    its approximate ``standard_error``. The estimates are null if exposure never varies.
    """
    shelf = struct("category", "subcategory").alias("shelf")
    purchases = materialize(
        enriched.groupBy("household_id", shelf, "product_id", "week_start").agg(
            F.expr("sum(greatest(line_total, 0D)) AS spend"),
            count("*").alias("lines"),
            count_if(is_promoted()).alias("discounted"),
        )
    )
    product_weeks = materialize(_product_weeks(purchases))
    mixture = fit_mixture(product_weeks)
    design = materialize(
        _build_design(_shelf_weeks(product_weeks, mixture), carryover_weeks)
    )
    household_shelves = materialize(
        _household_shelf_totals(purchases, product_weeks, design, mixture)
    )
    response = _fit_chain_response(
        design, household_shelves.agg(total("luck")).first()[0]
    )
    exposure_factor = _unseen_weeks_factor(
        product_weeks, design, mixture, response.immediate
    )
    household_stats = materialize(
        _household_evidence(household_shelves, response)
        .withColumns(
            {
                name: col(name) * exposure_factor
                for name in ("exposed_spend", "later_spend")
            }
        )
        .join(households.select("household_id", "loyalty_tier"), "household_id", "left")
        .withColumn("tier", struct("loyalty_tier"))
    )
    tier_stats = household_stats.groupBy("tier").agg(
        F.sum("xx").alias("xx"),
        F.sum("xy").alias("xy"),
        lit(response.immediate).cast("double").alias("slope"),
        lit(response.variance).cast("double").alias("slope_variance"),
    )
    fitted = _shrink_slopes(
        household_stats.join(
            materialize(_shrink_slopes(tier_stats).drop("xx", "xy")), "tier"
        )
    )

    immediate = F.expr("exposed_spend * slope")
    carryover = col("later_spend") * response.carryover
    return fitted.select(
        "household_id",
        "loyalty_tier",
        "spend",
        try_divide("exposed_spend", "spend").alias("exposure"),
        immediate.alias("immediate_uplift"),
        carryover.alias("carryover"),
        (immediate + carryover).alias("net_uplift"),
        F.expr("exposed_spend * sqrt(slope_variance) AS standard_error"),
    )
