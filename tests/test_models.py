"""Tests for models, using held-out data, brute-force results or known effects in synthetic data."""

from __future__ import annotations

import itertools
import random
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from tests.support import (
    assert_rows_equal,
    run_reference_sql_as_pandas,
    make_df,
    settings,
)
from tillworks.functions.dates import week_start
from tillworks.models import (
    forecast,
    lookalikes,
    plan_search,
    promo_planning,
    propensity,
    recommendations,
    segments,
    uplift,
)
from tillworks.queries import baskets, models, orders
from tillworks.scratch import materialize

MONDAY = date(2024, 1, 1)
ENRICHED_SCHEMA = """
    household_id string, product_id string, transaction_date date, quantity bigint,
    unit_price double, discount double, line_total double, category string, subcategory string
"""


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    u_statistic = scores.rank()[labels].sum() - positives * (positives + 1) / 2
    return u_statistic / (positives * negatives)


def test_churn_is_predicted_on_held_out_months(spark, year):
    scores = (
        models.churn_scores(spark, year)
        .toPandas()
        .set_index("household_id")
        .sort_index()
    )
    trips = run_reference_sql_as_pandas(year, "basket_summary")
    prior_trips = (
        trips[trips.transaction_date < "2024-11-01"].groupby("household_id").size()
    )
    retained_ids = trips[
        trips.transaction_date.between("2024-11-01", "2025-01-31")
    ].household_id
    assert scores.prior_trips.to_dict() == prior_trips.to_dict()
    assert scores.churned.tolist() == (~scores.index.isin(retained_ids)).tolist()
    assert roc_auc(scores.churned, scores.churn_probability) >= 0.72
    assert scores.churn_probability.mean() == pytest.approx(
        scores.churned.mean(), abs=0.12
    )


def test_recommendations_beat_popularity_baseline_on_held_out_months(spark, year):
    offers = models.product_recommendations(spark, year).toPandas()
    lines = run_reference_sql_as_pandas(year, "clean_transactions")
    is_train = lines.transaction_date < "2024-12-01"
    train, holdout = (
        lines[mask][["household_id", "product_id"]] for mask in (is_train, ~is_train)
    )
    train = train.drop_duplicates()
    holdout = holdout.drop_duplicates()
    assert set(offers.household_id) == set(train.household_id)
    for _, group in offers.sort_values("offer_rank").groupby("household_id"):
        assert group.offer_rank.tolist() == list(range(1, 11))
        assert group.product_id.is_unique and group.score.is_monotonic_decreasing

    best_sellers = train.groupby("product_id").size().nlargest(10).index
    is_known_household = holdout.household_id.isin(train.household_id)
    baseline_hits = (is_known_household & holdout.product_id.isin(best_sellers)).sum()
    assert len(offers.merge(holdout)) >= 1.1 * baseline_hits


@pytest.mark.parametrize(
    ("source", "model", "outcome"),
    [
        (
            baskets.basket_totals,
            lambda df, as_of: propensity.churn_scores(df, as_of, 1),
            "churned",
        ),
        (orders.fact_transactions, propensity.promo_response_scores, "responded"),
        (baskets.clean_transactions, recommendations.product_recommendations, "none"),
        (orders.fact_transactions, forecast.product_demand_forecast, "actual_units"),
    ],
    ids=["churn", "response", "offers", "forecast"],
)
def test_future_data_does_not_leak_into_predictions(spark, odd, source, model, outcome):
    as_of = date(2024, 4, 29)
    df = materialize(source(spark, odd))
    predictions_df = model(df, as_of).drop(outcome)
    assert predictions_df.dropna().count() == predictions_df.count() > 0
    assert_rows_equal(
        model(df.where(col("transaction_date") < as_of), as_of).drop(outcome),
        predictions_df,
    )


def test_segments_are_compact_and_assign_households_to_nearest_centroid(spark, year):
    result = run_reference_sql_as_pandas(year, "household_summary").merge(
        models.household_segments(spark, year).toPandas(), how="left", validate="1:1"
    )
    result["days_away"] = (result.last_visit.max() - result.last_visit).dt.days
    points = np.log1p(result[list(segments.FEATURES)].to_numpy(float))
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array(
        [points[result.segment == segment].mean(axis=0) for segment in range(6)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert result.distance.tolist() == pytest.approx(
        distances[result.index, result.segment]
    )
    assert (distances.argmin(axis=1) == result.segment).mean() >= 0.95
    assert (result.distance**2).sum() <= 0.38 * (points**2).sum()


@pytest.mark.parametrize("distinct_points", [1, 3, 6])
def test_segments_handle_many_identical_households(spark, distinct_points):
    trip_counts = [1] * 200 + list(range(2, distinct_points + 1))
    summary_df = make_df(
        spark,
        "household_id string, total_trips int, avg_basket_size int, avg_basket_spend int,"
        " last_visit date",
        [(f"H{index}", count, 2, 0, MONDAY) for index, count in enumerate(trip_counts)],
    )
    result = segments.household_segments(summary_df).toPandas()
    assert sorted(set(result.segment)) == list(range(distinct_points))
    assert result.distance.max() == pytest.approx(0, abs=1e-9)


@pytest.mark.parametrize(("feeds", "run_length"), [("odd", 1024), ("year", 64)])
def test_lookalike_cosine_similarities_are_exact_and_near_optimal(
    spark, request, feeds, run_length
):
    feeds_dir = request.getfixturevalue(feeds)
    spend = run_reference_sql_as_pandas(feeds_dir, "enrich_transactions").pivot_table(
        "sales_amount", "household_id", "category", aggfunc="sum", fill_value=0
    )
    spend = spend[spend.sum(axis=1) > 0]
    unit_vectors = spend.to_numpy() / np.linalg.norm(spend, axis=1, keepdims=True)
    similarities = unit_vectors @ unit_vectors.T
    np.fill_diagonal(similarities, -1)

    enriched_df = baskets.enriched_lines(spark, feeds_dir)
    result = lookalikes.lookalike_households(
        enriched_df, run_length=run_length
    ).toPandas()
    household_idx, neighbor_idx = (
        spend.index.get_indexer(result[name])
        for name in ("household_id", "neighbor_id")
    )
    assert result.similarity.tolist() == pytest.approx(
        similarities[household_idx, neighbor_idx]
    )
    assert len(set(zip(household_idx, neighbor_idx))) == len(result) == 5 * len(spend)
    assert result.similarity.sum() >= 0.95 * np.sort(similarities)[:, -5:].sum()


def test_lookalikes_are_independent_of_partition_count(spark, year):
    enriched_df = materialize(baskets.enriched_lines(spark, year))
    results = []
    for partitions in ("2", "8"):
        conf = {
            "spark.sql.shuffle.partitions": partitions,
            "spark.sql.adaptive.enabled": "false",
        }
        with settings(spark, conf):
            df = enriched_df.repartition(int(partitions))
            results.append(
                sorted(lookalikes.lookalike_households(df, run_length=32).collect())
            )
    assert results[0] == results[1]


def simulate_household_uplift(
    effect: float, dip: float, responders: int = 240
) -> tuple[list[tuple], float]:
    """Simulate a year of sales with promotions confounded by seasonality and household spend.

    Promotions are more frequent in the high season, and only the top spenders use coupons.
    Promoting a responder's preferred product raises that week's spend by the fraction ``effect``
    and lowers the next week's by ``dip``.
    Returns the order lines and the true incremental spend caused by promotions.
    """
    rng = random.Random(5)
    lines = []
    true_uplift = 0.0
    promotions = {
        (product, week)
        for product in range(12)
        for week in range(50)
        if rng.random() < (0.3 if week % 10 > 6 else 0.1)
    }
    for household, week in itertools.product(range(240), range(50)):
        product, spend_level = household % 12, 1 + household % 7
        baseline = spend_level * (1.5 if week % 10 > 6 else 1.0) * rng.uniform(8, 12)
        is_promoted = (product, week) in promotions
        was_promoted = (product, week - 1) in promotions
        lift = (
            baseline
            * (effect * is_promoted - dip * was_promoted)
            * (household < responders)
        )
        has_coupon = spend_level == 7 and rng.random() < 0.5
        discount = float(is_promoted or has_coupon)
        day = MONDAY + timedelta(weeks=week)
        hierarchy = f"category {product % 2}", f"shelf {product}"
        lines.append(
            (
                f"H{household}",
                f"P{product}",
                day,
                1,
                1.0,
                discount,
                baseline + lift,
                *hierarchy,
            )
        )
        true_uplift += lift
    return lines, true_uplift


def estimate_uplift(spark, lines: list[tuple]) -> pd.DataFrame:
    week = week_start("transaction_date")
    enriched_df = make_df(spark, ENRICHED_SCHEMA, lines).withColumn("week_start", week)
    tiers = [("H1", "GOLD"), ("H2", None)]
    households_df = make_df(spark, "household_id string, loyalty_tier string", tiers)
    return (
        uplift.causal_promo_uplift(enriched_df, households_df)
        .toPandas()
        .set_index("household_id")
    )


@pytest.mark.parametrize(
    ("effect", "dip"), [(0.3, 0.1), (0.0, 0.0)], ids=["planted", "placebo"]
)
def test_uplift_recovers_true_promotion_effect(spark, effect, dip):
    lines, true_uplift = simulate_household_uplift(effect, dip)
    cold_start_line = (
        "",
        "unlisted",
        MONDAY + timedelta(weeks=40),
        1,
        1.0,
        0.0,
        None,
        None,
        None,
    )
    result = estimate_uplift(spark, [*lines, cold_start_line])
    assert (len(result), result.net_uplift[""]) == (241, 0)
    assert result.net_uplift.sum() == pytest.approx(
        true_uplift, abs=0.005 * result.spend.sum()
    )
    if effect:
        assert true_uplift > 0.025 * result.spend.sum()
        assert result.carryover.sum() < 0


def test_uplift_is_attributed_to_responding_households(spark):
    lines, true_uplift = simulate_household_uplift(0.3, 0.0, responders=120)
    net_uplift = estimate_uplift(spark, lines).net_uplift
    is_responder = net_uplift.index.isin([f"H{index}" for index in range(120)])
    assert net_uplift[is_responder].sum() == pytest.approx(true_uplift, rel=0.15)
    assert abs(net_uplift[~is_responder].sum()) < 0.15 * true_uplift


def test_uplift_excludes_substitution_within_subcategory(spark):
    rng, lines = random.Random(6), []
    baseline_lines, _ = simulate_household_uplift(0.0, 0.0)
    for household, product, day, units, price, discount, *rest in baseline_lines:
        purchased_product = (
            product if discount or rng.random() < 0.25 else f"rival of {product}"
        )
        lines.append((household, purchased_product, day, units, price, discount, *rest))
    result = estimate_uplift(spark, lines)
    assert result.exposure.mean() > 0.04
    assert result.net_uplift.sum() == pytest.approx(0, abs=0.005 * result.spend.sum())


def simulate_sparse_sales(effect: float) -> tuple[list[tuple], float]:
    """Simulate a year of sales for 1,200 products, most of which have no sales in most weeks.

    A promotion raises the purchase rate by the fraction ``effect``. Coupons correlate with large
    purchases but have no causal effect.
    Returns the order lines and the expected incremental spend caused by promotions.
    """
    rng = np.random.default_rng(3)
    lines = []
    expected_uplift = 0.0
    for product, week in itertools.product(range(1200), range(50)):
        rate = 1.2 / (1 + product // 400) ** 2
        is_promoted = rng.random() < 0.15
        hierarchy = f"category {product % 8}", f"shelf {product % 400}"
        expected_uplift += rate * effect * is_promoted * 10.5
        for _ in range(rng.poisson(rate * (1 + effect * is_promoted))):
            has_coupon = rng.random() < 0.05
            household_id = f"H{rng.integers(3000)}"
            sale = (
                1,
                1.0,
                float(is_promoted or has_coupon),
                20.0 if has_coupon else 10.0,
            )
            lines.append(
                (
                    household_id,
                    f"P{product}",
                    MONDAY + timedelta(weeks=week),
                    *sale,
                    *hierarchy,
                )
            )
    return lines, expected_uplift


@pytest.mark.parametrize("effect", [0.8, 0.0], ids=["planted", "placebo"])
def test_uplift_is_unbiased_for_sparse_sales(spark, effect):
    lines, expected_uplift = simulate_sparse_sales(effect)
    result = estimate_uplift(spark, lines)
    assert result.net_uplift.sum() == pytest.approx(
        expected_uplift, abs=0.02 * result.spend.sum()
    )
    assert expected_uplift > 0.1 * result.spend.sum() or not effect


def test_promo_plan_recovers_simulated_response_and_respects_constraints(spark):
    lines = []
    for product, week in itertools.product(range(24), range(30)):
        depth = 0.2 * ((product + week) % 6 == 0)
        category, response = ("keen", 6) if product % 2 else ("indifferent", 0)
        units = round(100 * (1 + response * depth))
        day = MONDAY + timedelta(weeks=week)
        gross = 2.0 * units
        line = (
            "H1",
            f"P{product}",
            day,
            units,
            2.0,
            gross * depth,
            gross * (1 - depth),
        )
        lines.append((*line, category, "shelf"))
    lines.append(("H1", "unlisted", MONDAY, None, None, 0.0, None, None, None))
    lines.append(("H1", "P1", date(2052, 1, 1), 1, 2.0, 0.0, 2.0, "keen", "shelf"))
    enriched_df = make_df(spark, ENRICHED_SCHEMA, lines)

    plan = promo_planning.promo_plan(
        enriched_df, MONDAY + timedelta(weeks=30)
    ).toPandas()
    assert set(plan.category) == {"keen"}
    assert plan.product_id.is_unique and plan.groupby("week_start").size().max() <= 2
    assert plan.week_start.min() == MONDAY + timedelta(weeks=30)
    assert 0.8 * plan.budget[0] <= plan.discount_cost.sum() <= plan.budget[0]
    response = (plan.expected_units / plan.baseline_units - 1) / plan.discount_depth
    assert response.tolist() == pytest.approx([6] * len(plan), rel=0.15)


def test_allocate_budget_matches_brute_force():
    rng = np.random.default_rng(2)
    for _ in range(100):
        subcategory_plans, budget = list(rng.uniform(1, 10, (4, 2, 3))), rng.uniform(
            0, 30
        )
        plans_with_noop = [
            np.column_stack([plans, [0, 0]]).T for plans in subcategory_plans
        ]
        best_gain = max(
            gain
            for cost, gain in map(sum, itertools.product(*plans_with_noop))
            if cost <= budget
        )
        selected_indices = plan_search.allocate_budget(subcategory_plans, budget)
        cost, gain = sum(
            plans[index] for plans, index in zip(plans_with_noop, selected_indices)
        )
        assert cost <= budget and gain == pytest.approx(best_gain)


@pytest.mark.parametrize("budget", [0.0, 45.0, 120.0, 1000.0])
def test_choose_plan_is_optimal_within_budget(spark, budget):
    products = [
        ("A", "dairy", 50.0, 2.0, 5.0, 0.5),
        ("B", "dairy", 20.0, 3.0, 9.0, 0.0),
        ("C", "dairy", 90.0, 1.0, 8.0, 2.0),
        ("D", "dairy", 70.0, 4.0, 1.5, 0.0),
        ("E", None, 10.0, 5.0, 6.0, 0.2),
    ]
    columns = "weekly_units double, price double, response double, dip double"
    demand_df = make_df(
        spark, f"product_id string, category string, {columns}", products
    )
    demand_df = demand_df.withColumn("subcategory", lit("shelf"))
    depths = (0.1, 0.2, 0.3)
    seasonality = {MONDAY: 0.7, MONDAY + timedelta(weeks=1): 1.3}
    plan = promo_planning.choose_plan(
        demand_df, seasonality, budget, depths, slots_per_shelf=1
    ).toPandas()

    def compute_gain(choices: tuple) -> float:
        total_cost, gain, slots = 0.0, 0.0, []
        for (_, category, units, price, response, dip), (week, depth) in zip(
            products, choices
        ):
            sales = units * price * seasonality[week]
            cost = sales * (1 + response * depth) * depth
            total_cost = total_cost + cost
            gain = gain + sales * depth * (response - dip) - cost
            slots += [(category, week)] * (depth > 0)
        return gain if total_cost <= budget and len(slots) == len(set(slots)) else 0.0

    options = [(MONDAY, 0), *itertools.product(seasonality, depths)]
    best_gain = max(map(compute_gain, itertools.product(options, repeat=len(products))))
    assert plan.discount_cost.sum() <= budget and plan.product_id.is_unique
    assert not plan.duplicated(["category", "week_start"]).any()
    assert plan.incremental_sales.sum() == pytest.approx(best_gain)
