"""Tests that sketch estimates stay within their documented error bounds."""

from __future__ import annotations

import math
from itertools import combinations

import pytest
from pyspark.sql.functions import explode, lit

from tests.support import assert_rows_equal, run_reference_sql_as_pandas
from tillworks.analytics import sketches
from tillworks.queries import reports

NUM_HOUSEHOLDS = 60_000


@pytest.fixture(params=["sample", "odd"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def crowd(spark):
    """Return sales for more households than a sketch retains; every Nth household buys ``everyN``."""
    return (
        spark.range(NUM_HOUSEHOLDS)
        .withColumn("step", explode(lit([1, 2, 3])))
        .where("id % step = 0")
        .selectExpr(
            "string(id) AS household_id",
            "concat('every', step) AS category",
            "concat('every', step) AS brand",
            "make_date(2024, 1 + id % 2, 1) AS transaction_date",
        )
    )


def test_reach_is_exact_at_low_cardinality(spark, folder):
    lines_pdf = run_reference_sql_as_pandas(folder, "enrich_transactions").dropna(
        subset="brand"
    )
    expected = [
        (brand, period, len(group), group.household_id.nunique())
        for periods in (
            lines_pdf.transaction_date.dt.strftime("%Y-%m"),
            ["all"] * len(lines_pdf),
        )
        for (brand, period), group in lines_pdf.assign(period=periods).groupby(
            ["brand", "period"]
        )
    ]
    assert_rows_equal(reports.approx_household_reach(spark, folder), expected)


def test_reach_is_within_tolerance_and_ignores_duplicates_at_high_cardinality(crowd):
    def estimate_reach(lines_df):
        rows = sketches.household_reach(
            sketches.brand_month_sketches(lines_df)
        ).collect()
        return {(row.brand, row.period_label): row.household_estimate for row in rows}

    estimates = estimate_reach(crowd)
    assert estimates == estimate_reach(crowd.union(crowd).repartition(5))
    assert estimates["every1", "all"] == pytest.approx(NUM_HOUSEHOLDS, rel=0.05)
    assert estimates["every3", "2024-02"] == pytest.approx(NUM_HOUSEHOLDS / 6, rel=0.05)


def test_overlap_is_exact_at_low_cardinality(spark, folder):
    lines_pdf = run_reference_sql_as_pandas(folder, "enrich_transactions")
    audiences = dict(lines_pdf.groupby("category").household_id.agg(set))
    expected = [
        (a, b, len(audiences[a] | audiences[b]), len(audiences[a] & audiences[b]))
        for a, b in combinations(sorted(audiences), 2)
    ]
    assert_rows_equal(reports.approx_audience_overlap(spark, folder), expected)


def test_overlap_is_within_tolerance_at_high_cardinality(crowd):
    expected = {("every1", "every2"): (1, 1 / 2), ("every1", "every3"): (1, 1 / 3)}
    expected["every2", "every3"] = (2 / 3, 1 / 6)
    actual = {
        tuple(row[:2]): row[2:] for row in sketches.audience_overlap(crowd).collect()
    }
    assert actual.keys() == expected.keys()
    for pair, shares in expected.items():
        counts = [share * NUM_HOUSEHOLDS for share in shares]
        assert actual[pair] == pytest.approx(counts, abs=0.05 * counts[0])


def test_quantile_rank_error_is_within_half_a_percent(spark, folder):
    baskets_pdf = run_reference_sql_as_pandas(folder, "basket_summary").fillna(
        {"store_id": "no store"}
    )
    spends = dict(baskets_pdf.groupby("store_id").total_spend.agg(sorted))
    quantiles_df = reports.approx_basket_quantiles(spark, folder)
    actual = quantiles_df.fillna({"store_id": "no store"}).collect()
    counts = {store: len(values) for store, values in spends.items()}
    assert {row.store_id: row.basket_count for row in actual} == counts
    for store, count, *estimates in actual:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            low = max(math.floor((quantile - 0.005) * count), 1)
            high = min(math.ceil((quantile + 0.005) * count) + 1, count)
            assert (
                spends[store][low - 1] - 1e-6
                <= estimate
                <= spends[store][high - 1] + 1e-6
            )


def test_heavy_hitters_include_all_frequent_keys_and_no_rare_keys(spark, folder):
    lines_pdf = run_reference_sql_as_pandas(folder, "clean_transactions")
    actual = reports.approx_heavy_keys(spark, folder).collect()
    assert {row.total_lines for row in actual} == {len(lines_pdf)}
    for column in ("household_id", "product_id", "store_id"):
        counts = lines_pdf[column].value_counts()
        estimates = {
            row.key_value: row.line_estimate
            for row in actual
            if row.key_column == column
        }
        required, allowed = (
            set(counts[counts >= share * len(lines_pdf)].index)
            for share in (0.005, 0.0025)
        )
        assert required <= estimates.keys() <= allowed
        assert estimates == pytest.approx(
            dict(counts[list(estimates)]), abs=0.0025 * len(lines_pdf)
        )


def test_heavy_hitters_are_detected_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = "CASE WHEN id % 200 = 0 THEN 'heavy' WHEN id % 401 = 1 THEN 'light' ELSE string(id) END"
    lines_df = spark.range(200_000).selectExpr(f"{key_expr} AS card")
    (actual,) = sketches.heavy_keys(lines_df, ["card"]).collect()
    assert (actual.key_value, actual.line_estimate) == (
        "heavy",
        pytest.approx(1000, abs=500),
    )
