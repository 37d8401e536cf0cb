"""Tests that query plans and shuffles scale to large, skewed data."""

from __future__ import annotations

import random
import re
import statistics

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, make_df, settings, measure_shuffle_rows
from tillworks.operators import baskets, cleaning, orders, ranking
from tillworks.queries.catalogue import all_queries

ROWS = 30_000
LAZY_QUERIES = (
    "clean_transactions",
    "basket_summary",
    "household_summary",
    "household_weekly",
    "household_category_mix",
    "promo_lift",
    "category_rollup",
    "csv_file_gate",
    "quality_report",
    "cohort_retention",
    "brand_switching",
    "category_sales_as_was",
)


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def make_transactions_df(spark, **overrides: str) -> DataFrame:
    defaults = {
        "row_no": "id",
        "transaction_id": "string(id)",
        "household_id": "'guest'",
        "product_id": "string(id % 10)",
        "store_id": "'S1'",
        "transaction_date": "'2025-01-04'",
        "quantity": "'1'",
        "sales_amount": "'2.00'",
    }
    exprs = defaults | overrides
    return spark.range(0, ROWS, 1, 4).selectExpr(
        *[f"{expr} AS {name}" for name, expr in exprs.items()]
    )


@pytest.mark.parametrize("name", LAZY_QUERIES)
def test_plans_run_in_jvm_without_forced_broadcast(spark, sample, capsys, name):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_query_plan(all_queries()[name](spark, sample), capsys)
    assert not re.search("Python|Arrow|Cartesian|Broadcast|ExistingRDD", plan)


def test_household_summary_prunes_unused_columns(spark, sample, capsys):
    plan = get_query_plan(all_queries()["household_summary"](spark, sample), capsys)
    assert not re.search("till_note|delivered_on|zip_code|product_name", plan)


def test_transactions_are_partially_deduplicated_before_shuffle(spark):
    # Compute the ID, because Spark skips the shuffle entirely when the key is a known constant.
    lines_df = make_transactions_df(spark, transaction_id=f"concat('T', id DIV {ROWS})")
    assert measure_shuffle_rows(cleaning.clean_transactions(lines_df)) == [4]


def test_order_lines_are_partially_deduplicated_before_shuffle(spark):
    lines_df = make_transactions_df(
        spark, order_id="'O1'", price="'1'", discount="'0'", order_timestamp="'1/4/25'"
    )
    assert measure_shuffle_rows(orders.fact_transactions(lines_df)) == [4 * 10]


def test_large_basket_is_partially_aggregated_before_shuffle(spark):
    lines_df = make_transactions_df(
        spark,
        transaction_date="date_from_unix_date(id DIV 1000000)",
        quantity="1",
        department="'D'",
        category="'C'",
    )
    assert measure_shuffle_rows(baskets.basket_summary(lines_df)) == [4]


def test_recomputing_large_basket_uses_skew_join_without_force_optimize(spark, capsys):
    lines_df = make_transactions_df(
        spark,
        household_id="if(id % 3 = 0, 'guest', string(id))",
        product_id="sha2(string(id), 512)",
        transaction_date="date_from_unix_date(id DIV 1000000)",
        quantity="1",
        department="'D'",
        category="'C'",
    ).withColumn("basket_id", baskets.basket_id())
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    }
    with settings(spark, skew_conf):
        summary_df = baskets.basket_summary(
            baskets.filter_to_baskets(lines_df, lines_df.filter("row_no < 3"))
        )
        assert sorted(row.item_count for row in summary_df.collect()) == [
            1,
            1,
            ROWS // 3,
        ]
    assert "skew=true" in get_query_plan(summary_df, capsys)


def test_exact_medians_do_not_require_full_group_sort(spark):
    rng = random.Random(4)
    groups = {
        "mostly equal": [0.0] * 300 + [rng.uniform(-5, 5) for _ in range(601)],
        "wide": [rng.lognormvariate(0, 9) for _ in range(500)],
        "narrow": [1 + rng.random() / 1e9 for _ in range(40)],
        None: [7.0],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    values_df = make_df(spark, "name string, value double", rows)
    cumulative_df = ranking.cumulative_weights(values_df, "value", ["name"])
    medians_df = cumulative_df.groupBy("name").agg(
        ranking.median_of("value"), F.max("total_weight")
    )
    assert_rows_equal(
        medians_df, [(name, statistics.median(v), len(v)) for name, v in groups.items()]
    )
