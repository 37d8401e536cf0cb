"""End-to-end tests for the daily order flow, from CSV files to upserted tables."""

from __future__ import annotations

import dataclasses
from datetime import date
from pathlib import Path

import pytest

from tests import worked_examples as example
from tests.support import assert_rows_equal
from tillworks.errors import SchemaError
from tillworks.plans import order_flow
from tillworks.plans.order_flow import (
    FACTS,
    PRODUCTS,
    PROMO_LIFT,
    WEEKLY,
    OrderFlow,
    run_order_flow,
)
from tillworks.plans.runs import Run
from tillworks.queries.settings import create_embedded_database
from tillworks.warehouse.relational import RelationalTable

HEADER = example.FILES["order_lines"].splitlines()[0]


@pytest.fixture
def config(tmp_path):
    return example.write_example(tmp_path)


def assert_matches_example(get_table):
    assert_rows_equal(get_table(FACTS.name).read(), example.FACTS)
    assert_rows_equal(get_table(WEEKLY.name).read(), example.WEEKLY)
    assert_rows_equal(get_table(PROMO_LIFT.name).read(), example.LIFT)
    product_names_df = (
        get_table(PRODUCTS.name).read().select("product_id", "product_name")
    )
    assert_rows_equal(
        product_names_df, [("P1", "Milk"), ("P2", "Bread"), ("P3", "Yogurt")]
    )


def test_next_run_upserts_its_keys_and_preserves_other_rows(spark, config, warehouse):
    first_report = run_order_flow(spark, config)
    assert first_report.upserts[FACTS.name] == (5, 0)
    assert_matches_example(warehouse.table)

    Path(config.path_of("order_lines")).write_text(
        f"{HEADER}\nO4,H2,P3,3,2.00,0.50,2025-01-06\nO5,H2,P3,1,2.00,1.00,2025-02-03\n"
    )
    second_report = run_order_flow(
        spark, dataclasses.replace(config, promo_discount_threshold=0.5)
    )
    assert list(second_report.upserts.values()) == [(1, 1), (0, 3), (1, 1), (0, 1)]
    assert_rows_equal(
        order_flow.control_totals(warehouse),
        [
            (FACTS.name, 6, 43.5),
            (PRODUCTS.name, 3, None),
            (WEEKLY.name, 4, 43.5),
            (PROMO_LIFT.name, 3, 6.0 + (1.0 - 5.5)),
        ],
    )


def test_failed_validation_writes_no_tables(spark, config, warehouse):
    Path(config.path_of("order_lines")).write_text(
        f"{HEADER}\nO1,H1,P1,two,3.00,0,2025-01-04\n"
    )
    with pytest.raises(SchemaError, match="1 values of quantity"):
        run_order_flow(spark, config)
    assert warehouse.table_names() == []


def test_interrupted_run_resumes_at_load_stage(spark, config, warehouse):
    class InterruptedOrderFlow(OrderFlow):
        def load_table(self, target, df):
            if target in (WEEKLY, PROMO_LIFT):
                raise KeyboardInterrupt
            return super().load_table(target, df)

    with pytest.raises(KeyboardInterrupt):
        InterruptedOrderFlow(spark, config, "daily").run()
    assert warehouse.table_names() == [PRODUCTS.name, FACTS.name]

    Path(config.path_of("order_lines")).write_text("no longer readable")
    report = run_order_flow(spark, config, "daily")
    assert list(report.upserts.values()) == [(0, 5), (0, 3), (3, 0), (3, 0)]
    assert_matches_example(warehouse.table)
    assert_rows_equal(
        order_flow.reconcile_weeks(warehouse),
        [
            (date(2024, 12, 30), 3, 25.0, 3, 3, 1, 25.0),
            (example.MON, 2, 11.5, 2, 2, 2, 11.5),
        ],
    )


def test_order_flow_loads_relational_database(spark, config, warehouse):
    database = create_embedded_database(spark, "order_flow")
    run_order_flow(spark, dataclasses.replace(config, database=database))
    assert_matches_example(lambda name: RelationalTable(spark, database, name))
    assert warehouse.table_names() == []


@pytest.mark.parametrize("failures", [2, 3])
def test_stage_is_retried_at_most_twice(spark, config, failures):
    attempts = []

    def flaky_load():
        attempts.append(1)
        if len(attempts) <= failures:
            raise OSError("try later")
        return "done"

    run = Run(spark, config, "orders")
    if failures == 2:
        assert run.stage("load", flaky_load) == run.stage("load", flaky_load) == "done"
    else:
        with pytest.raises(OSError, match="try later"):
            run.stage("load", flaky_load)
    assert len(attempts) == 3


def test_run_id_rejects_path_traversal(spark, config):
    with pytest.raises(ValueError, match="run id"):
        Run(spark, config, "orders", "../elsewhere")
