"""Tests for incrementally merging a batch into existing tables."""

from __future__ import annotations

from datetime import date

import pytest

from tests.support import assert_rows_equal, feed, make_transaction_row
from tillworks.operators import cleaning, orders
from tillworks.plans import incremental
from tillworks.plans.basket_flow import HOUSEHOLD_SUMMARY, LINES
from tillworks.plans.order_flow import FACTS, WEEKLY


@pytest.fixture
def products(spark):
    return cleaning.clean_products(feed(spark, "raw_products", []))


def test_earlier_duplicate_can_reassign_line_to_another_household(
    spark, warehouse, products
):
    households_df = cleaning.clean_households(feed(spark, "raw_households", []))

    def refresh(load_id: str, *rows: tuple) -> set[str]:
        batch_df = feed(spark, "raw_transactions", rows)
        affected_df = incremental.refresh_households(
            warehouse, batch_df, products, households_df, load_id
        )
        return {household_id for (household_id,) in affected_df.collect()}

    refresh(
        "monday",
        make_transaction_row(10, "T1", "H1"),
        make_transaction_row(11, "T2", "H2"),
        make_transaction_row(12, "T3", "H3"),
    )
    late_rows = [
        make_transaction_row(1, "T1", "H4", amount="5.00"),
        make_transaction_row(2, "T2", "H2", day="unreadable"),
        make_transaction_row(20, "T3", "H3", amount="9.00"),
    ]
    assert refresh("tuesday", *late_rows) == {"H1", "H2", "H4"}
    assert refresh("wednesday", *late_rows) == set()
    summary_df = (
        warehouse.table(HOUSEHOLD_SUMMARY).read().select("household_id", "total_spend")
    )
    assert_rows_equal(summary_df, [("H3", 1.0), ("H4", 5.0)])


def test_backfill_rewrites_only_changed_month_partitions(spark, warehouse, products):
    def backfill(load_id: str, *rows: tuple) -> list[date]:
        batch_df = feed(spark, "raw_transactions", rows)
        return sorted(
            incremental.backfill_months(warehouse, batch_df, products, load_id)
        )

    backfill(
        "first",
        make_transaction_row(11, "T1", day="2024-1-5"),
        make_transaction_row(12, "T2", day="2024-2-5"),
    )
    january_files = warehouse.table(LINES).read([date(2024, 1, 1)]).inputFiles()
    late_rows = [
        make_transaction_row(50, "T1", day="2024-1-9"),
        make_transaction_row(0, "T2", day="2023-7-1"),
    ]
    assert backfill("late", *late_rows) == [date(2023, 7, 1), date(2024, 2, 1)]
    assert warehouse.table(LINES).read([date(2024, 1, 1)]).inputFiles() == january_files
    assert_rows_equal(warehouse.table(LINES).read().select("row_no"), [(0,), (11,)])
