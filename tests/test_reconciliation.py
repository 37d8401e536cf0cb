"""Tests for row count and amount reconciliation, using small hand-calculated cases."""

from __future__ import annotations

from datetime import date

import pytest

from tests.support import (
    DAY,
    assert_rows_equal,
    feed,
    make_order_row,
    make_transaction_row,
)
from tillworks.analytics import reconciliation
from tillworks.operators import audits, cleaning, orders, rejections, upload_gates

LATER = date(2025, 1, 13)


@pytest.fixture
def tills(spark):
    rows = [
        make_transaction_row(1, "T1", amount="10.10"),
        make_transaction_row(2, "T1", amount="0.20"),
        make_transaction_row(3, "T2", amount="-3.00"),
        make_transaction_row(4, "T3", day="never", amount="0.40"),
        make_transaction_row(5, "T3", amount="5.00"),
        make_transaction_row(6, None, amount="0.06"),
        make_transaction_row(7, "NA", amount="0.70"),
        make_transaction_row(8, "T4", amount="unknown"),
    ]
    return feed(spark, "raw_transactions", rows)


def test_raw_sales_reconcile_exactly_with_clean_sales(tills):
    actual = reconciliation.sales_reconciliation(tills).collect()
    assert actual == [(DAY, 8, 3, 13.46, 5.2, 1.16, 3.0, 10.1)]


def test_store_returns_count_only_cleaned_lines(tills):
    expected = [("S1", date(2025, 1, 1), 3, 1, 0, 10.1, 3.0, 3 / 10.1)]
    assert_rows_equal(reconciliation.store_returns(tills), expected)


def test_correction_impact_compares_each_batch_with_previous_table_state(spark):
    facts_df = orders.fact_transactions(
        feed(
            spark,
            "raw_order_lines",
            [make_order_row(n, f"O{n}", "2025-01-03") for n in (1, 2, 3)],
        )
    )
    corrections = [
        make_order_row(1, "O1", "2025-01-03", quantity="4"),
        make_order_row(2, "O1", "2025-01-03", quantity="9"),
        make_order_row(3, "O2", "1/3/25"),
        make_order_row(4, "O9", "2025-01-03"),
        make_order_row(5, "O1", "2025-01-06", quantity="3", delivered_on=LATER),
        make_order_row(6, "O9", "2025-01-04", quantity="two", delivered_on=LATER),
    ]
    impact_df = reconciliation.correction_impact(
        facts_df, feed(spark, "order_corrections", corrections)
    )
    assert_rows_equal(impact_df, [(DAY, 1, 1, 1, 0, 8.0), (LATER, 0, 2, 0, 1, -4.0)])


def test_invalid_order_lines_are_rejected_before_deduplication(spark):
    rows = [
        make_order_row(1, "O1", "never"),
        make_order_row(2, " O1", "2025-01-03"),
        make_order_row(3, "O1", "2025-01-03"),
        make_order_row(4, "O2", "never", household_id="NULL"),
    ]
    rejected_df = rejections.rejected_order_lines(feed(spark, "raw_order_lines", rows))
    reasons = {
        1: ("bad_date", None),
        3: ("duplicate", 2),
        4: ("null_household_id", None),
    }
    assert_rows_equal(
        rejected_df, [(*row, *reasons[row[0]]) for row in rows if row[0] in reasons]
    )


def test_repairs_are_suggested_only_for_unmatched_ids_with_near_match(spark):
    products = [
        (n, raw_id, "Milk", *[None] * 4)
        for n, raw_id in enumerate(["P1", " P1", "P2 ", " "])
    ]
    sales = [
        make_transaction_row(n, f"T{n}", product_id=p)
        for n, p in enumerate(["P1", "p1", "P2", "P3", " "])
    ]
    repairs_df = audits.product_id_repairs(
        cleaning.clean_transactions(feed(spark, "raw_transactions", sales)),
        cleaning.clean_products(feed(spark, "raw_products", products)),
    )
    assert_rows_equal(repairs_df, [("p1", " P1", 2, 1, 1.0), ("P2", "P2 ", 1, 1, 1.0)])


def test_duplicate_upload_detection_requires_identical_content(spark):
    text = "id\n" + "1\n" * 5000
    uploads = [
        (1, "products", "a.csv", text, DAY),
        (1, "products", "a.csv", text, DAY),
        (2, "products", "a.csv", text + "2", DAY),
        (3, "households", "a.csv", text, DAY),
        (4, "products", "b.csv", text, LATER),
        *[
            (5 + n, "products", "c.csv", blank, DAY)
            for n, blank in enumerate(["", "", None, None])
        ],
    ]
    duplicates_df = upload_gates.resent_uploads(feed(spark, "csv_files", uploads))
    assert_rows_equal(duplicates_df, [(4, "products", "b.csv", 1, 3)])
