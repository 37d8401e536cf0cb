"""Tests for promotion and brand reports, using synthetic order lines and hand-calculated results."""

from __future__ import annotations

from datetime import date

import pytest

from tests.support import DAY, assert_rows_equal, write_feeds
from tillworks.queries import reports

CATALOG = [
    (1, "P1", "Milk", "Dairy", "Milk", "Acme"),
    (2, "P2", "Milk", "Dairy", "Milk", "Best"),
    (3, "P3", "Bread", "Bakery", None, None),
    (4, "P4", "Cream", "Dairy", "Cream", "Acme"),
]
CATEGORY_CHANGES = [(1, "P1", "Milk", "Chilled", "Milk", "Acme", date(2024, 12, 9))]
# Fields: household, product, quantity, price, discount, date. Dec 2 is a Monday; Dec 22 is a Sunday.
LINES = [
    ("H1", "P1", "2", "1.00", "0", "2024-12-02"),
    ("H1", "P1", "8", "1.00", "4.00", "2024-12-09"),
    ("H1", "P1", "10", "1.00", "1.00", "2024-12-22"),
    ("H1", "P1", "4", "1.00", "5.00", "2024-12-30"),
    ("H2", "P2", "1", "2.00", "0.50", "2024-12-02"),
    ("H2", "P2", "3", "2.00", "0", "2024-12-09"),
    ("H2", "P2", "2", "2.00", None, "2024-12-23"),
    ("H3", "P2", "1", "2.00", "0.21", "2024-12-23"),
    ("H3", "P3", None, "1.00", "0", "2024-12-23"),
]


def write_order_feeds(path, lines) -> str:
    """Write the order and catalog feeds, assigning each line a unique order ID."""
    rows = [(row_no, f"O{row_no}", *line, DAY) for row_no, line in enumerate(lines)]
    feeds = {
        "raw_order_lines": rows,
        "raw_catalog": CATALOG,
        "catalog_changes": CATEGORY_CHANGES,
    }
    return write_feeds(path, feeds)


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    return write_order_feeds(tmp_path_factory.mktemp("promotions"), LINES)


def test_baseline_includes_zero_sales_weeks_only_after_first_sale(spark, folder):
    assert_rows_equal(
        reports.promo_events(spark, folder),
        [
            ("P1", date(2024, 12, 9), 2, 18, 2.0, 14.0),
            ("P1", date(2024, 12, 30), 1, 4, 1.0, 3.0),
            ("P2", date(2024, 12, 2), 1, 1, None, None),
        ],
    )


def test_cannibalization_includes_weeks_when_product_has_no_sales(spark, folder):
    assert_rows_equal(
        reports.promo_cannibalization(spark, folder),
        [("P1", 3, 2, 1.0, 2.0, 0.5), ("P2", 1, 4, 2.0, 5.5, 4 / 11)],
    )


def test_sensitivity_adjusts_for_product_promotion_frequency(spark, folder):
    assert_rows_equal(
        reports.household_promo_sensitivity(spark, folder),
        [
            ("H1", 4, 3, 10 / 24, 3.0, 1.0),
            ("H2", 3, 1, 0.5 / 12, 1.5, 2 / 3),
            ("H3", 1, 1, 0.105, 0.5, 2.0),
        ],
    )


def test_10_percent_discount_is_in_first_band_and_over_100_percent_in_last(
    spark, folder
):
    assert_rows_equal(
        reports.promo_depth_response(spark, folder),
        [
            ("Dairy", 0, 3, 7 / 3, 0.0, 0.0),
            ("Dairy", 1, 1, 10.0, 1.0, 23 / 7),
            ("Dairy", 2, 1, 1.0, 0.21, -4 / 7),
            ("Dairy", 3, 1, 1.0, 0.5, -4 / 7),
            ("Dairy", 5, 1, 8.0, 4.0, 17 / 7),
            ("Dairy", 10, 1, 4.0, 5.0, 5 / 7),
        ],
    )


def test_brand_audience_includes_households_with_three_orders_without_top_brand(
    spark, folder
):
    assert_rows_equal(
        reports.brand_audience(spark, folder), [("Dairy", "H2", "Acme", 3, 11.5)]
    )


def test_sale_on_effective_date_uses_new_category(spark, folder):
    assert_rows_equal(
        reports.category_sales_as_was(spark, folder).drop("month_start"),
        [
            ("Dairy", "Chilled", 1, 2.0),
            ("Chilled", "Chilled", 3, 12.0),
            ("Dairy", "Dairy", 4, 13.29),
            ("Bakery", "Bakery", 1, 0.0),
        ],
    )


def test_elasticity_pools_within_product_slopes_and_requires_price_variation(
    spark, tmp_path
):
    # Halving the price quadruples P1's units and leaves P2's unchanged, giving slopes of -2 and 0.
    lines = [
        ("H1", "P1", "1", "4.00", "0", "2024-12-02"),
        ("H1", "P1", "4", "4.00", "8.00", "2024-12-09"),
        ("H1", "P1", "9", "4.00", "36.00", "2024-12-16"),
        ("H1", "P2", "10", "2.00", "0", "2024-12-02"),
        ("H1", "P2", "6", "1.00", "0", "2024-12-09"),
        ("H2", "P2", "4", "1.00", "0", "2024-12-15"),
        ("H1", "P4", "1", "3.00", "0", "2024-12-02"),
        ("H1", "P4", "5", "3.00", "0", "2024-12-09"),
    ]
    assert_rows_equal(
        reports.price_elasticity(spark, write_order_feeds(tmp_path, lines)),
        [("Dairy", "Milk", 4, 2, -1.0), ("Dairy", "Cream", 2, 1, None)],
    )
