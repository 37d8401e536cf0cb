"""Test reports and audits on small synthetic datasets against hand-calculated results."""

from __future__ import annotations

from datetime import date

import pytest

from tests.support import DAY, assert_rows_equal, make_transaction_row, write_feeds
from tillworks.queries import orders, quality, reports

WEEK_1 = date(2024, 12, 30)
WEEK_2 = date(2025, 1, 6)

CATALOG = [
    (1, "P1", "Milk", "Dairy", "Milk", "Acme"),
    (2, "P2", "Butter", "Dairy", None, "Acme"),
    (3, "P3", "Bread", "dairy ", "Loaf", "Acme"),
    (4, "P4", "Voucher", "Gifts", "Card", "Acme"),
]
# After cleaning, the line totals are 6, 2, 2, null, 3, -3, 0 and 4.
ORDER_LINES = [
    (1, "O1", "H1", "P1", "2", "3.00", "0", "2025-01-05 23:59:59"),
    (2, "O1", "H1", "P3", "1", "2.50", "0.50", "2025-01-05 23:59:59"),
    (3, "O1", "H1", "P9", "1", "2.00", None, "2025-01-05"),
    (4, "O1 ", "H1", "P1", "9", "9.00", "0", "2025-01-05"),
    (5, "O2", "H1", "P2", "two", "4.00", "0", "2025-01-06 00:00:00"),
    (6, "O3", "H2", "P1", "1", "3.00", "0", "2025-01-06"),
    (7, "O3", "H2", "P3", "1", "2.00", "5.00", "2025-01-06"),
    (8, "O4", "H3", "P4", "-1", "10.00", "0", "2025-01-07"),
    (9, "O4", "H3", "P1", "2", "2.50", "1.00", "2025-01-07"),
    (10, "O5", "NA", "P1", "1", "3.00", "0", "2025-01-07"),
]
CALENDAR = [
    (1, "P3", "2025-01-06", "100"),
    (2, " P3", "Jan 8, 2025", "25"),
    (3, "P3", "2025-01-06", "50"),
    (4, "P1", "20250106", "10"),
    (5, "p1", "2025-01-06", "99"),
    (6, "NA", "2025-01-06", "10"),
]
COSTS = [
    (1, "P1", "0"),
    (2, "P1 ", "3.00"),
    (3, "P1", "1"),
    (4, "P2", "1"),
    (5, "P3", "free"),
]
TILL_ROWS = [
    make_transaction_row(1, "T1"),
    make_transaction_row(2, "T1", amount="1.0"),
    make_transaction_row(3, "T2", day="never"),
    make_transaction_row(4, "T2"),
    make_transaction_row(5, "T3", "H2", store_id=None),
    make_transaction_row(6, "T3 ", "H2", day="1/4/2025", store_id="NULL"),
    make_transaction_row(7, None),
    make_transaction_row(8, "N/A", amount="free"),
    make_transaction_row(9, "t1", None),
    *[make_transaction_row(10 + i, f"U{i}", day="2025-01-05") for i in range(11)],
]
PRODUCTS = [
    (1, "P1", None, "dairy", "milk", "acme", "1"),
    (2, "P1", "Milk", "dairy", "milk", "acme", "1"),
    (3, "P2", "Bread", "bakery", "loaf", "acme", "2"),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    feeds = {
        "raw_catalog": CATALOG,
        "raw_order_lines": [(*line, DAY) for line in ORDER_LINES],
        "promo_calendar": CALENDAR,
        "product_costs": COSTS,
        "raw_transactions": TILL_ROWS,
        "raw_products": PRODUCTS,
    }
    return write_feeds(tmp_path_factory.mktemp("worked"), feeds)


def test_category_mix_keeps_null_category_and_has_null_share_for_zero_spend(
    spark, folder
):
    assert_rows_equal(
        orders.household_category_mix(spark, folder),
        [
            ("H1", WEEK_1, "Dairy", 6.0, 0.6),
            ("H1", WEEK_1, "dairy ", 2.0, 0.2),
            ("H1", WEEK_1, None, 2.0, 0.2),
            ("H1", WEEK_2, "Dairy", 0.0, None),
            ("H2", WEEK_2, "Dairy", 3.0, None),
            ("H2", WEEK_2, "dairy ", -3.0, None),
            ("H3", WEEK_2, "Gifts", 0.0, 0.0),
            ("H3", WEEK_2, "Dairy", 4.0, 1.0),
        ],
    )


def test_rollup_distinguishes_null_keys_from_subtotals(spark, folder):
    assert_rows_equal(
        orders.category_rollup(spark, folder),
        [
            (0, "Dairy", "Milk", 3, 5, 13.0),
            (0, "Dairy", None, 1, 0, 0.0),
            (0, "dairy ", "Loaf", 2, 2, -1.0),
            (0, "Gifts", "Card", 1, 0, 0.0),
            (0, None, None, 1, 1, 2.0),
            (1, "Dairy", None, 4, 5, 13.0),
            (1, "dairy ", None, 2, 2, -1.0),
            (1, "Gifts", None, 1, 0, 0.0),
            (1, None, None, 1, 1, 2.0),
            (3, None, None, 8, 8, 14.0),
        ],
    )


def test_affinity_keeps_negative_spend_and_is_null_on_division_by_zero(spark, folder):
    assert_rows_equal(
        orders.category_affinity(spark, folder),
        [
            ("H1", "Dairy", 6.0, 0.75, 13 / 12, 9 / 13),
            ("H1", "dairy ", 2.0, 0.25, -1 / 12, -3.0),
            ("H2", "Dairy", 3.0, None, 13 / 12, None),
            ("H2", "dairy ", -3.0, None, -1 / 12, None),
            ("H3", "Dairy", 4.0, 1.0, 13 / 12, 12 / 13),
            ("H3", "Gifts", 0.0, 0.0, 0.0, None),
        ],
    )


def test_order_size_deduplicates_lines_and_treats_nulls_as_zero(spark, folder):
    assert_rows_equal(
        orders.order_basket_size(spark, folder),
        [
            ("O1", 3, 4, 3, 10.0),
            ("O2", 1, 0, 1, 0.0),
            ("O3", 2, 2, 2, 0.0),
            ("O4", 2, 2, 2, 4.0),
        ],
    )


def test_promo_is_marked_not_run_when_exactly_half_of_lines_are_discounted(
    spark, folder
):
    assert_rows_equal(
        reports.promo_calendar_audit(spark, folder),
        [
            ("P3", WEEK_1, None, 1, 0.5, 0.0, "unplanned"),
            ("P3", WEEK_2, 25, 1, 5.0, 0.5, "ran"),
            ("P1", WEEK_2, 10, 2, 1.0, 0.8, "not_run"),
            ("p1", WEEK_2, 99, 0, 0.0, 0.0, "unsold"),
        ],
    )


def test_margins_exclude_missing_costs_and_do_not_count_break_even_as_loss(
    spark, folder
):
    assert_rows_equal(
        reports.promo_margins(spark, folder).drop("month_start"),
        [
            ("Dairy", False, 3, 2, 0, 9.0, 0.0),
            ("Dairy", True, 1, 1, 1, 4.0, -2.0),
            ("dairy ", True, 2, 0, 0, 0.0, 0.0),
            ("Gifts", False, 1, 0, 0, 0.0, 0.0),
            (None, False, 1, 0, 0, 0.0, 0.0),
        ],
    )


def test_duplicate_keys_are_compared_per_stage(spark, folder):
    assert_rows_equal(
        quality.duplicate_keys(spark, folder),
        [
            ("raw", "T1", 2, 1, 1),
            ("raw", "T2", 2, 2, 3),
            ("raw", None, 2, 2, 7),
            ("clean", "T3", 2, 1, 5),
        ],
    )


def test_stage_metrics_reflect_deduplication_before_validation(spark, folder):
    expected = {
        "transactions": {
            "extracted": 20,
            "deduplicated": 17,
            "ids_present": 15,
            "cleaned": 14,
            "enriched": 14,
            "baskets": 3,
            "households": 2,
        },
        "products": {"extracted": 3, "deduplicated": 2, "cleaned": 1},
        "households": {"extracted": 0, "deduplicated": 0, "cleaned": 0},
    }
    rows = [
        (name, *stage) for name, stages in expected.items() for stage in stages.items()
    ]
    assert_rows_equal(quality.stage_metrics(spark, folder), rows)


def test_quality_report_passes_values_at_threshold_and_rates_on_empty_input(
    spark, folder
):
    report = quality.quality_report(spark, folder)
    assert_rows_equal(
        report.filter("dataset = 'transactions'").drop("dataset"),
        [
            ("row_count", "*", 20.0, 10.0, True),
            ("cast_failures", "quantity", 0.0, 0.0, True),
            ("cast_failures", "sales_amount", 1.0, 0.0, False),
            ("null_rate", "transaction_id", 0.1, 0.05, False),
            ("null_rate", "household_id", 0.05, 0.05, True),
            ("null_rate", "product_id", 0.0, 0.05, True),
            ("null_rate", "store_id", 0.1, 0.05, False),
            ("null_rate", "transaction_date", 0.0, 0.05, True),
            ("null_rate", "quantity", 0.0, 0.05, True),
            ("null_rate", "sales_amount", 0.05, 0.05, True),
            ("duplicate_rate", "*", 0.15, 0.01, False),
        ],
    )
    assert_rows_equal(
        report.filter("dataset = 'households' AND column_name = '*'").drop(
            "dataset", "column_name"
        ),
        [("row_count", 0.0, 10.0, False), ("duplicate_rate", None, 0.01, True)],
    )


def test_valid_duplicate_of_invalid_first_row_is_recoverable(spark, folder):
    assert_rows_equal(
        quality.rejected_transactions(spark, folder),
        [
            (2, "T1", "duplicate", 1, False),
            (3, "T2", "bad_date", None, False),
            (4, "T2", "duplicate", 3, True),
            (7, None, "null_transaction_id", None, False),
            (8, None, "null_transaction_id", None, False),
            (9, "t1", "null_household_id", None, False),
        ],
    )


def test_column_profile_breaks_ties_by_code_point_and_handles_all_null_column(
    spark, folder
):
    profile = quality.column_profile(spark, folder)
    assert_rows_equal(
        profile.filter("column_name IN ('transaction_id', 'till_note')").drop(
            "dataset"
        ),
        [
            ("transaction_id", 20, 2, 16, 1, 3, "T1", 2),
            ("till_note", 20, 20, 0, 0, None, None, 0),
        ],
    )
