"""Test household, store and feed reports on synthetic data against hand-calculated results."""

from __future__ import annotations

import math
from datetime import date, timedelta

import pytest

from tests.support import DAY, assert_rows_equal, make_transaction_row, write_feeds
from tillworks.queries import quality, reports

NOVEMBER = date(2024, 11, 1)
DECEMBER = date(2024, 12, 1)
JANUARY = date(2025, 1, 1)

MEMBERS = [
    (1, "H1", "gold", "2", "01234"),
    (2, "H2", "Gold", "2", "01234"),
    (3, "H5", "GOLD", "2", "01234"),
    (4, "H3 ", "silver", "0", "01234"),
    (5, "H4", None, None, "01234"),
]
# Household, date and amount. H1 and H2 tie on spend, and H3 has only a null amount and a return.
VISITS = [
    ("H2", "2024-11-03", "4.00"),
    ("H1", "2024-11-30", "2.00"),
    ("H1", "2024-12-01", "3.00"),
    ("H1", "2024-12-04", "5.00"),
    ("H4", "2024-12-05", "0.50"),
    ("H4", "2024-12-05", "0.50"),
    ("H3", "2024-12-24", None),
    ("H3", "2024-12-26", "-1.00"),
    ("H2", "2025-01-01", "6.00"),
]
PRODUCTS = [
    (1, "P1", "Milk", "dairy", "milk", "acme", "1.00"),
    (2, "P2", "Milk", "dairy", "milk", "best", "2.00"),
    (3, "P3", "Bread", None, "loaf", None, "0"),
    (4, "P4", None, "dairy", "milk", "acme", "1.00"),
    (5, "P5 ", "Cream", "dairy", "milk", "acme", "1.00"),
]
# Household, product, store, date, quantity and amount. All rows were delivered on 10 January.
SALES = [
    ("H1", "P1", "S1", "2024-12-28", "2", "2.00"),
    ("H1", "P2", "S1", "2024-12-28", "2", "3.00"),
    ("H1", "P2", "S1", "2025-01-03", "1", "2.50"),
    ("H1", "P2", "S1", "2025-01-04", "1", None),
    ("H2", "P1", "S1", "2025-01-04", "3", "2.50"),
    ("H2", "P3", None, "2025-01-04", "1", "1.00"),
    ("H2", "P2", "S1", "2025-01-09", "-1", "-2.00"),
    ("H3", "P4", "S1", "2025-01-09", "1", "1.00"),
    ("H2", "P5", None, "2025-01-11", None, "4.00"),
]


@pytest.fixture(scope="module")
def visits(tmp_path_factory) -> str:
    rows = [make_transaction_row(i, f"T{i}", *visit) for i, visit in enumerate(VISITS)]
    feeds = {"raw_transactions": rows, "raw_households": MEMBERS}
    return write_feeds(tmp_path_factory.mktemp("visits"), feeds)


@pytest.fixture(scope="module")
def sales(tmp_path_factory) -> str:
    rows = [(i, f"T{i}", *sale, None, DAY) for i, sale in enumerate(SALES)]
    feeds = {
        "raw_transactions": rows,
        "raw_products": PRODUCTS,
        "raw_households": MEMBERS,
    }
    return write_feeds(tmp_path_factory.mktemp("sales"), feeds)


def test_rfm_assigns_equal_scores_to_tied_households(spark, visits):
    assert_rows_equal(
        reports.household_rfm(spark, visits),
        [
            ("H1", 28, 3, 10.0, 1, 4, 3),
            ("H2", 0, 2, 10.0, 4, 2, 3),
            ("H3", 6, 2, 0.0, 3, 2, 1),
            ("H4", 27, 1, 1.0, 2, 1, 2),
        ],
    )


def test_tier_profile_includes_inactive_members_and_non_member_shoppers(spark, visits):
    assert_rows_equal(
        reports.loyalty_tier_profile(spark, visits),
        [
            ("GOLD", 2, 3, 2, 5, 20.0, 10.0),
            ("SILVER", 1, 1, 0, 0, 0.0, None),
            (None, None, 2, 2, 3, 1.0, 0.5),
        ],
    )


def test_cohort_retention_counts_household_returning_after_inactive_month(
    spark, visits
):
    assert_rows_equal(
        reports.cohort_retention(spark, visits),
        [
            (NOVEMBER, 0, 2, 2, 1.0, 6.0),
            (NOVEMBER, 1, 2, 1, 0.5, 8.0),
            (NOVEMBER, 2, 2, 1, 0.5, 6.0),
            (DECEMBER, 0, 2, 2, 1.0, 1.0),
        ],
    )


def test_household_is_not_overdue_at_exactly_three_times_median_gap(spark, visits):
    assert_rows_equal(
        reports.household_trip_rhythm(spark, visits),
        [
            ("H1", 3, 2.0, 3, 28, True),
            ("H2", 2, 59.0, 59, 0, False),
            ("H3", 2, 2.0, 2, 6, False),
        ],
    )


def test_rolling_window_includes_start_date_and_excludes_prior_day(spark, visits):
    assert_rows_equal(
        reports.rolling_active_households(spark, visits),
        [
            (date(2024, 11, 3), 1, 1, 1),
            (date(2024, 11, 30), 1, 1, 2),
            (date(2024, 12, 1), 1, 1, 1),
            (date(2024, 12, 4), 1, 1, 1),
            (date(2024, 12, 5), 1, 2, 2),
            (date(2024, 12, 24), 1, 1, 3),
            (date(2024, 12, 26), 1, 1, 3),
            (date(2025, 1, 1), 1, 2, 3),
        ],
    )


def test_monthly_snapshot_includes_inactive_months(spark, visits):
    assert_rows_equal(
        reports.household_monthly_snapshot(spark, visits),
        [
            ("H1", NOVEMBER, 1, 2.0, 1, 2.0, 0),
            ("H1", DECEMBER, 2, 8.0, 3, 10.0, 27),
            ("H1", JANUARY, 0, 0.0, 3, 10.0, 58),
            ("H2", NOVEMBER, 1, 4.0, 1, 4.0, 27),
            ("H2", DECEMBER, 0, 0.0, 1, 4.0, 58),
            ("H2", JANUARY, 1, 6.0, 2, 10.0, 30),
            ("H3", DECEMBER, 2, 0.0, 2, 0.0, 5),
            ("H3", JANUARY, 0, 0.0, 2, 0.0, 36),
            ("H4", DECEMBER, 1, 1.0, 1, 1.0, 26),
            ("H4", JANUARY, 0, 0.0, 1, 1.0, 57),
        ],
    )


def test_store_trailing_week_excludes_sales_from_seven_days_ago(spark, sales):
    assert_rows_equal(
        reports.store_daily_sales(spark, sales),
        [
            ("S1", date(2024, 12, 28), 1, 4, 5.0, 5.0, None),
            ("S1", date(2025, 1, 3), 1, 1, 2.5, 7.5, None),
            ("S1", date(2025, 1, 4), 2, 4, 2.5, 5.0, 5.0),
            ("S1", date(2025, 1, 9), 2, 1, 1.0, 6.0, None),
            (None, date(2025, 1, 4), 1, 1, 1.0, 1.0, None),
            (None, date(2025, 1, 11), 1, 0, 4.0, 4.0, 1.0),
        ],
    )


def test_subtotals_count_multi_department_basket_once(spark, sales):
    assert_rows_equal(
        reports.weekday_department_sales(spark, sales),
        [
            (0, "DAIRY", "Thursday", 1, 1, 0.0, 0.0),
            (0, "DAIRY", "Friday", 1, 1, 2.5, 0.0),
            (0, "DAIRY", "Saturday", 4, 3, 7.5, 7.5),
            (0, None, "Thursday", 1, 1, 1.0, 0.0),
            (0, None, "Saturday", 2, 2, 5.0, 5.0),
            (1, "DAIRY", None, 6, 5, 10.0, 7.5),
            (1, None, None, 3, 3, 6.0, 5.0),
            (2, None, "Thursday", 2, 2, 1.0, 0.0),
            (2, None, "Friday", 1, 1, 2.5, 0.0),
            (2, None, "Saturday", 6, 4, 12.5, 12.5),
            (3, None, None, 9, 7, 16.0, 12.5),
        ],
    )


def test_top_products_break_spend_ties_by_product_id(spark, sales):
    assert_rows_equal(
        reports.top_products_by_department(spark, sales),
        [
            ("DAIRY", DECEMBER, 1, "P2", 3.0, 1, 0.6),
            ("DAIRY", DECEMBER, 2, "P1", 2.0, 1, 0.4),
            ("DAIRY", JANUARY, 1, "P1", 2.5, 1, 0.5),
            ("DAIRY", JANUARY, 2, "P2", 2.5, 2, 0.5),
        ],
    )


def test_brand_switching_breaks_ties_by_brand_name_and_ignores_returns(spark, sales):
    assert_rows_equal(
        reports.brand_switching(spark, sales),
        [("MILK", "ACME", "BEST", 1, 1, 1.0), ("MILK", "BEST", "BEST", 1, 1, 1.0)],
    )


def test_next_day_delivery_is_on_time_and_future_dated_sale_is_early(spark, sales):
    assert_rows_equal(
        quality.late_arrival_profile(spark, sales),
        [("S1", 7, 5, 0, 6, 13, 13), (None, 2, 1, 1, -1, 6, 6)],
    )


def test_feed_gaps_lie_between_active_days_of_non_null_stores(spark, sales):
    assert_rows_equal(
        quality.store_feed_gaps(spark, sales),
        [
            ("S1", date(2024, 12, 29), date(2025, 1, 2), 5),
            ("S1", date(2025, 1, 5), date(2025, 1, 8), 4),
        ],
    )


def test_drift_is_finite_for_new_department_in_store(spark, sales):
    # The smoothed shares move from 3/4 and 1/4 to 5/7 and 2/7.
    drift = math.log(6 / 5) / 28
    assert_rows_equal(
        quality.department_mix_drift(spark, sales), [("S1", JANUARY, 5, 2, drift)]
    )


def test_price_audit_excludes_lines_with_missing_amounts(spark, sales):
    assert_rows_equal(
        quality.price_variance_audit(spark, sales),
        [("S1", "DAIRY", 4, 11.0, 10.0, 10 / 11, 1, 2)],
    )


def test_unmatched_products_report_reason_per_product(spark, sales):
    assert_rows_equal(
        quality.unmatched_products(spark, sales),
        [
            ("P3", "no_department", 1, 1.0),
            ("P4", "dropped", 1, 1.0),
            ("P5", "not_listed", 1, 4.0),
        ],
    )


def test_whitespace_padded_key_is_reported_as_orphaned_and_unused(spark, sales):
    assert_rows_equal(
        quality.referential_integrity(spark, sales),
        [
            ("transactions", "product_id", 9, 2, 2, 1, 1),
            ("transactions", "household_id", 9, 1, 1, 1, 3),
            ("order_lines", "product_id", 0, 0, 0, 0, 0),
            ("order_lines", "household_id", 0, 0, 0, 0, 5),
        ],
    )


def test_delivery_volume_at_exactly_twice_or_half_baseline_is_normal(spark, tmp_path):
    counts_by_week = [
        [1, 1, 1, 1],
        [9, 9, 9, 9],
        [1, 1, 1, 1],
        [3, 3, 3, 3],
        [4, 5, 0, 1],
    ]
    delivery_dates = [
        DECEMBER + timedelta(weeks=week, days=weekday)
        for week, counts in enumerate(counts_by_week)
        for weekday, count in enumerate(counts)
        for _ in range(count)
    ]
    rows = [
        (*make_transaction_row(i, "T1")[:-1], day)
        for i, day in enumerate(delivery_dates)
    ]
    folder = write_feeds(tmp_path, {"raw_transactions": rows})
    assert_rows_equal(
        quality.delivery_volume_anomalies(spark, folder).filter(
            "delivered_on >= '2024-12-28'"
        ),
        [
            (date(2024, 12, 28), 0, None, "unknown"),
            (date(2024, 12, 29), 4, 2.0, "normal"),
            (date(2024, 12, 30), 5, 2.0, "high"),
            (date(2024, 12, 31), 0, 2.0, "low"),
            (date(2025, 1, 1), 1, 2.0, "normal"),
        ],
    )
