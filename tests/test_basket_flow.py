"""End-to-end tests for the basket flow, from CSV files to warehouse tables."""

from __future__ import annotations

import dataclasses
import gzip
import logging
import threading
from decimal import Decimal
from pathlib import Path

import pytest

from tests import worked_examples as example
from tests.support import (
    assert_rows_equal,
    feed,
    make_df,
    make_transaction_row,
    write_feeds,
)
from tillworks.errors import QualityError, SchemaError
from tillworks.operators import baskets, cleaning
from tillworks.plans import basket_flow
from tillworks.plans.basket_flow import (
    BASKETS,
    HOUSEHOLD_SUMMARY,
    LINES,
    run_basket_flow,
)
from tillworks.plans.runs import read_run_log
from tillworks.queries.baskets import enrich_transactions
from tillworks.schemas import TRANSACTIONS
from tillworks.warehouse.tables import Table


@pytest.fixture
def config(tmp_path):
    return example.write_example(tmp_path)


def assert_matches_example(warehouse):
    columns = [
        "transaction_id",
        "household_id",
        "store_id",
        "transaction_date",
        "quantity",
    ]
    columns += ["sales_amount", "department", "line_total", "day_of_week", "basket_id"]
    assert_rows_equal(warehouse.table(LINES).read().select(columns), example.LINES)
    assert_rows_equal(warehouse.table(BASKETS).read(), example.BASKETS)
    assert_rows_equal(warehouse.table(HOUSEHOLD_SUMMARY).read(), example.HOUSEHOLDS)


def test_flow_loads_expected_tables_idempotently(spark, config, warehouse, caplog):
    reports = []
    for _ in range(2):
        reports.append(run_basket_flow(spark, config))
        assert_matches_example(warehouse)
    for report in reports:
        assert (report.status, len(report.run_id)) == ("SUCCESS", 8)
        assert report.tables_loaded == {LINES: 7, BASKETS: 4, HOUSEHOLD_SUMMARY: 3}
        assert report.elapsed_seconds > 0
    assert reports[0].run_id != reports[1].run_id
    assert "3 till lines have no department" in caplog.text
    expected_totals = [
        (LINES, 7, 3, 24.5),
        (BASKETS, 4, 3, 24.5),
        (HOUSEHOLD_SUMMARY, 3, 3, 24.5),
    ]
    assert_rows_equal(basket_flow.control_totals(warehouse), expected_totals)


def test_builds_tables_without_writing_to_warehouse(spark, config, warehouse):
    tables = basket_flow.basket_tables(basket_flow.extract(spark, config))
    assert tuple(tables) == basket_flow.TABLES
    assert_rows_equal(tables[HOUSEHOLD_SUMMARY], example.HOUSEHOLDS)
    assert warehouse.table_names() == []


def test_quality_failure_on_last_input_prevents_all_writes(
    spark, config, warehouse, caplog
):
    Path(config.path_of("households")).write_text(
        example.FILES["households"].splitlines()[0]
    )
    with pytest.raises(QualityError, match="households: too few rows"):
        run_basket_flow(spark, config)
    assert warehouse.table_names() == []
    assert "failed in extract" in caplog.text
    assert "tried again" not in caplog.text


def test_missing_file_or_schema_fails_run(spark, config):
    with pytest.raises(FileNotFoundError, match="elsewhere.csv"):
        run_basket_flow(
            spark, dataclasses.replace(config, files={"transactions": "elsewhere.csv"})
        )
    with pytest.raises(SchemaError, match="no schema for transactions"):
        run_basket_flow(spark, dataclasses.replace(config, schemas={}))


def test_partially_published_run_resumes_without_recomputing(
    spark, config, warehouse, monkeypatch
):
    original_publish = Table.publish

    def fail_after_first_table(table, version):
        if table.name != LINES:
            raise OSError("the warehouse went away")
        return original_publish(table, version)

    with monkeypatch.context() as patch:
        patch.setattr(Table, "publish", fail_after_first_table)
        with pytest.raises(OSError, match="went away"):
            run_basket_flow(spark, config, "nightly")
    assert warehouse.table_names() == [LINES]

    Path(config.path_of("transactions")).write_text("no longer readable")
    run_basket_flow(spark, config, "nightly")
    assert_matches_example(warehouse)


def test_sales_amount_supports_decimal_type(spark, config, warehouse):
    decimal_schema = dataclasses.replace(
        TRANSACTIONS, types={"quantity": "int", "sales_amount": "decimal(18,2)"}
    )
    schemas = {**config.schemas, "transactions": decimal_schema}
    run_basket_flow(spark, dataclasses.replace(config, schemas=schemas))
    spend_df = (
        warehouse.table(HOUSEHOLD_SUMMARY).read().select("household_id", "total_spend")
    )
    assert dict(spend_df.collect()) == {"H1": Decimal("10.5"), "H2": 0, "H9": 14}


def test_transaction_column_takes_precedence_over_product_column(spark):
    lines_df = make_df(
        spark,
        "household_id string, product_id string, transaction_date date, quantity int,"
        " unit_price double",
        [("H1", "P1", example.SAT, 2, 1.5)],
    )
    products_df = feed(
        spark, "raw_products", [(1, "P1", "Milk", "dairy", "milk", "acme", "4")]
    )
    enriched = baskets.enrich_transactions(
        lines_df, cleaning.clean_products(products_df)
    ).first()
    assert (enriched.unit_price, enriched.unit_price_product, enriched.line_total) == (
        1.5,
        4,
        3,
    )


def test_missing_department_warning_reports_full_count_for_any_action(
    spark, tmp_path, caplog
):
    rows = [
        make_transaction_row(row_no, f"T{row_no}", product_id=f"P{row_no}")
        for row_no in range(50)
    ]
    products = [(1, "P1", "Milk", "dairy", "milk", "acme", "4")]
    feed_dir = write_feeds(
        tmp_path, {"raw_transactions": rows, "raw_products": products}
    )
    initial_thread_count = threading.active_count()
    for action in (
        lambda df: df.show(),
        lambda df: df.limit(1).collect(),
        lambda df: df.write.parquet(f"{tmp_path}/written"),
    ):
        caplog.clear()
        action(enrich_transactions(spark, feed_dir))
        assert caplog.messages == ["49 till lines have no department after enrichment"]
    assert threading.active_count() <= initial_thread_count


def test_run_logs_dropped_row_counts_per_step(spark, config, caplog):
    with caplog.at_level(logging.INFO, "tillworks"):
        run_basket_flow(spark, config, "monday")
    assert "transactions deduplicate: 9 rows, 2 dropped" in caplog.text
    run_log_df = read_run_log(spark, config)
    assert_rows_equal(
        run_log_df.select("run_id", "status", "error").distinct(),
        [("monday", "SUCCESS", None)],
    )
    assert_rows_equal(
        run_log_df.filter("step != 'load'").select(
            "dataset", "step", "row_count", "dropped_rows"
        ),
        [
            ("transactions", "read", 11, 0),
            ("transactions", "deduplicate", 9, 2),
            ("transactions", "drop_nulls", 8, 1),
            ("transactions", "drop_bad_dates", 7, 1),
            ("products", "read", 5, 0),
            ("products", "deduplicate", 4, 1),
            ("products", "drop_nulls", 3, 1),
            ("households", "read", 4, 0),
            ("households", "deduplicate", 3, 1),
            ("households", "drop_nulls", 3, 0),
        ],
    )


def test_unclosed_quote_fails_run_without_writing_tables(spark, config, warehouse):
    # Deliberately corrupt the file with an unclosed quote in its last column.
    text = example.FILES["products"].replace(",4.00", ',"4.00')
    Path(config.path_of("products")).write_text(text)
    with pytest.raises(SchemaError, match="never closed"):
        run_basket_flow(spark, config)
    assert warehouse.table_names() == []
    ((status, error),) = (
        read_run_log(spark, config).select("status", "error").distinct().collect()
    )
    assert status == "FAILED" and error.startswith("SchemaError: products")


def test_clean_products_allows_missing_label_columns(spark):
    products_df = make_df(
        spark,
        "row_no int, product_id string, product_name string, brand string, unit_price string",
        [(1, "P1", " Milk", " acme", "-1")],
    )
    assert_rows_equal(
        cleaning.clean_products(products_df), [("P1", " Milk", "ACME", 0.0)]
    )


def test_gzip_input_matches_plain_csv_and_is_staged_with_zstd(spark, config):
    csv_path = Path(config.path_of("transactions"))
    csv_path.with_name("tills.csv.gz").write_bytes(gzip.compress(csv_path.read_bytes()))
    gzip_config = dataclasses.replace(config, files={"transactions": "tills.csv.gz"})
    actual_df = basket_flow.extract_dataset(spark, gzip_config, "transactions")
    expected_df = basket_flow.extract_dataset(spark, config, "transactions")
    assert_rows_equal(actual_df.drop("row_no"), expected_df.drop("row_no"))
    assert {Path(file).suffixes[-2] for file in actual_df.inputFiles()} == {".zstd"}
