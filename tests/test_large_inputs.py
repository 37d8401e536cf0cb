"""Tests that large-input code paths match small-input results without shuffling most rows."""

from __future__ import annotations

import re
from collections.abc import Iterator
from concurrent.futures import Future

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests import worked_examples as example
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    feed,
    make_df,
    measure_shuffle_bytes,
    measure_shuffle_rows,
    run_concurrently,
)
from tests.test_basket_flow import assert_matches_example
from tests.test_batch_costs import TODAY_START_ID, measure_write_rows, make_sales_df
from tests.test_scale import get_query_plan
from tillworks.analytics import sketches
from tillworks.operators import audits, baskets, cleaning, orders, sieve, timed_orders
from tillworks.operators.frames import keep_first
from tillworks.operators.losses import rows_after_each_step
from tillworks.plans import basket_flow, incremental
from tillworks.plans.basket_flow import BASKETS, LINES
from tillworks.plans.order_flow import FACTS
from tillworks.plans.trip_refresh import TRIPS, refresh_trips
from tillworks.queries.catalogue import all_queries
from tillworks.queries.sql import get_sql_definition
from tillworks.session import (
    PARTITIONS_SETTING,
    DEFAULT_TASK_BYTES,
    TASK_BYTES_SETTING,
    TASK_SIZE_SETTINGS,
    limit_task_sizes,
)
from tillworks.sources.feeds import read_feed
from tillworks.warehouse.tables import Table

ROWS = 3000
QUERIES = (
    "late_partition_backfill",
    "incremental_household_refresh",
    "column_profile",
    "load_replace",
    "table_verify",
    "clean_transactions",
    "enrich_transactions",
    "sorted_basket_export",
    "store_returns",
    "sales_reconciliation",
)
WIDENED_QUERIES = (
    "table_verify",
    "clean_transactions",
    "enrich_transactions",
    "sorted_basket_export",
    "store_returns",
    "sales_reconciliation",
)


@pytest.fixture(autouse=True)
def every_source_is_large(monkeypatch):
    monkeypatch.setattr(sieve, "SMALL_BYTES", -1)


@pytest.fixture
def products(spark) -> DataFrame:
    return cleaning.clean_products(feed(spark, "raw_products", []))


@pytest.fixture
def history(spark) -> DataFrame:
    return make_sales_df(spark, TODAY_START_ID, TODAY_START_ID + ROWS)


@pytest.fixture
def earlier_copies(spark) -> DataFrame:
    """Return duplicates of ten history rows, with lower row numbers and a different household."""
    df = make_sales_df(spark, TODAY_START_ID, TODAY_START_ID + 10)
    return df.withColumns({"row_no": -df.row_no, "household_id": df.store_id})


@pytest.mark.parametrize("words", [1, sieve.WORDS])
def test_deduplication_is_exact_regardless_of_bitmap_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr(sieve, "WORDS", words)
    df = spark.range(500).selectExpr("id", "nullif(string(id % 460), '7') AS key")
    for input_df in (df, df.union(df), df.filter("id < 9"), df.filter("id < 0")):
        expected_df = keep_first(input_df, ["key"], ["id"])
        assert_rows_equal(
            sieve.deduplicate_selectively(input_df, ["key"], ["id"]), expected_df
        )


def test_split_preserves_matches_when_key_types_differ(spark):
    keys_df = make_df(spark, "id int", [(3,), (None,)])
    for lookup_df in (keys_df, keys_df.selectExpr("bigint(id) AS id")):
        unmatched_df, candidates_df = sieve.split(spark.range(9), lookup_df)
        assert_rows_equal(candidates_df.join(keys_df, "id", "left_semi"), [(3,)])
        assert_rows_equal(unmatched_df.union(candidates_df), spark.range(9))


def test_refresh_lines_shuffles_only_for_ledger_update(
    spark, warehouse, monkeypatch, products, history, earlier_copies
):
    def count_shuffled_rows(batch_df: DataFrame, load_id: str) -> int:
        args = warehouse, batch_df, products, load_id
        return measure_write_rows(
            spark, monkeypatch, lambda: incremental.refresh_lines(*args)
        )["shuffled"]

    # Rows are shuffled twice: as keys only to find duplicates, then as ledger records.
    assert count_shuffled_rows(history, "history") < 2.1 * ROWS
    assert count_shuffled_rows(earlier_copies, "late") < 0.1 * ROWS
    lines_df = cleaning.clean_transactions(history.union(earlier_copies))
    assert_rows_equal(
        warehouse.table(LINES).read(), baskets.enrich_transactions(lines_df, products)
    )


@pytest.mark.parametrize(
    "clean", [cleaning.clean_transactions, orders.fact_transactions]
)
def test_cleaning_shuffles_full_rows_only_for_duplicate_keys(
    history, earlier_copies, clean
):
    cleaned_df = clean(history.union(earlier_copies))
    assert 20 <= sum(measure_shuffle_rows(cleaned_df)) < 30
    assert_rows_equal(
        cleaned_df,
        clean(history.filter(f"row_no >= {TODAY_START_ID + 10}").union(earlier_copies)),
    )


def test_upsert_does_not_shuffle_unmatched_rows(
    spark, warehouse, monkeypatch, history, earlier_copies
):
    table, updates_df = FACTS.table_in(warehouse), orders.fact_transactions(
        earlier_copies
    )
    table.replace(orders.fact_transactions(history))
    updates_df = spark.createDataFrame(updates_df.toArrow())
    metrics = measure_write_rows(
        spark, monkeypatch, lambda: table.upsert(updates_df, FACTS.key)
    )
    assert metrics["shuffled"] < 40 < metrics["written"]
    assert_rows_equal(
        table.read(), orders.fact_transactions(history.union(earlier_copies))
    )


def test_affected_baskets_are_aggregated_before_shuffle(
    spark, warehouse, monkeypatch, products, history, earlier_copies
):
    history = history.withColumn("household_id", history.product_id)
    args = warehouse, history, products, "history"
    metrics = measure_write_rows(
        spark, monkeypatch, lambda: incremental.refresh_baskets(*args)
    )
    assert metrics["shuffled"] < 2.5 * ROWS
    incremental.refresh_baskets(warehouse, earlier_copies, products, "late")
    lines_df = cleaning.clean_transactions(history.union(earlier_copies))
    expected_df = baskets.basket_summary(
        baskets.enrich_transactions(lines_df, products)
    )
    assert_rows_equal(warehouse.table(BASKETS).read(), expected_df)


def test_basket_tables_avoid_shuffling_full_rows(spark, history, earlier_copies):
    lines_df = history.withColumn("household_id", history.product_id).union(
        earlier_copies
    )
    inputs = {
        name: feed(spark, f"raw_{name}", []) for name in ("products", "households")
    }
    tables = basket_flow.basket_tables(inputs | {"transactions": lines_df})
    assert sum(measure_shuffle_rows(tables[BASKETS])) < 0.1 * ROWS
    counts = rows_after_each_step("transactions", lines_df)
    assert list(counts.values()) == [ROWS + 10, ROWS, ROWS, ROWS]


def test_basket_flow_writes_worked_example_with_zstd(spark, tmp_path, warehouse):
    basket_flow.run_basket_flow(spark, example.write_example(tmp_path))
    assert_matches_example(warehouse)
    assert all(".zstd." in file for file in warehouse.table(LINES).read().inputFiles())


def test_task_size_limit_is_configurable_and_keeps_lower_settings(spark):
    session = spark.newSession()
    session.conf.set(TASK_BYTES_SETTING, "32m")
    session.conf.set(TASK_SIZE_SETTINGS[1], "8m")
    limit_task_sizes(session)
    assert [session.conf.get(setting) for setting in TASK_SIZE_SETTINGS] == [
        "32m",
        "8m",
    ]


def test_heavy_keys_avoids_shuffling_input_rows(history, earlier_copies):
    lines_df = cleaning.clean_transactions(history.union(earlier_copies))
    heavy_keys_df = sketches.heavy_keys(lines_df, ["store_id"])
    assert sum(measure_shuffle_rows(heavy_keys_df)) < 0.1 * ROWS
    assert_rows_equal(heavy_keys_df, [("store_id", "S1", ROWS, ROWS)])


def test_repeated_upsert_shuffles_only_incoming_batch(
    spark, warehouse, monkeypatch, history
):
    table = FACTS.table_in(warehouse)
    facts_df = spark.createDataFrame(orders.fact_transactions(history).toArrow())
    table.upsert(facts_df, FACTS.key)
    metrics = measure_write_rows(
        spark, monkeypatch, lambda: table.upsert(facts_df, FACTS.key)
    )
    assert metrics == {"shuffled": ROWS, "written": ROWS}
    assert_rows_equal(table.read(), facts_df)


def test_refresh_trips_removes_superseded_lines(warehouse, history, earlier_copies):
    refresh_trips(warehouse, history, "history")
    refresh_trips(warehouse, earlier_copies, "late")
    valid_df = orders.valid_order_lines(history.union(earlier_copies))
    lines_df = timed_orders.with_sale_time(
        keep_first(valid_df, orders.LINE_KEY, ["row_no"])
    )
    assert_rows_equal(
        warehouse.table(TRIPS).read(), timed_orders.shopping_trips(lines_df)
    )


def test_bitmask_encoded_labels_reduce_basket_shuffle_bytes(spark, sample):
    inputs = {
        name: read_feed(spark, sample, f"raw_{name}") for name in basket_flow.DATASETS
    }
    tables = basket_flow.basket_tables(inputs)
    unencoded_df = baskets.basket_summary(tables[LINES])
    assert (
        measure_shuffle_bytes(tables[BASKETS])[0]
        < 0.8 * measure_shuffle_bytes(unencoded_df)[0]
    )
    assert_rows_equal(tables[BASKETS], unencoded_df)


def test_basket_summary_counts_labels_not_in_bitmask(spark):
    lines_df = spark.range(900).selectExpr(
        "id AS row_no",
        "string(id % 2) AS household_id",
        "DATE'2025-01-04' AS transaction_date",
        *[f"'1' AS {name}" for name in ("product_id", "store_id")],
        *[f"1 AS {name}" for name in ("quantity", "sales_amount")],
        "if(id % 2 = 0, string(id % 3), NULL) AS department",
        "nullif(string(id % 101), '7') AS category",
    )
    for products_df in (
        lines_df,
        lines_df.filter("row_no < 2"),
        lines_df.filter("row_no < 0"),
    ):
        summary_df = baskets.basket_summary(lines_df, products=products_df)
        counts_df = summary_df.select("departments_visited", "category_breadth")
        assert_rows_equal(counts_df, [(3, 100), (0, 100)])


def test_initial_load_shuffles_baskets_once(
    spark, warehouse, monkeypatch, products, history
):
    history = history.withColumn("household_id", history.transaction_id)
    args = warehouse, history, products, "history"
    metrics = measure_write_rows(
        spark, monkeypatch, lambda: incremental.refresh_baskets(*args)
    )
    # Two shuffles for the ledger, one for the basket keys and one for the basket aggregates.
    assert metrics["shuffled"] < 4.1 * ROWS
    lines_df = baskets.enrich_transactions(
        cleaning.clean_transactions(history), products
    )
    assert_rows_equal(warehouse.table(BASKETS).read(), baskets.basket_summary(lines_df))


def test_basket_flow_runs_full_duplicate_scan_once(
    spark, tmp_path, monkeypatch, history, earlier_copies
):
    original_repeated_digests = sieve._repeated_digests
    scanned_counts = []

    def spy_repeated_digests(keys: DataFrame, key: list[str]) -> DataFrame:
        scanned_counts.append(keys.count())
        return original_repeated_digests(keys, key)

    monkeypatch.setattr(sieve, "_repeated_digests", spy_repeated_digests)
    inputs = {
        name: feed(spark, f"raw_{name}", []) for name in ("products", "households")
    }
    inputs["transactions"] = history.union(earlier_copies)
    flow = basket_flow.BasketFlow(spark, example.write_example(tmp_path))
    flow.load(flow.transform(inputs))
    assert ROWS < sum(scanned_counts) < 1.1 * ROWS
    assert_rows_equal(
        flow.warehouse.table(LINES).read(), basket_flow.basket_tables(inputs)[LINES]
    )


def test_backfill_rewrites_partitions_without_shuffling_unchanged_rows(
    spark, warehouse, monkeypatch, products, history, earlier_copies
):
    incremental.backfill_months(warehouse, history, products, "history")
    args = warehouse, earlier_copies, products, "late"
    metrics = measure_write_rows(
        spark, monkeypatch, lambda: incremental.backfill_months(*args)
    )
    assert metrics["shuffled"] < 0.1 * ROWS < metrics["written"]
    lines_df = cleaning.clean_transactions(history.union(earlier_copies))
    assert_rows_equal(
        warehouse.table(LINES).read(), baskets.enrich_transactions(lines_df, products)
    )


@pytest.fixture
def narrow(spark) -> SparkSession:
    """Return a session with one shuffle partition, where sample transactions span several tasks."""
    session = spark.newSession()
    session.conf.set(PARTITIONS_SETTING, "1")
    session.conf.set(TASK_BYTES_SETTING, "24k")
    return session


def test_shuffle_partitions_scale_with_feed_size_and_never_decrease(
    narrow, sample, year
):
    def get_partitions_after_read(feeds_dir: str) -> int:
        read_feed(narrow, feeds_dir, "raw_transactions")
        return int(narrow.conf.get(PARTITIONS_SETTING))

    small, large, small_again = map(get_partitions_after_read, (sample, year, sample))
    assert 5 < 5 * small < large == small_again


def test_column_profile_plan_has_no_sort(history, capsys):
    assert "Sort" not in get_query_plan(audits.column_profile(history), capsys)


def test_lines_loaded_twice_are_staged_with_zstd(spark, odd, monkeypatch):
    original_replace, input_files = Table.replace, []

    def spy_replace(table: Table, df: DataFrame) -> int:
        input_files.append(df.inputFiles())
        return original_replace(table, df)

    monkeypatch.setattr(Table, "replace", spy_replace)
    all_queries()["load_replace"](spark, odd)
    _, second_files, third_files = input_files
    assert second_files and all(".zstd." in file for file in second_files + third_files)


def test_heavy_keys_duplicate_scan_uses_multiple_partitions(
    spark, narrow, sample, capsys
):
    heavy_keys_df = all_queries()["approx_heavy_keys"](narrow, sample)
    digest_shuffle_pattern = r"hashpartitioning\(_groupingexpression#\d+L, (\d+)"
    partition_counts = re.findall(
        digest_shuffle_pattern, get_query_plan(heavy_keys_df, capsys)
    )
    assert partition_counts and min(map(int, partition_counts)) > 1
    assert_rows_equal(heavy_keys_df, all_queries()["approx_heavy_keys"](spark, sample))


def test_selective_deduplication_does_not_repeat_order_line_validation(history):
    def count_null_token_checks(df: DataFrame) -> int:
        return df._jdf.queryExecution().optimizedPlan().toString().count("INSET")

    baseline_df = keep_first(
        orders.valid_order_lines(history), orders.LINE_KEY, ["row_no"]
    )
    checks_per_branch = count_null_token_checks(baseline_df.select(orders.FACT_COLUMNS))
    assert (
        0
        < count_null_token_checks(orders.fact_transactions(history))
        <= 2 * checks_per_branch
    )


@pytest.mark.parametrize("name", WIDENED_QUERIES)
def test_query_increases_shuffle_partitions_and_matches_sql(narrow, sample, name):
    result_df = all_queries()[name](narrow, sample)
    assert int(narrow.conf.get(PARTITIONS_SETTING)) > 1
    assert_matches_sql(result_df, get_sql_definition(name), sample)


@pytest.fixture(scope="class")
def task_sizes(spark, odd, request) -> Iterator[dict[str, Future]]:
    """Check each query against its reference SQL in a new session and yield the task sizes used."""

    def check_query(name: str) -> set[str]:
        session = spark.newSession()
        assert_matches_sql(
            all_queries()[name](session, odd), get_sql_definition(name), odd
        )
        return {session.conf.get(setting) for setting in TASK_SIZE_SETTINGS}

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(sieve, "SMALL_BYTES", -1)
        yield from run_concurrently(request, check_query)


class TestQueries:
    @pytest.mark.parametrize("name", QUERIES)
    def test_query_matches_sql_and_limits_task_sizes(self, task_sizes, name):
        assert task_sizes[name].result() == {DEFAULT_TASK_BYTES}
