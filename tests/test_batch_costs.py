"""Tests that incremental load and correction costs scale with batch size, not history size."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Callable
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from tests.support import (
    assert_rows_equal,
    deliver_and_process,
    feed,
    make_order_row,
    settings,
    measure_shuffle_rows,
    make_stream_setup,
)
from tillworks.operators import cleaning, orders, timed_orders
from tillworks.operators.frames import keep_first
from tillworks.plans import incremental
from tillworks.plans.order_flow import FACTS
from tillworks.plans.trip_refresh import TRIPS, refresh_trips
from tillworks.streaming import jobs
from tillworks.streaming.orders import add_correction_metadata
from tillworks.warehouse.tables import Table, Warehouse

# One sale every ten minutes. Two thirds use a guest card, so its session never times out.
ROWS_PER_DAY = 144
TODAY_START_ID = (date(2025, 1, 20) - date(1970, 1, 1)).days * ROWS_PER_DAY


def make_sales_df(spark, start_id: int, end_id: int) -> DataFrame:
    """Return raw rows with both transaction and order line columns; IDs increase with time."""
    timestamp_expr = "string(TIMESTAMP_NTZ'1970-01-01' + id * INTERVAL 10 MINUTES)"
    return spark.range(start_id, end_id, 1, 2).selectExpr(
        "id AS row_no",
        "string(id) AS transaction_id",
        "string(id div 5) AS order_id",
        "if(id % 3 > 0, 'guest', string(id % 60)) AS household_id",
        "string(id % 5) AS product_id",
        "'S1' AS store_id",
        f"{timestamp_expr} AS transaction_date",
        f"{timestamp_expr} AS order_timestamp",
        *[
            f"'1' AS {column}"
            for column in ("quantity", "sales_amount", "price", "discount")
        ],
    )


def measure_write_rows(spark, monkeypatch, func: Callable[[], object]) -> Counter:
    """Count rows shuffled and written by all writes in ``func``, with auto-broadcast disabled."""
    row_counts = Counter()

    def instrument_write(write: Callable) -> Callable:
        def wrapper(writer: DataFrameWriter, target: str) -> None:
            write(writer, target)
            df = writer._df.select("*")
            row_counts.update(
                shuffled=sum(measure_shuffle_rows(df)), written=len(df.collect())
            )

        return wrapper

    with monkeypatch.context() as patch:
        for method_name in ("parquet", "insertInto"):
            patch.setattr(
                DataFrameWriter,
                method_name,
                instrument_write(getattr(DataFrameWriter, method_name)),
            )
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            func()
    return row_counts


@pytest.mark.parametrize("job", ["lines", "households", "trips"])
def test_incremental_load_cost_is_independent_of_history_size(
    spark, tmp_path, monkeypatch, job
):
    products_df = cleaning.clean_products(feed(spark, "raw_products", []))
    households_df = cleaning.clean_households(feed(spark, "raw_households", []))
    refresh = {
        "lines": lambda *args: incremental.refresh_lines(
            *args[:2], products_df, args[2]
        ),
        "households": lambda *args: incremental.refresh_households(
            *args[:2], products_df, households_df, args[2]
        ),
        "trips": refresh_trips,
    }[job]

    def measure_batch_cost(history_days: int) -> Counter:
        warehouse = Warehouse(spark, str(tmp_path / str(history_days)))
        start_id = TODAY_START_ID - history_days * ROWS_PER_DAY
        refresh(warehouse, make_sales_df(spark, start_id, TODAY_START_ID), "history")
        # Redeliver the oldest row so that no key range can be pruned.
        batch_df = make_sales_df(
            spark, TODAY_START_ID, TODAY_START_ID + ROWS_PER_DAY
        ).union(make_sales_df(spark, start_id, start_id + 1))
        return measure_write_rows(
            spark, monkeypatch, lambda: refresh(warehouse, batch_df, "today")
        )

    short_history_cost = measure_batch_cost(40)
    long_history_cost = measure_batch_cost(400)
    assert (
        ROWS_PER_DAY
        < long_history_cost["shuffled"]
        <= 1.2 * short_history_cost["shuffled"]
    )
    assert (
        ROWS_PER_DAY
        < long_history_cost["written"]
        <= 1.2 * short_history_cost["written"]
    )


def test_long_trip_matches_full_recompute_when_extended_merged_and_split(
    spark, warehouse
):
    def make_line(row_no: int, step: int, offset_minutes: int) -> tuple:
        sale_time = datetime(2025, 1, 28) + timedelta(minutes=offset_minutes)
        row_no, order_id, household_id, _, *rest = make_order_row(
            row_no, f"O{step % 70}", str(sale_time)
        )
        return row_no, order_id, household_id, f"P{step}", *rest

    periodic_rows = [make_line(1000 + step, step, 20 * step) for step in range(400)]
    random_rows = [
        make_line(2000 + n, 400 + n, random.Random(n).randrange(-90, 8200))
        for n in range(60)
    ]
    batches = [
        periodic_rows[10:100] + periodic_rows[101:250] + periodic_rows[300:310],
        periodic_rows[:10]
        + periodic_rows[100:101]
        + periodic_rows[250:280]
        + random_rows,
        periodic_rows[280:] + [make_line(1, 150, 9000)],
    ]
    for batch_no, rows in enumerate(batches, start=1):
        refresh_trips(warehouse, feed(spark, "raw_order_lines", rows), str(batch_no))
        cumulative_df = orders.valid_order_lines(
            feed(spark, "raw_order_lines", sum(batches[:batch_no], []))
        )
        lines_df = timed_orders.with_sale_time(
            keep_first(cumulative_df, orders.LINE_KEY, ["row_no"])
        )
        assert_rows_equal(
            warehouse.table(TRIPS).read(), timed_orders.shopping_trips(lines_df)
        )


def test_streaming_correction_scans_table_once_and_rewrites_only_affected_partition(
    spark, tmp_path, monkeypatch
):
    job_config = make_stream_setup(spark, tmp_path)
    original_scan = Table._scan
    scanned_partition_counts = []
    lines = [make_order_row(n, f"O{n}", f"2025-01-{n % 10 + 1}") for n in range(100)]
    fact_table = job_config.warehouse.table(
        jobs.CORRECTED_FACTS_TABLE, by_day=FACTS.by_day
    )
    fact_table.replace(
        add_correction_metadata(
            orders.fact_transactions(feed(spark, "raw_order_lines", lines))
        )
    )
    initial_dirs = fact_table.folders()

    def scan_spy(table, version, parts):
        scanned_partition_counts.append(len(parts))
        return original_scan(table, version, parts)

    monkeypatch.setattr(Table, "_scan", scan_spy)
    deliver_and_process(
        job_config,
        "corrections",
        "order_corrections",
        [make_order_row(1, "O4", "2025-01-05", "H2")],
    )
    assert scanned_partition_counts == [10, 1]
    (rewritten_dir,) = set(fact_table.folders()) - set(initial_dirs)
    assert (
        rewritten_dir.endswith("2025-01-05")
        and spark.read.parquet(rewritten_dir).count() == 10
    )
