"""Tests that streaming results match batch results despite reordering, duplicates and crashes."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from tests.odd_feeds import generate_dirty_feeds
from tests.support import (
    assert_rows_equal,
    deliver_and_process,
    make_feed_table,
    make_order_row,
    run_concurrently,
    make_stream_setup,
)
from tillworks.operators import orders as order_model
from tillworks.operators import timed_orders
from tillworks.operators.frames import keep_first
from tillworks.operators.quality import judge, compute_metrics
from tillworks.plans.basket_flow import BASKETS, LINES
from tillworks.plans.order_flow import PROMO_LIFT
from tillworks.plans.trip_refresh import TRIPS
from tillworks.queries import baskets, loads, uploads
from tillworks.queries.orders import dim_products, promo_lift
from tillworks.schemas import TRANSACTIONS
from tillworks.sources.feeds import read_feed
from tillworks.streaming import jobs, orders, tills
from tillworks.streaming.arrivals import ORDER_ROW_SCHEMA, read_parquet_stream
from tillworks.warehouse import tables
from tillworks.warehouse.tables import Table


def read_timestamped_lines(spark, folder: str) -> DataFrame:
    lines_df = order_model.valid_order_lines(
        read_feed(spark, folder, "raw_order_lines")
    )
    return timed_orders.with_sale_time(
        keep_first(lines_df, order_model.LINE_KEY, ["row_no"])
    )


def hourly_sales(spark, folder: str) -> DataFrame:
    lines_df = order_model.enrich_order_lines(
        read_timestamped_lines(spark, folder), dim_products(spark, folder)
    )
    return timed_orders.hourly_category_sales(lines_df)


def trips(spark, folder: str) -> DataFrame:
    return timed_orders.shopping_trips(read_timestamped_lines(spark, folder))


def verdicts(spark, folder: str) -> DataFrame:
    raw_df = read_feed(spark, folder, "raw_transactions")
    columns = [
        "delivered_on",
        "row_count",
        "cast_failures",
        "worst_null_column",
        "duplicate_rate",
    ]
    return judge(compute_metrics(raw_df, TRANSACTIONS, by=["delivered_on"])).select(
        *columns, "verdict"
    )


# Maps each job name to its source feed, target table and equivalent batch query.
JOBS = {
    "land_uploads": ("csv_files", None, uploads.csv_scan),
    "enriched_lines": ("raw_transactions", LINES, baskets.enriched_lines),
    "baskets": ("raw_transactions", BASKETS, baskets.basket_summary),
    "delivery_gates": ("raw_transactions", tills.DELIVERY_VERDICTS_TABLE, verdicts),
    "corrections": ("order_corrections", jobs.CORRECTED_FACTS_TABLE, loads.fact_upsert),
    "promo_lift": ("raw_order_lines", PROMO_LIFT.name, promo_lift),
    "hourly_sales": ("raw_order_lines", orders.HOURLY_SALES_TABLE, hourly_sales),
    "trips": ("raw_order_lines", TRIPS, trips),
}


@pytest.fixture(scope="module")
def replays(spark, odd, tmp_path_factory, request) -> Iterator[dict[str, Future]]:
    def replay(name: str) -> None:
        feed_name, table, batch_query = JOBS[name]
        setup = make_stream_setup(spark, tmp_path_factory.mktemp(name), odd)
        rows = generate_dirty_feeds()[feed_name]
        deliveries = [rows[0::3], [], rows[1::3], rows[2::3]]
        if name != "delivery_gates":
            deliveries[-1] += rows[::6]
        for delivery in deliveries:
            deliver_and_process(setup, name, feed_name, delivery)
        if table is None:
            actual_df = tills.read_landing_table(
                spark, f"{setup.root}/{jobs.LANDING_TABLE}"
            )
        else:
            actual_df = setup.warehouse.table(table).read()
        expected_df = batch_query(spark, odd)
        assert_rows_equal(actual_df.select(expected_df.columns), expected_df)

    yield from run_concurrently(request, replay)


@pytest.mark.parametrize("name", jobs.STREAM_JOBS)
def test_stream_matches_batch_with_out_of_order_and_duplicate_rows(replays, name):
    replays[name].result()


def test_batch_is_applied_exactly_once_after_crash_between_table_commits(
    spark, tmp_path, monkeypatch
):
    setup = make_stream_setup(spark, tmp_path)
    publish = Table.publish

    def fail_on_last_table(table, version):
        if table.name == PROMO_LIFT.name:
            raise OSError("the warehouse went away")
        return publish(table, version)

    rows = [
        make_order_row(1, "O1", "2025-01-06"),
        make_order_row(2, "O2", "2025-01-06", "H1", "3", "1.00"),
    ]
    with monkeypatch.context() as patch:
        patch.setattr(Table, "publish", fail_on_last_table)
        with pytest.raises(StreamingQueryException, match="went away"):
            deliver_and_process(setup, "promo_lift", "raw_order_lines", rows)
    jobs.promo_lift(setup).awaitTermination()
    assert_rows_equal(
        setup.warehouse.table(PROMO_LIFT.name).read(),
        [("P1", 1, 1, 3.0, 1.0, 2.0, 3.0)],
    )


def test_late_line_merges_two_trips_across_month_boundary(spark, tmp_path):
    setup = make_stream_setup(spark, tmp_path)
    times = [
        "2025-01-31 23:00",
        "2025-01-31 23:30",
        "2025-02-01 00:30",
        "2025-02-01 01:00:01",
    ]
    rows = [
        make_order_row(row_no, f"O{row_no}", time) for row_no, time in enumerate(times)
    ]
    deliver_and_process(setup, "trips", "raw_order_lines", rows)
    assert setup.warehouse.table(TRIPS).describe().row_count == 3

    deliver_and_process(
        setup, "trips", "raw_order_lines", [make_order_row(9, "O9", "2025-02-01")]
    )
    separate_trip_time = datetime(2025, 2, 1, 1, 0, 1)
    assert_rows_equal(
        setup.warehouse.table(TRIPS).read(),
        [
            ("H1", datetime(2025, 1, 31, 23), datetime(2025, 2, 1, 0, 30), 4, 4, 8.0),
            ("H1", separate_trip_time, separate_trip_time, 1, 1, 2.0),
        ],
    )


def test_very_late_line_does_not_rewrite_intervening_trip_partitions(spark, tmp_path):
    setup = make_stream_setup(spark, tmp_path)
    deliver_and_process(
        setup, "trips", "raw_order_lines", [make_order_row(1, "O1", "2024-06-15")]
    )
    table = setup.warehouse.table(TRIPS)
    (june_folder,) = table.folders()

    new_rows = [
        make_order_row(2, "O2", "2024-01-15"),
        make_order_row(3, "O3", "2024-12-15"),
    ]
    deliver_and_process(setup, "trips", "raw_order_lines", new_rows)
    assert june_folder in table.folders()
    assert table.describe().row_count == 3


def test_long_running_stream_compacts_folders_and_cleans_up_scratch_data(
    spark, tmp_path, monkeypatch
):
    def list_scratch_paths() -> set[Path]:
        return set(
            Path(spark.conf.get("spark.checkpoint.dir")).glob("tillworks/rows-*")
        )

    monkeypatch.setattr(tables, "MAX_FOLDERS", 1)
    setup = make_stream_setup(spark, tmp_path)
    initial_paths = list_scratch_paths()
    for row_no, order_id, time in (
        (5, "O1", "10:00"),
        (6, "O2", "12:00"),
        (1, "O1", "12:10"),
    ):
        line = make_order_row(row_no, order_id, f"2025-01-06 {time}")
        deliver_and_process(setup, "trips", "raw_order_lines", [line])

    trip = ("H1", datetime(2025, 1, 6, 12), datetime(2025, 1, 6, 12, 10), 2, 2, 4.0)
    assert_rows_equal(setup.warehouse.table(TRIPS).read(), [trip])
    assert len(setup.warehouse.table(f"{TRIPS}_lines").folders()) == 1
    assert list_scratch_paths() == initial_paths


def test_stream_deletes_superseded_folders(spark, tmp_path):
    setup = make_stream_setup(spark, tmp_path)
    for row_no in range(3):
        arrow_table = make_feed_table(
            "raw_order_lines", [make_order_row(row_no, f"O{row_no}", "2025-01-06")]
        )
        pq.write_table(arrow_table, f"{setup.inbox}/{row_no}.parquet")
    stream_df = read_parquet_stream(
        spark, setup.inbox, ORDER_ROW_SCHEMA, max_bytes_per_batch=1
    )
    orders.start_promo_lift_stream(
        stream_df, setup.warehouse, setup.progress
    ).awaitTermination()
    table = setup.warehouse.table(PROMO_LIFT.name)
    assert [
        str(folder) for folder in Path(table.path).glob("load-*")
    ] == table.folders()
    assert_rows_equal(table.read().select("base_lines"), [(3,)])


def test_landing_stream_uses_rocksdb_state_store(spark, tmp_path):
    deliver_and_process(
        make_stream_setup(spark, tmp_path),
        "land_uploads",
        "csv_files",
        generate_dirty_feeds()["csv_files"][:5],
    )
    assert "RocksDBStateStoreProvider" in (tmp_path / "progress/offsets/0").read_text()
