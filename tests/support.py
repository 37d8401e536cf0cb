"""Helpers for comparing results and building small test feeds."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import date
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillworks.queries.sql import get_sql_definition
from tillworks.schemas import CATALOG, HOUSEHOLDS, ORDER_LINES, PRODUCTS, TRANSACTIONS
from tillworks.streaming import jobs
from tillworks.streaming.arrivals import Progress

FEED_COLUMNS = {
    "raw_transactions": [
        "row_no",
        *TRANSACTIONS.required_columns,
        "till_note",
        "delivered_on",
    ],
    "raw_products": ["row_no", *PRODUCTS.required_columns],
    "raw_households": ["row_no", *HOUSEHOLDS.required_columns],
    "raw_order_lines": ["row_no", *ORDER_LINES.required_columns, "delivered_on"],
    "raw_catalog": ["row_no", *CATALOG.required_columns],
    "order_corrections": ["row_no", *ORDER_LINES.required_columns, "delivered_on"],
    "catalog_changes": ["row_no", *CATALOG.required_columns, "delivered_on"],
    "csv_files": ["file_id", "dataset", "file_name", "csv_text", "delivered_on"],
    "promo_calendar": ["row_no", "product_id", "week_start", "depth_pct"],
    "product_costs": ["row_no", "product_id", "unit_cost"],
}
_ARROW_TYPES = {
    "row_no": pa.int64(),
    "file_id": pa.int64(),
    "delivered_on": pa.date32(),
}
_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}

DAY = date(2025, 1, 10)


def make_feed_table(name: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build a feed as an Arrow table from tuples in column order."""
    columns = FEED_COLUMNS[name]
    schema = pa.schema(
        [(column, _ARROW_TYPES.get(column, pa.string())) for column in columns]
    )
    return pa.Table.from_pylist(
        [dict(zip(columns, row, strict=True)) for row in rows], schema
    )


def feed(spark: SparkSession, name: str, rows: Iterable[Sequence]) -> DataFrame:
    """Build a feed as a DataFrame."""
    return spark.createDataFrame(make_feed_table(name, rows))


def make_df(
    spark: SparkSession, schema_ddl: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Build a DataFrame from tuples, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def make_transaction_row(
    row_no: int,
    transaction_id: str | None,
    household_id: str | None = "H1",
    day: str | None = "2025-01-04",
    amount: str = "1.00",
    product_id: str = "P1",
    store_id: str | None = "S1",
) -> tuple:
    """Return a ``raw_transactions`` row with a quantity of 1."""
    return (
        row_no,
        transaction_id,
        household_id,
        product_id,
        store_id,
        day,
        "1",
        amount,
        None,
        DAY,
    )


def make_order_row(
    row_no: int,
    order_id: str,
    order_timestamp: str,
    household_id: str = "H1",
    quantity: str = "1",
    discount: str = "0",
    delivered_on: date = DAY,
) -> tuple:
    """Return a ``raw_order_lines`` or ``order_corrections`` row for product P1 priced at 2.00."""
    return (
        row_no,
        order_id,
        household_id,
        "P1",
        quantity,
        "2.00",
        discount,
        order_timestamp,
        delivered_on,
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Override Spark session configuration for the duration of a ``with`` block."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(
    request: pytest.FixtureRequest, func: Callable[[str], object]
) -> Iterator[dict[str, Future]]:
    """Submit ``func`` for the ``name`` of every selected test that uses the requesting fixture.

    On small feeds, single-threaded query planning dominates, so threads cut most of the runtime.
    """
    dependent_tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    names = dict.fromkeys(item.callspec.params["name"] for item in dependent_tests)
    with ThreadPoolExecutor(6) as pool:
        yield {name: pool.submit(func, name) for name in names}
        pool.shutdown(cancel_futures=True)


def write_feeds(feed_dir: Path, feeds: Mapping[str, Iterable[Sequence]]) -> str:
    """Write all feeds to ``feed_dir`` as Parquet; omitted feeds are written with no rows."""
    feed_dir.mkdir(parents=True, exist_ok=True)
    for name in FEED_COLUMNS:
        pq.write_table(
            make_feed_table(name, feeds.get(name, ())), feed_dir / f"{name}.parquet"
        )
    return str(feed_dir)


def measure_shuffle_rows(df: DataFrame) -> list[int]:
    """Run a query and return the number of rows written by each shuffle, last shuffle first."""
    return _collect_shuffle_metrics(df, "shuffleRecordsWritten")


def measure_shuffle_bytes(df: DataFrame) -> list[int]:
    """Like ``measure_shuffle_rows``, but return uncompressed sizes in bytes."""
    return _collect_shuffle_metrics(df, "dataSize")


def _collect_shuffle_metrics(df: DataFrame, metric: str) -> list[int]:
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df.collect()
        nodes, metric_values = [df._jdf.queryExecution().executedPlan()], []
    for node in nodes:
        nodes += [
            node.children().apply(index) for index in range(node.children().size())
        ]
        if node.nodeName() == "Exchange":
            metric_values.append(node.metrics().apply(metric).value())
    return metric_values


def make_stream_setup(
    spark, base_dir: Path, feed_dir: str | None = None
) -> jobs.StreamSetup:
    (base_dir / "inbox").mkdir()
    stream_options = Progress(f"{base_dir}/progress")
    return jobs.StreamSetup(
        spark, f"{base_dir}/inbox", f"{base_dir}/warehouse", stream_options, feed_dir
    )


def deliver_and_process(
    job_config: jobs.StreamSetup, job_name: str, feed_name: str, rows: list[tuple]
) -> None:
    """Write a file to the inbox, restart the stream, and wait for it to process the new data."""
    pq.write_table(
        make_feed_table(feed_name, rows),
        f"{job_config.inbox}/{uuid.uuid4().hex}.parquet",
    )
    jobs.STREAM_JOBS[job_name](job_config).awaitTermination()


def connect_duckdb(feed_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each feed."""
    connection = duckdb.connect()
    for name in FEED_COLUMNS:
        connection.read_parquet(f"{feed_dir}/{name}.parquet").create_view(name)
    return connection


def run_reference_sql(feed_dir: str, query_name: str) -> list[tuple]:
    """Run a reference SQL query in DuckDB and return the result as tuples."""
    with connect_duckdb(feed_dir) as connection:
        return connection.sql(get_sql_definition(query_name)).fetchall()


def run_reference_sql_as_pandas(feed_dir: str, query_name: str) -> pd.DataFrame:
    """Run a reference SQL query in DuckDB and return the result as a pandas DataFrame."""
    with connect_duckdb(feed_dir) as connection:
        return connection.sql(get_sql_definition(query_name)).df()


def _sort_key(row: Sequence) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [value for value in row if isinstance(value, float)]


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-7)
    return actual == expected


def assert_rows_equal(
    actual: DataFrame, expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that rows are equal, ignoring order and comparing floats within a tolerance."""
    expected_rows = expected.collect() if isinstance(expected, DataFrame) else expected
    actual_rows, expected_rows = (
        sorted(map(tuple, rows), key=_sort_key)
        for rows in (actual.collect(), expected_rows)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        rows_match = all(
            _values_match(*pair) for pair in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, sql: str, feed_dir: str) -> None:
    """Assert that column names, types and rows match DuckDB's result for the same feeds."""
    with connect_duckdb(feed_dir) as connection:
        expected = connection.sql(sql)
        spark_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        expected_dtypes = list(zip(expected.columns, spark_types))
        assert (
            actual.dtypes == expected_dtypes
        ), f"got {actual.dtypes}, expected {expected_dtypes}"
        assert_rows_equal(actual, expected.fetchall())
