"""Streaming queries over till rows and uploaded till files.

Rows may arrive late or out of order. Late data is never dropped, and a table's final contents
do not depend on micro-batch boundaries or restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillworks.operators.frames import empty_dataframe
from tillworks.operators.quality import judge, compute_metrics
from tillworks.plans import incremental
from tillworks.schemas import DEFAULT_POLICY, TRANSACTIONS, QualityPolicy
from tillworks.sources.uploads import scan_transactions
from tillworks.streaming.arrivals import (
    UPLOAD_ROW_SCHEMA,
    Progress,
    start_foreach_batch,
)
from tillworks.warehouse.tables import Warehouse, collect_distinct_dates

DELIVERED_ROWS_TABLE = "delivered_rows"
DELIVERY_VERDICTS_TABLE = "delivery_verdicts"

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def _parse_upload_records(uploads_df: DataFrame) -> DataFrame:
    return scan_transactions(uploads_df, keep=["file_name"])


def land_uploads(uploads_df: DataFrame, path: str, options: Progress) -> StreamingQuery:
    """Append the records of each transaction upload to a Parquet landing table, exactly once.

    Processed files are tracked in the state store, so duplicate upload notifications are ignored
    even after a restart. The state never expires, so it is kept in RocksDB instead of on the heap.
    """
    conf = uploads_df.sparkSession.conf
    previous_provider = conf.get(_STATE_STORE_SETTING)
    conf.set(_STATE_STORE_SETTING, _ROCKSDB_PROVIDER)
    try:
        return (
            options.writer(_parse_upload_records(uploads_df))
            .format("parquet")
            .start(path)
        )
    finally:
        conf.set(_STATE_STORE_SETTING, previous_provider)


def read_landing_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the landing table of raw records with their source file and position. May be empty."""
    empty_uploads_df = empty_dataframe(spark, StructType.fromDDL(UPLOAD_ROW_SCHEMA))
    return spark.read.schema(_parse_upload_records(empty_uploads_df).schema).parquet(
        path
    )


def summarize_landed_files(records_df: DataFrame) -> DataFrame:
    """Compute record statistics for each landed file.

    For a file ingested completely and exactly once, ``last_record_no`` equals ``record_count``.
    """
    return records_df.groupBy("file_id", "file_name").agg(
        count("*").alias("record_count"),
        F.max("record_no").alias("last_record_no"),
        count_distinct("transaction_id").alias("id_count"),
    )


def start_enriched_lines_stream(
    stream_df: DataFrame,
    products_df: DataFrame,
    warehouse: Warehouse,
    options: Progress,
) -> StreamingQuery:
    """Incrementally update the cleaned, enriched lines, keeping the earliest of any duplicates."""

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        incremental.refresh_lines(warehouse, batch_df, products_df, load_id)

    return start_foreach_batch(stream_df, warehouse, options, process_batch)


def start_baskets_stream(
    stream_df: DataFrame,
    products_df: DataFrame,
    warehouse: Warehouse,
    options: Progress,
) -> StreamingQuery:
    """Incrementally update the basket table, recomputing baskets that receive late lines."""

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        incremental.refresh_baskets(warehouse, batch_df, products_df, load_id)

    return start_foreach_batch(stream_df, warehouse, options, process_batch)


def start_delivery_validation_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    options: Progress,
    policy: QualityPolicy = DEFAULT_POLICY,
) -> StreamingQuery:
    """Record a data quality verdict per delivery date, so overall metrics cannot mask a bad day.

    A delivery may span micro-batches, so each date in a batch is revalidated against all rows
    received for that date so far.
    """
    delivered_table = warehouse.table(DELIVERED_ROWS_TABLE, by_month="delivered_on")
    verdicts_table = warehouse.table(DELIVERY_VERDICTS_TABLE)

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        delivered_table.append(
            batch_df.select("delivered_on", *TRANSACTIONS.required_columns), load_id
        )
        affected_dates_df = batch_df.select("delivered_on").distinct()
        affected_dates = collect_distinct_dates(batch_df, "delivered_on")
        delivered_df = delivered_table.read(affected_dates)
        metrics_df = compute_metrics(
            delivered_df.filter(col("delivered_on").isin(affected_dates)),
            TRANSACTIONS,
            by=["delivered_on"],
        )
        verdicts_df = judge(metrics_df, policy).select(
            "delivered_on",
            "row_count",
            "cast_failures",
            "worst_null_column",
            "worst_null_rate",
            "duplicate_rate",
            "verdict",
        )
        verdicts_table.exchange(affected_dates_df, verdicts_df, load_id)

    return start_foreach_batch(stream_df, warehouse, options, process_batch)
