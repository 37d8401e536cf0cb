"""Data quality checks, audits and monitoring queries for the raw feeds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillworks.analytics import monitoring, reconciliation
from tillworks.functions.text import null_if_missing
from tillworks.operators import audits, cleaning, quality, rejections
from tillworks.operators.frames import union_all
from tillworks.queries import baskets, orders
from tillworks.queries.settings import (
    resolve_schemas,
    create_warehouse,
    get_quality_policy,
)
from tillworks.schemas import (
    ALL_SCHEMAS,
    BASKET_SCHEMAS,
    ORDER_LINES,
    PRODUCTS,
    TRANSACTIONS,
    DatasetSchema,
)
from tillworks.sources.feeds import read_feed, read_raw


def _compute_quality_metrics(
    spark: SparkSession, folder: str, datasets: Sequence[DatasetSchema]
) -> DataFrame:
    schemas = resolve_schemas(spark, datasets)
    return union_all(
        quality.compute_metrics(read_raw(spark, folder, schema), schema)
        for schema in schemas
    )


def _union_by_dataset(reports: dict[str, DataFrame]) -> DataFrame:
    return union_all(
        df.select(lit(name).alias("dataset"), "*") for name, df in reports.items()
    )


def _quarantine_rows(
    rejected_df: DataFrame, table_name: str, schema: DatasetSchema
) -> DataFrame:
    """Quarantine rejected rows with all raw fields, and return them with normalized key columns."""
    table = create_warehouse(rejected_df.sparkSession).table(table_name)
    table.replace(rejected_df)
    return table.read().withColumns(
        {name: null_if_missing(name) for name in schema.key}
    )


def extract_all(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the basket flow's inputs and report the first failed check for each."""
    return quality.judge(
        _compute_quality_metrics(spark, folder, BASKET_SCHEMAS),
        get_quality_policy(spark),
    ).select(
        "dataset",
        "row_count",
        "cast_failures",
        "worst_null_rate",
        "duplicate_rate",
        "verdict",
    )


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run all quality checks on every raw input and report each metric with its threshold."""
    return quality.quality_report(
        _compute_quality_metrics(spark, folder, ALL_SCHEMAS), get_quality_policy(spark)
    )


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """List duplicate transaction IDs, distinguishing exact duplicates from conflicting records."""
    return audits.duplicate_keys(read_raw(spark, folder, TRANSACTIONS))


def unmatched_products(spark: SparkSession, folder: str) -> DataFrame:
    """List sold products that have no department, with the reason and the affected sales."""
    lines_df = baskets.clean_transactions(spark, folder)
    return audits.unmatched_products(lines_df, read_raw(spark, folder, PRODUCTS))


def stage_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Count the output rows of each stage of the basket flow."""
    return audits.stage_metrics(
        *(read_raw(spark, folder, schema) for schema in BASKET_SCHEMAS)
    )


def rejected_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine the full transaction rows dropped by cleaning and list the rejection reasons."""
    rejected_df = rejections.rejected_transactions(
        read_raw(spark, folder, TRANSACTIONS)
    )
    return _quarantine_rows(rejected_df, "rejected_transactions", TRANSACTIONS).select(
        "row_no", "transaction_id", "reason", "first_row_no", "recoverable"
    )


def rejected_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine the full order lines excluded from the fact table and list rejection reasons."""
    rejected_df = rejections.rejected_order_lines(read_raw(spark, folder, ORDER_LINES))
    return _quarantine_rows(rejected_df, "rejected_order_lines", ORDER_LINES).select(
        "row_no", "order_id", "product_id", "reason", "first_row_no"
    )


def product_id_repairs(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest matches for sold product IDs that differ from a known ID only in case or padding."""
    lines_df = baskets.clean_transactions(spark, folder)
    return audits.product_id_repairs(lines_df, baskets.clean_products(spark, folder))


def sales_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each delivery's source and warehouse sales, explaining differences to the cent."""
    return reconciliation.sales_reconciliation(read_raw(spark, folder, TRANSACTIONS))


def store_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Report each store's monthly returns and voids, which the cleaned tables exclude."""
    return reconciliation.store_returns(read_raw(spark, folder, TRANSACTIONS))


def correction_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Report the line count and spend restated by each batch of order corrections."""
    corrections_df = read_feed(spark, folder, "order_corrections")
    return reconciliation.correction_impact(
        orders.fact_transactions(spark, folder), corrections_df
    )


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile every raw string column to help set thresholds and detect skew."""
    return _union_by_dataset(
        {s.name: audits.column_profile(read_raw(spark, folder, s)) for s in ALL_SCHEMAS}
    )


def referential_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Check the product and household foreign keys in both flows' cleaned lines."""
    households_df = baskets.clean_households(spark, folder)

    def check_keys(lines_df: DataFrame, products_df: DataFrame) -> DataFrame:
        dimensions = {"product_id": products_df, "household_id": households_df}
        return audits.referential_integrity(lines_df, dimensions)

    basket_report_df = check_keys(
        baskets.clean_transactions(spark, folder), baskets.clean_products(spark, folder)
    )
    order_report_df = check_keys(
        orders.fact_transactions(spark, folder), orders.dim_products(spark, folder)
    )
    return _union_by_dataset(
        {"transactions": basket_report_df, "order_lines": order_report_df}
    )


def late_arrival_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile arrival delays by store to help size the daily run's lookback window."""
    lines_df = cleaning.clean_transactions(read_raw(spark, folder, TRANSACTIONS))
    return monitoring.late_arrival_profile(lines_df)


def store_feed_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find consecutive days with no data per store, which may indicate closure or missing files."""
    return monitoring.store_feed_gaps(baskets.clean_transactions(spark, folder))


def delivery_volume_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Flag days whose delivery volume is unusually high or low for that weekday."""
    return monitoring.delivery_volume_anomalies(read_raw(spark, folder, TRANSACTIONS))


def department_mix_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure month-over-month drift in each store's department mix."""
    return monitoring.department_mix_drift(baskets.enriched_lines(spark, folder))


def price_variance_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Compare POS prices with list prices to find markdowns and stale prices."""
    return monitoring.price_variance_audit(baskets.enriched_lines(spark, folder))
