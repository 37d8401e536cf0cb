"""Load and refresh queries. Each builds its own warehouse and reports on the loaded data."""

from __future__ import annotations

import operator
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, when

from tillworks.functions.aggregates import total
from tillworks.functions.dates import month_start
from tillworks.operators import revisions
from tillworks.operators.frames import union_all
from tillworks.operators.orders import (
    LINE_KEY,
    WEEK_KEY,
    enrich_order_lines,
    household_weekly,
)
from tillworks.parallel import run_concurrently
from tillworks.plans import batch_loads, incremental, relational_loads
from tillworks.plans.basket_flow import (
    BASKETS,
    HOUSEHOLD_SUMMARY,
    LINES,
    TABLES,
    load,
    transform,
)
from tillworks.plans.order_flow import FACTS, PRODUCTS, TARGETS, WEEKLY
from tillworks.queries import baskets, orders
from tillworks.queries.settings import (
    database,
    create_warehouse,
    promo_discount_threshold,
)
from tillworks.schemas import BASKET_SCHEMAS, TRANSACTIONS
from tillworks.scratch import ZSTD_WRITE_OPTIONS, materialize, new_scratch_path
from tillworks.session import limit_task_sizes
from tillworks.sources.feeds import read_feed, read_raw, split_latest_day
from tillworks.warehouse.checks import profile_catalog_table, profile_columns
from tillworks.warehouse.export import export_sorted, read_with_positions
from tillworks.warehouse.relational import RelationalTable


def load_replace(spark: SparkSession, folder: str) -> DataFrame:
    """Load typed transactions, overwrite them twice with enriched lines, and audit each load."""
    warehouse = create_warehouse(spark)
    table = warehouse.table(LINES)
    extracted_df = baskets.extract_transactions(spark, folder)
    enriched_df = materialize(baskets.enriched_lines(spark, folder), ZSTD_WRITE_OPTIONS)
    reports = []
    for load_no, df in enumerate([extracted_df, enriched_df, enriched_df], start=1):
        input_count = table.replace(df)
        warehouse.release_superseded()
        stored_df = table.read()
        stored_count, spend = stored_df.agg(count("*"), total("sales_amount")).first()
        reports.append(
            (load_no, input_count, stored_count, len(stored_df.columns), spend)
        )
    schema = "load_no int, input_rows bigint, stored_rows bigint, column_count int, spend double"
    return spark.createDataFrame(reports, schema)


def _read_basket_inputs(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {
        s.name: read_raw(spark, folder, s).drop("delivered_on") for s in BASKET_SCHEMAS
    }


def table_verify(spark: SparkSession, folder: str) -> DataFrame:
    """Load the basket flow's tables and profile the stored rows, columns and nulls."""
    warehouse = create_warehouse(spark)
    load(transform(_read_basket_inputs(spark, folder), warehouse), warehouse)
    return union_all(
        profile_columns(warehouse.table(name).read(), name) for name in TABLES
    )


def warehouse_sql_access(spark: SparkSession, folder: str) -> DataFrame:
    """Load four tables twice, profiling them by name from another session after each load."""
    warehouse = create_warehouse(spark, database=f"warehouse_{uuid.uuid4().hex}")
    fact_table = FACTS.table_in(warehouse)
    reader_session = spark.newSession()
    limit_task_sizes(reader_session)
    keys_and_amounts = {
        LINES: (["transaction_id"], "sales_amount"),
        BASKETS: (["basket_id"], "total_spend"),
        HOUSEHOLD_SUMMARY: (["household_id"], "total_spend"),
        FACTS.name: (FACTS.key, FACTS.amount),
    }

    def profile_tables(phase: str) -> list[tuple]:
        return [
            (
                phase,
                name,
                *profile_catalog_table(
                    reader_session, f"{warehouse.database}.{name}", key, amount
                ),
            )
            for name, (key, amount) in keys_and_amounts.items()
        ]

    inputs = _read_basket_inputs(spark, folder)
    earlier_df = split_latest_day(read_raw(spark, folder, TRANSACTIONS))[0].drop(
        "delivered_on"
    )
    load(transform(inputs | {TRANSACTIONS.name: earlier_df}, warehouse), warehouse)
    fact_table.replace(orders.fact_transactions(spark, folder))
    initial_profiles = profile_tables("first")

    load(transform(inputs, warehouse), warehouse)
    fact_table.upsert(_get_corrected_lines(spark, folder), FACTS.key)
    warehouse.release_superseded()
    schema = """
        phase string, table_name string, column_names string, row_count bigint,
        repeated_keys bigint, spend double
    """
    return spark.createDataFrame(initial_profiles + profile_tables("reloaded"), schema)


def _get_corrected_lines(spark: SparkSession, folder: str) -> DataFrame:
    corrections_df = revisions.line_revisions(
        read_feed(spark, folder, "order_corrections")
    )
    return materialize(
        revisions.latest(corrections_df, FACTS.key).select(FACTS.schema.names)
    )


def load_enforce_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Append correction batches to a typed table; a schema violation rejects the whole batch."""
    table = create_warehouse(spark).table("correction_log")
    return batch_loads.log_corrections(
        table, read_feed(spark, folder, "order_corrections")
    )


def fact_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert all batches of corrected order lines into the fact table."""
    table = FACTS.table_in(create_warehouse(spark))
    corrections_df = revisions.line_revisions(
        read_feed(spark, folder, "order_corrections")
    )
    tasks = [
        lambda: table.replace(
            revisions.unrevised(orders.fact_transactions(spark, folder))
        ),
        lambda: batch_loads.latest_revisions(corrections_df, FACTS.key),
    ]
    _, updates_df = run_concurrently(spark, operator.call, tasks)
    table.upsert(updates_df, FACTS.key)
    return table.read()


def dim_products_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert all batches of catalog changes into the product dimension."""
    table = PRODUCTS.table_in(create_warehouse(spark))
    table.replace(revisions.unrevised(orders.dim_products(spark, folder)))
    changes_df = revisions.product_revisions(
        read_feed(spark, folder, "catalog_changes")
    )
    batch_loads.merge_revisions(table, changes_df, PRODUCTS.key)
    return table.read()


def dim_products_history(spark: SparkSession, folder: str) -> DataFrame:
    """Store every version of each product with its validity dates (SCD Type 2)."""
    table = create_warehouse(spark).table("dim_products_history")
    changes_df = read_feed(spark, folder, "catalog_changes")
    table.replace(
        revisions.product_history(orders.dim_products(spark, folder), changes_df)
    )
    return table.read()


def load_relational(spark: SparkSession, folder: str) -> DataFrame:
    """Load the weekly table into a database: overwrite with closed weeks, append the latest."""
    weekly_df = materialize(orders.household_weekly(spark, folder))
    closed_weeks_df, latest_week_df = split_latest_day(weekly_df, "week_start")
    table = RelationalTable(spark, database(spark), WEEKLY.name, WEEK_KEY)
    table.create(weekly_df.schema)
    table.overwrite(closed_weeks_df)
    table.append(latest_week_df)
    return materialize(table.read(split_by="week_start"))


def relational_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the four order tables into a database with key constraints, then apply corrections."""
    db = database(spark)
    threshold = promo_discount_threshold(spark)
    facts_df = materialize(orders.fact_transactions(spark, folder))
    products_df = materialize(orders.dim_products(spark, folder))
    changes_df = revisions.product_revisions(
        read_feed(spark, folder, "catalog_changes")
    )
    changed_products_df = materialize(
        revisions.latest(changes_df, PRODUCTS.key).select(products_df.columns)
    )

    reports = []
    for load_no, updates in (
        (1, None),
        (2, (_get_corrected_lines(spark, folder), changed_products_df)),
    ):
        upserts = relational_loads.upsert_order_tables(
            db, facts_df, products_df, updates, threshold
        )
        for table in TARGETS:
            totals = RelationalTable(spark, db, table.name).totals(table.amount)
            reports.append((load_no, table.name, *upserts[table.name], *totals))
    schema = """
        load_no int, table_name string, inserted bigint, replaced bigint, row_count bigint,
        amount double
    """
    return spark.createDataFrame(reports, schema)


def sorted_basket_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export baskets globally sorted by key, then read them back with their sort positions."""
    export_path = new_scratch_path(spark, "basket-export")
    export_sorted(baskets.basket_summary(spark, folder), "basket_id", export_path)
    return read_with_positions(spark, export_path).select(
        "basket_id", "sort_position", "total_spend"
    )


def incremental_household_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the latest delivery into the household summaries and flag the affected households."""
    warehouse = create_warehouse(spark)
    dimensions = baskets.clean_products(spark, folder), baskets.clean_households(
        spark, folder
    )
    earlier_df, latest_df = split_latest_day(read_raw(spark, folder, TRANSACTIONS))
    incremental.refresh_households(
        warehouse, earlier_df, *dimensions, load_id="earlier"
    )
    affected_df = incremental.refresh_households(
        warehouse, latest_df, *dimensions, load_id="latest"
    )
    return (
        warehouse.table(HOUSEHOLD_SUMMARY)
        .read()
        .join(affected_df.withColumn("touched", lit(True)), "household_id", "left")
        .fillna({"touched": False})
    )


def incremental_weekly_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Propagate order corrections to the weekly table and return the changed rows."""
    warehouse = create_warehouse(spark)
    fact_table = FACTS.table_in(warehouse)
    weekly_table = WEEKLY.table_in(warehouse)
    products_df = orders.dim_products(spark, folder)
    fact_table.replace(orders.fact_transactions(spark, folder))
    weekly_table.replace(
        household_weekly(enrich_order_lines(fact_table.read(), products_df))
    )
    corrections_df = revisions.line_revisions(
        read_feed(spark, folder, "order_corrections")
    )
    return incremental.refresh_weekly(
        weekly_table,
        fact_table,
        revisions.latest(corrections_df, LINE_KEY),
        products_df,
    )


def late_partition_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the latest delivery into the line table, rewriting only changed monthly partitions."""
    warehouse = create_warehouse(spark)
    products_df = baskets.clean_products(spark, folder)
    earlier_df, latest_df = split_latest_day(read_raw(spark, folder, TRANSACTIONS))
    incremental.backfill_months(warehouse, earlier_df, products_df, load_id="earlier")
    before_df = warehouse.table(LINES).read().withColumn("after", lit(False))
    rewritten_months = incremental.backfill_months(
        warehouse, latest_df, products_df, load_id="latest"
    )
    after_df = warehouse.table(LINES).read().withColumn("after", lit(True))
    return (
        before_df.unionByName(after_df)
        .groupBy(month_start("transaction_date").alias("month_start"))
        .agg(
            count_if(~col("after")).alias("rows_before"),
            count_if("after").alias("rows_after"),
            total(when(col("after"), col("sales_amount"))).alias("spend_after"),
        )
        .withColumn("rewritten", col("month_start").isin(rewritten_months))
    )
