"""Streaming queries over order lines and their corrections.

Rows may arrive late or out of order. Late data is never dropped, and a table's final contents
do not depend on micro-batch boundaries or restarts.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, isnotnull, lit, struct
from pyspark.sql.streaming import StreamingQuery

from tillworks.operators import orders, revisions, timed_orders
from tillworks.operators.cleaning import ROW_NO
from tillworks.operators.frames import filter_to_key_range
from tillworks.plans import incremental
from tillworks.plans.ledger import order_ledger
from tillworks.plans.order_flow import PROMO_LIFT
from tillworks.plans.trip_refresh import refresh_trips
from tillworks.scratch import materialize
from tillworks.streaming.arrivals import Progress, start_foreach_batch
from tillworks.warehouse.tables import Table, Warehouse

HOURLY_SALES_TABLE = "hourly_category_sales"

_AMOUNT_COLUMNS = ("quantity", "discount", "line_total")


def start_promo_lift_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    options: Progress,
    threshold: float = 0.0,
) -> StreamingQuery:
    """Incrementally update each product's promotion lift from running totals of its order lines."""
    ledger = order_ledger(warehouse, PROMO_LIFT.name, _AMOUNT_COLUMNS)
    totals_table = warehouse.table(f"{PROMO_LIFT.name}_totals")

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        changes = ledger.admit(batch_df, load_id)
        added_df, removed_df = (
            orders.promo_totals(lines_df, threshold) for lines_df in changes
        )
        incremental.refresh_totals(
            totals_table, PROMO_LIFT.key, added_df, removed_df, load_id
        )
        PROMO_LIFT.table_in(warehouse).replace(
            orders.lift_from_totals(totals_table.read()), load_id
        )

    return start_foreach_batch(stream_df, warehouse, options, process_batch)


def start_hourly_sales_stream(
    stream_df: DataFrame,
    products_df: DataFrame,
    warehouse: Warehouse,
    options: Progress,
) -> StreamingQuery:
    """Incrementally update hourly sales per category, by event time rather than arrival time."""
    ledger = order_ledger(warehouse, HOURLY_SALES_TABLE, (*_AMOUNT_COLUMNS, "sold_at"))
    table = warehouse.table(HOURLY_SALES_TABLE)

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        added_df, removed_df = (
            timed_orders.hourly_category_sales(
                orders.enrich_order_lines(lines_df, products_df)
            )
            for lines_df in ledger.admit(batch_df, load_id)
        )
        incremental.refresh_totals(
            table, timed_orders.HOUR_KEY, added_df, removed_df, load_id
        )

    return start_foreach_batch(stream_df, warehouse, options, process_batch)


def start_trips_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    options: Progress,
    session_gap: timedelta = timed_orders.TRIP_PAUSE,
) -> StreamingQuery:
    """Incrementally update the shopping trips table. A late line may extend a trip or merge two."""

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        refresh_trips(warehouse, batch_df, load_id, session_gap)

    return start_foreach_batch(stream_df, warehouse, options, process_batch)


def add_correction_metadata(facts_df: DataFrame) -> DataFrame:
    """Add the lineage columns used by ``start_corrections_stream`` to the initial fact rows."""
    return revisions.unrevised(facts_df).withColumns(
        {ROW_NO: lit(None).cast("bigint"), "is_new": lit(False)}
    )


def start_corrections_stream(
    corrections_df: DataFrame, fact_table: Table, options: Progress
) -> StreamingQuery:
    """Upsert a stream of corrections into a fact table prepared with ``add_correction_metadata``.

    Each stored row records the correction that wrote it, so stale or duplicate corrections are
    ignored. ``is_new`` flags keys that were not in the initial table.
    """
    key = orders.LINE_KEY

    def process_batch(batch_df: DataFrame, _load_id: str) -> None:
        incoming_df = materialize(
            revisions.latest(revisions.line_revisions(batch_df), key)
        )
        existing_metadata = struct(
            "batch_date", ROW_NO, "is_new", "transaction_date"
        ).alias("held")
        candidates_df = filter_to_key_range(fact_table.read(), incoming_df, "order_id")
        existing_df = candidates_df.join(incoming_df, key, "left_semi").select(
            *key, existing_metadata
        )
        supersedes_existing = expr(
            "held.batch_date IS NULL OR batch_date > held.batch_date"
            " OR (batch_date = held.batch_date AND row_no < held.row_no)"
        )
        upserts_df = materialize(
            incoming_df.join(existing_df, key, "left")
            .filter(supersedes_existing)
            .withColumn("is_new", coalesce("held.is_new", lit(True)))
        )
        replaced_dates_df = upserts_df.filter(isnotnull("held")).select(
            "held.transaction_date"
        )
        fact_table.upsert(upserts_df.drop("held"), key, replaced_dates_df)

    return start_foreach_batch(
        corrections_df, fact_table.warehouse, options, process_batch
    )
