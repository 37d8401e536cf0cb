"""Incremental table refreshes that recompute only the rows a batch can affect.

Each function leaves its table in the same state as a full refresh would.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, negative, struct, when

from tillworks.functions.dates import week_start
from tillworks.functions.numbers import to_cents
from tillworks.operators import baskets, orders, sieve
from tillworks.operators.cleaning import ROW_NO
from tillworks.operators.frames import union_all, filter_to_key_range
from tillworks.plans.basket_flow import BASKETS, HOUSEHOLD_SUMMARY, LINES
from tillworks.plans.ledger import till_ledger
from tillworks.scratch import ZSTD_WRITE_OPTIONS, materialize
from tillworks.warehouse.tables import Table, Warehouse, collect_distinct_dates

_BASKET_INPUTS = [
    *baskets.BASKET_KEY,
    ROW_NO,
    "product_id",
    "store_id",
    "quantity",
    "sales_amount",
]


def refresh_lines(
    warehouse: Warehouse, batch: DataFrame, products: DataFrame, load_id: str
) -> None:
    """Merge raw transactions into the enriched line table and delete the lines they supersede."""
    changes = till_ledger(warehouse, LINES).admit(batch, load_id)
    table = warehouse.table(LINES, by_month="transaction_date")
    changes.apply_to(
        table, baskets.enrich_transactions(changes.added, products), load_id
    )


def _recompute_affected_baskets(
    warehouse: Warehouse, batch: DataFrame, products: DataFrame, load_id: str
) -> tuple[DataFrame, list[date], DataFrame]:
    """Return the keys, dates and new summaries of the baskets with added or removed lines."""
    changes = till_ledger(warehouse, BASKETS).admit(batch, load_id)
    lines_table = warehouse.table(f"{BASKETS}_lines", by_month="transaction_date")
    is_initial_load = not lines_table.exists()
    changes.apply_to(lines_table, changes.added.select(_BASKET_INPUTS), load_id)
    basket_keys = materialize(
        changes.lines.select(*baskets.BASKET_KEY).distinct(), ZSTD_WRITE_OPTIONS
    )
    days = collect_distinct_dates(basket_keys, "transaction_date")

    def summarize(df: DataFrame) -> DataFrame:
        return baskets.basket_summary(
            baskets.enrich_transactions(df, products), ROW_NO, products
        )

    if is_initial_load:
        return basket_keys, days, summarize(lines_table.read())
    # The pre-filter keeps whole baskets, so the exact filter can run after aggregation.
    _, candidates = sieve.split(lines_table.read(days), basket_keys)
    return (
        basket_keys,
        days,
        baskets.filter_to_baskets(summarize(candidates), basket_keys),
    )


def refresh_baskets(
    warehouse: Warehouse, batch: DataFrame, products: DataFrame, load_id: str
) -> None:
    """Merge raw transactions into the baskets table, recomputing baskets whose lines changed."""
    basket_keys, days, summaries = _recompute_affected_baskets(
        warehouse, batch, products, load_id
    )
    table = warehouse.table(BASKETS, by_month="transaction_date")
    table.exchange(basket_keys, summaries, load_id, days)


def refresh_households(
    warehouse: Warehouse,
    batch: DataFrame,
    products: DataFrame,
    households: DataFrame,
    load_id: str,
) -> DataFrame:
    """Merge raw transactions into the baskets and household summary tables.

    Running totals per household and store are updated by subtracting the old version of each
    affected basket and adding the new one. A household is recomputed from all its baskets only if
    one is deleted, as that may change its first or last visit. Returns the ``household_id`` of
    every household whose lines changed. After a partial failure, retry with the same ``load_id``.
    """
    basket_keys, days, new_baskets = _recompute_affected_baskets(
        warehouse, batch, products, load_id
    )
    new_baskets = materialize(new_baskets, ZSTD_WRITE_OPTIONS)
    household_ids = materialize(
        basket_keys.select("household_id").distinct(), ZSTD_WRITE_OPTIONS
    )
    baskets_table = warehouse.table(BASKETS, by_month="transaction_date")
    totals_table = warehouse.table(f"{HOUSEHOLD_SUMMARY}_totals")

    partial_totals = [baskets.as_store_totals(new_baskets)]
    if baskets_table.exists():
        old_baskets = baskets_table.read(days).join(
            basket_keys, baskets.BASKET_KEY, "left_semi"
        )
        recompute_ids = materialize(
            old_baskets.join(new_baskets, baskets.BASKET_KEY, "anti").select(
                "household_id"
            )
        )
        running_totals = totals_table.read().join(
            household_ids, "household_id", "left_semi"
        )
        running_totals = running_totals.unionByName(
            baskets.as_store_totals(old_baskets, sign=-1)
        )
        partial_totals.append(
            running_totals.join(recompute_ids, "household_id", "left_anti")
        )
        if not recompute_ids.isEmpty():
            history = baskets_table.read().join(
                recompute_ids, "household_id", "left_semi"
            )
            partial_totals.append(
                baskets.as_store_totals(
                    history.join(basket_keys, baskets.BASKET_KEY, "anti")
                )
            )
    # Write the totals first, because they read the baskets table in its pre-update state.
    totals_table.exchange(
        household_ids, baskets.sum_store_totals(union_all(partial_totals)), load_id
    )
    baskets_table.exchange(basket_keys, new_baskets, load_id, days)

    updated_totals = totals_table.read().join(
        household_ids, "household_id", "left_semi"
    )
    summaries = baskets.summary_from_store_totals(updated_totals, households)
    warehouse.table(HOUSEHOLD_SUMMARY).exchange(household_ids, summaries, load_id)
    return household_ids


def backfill_months(
    warehouse: Warehouse, batch: DataFrame, products: DataFrame, load_id: str
) -> list[date]:
    """Merge raw transactions into the month-partitioned line table and return the rewritten months.

    Late-arriving lines have no cutoff. After a partial failure, retry with the same ``load_id``.
    """
    changes = till_ledger(warehouse, LINES).admit(batch, load_id)
    months = sorted(
        {
            day.replace(day=1)
            for day in collect_distinct_dates(changes.lines, "transaction_date")
        }
    )
    table = warehouse.table(LINES, by_month="transaction_date")
    lines = baskets.enrich_transactions(changes.added, products)
    if table.exists():
        superseded = changes.removed.select(ROW_NO)
        unaffected, candidates = sieve.split(table.read(months), superseded)
        lines = union_all(
            [lines, unaffected, candidates.join(superseded, ROW_NO, "left_anti")]
        )
    table.replace_periods(months, lines, load_id)
    return months


def refresh_totals(
    table: Table,
    key_cols: list[str],
    added: DataFrame,
    removed: DataFrame,
    load_id: str,
) -> None:
    """Update stored totals by adding ``added`` and subtracting ``removed``. Keys may be null.

    The table is fully overwritten, so this is meant for tables bounded in size by the product
    catalog and date range. Rows whose counts all net to zero are dropped.
    """
    sum_cols = [name for name in added.columns if name not in key_cols]
    count_cols = [
        name for name, dtype in added.dtypes if name in sum_cols and dtype == "bigint"
    ]
    partial_totals = [
        added,
        removed.withColumns({name: negative(name) for name in sum_cols}),
    ]
    if table.exists():
        partial_totals.append(table.read())
    totals = (
        union_all(partial_totals)
        .groupBy(*key_cols)
        .agg(*[F.sum(name).alias(name) for name in sum_cols])
    )
    table.replace(
        totals.filter(" OR ".join(f"{name} != 0" for name in count_cols)), load_id
    )


def refresh_weekly(
    weekly_table: Table, fact_table: Table, corrections: DataFrame, products: DataFrame
) -> DataFrame:
    """Upsert corrected order lines into the fact table and propagate them to the weekly table.

    A correction may move a line to another household or week, which affects both the old row and
    the new one. Returns the weekly rows that changed, with ``change_type`` and ``old_spend``. The
    fact table is written last, so the call is safe to retry after a partial failure.
    """
    facts = fact_table.read()
    household_date_cols = ["household_id", "transaction_date"]
    corrections = materialize(corrections.select(*facts.columns))
    week_col = week_start("transaction_date").alias("week_start")
    candidates = filter_to_key_range(facts, corrections, "order_id")
    replaced = materialize(
        candidates.join(corrections, orders.LINE_KEY, "left_semi").select(
            household_date_cols
        )
    )
    affected_keys = replaced.union(corrections.select(household_date_cols)).select(
        "household_id", week_col
    )
    affected_keys = materialize(affected_keys.distinct())
    days = [
        week + timedelta(days=n)
        for week in collect_distinct_dates(affected_keys, "week_start")
        for n in range(7)
    ]
    lines = (
        fact_table.read(days)
        .select("*", week_col)
        .join(affected_keys, orders.WEEK_KEY, "left_semi")
        .drop("week_start")
        .join(corrections, orders.LINE_KEY, "left_anti")
        .unionByName(corrections)
    )
    before = weekly_table.read(days).join(affected_keys, orders.WEEK_KEY, "left_semi")
    after = orders.household_weekly(orders.enrich_order_lines(lines, products))
    differences = materialize(_weekly_differences(before, after))

    upserts = differences.filter(isnotnull("order_count")).select(*after.columns)
    weekly_table.exchange(differences.select(*orders.WEEK_KEY), upserts, days=days)
    fact_table.upsert(corrections, orders.LINE_KEY, replaced)
    return differences.filter(isnotnull("change_type"))


def _weekly_differences(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare old and new weekly rows; ``change_type`` is null where they match to the cent."""
    state = struct(
        "order_count", "item_count", "category_count", to_cents("total_spend")
    )
    old_rows = before.select(
        *orders.WEEK_KEY,
        col("total_spend").alias("old_spend"),
        state.alias("old_state"),
    )
    change_type = (
        when(isnull("old_state"), "insert")
        .when(isnull("order_count"), "delete")
        .when(state != col("old_state"), "update")
    )
    measure_cols = [name for name in after.columns if name not in orders.WEEK_KEY]
    return old_rows.join(after, orders.WEEK_KEY, "full").select(
        *orders.WEEK_KEY, change_type.alias("change_type"), "old_spend", *measure_cols
    )
