"""Reconcile warehouse sales with raw point-of-sale data and with previously reported figures.

Amounts are rounded to cents per line and summed as integers, so the reconciliations are exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lag,
    struct,
    try_divide,
    when,
)

from tillworks.functions.aggregates import total
from tillworks.functions.dates import month_start, week_start
from tillworks.functions.numbers import to_cents
from tillworks.functions.text import strip
from tillworks.operators import cleaning, revisions
from tillworks.operators.casting import cast_to_schema
from tillworks.operators.cleaning import ROW_NO
from tillworks.operators.frames import keep_first
from tillworks.operators.orders import FACT_COLUMNS, LINE_KEY
from tillworks.schemas import TRANSACTIONS


def _sum_cents_where(condition: Column) -> Column:
    return total(when(condition, col("cents")))


def sales_reconciliation(raw_lines: DataFrame) -> DataFrame:
    """Reconcile each delivery's source amount with its amount in the warehouse.

    ``sent_amount - duplicate_amount - unusable_amount + refund_amount = clean_amount``, where the
    refunds are added back because cleaning floors them at zero.
    """
    has_id = isnotnull("transaction_id")
    is_usable = cleaning.is_usable()
    source_totals = (
        cast_to_schema(raw_lines, TRANSACTIONS)
        .withColumn("cents", to_cents("sales_amount"))
        .groupBy("delivered_on")
        .agg(
            count("*").alias("sent_rows"),
            total("cents").alias("sent"),
            _sum_cents_where(has_id).alias("with_id"),
        )
    )
    deduplicated_totals = (
        cleaning.with_parsed_date(
            cleaning.deduplicate_and_cast(raw_lines, TRANSACTIONS).filter(has_id)
        )
        .withColumn("cents", to_cents("sales_amount"))
        .groupBy("delivered_on")
        .agg(
            count_if(is_usable).alias("clean_rows"),
            total("cents").alias("firsts"),
            _sum_cents_where(is_usable).alias("usable"),
            _sum_cents_where(is_usable & (col("cents") > 0)).alias("clean"),
        )
    )
    return (
        source_totals.join(deduplicated_totals, "delivered_on", "left")
        .fillna(0)
        .selectExpr(
            "delivered_on",
            "sent_rows",
            "clean_rows",
            "sent / 100 AS sent_amount",
            "(with_id - firsts) / 100 AS duplicate_amount",
            "(sent - with_id + firsts - usable) / 100 AS unusable_amount",
            "(clean - usable) / 100 AS refund_amount",
            "clean / 100 AS clean_amount",
        )
    )


def store_returns(raw_lines: DataFrame) -> DataFrame:
    """Report each store's monthly returns and voids, which cleaning turns into zero-value lines.

    A return has a negative quantity or amount, and a void has zero for both. ``refund_rate`` is
    the refunded amount divided by spend.
    """
    is_return = (col("quantity") < 0) | (col("cents") < 0)
    spend = _sum_cents_where(col("cents") > 0)
    refunds = F.abs(_sum_cents_where(col("cents") < 0))
    return (
        cleaning.usable_lines(raw_lines)
        .withColumns({"store_id": strip("store_id"), "cents": to_cents("sales_amount")})
        .groupBy("store_id", month_start("transaction_date").alias("month_start"))
        .agg(
            count("*").alias("line_count"),
            count_if(is_return).alias("return_lines"),
            count_if(expr("quantity = 0 AND cents = 0")).alias("void_lines"),
            (spend / 100).alias("spend"),
            (refunds / 100).alias("refund_amount"),
            try_divide(refunds, spend).alias("refund_rate"),
        )
    )


def correction_impact(facts: DataFrame, corrections: DataFrame) -> DataFrame:
    """Summarise how each batch of raw corrections changes the previous state of the fact table.

    A batch's line is ``inserted``, ``changed`` or ``unchanged``. ``moved`` counts the lines
    whose household or week changed. A key has at most one row per batch in the window.
    """
    batches = keep_first(
        revisions.line_revisions(corrections), [*LINE_KEY, "batch_date"], [ROW_NO]
    )
    originals = revisions.unrevised(facts.join(batches, LINE_KEY, "left_semi"))
    revision_window = Window.partitionBy(*LINE_KEY).orderBy(
        asc_nulls_first("batch_date")
    )
    before, after = col("before"), col("after")

    def household_week_key(line: Column) -> Column:
        return struct(line["household_id"], week_start(line["transaction_date"]))

    delta_cents = total(to_cents("after.line_total")) - total(
        to_cents("before.line_total")
    )
    return (
        originals.unionByName(batches.drop(ROW_NO))
        .withColumn("after", struct(*FACT_COLUMNS))
        .withColumn("before", lag("after").over(revision_window))
        .filter(isnotnull("batch_date"))
        .groupBy("batch_date")
        .agg(
            count_if(isnull(before)).alias("inserted"),
            count_if(before != after).alias("changed"),
            count_if(before == after).alias("unchanged"),
            count_if(
                isnotnull(before)
                & (household_week_key(before) != household_week_key(after))
            ).alias("moved"),
            (delta_cents / 100).alias("spend_change"),
        )
    )
