"""Audit the promotion calendar against actual discounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, isnull, when, zeroifnull

from tillworks.analytics.promotions import is_mostly_discounted
from tillworks.functions.dates import parse_date, week_start
from tillworks.functions.text import strip
from tillworks.operators.casting import cast_to_schema
from tillworks.operators.cleaning import ROW_NO
from tillworks.operators.frames import keep_first, with_column_no_pushdown
from tillworks.operators.orders import GROSS_VALUE
from tillworks.schemas import DatasetSchema

PRODUCT_WEEK_KEY = ["product_id", "week_start"]
CALENDAR_SCHEMA = DatasetSchema(
    "promo_calendar", (*PRODUCT_WEEK_KEY, "depth_pct"), {"depth_pct": "int"}
)


def clean_promo_calendar(calendar: DataFrame) -> DataFrame:
    """Keep the first valid row (non-null id and date, depth of 1-99%) per product and week."""
    return keep_first(
        with_column_no_pushdown(
            cast_to_schema(calendar, CALENDAR_SCHEMA),
            "week_start",
            parse_date("week_start"),
        )
        .withColumns(
            {"product_id": strip("product_id"), "week_start": week_start("week_start")}
        )
        .dropna(subset=PRODUCT_WEEK_KEY)
        .filter(col("depth_pct").between(1, 99)),
        PRODUCT_WEEK_KEY,
        [ROW_NO],
    ).select(*PRODUCT_WEEK_KEY, col("depth_pct").cast("int"))


def promo_calendar_audit(facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return every product and week with a planned or actual promotion.

    The ``status`` is ``unplanned``, ``unsold``, ``ran`` or ``not_run``. ``planned_discount`` is
    the planned discount depth applied to the gross value of the lines sold.
    """
    weekly_sales = facts.groupBy(
        "product_id", week_start("transaction_date").alias("week_start")
    ).agg(
        count("*").alias("lines"),
        F.sum("discount").alias("given"),
        F.sum(expr(GROSS_VALUE)).alias("gross"),
        is_mostly_discounted().alias("promoted"),
    )
    status = (
        when(isnull("depth_pct"), "unplanned")
        .when(isnull("lines"), "unsold")
        .when(col("promoted"), "ran")
        .otherwise("not_run")
    )
    return (
        clean_promo_calendar(calendar)
        .join(weekly_sales, PRODUCT_WEEK_KEY, "full")
        .filter(isnotnull("depth_pct") | col("promoted"))
        .select(
            *PRODUCT_WEEK_KEY,
            "depth_pct",
            zeroifnull("lines").alias("line_count"),
            zeroifnull("given").alias("given_discount"),
            zeroifnull(expr("gross * depth_pct / 100")).alias("planned_discount"),
            status.alias("status"),
        )
    )
