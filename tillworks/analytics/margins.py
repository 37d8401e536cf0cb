"""Gross margin on promoted and non-promoted sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, expr, when

from tillworks.functions.aggregates import total
from tillworks.functions.dates import month_start
from tillworks.functions.numbers import to_cents
from tillworks.functions.text import strip
from tillworks.operators.casting import cast_to_schema
from tillworks.operators.cleaning import ROW_NO
from tillworks.operators.frames import keep_first
from tillworks.operators.orders import is_promoted
from tillworks.schemas import DatasetSchema

COSTS_SCHEMA = DatasetSchema(
    "product_costs", ("product_id", "unit_cost"), {"unit_cost": "float"}
)


def clean_unit_costs(costs: DataFrame) -> DataFrame:
    """Return the first positive ``unit_cost`` for each trimmed ``product_id``."""
    valid = cast_to_schema(costs, COSTS_SCHEMA).filter(
        "product_id IS NOT NULL AND unit_cost > 0"
    )
    trimmed = valid.withColumn("product_id", strip("product_id"))
    return keep_first(trimmed, ["product_id"], [ROW_NO]).select(
        "product_id", "unit_cost"
    )


def promo_margins(enriched_lines: DataFrame, costs: DataFrame) -> DataFrame:
    """Compute gross margin by month, category and ``promoted`` flag.

    ``sales`` and ``margin`` cover only ``costed_lines``, which have a non-null total and cost, so a
    missing cost is never counted as profit. ``loss_lines`` were sold at least a cent below cost.
    """
    margin = col("margin")
    return (
        enriched_lines.join(clean_unit_costs(costs), "product_id", "left")
        .withColumn("margin", expr("line_total - quantity * unit_cost"))
        .groupBy(
            month_start("transaction_date").alias("month_start"),
            "category",
            is_promoted().alias("promoted"),
        )
        .agg(
            count("*").alias("line_count"),
            count(margin).alias("costed_lines"),
            count_if(to_cents("margin") < 0).alias("loss_lines"),
            total(when(margin.isNotNull(), col("line_total"))).alias("sales"),
            total(margin).alias("margin"),
        )
    )
