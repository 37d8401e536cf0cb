"""Order line aggregations by time of sale: hourly totals and shopping trips."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lag,
    lit,
    when,
)

from tillworks.functions.aggregates import total
from tillworks.functions.dates import truncate_timestamp, parse_timestamp
from tillworks.operators.orders import is_promoted
from tillworks.scratch import materialize

HOUR_KEY = ["hour_start", "category"]
TRIP_KEY = ["household_id", "trip_start"]
TRIP_PAUSE = timedelta(minutes=30)


def with_sale_time(lines: DataFrame) -> DataFrame:
    """Replace the ``order_timestamp`` string of valid order lines with the parsed ``sold_at``."""
    sold_at = parse_timestamp("transaction_date", "order_timestamp")
    return lines.withColumn("sold_at", sold_at).drop("order_timestamp")


def hourly_category_sales(enriched: DataFrame) -> DataFrame:
    """Aggregate enriched lines by sale hour and category. Totals are additive across batches."""
    return enriched.groupBy(
        truncate_timestamp("sold_at", 3600).alias("hour_start"), "category"
    ).agg(
        count("*").alias("line_count"),
        count_if(is_promoted()).alias("promo_lines"),
        total("quantity").alias("units"),
        total("line_total").alias("spend"),
    )


def shopping_trips(lines: DataFrame, max_gap: timedelta = TRIP_PAUSE) -> DataFrame:
    """Sessionize each household's timestamped lines into trips, split at gaps over ``max_gap``.

    Lines are grouped into time buckets of length ``max_gap``, so a bucket never spans two trips.
    Only buckets are sorted per household, so the date range bounds the window size even for a
    skewed key, such as a widely shared loyalty card.
    """
    time_bucket = truncate_timestamp("sold_at", int(max_gap.total_seconds())).alias(
        "slot"
    )
    bucketed_orders = materialize(
        lines.groupBy("household_id", time_bucket, "order_id").agg(
            F.min("sold_at").alias("first_at"),
            F.max("sold_at").alias("last_at"),
            count("*").alias("line_count"),
            total("line_total").alias("spend"),
        )
    )
    window = Window.partitionBy("household_id").orderBy("slot")
    prev_last_at = lag("last_at").over(window)
    is_trip_start = isnull(prev_last_at) | (
        col("first_at") > prev_last_at + lit(max_gap)
    )
    bucket_to_trip = (
        bucketed_orders.groupBy("household_id", "slot")
        .agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))
        .withColumn("opening", when(is_trip_start, col("first_at")))
        .select(
            "household_id", "slot", F.max("opening").over(window).alias("trip_start")
        )
    )
    return (
        bucketed_orders.join(bucket_to_trip, ["household_id", "slot"])
        .groupBy(*TRIP_KEY)
        .agg(
            F.max("last_at").alias("trip_end"),
            count_distinct("order_id").alias("order_count"),
            F.sum("line_count").alias("line_count"),
            F.sum("spend").alias("spend"),
        )
    )
