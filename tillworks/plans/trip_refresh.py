"""Incremental sessionization of order lines into shopping trips, one delivery at a time."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    zeroifnull,
)

from tillworks.operators.cleaning import ROW_NO
from tillworks.operators.frames import keep_first, filter_to_key_range
from tillworks.operators.timed_orders import TRIP_KEY, TRIP_PAUSE, shopping_trips
from tillworks.plans.ledger import order_ledger
from tillworks.scratch import materialize
from tillworks.warehouse.tables import Warehouse, collect_distinct_dates

TRIPS = "shopping_trips"
# Trips only exceed this duration when many shoppers share one card.
LONG_TRIP = timedelta(days=1)

_HOUSEHOLD_TIME_COLUMNS = ["household_id", "transaction_date", "sold_at"]


def refresh_trips(
    warehouse: Warehouse,
    delivery: DataFrame,
    load_id: str,
    pause: timedelta = TRIP_PAUSE,
) -> None:
    """Re-sessionize changed lines along with the stored trips they may extend, merge or split.

    Changes are grouped by day, so a late-arriving line does not force the intervening months to be
    recomputed. A long trip that only gains lines is extended incrementally instead of recomputed.
    """
    trips_table = warehouse.table(TRIPS, by_month="trip_start")
    lines_table = warehouse.table(f"{TRIPS}_lines", by_month="transaction_date")
    changes = order_ledger(warehouse, TRIPS, _HOUSEHOLD_TIME_COLUMNS).admit(
        delivery, load_id
    )
    added_df = changes.added.select(
        *_HOUSEHOLD_TIME_COLUMNS, ROW_NO, "order_id", "line_total"
    )
    changes.apply_to(lines_table, added_df, load_id)
    if not trips_table.exists():
        trips_table.replace(shopping_trips(added_df, pause), load_id)
        return

    changed_ranges_df = materialize(
        changes.added.withColumn("loses", lit(False))
        .unionByName(changes.removed.withColumn("loses", lit(True)))
        .groupBy("household_id", "transaction_date")
        .agg(
            F.min("sold_at").alias("since"),
            F.max("sold_at").alias("until"),
            bool_or("loses").alias("loses"),
        )
    )
    affected_df = materialize(
        _find_affected_trips(trips_table.read(), changed_ranges_df, pause)
    )
    is_long = col("trip_end") > col("trip_start") + lit(LONG_TRIP)
    long_trips_df = affected_df.filter(is_long & ~col("loses")).drop("loses")
    long_trips_df = keep_first(
        long_trips_df, ["household_id"], ["line_count DESC", "trip_start"]
    )

    stale_df = affected_df.join(long_trips_df, TRIP_KEY, "left_anti").select(
        *TRIP_KEY, "trip_end"
    )
    ranges_df = changed_ranges_df.selectExpr(
        "household_id AS shopper", "since", "until"
    ).union(stale_df)
    ranges_df = materialize(_explode_days(ranges_df, col("since"), col("until")))
    in_range = "household_id = shopper AND transaction_date = day AND sold_at BETWEEN since AND until"
    lines_df = lines_table.read(collect_distinct_dates(ranges_df, "day")).join(
        ranges_df, expr(in_range), "left_semi"
    )
    if long_trips_df.isEmpty():
        trips_df = shopping_trips(lines_df, pause)
    else:
        trips_df = _with_extended_trips(
            materialize(long_trips_df), lines_df, added_df, lines_table.read(), pause
        )
    trips_table.exchange(
        affected_df.select(*TRIP_KEY),
        trips_df,
        load_id,
        collect_distinct_dates(affected_df, "trip_start"),
    )


def _explode_days(df: DataFrame, start: Column, end: Column) -> DataFrame:
    return df.withColumn("day", explode(sequence(start.cast("date"), end.cast("date"))))


def _find_affected_trips(
    trips_df: DataFrame, changed_ranges_df: DataFrame, pause: timedelta
) -> DataFrame:
    """Find trips within ``pause`` of a changed time range; ``loses`` flags removals in a range."""
    since = col("since") - lit(pause)
    until = col("until") + lit(pause)
    bounds = changed_ranges_df.agg(
        F.min(since).cast("string"), F.max(until).cast("string")
    ).first()
    lower_bound, upper_bound = (lit(bound).cast("timestamp_ntz") for bound in bounds)
    start = col("trip_start")
    end = col("trip_end")
    candidates_df = trips_df.filter((end >= lower_bound) & (start <= upper_bound))
    return (
        _explode_days(
            candidates_df, greatest(start, lower_bound), least(end, upper_bound)
        )
        .join(_explode_days(changed_ranges_df, since, until), ["household_id", "day"])
        .filter((end >= since) & (start <= until))
        .groupBy(*trips_df.columns)
        .agg(bool_or("loses").alias("loses"))
    )


def _with_extended_trips(
    long_trips_df: DataFrame,
    lines_df: DataFrame,
    added_df: DataFrame,
    stored_df: DataFrame,
    pause: timedelta,
) -> DataFrame:
    """Sessionize lines not yet counted in a long trip, and merge nearby sessions into that trip.

    Sessions more than ``pause`` from the long trip are returned as separate trips.
    ``long_trips_df`` has at most one trip per household. To avoid double-counting orders, merged
    lines are checked against ``stored_df``, scanning only lines that may share their order IDs.
    """

    def get_time_ranges(trips_df: DataFrame) -> DataFrame:
        return trips_df.select(*TRIP_KEY, "trip_end").toDF("shopper", "since", "until")

    same_household = expr("household_id = shopper")
    ranges_df = get_time_ranges(long_trips_df)
    in_trip = same_household & expr("sold_at BETWEEN since AND until")
    uncounted_df = lines_df.join(ranges_df, in_trip, "anti").unionByName(
        added_df.join(ranges_df, in_trip, "semi")
    )
    sessions_df = materialize(shopping_trips(uncounted_df, pause))
    within_gap = same_household & (col("trip_end") + lit(pause) >= col("since"))
    within_gap &= col("trip_start") - lit(pause) <= col("until")
    extended_df = materialize(
        long_trips_df.unionByName(
            sessions_df.join(ranges_df, within_gap, "semi").withColumn(
                "order_count", lit(0)
            )
        )
        .groupBy("household_id")
        .agg(
            F.min("trip_start").alias("trip_start"),
            F.max("trip_end").alias("trip_end"),
            *[
                F.sum(name).alias(name)
                for name in ("order_count", "line_count", "spend")
            ],
        )
    )

    order_key = ["household_id", "order_id"]
    orders_df = materialize(
        uncounted_df.join(get_time_ranges(extended_df), in_trip, "semi")
        .select(order_key)
        .distinct()
    )
    counted_df = filter_to_key_range(stored_df, orders_df, "order_id").join(
        added_df, ROW_NO, "anti"
    )
    new_orders_df = orders_df.join(
        counted_df.join(ranges_df, in_trip, "semi"), order_key, "anti"
    )
    return (
        extended_df.join(
            new_orders_df.groupBy("household_id").count(), "household_id", "left"
        )
        .withColumn("order_count", col("order_count") + zeroifnull("count"))
        .drop("count")
        .unionByName(sessions_df.join(ranges_df, within_gap, "anti"))
    )
