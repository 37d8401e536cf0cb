"""Named streaming jobs, each reading from an input directory and writing to a warehouse."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillworks.errors import MissingInput
from tillworks.plans.order_flow import FACTS
from tillworks.queries.baskets import clean_products
from tillworks.queries.orders import dim_products, fact_transactions
from tillworks.queries.settings import promo_discount_threshold, get_quality_policy
from tillworks.scratch import materialize
from tillworks.streaming import orders, tills
from tillworks.streaming.arrivals import (
    ORDER_ROW_SCHEMA,
    TILL_ROW_SCHEMA,
    UPLOAD_ROW_SCHEMA,
    Progress,
    read_parquet_stream,
)
from tillworks.warehouse.tables import Warehouse

LANDING_TABLE = "landed_uploads"
CORRECTED_FACTS_TABLE = "corrected_transactions"


@dataclass(frozen=True)
class StreamSetup:
    """Source and sink configuration for a streaming job.

    Attributes:
        spark: The Spark session, whose ``spark.tillworks.*`` settings define the thresholds.
        inbox: The input directory for incoming Parquet files.
        root: The warehouse root directory.
        progress: The stream's checkpoint and trigger options.
        feeds: The landed feeds directory, from which some jobs read products or initial rows.
    """

    spark: SparkSession
    inbox: str
    root: str
    progress: Progress
    feeds: str | None = None

    @property
    def warehouse(self) -> Warehouse:
        """The warehouse that the stream writes to."""
        return Warehouse(self.spark, self.root)

    def arrivals(self, schema: str) -> DataFrame:
        """Read the input directory as a streaming DataFrame."""
        return read_parquet_stream(self.spark, self.inbox, schema)

    def from_feeds(self, query: Callable[[SparkSession, str], DataFrame]) -> DataFrame:
        """Run a query over the landed feeds."""
        if self.feeds is None:
            raise MissingInput("this stream needs the folder of the landed feeds")
        return query(self.spark, self.feeds)


def land_uploads(setup: StreamSetup) -> StreamingQuery:
    """Ingest records from uploaded till files into the landing table exactly once."""
    landing_path = f"{setup.root}/{LANDING_TABLE}"
    return tills.land_uploads(
        setup.arrivals(UPLOAD_ROW_SCHEMA), landing_path, setup.progress
    )


def enriched_lines(setup: StreamSetup) -> StreamingQuery:
    """Incrementally update the cleaned, enriched till lines."""
    stream_df = setup.arrivals(TILL_ROW_SCHEMA)
    products_df = materialize(setup.from_feeds(clean_products))
    return tills.start_enriched_lines_stream(
        stream_df, products_df, setup.warehouse, setup.progress
    )


def baskets(setup: StreamSetup) -> StreamingQuery:
    """Incrementally update the basket totals."""
    stream_df = setup.arrivals(TILL_ROW_SCHEMA)
    products_df = materialize(setup.from_feeds(clean_products))
    return tills.start_baskets_stream(
        stream_df, products_df, setup.warehouse, setup.progress
    )


def delivery_gates(setup: StreamSetup) -> StreamingQuery:
    """Validate each daily delivery of till rows against the data quality thresholds."""
    stream_df = setup.arrivals(TILL_ROW_SCHEMA)
    policy = get_quality_policy(setup.spark)
    return tills.start_delivery_validation_stream(
        stream_df, setup.warehouse, setup.progress, policy
    )


def corrections(setup: StreamSetup) -> StreamingQuery:
    """Apply order corrections to a fact table initialized from the landed order lines."""
    fact_table = setup.warehouse.table(CORRECTED_FACTS_TABLE, by_day=FACTS.by_day)
    if not fact_table.exists():
        fact_table.replace(
            orders.add_correction_metadata(setup.from_feeds(fact_transactions))
        )
    return orders.start_corrections_stream(
        setup.arrivals(ORDER_ROW_SCHEMA), fact_table, setup.progress
    )


def promo_lift(setup: StreamSetup) -> StreamingQuery:
    """Incrementally update the promotion lift per product."""
    stream_df = setup.arrivals(ORDER_ROW_SCHEMA)
    threshold = promo_discount_threshold(setup.spark)
    return orders.start_promo_lift_stream(
        stream_df, setup.warehouse, setup.progress, threshold
    )


def hourly_sales(setup: StreamSetup) -> StreamingQuery:
    """Incrementally update the hourly sales per category."""
    stream_df = setup.arrivals(ORDER_ROW_SCHEMA)
    products_df = materialize(setup.from_feeds(dim_products))
    return orders.start_hourly_sales_stream(
        stream_df, products_df, setup.warehouse, setup.progress
    )


def trips(setup: StreamSetup) -> StreamingQuery:
    """Incrementally update the shopping trips per household."""
    return orders.start_trips_stream(
        setup.arrivals(ORDER_ROW_SCHEMA), setup.warehouse, setup.progress
    )


STREAM_JOBS = {
    job.__name__: job
    for job in (
        land_uploads,
        enriched_lines,
        baskets,
        delivery_gates,
        corrections,
        promo_lift,
        hourly_sales,
        trips,
    )
}
