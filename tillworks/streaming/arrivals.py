"""Stream incoming files from a folder and pass each micro-batch to a loader."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillworks.scratch import released_afterwards
from tillworks.warehouse.tables import Warehouse

TILL_ROW_SCHEMA = """
    row_no bigint, transaction_id string, household_id string, product_id string, store_id string,
    transaction_date string, quantity string, sales_amount string, till_note string,
    delivered_on date
"""
ORDER_ROW_SCHEMA = """
    row_no bigint, order_id string, household_id string, product_id string, quantity string,
    price string, discount string, order_timestamp string, delivered_on date
"""
UPLOAD_ROW_SCHEMA = "file_id bigint, dataset string, file_name string, csv_text string, delivered_on date"


@dataclass(frozen=True)
class Progress:
    """Checkpoint and trigger settings for a streaming query.

    Attributes:
        checkpoint: A durable, shared folder unique to this query. A restart resumes from it.
        every: A trigger interval such as ``"5 minutes"``. If unset, the query processes all
            available data and then stops, which suits a scheduled job.
    """

    checkpoint: str
    every: str | None = None

    def writer(self, df: DataFrame) -> DataStreamWriter:
        """Return a stream writer for ``df`` with this checkpoint and trigger."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        return df.writeStream.option("checkpointLocation", self.checkpoint).trigger(
            **trigger
        )


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: str,
    max_bytes_per_batch: int = 256 * 2**30,
) -> DataFrame:
    """Stream Parquet files from ``folder``, processing any backlog in size-limited batches."""
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", max_bytes_per_batch
    )
    return reader.parquet(folder)


def start_foreach_batch(
    stream_df: DataFrame,
    warehouse: Warehouse,
    options: Progress,
    load_batch: Callable[[DataFrame, str], None],
) -> StreamingQuery:
    """Start a query that calls ``load_batch`` with each micro-batch and a replay-stable ID.

    Spark replays the last batch after a failure. The ID lets each table detect batches it has
    already committed. After each batch, its scratch data is deleted, along with any ``warehouse``
    folders that this run of the query wrote and has since superseded.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with released_afterwards(batch_df.sparkSession):
            load_batch(batch_df, f"{query_id}/{batch_id}")
        warehouse.release_superseded()

    return options.writer(stream_df).foreachBatch(process_batch).start()
