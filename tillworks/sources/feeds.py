"""Readers for landed feeds: one Parquet table per source, with business fields stored as strings.

Every landed row has a ``row_no`` giving its position in the source. Incremental feeds also have
``delivered_on``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillworks import storage
from tillworks.errors import MissingInput
from tillworks.schemas import DatasetSchema
from tillworks.session import limit_task_sizes, scale_shuffle_partitions


def get_feed_path(folder: str, name: str) -> str:
    """Return a feed's path, which may be a single file or a folder of files or deliveries."""
    return f"{folder}/{name}.parquet"


def read_feed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a feed by name, raising ``MissingInput`` if it does not exist."""
    path = get_feed_path(folder, name)
    if not storage.exists(spark, path):
        raise MissingInput(f"no feed at {path}")
    limit_task_sizes(spark)
    df = spark.read.parquet(path)
    scale_shuffle_partitions(df)
    return df


def read_raw(spark: SparkSession, folder: str, schema: DatasetSchema) -> DataFrame:
    """Read the raw feed for the dataset described by ``schema``."""
    return read_feed(spark, folder, f"raw_{schema.name}")


def split_latest_day(
    df: DataFrame, date_column: str = "delivered_on"
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows before the latest date in ``date_column`` and rows on that date."""
    latest_date = lit(df.agg(F.max(date_column)).first()[0])
    return df.filter(col(date_column) < latest_date), df.filter(
        col(date_column) == latest_date
    )
