"""Spark session setup for the CLI. Library functions accept any session."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

TASK_BYTES_SETTING = "spark.tillworks.task_bytes"
DEFAULT_TASK_BYTES = "16m"
TASK_SIZE_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
# Above this limit, the overhead of tiny shuffle blocks outweighs the cost of spilling.
MAX_PARTITIONS = 20_000

DEFAULT_SPARK_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if the next aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The feeds compress about 20x, so even a small file benefits from several tasks.
    "spark.sql.files.openCostInBytes": "512k",
    # Date-partitioned tables have hundreds of folders; list them in a few tasks, not one each.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "16",
    # Every micro-batch uses the same ~100 generated classes; cache them to avoid recompiling.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column expression slows down building plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "tillworks", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the library's settings; master and sizing come from spark-submit."""
    settings = {**DEFAULT_SPARK_SETTINGS, **(overrides or {})}
    return SparkSession.builder.appName(app_name).config(map=settings).getOrCreate()


def limit_task_sizes(spark: SparkSession) -> None:
    """Cap the session's partition size settings at ``spark.tillworks.task_bytes``.

    A row takes about 10 bytes in Parquet and 150 to 300 in memory, so Spark's 128 MB default would
    make one task sort gigabytes. The limit stays set because Spark reads it at execution time.
    """
    limit = spark.conf.get(TASK_BYTES_SETTING, DEFAULT_TASK_BYTES)
    for name in TASK_SIZE_SETTINGS:
        if _parse_byte_size(spark, spark.conf.get(name)) > _parse_byte_size(
            spark, limit
        ):
            spark.conf.set(name, limit)


def scale_shuffle_partitions(df: DataFrame) -> None:
    """Increase the session's shuffle partitions to one per ``task_bytes`` of input, if needed.

    Spark coalesces small partitions but does not split large ones for aggregations or windows.
    With a fixed count, the keys per task would grow with the input. The new count stays set.
    """
    spark = df.sparkSession
    input_bytes = int(str(df._jdf.queryExecution().analyzed().stats().sizeInBytes()))
    task_bytes = _parse_byte_size(
        spark, spark.conf.get(TASK_BYTES_SETTING, DEFAULT_TASK_BYTES)
    )
    num_partitions = min(math.ceil(input_bytes / task_bytes), MAX_PARTITIONS)
    if num_partitions > int(spark.conf.get(PARTITIONS_SETTING)):
        spark.conf.set(PARTITIONS_SETTING, num_partitions)


def _parse_byte_size(spark: SparkSession, size: str) -> int:
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(size)
