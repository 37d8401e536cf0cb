"""Globally sorted exports, for consumers that read the files sequentially."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from tillworks.errors import LoadError
from tillworks.operators.ranking import with_position
from tillworks.warehouse.checks import count_while_writing, reconcile_row_count


def _build_file_index(df: DataFrame, sort_key: str) -> DataFrame:
    """Compute each file's row count and key range, and flag files that are out of order.

    The unpartitioned window processes only one row per file, not the full dataset.
    """
    preceding_files = Window.orderBy("_file_name").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        df.groupBy(col("_metadata.file_name").alias("_file_name"))
        .agg(
            count("*").alias("rows"),
            F.min(sort_key).alias("low"),
            F.max(sort_key).alias("high"),
        )
        .withColumn("out_of_order", col("low") < F.max("high").over(preceding_files))
    )


def export_sorted(df: DataFrame, sort_key: str, path: str) -> int:
    """Write ``df`` to a new directory, ascending by ``sort_key`` across files in file name order.

    Each task sorts and writes one key range. Validates the row count and file order after the
    write, and returns the row count.
    """
    sorted_df = df.repartitionByRange(sort_key).sortWithinPartitions(sort_key)
    input_count = count_while_writing(
        sorted_df, lambda output_df: output_df.write.parquet(path)
    )
    file_index_df = _build_file_index(
        df.sparkSession.read.schema(df.schema).parquet(path), sort_key
    )
    written_count, out_of_order_count = file_index_df.agg(
        F.sum("rows"), count_if("out_of_order")
    ).first()
    reconcile_row_count(path, input_count, written_count or 0)
    if out_of_order_count:
        raise LoadError(f"{out_of_order_count} files in {path} are out of key order")
    return input_count


def read_with_positions(spark: SparkSession, path: str) -> DataFrame:
    """Read an export and add ``sort_position``, each row's 1-based position in the sort order."""
    file_name = col("_metadata.file_name")
    row_index = col("_metadata.row_index")
    return with_position(
        spark.read.parquet(path), "sort_position", file_name, row_index
    )
