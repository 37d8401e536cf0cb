"""Land CSV deliveries as raw feeds: string-typed Parquet with each record's source position.

Nothing is cast, cleaned or quality-checked here, so audits can show the data as it was received.
"""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    struct,
    to_json,
    unix_date,
    xxhash64,
)

from tillworks import storage
from tillworks.errors import RefusedInput
from tillworks.functions.text import quoted
from tillworks.operators.cleaning import ROW_NO
from tillworks.operators.ranking import with_position
from tillworks.schemas import DatasetSchema
from tillworks.scratch import materialize, released_afterwards
from tillworks.sources.csv_files import (
    MALFORMED,
    CsvOptions,
    read_csv,
    raise_if_malformed,
)
from tillworks.sources.feeds import get_feed_path
from tillworks.warehouse.checks import reconcile_row_count
from tillworks.warehouse.tables import check_name

log = logging.getLogger(__name__)

# Each day has its own range of row numbers, so days can be landed in any order.
ROW_NUMBERS_PER_DAY = 10**13


def _with_row_numbers(df: DataFrame, delivered_on: date) -> DataFrame:
    """Convert the file positions from ``read_csv`` to integers with the same sort order."""
    file_split = struct(f"{ROW_NO}.file_path", f"{ROW_NO}.file_block_start")
    day_offset = unix_date(lit(delivered_on)) * lit(ROW_NUMBERS_PER_DAY)
    numbered_df = with_position(df, ROW_NO, file_split, col(f"{ROW_NO}.ordinal"))
    return numbered_df.withColumn(ROW_NO, day_offset + col(ROW_NO))


def _fingerprint(df: DataFrame) -> tuple:
    """Fingerprint a delivery by its column names, row count and sum of row hashes."""
    columns = sorted(df.drop(ROW_NO).columns)
    row_hash = xxhash64(to_json(struct(*map(quoted, columns)))).cast("decimal(38)")
    return columns, *df.agg(count("*"), F.sum(row_hash)).first()


def land_csv(
    spark: SparkSession,
    path: str,
    schema: DatasetSchema,
    feeds_root: str,
    delivered_on: date,
    options: CsvOptions = CsvOptions(),
    feed: str | None = None,
) -> int:
    """Atomically add one day's CSV files to a feed and return the number of rows added.

    Each day has one delivery. The call is idempotent: landing the same records again is a no-op.
    Different records for a day that has already been landed raise ``RefusedInput``.

    Args:
        path: A file, directory or glob pattern.
        schema: The schema of the dataset in the files.
        feeds_root: The root directory of the landed feeds.
        delivered_on: The delivery date.
        options: The CSV format options.
        feed: The target feed, such as ``order_corrections``; ``raw_<dataset>`` by default.
    """
    name = check_name(feed or f"raw_{schema.name}")
    partition_path = (
        f"{get_feed_path(feeds_root, name)}/delivered_on={delivered_on.isoformat()}"
    )
    if storage.exists(spark, partition_path):
        received = read_csv(spark, path, schema, options)
        landed = spark.read.parquet(partition_path)
        if _fingerprint(received.drop(MALFORMED)) != _fingerprint(landed):
            raise RefusedInput(f"{name} already has another delivery of {delivered_on}")
        log.warning(
            "%s already has this delivery of %s; nothing was added", name, delivered_on
        )
        return 0

    with released_afterwards(spark), storage.appearing_whole(
        spark, partition_path
    ) as staging_path:
        raw_df = materialize(read_csv(spark, path, schema, options))
        received, malformed_count = raw_df.agg(count("*"), count_if(MALFORMED)).first()
        raise_if_malformed(schema, malformed_count)
        output_df = raw_df.drop(MALFORMED)
        if options.order_column is None:
            output_df = _with_row_numbers(output_df, delivered_on)
        output_df.write.parquet(staging_path)
        reconcile_row_count(
            name, received, spark.read.parquet(f"{staging_path}/*.parquet").count()
        )
    log.info("%s: landed %d rows of %s", name, received, delivered_on)
    return received
