"""Loads for data that arrives in separate batches or files, some of which may be invalid."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, count, lit, min_by
from pyspark.sql.types import StructType

from tillworks.functions.text import null_if_missing, strip, text_columns
from tillworks.operators import cleaning, orders, revisions
from tillworks.operators.cleaning import ROW_NO
from tillworks.operators.upload_gates import gate_files
from tillworks.schemas import DEFAULT_POLICY, TRANSACTIONS, DatasetSchema, QualityPolicy
from tillworks.scratch import materialize
from tillworks.sources.uploads import scan_transactions, filter_transaction_uploads
from tillworks.warehouse.checks import Upserted, conform_to_schema
from tillworks.warehouse.tables import Table

CORRECTION_LOG = """
    order_id string NOT NULL, household_id string NOT NULL, product_id string NOT NULL,
    quantity bigint NOT NULL, unit_price double, discount double, transaction_date date NOT NULL,
    batch_date date NOT NULL
"""


def append_conforming_batches(
    table: Table, df: DataFrame, schema: StructType, batch_col: str
) -> DataFrame:
    """Append each batch whose rows all conform to ``schema``, and reject the others entirely.

    Returns one row per value of ``batch_col``: its ``row_count``, ``bad_rows``, first
    ``failed_column``, whether it was ``accepted``, and its ``stored_rows`` in the table afterwards.
    """
    conformed = conform_to_schema(df, schema)
    column_position = array_position(lit(schema.names), col("failed_column"))
    batch_results = materialize(
        conformed.groupBy(batch_col)
        .agg(
            count("*").alias("row_count"),
            count("failed_column").alias("bad_rows"),
            min_by("failed_column", column_position).alias("failed_column"),
        )
        .withColumn("accepted", col("bad_rows") == 0)
    )
    accepted = conformed.join(batch_results.filter("accepted"), batch_col, "left_semi")
    table.create(schema)
    table.append(accepted.select(schema.names))
    stored_counts = table.read().groupBy(batch_col).agg(count("*").alias("stored_rows"))
    return batch_results.join(stored_counts, batch_col, "left").fillna(
        {"stored_rows": 0}
    )


def log_corrections(table: Table, corrections: DataFrame) -> DataFrame:
    """Append raw order corrections to a strictly typed log, one batch per delivery."""
    normalized = (
        corrections.dropDuplicates([ROW_NO])
        .withColumns(
            {name: null_if_missing(name) for name in text_columns(corrections)}
        )
        .withColumns({name: strip(name) for name in orders.LINE_IDS})
        .withColumnsRenamed(
            {
                "price": "unit_price",
                "order_timestamp": "transaction_date",
                "delivered_on": "batch_date",
            }
        )
    )
    return append_conforming_batches(
        table, normalized, StructType.fromDDL(CORRECTION_LOG), "batch_date"
    )


def latest_revisions(batches: DataFrame, key_cols: list[str]) -> DataFrame:
    """Materialize the latest revision of each key across all batches, ready for an upsert."""
    return materialize(revisions.latest(batches, key_cols).drop(ROW_NO))


def merge_revisions(table: Table, batches: DataFrame, key_cols: list[str]) -> Upserted:
    """Upsert any number of batches in a single write, keeping the latest revision of each key."""
    return table.upsert(latest_revisions(batches, key_cols), key_cols)


def ingest_uploads(
    lines_table: Table,
    rejects_table: Table,
    uploads: DataFrame,
    schema: DatasetSchema = TRANSACTIONS,
    policy: QualityPolicy = DEFAULT_POLICY,
) -> int:
    """Write the cleaned transaction lines of valid uploads and the rejection reasons of the rest.

    Lines are cleaned and deduplicated across files in arrival order, so a resent file adds nothing.
    Returns the number of lines written.
    """
    files = filter_transaction_uploads(uploads)
    rejects_table.replace(
        gate_files(files, [schema], policy).filter(col("verdict") != "ok")
    )
    records = scan_transactions(
        files.join(rejects_table.read(), "file_id", "left_anti")
    ).drop("surplus")
    return lines_table.replace(
        cleaning.clean_transactions(records, order=["file_id", "record_no"])
    )
