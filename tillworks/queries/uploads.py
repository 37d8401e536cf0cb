"""Queries that read, validate and load CSV files uploaded by franchise stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillworks.operators import upload_gates
from tillworks.plans.batch_loads import ingest_uploads
from tillworks.queries.settings import (
    resolve_schemas,
    create_warehouse,
    get_quality_policy,
)
from tillworks.schemas import BASKET_SCHEMAS, TRANSACTIONS
from tillworks.sources.feeds import read_feed
from tillworks.sources.uploads import scan_transactions

UPLOADS_FEED = "csv_files"


def csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Parse transaction uploads into string columns, with each record's position in its file."""
    return scan_transactions(read_feed(spark, folder, UPLOADS_FEED))


def csv_header_check(spark: SparkSession, folder: str) -> DataFrame:
    """Report the missing and extra columns in each uploaded file."""
    uploads = read_feed(spark, folder, UPLOADS_FEED)
    schemas = resolve_schemas(spark, BASKET_SCHEMAS)
    return upload_gates.check_headers(uploads, schemas)


def csv_file_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each uploaded file independently and report its first rejection reason, if any."""
    uploads = read_feed(spark, folder, UPLOADS_FEED)
    schemas = resolve_schemas(spark, BASKET_SCHEMAS)
    return upload_gates.gate_files(uploads, schemas, get_quality_policy(spark))


def csv_ingest_accepted(spark: SparkSession, folder: str) -> DataFrame:
    """Load cleaned transaction lines from valid uploads and quarantine the rejected uploads."""
    warehouse = create_warehouse(spark)
    lines_table = warehouse.table("uploaded_lines")
    rejects_table = warehouse.table("refused_uploads")
    uploads, (schema,) = read_feed(spark, folder, UPLOADS_FEED), resolve_schemas(
        spark, [TRANSACTIONS]
    )
    ingest_uploads(
        lines_table, rejects_table, uploads, schema, get_quality_policy(spark)
    )
    return lines_table.read()


def csv_cast_failures(spark: SparkSession, folder: str) -> DataFrame:
    """List the uploaded values that failed to cast, so that senders can fix them."""
    uploads = read_feed(spark, folder, UPLOADS_FEED)
    schemas = resolve_schemas(spark, BASKET_SCHEMAS)
    return upload_gates.cast_failures(uploads, schemas)


def resent_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """List uploads that duplicate an earlier file, to identify senders with faulty retries."""
    return upload_gates.resent_uploads(read_feed(spark, folder, UPLOADS_FEED))
