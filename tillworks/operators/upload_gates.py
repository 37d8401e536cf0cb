"""Per-file validation of CSV uploads, so that one bad file does not fail the others."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_join,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    expr,
    get,
    isnotnull,
    isnull,
    min_by,
    sha2,
    size,
    when,
)

from tillworks.functions.dates import days_between
from tillworks.functions.text import literal, quoted
from tillworks.operators.casting import cast_failed_sql
from tillworks.operators.quality import (
    by_dataset_sql,
    judge,
    compute_metrics_by_dataset,
)
from tillworks.schemas import (
    BASKET_SCHEMAS,
    DEFAULT_POLICY,
    DatasetSchema,
    QualityPolicy,
)
from tillworks.scratch import materialize
from tillworks.sources.uploads import scan_uploads, with_header


def _required_sql(schema: DatasetSchema) -> str:
    return f"array({', '.join(map(literal, schema.required_columns))})"


def _with_missing_columns(
    uploads: DataFrame, schemas: Sequence[DatasetSchema]
) -> DataFrame:
    """Add each file's ``required`` and ``missing`` columns, null if its dataset has no schema."""
    return (
        with_header(uploads)
        .withColumn("required", expr(by_dataset_sql(schemas, _required_sql)))
        .withColumn("missing", array_except("required", "header"))
    )


def _checked_headers(uploads: DataFrame, schemas: Sequence[DatasetSchema]) -> DataFrame:
    """Return header metadata for each distinct file, without the CSV text."""
    arrived = isnotnull("csv_text").alias("arrived")
    files = _with_missing_columns(uploads, schemas)
    return files.select(
        "file_id", "dataset", arrived, "header", "required", "missing"
    ).distinct()


def check_headers(
    uploads: DataFrame, schemas: Sequence[DatasetSchema] = BASKET_SCHEMAS
) -> DataFrame:
    """Report the missing and extra columns of each file that has a header and a schema."""
    extra_columns = F.filter("header", lambda name: ~array_contains("required", name))
    return (
        _checked_headers(uploads, schemas)
        .dropna(subset=["header", "required"])
        .select(
            "file_id",
            "dataset",
            array_join("missing", "|").alias("missing_columns"),
            array_join(extra_columns, "|").alias("extra_columns"),
            (size("missing") == 0).alias("passed"),
        )
    )


def gate_files(
    uploads: DataFrame,
    schemas: Sequence[DatasetSchema] = BASKET_SCHEMAS,
    policy: QualityPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Return each file's first rejection reason, or ``ok``, and the failing column.

    A file must be present, be readable, have a schema and have the required columns. It then goes
    through the same casts and quality checks as a full dataset.
    """
    columns = sorted({name for schema in schemas for name in schema.required_columns})
    records = scan_uploads(uploads, columns, keep=["dataset"])
    metrics = compute_metrics_by_dataset(
        records, schemas, ["file_id"], [bool_or("surplus").alias("ragged")]
    )
    files = (
        _checked_headers(uploads, schemas)
        .join(metrics, ["file_id", "dataset"], "left")
        .fillna({"row_count": 0, "ragged": False})
    )
    is_readable = isnotnull("header") & ~col("ragged")
    first_missing = get("missing", 0)
    return judge(files, policy).select(
        "file_id",
        "dataset",
        when(is_readable, col("row_count")).alias("record_count"),
        when(~col("arrived"), "missing_file")
        .when(~is_readable, "unreadable")
        .when(isnull("required"), "no_schema")
        .when(isnotnull(first_missing), "missing_columns")
        .otherwise(col("verdict"))
        .alias("verdict"),
        when(is_readable, coalesce(first_missing, "failed_column")).alias(
            "failed_column"
        ),
    )


def _faults_sql(schema: DatasetSchema) -> str:
    """Build SQL listing a record's cast failures. Extra fields add a failure with a null column."""

    def failure_sql(condition: str, column: str, value: str) -> str:
        return f"if({condition}, struct({column} AS column_name, {value} AS raw_value), NULL)"

    failure_exprs = [failure_sql("surplus", "string(NULL)", "string(NULL)")]
    for name, dtype in schema.casts.items():
        failure_exprs.append(
            failure_sql(cast_failed_sql(name, dtype), literal(name), quoted(name))
        )
    return f"array({', '.join(failure_exprs)})"


def cast_failures(
    uploads: DataFrame, schemas: Sequence[DatasetSchema] = BASKET_SCHEMAS
) -> DataFrame:
    """Count the values that fail to cast, in the files rejected for that reason."""
    columns = sorted({name for schema in schemas for name in schema.casts})
    valid_header_files = _with_missing_columns(uploads, schemas).filter(
        size("missing") == 0
    )
    is_readable = bool_and(isnotnull("column_name")).over(Window.partitionBy("file_id"))
    return (
        scan_uploads(valid_header_files, columns, keep=["dataset"])
        .withColumn("fault", explode(expr(by_dataset_sql(schemas, _faults_sql))))
        .filter(isnotnull("fault"))
        .groupBy("file_id", "dataset", "fault.column_name", "fault.raw_value")
        .count()
        .withColumn("readable", is_readable)
        .filter("readable")
        .groupBy("dataset", "column_name", "raw_value")
        .agg(
            F.sum("count").alias("failure_count"),
            count("*").alias("file_count"),
            F.min("file_id").alias("first_file_id"),
        )
    )


def resent_uploads(uploads: DataFrame) -> DataFrame:
    """List the files that exactly duplicate a file with a lower ``file_id`` in the same dataset.

    Contents are compared by SHA-256 to avoid shuffling the text. Empty files are ignored.
    """
    digest = sha2("csv_text", 256).alias("digest")
    files = materialize(
        uploads.filter(col("csv_text") != "")
        .select("file_id", "dataset", "file_name", "delivered_on", digest)
        .distinct()
    )
    originals = materialize(
        files.groupBy("dataset", "digest")
        .agg(
            F.min("file_id").alias("first_file_id"),
            min_by("delivered_on", "file_id").alias("first_delivered_on"),
            count("*").alias("copies"),
        )
        .filter("copies > 1")
    )
    days_later = days_between("first_delivered_on", "delivered_on").alias("days_later")
    return (
        files.join(originals, ["dataset", "digest"])
        .filter("file_id > first_file_id")
        .select("file_id", "dataset", "file_name", "first_file_id", days_later)
    )
