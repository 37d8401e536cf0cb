"""Read CSV datasets as strings, matching columns by header name and tracking source order."""

from __future__ import annotations

import functools
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    col,
    count_if,
    expr,
    isnull,
    monotonically_increasing_id,
    struct,
)
from pyspark.sql.types import StringType, StructField, StructType

from tillworks.errors import MissingInput, SchemaError
from tillworks.operators.casting import convert_sql, require_columns
from tillworks.operators.cleaning import ROW_NO
from tillworks.operators.quality import judge, compute_metrics, raise_unless_ok
from tillworks.schemas import DEFAULT_POLICY, DatasetSchema, QualityPolicy
from tillworks.sources import csv_layout
from tillworks.sources.uploads import split_fields

MALFORMED = "_malformed"
_CORRUPT_RECORD = "_irregular_record"


@dataclass(frozen=True)
class CsvOptions:
    """Options for reading a source's CSV files.

    Attributes:
        order_column: An integer column holding each record's position in the source. If unset,
            records are ordered by file name and then by position in the file.
        quoted_line_breaks: If False, reject multiline quoted fields. Otherwise, files containing
            them are each read by a single task, as they cannot be split. Others are unaffected.
    """

    order_column: str | None = None
    quoted_line_breaks: bool | None = None


def read_csv(
    spark: SparkSession,
    path: str,
    schema: DatasetSchema,
    options: CsvOptions = CsvOptions(),
) -> DataFrame:
    """Read a CSV file, folder or glob into string columns, using each file's own header.

    Adds ``row_no``, which sorts in source order, and ``_malformed``, which flags records with
    extra fields or no sequence number. Short records are padded with nulls.

    Raises:
        MissingInput: ``path`` does not exist.
        SchemaError: A header lacks a required column, or a quoted field is never closed.
    """
    try:
        lines = spark.read.text(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise MissingInput(f"no {schema.name} file at {path}") from error
        raise
    layouts = csv_layout.group_files_by_layout(lines, schema)
    multiline_files = [
        file
        for layout, files in layouts.items()
        if layout.spans_lines
        for file in files
    ]
    if multiline_files and options.quoted_line_breaks is False:
        raise SchemaError(
            f"{schema.name}: a quoted field runs past its line in {multiline_files[0]}"
        )
    if multiline_files and (
        malformed_file := csv_layout.find_file_with_unclosed_quote(
            spark.read.text(multiline_files)
        )
    ):
        raise SchemaError(
            f"{schema.name}: a quoted field is never closed in {malformed_file}"
        )

    groups = [(files, layout.spans_lines) for layout, files in layouts.items()] or [
        ([path], False)
    ]
    dfs = [
        _read_file_group(spark, files, multiline, schema, options)
        for files, multiline in groups
    ]
    return functools.reduce(lambda acc, df: acc.unionByName(df, True), dfs)


def _read_file_group(
    spark: SparkSession,
    files: list[str],
    multiline: bool,
    schema: DatasetSchema,
    options: CsvOptions,
) -> DataFrame:
    reader = spark.read.options(
        header=True,
        escape='"',
        enforceSchema=False,
        # Column pruning would prevent the parser from detecting extra fields.
        columnPruning=False,
        multiLine=multiline,
        columnNameOfCorruptRecord=_CORRUPT_RECORD,
    )
    header = reader.csv(files[0]).columns
    fields = [StructField(name, StringType()) for name in (*header, _CORRUPT_RECORD)]
    names = [field.name.removeprefix("\ufeff") for field in fields]
    aliases = {
        alias: name for alias, name in schema.aliases.items() if name not in names
    }
    records = reader.schema(StructType(fields)).csv(files)

    # Spark does not number partitions in file order, so the ID only orders rows within a split.
    position = struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("ordinal"),
    )
    records = (
        records.select("*", position)
        .toDF(*names, "_position")
        .withColumnsRenamed(aliases)
    )
    require_columns(records, schema)
    if options.order_column is not None:
        require_columns(records, DatasetSchema(schema.name, (options.order_column,)))
        records = records.withColumn(
            "_position", expr(convert_sql(options.order_column, "int"))
        )

    has_extra_fields = array_size(split_fields(_CORRUPT_RECORD)) > len(header)
    return records.withColumns(
        {
            ROW_NO: col("_position"),
            MALFORMED: has_extra_fields.eqNullSafe(True) | isnull("_position"),
        }
    ).drop("_position", _CORRUPT_RECORD)


def raise_if_malformed(schema: DatasetSchema, count: int) -> None:
    """Raise ``SchemaError`` if the dataset's malformed record count is nonzero."""
    if count:
        raise SchemaError(
            f"{schema.name}: {count} records have surplus fields or no order number"
        )


def validate(
    records: DataFrame, schema: DatasetSchema, policy: QualityPolicy = DEFAULT_POLICY
) -> int:
    """Run all cast and quality checks on ``read_csv`` output in one pass; return the row count.

    Raises:
        SchemaError: A record is malformed, or a value cannot be cast.
        QualityError: There are too few rows, too many nulls or too many duplicate keys.
    """
    malformed_count = count_if(MALFORMED).alias("malformed")
    result = judge(
        compute_metrics(records, schema, extra=[malformed_count]), policy
    ).first()
    raise_if_malformed(schema, result.malformed)
    raise_unless_ok(result)
    return result.row_count
