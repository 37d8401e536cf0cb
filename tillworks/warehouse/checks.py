"""Validation shared by all sinks: schema and keys before a write, and row counts after it."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr, inline
from pyspark.sql.types import DataType, DateType, DoubleType, IntegralType, StructType

from tillworks.errors import LoadError, QualityError, SchemaError
from tillworks.functions.dates import parse_date_sql
from tillworks.functions.numbers import parse_float_sql, parse_int_sql
from tillworks.functions.text import literal, quoted


class Upserted(NamedTuple):
    """The number of rows inserted and replaced by an upsert."""

    inserted: int
    replaced: int


def _build_cast_sql(
    value_sql: str, source_type: DataType, target_type: DataType
) -> str:
    """Build SQL that casts via string, so a lossy conversion such as 2.5 to 2 yields null."""
    if source_type == target_type:
        return value_sql
    string_sql = f"string({value_sql})"
    if isinstance(target_type, DoubleType):
        return parse_float_sql(string_sql)
    if isinstance(target_type, DateType):
        return parse_date_sql(string_sql)
    input_sql = (
        parse_int_sql(string_sql)
        if isinstance(target_type, IntegralType)
        else string_sql
    )
    return f"try_cast({input_sql} AS {target_type.simpleString()})"


def conform_to_schema(rows: DataFrame, target_schema: StructType) -> DataFrame:
    """Select and cast the target columns in schema order, and add ``failed_column``.

    ``failed_column`` names the first column that fails its cast or violates a not-null constraint,
    and is null for valid rows. Raises ``SchemaError`` if ``rows`` is missing a target column.
    """
    missing_columns = [name for name in target_schema.names if name not in rows.columns]
    if missing_columns:
        raise SchemaError(f"rows lack target columns: {', '.join(missing_columns)}")
    select_exprs, failure_cases = [], []
    for field in target_schema:
        column_sql = quoted(field.name)
        cast_sql = _build_cast_sql(
            column_sql, rows.schema[field.name].dataType, field.dataType
        )
        select_exprs.append(f"{cast_sql} AS {column_sql}")
        required_sql = f"isnotnull({column_sql})" if field.nullable else "true"
        failure_cases.append(
            f"WHEN {required_sql} AND isnull({cast_sql}) THEN {literal(field.name)}"
        )
    return rows.selectExpr(
        *select_exprs, f"CASE {' '.join(failure_cases)} END AS failed_column"
    )


def enforce_schema(rows: DataFrame, target_schema: StructType) -> DataFrame:
    """Conform ``rows`` to the target schema, raising ``SchemaError`` if any row is invalid."""
    conformed_df = conform_to_schema(rows, target_schema)
    failed_column = conformed_df.agg(F.min("failed_column")).first()[0]
    if failed_column is not None:
        raise SchemaError(f"a value of {failed_column} is missing or does not convert")
    return conformed_df.drop("failed_column")


def validate_keys_and_count(rows: DataFrame, key: Sequence[str]) -> int:
    """Return the row count, raising ``QualityError`` if any key is null or duplicated."""
    row_count, distinct_key_count = rows.agg(count("*"), count_distinct(*key)).first()
    if distinct_key_count != row_count:
        raise QualityError(
            f"{row_count - distinct_key_count} rows have a null or repeated key {list(key)}"
        )
    return row_count


def count_while_writing(rows: DataFrame, write: Callable[[DataFrame], None]) -> int:
    """Call ``write`` on ``rows`` and return the input row count without an extra pass.

    The count is observed in the write stage, where Spark counts a retried task only once.
    """
    observation = Observation()
    write(rows.observe(observation, expr("count(1) AS rows")))
    return observation.get["rows"]


def reconcile_row_count(name: str, expected_count: int, actual_count: int) -> None:
    """Raise ``LoadError`` if the actual row count differs from the expected count."""
    if actual_count != expected_count:
        raise LoadError(
            f"{name} holds {actual_count} rows where {expected_count} were expected"
        )


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Compute each column's position and null count, plus the table's row count, in one pass."""
    profile_exprs = [f"""struct(
            {literal(table_name)} AS table_name, {literal(name)} AS column_name,
            {position} AS column_no, count(*) AS row_count,
            count_if({quoted(name)} IS NULL) AS null_count
        )""" for position, name in enumerate(df.columns, start=1)]
    return df.selectExpr(f"array({', '.join(profile_exprs)}) AS columns").select(
        inline("columns")
    )


def profile_catalog_table(
    spark: SparkSession, table: str, key: Sequence[str], amount_column: str
) -> tuple:
    """Query a catalog table in SQL for its column names, row count, duplicate key count and sum."""
    columns = spark.sql(f"SELECT * FROM {table}").columns
    duplicate_keys_sql = (
        f"SELECT 1 FROM {table} GROUP BY {', '.join(key)} HAVING count(*) > 1"
    )
    totals_df = spark.sql(
        f"""SELECT count(*), (SELECT count(*) FROM ({duplicate_keys_sql})), zeroifnull(sum({amount_column}))
        FROM {table}"""
    )
    return ",".join(columns), *totals_df.first()
