"""Casting of raw string columns to their schema types."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillworks.errors import SchemaError
from tillworks.functions.numbers import parse_float_sql, parse_int_sql
from tillworks.functions.text import null_if_missing_sql, quoted, text_columns
from tillworks.operators.frames import with_sql
from tillworks.schemas import DatasetSchema


def require_columns(df: DataFrame, schema: DatasetSchema) -> None:
    """Raise a ``SchemaError`` listing any missing required columns (case-sensitive)."""
    missing = [name for name in schema.required_columns if name not in df.columns]
    if missing:
        raise SchemaError(f"{schema.name} lacks required columns: {', '.join(missing)}")


def convert_sql(name: str, type_name: str) -> str:
    """Build SQL that casts a raw string column, yielding null for missing or invalid values."""
    if type_name == "str":
        return null_if_missing_sql(name)
    if type_name == "int":
        return parse_int_sql(quoted(name))
    if type_name == "float":
        return parse_float_sql(quoted(name))
    return f"try_cast({null_if_missing_sql(name)} AS {type_name})"


def cast_failed_sql(name: str, type_name: str) -> str:
    """Build a SQL predicate for a failed cast. A missing value is a failure only for ``int``."""
    cast_is_null = f"isnull({convert_sql(name, type_name)})"
    if type_name == "int":
        return cast_is_null
    return f"({cast_is_null} AND isnotnull({null_if_missing_sql(name)}))"


def present_casts(raw: DataFrame, schema: DatasetSchema) -> dict[str, str]:
    """Return the schema's casts for columns present in ``raw``; optional columns may be absent."""
    return {
        name: type_name
        for name, type_name in schema.casts.items()
        if name in raw.columns
    }


def with_cast_flag(raw: DataFrame, schema: DatasetSchema) -> DataFrame:
    """Add a ``cast_ok`` column that is true when every cast in the row succeeds."""
    conditions = [
        f"NOT {cast_failed_sql(*cast)}" for cast in present_casts(raw, schema).items()
    ]
    return with_sql(raw, {"cast_ok": " AND ".join(conditions) or "true"})


def cast_to_schema(raw: DataFrame, schema: DatasetSchema) -> DataFrame:
    """Replace null markers with nulls and cast columns to their schema types, keeping all rows.

    Only string columns are converted, so input that is already typed passes through unchanged.
    """
    cast_exprs = {
        name: convert_sql(name, schema.type_of(name)) for name in text_columns(raw)
    }
    return with_sql(raw, cast_exprs)
