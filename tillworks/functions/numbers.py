"""Strict number parsing and the arithmetic conventions used in reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from tillworks.functions.text import quoted

# Spark's own casts also accept "1.5d", "0x1p3" and "Infinity", so the syntax is checked first.
_INT_PATTERN = r"^ *+[+-]?\d++ *+\z"
_FLOAT_PATTERN = r"^ *+[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)? *+\z"


def parse_int_sql(text: str) -> str:
    """Return SQL that parses a 64-bit integer; anything else, including "2.0", becomes null."""
    return (
        f"CASE WHEN {text} RLIKE r'{_INT_PATTERN}' THEN try_cast({text} AS BIGINT) END"
    )


def parse_float_sql(text: str) -> str:
    """Return SQL that parses a finite decimal with an optional exponent, or null if invalid."""
    # Modulo infinity preserves finite values and turns overflow into NaN, avoiding a second cast.
    finite_value = f"nanvl(try_cast({text} AS DOUBLE) % double('inf'), NULL)"
    return f"CASE WHEN {text} RLIKE r'{_FLOAT_PATTERN}' THEN {finite_value} END"


def clip_lower(col_name: str, min_value: int) -> Column:
    """Clip a column's values to at least ``min_value``. Unlike ``greatest``, preserves nulls."""
    return expr(
        f"if({quoted(col_name)} < {min_value}, {min_value}, {quoted(col_name)})"
    )


def to_cents_sql(amount: str) -> str:
    """Return the SQL equivalent of ``to_cents``."""
    return f"(signum({amount}) * floor(abs({amount}) * 100 + 0.5D))"


def to_cents(amount: str) -> Column:
    """Convert a column or SQL expression to whole cents, rounding half away from zero."""
    return expr(to_cents_sql(amount))


def safe_amount_ratio(amount: str, total: str) -> Column:
    """Divide two amounts; null if ``total`` rounds to zero cents and is only rounding noise."""
    return expr(
        f"CASE WHEN {to_cents_sql(total)} != 0 THEN try_divide({amount}, {total}) END"
    )
