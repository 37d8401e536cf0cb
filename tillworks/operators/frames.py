"""DataFrame helpers used throughout the library."""

from __future__ import annotations

import functools
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit
from pyspark.sql.types import StructType

from tillworks.functions.text import quoted


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    null_exprs = [
        f"CAST(NULL AS {f.dataType.simpleString()}) AS {quoted(f.name)}" for f in schema
    ]
    return spark.range(0).selectExpr(*null_exprs).limit(0)


def with_sql(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns using SQL expressions."""
    return df.withColumns({name: F.expr(sql) for name, sql in expressions.items()})


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All must have the same columns."""
    return functools.reduce(lambda acc, df: acc.unionByName(df), dfs)


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Keep each group's first ``limit`` rows, numbered from 1 in ``rank_col``.

    ``order`` lists SQL sort expressions such as ``"spend DESC"``. Spark applies the limit both
    before and after the shuffle, so even a heavily skewed group shuffles at most ``limit`` rows
    per input partition.
    """
    window = (
        f"PARTITION BY {', '.join(map(quoted, group_cols))} ORDER BY {', '.join(order)}"
    )
    ranked = df.withColumn(rank_col, F.expr(f"row_number() OVER ({window})"))
    return ranked.filter(f"{rank_col} <= {limit}")


def keep_first(
    df: DataFrame, key_cols: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``key_cols``, keeping the first row by ``order``. Null keys compare equal."""
    return top_per_group(df, key_cols, order, 1, "_copy_no").drop("_copy_no")


def with_column_no_pushdown(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Set a column to an expensive expression and block predicate pushdown on it.

    Spark pushes a filter through a projection by inlining the expression, which is then evaluated
    twice. Filters on a generator's output are not pushed down.
    """
    return df.withColumn(name, explode(array(expr)))


def filter_to_key_range(
    df: DataFrame, lookup_keys: DataFrame, key_col: str
) -> DataFrame:
    """Filter ``df`` to the min/max range of ``key_col`` in ``lookup_keys``.

    This enables file skipping with Parquet statistics. If IDs increase over time, only recent
    files are read.
    """
    min_key, max_key = lookup_keys.agg(F.min(key_col), F.max(key_col)).first()
    return df.filter(col(key_col).between(lit(min_key), lit(max_key)))


def global_aggregate(df: DataFrame, aggregate: Column) -> Column:
    """Return an aggregate over all of ``df`` as a scalar subquery."""
    return df.agg(aggregate).scalar()
