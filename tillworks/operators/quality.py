"""Data quality checks. Verdicts and reports are derived from metrics computed in a single pass."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tillworks.errors import QualityError, SchemaError
from tillworks.functions.text import literal, null_if_missing_sql
from tillworks.operators.casting import (
    cast_failed_sql,
    convert_sql,
    present_casts,
    require_columns,
)
from tillworks.operators.frames import with_sql
from tillworks.schemas import DEFAULT_POLICY, DatasetSchema, QualityPolicy

SqlOfSchema = Callable[[DatasetSchema], str]


def by_dataset_sql(schemas: Sequence[DatasetSchema], build_sql: SqlOfSchema) -> str:
    """Build a CASE expression on ``dataset`` with one branch per schema; null if none matches."""
    cases = [
        f"WHEN {literal(schema.name)} THEN {build_sql(schema)}" for schema in schemas
    ]
    return f"CASE dataset {' '.join(cases)} END"


def _counts_by_column_sql(conditions: Mapping[str, str]) -> str:
    entries = [
        f"{literal(name)}, count_if({condition})"
        for name, condition in conditions.items()
    ]
    return f"CAST(map({', '.join(entries)}) AS map<string, bigint>)"


def _metric_aggregates(
    raw: DataFrame, resolve: Callable[[SqlOfSchema], str]
) -> list[Column]:
    """Build the metric aggregates; ``resolve`` selects the SQL for each row's schema."""

    def key_name_sql(schema: DatasetSchema) -> str:
        return literal("|".join(schema.key))

    def key_sql(schema: DatasetSchema) -> str:
        return f"array({', '.join(map(null_if_missing_sql, schema.key))})"

    def null_counts_sql(schema: DatasetSchema) -> str:
        exprs = {
            name: convert_sql(name, schema.type_of(name))
            for name in schema.required_columns
        }
        return _counts_by_column_sql(
            {name: f"isnull({expr})" for name, expr in exprs.items()}
        )

    def cast_failure_counts_sql(schema: DatasetSchema) -> str:
        casts = present_casts(raw, schema).items()
        return _counts_by_column_sql(
            {name: cast_failed_sql(name, dtype) for name, dtype in casts}
        )

    return [
        F.expr(f"{resolve(key_name_sql)} AS key_column"),
        F.expr("count(*) AS row_count"),
        F.expr(
            f"try_divide(count(*) - count(DISTINCT {resolve(key_sql)}), count(*)) AS duplicate_rate"
        ),
        F.expr(f"{resolve(null_counts_sql)} AS nulls_by_column"),
        F.expr(f"{resolve(cast_failure_counts_sql)} AS failures_by_column"),
    ]


def compute_metrics(
    raw: DataFrame,
    schema: DatasetSchema,
    by: Sequence[str] = (),
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Compute data quality metrics on raw string data, optionally grouped on the ``by`` columns.

    Returns ``dataset``, ``key_column``, ``row_count``, ``duplicate_rate``, the maps
    ``nulls_by_column`` and ``failures_by_column`` in check order, and any ``extra`` aggregates.
    The first occurrence of a key is not counted as a duplicate. Keys are compared untrimmed, and
    null keys compare equal.
    """
    require_columns(raw, schema)
    metrics = _metric_aggregates(raw, lambda build_sql: build_sql(schema))
    return raw.groupBy(*by).agg(lit(schema.name).alias("dataset"), *metrics, *extra)


def compute_metrics_by_dataset(
    raw: DataFrame,
    schemas: Sequence[DatasetSchema],
    by: Sequence[str],
    extra: Sequence[Column],
) -> DataFrame:
    """Like ``compute_metrics``, but for several datasets in one pass, grouped by ``dataset``.

    For a dataset without a schema, only ``row_count`` and the ``extra`` aggregates are meaningful.
    """
    metrics = _metric_aggregates(
        raw, lambda build_sql: by_dataset_sql(schemas, build_sql)
    )
    return raw.groupBy(*by, "dataset").agg(*metrics, *extra)


def _first_column_sql(counts_col: str, condition: str) -> str:
    """Build SQL for the first key in map ``counts_col`` whose count ``n`` meets ``condition``."""
    return f"get(map_keys(map_filter({counts_col}, (name, n) -> {condition})), 0)"


def judge(metrics: DataFrame, policy: QualityPolicy = DEFAULT_POLICY) -> DataFrame:
    """Evaluate quality metrics against ``policy``.

    Adds ``verdict`` (the first failed check, or ``ok``), ``failed_column``, ``cast_failures``,
    ``worst_null_column`` and ``worst_null_rate``.
    """
    max_null_count = "array_max(map_values(nulls_by_column))"
    worst_null_col = _first_column_sql(
        "nulls_by_column", f"n > 0 AND n = {max_null_count}"
    )
    bad_cast_col = _first_column_sql("failures_by_column", "n > 0")
    high_null_rate_col = _first_column_sql(
        "nulls_by_column", f"try_divide(n, row_count) > {policy.max_null_pct}D"
    )
    verdict = f"""
        CASE WHEN isnotnull({bad_cast_col}) THEN 'bad_cast'
             WHEN row_count < {policy.min_row_count} THEN 'too_few_rows'
             WHEN isnotnull({high_null_rate_col}) THEN 'too_many_nulls'
             WHEN duplicate_rate > {policy.max_duplicate_pct}D THEN 'too_many_duplicates'
             ELSE 'ok' END
    """
    failed_column = f"""
        CASE verdict WHEN 'bad_cast' THEN {bad_cast_col}
                     WHEN 'too_many_nulls' THEN {high_null_rate_col}
                     WHEN 'too_many_duplicates' THEN key_column END
    """
    result_exprs = {
        "cast_failures": "aggregate(map_values(failures_by_column), 0L, (total, n) -> total + n)",
        "worst_null_column": worst_null_col,
        "worst_null_rate": f"try_divide({max_null_count}, row_count)",
        "verdict": verdict,
    }
    return with_sql(metrics, result_exprs).withColumn(
        "failed_column", F.expr(failed_column)
    )


def raise_unless_ok(result: Row) -> None:
    """Raise ``SchemaError`` or ``QualityError`` if a row from ``judge`` reports a failed check."""
    if result.verdict == "ok":
        return
    dataset = result.dataset
    column = result.failed_column
    if result.verdict == "bad_cast":
        failure_count = result.failures_by_column[column]
        raise SchemaError(
            f"{dataset}: {failure_count} values of {column} do not convert to its type"
        )
    if result.verdict == "too_few_rows":
        raise QualityError(f"{dataset}: too few rows ({result.row_count})")
    if result.verdict == "too_many_nulls":
        null_rate = result.nulls_by_column[column] / result.row_count
        raise QualityError(f"{dataset}: too many nulls in {column} ({null_rate:.2%})")
    raise QualityError(
        f"{dataset}: too many repeats of {column} ({result.duplicate_rate:.2%})"
    )


def quality_report(
    metrics: DataFrame, policy: QualityPolicy = DEFAULT_POLICY
) -> DataFrame:
    """List each check's observed value and threshold. Rates on empty input are null and pass."""

    def check_sql(name: str, column: str, observed: str, threshold: float) -> str:
        return f"""struct(
            '{name}' AS check_name, {column} AS column_name,
            double({observed}) AS observed, {threshold}D AS threshold
        )"""

    row_count_check = check_sql("row_count", "'*'", "row_count", policy.min_row_count)
    cast_check = check_sql("cast_failures", "one.key", "one.value", 0)
    null_check = check_sql(
        "null_rate", "one.key", "try_divide(one.value, row_count)", policy.max_null_pct
    )
    duplicate_check = check_sql(
        "duplicate_rate", "'*'", "duplicate_rate", policy.max_duplicate_pct
    )
    checks = f"""
        array({row_count_check})
        || transform(map_entries(failures_by_column), one -> {cast_check})
        || transform(map_entries(nulls_by_column), one -> {null_check})
        || array({duplicate_check})
    """
    failed = "if(check_name = 'row_count', observed < threshold, observed > threshold)"
    return metrics.selectExpr("dataset", f"inline({checks})").withColumn(
        "passed", F.expr(f"{failed} IS NOT TRUE")
    )
