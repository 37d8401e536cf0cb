"""Row counts after each cleaning step of a dataset."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count_if, expr, lit

from tillworks.functions.dates import parse_date
from tillworks.operators.casting import cast_to_schema
from tillworks.operators.cleaning import (
    deduplicate_and_cast,
    has_ids,
    is_usable,
    with_parsed_date,
)
from tillworks.operators.orders import LINE_IDS
from tillworks.schemas import CATALOG, HOUSEHOLDS, ORDER_LINES, PRODUCTS, TRANSACTIONS

_DIMENSIONS = {
    PRODUCTS.name: (PRODUCTS, ["product_id", "product_name"]),
    HOUSEHOLDS.name: (HOUSEHOLDS, ["household_id"]),
    CATALOG.name: (CATALOG, ["product_id"]),
}


def _all_not_null(columns: list[str]) -> Column:
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in columns))


def rows_after_each_step(
    dataset: str, df: DataFrame, duplicate_candidates: DataFrame | None = None
) -> dict[str, int]:
    """Count the raw or typed input rows (``read``) and the rows left after each step, in order.

    Order lines are deduplicated last, so that count equals the size of their fact table and is
    omitted here. Only key and date columns are read. ``duplicate_candidates`` is an optional
    precomputed result of ``find_duplicate_id_candidates`` for the transaction lines.
    """
    if dataset == TRANSACTIONS.name:
        typed = with_parsed_date(
            deduplicate_and_cast(df, TRANSACTIONS, keys=duplicate_candidates)
        )
        steps = {
            "deduplicate": lit(True),
            "drop_nulls": has_ids(),
            "drop_bad_dates": is_usable(),
        }
    elif dataset == ORDER_LINES.name:
        typed = cast_to_schema(df, ORDER_LINES).withColumn(
            "day", parse_date("order_timestamp")
        )
        steps = {
            "drop_nulls": _all_not_null(LINE_IDS),
            "drop_bad_dates": _all_not_null([*LINE_IDS, "day"]),
        }
    else:
        schema, required_cols = _DIMENSIONS[dataset]
        typed = deduplicate_and_cast(df, schema)
        steps = {"deduplicate": lit(True), "drop_nulls": _all_not_null(required_cols)}
    counts = typed.agg(
        *[count_if(condition).alias(step) for step, condition in steps.items()]
    )
    return {"read": df.count(), **counts.first().asDict()}
