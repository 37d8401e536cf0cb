"""Cleaning rules for transaction lines, products and loyalty members.

The cleaning functions accept raw or typed rows. DataFrames are unordered, so they also take the
columns that define the source row order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, isnotnull

from tillworks.functions.dates import parse_date
from tillworks.functions.numbers import clip_lower
from tillworks.functions.text import (
    normalize_label,
    null_if_missing,
    strip,
    text_columns,
)
from tillworks.operators.casting import cast_to_schema
from tillworks.operators.frames import with_column_no_pushdown
from tillworks.operators.sieve import find_duplicate_candidates, deduplicate_selectively
from tillworks.schemas import HOUSEHOLDS, PRODUCTS, TRANSACTIONS, DatasetSchema

ROW_NO = "row_no"
TILL_IDS = ("transaction_id", "household_id", "product_id")
PRODUCT_LABELS = ("department", "category", "brand")


def deduplicate_and_cast(
    df: DataFrame,
    schema: DatasetSchema,
    order: Sequence[str] = (ROW_NO,),
    keys: DataFrame | None = None,
) -> DataFrame:
    """Keep the first row per untrimmed key and cast to ``schema``. Missing keys compare equal."""
    keyed = df.withColumns({name: null_if_missing(name) for name in schema.key})
    return cast_to_schema(
        deduplicate_selectively(keyed, schema.key, order, keys), schema
    )


def find_duplicate_id_candidates(lines: DataFrame) -> DataFrame:
    """Find candidate duplicate transaction IDs, for reuse as ``keys`` across cleaning steps."""
    return find_duplicate_candidates(
        lines.select([null_if_missing(name).alias(name) for name in TRANSACTIONS.key])
    )


def with_parsed_date(lines: DataFrame) -> DataFrame:
    """Parse ``transaction_date`` into a date, or null if it is invalid."""
    return with_column_no_pushdown(
        lines, "transaction_date", parse_date("transaction_date")
    )


def has_ids() -> Column:
    """True for a typed transaction line whose three IDs are all non-null."""
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in TILL_IDS))


def is_usable() -> Column:
    """True for a typed transaction line that has all three IDs and a parsed date."""
    return has_ids() & isnotnull("transaction_date")


def usable_lines(
    lines: DataFrame, order: Sequence[str] = (ROW_NO,), keys: DataFrame | None = None
) -> DataFrame:
    """Deduplicate, cast and parse dates, then keep the valid lines without normalising them."""
    return with_parsed_date(
        deduplicate_and_cast(lines, TRANSACTIONS, order, keys)
    ).filter(is_usable())


def normalize_lines(lines: DataFrame) -> DataFrame:
    """Clip negative quantities and sales amounts (returns) to zero and trim all string columns.

    Columns that are not in the schema are trimmed too.
    """
    clipped = {name: clip_lower(name, 0) for name in ("quantity", "sales_amount")}
    return lines.withColumns(
        clipped | {name: strip(name) for name in text_columns(lines)}
    )


def clean_transactions(
    lines: DataFrame, order: Sequence[str] = (ROW_NO,), keys: DataFrame | None = None
) -> DataFrame:
    """Keep the first row per transaction ID, parse dates, drop invalid rows and normalise values.

    Deduplication runs first, on untrimmed IDs. A valid row is therefore dropped even if the first
    occurrence of its ID is invalid, and IDs that differ only in padding are both kept. ``keys`` is
    an optional precomputed result of ``find_duplicate_id_candidates`` for these lines.
    """
    return normalize_lines(usable_lines(lines, order, keys))


def clean_products(products: DataFrame, order: Sequence[str] = (ROW_NO,)) -> DataFrame:
    """Keep each product's first row if it has a name, upper-case labels and clip prices at 0.

    IDs and names are not trimmed, so a padded ID is treated as a distinct product.
    """
    labels = {
        name: normalize_label(name)
        for name in PRODUCT_LABELS
        if name in products.columns
    }
    return (
        deduplicate_and_cast(products, PRODUCTS, order)
        .dropna(subset=["product_id", "product_name"])
        .withColumns(labels | {"unit_price": clip_lower("unit_price", 0)})
        .drop(*order)
    )


def clean_households(
    households: DataFrame, order: Sequence[str] = (ROW_NO,)
) -> DataFrame:
    """Keep each household's first row, upper-case its tier and clip its size to at least 1."""
    return (
        deduplicate_and_cast(households, HOUSEHOLDS, order)
        .filter(isnotnull("household_id"))
        .withColumn("loyalty_tier", normalize_label("loyalty_tier"))
        .withColumn("household_size", clip_lower("household_size", 1))
        .drop(*order)
    )
