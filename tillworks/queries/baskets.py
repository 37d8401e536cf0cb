"""Queries for the basket flow's tables, from raw POS transactions to household summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, isnotnull

from tillworks.functions.dates import iso_date, parse_date
from tillworks.functions.text import null_if_missing
from tillworks.operators import baskets, cleaning
from tillworks.operators.casting import cast_to_schema, with_cast_flag
from tillworks.schemas import HOUSEHOLDS, PRODUCTS, TRANSACTIONS
from tillworks.sources.feeds import read_raw


def extract_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Cast raw transactions to their schema and flag rows with cast failures."""
    raw_df = read_raw(spark, folder, TRANSACTIONS).drop("delivered_on")
    return cast_to_schema(with_cast_flag(raw_df, TRANSACTIONS), TRANSACTIONS)


def parse_mixed_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each distinct raw transaction date string with its parsed date and row count."""
    return (
        read_raw(spark, folder, TRANSACTIONS)
        .groupBy(null_if_missing("transaction_date").alias("date_text"))
        .agg(count("*").alias("row_count"))
        .filter(isnotnull("date_text"))
        .withColumn("parsed_date", parse_date("date_text"))
        .withColumn("iso_date", iso_date("parsed_date"))
    )


def clean_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate transactions, drop invalid rows and normalize the rest."""
    return cleaning.clean_transactions(
        read_raw(spark, folder, TRANSACTIONS).drop("delivered_on")
    )


def clean_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return one standardized row per product."""
    return cleaning.clean_products(
        read_raw(spark, folder, PRODUCTS).drop("delivered_on")
    )


def clean_households(spark: SparkSession, folder: str) -> DataFrame:
    """Return one standardized row per loyalty member."""
    return cleaning.clean_households(
        read_raw(spark, folder, HOUSEHOLDS).drop("delivered_on")
    )


def enriched_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Build enriched transaction lines lazily, for use in downstream queries."""
    lines_df = clean_transactions(spark, folder)
    products_df = clean_products(spark, folder)
    return baskets.enrich_transactions(lines_df, products_df)


def enrich_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Add product, weekday and basket columns, and warn about lines with no department."""
    enriched_df = enriched_lines(spark, folder)
    baskets.warn_of_unmatched(enriched_df)
    return enriched_df


def basket_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return each basket's store, units and spend, for queries that don't need the full summary."""
    return baskets.basket_totals(clean_transactions(spark, folder))


def basket_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate transaction lines to one row per household and shopping day."""
    return baskets.basket_summary(enriched_lines(spark, folder))


def household_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return trips, spend, favorite store, active period and loyalty attributes per household."""
    return baskets.household_summary(
        basket_totals(spark, folder), clean_households(spark, folder)
    )
