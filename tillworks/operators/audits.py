"""Data quality audits that count duplicate, dropped and unmatched records in the feeds."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_set,
    count_distinct,
    count_if,
    explode,
    expr,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tillworks.functions.aggregates import max_by_weight, total
from tillworks.functions.text import (
    normalize_label,
    null_if_missing,
    quoted,
    strip,
    text_columns,
)
from tillworks.operators import baskets, cleaning
from tillworks.operators.casting import cast_to_schema
from tillworks.operators.cleaning import ROW_NO
from tillworks.operators.frames import union_all
from tillworks.schemas import HOUSEHOLDS, PRODUCTS, TRANSACTIONS
from tillworks.scratch import materialize


def repeated_keys(
    rows: DataFrame, key_col: str, value_cols: tuple[str, ...]
) -> DataFrame:
    """List duplicate keys with their row count and number of distinct ``value_cols`` combinations."""
    return (
        rows.groupBy(key_col, *value_cols)
        .agg(F.count("*").alias("copies"), F.min(ROW_NO).alias(ROW_NO))
        .groupBy(key_col)
        .agg(
            F.sum("copies").alias("copies"),
            F.count("*").alias("variants"),
            F.min(ROW_NO).alias("first_row_no"),
        )
        .filter(col("copies") > 1)
    )


def duplicate_keys(raw_lines: DataFrame) -> DataFrame:
    """List duplicate transaction ids before and after cleaning, as trimming can make ids collide.

    The first pass shuffles only a hash of each trimmed id, so only the few rows with a duplicate
    hash need to be cleaned and compared.
    """
    key_col, *value_cols = TRANSACTIONS.required_columns
    hashed = raw_lines.withColumn(key_col, null_if_missing(key_col)).withColumn(
        "id_hash", xxhash64(strip(key_col))
    )
    duplicate_hashes = materialize(
        hashed.groupBy("id_hash").count().filter("count > 1").drop("count")
    )
    candidates = materialize(hashed.join(duplicate_hashes, "id_hash", "left_semi"))
    stages = {
        "raw": cast_to_schema(candidates, TRANSACTIONS),
        "clean": cleaning.clean_transactions(candidates),
    }
    return union_all(
        repeated_keys(rows, key_col, tuple(value_cols)).select(
            lit(stage).alias("stage"), "*"
        )
        for stage, rows in stages.items()
    )


def _sales_per_product(lines: DataFrame) -> DataFrame:
    return lines.groupBy("product_id").agg(
        F.count("*").alias("line_count"), total("sales_amount").alias("spend")
    )


def unmatched_products(lines: DataFrame, raw_products: DataFrame) -> DataFrame:
    """List sold products with no matching department, with the reason and the sales affected."""
    cleaned_products = cleaning.clean_products(raw_products).select(
        "product_id", "department", lit("no_department").alias("if_kept")
    )
    raw_product_ids = raw_products.select(
        null_if_missing("product_id").alias("product_id"),
        lit("dropped").alias("if_listed"),
    ).distinct()
    return (
        _sales_per_product(lines)
        .join(cleaned_products, "product_id", "left")
        .filter(isnull("department"))
        .join(raw_product_ids, "product_id", "left")
        .select(
            "product_id",
            coalesce("if_kept", "if_listed", lit("not_listed")).alias("reason"),
            "line_count",
            "spend",
        )
    )


def product_id_repairs(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Suggest a match in ``products`` for each orphan id that differs only in case or padding.

    If ``candidate_count`` is above 1, the smallest id is returned and needs manual review.
    """
    normalized_id = normalize_label("product_id").alias("plain_id")
    candidates = products.groupBy(normalized_id).agg(
        F.min("product_id").alias("suggested_id"), F.count("*").alias("candidate_count")
    )
    return (
        _sales_per_product(lines)
        .join(products, "product_id", "left_anti")
        .select("*", normalized_id)
        .join(candidates.filter("plain_id != ''"), "plain_id")
        .select("product_id", "suggested_id", "candidate_count", "line_count", "spend")
    )


def _stage_counts(dataset: str, rows: DataFrame, **stages: Column) -> DataFrame:
    counts = rows.agg(*[count.alias(stage) for stage, count in stages.items()])
    return counts.withColumn("dataset", lit(dataset)).unpivot(
        "dataset", list(stages), "stage", "row_count"
    )


def stage_metrics(
    raw_lines: DataFrame, raw_products: DataFrame, raw_households: DataFrame
) -> DataFrame:
    """Count the output rows of each stage of the basket flow to detect silent data loss.

    Transaction lines are processed in a single pass. Instead of being filtered out, a line is
    counted for each stage it passes, and once per matching product row for the enrichment stage.
    """
    products = cleaning.clean_products(raw_products)
    product_row_counts = products.groupBy("product_id").agg(
        F.count("*").alias("listings")
    )
    row_count = F.count("*")
    is_usable = cleaning.is_usable()
    basket_counts = (
        cleaning.with_parsed_date(
            cleaning.deduplicate_and_cast(raw_lines, TRANSACTIONS)
        )
        .withColumns({name: strip(name) for name in ("household_id", "product_id")})
        .join(product_row_counts, "product_id", "left")
        .groupBy(*baskets.BASKET_KEY)
        .agg(
            row_count.alias("deduplicated"),
            count_if(cleaning.has_ids()).alias("ids_present"),
            count_if(is_usable).alias("cleaned"),
            total(when(is_usable, coalesce("listings", lit(1)))).alias("enriched"),
        )
    )
    has_valid_lines = col("cleaned") > 0
    counts = [
        _stage_counts("transactions", raw_lines, extracted=row_count),
        _stage_counts(
            "transactions",
            basket_counts,
            **{
                name: total(name)
                for name in basket_counts.drop(*baskets.BASKET_KEY).columns
            },
            baskets=count_if(has_valid_lines),
            households=count_distinct(when(has_valid_lines, col("household_id"))),
        ),
    ]
    for schema, raw, cleaned in (
        (PRODUCTS, raw_products, products),
        (HOUSEHOLDS, raw_households, cleaning.clean_households(raw_households)),
    ):
        key_count = count_distinct(struct(*map(null_if_missing, schema.key)))
        counts.append(
            _stage_counts(schema.name, raw, extracted=row_count, deduplicated=key_count)
        )
        counts.append(_stage_counts(schema.name, cleaned, cleaned=row_count))
    return union_all(counts)


def referential_integrity(
    lines: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Compute referential integrity metrics for each foreign key of ``lines`` in ``dimensions``.

    ``padded_keys`` counts the orphan ids that would match if the dimension's ids were trimmed.
    """
    foreign_keys = lines.unpivot([], list(dimensions), "key_column", "id").withColumn(
        "role", lit("line")
    )
    key_frames = [foreign_keys]
    for name, dimension in dimensions.items():
        dimension_keys = dimension.select(
            col(name).alias("listed"), strip(name).alias("trimmed")
        )
        tagged_keys = dimension_keys.withColumn("key_column", lit(name))
        key_frames.append(
            tagged_keys.unpivot("key_column", dimension_keys.columns, "role", "id")
        )
    id_counts = (
        union_all(key_frames)
        .groupBy("key_column", "id")
        .agg(
            *[
                count_if(col("role") == r).alias(r)
                for r in ("line", "listed", "trimmed")
            ]
        )
    )
    is_orphan = expr("line > 0 AND listed = 0")
    return (
        _with_every_label(id_counts, "key_column", list(dimensions))
        .groupBy("key_column")
        .agg(
            total("line").alias("line_count"),
            total(when(is_orphan, col("line"))).alias("orphan_lines"),
            count_if(is_orphan).alias("orphan_keys"),
            count_if(is_orphan & (col("trimmed") > 0)).alias("padded_keys"),
            count_if(expr("line = 0 AND listed > 0")).alias("unused_keys"),
        )
    )


def column_profile(raw: DataFrame) -> DataFrame:
    """Profile every text column for nulls, padding, length and its most frequent value."""
    text_cols = text_columns(raw)
    frequencies = (
        raw.unpivot([], [quoted(name) for name in text_cols], "column_name", "value")
        .groupBy("column_name", "value")
        .count()
        .withColumn("value", null_if_missing("value"))
    )
    value, count = col("value"), col("count")
    return (
        _with_every_label(frequencies, "column_name", text_cols)
        .groupBy("column_name")
        .agg(
            total(count).alias("row_count"),
            total(when(isnull(value), count)).alias("null_count"),
            F.count(value).alias("distinct_count"),
            total(when(value != strip("value"), count)).alias("padded_count"),
            # collect_set makes Spark use hash aggregation for the few groups, avoiding a sort.
            array_max(collect_set(length(value))).alias("max_length"),
            max_by_weight(value, count).alias("top_value"),
            zeroifnull(F.max(when(isnotnull(value), count))).alias("top_count"),
        )
    )


def _with_every_label(rows: DataFrame, label_col: str, labels: list[str]) -> DataFrame:
    """Append a null-filled placeholder row per label so labels without data still form a group."""
    placeholders = rows.sparkSession.range(0, 1, 1, 1).select(
        explode(lit(labels)).alias(label_col)
    )
    return rows.unionByName(placeholders, allowMissingColumns=True)
