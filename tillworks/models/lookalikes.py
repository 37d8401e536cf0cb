"""Lookalike search for households with similar category spend profiles."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    exp,
    isnotnull,
    lit,
    sort_array,
    struct,
    transform,
)

from tillworks.models.neighbor_search import nearest_within
from tillworks.operators.frames import top_per_group, union_all
from tillworks.operators.ranking import with_position
from tillworks.scratch import materialize


def _leading_categories(seed: int) -> Column:
    """Return a profile's category hashes in descending order of randomly scaled spend.

    Each category's scale factor is the same for all households, so similar profiles get the same
    list. Factors vary by seed, so a near tie that separates two households in one ordering is
    unlikely to separate them in the next.
    """

    def scale_spend(entry: Column) -> Column:
        category_hash = F.hash(entry.category, lit(seed))
        factor = exp(F.hash(category_hash) / 2.0**32)
        return struct(
            (entry.spend * factor).alias("weight"), category_hash.alias("code")
        )

    return sort_array(transform("profile", scale_spend), asc=False)["code"]


def lookalike_households(
    enriched: DataFrame, k: int = 5, n_orderings: int = 4, run_length: int = 1024
) -> DataFrame:
    """Find each household's ``k`` nearest neighbors by cosine similarity of category spend.

    The search is approximate; the similarities are exact. Households are sorted by their top
    categories in several orderings and compared within windows of ``run_length`` rows that overlap
    by half. Windows depend only on sort position, so the result is the same on any cluster and the
    work is linear in the number of households, even when many profiles are identical.
    """
    profiles = materialize(
        enriched.filter(isnotnull("category"))
        .groupBy("household_id", "category")
        .agg(F.round(F.sum("sales_amount").cast("double"), 6).alias("spend"))
        .filter(col("spend") > 0)
        .groupBy("household_id")
        .agg(sort_array(collect_list(struct("category", "spend"))).alias("profile"))
    )
    keyed = union_all(
        profiles.withColumns(
            {"ordering": lit(ordering), "key": _leading_categories(ordering)}
        )
        for ordering in range(n_orderings)
    )
    sorted_profiles = materialize(
        keyed.orderBy("ordering", "key", "household_id").drop("key")
    )
    file_name = col("_metadata.file_name")
    row_index = col("_metadata.row_index")
    n_rows = max(profiles.count(), 1)
    stride = run_length // 2
    step = f"(place - 1) % {n_rows} div {stride}"
    last_window = max((n_rows - 1) // stride - 1, 0)
    windows = f"explode(sequence(greatest({step} - 1, 0), least({step}, {last_window}))) AS run"

    def search_window(window: pa.Table) -> pa.Table:
        return pa.table(
            nearest_within(window.sort_by("place").combine_chunks().to_batches()[0], k)
        )

    candidates = (
        with_position(sorted_profiles, "place", file_name, row_index)
        .selectExpr("*", windows)
        .groupBy("ordering", "run")
        .applyInArrow(
            search_window, "household_id string, neighbor_id string, similarity double"
        )
    )
    distinct_pairs = (
        candidates.repartition("household_id")
        .groupBy("household_id", "neighbor_id")
        .agg(F.max("similarity").alias("similarity"))
    )
    order_by = ["similarity DESC", "neighbor_id"]
    return top_per_group(
        distinct_pairs, ["household_id"], order_by, k, "neighbor_rank"
    ).select("household_id", "neighbor_id", "neighbor_rank", "similarity")
