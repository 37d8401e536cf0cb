"""Market basket analysis: product pairs, frequent itemsets, clusters and centrality.

All counts are exact, and there is no cap on order size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_intersect,
    array_join,
    ceil,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
)

from tillworks.analytics.pair_counts import count_block_pairs
from tillworks.operators import graphs
from tillworks.operators.frames import union_all
from tillworks.scratch import materialize

MIN_ORDERS = 5
CODE_BUCKETS = 64
COUNTERS_PER_TASK = 4_000_000
LINES_PER_TASK = 2_000_000


class EncodedOrders(NamedTuple):
    """Integer-encoded orders, restricted to products that meet the minimum support.

    Attributes:
        products: ``product_id``, its compact integer ``code``, and its order count (``orders``).
        orders: ``order_hash`` and ascending ``codes``, at most one per row of ``products``.
    """

    products: DataFrame
    orders: DataFrame


def get_order_products(facts: DataFrame) -> DataFrame:
    """Return the ``order_id`` and ``product_id`` of each line with a positive quantity."""
    return materialize(
        facts.filter(col("quantity") > 0).select("order_id", "product_id")
    )


def encode_orders(order_products: DataFrame, min_orders: int) -> EncodedOrders:
    """Encode orders with at least two frequent products as arrays of integer codes.

    Products in fewer than ``min_orders`` orders are pruned, as no frequent itemset contains them.
    """
    bucket = pmod(F.hash("product_id"), lit(CODE_BUCKETS))
    index_in_bucket = (
        row_number().over(Window.partitionBy(bucket).orderBy("product_id")) - 1
    )
    products = materialize(
        order_products.groupBy("product_id")
        .agg(count("*").alias("orders"))
        .filter(col("orders") >= min_orders)
        .withColumn("code", index_in_bucket * CODE_BUCKETS + bucket)
    )
    orders = (
        order_products.join(products, "product_id")
        .groupBy("order_id")
        .agg(sort_array(collect_list("code")).alias("codes"))
        .filter(size("codes") > 1)
        .select(F.hash("order_id").alias("order_hash"), "codes")
    )
    return EncodedOrders(products, orders)


def find_frequent_pairs(encoded: EncodedOrders, min_orders: int) -> DataFrame:
    """Return the pairs ``code_a`` < ``code_b`` with ``pair_orders`` of at least ``min_orders``.

    To avoid exploding orders into one row per pair, the co-occurrence matrix is partitioned into
    task-sized blocks. Each order is replicated once per block in which it has a product, which
    spreads large orders across tasks. Each block's orders are then sharded to mitigate skew from
    popular products.
    """
    max_code, num_lines = encoded.products.agg(F.max("code"), F.sum("orders")).first()
    width = (max_code or 0) + 1
    parallelism = encoded.orders.sparkSession.sparkContext.defaultParallelism
    num_blocks = min(
        width, max(math.ceil(width * width / COUNTERS_PER_TASK), min(parallelism, 8))
    )
    shard_counts = encoded.products.groupBy(
        (col("code") % num_blocks).alias("block")
    ).agg(ceil(F.sum("orders") / LINES_PER_TASK).alias("shards"))

    def count_shard_pairs(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        block, num_shards, _ = (part.as_py() for part in key)
        orders = (batch.column("codes") for batch in batches)
        yield count_block_pairs(
            orders, block, num_blocks, width, min_orders if num_shards == 1 else 1
        )

    group_keys = ["block", "shards", "shard"]
    num_partitions = (
        max(2 * num_blocks, parallelism) + (num_lines or 0) // LINES_PER_TASK
    )
    order_blocks = array_distinct(transform("codes", lambda code: code % num_blocks))
    return (
        encoded.orders.withColumn("block", explode(order_blocks))
        .join(shard_counts, "block")
        .select("codes", "block", "shards", pmod("order_hash", "shards").alias("shard"))
        .repartition(num_partitions, *group_keys)
        .groupBy(*group_keys)
        .applyInArrow(count_shard_pairs, "code_a int, code_b int, pair_orders bigint")
        .groupBy("code_a", "code_b")
        .agg(F.sum("pair_orders").alias("pair_orders"))
        .filter(col("pair_orders") >= min_orders)
    )


def product_pair_affinity(facts: DataFrame, min_orders: int = MIN_ORDERS) -> DataFrame:
    """Compute confidence and lift for product pairs in at least ``min_orders`` orders."""
    order_products = get_order_products(facts)
    encoded = encode_orders(order_products, min_orders)
    product_lookup = encoded.products.select("code", struct("product_id", "orders"))
    product_a = least("one", "other")
    product_b = greatest("one", "other")
    total_orders = order_products.agg(count_distinct("order_id")).scalar()
    return (
        find_frequent_pairs(encoded, min_orders)
        .join(product_lookup.toDF("code_a", "one"), "code_a")
        .join(product_lookup.toDF("code_b", "other"), "code_b")
        .select(
            product_a["product_id"].alias("product_a"),
            product_b["product_id"].alias("product_b"),
            "pair_orders",
            product_a["orders"].alias("orders_a"),
            product_b["orders"].alias("orders_b"),
        )
        .withColumn("confidence_ab", expr("pair_orders / orders_a"))
        .withColumn("confidence_ba", expr("pair_orders / orders_b"))
        .withColumn("lift", col("confidence_ab") * total_orders / col("orders_b"))
    )


def frequent_itemsets(
    facts: DataFrame, min_orders: int = MIN_ORDERS, one_order_in: int = 1000
) -> DataFrame:
    """Return all itemsets in at least ``min_orders`` orders with support >= 1/``one_order_in``."""
    order_products = get_order_products(facts)
    total_orders = order_products.select("order_id").distinct().count()
    min_support_count = max(min_orders, math.ceil(total_orders / one_order_in))
    products, orders = encode_orders(order_products, min_support_count)
    singletons = products.selectExpr("array(code) AS members", "orders AS order_count")
    larger_sets = _grow_itemsets(
        EncodedOrders(products, materialize(orders)), min_support_count
    )
    return (
        union_all([singletons, *larger_sets])
        .withColumn("code", explode("members"))
        .join(products, "code")
        .groupBy("members", "order_count")
        .agg(array_join(sort_array(collect_list("product_id")), "|").alias("itemset"))
        .select(
            "itemset",
            size("members").alias("set_size"),
            "order_count",
            try_divide("order_count", lit(total_orders)).alias("support"),
        )
    )


def _grow_itemsets(
    encoded: EncodedOrders, min_support_count: int
) -> Iterator[DataFrame]:
    """Yield the frequent itemsets of two or more products, one size at a time (Apriori).

    An itemset is a prefix (``stem``) plus a higher ``last`` code. Each occurrence of a prefix in an
    order keeps only the codes that could still extend it, so the cost scales with the number of
    candidates rather than the order size.
    """
    itemset = array_append("stem", col("last"))
    current_itemsets = materialize(
        find_frequent_pairs(encoded, min_support_count).select(
            array("code_a").alias("stem"),
            col("code_b").alias("last"),
            col("pair_orders").alias("order_count"),
        )
    )
    pair_lookup = (
        current_itemsets.groupBy(col("stem")[0])
        .agg(collect_list("last"))
        .toDF("last", "partners")
    )

    def extend_prefixes(occurrences: DataFrame, candidates: DataFrame) -> DataFrame:
        return (
            occurrences.filter(size("codes") > 1)
            .withColumn("last", explode("codes"))
            .withColumn("stem", itemset)
            .join(candidates, "stem")
            .select("stem", array_intersect("allowed", "codes").alias("codes"))
        )

    def group_by_prefix(itemsets: DataFrame) -> DataFrame:
        return itemsets.groupBy("stem").agg(collect_list("last").alias("allowed"))

    empty_prefix = array().cast("array<int>")
    occurrences = extend_prefixes(
        encoded.orders.withColumn("stem", empty_prefix),
        group_by_prefix(current_itemsets),
    )
    while True:
        yield current_itemsets.select(itemset.alias("members"), "order_count")
        candidates = materialize(
            group_by_prefix(current_itemsets)
            .withColumn("last", explode("allowed"))
            .join(pair_lookup, "last")
            .select(
                itemset.alias("stem"),
                array_intersect("allowed", "partners").alias("allowed"),
            )
            .filter(size("allowed") > 0)
        )
        if candidates.isEmpty():
            return
        occurrences = materialize(
            extend_prefixes(occurrences, candidates).filter(size("codes") > 0)
        )
        current_itemsets = materialize(
            occurrences.withColumn("last", explode("codes"))
            .groupBy("stem", "last")
            .agg(count("*").alias("order_count"))
            .filter(col("order_count") >= min_support_count)
        )


def product_clusters(pairs: DataFrame, one_order_in: int = 20) -> DataFrame:
    """Cluster products into connected components, each labeled by its smallest product ID.

    A pair forms an edge if the Jaccard similarity of its order sets is at least 1/``one_order_in``.
    """
    union_count = expr("orders_a + orders_b - pair_orders")
    similar_pairs = pairs.filter(one_order_in * col("pair_orders") >= union_count)
    edges = materialize(
        graphs.symmetrize_edges(similar_pairs, "product_a", "product_b")
    )
    components = graphs.connected_components(edges)
    cluster_sizes = components.groupBy("component").agg(
        count("*").alias("cluster_size")
    )
    degrees = edges.groupBy("node").agg(count("*").alias("link_count"))
    return (
        components.join(degrees, "node")
        .join(cluster_sizes, "component")
        .select(
            col("node").alias("product_id"),
            col("component").alias("cluster_id"),
            "cluster_size",
            "link_count",
        )
    )


def product_centrality(pairs: DataFrame) -> DataFrame:
    """Score products by PageRank on the co-purchase graph, weighted by shared order count."""
    edges = pairs.withColumnRenamed("pair_orders", "weight")
    ranks = graphs.page_rank(
        graphs.symmetrize_edges(edges, "product_a", "product_b", "weight")
    )
    return ranks.toDF("product_id", "neighbor_count", "score")
