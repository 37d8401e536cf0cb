"""Deduplication of lines across batches, however far apart they arrive."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct

from tillworks import storage
from tillworks.functions.dates import parse_date
from tillworks.functions.text import literal, quoted, strip
from tillworks.operators import cleaning, orders, sieve
from tillworks.operators.casting import cast_to_schema
from tillworks.operators.cleaning import ROW_NO
from tillworks.operators.frames import keep_first, filter_to_key_range
from tillworks.operators.timed_orders import with_sale_time
from tillworks.schemas import TRANSACTIONS
from tillworks.scratch import ZSTD_WRITE_OPTIONS, materialize
from tillworks.warehouse.tables import Table, Warehouse, collect_distinct_dates


class Changes(NamedTuple):
    """The cleaned lines that a batch adds, and the tracked columns of those it supersedes."""

    added: DataFrame
    removed: DataFrame

    @property
    def lines(self) -> DataFrame:
        """All added and removed lines."""
        return self.added.unionByName(self.removed)

    def apply_to(self, table: Table, inserts: DataFrame, load_id: str) -> None:
        """Write ``inserts``, the added lines in the table's schema, and delete superseded lines."""
        days = collect_distinct_dates(self.removed, "transaction_date")
        table.exchange(self.removed.select(ROW_NO), inserts, load_id, days)


@dataclass(frozen=True)
class DedupLedger:
    """A narrow, append-only table of every row that has ever had the lowest ``row_no`` for its key.

    Streaming deduplication would keep the first duplicate to arrive and drop its state after the
    watermark. The ledger tracks the lowest ``row_no`` indefinitely. It is a bucketed Spark table
    sorted by key, so only the incoming batch is shuffled, not the history, and files outside the
    batch's key range are skipped.

    Attributes:
        path: The table's directory.
        key: The deduplication key columns, each mapped to its expression over the raw rows.
        remembered: The columns tracked to retract a superseded line; others are returned as null.
        to_entries: Converts raw rows to the entries to deduplicate.
        to_lines: Converts deduplicated entries to cleaned lines; it may filter some out.
    """

    path: str
    key: Mapping[str, Column]
    remembered: Sequence[str]
    to_entries: Callable[[DataFrame], DataFrame]
    to_lines: Callable[[DataFrame], DataFrame]

    def admit(self, batch: DataFrame, load_id: str) -> Changes:
        """Deduplicate a batch against the ledger, record its new entries and return the changes.

        Previously seen rows have no effect. A load ignores entries from its own earlier attempts,
        so retrying the latest ``load_id`` returns the same changes.
        """
        key_cols = list(self.key)
        ledger_cols = [ROW_NO, *self.key, *self.remembered]
        entries = self.to_entries(batch.drop("delivered_on"))
        load_id_col = lit(load_id).alias("load_id")
        table_name, num_buckets = self._in_catalog(
            entries.select(*ledger_cols, load_id_col)
        )

        batch_keys = batch.withColumns(dict(self.key)).select(key_cols)
        existing_entries = (
            filter_to_key_range(
                batch.sparkSession.table(table_name), batch_keys, key_cols[0]
            )
            .filter(col("load_id") != load_id)
            .select(*key_cols, struct(*ledger_cols).alias("_holder"))
        )
        duplicate_keys = (
            batch_keys.groupBy(*key_cols)
            .count()
            .join(existing_entries, key_cols, "left")
            .filter("count > 1 OR _holder IS NOT NULL")
            .groupBy(*key_cols)
            .agg(F.min("_holder").alias("_holder"))
        )
        if sieve.is_large(entries):
            duplicate_keys = materialize(duplicate_keys, ZSTD_WRITE_OPTIONS)
        unique_entries, candidates = sieve.split(
            entries, duplicate_keys.select(key_cols)
        )
        new_entries = materialize(
            keep_first(candidates, key_cols, [ROW_NO])
            .join(duplicate_keys, key_cols, "left")
            .filter(isnull("_holder") | (col(ROW_NO) < col("_holder")[ROW_NO]))
            .unionByName(unique_entries, allowMissingColumns=True),
            ZSTD_WRITE_OPTIONS,
        )
        ledger_rows = new_entries.select(ledger_cols).repartition(
            num_buckets, *key_cols
        )
        ledger_rows.select("*", load_id_col).write.insertInto(table_name)

        superseded = new_entries.filter(isnotnull("_holder")).select("_holder.*")
        added = new_entries.select(*map(quoted, entries.columns))
        removed = added.limit(0).unionByName(superseded, allowMissingColumns=True)
        return Changes(self.to_lines(added), self.to_lines(removed))

    def _in_catalog(self, df: DataFrame) -> tuple[str, int]:
        """Register the table and return its name and bucket count, both fixed on first use."""
        spark = df.sparkSession
        metadata_path = f"{self.path}/_table.json"
        key_sql = ", ".join(self.key)
        if not storage.exists(spark, metadata_path):
            num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
            storage.write_json(
                spark,
                metadata_path,
                [f"default.ledger_{uuid.uuid4().hex}", num_buckets],
            )
        table_name, num_buckets = storage.read_json(spark, metadata_path)
        spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {table_name} ({df.schema.toNullable().toDDL()})
            USING parquet OPTIONS (compression {literal(ZSTD_WRITE_OPTIONS["compression"])})
            CLUSTERED BY ({key_sql}) SORTED BY ({key_sql}) INTO {num_buckets} BUCKETS
            LOCATION {literal(storage.to_absolute_path(spark, self.path))}"""
        )
        spark.catalog.refreshTable(table_name)
        return table_name, num_buckets


def till_ledger(warehouse: Warehouse, table_name: str) -> DedupLedger:
    """Return a table's transaction ledger; an invalid first row still suppresses its duplicates."""
    return DedupLedger(
        f"{warehouse.root}/_ledgers/{table_name}",
        {"transaction_id": col("transaction_id")},
        remembered=("household_id", "product_id", "transaction_date"),
        to_entries=lambda raw: (
            cast_to_schema(raw, TRANSACTIONS)
            .filter(isnotnull("transaction_id"))
            .withColumn("transaction_date", parse_date("transaction_date"))
        ),
        to_lines=lambda entries: cleaning.normalize_lines(
            entries.filter(cleaning.is_usable())
        ),
    )


def order_ledger(
    warehouse: Warehouse, table_name: str, tracked_cols: Sequence[str]
) -> DedupLedger:
    """Return a table's ledger of timestamped order lines; invalid rows are dropped first."""
    return DedupLedger(
        f"{warehouse.root}/_ledgers/{table_name}",
        {name: strip(name) for name in orders.LINE_KEY},
        tracked_cols,
        to_entries=lambda raw: with_sale_time(orders.valid_order_lines(raw)),
        to_lines=lambda entries: entries,
    )
