"""Named Parquet tables, loaded with the write-audit-publish pattern.

Spark's overwrite mode deletes a table before writing the new data, and cannot read from the table
it overwrites. Instead, each load writes a new directory, validates its row count, and only then
publishes it (see ``versions``). A load that fails before publishing leaves the table unchanged.
Each table supports one writer at a time.
"""

from __future__ import annotations

import logging
import operator
import posixpath
import re
import uuid
from collections import Counter, defaultdict
from collections.abc import Collection, Iterable, Mapping, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, expr
from pyspark.sql.types import StructType

from tillworks import storage
from tillworks.errors import TableNotFoundError, SchemaError
from tillworks.functions.text import literal, quoted
from tillworks.operators import sieve
from tillworks.operators.frames import empty_dataframe, filter_to_key_range
from tillworks.parallel import run_concurrently
from tillworks.scratch import ZSTD_WRITE_OPTIONS
from tillworks.session import limit_task_sizes
from tillworks.warehouse import versions
from tillworks.warehouse.checks import (
    Upserted,
    validate_keys_and_count,
    count_while_writing,
    reconcile_row_count,
)
from tillworks.warehouse.versions import TablePart, TableVersion

log = logging.getLogger(__name__)

# A partition that accumulates this many load directories is compacted into one.
MAX_FOLDERS = 100

_IDENTIFIER_PATTERN = re.compile(r"[A-Za-z][A-Za-z0-9_]*")
_PARTITION_COLUMN = "stored_period"
_UNDATED_PARTITION = "undated"


class TableInfo(NamedTuple):
    """Summary of a stored table, used for monitoring."""

    table: str
    row_count: int
    columns: list[str]


def check_name(name: str) -> str:
    """Validate that ``name`` is safe to use in paths and SQL, and return it."""
    if not _IDENTIFIER_PATTERN.fullmatch(name):
        raise ValueError(f"not a valid table name: {name!r}")
    return name


def collect_distinct_dates(rows: DataFrame, day: str) -> list[date]:
    """Collect the distinct dates in column ``day``. Low cardinality keeps the result small."""
    return rows.agg(collect_set(col(day).cast("date"))).first()[0]


def _build_partition_expr(version: TableVersion) -> Column:
    date_column, granularity = version["divided_by"] or ("", None)
    period_start_sql = {
        "month": f"trunc({quoted(date_column)}, 'month')",
        "day": f"date({quoted(date_column)})",
        None: "NULL",
    }
    return expr(
        f"coalesce(string({period_start_sql[granularity]}), '{_UNDATED_PARTITION}')"
    )


def _sum_row_counts(parts: Iterable[TablePart]) -> int:
    return sum(part["rows"] for part in parts)


def _prefilter_by_keys(
    existing_df: DataFrame, row_count: int, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split existing rows into definite non-matches and candidate matches for ``keys``.

    If the input is small or there are many keys, all rows are returned as candidates.
    """
    if sieve.is_large(existing_df) and 2 * keys.count() <= row_count:
        return sieve.split(existing_df, keys)
    return existing_df.limit(0), existing_df


def _partition_by_period(
    rows: DataFrame, unchanged_df: DataFrame | None, version: TableVersion
) -> DataFrame:
    """Add the partition column, rebalancing where needed to avoid writing many small files.

    Rebalancing merges small partitions and splits large ones. It is skipped for ``unchanged_df``,
    whose source files each hold a single partition, and for large monthly-partitioned loads, where
    each task writes to only a few partitions.
    """
    partitioned_df = rows.withColumn(_PARTITION_COLUMN, _build_partition_expr(version))
    if version["divided_by"][1] == "day" or not sieve.is_large(rows):
        partitioned_df = partitioned_df.hint("rebalance", _PARTITION_COLUMN)
    return (
        partitioned_df
        if unchanged_df is None
        else partitioned_df.union(
            unchanged_df.withColumn(_PARTITION_COLUMN, _build_partition_expr(version))
        )
    )


class Warehouse:
    """A collection of tables under one root directory.

    If ``database`` is set, each load also registers a ``<database>.<table>`` view in the Spark
    catalog, so any session sharing the catalog can query the table's current rows with SQL.
    """

    def __init__(
        self, spark: SparkSession, root: str, database: str | None = None
    ) -> None:
        self.spark = spark
        self.root = root
        self.database = database and check_name(database)
        self.own_folders: dict[str, set[str]] = defaultdict(set)
        limit_task_sizes(spark)

    def table(
        self, name: str, by_month: str | None = None, by_day: str | None = None
    ) -> Table:
        """Return a handle to a table, which need not exist yet.

        ``by_month`` or ``by_day`` names the date column to partition by when the table is created
        or replaced, so that reads and writes touch only the relevant partitions.
        """
        monthly_spec = [by_month, "month"] if by_month else None
        return Table(self, name, [by_day, "day"] if by_day else monthly_spec)

    def table_names(self) -> list[str]:
        """List the tables that have been published."""
        names = filter(
            _IDENTIFIER_PATTERN.fullmatch, storage.list_folder(self.spark, self.root)
        )
        return [name for name in names if self.table(name).exists()]

    def register_views(self) -> None:
        """Register each table's current snapshot as a temporary view in this session."""
        for name in self.table_names():
            self.table(name).read().createOrReplaceTempView(name)

    def release_superseded(self) -> None:
        """Delete directories written through this instance that no current version references.

        This invalidates DataFrames over earlier versions and any staged but unpublished loads.
        """
        for name, written_paths in self.own_folders.items():
            table = self.table(name)
            active_paths = table.folders() if table.exists() else []
            for path in written_paths.difference(
                active_paths, map(posixpath.dirname, active_paths)
            ):
                filesystem, hadoop_path = storage.get_filesystem_and_path(
                    self.spark, path
                )
                filesystem.delete(hadoop_path, True)
                written_paths.remove(path)


class Table:
    """A warehouse table. Any write creates the table if it does not exist.

    A write is skipped if its optional ``load_id`` matches that of the table's latest load, which
    makes replaying a stream's last micro-batch idempotent. Methods that accept ``days`` touch only
    the monthly or daily partitions containing those dates.
    """

    def __init__(
        self, warehouse: Warehouse, name: str, divided_by: list[str] | None
    ) -> None:
        self.spark = warehouse.spark
        self.name = check_name(name)
        self.path = f"{warehouse.root}/{name}"
        self.warehouse = warehouse
        self._divided_by = divided_by

    def exists(self) -> bool:
        """Return whether any version has been published."""
        return versions.latest(self.spark, self.path) is not None

    def has_taken(self, load_id: str | None) -> bool:
        """Return whether the table's latest version was written with ``load_id``."""
        current_version = (
            None if load_id is None else versions.latest(self.spark, self.path)
        )
        return current_version is not None and current_version["load_id"] == load_id

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the current version of the table."""
        version = self._current()
        return self._scan(version, self._parts_on(version, days))

    def read_version(self, version: TableVersion) -> DataFrame:
        """Read a specific version, which may be staged but not yet published."""
        return self._scan(version, version["parts"])

    def describe(self) -> TableInfo:
        """Return the table's name, row count and columns."""
        df = self.read()
        return TableInfo(self.name, df.count(), df.columns)

    def folders(self) -> list[str]:
        """List the current version's data directories. A retention policy may expire all others."""
        return self._paths(self._current()["parts"])

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self.publish(self._blank(1, schema))

    def stage(self, rows: DataFrame, load_id: str | None = None) -> TableVersion:
        """Write and audit a full replacement of the table without publishing it."""
        version = self._blank(self._base(rows)["number"] + 1, rows.schema)
        return version | {"load_id": load_id, "parts": self._write(rows, version)}

    def publish(self, version: TableVersion) -> int:
        """Commit a staged version and return its row count. Idempotent."""
        versions.commit_version(self.spark, self.path, version)
        if database := self.warehouse.database:
            database_location = literal(
                storage.to_absolute_path(self.spark, f"{self.warehouse.root}/_catalog")
            )
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {database_location}"
            )
            versions.register_view(
                self.spark, self.path, self._current(), f"{database}.{self.name}"
            )
        row_count = _sum_row_counts(version["parts"])
        log.info("%s now holds %d rows", self.name, row_count)
        return row_count

    def replace(self, rows: DataFrame, load_id: str | None = None) -> int:
        """Replace the table's rows and schema, and return its row count."""
        return self.publish(
            self._current() if self.has_taken(load_id) else self.stage(rows, load_id)
        )

    def append(self, rows: DataFrame, load_id: str | None = None) -> int:
        """Append rows and return the table's row count."""
        if self.has_taken(load_id):
            return self.publish(self._current())
        return self.publish(
            self._stage_exchange(self._base(rows), {}, None, rows, load_id)
        )

    def replace_periods(
        self, days: Collection[date], rows: DataFrame, load_id: str | None = None
    ) -> int:
        """Overwrite the partitions for ``days`` with ``rows`` and return the table's row count."""
        version = self._base(rows)
        if not self.has_taken(load_id):
            version = self._stage_change(
                version, self._parts_on(version, days), rows, load_id
            )
        return self.publish(version)

    def exchange(
        self,
        delete_keys_df: DataFrame,
        inserts_df: DataFrame,
        load_id: str | None = None,
        days: Collection[date] | None = None,
    ) -> int:
        """Delete rows matching ``delete_keys_df`` and insert ``inserts_df`` in a single commit.

        Rows are matched on all columns of ``delete_keys_df``, which is evaluated several times.
        Deletes rewrite only the partitions with matching rows. Pass the ``days`` on which matches
        can occur to prune all other partitions from the scan. Returns the table's row count.
        """
        version = self._base(inserts_df)
        if not self.has_taken(load_id):
            version = self._stage_exchange(
                version,
                self._matches(version, delete_keys_df, days),
                delete_keys_df,
                inserts_df,
                load_id,
            )
        return self.publish(version)

    def upsert(
        self,
        rows: DataFrame,
        key: Sequence[str],
        replaced_dates_df: DataFrame | None = None,
    ) -> Upserted:
        """Insert rows with new keys and replace existing rows with matching keys.

        Batches with null or duplicate keys are rejected. ``rows`` is evaluated several times, so
        materialize it first if it is expensive. If the rows to be replaced are already known, pass
        their dates (one per row) as ``replaced_dates_df`` to avoid a second lookup.
        """
        keys_df = rows.select(*key)
        base_version = self._base(rows)

        def count_matches_by_partition() -> dict[str, int]:
            if replaced_dates_df is not None:
                return dict(
                    replaced_dates_df.groupBy(_build_partition_expr(base_version))
                    .count()
                    .collect()
                )
            can_prune = (
                base_version["parts"]
                and base_version["divided_by"]
                and base_version["divided_by"][0] in key
            )
            days = (
                collect_distinct_dates(keys_df, base_version["divided_by"][0])
                if can_prune
                else None
            )
            return self._matches(base_version, keys_df, days)

        tasks = [lambda: validate_keys_and_count(rows, key), count_matches_by_partition]
        batch_size, delete_counts = run_concurrently(self.spark, operator.call, tasks)
        version = self._stage_exchange(base_version, delete_counts, keys_df, rows)

        replaced_count = sum(delete_counts.values())
        expected_count = (
            _sum_row_counts(base_version["parts"]) - replaced_count + batch_size
        )
        reconcile_row_count(
            self.name, expected_count, _sum_row_counts(version["parts"])
        )
        self.publish(version)
        return Upserted(batch_size - replaced_count, replaced_count)

    def _matches(
        self, base_version: TableVersion, keys: DataFrame, days: Collection[date] | None
    ) -> dict[str, int]:
        """Count the existing rows that match ``keys`` in each partition."""
        parts_to_scan = self._parts_on(base_version, days)
        if not parts_to_scan:
            return {}
        existing_df = self._scan(base_version, parts_to_scan)
        if days is None and base_version["divided_by"]:
            existing_df = filter_to_key_range(existing_df, keys, keys.columns[0])
        _, candidates_df = _prefilter_by_keys(
            existing_df, _sum_row_counts(parts_to_scan), keys
        )
        matched_df = candidates_df.join(keys, keys.columns, "left_semi")
        return dict(
            matched_df.groupBy(_build_partition_expr(base_version)).count().collect()
        )

    def _stage_exchange(
        self,
        base_version: TableVersion,
        delete_counts: Mapping[str, int],
        delete_keys_df: DataFrame | None,
        inserts_df: DataFrame,
        load_id: str | None = None,
    ) -> TableVersion:
        """Stage deletes and inserts, compacting partitions that have reached ``MAX_FOLDERS``.

        ``delete_counts`` is the number of rows matching ``delete_keys_df`` in each partition.
        """
        folder_counts, row_counts = Counter(), Counter()
        for part in base_version["parts"]:
            folder_counts[part["period"]] += 1
            row_counts[part["period"]] += part["rows"]
        remaining_counts = row_counts - Counter(delete_counts)
        affected_partitions = {
            *delete_counts,
            *(
                partition
                for partition in folder_counts
                if folder_counts[partition] >= MAX_FOLDERS
            ),
        }
        replaced_parts = [
            part
            for part in base_version["parts"]
            if part["period"] in affected_partitions
        ]
        output_df = self._in_table_shape(inserts_df, base_version)
        unchanged_df = None
        if parts_to_scan := [
            part for part in replaced_parts if remaining_counts[part["period"]]
        ]:
            retained_df = self._scan(base_version, parts_to_scan)
            if delete_counts:
                unchanged_df, candidates_df = _prefilter_by_keys(
                    retained_df, _sum_row_counts(parts_to_scan), delete_keys_df
                )
                retained_df = candidates_df.join(
                    delete_keys_df, delete_keys_df.columns, "anti"
                )
            output_df = output_df.unionByName(retained_df)
        return self._stage_change(
            base_version, replaced_parts, output_df, load_id, unchanged_df
        )

    def _stage_change(
        self,
        base_version: TableVersion,
        replaced_parts: list[TablePart],
        rows: DataFrame,
        load_id: str | None,
        unchanged_df: DataFrame | None = None,
    ) -> TableVersion:
        """Stage the version after ``base_version``, replacing ``replaced_parts`` with ``rows``.

        ``unchanged_df`` holds rows from those parts that are copied over without rebalancing.
        """
        version = base_version | {
            "number": base_version["number"] + 1,
            "load_id": load_id,
        }
        replaced_folders = {part["folder"] for part in replaced_parts}
        retained_parts = [
            part
            for part in base_version["parts"]
            if part["folder"] not in replaced_folders
        ]
        new_parts = self._write(
            self._in_table_shape(rows, base_version), version, unchanged_df
        )
        return version | {"parts": retained_parts + new_parts}

    def _in_table_shape(self, rows: DataFrame, version: TableVersion) -> DataFrame:
        schema = StructType.fromJson(version["schema"])
        expected_dtypes = {
            field.name: field.dataType.simpleString() for field in schema
        }
        if dict(rows.dtypes) != expected_dtypes:
            raise SchemaError(
                f"{self.name} has columns {expected_dtypes}, not {dict(rows.dtypes)}"
            )
        return rows.selectExpr(*map(quoted, expected_dtypes))

    def _write(
        self,
        rows: DataFrame,
        version: TableVersion,
        unchanged_df: DataFrame | None = None,
    ) -> list[TablePart]:
        """Write to a new directory, then read it back and reconcile the row count with the input."""
        folder = f"load-{version['number']:08d}-{uuid.uuid4().hex[:8]}"
        path = f"{self.path}/{folder}"
        if version["divided_by"] is None:
            rows = rows if unchanged_df is None else rows.union(unchanged_df)
            input_count = count_while_writing(
                rows, lambda df: df.write.options(**ZSTD_WRITE_OPTIONS).parquet(path)
            )
            written_count = self.spark.read.schema(rows.schema).parquet(path).count()
            parts = [
                TablePart(folder=folder, period=_UNDATED_PARTITION, rows=written_count)
            ]
        else:
            partitioned_df = _partition_by_period(rows, unchanged_df, version)
            input_count = count_while_writing(
                partitioned_df,
                lambda df: df.write.options(**ZSTD_WRITE_OPTIONS)
                .partitionBy(_PARTITION_COLUMN)
                .parquet(path),
            )
            counts_df = (
                self.spark.read.schema(partitioned_df.schema)
                .parquet(path)
                .groupBy(_PARTITION_COLUMN)
                .count()
            )
            parts = [
                TablePart(
                    folder=f"{folder}/{_PARTITION_COLUMN}={partition}",
                    period=partition,
                    rows=written_count,
                )
                for partition, written_count in sorted(counts_df.collect())
            ]
        self.warehouse.own_folders[self.name].update([path], self._paths(parts))
        reconcile_row_count(self.name, input_count, _sum_row_counts(parts))
        return [part for part in parts if part["rows"]]

    def _paths(self, parts: list[TablePart]) -> list[str]:
        return [f"{self.path}/{part['folder']}" for part in parts]

    def _scan(self, version: TableVersion, parts: list[TablePart]) -> DataFrame:
        schema = StructType.fromJson(version["schema"])
        if not parts:
            return empty_dataframe(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*self._paths(parts))

    def _parts_on(
        self, version: TableVersion, days: Collection[date] | None
    ) -> list[TablePart]:
        if days is None:
            return version["parts"]
        if version["divided_by"] is None:
            raise ValueError(f"{self.name} is not divided by date")
        is_monthly = version["divided_by"][1] == "month"
        partitions = {
            (day.replace(day=1) if is_monthly else day).isoformat() for day in days
        }
        return [part for part in version["parts"] if part["period"] in partitions]

    def _blank(self, number: int, schema: StructType) -> TableVersion:
        return TableVersion(
            number=number,
            load_id=None,
            schema=schema.jsonValue(),
            divided_by=self._divided_by,
            parts=[],
        )

    def _base(self, rows: DataFrame) -> TableVersion:
        """Return the latest version, or an empty one with the schema of ``rows`` if none exists."""
        return versions.latest(self.spark, self.path) or self._blank(0, rows.schema)

    def _current(self) -> TableVersion:
        version = versions.latest(self.spark, self.path)
        if version is None:
            raise TableNotFoundError(f"no table at {self.path}")
        return version
