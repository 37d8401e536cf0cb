"""Relational warehouse tables accessed over JDBC.

Spark's JDBC writer commits each partition separately, so a lost executor can cause partial
writes or duplicate rows. Rows are therefore written to a staging table first, validated by row
count, and then moved into the target table in a single transaction.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import array, coalesce, col, lit, sha2, to_json
from pyspark.sql.types import StructType

from tillworks.errors import LoadError
from tillworks.functions.text import quoted, text_columns
from tillworks.warehouse.checks import (
    Upserted,
    validate_keys_and_count,
    reconcile_row_count,
)
from tillworks.warehouse.tables import check_name

log = logging.getLogger(__name__)

MAX_STAGING_ATTEMPTS = 3
KEY_DIGEST = "key_digest"

_Execute = Callable[[str], int]


@dataclass(frozen=True)
class Database:
    """JDBC connection settings.

    Attributes:
        url: The JDBC URL.
        properties: Connection properties such as ``user``, ``password`` and ``driver``.
        max_connections: The maximum number of tasks that may connect concurrently.
        key_length: The VARCHAR length of string key columns, since not every database can compare
            unbounded text.
        identifier_quote: The character that the database uses to quote column names.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 8
    key_length: int = 4000
    identifier_quote: str = '"'


class RelationalTable:
    """A table in a relational database. Input DataFrames are evaluated more than once.

    A table with a ``key`` gets an extra ``key_digest`` column as its primary key. Databases differ
    in whether ``=`` is sensitive to case and trailing spaces, and in the maximum length of indexed
    text. A hash of the key values compares exactly and can be indexed in all of them.
    """

    def __init__(
        self,
        spark: SparkSession,
        database: Database,
        name: str,
        key: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.database = database
        self.name = check_name(name)
        self.key = key

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        try:
            self._save(
                self._with_digest(self.spark.createDataFrame([], schema).limit(0)),
                self.name,
                "error",
            )
        except AnalysisException as error:
            if "already exists" not in str(error):
                raise
            return
        if self.key:
            with self._transaction() as execute:
                execute(
                    f"ALTER TABLE {self.name} ADD PRIMARY KEY ({self._quote(KEY_DIGEST)})"
                )

    def read(self, split_by: str | None = None) -> DataFrame:
        """Read the table, optionally partitioned by the date or numeric column ``split_by``."""
        reader = self.spark.read.format("jdbc").options(**self._options(self.name))
        if split_by is not None:
            column = self._quote(split_by)
            lower_bound, upper_bound = self._aggregate(
                f"MIN({column}) AS low, MAX({column}) AS high"
            )
            if lower_bound is not None:
                reader.options(
                    partitionColumn=split_by,
                    lowerBound=str(lower_bound),
                    upperBound=str(upper_bound),
                )
        return reader.load().drop(KEY_DIGEST)

    def totals(self, amount_column: str | None) -> tuple[int, float | None]:
        """Compute the row count and the sum of ``amount_column``, if given, in the database."""
        if amount_column is None:
            return self._aggregate("COUNT(*) AS row_count")[0], None
        row_count, total_amount = self._aggregate(
            f"COUNT(*) AS row_count, SUM({self._quote(amount_column)}) AS amount"
        )
        return row_count, total_amount or 0.0

    def overwrite(self, df: DataFrame) -> int:
        """Overwrite all rows, preserving the table definition and grants. Return the row count."""
        with self._staged(df) as (
            staging_table,
            row_count,
        ), self._transaction() as execute:
            execute(f"DELETE FROM {self.name}")
            return self._insert(execute, staging_table, df.columns, row_count)

    def append(self, df: DataFrame) -> int:
        """Append rows and return the table's row count. The database rejects duplicate keys."""
        with self._staged(df) as (
            staging_table,
            row_count,
        ), self._transaction() as execute:
            return self._insert(execute, staging_table, df.columns, row_count)

    def upsert(self, df: DataFrame, delete_others: bool = False) -> Upserted:
        """Insert rows with new keys and replace existing rows with matching keys.

        With ``delete_others``, rows whose key is not in ``df`` are deleted in the same transaction.
        """
        if not self.key:
            raise ValueError(f"{self.name} needs a key to take upserts")
        validate_keys_and_count(df, self.key)
        digest_column = self._quote(KEY_DIGEST)
        with self._staged(df) as (
            staging_table,
            row_count,
        ), self._transaction() as execute:
            execute(
                f"CREATE UNIQUE INDEX {staging_table}_key ON {staging_table} ({digest_column})"
            )
            replaced_count = execute(
                f"DELETE FROM {self.name} WHERE {digest_column} IN (SELECT {digest_column} FROM {staging_table})"
            )
            if replaced_count > row_count:
                raise LoadError(
                    f"{row_count} rows would replace {replaced_count} in {self.name}"
                )
            if delete_others:
                execute(f"DELETE FROM {self.name}")
            self._insert(execute, staging_table, df.columns, row_count)
            return Upserted(row_count - replaced_count, replaced_count)

    def _with_digest(self, df: DataFrame) -> DataFrame:
        if not self.key:
            return df
        key_values = array(*[col(quoted(name)).cast("string") for name in self.key])
        # The digest is never null; coalesce marks it non-nullable, as a primary key requires.
        return df.withColumn(
            KEY_DIGEST, coalesce(sha2(to_json(key_values), 256), lit(""))
        )

    def _aggregate(self, aggregates_sql: str) -> Row:
        query = f"(SELECT {aggregates_sql} FROM {self.name}) measured"
        return (
            self.spark.read.format("jdbc")
            .options(**self._options(query))
            .load()
            .first()
        )

    def _insert(
        self,
        execute: _Execute,
        staging_table: str,
        columns: Sequence[str],
        row_count: int,
    ) -> int:
        columns_sql = ", ".join(
            map(self._quote, [*columns, KEY_DIGEST] if self.key else columns)
        )
        expected_count = execute(f"SELECT COUNT(*) FROM {self.name}") + row_count
        execute(
            f"INSERT INTO {self.name} ({columns_sql}) SELECT {columns_sql} FROM {staging_table}"
        )
        reconcile_row_count(
            self.name, expected_count, execute(f"SELECT COUNT(*) FROM {self.name}")
        )
        return expected_count

    @contextmanager
    def _staged(self, df: DataFrame) -> Iterator[tuple[str, int]]:
        """Write ``df`` to a temporary staging table and yield its name and row count.

        The write is retried on a count mismatch, since task retries can duplicate rows.
        """
        # Repartition instead of coalesce so the connection limit does not cap upstream parallelism.
        output_df = self._with_digest(df).repartition(self.database.max_connections)
        staging_table = f"staging_{uuid.uuid4().hex[:16]}"
        input_count = df.count()
        self._save(output_df.limit(0), staging_table, "error")
        try:
            for _ in range(MAX_STAGING_ATTEMPTS):
                self._save(output_df, staging_table, "overwrite")
                with self._transaction() as execute:
                    staged_count = execute(f"SELECT COUNT(*) FROM {staging_table}")
                if staged_count == input_count:
                    break
                log.warning(
                    "%d rows were sent for %s but %d arrived",
                    input_count,
                    self.name,
                    staged_count,
                )
            reconcile_row_count(staging_table, input_count, staged_count)
            yield staging_table, input_count
        finally:
            with self._transaction() as execute:
                execute(f"DROP TABLE {staging_table}")

    @contextmanager
    def _transaction(self) -> Iterator[_Execute]:
        """Yield a function that runs SQL in one transaction, returning a scalar or update count."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.database.properties.items():
            properties.setProperty(name, str(value))
        connection = java.sql.DriverManager.getConnection(self.database.url, properties)
        connection.setAutoCommit(False)
        statement = connection.createStatement()

        def execute(sql: str) -> int:
            if not statement.execute(sql):
                return statement.getLargeUpdateCount()
            result = statement.getResultSet()
            result.next()
            return result.getLong(1)

        try:
            yield execute
            connection.commit()
        finally:
            connection.rollback()
            connection.close()

    def _save(self, df: DataFrame, table: str, mode: str) -> None:
        writer = df.write.format("jdbc").mode(mode).options(**self._options(table))
        if self.key:
            string_key_columns = [name for name in text_columns(df) if name in self.key]
            column_types = [
                f"{name} VARCHAR({self.database.key_length})"
                for name in string_key_columns
            ]
            writer.option(
                "createTableColumnTypes",
                ", ".join([*column_types, f"{KEY_DIGEST} CHAR(64)"]),
            )
        writer.save()

    def _options(self, table: str) -> dict[str, str]:
        return {
            "fetchsize": "10000",
            "batchsize": "10000",
            **self.database.properties,
            "url": self.database.url,
            "dbtable": table,
            "numPartitions": str(self.database.max_connections),
        }

    def _quote(self, name: str) -> str:
        quote_char = self.database.identifier_quote
        return quote_char + name.replace(quote_char, quote_char * 2) + quote_char
