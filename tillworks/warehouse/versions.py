"""Atomic table publishing: a version manifest lists data folders, exposed by a catalog view."""

from __future__ import annotations

import bisect
from typing import TypedDict

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tillworks import storage
from tillworks.errors import LoadError
from tillworks.functions.text import quoted


class TablePart(TypedDict):
    """A Parquet folder, relative to the table path, and its month or day partition."""

    folder: str
    period: str
    rows: int


class TableVersion(TypedDict):
    """A table snapshot after a load.

    ``divided_by`` is the partition spec: a date column and a granularity (month or day).
    """

    number: int
    load_id: str | None
    schema: dict
    divided_by: list[str] | None
    parts: list[TablePart]


def latest(spark: SparkSession, table_path: str) -> TableVersion | None:
    """Return the table's latest version, or ``None`` if it has no versions.

    Version numbers are contiguous, so no directory listing is needed.
    """

    def is_version_missing(version_number: int) -> bool:
        return not storage.exists(spark, _get_version_path(table_path, version_number))

    upper_bound = 1
    while not is_version_missing(upper_bound):
        upper_bound *= 2
    number = bisect.bisect(
        range(1, upper_bound), False, upper_bound // 2, key=is_version_missing
    )
    return (
        storage.read_json(spark, _get_version_path(table_path, number))
        if number
        else None
    )


def commit_version(spark: SparkSession, table_path: str, version: TableVersion) -> None:
    """Write a version manifest idempotently.

    Raise ``LoadError`` if a different version was already committed with the same number.
    """
    path = _get_version_path(table_path, version["number"])
    if not storage.exists(spark, path):
        storage.write_json(spark, path, version)
    elif storage.read_json(spark, path) != version:
        raise LoadError(
            f"{table_path} was changed by another load after this one was staged"
        )


def register_view(
    spark: SparkSession, table_path: str, version: TableVersion, view: str
) -> None:
    """Create or update a catalog view over a version's files so any session can query it."""
    schema = StructType.fromJson(version["schema"])
    if version["parts"]:
        folders = ",".join(part["folder"] for part in version["parts"])
        glob = f"{storage.escape_glob(storage.to_absolute_path(spark, table_path))}/{{{folders}}}"
        query = (
            f"SELECT {', '.join(map(quoted, schema.names))} FROM parquet.{quoted(glob)}"
        )
    else:
        nulls = [
            f"CAST(NULL AS {f.dataType.simpleString()}) AS {quoted(f.name)}"
            for f in schema
        ]
        query = f"SELECT {', '.join(nulls)} LIMIT 0"
    spark.sql(
        f"{'ALTER' if spark.catalog.tableExists(view) else 'CREATE'} VIEW {view} AS {query}"
    )


def _get_version_path(table_path: str, version_number: int) -> str:
    return f"{table_path}/_versions/{version_number:08d}.json"
