"""Shared scratch storage for intermediate data that must survive executor loss."""

from __future__ import annotations

import functools
import re
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillworks import storage

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
# Writer options for data with ID columns, which dictionary encoding and Snappy compress poorly.
ZSTD_WRITE_OPTIONS = {"compression": "zstd"}

_scoped_paths: ContextVar[list[str]] = ContextVar("made_in_block")


def is_single_process(spark: SparkSession) -> bool:
    """Return whether the session is in local mode, with all tasks running in the driver JVM."""
    return re.fullmatch(r"local(\[.*\])?", spark.conf.get("spark.master")) is not None


@functools.cache
def _get_process_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="tillworks-", ignore_cleanup_errors=True)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder named by ``spark.checkpoint.dir``.

    A single-process session may leave it unset, and then gets a temporary folder that lasts as
    long as the process. A cluster must set it, because executors share no local disk.
    """
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if is_single_process(spark):
        return _get_process_temp_dir().name
    raise ValueError(
        f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
    )


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/tillworks/{prefix}-{uuid.uuid4().hex}"


def _write_and_read_back(
    rows: DataFrame, path: str, options: Mapping[str, str] | None
) -> DataFrame:
    rows.write.options(**(options or {})).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, options: Mapping[str, str] | None = None) -> DataFrame:
    """Write ``rows`` to the shared folder and return a DataFrame that reads them back.

    This truncates the lineage without tying data to an executor. It also gives the planner
    accurate size statistics, so a later join broadcasts the data only if it is actually small.
    ``options`` are passed to the Parquet writer.
    """
    path = new_scratch_path(rows.sparkSession, "rows")
    materialized = _write_and_read_back(rows, path, options)
    _scoped_paths.get([]).append(path)
    return materialized


@contextmanager
def temporarily(
    rows: DataFrame, options: Mapping[str, str] | None = None
) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the written files when the context exits."""
    path = new_scratch_path(rows.sparkSession, "rows")
    try:
        yield _write_and_read_back(rows, path, options)
    finally:
        _delete_folder(rows.sparkSession, path)


@contextmanager
def released_afterwards(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the folders that ``materialize`` created within this context.

    DataFrames that depend on them become unreadable, so write any results before exiting.
    """
    created_paths: list[str] = []
    token = _scoped_paths.set(created_paths)
    try:
        yield
    finally:
        _scoped_paths.reset(token)
        for folder in created_paths:
            _delete_folder(spark, folder)


def _delete_folder(spark: SparkSession, scratch_path: str) -> None:
    filesystem, hadoop_path = storage.get_filesystem_and_path(spark, scratch_path)
    filesystem.delete(hadoop_path, True)
