"""Utilities for folders and small metadata files on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession


def get_filesystem_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def to_absolute_path(spark: SparkSession, path: str) -> str:
    """Return a fully qualified path that does not depend on the working directory."""
    filesystem, hadoop_path = get_filesystem_and_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def escape_glob(path: str) -> str:
    """Escape characters that Spark's readers would interpret as glob syntax."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    filesystem, hadoop_path = get_filesystem_and_path(spark, path)
    return filesystem.exists(hadoop_path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or ``[]`` if it does not exist."""
    filesystem, hadoop_path = get_filesystem_and_path(spark, folder)
    if not filesystem.exists(hadoop_path):
        return []
    return sorted(
        entry.getPath().getName() for entry in filesystem.listStatus(hadoop_path)
    )


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a file written by ``write_json``."""
    filesystem, hadoop_path = get_filesystem_and_path(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Atomically write ``value`` to a new JSON file. Never overwrites an existing file."""
    with appearing_whole(spark, path) as staging_path:
        filesystem, hadoop_path = get_filesystem_and_path(spark, staging_path)
        stream = filesystem.create(hadoop_path, False)
        try:
            stream.write(json.dumps(value).encode())
        finally:
            stream.close()


@contextmanager
def appearing_whole(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden staging path and rename it to ``path`` if the block succeeds.

    Raises ``FileExistsError`` instead of overwriting an existing path.
    """
    filesystem, hadoop_path = get_filesystem_and_path(spark, path)
    staging_path = f"{hadoop_path.getParent().toString()}/.draft-{uuid.uuid4().hex}"
    yield staging_path
    if filesystem.exists(hadoop_path) or not filesystem.rename(
        get_filesystem_and_path(spark, staging_path)[1], hadoop_path
    ):
        raise FileExistsError(path)
