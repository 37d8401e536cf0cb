"""Persist models and indexes across sessions as Parquet tables plus a small JSON metadata file."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillworks import storage
from tillworks.llm.inputs import WIDE_ROW_WRITE_OPTIONS

_METADATA_FILE = "model.json"


def write(
    spark: SparkSession,
    path: str,
    kind: str,
    metadata: Mapping[str, Any],
    tables: Mapping[str, DataFrame] | None = None,
) -> None:
    """Write to a new directory without overwriting. Metadata is written last as a commit marker."""
    if storage.exists(spark, f"{path}/{_METADATA_FILE}"):
        raise FileExistsError(path)
    for name, df in (tables or {}).items():
        df.write.options(**WIDE_ROW_WRITE_OPTIONS).parquet(f"{path}/{name}")
    storage.write_json(spark, f"{path}/{_METADATA_FILE}", {"kind": kind, **metadata})


def read_metadata(spark: SparkSession, path: str, kind: str) -> dict[str, Any]:
    """Read saved metadata, raising if the write is incomplete or ``kind`` does not match."""
    if not storage.exists(spark, f"{path}/{_METADATA_FILE}"):
        raise FileNotFoundError(f"{path} holds no finished {kind}")
    metadata = storage.read_json(spark, f"{path}/{_METADATA_FILE}")
    if (actual_kind := metadata.pop("kind", None)) != kind:
        raise ValueError(f"{path} holds no {kind}; its kind is {actual_kind!r}")
    return metadata


def table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a Parquet table saved by ``write``."""
    return spark.read.parquet(f"{path}/{name}")
