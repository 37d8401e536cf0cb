"""Spark helpers shared by the operators: text cleaning, folds, sampling and configuration."""

from __future__ import annotations

import os
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, make_valid_utf8, pmod

# Parquet options for multi-megabyte rows: check the size after every row and keep row groups
# small, because a reader decodes a whole row group of such rows at once.
WIDE_ROW_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(4 << 20),
    "parquet.page.size.row.check.min": "1",
}

STALL_SECONDS = 60

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_IDLE_TIMEOUT = "spark.sql.execution.pyspark.udf.idleTimeoutSeconds"
_WORKER_IDLE_TIMEOUT = "spark.python.worker.idleTimeoutSeconds"
_KILL_ON_IDLE_TIMEOUT = "spark.sql.execution.pyspark.udf.killOnIdleTimeout"


def sanitize_text(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit(""))).alias(column)


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold`` (CRC-32 of its string form); false if null."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def hash_sample(rows: DataFrame, hash_col: Column, size: int, total: int) -> DataFrame:
    """Sample up to ``size`` of ``total`` rows, selected and ordered by ``hash_col``.

    A pre-filter keeps about twice ``size`` rows, limiting how many reach a single partition.
    """
    return (
        rows.filter(pmod(hash_col, lit(max(total, 1))) < 2 * size + 32)
        .orderBy(hash_col)
        .limit(size)
    )


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


def prefer_small_batches(spark: SparkSession) -> None:
    """Cap Arrow batches at a few megabytes, unless the session already sets a limit.

    Spark's default of 10,000 rows is tens of megabytes, and every task holds several copies.
    """
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, "6m")


def limit_resource_usage(spark: SparkSession) -> AbstractContextManager[None]:
    """Halve the default Arrow batch size and clean up shuffle files after each action.

    Intended for steps that materialize their results, so the shuffle files are never read again.
    """
    return _override_conf(spark, {_SHUFFLE_CLEANUP: "true", _BATCH_BYTES: "32m"})


def retry_stalled_tasks(spark: SparkSession) -> AbstractContextManager[None]:
    """Fail a task whose Python worker is idle for ``STALL_SECONDS``, so that Spark retries it.

    By default Spark waits indefinitely. Intended for steps that produce output within seconds, so
    not for user-supplied functions. An idle timeout already set on the session is preserved.
    """
    if any(spark.conf.get(key, None) for key in (_IDLE_TIMEOUT, _WORKER_IDLE_TIMEOUT)):
        return _override_conf(spark, {})
    return _override_conf(
        spark, {_IDLE_TIMEOUT: f"{STALL_SECONDS}s", _KILL_ON_IDLE_TIMEOUT: "true"}
    )


@contextmanager
def _override_conf(spark: SparkSession, wanted: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in wanted}
    try:
        for key, value in wanted.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
