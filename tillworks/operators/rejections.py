"""The raw rows that cleaning drops, kept whole and with the reason, for repair and audit.

Only keys and row numbers are shuffled to find the copies. The repeated keys are then stored, so
that the join back to the rows is planned by their true size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    when,
)

from tillworks.functions.dates import parse_date
from tillworks.functions.text import null_if_missing, quoted, strip
from tillworks.operators.cleaning import ROW_NO, TILL_IDS
from tillworks.operators.frames import with_column_no_pushdown
from tillworks.operators.orders import LINE_IDS, LINE_KEY
from tillworks.scratch import materialize


def _with_defect(raw: DataFrame, ids: Sequence[str], time: str) -> DataFrame:
    """Add ``_defect``: ``null_<id>`` for the first missing id, else ``bad_date``, else null."""
    defects = [when(isnull(null_if_missing(name)), f"null_{name}") for name in ids]
    undated = when(isnull(parse_date(time)), "bad_date")
    return with_column_no_pushdown(raw, "_defect", coalesce(*defects, undated))


def _first_row_per_duplicate_key(competing: DataFrame) -> DataFrame:
    """List each ``_key`` that several rows share, with the ``first_row_no`` among them."""
    return materialize(
        competing.groupBy("_key")
        .agg(F.min(ROW_NO).alias("first_row_no"), count("*").alias("_copies"))
        .filter("_copies > 1")
    )


def rejected_transactions(raw_lines: DataFrame) -> DataFrame:
    """Return the raw till rows that cleaning drops, unchanged, with the first ``reason``.

    A duplicate also gets ``first_row_no``, the copy that beat it, and is ``recoverable`` if it is
    usable while that copy was not.
    """
    keyed = raw_lines.withColumn("_key", null_if_missing("transaction_id"))
    beaten = col(ROW_NO) > col("first_row_no")
    rejected = materialize(
        _with_defect(keyed, TILL_IDS, "transaction_date")
        .join(
            _first_row_per_duplicate_key(keyed.filter(isnotnull("_key"))),
            "_key",
            "left",
        )
        .withColumns(
            {
                "reason": when(beaten, "duplicate").otherwise(col("_defect")),
                "first_row_no": when(beaten, col("first_row_no")),
            }
        )
        .filter(isnotnull("reason"))
    )
    lost_firsts = rejected.filter("_copies > 1 AND first_row_no IS NULL").select(
        "_key", lit(True).alias("_first_lost")
    )
    return rejected.join(lost_firsts, "_key", "left").select(
        *map(quoted, raw_lines.columns),
        "reason",
        "first_row_no",
        (isnull("_defect") & isnotnull("_first_lost")).alias("recoverable"),
    )


def rejected_order_lines(raw_lines: DataFrame) -> DataFrame:
    """Return the raw order lines that the fact table lacks, unchanged, with the ``reason``.

    Only valid rows compete for a key here, so a duplicate's ``first_row_no`` is always in the
    fact table.
    """
    keyed = raw_lines.withColumn("_key", array(*map(strip, LINE_KEY)))
    judged = _with_defect(keyed, LINE_IDS, "order_timestamp")
    valid = isnull("_defect")
    return (
        judged.join(_first_row_per_duplicate_key(judged.filter(valid)), "_key", "left")
        .filter(~valid | (col(ROW_NO) > col("first_row_no")))
        .select(
            *map(quoted, raw_lines.columns),
            coalesce("_defect", lit("duplicate")).alias("reason"),
            when(valid, col("first_row_no")).alias("first_row_no"),
        )
    )
