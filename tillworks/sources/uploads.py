"""Parse uploaded CSV files stored one per row, with the file contents in ``csv_text``.

Spark's CSV reader expects one header for all files. Each upload has its own header and must be
validated independently, so parsing uses column expressions, which also work on streams.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from tillworks.functions.text import literal, null_if_missing, quoted
from tillworks.schemas import TRANSACTIONS

TRANSACTION_COLUMNS = (*TRANSACTIONS.required_columns, "till_note")
RECORDS_PER_CHUNK = 2000

# Possessive quantifiers keep both patterns linear-time and avoid stack overflows on long input.
_RECORD = r'(?:\A\ufeff)?+((?:[^"\r\n]++|"[^"]*+"?+)++)'
_FIELD = r',("(?:[^"]++|"")*+"(?=,|\z)|[^,]*+)'
_UNQUOTED = """if(field LIKE '"%"', replace(substr(field, 2, len(field) - 2), '""', '"'), field)"""


def split_fields(column: str) -> Column:
    """Split the CSV record in ``column`` into an array of unquoted fields."""
    fields = f"transform(regexp_extract_all(',' || {column}, r'{_FIELD}'), field -> {_UNQUOTED})"
    return expr(f"""if(contains({column}, '"'), {fields}, split({column}, ','))""")


def with_header(uploads: DataFrame) -> DataFrame:
    """Add a ``header`` array of column names; null if the file is missing or has no records."""
    first_record = expr(f"nullif(regexp_extract(csv_text, r'{_RECORD}'), '')")
    return uploads.withColumn("header", first_record).withColumn(
        "header", split_fields("header")
    )


def _split_into_chunks(
    uploads: DataFrame, columns: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Split files into record chunks, using one shuffle to deduplicate and distribute them.

    Each chunk includes ``width``, the header's column count, and ``places``, the header index of
    each of ``columns`` (-1 if missing).
    """
    indices = [f"int(array_position(header, {literal(name)})) - 1" for name in columns]
    offsets = f"sequence(2, greatest(size(records), 2), {RECORDS_PER_CHUNK})"
    chunks = (
        f"transform({offsets}, start -> slice(records, start, {RECORDS_PER_CHUNK}))"
    )
    return (
        with_header(uploads.filter("csv_text IS NOT NULL"))
        .selectExpr(
            "file_id",
            *keep,
            "size(header) AS width",
            f"array({', '.join(indices)}) AS places",
            f"regexp_extract_all(csv_text, r'{_RECORD}') AS records",
        )
        .selectExpr("* EXCEPT (records)", f"posexplode({chunks}) AS (chunk_no, chunk)")
        .dropDuplicates(["file_id", "chunk_no"])
    )


def scan_uploads(
    uploads: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Extract ``columns`` as strings, by header name, from every record of each distinct file.

    Returns ``file_id``, the pass-through columns in ``keep``, a 1-based ``record_no``, the
    requested columns, and ``surplus``, which flags records with more fields than the header. Null
    tokens, columns missing from the header and fields missing from short records become null.
    """
    column_exprs = [
        f"get(fields, places[{i}]) AS {quoted(name)}" for i, name in enumerate(columns)
    ]
    return (
        _split_into_chunks(uploads, columns, keep)
        .selectExpr("*", "posexplode(chunk) AS (place_in_chunk, record)")
        .withColumn("fields", split_fields("record"))
        .selectExpr(
            "file_id",
            *keep,
            f"bigint(chunk_no) * {RECORDS_PER_CHUNK} + place_in_chunk + 1 AS record_no",
            *column_exprs,
            "size(fields) > width AS surplus",
        )
        .withColumns({name: null_if_missing(name) for name in columns})
    )


def filter_transaction_uploads(uploads: DataFrame) -> DataFrame:
    """Filter uploads to the transactions dataset."""
    return uploads.filter(col("dataset") == TRANSACTIONS.name)


def scan_transactions(uploads: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Read the records of all transaction uploads, without validation or cleaning."""
    return scan_uploads(filter_transaction_uploads(uploads), TRANSACTION_COLUMNS, keep)
