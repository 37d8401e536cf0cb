"""Inspect the headers and quoting of CSV files before parsing them.

Spark's parser uses one header for all files, and silently reads to the end of a file after an
unclosed quote. This module detects both cases by scanning the raw lines in parallel.
"""

from __future__ import annotations

from collections import defaultdict
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    btrim,
    coalesce,
    col,
    concat,
    count_if,
    expr,
    isnull,
    lag,
    last,
    lead,
    lit,
    min_by,
    when,
)

from tillworks import storage
from tillworks.schemas import DatasetSchema

# Only a leading quote opens a quoted field, so the quote in 12" pizza is a literal character.
_QUOTED_TEXT = '(?:[^"]++|"")*+'
_ENDS_IN_OPEN_FIELD = rf'\A(?:(?:"{_QUOTED_TEXT}"|(?!"))[^,]*+,)*+"{_QUOTED_TEXT}\z'
_CLOSES_MID_FIELD = rf'\A{_QUOTED_TEXT}"[^,]'


class CsvLayout(NamedTuple):
    """A file's first line, if it is a plausible header, and whether any field is multiline."""

    header: str | None
    spans_lines: bool


def _ends_in_open_field(line: Column) -> Column:
    return line.contains('"') & line.rlike(_ENDS_IN_OPEN_FIELD)


def _add_line_positions(lines: DataFrame) -> DataFrame:
    """Add each line's ``file``, plus ``split`` and ``ordinal`` as sort keys within the file."""
    return lines.selectExpr(
        "value",
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS ordinal",
    )


def group_files_by_layout(
    lines: DataFrame, schema: DatasetSchema
) -> dict[CsvLayout, list[str]]:
    """Group non-blank files by layout. Collects one row per file to the driver."""
    line = col("value")
    is_header_candidate = col("split") == 0
    for name in schema.required_columns:
        has_column = line.contains(name)
        for alias in (
            alias for alias, canonical in schema.aliases.items() if canonical == name
        ):
            has_column |= line.contains(alias)
        is_header_candidate &= has_column
    files = (
        _add_line_positions(lines)
        .filter(btrim(line, lit(" \t\ufeff")) != "")
        .groupBy("file", when(is_header_candidate, line).alias("header"))
        .agg(
            expr("min(if(split = 0, ordinal, NULL)) AS first_seen"),
            bool_or(_ends_in_open_field(line)).alias("spans_lines"),
        )
        .groupBy("file")
        .agg(min_by("header", "first_seen"), bool_or("spans_lines"))
    )
    files_by_layout = defaultdict(list)
    for file, *layout in sorted(files.collect()):
        files_by_layout[CsvLayout(*layout)].append(storage.escape_glob(unquote(file)))
    return files_by_layout


def find_file_with_unclosed_quote(lines: DataFrame) -> str | None:
    """Return a file with a quote that is never closed or is closed by a later field's, or None.

    The parser state is whether a quoted field is open at the end of a line. Each line with quotes
    either sets that state regardless of its previous value, toggles it, or leaves it unchanged.
    The current state is therefore the last set value XOR the parity of the toggles since then.
    """
    open_if_outside = _ends_in_open_field(col("value"))
    open_if_inside = _ends_in_open_field(concat(lit('"'), "value"))
    window = Window.partitionBy("file").orderBy("split", "ordinal")
    base_state = last(col("settles_open") != col("turned"), ignorenulls=True).over(
        window
    )
    was_open = lag("open", 1, False).over(window)
    is_last = isnull(lead("open").over(window))
    return (
        _add_line_positions(lines)
        .filter(col("value").contains('"'))
        .select(
            "file",
            "split",
            "ordinal",
            when(open_if_outside == open_if_inside, open_if_outside).alias(
                "settles_open"
            ),
            (open_if_outside & ~open_if_inside).alias("turns"),
            col("value").rlike(_CLOSES_MID_FIELD).alias("closes_mid_field"),
        )
        .withColumn("turned", count_if("turns").over(window) % 2 == 1)
        .withColumn("open", coalesce(base_state, lit(False)) != col("turned"))
        .withColumn(
            "broken", (is_last & col("open")) | (was_open & col("closes_mid_field"))
        )
        .agg(F.min(when(col("broken"), col("file"))))
        .first()[0]
    )
