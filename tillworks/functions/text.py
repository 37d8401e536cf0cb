"""Null token handling, whitespace trimming and label normalization."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StringType

# Placeholders that spreadsheets and export tools write for missing values.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Unicode whitespace and the separators U+001C to U+001F; U+3000 is the highest such code point.
WHITE_SPACE = "".join(char for char in map(chr, range(0x3001)) if char.isspace())

# The Latin blocks through Extended-A, excluding U+0149, which uppercases to two characters as
# U+00DF does.
_ALL_LATIN = r"^[\x00-\u0148\u014a-\u017f]*+\z"
_LATIN_LOWER = "".join(
    c for c in map(chr, range(0x180)) if c != c.upper() and len(c.upper()) == 1
)


def quoted(name: str) -> str:
    """Quote a column name for Spark SQL; names from file headers may contain any character."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Escape and quote text as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def text_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns."""
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def null_if_missing_sql(name: str) -> str:
    """Return the SQL equivalent of ``null_if_missing``."""
    return f"CASE WHEN {quoted(name)} NOT IN {NULL_TOKENS} THEN {quoted(name)} END"


def null_if_missing(name: str) -> Column:
    """Replace ``NULL_TOKENS`` in a column with null. Matching is case-sensitive and untrimmed."""
    return expr(null_if_missing_sql(name))


def _strip_sql(name: str) -> str:
    text = quoted(name)
    last_byte = f"substr(binary({text}), -1)"
    unpadded = f"{text} >= '!' AND {text} <= '~' AND {last_byte} >= X'21' AND {last_byte} <= X'7E'"
    return f"if({unpadded}, {text}, btrim({text}, '{WHITE_SPACE}'))"


def strip(name: str) -> Column:
    """Trim leading and trailing Unicode whitespace from a string column.

    Trimming by a character set is slow, so values that start and end with visible ASCII skip it.
    """
    return expr(_strip_sql(name))


def normalize_label(name: str) -> Column:
    """Trim a label and apply full Unicode uppercasing, regardless of the JVM locale.

    The first ``upper`` call in a JVM blocks all its tasks for seconds while lookup tables are
    built. Nearly all labels use Latin script, so those use ``translate`` instead.
    """
    text = _strip_sql(name)
    latin_upper = f"translate(replace({text}, 'ß', 'SS'), '{_LATIN_LOWER}', '{_LATIN_LOWER.upper()}')"
    unicode_upper = f"CAST(upper({text} COLLATE UNICODE) AS STRING COLLATE UTF8_BINARY)"
    return expr(f"if({text} RLIKE r'{_ALL_LATIN}', {latin_upper}, {unicode_upper})")
