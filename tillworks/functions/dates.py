"""Parsing of point-of-sale date formats, and time-zone-independent date arithmetic."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import datediff, expr, trunc

from tillworks.functions.text import literal, quoted

MONTH_NAMES = (
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
)

_PADDING = r"[\p{IsWhite_Space}\x1c-\x1f]*+"
_TIME = (
    r"(?:[ T](?:[01]?\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d++)?)?(?:Z|[+-]\d\d:\d\d)?)?"
)
_YEAR = r"((?:19|20)\d\d)"
_MONTH_NAME = "(?i:" + "|".join(f"{name}|{name[:3]}" for name in MONTH_NAMES) + ")"

# Each date pattern with its year-month-day replacement. The first match wins, so a slash-separated
# date is parsed as day-first only if its first number cannot be a month.
_NUMERIC_DATE_PATTERNS = (
    (rf"(0?\d|1[0-2])/(\d\d?)/{_YEAR}", "$3-$1-$2"),
    (rf"{_YEAR}([-/])(\d\d?)\2(\d\d?)", "$1-$3-$4"),
    (rf"{_YEAR}(\d\d)(\d\d)", "$1-$2-$3"),
    (r"(\d\d?)/(\d\d?)/(\d\d)", "20$3-$1-$2"),
    (rf"(\d\d)/(\d\d?)/{_YEAR}", "$3-$2-$1"),
)
# Formats with a month name; both capture the day and then the year.
_NAMED_MONTH_PATTERNS = (
    rf"{_MONTH_NAME} (\d\d?), {_YEAR}",
    rf"(\d\d?) {_MONTH_NAME} {_YEAR}",
)

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def parse_date_sql(text: str) -> str:
    """Return the SQL equivalent of ``parse_date`` for an arbitrary SQL expression."""
    letters = f"regexp_extract({text}, '[A-Za-z]{{3}}', 0)"
    abbreviation = (
        f"translate({letters}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    )
    month = (
        f"find_in_set({abbreviation}, '{','.join(name[:3] for name in MONTH_NAMES)}')"
    )
    rewrites = {
        pattern: literal(rewrite) for pattern, rewrite in _NUMERIC_DATE_PATTERNS
    }
    rewrites |= dict.fromkeys(
        _NAMED_MONTH_PATTERNS, f"'$2-' || string({month}) || '-$1'"
    )

    # Fast path: most values are plain ISO dates, which need no rewrite.
    cases = [
        rf"WHEN {text} RLIKE r'^{_YEAR}-\d\d-\d\d{_TIME}\z' THEN substr({text}, 1, 10)"
    ]
    for pattern, rewrite in rewrites.items():
        regex = rf"r'^{_PADDING}{pattern}{_TIME}{_PADDING}\z'"
        cases.append(
            f"WHEN {text} RLIKE {regex} THEN regexp_replace({text}, {regex}, {rewrite})"
        )
    return f"try_cast(CASE {' '.join(cases)} END AS DATE)"


def parse_date(col_name: str) -> Column:
    """Parse a string column as a date, returning null for invalid values.

    Accepts 2024-03-09, 2024/03/09, 20240309, 03/09/2024, 3/9/24, "Mar 9, 2024" and "9 March 2024",
    with optional surrounding whitespace and an optional valid time. UTC offsets are ignored
    because a sale belongs to the local date on its receipt. Years are limited to 1900-2099, which
    bounds the size of any group with one row per day.
    """
    return expr(parse_date_sql(quoted(col_name)))


def parse_timestamp(date: str, text: str) -> Column:
    """Combine the ``date`` parsed from ``text`` with its time of day, defaulting to midnight."""
    time_of_day = rf"regexp_extract({text}, r'[ T](\d\d?:\d\d(?::\d\d)?)')"
    return expr(f"try_cast(string({date}) || ' ' || {time_of_day} AS TIMESTAMP_NTZ)")


def truncate_timestamp(timestamp: str, seconds: int) -> Column:
    """Truncate a TIMESTAMP_NTZ value to a multiple of ``seconds``.

    ``date_trunc`` converts through the session time zone, so it shifts timestamps that fall in
    the daylight saving time gap.
    """
    bucket = f"floor(bigint({timestamp} - {_EPOCH}) / {seconds})"
    return expr(f"timestampadd(SECOND, {bucket} * {seconds}, {_EPOCH})")


def iso_date(date: str) -> Column:
    """Format a date as yyyy-MM-dd."""
    return expr(f"string({date})")


def weekday_name(date: str) -> Column:
    """Return the full English name of a date's weekday."""
    names = "array('Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday')"
    return expr(f"get({names}, weekday({date}))")


def is_weekend(date: str) -> Column:
    """Return whether a date is a Saturday or Sunday."""
    return expr(f"weekday({date}) >= 5")


def week_start(date: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return trunc(date, "week")


def month_start(date: Column | str) -> Column:
    """Return the first day of a date's month."""
    return trunc(date, "month")


def days_between(start: Column | str, end: Column | str) -> Column:
    """Count the days from ``start`` to ``end``, as a bigint."""
    return datediff(end, start).cast("bigint")
