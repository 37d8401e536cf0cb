"""Tests for column expressions, using explicit cases and Python's behaviour as references."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date, datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import expr, struct

from tests.support import make_df
from tillworks.functions import aggregates, dates, numbers, text

few_examples = settings(max_examples=4, deadline=None, database=None, derandomize=True)


def evaluate(
    spark: SparkSession, expression: Column, values: Sequence, data_type: str = "string"
) -> list:
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return [result for (result,) in df.select(expression).collect()]


def assert_maps(
    spark: SparkSession, build_sql: Callable[[str], str], cases: dict
) -> None:
    assert (
        dict(zip(cases, evaluate(spark, expr(build_sql("value")), list(cases))))
        == cases
    )


def test_parse_date_accepts_all_supported_formats(spark):
    date_strings = [
        "2024-03-09",
        "2024-3-9",
        "2024/03/09",
        "20240309",
        "03/09/2024",
        "3/9/24",
        "Mar 9, 2024",
        "MARCH 09, 2024",
        "9 mar 2024",
        "\u3000 2024-03-09\x1f",
        "2024-03-09 0:00",
        "3/9/2024 23:59:59.999999999",
        "2024-03-09T23:30:00-11:00",
        "9 March 2024T00:10Z",
    ]
    assert_maps(
        spark, dates.parse_date_sql, dict.fromkeys(date_strings, date(2024, 3, 9))
    )


def test_parse_date_uses_day_first_only_as_fallback(spark):
    cases = {
        "01/02/2024": date(2024, 1, 2),
        "13/02/2024": date(2024, 2, 13),
        "13/02/24": None,
    }
    assert_maps(spark, dates.parse_date_sql, cases)


def test_parse_date_returns_null_for_invalid_input(spark):
    invalid = [
        None,
        "",
        "2023-02-29",
        "2024-00-10",
        "31/04/2024",
        "2024",
        "2024-03",
        "2024-03/09",
    ]
    invalid += [
        "202439",
        "Sept 9, 2024",
        "Mar 9 2024",
        "2024-03-09T",
        "2024-03-09 24:00",
    ]
    invalid += [
        "2024-03-09 10:60",
        "2024-03-09 noon",
        "2024-03-09Z",
        "２０２４-03-09",
        "x2024-03-09",
    ]
    assert_maps(spark, dates.parse_date_sql, dict.fromkeys(invalid))


@few_examples
@given(
    st.lists(st.dates(date(2000, 1, 1), date(2099, 12, 31)), min_size=50, max_size=50)
)
def test_parse_date_round_trips_each_format(spark, days):
    formats = (
        "%Y-%m-%d",
        "%Y/%m/%d",
        "%Y%m%d",
        "%m/%d/%Y",
        "%m/%d/%y",
        "%b %d, %Y",
        "%d %B %Y",
    )
    date_strings = [day.strftime(fmt) for day in days for fmt in formats]
    expected = [day for day in days for _ in formats]
    assert evaluate(spark, dates.parse_date("value"), date_strings) == expected


def test_parse_timestamp_ignores_offsets_and_session_time_zone(spark):
    cases = {
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2),
        "2024-11-03T01:59:59.9+09:00": datetime(2024, 11, 3, 1),
        "OCT 5, 2024 7:05": datetime(2024, 10, 5, 7),
        "1960-01-01 23:59": datetime(1960, 1, 1, 23),
        "20240309": datetime(2024, 3, 9),
    }
    truncated_df = (
        make_df(spark, "text string", zip(cases))
        .withColumn("day", dates.parse_date("text"))
        .withColumn("sold_at", dates.parse_timestamp("day", "text"))
        .select("text", dates.truncate_timestamp("sold_at", 3600))
    )
    assert dict(truncated_df.collect()) == cases


def test_calendar_attributes(spark):
    attributes = struct(
        dates.iso_date("value"),
        dates.weekday_name("value"),
        dates.is_weekend("value"),
        dates.week_start("value"),
    )
    days = [date(2025, 1, 3), date(2025, 1, 5), date(2025, 1, 6)]
    assert evaluate(spark, attributes, days, "date") == [
        ("2025-01-03", "Friday", False, date(2024, 12, 30)),
        ("2025-01-05", "Sunday", True, date(2024, 12, 30)),
        ("2025-01-06", "Monday", False, date(2025, 1, 6)),
    ]


def test_parse_int_is_strict(spark):
    valid = {" 2 ": 2, "+2": 2, "002": 2, "-9223372036854775808": -(2**63)}
    invalid = [
        "2.0",
        "2e0",
        "9223372036854775808",
        "1_000",
        "\t2",
        "2\n",
        "٢",
        "+",
        "",
        None,
    ]
    assert_maps(spark, numbers.parse_int_sql, valid | dict.fromkeys(invalid))


def test_parse_float_is_strict(spark):
    valid = {".99": 0.99, "5.": 5.0, " -1.1900 ": -1.19, "249e-2": 2.49, "1E+2": 100.0}
    invalid = [
        "3,49",
        "$2.99",
        "1.5d",
        "0x1p3",
        "Infinity",
        "NAN",
        "1e999",
        "-1e999",
        ".",
        "1e",
        None,
    ]
    assert_maps(spark, numbers.parse_float_sql, valid | dict.fromkeys(invalid))


def test_clip_lower_preserves_nulls(spark):
    assert evaluate(spark, numbers.clip_lower("value", 0), [-2, 0, 3, None], "int") == [
        0,
        0,
        3,
        None,
    ]


def test_to_cents_rounds_off_floating_point_error(spark):
    amounts = [0.1 + 0.2, -0.1 - 0.2, 1e-12, 0.005]
    assert evaluate(spark, numbers.to_cents("value"), amounts, "double") == [
        30,
        -30,
        0,
        1,
    ]


def test_null_tokens_require_exact_match(spark):
    non_tokens = [" NA", "na", "Null", " ", "0"]
    actual = evaluate(
        spark, text.null_if_missing("value"), [*text.NULL_TOKENS, *non_tokens]
    )
    assert actual == [None] * len(text.NULL_TOKENS) + non_tokens


@few_examples
@given(
    st.lists(
        st.text(text.WHITE_SPACE + "a~!é\x00\u200b\U0001f9fe", max_size=5), min_size=200
    )
)
def test_strip_matches_python(spark, values):
    assert evaluate(spark, text.strip("value"), values) == [
        value.strip() for value in values
    ]


def test_normalize_label_applies_full_unicode_uppercasing(spark):
    labels = [" süß ", "milk ", "istanbul", " ", None]
    expected = ["SÜSS", "MILK", "ISTANBUL", "", None]
    assert evaluate(spark, text.normalize_label("value"), labels) == expected


def test_uppercasing_matches_python_for_latin_and_non_latin_text(spark):
    labels = [f"a{chr(code)}z" for code in range(0x180)] + [
        "молоко",
        "γάλα",
        "ﬁsh",
        "ǆ ß",
    ]
    expected = [label.upper() for label in labels]
    assert evaluate(spark, text.normalize_label("value"), labels) == expected


def test_identifiers_and_literals_escape_special_characters(spark):
    for name in ("it's", "back\\slash\\", "a`b.c", '"', "\n--"):
        df = spark.range(1).selectExpr(f"{text.literal(name)} AS {text.quoted(name)}")
        assert df.first().asDict() == {name: name}


def test_aggregates_skip_nulls_and_break_ties_by_code_point(spark):
    df = make_df(
        spark,
        "position int, store string, weight int, nothing double",
        [
            (3, "S10", 2, None),
            (1, None, 9, None),
            (2, "S2", 2, None),
            (4, "S2", 1, None),
        ],
    )
    result_df = df.repartition(3).agg(
        aggregates.first_non_null("store", "position"),
        aggregates.max_by_weight("store", "weight"),
        aggregates.count_distinct_labels("store"),
        aggregates.total("nothing"),
    )
    assert tuple(result_df.first()) == ("S2", "S10", 2, 0.0)
