"""Tests for CSV ingestion, schema validation and data quality checks. All records are synthetic."""

from __future__ import annotations

from pathlib import Path

import pytest

from tests.support import assert_rows_equal, settings
from tillworks.errors import QualityError, SchemaError
from tillworks.operators.casting import cast_to_schema
from tillworks.schemas import DatasetSchema
from tillworks.sources.csv_files import CsvOptions, read_csv, validate

SCHEMA = DatasetSchema(
    "stock", ("id", "store", "units"), types={"units": "int", "price": "float"}
)


def write(path: Path, text: str) -> str:
    path.write_bytes(text.encode())
    return str(path)


def make_stock_csv(num_rows: int = 100, **overrides: dict[int, str]) -> str:
    """Return CSV text of valid records with ``overrides`` applied by column name and row index."""
    defaults = {
        "id": "K{}",
        "store": "S1",
        "units": "1",
        "price": "2.5",
        "note": "extra",
    }
    records = [
        ",".join(
            overrides.get(column, {}).get(n, value.format(n))
            for column, value in defaults.items()
        )
        for n in range(num_rows)
    ]
    return "\n".join([",".join(defaults), *records])


def first(count: int, value: str) -> dict[int, str]:
    return dict.fromkeys(range(count), value)


def test_resolves_columns_by_name_and_preserves_raw_strings(spark, tmp_path):
    text = '\ufeffunits,a.b,id,store\r\n 2 ,"say ""hi"", \\",007,"two\nlines"\r\n\r\n3,NA,#8\r\n'
    df = read_csv(spark, write(tmp_path / "stock.csv", text), SCHEMA)
    assert_rows_equal(
        cast_to_schema(df, SCHEMA).drop("row_no"),
        [(2, 'say "hi", \\', "007", "two\nlines", False), (3, None, "#8", None, False)],
    )


def test_preserves_source_order_across_files_and_splits(spark, tmp_path):
    lines = make_stock_csv(900).splitlines()
    for file_name, chunk in (("a.csv", lines[1:101]), ("b.csv", lines[101:])):
        write(tmp_path / file_name, "\n".join([lines[0], *chunk]))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1500"}):
        df = read_csv(spark, str(tmp_path), SCHEMA)
        assert df.rdd.getNumPartitions() > 10
        ids = [row.id for row in sorted(df.collect(), key=lambda row: row.row_no)]
    assert ids == [f"K{number}" for number in range(900)]


@pytest.mark.parametrize(
    "notes",
    [
        {50: '"open'},
        {999: '"'},
        {50: '"open', 70: '"whole"'},
        {5: '"two\nlines"', 50: '"a ""b""'},
    ],
    ids=["early", "last", "closed by another field", "after a sound line break"],
)
def test_rejects_unclosed_quote(spark, tmp_path, notes):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        with pytest.raises(SchemaError, match="never closed in .*stock.csv"):
            read_csv(
                spark,
                write(tmp_path / "stock.csv", make_stock_csv(1000, note=notes)),
                SCHEMA,
            )


def test_only_multiline_files_are_read_as_single_split(spark, tmp_path):
    multiline_values = {1: '"\n"', 2: '"a ""b""\n"",""\nc"', 3: '"\n,\n"'}
    write(
        tmp_path / "a [1].csv",
        make_stock_csv(1000, note={50: '12" pizza', 60: '"quoted, whole"'}),
    )
    write(
        tmp_path / "b.csv",
        make_stock_csv(1000, store=multiline_values, note=multiline_values),
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "5000"}):
        rows = sorted(
            read_csv(spark, str(tmp_path), SCHEMA).collect(), key=lambda row: row.row_no
        )
    assert [row.id for row in rows] == [f"K{number}" for number in range(1000)] * 2
    assert (rows[50].note, rows[1002].note) == ('12" pizza', 'a "b"\n","\nc')
    split_counts = [
        len({row.row_no.file_block_start for row in rows[offset : offset + 1000]})
        for offset in (0, 1000)
    ]
    assert split_counts[0] > 3 and split_counts[1] == 1
    with pytest.raises(SchemaError, match="runs past its line"):
        read_csv(spark, str(tmp_path), SCHEMA, CsvOptions(quoted_line_breaks=False))


def test_parses_each_file_with_its_own_header(spark, tmp_path):
    write(tmp_path / "a.csv", "id,store,units\nK1,S1,1\n")
    write(tmp_path / "b.csv", "\nunits,note,id,store\n2,extra,K2,S2\n")
    df = read_csv(spark, str(tmp_path), SCHEMA).select("id", "store", "units", "note")
    assert_rows_equal(df, [("K1", "S1", "1", None), ("K2", "S2", "2", "extra")])
    write(tmp_path / "c.csv", "id,units\nid store units,3\n")
    with pytest.raises(SchemaError, match="lacks required columns: store"):
        read_csv(spark, str(tmp_path), SCHEMA)


def test_order_column_overrides_file_order(spark, tmp_path):
    path = write(
        tmp_path / "stock.csv", "id,store,units,seq\nlast,S1,1,10\nfirst,S1,1,9\n"
    )
    df = read_csv(spark, path, SCHEMA, CsvOptions(order_column="seq"))
    assert_rows_equal(df.select("id", "row_no"), [("first", 9), ("last", 10)])


@pytest.mark.parametrize(
    ("text", "complaint"),
    [("ID,units \nK1,1\n", "id, store, units"), ("", "id, store, units")],
)
def test_schema_error_lists_all_missing_columns(spark, tmp_path, text, complaint):
    with pytest.raises(SchemaError, match=f"lacks required columns: {complaint}"):
        read_csv(spark, write(tmp_path / "stock.csv", text), SCHEMA)


@pytest.mark.parametrize(
    "text",
    [
        make_stock_csv(10),
        make_stock_csv(store=first(5, "NA")),
        make_stock_csv(id=first(2, "K")),
        make_stock_csv(price=first(99, "")),
    ],
    ids=["fewest rows", "most nulls", "most repeats", "optional column empty"],
)
def test_validation_passes_at_threshold(spark, tmp_path, text):
    df = read_csv(spark, write(tmp_path / "stock.csv", text), SCHEMA)
    assert validate(df, SCHEMA) == len(text.splitlines()) - 1


REJECTION_CASES = {
    "too few rows": (make_stock_csv(9), QualityError),
    "too many nulls in store": (
        make_stock_csv(store=first(6, ""), id=first(9, "K")),
        QualityError,
    ),
    "too many repeats of id": (make_stock_csv(id=first(3, "NULL")), QualityError),
    "2 values of units": (make_stock_csv(5, units={0: "2.0", 1: ""}), SchemaError),
    "1 values of price": (make_stock_csv(price={7: "free"}), SchemaError),
    "1 records have surplus fields": (
        make_stock_csv(note={50: "one,more"}),
        SchemaError,
    ),
}


@pytest.mark.parametrize("complaint", REJECTION_CASES)
def test_validation_raises_on_first_failed_check(spark, tmp_path, complaint):
    text, expected_error = REJECTION_CASES[complaint]
    with pytest.raises(expected_error, match=complaint):
        validate(read_csv(spark, write(tmp_path / "stock.csv", text), SCHEMA), SCHEMA)
