"""Tests for landing CSV deliveries as raw feeds. All records are synthetic."""

from __future__ import annotations

import json
from datetime import date
from pathlib import Path

import pytest

from tests import worked_examples as example
from tests.support import assert_rows_equal, settings
from tillworks.cli import main
from tillworks.errors import RefusedInput, SchemaError
from tillworks.plans.landing import land_csv
from tillworks.queries import baskets
from tillworks.schemas import DatasetSchema
from tillworks.sources.csv_files import CsvOptions
from tillworks.sources.feeds import read_raw

NOTES_SCHEMA = DatasetSchema("notes", ("id", "text"))
MONDAY = date(2025, 1, 6)
TUESDAY = date(2025, 1, 7)


@pytest.fixture
def land(spark, tmp_path):
    def write_and_land(
        day: date, *file_contents: str, options: CsvOptions = CsvOptions()
    ) -> int:
        source_dir = tmp_path / f"sent-{day}"
        source_dir.mkdir(exist_ok=True)
        for index, records in enumerate(file_contents):
            (source_dir / f"{index}.csv").write_text(f"id,text\n{records}")
        return land_csv(
            spark, str(source_dir), NOTES_SCHEMA, str(tmp_path), day, options
        )

    return write_and_land


def read_landed_rows(spark, feeds_dir: Path) -> list:
    return read_raw(spark, str(feeds_dir), NOTES_SCHEMA).orderBy("row_no").collect()


def test_preserves_row_order_across_days_files_and_splits(spark, tmp_path, land):
    def make_csv_records(ids: range) -> str:
        return "".join(f"{record_id}, NA \n" for record_id in ids)

    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        assert land(TUESDAY, make_csv_records(range(500, 520))) == 20
        assert (
            land(
                MONDAY, make_csv_records(range(100)), make_csv_records(range(100, 500))
            )
            == 500
        )
    rows = read_landed_rows(spark, tmp_path)
    assert [int(row.id) for row in rows] == list(range(520))
    assert [row.delivered_on for row in rows] == [MONDAY] * 500 + [TUESDAY] * 20
    assert len({row.row_no for row in rows}) == 520
    assert {row.text for row in rows} == {" NA "}


def test_daily_landing_is_atomic_and_idempotent(spark, tmp_path, land):
    with pytest.raises(SchemaError, match="1 records have surplus fields"):
        land(MONDAY, "1,fine\n2,one,too many\n")
    assert land(MONDAY, '1,fine\n2,"two\nlines"\n') == 2
    assert land(MONDAY, '1,fine\n2,"two\nlines"\n') == 0
    with pytest.raises(
        RefusedInput, match="already has another delivery of 2025-01-06"
    ):
        land(MONDAY, "1,fine\n3,a second file\n")
    assert [row.text for row in read_landed_rows(spark, tmp_path)] == [
        "fine",
        "two\nlines",
    ]


def test_order_column_sets_row_numbers(spark, tmp_path, land):
    land(MONDAY, "9,later\n4,earlier\n", options=CsvOptions(order_column="id"))
    assert [row.row_no for row in read_landed_rows(spark, tmp_path)] == [4, 9]


def test_queries_run_on_feeds_landed_via_cli(spark, tmp_path, capsys):
    config = example.write_example(tmp_path)
    feeds_dir = str(tmp_path / "feeds")
    for dataset in ("transactions", "products", "households"):
        assert (
            main(
                ["land", dataset, config.path_of(dataset), feeds_dir, "--day=20250109"],
                spark,
            )
            == 0
        )
    reports = map(json.loads, capsys.readouterr().out.splitlines())
    assert [report["rows_landed"] for report in reports] == [11, 5, 4]
    assert_rows_equal(baskets.basket_summary(spark, feeds_dir), example.BASKETS)
    assert_rows_equal(baskets.household_summary(spark, feeds_dir), example.HOUSEHOLDS)
