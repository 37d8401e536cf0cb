"""Tests for Parquet tables, relational tables and sorted exports."""

from __future__ import annotations

import uuid
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr, lit, raise_error
from pyspark.sql.types import StructType

from tests.support import assert_rows_equal, make_df, settings
from tillworks.errors import LoadError, TableNotFoundError, QualityError, SchemaError
from tillworks.queries.settings import create_embedded_database
from tillworks.warehouse import tables
from tillworks.warehouse.checks import enforce_schema
from tillworks.warehouse.export import export_sorted, read_with_positions
from tillworks.warehouse.relational import RelationalTable

SCHEMA = "id string, day date, note string"
JAN, FEB, MAR = (date(2025, month, 1) for month in (1, 2, 3))
ROWS = [
    ("a", JAN, "Žß\U0001f9fe"),
    ("A", FEB, ""),
    ("", FEB, None),
    ("b", None, "undated"),
]


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, SCHEMA, values)


@pytest.fixture
def monthly(warehouse, rows):
    table = warehouse.table("sales", by_month="day")
    table.replace(rows(*ROWS))
    return table


@pytest.fixture
def relational(spark, rows):
    database = create_embedded_database(spark, f"test_{uuid.uuid4().hex}")
    table = RelationalTable(spark, database, "sales", ["id"])
    table.create(StructType.fromDDL(SCHEMA))
    table.overwrite(rows(*ROWS))
    return table


def test_replace_overwrites_data_and_schema(spark, warehouse, monthly):
    table = warehouse.table("sales")
    assert table.describe() == ("sales", 4, ["id", "day", "note"])
    assert table.replace(spark.range(3)) == 3
    assert table.describe() == ("sales", 3, ["id"])
    assert table.replace(table.read().filter("id < 0").withColumn("more", lit(1))) == 0
    assert table.describe() == ("sales", 0, ["id", "more"])


def test_tables_can_be_listed_and_queried_with_sql(spark, warehouse, monthly):
    warehouse.table("unpublished").stage(spark.range(1))
    assert warehouse.table_names() == ["sales"]
    warehouse.register_views()
    assert spark.sql("SELECT count(day) FROM sales").first()[0] == 3


def test_other_session_reads_current_version_by_table_name(spark, tmp_path, rows):
    warehouse = tables.Warehouse(
        spark, str(tmp_path / "our tables"), f"db_{uuid.uuid4().hex}"
    )
    table = warehouse.table("sales", by_day="day")
    other_session = spark.newSession()
    query = f"SELECT * FROM {warehouse.database}.sales"
    for _ in range(3):
        table.replace(rows(*ROWS))
    table.stage(rows())
    assert_rows_equal(other_session.sql(query), ROWS)
    table.upsert(rows(("a", MAR, None)), ["id"])
    assert_rows_equal(other_session.sql(query), [*ROWS[1:], ("a", MAR, None)])
    warehouse.table("sales").replace(spark.range(0))
    assert (other_session.sql(query).columns, other_session.sql(query).count()) == (
        ["id"],
        0,
    )


def test_warehouse_deletes_only_its_own_superseded_folders(spark, monthly, rows):
    existing_folders = monthly.folders()
    new_warehouse = tables.Warehouse(spark, monthly.warehouse.root)
    table = new_warehouse.table("sales")
    table.replace(rows(*ROWS))
    (superseded,) = table.folders()
    table.replace(rows(*ROWS[:1]))
    new_warehouse.release_superseded()
    assert (
        all(Path(folder).exists() for folder in existing_folders)
        and not Path(superseded).exists()
    )
    assert_rows_equal(table.read(), ROWS[:1])


def test_unknown_and_unsafe_table_names_raise(warehouse):
    with pytest.raises(TableNotFoundError):
        warehouse.table("absent").describe()
    for name in ("../sales", "sales; DROP TABLE x", ""):
        with pytest.raises(ValueError, match="table name"):
            warehouse.table(name)


def test_failed_load_or_row_count_mismatch_leaves_table_unchanged(
    monthly, rows, monkeypatch
):
    with pytest.raises(PySparkException, match="broken"):
        monthly.replace(
            monthly.read().withColumn("note", raise_error("broken").cast("string"))
        )

    count_while_writing = tables.count_while_writing
    monkeypatch.setattr(
        tables, "count_while_writing", lambda *args: count_while_writing(*args) + 1
    )
    with pytest.raises(LoadError, match="holds 1 rows where 2 were expected"):
        monthly.replace(rows(("c", MAR, None)))
    assert_rows_equal(monthly.read(), ROWS)


def test_publish_rejects_stale_version(monthly, rows):
    stale_version = monthly.stage(rows())
    monthly.append(rows(("c", MAR, None)))
    with pytest.raises(LoadError, match="changed by another load"):
        monthly.publish(stale_version)


def test_append_with_same_load_id_is_idempotent(monthly, rows):
    for _ in range(2):
        assert monthly.append(rows(("c", MAR, None)), "batch-1") == 5
    assert monthly.describe().row_count == 5


def test_upsert_rewrites_only_partitions_with_matched_rows(monthly, rows):
    initial_folders = monthly.folders()
    assert monthly.upsert(rows(("a", MAR, None), ("new", FEB, "x")), ["id"]) == (1, 1)
    assert_rows_equal(monthly.read(), [*ROWS[1:], ("a", MAR, None), ("new", FEB, "x")])
    assert [
        folder for folder in initial_folders if folder not in monthly.folders()
    ] == initial_folders[:1]
    assert_rows_equal(monthly.read([JAN, MAR]).select("id"), [("a",)])


def test_upsert_prunes_partitions_when_key_includes_partition_column(monthly, rows):
    # Corrupt the January partition so that any attempt to read it fails.
    for file in Path(monthly.folders()[0]).glob("*.parquet"):
        file.write_text("not Parquet")
    assert monthly.upsert(rows(("A", FEB, "new"), ("A", MAR, None)), ["id", "day"]) == (
        1,
        1,
    )
    assert_rows_equal(monthly.read([FEB]), [("A", FEB, "new"), ("", FEB, None)])


def test_upsert_scans_but_does_not_copy_fully_replaced_partition(
    monthly, rows, monkeypatch
):
    original_scan = tables.Table._scan
    scanned_periods = []

    def record_scan(table, version, partitions):
        scanned_periods.append([partition["period"] for partition in partitions])
        return original_scan(table, version, partitions)

    monkeypatch.setattr(tables.Table, "_scan", record_scan)
    assert monthly.upsert(rows(("a", JAN, "new"), ("A", FEB, "new")), ["id"]) == (0, 2)
    assert scanned_periods[1:] == [["2025-02-01"]]
    assert_rows_equal(monthly.read(), [("a", JAN, "new"), ("A", FEB, "new"), *ROWS[2:]])


def test_small_appends_are_compacted_and_remain_idempotent(monthly, rows, monkeypatch):
    monkeypatch.setattr(tables, "MAX_FOLDERS", 2)
    initial_folders = monthly.folders()
    new_rows = [(f"c{number}", MAR, None) for number in range(4)]
    for row in [*new_rows, new_rows[-1]]:
        monthly.append(rows(row), load_id=row[0])
    assert monthly.folders()[:-2] == initial_folders
    assert_rows_equal(monthly.read(), ROWS + new_rows)


def test_replace_periods_leaves_other_partitions_unchanged(monthly, rows):
    january_files = monthly.read([JAN]).inputFiles()
    assert monthly.replace_periods([FEB, MAR], rows(("c", MAR, None))) == 3
    assert monthly.read([JAN]).inputFiles() == january_files
    assert_rows_equal(monthly.read([FEB, MAR]), [("c", MAR, None)])


@pytest.mark.parametrize("keys", [("x", "x"), ("x", None)], ids=["repeated", "null"])
def test_upsert_rejects_null_or_duplicate_keys(monthly, rows, keys):
    with pytest.raises(QualityError, match="null or repeated key"):
        monthly.upsert(rows(*[(key, JAN, None) for key in keys]), ["id"])


def test_append_rejects_schema_mismatch(monthly, rows):
    with pytest.raises(SchemaError, match="sales has columns"):
        monthly.append(rows().withColumn("day", lit("2025-01-01")))


def test_enforce_schema_reorders_casts_and_validates_columns(spark):
    target_schema = StructType.fromDDL("units int NOT NULL, day date")

    def apply_schema(units, day):
        input_df = make_df(
            spark, "extra int, day string, units double", [(0, day, units)]
        )
        formatted_df = input_df.withColumn("units", expr("format_number(units, '0.#')"))
        return enforce_schema(formatted_df, target_schema)

    assert_rows_equal(apply_schema(2.0, "3/1/25"), [(2, MAR)])
    assert_rows_equal(apply_schema(2.0, None), [(2, None)])
    for units, day, column in (
        (2.5, None, "units"),
        (None, None, "units"),
        (1.0, "soon", "day"),
    ):
        with pytest.raises(SchemaError, match=f"a value of {column}"):
            apply_schema(units, day)
    with pytest.raises(SchemaError, match="lack target columns: units, day"):
        enforce_schema(spark.range(1), target_schema)


def test_relational_table_supports_append_upsert_and_overwrite(relational, rows):
    assert_rows_equal(relational.read(split_by="day"), ROWS)
    assert relational.append(rows(("c", MAR, None))) == 5
    assert relational.upsert(rows(("a", MAR, "moved"), ("d", JAN, None))) == (1, 1)
    expected = [*ROWS[1:], ("a", MAR, "moved"), ("c", MAR, None), ("d", JAN, None)]
    assert_rows_equal(relational.read(), expected)
    assert relational.overwrite(rows()) == 0


def test_relational_table_matches_keys_exactly_and_enforces_uniqueness(
    relational, rows
):
    near_matches = [("P1 ", JAN, "padded"), ("p1", JAN, "lower case")]
    relational.overwrite(rows(("P1", JAN, "old"), *near_matches))
    assert relational.upsert(rows(("P1", FEB, None))) == (0, 1)
    with pytest.raises(Exception, match="duplicate key"):
        relational.append(rows(("P1", MAR, "again")))
    assert_rows_equal(relational.read(), [("P1", FEB, None), *near_matches])

    assert relational.upsert(
        rows(near_matches[0], ("new", None, None)), delete_others=True
    ) == (1, 1)
    assert relational.totals(None) == (2, None)


def test_relational_write_is_retried_when_staged_rows_are_duplicated(
    relational, rows, monkeypatch
):
    original_save = RelationalTable._save
    duplicated_tables = []

    def duplicate_first_save(table, df, name, mode):
        original_save(table, df, name, mode)
        if mode == "overwrite" and not duplicated_tables:
            duplicated_tables.append(name)
            original_save(table, df, name, "append")

    monkeypatch.setattr(RelationalTable, "_save", duplicate_first_save)
    assert relational.append(rows(("c", MAR, None))) == 5
    assert duplicated_tables


def test_failed_relational_overwrite_is_rolled_back(relational, rows):
    with pytest.raises(Exception, match="other"):
        relational.overwrite(rows(*ROWS).withColumnRenamed("note", "other"))
    assert_rows_equal(relational.read(), ROWS)


def test_export_is_sorted_by_code_point_across_files(spark, tmp_path):
    keys = [f"{prefix}{number}" for prefix in "aZ Ａ\U0001f9fe" for number in range(60)]
    folder = tmp_path / "export"
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert export_sorted(
            make_df(spark, "id string", zip(keys)), "id", str(folder)
        ) == len(keys)
    files = sorted(Path(folder).glob("*.parquet"))
    assert len(files) > 1
    assert [
        key for file in files for key in pq.read_table(file)["id"].to_pylist()
    ] == sorted(keys)
    expected = [(key, position) for position, key in enumerate(sorted(keys), start=1)]
    assert_rows_equal(read_with_positions(spark, str(folder)), expected)
