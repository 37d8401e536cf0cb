"""Tests for CSV upload parsing, using Python's csv module as the reference. All data is synthetic."""

from __future__ import annotations

import csv
import io

from tests.odd_feeds import generate_dirty_feeds
from tests.support import DAY, assert_rows_equal, run_reference_sql, feed, write_feeds
from tillworks.functions.text import NULL_TOKENS
from tillworks.plans.batch_loads import ingest_uploads
from tillworks.sources.feeds import read_feed
from tillworks.sources.uploads import (
    RECORDS_PER_CHUNK,
    TRANSACTION_COLUMNS,
    scan_transactions,
)


def parse_expected_records(uploads: list[tuple]) -> list[tuple]:
    records = []
    for file_id, dataset, _, text, _ in set(uploads):
        if dataset == "transactions" and text:
            rows = filter(
                None, csv.reader(io.StringIO(text.removeprefix("\ufeff"), newline=""))
            )
            header = next(rows, [])
            for record_no, fields in enumerate(rows, start=1):
                fields_by_name = {
                    name: value
                    for name, value in zip(header, fields)
                    if value not in NULL_TOKENS
                }
                values = map(fields_by_name.get, TRANSACTION_COLUMNS)
                records.append((file_id, record_no, *values, len(fields) > len(header)))
    return records


def test_dirty_file_parsing_matches_python_csv_reader(spark):
    uploads = generate_dirty_feeds(seed=11)["csv_files"]
    assert_rows_equal(
        scan_transactions(feed(spark, "csv_files", uploads)),
        parse_expected_records(uploads),
    )


def test_long_files_and_fields_are_not_truncated(spark):
    def make_upload(file_id: int, records: list[str]) -> tuple:
        text = "\n".join(["transaction_id,till_note", *records])
        return file_id, "transactions", "long.csv", text, DAY

    lengths = (RECORDS_PER_CHUNK, RECORDS_PER_CHUNK + 1, 2 * RECORDS_PER_CHUNK + 7)
    uploads = [
        make_upload(length, [f'T{n},"a\nb"' for n in range(length)])
        for length in lengths
    ]
    uploads.append(make_upload(1, ['T1,"' + 'x,""\n' * 20_000 + '"']))
    assert_rows_equal(
        scan_transactions(feed(spark, "csv_files", uploads * 2)),
        parse_expected_records(uploads),
    )


def test_ingest_cleans_accepted_files_as_one_batch(spark, odd, warehouse, tmp_path):
    gate_results = [
        row
        for row in run_reference_sql(odd, "csv_file_gate")
        if row[1] == "transactions"
    ]
    accepted_ids = {
        file_id for file_id, _, _, verdict, _ in gate_results if verdict == "ok"
    }
    records = sorted(
        r
        for r in parse_expected_records(generate_dirty_feeds()["csv_files"])
        if r[0] in accepted_ids
    )
    transaction_rows = [
        (row_no, *record[2:-1], DAY) for row_no, record in enumerate(records)
    ]
    folder = write_feeds(tmp_path / "tills", {"raw_transactions": transaction_rows})
    expected = [
        (*records[row_no][:2], *line)
        for row_no, *line in run_reference_sql(folder, "clean_transactions")
    ]
    assert 0 < len(expected) < len(records)

    lines_table = warehouse.table("lines")
    rejected_table = warehouse.table("refusals")
    assert ingest_uploads(
        lines_table, rejected_table, read_feed(spark, odd, "csv_files")
    ) == len(expected)
    assert_rows_equal(lines_table.read(), expected)
    assert_rows_equal(
        rejected_table.read(),
        [row for row in gate_results if row[0] not in accepted_ids],
    )
