"""Tests for scratch storage, concurrent actions and task retries."""

from __future__ import annotations

import threading
import uuid

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct, expr

from tillworks import scratch, storage
from tillworks.parallel import run_concurrently
from tillworks.queries.settings import create_embedded_database
from tillworks.warehouse.relational import RelationalTable

ROWS = 60_000


def test_scratch_data_is_written_to_checkpoint_dir(spark):
    files = scratch.materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_cluster_requires_checkpoint_dir():
    class FakeClusterSession:
        conf = {"spark.master": "yarn"}
        sparkContext = type(
            "Context", (), {"getCheckpointDir": staticmethod(lambda: None)}
        )

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(FakeClusterSession())


def test_scope_releases_only_its_own_scratch_data(spark):
    def create_scratch_file(_: object = None) -> str:
        return scratch.materialize(spark.range(3)).inputFiles()[0]

    existing = create_scratch_file()
    with scratch.released_afterwards(spark):
        outer = create_scratch_file()
        with scratch.released_afterwards(spark):
            inner = run_concurrently(spark, create_scratch_file, range(2))
        assert [storage.exists(spark, file) for file in (outer, *inner)] == [
            True,
            False,
            False,
        ]
    assert [storage.exists(spark, file) for file in (existing, outer)] == [True, False]


def test_temporary_data_is_deleted_on_context_exit(spark):
    with scratch.temporarily(spark.range(3), {"compression": "zstd"}) as temp_df:
        file = temp_df.inputFiles()[0]
        materialized_df = scratch.materialize(temp_df)
    assert "zstd" in file and not storage.exists(spark, file)
    assert materialized_df.count() == 3


def test_file_write_is_atomic_and_does_not_overwrite(spark, tmp_path):
    path = str(tmp_path / "state.json")
    with pytest.raises(OSError, match="halfway"), storage.appearing_whole(
        spark, path
    ) as staging_path:
        storage.write_json(spark, staging_path, "half")
        raise OSError("stopped halfway")
    storage.write_json(spark, path, "first")
    with pytest.raises(FileExistsError):
        storage.write_json(spark, path, "second")
    assert storage.read_json(spark, path) == "first"


def test_workers_run_concurrently_and_inherit_local_properties(spark):
    barrier = threading.Barrier(3, timeout=30)
    context = spark.sparkContext

    def process_item(item: int) -> tuple[int, str]:
        barrier.wait()
        return item, context.getLocalProperty("team")

    context.setLocalProperty("team", "finance")
    assert run_concurrently(spark, process_item, [3, 1, 2]) == [
        (item, "finance") for item in (3, 1, 2)
    ]


def test_error_from_first_item_is_raised_after_all_workers_finish(spark):
    second_failed, finished = threading.Event(), []

    def process_item(item: str) -> None:
        if item == "first":
            second_failed.wait(30)
        finished.append(item)
        second_failed.set()
        raise ValueError(item)

    with pytest.raises(ValueError, match="first"):
        run_concurrently(spark, process_item, ["first", "second"])
    assert finished == ["second", "first"]


def fail_first_task_attempt(df: DataFrame) -> DataFrame:
    """Make every task fail on its first attempt, after emitting all of its rows."""

    def fail_after_last_batch(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor went away")

    return df.mapInArrow(fail_after_last_batch, df.schema)


@pytest.mark.parametrize("by_month", [None, "day"])
def test_retried_tasks_write_and_count_rows_exactly_once(spark, warehouse, by_month):
    df = spark.range(0, ROWS, 1, 2).withColumn(
        "day", expr("date_from_unix_date(id % 40)")
    )
    table = warehouse.table("sales", by_month)
    assert table.replace(fail_first_task_attempt(df)) == ROWS
    assert table.read().agg(count("*"), count_distinct("id")).first() == (ROWS, ROWS)


def test_retried_tasks_write_rows_to_database_exactly_once(spark):
    df = spark.range(0, 100, 1, 2)
    table = RelationalTable(
        spark, create_embedded_database(spark, f"test_{uuid.uuid4().hex}"), "sales"
    )
    table.create(df.schema)
    assert table.append(fail_first_task_attempt(df)) == 100
    assert sorted(row_id for (row_id,) in table.read().collect()) == list(range(100))
