"""Test the CLI for running a single operator."""

from __future__ import annotations

import pytest

from tests.support import assert_rows_equal
from tillworks import storage
from tillworks.llm import queries
from tillworks.llm.__main__ import QUERIES, main
from tillworks.scratch import get_shared_folder


def test_help_describes_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert len(QUERIES) == 10 and all(
        query.__doc__ in help_text for query in QUERIES.values()
    )


def test_writes_output_and_cleans_up_scratch_files(spark, sample, tmp_path):
    scratch_dir = f"{get_shared_folder(spark)}/tillworks"
    paths_before = storage.list_folder(spark, scratch_dir)
    main(["packed_pieces", sample, f"{tmp_path}/pieces"])
    assert storage.list_folder(spark, scratch_dir) == paths_before
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/pieces"), queries.packed_pieces(spark, sample)
    )
