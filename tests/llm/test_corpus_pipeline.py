"""Test the corpus pipeline stages individually and end to end."""

from __future__ import annotations

import logging
from pathlib import Path

import pytest

import corpus_pipeline
from tests.llm.corpora import EDGE_CASE_ROWS, generate_text, add_conflicting_columns
from tests.support import assert_rows_equal, make_df
from tillworks.scratch import get_shared_folder

SCHEMA = "doc_id long, text string, lang string"
CLEAN_DOCS = [
    (i, generate_text(i, 5 + 3 * i, lang), lang)
    for i, lang in enumerate(["en", "de"] * 50)
]
# Deliberately bad records, so that each filter stage has rows to drop.
LOW_QUALITY_DOCS = [
    (200 + i, generate_text(i, 20 + 9 * i).upper().replace(" ", "!! "), "en")
    for i in range(30)
]
UNKNOWN_LANGUAGE_DOCS = [(300, generate_text(1, 80, "ru"), None)]
DUPLICATE_DOCS = [
    (400, CLEAN_DOCS[90][1], "en"),
    (401, CLEAN_DOCS[98][1].replace(" ", "  "), None),
]
LONG_DOCS = [(500, generate_text(500, 60_000), "en")]


def write_documents(spark, path, rows) -> str:
    labels = [
        (doc_id, int(doc_id < 200))
        for doc_id, *_ in rows
        if doc_id < 300 and doc_id % 3
    ]
    make_df(spark, SCHEMA, rows).write.parquet(f"{path}/documents.parquet")
    make_df(spark, "doc_id long, quality int", labels).write.parquet(
        f"{path}/labels.parquet"
    )
    return str(path)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    return write_documents(
        spark,
        tmp_path_factory.mktemp("corpus"),
        CLEAN_DOCS
        + LOW_QUALITY_DOCS
        + UNKNOWN_LANGUAGE_DOCS
        + DUPLICATE_DOCS
        + LONG_DOCS,
    )


def test_each_filter_drops_only_targeted_documents(spark, folder):
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    for (_, stage), remaining_bad_docs in zip(
        corpus_pipeline.STAGES,
        [UNKNOWN_LANGUAGE_DOCS + DUPLICATE_DOCS, DUPLICATE_DOCS, []],
    ):
        assert_rows_equal(
            stage(spark, docs_df, folder), CLEAN_DOCS + LONG_DOCS + remaining_bad_docs
        )
        docs_df = make_df(spark, SCHEMA, CLEAN_DOCS + LONG_DOCS + remaining_bad_docs)


def test_run_packs_only_clean_documents_and_deletes_intermediate_copies(
    spark, folder, caplog
):
    scratch_dir = Path(get_shared_folder(spark), "tillworks")
    paths_before = set(scratch_dir.glob("*"))
    with caplog.at_level(logging.INFO, "corpus_pipeline"):
        packed_df = corpus_pipeline.run(spark, folder)
    assert caplog.messages == [
        "quality kept 104 of 134 documents",
        "language kept 103 of 104 documents",
        "near_duplicates kept 101 of 103 documents",
    ]
    for new_path in set(scratch_dir.glob("*")) - paths_before:
        assert "text" not in spark.read.parquet(str(new_path)).columns
    assert_rows_equal(
        packed_df.filter("piece = 0").select("doc_id"),
        [row[:1] for row in CLEAN_DOCS + LONG_DOCS],
    )
    assert packed_df.filter(
        "offset + length > 2048 OR length(ids) != 4 * length"
    ).isEmpty()


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_conflicting_columns(
    spark, folder, name, stage
):
    rows = [
        *CLEAN_DOCS,
        CLEAN_DOCS[50],
        *((doc_id, text, None) for doc_id, text in EDGE_CASE_ROWS),
    ]
    docs_df = add_conflicting_columns(
        make_df(spark, SCHEMA, rows), "score rejected fingerprint length row"
    )
    result_df = stage(spark, docs_df, folder)
    if name == "packing":
        assert_rows_equal(
            result_df.filter("piece = 0").select("doc_id"), [row[:1] for row in rows]
        )
    else:
        assert result_df.dtypes == docs_df.dtypes
        expected_duplicates = [] if name == "near_duplicates" else [CLEAN_DOCS[50]]
        assert_rows_equal(
            result_df.filter("doc_id < 200").select(docs_df.columns[:3]),
            CLEAN_DOCS + expected_duplicates,
        )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_documents(spark, tmp_path, [])).collect() == []
    )
