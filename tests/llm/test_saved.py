"""Test that models and indexes return the same results after a save/load round trip."""

from __future__ import annotations

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    make_embeddings_df,
    generate_text,
)
from tests.support import assert_rows_equal, make_df
from tillworks.llm import (
    approximation_files,
    language_id,
    learned_partitions,
    main_text,
    quality_rules,
)
from tillworks.llm.rule_fitting import Condition
from tillworks.scratch import released_afterwards


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path / "saved")


@pytest.fixture(scope="module")
def vectors(spark):
    return make_embeddings_df(
        spark, enumerate(np.random.default_rng(1).normal(size=(400, 5)).tolist())
    )


def test_two_level_index_loads_after_scratch_cleanup(spark, vectors, folder):
    query_df = vectors.filter("vec_id % 40 = 0")
    with released_afterwards(spark):
        index = learned_partitions.build_index(vectors, partitions=12, sample_size=64)
        expected = learned_partitions.search(index, query_df, 5, probes=2).collect()
        index.save(folder)
    loaded = learned_partitions.load(spark, folder)
    assert len(loaded.router.within) < loaded.router.partitions
    assert_rows_equal(
        learned_partitions.search(loaded, query_df, 5, probes=2), expected
    )


def test_approximation_file_round_trip_preserves_scale(spark, vectors, folder):
    query_df = vectors.filter("vec_id % 40 = 0")
    with released_afterwards(spark):
        index = approximation_files.build_approximation_file(
            vectors, scale=10, block_rows=100
        )
        expected = approximation_files.search(index, query_df, 5).collect()
        index.save(folder)
    loaded = approximation_files.load(spark, folder)
    assert_rows_equal(approximation_files.search(loaded, query_df, 5), expected)


@pytest.mark.parametrize("languages", [[], ["ru", "de", "en"]])
def test_language_centroids_round_trip(spark, folder, languages):
    rows = [
        (lang, generate_text(seed, 30, lang))
        for lang in languages
        for seed in range(60)
    ]
    model = language_id.train(make_df(spark, "lang string, text string", rows))
    language_id.save(spark, model, folder)
    docs_df = make_documents_df(
        spark,
        [
            *EDGE_CASE_ROWS,
            (1, generate_text(99, 40, "de")),
            (2, generate_text(99, 40, "fr")),
        ],
    )
    loaded = language_id.load(spark, folder)
    assert_rows_equal(
        language_id.identify(docs_df, loaded), language_id.identify(docs_df, model)
    )


def test_quality_rules_round_trip(spark, folder):
    rule = (Condition(4, True, 0.1 + 0.2), Condition(0, False, 7.5))
    model = quality_rules.RuleEnsemble(1 / 3, ((rule, -2.25), (rule[:1], 1e-5)))
    quality_rules.save(spark, model, folder)
    assert quality_rules.load(spark, folder) == model


def test_rejects_missing_path_overwrite_and_wrong_model_type(spark, folder):
    with pytest.raises(FileNotFoundError):
        main_text.load(spark, folder)
    model = main_text.ContentModel(main_text.PRIOR_WEIGHTS)
    main_text.save(spark, model, folder)
    with pytest.raises(FileExistsError):
        quality_rules.save(spark, quality_rules.RuleEnsemble(0.0), folder)
    with pytest.raises(ValueError, match="page model"):
        quality_rules.load(spark, folder)
    assert main_text.load(spark, folder) == model
