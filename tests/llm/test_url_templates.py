"""Test URL rules and path templates on synthetic sites."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col

from tests.llm.corpora import add_conflicting_columns
from tests.support import assert_rows_equal, make_df
from tillworks.llm import queries, url_templates
from tillworks.llm.url_templates import TreeSettings, UrlRule


def classify_urls(spark, labelled_urls, rules=(), settings=TreeSettings()):
    rows = [(page_id, *page) for page_id, page in enumerate(labelled_urls)]
    pages_df = make_df(spark, "page_id long, url string, spam boolean", rows)
    pages_df = add_conflicting_columns(pages_df, "host path rule template is_bad")
    return url_templates.judge(pages_df, rules, col("spam"), settings)


def make_labelled_urls(
    prefix: str, num_bad: int, num_good: int, num_unlabelled: int = 0
) -> list[tuple]:
    labels = [True] * num_bad + [False] * num_good + [None] * num_unlabelled
    return [(f"{prefix}/{len(prefix)}0{i}", label) for i, label in enumerate(labels)]


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            "http://A.Example.NET/en/1?x=/y#z",
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/1", "example.net", "/EN/1", "net/", "block"),
        ("http://myexample.net/en/1", "myexample.net", "/en/1", "net/", "block"),
        ("https://example.com/de/", "example.com", "/de/", "example.com/de/", "block"),
        ("https://example.com/de", "example.com", "/de", None, "allow"),
        ("ftp://org/fr/a://b", "org", "/fr/a://b", "org/fr/", "allow"),
        ("http://a.net", "a.net", "", None, "allow"),
        ("http://a.net?next=/b", "a.net", "", None, "allow"),
        ("http://a.net:80/", "a.net:80", "/", None, "allow"),
        ("http://Ä.planet/a\nb#c", "Ä.planet", "/a\nb", None, "allow"),
        ("example.net/en/1", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    verdicts_df = classify_urls(
        spark, [(case[0], None) for case in cases], queries.URL_RULES
    )
    expected = [(page_id, *case[1:]) for page_id, case in enumerate(cases)]
    assert_rows_equal(verdicts_df.drop("template", "bad_share"), expected)


def test_templates_are_generalised_merged_and_classified_per_host(spark):
    labelled_urls = [
        *make_labelled_urls("http://a.test/news", 1, 19, 1),
        *make_labelled_urls("http://a.test/sport", 0, 10),
        *make_labelled_urls("http://a.test/debates", 18, 22),
        *make_labelled_urls("http://a.test/tag", 20, 0, 2),
        *make_labelled_urls("http://a.test/search", 9, 1),
        *make_labelled_urls("http://a.test/unjudged", 0, 0, 10),
        *make_labelled_urls("http://b.test/tag", 0, 10),
        ("http://c.test/only-page/v2.html", True),
    ]
    templates_df = (
        classify_urls(spark, labelled_urls)
        .groupBy("host", "template", "bad_share", "verdict")
        .count()
    )
    expected = [
        ("a.test", "/{news,...}/<number>", 1.4 / 32, "allow", 31),
        ("a.test", "/debates/<number>", 18.4 / 42, "allow", 40),
        ("a.test", "/{tag,...}/<number>", 29.4 / 32, "block", 32),
        ("a.test", "/unjudged/<number>", 0.2, "allow", 10),
        ("b.test", "/tag/<number>", 0.4 / 12, "allow", 10),
        ("c.test", "/<word>/<code>", 1.4 / 3, "allow", 1),
    ]
    assert_rows_equal(templates_df, expected)


def test_rules_override_tree_and_ties_resolve_to_block(spark):
    rules = [UrlRule(verdict, "a.test", "/tag/1700") for verdict in ("allow", "block")]
    rules.append(UrlRule("allow", "a.test", "/tag/1709"))
    verdicts_df = classify_urls(
        spark, make_labelled_urls("http://a.test/tag", 30, 0), rules
    )
    assert_rows_equal(
        verdicts_df.where("verdict = 'allow'").select("path"), [("/tag/1709",)]
    )
    with pytest.raises(ValueError, match="verdict"):
        classify_urls(spark, [], [UrlRule("maybe", "a.test", "/")])


def test_long_paths_are_not_truncated_and_duplicate_rows_are_counted(spark):
    long_path = "/loop" * 50_000
    rows = [
        (None, "http://a.test/"),
        *[(1, f"http://a.test{long_path}")] * 8,
        (2, f"http://a.test{long_path}/x"),
    ]
    pages_df = make_df(spark, "page_id long, url string", rows)
    verdicts_df = url_templates.judge(pages_df, settings=TreeSettings(levels=2))
    expected = [
        (None, "/", "/"),
        *[(1, long_path, long_path)] * 8,
        (2, f"{long_path}/x", "/loop/<path>"),
    ]
    assert_rows_equal(verdicts_df.select("page_id", "path", "template"), expected)


def test_suspect_label_matches_whole_words_only(spark):
    cases = [
        ("http://Casino-7.test/", True),
        ("http://roads.test/", None),
        (None, None),
    ]
    urls_df = make_df(spark, "url string, wanted boolean", cases)
    assert_rows_equal(
        urls_df.select("url", url_templates.suspect_label(col("url"))), cases
    )


def test_empty_input_returns_no_verdicts(spark):
    assert classify_urls(spark, []).collect() == []


def test_query_classifies_every_page_and_tree_blocks_some(spark, year):
    verdicts_pdf = queries.url_verdicts(spark, year).toPandas()
    assert len(verdicts_pdf) == spark.read.parquet(f"{year}/pages.parquet").count()
    assert 0 < (verdicts_pdf[verdicts_pdf.rule.isna()].verdict == "block").mean() < 0.3
