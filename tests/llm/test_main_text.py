"""Test belief propagation against brute force and main text extraction on synthetic pages."""

from __future__ import annotations

import html
import itertools
import re

import numpy as np
import pytest

from tests.llm.corpora import generate_text, add_conflicting_columns
from tests.support import assert_rows_equal, make_df
from tillworks.llm import dom, main_text, queries
from tillworks.llm.tree_field import Forest

LAYOUTS = {
    "semantic": """<header><h1>Site</h1><nav>{menu}</nav></header><main><article>{article}</article>
        <section id="comments"><article><p>{long}</p></article></section></main>
        <aside><h3>More</h3><p>{other}</p></aside><footer><p>{other}</p></footer>""",
    "named": """<div class="cookie-notice"><p>{other}</p><button>OK</button></div>
        <div id="topNav">{menu}</div><div class="page has-sidebar"><div class="post">{article}</div>
        <div class="sidebar"><p>{other}</p></div></div><div class="comment"><p>{other}</p></div>""",
    "interrupted": """<article><header>{headline}</header><div class="ad-slot">{other}</div>{body}
        <form><p>{other}</p><input></form><div class="share">{menu}</div><p hidden>{other}</p>
        <footer>{other}</footer><div class="comments"><p>{long}</p></div></article>""",
    "unnamed": """<div class="x1">{menu}</div><div class="x2">{other}</div>
        <div class="x3">{article}</div><div class="x4">&copy; {other}</div>""",
    "table": """<form><table><tr><td>{menu}<td>{article}<td>{other}</table></form>""",
    "tagged_like_furniture": """<article class="post category-social tag-search">{article}</article>
        <div id="comments"><p>{long}</p></div>""",
    "wrapped_in_a_form": """<form><div id="nav">{menu}</div><div class="sidebar-layout">{article}
        </div></form><div class="comments"><h1>Yours</h1><p>{long}</p></div>""",
    "joined_names": """<div id="mainmenu">{menu}</div><div id="maincontent">{article}
        <div class="adbox"><p>{other}</p></div><div class="commentlist"><p>{long}</p></div>
        <div aria-hidden="true">{other}</div></div><div id="sitefooter"><p>{other}</p></div>""",
    "two_columns": """<div id="content"><div class="entry">{article}</div>
        <div id="right"><h3>About</h3><p>{other}</p>{menu}</div></div>""",
    "teasers": """<main><article><h1><a href=/>Older</a></h1></article><article>{article}</article>
        <section><article><h3><a href=/>Newer</a></h3><p>{other}</p></article></section></main>""",
    "replies_within": """<article>{article}<div><h2>Related posts</h2><p>{other}</p></div>
        <article><p>{long}</p></article></article>""",
    "announced_comments": """<div>{menu}</div><div>{article}<h3>2 Comments</h3><p>{long}</p>
        <h4>Ann</h4>{other}</div>""",
    "unannounced_comments": """<div>{menu}</div><div>{article}</div>
        <div><div><a href=/>Ann</a><p>{long}</p></div><div><p>{other}</p></div></div>""",
    "a_box_for_each_block": """<div>{menu}</div><div><div>{headline}</div><div>{p[1]}{p[2]}</div>
        <div><div>{p[3]}</div></div><div><div>{p[4]}</div></div></div><div>&copy; {other}</div>""",
    "headline_in_a_header": """<nav>{menu}</nav><main><header>{headline}</header>{body}</main>""",
    "headline_outside": """<nav>{menu}</nav><div>{headline}<article>{body}</article></div>""",
    "site_title_first": """<div><h1>Site</h1>{menu}</div><div>{article}</div>""",
    "second_rank_headline": """<div><h1>Site</h1>{menu}</div><div><div><h2>{blocks[0]}</h2></div>
        <div>{body}</div></div>""",
    "sections": """<div>{menu}</div><div><section>{headline}{p[1]}{p[2]}</section>
        <section>{p[3]}</section><section>{p[4]}</section></div>""",
    "flat": """{headline}{p[1]}<div><h2>{blocks[2]}</h2>{p[3]}</div>{p[4]}""",
    "anchors": """<div>{menu}</div><div><a name="top">{headline}{p[1]}
        <h2 id="related-work">{blocks[2]}</h2>{p[3]}{p[4]}</div>""",
}


def make_page(layout: str, seed: int) -> tuple[str, str]:
    """Return the HTML of a synthetic page and its expected main text."""
    blocks = [
        " ".join(generate_text(seed + i, size).split())
        for i, size in enumerate([6, 60, 2, 30, 90])
    ]
    paragraphs = [f"<p>{block}</p>" for block in blocks]
    headline = f"<h1>{blocks[0]}</h1>"
    body = "".join(paragraphs[1:])
    links = "".join(
        f"<li><a href=/>{word}</a>" for word in generate_text(-seed, 5).split()
    )
    rendered = LAYOUTS[layout].format(
        article=headline + body,
        headline=headline,
        body=body,
        p=paragraphs,
        blocks=blocks,
        menu=f"<ul>{links}</ul>",
        other=generate_text(seed + 50, 12),
        long=generate_text(seed + 60, 400),
    )
    head = "<head><title>Site</title><style>p{}</style><script>say('<p>no</p>')</script></head>"
    return f"<!DOCTYPE html><html>{head}<body>{rendered}</body></html>", "\n\n".join(
        blocks
    )


def make_pages_df(spark, rows):
    return add_conflicting_columns(
        make_df(spark, "html string, wanted string", rows), "text draw main_text"
    )


def assert_extracts(spark, model, rows) -> None:
    extracted_df = main_text.extract(make_pages_df(spark, rows), model)
    assert_rows_equal(extracted_df.select("html", "text"), rows)


@pytest.fixture(scope="module")
def model(spark, year) -> main_text.ContentModel:
    return main_text.train(spark.read.parquet(f"{year}/pages.parquet"))


def test_marginals_match_brute_force():
    rng = np.random.default_rng(1)
    trees = [[-1, 0, 0, 1, 1, 4, 0], [-1], [-1, 0]]
    forest = Forest(
        [(parents, rng.normal(size=(len(parents), 3))) for parents in trees]
    )
    weights = rng.normal(size=7)
    children = np.flatnonzero(forest.parents >= 0)

    labellings = np.array(list(itertools.product([0, 1], repeat=10)))
    edge_states = 2 * labellings[:, forest.parents[children]] + labellings[:, children]
    pair_counts = np.array([np.bincount(row, minlength=4) for row in edge_states])
    potentials = np.exp(
        labellings @ forest.features @ weights[:3] + pair_counts @ weights[3:]
    )
    marginals, expected_pair_counts = forest.marginals(weights)
    assert marginals == pytest.approx(potentials @ labellings / potentials.sum())
    assert expected_pair_counts == pytest.approx(
        potentials @ pair_counts / potentials.sum()
    )


@pytest.mark.parametrize(
    ("source", "blocks"),
    [
        ("<p>a &amp;lt; <b>b</b>c\n\t d<br>e&nbsp;&#233;", ["a &lt; bc d e é"]),
        ("<p><b>open<br><p>next</p>after<hr>rule", ["open", "next", "after", "rule"]),
        (
            "<ul><li>one<li>two<ul><li>inner</ul></ul></div></p>end",
            ["one", "two", "inner", "end"],
        ),
        (
            "<body hidden><b><p>bold</b> plain</p>loose</p>end",
            ["bold plain", "loose", "end"],
        ),
        ("a<!-- <p>no</p> -->b<![odd[ x ]]>c<script>1 < 2</script>d", ["abcd"]),
        ("<p hidden>no<p>yes<span style='display: none'>no</span><svg/>!", ["yes!"]),
        ("1 < 2 &#" + "9" * 5000 + ";", ["1 < 2 �"]),
    ],
)
def test_parses_text_blocks_from_malformed_html(source, blocks):
    assert [node.text for node in dom.parse(source) if node.text] == blocks


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_from_unseen_layouts(spark, model, layout):
    assert_extracts(
        spark, model, [make_page(layout, seed) for seed in range(0, 500, 100)]
    )


def test_keeps_article_in_wrapper_with_boilerplate_class(spark, model):
    source, text = make_page("named", 1)
    assert_extracts(spark, model, [(source.replace("h1>", "h2>"), text)])


def test_keeps_article_section_titled_comments(spark, model):
    blocks = [
        "Style",
        "Write plainly.",
        "Comments",
        "Say why.",
        "Names",
        "Keep them short.",
    ]
    source = "<article><h1>{}</h1><p>{}<h2>{}</h2><p>{}<h2>{}</h2><p>{}".format(*blocks)
    assert_extracts(spark, model, [(source, "\n\n".join(blocks))])


@pytest.mark.parametrize(
    ("names", "title", "is_chapter"),
    [
        ('id="binary-search"', "Binary search", True),
        ('id="social-insects" class="level2"', "Social insects", True),
        ('id="binary-search" class="advert"', "Binary search", False),
        ('id="site-search"', "Find a page", False),
        ('id="newsletter"', "Newsletter", False),
        ('id="related-posts"', "Related posts", False),
        ('id="reader-comments"', "Reader comments", False),
    ],
)
def test_distinguishes_heading_slugs_from_boilerplate_ids(
    spark, model, names, title, is_chapter
):
    first, second = (" ".join(generate_text(seed, 40).split()) for seed in (1, 2))
    source = f"""<article><h1>Guide</h1><section id="first-steps"><h2>First steps</h2><p>{first}
        </section><section {names}><h2>{title}</h2><p>{second}</section></article>"""
    blocks = ["Guide", "First steps", first, *([title, second] if is_chapter else [])]
    assert_extracts(spark, model, [(source, "\n\n".join(blocks))])


@pytest.mark.parametrize("unlabelled", [0, 2000])
def test_explicit_labels_change_extraction_even_when_sparse(spark, unlabelled):
    def make_body_only_example(seed: int) -> tuple[str, str]:
        source, text = make_page("unnamed", seed)
        return source, text.partition("\n\n")[2]

    rows = [make_body_only_example(seed) for seed in range(0, 3000, 100)]
    rows += [(f"<main><h1>Page {i}</h1></main>", None) for i in range(unlabelled)]
    trained_model = main_text.train(
        make_pages_df(spark, rows), "wanted", max_pages=30, pull=0.01
    )
    assert_extracts(spark, trained_model, [make_body_only_example(5000)])


def test_handles_edge_case_and_very_long_pages(spark, model):
    sentence = "A sentence of the article."
    long_page = (
        f"<article>{f'<p>{sentence}' * 30_000}</article>",
        "\n\n".join([sentence] * 30_000),
    )
    nested_page = (f"<article>{'<div>' * 5000}<p>{sentence}", sentence)
    empty_pages = [
        (None, ""),
        ("", ""),
        ("", ""),
        ("<nav><a>Home</a></nav><footer>Bye.</footer>", ""),
    ]
    assert_extracts(
        spark, model, [*empty_pages, (sentence, sentence), long_page, nested_page]
    )


@pytest.mark.parametrize("rows", [[], [(None, ""), make_page("unnamed", 1)]])
def test_falls_back_to_prior_weights_without_labelled_pages(spark, rows):
    prior_model = main_text.train(make_pages_df(spark, rows))
    assert prior_model.weights == main_text.PRIOR_WEIGHTS
    assert_extracts(spark, prior_model, rows)


def test_query_extracts_articles_from_unseen_pages(spark, sample, year):
    def extract_article(source: str) -> str:
        blocks = re.split(
            "<p>|</h1>", re.search("<article>(.*)</article>", source, re.DOTALL)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    pages_df = spark.read.parquet(f"{year}/pages.parquet")
    expected = [
        (row.page_id, row.url, extract_article(row.html)) for row in pages_df.collect()
    ]
    assert_rows_equal(
        queries.page_texts(spark, year), [(*row, len(row[2])) for row in expected]
    )
    sample_model = main_text.train(spark.read.parquet(f"{sample}/pages.parquet"))
    assert_rows_equal(main_text.extract(pages_df, sample_model).drop("html"), expected)
