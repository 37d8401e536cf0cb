"""Main text extraction from web pages using a graphical model over the DOM tree.

A text block is content if it belongs to the article, and an element is content if it contains such
a block (see ``dom`` and ``page_features``). The model (see ``tree_field``) is trained on a bounded
sample of labelled pages. Inference is a single scan without a shuffle, in which each task processes
trees in batches.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, isnotnull, lit, xxhash64

from tillworks.llm import saved
from tillworks.llm.batches import make_single_row_batch, slice_texts_by_bytes
from tillworks.llm.dom import PARAGRAPH_TAGS, Node, propagate_flags
from tillworks.llm.inputs import hash_sample, sanitize_text
from tillworks.llm.page_features import MARKUP_FEATURES, TEXT_FEATURES, features, read
from tillworks.llm.tree_field import Forest
from tillworks.scratch import temporarily

BLOCK_SEPARATOR = "\n\n"
FEATURES = (*TEXT_FEATURES, *MARKUP_FEATURES)
PAIRS = ("neither", "only_child", "only_parent", "both")

# Initial weights and regularisation target, in log odds. A weight keeps this value if its feature
# never occurs in the labelled pages.
PRIOR_WEIGHTS = {
    "element_links": -1.0,
    "text": -2.0,
    "text_links": -4.0,
    "text_length": 1.0,
    "legal_words": -2.0,
    "in_headline": 3.0,
    "in_story": 4.0,
    "furniture": -4.0,
    "in_furniture": -16.0,
    "in_article": 4.0,
    "beside_article": -4.0,
    "only_child": -4.0,
}

_MODEL_KIND = "page model"


@dataclass(frozen=True)
class ContentModel:
    """Feature weights for ``FEATURES`` and pairwise potentials for ``PAIRS``."""

    weights: dict[str, float]

    def vector(self) -> np.ndarray:
        """Return the weights in the order that ``Forest`` expects."""
        return np.array([self.weights.get(name, 0.0) for name in (*FEATURES, *PAIRS)])


def save(spark: SparkSession, model: ContentModel, path: str) -> None:
    """Save a model to a new directory that ``load`` can read."""
    saved.write(spark, path, _MODEL_KIND, {"weights": model.weights})


def load(spark: SparkSession, path: str) -> ContentModel:
    """Load a model written by ``save``."""
    return ContentModel(**saved.read_metadata(spark, path, _MODEL_KIND))


def _join_content_text(nodes: list[Node], content: Iterable[bool]) -> str:
    return BLOCK_SEPARATOR.join(
        node.text
        for node, is_content in zip(nodes, content)
        if is_content and node.text
    )


def _labels_from_markup(nodes: list[Node]) -> list[bool] | None:
    """Derive weak labels from a page's single ``article`` element, falling back to ``main``."""
    in_boilerplate = propagate_flags(nodes, [node.furniture for node in nodes])
    for tag in ("article", "main"):
        tag_matches = [
            node.tag == tag and not is_boilerplate
            for node, is_boilerplate in zip(nodes, in_boilerplate)
        ]
        if sum(tag_matches) == 1:
            prose_flags = [
                2 * n.linked < n.characters or nodes[n.parent].tag in PARAGRAPH_TAGS
                for n in nodes
            ]
            flags = zip(
                propagate_flags(nodes, tag_matches), in_boilerplate, prose_flags
            )
            return [
                in_tag and not is_boilerplate and is_prose
                for in_tag, is_boilerplate, is_prose in flags
            ]
    return None


def _labels(nodes: list[Node], main_text: str | None) -> np.ndarray | None:
    if main_text is None:
        content = _labels_from_markup(nodes)
    else:
        content_blocks = {
            " ".join(block.split()) for block in main_text.split(BLOCK_SEPARATOR)
        }
        content = [node.text in content_blocks for node in nodes]
    if content is None:
        return None
    labels = np.array(
        [bool(node.text) and is_content for node, is_content in zip(nodes, content)]
    )
    for index in range(len(nodes) - 1, 0, -1):
        labels[nodes[index].parent] |= labels[index]
    return labels


def _sample_pages(pages: DataFrame, sample_size: int) -> DataFrame:
    """Sample up to ``sample_size`` distinct pages, prioritising those with a ``main_text``.

    The rest are sampled only from pages with an ``article`` or ``main`` tag, however rare they are.
    """
    hashed_df = pages.withColumn("draw", xxhash64("html"))
    has_label = isnotnull("main_text")
    eligible_df = hashed_df.filter(has_label | col("html").rlike("<(?i:article|main)"))
    sampled_hashes: list[int] = []
    with temporarily(
        eligible_df.groupBy("draw").agg(F.max(has_label).alias("given"))
    ) as hashes_df:
        for stratum_df in (hashes_df.filter("given"), hashes_df.filter("NOT given")):
            sampled_df = hash_sample(
                stratum_df,
                col("draw"),
                sample_size - len(sampled_hashes),
                stratum_df.count(),
            )
            sampled_hashes += [row.draw for row in sampled_df.collect()]
    grouped_pages = hashed_df.filter(col("draw").isin(sampled_hashes)).groupBy(
        "draw", "html"
    )
    return grouped_pages.agg(F.max("main_text").alias("main_text")).orderBy("draw")


def train(
    pages: DataFrame,
    label_column: str | None = None,
    max_pages: int = 400,
    max_nodes: int = 1500,
    pull: float = 0.05,
) -> ContentModel:
    """Train on up to ``max_pages`` sampled pages, skipping any with over ``max_nodes`` nodes.

    Labels come from the main text in ``label_column``, with blocks separated by blank lines.
    Labelled pages are sampled first. Other pages are weakly labelled if they have a single
    ``article`` or ``main`` element, and skipped otherwise. Each page is also included with its
    markup features masked so that the model does not depend on them. ``pull`` is the strength of
    regularisation towards ``PRIOR_WEIGHTS``, which are used unchanged if no page is labelled.
    """

    def build_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for html, main_text in zip(batch["html"], batch["main_text"]):
                nodes = read(html.as_py())
                labels = (
                    _labels(nodes, main_text.as_py())
                    if len(nodes) <= max_nodes
                    else None
                )
                parents = np.array([node.parent for node in nodes])
                for use_markup in (True, False) if labels is not None else ():
                    yield make_single_row_batch(
                        parents=parents,
                        features=features(nodes, use_markup),
                        labels=labels,
                    )

    label = col(label_column) if label_column else lit(None)
    labelled_df = pages.select(
        sanitize_text("html"), label.cast("string").alias("main_text")
    )
    examples = (
        _sample_pages(labelled_df, max_pages)
        .mapInArrow(
            build_examples,
            "parents array<long>, features array<float>, labels array<boolean>",
        )
        .toArrow()
    )
    if not len(examples):
        return ContentModel(PRIOR_WEIGHTS)
    parents, node_features, labels = (column.to_numpy() for column in examples.columns)
    forest = Forest(
        [
            (tree, values.reshape(len(tree), -1))
            for tree, values in zip(parents, node_features)
        ]
    )
    weights = forest.fit(
        np.concatenate(labels).astype(float), ContentModel(PRIOR_WEIGHTS).vector(), pull
    )
    return ContentModel(dict(zip((*FEATURES, *PAIRS), weights.tolist())))


def extract(pages: DataFrame, model: ContentModel, threshold: float = 0.5) -> DataFrame:
    """Add ``text``: the blocks of the full ``html`` whose content marginal exceeds ``threshold``.

    Character references are decoded, whitespace within a block is collapsed to one space, and
    blocks are joined in document order with blank lines. Malformed HTML is parsed on a best-effort
    basis. A page that is null, empty or has no content gives an empty string. All rows, including
    duplicates, and columns are preserved; ``text`` is overwritten if present. Empty input gives an
    empty result.
    """
    weights = model.vector()

    @arrow_udf("string")
    def extract_main_text(html_docs: pa.Array) -> pa.Array:
        texts = []
        for chunk in slice_texts_by_bytes(html_docs):
            trees = [read(html) for html in html_docs[chunk].to_pylist()]
            forest = Forest(
                [([node.parent for node in tree], features(tree)) for tree in trees]
            )
            is_content = forest.marginals(weights)[0] > threshold
            texts += map(
                _join_content_text, trees, np.split(is_content, forest.starts[1:])
            )
        return pa.array(texts, pa.string())

    return pages.withColumn("text", extract_main_text(sanitize_text("html")))
