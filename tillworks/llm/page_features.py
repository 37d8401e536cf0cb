"""Extract DOM node features from text, position relative to the headline, and markup.

Features are signals rather than hard rules: the model in ``main_text`` learns their weights.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import numpy as np

from tillworks.llm.dom import (
    COMMENT_NAMES,
    BOILERPLATE_NAMES,
    HEADING_TAGS,
    ITEM_TAGS,
    PARAGRAPH_TAGS,
    Node,
    propagate_flags,
    parse,
)

# Feature order: text and position features first, then markup features.
TEXT_FEATURES = (
    "element",
    "element_links",
    "text",
    "text_links",
    "text_length",
    "ends_sentence",
    "legal_words",
    "in_paragraph",
    "in_headline",
    "in_story",
    "before_headline",
)
MARKUP_FEATURES = ("furniture", "in_furniture", "in_article", "beside_article")

# A block's content score is the square root of its length, with the length capped at this value,
# so that a few paragraphs outweigh one very long comment.
FULL_PARAGRAPH_LENGTH = 600
# Boilerplate needs this many times as much text to outrank a headline or article outside it.
WRAPPER_ODDS = 10

_LEGAL_WORDS = re.compile(
    r"©|all rights reserved|uses? cookies|privacy policy", re.IGNORECASE
)
# Full-match patterns for the headings of comment sections and related-article sections.
_COMMENTS_HEADING = re.compile(
    r"(\d+ |(reader|user)s?'? )?(comments?|comentarios|commentaires|kommentare|replies)[ (\d):]*"
    r"|\d+ responses?|leave a (comment|reply)",
    re.IGNORECASE,
)
_TEASERS_HEADING = re.compile(
    r"related|(more|popular|recent|related) (articles|news|posts|stories)"
    r"|read next|you (may|might) also like",
    re.IGNORECASE,
)


def read(html: str) -> list[Node]:
    """Parse a page and refine its name-based boilerplate flags using element content."""
    nodes = parse(html)
    _unmark_heading_anchors(nodes)
    _unmark_content_wrappers(nodes)
    in_boilerplate = propagate_flags(nodes, [node.furniture for node in nodes])
    start = next(
        (i for i, n in enumerate(nodes) if n.tag == "h1" and not in_boilerplate[i]), 0
    )
    _mark_boilerplate_sections(nodes, start)
    _mark_nested_comments(nodes, start)
    return nodes


def _nearest_flagged_ancestors(nodes: list[Node], flags: list[bool]) -> list[int]:
    """Return the index of each node's nearest flagged ancestor-or-self, defaulting to the root."""
    nearest = [0] * len(nodes)
    for index, node in enumerate(nodes[1:], start=1):
        nearest[index] = index if flags[index] else nearest[node.parent]
    return nearest


def _unmark_heading_anchors(nodes: list[Node]) -> None:
    """Clear the boilerplate flag where an id is just its heading's slug, e.g. "binary-search".

    Applies to groups of siblings with such ids when at most half are flagged as boilerplate. An
    element keeps its flag if its heading is itself a boilerplate name, or introduces comments or
    related articles.
    """

    def normalize(text: str) -> str:
        return "".join(filter(str.isalnum, text.lower()))

    siblings: dict[tuple, list[Node]] = defaultdict(list)
    for index, node in enumerate(nodes[:-2]):
        if not node.anchor:
            continue
        heading = nodes[index + 1]
        title = nodes[index + 2].text
        boilerplate_match = _COMMENTS_HEADING.fullmatch(
            title
        ) or _TEASERS_HEADING.fullmatch(title)
        is_slug = heading.tag in HEADING_TAGS and normalize(title) == normalize(
            node.anchor
        )
        if (
            is_slug
            and not boilerplate_match
            and normalize(title) not in BOILERPLATE_NAMES
        ):
            siblings[node.parent, node.tag, heading.tag].append(node)
    for sections in siblings.values():
        if 2 * sum(section.furniture for section in sections) <= len(sections):
            for section in sections:
                section.furniture = False


def _unmark_content_wrappers(nodes: list[Node]) -> None:
    """Clear the boilerplate flag on elements that wrap the main content.

    A wrapper contains the headline and more body text than the page has outside boilerplate. If
    there is no headline, an element with an article-like name is used instead. Page headers and
    comments are never treated as wrappers.
    """

    def is_header_or_comment(node: Node) -> bool:
        is_comment = bool(node.names) and node.names <= COMMENT_NAMES
        return node.furniture and (node.tag == "header" or is_comment)

    regions = _nearest_flagged_ancestors(nodes, [node.furniture for node in nodes])
    excluded = propagate_flags(nodes, list(map(is_header_or_comment, nodes)))
    headlines = [
        i for i, node in enumerate(nodes) if node.tag == "h1" and not excluded[i]
    ]
    articles = [i for i, node in enumerate(nodes) if node.article and not excluded[i]]
    candidates = headlines or articles
    in_article = propagate_flags(nodes, [node.tag == "article" for node in nodes])
    if any(in_article[i] and not regions[i] for i in candidates):
        return
    text_lengths: Counter[int] = Counter()
    for node, region in zip(nodes, regions):
        if node.text and nodes[node.parent].tag not in HEADING_TAGS:
            text_lengths[region] += node.characters - node.linked
    if not all(regions[index] for index in headlines + articles):
        text_lengths[0] *= WRAPPER_ODDS
    wrapper = max([0, *(regions[i] for i in candidates)], key=text_lengths.__getitem__)
    while wrapper:
        nodes[wrapper].furniture = False
        wrapper = regions[nodes[wrapper].parent]


def _mark_boilerplate_sections(nodes: list[Node], start: int) -> None:
    """Flag a heading such as "3 comments" and its following siblings as boilerplate.

    If a regular heading of the same or higher rank follows, the section is treated as part of the
    main content and is not flagged.
    """
    section_starts: dict[int, int] = {}
    for index, node in enumerate(nodes[start + 1 : -1], start=start + 1):
        if node.tag not in HEADING_TAGS:
            continue
        title = nodes[index + 1].text
        is_first_child = index == node.parent + 1
        if (
            _COMMENTS_HEADING.fullmatch(title)
            or is_first_child
            and _TEASERS_HEADING.fullmatch(title)
        ):
            section_starts.setdefault(node.parent, index)
        elif (
            node.parent in section_starts
            and node.tag <= nodes[section_starts[node.parent]].tag
        ):
            del section_starts[node.parent]
    for index, node in enumerate(nodes):
        node.furniture |= index >= section_starts.get(node.parent, len(nodes))


def _mark_nested_comments(nodes: list[Node], start: int) -> None:
    """Flag nested articles as comments when they follow the outer article's own paragraphs."""
    nearest_article = _nearest_flagged_ancestors(
        nodes, [node.tag == "article" for node in nodes]
    )
    articles_with_body = set()
    for node in nodes[start + 1 :]:
        outer = nearest_article[node.parent]
        if outer and node.tag == "p" and nodes[node.parent].tag != "header":
            articles_with_body.add(outer)
        node.furniture |= node.tag == "article" and outer in articles_with_body


def _select_headline(candidates: list[int], content_scores: list[float]) -> int:
    """Return the first candidate whose following content scores at least half the maximum."""
    ends = [*candidates[1:], len(content_scores)]
    scores = [sum(content_scores[start:end]) for start, end in zip(candidates, ends)]
    max_score = max(scores, default=0)
    return next(
        (index for index, score in zip(candidates, scores) if 2 * score >= max_score), 0
    )


def _find_densest_container(
    nodes: list[Node], content_scores: list[float]
) -> tuple[int, float]:
    """Return the top container's index and score, counting its own and its children's text."""
    containers = [0] * len(nodes)
    scores = [0.0] * len(nodes)
    for index, node in enumerate(nodes[1:], start=1):
        use_parent = (
            node.text
            or node.tag in PARAGRAPH_TAGS
            or (node.tag in ITEM_TAGS and node.tag != "td")
        )
        container = containers[index] = containers[node.parent] if use_parent else index
        scores[container] += content_scores[index]
        scores[max(nodes[container].parent, 0)] += content_scores[index] / 2
    return scores.index(max(scores)), max(scores)


def _find_article(
    nodes: list[Node],
    content_scores: list[float],
    headlines: list[int],
    is_article_tag: list[bool],
) -> tuple[int, int]:
    """Return the headline and its nearest ancestor that is an article tag or contains body text.

    A heading whose only common ancestor with the densest content spans the whole page may be the
    site title, so the next of ``headlines`` is tried. Falls back to the densest container.
    """
    subtree_scores = list(content_scores)
    section_counts = Counter()
    for index in range(len(nodes) - 1, 0, -1):
        subtree_scores[nodes[index].parent] += subtree_scores[index]
        if nodes[index].tag == "section" and subtree_scores[index]:
            section_counts[nodes[index].parent] += 1
    densest, max_score = _find_densest_container(nodes, content_scores)

    def contains_body(index: int) -> bool:
        tag = nodes[index].tag
        parent = nodes[index].parent
        is_fragment = (
            tag in HEADING_TAGS
            or tag == "header"
            or tag == "section"
            and section_counts[parent] > 1
        )
        return not is_fragment and 2 * subtree_scores[index] >= max_score

    for headline in headlines:
        root = headline
        while root and not (is_article_tag[root] or contains_body(root)):
            root = nodes[root].parent
        if (
            is_article_tag[root]
            or root == densest
            or nodes[root].characters < nodes[0].characters
        ):
            return headline, root
    return headlines[0], densest


def _subtree_mask(nodes: list[Node], root: int) -> list[bool]:
    return propagate_flags(nodes, [index == root for index in range(len(nodes))])


def features(nodes: list[Node], markup: bool = True) -> np.ndarray:
    """Return a row of ``TEXT_FEATURES`` and ``MARKUP_FEATURES`` for each node.

    If ``markup`` is false, the nodes' boilerplate and article flags are ignored.
    """
    in_boilerplate = propagate_flags(
        nodes, [markup and node.furniture for node in nodes]
    )
    article_flags = [
        markup and node.article and not excluded
        for node, excluded in zip(nodes, in_boilerplate)
    ]
    is_article_tag = [
        is_article and node.tag == "article"
        for node, is_article in zip(nodes, article_flags)
    ]
    nearest_article = _nearest_flagged_ancestors(
        nodes, is_article_tag if any(is_article_tag) else article_flags
    )
    content_scores = [
        (
            math.sqrt(min(node.characters - node.linked, FULL_PARAGRAPH_LENGTH))
            if node.text and not excluded and nodes[node.parent].tag != "h1"
            else 0.0
        )
        for node, excluded in zip(nodes, in_boilerplate)
    ]
    headlines = []
    for tag in ("h1", "h2"):
        headings = [
            i
            for i, node in enumerate(nodes)
            if node.tag == tag and not in_boilerplate[i]
        ]
        headlines.append(
            _select_headline(
                [index for index in headings if nearest_article[index]] or headings,
                content_scores,
            )
        )
    headline, content_root = _find_article(
        nodes, content_scores, headlines, is_article_tag
    )
    in_content = _subtree_mask(nodes, content_root)
    in_article = _subtree_mask(nodes, nearest_article[content_root])
    # Without a headline to identify the main article, include all articles.
    if not (nearest_article[content_root] and in_article[headline]):
        in_article = list(map(bool, nearest_article))

    rows = []
    for index, node in enumerate(nodes):
        link_density = node.linked / max(node.characters, 1)
        if not node.text:
            rows.append(
                (
                    1,
                    link_density,
                    0,
                    0,
                    0,
                    0,
                    0,
                    0,
                    0,
                    0,
                    0,
                    markup and node.furniture,
                    0,
                    0,
                    0,
                )
            )
            continue
        parent_tag = nodes[node.parent].tag
        rows.append(
            (
                *(0, 0, 1, link_density, math.log10(min(node.characters, 1000) / 50)),
                node.text.endswith((".", "!", "?", '"', "”", "。")),
                node.characters < 400 and _LEGAL_WORDS.search(node.text) is not None,
                *(
                    parent_tag in PARAGRAPH_TAGS,
                    parent_tag == "h1" and node.parent == headline,
                ),
                *(
                    in_content[index],
                    index < headline,
                    0,
                    in_boilerplate[index],
                    in_article[index],
                ),
                in_article[content_root] and not in_article[index],
            )
        )
    return np.array(rows, np.float32)
