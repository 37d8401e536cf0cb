"""Parse an HTML page into a tree of block elements and text blocks."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import takewhile

# HTML tags, grouped by their role in text extraction.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
IGNORED_TAGS = set(
    "audio button canvas datalist iframe noscript object script select style svg template textarea"
    " title video".split()
)
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | set("blockquote p pre".split())
ITEM_TAGS = set(
    "caption dd dl dt figcaption figure li ol table tbody td tfoot th thead tr ul".split()
)
BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
BLOCK_TAGS = (
    PARAGRAPH_TAGS
    | ITEM_TAGS
    | BOILERPLATE_TAGS
    | set(
        "address article body center details div fieldset hgroup hr legend main section summary".split()
    )
)
# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
IMPLIED_END_TAGS = {
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "li": {"li"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in an element's class, id or role that usually indicate boilerplate or article content.
COMMENT_NAMES = set("comment comments disqus replies reply respond".split())
BOILERPLATE_NAMES = COMMENT_NAMES | set(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb"
    " breadcrumbs complementary consent contentinfo cookie cookies copyright dialog foot footer"
    " gdpr header login masthead menu modal nav navbar navigation newsletter notice pager"
    " pagination popup promo recommended related search share sharing side sidebar signup social"
    " sponsor sponsored subscribe toolbar topbar widget".split()
)
STORY_NAMES = set("article entry post story".split())
ARTICLE_NAMES = STORY_NAMES | {"content", "main"}
# Prefixes and suffixes often concatenated with those keywords: "sitefooter", "commentlist".
NAME_PREFIXES = "bottom global left main page reader right site top user".split()
NAME_SUFFIXES = (
    "area bar block box container form links list section slot wrap wrapper".split()
)
# Words after these qualifiers do not describe the element itself: "has-sidebar", "tag-search".
QUALIFIERS = set("category has no tag with without".split())

_NAME_HINT_PATTERN = re.compile(
    f"(?:{'|'.join(NAME_PREFIXES)})?"
    f"({'|'.join(sorted(BOILERPLATE_NAMES | ARTICLE_NAMES))})"
    f"(?:{'|'.join(NAME_SUFFIXES)})?"
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")


@dataclass(slots=True)
class Node:
    """A block element, or a ``text`` block within one. Character counts cover the whole subtree.

    ``anchor`` is the element's id, unless the element is boilerplate regardless of that id.
    """

    tag: str
    parent: int
    furniture: bool = False
    article: bool = False
    names: frozenset[str] = frozenset()
    anchor: str = ""
    text: str = ""
    characters: int = 0
    linked: int = 0


def _extract_name_hints(tag: str, attributes: dict[str, str]) -> frozenset[str]:
    """Return the boilerplate and article keywords in an element's class, id, role or custom tag."""
    # Skip heading ids, which repeat the heading text to serve as link anchors.
    hint_attrs = ("class", "role") if tag in HEADING_TAGS else ("class", "id", "role")
    names = [name for attr in hint_attrs for name in attributes.get(attr, "").split()]
    words = (
        word.lower()
        for name in ([*names, tag] if "-" in tag else names)
        for word in takewhile(
            lambda w: w.lower() not in QUALIFIERS, _NAME_WORD_PATTERN.findall(name)
        )
    )
    return frozenset(
        match[1] for match in map(_NAME_HINT_PATTERN.fullmatch, words) if match
    )


class _TreeBuilder(HTMLParser):
    """Collects nodes in document order, so a parent always precedes its children."""

    def __init__(self) -> None:
        super().__init__()
        self.nodes = [Node("#page", -1)]
        self._open: list[tuple[str, int]] = [("#page", 0)]
        self._depths: Counter[str] = Counter()
        self._unseen = 0
        self._in_link = False
        self._linked = 0
        self._parts = []

    def end_text(self) -> None:
        """Flush the text buffered since the last block boundary into a text node."""
        if text := " ".join("".join(self._parts).split()):
            link_chars = min(self._linked, len(text))
            self.nodes.append(
                Node(
                    "#text",
                    self._open[-1][1],
                    text=text,
                    characters=len(text),
                    linked=link_chars,
                )
            )
        self._linked, self._parts = 0, []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = {name: value or "" for name, value in attrs}
        hints = _extract_name_hints(tag, attributes) if attributes else frozenset()
        if tag == "a":
            self._in_link = "href" in attributes
        if tag in BLOCK_TAGS:
            self._end_implied(tag)
        if tag in VOID_TAGS:
            self.handle_data(" " if tag == "br" else "")
            return
        node_index = self._open[-1][1]
        is_hidden = (
            tag in IGNORED_TAGS
            or "hidden" in attributes
            or _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
        )
        # Ignore hiding on <html> and <body>, which lasts only until the page's scripts have run.
        if is_hidden and not self._unseen and tag not in ("html", "body"):
            self._unseen = len(self._open)
        is_aria_hidden = attributes.get("aria-hidden") == "true"
        is_boilerplate = is_aria_hidden or self._is_furniture(tag, hints)
        if not self._unseen and (
            tag in BLOCK_TAGS or (is_boilerplate and self._starts_own_block())
        ):
            is_article = tag in ("article", "main") or not hints.isdisjoint(
                ARTICLE_NAMES
            )
            anchor = "" if is_aria_hidden else attributes.pop("id", "")
            if (
                anchor
                and is_boilerplate
                and self._is_furniture(tag, _extract_name_hints(tag, attributes))
            ):
                anchor = ""
            self.nodes.append(
                Node(tag, node_index, is_boilerplate, is_article, hints, anchor)
            )
            node_index = len(self.nodes) - 1
        self._open.append((tag, node_index))
        self._depths[tag] += 1

    def _is_furniture(self, tag: str, hints: frozenset[str]) -> bool:
        boilerplate_hints = (hints & BOILERPLATE_NAMES) | ({tag} & BOILERPLATE_TAGS)
        if boilerplate_hints != {"header"}:
            return bool(boilerplate_hints) and tag not in ("html", "body", "main")
        # Unlike the page header, an article header contains the headline and is not boilerplate.
        in_story = self.nodes[self._open[-1][1]].names & STORY_NAMES
        in_article = self._depths["article"] or self._depths["main"]
        return not (in_story or in_article or hints & (ARTICLE_NAMES - {"main"}))

    def _starts_own_block(self) -> bool:
        in_paragraph = self.nodes[self._open[-1][1]].tag in PARAGRAPH_TAGS
        return not in_paragraph and not any(map(str.strip, self._parts))

    def _end_implied(self, tag: str) -> None:
        tags_to_close = {"p", *IMPLIED_END_TAGS.get(tag, ())}
        while self._open[-1][0] in tags_to_close:
            self.handle_endtag(self._open[-1][0])
        if not self._unseen:
            while (block_tag := self.nodes[self._open[-1][1]].tag) in tags_to_close:
                self.handle_endtag(block_tag)
            self.end_text()

    def handle_endtag(self, tag: str) -> None:
        self._in_link &= tag != "a"
        if tag == "p" and not self._unseen:
            self.end_text()
        if self._depths[tag] and tag not in BLOCK_TAGS and not self._unseen:
            stack_index = next(
                i for i in range(len(self._open) - 1, 0, -1) if self._open[i][0] == tag
            )
            if self._open[stack_index][1] == self._open[stack_index - 1][1]:
                # Close the inline element without closing any block opened after it.
                self._depths[self._open.pop(stack_index)[0]] -= 1
                return
        closed_tag = None
        while self._depths[tag] and closed_tag != tag:
            if self._open[-1][1] != self._open[-2][1]:
                self.end_text()
            closed_tag = self._open.pop()[0]
            self._depths[closed_tag] -= 1
            if len(self._open) <= self._unseen:
                self._unseen = 0

    def handle_data(self, data: str) -> None:
        if not self._unseen:
            self._parts.append(data)
            self._linked += (
                len(data.strip()) if self._in_link and self._depths["a"] else 0
            )

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do; the base class may reject it."""
        return self.parse_bogus_comment(start, report)


def parse(html: str) -> list[Node]:
    """Parse HTML into nodes, dropping scripts, styles, form controls and hidden elements."""
    builder = _TreeBuilder()
    builder.feed(_OVERLONG_CHARREF_PATTERN.sub("�", html))
    builder.close()
    builder.end_text()
    nodes = builder.nodes
    for node in reversed(nodes[1:]):
        nodes[node.parent].characters += node.characters
        nodes[node.parent].linked += node.linked
    return nodes


def propagate_flags(nodes: list[Node], node_flags: list[bool]) -> list[bool]:
    """Return, for each node, whether it or any of its ancestors is flagged."""
    flags = list(node_flags)
    for index, node in enumerate(nodes[1:], start=1):
        flags[index] |= flags[node.parent]
    return flags
