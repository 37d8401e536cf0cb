"""URL classification using explicit rules and a tree of path templates learned per host.

The tree is built one path level at a time, for all hosts at once, using aggregations and joins:

1. A segment shared by few pages under the same parent is replaced with a wildcard.
2. Sibling branches whose labels do not differ significantly are merged, along with their subtrees.
3. A complete template is rejected if its smoothed share of bad labels is high.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    format_string,
    lit,
    regexp_extract,
    size,
    split,
    struct,
    translate,
    try_divide,
    when,
)

from tillworks.llm.inputs import sanitize_text
from tillworks.operators.frames import union_all
from tillworks.scratch import materialize

ALLOW, BLOCK = "allow", "block"

# Keywords of the gambling, pharmacy, adult and advertising sites that corpus filters usually block.
SUSPECT_WORDS = (
    "ads",
    "adult",
    "bets",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)

_COUNTS = ("pages", "labelled", "bad")


class UrlRule(NamedTuple):
    """A rule matching URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


class TreeSettings(NamedTuple):
    """Settings for building and scoring the template tree.

    Attributes:
        min_pages: Minimum page count for a segment to stay literal.
        min_labels: Minimum label count for a branch to be compared with its siblings.
        z_limit: Maximum z-score at which two shares of bad labels are treated as equal.
        levels: Maximum tree depth. The last level treats the rest of the path as one segment.
        prior: Share of bad labels assumed for a template with no labels.
        prior_labels: Weight of the prior, as a pseudo-count of labels.
        reject_at: Smoothed share of bad labels at or above which a template is rejected.
    """

    min_pages: int = 8
    min_labels: int = 5
    z_limit: float = 2.58
    levels: int = 8
    prior: float = 0.2
    prior_labels: float = 2.0
    reject_at: float = 0.7


def host_of(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, and lower-case A-Z."""
    host = regexp_extract(url, "://([^/?#]*)", 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return regexp_extract(url, "://[^/?#]*([^?#]*)", 1)


def suspect_label(url: Column, words: Sequence[str] = SUSPECT_WORDS) -> Column:
    """Return a weak label: true if the URL has any of ``words`` between non-letters, else null."""
    return when(
        url.rlike(f"(?i)(?<![a-z])({'|'.join(map(re.escape, words))})(?![a-z])"), True
    )


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the ``name`` and ``verdict`` of the longest rule matching ``host`` and ``path``."""
    best_rule = when(lit(False), lit(None).cast("struct<name string, verdict string>"))
    dotted_host = concat(lit("."), "host")
    for rule in sorted(
        rules, key=lambda r: (-len(r.host + r.path), -len(r.host), r.verdict != BLOCK)
    ):
        if rule.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a rule's verdict must be {ALLOW} or {BLOCK}: {rule}")
        matches = dotted_host.endswith(f".{rule.host.lower()}") & col(
            "path"
        ).startswith(rule.path)
        name = lit(rule.host + rule.path)
        verdict = lit(rule.verdict)
        best_rule = best_rule.when(
            matches, struct(name.alias("name"), verdict.alias("verdict"))
        )
    return best_rule


def judge(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    is_bad: Column | None = None,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``template``, ``bad_share``.

    The longest rule matching a ``url`` determines its verdict. Ties are broken by the longer host,
    then in favour of blocking. A URL with no matching rule is blocked if its template is rejected.
    The tree is trained on all pages. A page's label is its rule's verdict, falling back to
    ``is_bad``, which is null for unlabelled pages.

    A URL that is null or has no ``://`` has an empty host and path. Each input row is counted and
    produces one output row, even if its ``page_id`` is null or duplicated. Other columns are
    ignored, and empty input returns an empty DataFrame.
    """
    url = sanitize_text("url")
    parsed = pages.select(
        "page_id",
        host_of(url).alias("host"),
        path_of(url).alias("path"),
        (lit(None) if is_bad is None else is_bad).cast("boolean").alias("is_bad"),
    )
    parsed = materialize(parsed.withColumn("rule", _longest_matching_rule(rules)))
    label = coalesce(col("rule.verdict") == BLOCK, "is_bad")
    paths = parsed.groupBy("host", "path").agg(
        count("*").alias("pages"),
        count(label).alias("labelled"),
        count_if(label).alias("bad"),
    )
    paths = _with_templates(paths, settings)

    prior_bad = settings.prior * settings.prior_labels
    share = try_divide(
        F.sum("bad") + prior_bad, F.sum("labelled") + settings.prior_labels
    )
    shares = materialize(
        paths.groupBy("host", "template").agg(share.alias("bad_share"))
    )
    template_verdict = when(col("bad_share") >= settings.reject_at, BLOCK).otherwise(
        ALLOW
    )
    return parsed.join(
        paths.join(shares, ["host", "template"]), ["host", "path"]
    ).select(
        "page_id",
        "host",
        "path",
        col("rule.name").alias("rule"),
        coalesce("rule.verdict", template_verdict).alias("verdict"),
        "template",
        "bad_share",
    )


def _sum_counts(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(*[F.sum(name).alias(name) for name in _COUNTS])


def _with_templates(paths: DataFrame, settings: TreeSettings) -> DataFrame:
    """Build each host's tree level by level and assign a template to every distinct path."""
    segments = array_remove(split(btrim("path", lit("/")), "/+", settings.levels), "")
    frontier = materialize(
        paths.withColumns({"segments": segments, "template": lit("")})
    )
    (max_depth,) = frontier.agg(F.max(size("segments"))).first()
    completed, parent_keys = [], ["host", "template"]
    branch = (
        when(col("pages") >= settings.min_pages, col("segment"))
        .when(col("segment").contains("/"), "<path>")
        .when(col("segment").rlike(r"^[0-9]+\z"), "<number>")
        .when(col("segment").rlike("[0-9]"), "<code>")
        .otherwise("<word>")
    )
    for level in range(max_depth or 0):
        completed.append(frontier.filter(size("segments") == level))
        active = frontier.filter(size("segments") > level)
        active = active.withColumn("segment", col("segments")[level])
        children = materialize(
            _sum_counts(active, *parent_keys, "segment").withColumn("branch", branch)
        )
        merged = materialize(
            _merged_branches(_sum_counts(children, *parent_keys, "branch"), settings)
        )
        branch_lookup = children.drop(*_COUNTS).join(
            merged, [*parent_keys, "branch"], "left"
        )
        frontier = materialize(
            active.join(branch_lookup, [*parent_keys, "segment"])
            .withColumn(
                "template", concat_ws("/", "template", coalesce("merged", "branch"))
            )
            .select(frontier.columns)
        )
    template = when(size("segments") == 0, "/").otherwise(col("template"))
    return (
        union_all([*completed, frontier])
        .withColumn("template", template)
        .drop("segments")
    )


def _merged_branches(branches: DataFrame, settings: TreeSettings) -> DataFrame:
    """Map each ``branch`` merged with a sibling to its ``merged`` node name, e.g. ``{en,...}``.

    Siblings are grouped into good, mixed and bad, and each group's anchor is the branch with the
    most labels. A branch merges with its anchor unless a two-proportion z-test finds a significant
    difference. Comparing with anchors instead of pairwise keeps this linear in the child count.
    """
    group_keys = ["host", "template", "kind"]
    eligible = branches.filter(col("labelled") >= max(settings.min_labels, 1))
    eligible = eligible.withColumn("kind", expr("round(2 * bad / labelled)"))
    anchors = eligible.groupBy(*group_keys).agg(
        F.max(struct("labelled", "branch", "bad")).alias("anchor")
    )
    pooled_share = expr("(bad + anchor.bad) / (labelled + anchor.labelled)")
    variance = (
        pooled_share * (1 - pooled_share) * expr("1 / labelled + 1 / anchor.labelled")
    )
    difference = expr("bad / labelled - anchor.bad / anchor.labelled")
    is_similar = difference**2 <= settings.z_limit**2 * variance
    mergeable = (
        eligible.join(materialize(anchors), group_keys)
        .filter(expr("branch != anchor.branch") & is_similar)
        .withColumn("merged", format_string("{%s,...}", "anchor.branch"))
    )
    branch_and_anchor = explode(array("branch", "anchor.branch")).alias("branch")
    return mergeable.select("host", "template", branch_and_anchor, "merged").distinct()
