"""Vectorized feature extraction for the DOM nodes of a batch of pages.

The nodes of all pages are concatenated, so each subtree is a contiguous index range. Subtree totals
are computed from prefix sums, and ancestor lookups use pointer jumping. The features are
language-independent except for a short list of boilerplate phrases.
"""

import re
from collections.abc import Sequence
from operator import attrgetter

import numpy as np

from tickloom.llm.dom import CUE_FLAGS, KIND_IDS, Page

# Phrases that commonly appear in the short boilerplate blocks around an article.
BOILERPLATE_PHRASES = (
    "©",
    "advertisement",
    "all rights reserved",
    "comment",
    "cookie",
    "copyright",
    "log in",
    "newsletter",
    "popular",
    "privacy",
    "read more",
    "related",
    "reply",
    "share",
    "sign up",
    "sponsored",
    "subscribe",
    "wrote:",
)

_BOILERPLATE_PATTERN = re.compile("|".join(BOILERPLATE_PHRASES))
_SHORT_CHARS, _LABEL_CHARS = 200, 40
_NODE_FIELDS = (
    "parent",
    "end",
    "depth",
    "kind",
    "cues",
    "look",
    "linked",
    "tags",
    "controls",
)
_INHERITED_CUES = ("content", "header", "footer", "comments")
_BOILERPLATE_CUE_MASK = (
    sum(CUE_FLAGS.values()) - CUE_FLAGS["content"] - CUE_FLAGS["header"]
)


class DomForest:
    """Columnar view of a batch of pages, with one array per :class:`tickloom.llm.dom.Node` field."""

    def __init__(self, pages: Sequence[Page]):
        self.nodes = [node for page in pages for node in page.nodes]
        sizes = [len(page.nodes) for page in pages]
        self.page = np.repeat(np.arange(len(pages)), sizes)
        self.roots = np.cumsum([0, *sizes[:-1]])
        self.root, self.number = self.roots[self.page], np.arange(len(self.nodes))

        fields = np.array(list(map(attrgetter(*_NODE_FIELDS), self.nodes))).T
        self.parent, self.end = fields[:2] + self.root
        self.depth, self.kind, self.cues, self.look, self.linked, self.tags = fields[
            2:-1
        ]
        self.controls = fields[-1]
        leaves = np.flatnonzero(self.end == self.number + 1)
        self.first_leaf = leaves[leaves.searchsorted(self.number)]
        titles = (page.title for page in pages for _ in page.nodes)
        features = np.array(
            [
                _compute_text_features(node.text, title)
                for node, title in zip(self.nodes, titles)
            ]
        )
        self.chars, self.stops, self.stock, self.title_share = features.T

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's subtree."""
        prefix_sums = np.r_[0, np.cumsum(values)]
        return prefix_sums[self.end] - prefix_sums[:-1]

    def nearest(self, is_marked: np.ndarray) -> np.ndarray:
        """Return each node's nearest marked ancestor (including itself), or its root if none."""
        ancestors = np.where(is_marked, self.number, self.parent)
        while not np.array_equal(next_ancestors := ancestors[ancestors], ancestors):
            ancestors = next_ancestors
        return ancestors

    def over_children(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's direct children."""
        return np.bincount(self.parent, values * (self.depth > 0), len(self.nodes))

    def best(self, scores: np.ndarray) -> np.ndarray:
        """For each node, return the highest-scoring node on its page (the first one on ties)."""
        return np.lexsort((-scores, self.page))[self.root]

    def holds(self, targets: np.ndarray) -> np.ndarray:
        """Return whether each node's subtree contains the corresponding node in ``targets``."""
        return (self.number <= targets) & (targets < self.end)

    def is_heading(self) -> np.ndarray:
        """Return whether each node is a heading of any level."""
        return np.isin(self.kind, [KIND_IDS["title"], KIND_IDS["heading"]])

    def is_clutter(self) -> np.ndarray:
        """Return whether each node has a boilerplate cue (any cue other than content or header)."""
        return self.cues & _BOILERPLATE_CUE_MASK > 0


def compute_node_features(forest: DomForest) -> np.ndarray:
    """Return one row per node of markup, text density, position, sibling and ancestor features."""
    chars = forest.total(forest.chars)
    non_link_chars = forest.total(forest.chars - forest.linked)
    block_counts = forest.total(forest.chars > 0)
    page_share = _safe_ratio(non_link_chars, non_link_chars[forest.root])
    link_density = 1 - _safe_ratio(non_link_chars, chars)
    offsets = np.cumsum(forest.chars) - forest.chars
    offsets -= offsets[forest.root]
    density = [
        chars,
        block_counts,
        link_density,
        page_share,
        _safe_ratio(chars, block_counts),
        _safe_ratio(chars, forest.total(forest.tags) + 1),
        _safe_ratio(forest.total(forest.stops), chars),
        _safe_ratio(forest.total(forest.stock > 0), block_counts),
        forest.stock[forest.first_leaf],
        _safe_ratio(forest.total(forest.controls), block_counts),
        _safe_ratio(
            forest.total(forest.chars * (forest.kind == KIND_IDS["paragraph"])), chars
        ),
    ]
    effective_kind = np.where(_is_layout_table(forest), KIND_IDS["box"], forest.kind)
    markup = [effective_kind == kind for kind in KIND_IDS.values()]
    markup += [
        forest.is_clutter(),
        *(forest.cues & cue > 0 for cue in CUE_FLAGS.values()),
    ]
    position = [
        forest.depth,
        *(
            _safe_ratio(offset, chars[forest.root])
            for offset in (offsets, offsets + chars)
        ),
    ]
    columns = [
        *markup,
        *density,
        *position,
        *_compute_sibling_features(forest, non_link_chars),
        *(values[forest.parent] for values in (link_density, page_share)),
        *_compute_ancestor_features(forest, page_share),
    ]
    return np.array(columns, np.float32).T.copy()


def _is_layout_table(forest: DomForest) -> np.ndarray:
    """Flag tables that contain headings, and their rows and cells, as layout rather than data."""
    is_table = forest.kind == KIND_IDS["table"]
    is_layout = is_table & (forest.total(forest.is_heading()) > 0)
    is_layout_row = is_layout | is_table & is_layout[forest.parent]
    return (
        is_layout_row | (forest.kind == KIND_IDS["cell"]) & is_layout_row[forest.parent]
    )


def _compute_sibling_features(
    forest: DomForest, non_link_chars: np.ndarray
) -> list[np.ndarray]:
    """Compute counts and text shares for all siblings and those with the same tag and classes."""
    child_counts = forest.over_children(np.ones(len(non_link_chars)))
    group_key = forest.parent * (forest.look.max() + 1) + forest.look
    _, group_ids, group_sizes = np.unique(
        group_key, return_inverse=True, return_counts=True
    )
    return [
        child_counts,
        child_counts[forest.parent],
        group_sizes[group_ids],
        _safe_ratio(non_link_chars, non_link_chars[forest.parent]),
        _safe_ratio(
            np.bincount(group_ids, non_link_chars)[group_ids],
            non_link_chars[forest.parent],
        ),
        forest.number == forest.parent + 1,
        forest.end == forest.end[forest.parent],
    ]


def _compute_ancestor_features(
    forest: DomForest, page_share: np.ndarray
) -> list[np.ndarray]:
    """Compute ancestor features and positions relative to the headline and densest container."""
    is_boilerplate_label = (forest.stock > 0) & (forest.chars <= _LABEL_CHARS)
    masks = {
        "clutter": forest.is_clutter(),
        "announced": is_boilerplate_label[forest.first_leaf],
        "article": np.isin(forest.kind, [KIND_IDS["article"], KIND_IDS["main"]]),
        **{role: forest.cues & CUE_FLAGS[role] > 0 for role in _INHERITED_CUES},
    }
    nearest = {name: forest.nearest(mask) for name, mask in masks.items()}
    within = {name: masks[name][ancestors] for name, ancestors in nearest.items()}

    is_title = forest.kind == KIND_IDS["title"]
    headline_score = (
        2 * is_title
        + 4 * forest.title_share
        + within["content"]
        - 2 * within["clutter"]
    )
    headline = forest.best(
        forest.is_heading()
        * (headline_score - _safe_ratio(forest.linked, forest.chars))
    )
    # A boilerplate node that contains the headline is just a wrapper with a misleading name.
    is_boilerplate = within["clutter"] & ~forest.holds(headline)[nearest["clutter"]]
    child_chars = forest.over_children(
        (forest.chars - forest.linked) * np.where(is_boilerplate, 0.01, 1)
    )
    densest = forest.best(child_chars + forest.over_children(child_chars) / 2)

    columns = [
        np.where(within[name], page_share[ancestors], -1)
        for name, ancestors in nearest.items()
    ]
    columns += [
        is_boilerplate,
        np.where(
            within["clutter"], (forest.end - forest.number)[nearest["clutter"]], 0
        ),
        within["header"] & ~forest.holds(headline)[nearest["header"]],
        within["clutter"] & forest.holds(densest)[nearest["clutter"]],
        forest.depth[nearest["content"]] - forest.depth[nearest["clutter"]],
        forest.total(masks["article"])[forest.root],
        forest.total(masks["content"])[forest.root],
        forest.total(masks["content"]),
        headline == forest.root,
    ]
    article_root = _story(forest, headline, is_boilerplate)
    is_outside = (forest.end <= article_root) | (
        forest.number >= forest.end[article_root]
    )
    is_layout = _is_layout_table(forest)
    for mask in (is_outside, (is_layout & is_outside)[forest.nearest(is_layout)]):
        columns += [
            np.where(mask, weight, -1)
            for weight in (page_share[article_root], headline_score[headline])
        ]
    for target in (headline, densest):
        common_depth = forest.depth[forest.nearest(forest.holds(target))]
        columns += [
            forest.depth[target] - common_depth,
            forest.depth - common_depth,
            forest.number > target,
        ]
    return columns


def _story(
    forest: DomForest, headline: np.ndarray, is_boilerplate: np.ndarray
) -> np.ndarray:
    """For each node, return the smallest container of its page's headline and some body text.

    Headers, sections followed by a sibling with the same tag and classes, and containers followed
    by a paragraph are skipped, since they only introduce the article.
    """
    next_node = np.minimum(forest.end, len(forest.nodes) - 1)
    is_continued = (forest.kind == KIND_IDS["section"]) & (
        forest.look[next_node] == forest.look
    )
    is_continued |= (forest.kind[next_node] == KIND_IDS["paragraph"]) & ~is_boilerplate[
        next_node
    ]
    is_continued &= forest.end < forest.end[forest.parent]
    is_intro = is_continued | (forest.cues & CUE_FLAGS["header"] > 0)
    is_body_text = (
        (forest.chars > 2 * forest.linked) & ~forest.is_heading() & ~is_boilerplate
    )
    return forest.nearest((forest.total(is_body_text) > 0) & ~is_intro)[headline]


def _compute_text_features(text: str, title: str) -> tuple[int, int, int, float]:
    """Return the text's length, period and comma count, boilerplate score and share of the title.

    The score is 2 if a short text starts with a boilerplate phrase, 1 if it contains one, else 0.
    """
    is_short = 0 < len(text) <= _SHORT_CHARS
    match = _BOILERPLATE_PATTERN.search(text.lower()) if is_short else None
    boilerplate_score = 1 + (match.start() == 0) if match else 0
    in_title = is_short and len(title) <= 2 * _SHORT_CHARS and text in title
    punctuation_count = text.count(".") + text.count(",")
    return (
        len(text),
        punctuation_count,
        boilerplate_score,
        len(text) / len(title) if in_title else 0.0,
    )


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
