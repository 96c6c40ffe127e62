"""Fault-tolerant HTML parser that builds a tree of the block elements containing visible text."""

import re
from collections import defaultdict
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

# Keywords in tag names, classes, ids and roles that indicate the purpose of a page region.
CUE_WORDS = {
    "content": "article main content post entry story text body prose articlebody maincontent",
    "header": "header masthead head top logo brand branding hero",
    "menu": "nav navbar navigation menu menubar breadcrumb breadcrumbs crumbs pagination pager "
    "links skip toolbar topbar topnav",
    "footer": "footer foot bottom copyright legal contentinfo colophon imprint",
    "sidebar": "aside sidebar side widget widgets rail complementary related recommended "
    "recommendations popular trending teaser teasers more",
    "notice": "notice cookie cookies consent gdpr alert popup modal overlay dialog disclaimer "
    "paywall notification announcement",
    "advert": "ad ads adv advert adverts advertisement advertising adslot adbox sponsor sponsored "
    "promo promoted promotion banner",
    "form": "form search newsletter subscribe subscription signup login",
    "comments": "comment comments commentlist reply replies respond responses discussion feedback",
    "extras": "share sharing social follow tags meta byline",
}
CUE_FLAGS = {role: 1 << bit for bit, role in enumerate(CUE_WORDS)}

# Attribute that labels an element of a training page as main text ("1") or not (any other value).
LABEL_ATTRIBUTE = "data-main"

# HTML block elements, grouped by node kind.
BLOCK_KINDS = {
    "box": "div center details summary hgroup address nav aside header footer dialog search",
    "section": "section",
    "article": "article",
    "main": "main",
    "paragraph": "p",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "list": "ul ol dl menu",
    "item": "li dt dd",
    "table": "table thead tbody tfoot tr",
    "cell": "td th",
    "display": "blockquote pre figure figcaption caption",
    "form": "form fieldset legend",
    "text": "",
}
KIND_IDS = {kind: kind_id for kind_id, kind in enumerate(BLOCK_KINDS)}

_KIND_BY_TAG = {
    tag: KIND_IDS[kind] for kind, tags in BLOCK_KINDS.items() for tag in tags.split()
}
_HEADING_KINDS = (KIND_IDS["title"], KIND_IDS["heading"])
_CUE_BY_WORD = {
    word: CUE_FLAGS[role] for role, words in CUE_WORDS.items() for word in words.split()
}

# Void elements (no end tag), form controls, and elements whose content is not rendered as text.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CONTROL_TAGS = {"button", "input", "label", "select", "textarea"}
_NON_TEXT_TAGS = set(
    "audio button canvas datalist object select svg template video".split()
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?", re.IGNORECASE)
    for tag in "iframe noembed noframes noscript script style textarea title".split()
}
# Start tags that implicitly close an open element, unless a listed container is open inside it.
_IMPLIED_END_TAGS = {
    "a": (("a",), ()),
    "li": (("li",), ("ul", "ol", "menu")),
    "tr": (("tr",), ("table",)),
    **dict.fromkeys(("dt", "dd"), (("dt", "dd"), ("dl",))),
    **dict.fromkeys(("td", "th"), (("td", "th"), ("table",))),
}

_MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?][^>]*>?)",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_PART_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# CSS framework classes: purely presentational ones, those that hide text or render it as an icon,
# and responsive ones that make it visible again on wider screens.
_STYLE_CLASS_PATTERN = re.compile(
    r"(?:align|bg|border|margin|object|padding)-.+|(?:top|bottom)-\d+"
    r"|text-(?:left|right|center|start|end|justify|muted|xs|sm|base|lg|\d?xl|[a-z]+-\d+)"
)
_HIDDEN_CLASSES = set(
    "d-none hidden material-icons screen-reader-text sr-only visually-hidden".split()
)
_VISIBLE_CLASS_PATTERN = re.compile(r"(?:d-\w+-|\w+:)(?:block|flex|grid|inline|table)")
# Class prefixes that content management systems use for a post's topics.
_TOPIC_PREFIXES = ("category-", "tag-", "topic-")
# Symbols that site generators use for heading permalinks.
_PERMALINK_SYMBOLS = {"#", "§", "¶", "🔗"}


@dataclass(slots=True)
class Node:
    """A block element, or a text run between block elements. Only leaves have ``text``.

    Nodes are stored in document order, so a subtree spans from its root's index to ``end``
    (exclusive). Counts exclude descendants. ``look`` is an id shared by elements with the same tag
    and classes. ``anchor_cues`` are the ``cues`` to clear if the id in ``anchor`` is just the slug
    of a heading.
    """

    parent: int
    depth: int
    kind: int
    cues: int = 0
    look: int = 0
    label: bool | None = None
    anchor: str = ""
    anchor_cues: int = 0
    end: int = 0
    text: str = ""
    linked: int = 0
    tags: int = 0
    controls: int = 0


class Page(NamedTuple):
    title: str
    nodes: list[Node]


def parse_page(html: str) -> Page:
    """Parse a page in a single pass, without recursion. The first node represents the body.

    Character references are decoded and whitespace is collapsed to single spaces. One line break
    counts as whitespace, while two consecutive breaks end a block. Hidden text and heading
    permalink symbols are dropped. Presentational and topic classes, such as ``border-bottom`` and
    ``tag-social``, produce no cues.
    """
    builder, pos = _TreeBuilder(), 0
    while match := _MARKUP_PATTERN.search(html, pos):
        if match.start() > pos:
            builder.add_text(html[pos : match.start()])
        pos = match.end()
        slash, tag, attributes = match.groups("")
        tag = tag.lower()
        if slash:
            builder.close(tag)
        elif tag in _RAW_TEXT_END_PATTERNS and not attributes.endswith("/"):
            end_tag = _RAW_TEXT_END_PATTERNS[tag].search(html, pos)
            content_end, next_pos = (
                end_tag.span() if end_tag else (len(html), len(html))
            )
            builder.skip(tag, html[pos:content_end])
            pos = next_pos
        elif tag == "body":
            builder.label_body(attributes)
        elif tag not in ("", "html", "head"):
            builder.open(tag, attributes)
    builder.add_text(html[pos:])
    return builder.finish()


class _OpenElement(NamedTuple):
    """An open element, with the ``node`` that receives its text and the flags applied to it."""

    tag: str
    node: int
    is_link: bool = False
    is_hidden: bool = False
    cues: int = 0


class _TreeBuilder:
    def __init__(self):
        self._title = ""
        self._nodes = [Node(0, 0, KIND_IDS["box"])]
        self._open = [_OpenElement("", 0)]
        self._places: dict[str, list[int]] = defaultdict(list)
        self._looks: dict[tuple[str, str], int] = {}
        self._parts: list[tuple[str, _OpenElement]] = []
        self._after_break = False

    def add_text(self, text: str) -> None:
        element = self._open[-1]
        if not element.is_hidden and (self._parts or not text.isspace()):
            decoded = _unescape_html(text)
            if (
                element.is_link
                and decoded.strip() in _PERMALINK_SYMBOLS
                and self._in_heading()
            ):
                return
            self._parts.append((decoded, element))
            self._after_break &= text.isspace()

    def label_body(self, attributes: str) -> None:
        *_, self._nodes[0].label = _parse_attributes(attributes)

    def skip(self, tag: str, content: str) -> None:
        if tag == "title":
            self._title = self._title or " ".join(_unescape_html(content).split())
        self._nodes[self._open[-1].node].controls += tag in _CONTROL_TAGS

    def open(self, tag: str, attributes: str) -> None:
        self._close_implied(tag)
        parent = self._open[-1]
        parent_node = self._nodes[parent.node]
        parent_node.tags += 1
        parent_node.controls += tag in _CONTROL_TAGS
        if tag in ("br", "hr") and not parent.is_hidden:
            if tag == "hr" or self._after_break:
                self._end_text()
            self.add_text(" ")
            self._after_break = True
        if tag in _VOID_TAGS or (
            attributes.endswith("/") and tag not in _KIND_BY_TAG and tag != "a"
        ):
            return

        cues, anchor, classes, is_hidden, label = _parse_attributes(attributes)
        is_hidden = is_hidden or parent.is_hidden or tag in _NON_TEXT_TAGS
        kind = _KIND_BY_TAG.get(tag, KIND_IDS["box"] if "-" in tag else None)
        if kind is None or is_hidden:
            is_link = parent.is_link or tag == "a"
            if anchor and not self._in_heading():
                cues |= _extract_cues(anchor)
            # In a code block, a class such as "comment" is a syntax highlighting token, not a cue.
            if cues and (self._innermost("pre") or self._innermost("code")):
                cues = 0
            element = _OpenElement(
                tag, parent.node, is_link, is_hidden, parent.cues | cues
            )
        else:
            self._end_text()
            element = _OpenElement(tag, len(self._nodes), parent.is_link)
            style_id = self._looks.setdefault((tag, classes), len(self._looks) + 1)
            cues |= _extract_cues(tag) if "-" in tag else _CUE_BY_WORD.get(tag, 0)
            label = parent_node.label if label is None else label
            node = Node(
                parent.node, parent_node.depth + 1, kind, cues, style_id, label, anchor
            )
            if anchor:
                node.cues |= _extract_cues(anchor)
                node.anchor_cues = node.cues & ~cues & ~CUE_FLAGS["comments"]
            self._nodes.append(node)
        self._places[tag].append(len(self._open))
        self._open.append(element)

    def close(self, tag: str) -> None:
        """Close the innermost open ``tag``. An inline element cannot close its nested blocks."""
        if stack_index := self._innermost(tag):
            is_block = self._open[stack_index].node != self._open[stack_index - 1].node
            if is_block or self._open[stack_index].node == self._open[-1].node:
                self._close_from(stack_index)
        elif tag == "p":
            self._end_text()

    def finish(self) -> Page:
        self._close_from(1)
        self._end_text()
        self._nodes[0].end = len(self._nodes)
        return Page(self._title, self._nodes)

    def _innermost(self, tag: str) -> int:
        stack_indices = self._places.get(tag)
        return stack_indices[-1] if stack_indices else 0

    def _in_heading(self) -> bool:
        return self._nodes[self._open[-1].node].kind in _HEADING_KINDS

    def _drop_topic_cues(self, heading: Node) -> None:
        """Clear the cues from an id that is the heading's slug, since it only names a topic.

        A single-word id on the heading's parent keeps its cues.
        """
        for node, min_words in ((heading, 1), (self._nodes[heading.parent], 2)):
            if node.anchor_cues:
                words = _slug_words(node.anchor)
                if len(words) >= min_words and words == _slug_words(heading.text):
                    node.cues &= ~node.anchor_cues
                node.anchor_cues = 0

    def _close_implied(self, tag: str) -> None:
        if tag in _KIND_BY_TAG and self._innermost("p"):
            self.close("p")
        if tag in _IMPLIED_END_TAGS:
            tags_to_close, containers = _IMPLIED_END_TAGS[tag]
            stack_index = max(map(self._innermost, tags_to_close))
            if stack_index > max(map(self._innermost, containers), default=0):
                self.close(self._open[stack_index].tag)

    def _close_from(self, stack_index: int) -> None:
        while len(self._open) > stack_index:
            if self._open[-1].node != self._open[-2].node:
                self._end_block(self._open[-1].node)
            self._places[self._open.pop().tag].pop()

    def _end_block(self, node_index: int) -> None:
        """Finalize a block. A leaf stores its text directly, and is dropped if it has none."""
        node = self._nodes[node_index]
        if node_index == len(self._nodes) - 1:
            if not self._take_text(node):
                self._nodes[node.parent].tags += node.tags
                self._nodes[node.parent].controls += node.controls
                self._nodes.pop()
            elif node.kind in _HEADING_KINDS:
                self._drop_topic_cues(node)
        else:
            self._end_text()
        node.end = len(self._nodes)

    def _end_text(self) -> None:
        if self._parts:
            parent = self._nodes[self._open[-1].node]
            node = Node(
                self._open[-1].node,
                parent.depth + 1,
                KIND_IDS["text"],
                label=parent.label,
            )
            if self._take_text(node):
                self._nodes.append(node)
                node.end = len(self._nodes)

    def _take_text(self, node: Node) -> bool:
        """Flush buffered text to ``node``, adding the inline cues that apply to all of the text."""
        parts, self._parts = self._parts, []
        node.text = " ".join("".join([text for text, _ in parts]).split())
        common_cues = -1 if node.text else 0
        for text, element in parts:
            if text and not text.isspace():
                node.linked += len(text.strip()) if element.is_link else 0
                common_cues &= element.cues
        node.linked, node.cues = (
            min(node.linked, len(node.text)),
            node.cues | common_cues,
        )
        return bool(node.text)


def _parse_attributes(attributes: str) -> tuple[int, str, str, bool, bool | None]:
    """Return an element's cues (excluding those of its id), id, classes, hidden flag and label."""
    cues = 0
    anchor = ""
    classes = ""
    is_hidden = False
    label = None
    for name, raw_value in _ATTRIBUTE_PATTERN.findall(attributes):
        name, value = name.lower(), raw_value.strip("\"'")
        if name == "class":
            classes, class_names = value, value.split()
            cues |= _extract_class_cues(class_names)
            if not _HIDDEN_CLASSES.isdisjoint(class_names):
                is_hidden |= not any(map(_VISIBLE_CLASS_PATTERN.match, class_names))
        elif name == "id":
            anchor = value
        elif name in ("role", "itemprop", "aria-label"):
            cues |= _extract_cues(value)
        elif name == "hidden" or (
            name == "style" and _HIDDEN_STYLE_PATTERN.search(value)
        ):
            is_hidden = True
        elif name == LABEL_ATTRIBUTE:
            label = value == "1"
    return cues, anchor, classes, is_hidden, label


def _extract_class_cues(names: list[str]) -> int:
    """Return class cues, ignoring presentational classes and, on content, topic classes."""
    names = [
        name
        for name in names
        if not _STYLE_CLASS_PATTERN.fullmatch(name.rpartition(":")[2])
    ]
    cues = _extract_cues(
        " ".join(name for name in names if not name.startswith(_TOPIC_PREFIXES))
    )
    return cues if cues & CUE_FLAGS["content"] else _extract_cues(" ".join(names))


def _slug_words(text: str) -> list[str]:
    return re.findall("[a-z]+", text.lower())


def _extract_cues(names: str) -> int:
    return sum(
        {
            _CUE_BY_WORD.get(part.lower(), 0)
            for part in _NAME_PART_PATTERN.findall(names)
        }
    )


def _unescape_html(text: str) -> str:
    """Decode character references, truncating numeric ones to avoid Python's int digit limit."""
    if "&" not in text:
        return text
    return unescape(
        re.sub(r"&#0*([0-9]{1,9})[0-9]*", r"&#\1", text) if "&#" in text else text
    )
