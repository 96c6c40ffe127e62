"""Generate labelled synthetic pages to train a main-content extractor without manual annotation.

The extractor uses only structural features, so the text is placeholder filler. Layouts range from
semantic HTML through descriptive class names to plain divs and tables, with varying amounts of
boilerplate.
"""

from collections.abc import Callable
from random import Random

from tickloom.llm.dom import CUE_WORDS, LABEL_ATTRIBUTE
from tickloom.llm.dom_features import BOILERPLATE_PHRASES

# Semantic HTML tags for each page role.
_TAGS_BY_ROLE = {
    "content": ("article", "article", "main"),
    "header": ("header",),
    "menu": ("nav",),
    "footer": ("footer",),
    "sidebar": ("aside",),
    "advert": ("aside", "div", "div"),
    "form": ("form",),
    "comments": ("section",),
}
_WRAPPER_NAMES = (
    "",
    "",
    "wrap",
    "row",
    "page",
    "content",
    "main",
    "has-sidebar",
    "nav-open",
)
_FILLER_TEXTS = (
    "Lorem ipsum, dolor sit amet elit. ",
    "lorem ipsum dolor ",
    "Sed ut enim ad quis. ",
)


def random_page(seed: int) -> str:
    """Generate an HTML page with main content and boilerplate labelled in ``LABEL_ATTRIBUTE``."""
    return _LayoutGenerator(seed).page()


class _LayoutGenerator:
    def __init__(self, seed: int):
        self._random = Random(seed)
        self._semantic = self._pick(0, 0, 0.6, 1, 1)
        self._descriptive = self._pick(0, 0.5, 0.9, 1, 1)
        self._clutter = self._pick(0, 0.3, 0.3, 0.5, 0.5, 0.5, 0.8, 0.8)
        self._stock = self._pick(0, 0.8)
        self._headline, self._site = self._text(3, 80), f"Site {self._text(2, 12)}"

    def page(self) -> str:
        after_article = self._some(
            self._extras, self._teasers, self._advert, self._comments, self._form
        )
        article = "" if self._clutter and self._chance(0.08) else self._article()
        main_column = self._wrapped(
            self._some(self._menu, share=0.3) + article + after_article
        )
        left, right = (self._several(self._sidebar, share=0.8) for _ in range(2))
        header_parts = self._several(
            self._notice, self._masthead, self._menu, self._advert, share=1.3
        )
        footer_parts = self._several(self._footer, share=2) + self._several(
            self._notice, share=0.5
        )
        if not self._semantic and self._chance(0.25):
            middle = "".join(
                [
                    *map(_to_table_cell, left),
                    _render_element("td", main_column),
                    *map(_to_table_cell, right),
                ]
            )
            rows = (
                *map(_to_table_cell, header_parts),
                middle,
                *map(_to_table_cell, footer_parts),
            )
            body = _render_element(
                "table", "".join(_render_element("tr", row) for row in rows)
            )
        else:
            middle = self._wrapped("".join([*left, main_column, *right]))
            body = self._wrapped("".join([*header_parts, middle, *footer_parts]))
        body = _render_element("form", body) if self._chance(0.08) else body
        title = self._pick(
            self._headline, f"{self._headline} | {self._site}", self._site, ""
        )
        return _render_element("title", title) + _render_element(
            "body", body, is_main=True
        )

    def _article(self) -> str:
        paragraph_tag = self._pick(*["p"] * 8, "div", "")
        blocks = [
            self._block(paragraph_tag)
            for _ in range(self._pick(0, 0, 1, 2, 3, 5, 8, 12, 20))
        ]
        blocks.insert(0, self._paragraph(paragraph_tag))
        inset_builders = (
            self._advert,
            self._teasers,
            self._notice,
            self._form,
            self._extras,
        )
        while self._chance(self._clutter * 0.7):
            blocks.insert(
                self._between(0, len(blocks)),
                self._pick(*inset_builders)(is_inset=True),
            )
        article_body = self._story(blocks)
        footer_builders = (self._extras, self._footer, self._comments)
        article_footer = "".join(
            builder(is_inset=True)
            for builder in footer_builders
            if self._chance(self._clutter / 3)
        )
        if self._chance(0.05 if self._clutter else 0.5):
            return article_body + article_footer
        return self._part("content", article_body + article_footer, is_main=True)

    def _story(self, blocks: list[str]) -> str:
        """Render the headline and blocks. The first block may share the headline's container."""
        headline = _render_element(self._pick("h1", "h1", "h1", "h2"), self._headline)
        header = (headline if self._chance(0.85) else "") + self._some(
            self._byline, share=0.4
        )
        if self._chance(0.1):
            return self._grouped("section", [header + blocks[0], *blocks[1:]])
        has_lead = self._chance(0.2)
        if has_lead:
            header, blocks = header + blocks[0], blocks[1:]
        if self._chance(0.5 if has_lead else 0.15):
            header = self._part("header", header, is_main=True)
        elif has_lead:
            header = _render_element("div", header)
        tag = self._pick("section", "div")
        body = self._grouped(tag, blocks) if self._chance(0.2) else "".join(blocks)
        return header + (
            _render_element("div", body, self._name("content"))
            if self._chance(0.3)
            else body
        )

    def _grouped(self, tag: str, blocks: list[str]) -> str:
        group_size = self._between(1, 4)
        groups = (
            "".join(blocks[i : i + group_size])
            for i in range(0, len(blocks), group_size)
        )
        return "".join(_render_element(tag, group) for group in groups)

    def _block(self, paragraph_tag: str) -> str:
        if self._chance(0.7):
            return self._paragraph(paragraph_tag)
        items = "".join(
            _render_element("li", self._prose(5, 120))
            for _ in range(self._between(2, 6))
        )
        cells = "".join(
            _render_element("td", self._text(1, 25)) for _ in range(self._between(2, 4))
        )
        return self._pick(
            *[_render_element(self._pick("h2", "h3"), self._prose(5, 60))] * 3,
            _render_element(self._pick("ul", "ol"), items),
            _render_element(
                "table", _render_element("tr", cells) * self._between(1, 4)
            ),
            _render_element("blockquote", self._paragraph(self._pick("p", ""))),
            _render_element(self._pick("pre", "div"), self._text(20, 400)),
            _render_element(
                "figure", "<img>" + _render_element("figcaption", self._text(10, 100))
            ),
        )

    def _paragraph(self, tag: str = "p") -> str:
        text = self._prose(
            *self._pick((2, 30), (30, 150), (100, 400), (150, 900), (300, 2_500))
        )
        return _render_element(tag, text) if tag else f"{text}<br><br>"

    def _masthead(self) -> str:
        site_name = _render_element(
            self._pick("h1", "div", "p"),
            self._pick(self._site, _render_element("a", self._site)),
        )
        tagline = self._pick(
            "", _render_element(self._pick("p", "div"), self._text(15, 90))
        )
        return self._part(
            "header", site_name + tagline + self._some(self._menu, self._form)
        )

    def _menu(self) -> str:
        return self._part("menu", self._links(3, 16))

    def _byline(self) -> str:
        return self._part("extras", self._prose(10, 50), is_inset=True)

    def _extras(self, is_inset: bool = False) -> str:
        label = self._pick("", self._label())
        return self._part(
            "extras", label + self._links(3, 12), is_inset and self._chance(0.5)
        )

    def _teasers(self, is_inset: bool = False) -> str:
        cards = (
            _render_element(
                "div",
                _render_element("h4", self._link(20, 70))
                + _render_element("p", self._text(40, 250)),
            )
            for _ in range(self._between(1, 4))
        )
        teaser_list = self._pick(self._links(15, 80), "".join(cards))
        return self._part("sidebar", self._heading() + teaser_list, is_inset)

    def _sidebar(self) -> str:
        about = self._heading() + _render_element(
            "p", self._prose(40, 500)
        ) * self._between(1, 2)
        first_widget = self._pick(about, about, self._text(20, 300), self._links(5, 50))
        return self._part(
            "sidebar",
            first_widget + self._some(self._teasers, self._advert, self._form),
        )

    def _advert(self, is_inset: bool = False) -> str:
        ad_text = self._text(10, 300) + self._pick("", f" {self._label()}")
        variants = (
            ad_text,
            ad_text,
            _render_element("p", ad_text),
            _render_element("a", ad_text),
            ad_text + self._link(5, 20),
        )
        return self._part("advert", self._pick(*variants), is_inset)

    def _notice(self, is_inset: bool = False) -> str:
        message = f"{self._label()} {self._prose(20, 300)}"
        action = self._pick("", "<button>OK</button>", self._link(3, 15))
        return self._part(
            "notice",
            self._pick(message, _render_element("p", message)) + action,
            is_inset,
        )

    def _form(self, is_inset: bool = False) -> str:
        prompt = self._heading() + self._pick(
            "", _render_element("p", self._text(20, 200))
        )
        fields = f"{prompt}{_render_element('label', self._text(4, 20))}<input><button>OK</button>"
        return self._part(
            "form", self._pick(fields, _render_element("form", fields)), is_inset
        )

    def _comments(self, is_inset: bool = False) -> str:
        tag = self._pick("div", "div", "li", "article")
        class_name = self._name("comments")
        has_author = self._chance(0.7)
        body_class = self._pick("", "", "text", "comment-body")
        comments = ""
        for _ in range(self._between(1, 7)):
            author = (
                _render_element("div", self._pick(self._link(4, 16), self._label()))
                if has_author
                else ""
            )
            body = "".join(self._paragraph() for _ in range(self._pick(1, 1, 1, 2, 3)))
            comments += _render_element(
                tag,
                author
                + (_render_element("div", body, body_class) if body_class else body),
                class_name,
            )
        comment_list = _render_element("ol", comments) if tag == "li" else comments
        return self._part(
            "comments",
            self._heading() + comment_list + self._some(self._form),
            is_inset,
        )

    def _footer(self, is_inset: bool = False) -> str:
        footer_text = f"{self._label()} {self._prose(10, 300)}"
        variants = (
            footer_text,
            _render_element("p", footer_text),
            self._links(4, 16) + _render_element("p", footer_text),
        )
        return self._part("footer", self._pick(*variants), is_inset)

    def _part(
        self, role: str, content: str, is_inset: bool = False, is_main: bool = False
    ) -> str:
        """Wrap a page section in an element. Article insets always get a semantic tag or descriptive class."""
        is_semantic = role in _TAGS_BY_ROLE and self._chance(self._semantic)
        tag = self._pick(
            *(_TAGS_BY_ROLE[role] if is_semantic else ("div",) * 6 + ("section",))
        )
        tag_identifies_role = tag not in ("div", "section")
        class_name = (
            ""
            if tag_identifies_role and self._chance(0.5)
            else self._name(role, is_inset)
        )
        if tag == "div" and "<" not in content and class_name and self._chance(0.2):
            tag = "p"
        return _render_element(tag, content, class_name, is_main)

    def _name(self, role: str, force_descriptive: bool = False) -> str:
        if not force_descriptive and not self._chance(self._descriptive):
            return self._pick("", f"x{self._between(1, 999)}")
        cue_word = self._pick(*CUE_WORDS[role].split())
        return self._pick(
            *[cue_word] * 6,
            f"{cue_word}-box",
            f"post-{cue_word}",
            f"{cue_word}-content",
        )

    def _wrapped(self, content: str) -> str:
        while self._chance(0.3):
            class_name = (
                self._pick(*_WRAPPER_NAMES) if self._chance(self._descriptive) else ""
            )
            content = _render_element(
                "main" if self._chance(self._semantic / 4) else "div",
                content,
                class_name,
            )
        return content

    def _several(self, *builders: Callable[[], str], share: float) -> list[str]:
        return [
            builder() for builder in builders if self._chance(self._clutter * share)
        ]

    def _some(self, *builders: Callable[[], str], share: float = 1.0) -> str:
        return "".join(self._several(*builders, share=share))

    def _heading(self) -> str:
        return self._pick(
            "", *(_render_element(tag, self._label()) for tag in ("h2", "h3"))
        )

    def _label(self) -> str:
        return (
            self._pick(*BOILERPLATE_PHRASES)
            if self._chance(self._stock)
            else self._text(5, 25)
        )

    def _links(self, min_length: int, max_length: int) -> str:
        links = [self._link(min_length, max_length) for _ in range(self._between(1, 7))]
        wrapped_links = (
            "".join(_render_element(tag, link) for link in links)
            for tag in ("li", "div")
        )
        return self._pick(
            " | ".join(links),
            *[_render_element("ul", next(wrapped_links))] * 2,
            next(wrapped_links),
        )

    def _link(self, min_length: int, max_length: int) -> str:
        return _render_element("a", self._text(min_length, max_length))

    def _prose(self, min_length: int, max_length: int) -> str:
        """Generate filler text, occasionally followed by a link, bold text or a boilerplate phrase."""
        suffix = self._pick(
            self._link(4, 40), _render_element("b", self._text(4, 30)), self._label()
        )
        return self._text(min_length, max_length) + (
            f" {suffix}" if self._chance(0.3) else ""
        )

    def _text(self, min_length: int, max_length: int) -> str:
        filler = self._pick(*_FILLER_TEXTS)
        length = self._between(min_length, max_length)
        return (f"{self._between(0, 999)} " + filler * (length // len(filler) + 1))[
            :length
        ].strip()

    def _pick(self, *options):
        return self._random.choice(options)

    def _between(self, low: int, high: int) -> int:
        return self._random.randint(low, high)

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability


def _to_table_cell(part: str) -> str:
    """Replace the outer tag of ``part`` with ``<td>``, keeping its attributes and content."""
    return f"<td{part[part.index(' ') : part.rindex('</')]}</td>"


def _render_element(
    tag: str, content: str, class_name: str = "", is_main: bool | None = None
) -> str:
    class_attr = f' class="{class_name}"' if class_name else ""
    label_attr = "" if is_main is None else f' {LABEL_ATTRIBUTE}="{is_main:d}"'
    return f"<{tag}{class_attr}{label_attr}>{content}</{tag}>"
