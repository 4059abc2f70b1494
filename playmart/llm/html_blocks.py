"""HTML parsing into blocks of visible text, each linked to its element in the DOM tree."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass

# Zones classify an element's text based on markup. Main content may be nested in a MARGIN, such as
# a form or a "has-sidebar" wrapper around the whole page. Only a visible <main> overrides an
# EXCLUDED ancestor, as it shows that a name such as "sticky-footer" only described the page layout.
PLAIN, CONTENT, MARGIN, EXCLUDED = range(4)

# HTML tag categories.
_INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark
    nobr picture q rp rt ruby s samp small source span strike strong sub sup time tt u var
    wbr""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_RENDERED_TAGS = (
    "iframe noembed noframes noscript script style textarea title".split()
)
_IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li option td th tr".split())
_ZONE_BY_TAG = {
    "article": CONTENT,
    **dict.fromkeys("form header".split(), MARGIN),
    **dict.fromkeys(
        "aside audio button canvas dialog footer menu nav select svg video".split(),
        EXCLUDED,
    ),
}
# Keywords commonly used in class, id and role attributes.
_ZONE_BY_KEYWORD = {
    **dict.fromkeys(
        "article articlebody content entry main post story".split(), CONTENT
    ),
    **dict.fromkeys(
        """ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs
        header masthead menu nav navbar navigation notice pager pagination rail search share sharing
        side sidebar social toolbar topbar widget""".split(),
        MARGIN,
    ),
    **dict.fromkeys(
        """comment comments complementary consent contentinfo cookie cookies copyright dialog
        discussion foot footer modal newsletter popup promo recommended related replies reply signup
        sponsor sponsored subscribe""".split(),
        EXCLUDED,
    ),
}

# Matches a comment, declaration or tag. Unclosed ones run to the end of the page, as in a browser.
_MARKUP_PATTERN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?
    |(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)
    (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?)""",
    re.DOTALL | re.VERBOSE,
)
_NON_RENDERED_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*>?|\Z", re.IGNORECASE)
    for tag in _NON_RENDERED_TAGS
}
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)\s*(?:=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Class names such as "tag-cookies" or "comments-open" describe a topic or state, not a role.
_MODIFIER_NAME_PATTERN = re.compile(
    r"\b(?:category|has|no|tag|with)[-_][\w-]+"
    r"|(?<![^\W_])[^\W_]++[-_](?:accepted|allowed|closed|disabled|enabled|open)\b"
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(slots=True, eq=False)
class Element:
    """A node in the page's DOM tree."""

    tag: str
    parent: Element | None
    depth: int
    zone: int
    in_link: bool = False
    in_article: bool = False
    hidden: bool = False
    box: Element | None = None
    """The nearest block-level ancestor. Only set for inline elements."""


@dataclass(slots=True)
class Block:
    """A contiguous run of text with no block-level tag inside it."""

    text: str
    link_share: float
    element: Element


def _is_hidden(tag: str, attributes: dict[str, str]) -> bool:
    hidden_style = _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    return tag == "template" or "hidden" in attributes or bool(hidden_style)


def _infer_zone_from_attributes(attributes: dict[str, str], in_content: bool) -> int:
    names = " ".join(
        attributes.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    words = set(
        map(
            str.lower, _NAME_WORD_PATTERN.findall(_MODIFIER_NAME_PATTERN.sub("", names))
        )
    )
    keywords = words - {"header"} if in_content else words
    return max((_ZONE_BY_KEYWORD.get(word, PLAIN) for word in keywords), default=PLAIN)


def _resolve_zone(parent: Element, tag: str, attributes: dict[str, str]) -> int:
    if tag == "main":
        return CONTENT
    # A header inside content contains the headline, so it is not boilerplate.
    in_content = parent.zone == CONTENT
    zone = PLAIN if tag == "header" and in_content else _ZONE_BY_TAG.get(tag, PLAIN)
    if attributes and tag not in ("html", "body"):
        zone = max(zone, _infer_zone_from_attributes(attributes, in_content))
    return parent.zone if zone == PLAIN or parent.zone == EXCLUDED else zone


def _create_child_element(parent: Element, tag: str, raw_attributes: str) -> Element:
    attributes = {
        name.lower(): value
        for name, value in _ATTRIBUTE_PATTERN.findall(raw_attributes)
    }
    block_ancestor = (parent.box or parent) if tag in _INLINE_TAGS else None
    in_link = parent.in_link or tag == "a"
    in_article = parent.in_article or tag == "article"
    hidden = parent.hidden or _is_hidden(tag, attributes)
    zone = EXCLUDED if hidden else _resolve_zone(parent, tag, attributes)
    return Element(
        tag, parent, parent.depth + 1, zone, in_link, in_article, hidden, block_ancestor
    )


class _TreeBuilder:
    """Tracks open elements and accumulates text blocks while a page is parsed."""

    def __init__(self):
        self.current = Element("", None, 0, PLAIN)
        self.blocks: list[Block] = []
        self._open = Counter()
        self._parts, self._linked, self._box = [], 0, self.current

    def text(self, text: str) -> None:
        element = self.current
        self._box = element.box or element
        # Exclude inline adverts and hidden text from the enclosing block.
        if element.zone < MARGIN or self._box.zone >= MARGIN:
            self._parts.append(html.unescape(text))
            self._linked += element.in_link * len(self._parts[-1].strip())

    def end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                self.blocks.append(
                    Block(text, min(self._linked / len(text), 1), self._box)
                )
            self._parts, self._linked = [], 0

    def start(self, tag: str, attributes: str) -> None:
        if tag not in _INLINE_TAGS:
            self.end("p")
        if tag in _IMPLICITLY_CLOSED_TAGS and tag in (
            self.current.tag,
            self._nearest_box().tag,
        ):
            self.end(tag)
        if tag not in _VOID_TAGS and not (tag == "svg" and attributes.endswith("/")):
            self.current = _create_child_element(self.current, tag, attributes)
            self._open[tag] += 1

    def _nearest_box(self) -> Element:
        return self.current.box or self.current

    def end(self, tag: str) -> None:
        if tag not in _INLINE_TAGS:
            self.end_block()
        remaining = self._open[tag] - 1
        # A misnested inline end tag must not close elements outside its own block.
        while self._open[tag] > remaining >= 0 and (
            self.current.box or tag not in _INLINE_TAGS
        ):
            self._open[self.current.tag] -= 1
            self.current = self.current.parent


def parse_blocks(page: str, heed_markup: bool = True) -> list[Block]:
    """Return the page's blocks in order, with HTML entities decoded and whitespace collapsed.

    With ``heed_markup=False``, the same blocks are returned with ``zone`` and ``in_article`` reset.
    """
    builder, position = _TreeBuilder(), 0
    while markup := _MARKUP_PATTERN.search(page, position):
        if markup.start() > position:
            builder.text(page[position : markup.start()])
        position = markup.end()
        is_end_tag, tag, attributes = markup.groups()
        if not tag:
            continue
        tag = tag.lower()
        if tag == "br":
            builder.text(" ")
        elif is_end_tag:
            builder.end(tag)
        elif tag in _NON_RENDERED_END_PATTERNS:
            position = _NON_RENDERED_END_PATTERNS[tag].search(page, position).end()
        else:
            builder.start(tag, attributes)
    builder.text(page[position:])
    builder.end_block()
    if not heed_markup:
        for block in builder.blocks:
            block.element.zone, block.element.in_article = PLAIN, False
    return builder.blocks
