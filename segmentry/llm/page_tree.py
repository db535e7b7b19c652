"""Parse HTML into a tree of block-level elements with subtree hashes, and extract their text blocks."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# HTML tag categories.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "p pre blockquote ul ol li dl dt dd figure figcaption".split()
)
TABLE_TAGS = frozenset("table caption thead tbody tfoot tr th td".split())
CONTAINER_TAGS = frozenset(
    "body main article section div center address details summary fieldset legend hgroup "
    "header footer nav menu aside form dialog".split()
)
BLOCK_TAGS = PROSE_TAGS | TABLE_TAGS | CONTAINER_TAGS
CONTENTLESS_TAGS = frozenset(
    "html head area base br col embed hr img input link meta param source track wbr".split()
)
SKIPPED_TAGS = frozenset(
    "title script style noscript template iframe object svg canvas button select textarea".split()
)
# Open elements that each start tag implicitly closes. Any block-level tag also closes an open <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "th": {"th", "td"},
    "td": {"th", "td"},
    "tr": {"th", "td", "tr"},
    "p": HEADING_TAGS,
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS),
}

# Tags, roles and class or id tokens that mark an element as boilerplate.
BOILERPLATE_NAMES = frozenset(
    "nav navbar navigation menu breadcrumb breadcrumbs pagination pager footer contentinfo aside sidebar "
    "complementary widget related share sharing social form newsletter subscribe dialog modal popup notice cookie "
    "cookies consent ad ads advert adverts advertisement sponsor sponsored promo comment comments replies".split()
)
# These mark boilerplate only outside an article. Inside one, they contain its title.
PAGE_HEADER_NAMES = frozenset("header masthead banner topbar".split())
NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False)
class Element:
    """A block-level element and its subtree statistics.

    ``size`` and ``linked`` are the subtree's total and link text lengths, and ``holds`` is its set of descendant tags.
    ``is_furniture`` is true if the markup identifies the element as boilerplate.
    """

    tag: str
    parent: Element | None
    article: Element | None = None
    is_furniture: bool = False
    subtree: int = 0
    size: int = 0
    linked: int = 0
    holds: set[str] = field(default_factory=set)


class Block(NamedTuple):
    """Whitespace-normalised text between two block-level element boundaries."""

    element: Element
    text: str
    linked: int


class Page(NamedTuple):
    """A page's elements and text blocks in document order, with parents before children."""

    elements: list[Element]
    blocks: list[Block]


def parse_page(html: str) -> Page:
    """Parse any string as HTML, inferring missing end tags and ignoring unmatched ones."""
    builder = _PageBuilder()
    # Browsers treat "<![" as the start of a comment, but some versions of HTMLParser fail on it.
    builder.feed(html.replace("<![", "<! ["))
    return builder.finish()


class _OpenTag(NamedTuple):
    """A parser stack entry: an open tag, the block-level element that owns its text, and that element's stack depth."""

    tag: str
    element: Element
    depth: int
    is_unread: bool
    is_link: bool


class _PageBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        root = Element("", None)
        self._page = Page([root], [])
        self._stack = [_OpenTag("", root, 0, False, False)]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._pieces: list[str] = []
        self._linked = 0

    def finish(self) -> Page:
        self.close()
        self._close_from(1)
        self._end_block()
        return self._page

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in CONTENTLESS_TAGS:
            if tag == "br":
                self.handle_data(" ")
            elif tag == "hr":
                self._end_block()
            return
        if tag in BLOCK_TAGS:
            while (
                top := self._stack[-1]
            ).element.tag == "p" or top.element.tag in IMPLIED_END_TAGS.get(tag, ()):
                self._close_from(top.depth)
        top = self._stack[-1]
        attributes = {name: value or "" for name, value in attrs}
        is_boilerplate = _is_boilerplate(
            tag, attributes, top.element.article is not None
        )
        self._depths[tag].append(len(self._stack))
        if tag in BLOCK_TAGS and not top.is_unread:
            self._end_block()
            element = Element(
                "main" if attributes.get("role") == "main" else tag, top.element
            )
            element.article = (
                element if element.tag in ("main", "article") else top.element.article
            )
            element.is_furniture = is_boilerplate and element.tag not in (
                "body",
                "main",
            )
            self._page.elements.append(element)
            self._stack.append(
                _OpenTag(tag, element, len(self._stack), False, top.is_link)
            )
        else:
            is_skipped = (
                top.is_unread
                or tag in SKIPPED_TAGS
                or (is_boilerplate and not self._depths["pre"])
            )
            self._stack.append(
                _OpenTag(
                    tag,
                    top.element,
                    top.depth,
                    is_skipped,
                    top.is_link or "href" in attributes,
                )
            )

    def handle_endtag(self, tag: str) -> None:
        depths = self._depths[tag]
        if depths and (tag in BLOCK_TAGS or depths[-1] > self._stack[-1].depth):
            self._close_from(depths[-1])

    def handle_data(self, data: str) -> None:
        top = self._stack[-1]
        if not top.is_unread:
            self._pieces.append(data)
            self._linked += len(data.strip()) if top.is_link else 0

    def _close_from(self, depth: int) -> None:
        while len(self._stack) > depth:
            top = self._stack[-1]
            if top.depth == len(self._stack) - 1:
                self._end_block()
                child = top.element
                if child.size:
                    _append_content(child, f"</{child.tag}>", 0, 0)
                    _append_content(
                        child.parent, f"<{child.subtree}>", child.size, child.linked
                    )
                    child.parent.holds |= child.holds | {child.tag}
            self._depths[self._stack.pop().tag].pop()

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                block = Block(
                    self._stack[-1].element, text, min(self._linked, len(text))
                )
                self._page.blocks.append(block)
                _append_content(block.element, text, len(text), block.linked)
            self._pieces, self._linked = [], 0


def _append_content(
    element: Element, content: str, text_chars: int, link_chars: int
) -> None:
    """Update the element's subtree hash and character counts. The hash is limited to 63 bits to fit in a bigint."""
    element.subtree = xxh3_64_intdigest(content.encode(), element.subtree) >> 1
    element.size += text_chars
    element.linked += link_chars


def _is_boilerplate(tag: str, attributes: dict[str, str], is_in_article: bool) -> bool:
    names = {tag}
    if attributes:
        if "hidden" in attributes or HIDDEN_STYLE_PATTERN.search(
            attributes.get("style", "")
        ):
            return True
        # Ignore heading ids, which are generated from the heading text and do not indicate a role.
        attr_keys = (
            ("class", "role") if tag in HEADING_TAGS else ("class", "role", "id")
        )
        names.update(
            word.lower()
            for key in attr_keys
            for word in NAME_TOKEN_PATTERN.findall(attributes.get(key, ""))
        )
    return not BOILERPLATE_NAMES.isdisjoint(names) or not (
        is_in_article or PAGE_HEADER_NAMES.isdisjoint(names)
    )
