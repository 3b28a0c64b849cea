"""Parse an HTML page into blocks of visible text, each annotated with the page region that its markup indicates."""

from __future__ import annotations

import re
import sys
from collections import Counter
from html import unescape
from typing import NamedTuple

# Zones, from least to most likely to contain the main text. Content nested inside boilerplate is DOUBTFUL.
CHROME, DOUBTFUL, UNMARKED, MAIN, ARTICLE = range(5)

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADINGS | frozenset(
    "p li dt dd pre blockquote td th caption figcaption".split()
)

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big button cite code data del dfn em font i img input ins kbd label mark nobr picture q rp rt "
    "ruby s samp select small source span strike strong sub sup svg time tt u var wbr".split()
)
# Maps an open element to the start tags that implicitly close it.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

# Tags, ARIA roles and class or id keywords that mark an element as boilerplate or content.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header menu nav object select svg video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies footer "
    "header masthead menu modal nav navbar navigation newsletter notice pagination popup promo related replies reply "
    "share sidebar social sponsor sponsored subscribe toolbar widget".split()
)
_CONTENT_NAME_PATTERN = re.compile(
    r"(article|entry|post|story)([-_]*(body|content|text))?|main([-_]*content)?|content"
)
_MODIFIER_NAME_PATTERN = re.compile(
    r"^(tag|category)-|\b(has|no|with|without)-|-(free|open|closed|enabled)$"
)

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|template|noscript|iframe)(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*>?|\Z)
           | (/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
           | [!?][^>]*>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")

# Python rejects integer strings with thousands of digits, and eight digits already exceed the Unicode range.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Block(NamedTuple):
    """Text between block boundaries. Blocks with the same tag, attributes and parent share a ``family``.

    ``container`` is the half-open range of block indices covered by the enclosing article, or by the parent
    element if there is none. Sibling sections, and siblings with identical attributes, count as one parent.
    """

    text: str
    tag: str
    zone: int
    family: int
    container: list[int]
    link_share: float


class _Element(NamedTuple):
    tag: str
    zone: int
    # The zone enclosing a form or header, which a nested article or heading may inherit.
    outer_zone: int
    block_tag: str
    family: int
    serial: int
    container: list[int]
    extent: list[int]


def parse_html_blocks(html: str) -> list[Block]:
    """Return the non-empty blocks in document order, with character references decoded and whitespace collapsed.

    Scripts, styles, comments and the title are skipped. Missing and unmatched end tags are tolerated.
    """
    parser = _BlockParser()
    parts = _MARKUP_PATTERN.split(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", html))
    parser.add_text(parts[0].lstrip("\ufeff"))
    for closing_slash, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if closing_slash:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes.lower())
        if text:
            parser.add_text(text)
    parser.end_block()
    return parser.blocks


class _BlockParser:
    def __init__(self):
        self.blocks: list[Block] = []
        self._stack = [
            _Element(
                "", UNMARKED, UNMARKED, "body", 0, 0, [0, sys.maxsize], [0, sys.maxsize]
            )
        ]
        self._extents: dict[int, list[int]] = {}
        self._open: Counter[str] = Counter()
        self._families: dict[tuple, int] = {}
        self._opened = 0
        self._pieces: list[str] = []
        self._linked = 0
        self._holder = self._stack[0]

    def open(self, tag: str, attributes: str) -> None:
        is_inline = tag in _INLINE_TAGS
        if tag == "br":
            self.add_text(" ")
        elif not is_inline:
            self.end_block()
            while (
                open_tag := self._stack[-1].block_tag
            ) == "p" or tag in _IMPLICITLY_CLOSED_BY.get(open_tag, ()):
                self.close(open_tag)
        if (
            tag in _VOID_TAGS
            or tag == "svg"
            and attributes[-1:] == "/"
            or tag == "a"
            and "href" not in attributes
        ):
            return
        parent = self._stack[-1]
        if is_inline:
            # Inside <pre>, classes such as "comment" are only syntax highlighting.
            is_boilerplate = (
                tag != "a"
                and parent.block_tag != "pre"
                and _get_declared_zone(tag, attributes) == CHROME
            )
            element = _Element(
                tag, CHROME if is_boilerplate else parent.zone, *parent[2:]
            )
        else:
            element = self._block_element(tag, attributes, parent)
        self._stack.append(element)
        self._open[tag] += 1

    def close(self, tag: str) -> None:
        if tag not in _INLINE_TAGS:
            self.end_block()
        while self._open[tag]:
            if tag in _INLINE_TAGS and self._stack[-1].tag not in _INLINE_TAGS:
                return
            closed = self._stack.pop()
            self._open[closed.tag] -= 1
            if closed.extent is not self._stack[-1].extent:
                closed.extent[1] = len(self.blocks)
            if closed.tag == tag:
                return

    def add_text(self, text: str) -> None:
        element = self._stack[-1]
        if self._pieces and element.zone != self._holder.zone:
            self.end_block()
        self._holder = element
        self._pieces.append(unescape(text))
        if self._open["a"]:
            self._linked += len(self._pieces[-1].strip())

    def end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                element = self._holder
                # Group bare text with the child blocks next to it, rather than with its element's siblings.
                is_bare_text = (
                    element.block_tag not in PROSE_TAGS
                    and self._opened > element.serial
                )
                metadata = (
                    element.block_tag,
                    element.zone,
                    element.family,
                    element.extent if is_bare_text else element.container,
                )
                self.blocks.append(Block(text, *metadata, self._linked / len(text)))
            self._pieces, self._linked = [], 0

    def _block_element(self, tag: str, attributes: str, parent: _Element) -> _Element:
        self._opened += 1
        zone, outer_zone = _resolve_zones(tag, attributes, parent)
        family = self._families.setdefault(
            (parent.serial, tag, attributes), self._opened
        )
        if parent.outer_zone == ARTICLE:
            extent = parent.extent
        else:
            merge_siblings = zone != ARTICLE and (attributes or tag == "section")
            extent = self._extents.setdefault(
                family if merge_siblings else self._opened, [len(self.blocks), 0]
            )
            extent[1] = sys.maxsize
        container = extent if zone == ARTICLE else parent.extent
        return _Element(
            tag, zone, outer_zone, tag, family, self._opened, container, extent
        )


def _resolve_zones(tag: str, attributes: str, parent: _Element) -> tuple[int, int]:
    """Return the ``zone`` and ``outer_zone`` of a block element."""
    declared_zone = _get_declared_zone(tag, attributes)
    if declared_zone == CHROME:
        may_hold_content = (
            tag == "form"
            or parent.zone > UNMARKED
            and "header" in f"{tag} {attributes}"
        )
        return CHROME, (
            parent.outer_zone
            if may_hold_content and (tag != "form" or parent.zone < MAIN)
            else CHROME
        )
    if declared_zone > UNMARKED:
        # By convention, a nested article is a comment on the enclosing article.
        is_doubtful = (
            tag != "main"
            and parent.outer_zone < UNMARKED
            or tag == "article"
            and parent.zone == ARTICLE
        )
        return (DOUBTFUL if is_doubtful else max(declared_zone, parent.outer_zone),) * 2
    if tag in HEADINGS and parent.outer_zone > UNMARKED:
        return (parent.outer_zone,) * 2
    return parent.zone, parent.outer_zone


def _get_declared_zone(tag: str, attributes: str) -> int:
    if tag in _BOILERPLATE_TAGS:
        return CHROME
    zone = {"article": ARTICLE, "main": MAIN}.get(tag, UNMARKED)
    if not attributes or tag in ("html", "body"):
        return zone
    attrs = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    # The id of a heading or section is often a slug of its title, such as "related-work".
    is_slug = (tag in HEADINGS or tag == "section") and not attrs.get(
        "id", ""
    ).isalpha()
    names = f"{attrs.get('class', '')} {'' if is_slug else attrs.get('id', '')}".split()
    words = re.findall(
        "[a-z]+",
        " ".join(name for name in names if not _MODIFIER_NAME_PATTERN.search(name)),
    )
    is_hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    if (
        is_hidden
        or attrs.get("role") in _BOILERPLATE_ROLES
        or tag != "main"
        and not _BOILERPLATE_KEYWORDS.isdisjoint(words)
    ):
        return CHROME
    if attrs.get("role") == "article" or attrs.get("itemprop") == "articlebody":
        return ARTICLE
    return max(
        zone,
        (
            MAIN
            if attrs.get("role") == "main"
            or any(map(_CONTENT_NAME_PATTERN.fullmatch, names))
            else UNMARKED
        ),
    )
