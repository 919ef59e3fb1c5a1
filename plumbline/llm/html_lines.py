"""Parse possibly malformed HTML into lines of visible text with structural metadata."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

PAGE, MAIN, FURNITURE, HIDDEN = range(4)

# HTML tags grouped by layout and purpose.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | set(
    "blockquote caption dd dt figcaption li p pre td th".split()
)
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
_NON_TEXT_TAGS = set(
    "button canvas datalist object select svg template video audio".split()
)
_LIST_TAGS = set("dl menu ol table ul".split())
_CONTAINER_TAGS = set(
    "address article body br center details div fieldset figure hgroup hr html main section "
    "summary tbody tfoot thead tr".split()
)
_BLOCK_TAGS = _PROSE_TAGS | _BOILERPLATE_TAGS | _LIST_TAGS | _CONTAINER_TAGS

# Keywords in a class, id or role attribute that indicate boilerplate or main content.
_BOILERPLATE_WORDS = set(
    "ad ads adsense advert advertisement advertising adverts alert alertdialog banner breadcrumb "
    "breadcrumbs comment commentlist comments complementary consent contentinfo cookie cookies "
    "copyright dialog footer gdpr masthead menu menubar modal nav navbar navigation newsletter "
    "notice pager pagination popup promo related replies reply search share sharing sidebar "
    "social sponsor sponsored subscribe toolbar topbar widget".split()
)
_CONTENT_WORDS = set("article content entry main post story".split())
_STATE_WORDS = set("category closed has no open tag with without".split())

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:-->|\Z))"
    rf"|<(script|style|title|textarea|noscript|iframe)(?=[\s/>]){_ATTRIBUTES}.*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?"
    r"|<[!?/][^>]*+>?",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z0-9]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_LONG_NUMERIC_ENTITY = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Line(NamedTuple):
    """The text of one block. ``container`` and ``article`` are element ids, or 0 if absent."""

    text: str
    tag: str
    zone: int
    container: int
    article: int
    mostly_links: bool

    @property
    def is_prose(self) -> bool:
        return self.tag in _PROSE_TAGS and not self.mostly_links


class _OpenElement(NamedTuple):
    tag: str
    zone: int
    article: int
    block_tag: str
    block: int
    container: int


def extract_text_lines(html: str) -> list[Line]:
    """Return non-empty blocks in document order, with entities decoded and whitespace collapsed."""
    parser = _LineParser()
    parts = _MARKUP.split(html.removeprefix("\ufeff"))
    parser.add_text(parts[0])
    for closing, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if closing:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
        if text:
            parser.add_text(text)
    parser.end_line()
    return parser.lines


def _decode_entities(text: str) -> str:
    """Decode HTML entities, truncating long decimal references to avoid Python's int digit limit.

    Eight significant digits already exceed the largest code point, so the result is unaffected.
    """
    return unescape(_LONG_NUMERIC_ENTITY.sub(r"&#\1", text)) if "&" in text else text


class _LineParser:
    """Track the stack of open elements and buffer the text of the current line."""

    def __init__(self) -> None:
        self.lines: list[Line] = []
        self.stack = [_OpenElement("", PAGE, 0, "", 0, 0)]
        self.depth: Counter[str] = Counter(a=0, p=0)
        self.pieces: list[str] = []
        self.linked = self.elements = 0

    def add_text(self, text: str) -> None:
        if self.stack[-1].zone != HIDDEN:
            self.pieces.append(_decode_entities(text))
            if self.depth["a"]:
                self.linked += len(self.pieces[-1].strip())

    def end_line(self) -> None:
        if not self.pieces:
            return
        if text := " ".join("".join(self.pieces).split()):
            top = next(
                element for element in reversed(self.stack) if element.zone != HIDDEN
            )
            mostly_links = self.linked > 0.6 * len(text)
            metadata = top.block_tag, top.zone, top.container, top.article
            self.lines.append(Line(text, *metadata, mostly_links))
        self.pieces, self.linked = [], 0

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
        for _ in range(len(self.stack) if self.depth[tag] else 0):
            if self.stack[-1].tag in _BLOCK_TAGS and tag not in _BLOCK_TAGS:
                if self.stack[-1].zone != HIDDEN:
                    return
            closed_tag = self.stack.pop().tag
            self.depth[closed_tag] -= 1
            if closed_tag == tag:
                return

    def open(self, tag: str, attributes: str) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self.end_line()
            if tag != "br" and self.depth["p"]:
                self.close("p")
            if tag == self.stack[-1].block_tag and tag in (
                "dd",
                "dt",
                "li",
                "td",
                "th",
            ):
                self.close(tag)
        elif tag == "a" and self.depth["a"]:
            self.close("a")
        if tag in _VOID_TAGS or (tag in _NON_TEXT_TAGS and attributes.endswith("/")):
            return
        self.elements += 1
        parent = self.stack[-1]
        zone, article = self._place(tag, attributes, parent)
        if is_block:
            self.stack.append(
                _OpenElement(tag, zone, article, tag, self.elements, parent.block)
            )
        else:
            zone = HIDDEN if zone >= FURNITURE and zone != parent.zone else parent.zone
            self.stack.append(_OpenElement(tag, zone, article, *parent[3:]))
        self.depth[tag] += 1

    def _place(
        self, tag: str, attributes: str, parent: _OpenElement
    ) -> tuple[int, int]:
        """Return the zone and article id for a newly opened element."""
        hints = (
            _extract_hints(tag, attributes)
            if attributes and tag not in ("body", "html")
            else set()
        )
        if parent.zone == HIDDEN or tag in _NON_TEXT_TAGS or "[hidden]" in hints:
            return HIDDEN, parent.article
        if self.depth["pre"] or self.depth["code"]:
            return parent.zone, parent.article
        if tag == "main":
            return MAIN, parent.article
        is_header = tag == "header" or "header" in hints and tag not in _PROSE_TAGS
        if hints & _BOILERPLATE_WORDS or (
            not parent.article if is_header else tag in _BOILERPLATE_TAGS
        ):
            return FURNITURE, parent.article
        if tag == "article" and self.depth["article"]:
            return FURNITURE, parent.article
        if tag == "article" or "[articlebody]" in hints:
            return self._zone_outside_form(), parent.article or self.elements
        if hints & _CONTENT_WORDS and tag in _CONTAINER_TAGS:
            return max(parent.zone, MAIN), parent.article
        return parent.zone, parent.article

    def _zone_outside_form(self) -> int:
        """Return an article's zone, ignoring an outer form as some sites wrap the page in one."""
        boilerplate_root = next(
            (element for element in self.stack if element.zone == FURNITURE), None
        )
        return (
            MAIN
            if boilerplate_root is None or boilerplate_root.tag == "form"
            else FURNITURE
        )


def _extract_hints(tag: str, attributes: str) -> set[str]:
    """Return an element's class, id and role keywords, plus ``[hidden]`` and itemprop markers.

    Heading ids are ignored because they only repeat the heading text, as in ``related-work``.
    """
    hints = set()
    for name, value in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), value.strip("\"'")
        if name in ("class", "role") or name == "id" and tag not in _HEADING_TAGS:
            for label in value.split():
                words = {word.lower() for word in _NAME_PART.findall(label)}
                if not words & _STATE_WORDS:
                    hints |= words
        elif name == "itemprop":
            hints.add(f"[{value.lower()}]")
        elif name == "hidden" or name == "style" and _HIDDEN_STYLE.search(value):
            hints.add("[hidden]")
    return hints
