"""Parse possibly malformed HTML into flat lists of elements and text blocks.

Elements reference their parent and are listed in document order, so traversal needs no recursion
and is safe at any nesting depth.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# Tag categories from the HTML standard: void elements, inline elements, and elements that a
# following start tag implicitly closes when their end tag is omitted.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = set(
    """a abbr acronym b bdi bdo big br button cite code data del dfn em font i iframe img input ins
    kbd label mark nobr noscript picture q rp rt ruby s samp script select small source span strike
    strong style sub sup svg template textarea time tt u var wbr""".split()
)
_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}
_HEAD_TAGS = set("base link meta noscript script style template title".split())
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element. ``box`` is itself if block-level, else its nearest block-level ancestor."""

    tag: str
    attributes: dict[str, str | None]
    parent: "Element | None"
    box: "Element | None" = None
    in_link: bool = False


@dataclass(slots=True)
class TextBlock:
    """Contiguous text within one block-level element, stored as (parent element, text) pairs."""

    box: Element
    pieces: list[tuple[Element, str]]


def parse_page(html: str) -> tuple[list[Element], list[TextBlock]]:
    builder = _TreeBuilder()
    # HTMLParser raises on unknown marked sections and overlong numeric character references, so
    # sanitize them to match browser behavior.
    builder.feed(re.sub("&#[0-9]{100,};?", "\ufffd", html.replace("<![", "<!-[")))
    builder.close()
    return builder.elements, builder.blocks


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        root = Element("html", {}, None)
        root.box = root
        self.elements = [root]
        self.blocks: list[TextBlock] = []
        self._current = root
        self._open = Counter()
        self._in_block = False

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if self._open["head"] and tag not in _HEAD_TAGS:
            self.handle_endtag("head")
        is_inline = tag in _INLINE_TAGS or self._open["svg"] or self._open["select"]
        if not is_inline:
            self._in_block = False
            while self._ends_before(self._current.box.tag, tag):
                self.handle_endtag(self._current.box.tag)
        elif tag == "br":
            self.handle_data(" ")
        elif tag == "a" and self._current.tag == "a":
            self.handle_endtag("a")
        if tag not in _VOID_TAGS:
            parent, attributes = self._current, dict(attrs)
            self._current = Element(tag, attributes, parent)
            self._current.box = parent.box if is_inline else self._current
            self._current.in_link = parent.in_link or (
                tag == "a" and "href" in attributes
            )
            self.elements.append(self._current)
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag == "p":
            self._in_block = False
        while self._open[tag]:
            closed, self._current = self._current, self._current.parent
            self._open[closed.tag] -= 1
            self._in_block &= closed.box is not closed
            if closed.tag == tag:
                break

    def handle_data(self, data: str) -> None:
        if not self._in_block:
            if data.isspace():
                return
            self.blocks.append(TextBlock(self._current.box, []))
            self._in_block = True
        self.blocks[-1].pieces.append((self._current, data))

    @staticmethod
    def _ends_before(open_tag: str, tag: str) -> bool:
        closes_heading = open_tag in HEADING_TAGS and (
            tag == "p" or tag in HEADING_TAGS
        )
        return open_tag == "p" or closes_heading or tag in _CLOSED_BY.get(open_tag, ())
