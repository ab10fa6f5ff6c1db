"""Parse HTML into an element tree and a list of text blocks, inferring missing end tags."""

from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

from barsieve.llm.html_tags import attributes, decode, tokenize_html

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Elements that start a new block of text.
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr legend li main menu nav ol p pre section summary
    table tbody td tfoot th thead tr ul""".split()
)
# Void elements, and the elements that are implicitly present in every page.
_IGNORED_OPEN_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
# Open elements that each start tag implicitly closes. Any block tag also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead", "tbody"},
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS),
}


@dataclass(eq=False)
class Element:
    """A tree node. ``box`` is the nearest block-level ancestor, or the node itself if block-level.

    ``reading`` caches the hints computed by `barsieve.llm.html_names`.
    """

    tag: str
    attributes: dict[str, str]
    parent: "Element | None"
    box: "Element | None" = None
    in_link: bool = False
    reading: tuple | None = None


class TextRun(NamedTuple):
    """Decoded text that is a direct child of one element."""

    element: Element
    text: str


class Page:
    """A parsed page. ``elements`` lists parents before children, and ``blocks`` is in document order."""

    def __init__(self, html: str) -> None:
        root = Element("body", {}, None)
        root.box = root
        self.elements = [root]
        self.blocks: list[list[TextRun]] = [[]]
        self._top, self._open = root, Counter()
        for tag, is_closing, text in tokenize_html(
            html.removeprefix("\N{BYTE ORDER MARK}")
        ):
            if tag is None:
                self.blocks[-1].append(TextRun(self._top, decode(text)))
                continue
            if tag in _BLOCK_TAGS and self.blocks[-1]:
                self.blocks.append([])
            if is_closing:
                self._end(tag)
            elif tag not in _IGNORED_OPEN_TAGS:
                self._start(tag, text)

    def _start(self, tag: str, attribute_text: str) -> None:
        if tag in _BLOCK_TAGS:
            while (box := self._top.box).tag == "p" or box.tag in _IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self._end(box.tag)
        elif tag == "a":
            self._end(tag)
        elif attribute_text.endswith("/"):
            return
        element = Element(tag, attributes(attribute_text), self._top)
        element.box = element if tag in _BLOCK_TAGS else self._top.box
        element.in_link = self._top.in_link or (
            tag == "a" and "href" in element.attributes
        )
        self.elements.append(element)
        self._top = element
        self._open[self._scope(tag)] += 1

    def _end(self, tag: str) -> None:
        if tag in HEADING_TAGS and self._top.box.tag in HEADING_TAGS:
            tag = self._top.box.tag
        closed_tag = None if self._open[self._scope(tag)] else tag
        while closed_tag != tag:
            closed_tag = self._top.tag
            self._open[self._scope(closed_tag)] -= 1
            self._top = self._top.parent

    def _scope(self, tag: str) -> tuple:
        """Return the key for counting open tags. Inline end tags only match within the current block."""
        return tag, None if tag in _BLOCK_TAGS else self._top.box
