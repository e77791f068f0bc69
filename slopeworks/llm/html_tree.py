"""Parse HTML into flat lists of elements and text nodes, tolerating malformed markup."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

# Element categories from the HTML standard.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr li main menu nav ol p pre section summary table
    tbody td tfoot th thead tr ul""".split()
)
HIDDEN_TAGS = frozenset(
    """audio button canvas datalist iframe noframes noscript object script select style svg
    template textarea title video""".split()
)
# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Unterminated markup extends to the end of the page, as in a browser. This avoids rescanning input,
# whereas the standard library's parser takes quadratic time on some malformed pages.
_MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
        | (?P<closing>/?)(?P<tag>[a-zA-Z][^\s/>]*+)
          (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?
        | [!?/][^>]*+>?)""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"?|'[^']*+'?|\S*+))?""")
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}\b[^>]*+>?|\Z", re.IGNORECASE)
    for tag in ("script", "style", "textarea", "title")
}
_OVERLONG_REFERENCE = re.compile(r"(?<=&#)(?=[0-9]{9})0*+([0-9]{0,8})[0-9]*+")


@dataclass(slots=True)
class Element:
    tag: str
    attributes: dict[str, str | None]
    parent: int
    # Index of the nearest enclosing block element, which may be this element itself.
    block: int


class Page:
    """A parsed page: ``elements`` in document order under a synthetic body root, and ``texts``.

    Each text node is a tuple of element index, text block number and content with character
    references decoded. Parsing is iterative, so nesting depth is unlimited.
    """

    def __init__(self, html: str):
        self.elements = [Element("body", {}, 0, 0)]
        self.texts: list[tuple[int, int, str]] = []
        self._current = 0
        self._open: Counter[str] = Counter()
        self._breaks = 0
        self._line_is_empty = False
        position = 0
        while markup := _MARKUP.search(html, position):
            self._text(html[position : markup.start()])
            position = markup.end()
            tag = (markup["tag"] or "").lower()
            # Browsers treat </br> as a line break and an unmatched </p> as an empty paragraph.
            if markup["closing"] and tag != "br":
                self._breaks += tag == "p"
                self._end(tag)
            elif tag:
                self._start(tag, markup["attributes"])
                if f" {markup['attributes']}".endswith(('"/', "'/", " /")):
                    self._end(tag)
                elif tag in _RAW_TEXT_END:
                    position = _RAW_TEXT_END[tag].search(html, position).end()
                    self._end(tag)
        self._text(html[position:])

    def _start(self, tag: str, raw_attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self._breaks += 1
            tags_to_close = ("p", *IMPLIED_END_TAGS.get(tag, ()))
            while (
                enclosing_tag := self.elements[self.elements[self._current].block].tag
            ) in tags_to_close:
                self._end(enclosing_tag)
        if tag == "br":
            # A single <br> counts as whitespace; a second consecutive one ends the text block.
            self._breaks += self._line_is_empty
            self._text(" ")
            self._line_is_empty = True
        elif tag == "a":
            self._end("a")
        if tag not in VOID_TAGS and tag not in ("html", "head", "body"):
            element_idx = len(self.elements)
            block_idx = (
                element_idx if tag in BLOCK_TAGS else self.elements[self._current].block
            )
            attributes = {
                name.lower(): v.strip("\"'")
                for name, v in _ATTRIBUTE.findall(raw_attributes)
            }
            self.elements.append(Element(tag, attributes, self._current, block_idx))
            self._current = element_idx
            self._open[tag] += 1

    def _end(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any, and its open descendants."""
        target_open_count = self._open[tag] - 1
        while self._open[tag] > target_open_count >= 0:
            element = self.elements[self._current]
            self._open[element.tag] -= 1
            self._breaks += element.tag in BLOCK_TAGS
            self._current = element.parent

    def _text(self, raw: str) -> None:
        if raw:
            # Python refuses to convert integers with thousands of digits. Truncating a numeric
            # character reference to eight significant digits is safe: it is still out of range.
            sanitized = _OVERLONG_REFERENCE.sub(r"0\1", raw) if "&#" in raw else raw
            self.texts.append((self._current, self._breaks, unescape(sanitized)))
            self._line_is_empty &= raw.isspace()
