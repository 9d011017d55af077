"""Parse a web page into leaf blocks: the text between two block-level tags, and its position in the DOM tree.

Common cases of malformed markup are handled as a browser would, and parsing time is linear in the page size.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html import unescape

# HTML elements that begin a new block of text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure"
    " footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table"
    " tbody td tfoot th thead tr ul".split()
)

# HTML elements that have no content, and those whose content is not body text.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
IGNORED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)

# Open block elements that each start tag implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_TOKEN_RE = re.compile(
    rf"""(?P<text>[^<]++|<(?![a-z/!?]))
    | <!--.*?(?:-->|\Z)
    | <(?P<raw_tag>script|style|title|textarea|noscript|iframe)(?=[\s/>]){_ATTRIBUTES_PATTERN}
      (?:(?<=/)>|>?(?P<raw>.*?)(?:</(?P=raw_tag)(?=[\s/>])[^>]*+>?|\Z))
    | <(?P<slash>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES_PATTERN})>?
    | <[^>]*+>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)


@dataclass
class Block:
    """A block's text, its number of characters inside links, and the innermost element that contains all of it."""

    text: str
    n_linked: int
    element: int


@dataclass
class Page:
    """A page's title, blocks in document order, and elements. Element 0 is the root; parents precede children.

    ``boxes`` maps each element to its nearest block-level element: either itself or an ancestor.
    """

    title: str = ""
    blocks: list[Block] = field(default_factory=list)
    tags: list[str] = field(default_factory=lambda: [""])
    attributes: list[str] = field(default_factory=lambda: [""])
    parents: list[int] = field(default_factory=lambda: [0])
    boxes: list[int] = field(default_factory=lambda: [0])


def parse_page(html: str) -> Page:
    """Parse a full HTML page, decoding character references and collapsing whitespace within each block."""
    builder = _PageBuilder()
    for text, raw_tag, raw_text, closing_slash, tag, attributes in _TOKEN_RE.findall(
        html.removeprefix("\ufeff")
    ):
        if text:
            builder.add_text(unescape(text))
        elif closing_slash:
            builder.end_tag(tag.lower())
        elif tag:
            builder.start_tag(tag.lower(), attributes)
        elif raw_tag.lower() == "title" and not builder.page.title:
            builder.page.title = " ".join(unescape(raw_text).split())
    builder.end_block()
    return builder.page


class _PageBuilder:
    """Builds a ``Page`` incrementally, tracking the open elements and the current block."""

    def __init__(self) -> None:
        self.page = Page()
        self._current = 0
        self._n_open: dict[str, int] = defaultdict(int)
        self._pieces: list[str] = []
        self._n_linked = 0
        self._holder: int | None = None

    def add_text(self, text: str) -> None:
        if self._n_open["#silent"]:
            return
        self._pieces.append(text)
        if text and not text.isspace():
            self._holder = (
                self._current
                if self._holder is None
                else self.page.boxes[self._current]
            )
            if self._n_open["a"]:
                self._n_linked += len(text.strip())

    def start_tag(self, tag: str, attributes: str) -> None:
        page = self.page
        if tag in BLOCK_TAGS:
            self.end_block()
            while (
                open_tag := page.tags[page.boxes[self._current]]
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close(open_tag)
        elif tag == "br":
            self.add_text(" ")
        elif tag == page.tags[self._current] == "a":
            self._close(tag)
        if tag in VOID_TAGS or (
            attributes.endswith("/") and attributes[-2:-1] in " \"'"
        ):
            return
        element = len(page.tags)
        page.tags.append(tag)
        page.attributes.append(attributes)
        page.parents.append(self._current)
        page.boxes.append(element if tag in BLOCK_TAGS else page.boxes[self._current])
        self._current = element
        self._count(tag, 1)

    def end_tag(self, tag: str) -> None:
        if self._n_open[tag] or tag == "p":
            if tag in BLOCK_TAGS:
                self.end_block()
            self._close(tag)

    def end_block(self) -> None:
        if self._holder is not None:
            text = " ".join("".join(self._pieces).split())
            self.page.blocks.append(
                Block(text, min(self._n_linked, len(text)), self._holder)
            )
        self._pieces, self._n_linked, self._holder = [], 0, None

    def _close(self, tag: str) -> None:
        """Close the innermost open element with the given tag, along with its open descendants."""
        n_open_before = self._n_open[tag]
        while n_open_before and self._n_open[tag] == n_open_before:
            current_tag = self.page.tags[self._current]
            if current_tag != tag and current_tag in BLOCK_TAGS:
                self.end_block()
            self._count(current_tag, -1)
            self._current = self.page.parents[self._current]

    def _count(self, tag: str, delta: int) -> None:
        self._n_open[tag] += delta
        if tag in IGNORED_TAGS:
            self._n_open["#silent"] += delta
