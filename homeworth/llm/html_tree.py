"""A lenient HTML parser that builds a tree of elements and text nodes. Accepts any string and runs in linear time."""

import html
import re
from collections import defaultdict
from dataclasses import dataclass, field
from typing import NamedTuple

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Block-level elements, and void elements (which have no content).
BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form header hgroup hr legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr
    ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Maps a start tag to the open elements it implicitly closes, whose end tags are optional.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

_MARKUP = re.compile(
    r"""<!(?=--).*?(?:-->|\Z)
    | <(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s>])(?![^>]*/>).*?(?:</(?P=raw)(?:\s[^<>]*)?>|\Z)
    | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)
    | <[!?/][^>]*(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE | re.ASCII | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_OVERSIZED_CHAR_REF = re.compile(r"&#[0-9]{100,};?")


@dataclass(eq=False)
class Element:
    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    parent: "Element | None" = field(default=None, repr=False)

    def __post_init__(self):
        parent = self.parent
        self.depth = parent.depth + 1 if parent else 0
        self.block = parent.block if parent and self.tag not in BLOCK_TAGS else self
        self.in_link = bool(parent and parent.in_link) or (
            self.tag == "a" and "href" in self.attributes
        )

    @property
    def container(self) -> "Element | None":
        """The nearest block-level ancestor."""
        return self.parent and self.parent.block


class TextNode(NamedTuple):
    """Text between two tags. Nodes with the same ``paragraph`` number belong to the same paragraph."""

    paragraph: int
    element: Element
    text: str


class Tree:
    """A parsed page, with ``elements`` and text nodes (``stretches``) in document order.

    The first element is the root, which represents both the page and its body.
    """

    def __init__(self, page: str):
        self.elements = [Element("body")]
        self.stretches = []
        self._current = self.elements[0]
        self._open = defaultdict(list)
        self._paragraph, self._after_line_break = 0, False
        position = 0
        for markup in _MARKUP.finditer(page):
            self._add_text(page[position : markup.start()])
            position = markup.end()
            tag = (markup["tag"] or "").lower()
            if tag == "br":
                self._break_line()
            elif markup["end"]:
                self._end(tag)
            elif tag not in ("", "html", "head", "body"):
                self._start(tag, markup["attributes"])
        self._add_text(page[position:])

    def _add_text(self, text: str) -> None:
        if "&" in text:
            text = html.unescape(_OVERSIZED_CHAR_REF.sub("�", text))
        if text:
            self.stretches.append(TextNode(self._paragraph, self._current, text))
            self._after_line_break &= text.isspace()

    def _break_line(self) -> None:
        """Treat a single ``<br>`` as whitespace and two in a row as a paragraph break."""
        self._paragraph += self._after_line_break
        self._add_text(" ")
        self._after_line_break = True

    def _start(self, tag: str, raw_attrs: str) -> None:
        if tag in BLOCK_TAGS:
            self._paragraph += 1
            while (block := self._current.block).tag in HEADING_TAGS or block.tag in (
                "p",
                *_IMPLIED_END_TAGS.get(tag, ()),
            ):
                self._close(block)
        elif tag == "a":
            self._end(tag)
        if tag not in VOID_TAGS and not (
            raw_attrs == "/" or raw_attrs.endswith((" /", '"/', "'/"))
        ):
            attrs = {
                name.lower(): "".join(value)
                for name, *value in _ATTRIBUTE.findall(raw_attrs)
            }
            self._current = Element(tag, attrs, self._current)
            self.elements.append(self._current)
            self._open[tag].append(self._current)

    def _end(self, tag: str) -> None:
        """Handle an end tag. Unmatched end tags are ignored, as are inline end tags that would close a block."""
        self._paragraph += tag in BLOCK_TAGS
        if (stack := self._open[tag]) and (
            tag in BLOCK_TAGS or stack[-1].depth > self._current.block.depth
        ):
            self._close(stack[-1])

    def _close(self, element: Element) -> None:
        while self._current is not element.parent:
            self._current = self._open[self._current.tag].pop().parent
