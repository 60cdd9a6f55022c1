"""A lenient, linear-time HTML parser that builds an element tree and a list of text blocks."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

# Tags grouped by how the HTML standard parses and renders them.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = set(
    "iframe noembed noframes noscript script style textarea title".split()
)
_FOREIGN_TAGS = {"math", "svg"}
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_BLOCK_TAGS = HEADING_TAGS | set(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup hr legend li main menu nav ol p pre section "
    "summary table tbody td tfoot th thead tr ul".split()
)
_IMPLIED_TAGS = {"html", "head", "body"}
# Start tag -> (tags it implicitly closes, scope tags). An element is not closed if a scope tag is
# open inside it.
_AUTO_CLOSE_RULES = {
    "a": (("a",), ()),
    "li": (("li",), ("ul", "ol", "menu")),
    "tr": (("tr",), ("table",)),
    **dict.fromkeys(("dd", "dt"), (("dd", "dt"), ("dl",))),
    **dict.fromkeys(("td", "th"), (("td", "th"), ("table",))),
}

_MARKUP_PATTERN = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))
        |(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+"[^"]*+"?|=\s*+'[^']*+'?|[^>])*+)>?
        |[!?/][^>]*+>?)""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)|'([^']*+)|(\S*+))["']?)?"""
)
# Truncate to eight digits: that already exceeds the Unicode range, and Python rejects integer
# strings with thousands of digits.
_NUMERIC_CHAR_REF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?|\Z", re.I) for tag in _RAW_TEXT_TAGS
}


@dataclass(eq=False, slots=True)
class Element:
    tag: str
    attributes: dict[str, str]
    parent: Element | None


@dataclass(slots=True)
class Block:
    """The text between two block boundaries, as fragments paired with their innermost elements."""

    holder: Element
    fragments: list[tuple[str, Element]] = field(default_factory=list)


class Page:
    """A parsed page with its `elements` (parents first) and text `blocks`.

    Unclosed elements are closed along with their parent.
    """

    def __init__(self, html: str) -> None:
        root = Element("body", {}, None)
        self.elements, self.blocks = [root], []
        self._open, self._holders = [root], [root]
        self._depths = defaultdict(list)
        self._block: Block | None = None
        for text, is_end_tag, tag, attributes in _tokenize(html):
            if text:
                self._add_text(unescape(_NUMERIC_CHAR_REF_PATTERN.sub(r"&#\1", text)))
            if tag in _BLOCK_TAGS:
                self._block = None
            if tag == "br":
                self._add_text(" ")
            elif is_end_tag:
                self._end(tag)
            elif tag and tag not in _IMPLIED_TAGS:
                self._start(tag, attributes)

    def _add_text(self, text: str) -> None:
        if self._block is None:
            if text.isspace():
                return
            self._block = Block(self._holders[-1])
            self.blocks.append(self._block)
        self._block.fragments.append((text, self._open[-1]))

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._close(("p",))
        if tag in _AUTO_CLOSE_RULES:
            self._close(*_AUTO_CLOSE_RULES[tag])
        if tag in _VOID_TAGS or attributes.endswith("/") and tag in _FOREIGN_TAGS:
            return
        values = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
        }
        element = Element(tag, values, self._open[-1])
        self.elements.append(element)
        self._depths[tag].append(len(self._open))
        self._open.append(element)
        self._holders.append(element if tag in _BLOCK_TAGS else self._holders[-1])

    def _end(self, tag: str) -> None:
        self._close(tuple(HEADING_TAGS) if tag in HEADING_TAGS else (tag,))

    def _close(self, tags: tuple[str, ...], scope_tags: tuple[str, ...] = ()) -> None:
        depth = self._innermost(tags)
        if depth > self._innermost(scope_tags):
            while len(self._open) > depth:
                self._depths[self._open.pop().tag].pop()
                self._holders.pop()

    def _innermost(self, tags: tuple[str, ...]) -> int:
        return max(
            (self._depths[tag][-1] for tag in tags if self._depths[tag]), default=0
        )


def _tokenize(html: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield `(text, is_end_tag, tag, attributes)` for each run of text and the tag after it."""
    pos = 0
    while markup := _MARKUP_PATTERN.search(html, pos):
        text = html[pos : markup.start()]
        pos = markup.end()
        is_end_tag = bool(markup[1])
        tag = (markup[2] or "").lower()
        if tag in _RAW_TEXT_TAGS and not is_end_tag:
            tag = ""
            if not markup[3].endswith("/"):
                pos = _RAW_TEXT_END_PATTERNS[markup[2].lower()].search(html, pos).end()
        yield text, is_end_tag, tag, markup[3]
    yield html[pos:], False, "", ""
