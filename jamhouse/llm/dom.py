"""A lenient HTML parser that builds a tree of block elements.

Inline markup is merged into the surrounding text. A single line break becomes a space, and an empty line ends a block.
Scripts, styles, comments, form controls and hidden elements are dropped. Missing or unmatched end tags are tolerated,
as in browsers, and parsing runs in linear time on any input.
"""

import html
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

# An element is flattened only if both its depth and its subtree height exceed these limits.
MAX_DEPTH, MAX_HEIGHT = 100, 16

# Element categories, based on the HTML standard.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form header hgroup legend li main menu nav ol p pre section summary table td th tr ul""".split()
)
_SKIPPED_TAGS = "audio button canvas iframe noscript object script select style svg template textarea title video".split()
_INLINE_TAGS = frozenset(
    "a abbr b cite code em font i label mark q s small span strong sub sup time u".split()
)
_RAW_TEXT_TAGS = frozenset({"script", "style", "textarea"})
# Start tag -> (open tags it implicitly closes, scope boundary tags that stop the search for them).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}

# Unterminated markup matches to the end of the page, so the input is never rescanned.
_MARKUP_PATTERN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
        |[!?][^>]*+>?
        |(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?)""",
    re.DOTALL | re.VERBOSE,
)
_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*+>?", re.IGNORECASE) for tag in _SKIPPED_TAGS
}
# A trailing slash in an unquoted value, as in src=/media/, is part of the value and does not self-close the tag.
_SELF_CLOSING_PATTERN = re.compile(r"""(?:\A|[\s"'])/\Z""")
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
_HIDDEN_HINT_PATTERN = re.compile("hidden|none", re.IGNORECASE)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*+:\s*+none|visibility\s*+:\s*+hidden", re.IGNORECASE
)


class TextBlock(NamedTuple):
    """A run of text between two block boundaries. ``prose`` is the number of characters outside links."""

    text: str
    prose: int


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element in the parsed tree.

    ``names`` holds the space-separated ``id``, ``class`` and ``role`` values, and ``anchor`` holds only the ``id``.
    ``mark`` is the boilerplate classification assigned by :mod:`jamhouse.llm.furniture`.
    """

    tag: str
    names: str = ""
    hidden: bool = False
    children: list["Element | Block"] = field(default_factory=list)
    anchor: str = ""
    mark: int = 0

    @property
    def elements(self) -> list["Element"]:
        return [child for child in self.children if isinstance(child, Element)]

    def walk(self) -> Iterator["Element"]:
        """Yield this element and all its descendants in document order."""
        stack = [self]
        while stack:
            element = stack.pop()
            yield element
            for child in reversed(element.children):
                if isinstance(child, Element):
                    stack.append(child)

    def all_blocks(self) -> Iterator[tuple["Element", TextBlock]]:
        """Yield ``(parent, block)`` for every text block in this subtree, in document order."""
        stack = [(self, iter(self.children))]
        while stack:
            parent, children = stack[-1]
            for child in children:
                if isinstance(child, Element):
                    stack.append((child, iter(child.children)))
                    break
                yield parent, child
            else:
                stack.pop()


def parse(page: str) -> Element:
    """Parse an HTML page into a tree, decoding character references and collapsing whitespace."""
    builder = _TreeBuilder()
    position = 0
    unclosed_tags = set()
    while markup := _MARKUP_PATTERN.search(page, position):
        builder.add_text(page[position : markup.start()])
        position = markup.end()
        closing, tag, attributes = markup.groups("")
        tag = tag.lower()
        if closing:
            builder.end(tag)
        elif tag not in _END_TAG_PATTERNS:
            builder.start(tag, attributes)
        elif tag not in unclosed_tags and not _SELF_CLOSING_PATTERN.search(
            attributes[-2:]
        ):
            if end_tag := _END_TAG_PATTERNS[tag].search(page, position):
                position = end_tag.end()
            elif tag in _RAW_TEXT_TAGS:
                position = len(page)
            else:
                unclosed_tags.add(tag)
    builder.add_text(page[position:])
    return builder.finish()


def flatten_deep_nesting(root: Element) -> Element:
    """Replace excessively nested elements with their children, in place, so the tree is safe to traverse recursively.

    All text blocks are preserved in order, along with the paragraphs, lists and tables around them.
    """
    elements = list(root.walk())
    depths = {root: 0}
    heights = {}
    if len(elements) <= MAX_DEPTH + MAX_HEIGHT:
        return root
    for element in elements:
        depths.update(dict.fromkeys(element.elements, depths[element] + 1))
    for element in reversed(elements):
        heights[element] = max(
            (heights[child] + 1 for child in element.elements), default=0
        )
    for parent in (element for element in elements if depths[element] == MAX_DEPTH):
        stack, parent.children = parent.children[::-1], []
        while stack:
            child = stack.pop()
            if isinstance(child, Element) and heights[child] > MAX_HEIGHT:
                stack += reversed(child.children)
            else:
                parent.children.append(child)
    return root


class _TreeBuilder:
    def __init__(self):
        self._open = [Element("body")]
        # Each tag's positions in the open-element stack, so end tags do not need to scan it.
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._pieces: list[str] = []
        self._in_link = False
        self._linked = 0
        self._at_line_start = False
        # The current hidden inline element's tag, repeated per open nested element of that tag. Cleared at block end.
        self._hiding: list[str] = []

    def add_text(self, raw_text: str) -> None:
        if raw_text and not self._hiding:
            self._pieces.append(_unescape_html(raw_text))
            self._linked += self._in_link * len(self._pieces[-1].strip())
            self._at_line_start &= raw_text.isspace()

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            if tag in _IMPLIED_END_TAGS:
                self._close(*_IMPLIED_END_TAGS[tag])
            if self._open[-1].tag == "p" or self._open[-1].tag in HEADING_TAGS:
                self._pop()
            self._push(_build_element(tag, attributes))
        elif self._hiding:
            if tag == self._hiding[0]:
                self._hiding.append(tag)
        elif (
            tag in _INLINE_TAGS
            and _HIDDEN_HINT_PATTERN.search(attributes)
            and _build_element(tag, attributes).hidden
        ):
            self._hiding = [tag]
        elif tag == "a":
            self._in_link = "href" in attributes.lower()
        elif tag == "hr" or tag == "br" and self._at_line_start:
            self._end_block()
        elif tag == "br":
            self._pieces.append(" ")
            self._at_line_start = True

    def end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            self._in_link = False
            if self._open[-1].tag == tag:
                self._pop()
            else:
                self._close(HEADING_TAGS if tag in HEADING_TAGS else {tag})
        elif self._hiding and tag == self._hiding[0]:
            self._hiding.pop()
        elif tag == "a":
            self._in_link = False

    def finish(self) -> Element:
        self._end_block()
        return self._open[0]

    def _push(self, element: Element) -> None:
        if not element.hidden:
            self._open[-1].children.append(element)
        self._depths[element.tag].append(len(self._open))
        self._open.append(element)

    def _pop(self) -> None:
        self._depths[self._open.pop().tag].pop()

    def _close(self, tags: set[str], boundary_tags: set[str] = frozenset()) -> None:
        """Close the innermost open element matching ``tags`` and its descendants, unless a boundary tag intervenes."""
        depth = self._innermost(tags)
        if depth > self._innermost(boundary_tags):
            while len(self._open) > depth:
                self._pop()

    def _innermost(self, tags: Iterable[str]) -> int:
        return max(
            [self._depths[tag][-1] for tag in tags if self._depths[tag]], default=0
        )

    def _end_block(self) -> None:
        self._hiding.clear()
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self._open[-1].children.append(
                    TextBlock(text, max(len(text) - self._linked, 0))
                )
            self._pieces, self._linked = [], 0


def _unescape_html(raw_text: str) -> str:
    try:
        return html.unescape(raw_text)
    except ValueError:
        # References with thousands of digits exceed Python's int conversion limit, and are invalid code points anyway.
        return html.unescape(
            re.sub(r"&#\d{100,}+;?", "\N{REPLACEMENT CHARACTER}", raw_text)
        )


def _build_element(tag: str, attributes: str) -> Element:
    if not attributes:
        return Element(tag)
    values = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = " ".join(values[name] for name in ("id", "class", "role") if name in values)
    hidden = "hidden" in values or bool(
        _HIDDEN_STYLE_PATTERN.search(values.get("style", ""))
    )
    return Element(tag, names, hidden, anchor=values.get("id", ""))
