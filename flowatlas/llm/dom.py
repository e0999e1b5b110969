"""Leniently parse HTML into a flattened DOM tree whose leaves are the visible text fragments."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

TEXT_TAG = "#text"

# In training pages, this attribute labels whether an element's text is main text: "yes" or "no".
LABEL_ATTRIBUTE = "data-main-text"

# HTML elements grouped by parsing and rendering behaviour.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    "audio canvas iframe noscript object script select style svg template textarea title video".split()
)
_INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big button cite code data del dfn em font i img input ins kbd label link mark meta nobr
    q rp rt ruby s samp small span strike strong sub sup time tt u var wbr""".split()
)
# Maps a start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead", "tbody"},
    "tfoot": {"td", "th", "tr", "thead", "tbody"},
}
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

_NAMING_ATTRIBUTES = frozenset(["class", "id", "role", "itemprop", "aria-label"])
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Modifiers such as ``has-sidebar`` refer to something other than the element itself.
_MODIFIER = re.compile(r"\b(?:has|no|with|without)[-_A-Z]\S*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass
class DomForest:
    """DOM nodes for a batch of pages, in document order. Each page has a root node whose parent is -1."""

    parents: list[int] = field(default_factory=list)
    depths: list[int] = field(default_factory=list)
    tags: list[str] = field(default_factory=list)
    # (node, token) pairs, with tokens taken from the node's class, id or role.
    tokens: list[tuple[int, str]] = field(default_factory=list)
    # Text fragments as (leaf, block, text, is inside a link, is labelled as main text).
    pieces: list[tuple[int, int, str, bool, bool]] = field(default_factory=list)

    @classmethod
    def parse(cls, pages: list[str]) -> DomForest:
        forest = cls()
        for html in pages:
            builder = _TreeBuilder(forest)
            # In HTML, "<![" starts a comment, but HTMLParser fails on marked sections that XML would not recognize.
            builder.feed(
                html.removeprefix("\N{BYTE ORDER MARK}").replace("<![", "<! [")
            )
            builder.close()
        return forest

    def add(self, parent: int, tag: str) -> int:
        self.parents.append(parent)
        self.depths.append(self.depths[parent] + 1 if parent >= 0 else 0)
        self.tags.append(tag)
        return len(self.tags) - 1


@dataclass(slots=True)
class _OpenElement:
    """An element on the parser stack. Formatting-only elements share their parent's ``node``."""

    tag: str
    node: int
    block_level: int
    is_visible: bool
    is_link: bool
    is_main: bool


class _TreeBuilder(HTMLParser):
    def __init__(self, forest: DomForest):
        super().__init__()
        self._forest = forest
        self._stack = [
            _OpenElement("#root", forest.add(-1, "#root"), 0, True, False, False)
        ]
        self._open_tags = Counter()
        self._break_block()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self._break_line()
        elif tag == "a" and self._stack[-1].tag == "a":
            self._close_from(len(self._stack) - 1)
        elif (
            tag not in _INLINE_TAGS
            and tag not in _INVISIBLE_TAGS
            and self._stack[-1].is_visible
        ):
            tags_to_close = (
                _HEADING_TAGS
                if tag in _HEADING_TAGS
                else _IMPLIED_END_TAGS.get(tag, ())
            )
            while (
                block := self._stack[self._stack[-1].block_level]
            ).tag == "p" or block.tag in tags_to_close:
                self._close_from(block.block_level)
            self._break_block()
        # Visible content belongs to the body, even if the head was never closed.
        if tag not in _VOID_TAGS and tag not in ("html", "head"):
            self._open(tag, attrs)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in _VOID_TAGS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        block_level = self._stack[-1].block_level
        if tag in _HEADING_TAGS and self._stack[block_level].tag in _HEADING_TAGS:
            self._close_from(block_level)
        elif self._open_tags[tag]:
            # An unmatched inline end tag must not close the enclosing block.
            levels = range(
                len(self._stack) - 1, block_level if tag in _INLINE_TAGS else 0, -1
            )
            self._close_from(
                next(
                    (level for level in levels if self._stack[level].tag == tag),
                    len(self._stack),
                )
            )
        elif tag == "p":
            self._break_block()

    def handle_data(self, data: str) -> None:
        parent = self._stack[-1]
        if not parent.is_visible:
            return
        if data.strip():
            if parent.node not in self._leaves:
                self._leaves[parent.node] = self._forest.add(parent.node, TEXT_TAG)
            self._forest.pieces.append(
                (
                    self._leaves[parent.node],
                    self._block,
                    data,
                    parent.is_link,
                    parent.is_main,
                )
            )
            self._follows_line_break = False
        elif self._leaves and data:
            self._forest.pieces.append((-1, self._block, " ", False, False))

    def _open(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        parent = self._stack[-1]
        is_visible = parent.is_visible and tag not in _INVISIBLE_TAGS
        is_link = parent.is_link
        is_main = parent.is_main
        tokens = []
        for name, value in attrs:
            if name in _NAMING_ATTRIBUTES:
                tokens += _NAME_PART.findall(_MODIFIER.sub("", value or ""))
            elif name == "href":
                is_link = True
            elif name == "hidden" or (
                name == "style" and _HIDDEN_STYLE.search(value or "")
            ):
                tokens.append("#hidden")
            elif name == LABEL_ATTRIBUTE:
                is_main = value == "yes"
        node = parent.node
        if is_visible and (
            tokens or tag not in _INLINE_TAGS or tag in ("button", "label")
        ):
            node = self._forest.add(parent.node, tag)
            self._forest.tokens += [(node, token.lower()) for token in tokens]
        block_level = parent.block_level if tag in _INLINE_TAGS else len(self._stack)
        self._stack.append(
            _OpenElement(tag, node, block_level, is_visible, is_link, is_main)
        )
        self._open_tags[tag] += 1

    def _close_from(self, level: int) -> None:
        while len(self._stack) > level:
            closed = self._stack.pop()
            self._open_tags[closed.tag] -= 1
            if closed.is_visible and closed.tag not in _INLINE_TAGS:
                self._break_block()

    def _break_line(self) -> None:
        """Treat a single line break as whitespace, and end the block on two consecutive line breaks."""
        if self._follows_line_break:
            self._break_block()
        self.handle_data(" ")
        self._follows_line_break = True

    def _break_block(self) -> None:
        self._block, self._leaves, self._follows_line_break = (
            len(self._forest.pieces),
            {},
            False,
        )
